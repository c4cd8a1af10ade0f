"""The named jobs over the payment, claims and pension tables; each takes
``(spark, folder)`` and returns a DataFrame."""
