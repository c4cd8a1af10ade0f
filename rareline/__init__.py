"""rareline: rare-event analytics on Spark.

Composable DataFrame and ``pyspark.ml`` operators for finding rare events
(fraudulent payments, fraudulent insurance claims, recorded deaths in pension
payrolls) in large tables: read, join, clean, label, profile, sample
reproducibly, encode mixed-type features, train, score and explain baseline
classifiers, in batch and as Structured Streaming jobs.

Subpackages:

* ``sources``    -- tables, files, JDBC, SQL views, schema listing.
* ``functions``  -- column expressions (repeatable hashing, normalization,
  flags and labels).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- the named jobs over the payment, claims and pension tables.
* ``streaming``  -- Structured Streaming jobs over arriving loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
