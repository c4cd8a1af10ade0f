"""Column expressions: repeatable hash-uniform draws, text normalization,
flags, labels and ages. All built-in Spark expressions (code-generated)."""
