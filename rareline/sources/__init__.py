"""Sources and sinks: named Parquet tables, CSV, JDBC in key-range slices,
SQL over registered views, and shared storage for intermediates."""
