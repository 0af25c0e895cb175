"""Row-level expressions, built as Spark SQL strings so they can be composed into larger expressions."""
