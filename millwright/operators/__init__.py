"""DataFrame transformations. None of them references a storage path or creates a SparkSession."""
