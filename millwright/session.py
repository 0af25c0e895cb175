"""SparkSession factory with settings tuned for these jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Deliveries are small files. At the default open cost of 4 MB, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column costs about ten calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "millwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``settings`` or from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
