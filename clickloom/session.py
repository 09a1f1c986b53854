"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Skew join handling and output file sizing for date partitions both rely on adaptive query execution (AQE).
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition of the session spans fits this limit, to avoid sorting the events.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These jobs run unattended, so the Spark UI is disabled unless `settings` enables it.
    "spark.ui.enabled": "false",
}

# In local mode, short tasks spend much of their time zeroing large memory pages and recompiling generated code.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Anything not set here, including an omitted `master`, comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=settings or {}).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` selects local mode, where all tasks run in the driver process."""
    return master.partition("[")[0] == "local"
