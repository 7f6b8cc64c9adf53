"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from credlens.execution.scratch import get_scratch_root

# Sizing (executors, memory, shuffle partitions) is left to the cluster configuration.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Fails fast, before any job starts, on a cluster without ``spark.checkpoint.dir``.
    """
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("credlens").config(map=spark_conf).getOrCreate()
    )
    get_scratch_root(spark)
    return spark
