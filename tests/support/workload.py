"""Helpers for measuring shuffle size and per-task row counts."""

from contextlib import suppress
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, pmod


def generate_services(spark, num_links):
    """Generate synthetic services with ten links per device across forty domains."""
    url = concat(
        lit("site"), (col("id") % 10 * 4 + pmod(F.hash("id"), 4)), lit(".test")
    )
    record_id = floor(col("id") / 10)
    return spark.range(num_links).withColumns(
        {"record_id": record_id, "service_url": url}
    )


def _get_shuffle_file_sizes(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for folder in disk_manager.localDirsString():
        for path in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return the total size in bytes of the new shuffle files left on disk."""
    existing = _get_shuffle_file_sizes(spark)
    job()
    return sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in existing
    )


def get_max_rows_per_task(df):
    """Return the row count of the largest partition in the final stage."""
    return max(df.rdd.glom().map(len).collect())
