"""Register temporary views over stored tables and track each view's data source."""

from pyspark.sql import SparkSession

_VIEW_SOURCE_CONF_PREFIX = "credlens.viewSource."


def create_or_replace_view(
    spark: SparkSession, name: str, query: str, source: str = ""
) -> None:
    """Create or replace a temporary view that Spark re-resolves on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    spark.conf.set(_VIEW_SOURCE_CONF_PREFIX + name, source)


def get_view_source(spark: SparkSession, name: str) -> str:
    """Return the view's last recorded ``source``, or an empty string if there is none."""
    return spark.conf.get(_VIEW_SOURCE_CONF_PREFIX + name, "")
