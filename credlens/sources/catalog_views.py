"""Persistent views in the Spark catalog, visible to all sessions that share the catalog."""

import re

from pyspark.sql import SparkSession


def qualify_view_name(database: str, name: str) -> str:
    """Return the qualified view name. ``database`` may include a catalog prefix."""
    if not re.fullmatch(r"\w+(\.\w+)*", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    return f"{database}.{name}"


def define_catalog_view(
    spark: SparkSession, name: str, query: str, source: str
) -> None:
    """Create or replace a view, recording its data source in the view comment."""
    comment = re.sub(r"['\\]", r"\\\g<0>", source)
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {query}")


def catalog_view_source(spark: SparkSession, name: str) -> str | None:
    """Return the view's last recorded ``source``, or None if the view is not in the catalog."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )
