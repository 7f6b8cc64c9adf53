"""A read-only folder of tables, each a Parquet file or directory named ``<table>.parquet``."""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from credlens.schemas import SCHEMAS
from credlens.sources.session_views import create_or_replace_view
from credlens.sources.storage import Location


class TableFolder:
    """Reads the folder's tables with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self._root = os.fspath(root).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self._root}/{name}.parquet"

    def table_names(self) -> list[str]:
        """List the tables in ``SCHEMAS`` that exist in the folder."""
        return sorted(
            name for name in SCHEMAS if Location(self.spark, self.path(name)).exists()
        )

    def publish_views(self, names: Iterable[str]) -> None:
        """Register tables as temporary views. File listings are refreshed on every read."""
        for name in names:
            query = f"SELECT {', '.join(SCHEMAS[name].names)} FROM parquet.`{self.path(name)}`"
            create_or_replace_view(self.spark, name, query)
