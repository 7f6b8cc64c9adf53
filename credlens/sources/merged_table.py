"""Merge-on-read upserts for Parquet: append changed rows and merge them by key at read time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import prune_stored_rows
from credlens.sources.warehouse import Transaction, Snapshot, Warehouse

_VERSION_COLUMN = "written_in_version"


def latest(column: str) -> Column:
    """Return the most recently written value (the last-write-wins merge rule)."""
    return max_by(column, _VERSION_COLUMN)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read warehouse table with one logical row per key.

    The cost of an update scales with the size of the update, not the table.

    ``rules`` maps each non-key column of ``schema`` to the aggregate function that merges its
    stored values, such as ``F.sum`` for increments or ``latest`` for replacements.
    """

    name: str
    schema: str
    rules: dict[str, Callable[[str], Column]]

    def read(
        self, tables: Warehouse | Snapshot, needed_for: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally pruned to a superset of those matching ``needed_for``."""
        if self.name not in tables:
            return create_literal_df(tables.spark, [], self.schema)
        stored_df = tables[self.name]
        if needed_for is not None:
            stored_df = prune_stored_rows(stored_df, needed_for, self._keys(stored_df))
        return self._merge(stored_df).drop(_VERSION_COLUMN)

    def upsert(self, transaction: Transaction, df: DataFrame) -> None:
        """Update existing keys and insert new ones. Keys in ``df`` must be unique."""
        transaction.append({self.name: self._versioned(transaction, df)})
        transaction.compact(self.name, self._merge)

    def replace(self, transaction: Transaction, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        transaction.replace({self.name: self._versioned(transaction, df)})

    def _versioned(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        version = lit(transaction.version + 1).cast("long")
        return df.to(StructType.fromDDL(self.schema)).withColumn(
            _VERSION_COLUMN, version
        )

    def _keys(self, df: DataFrame) -> list[str]:
        return [
            column
            for column in df.columns
            if column not in (*self.rules, _VERSION_COLUMN)
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (rule(column).alias(column) for column, rule in self.rules.items())
        return df.groupBy(*self._keys(df)).agg(
            *agg_exprs, F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
