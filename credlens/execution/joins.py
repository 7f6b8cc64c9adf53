"""Skew-aware joins for data where a single key accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from credlens.execution.scratch import materialize_for_broadcast
from credlens.execution.sizing import (
    TASK_ROWS,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
    spread,
    get_partition_count,
)

_SALT_COLUMN = "join_salt"
_MIN_SALT_BUCKETS = 64

# Target sample size and minimum sampling fraction for hot key detection. The key column is still
# scanned in full, but only the sampled keys are counted.
_SAMPLE_BYTES = 256 * 2**20
_MIN_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class Salting:
    """Salting plan that distributes each hot join key across ``ways`` salt buckets.

    ``n_rows`` is the estimated row count of the large side and determines the partition count.
    That estimate and the choice of hot keys affect only load balancing, never the join result.
    """

    key: str
    hot_hashes: tuple[int, ...]
    ways: int
    n_rows: int

    @classmethod
    def plan(cls, rows: DataFrame, key: str) -> "Salting":
        """Detect hot keys that exceed one task's share of the rows (at most one per task)."""
        spark = rows.sparkSession
        fraction = max(
            _MIN_SAMPLE_FRACTION,
            _SAMPLE_BYTES / max(estimate_size_bytes(rows), _SAMPLE_BYTES),
        )
        sample_df = rows.select(xxhash64(key).alias("key_hash")).sample(
            fraction=fraction, seed=0
        )
        counts_df = sample_df.groupBy("key_hash").count()
        total_df = counts_df.agg(zeroifnull(F.sum("count")).alias("count"))
        rows_per_task = total_df.scalar() / max(get_shuffle_partitions(spark), 4)
        hot_df = counts_df.filter(
            col("count") > least(rows_per_task, lit(TASK_ROWS * fraction))
        )
        hot_counts = dict(
            hot_df.unionByName(total_df, allowMissingColumns=True).collect()
        )
        n_rows = round(hot_counts.pop(None) / fraction)
        return cls(
            key,
            tuple(hot_counts),
            max(get_partition_count(spark, n_rows), _MIN_SALT_BUCKETS),
            n_rows,
        )

    @property
    def join_keys(self) -> list[str]:
        return [self.key, _SALT_COLUMN] if self.hot_hashes else [self.key]

    def _ways_of_row(self) -> Column:
        return when(xxhash64(self.key).isin(*self.hot_hashes), self.ways).otherwise(1)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt the large side using a row hash, so salts are deterministic across task retries."""
        if not self.hot_hashes:
            return rows
        salt = pmod(xxhash64(*rows.columns), self._ways_of_row())
        return rows.withColumn(_SALT_COLUMN, salt.cast("int"))

    def join(
        self, salted_df: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``salted_df`` to ``table``, replicating the table's hot key rows once per salt."""
        if self.hot_hashes:
            key_type = dict(salted_df.dtypes)[self.key]
            if dict(table.dtypes)[self.key] != key_type:
                # Equal values must have the same type to produce the same hash.
                table = table.withColumn(self.key, col(self.key).try_cast(key_type))
            salts = sequence(lit(0), self._ways_of_row() - 1)
            table = table.withColumn(_SALT_COLUMN, explode(salts))
        left, right = (
            spread(df, self.n_rows, *self.join_keys) for df in (salted_df, table)
        )
        return left.join(right, self.join_keys, how).drop(_SALT_COLUMN)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table`` using an inner, left, semi or anti join.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise, both sides are
    shuffled and the hot keys of ``rows`` are salted. Identical rows get the same salt, so include
    an ID column or pre-aggregate. If ``rows`` is expensive to compute, pass its source table as
    ``raw`` to detect hot keys from that table's key column instead.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    salting = Salting.plan(rows if raw is None else raw, key)
    return salting.join(salting.scatter(rows), table, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to a computed key set that is usually, but not always, small."""
    return skew_aware_join(
        rows, materialize_for_broadcast(keys_df.select(key), f"{key}-keys"), key, "semi"
    )


def remap_keys(
    rows: DataFrame, columns: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Remap ``columns`` using an (old, new) lookup table, leaving unmapped values unchanged."""
    joined_df = rows
    for column in columns:
        joined_df = skew_aware_join(
            joined_df, mapping_df.toDF(column, f"new_{column}"), column, "left"
        )
    replacements = {column: coalesce(f"new_{column}", column) for column in columns}
    return joined_df.withColumns(replacements).select(*rows.columns)


def prune_stored_rows(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large stored table before joining it to incoming rows, preserving all matches.

    Filtering on the incoming min/max of the last key lets Parquet skip most historical data when
    that key increases over time. If the incoming keys can be broadcast, a semi join also removes
    unmatched rows.
    """
    if fits_broadcast(stored_df):
        return stored_df
    incoming_keys_df = incoming_df.select(*keys)
    min_key, max_key = incoming_keys_df.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    in_range_df = stored_df.filter(col(keys[-1]).between(min_key, max_key))
    if fits_broadcast(incoming_keys_df):
        return in_range_df.join(broadcast(incoming_keys_df), list(keys), "semi")
    return in_range_df


def filter_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not yet stored. Keys must be unique on each side."""
    return incoming_df.join(
        prune_stored_rows(stored_df.select(*keys), incoming_df, keys),
        list(keys),
        "anti",
    )
