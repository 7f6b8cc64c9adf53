"""Tests for skew-aware joins, top-N ranking and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, row_number, spark_partition_id, when

from credlens.execution import joins, ranking, scratch, sizing
from credlens.execution.frames import create_literal_df
from tests.support.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, table, without_broadcasts, how):
    lookup_df = table.union(table.filter("key < 2"))
    assert_same_rows(
        joins.skew_aware_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_matches_int_and_long_keys(skewed, table, without_broadcasts):
    int_key_df = table.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        joins.skew_aware_join(skewed, int_key_df, "key"), skewed.join(int_key_df, "key")
    )


def test_salting_distributes_hot_and_null_keys_across_partitions(skewed):
    salting = joins.Salting.plan(skewed, "key")
    assert len(salting.hot_hashes) == 2
    shuffled_df = salting.scatter(skewed).repartition(8, *salting.join_keys)
    sizes = [
        row[1] for row in shuffled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1.6 * 30_000 / 8


def test_table_above_threshold_is_not_broadcast(spark, skewed):
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    plan = (
        joins.skew_aware_join(skewed, large_df, "key", "left")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not sizing.fits_broadcast(large_df)
    assert "Broadcast" not in plan.toString()


def test_large_stored_table_is_pruned_to_incoming_keys(spark):
    stored_df = spark.range(5_000_000)
    incoming_df = spark.range(4_999_998, 5_000_002)
    assert joins.prune_stored_rows(stored_df, incoming_df, ["id"]).count() == 2
    assert_same_rows(
        joins.filter_new_rows(incoming_df, stored_df, ["id"]),
        [(5_000_000,), (5_000_001,)],
    )


@pytest.mark.parametrize(
    ("arriving", "kept"), [([], 0), ([None], 0), ([10, None, 12], 3)]
)
def test_pruning_falls_back_to_key_range(spark, without_broadcasts, arriving, kept):
    keys_df = create_literal_df(spark, [(key,) for key in arriving], "id long")
    assert joins.prune_stored_rows(spark.range(100), keys_df, ["id"]).count() == kept


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("64MB", 2**26), ("2k", 2048), ("7b", 7)]
)
def test_broadcast_threshold_parses_size_units(setting, size):
    session = SimpleNamespace(conf={"spark.sql.autoBroadcastJoinThreshold": setting})
    assert sizing.get_broadcast_threshold(session) == size


def test_top_n_per_group_matches_single_window(skewed):
    order = [desc(col("id") % 17), asc("id")]
    position = row_number().over(Window.partitionBy("key").orderBy(*order))
    expected_df = skewed.withColumn("position", position).filter("position <= 7")
    assert_same_rows(
        ranking.top_n_per_group(skewed, "key", order, 7, unique="id"), expected_df
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    (tmp_path / "someone-elses").mkdir()
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )

    materialized_df = scratch.materialize(spark.range(5), "kept")
    with scratch.staged(spark.range(3), "passing") as staged_df:
        assert staged_df.count() == 3
    assert materialized_df.count() == 5
    assert sorted(path.name[:4] for path in Path(tmp_path).iterdir()) == [
        "kept",
        "some",
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
