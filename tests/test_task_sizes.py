"""Tests that large joins and aggregations scale by task count rather than task size."""

import pytest
from pyspark.sql.functions import col, when

from credlens.execution import joins, sizing
from credlens.operators import cleaning, cohorts, hygiene
from credlens.operators.facts import WEAK_FLAG
from tests.support import workload
from tests.support.comparison import assert_same_rows


def test_service_device_join_bounds_rows_per_task(
    spark, without_broadcasts, monkeypatch
):
    num_services = 4000 * spark.sparkContext.defaultParallelism
    services_df = workload.generate_services(spark, num_services)
    devices_df = spark.range(num_services // 10).withColumn(
        WEAK_FLAG, col("id") % 3 == 0
    )
    facts_df = devices_df.withColumnRenamed("id", "record_id")
    expected = hygiene.weak_share_by_service_domain(facts_df, services_df).collect()

    for module in (sizing, joins):
        monkeypatch.setattr(module, "TASK_ROWS", 1000, raising=False)
    mentions_df = cohorts.join_child_rows(
        devices_df, services_df, cleaning.service_mentions, WEAK_FLAG
    )
    assert workload.get_max_rows_per_task(mentions_df) < 1500
    assert_same_rows(
        hygiene.weak_share_by_service_domain(facts_df, services_df), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_key_is_salted(spark, without_broadcasts, monkeypatch, how):
    for module in (sizing, joins):
        monkeypatch.setattr(module, "TASK_ROWS", 1000, raising=False)
    join_key = when(col("id") < 4000, 0).when(col("id") >= 8000, col("id") % 2000)
    skewed_df = spark.range(40_000).withColumn("key", join_key)
    lookup_df = spark.range(1500).withColumnRenamed("id", "key")
    joined_df = joins.skew_aware_join(skewed_df, lookup_df, "key", how)
    assert workload.get_max_rows_per_task(joined_df) < 2000
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
