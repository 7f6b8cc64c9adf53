"""Tests for how country inference partitions vote aggregation across tasks."""

from credlens.execution import sizing
from credlens.models import country_inference
from tests.support import samples, workload
from tests.support.comparison import assert_same_rows


def test_vote_aggregation_bounds_partition_size_without_changing_results(
    spark, monkeypatch
):
    # Synthetic IP addresses, keyboard layouts and domains.
    codes = ["US", "IN", "BR", None]
    records = [
        (key, f"10.{key % 24}.0.1", None, codes[key % 4], f"Layout {key % 6}")
        for key in range(2000)
    ]
    record_domains = [
        (key, f"site{key % modulus}.test") for key in range(2000) for modulus in (8, 50)
    ]
    tables = (
        samples.make_df(spark, "records", records),
        samples.make_child_df(spark, "domain_names", record_domains),
        samples.make_df(spark, "countries", [(code, code) for code in codes[:3]]),
    )
    expected = country_inference.infer_missing_country(*tables).collect()

    monkeypatch.setattr(sizing, "TASK_ROWS", 400, raising=False)
    result_df = country_inference.infer_missing_country(*tables)
    assert workload.get_max_rows_per_task(result_df) < 150
    assert_same_rows(result_df, expected)
