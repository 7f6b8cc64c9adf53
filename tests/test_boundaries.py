"""Boundary tests for thresholds, ranges and parameters, using hand-checkable inputs."""

import random
from datetime import date

import numpy as np
import pytest

from credlens.execution.frames import create_literal_df
from credlens.operators import (
    case_study,
    countries,
    file_selection,
    hygiene,
    networks,
    passwords,
    quality,
)
from credlens.schemas import BASE_SCHEMAS
from credlens.settings import Period
from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_rows


def counts(spark, values):
    return create_literal_df(
        spark, [(value,) for value in values], "password_count long"
    )


def test_weak_threshold_is_exclusive_and_counts_duplicates_within_a_record(spark):
    # Synthetic tokens.
    rows = (
        [(key, "spread") for key in range(500)]
        + [(1, "repeated")] * 501
        + [(2, "")] * 600
    )
    weak_df = passwords.weak_passwords(samples.make_child_df(spark, "passwords", rows))
    assert collect_rows(weak_df) == [("repeated", 501, 1)]


def test_country_ranking_uses_exclusive_minimum_and_ties_on_rounded_share(spark):
    sizes = {"AA": (500, 500), "us": (501, 167), "ZZ": (10_000, 3333), "BB": (640, 92)}
    flags = [
        (code, index < weak)
        for code, (size, weak) in sizes.items()
        for index in range(size)
    ]
    facts_df = create_literal_df(
        spark, flags, "country string, has_weak_password boolean"
    )
    countries_df = samples.make_df(spark, "countries", [("US", "Usaria")])
    assert collect_rows(
        hygiene.weak_share_by_country(facts_df, countries_df, limit=2)
    ) == [
        ("ZZ", 10_000, 3333, 33.33, None),
        ("us", 501, 167, 33.33, "Usaria"),
    ]


def test_compare_countries_includes_countries_without_records(spark):
    facts_df = create_literal_df(
        spark,
        [("FR", date(2010, 5, 1), 3, True), ("FR", date(2011, 1, 1), 9, True)],
        "country string, timestamp date, password_count long, has_weak_password boolean",
    )
    period = Period(date(2010, 1, 1), date(2010, 12, 31))
    countries_df = samples.make_df(spark, "countries", [])
    assert_same_rows(
        countries.compare_countries(facts_df, countries_df, ["FR", "DE", "FR"], period),
        [("FR", 1, 3.0, 1, 100.0, None), ("DE", 0, None, 0, None, None)],
    )


def test_quartiles_interpolate(spark):
    summary = case_study.password_count_summary(counts(spark, [1, 2, 3, 4])).first()
    assert (summary.p25, summary.p50, summary.p75) == (1.75, 2.5, 3.25)
    assert case_study.password_count_summary(counts(spark, [7])).first().std is None


@pytest.mark.parametrize(
    "values", [[0, 19, 35], [3, 3], [0], [25, 30], [2, 5, 6, 9], range(1, 12)]
)
@pytest.mark.parametrize(("clip", "bins"), [(20, 20), (5, 3)])
def test_histogram_matches_numpy(spark, values, clip, bins):
    bin_counts, edges = np.histogram(np.minimum(values, clip), bins)
    expected = zip(range(bins), edges.tolist(), edges[1:].tolist(), bin_counts.tolist())
    histogram_df = case_study.password_count_histogram(
        counts(spark, values), clip, bins
    )
    assert_same_rows(histogram_df, expected)


def test_episode_continues_when_gap_equals_threshold(spark):
    days = [date(2020, 1, 1), date(2020, 1, 1), date(2020, 1, 11), date(2020, 1, 22)]
    rows = [(key, "gateway", day, None, None) for key, day in enumerate(days)]
    assert_same_rows(
        networks.repeat_infection_episodes(
            samples.make_df(spark, "records", rows), gap_days=10
        ),
        [
            ("gateway", 1, days[0], days[2], 3, None),
            ("gateway", 2, days[3], days[3], 1, 11),
        ],
    )


@pytest.mark.parametrize("run", [0, 1, 62, 63, 64, 65, 127, 128, 1000])
def test_first_missing_number_at_bitmap_word_boundaries(spark, run):
    after_gap = random.Random(run).sample(range(run + 1, run + 400), 5)
    offsets = [-1, -70, *range(run), *range(run // 2), *after_gap, 2**63 - 101]
    numbers_df = create_literal_df(
        spark, [(100 + offset,) for offset in offsets], "file_number long"
    )
    assert file_selection.first_missing_number(numbers_df, start=100) == 100 + run


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2020, 1, 2), date(2020, 1, 1))


@pytest.mark.parametrize("filler", [0, 2_000_000])
def test_integrity_violation_counts_are_independent_of_valid_row_count(spark, filler):
    tables = {name: samples.make_df(spark, name, []) for name in BASE_SCHEMAS}
    ids = [None, None, 0, -1, -1, -1, 63, 64, 64, 2**63 - 1, 2**63 - 1, -(2**63)]
    valid_df = spark.range(100, 100 + filler).selectExpr("id", "NULL", "NULL")
    records = [(key, None, None, None, None) for key in (1, 1, None)]
    tables["records"] = samples.make_df(spark, "records", records)
    invalid_df = samples.make_df(spark, "services", [(key, 1, "") for key in ids])
    tables["services"] = invalid_df.union(valid_df)
    tables["usernames"] = samples.make_child_df(
        spark, "usernames", [(2, ""), (2, ""), (None, "")]
    )
    entries = [
        ("a", None, None, None),
        ("a", None, True, None),
        ("A", None, None, None),
    ]
    tables["processed_files"] = samples.make_df(spark, "processed_files", entries)

    result = quality.check_integrity(tables).collect()

    assert len(result) == 20
    assert {(table, rule): count for table, rule, count in result if count} == {
        ("records", "null_key"): 1,
        ("records", "duplicate_key"): 1,
        ("services", "null_key"): 2,
        ("services", "duplicate_key"): 3,
        ("usernames", "orphan"): 2,
        ("processed_files", "duplicate_key"): 1,
        ("processed_files", "null_success"): 2,
    }
