"""Test physical plans for scans, column pruning, predicate pushdown and shuffles."""

import re

import pytest

from credlens.queries.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, folders["tiny"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("valid_domains", 0),
        ("approx_service_domain_reach", 1),
        ("top_service_domains", 2),
        ("domain_service_coverage", 2),
        ("repeat_infection_episodes", 2),
        ("password_count_summary", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, without_broadcasts, name, shuffles
):
    operators = extract_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        op for op in operators if re.search("Python|Arrow|Cartesian|NestedLoop", op)
    ]


def test_filter_does_not_duplicate_url_normalization(plan_of):
    assert plan_of("top_service_domains").count("lower(") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("parse_file_records", 0), ("explode_file_lists", 0), ("file_key_profile", 1)],
)
def test_plan_parses_json_once_with_single_python_fallback(plan_of, name, shuffles):
    plan = plan_of(name)
    operators = extract_operators(plan)
    assert (plan.count("from_json("), operators.count("ArrowEvalPython")) == (1, 1)
    assert operators.count("Exchange") == shuffles


def test_top_weak_passwords_joins_before_aggregating(plan_of, without_broadcasts):
    operators = extract_operators(plan_of("top_weak_passwords"))
    assert operators.index("SortMergeJoin") < operators.index("HashAggregate")
    assert operators.count("Exchange") == 2


def test_password_count_and_weak_flag_share_one_scan(plan_of, without_broadcasts):
    assert plan_of("focus_records").count("passwords.parquet") == 1


def test_password_count_summary_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("password_count_summary")
    assert (
        "EqualTo(country,US)" in plan
        and "LessThanOrEqual(timestamp,2022-12-31)" in plan
    )
    assert "ReadSchema: struct<record_id:bigint>" in plan


def test_child_table_counts_share_one_shuffle_and_one_join(plan_of, without_broadcasts):
    plan = plan_of("analysis_cohort")
    assert plan.count("hashpartitioning(record_id") == 2
    assert plan.count("ReadSchema: struct<record_id:bigint>") == 5


def test_plan_pending_files_does_not_read_content_column(plan_of):
    assert "content" not in plan_of("plan_pending_files")
