"""Test models using reference solutions, invariants and held-out accuracy."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, max_by, when

from credlens.execution.frames import create_literal_df
from credlens.models import country_inference, forecast, interests, segments, weak_risk
from credlens.operators.cohorts import in_cohort
from credlens.operators.facts import build_flagged_facts
from credlens.plans import risk_scoring
from credlens.queries import predictions
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import COUNT_COLUMNS, DATA_TABLES
from credlens.settings import Period
from credlens.sources.table_folder import TableFolder
from tests.support import brute_force, samples, workload
from tests.support.brute_force import ReferenceModel
from tests.support.comparison import assert_same_rows, collect_rows

SIZES_SCHEMA = "record_id long, " + ", ".join(
    f"{column} long" for column in COUNT_COLUMNS
)
FACTS_SCHEMA = f"{SIZES_SCHEMA}, country string, has_weak_password boolean"


def test_forecast_matches_least_squares_fit_with_partial_years(spark):
    rng = random.Random(4)
    months = [date(2020 + index // 12, index % 12 + 1, 1) for index in range(2, 45)]
    counts = [max(0, 40 - index + rng.randrange(-9, 9)) for index in range(31)]
    days = [month for month, count in zip(months, counts) for _ in range(count)]
    records_df = samples.make_df(
        spark, "records", [(1, None, day, "US", None) for day in days]
    )

    design_matrix = np.array(
        [[index, *np.eye(12)[month.month - 1]] for index, month in enumerate(months)]
    )
    predicted = design_matrix[31:] @ np.linalg.lstsq(design_matrix[:31], counts)[0]
    assert predicted.min() < 0 < predicted.max()
    expected = zip(
        ["US"] * 12, months[31:], predicted.clip(min=0).tolist(), strict=True
    )
    result_df = forecast.forecast_monthly_records(
        records_df, Period(months[0], months[30])
    )
    assert_same_rows(result_df, expected)


def assert_fit_is_optimal(facts_df, probabilities_df, coefficients_df):
    """Assert that the coefficients give a zero loss gradient and reproduce the probabilities."""
    rows = facts_df.collect()
    weights = dict(coefficients_df.collect())
    terms = list(weights)

    def build_features(row):
        values = {
            f"ln(1 + {column})": np.log1p(row[column]) for column in COUNT_COLUMNS
        }
        values |= {"intercept": 1, f"country={row.country}": 1}
        assert values.keys() <= weights.keys()
        return [values.get(term, 0) for term in terms]

    design_matrix = np.array([build_features(row) for row in rows])
    beta = np.array(list(weights.values()))
    fitted = 1 / (1 + np.exp(-design_matrix @ beta))
    errors = fitted - [row.has_weak_password for row in rows]
    gradient = design_matrix.T @ errors / len(rows) + 0.01 * beta * [
        term != "intercept" for term in terms
    ]
    assert np.abs(gradient).max() < 1e-9
    expected = [
        (r.record_id, r.has_weak_password, p) for r, p in zip(rows, fitted.tolist())
    ]
    assert_same_rows(probabilities_df, expected)


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_risk_model_minimizes_regularized_loss(spark, folders, tables):
    warehouse = create_scratch_warehouse(spark, folders[tables], *DATA_TABLES)
    probabilities_df = risk_scoring.score_weak_password_risk(warehouse)
    facts_df = in_cohort(build_flagged_facts(warehouse))
    assert_fit_is_optimal(
        facts_df, probabilities_df, warehouse[risk_scoring.COEFFICIENTS]
    )


def test_risk_model_converges_when_only_positive_example_is_an_outlier(
    spark, without_broadcasts
):
    rows = [
        (record_id, 0, record_id % 2, 0, 0, 0, "US", False) for record_id in range(300)
    ]
    facts_df = create_literal_df(
        spark, [*rows, (300, *[10**9] * 5, "IN", True)], FACTS_SCHEMA
    )
    model = weak_risk.fit_risk_model(facts_df)
    assert_fit_is_optimal(facts_df, model.predict(facts_df), model.coefficients())


@pytest.mark.parametrize("flags", [[], [True, True], [False, False]])
def test_risk_model_predicts_zero_or_one_for_single_class_input(spark, flags):
    rows = [
        (record_id, record_id, 0, 0, 0, 0, "US", flag)
        for record_id, flag in enumerate(flags)
    ]
    facts_df = create_literal_df(spark, rows, FACTS_SCHEMA)
    expected = [(record_id, flag, float(flag)) for record_id, flag in enumerate(flags)]
    assert (
        sorted(collect_rows(weak_risk.fit_risk_model(facts_df).predict(facts_df)))
        == expected
    )


def assert_valid_segments(result_df, counts_by_id):
    rows = result_df.collect()
    assert sorted(row.record_id for row in rows) == sorted(counts_by_id)
    if not rows:
        return
    distinct_vectors = set(counts_by_id.values())
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(min(5, len(distinct_vectors))))
    assert len({(counts_by_id[row.record_id], row.segment) for row in rows}) == len(
        distinct_vectors
    )

    vectors = np.log1p([counts_by_id[row.record_id] for row in rows])
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()


@pytest.mark.parametrize("tables", ["tiny", "realistic", "awkward", "empty"])
def test_segments_are_converged_and_ordered(spark, folders, tables):
    counts_by_id = ReferenceModel.of_folder(folders[tables]).sizes()
    assert_valid_segments(
        predictions.segment_records(spark, folders[tables]), counts_by_id
    )


@pytest.mark.parametrize("shapes", [1, 3, 5, 6])
def test_segments_are_non_empty_with_few_distinct_vectors(spark, shapes):
    counts_by_id = {
        record_id: (min(record_id, shapes - 1) ** 2, 0, 0, 0, 1)
        for record_id in range(200)
    }
    facts_df = create_literal_df(
        spark,
        [(record_id, *counts) for record_id, counts in counts_by_id.items()],
        SIZES_SCHEMA,
    )
    assert_valid_segments(segments.segment_records(facts_df), counts_by_id)


def test_segmentation_recovers_from_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_k_means", lambda *_: [(0.0,) * 5, (0.0,) * 5, (99.0,) * 5]
    )
    counts_by_id = {
        record_id: (3 ** (record_id % 7), 0, 0, 0, record_id % 2)
        for record_id in range(100)
    }
    facts_df = create_literal_df(
        spark,
        [(record_id, *counts) for record_id, counts in counts_by_id.items()],
        SIZES_SCHEMA,
    )
    assert_valid_segments(segments.segment_records(facts_df), counts_by_id)


def compute_keyboard_baseline_accuracy(keyboard_labels):
    """Return the leave-one-out accuracy of predicting the most frequent label per keyboard."""
    label_counts = defaultdict(Counter)
    for keyboard, label in keyboard_labels:
        label_counts[keyboard][label] += 1
    num_correct = 0
    for keyboard, label in keyboard_labels:
        remaining_counts = label_counts[keyboard] - Counter([label])
        num_correct += label == min(
            remaining_counts,
            key=lambda country: (-remaining_counts[country], country),
            default=None,
        )
    return num_correct / len(keyboard_labels)


def compute_accuracy_gain(result_df, records):
    rows = result_df.collect()
    keyboard_by_id = {record[0]: record[4] for record in records}
    labelled_rows = [row for row in rows if row.known_country]
    assert sorted(row.record_id for row in rows) == sorted(keyboard_by_id)
    assert {row.predicted_country for row in rows} <= {
        row.known_country for row in labelled_rows
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    accuracy = np.mean(
        [row.predicted_country == row.known_country for row in labelled_rows]
    )
    keyboard_labels = [
        (keyboard_by_id[row.record_id], row.known_country) for row in labelled_rows
    ]
    return accuracy - compute_keyboard_baseline_accuracy(keyboard_labels)


@pytest.mark.parametrize(
    ("tables", "gain"), [("tiny", 0.1), ("realistic", 0.15), ("awkward", -0.03)]
)
def test_country_inference_accuracy_against_keyboard_baseline(
    spark, folders, tables, gain
):
    result_df = predictions.infer_missing_country(spark, folders[tables])
    assert (
        compute_accuracy_gain(
            result_df, brute_force.read_table(folders[tables], "records")
        )
        >= gain
    )


def test_country_inference_is_robust_to_noisy_ip_and_domain_features(spark):
    rng = random.Random(8)
    codes = [f"C{letter}" for letter in "ABCDEFGHIJKL"]
    records, domains = [], []
    for record_id in range(1500):
        true_code, noise_code = rng.choices(
            codes, weights=[1 / rank for rank in range(1, 13)], k=2
        )
        keyboard = f"Layout {true_code if rng.random() < 0.5 else noise_code}"
        records.append(
            (record_id, f"10.{rng.randrange(250)}.0.1", None, true_code, keyboard)
        )
        domains += [
            (record_id, f"site{rng.randrange(1500)}.test")
            for _ in range(rng.randrange(15))
        ]
    result_df = country_inference.infer_missing_country(
        samples.make_df(spark, "records", records),
        samples.make_child_df(spark, "domain_names", domains),
        samples.make_df(spark, "countries", [(code, code) for code in codes]),
    )
    assert compute_accuracy_gain(result_df, records) >= -0.03


def test_country_prediction_has_no_target_leakage(spark, folders):
    tables = TableFolder(spark, folders["tiny"])
    record_id = tables["records"].filter("country = 'US'").first().id
    record_predictions = []
    for label in ("US", "IN", None):
        country_col = when(col("id") == record_id, label).otherwise(col("country"))
        result_df = country_inference.infer_missing_country(
            tables["records"].withColumn("country", country_col),
            tables["domain_names"],
            tables["countries"],
        )
        record_predictions.append(
            result_df.filter(col("record_id") == record_id).first()[2:]
        )
    assert_same_rows(record_predictions, [record_predictions[0]] * 3)


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], []), (["ZZ", None], [None, None]), ([" us ", None], [None, "US"])],
)
def test_country_prediction_is_null_without_training_data(spark, labels, predicted):
    result_df = country_inference.infer_missing_country(
        samples.make_df(
            spark, "records", [(k, None, None, c, None) for k, c in enumerate(labels)]
        ),
        samples.make_child_df(spark, "domain_names", []),
        samples.make_df(spark, "countries", [("US", "Usaria")]),
    )
    assert [
        row.predicted_country for row in result_df.orderBy("record_id").collect()
    ] == predicted


def test_interest_model_recovers_synthetic_topics_and_predicts_held_out_services(spark):
    rng = random.Random(6)
    domains_by_topic = {
        topic: [f"{topic}{index}.test" for index in range(12)] for topic in "abc"
    }
    service_rows = [(9000, "https://rare.test/")]
    held_out = {}
    service_rows += [
        (record_id, "https://niche.test/") for record_id in (0, 3, 6, 9001)
    ]
    for record_id in range(2400):
        held_out[record_id], *training_domains = rng.sample(
            domains_by_topic["abc"[record_id % 3]], 6
        )
        service_rows += [
            (record_id, f"https://{domain}/") for domain in training_domains
        ]

    model = interests.fit_interest_model(
        samples.make_child_df(spark, "services", service_rows), themes=3
    )
    dominant_topics = dict(
        model.profiles.groupBy("record_id").agg(max_by("theme", "weight")).collect()
    )

    topic_domain_probs = {
        (row.theme, row.base_domain): row.probability for row in model.themes.collect()
    }
    weight_sums = Counter()
    held_out_probs = Counter()
    labels = set()
    for record_id, topic_id, label, weight in model.profiles.collect():
        weight_sums[record_id] += weight
        held_out_probs[record_id] += weight * topic_domain_probs.get(
            (topic_id, held_out.get(record_id)), 0
        )
        labels.add(frozenset(domain[0] for domain in label.split("/")))
    assert weight_sums == pytest.approx(dict.fromkeys([*held_out, 9000, 9001], 1.0))
    assert dominant_topics[9001] == dominant_topics[0]
    assert labels == {frozenset(topic) for topic in domains_by_topic}
    assert np.mean([held_out_probs[record_id] for record_id in held_out]) > 2 * (1 / 36)


def test_only_devices_with_a_service_are_profiled(spark):
    services_df = samples.make_child_df(
        spark, "services", [(1, "a.test"), (None, "b.test"), (2, "")]
    )
    model = interests.fit_interest_model(services_df, themes=1, passes=1)
    assert collect_rows(model.profiles) == [(1, 0, "a.test", 1)]
    assert (
        collect_rows(
            interests.fit_interest_model(services_df.limit(0), passes=1).profiles
        )
        == []
    )


def test_interest_model_counts_all_links_when_devices_are_split(
    spark, folders, without_broadcasts
):
    services_df = TableFolder(spark, folders["tiny"])["services"]
    baskets = ReferenceModel.of_folder(folders["tiny"]).baskets()
    record_counts = Counter(domain for basket in baskets.values() for domain in basket)
    model = interests.fit_interest_model(services_df, themes=1, passes=1, task_links=64)
    smoothed_total = record_counts.total() + 0.2 * len(record_counts)
    assert_same_rows(
        model.themes,
        [
            (0, domain, (record_counts[domain] + 0.2) / smoothed_total)
            for domain in record_counts
        ],
    )
    assert_same_rows(
        model.profiles.select("record_id", "weight"),
        [(record_id, 1.0) for record_id in baskets],
    )


def test_interest_model_iterations_do_not_reshuffle_links(spark):
    services_df = workload.generate_services(spark, 60_000)
    shuffle_bytes = workload.measure_shuffle_bytes(
        spark, lambda: interests.fit_interest_model(services_df)
    )
    assert 0 < shuffle_bytes < 80 * 60_000
