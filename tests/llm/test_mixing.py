import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from credlens.llm import mixing
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.comparison import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 8 + ["B", "a", "é", "😀", "￿", None]
ROWS = [(*row, "odd") for row in make_edge_case_documents()] + [
    (30, "tiny source", ""),
    (31, None, "empty"),
]
ROWS += [
    (n, generate_text(n, n % 90).replace(" w1", "\nw1"), SOURCES[n % 14])
    for n in range(100, 400)
]


def split_words(text):
    return (text or "").encode().split()


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def mixed(documents, **options):
    sizes = mixing.compute_document_sizes(documents)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    )
    return mixing.plan_mix(sizes, targets, block_words=16, shard_blocks=64, **options)


@pytest.fixture(scope="module")
def mix(spark):
    return mixed(table(spark, ROWS, SCHEMA))


def test_sources_meet_targets_within_document_repeat_limit(mix):
    targets = compute_redistributed_targets(ROWS)
    sampled_words = Counter()
    rows = mix.taken_words().collect()
    assert_same_rows(
        [row[:2] for row in rows], [(n, len(split_words(text))) for n, text, _ in ROWS]
    )
    for row in rows:
        epochs = row.target / max(row.source_size, 1)
        assert row.target == pytest.approx(targets[row.source])
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5001)


def test_shards_are_full_and_source_counts_have_binomial_variance(mix):
    slots = mix.spans.groupBy("shard", "slot", "source").agg(F.sum("n_words")).collect()
    assert sorted(64 * shard + slot for shard, slot, *_ in slots) == list(
        range(len(slots))
    )
    assert sum(n_words != 16 for *_, n_words in slots) <= 3 * len(set(SOURCES)) + 6
    source_slots = Counter(shard for shard, _, source, _ in slots if source == "odd")
    share = source_slots.total() / len(slots)
    counts = [source_slots[shard] for shard in range(len(slots) // 64)]
    assert 0.5 < np.var(counts) / (64 * share * (1 - share)) < 1.7


def test_mix_is_deterministic_across_row_order_and_query_plan(
    spark, mix, without_broadcasts
):
    rerun = mixed(table(spark, ROWS[::-1], SCHEMA).repartition(5))
    columns = ("shard", "slot", "offset", "doc_id", "first_word", "n_words")
    assert_same_rows(rerun.spans.select(*columns), mix.spans.select(*columns))


def test_mixed_corpus_contains_sampled_words_and_uses_no_python_udfs(spark, mix):
    documents = table(spark, ROWS, SCHEMA)
    corpus = mix.documents(documents)
    assert corpus.columns == documents.columns
    assert not re.search(
        "Python|Arrow|Pandas", corpus._jdf.queryExecution().executedPlan().toString()
    )
    originals = defaultdict(list)
    sampled_words = Counter()
    for doc_id, text, _ in ROWS:
        originals[doc_id].append(Counter(split_words(text)))
    for row in corpus.collect():
        assert any(
            Counter(split_words(row.text)) <= original
            for original in originals[row.doc_id]
        )
        sampled_words[row.doc_id] += len(split_words(row.text))
    assert sampled_words == Counter(
        dict(mix.taken_words().groupBy("doc_id").sum("taken").collect())
    )


def test_permute_index_is_a_permutation_for_each_size(spark):
    indexes = (
        spark.range(1, 60)
        .toDF("size")
        .withColumn("index", expr("explode(sequence(0, size - 1))"))
    )
    permutations = defaultdict(list)
    permuted_index = mixing.permute_index(col("index"), col("size"), lit(3))
    for size, _, position in sorted(indexes.select("*", permuted_index).collect()):
        permutations[size].append(position)
    assert all(
        sorted(positions) == list(range(size))
        for size, positions in permutations.items()
    )
    assert abs(np.corrcoef(permutations[59], range(59))[0, 1]) < 0.4


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_corpus_samples_no_words(spark, rows):
    result = mixed(table(spark, rows, SCHEMA)).taken_words()
    assert_same_rows(
        result, [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )
