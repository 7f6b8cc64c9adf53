from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from credlens.llm import linking
from credlens.llm.divide_skip import divide_skip
from credlens.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from credlens.llm.linking import find_spanning_links
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    compute_component_min_ids,
    table,
)
from tests.support.comparison import assert_same_rows


def build_shingle_sets_and_edges(rows, threshold_pct=75, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * len(left & right)
        >= threshold_pct * (len(left) + len(right) - len(left & right))
    ]
    return shingle_sets, edges


def compute_reference_clusters(rows, threshold_pct=75, shingle_size=5):
    shingle_sets, edges = build_shingle_sets_and_edges(
        rows, threshold_pct, shingle_size
    )
    ids = [doc_id for doc_id, _ in rows]
    return zip(ids, map(len, shingle_sets), compute_component_min_ids(ids, edges))


def make_adversarial_corpus():
    """Generate duplicates, borderline near-duplicates, a sliding-window chain and shared boilerplate."""
    rng = Random(1)
    base_words = generate_text(1, 70).split()
    chain_words = generate_text(2, 300).split()
    texts = [generate_text(3, 30)] * 40 + [
        " ".join(chain_words[n : n + 60]) for n in range(0, 240, 8)
    ]
    for _ in range(120):
        words = list(base_words)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(0, 70, 6)] = rng.choice("xyz")
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(4, 40)} {generate_text(100 + n, n // 2)}" for n in range(8, 60)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "i j k l m n",
        "i j k l m n o",
        "p q",
        "p q r",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 25)).map(sorted), st.integers(1, 40)),
        max_size=12,
    ),
    st.integers(1, 150),
    st.integers(0, 8),
)
def test_divide_skip_finds_ids_meeting_weight_threshold(
    posting_lists, threshold, min_id
):
    weights = Counter()
    for ids, weight in posting_lists:
        weights.update(dict.fromkeys(ids, weight))
    actual = divide_skip(
        posting_lists, threshold, range(min_id, 22), lambda n: threshold + n % 3
    )
    assert list(actual) == [
        n for n in range(min_id, 22) if weights[n] >= threshold + n % 3
    ]


class GraphSearch:
    def __init__(self, size, linked):
        self.size = size
        self.linked = linked
        self.steps = 0

    def matches(self, query, is_candidate):
        for row in range(self.size):
            self.steps += 1
            if is_candidate(row) and self.linked(query, row):
                yield row


@settings(deadline=None, database=None, max_examples=300)
@given(st.sets(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=25))
def test_skipping_largest_cluster_preserves_connected_components(edges):
    search = GraphSearch(16, lambda a, b: (a, b) in edges or (b, a) in edges)
    spanning_edges = find_spanning_links(range(16), search)
    assert compute_component_min_ids(
        range(16), spanning_edges
    ) == compute_component_min_ids(range(16), edges)


def test_links_duplicate_group_in_linear_time():
    search = GraphSearch(3000, lambda a, b: True)
    assert len(list(find_spanning_links(range(3000), search))) == 2999
    assert search.steps < 2 * 3000


def test_clusters_match_brute_force(spark):
    rows = make_adversarial_corpus() + make_edge_case_documents()
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows)), compute_reference_clusters(rows)
    )


def test_sharded_postings_relays_and_split_groups_preserve_clusters(
    spark, without_broadcasts, relays
):
    rows = make_adversarial_corpus()
    result = cluster_by_jaccard(
        table(spark, rows), shard_postings=300, block_postings=1500
    )
    assert_same_rows(result, compute_reference_clusters(rows))


def test_large_duplicate_groups_are_compared_via_representatives(spark, monkeypatch):
    row_counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(contents, find_links, order, rows, tile):
        row_counts.append(rows.count())
        return original_link_tiles(contents, find_links, order, rows, tile)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    # The texts overlap enough to be a candidate pair, but fall below the Jaccard threshold.
    texts = [
        f"{generate_text(1, 80)} {generate_text(2, 8)}",
        f"{generate_text(1, 80)} {generate_text(3, 24)}",
    ]
    rows = list(enumerate(texts * 2000))
    result = cluster_by_jaccard(table(spark, rows), block_postings=20_000)
    assert_same_rows(result, [(n, (84, 100)[n % 2], n % 2) for n, _ in rows])
    assert row_counts[1:] == [3]


def test_returns_all_pairs_of_similar_distinct_sets_and_one_pair_per_duplicate(spark):
    rows = make_adversarial_corpus()
    shingle_sets, edges = build_shingle_sets_and_edges(rows)
    first_index = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (rows[a][0], rows[b][0], first_index[b] == a)
        for a, b in edges
        if first_index[a] == a and first_index[b] in (a, b)
    ]
    assert_same_rows(
        find_jaccard_pairs(table(spark, rows), block_postings=3000), expected
    )


def test_supports_custom_threshold_and_shingle_size(spark):
    rows = [(n, generate_text(n, 3 + n % 25, vocabulary=5)) for n in range(150)]
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows), 0.62, 2),
        compute_reference_clusters(rows, 62, 2),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_documents()
    deduplicated = drop_near_duplicates(table(spark, rows))
    assert_same_rows(
        deduplicated,
        table(spark, [rows[n] for n in (0, 1, 2, 3, 5, 6, 7, 9, 10, 12, 13, 14)]),
    )


def test_empty_input_returns_no_clusters_and_invalid_threshold_raises(spark):
    assert cluster_by_jaccard(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(table(spark, []), threshold=0)
