from collections import Counter
from random import Random

import pytest

from credlens.llm.cuckoo import CuckooFilter, ShardedFilter
from credlens.llm.line_dedup import LineIndex, drop_frequent_lines
from tests.llm.support import make_edge_case_documents, table
from tests.support.comparison import assert_same_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def stripped(rows, indexed_rows, min_documents):
    def normalize(line):
        return line.encode().lower().strip()

    doc_counts = Counter(
        k
        for _, text in indexed_rows
        for k in set(map(normalize, (text or "").split("\n")))
        if k
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def make_docs_with_shared_lines(ids):
    return [
        (n, "\n".join(f"line {Random(n * 9 + k).randrange(90)}" for k in range(9)))
        for n in ids
    ]


def test_cuckoo_filter_membership_false_positive_rate_and_deletion():
    keys = [Random(n).randbytes(16) for n in range(23_000)]
    inserted_keys = keys[:3600]
    absent_keys = keys[3600:]
    shard = CuckooFilter(1024)
    assert shard.insert(inserted_keys)
    assert (
        shard.contains(inserted_keys).all() and shard.contains(absent_keys).sum() < 10
    )
    shard.delete(inserted_keys[:1800])
    assert (
        shard.contains(inserted_keys[1800:]).all()
        and shard.contains(inserted_keys[:1800]).sum() < 3
    )
    assert not shard.insert(absent_keys)


def test_drops_only_frequent_lines_from_edge_case_documents(spark):
    rows = make_edge_case_documents() + [
        (20, " Shared\t\r\nown\n\nshared"),
        (21, "SHARED"),
        (22, "É\n shared\nonce\nonce\nonce"),
        (23, "é\n" + "shared\n" * 20_000),
    ]
    result = drop_frequent_lines(table(spark, rows), min_documents=2)
    assert_same_rows(
        result.select(*COLUMNS, "key"), [(*r, "extra") for r in stripped(rows, rows, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(table(spark, [])).isEmpty()


def test_deleting_documents_from_index_updates_frequent_lines(
    spark, without_broadcasts, tmp_path
):
    initial_rows = make_docs_with_shared_lines(range(12))
    new_rows = make_docs_with_shared_lines(range(12, 40))
    index = LineIndex.build(
        table(spark, initial_rows), min_documents=3, shard_buckets=8
    )
    after_insert = index.insert(table(spark, new_rows))
    assert after_insert.frequent.n_shards > max(1, index.frequent.n_shards)
    after_insert.save(tmp_path / "index")

    to_delete = table(spark, [(n, "") for n in [*range(20, 40), 20, 999, None]])
    after_delete = LineIndex.load(spark, tmp_path / "index").delete(to_delete)
    assert after_delete.frequent.n_shards == after_insert.frequent.n_shards
    for snapshot, indexed_rows in (
        (after_insert, initial_rows + new_rows),
        (after_delete, initial_rows + new_rows[:8]),
    ):
        assert_same_rows(
            snapshot.strip(table(spark, initial_rows)).select(*COLUMNS),
            stripped(initial_rows, indexed_rows, 3),
        )
    remaining_keys = after_delete.frequent.probe(after_insert.counts.select("key"))
    assert_same_rows(
        remaining_keys, after_delete.counts.filter("n_documents >= 3").select("key")
    )


def test_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(ShardedFilter, "probe", lambda self, rows: rows)
    rows = make_docs_with_shared_lines(range(12))
    assert_same_rows(
        drop_frequent_lines(table(spark, rows), 3).select(*COLUMNS),
        stripped(rows, rows, 3),
    )


def test_min_documents_must_be_positive(spark):
    with pytest.raises(ValueError, match="min_documents"):
        LineIndex.build(table(spark, []), min_documents=0)
