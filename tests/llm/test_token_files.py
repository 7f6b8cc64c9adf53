import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from credlens.llm import simple8b, tokenizing
from credlens.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.comparison import assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'!aZ7é\x00\x1c\x85\xa0 　日🙂",
    "'s",
    "  ",
    "word",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    ids, sizes = encoder.encode(pa.array(texts))
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_word_cache_does_not_change_token_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    small_cache_encoder = tokenizing.TextEncoder(spark)
    for text in (generate_text(seed, 300, vocabulary=200) for seed in range(3)):
        assert (
            small_cache_encoder.encode(pa.array([text]))[0][:-1].tolist()
            == tokenizer.encode(text).ids
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = tokenizing.TextEncoder(spark, path, end_id=9).encode(
        pa.array(["Two  Words."])
    )
    expected = tokenizer.from_file(str(path)).encode(
        "Two  Words.", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids + [9]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6))
def test_simple8b_round_trips_any_bit_width(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, size, np.uint32) for bits, size in runs]
    ids = np.concatenate([np.empty(0, np.uint32), *parts])
    assert np.array_equal(simple8b.decode(*simple8b.encode(ids)), ids)


def test_selectors_and_escapes_match_documented_layout():
    words, sizes = simple8b.encode(np.array([0, 1, 2**32 - 1], np.uint32))
    assert words.tolist() == [
        13 << 60 | 2 << 20 | 1,
        15 << 60 | 2**32 - 1 - simple8b.ESCAPE_THRESHOLD,
    ]
    assert sizes.tolist() == [[1, 1]]
    words, sizes = simple8b.encode(np.full(360, simple8b.ESCAPE_THRESHOLD, np.uint32))
    assert (words >> 60).tolist() == [0, 1, 0, 1]


def test_token_files_round_trip_all_documents_in_order(
    spark, encoder, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr("credlens.llm.token_files.ENCODE_BYTES", 2000)
    rows = make_edge_case_documents() + [
        (n, generate_text(n, n)) for n in range(160, 100, -1)
    ]
    write_token_files(table(spark, rows), tmp_path, encoder, file_tokens=3000)
    assert len(list(tmp_path.glob("*.s8b"))) > 4
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "00000000-000000-lost.s8b").write_bytes(b"half a file")

    stored_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [(doc_id, tokenizer.encode(text or "").ids + [2]) for doc_id, text in rows],
    )
    largest_path = max(tmp_path.glob("*.s8b"), key=os.path.getsize)
    file = TokenFile(pa.OSFile(str(largest_path)))
    assert np.array_equal(
        file.ids(1000, 3100), file.ids(0, file.id_offsets[-1])[1000:3100]
    )
    assert largest_path.stat().st_size < 2 * file.id_offsets[-1]
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(pa.BufferReader(largest_path.read_bytes()[:-8]))
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), tmp_path, encoder)


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(table(spark, []), tmp_path, encoder)
    assert read_token_files(spark, tmp_path).isEmpty()
