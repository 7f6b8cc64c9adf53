"""Tests for the predefined queries against the provided datasets."""

import html
import re
import zlib

import numpy as np
import pytest

from credlens.llm import queries, sql
from credlens.llm.tables import read_table
from tests.llm.support import run_in_duckdb, read_parquet_rows
from tests.support.comparison import assert_same_rows


@pytest.mark.parametrize("tables", ["tiny", "odd"])
@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "similar_documents", "similar_embeddings"]
)
def test_query_matches_reference_sql(spark, folders, name, tables):
    result = getattr(queries, name)(spark, folders[tables])
    assert_same_rows(result, run_in_duckdb(sql.statement(name), folders[tables]))


def test_token_file_index_covers_entire_corpus(spark, folders, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(folders["tiny"], "documents", "doc_id", "text")
    ):
        ids = np.array(tokenizer.encode(text).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, folders["tiny"]), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, folders):
    labels = read_table(spark, folders["large"], "labels")
    scored = queries.toxicity_scores(spark, folders["large"]).join(labels, "doc_id")
    held_out = scored.where("held_out").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_page_texts_extracts_article_text(spark, folders):
    expected = []
    for page_id, url, page in read_parquet_rows(
        folders["realistic"], "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, folders["realistic"]), expected)


def test_high_quality_documents_score_closer_to_target(spark, folders):
    labels = read_table(spark, folders["realistic"], "labels")
    scored = (
        queries.quality_scores(spark, folders["realistic"])
        .join(labels, "doc_id")
        .toPandas()
    )
    medians = scored.groupby("quality").score.median()
    assert medians[1] < medians[0]
