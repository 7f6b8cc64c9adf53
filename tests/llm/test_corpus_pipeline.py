from random import Random

import pytest

import corpus_pipeline
from credlens.execution.frames import create_literal_df
from credlens.execution.scratch import materialize
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.comparison import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPYRIGHT_NOTICE = "\nAll rights reserved"

# Synthetic data: "blarg" is a placeholder for a toxic word.
TOXIC_DOCS = {n: generate_text(n, 40, 50) + " blarg blarg" for n in range(100, 140)}
CLEAN_DOCS = {n: generate_text(n, 60, 50) for n in range(200, 400)}
DUPLICATE_DOCS = {500: CLEAN_DOCS[200].upper(), 501: CLEAN_DOCS[201] + " more"}


@pytest.fixture(scope="module")
def documents(spark):
    texts = (
        TOXIC_DOCS
        | {n: text + COPYRIGHT_NOTICE * (n % 2) for n, text in CLEAN_DOCS.items()}
        | DUPLICATE_DOCS
    )
    rows = [*texts.items(), *make_edge_case_documents()]
    sources = Random(0).choices(["a", "b", None], k=len(rows))
    return table(
        spark,
        [(*row, None, source, None) for row, source in zip(rows, sources)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n in TOXIC_DOCS)) for n in TOXIC_DOCS | CLEAN_DOCS]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stage_outputs_propagate_downstream(spark, documents, folder, tokenizer):
    outputs = [documents]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), name))
    assert all(output.dtypes == documents.dtypes for output in outputs[:-1])
    _, non_toxic, stripped, deduplicated, mixed, packed = (
        output.collect() for output in outputs
    )

    def get_seeded_docs(rows):
        return {row.doc_id: row.text for row in rows if row.doc_id in range(100, 600)}

    assert get_seeded_docs(non_toxic).keys() == (CLEAN_DOCS | DUPLICATE_DOCS).keys()
    assert len(non_toxic) == len(stripped) == documents.count() - len(TOXIC_DOCS)
    assert get_seeded_docs(stripped) == CLEAN_DOCS | DUPLICATE_DOCS
    assert get_seeded_docs(deduplicated) == CLEAN_DOCS
    assert all(row.n_chars == len(row.text) and row.size == "extra" for row in mixed)
    words_in, words_out = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_out == pytest.approx(words_in, abs=2) and len(mixed) > len(
        get_seeded_docs(mixed)
    )
    n_tokens = sum(len(tokenizer.encode(row.text)) + 1 for row in mixed)
    assert sum(row.length for row in packed) == n_tokens
    assert_same_rows(corpus_pipeline.run(spark, folder), packed)


def test_every_stage_handles_empty_input(spark, documents, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).isEmpty()
