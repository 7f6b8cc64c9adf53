from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import col, lit

from credlens.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.comparison import assert_same_rows

SCHEMA = "doc_id long, text string, good boolean, common boolean"


def extract_ngrams(text, order):
    """Return the text's n-grams and token count, using None as the boundary token."""
    words = (text or "").encode().lower().split()
    tokens = [None] * (order - 1) + words + [None] * max(order - 1, 1)
    return [tuple(tokens[n - order : n]) for n in range(order, len(tokens) + 1)], len(
        words
    ) + 1


def count_ngrams(texts, order):
    ngram_counts = Counter(
        ngram[-n:]
        for text in texts
        for ngram in extract_ngrams(text, order)[0]
        for n in range(1, order + 1)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    return ngram_counts, context_counts


def compute_reference_losses(rows, weights):
    order = len(weights)
    vocab_size = len(count_ngrams([row[1] for row in rows if any(row[2:])], 1)[0])
    models = [
        count_ngrams([row[1] for row in rows if row[flag_index]], order)
        for flag_index in (2, 3)
    ]
    for doc_id, text, *memberships in rows:
        (doc_ngrams, n_tokens), losses = extract_ngrams(text, order), []
        for (ngram_counts, context_counts), in_corpus in zip(models, memberships):
            doc_ngram_counts, doc_context_counts = count_ngrams(
                [text] if in_corpus else [], order
            )
            bits = 0
            for full_ngram in doc_ngrams[:n_tokens]:
                prob = 1 / (vocab_size + 1)
                for n, weight in enumerate(weights, 1):
                    ngram = full_ngram[-n:]
                    if (
                        context_count := context_counts[ngram[:-1]]
                        - doc_context_counts[ngram[:-1]]
                    ):
                        mle_prob = (
                            ngram_counts[ngram] - doc_ngram_counts[ngram]
                        ) / context_count
                        prob = weight * mle_prob + (1 - weight) * prob
                bits -= log2(prob)
            losses.append(bits / n_tokens)
        yield doc_id, n_tokens, *losses, losses[0] - losses[1]


def assert_losses_match_reference(spark, weights):
    rows = [(*row, None, True) for row in make_edge_case_documents()]
    rows += [
        (n, generate_text(n, n % 40, 6 if n % 3 else 30), n % 3 == 1, n % 5 > 0)
        for n in range(20, 120)
    ]
    scores_df = cross_entropy_difference(
        table(spark, rows, SCHEMA),
        col("good"),
        col("common"),
        weights,
        block_bytes=3000,
    )
    actual, expected = (
        sorted(result, key=lambda row: row[2])
        for result in (scores_df.collect(), compute_reference_losses(rows, weights))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("weights", [(0.9,), (0.95, 0.5), (0.9, 0.6, 0.3)])
def test_losses_match_reference(spark, weights):
    assert_losses_match_reference(spark, weights)


def test_losses_match_reference_with_relays(spark, relays):
    assert_losses_match_reference(spark, (0.95, 0.5))


def test_held_out_texts_with_target_word_order_score_lower(spark):
    ascending, descending = (
        [
            " ".join(str(step * word % 11) for word in range(n, n + 20))
            for n in range(30)
        ]
        for step in (1, -1)
    )
    rows = [(n, text, n < 15, True) for n, text in enumerate(ascending + descending)]
    result_df = cross_entropy_difference(table(spark, rows, SCHEMA), col("good"))
    scores = [row.score for row in result_df.orderBy("doc_id").collect()]
    assert max(scores[15:30]) < 0 < min(scores[30:])


def test_handles_empty_input_and_empty_target(spark):
    assert cross_entropy_difference(table(spark, []), lit(True)).isEmpty()
    result_df = cross_entropy_difference(table(spark, [(1, "a b")]), lit(False))
    assert_same_rows(result_df, [(1, 3, 2.0, 2.0, 0.0)])
