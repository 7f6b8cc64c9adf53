"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicons are learned from the labels, so the model is language-agnostic. Training is
cross-fitted: each text's features come from lexicons learned without its fold, and calibration
uses out-of-fold tree margins. This prevents leakage from memorized words in both steps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, pmod, xxhash64

from credlens.execution.scratch import staged
from credlens.execution.tasks import Batches, map_batches
from credlens.llm.boosting import BoostedTrees, IsotonicCurve
from credlens.llm.columns import iter_text_chunks, make_text_udf
from credlens.llm.toxicity_features import (
    STEM_LENGTHS,
    Lexicon,
    TokenizedTexts,
    dense_features,
)

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
THRESHOLD = 0.5

_NUM_FOLDS = 10
_NUM_TREES = 40
_TREE_DEPTH = 3

# A lexicon term must meet both a minimum lift (its rate in toxic texts over its rate in clean
# texts) and a minimum log-likelihood ratio against chance, in nats. Occurrences are capped per
# text so that no single text can add a term to a lexicon.
_MIN_LIFT = 8.0
_MIN_LOG_LIKELIHOOD_RATIO = 11.0
_USES_PER_TEXT = 4

_TERM_COUNT_COLUMNS = [
    f"uses_{fold}_{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicons, trees and calibration curve. Scores depend only on the text."""

    lexicons: Sequence[Lexicon]
    trees: BoostedTrees
    calibration: IsotonicCurve

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated probability that each text is toxic."""
        return pa.array(
            self.calibration(self.trees.margins(dense_features(texts, self.lexicons)))
        )

    def score(self, text_col: Column | str = "text") -> Column:
        """Return a toxicity probability column. Null or empty text scores as having no toxic signal."""
        return make_text_udf(self.probabilities, "double")(text_col)


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on ``labels_df`` (``doc_id``, ``toxic``) and the matching documents' full text.

    At most ``max_training_rows`` labelled ids are sampled by hash, and the lexicons are limited to
    the ``max_terms`` highest-scoring terms. Labels other than 0 or 1, and labels with a null id or
    no matching document, are ignored. Conflicting labels for an id or text resolve to the maximum,
    texts are deduplicated, and each id contributes one text. With no labels, all scores are 0.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples_df = (
        documents_df.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )
    with staged(examples_df, "toxicity-examples") as staged_df:
        *out_of_fold_lexicons, lexicons = _learn_lexicons(staged_df, max_terms)
        features_df = map_batches(
            staged_df,
            partial(_extract_out_of_fold_features, out_of_fold_lexicons),
            "row array<double>",
        )
        values = features_df.toArrow()["row"].combine_chunks().flatten().to_numpy()

    matrix = values.reshape(-1, 2 + dense_features(pa.array([""]), lexicons).shape[1])
    matrix = matrix[np.lexsort(matrix.T)]
    calibration_folds = matrix[:, 0] % 2
    labels = matrix[:, 1]
    features = matrix[:, 2:]
    out_of_fold_margins = np.zeros(len(features))
    for held_out in (calibration_folds == 0, calibration_folds == 1):
        trees = BoostedTrees.fit(
            features[~held_out], labels[~held_out], _NUM_TREES, _TREE_DEPTH
        )
        out_of_fold_margins[held_out] = trees.margins(features[held_out])
    trees = BoostedTrees.fit(features, labels, _NUM_TREES, _TREE_DEPTH)
    return ToxicityModel(
        lexicons, trees, IsotonicCurve.fit(out_of_fold_margins, labels)
    )


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    return documents_df.filter(model.score() < threshold)


def _learn_lexicons(examples_df: DataFrame, max_terms: int) -> list[list[Lexicon]]:
    """Return the out-of-fold lexicons for each fold, followed by those learned from all folds."""
    class_counts = np.zeros((_NUM_FOLDS, 2))
    for fold, toxic, count in examples_df.groupBy("fold", "toxic").count().collect():
        class_counts[fold, toxic] = count
    total_clean, total_toxic = (class_counts.sum(axis=0) + 1).tolist()

    schema = "kind int, term string, " + ", ".join(
        f"{name} int" for name in _TERM_COUNT_COLUMNS
    )
    clean, toxic = (
        sum(col(name) for name in _TERM_COUNT_COLUMNS[label::2]) for label in (0, 1)
    )
    candidates = (
        map_batches(examples_df, _count_terms, schema)
        .groupBy("kind", "term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS))
        .filter(
            (toxic > _USES_PER_TEXT)
            & (toxic / total_toxic >= _MIN_LIFT / 2 * clean / total_clean)
        )
        .orderBy(desc(toxic * toxic / (toxic + clean)), "kind", "term")
        .limit(max_terms)
        .toArrow()
    )
    term_counts = np.column_stack(
        [candidates[name].to_numpy() for name in _TERM_COUNT_COLUMNS]
    ).reshape(-1, _NUM_FOLDS, 2)
    kinds = candidates["kind"].to_numpy()
    terms = candidates["term"].combine_chunks()

    def build_lexicons(fold_mask: np.ndarray) -> list[Lexicon]:
        llr = _log_likelihood_ratio(
            term_counts[:, fold_mask].sum(axis=1), class_counts[fold_mask].sum(axis=0)
        )
        term_masks = [(kinds == kind) & (llr > 0) for kind in range(len(STEM_LENGTHS))]
        return [Lexicon(terms.filter(mask), llr[mask]) for mask in term_masks]

    return [
        build_lexicons(np.arange(_NUM_FOLDS) != held_out_fold)
        for held_out_fold in range(_NUM_FOLDS + 1)
    ]


def _log_likelihood_ratio(
    term_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return each term's log-likelihood ratio from its (clean, toxic) counts.

    Terms below the minimum lift or log-likelihood ratio get 0.
    """
    priors = (class_counts + 1) / (class_counts + 1).sum()
    expected = term_counts.sum(axis=1, keepdims=True).clip(1) * priors
    llr = (term_counts * np.log(term_counts.clip(1) / expected)).sum(axis=1)
    clean_rate, toxic_rate = (term_counts / priors).T
    return np.where(
        (llr >= _MIN_LOG_LIKELIHOOD_RATIO) & (toxic_rate >= _MIN_LIFT * clean_rate),
        llr,
        0.0,
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokenized = TokenizedTexts(chunk["text"])
        column_indices = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        for kind, stem_length in enumerate(STEM_LENGTHS):
            terms = tokenized.terms(stem_length).dictionary_encode()
            n_terms = len(terms.dictionary)
            word_term_ids = (
                terms.indices.fill_null(-1).to_numpy().astype(np.int64)[tokenized.codes]
            )
            term_text_keys = np.sort(
                (word_term_ids * len(chunk) + tokenized.owners)[word_term_ids >= 0]
            )
            within_cap = np.ones(len(term_text_keys), bool)
            within_cap[_USES_PER_TEXT:] = (
                term_text_keys[_USES_PER_TEXT:] != term_text_keys[:-_USES_PER_TEXT]
            )
            term_ids, text_indices = np.divmod(term_text_keys[within_cap], len(chunk))
            counts = np.bincount(
                column_indices[text_indices] * n_terms + term_ids,
                None,
                len(_TERM_COUNT_COLUMNS) * n_terms,
            )
            yield pa.record_batch(
                {"kind": np.full(n_terms, kind, np.int32), "term": terms.dictionary}
                | dict(
                    zip(
                        _TERM_COUNT_COLUMNS,
                        counts.astype(np.int32).reshape(
                            len(_TERM_COUNT_COLUMNS), n_terms
                        ),
                    )
                )
            )


def _extract_out_of_fold_features(
    without_fold: list[list[Lexicon]], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        folds = chunk["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = chunk.filter(folds == fold)
            features = dense_features(fold_batch["text"], without_fold[fold])
            rows = np.column_stack(
                [
                    fold_batch["fold"].to_numpy(),
                    fold_batch["toxic"].to_numpy(),
                    features,
                ]
            )
            yield pa.record_batch({"row": list(rows)})
