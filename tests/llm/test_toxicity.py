from random import Random

import numpy as np
import pyarrow as pa
import pytest

from credlens.llm.boosting import BoostedTrees, IsotonicCurve
from credlens.llm.toxicity import drop_toxic, fit_toxicity
from credlens.llm.toxicity_features import TokenizedTexts
from tests.llm.support import make_edge_case_documents, table

# Synthetic vocabulary: "blarg" is always toxic; "snork" is toxic only when it follows "you".
FILLER_WORDS = [
    a + b + c for a in "bdkmt" for b in "aeio" for c in ("l", "n", "rs", "ppa")
]
PHRASE_LABELS = {"blarg": 1, "you snork": 1, "snork": 0, "you": 0, "": 0}
LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(seed, phrase):
    words = Random(seed).choices(FILLER_WORDS, k=10 + seed % 60)
    words.insert(seed % len(words), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    phrases = Random(0).choices(list(PHRASE_LABELS), [8, 8, 3, 20, 61], k=1500)
    inflected = [
        p + FILLER_WORDS[n % 80] if p == "blarg" and n % 2 else p
        for n, p in enumerate(phrases)
    ]
    rows = [(100 + n, make_comment(n, phrase)) for n, phrase in enumerate(inflected)]
    labels = [(100 + n, PHRASE_LABELS[phrase]) for n, phrase in enumerate(phrases)]
    labels += [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (8, 0),
        (8, 0),
        (9, 0),
        (99_999, 1),
    ]
    return fit_toxicity(
        table(spark, rows + make_edge_case_documents()),
        table(spark, labels, LABELS_SCHEMA),
        1400,
    )


def test_classifies_held_out_comments_despite_obfuscation(model):
    cases = PHRASE_LABELS | {
        "BLARG!!": 1,
        "bl@rg": 1,
        "b.l.a.r.g": 1,
        "blaaaarg": 1,
        "blargs": 1,
    }
    for phrase, label in cases.items():
        scores = model.probabilities(
            pa.array([make_comment(n, phrase) for n in range(5000, 5040)])
        )
        assert np.mean((scores.to_numpy() >= 0.5) == label) >= 0.9, phrase


def test_drop_toxic_keeps_edge_case_documents_and_does_not_truncate_long_text(
    spark, model
):
    non_toxic = table(spark, make_edge_case_documents())
    documents = table(
        spark, [*make_edge_case_documents(), (50, "ben " * 50_000 + "blarg " * 2000)]
    )
    assert drop_toxic(documents, model).collect() == non_toxic.collect()
    assert drop_toxic(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(4, 0), (5, 0)], 0.0), ([(4, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    constant_model = fit_toxicity(
        table(spark, make_edge_case_documents()), table(spark, labels, LABELS_SCHEMA)
    )
    assert constant_model.probabilities(pa.array(["", "blarg"])).to_pylist() == [
        score,
        score,
    ]


def test_normalizes_words_and_flags_obfuscation_but_not_plain_punctuation():
    words = TokenizedTexts(pa.array(["Sn0rk, snooork don't (well) 2024 well%%%"]))
    assert words.plain.to_pylist() == ["snork", "snork", "dont", "well", "", "well"]
    assert words.disguised.tolist() == [True, True, False, False, False, False]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], n_trees=40, depth=3)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_calibration_matches_reference_isotonic_regression():
    rng = np.random.default_rng(1)
    scores = np.sort(rng.random(60))
    labels = (rng.random(60) < scores).astype(float)
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(n, 60))
            for low in range(n + 1)
        )
        for n in range(60)
    ]
    assert IsotonicCurve.fit(scores, labels)(scores) == pytest.approx(expected)
    tied_curve = IsotonicCurve.fit(np.zeros(4), np.array([0, 0, 0, 1]))
    assert tied_curve(np.array([-9, 9])).tolist() == [0.25] * 2
