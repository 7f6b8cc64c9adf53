"""Model the probability that a device has a weak password from its row counts and country.

The model is an L2-regularized logistic regression on ln(1 + row count) for the five child tables and
one indicator per raw country code. Rare countries make the problem so ill-conditioned that L-BFGS
needs hundreds of passes over the records; Newton's method needs about five, each a single
aggregation by country. Because each record has only one country, the country coefficients can be
eliminated in Spark, leaving six equations to solve regardless of the number of countries.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log1p,
)

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize
from credlens.operators.facts import WEAK_FLAG
from credlens.schemas import COUNT_COLUMNS

# The objective is mean log loss plus this penalty times the sum of squared coefficients.
L2_PENALTY = 0.005

_TERMS = ("intercept", *(f"ln(1 + {column})" for column in COUNT_COLUMNS))
_INDEXES = range(len(_TERMS))
_INDEX_PAIRS = list(combinations_with_replacement(_INDEXES, 2))
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RiskModel:
    """``weights`` for the intercept and five count features, plus per-country ``effects``."""

    weights: np.ndarray
    effects: DataFrame

    def coefficients(self) -> DataFrame:
        """Return ``term`` and ``coefficient`` for the intercept, count features and countries."""
        shared_terms = zip(_TERMS, self.weights.tolist(), strict=True)
        country_terms = self.effects.select(
            concat(lit("country="), "country"), "effect"
        )
        schema = "term string, coefficient double"
        return create_literal_df(self.effects.sparkSession, shared_terms, schema).union(
            country_terms
        )

    def with_log_odds(self, facts: DataFrame) -> DataFrame:
        """Add the country ``effect`` (0 for unseen countries) and each record's ``log_odds``."""
        linear_term = sum(
            value * weight
            for value, weight in zip(_feature_columns(), self.weights.tolist())
        )
        with_effect = skew_aware_join(facts, self.effects, "country", "left").fillna(
            0.0, "effect"
        )
        return with_effect.withColumn("log_odds", linear_term + col("effect"))

    def predict(self, facts: DataFrame) -> DataFrame:
        """Return each record's weak-password flag and its predicted ``probability``."""
        probability = _logistic(col("log_odds")).alias("probability")
        return self.with_log_odds(facts).select("record_id", WEAK_FLAG, probability)


def fit_risk_model(facts: DataFrame, penalty: float = L2_PENALTY) -> RiskModel:
    """Fit the model to labelled facts. Materialize ``facts`` first, as every pass scans it.

    If all labels are equal, the intercept is infinite and every probability equals that label.
    """
    n_records, n_weak = facts.agg(count("*"), count_if(WEAK_FLAG)).first()
    weights = np.zeros(len(_TERMS))
    empty_effects = create_literal_df(
        facts.sparkSession, [], "country string, effect double"
    )
    if n_weak in (0, n_records):
        weights[0] = math.inf if n_weak else -math.inf
        return RiskModel(weights, empty_effects)

    weights[0] = math.log(n_weak / (n_records - n_weak))
    ridge = 2 * penalty * n_records
    step = _newton_step(RiskModel(weights, empty_effects), facts, ridge)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if step.expected_gain <= _TOLERANCE * min(n_weak, n_records - n_weak):
            return step.take(1.0)
        next_step = _newton_step(step.take(step_size), facts, ridge)
        if next_step.loss <= step.loss:
            step, step_size = next_step, 1.0
        else:
            step_size /= 2
    raise RuntimeError(f"the risk model did not converge in {_MAX_ITERATIONS} passes")


@dataclass(frozen=True)
class _NewtonStep:
    """A Newton update for a model; ``effects`` holds each country's ``effect`` and ``shift``."""

    loss: float
    expected_gain: float
    weights: np.ndarray
    weight_shift: np.ndarray
    effects: DataFrame

    def take(self, step_size: float) -> RiskModel:
        effect = (col("effect") - step_size * col("shift")).alias("effect")
        weights = self.weights - step_size * self.weight_shift
        return RiskModel(weights, self.effects.select("country", effect))


def _feature_columns() -> list[Column]:
    return [lit(1.0), *map(log1p, COUNT_COLUMNS)]


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _aggregate_loss_derivatives(
    model: RiskModel, facts: DataFrame, ridge: float
) -> DataFrame:
    """Aggregate by country the loss, its gradient ``g<i>`` and Hessian ``h<i><j>`` for the shared
    terms, and its first (``pull``) and second (``stiffness``) derivatives for the country effect.
    """
    log_odds = col("log_odds")
    label = col(WEAK_FLAG).cast("double")
    loss = (
        greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds))) - label * log_odds
    )
    scored = model.with_log_odds(facts).select(
        "country",
        "effect",
        loss.alias("loss"),
        label.alias("y"),
        _logistic(log_odds).alias("p"),
        *(value.alias(f"x{i}") for i, value in enumerate(_feature_columns())),
    )
    sums = scored.groupBy("country", "effect").agg(
        (F.sum("loss") + ridge / 2 * col("effect") ** 2).alias("loss"),
        *(expr(f"sum((p - y) * x{i}) AS g{i}") for i in _INDEXES),
        *(expr(f"sum(p * (1 - p) * x{i} * x{j}) AS h{i}{j}") for i, j in _INDEX_PAIRS),
    )
    effect_derivatives = {
        "pull": col("g0") + ridge * col("effect"),
        "stiffness": col("h00") + ridge,
    }
    return materialize(sums.withColumns(effect_derivatives), "risk-model-sums")


def _newton_step(model: RiskModel, facts: DataFrame, ridge: float) -> _NewtonStep:
    country_stats = _aggregate_loss_derivatives(model, facts, ridge)
    # Eliminate the country effects using the Schur complement of their diagonal block.
    gradient_sql = ", ".join(f"sum(g{i} - h0{i} * pull / stiffness)" for i in _INDEXES)
    hessian_sql = ", ".join(
        f"sum(h{i}{j} - h0{i} * h0{j} / stiffness)" for i, j in _INDEX_PAIRS
    )
    reduced = country_stats.selectExpr(
        "sum(loss) AS loss",
        "sum(pull * pull / stiffness) AS country_gain",
        f"array({gradient_sql}) AS gradient",
        f"array({hessian_sql}) AS hessian",
    ).first()

    penalties = np.array([0.0] + [ridge] * len(COUNT_COLUMNS))
    gradient = np.array(reduced.gradient) + penalties * model.weights
    hessian = np.zeros((len(_TERMS), len(_TERMS)))
    for (i, j), value in zip(_INDEX_PAIRS, reduced.hessian, strict=True):
        hessian[i, j] = hessian[j, i] = value
    delta = np.linalg.solve(hessian + np.diag(penalties), gradient)

    cross_term = sum(col(f"h0{i}") * value for i, value in enumerate(delta.tolist()))
    return _NewtonStep(
        loss=reduced.loss + penalties @ model.weights**2 / 2,
        expected_gain=(gradient @ delta + reduced.country_gain) / 2,
        weights=model.weights,
        weight_shift=delta,
        effects=country_stats.withColumn(
            "shift", (col("pull") - cross_term) / col("stiffness")
        ),
    )
