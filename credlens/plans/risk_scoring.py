"""Fit the weak-password risk model on the warehouse cohort."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from credlens.models.weak_risk import fit_risk_model
from credlens.operators.cohorts import in_cohort
from credlens.plans.derived import current_facts
from credlens.settings import STUDY_PERIOD, WEAK_THRESHOLD, Period
from credlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

COEFFICIENTS = "weak_risk_coefficients"


def score_weak_password_risk(
    warehouse: Warehouse, period: Period = STUDY_PERIOD, threshold: int = WEAK_THRESHOLD
) -> DataFrame:
    """Fit the model, save its intercept and coefficients, and return per-record probabilities."""
    txn = warehouse.begin()
    cohort_df = current_facts(txn, threshold, partial(in_cohort, period=period))
    model = fit_risk_model(cohort_df)
    txn.replace({COEFFICIENTS: model.coefficients()})
    txn.commit()
    logger.info(
        "intercept and size coefficients: %s; all are in %s",
        model.weights,
        COEFFICIENTS,
    )
    return model.predict(cohort_df)
