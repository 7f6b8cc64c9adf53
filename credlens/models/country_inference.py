"""Infer a record's country from its keyboard layout, IP address and domains.

The model is naive Bayes over (signal, country) counts, kept in Spark tables so they can be any
size. To prevent label leakage, a record's own label is subtracted from every count used to score
it (leave-one-out), and its smoothing is estimated on the other of two folds.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    exp,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    substring_index,
    trim,
    try_divide,
    upper,
    xxhash64,
)

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize
from credlens.execution.sizing import spread
from credlens.functions.addresses import extract_ip_prefix
from credlens.functions.hosts import HOST_PREFIXES, strip_prefix
from credlens.functions.text import normalized
from credlens.operators.cleaning import clean_identifiers
from credlens.operators.cohorts import join_child_rows


@dataclass(frozen=True)
class _SignalType:
    """Scoring parameters for one signal type.

    A ``weight`` below 1 discounts correlated signals. A signal contributes to a country's score only
    if its count exceeds ``floor`` times the count expected by chance, which keeps the model sparse.
    """

    weight: float
    floor: float


_KEYBOARD = _SignalType(weight=0.7, floor=0.25)
_LANGUAGE = _SignalType(weight=0.3, floor=0.25)
_ADDRESS = _SignalType(weight=1.0, floor=0.25)
_DOMAIN = _SignalType(weight=0.5, floor=2.0)
_SIGNAL_TYPES = (_KEYBOARD, _LANGUAGE, _ADDRESS, _DOMAIN)

# A country must also exceed this share of a signal's labelled records. Otherwise every popular
# domain would fan out to a weak evidence row for most countries on each record that has it.
MIN_SHARE = 0.04

_FOLDS = (0, 1)

# Bounds on the chance-corrected country agreement between records that share a signal.
_MIN_AGREEMENT = 1e-6
_MAX_AGREEMENT = 0.5


def infer_missing_country(
    records: DataFrame,
    domain_names: DataFrame,
    countries: DataFrame,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return ``known_country``, ``predicted_country`` and ``confidence`` for every record.

    A signal contributes only to countries with more than ``min_share`` of its labelled records.
    This limits the candidate countries per signal; 0 disables the limit.
    """
    country_codes = countries.select("alpha_2", col("alpha_2").alias("known_country"))
    with_code = records.withColumn("alpha_2", upper(trim("country")))
    labelled = skew_aware_join(with_code, country_codes, "alpha_2", "left").withColumn(
        "record_id", col("id")
    )
    labels = labelled.select("record_id", "known_country")

    # Safe to collect: at most two rows per known alpha-2 code.
    fold_counts = [Counter() for _ in _FOLDS]
    for fold, country, count in (
        labels.dropna().groupBy(_assign_fold(), "known_country").count().collect()
    ):
        fold_counts[fold][country] = count
    country_counts = sum(fold_counts, Counter())
    if not country_counts:
        defaults = {"predicted_country": col("known_country"), "confidence": lit(0.0)}
        return labels.withColumns(defaults)

    signals = materialize(_extract_signals(labelled, domain_names), "country-signals")
    model = materialize(
        _count_signals(signals, country_counts, min_share), "country-model"
    )
    informative_signals = model.filter(size("entries") > 0).select(
        "signal", "holders", "entries"
    )
    matched = skew_aware_join(signals, informative_signals, "signal")
    evidence = _compute_signal_log_odds(
        matched,
        country_counts.total(),
        _estimate_smoothing(model, fold_counts),
        min_share,
    )
    all_evidence = evidence.unionByName(_predict_from_prior(labels, country_counts))
    # Partition by record so the per-country sums, the argmax and the final join share one shuffle.
    n_signals = signals.count()
    predictions = _predict_top_country(spread(all_evidence, n_signals, "record_id"))
    labels = spread(labels, n_signals, "record_id")
    return labels.join(predictions, "record_id", "left").fillna(0.0, "confidence")


def _assign_fold() -> Column:
    return pmod(xxhash64("record_id"), lit(len(_FOLDS))).cast("int")


def _lookup_by_signal_type(values: list) -> Column:
    return get(lit(values), "kind")


def _build_signal(signal_type: _SignalType, value: Column) -> Column:
    index = lit(_SIGNAL_TYPES.index(signal_type))
    return struct(
        xxhash64(index, value.isNull(), value).alias("signal"), index.alias("kind")
    )


def _extract_signals(labelled: DataFrame, domain_names: DataFrame) -> DataFrame:
    """Return one row per distinct (record, signal) pair, with the record's label."""
    keyboard = col("keyboard")
    device_signals = array(
        _build_signal(_KEYBOARD, keyboard),
        _build_signal(_LANGUAGE, substring_index(normalized(keyboard), " ", 1)),
        _build_signal(_ADDRESS, extract_ip_prefix(trim("device_ip_addr"))),
    )
    domain_signal = _build_signal(
        _DOMAIN, strip_prefix(col("domain"), HOST_PREFIXES)
    ).alias("site")

    def extract_domain_signals(df: DataFrame) -> DataFrame:
        return clean_identifiers(df, "domain", "domain").select(
            "id", "record_id", domain_signal
        )

    label_cols = ("record_id", "known_country")
    domain_signals = join_child_rows(
        labelled, domain_names, extract_domain_signals, "known_country"
    ).select(*label_cols, "site.*")
    return labelled.select(*label_cols, inline(device_signals)).unionByName(
        domain_signals.distinct()
    )


def _count_signals(
    signals: DataFrame, country_counts: Counter, min_share: float
) -> DataFrame:
    """Aggregate each signal's labelled record count (``holders``), its candidate countries, and
    per-fold counts of records and of ordered record pairs with the same country."""
    country_count = map_from_arrays(
        lit(list(country_counts)), lit(list(country_counts.values()))
    )[col("country")]
    min_lift = _lookup_by_signal_type(
        [signal_type.floor for signal_type in _SIGNAL_TYPES]
    )

    def may_exceed_threshold(entry: Column) -> Column:
        # Use the lowest threshold possible after leaving out any one record.
        share = greatest(
            min_lift * (entry["size"] - 1) / country_counts.total(), lit(min_share)
        )
        return entry["count"] > share * (col("holders") - 1)

    def aggregate_fold(fold: int) -> Column:
        count = col(f"in_half_{fold}").cast("double")
        return struct(
            F.sum(count).alias("holders"), F.sum(count * (count - 1)).alias("agreeing")
        )

    # collect_list is bounded: each signal has at most one entry per country.
    return (
        signals.filter(col("known_country").isNotNull())
        .groupBy("signal", "kind", col("known_country").alias("country"))
        .agg(
            F.count("*").alias("count"),
            *(
                count_if(_assign_fold() == fold).alias(f"in_half_{fold}")
                for fold in _FOLDS
            ),
        )
        .groupBy("signal", "kind")
        .agg(
            F.sum("count").alias("holders"),
            collect_list(struct("country", "count", country_count.alias("size"))).alias(
                "entries"
            ),
            array(*map(aggregate_fold, _FOLDS)).alias("halves"),
        )
        .withColumn("entries", F.filter("entries", may_exceed_threshold))
    )


def _estimate_smoothing(model: DataFrame, fold_counts: list[Counter]) -> Column:
    """Estimate the pseudocount that smooths a signal's counts toward the country prior.

    This is the method-of-moments estimate of a Dirichlet prior: the less often records with the
    same signal share a country beyond chance, the stronger the smoothing. An uninformative signal
    type therefore contributes almost nothing.
    """
    observed = (
        model.select("kind", posexplode("halves").alias("half", "totals"))
        .select("kind", "half", "totals.*")
        .filter(col("holders") > 1)
        .groupBy("kind", "half")
        .agg(F.sum(col("agreeing") / (col("holders") - 1)) / F.sum("holders"))
    )
    agreement = [[_MAX_AGREEMENT for _ in _FOLDS] for _ in _SIGNAL_TYPES]
    for type_index, fold, observed_rate in observed.collect():
        total = fold_counts[fold].total()
        chance_rate = sum(n * (n - 1) for n in fold_counts[fold].values()) / (
            total * (total - 1)
        )
        if chance_rate < 1:
            kappa = (observed_rate - chance_rate) / (1 - chance_rate)
            agreement[type_index][fold] = min(
                max(kappa, _MIN_AGREEMENT), _MAX_AGREEMENT
            )
    return 1 / get(_lookup_by_signal_type(agreement), 1 - _assign_fold()) - 1


def _exclude_own_label(count: Column) -> Column:
    return count - col("country").eqNullSafe(col("known_country")).cast("int")


def _exclude_own_record(count: Column) -> Column:
    return count - col("known_country").isNotNull().cast("int")


def _leave_one_out_prior(total: int) -> Column:
    return try_divide(_exclude_own_label(col("size")), _exclude_own_record(lit(total)))


def _compute_signal_log_odds(
    matched: DataFrame, total: int, smoothing: Column, min_share: float
) -> DataFrame:
    """Compute the log-odds that each of a record's signals adds to each candidate country."""
    count = _exclude_own_label(col("count"))
    signal_total = _exclude_own_record(col("holders"))
    min_count = (
        _lookup_by_signal_type([signal_type.floor for signal_type in _SIGNAL_TYPES])
        * signal_total
        * col("prior")
    )
    pseudocount = col("smoothing") * col("prior")
    evidence = _lookup_by_signal_type(
        [signal_type.weight for signal_type in _SIGNAL_TYPES]
    ) * log((count + pseudocount) / (min_count + pseudocount))
    return (
        matched.withColumn("smoothing", smoothing)
        .select("*", inline("entries"))
        .withColumn("prior", _leave_one_out_prior(total))
        .filter(count > greatest(min_count, min_share * signal_total))
        .select("record_id", "country", "prior", evidence.alias("evidence"))
    )


def _predict_from_prior(labels: DataFrame, country_counts: Counter) -> DataFrame:
    """Return the top two countries as fallbacks; one has the highest leave-one-out prior."""
    top_countries = sorted(
        country_counts, key=lambda country: (-country_counts[country], country)
    )[:2]
    candidates = (
        struct(
            lit(country).alias("country"),
            lit(country_counts[country]).cast("long").alias("size"),
        )
        for country in top_countries
    )
    return (
        labels.select("*", inline(array(*candidates)))
        .withColumn("prior", _leave_one_out_prior(country_counts.total()))
        .filter(col("prior") > 0)
        .select("record_id", "country", "prior", lit(0.0).alias("evidence"))
    )


def _predict_top_country(evidence: DataFrame) -> DataFrame:
    """Return each record's most probable country and its posterior probability."""
    # Round to nine decimals so ties do not depend on floating-point summation order.
    score = F.round(log(F.max("prior")) + F.sum("evidence"), 9)
    max_score = col("best")
    scored_mass = aggregate("scores", lit(0.0), lambda acc, x: acc + exp(x - max_score))
    unscored_mass = greatest(1 - col("scored_prior"), lit(0.0)) * exp(-max_score)
    # collect_list is bounded: each record has at most one score per country.
    return (
        evidence.groupBy("record_id", "country")
        .agg(F.max("prior").alias("prior"), score.alias("score"))
        .groupBy("record_id")
        .agg(
            min_by("country", struct(-col("score"), "country")).alias(
                "predicted_country"
            ),
            F.max("score").alias("best"),
            collect_list("score").alias("scores"),
            F.sum("prior").alias("scored_prior"),
        )
        .withColumn("confidence", 1 / (scored_mass + unscored_mass))
        .select("record_id", "predicted_country", "confidence")
    )
