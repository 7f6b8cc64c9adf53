"""Streaming alerts, appended exactly once in the same commit as the batch that triggers them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count
from pyspark.sql.streaming import StreamingQuery

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join, filter_new_rows
from credlens.execution.ranking import top_n_per_group
from credlens.execution.scratch import staged
from credlens.operators.cleaning import clean_passwords
from credlens.operators.file_parsing import valid_files, parse_files
from credlens.operators.watchlist import email_alerts
from credlens.settings import WEAK_THRESHOLD
from credlens.sources.warehouse import Transaction, Warehouse
from credlens.streaming.runner import start_stream

WEAK_PASSWORD_ALERTS = "weak_password_alerts"
WATCHLIST_ALERTS = "watchlist_alerts"


def start_weak_password_alerts(
    passwords: DataFrame,
    warehouse: Warehouse,
    threshold: int = WEAK_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Emit an alert for the row at which a password token's count first exceeds ``threshold``.

    Batches must arrive in ascending id order; order within a batch does not matter. A per-token
    stateful function would send every row of the most frequent token to a single task. To avoid
    that skew, state is a running count, and each batch unions its rows with its weak-token totals.
    """
    tokens_df = clean_passwords(passwords)
    totals_df = tokens_df.groupBy("password").agg(count("*").alias("total"))
    combined_df = union_by_name([tokens_df, totals_df.filter(col("total") > threshold)])
    table_schemas = {
        WEAK_PASSWORD_ALERTS: "password string, trigger_id long, trigger_record_id long"
    }
    write_batch = partial(_write_weak_password_alerts, threshold)
    return start_stream(
        WEAK_PASSWORD_ALERTS, combined_df, warehouse, write_batch, every, table_schemas
    )


def _write_weak_password_alerts(
    threshold: int, change: Transaction, batch: DataFrame
) -> None:
    """Append alerts, ranking rows only for tokens that cross the threshold in this batch."""
    with staged(batch, "arrived-tokens") as combined_df:
        previous_count = F.max("total") - count("id")
        crossings_df = (
            combined_df.groupBy("password")
            .agg((threshold + 1 - previous_count).alias("trigger_position"))
            .filter(col("trigger_position") > 0)
        )
        with staged(crossings_df, "crossing-tokens") as triggers_df:
            candidates_df = skew_aware_join(
                combined_df.filter(col("id").isNotNull()), triggers_df, "password"
            )
            alerts_df = (
                top_n_per_group(
                    candidates_df, "password", [asc("id")], threshold + 1, unique="id"
                )
                .filter(col("position") == col("trigger_position"))
                .withColumnsRenamed(
                    {"id": "trigger_id", "record_id": "trigger_record_id"}
                )
            )
            change.append({WEAK_PASSWORD_ALERTS: alerts_df})
    change.compact(WEAK_PASSWORD_ALERTS)


def start_watchlist_alerts(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Emit one alert per ``watchlist`` email address for each device that exposes it."""
    table_schemas = {
        WATCHLIST_ALERTS: "watch_id long, record_id long, email_clean string"
    }
    addresses_df = valid_files(parse_files(files)).select(
        "filename", "id", "email_addresses"
    )

    def write_batch(change: Transaction, batch: DataFrame) -> None:
        with (
            staged(batch, "arrived-addresses") as valid_df,
            staged(
                email_alerts(valid_df, change["watchlist"]), "matches"
            ) as matches_df,
        ):
            alerts_df = filter_new_rows(
                matches_df, change[WATCHLIST_ALERTS], ["watch_id", "record_id"]
            )
            change.append({WATCHLIST_ALERTS: alerts_df})
        change.compact(WATCHLIST_ALERTS)

    return start_stream(
        WATCHLIST_ALERTS, addresses_df, warehouse, write_batch, every, table_schemas
    )
