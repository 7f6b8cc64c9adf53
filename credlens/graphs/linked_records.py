"""Estimate distinct victims by linking records that share an email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import staged
from credlens.graphs.components import connected_components
from credlens.operators.cleaning import email_identifiers
from credlens.operators.cohorts import join_child_rows

# Addresses on more devices than this are treated as placeholders and are not used for linking.
MAX_RECORDS_PER_ADDRESS = 50


def linked_record_groups(
    records: DataFrame,
    email_addresses: DataFrame,
    max_holders: int = MAX_RECORDS_PER_ADDRESS,
) -> DataFrame:
    """Return each record's group id (the smallest record id in its group) and group size.

    Each record is linked to the lowest-id record with the same address. This produces the same
    connected components as linking all pairs, with only one edge per record and address.
    """
    addresses = join_child_rows(records, email_addresses, email_identifiers)
    with staged(addresses.drop("id").distinct(), "address-holders") as record_addresses:
        representatives = (
            record_addresses.groupBy("address")
            .agg(F.min("record_id").alias("one"), count("*").alias("holders"))
            .filter(col("holders").between(2, max_holders))
        )
        edges = skew_aware_join(
            record_addresses, representatives, "address"
        ).withColumnRenamed("record_id", "other")
        labels = connected_components(edges)

    groups = labels.groupBy("label").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    memberships = skew_aware_join(labels, groups, "label").withColumnRenamed(
        "node", "id"
    )
    return records.join(memberships, "id", "left").select(
        col("id").alias("record_id"),
        coalesce("first", "id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
