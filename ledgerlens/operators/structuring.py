"""Structuring: a sender splitting money into several sub-threshold payments to different receivers.

Payments are grouped by sender and a fixed time bucket ``floor(step / window)``
counted from step 0, so steps 71 and 72 never combine at the default window.
The group aggregation is a shuffle on (sender, bucket) with map-side partial
aggregation; distinct receivers use Spark's two-level distinct aggregation,
which spreads a busy sender over its receivers before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import STRUCTURING
from ledgerlens.functions.money import cent_sum, money_text
from ledgerlens.sources.ledger import scoped_payments


# Default bucket length in hours and the amount below which a payment needs no report.
STRUCTURING_WINDOW, SUB_THRESHOLD = 72, 10000


def window_text(window: int) -> str:
    """How alert texts name the bucket length: '3 day' for 72 hours, '5 hour' otherwise."""
    return f"{window // 24} day" if window % 24 == 0 else f"{window} hour"


def steps_per_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Every step of each group in ``groups`` (repeats kept, ascending), from ``rows`` of
    ``nameOrig, bucket, step``.

    Rows are first counted per (sender, bucket, step), a partial aggregation
    with map-side combine, so a group gathers at most one entry per hour of
    its bucket however many payments it has; the repeats are expanded only in
    the output row.
    """
    keys = ["nameOrig", "bucket"]
    per_step = rows.groupBy(*keys, "step").agg(F.count(F.lit(1)).alias("n"))
    per_step = per_step.join(groups.select(*keys), keys, "left_semi")
    gathered = per_step.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("step", "n"))).alias("p"))
    return gathered.select(*keys, F.flatten(F.transform(
        "p", lambda x: F.array_repeat(x["step"], x["n"].cast("int")))).alias("steps"))


def structuring_groups(ledger: DataFrame, window: int = 72, individual_max: float = 10000) -> DataFrame:
    """Per sender and bucket: sub-threshold payment count, exact total, distinct receivers."""
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = scoped_payments(ledger, "nameOrig", "step").where(F.col("amount") < individual_max)
    return rows.groupBy("nameOrig", F.floor(F.col("step") / window).alias("bucket")).agg(
        F.count("amount").alias("transaction_count"),
        cent_sum(F.col("amount")).alias("total_cents"),
        F.count_distinct("nameDest").alias("unique_destinations"),
    )


def _firing(groups: DataFrame, combined_min: float, min_count: int) -> DataFrame:
    return groups.where(
        (F.col("transaction_count") >= min_count)
        & (F.col("total_cents") >= F.lit(combined_min))
        & (F.col("unique_destinations") > 1)
    )


def structuring_alert_groups(ledger: DataFrame, window: int = STRUCTURING_WINDOW, individual_max: float = SUB_THRESHOLD,
                             combined_min: float = 10000, min_count: int = 2) -> DataFrame:
    """The (sender, bucket) groups that raise an alert."""
    return _firing(structuring_groups(ledger, window, individual_max), combined_min, min_count)


def structuring_alerts(ledger: DataFrame, window: int = 72, individual_max: float = 10000,
                       combined_min: float = 10000, min_count: int = 2) -> DataFrame:
    """One alert per firing (sender, bucket), in the five-column alert layout."""
    fired = structuring_alert_groups(ledger, window, individual_max, combined_min, min_count)
    details = F.concat(
        F.lit("Sender made "), F.col("transaction_count").cast("string"),
        F.lit(" sub-threshold transactions totaling $"), money_text(F.col("total_cents")),
        F.lit(" across "), F.col("unique_destinations").cast("string"),
        F.lit(f" destinations within a {window_text(window)} window"),
    )
    return fired.select(
        F.col("nameOrig").alias("account_id"),
        F.lit(STRUCTURING).alias("rule"),
        F.col("total_cents").cast("double").alias("alert_amount"),
        details.alias("alert_details"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )


def structuring_evidence(ledger: DataFrame, window: int = 72, individual_max: float = 10000,
                         combined_min: float = 10000, min_count: int = 2) -> DataFrame:
    """The groups behind the structuring alerts, with every step of the group, ascending.

    The steps are gathered only for firing groups, from per-hour counts, so
    quiet senders never build lists and a busy one sends one entry per hour.
    """
    fired = structuring_alert_groups(ledger, window, individual_max, combined_min, min_count)
    rows = (scoped_payments(ledger, "nameOrig", "step").where(F.col("amount") < individual_max)
            .select("nameOrig", F.floor(F.col("step") / window).alias("bucket"), "step"))
    steps = steps_per_group(rows, fired)
    return fired.join(steps, ["nameOrig", "bucket"]).select(
        "nameOrig",
        F.col("bucket").cast("bigint").alias("bucket"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("total_cents").cast("double").alias("total_amount"),
        F.col("unique_destinations").cast("bigint").alias("unique_destinations"),
        "steps",
        F.lit(STRUCTURING).alias("rule"),
    )


def band_structuring(ledger: DataFrame, window: int = 1, min_amount: float = 9000,
                     max_amount: float = 10000, min_count: int = 2) -> DataFrame:
    """Prototype view: repeated payments inside a closed amount band within one bucket, with their steps.

    There is no total or receiver test.  The steps are gathered only for the
    groups that pass the count test, from per-hour counts.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = (scoped_payments(ledger, "nameOrig", "step")
            .where(F.col("amount").between(min_amount, max_amount))
            .select("nameOrig", F.floor(F.col("step") / window).alias("bucket"), "step", "amount"))
    groups = (rows.groupBy("nameOrig", "bucket")
              .agg(F.count(F.lit(1)).alias("transaction_count"), cent_sum(F.col("amount")).alias("total_cents"))
              .where(F.col("transaction_count") >= min_count))
    steps = steps_per_group(rows, groups)
    return groups.join(steps, ["nameOrig", "bucket"]).select(
        "nameOrig",
        F.col("bucket").cast("bigint").alias("bucket"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("total_cents").cast("double").alias("total_amount"),
        "steps",
        F.lit(STRUCTURING).alias("rule"),
    )
