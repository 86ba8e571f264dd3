"""Rule evaluation: rules against the fraud label, and alert counts over a parameter grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import DORMANT_ACTIVITY, RAPID_MOVEMENT, RULE_CODES, STRUCTURING, VELOCITY_SPIKE
from ledgerlens.functions.quantiles import interpolated_percentiles
from ledgerlens.operators.dormancy import dormancy_evidence
from ledgerlens.operators.movement import chain_evidence
from ledgerlens.operators.structuring import structuring_alert_groups
from ledgerlens.operators.velocity import stored_sender_totals
from ledgerlens.sources.ledger import monitored


def fraud_senders(ledger: DataFrame) -> DataFrame:
    """Distinct senders with at least one monitored payment labelled as fraud."""
    return (monitored(ledger).where(F.col("nameOrig").isNotNull() & (F.col("isFraud") == 1))
            .select(F.col("nameOrig").alias("account_id")).distinct())


def rule_fraud_precision(spark: SparkSession, ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per rule code: alert rows, distinct alerted accounts, those that sent labelled fraud, and the share."""
    per_account = alerts.groupBy("rule", "account_id").agg(F.count(F.lit(1)).alias("rows"))
    marked = per_account.join(fraud_senders(ledger).withColumn("fraud", F.lit(True)), "account_id", "left")
    per_rule = marked.groupBy("rule").agg(
        F.sum("rows").alias("alerts"), F.count("account_id").alias("accounts"),
        F.count_if(F.col("fraud").isNotNull()).alias("fraud_accounts"))
    known = spark.createDataFrame([(c, i) for i, c in enumerate(RULE_CODES, start=1)], "rule string, o int")
    out = known.join(per_rule, "rule", "left").select(
        "rule", "o",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("fraud_accounts", F.lit(0)).cast("bigint").alias("fraud_accounts"))
    return out.withColumn("precision", F.try_divide(F.col("fraud_accounts").cast("double"), F.col("accounts"))) \
        .orderBy("o").drop("o")


# Default tuning grid: (rule code, parameter, values).
DEFAULT_GRID = (
    (STRUCTURING, "window", (1, 24, 72, 168)),
    (VELOCITY_SPIKE, "percentile", (90, 95, 99)),
    (DORMANT_ACTIVITY, "min_gap", (30, 100, 200)),
    (RAPID_MOVEMENT, "max_step_gap", (1, 6, 24)),
)


def _counts(rows: DataFrame, tests: dict[float, F.Column]) -> DataFrame:
    """``value`` and ``alert_count``: how many rows pass each value's test, in one pass over them."""
    counted = rows.agg(*[F.count_if(test).alias(f"n{i}") for i, test in enumerate(tests.values())])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(float(v)).alias("value"), F.col(f"n{i}").alias("alert_count")) for i, v in enumerate(tests)])))


def _structuring_counts(ledger: DataFrame, windows) -> DataFrame:
    """Every bucket length groups the payments anew."""
    return reduce(DataFrame.unionByName, [
        _counts(structuring_alert_groups(ledger, window), {window: F.lit(True)}) for window in windows])


def _velocity_counts(ledger: DataFrame, percentiles) -> DataFrame:
    """One search finds all thresholds over one set of sender totals."""
    totals = stored_sender_totals(ledger)
    thresholds, _ = interpolated_percentiles(totals, "total_amount", list(percentiles), scale=100.0)
    repeat = F.col("transaction_count") >= 2
    return _counts(totals, {p: repeat & (F.col("total_amount") >= F.lit(thresholds[p])) for p in percentiles})


def _dormancy_counts(ledger: DataFrame, gaps) -> DataFrame:
    return _counts(dormancy_evidence(ledger, min(gaps)), {g: F.col("step_gap") >= g for g in gaps})


def _movement_counts(ledger: DataFrame, gaps) -> DataFrame:
    """The pairs of the longest gap include those of the shorter ones."""
    return _counts(chain_evidence(ledger, max(gaps)), {g: F.col("step_gap") <= g for g in gaps})


_SWEEPS = {
    (STRUCTURING, "window"): _structuring_counts,
    (VELOCITY_SPIKE, "percentile"): _velocity_counts,
    (DORMANT_ACTIVITY, "min_gap"): _dormancy_counts,
    (RAPID_MOVEMENT, "max_step_gap"): _movement_counts,
}


def rule_parameter_sweep(ledger: DataFrame, grid=DEFAULT_GRID) -> DataFrame:
    """Alert count of each rule at each grid value of its main parameter, the others at their defaults.

    Each rule's groups, totals or pairs are computed once and counted for all
    its values; only structuring regroups the payments per bucket length.
    """
    return reduce(DataFrame.unionByName, [
        _SWEEPS[rule, parameter](ledger, values).select(
            F.lit(rule).alias("rule"), F.lit(parameter).alias("parameter"), "value", "alert_count")
        for rule, parameter, values in grid])
