"""KPIs over an alert table, as the review dashboard shows them.

Amount KPIs are alert totals, not exposure: a payment behind several alerts
counts once per alert.  Every sum is exact over cent-rounded amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import RULE_CODES, RULE_LABELS, label_rule, rule_ordinal
from ledgerlens.functions.money import cent_total


def total_alert_count(alerts: DataFrame) -> DataFrame:
    """One row: ``total_alerts``, every row counted."""
    return alerts.agg(F.count(F.lit(1)).alias("total_alerts"))


def total_flagged_amount(alerts: DataFrame) -> DataFrame:
    """One row: ``total_flagged_amount``, the exact sum of cent-rounded amounts, 0 when none."""
    return alerts.agg(cent_total(F.col("alert_amount")).alias("total_flagged_amount"))


def active_rule_count(alerts: DataFrame) -> DataFrame:
    """One row: ``active_rules``, distinct non-null rule codes as exact text."""
    return alerts.agg(F.count_distinct("rule").alias("active_rules"))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One-row KPI bundle: total alerts, flagged amount and active rules in a single pass."""
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        cent_total(F.col("alert_amount")).alias("total_flagged_amount"),
        F.count_distinct("rule").alias("active_rules"),
    )


def alerts_by_rule(alerts: DataFrame) -> DataFrame:
    """Per non-null rule code: rows with an account, largest first, then by code."""
    return (alerts.where(F.col("rule").isNotNull()).groupBy("rule")
            .agg(F.count("account_id").alias("alert_count"))
            .orderBy(F.desc("alert_count"), F.asc("rule")))


def rule_counts_zero_filled(spark: SparkSession, alerts: DataFrame) -> DataFrame:
    """Exactly one row per known rule code with its label and count, 0 when it raised nothing."""
    known = spark.createDataFrame(
        [(code, RULE_LABELS[code], i) for i, code in enumerate(RULE_CODES, start=1)],
        "rule string, label string, rule_order int")
    counts = (alerts.where(F.col("rule").isin(list(RULE_CODES))).groupBy("rule")
              .agg(F.count("account_id").alias("alert_count")))
    # At most one count per known rule code, so the broadcast side is bounded.
    return (known.join(F.broadcast(counts), "rule", "left")
            .select("rule", "label", F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
                    "rule_order")
            .orderBy("rule_order").drop("rule_order"))


def rule_list(rules: F.Column) -> F.Column:
    """Distinct codes as an array: known codes in reporting order, then others by text."""
    ranked = F.array_sort(F.collect_set(F.struct(rule_ordinal(rules).alias("o"), rules.alias("r"))))
    return F.transform(ranked, lambda x: x["r"])


def ordered_rules(rules: F.Column) -> F.Column:
    """``rule_list`` joined with ', '."""
    return F.array_join(rule_list(rules), ", ")


def top_accounts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest total alert amount, ties by account id.

    The per-account aggregation is a partial aggregation; the distinct rule
    set per account is bounded by the number of rule codes in the feed.
    """
    per_account = alerts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        cent_total(F.col("alert_amount")).alias("total_alert_amount"),
        F.count("rule").alias("alert_count"),
        ordered_rules(F.col("rule")).alias("rules_triggered"),
    )
    return per_account.orderBy(F.desc("total_alert_amount"), F.asc("account_id")).limit(n)


def top_accounts_labeled(alerts: DataFrame, n: int = 10) -> DataFrame:
    """``top_accounts`` with each listed rule code turned into its display label."""
    items = F.split(F.col("rules_triggered"), ",")
    labelled = F.array_join(F.transform(items, lambda x: label_rule(F.trim(x))), ", ")
    return top_accounts(alerts, n).withColumn(
        "rules_triggered",
        F.when(F.col("rules_triggered") == "", F.lit("")).otherwise(labelled))


def multi_rule_accounts(alerts: DataFrame) -> DataFrame:
    """Accounts flagged by two or more distinct known rules, with those rules in reporting order."""
    known = alerts.where(F.col("account_id").isNotNull() & F.col("rule").isin(list(RULE_CODES)))
    return (known.groupBy("account_id").agg(
        F.count_distinct("rule").alias("rule_count"),
        ordered_rules(F.col("rule")).alias("rules"),
        F.count(F.lit(1)).alias("alert_count"),
        cent_total(F.col("alert_amount")).alias("total_alert_amount"),
    ).where(F.col("rule_count") >= 2))


def unknown_rule_codes(alerts: DataFrame) -> DataFrame:
    """Rule values other than the four known codes (null as its own group), with row counts."""
    other = alerts.where(F.col("rule").isNull() | ~F.col("rule").isin(list(RULE_CODES)))
    return other.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).select(
        "rule", "rows", F.upper(F.trim(F.col("rule"))).alias("normalized"))
