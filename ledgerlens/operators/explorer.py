"""The alert explorer: label, filter, search and list alerts for review.

Every filter is a ``where`` on the alert table, so Catalyst combines them
and pushes them into the scan of a stored alert table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_COLUMNS, label_rule

ALL_RULES = "All"


def label_rules(alerts: DataFrame) -> DataFrame:
    """Alerts with known rule codes replaced by their labels; other values unchanged."""
    return alerts.select(*[label_rule(F.col(c)).alias(c) if c == "rule" else F.col(c) for c in ALERT_COLUMNS])


def alert_amount_bounds(alerts: DataFrame) -> DataFrame:
    """Smallest and largest alert amount, each truncated toward zero, for the amount slider."""
    return alerts.agg(
        F.min("alert_amount").try_cast("bigint").alias("min_amount"),
        F.max("alert_amount").try_cast("bigint").alias("max_amount"))


def alerts_for_rule(alerts: DataFrame, label: str = ALL_RULES) -> DataFrame:
    """Labelled alerts of one rule, chosen by display label; ``'All'`` keeps every alert."""
    labelled = label_rules(alerts)
    return labelled if label == ALL_RULES else labelled.where(F.col("rule") == label)


def alerts_in_amount_range(alerts: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Alerts with ``lo <= alert_amount <= hi``; a missing end defaults to the table's own extreme."""
    cond = F.col("alert_amount").isNotNull()
    if lo is not None:
        cond = cond & (F.col("alert_amount") >= lo)
    if hi is not None:
        cond = cond & (F.col("alert_amount") <= hi)
    return alerts.where(cond)


def search_accounts(alerts: DataFrame, text: str = "", literal: bool = False) -> DataFrame:
    """Alerts whose account id contains a case-insensitive match of ``text``.

    ``text`` is a (Java) regular expression unless ``literal`` is set; empty
    text keeps every alert, null accounts included.
    """
    if not text:
        return alerts
    # A literal search quotes the whole text (Java \\Q...\\E), splitting any \\E inside it.
    pattern = "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else text
    return alerts.where(F.col("account_id").rlike("(?i)" + pattern))


def explore_alerts(alerts: DataFrame, rule_label: str = ALL_RULES, lo: float | None = None,
                   hi: float | None = None, search: str = "", literal: bool = False) -> DataFrame:
    """Labelled, filtered alerts, largest amount first (nulls last)."""
    out = alerts_for_rule(alerts, rule_label)
    if lo is not None or hi is not None:
        out = alerts_in_amount_range(out, lo, hi)
    out = search_accounts(out, search, literal)
    # Ties may come back in any order; the trailing keys let range partitioning split a run of equal
    # amounts across tasks instead of sorting it in one.
    return out.select("account_id", "rule", "alert_amount", "transaction_count", "alert_details").orderBy(
        F.desc_nulls_last("alert_amount"), "account_id", "rule", "transaction_count", "alert_details")


def explorer_rule_counts(alerts: DataFrame, rule_label: str = ALL_RULES, lo: float | None = None,
                         hi: float | None = None, search: str = "", literal: bool = False) -> DataFrame:
    """Per labelled rule among the explorer's rows: count, smallest first, then by rule."""
    rows = explore_alerts(alerts, rule_label, lo, hi, search, literal)
    return (rows.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "rule"))
