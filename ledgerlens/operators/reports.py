"""Reports for reviewers: large daily cash, alerts weighted by customer risk, payments behind alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import DORMANT_ACTIVITY, RAPID_MOVEMENT, STRUCTURING, VELOCITY_SPIKE
from ledgerlens.functions.money import cents
from ledgerlens.functions.parsing import stripped
from ledgerlens.operators.dormancy import dormancy_evidence
from ledgerlens.operators.kpis import rule_list
from ledgerlens.operators.movement import chain_evidence
from ledgerlens.operators.structuring import STRUCTURING_WINDOW, SUB_THRESHOLD, structuring_alert_groups
from ledgerlens.operators.velocity import velocity_evidence
from ledgerlens.sources.ledger import scoped_payments

# The last hour of the simulated month, at which account ages are taken.
MONTH_HOURS = 744
# Review weight per customer risk rating; accounts with any other rating, or none, are unrated.
RATING_WEIGHTS = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}


def cash_threshold_reports(ledger: DataFrame, threshold: float = 10000) -> DataFrame:
    """Accounts whose cash paid in, or out, within one day adds up to at least ``threshold``.

    One row per account, day (24 steps) and direction.  ``combined`` marks
    days on which no single payment reaches the threshold, only their total.
    Copies of a payment count once.
    """
    cash = ledger.where(
        F.col("type").isin("CASH_IN", "CASH_OUT") & F.col("nameOrig").isNotNull() & F.col("step").isNotNull()
        & (F.col("amount") > 0) & ~F.isnan("amount"))
    rows = cash.select("txn_id", "type", F.col("nameOrig").alias("account_id"), cents(F.col("amount")).alias("paid"),
                       (F.floor((F.col("step") - 1) / 24) + 1).cast("bigint").alias("day")).dropDuplicates(["txn_id"])
    days = rows.groupBy("account_id", "day", "type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("paid").alias("total"), F.max("paid").alias("largest"))
    return days.where(F.col("total") >= threshold).select(
        "account_id", "day", "type", "payments", F.col("total").cast("double").alias("total"),
        F.col("largest").cast("double").alias("largest"), (F.col("largest") < threshold).alias("combined"))


def risk_weighted_alerts(alerts: DataFrame, accounts: DataFrame, rating_weights: dict[str, int] = RATING_WEIGHTS,
                         unrated_weight: int = 2, young_weight: int = 2, young_hours: int = 2160) -> DataFrame:
    """Alerts with their amount weighted by the account's risk rating and age.

    An account counts as young below ``young_hours`` and when its age is
    unknown.  Every alert is returned once, registered account or not.
    """
    rating = F.upper(stripped(F.col("risk_rating")))
    register = accounts.select(
        "account_id", F.when(rating.isin(*rating_weights), rating).alias("rating"),
        F.when(F.col("opened_step") <= MONTH_HOURS, MONTH_HOURS - F.col("opened_step")).alias("age_hours"))
    rating_weight = reduce(lambda w, r: w.when(F.col("rating") == r, rating_weights[r]), rating_weights, F)
    young = F.col("age_hours").isNull() | (F.col("age_hours") < young_hours)
    weight = rating_weight.otherwise(unrated_weight) * F.when(young, young_weight).otherwise(1)
    return alerts.join(register, "account_id", "left").select(
        "account_id", "rule", "alert_amount", F.coalesce("rating", F.lit("UNRATED")).alias("risk_rating"),
        F.col("age_hours").cast("bigint").alias("age_hours"), weight.cast("bigint").alias("weight"),
        (F.col("alert_amount") * weight).alias("weighted_amount"))


def flagged_payments(ledger: DataFrame) -> DataFrame:
    """Every payment behind at least one default alert, once, with the rules it contributed to.

    Summing ``amount`` gives the money exposed, however many alerts a payment
    caused.  Copies of a payment count in the rules and give one row here.
    """
    rows = scoped_payments(ledger).select("txn_id", "step", "type", "amount", "nameOrig", "nameDest")
    sent = rows.where(F.col("amount").isNotNull()).select(
        "txn_id", "step", "amount", "nameOrig", F.floor(F.col("step") / STRUCTURING_WINDOW).alias("bucket"))
    chains = chain_evidence(ledger).select(F.explode(F.array("txn_id_1", "txn_id_2")).alias("txn_id"))
    behind = {
        STRUCTURING: sent.where(F.col("amount") < SUB_THRESHOLD).join(
            structuring_alert_groups(ledger).select("nameOrig", "bucket"), ["nameOrig", "bucket"], "left_semi"),
        VELOCITY_SPIKE: sent.join(velocity_evidence(ledger).select("nameOrig"), "nameOrig", "left_semi"),
        DORMANT_ACTIVITY: sent.where(F.col("step").isNotNull()).join(
            dormancy_evidence(ledger).select("nameOrig"), "nameOrig", "left_semi"),
        RAPID_MOVEMENT: chains,
    }
    marks = reduce(DataFrame.unionByName, [
        payments.select("txn_id", F.lit(rule).alias("rule")) for rule, payments in behind.items()])
    rules = marks.groupBy("txn_id").agg(rule_list(F.col("rule")).alias("rules"))
    return rows.join(rules, "txn_id").dropDuplicates(["txn_id"])
