"""Dormant activity: a long first-to-last activity span with a large earliest payment.

This measures the span between a sender's first and last payment, not idle
time, and tests the earliest payment, not the one that ends a silence: a
busy account can fire, and a small payment, silence, then a large one does
not.  ``idle_gap_reactivation`` in ``operators.extensions`` flags real idle gaps.

The earliest payment comes from ``min_by`` over step and ``txn_id`` packed into
one number, inside the one sender aggregation.  A numeric key keeps that
aggregation hash-based: raw payments are neither sorted nor joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import DORMANT_ACTIVITY
from ledgerlens.functions.money import money_text
from ledgerlens.sources.ledger import scoped_payments


def arrival_order() -> F.Column:
    """Step and ``txn_id`` packed into one number that orders payments by both."""
    return F.col("step").cast("decimal(19,0)") * F.lit(Decimal(10**19)) + F.coalesce("txn_id", F.lit(-1)).cast("decimal(19,0)")


def earliest_amount(amount: F.Column, order: F.Column) -> F.Column:
    """Amount of the row with the smallest ordering key among rows with a non-null amount."""
    return F.min_by(amount, F.when(amount.isNotNull(), order))


def dormancy_profile(ledger: DataFrame) -> DataFrame:
    """Per sender with a step: first and last step, count of amounts, span and earliest amount."""
    rows = scoped_payments(ledger, "nameOrig", "step")
    order = arrival_order() if "txn_id" in ledger.columns else F.struct("step", "amount")
    return rows.groupBy("nameOrig").agg(
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count("amount").alias("transaction_count"),
        earliest_amount(F.col("amount"), order).alias("first_transaction_amount"),
    ).withColumn("step_gap", F.col("last_step") - F.col("first_step"))


def _firing(ledger: DataFrame, min_gap: int, min_reactivation_amount: float) -> DataFrame:
    return dormancy_profile(ledger).where(
        (F.col("step_gap") >= min_gap) & (F.col("first_transaction_amount") >= min_reactivation_amount))


def dormancy_evidence(ledger: DataFrame, min_gap: int = 30, min_reactivation_amount: float = 50000) -> DataFrame:
    """Firing senders with their span and earliest payment."""
    return _firing(ledger, min_gap, min_reactivation_amount).select(
        "nameOrig", "first_step", "last_step",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        "step_gap", "first_transaction_amount", F.lit(DORMANT_ACTIVITY).alias("rule"))


def dormancy_alerts(ledger: DataFrame, min_gap: int = 30, min_reactivation_amount: float = 50000) -> DataFrame:
    """One alert per firing sender, in the five-column alert layout."""
    fired = _firing(ledger, min_gap, min_reactivation_amount)
    details = F.concat(
        F.lit("Account dormant for "), F.col("step_gap").cast("string"),
        F.lit(" hours then reactivated with $"), money_text(F.col("first_transaction_amount")))
    return fired.select(
        F.col("nameOrig").alias("account_id"),
        F.lit(DORMANT_ACTIVITY).alias("rule"),
        F.col("first_transaction_amount").alias("alert_amount"),
        details.alias("alert_details"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )
