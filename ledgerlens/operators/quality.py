"""Data-quality views of the delivered ledger: re-deliveries, late arrival and type variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import MONITORED_TYPES, is_monitored
from ledgerlens.functions.money import cent_total
from ledgerlens.functions.parsing import stripped

# Start of the simulated month: step s is the hour ending at this instant plus s hours.
MONTH_START_UTC = "2026-03-01 00:00:00"


def duplicate_deliveries(ledger: DataFrame) -> DataFrame:
    """Per ``txn_id`` delivered more than once: copies, first and last arrival, whether the copies agree.

    Repeated ids are found on ``txn_id`` alone, so only their rows are
    compared in full.  These are first grouped on every column but
    ``received_at`` (grouping treats nulls as equal and NaN as equal to NaN),
    then per ``txn_id`` the number of distinct versions decides ``identical``.
    """
    repeated = ledger.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.col("txn_id").alias("repeated_id"))
    ledger = ledger.join(repeated, F.col("txn_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    content = [c for c in ledger.columns if c != "received_at"]
    versions = ledger.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    per_txn = versions.groupBy("txn_id").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        (F.count(F.lit(1)) == 1).alias("identical"))
    return per_txn


def late_arrival_profile(ledger: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per simulated day: rows, rows that arrived more than ``late_after_hours`` after their hour, worst delay."""
    rows = ledger.where(F.col("step").isNotNull() & (F.col("step") >= 1))
    start = F.unix_micros(F.to_timestamp(F.lit(MONTH_START_UTC + "+00:00")))
    hour_end = start + F.col("step") * F.lit(3_600_000_000)
    delay = (F.unix_micros(F.col("received_at")) - hour_end) / F.lit(3_600_000_000.0)
    return (rows.select((F.floor((F.col("step") - 1) / 24) + 1).alias("day"), delay.alias("delay"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("delay") > late_after_hours).alias("late_rows"),
                F.max("delay").alias("max_delay_hours"))
            .orderBy("day"))


def normalized_type(type_col: F.Column) -> F.Column:
    """Type with surrounding white space of any script removed, upper-cased,
    and ``-`` or space turned into ``_``."""
    return F.translate(F.upper(stripped(type_col)), "- ", "__")


def excluded_type_variants(ledger: DataFrame, types=MONITORED_TYPES) -> DataFrame:
    """Rows the exact type filter drops although they look like a monitored type, per written form."""
    norm = normalized_type(F.col("type"))
    variants = ledger.where(~is_monitored("type", types) & norm.isin(list(types)))
    return variants.groupBy("type").agg(
        F.first(norm).alias("normalized"),
        F.count(F.lit(1)).alias("row_count"),
        cent_total(F.col("amount")).alias("amount_sum"))


def balance_consistency(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per exact payment type: rows whose balances do not move by the amount, on either side.

    A sender row is consistent when ``oldbalanceOrg - amount = newbalanceOrig`` and a receiver row when
    ``oldbalanceDest + amount = newbalanceDest``, both within ``tolerance``.  Rows with a missing or NaN
    amount are counted apart.  The payment system's own balances are often inconsistent, and in simulated
    payment data the mismatches are a known fraud signal, so the counts are split by the fraud label.
    """
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    sender_off = F.abs(F.col("oldbalanceOrg") - amount - F.col("newbalanceOrig")) > tolerance
    receiver_off = F.abs(F.col("oldbalanceDest") + amount - F.col("newbalanceDest")) > tolerance
    return (ledger.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amount.isNull()).alias("missing_amount_rows"),
        F.count_if(sender_off).alias("sender_mismatch_rows"),
        F.count_if(receiver_off).alias("receiver_mismatch_rows"),
        F.count_if(sender_off & (F.col("isFraud") == 1)).alias("sender_mismatch_fraud_rows"),
        F.count_if(receiver_off & (F.col("isFraud") == 1)).alias("receiver_mismatch_fraud_rows"))
        .orderBy(F.desc("rows"), "type"))
