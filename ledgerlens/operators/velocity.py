"""Velocity spikes: repeat senders whose total sent is in the top tail of all senders' totals.

The threshold is the exact, linearly interpolated percentile of per-sender
totals over the whole population, single-payment senders included.  It is
found with distributed histogram refinement (``order_statistics``), never by
gathering all totals into one task, and then compared as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import VELOCITY_SPIKE, ordinal_suffix
from ledgerlens.functions.money import cent_total
from ledgerlens.functions.quantiles import interpolated_percentiles
from ledgerlens.sources.ledger import scoped_payments
from ledgerlens.sources.workspace import fresh_folder


def sender_totals(ledger: DataFrame) -> DataFrame:
    """Per sender: exact total of cent-rounded amounts (0 if none) and count of amounts."""
    return scoped_payments(ledger, "nameOrig").groupBy("nameOrig").agg(
        cent_total(F.col("amount")).alias("total_amount"),
        F.count("amount").alias("transaction_count"),
    )


def threshold_of(totals: DataFrame, percentile: float = 95) -> tuple[float | None, int]:
    """Exact interpolated ``percentile`` of ``total_amount`` over the sender totals, and the sender count."""
    values, n = interpolated_percentiles(totals, "total_amount", [percentile], scale=100.0)
    return values[percentile], n


def velocity_threshold(spark: SparkSession, ledger: DataFrame, percentile: float = 95) -> DataFrame:
    """One row: ``threshold`` (null without senders) and ``senders``, the population size."""
    threshold, n = threshold_of(sender_totals(ledger), percentile)
    return spark.createDataFrame([(threshold, n)], "threshold double, senders bigint")


def velocity_threshold_approx(spark: SparkSession, ledger: DataFrame, percentile: float = 95,
                              accuracy: int = 10000) -> DataFrame:
    """One row: an approximate threshold from ``percentile_approx`` and the exact sender count.

    The rank error is at most ``n / accuracy``: 0.01% of the senders at the
    default accuracy, a single streaming-friendly aggregation.
    """
    return sender_totals(ledger).agg(
        F.percentile_approx("total_amount", percentile / 100.0, accuracy).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("senders"),
    )


def stored_sender_totals(ledger: DataFrame) -> DataFrame:
    """Sender totals written once as a Parquet table in a fresh folder under the shared checkpoint folder.

    The totals feed the threshold search and the final filter; storing them
    computes them once, cuts the lineage back to the ledger scan and keeps
    vectorized, column-pruned reads.
    """
    spark = ledger.sparkSession
    path = fresh_folder(spark, "sender-totals")
    sender_totals(ledger).write.parquet(path)
    return spark.read.parquet(path)


def _firing(ledger: DataFrame, percentile: float, min_count: int, totals: DataFrame | None = None):
    totals = stored_sender_totals(ledger) if totals is None else totals
    threshold, _ = threshold_of(totals, percentile)
    if threshold is None:
        return totals.where(F.lit(False)), None
    fired = totals.where((F.col("total_amount") >= F.lit(threshold))
                         & (F.col("transaction_count") >= min_count))
    return fired, threshold


def velocity_evidence(ledger: DataFrame, percentile: float = 95, min_count: int = 2,
                      totals: DataFrame | None = None) -> DataFrame:
    """Firing senders with their total, payment count and the threshold they were compared to.

    ``totals`` may hold precomputed ``sender_totals`` of the same ledger.
    """
    fired, threshold = _firing(ledger, percentile, min_count, totals)
    return fired.select(
        "nameOrig", "total_amount",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(VELOCITY_SPIKE).alias("rule"),
    )


def velocity_alerts(ledger: DataFrame, percentile: float = 95, min_count: int = 2,
                    totals: DataFrame | None = None) -> DataFrame:
    """One alert per firing sender, in the five-column alert layout.

    ``totals`` may hold precomputed ``sender_totals`` of the same ledger, so
    several percentiles share one aggregation.
    """
    fired, _ = _firing(ledger, percentile, min_count, totals)
    details = F.concat(
        F.lit(f"Sender exceeds {ordinal_suffix(percentile)} percentile threshold across "),
        F.col("transaction_count").cast("string"), F.lit(" transactions"))
    return fired.select(
        F.col("nameOrig").alias("account_id"),
        F.lit(VELOCITY_SPIKE).alias("rule"),
        F.col("total_amount").alias("alert_amount"),
        details.alias("alert_details"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )
