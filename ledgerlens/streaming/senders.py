"""Velocity and dormancy alerts kept current from a running per-sender profile.

Both rules depend on a sender's whole history, and velocity also on the
whole population's threshold, which moves as payments arrive (an alert can
be withdrawn when it rises).  Each micro-batch is folded into the stored
sender profile: version ``N`` is written from version ``N - 1`` plus batch
``N``, into slot ``N mod 2``, so the slot it reads is never the one it
writes.  A replayed batch rebuilds the same version, a restart resumes from
the stored profile, and storage stays at two profiles.  The alert table is
then replaced from the new profile, the threshold found with the
distributed exact percentile.  A sender's earliest payment is kept under a
numeric key, so profiles are merged by hashing and never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_DDL, DORMANT_ACTIVITY, VELOCITY_SPIKE, ordinal_suffix
from ledgerlens.functions.money import CENTS, cents, money_text
from ledgerlens.functions.quantiles import interpolated_percentiles
from ledgerlens.operators.dormancy import arrival_order, earliest_amount
from ledgerlens.sources.ledger import scoped_payments


def batch_profile(batch: DataFrame) -> DataFrame:
    """Per sender in one batch: the mergeable parts of the velocity and dormancy profile."""
    rows = scoped_payments(batch, "nameOrig")
    stepped = F.col("step").isNotNull()
    has_amount = F.col("amount").isNotNull()
    return rows.groupBy("nameOrig").agg(
        F.count("amount").alias("amount_count"),
        F.sum(cents(F.col("amount"))).cast("decimal(38,2)").alias("amount_cents"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count(F.when(stepped, F.col("amount"))).alias("stepped_count"),
        earliest_amount(F.col("amount"), F.when(stepped, arrival_order())).alias("earliest_amount"),
        F.min(F.when(stepped & has_amount, arrival_order())).alias("earliest_order"))


def merge_profiles(profile: DataFrame) -> DataFrame:
    """Combine profile rows of the same sender."""
    return profile.groupBy("nameOrig").agg(
        F.sum("amount_count").alias("amount_count"),
        F.sum("amount_cents").cast("decimal(38,2)").alias("amount_cents"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
        F.sum("stepped_count").alias("stepped_count"),
        earliest_amount(F.col("earliest_amount"), F.col("earliest_order")).alias("earliest_amount"),
        F.min("earliest_order").alias("earliest_order"))


def profile_alerts(profile: DataFrame, percentile: float = 95, min_count: int = 2, min_gap: int = 30,
                   min_reactivation_amount: float = 50000) -> DataFrame:
    """Velocity and dormancy alerts implied by a sender profile."""
    totals = profile.select(
        "nameOrig", F.coalesce("amount_cents", F.lit(0).cast(CENTS)).cast("double").alias("total_amount"),
        "amount_count")
    values, _ = interpolated_percentiles(totals, "total_amount", [percentile], scale=100.0)
    threshold = values[percentile]
    vel = totals.where(F.lit(threshold is not None)
                       & (F.col("total_amount") >= F.lit(threshold)) & (F.col("amount_count") >= min_count))
    velocity = vel.select(
        F.col("nameOrig").alias("account_id"), F.lit(VELOCITY_SPIKE).alias("rule"),
        F.col("total_amount").alias("alert_amount"),
        F.concat(F.lit(f"Sender exceeds {ordinal_suffix(percentile)} percentile threshold across "),
                 F.col("amount_count").cast("string"), F.lit(" transactions")).alias("alert_details"),
        F.col("amount_count").cast("bigint").alias("transaction_count"))
    gap = F.col("last_step") - F.col("first_step")
    dorm = profile.where(F.col("first_step").isNotNull() & (gap >= min_gap)
                         & (F.col("earliest_amount") >= min_reactivation_amount))
    dormancy = dorm.select(
        F.col("nameOrig").alias("account_id"), F.lit(DORMANT_ACTIVITY).alias("rule"),
        F.col("earliest_amount").alias("alert_amount"),
        F.concat(F.lit("Account dormant for "), gap.cast("string"), F.lit(" hours then reactivated with $"),
                 money_text(F.col("earliest_amount"))).alias("alert_details"),
        F.col("stepped_count").cast("bigint").alias("transaction_count"))
    return velocity.unionByName(dormancy)


class SenderStream:
    """State folders and the micro-batch function of the streaming sender rules."""

    def __init__(self, spark: SparkSession, state_dir: str, percentile: float = 95, min_count: int = 2,
                 min_gap: int = 30, min_reactivation_amount: float = 50000):
        self.spark = spark
        self.profile_dir = f"{state_dir}/profile"
        self.alerts_dir = f"{state_dir}/alerts"
        self.params = dict(percentile=percentile, min_count=min_count, min_gap=min_gap,
                           min_reactivation_amount=min_reactivation_amount)

    def _slot(self, batch_id: int) -> str:
        return f"{self.profile_dir}/slot={batch_id % 2}"

    def _profile(self, batch_id: int) -> DataFrame:
        """The stored profile as of ``batch_id``; fails if the slot holds another version."""
        stored = self.spark.read.parquet(self._slot(batch_id))
        found = stored.select("version").limit(1).collect()
        if found and found[0]["version"] != batch_id:
            raise RuntimeError(f"sender profile slot holds version {found[0]['version']}, expected {batch_id}")
        return stored.drop("version")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = batch_profile(batch)
        merged = fresh if batch_id == 0 else merge_profiles(self._profile(batch_id - 1).unionByName(fresh))
        merged.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(self._slot(batch_id))
        profile_alerts(self._profile(batch_id), **self.params).write.mode("overwrite").parquet(self.alerts_dir)

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = True):
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self) -> DataFrame:
        """The current velocity and dormancy alerts; empty before the first micro-batch."""
        try:
            return self.spark.read.parquet(self.alerts_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], ALERT_DDL)
