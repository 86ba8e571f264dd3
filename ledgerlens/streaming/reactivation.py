"""Alerts on accounts that wake up for one large payment and fall silent again.

Such an alert is due ``min_gap`` hours after the payment, when no payment of its sender has
followed.  The clock is the largest step received so far, so any sender's payment can make it
due, and a late record can withdraw it by breaking one of the two silences.

The state holds each sender's busy hours, with the silence before and after each.  It is dealt
to parts by sender.  A micro-batch rewrites only the parts that it touches, each into the one of
its two places that is not in use; the clock then commits them all.  An hour whose silence has
not lasted long enough yet waits in the state and counts as soon as the clock has moved on.  A
replayed batch starts from the same places and gives the same state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import scoped_payments
from ledgerlens.streaming.clock import Clock

HOUR_DDL = "nameOrig string, step bigint, first struct<txn_id:bigint,amount:double>, last_txn bigint"
STATE_DDL = f"{HOUR_DDL}, before bigint, after bigint, batch_id bigint, part int, slot int"
OUTPUT_DDL = "account_id string, txn_id bigint, step bigint, idle_gap bigint, amount double, raised_step bigint"


def busy_hours(batch: DataFrame) -> DataFrame:
    """Per sender and hour with a payment: the first payment by id, and the last id."""
    rows = scoped_payments(batch, "nameOrig", "step").where(F.col("amount").isNotNull())
    return rows.groupBy("nameOrig", "step").agg(F.min(F.struct("txn_id", "amount")).alias("first"), F.max("txn_id").alias("last_txn"))


class ReactivationStream:
    """State folders and the micro-batch function; ``parts`` bounds how much state one task and one batch rewrite."""

    def __init__(self, spark: SparkSession, state_dir: str, min_gap: int = 30, min_reactivation_amount: float = 50000, parts: int = 64):
        if min_gap < 1:
            raise ValueError("min_gap must be at least 1")
        self.spark, self.parts = spark, parts
        self.hours_dir, self.clock = f"{state_dir}/hours", Clock(spark, f"{state_dir}/clock")
        self.min_gap, self.min_amount = min_gap, min_reactivation_amount

    def _slots(self, batch_id: int) -> dict[int, int]:
        """The place in use per part, as of ``batch_id``: one row per part reaches the caller."""
        try:
            stored = self.spark.read.schema(STATE_DDL).parquet(self.hours_dir)
        except AnalysisException:
            return {}
        used = stored.where(F.col("batch_id") <= batch_id).groupBy("part").agg(F.max_by("slot", "batch_id").alias("slot"))
        return {r["part"]: r["slot"] for r in used.collect()}

    def _state(self, slots: dict[int, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], STATE_DDL)
        places = [2 * part + slot for part, slot in slots.items()]
        return self.spark.read.schema(STATE_DDL).parquet(self.hours_dir).where((2 * F.col("part") + F.col("slot")).isin(places))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = busy_hours(batch).withColumn("part", F.pmod(F.xxhash64("nameOrig"), F.lit(self.parts)).cast("int")).persist()
        try:
            touched = {r["part"]: r["latest"] for r in fresh.groupBy("part").agg(F.max("step").alias("latest")).collect()}  # one row per part
            slots = {p: s for p, s in self._slots(batch_id - 1).items() if p in touched}
            hours = self._state(slots).select("part", "nameOrig", "step", "first", "last_txn").unionByName(fresh)
            merged = hours.groupBy("part", "nameOrig", "step").agg(F.min("first").alias("first"), F.max("last_txn").alias("last_txn"))
            by_sender = Window.partitionBy("part", "nameOrig").orderBy("step")
            taken = F.col("part").isin([p for p, s in slots.items() if s == 0])
            state = merged.select("*", (F.col("step") - F.lag("step").over(by_sender)).alias("before"), (F.lead("step").over(by_sender) - F.col("step")).alias("after"),
                                  F.lit(batch_id).cast("bigint").alias("batch_id"), taken.cast("int").alias("slot"))
            if touched:
                (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(self.hours_dir))
            self.clock.advance(batch_id, max(touched.values(), default=None))
        finally:
            fresh.unpersist()

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = True):
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self) -> DataFrame:
        """The alerts that stand as of the last committed batch; none before the first."""
        batch_id, now = self.clock.now()
        if now is None:
            return self.spark.createDataFrame([], OUTPUT_DDL)
        due = F.col("step") + self.min_gap
        quiet = F.coalesce(F.col("after") >= self.min_gap, F.lit(True)) & (F.col("first.txn_id") == F.col("last_txn"))
        return self._state(self._slots(batch_id)).where(
            (F.col("before") >= self.min_gap) & quiet & (F.col("first.amount") >= self.min_amount) & (due <= now)).select(
            F.col("nameOrig").alias("account_id"), "first.txn_id", "step", F.col("before").alias("idle_gap"), "first.amount", due.alias("raised_step"))
