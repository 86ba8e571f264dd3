"""Structuring alerts raised as payments arrive, per sender and fixed 72-hour bucket.

Each micro-batch is reduced to partial aggregates per (sender, bucket,
receiver) and stored in (``bucket``, ``batch_id``) partitions.  Those
partitions are overwritten when a batch is replayed after a failure, so the
stored partials are exactly one copy of every committed batch.  The buckets a
batch touched are then recomputed from their stored state, and their groups
are rewritten in the alert-state table (partitioned by bucket).  A late
payment updates the bucket it belongs to, however late it is, and an alert can
appear, change or vanish as data arrives.  Distinct receivers stay exact
because the state keeps the receiver key.

Once no more than stragglers can arrive for a bucket, it is closed: its
partials are merged into one base table, so that recomputing it after a late
payment reads one small table and that payment.  Payments to buckets that are
closed by their own batch go straight into the base tables, so partials are
stored, and later removed, only for the few buckets that are open.  A bucket has
room for two base tables; one merge per micro-batch fills those not in use of all
buckets that got payments, and one file appended to the table ``switches`` puts
them in use, together with the last batch they cover.
Partials up to that batch no longer count, and are then removed.  So a stop at
any point leaves either the old state or the new one, never a mixture.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_COLUMNS, ALERT_DDL, STRUCTURING
from ledgerlens.functions.money import cents, money_text
from ledgerlens.operators.quality import MONTH_START_UTC
from ledgerlens.operators.structuring import window_text
from ledgerlens.sources.ledger import scoped_payments
from ledgerlens.streaming.clock import Clock


# One sender's payments to one receiver in one bucket: their number and exact sum.
STATE_DDL = "nameOrig string, nameDest string, c bigint, s decimal(38,2)"
STATE_COLUMNS = ("nameOrig", "bucket", "nameDest", "c", "s")
MICROS_PER_HOUR = 3_600_000_000


class Base(NamedTuple):
    """The base table a bucket uses: the last batch merged into it, and which of its two places holds it."""

    batch_id: int
    slot: int


def _partials(batch: DataFrame, window: int, individual_max: float) -> DataFrame:
    rows = scoped_payments(batch, "nameOrig", "step").where(F.col("amount") < individual_max)
    return rows.groupBy("nameOrig", F.floor(F.col("step") / window).alias("bucket"), "nameDest").agg(
        F.count("amount").alias("c"), F.sum(cents(F.col("amount"))).cast("decimal(38,2)").alias("s"))


def bucket_groups(partials: DataFrame, window: int, combined_min: float, min_count: int) -> DataFrame:
    """Current (sender, bucket) groups from stored partials, with ``fires`` and the alert columns."""
    per_receiver = partials.groupBy("nameOrig", "bucket", "nameDest").agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    groups = per_receiver.groupBy("nameOrig", "bucket").agg(
        F.sum("c").alias("transaction_count"), F.sum("s").alias("total_cents"),
        F.count("nameDest").alias("unique_destinations"))
    fires = ((F.col("transaction_count") >= min_count) & (F.col("total_cents") >= F.lit(combined_min))
             & (F.col("unique_destinations") > 1))
    details = F.concat(
        F.lit("Sender made "), F.col("transaction_count").cast("string"),
        F.lit(" sub-threshold transactions totaling $"), money_text(F.col("total_cents")),
        F.lit(" across "), F.col("unique_destinations").cast("string"),
        F.lit(f" destinations within a {window_text(window)} window"))
    return groups.select(
        F.col("nameOrig").alias("account_id"), F.lit(STRUCTURING).alias("rule"),
        F.col("total_cents").cast("double").alias("alert_amount"), details.alias("alert_details"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        fires.alias("fires"), F.col("bucket").cast("bigint").alias("bucket"))


class StructuringStream:
    """State folders and the micro-batch function of the streaming structuring rule.

    A bucket closes once a record has arrived ``close_after`` hours past the bucket's end; ``start_utc`` is the
    time at which step 0 ends.
    """

    def __init__(self, spark: SparkSession, state_dir: str, window: int = 72, individual_max: float = 10000,
                 combined_min: float = 10000, min_count: int = 2, close_after: int = 240, start_utc: str = MONTH_START_UTC):
        self.spark = spark
        self.partials_dir = f"{state_dir}/partials"
        self.groups_dir = f"{state_dir}/groups"
        self.base_dir = f"{state_dir}/base"
        self.switches_dir = f"{state_dir}/switches"
        self.clock = Clock(spark, f"{state_dir}/clock")
        self.window, self.individual_max = window, individual_max
        self.combined_min, self.min_count = combined_min, min_count
        self.close_after, self.start_utc = close_after, start_utc

    def _bases(self) -> dict[int, Base]:
        """The base table in use per closed bucket: one small row per merged bucket is read."""
        try:
            switches = self.spark.read.schema("bucket bigint, batch_id bigint, slot int").parquet(self.switches_dir)
        except AnalysisException:
            return {}
        latest = switches.groupBy("bucket").agg(F.max_by(F.struct("batch_id", "slot"), "batch_id").alias("base"))
        return {r["bucket"]: Base(r["base"]["batch_id"], r["base"]["slot"]) for r in latest.collect()}

    def _base_path(self, bucket: int, slot: int) -> str:
        return f"{self.base_dir}/bucket={bucket}/slot={slot}"

    def _all_partials(self) -> DataFrame:
        return self.spark.read.schema(f"{STATE_DDL}, bucket bigint, batch_id bigint").parquet(self.partials_dir)

    def _base_tables(self, bases: dict[int, Base]) -> DataFrame:
        paths = [self._base_path(bucket, base.slot) for bucket, base in bases.items()]
        read = self.spark.read.schema(f"{STATE_DDL}, bucket bigint, slot int")
        return (read.option("basePath", self.base_dir).parquet(*paths) if paths
                else self.spark.createDataFrame([], f"{STATE_DDL}, bucket bigint")).select(*STATE_COLUMNS)

    def stored_state(self, buckets: list[int], bases: dict[int, Base]) -> DataFrame:
        """Everything counted so far in ``buckets``: their base tables, and the partials of later batches."""
        used = {b: bases[b] for b in buckets if b in bases}
        later = F.lit(True)
        for bucket, base in used.items():
            later = later & ((F.col("bucket") != bucket) | (F.col("batch_id") > base.batch_id))
        partials = self._all_partials().where(F.col("bucket").isin(buckets) & later).select(*STATE_COLUMNS)
        return partials.unionByName(self._base_tables(used))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_closed = self._last_closed(batch, batch_id)
        fresh = _partials(batch, self.window, self.individual_max)
        closed = F.lit(False) if last_closed is None else F.col("bucket") <= last_closed
        # Written straight from the aggregation, so adaptive execution keeps the files per bucket few.
        (fresh.where(~closed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(self.partials_dir))
        touched = [r["bucket"] for r in self._all_partials().where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        if last_closed is not None:
            late = fresh.where(closed)
            late_buckets = [r["bucket"] for r in late.select("bucket").distinct().collect()]
            self.compact(last_closed, batch_id, late, late_buckets)
            touched = sorted({*touched, *late_buckets})
        if touched:
            groups = bucket_groups(self.stored_state(touched, self._bases()), self.window, self.combined_min, self.min_count)
            (groups.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(self.groups_dir))

    def _last_closed(self, batch: DataFrame, batch_id: int) -> int | None:
        """The last closed bucket, from the latest arrival so far."""
        latest = self.clock.advance(batch_id, batch.agg(F.max(F.unix_micros("received_at"))).first()[0])
        if latest is None:
            return None
        start = self.spark.range(1).select(F.unix_micros(F.to_timestamp(F.lit(self.start_utc + "+00:00")))).first()[0]
        # Bucket b ends with step window * b + window - 1.
        return (latest - start - (self.close_after + self.window - 1) * MICROS_PER_HOUR) // (self.window * MICROS_PER_HOUR)

    def compact(self, last_closed: int, batch_id: int, late: DataFrame, late_buckets: list[int]) -> None:
        """Merge the partials of closed buckets, and the batch's own payments to them (``late``), into their base tables."""
        found = self._all_partials().where(F.col("bucket") <= last_closed).groupBy("bucket").agg(F.max("batch_id").alias("newest")).collect()
        bases = self._bases()
        newest = {**dict(map(tuple, found)), **dict.fromkeys(late_buckets, batch_id)}
        slots = {bucket: 1 - bases[bucket].slot if bucket in bases else 0
                 for bucket, last in newest.items() if bucket not in bases or last > bases[bucket].batch_id}
        if slots:
            second = F.col("bucket").isin([bucket for bucket, slot in slots.items() if slot])
            state = self.stored_state(list(slots), bases).unionByName(late.where(F.col("bucket").isin(list(slots))).select(*STATE_COLUMNS))
            merged = state.groupBy("nameOrig", "bucket", "nameDest").agg(
                F.sum("c").alias("c"), F.sum("s").cast("decimal(38,2)").alias("s")).withColumn("slot", second.cast("int"))
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "slot").parquet(self.base_dir))
            self._switch(slots, batch_id)
        with ThreadPoolExecutor(8) as pool:  # one small job per bucket that was open until now
            list(pool.map(self._drop_partials, [bucket for bucket, _ in found]))

    def _switch(self, slots: dict[int, int], batch_id: int) -> None:
        """Put the buckets' new base tables in use: one row each, all in one file, which appears whole or not at all."""
        rows = self.spark.createDataFrame([(bucket, batch_id, slot) for bucket, slot in slots.items()], "bucket bigint, batch_id bigint, slot int")
        rows.coalesce(1).write.mode("append").parquet(self.switches_dir)

    def _drop_partials(self, bucket: int) -> None:
        """Replace a bucket's partials by none."""
        nothing = self.spark.createDataFrame([], f"{STATE_DDL}, batch_id bigint")
        nothing.write.mode("overwrite").partitionBy("batch_id").parquet(f"{self.partials_dir}/bucket={bucket}")

    def closed_buckets(self) -> DataFrame:
        """The base tables per closed bucket and sender: payments, total and distinct receivers in text order."""
        return self._base_tables(self._bases()).groupBy("bucket", F.col("nameOrig").alias("account_id")).agg(
            F.sum("c").alias("payments"), F.sum("s").cast("double").alias("total"),
            F.array_sort(F.collect_set("nameDest")).alias("receivers"))

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = True):
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self) -> DataFrame:
        """The current structuring alerts; empty before any micro-batch has produced a group."""
        try:
            groups = self.spark.read.parquet(self.groups_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], ALERT_DDL)
        return groups.where(F.col("fires")).select(*ALERT_COLUMNS)
