"""Rapid-movement alerts raised as payments arrive, whichever payment of a pair comes first.

Each micro-batch adds its payments to an edge table partitioned by batch and
time bin, then pairs its new payments with each other and with the stored
payments of the neighbouring bins, in both directions.  A pair is found in the
batch that brings its second-arriving payment, so it is raised exactly once.
There is no watermark: a payment pairs however late it arrives, and a record
with a wrong, far-future step affects no other.  A batch opens only the bins
next to its own payments.  As in the batch rule the join key is (account, time
bin), and as each batch is an ordinary join, adaptive execution splits a hub
account's bin over several tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_COLUMNS, ALERT_DDL
from ledgerlens.operators.movement import hop_pairs, pairs_to_alerts, payment_edges

EDGE_DDL = ("txn_id bigint, step bigint, nameOrig string, nameDest string, amount double, "
            "batch_id bigint, step_bin bigint")


class MovementStream:
    """State folders and the micro-batch function of the streaming rapid-movement rule."""

    def __init__(self, spark: SparkSession, state_dir: str, max_step_gap: int = 24):
        if max_step_gap < 1:
            raise ValueError("max_step_gap must be at least 1")
        self.spark, self.max_step_gap = spark, max_step_gap
        self.edges_dir = f"{state_dir}/edges"
        self.alerts_dir = f"{state_dir}/alerts"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's payments and the alerts they complete; a replayed batch replaces its own output."""
        edges = payment_edges(batch).select(
            "*", F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.floor(F.col("step") / self.max_step_gap).alias("step_bin"))
        (edges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "step_bin").parquet(self.edges_dir))
        stored = self.spark.read.schema(EDGE_DDL).parquet(self.edges_dir)
        new = stored.where(F.col("batch_id") == batch_id)
        touched = [r["step_bin"] for r in new.select("step_bin").distinct().collect()]  # one row per time bin
        if not touched:
            return
        near = sorted({b + d for b in touched for d in (-1, 0, 1)})
        old = stored.where((F.col("batch_id") < batch_id) & F.col("step_bin").isin(near))
        pairs = hop_pairs(new, new.unionByName(old), self.max_step_gap).unionByName(
            hop_pairs(old, new, self.max_step_gap))
        pairs_to_alerts(pairs).write.mode("overwrite").parquet(f"{self.alerts_dir}/batch_id={batch_id}")

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = True):
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self) -> DataFrame:
        """All rapid-movement alerts so far; empty before any micro-batch has stored payments."""
        try:
            return self.spark.read.parquet(self.alerts_dir).select(*ALERT_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], ALERT_DDL)
