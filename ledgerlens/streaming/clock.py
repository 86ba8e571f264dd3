"""The latest time that a stream has seen, kept across restarts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Clock:
    """One row per micro-batch in two places in turn, so that the row read is never the one being written.

    Writing the row is also what commits a batch: state of later batches does not count yet.
    """

    def __init__(self, spark: SparkSession, clock_dir: str):
        self.spark, self.clock_dir = spark, clock_dir

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema("batch_id bigint, latest bigint").parquet(path)

    def now(self) -> tuple[int, int | None]:
        """The last committed batch (-1: none) and the latest time up to it."""
        try:
            rows = [tuple(r) for r in self._read(f"{self.clock_dir}/*").collect()]  # two rows at most
        except AnalysisException:
            rows = []
        return max(rows, key=lambda r: r[0], default=(-1, None))

    def advance(self, batch_id: int, latest: int | None) -> int | None:
        """Commit a batch whose own latest time is ``latest``; returns the latest time so far."""
        if batch_id > 0:
            before = self._read(f"{self.clock_dir}/slot={(batch_id - 1) % 2}").first()["latest"]
            latest = max((x for x in (latest, before) if x is not None), default=None)
        row = self.spark.createDataFrame([(batch_id, latest)], "batch_id bigint, latest bigint")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.clock_dir}/slot={batch_id % 2}")
        return latest
