"""Counts over a whole corpus in a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that one row of partial counts holds.
BLOCK = 1024


def bucket_totals(rows: DataFrame, buckets: int, find: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often ``find`` names each bucket over all rows.

    Every task adds up its own counts; the partial counts meet in two rounds, so
    neither a task nor the caller sees more than a bounded share of them.  The
    result has ``buckets`` numbers, whatever the number of rows.
    """
    def partial(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-buckets // BLOCK) * BLOCK, np.int64)
        for batch in batch_iter:
            counts[:buckets] += np.bincount(find(batch), minlength=buckets)
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([blocks[k].tobytes() for k in used], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
        return pa.table([pa.array([table["block"][0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    parts = rows.mapInArrow(partial, "block bigint, counts binary").withColumn("part", F.spark_partition_id() % 64)
    halfway = parts.groupBy("block", "part").applyInArrow(lambda t: add(t.select(["block", "counts"])), "block bigint, counts binary")
    totals = np.zeros((-(-buckets // BLOCK), BLOCK), np.int64)
    for row in halfway.groupBy("block").applyInArrow(add, "block bigint, counts binary").collect():
        totals[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return totals.reshape(-1)[:buckets]
