"""Shards along a Hilbert curve through several metadata columns.

Columns are quantised by their quantiles and a row's cells give its place on a Hilbert
curve, which keeps rows with similar values in all columns close together.  Rows are
sorted along the curve and cut into shards of equal row counts, so a file's minimum
and maximum in each column are close and readers skip most files of a selective query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import ordering

#: Each column has ``1 << BITS`` cells.
BITS = 8
#: Bits of a hash that orders the rows of one cell, so that a hot cell can be cut anywhere.
SPREAD = 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with coordinates below ``1 << bits``, one row each.

    Undoes the curve's rotations and reflections from the highest bit down, then reads
    the Gray-coded bits of all axes in turn.
    """
    axes = cells.T.astype(np.int64).copy()
    n = len(axes)
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for k in range(n):
            turned = (axes[k] & high) > 0
            swap = np.where(turned, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(turned, low, swap)
            axes[k] ^= swap
    for k in range(1, n):
        axes[k] ^= axes[k - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    axes ^= flip
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(n):
            index = index << 1 | (axes[k] >> bit & 1)
    return index


def ordinal(rows: DataFrame, name: str) -> Column:
    """A number that orders like the column: itself, or the first six bytes of a text."""
    if rows.schema[name].dataType.simpleString() == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def curve_key(rows: DataFrame, dimensions: list[str], identity: str) -> Column:
    """Each row's place on the curve, followed by a hash of ``identity`` to order rows of one cell.

    Nulls and NaN share the lowest cell.  Only the named columns are read.
    """
    values = rows.select(*(ordinal(rows, d).alias(str(k)) for k, d in enumerate(dimensions)))
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    found = values.approxQuantile(values.columns, shares, 1 / (1 << BITS + 2))
    edges = [np.unique(np.array(f)) for f in found]

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        # Cells are spread over the full range, so columns with few values count as much as others.
        cells = [np.searchsorted(e, c.fillna(-np.inf), "right") * ((1 << BITS) - 1) // max(1, len(e)) for e, c in zip(edges, columns)]
        return pd.Series(hilbert_index(np.stack(cells, 1), BITS))

    spread = F.shiftrightunsigned(F.xxhash64(identity, F.lit(7)), 64 - SPREAD)
    return place(*(ordinal(rows, d) for d in dimensions)) * (1 << SPREAD) + spread


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: list[str], identity: str = "doc_id") -> None:
    """Writes all rows to ``path`` in curve order as ``shards`` folders whose row counts differ by at most one.

    Adds ``shard`` (the folder) and ``slot`` (0, 1, ... within the shard); columns of
    ``docs`` with these names are replaced.  A shard is one or more files, each a run
    of the curve.  A first pass over the named columns alone counts the rows of each
    range, so every task knows the position of its first row.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.withColumn("curve", curve_key(docs, dimensions, identity))
    found = ordering.cuts(keyed, "curve")
    parts = len(found) + 1

    @F.pandas_udf("int")
    def part(curve: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(found, curve, "right"))

    keyed = keyed.withColumn("part", part("curve"))
    counts = np.zeros(parts, np.int64)
    for row in keyed.groupBy("part").count().collect():  # one row per range
        counts[row["part"]] = row["count"]
    total, before = int(counts.sum()), np.cumsum(counts) - counts
    starts = docs.sparkSession.createDataFrame([(k, int(b)) for k, b in enumerate(before)], "part int, before bigint")
    others = [F.col(f"`{c}`") for c in docs.columns]
    placed = (keyed.join(F.broadcast(starts), "part").repartitionById(parts, "part")
              .sortWithinPartitions("curve", identity, *[F.col(f"`{f.name}`") for f in docs.schema.fields if f.name != identity and f.dataType.simpleString() in ("bigint", "int", "string")])
              .withColumn("position", F.col("before") + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    placed = placed.withColumn("shard", F.expr(f"int(((position + 1) * {shards} - 1) div {max(1, total)})"))
    placed.select(*others, (F.col("position") - F.expr(f"(shard * {total}L) div {shards}")).alias("slot"), "shard").write.partitionBy("shard").parquet(path)


def read_shards(docs_schema: DataFrame, path: str) -> DataFrame:
    """The rows of :func:`write_shards`; ``docs_schema`` is any frame with the columns that were written."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs_schema.drop("shard", "slot").schema.fields]
    return docs_schema.sparkSession.read.schema(", ".join([*fields, "slot bigint", "shard int"])).parquet(path)
