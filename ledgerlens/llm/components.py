"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import fresh_folder


def stored(rows: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """The rows written to and read from a new table in the shared folder, which cuts their lineage."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (bigint columns ``a, b``), with the least node of its component as root.

    Every round links all larger neighbours of a node to its least neighbour, then does
    the same from the other side, until each node hangs directly on its root.  A round
    moves each link a bounded number of times, whatever the size of the components.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: larger neighbours move to the least of the neighbourhood.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its smaller neighbours move to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        after = stored(small, "links")
        if edges.exceptAll(after).isEmpty() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
