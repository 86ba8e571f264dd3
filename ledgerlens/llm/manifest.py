"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Rows of one group (say, one source) become the leaves of a tree in key order, and the
roots of all groups become the leaves of a last tree.  Each level of a tree is one
aggregation: conditional aggregates spread a parent's children into one column per slot,
the columns together give the parent's digest, and all columns but a child's own are its
siblings.  Levels are written as tables, so a lost executor costs one level at most.

A proof holds what stands left and right of the row's digest at every level.  Whoever has
a row, its proof and the root can tell whether the row is unchanged without the dataset.

Null keys and groups come first, equal rows are separate leaves in any order (their digests
are equal), and an empty table has no root.  Columns of the caller travel inside one
struct, so their names are free.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import fresh_folder

#: Children of one node.
FANOUT = 3


class Tree(NamedTuple):
    """``nodes``: leaves with their place; ``levels``: parents with their children in columns, lowest first; ``roots``: one row per group."""

    nodes: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    """``root``: digest of the dataset, None without rows; ``proofs``: ``item, leaf, subroot, path`` of every row."""

    root: str | None
    proofs: DataFrame


def field(column: Column) -> Column:
    """A value as text that shows where it ends: byte count, colon, value; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """Digest of a row, the same only for equal values in the same order."""
    return F.sha2(F.concat(*(field(c) for c in columns)), 256)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``position`` in their group, gapless from 0, and the group's ``size``.

    Rows are dealt in key order to ranges, so a large group spreads over many tasks.  Only
    the number of rows per group and range is added up to find where each range begins.
    """
    order = [F.col("label").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = stored(dealt, "manifest-leaves").withColumn("range", F.shiftright("row", 33))
    group = Window.partitionBy("group")
    ranges = rows.groupBy("group", "range").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "group", "range", "first", F.sum("n").over(group).alias("size"),
        F.coalesce(F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(ranges, ["group", "range"]).withColumn("position", F.col("row") - F.col("first") + F.col("before")).drop("row", "range", "first", "before", "key")


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: one row per run of ``fanout`` nodes, with the nodes in columns ``slot0``, ``slot1`` and so on."""
    node = F.struct("digest", "item") if "item" in nodes.columns else F.struct("digest")
    slots = [f"slot{i}" for i in range(fanout)]
    grouped = nodes.groupBy("group", F.floor(F.col("position") / fanout).alias("parent")).agg(
        F.ceil(F.first("size") / fanout).alias("size"),
        *(F.first(F.when(F.col("position") % fanout == i, node), ignorenulls=True).alias(s) for i, s in enumerate(slots)))
    return grouped.withColumnRenamed("parent", "position").withColumn("digest", F.sha2(F.concat(*(digest(s) for s in slots)), 256))


def digest(slot: str) -> Column:
    """Digest of a child, empty for a free slot."""
    return F.coalesce(F.col(slot)["digest"], F.lit(""))


def grow(leaves: DataFrame, fanout: int = FANOUT) -> Tree:
    """The trees of all groups of ``group, label, key, digest, item``."""
    nodes = stored(placed(leaves), "manifest-places")
    found, levels = [nodes.where("size = 1").select("group", "digest", F.lit(0).alias("height"))], []
    most = nodes.agg(F.max("size")).first()[0] or 0
    below = nodes
    while most > 1:
        below = stored(parents(below.where("size > 1"), fanout), "manifest-level")
        levels.append(below)
        found.append(below.where("size = 1").select("group", "digest", F.lit(len(levels)).alias("height")))
        most = -(-most // fanout)
        below = below.select("group", "position", "size", "digest")
    return Tree(nodes, levels, reduce(DataFrame.unionByName, found))


def paths(tree: Tree, tops: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``item, digest, subroot, path`` of every leaf, from ``group, height, subroot, path`` of every group's root.

    Paths grow downwards: each level adds the siblings found in its other columns, so a
    node's path is joined once for all leaves below it.
    """
    at = lambda height: tops.where(F.col("height") == height).select("group", F.lit(0).cast("bigint").alias("position"), "subroot", "path")
    entries = at(len(tree.levels))
    for height in range(len(tree.levels), 0, -1):
        def child(i: int) -> Column:
            beside = [F.concat(F.lit(""), *(digest(f"slot{k}") for k in ks)) for ks in (range(i), range(i + 1, fanout))]
            return F.struct((F.col("position") * fanout + i).alias("position"), F.col(f"slot{i}").alias("node"), F.concat(
                F.array(F.struct(beside[0].alias("left"), beside[1].alias("right"))), "path").alias("path"))

        children = tree.levels[height - 1].drop("digest", "size").join(entries, ["group", "position"]).select(
            "group", "subroot", F.inline(F.array(*(child(i) for i in range(fanout))))).where(F.col("node").isNotNull())
        entries = children if height == 1 else children.drop("node").unionByName(at(height - 1))
    lone = tree.nodes.where("size = 1").join(tops, "group").select("item", tree.nodes["digest"], "subroot", "path")
    return lone.unionByName(entries.select("node.item", "node.digest", "subroot", "path")) if tree.levels else lone


def build(rows: DataFrame, group: str, key: str, leaf: Column, keep: dict[str, Column], fanout: int = FANOUT) -> Manifest:
    """The manifest of ``rows``: one tree per value of ``group`` with leaves ``leaf`` in the order of ``key``.

    ``keep`` names what each proof's ``item`` holds of its row.
    """
    label = F.col(f"`{group}`").cast("string")
    groups = grow(stored(rows.select(
        field(label).alias("group"), label.alias("label"), F.col(f"`{key}`").alias("key"), leaf.alias("digest"),
        F.struct(*(c.alias(n) for n, c in keep.items())).alias("item")), "manifest-rows"), fanout)
    name = F.when(F.col("group") != "-", F.expr("substring(group, instr(group, ':') + 1)"))
    top = grow(groups.roots.select(
        F.lit("").alias("group"), F.lit("").alias("label"), name.alias("key"), "digest",
        F.struct("group", "height", F.col("digest").alias("subroot")).alias("item")), fanout)
    last = top.roots.select("digest").collect()  # one row, or none
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    start = top.roots.select("group", "height", F.col("digest").alias("subroot"), nothing.alias("path"))
    tops = stored(paths(top, start, fanout).select("item.*", "path"), "manifest-tops")
    return Manifest(last[0]["digest"] if last else None, paths(groups, tops, fanout).withColumnRenamed("digest", "leaf"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def verify(changed: DataFrame, root: str | None) -> DataFrame:
    """Rows of ``leaf, path`` with the root they lead to, and whether it is ``root``."""
    return changed.withColumn("folded_root", folded(F.col("leaf"), F.col("path"))).withColumn("verified", F.col("folded_root") == F.lit(root))
