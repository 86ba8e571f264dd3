"""Exact similarity join of documents on word n-grams.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold, so each must hold a required number T of the other's shingles.  The search
divides a document's inverted lists as DivideSkip does: the T - 1 most frequent
shingles have the long lists, which are never merged but only probed by binary search;
any partner must occur in one of the remaining short lists, which are merged.  How
frequent a shingle is comes from counts of the whole corpus in a fixed number of
buckets.

Only what can change a component is compared.  Documents with equal sets are one node.
In a first round each list links its members to one of them; in a second round only
members of different components meet, so a large group of near copies never makes
all its pairs, yet no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.components import components, stored
from ledgerlens.llm.counting import bucket_totals

#: Buckets of the shingle frequencies (the high bits of a hash choose one).
FREQUENCY_BITS = 20
#: Cells of a set's histogram, which bounds how much two sets can share.
CELLS = 64


def document_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of all texts of a batch, A-Z in lower case, and where each text's begin."""
    owner, hashed = batches.shingles(batches.words(batches.utf8(batch.column("text")), lower=True), size)
    return hashed, np.searchsorted(owner, np.arange(batch.num_rows + 1))


def frequency_bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def set_hash(hashed: np.ndarray) -> int:
    """A 64-bit hash of a sorted set."""
    place = np.arange(len(hashed), dtype=np.uint64)
    return int(batches.mix(hashed ^ batches.mix(place)).sum(dtype=np.uint64).view(np.int64))


def summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (hash of its set), ``cells`` and ``short`` (shingles whose lists are merged)."""
    def count(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(frequency_bucket(document_sets(part, size)[0]) for part in batches.slices(iter([batch])))])

    shared = docs.sparkSession.sparkContext.broadcast(bucket_totals(docs.select("text"), 1 << FREQUENCY_BITS, count).astype(np.float32))

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches.slices(batch_iter):
            hashed, bounds = document_sets(batch, size)
            often = frequency[frequency_bucket(hashed)]
            nodes, cells, short = [], [], []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                own, n = hashed[start:stop], int(stop - start)
                required = -(-percent * n // 100)
                nodes.append(set_hash(own))
                cells.append(np.minimum(np.bincount((own & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS), 32767).astype(np.int16))
                short.append(own[np.argsort(often[start:stop], kind="stable")[:n - required + 1 if n else 0]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(bounds), pa.int64()), pa.array(nodes, pa.int64()), pa.array(cells, pa.list_(pa.int16())), pa.array(short, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "node", "cells", "short"])

    return docs.mapInArrow(run, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, cells array<smallint>, short array<bigint>")


def may_link(n: Column, other_n: Column, cells: Column, other_cells: Column, percent: int) -> Column:
    """False only for sets whose sizes and histograms rule out the required overlap."""
    most = F.aggregate(F.zip_with(cells, other_cells, lambda x, y: F.least(x, y).cast("long")), F.lit(0).cast("long"), lambda s, x: s + x)
    full = F.lit(32767) <= F.greatest(F.array_max(cells), F.array_max(other_cells))
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (full | ((100 + percent) * most >= percent * (n + other_n)))


def links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) of nodes whose sets reach the threshold, by probing one sorted set for the other's shingles."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # A bit table of fixed size spares documents of no pair; a chance hit costs time, not results.
    bits = 1 << 22
    hits = docs.sparkSession.sparkContext.broadcast(np.packbits(bucket_totals(wanted, bits, lambda batch: batch.column(0).to_numpy() & (bits - 1)) > 0))

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(batch_iter):
            hashed, bounds = document_sets(batch, size)
            nodes = np.array([set_hash(hashed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64)
            low = nodes & (bits - 1)
            keep = np.flatnonzero(hits.value[low >> 3] >> (7 - (low & 7)) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array([hashed[bounds[k]:bounds[k + 1]].tobytes() for k in keep], pa.binary())], ["node", "hashes"])

    sets = docs.select("text").mapInArrow(run, "node bigint, hashes binary").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    sets = stored(sets, "sets")

    def probe(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)), key=len)
                found = np.searchsorted(many, few)
                common = int((many[np.minimum(found, len(many) - 1)] == few).sum())
                keep.append(100 * common >= percent * (len(few) + len(many) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").mapInArrow(probe, "a bigint, b bigint"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the least id reachable over links of at least ``percent`` similarity.

    ``text_hash`` (``xxhash64`` of the text) and ``group`` tell apart rows and components without ids.

    A text with fewer than ``size`` words has its word sequence as its only shingle.
    Null texts and texts without words have no shingle and link with nothing.  Repeated
    rows and ids are kept; a null id can be linked but is never a component's id unless
    all its members have null ids.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    summary = stored(summaries(docs, size, percent), "summaries")
    nodes = summary.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("cells").alias("cells"), F.first("short").alias("short"))
    nodes = stored(nodes, "nodes")
    postings = nodes.select("node", F.explode("short").alias("shingle")).repartition("shingle")
    shared = postings.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1").select("shingle")
    lists = stored(postings.join(shared, "shingle").join(nodes.select("node", "n", "cells"), "node"), "lists")

    # First round: members meet the hub of their list, which is its member with the least hash.
    hub = lists.groupBy("shingle").agg(F.min_by(F.struct("node", "n", "cells"), F.xxhash64("node")).alias("hub"))
    stars = lists.join(hub, "shingle").where(F.col("node") != F.col("hub.node")).where(may_link(F.col("n"), F.col("hub.n"), F.col("cells"), F.col("hub.cells"), percent))
    first = stored(links(stars.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")), docs, size, percent), "links")

    # Second round: members of one list that are still in different components.
    labelled = lists.join(components(first), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = labelled.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle")
    open_lists = stored(labelled.join(mixed, "shingle", "left_semi"), "lists")
    one, other = open_lists.alias("one"), open_lists.alias("other")
    apart = (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.node") < F.col("other.node")) & (F.col("one.root") != F.col("other.root"))
    pairs = one.join(other, apart & may_link(F.col("one.n"), F.col("other.n"), F.col("one.cells"), F.col("other.cells"), percent)).select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    second = links(pairs, docs, size, percent)

    groups = components(first.union(second))
    ids = summary.groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = ids.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id", F.col("root").alias("group"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return summary.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node").select("doc_id", "n_shingles", own.alias("component_id"), "text_hash", "group")


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the text with the least id stays.

    Texts without words are no duplicates and all stay; rows that repeat id and text stay once.
    """
    groups = similar_groups(docs, size, percent)
    first = groups.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    chosen = first.select("first.doc_id", "first.text_hash").union(groups.where("n_shingles = 0").select("doc_id", "text_hash")).distinct()
    keyed = docs.withColumn("text_hash", F.xxhash64("text")).alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("docs.text_hash") == F.col("chosen.text_hash"))
    return keyed.join(chosen.alias("chosen"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select(*(F.col(f"`{c}`") for c in docs.columns))
