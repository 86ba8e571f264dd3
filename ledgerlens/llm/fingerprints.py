"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Each word shingle is hashed once.  The hash's high bits choose one of :data:`BINS`
bins, and a bin keeps its smallest hash.  Empty bins copy the value of a bin chosen at
random but alike for all texts (optimal densification).  A fingerprint holds
:data:`BITS` low-order bits of every bin; the share of equal bins, corrected for
chance agreement, estimates the Jaccard similarity of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches, ordering

#: Words in a shingle, bins (a power of two) and bits kept of each bin.
SHINGLE, BINS, BITS = 5, 256, 4


def signatures(column: pa.Array) -> np.ndarray:
    """Low-order bits of all bins, one row per text; texts without words have -1 everywhere."""
    owner, hashed = batches.shingles(batches.words(batches.utf8(column)), SHINGLE)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    place = owner * BINS + (hashed >> shift).astype(np.int64)
    # Hashes are sorted within a text, so the first of each bin is its smallest.
    fresh = np.ones(len(place), bool)
    fresh[1:] = place[1:] != place[:-1]
    bins = np.full(len(column) * BINS, -1, np.int64)
    bins[place[fresh]] = (batches.mix(hashed[fresh]) & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return densify(bins.reshape(-1, BINS))


def densify(bins: np.ndarray) -> np.ndarray:
    """Fills each empty bin from the first non-empty one on its own random walk over all bins."""
    filled = bins.copy()
    rows, holes = np.nonzero((bins < 0) & (bins >= 0).any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        source = (batches.mix(holes.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        value = bins[rows, source]
        ready = value >= 0
        filled[rows[ready], holes[ready]] = value[ready]
        rows, holes = rows[~ready], holes[~ready]
    return filled


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity of paired signatures, between 0 and 1.

    Two texts without words are alike; one without words is unlike any text with some.
    """
    chance = 1 / (1 << BITS)
    share = np.clip(((one == other).mean(axis=1) - chance) / (1 - chance), 0, 1)
    blank = (one[:, 0] < 0), (other[:, 0] < 0)
    return np.where(blank[0] | blank[1], (blank[0] & blank[1]).astype(float), share)


def packed(rows: np.ndarray) -> list[str]:
    """Signatures as hexadecimal text, one digit per bin; empty for texts without words."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[rows & 15]
    return ["" if row[0] < 0 else text.tobytes().decode() for row, text in zip(rows, digits)]


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``; a null text counts as empty."""
    return batches.add_columns(docs, {"fingerprint": "string"}, lambda batch: [pa.array(packed(signatures(batch.column("text"))), pa.string())])


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    part = len(text) // 3
    return text[:len(text) - part] + following[:part]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how like they and the next document are.

    The next document is the one with the next lower ``doc_id``, and the highest after
    the lowest; null ids come last and repeated ids follow each other.  The edited copy
    replaces the last third of the text by the start of the next document.  Texts move
    once, into ranges of ids; each range also gets the document that follows its last.
    """
    docs = docs.select("doc_id", "text")
    found = ordering.cuts(docs, "doc_id")
    parts = len(found) + 1
    lowest = np.iinfo(np.int64).min

    def tops(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The highest id of each range among a task's rows."""
        best: dict[int, int] = {}
        for batch in batch_iter:
            keys = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
            for part, key in zip(ordering.part_of(batch.column(0), found).tolist(), keys.tolist()):
                best[part] = max(key, best.get(part, lowest))
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.array(list(best.values()), pa.int64())], ["part", "top"])

    top = {r["part"]: r["top"] for r in docs.select("doc_id").mapInArrow(tops, "part bigint, top bigint").groupBy("part").agg({"top": "max"}).toDF("part", "top").collect()}
    used = sorted(top)
    # A range's highest document also follows the last one of the range above it.
    above = {part: used[(k + 1) % len(used)] for k, part in enumerate(used)}

    def deal(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            part = ordering.part_of(batch.column("doc_id"), found)
            keys = batch.column("doc_id").fill_null(lowest).to_numpy(zero_copy_only=False)
            edge = np.flatnonzero([top[p] == k for p, k in zip(part.tolist(), keys.tolist())])
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(np.zeros(len(part), bool)), *batch.columns], ["part", "guest", "doc_id", "text"])
            if len(edge):
                yield pa.RecordBatch.from_arrays([pa.array([above[p] for p in part[edge].tolist()], pa.int32()), pa.array(np.ones(len(edge), bool)), *(c.take(pa.array(edge)) for c in batch.columns)], ["part", "guest", "doc_id", "text"])

    def compare(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches.slices(batch_iter):
            joined = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = joined.slice(joined.num_rows - 1)
            guests = joined.column("guest").to_numpy(zero_copy_only=False)
            rows = int(np.argmax(guests)) if guests.any() else joined.num_rows - 1
            if rows > 0 and not guests[0]:
                yield compared(joined, rows)

    return (docs.mapInArrow(deal, "part int, guest boolean, doc_id bigint, text string").repartitionById(parts, "part")
            .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))


def compared(batch: pa.RecordBatch, rows: int) -> pa.RecordBatch:
    """Compares each of the first ``rows`` texts with its edited copy and with the row after it."""
    texts = [t or "" for t in batch.column("text").slice(0, rows + 1).to_pylist()]
    edited = [spliced(t, following) for t, following in zip(texts, texts[1:])]
    own, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id").slice(0, rows), pa.array([len(t) for t in texts[:rows]], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(packed(own[:rows])), pa.array(packed(changed)), pa.array(likeness(own[:rows], changed)), pa.array(likeness(own[:-1], own[1:])),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
