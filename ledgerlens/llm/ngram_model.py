"""Interpolated modified Kneser-Ney language model over the words of a corpus.

Counting: tasks add up the n-grams of their texts and send them in sorted, compressed
blocks to the part that owns them.  A part merges its blocks as they arrive and so holds
only distinct n-grams.  It stores their counts as sorted hash arrays (``hash_tables``) and
sends the next shorter n-grams on, each counted once per different word before it.

All n-grams of one context share a part, so its totals are at hand.  Only contexts made of
frequent words, which could outgrow a part, are spread over all parts by their last word;
their few totals are added up at the end.

Scoring: tasks memory-map the arrays.  The probability of a word after ``order - 1`` others
is its discounted count plus what the discounts left over, shared out by the next shorter
context, down to equal shares for all known words and one unknown word.  So the
probabilities after any context add up to 1.

A text is its words and one end.  Null and empty texts are the end alone; a corpus without
texts gives every word the same probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.hash_tables import HashTable, mounted, numbered, part_of
from ledgerlens.llm.sorted_counts import merged, packed, unpacked
from ledgerlens.sources.workspace import fresh_folder

#: Words of the longest n-grams.
ORDER = 3
#: Text bytes whose n-grams one part holds on average, and n-grams that a task adds up before it sends them.
PART_BYTES, SENT = 16 << 20, 1 << 20
#: Contexts whose words all occur more often than this are spread over all parts.
FREQUENT = 250_000
#: The hash that stands for the end of a text; no word has it.
END = np.uint64(0)

BLOCK = "level int, part int, size bigint, data binary"


class Model(NamedTuple):
    """``tokens`` and ``types``: all and distinct words of the corpus, ends included; the rest finds counts."""

    folder: str
    parts: int
    order: int
    tokens: int
    types: int
    offsets: np.ndarray
    frequent: np.ndarray
    discounts: dict[int, np.ndarray]

    def words(self) -> HashTable:
        return HashTable(self.folder, "words", self.parts)

    def ngrams(self, n: int) -> HashTable:
        return HashTable(self.folder, f"ngrams{n}", self.parts)

    def contexts(self, n: int) -> HashTable:
        return HashTable(self.folder, f"contexts{n}", self.parts)


def ids_hash(ids: np.ndarray) -> np.ndarray:
    """Hash of each column of word numbers."""
    found = np.full(ids.shape[1], 0x9E3779B97F4A7C15, np.uint64)
    for row in ids:
        found = batches.mix(found + row.astype(np.uint64) + np.uint64(1))
    return found


def owners(ids: np.ndarray, frequent: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and part of each n-gram, then of its context; parts from ``parts`` on hold spread contexts."""
    context, own = ids_hash(ids[:-1]), ids_hash(ids)
    spread = np.ones(ids.shape[1], bool)
    for row in ids[:-1]:
        spread &= frequent[np.minimum(np.searchsorted(frequent, row), len(frequent) - 1)] == row
    home = part_of(context, parts)
    return own, np.where(spread, parts + part_of(own, parts), home), context, np.where(spread, parts + home, home)


def blocks(level: int, ids: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part that owns some of the sorted n-grams."""
    order = np.argsort(owner, kind="stable")
    parts, begins = np.unique(owner[order], return_index=True)
    for part, mine in zip(parts.tolist(), np.split(order, begins[1:])):
        yield pa.RecordBatch.from_arrays([pa.array([level], pa.int32()), pa.array([part], pa.int32()), pa.array([len(mine)], pa.int64()),
                                          pa.array([packed(ids[:, mine], counts[mine])], pa.binary())], ["level", "part", "size", "data"])


def gathered(tables: Iterable[np.ndarray], limit: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merges n-grams as they come; with a ``limit``, gives them out whenever that many are held."""
    held, fresh, last = [], 0, 0
    for table in tables:
        held.append(table)
        fresh += table.shape[1]
        if fresh > max(SENT, last):  # merges again only once as much is new as was left over
            ids, counts = merged(np.hstack([t[:-1] for t in held]), np.hstack([t[-1] for t in held]))
            if limit and len(counts) > limit // 2:
                yield ids, counts
                held, last = [], 0
            else:
                held, last = [np.vstack([ids, counts[None]])], len(counts)
            fresh = 0
    if held:
        yield merged(np.hstack([t[:-1] for t in held]), np.hstack([t[-1] for t in held]))


def words_of(batch: pa.RecordBatch) -> batches.Words:
    return batches.words(batches.utf8(batch.column("text")), lower=True)


def count_words(docs: DataFrame, folder: str, parts: int) -> Model:
    """Stores how often each word occurs, and numbers the words by their place in the table."""
    table = HashTable(folder, "words", parts)

    def send(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            for batch in batches.slices(batch_iter):
                split = words_of(batch)
                yield np.vstack([np.append(batches.hashes(split.vocabulary), END).view(np.int64), np.append(np.bincount(split.codes, minlength=len(split.vocabulary)), batch.num_rows)])

        for ids, counts in gathered(counted(), SENT):
            yield from blocks(0, ids, counts, part_of(ids[0].view(np.uint64), parts))

    def store(key: tuple, batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, counts), = gathered(received(batch_iter, 2))
        order = table.write(key[0].as_py(), ids[0].view(np.uint64), counts)
        often = np.flatnonzero(counts[order] > FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([len(counts)], pa.int64()), pa.array([int(counts.sum())], pa.int64()), pa.array([often.tolist()], pa.list_(pa.int64()))], ["part", "types", "tokens", "often"])

    found = docs.select("text").mapInArrow(send, BLOCK).groupBy("part").applyInArrow(store, "part int, types bigint, tokens bigint, often array<bigint>").collect()  # one row per part
    sizes = np.zeros(parts + 1, np.int64)
    for row in found:
        sizes[row["part"] + 1] = row["types"]
    offsets = np.cumsum(sizes)
    types = int(offsets[-1])
    frequent = [int(offsets[row["part"]]) + k for row in found for k in row["often"]]
    return Model(folder, parts, 0, sum(r["tokens"] for r in found), types, offsets, np.array(sorted([*frequent, types + 1]), np.int64), {})


def received(batch_iter: Iterator[pa.RecordBatch], rows: int) -> Iterator[np.ndarray]:
    """The n-grams of all blocks sent to a part."""
    for batch in batch_iter:
        for data, size in zip(batch.column("data"), batch.column("size").to_pylist()):
            yield unpacked(data.as_buffer(), size, rows)


def word_ids(model: Model, split: batches.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and count of every token, ends included, and where each text's tokens start.

    Unknown words have the number ``types``.
    """
    hashes = np.append(batches.hashes(split.vocabulary), END)
    owner = part_of(hashes, model.parts)
    places, counts = model.words().find(hashes, owner)
    numbers = np.where(places < 0, model.types, model.offsets[owner] + places)
    codes = np.insert(split.codes, split.bounds[1:], len(hashes) - 1)
    return numbers[codes], counts[codes, 0], split.bounds + np.arange(len(split.bounds))


def windows(ids: np.ndarray, bounds: np.ndarray, order: int, start: int) -> np.ndarray:
    """Every token with the ``order - 1`` before it, in rows from first to last; ``start`` fills up what lies before a text."""
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.vstack([np.where(place >= back, np.roll(ids, back), start) for back in range(order - 1, -1, -1)])


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """The model of all texts of ``docs``, stored in the shared folder."""
    folder = mounted(fresh_folder(docs.sparkSession, "language-model"))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    words = count_words(docs, folder, parts)

    def send(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            for batch in batches.slices(batch_iter):
                ids, _, bounds = word_ids(words, words_of(batch))
                yield np.vstack([windows(ids, bounds, order, words.types + 1), np.ones((1, len(ids)), np.int64)])

        for ids, counts in gathered(counted(), SENT):
            yield from blocks(order, ids, counts, owners(ids, words.frequent, parts)[1])

    def store(n: int):
        """Stores the n-grams of one part and sends on the shorter ones; totals (level 0) pass through."""
        def run(key: tuple, batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            level, part = (k.as_py() for k in key)
            if level != n:
                yield from (b.select(["level", "part", "size", "data"]) for b in batch_iter)
                return
            (ids, counts), = gathered(received(batch_iter, n + 1))
            own, _, context, _ = owners(ids, words.frequent, parts)
            words._replace(order=order).ngrams(n).write(part, own, counts)
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            totals = np.vstack([np.add.reduceat(x, first) for x in (counts, (counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64))])
            rows = [[n, -1, *((counts == k).sum() for k in (1, 2, 3, 4))]]
            if part < parts:
                words.contexts(n).write(part, context[first], totals.T)
            else:
                rows = np.vstack([rows, np.vstack([np.full(len(first), n), context[first].view(np.int64), totals]).T])
            rows = np.array(rows, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([part], pa.int32()), pa.array([len(rows)], pa.int64()), pa.array([rows.tobytes()], pa.binary())], ["level", "part", "size", "data"])
            if n > 1:
                shorter, before = merged(ids[1:], np.ones(len(counts), np.int64))
                yield from blocks(n - 1, shorter, before, owners(shorter, words.frequent, parts)[1])
        return run

    rows = docs.select("text").mapInArrow(send, BLOCK)
    for n in range(order, 0, -1):
        rows = rows.groupBy("level", "part").applyInArrow(store(n), BLOCK)
    path = fresh_folder(docs.sparkSession, "language-model-totals")
    rows.mapInArrow(unfold, "n bigint, context bigint, c1 bigint, c2 bigint, c3 bigint, c4 bigint").write.parquet(path)
    sums = docs.sparkSession.read.parquet(path).groupBy("n", "context", F.expr("context = -1").alias("overall")).agg(*(F.sum(f"c{k}").alias(f"c{k}") for k in (1, 2, 3, 4)))

    def keep(key: tuple, table: pa.Table) -> pa.Table:
        n, part = (k.as_py() for k in key)
        context, *totals = (table[c].to_numpy() for c in ("context", "c1", "c2", "c3", "c4"))
        words.contexts(n).write(parts + part, context.view(np.uint64), np.array(totals).T)
        return pa.table({"stored": [len(context)]})

    place = F.pmod(F.expr("shiftrightunsigned(context, 32)"), F.lit(parts)).cast("int")
    sums.where("not overall").groupBy("n", place.alias("part")).applyInArrow(keep, "stored bigint").agg(F.sum("stored")).collect()
    overall = {r["n"]: discounts([r[f"c{k}"] for k in (1, 2, 3, 4)]) for r in sums.where("overall").collect()}  # one row per length
    return words._replace(order=order, discounts=overall)


def unfold(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals as rows."""
    for batch in batch_iter:
        for data in batch.column("data"):
            rows = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], ["n", "context", "c1", "c2", "c3", "c4"])


def discounts(counts: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2, and 3 or more lose, from the numbers of n-grams that occur once to four times.

    Where a small corpus lacks one of these numbers, half of each step is taken.
    """
    n1, n2, n3, n4 = counts
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    share = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0, [0, 1, 2, 3])


def probabilities(model: Model, ids: np.ndarray) -> np.ndarray:
    """The probability of the last word of each column after the others."""
    found = np.full(ids.shape[1], 1 / (model.types + 1))
    for n in range(1, model.order + 1):
        if n not in model.discounts:  # an empty corpus
            continue
        own, owner, context, home = owners(ids[-n:], model.frequent, model.parts)
        counts = distinct(model.ngrams(n), own, owner, 1)[:, 0]
        totals = distinct(model.contexts(n), context, home, 4)
        lost = model.discounts[n]
        left = totals[:, 1:] @ lost[1:]
        known = totals[:, 0] > 0
        found[known] = ((counts - lost[np.minimum(counts, 3)] + left * found) / np.maximum(totals[:, 0], 1))[known]
    return found


def distinct(table: HashTable, hashes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Values of all hashes, looking up each different one once."""
    codes, first = numbered(hashes)
    return table.find(hashes[first], owner[first], width)[1][codes]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probability of each text.

    ``base_score`` is that of single words with one added to every count, ``score`` the
    model's.  ``10 ** (-score / n_tokens)`` is a text's perplexity.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, counts, bounds = word_ids(model, words_of(batch))
        base = np.log10((counts + 1) / (model.tokens + model.types + 1))
        own = np.log10(probabilities(model, windows(ids, bounds, model.order, model.types + 1)))
        return [pa.array(np.diff(bounds)), pa.array(batches.totals(counts > 0, bounds)), pa.array(sums(base, bounds)), pa.array(sums(own, bounds))]

    return batches.add_columns(docs, {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}, compute)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values; no text is without tokens."""
    return np.add.reduceat(values, bounds[:-1]) if len(values) else np.zeros(0)
