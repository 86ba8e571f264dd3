"""Removes passages that repeat anywhere in a corpus, byte by byte.

Every window of :data:`LENGTH` bytes that also starts earlier is removed.  Windows are
grouped into runs that share an anchor, the least hashed gram inside them, so equal
windows always meet at the same anchor and only runs whose anchor occurs twice are
moved.  Where such runs differ, a suffix array and its Burrows-Wheeler order show what
they share: common prefixes are found breadth first, value by value, by extending
intervals backwards, and the search stops at the window's length.

A passage that stands in very many texts gives one anchor a different run for each
text around it.  Windows of such anchors are compared one by one through 128-bit
hashes, which spread them over all parts; each block sends a window once.

Texts are first written as blocks; later steps exchange marks and spans per block,
which are far smaller than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.batches import Text
from ledgerlens.llm.components import stored

#: Bytes of a passage that must not repeat, and of the grams that anchors are chosen from.
LENGTH, GRAM = 100, 16
#: Text bytes of a block, and blocks whose runs one part holds on average.
BLOCK_BYTES, PART_BLOCKS = 2 << 20, 4
#: Most bytes of marks or spans that are sent to every task.
MOST_SENT = 64 << 20
#: Bytes of runs whose suffixes are sorted together; anchors whose runs may have more are compared by window.
SORT_BYTES = 1 << 19

#: How blocks are written: sizes are checked at every row, not only after 100, so a reader holds few blocks at once.
FEW_ROWS = {"parquet.block.size": 8 * BLOCK_BYTES, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
            "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

#: Columns of the blocks; ``rest`` holds the texts' other columns.
TEXTS = ["block", "ids", "no_id", "bounds", "data"]
RESULTS = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
FACTOR = np.array([0x9E3779B97F4A7C15], np.uint64)


class Runs(NamedTuple):
    """Windows ``start`` to ``stop`` (by first byte) that share an anchor; ``content`` is a hash of their bytes."""

    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    content: np.ndarray


def byte_values(data: np.ndarray, seed: int = 99) -> np.ndarray:
    """A random 64-bit number for each byte, alike for equal bytes."""
    return batches.mix(np.arange(256, dtype=np.uint64) + np.uint64(seed))[data]


def content_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``start`` to ``stop``; equal bytes have equal hashes in every block."""
    power = np.repeat(FACTOR, len(values) + 1)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=running[1:])
    # Dividing by the power at the range's start makes equal bytes equal anywhere.
    whole = np.uint64(pow(int(FACTOR[0]), -len(values), 1 << 64))
    return (running[stop] - running[start]) * power[len(values) - start] * whole


def anchored_runs(text: Text, length: int) -> Runs:
    """All windows of the texts as runs; equal windows have equal anchors at equal distances."""
    data, bounds = text
    if not (np.diff(bounds) >= length).any():
        return Runs(*(np.zeros(0, k) for k in (np.uint64, np.int64, np.int64, np.uint64)))
    letters = byte_values(data)
    grams, step, factor = letters, 1, FACTOR
    while step < GRAM:
        grams = grams[:-step] * factor + grams[step:]
        step, factor = 2 * step, factor * factor
    grams = batches.mix(grams)
    # The position breaks ties between equal grams, so the first one is the anchor.
    least = (grams & ~np.uint64((1 << 32) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, step = length - GRAM + 1, 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    fresh = np.ones(len(least), bool)
    fresh[1:] = least[1:] != least[:-1]
    fresh[bounds[bounds < len(least)]] = True
    begins = np.flatnonzero(fresh)
    ends = np.append(begins[1:], len(least))
    # No window reaches into the next text.
    ends = np.minimum(ends, bounds[np.searchsorted(bounds, begins, "right")] - length + 1)
    start, stop = begins[begins < ends], ends[begins < ends]
    content = content_hashes(letters, start, stop + length - 1)
    return Runs(grams[(least[start] & np.uint64((1 << 32) - 1)).astype(np.int64)], start, stop, batches.mix(content + (stop - start).astype(np.uint64)))


def text_order(ids: np.ndarray, no_id: np.ndarray) -> np.ndarray:
    """A number that orders texts by id, those without one last."""
    return np.where(no_id, np.iinfo(np.int64).max, ids)


def unseen(runs: Runs, text: Text, order: np.ndarray) -> np.ndarray:
    """False for runs whose bytes occur in an earlier run of the same block."""
    owner = order[np.searchsorted(text.offsets, runs.start, "right") - 1]
    by = np.lexsort((runs.start, owner))
    keep = np.zeros(len(by), bool)
    keep[by[np.unique(runs.content[by], return_index=True)[1]]] = True
    return keep


def ranges(places: np.ndarray) -> np.ndarray:
    """Ascending numbers as rows (first, stop) of consecutive ones."""
    heads = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    tails = np.append(heads[1:], len(places))[:len(heads)] - 1
    return np.stack([places[heads], places[tails] + 1], 1)


def single_windows(runs: Runs, text: Text, order: np.ndarray, length: int) -> tuple[Runs, np.ndarray]:
    """The runs' different windows as runs of their own, and ranges of windows that also start earlier in the block.

    A window's anchor and content are two hashes of its bytes.
    """
    start = batches.ragged(runs.start, runs.stop - runs.start)
    anchor, content = (batches.mix(content_hashes(byte_values(text.data, seed), start, start + length)) for seed in (99, 7))
    windows = Runs(anchor, start, start + 1, content)
    keep = unseen(windows, text, order)
    return Runs(*(x[keep] for x in windows)), ranges(np.sort(start[~keep]))


def columns(rows: DataFrame) -> str:
    """The columns of a table as SQL types."""
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in rows.schema.fields)


def to_blocks(docs: DataFrame) -> DataFrame:
    """The texts laid end to end in blocks, with ids and bounds; ``rest`` lists their other columns."""
    others = [c for c in docs.columns if c != "text"]

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches.slices(batch_iter, limit=BLOCK_BYTES):
            text, ids = batches.utf8(batch.column("text")), batch.column("doc_id")
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            rest = pa.StructArray.from_arrays([batch.column(c) for c in others], others)
            row = [ids.fill_null(0).to_numpy().tobytes(), missing.tobytes(), text.offsets.tobytes(), text.data.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([v], pa.binary()) for v in row), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), rest)], [*TEXTS, "rest"])
            number += 1

    types = f"block bigint, ids binary, no_id binary, bounds binary, data binary, rest array<struct<{columns(docs.drop('text'))}>>"
    return stored(docs.mapInArrow(run, types), "blocks", FEW_ROWS)


def with_found(blocks: DataFrame, found: DataFrame, column: str, how: str) -> DataFrame:
    """``blocks`` with what was found for each of them.

    While that is at most :data:`MOST_SENT` bytes, every task gets all of it and the texts stay where they are.
    Beyond that, texts are dealt out by block and pass by a hash table of what was found, so they are never sorted.
    """
    total = found.agg(F.sum(F.length(column) + 16)).first()[0] or 0
    found = found.groupBy("block").agg(F.collect_list(F.struct(*(c for c in found.columns if c != "block"))).alias("found"))
    return blocks.join(F.broadcast(found) if total <= MOST_SENT else found.hint("shuffle_hash"), "block", how)


def block_rows(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Text, np.ndarray]]:
    """Each block's row, its texts and their order."""
    for batch in batch_iter:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            numbers = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
            yield row, Text(numbers("data", np.uint8), numbers("bounds", np.int64)), text_order(numbers("ids", np.int64), numbers("no_id", bool))


def by_part(anchor: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The parts that anchors belong to, each with the places of its anchors."""
    part = (anchor % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        yield int(part[order[a]]), order[a:b]


def repeated_anchors(blocks: DataFrame, length: int, parts: int) -> DataFrame:
    """Per block and part, two bits for each distinct anchor (ascending): whether it has another run to meet, and whether it has too many to sort."""
    most = SORT_BYTES // (2 * length)

    def find(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, order in block_rows(batch_iter):
            runs = anchored_runs(text, length)
            anchor, count = np.unique(runs.anchor[unseen(runs, text, order)], return_counts=True)
            for part, at in by_part(anchor, parts):
                yield pa.RecordBatch.from_pydict({"part": [part], "block": [row["block"].as_py()], "anchors": [anchor[at].tobytes()], "counts": [np.minimum(count[at], 65535).astype(np.uint16).tobytes()]})

    def compare(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["anchors"]]
        _, place = np.unique(np.concatenate(found), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table["counts"]]))[place]
        marks = [np.packbits([t > 1, t > most]).tobytes() for t in np.split(total, np.cumsum([len(f) for f in found])[:-1])]
        return pa.table({"block": table["block"], "part": table["part"], "marks": pa.array(marks, pa.binary())})

    return (blocks.mapInArrow(find, "part bigint, block bigint, anchors binary, counts binary").groupBy("part")
            .applyInArrow(compare, "block bigint, part bigint, marks binary"))


def shared_runs(blocks: DataFrame, marks: DataFrame, length: int, parts: int) -> DataFrame:
    """The bytes of runs whose anchor repeats, per block and part.

    Windows of anchors with too many runs come one by one, with a hash instead of their
    bytes; ``gone`` holds those that also start earlier in their block.
    """
    def find(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, order in block_rows(batch_iter):
            runs = anchored_runs(text, length)
            runs = Runs(*(x[unseen(runs, text, order)] for x in runs))
            anchor, place = np.unique(runs.anchor, return_inverse=True)
            marked = {m["part"]: np.frombuffer(m["marks"], np.uint8) for m in row["found"].as_py() or []}
            shared, many = np.zeros((2, len(anchor)), bool)
            for part, at in by_part(anchor, parts):
                shared[at], many[at] = np.unpackbits(marked[part], count=2 * len(at)).reshape(2, -1)
            few = Runs(*(x[(shared & ~many)[place]] for x in runs))
            block, gone = row["block"].as_py(), np.zeros((0, 2), np.int64)
            kinds = [(few, False)]
            if many.any():
                windows, gone = single_windows(Runs(*(x[many[place]] for x in runs)), text, order, length)
                kinds.append((windows, True))
            for runs, hashed in kinds:
                owner = order[np.searchsorted(text.offsets, runs.start, "right") - 1]
                for part, at in by_part(runs.anchor, parts):
                    sizes = runs.stop[at] - runs.start[at] + length - 1
                    data = runs.content[at] if hashed else text.data[batches.ragged(runs.start[at], sizes)]
                    yield pa.RecordBatch.from_pydict({
                        "part": [part], "block": [block], "owner": [owner[at].tobytes()], "start": [runs.start[at].tobytes()],
                        "size": [sizes.tobytes()], "anchor": [runs.anchor[at].tobytes()], "data": [data.tobytes()], "hashed": [hashed], "gone": [b""]})
            if len(gone):
                yield pa.RecordBatch.from_pydict({
                    "part": [(block + (block >> 32)) % parts], "block": [block], **dict.fromkeys(("owner", "start", "size", "anchor", "data"), [b""]), "hashed": [False], "gone": [gone.tobytes()]})

    return with_found(blocks, marks, "marks", "inner").mapInArrow(
        find, "part bigint, block bigint, owner binary, start binary, size binary, anchor binary, data binary, hashed boolean, gone binary")


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Suffixes of all strings in order, by doubling; equal ends of strings follow the strings' order.

    ``data`` holds each string followed by one separator (any value), ``bounds`` where strings start.
    """
    n = len(data)
    last = np.repeat(bounds[1:] - 1, np.diff(bounds))
    # Seven symbols in one number; from the separator on they are 0, below every byte.
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(7, np.int64))
    key, place = np.zeros(n, np.int64), np.arange(n)
    for step in range(7):
        key = key << 9 | np.where(place + step < last, symbols[step:n + step], 0)
    order = np.argsort(key)
    first = np.ones(n, bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    step = 7
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, place, 0))
    while not first.all():
        # Only suffixes that are still tied are sorted again, by what follows; whole ends by their place.
        tied = np.flatnonzero(~first | np.append(~first[1:], False))
        suffix = order[tied]
        ended = suffix + step > last[suffix]
        pair = rank[suffix] * n + np.where(ended, suffix, rank[np.minimum(suffix + step, n - 1)])
        by = np.argsort(pair)
        order[tied], pair = suffix[by], pair[by]
        first[tied[1:]] = pair[1:] != pair[:-1]
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        step *= 2
    return order


def long_prefixes(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it shares at least ``length`` bytes with the one before.

    The boundary between two neighbours that begin with the same byte lies one byte
    deeper than the shallowest boundary between the suffixes that follow that byte, so
    boundaries of depth k + 1 are found by extending those of depth k backwards.
    """
    order = suffix_array(data, bounds)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ends = np.zeros(len(data), bool)
    ends[bounds[1:] - 1] = True
    same = np.zeros(len(order), bool)
    same[1:] = (data[order[1:]] == data[order[:-1]]) & ~ends[order[1:]] & ~ends[order[:-1]]
    closed = ~same
    before = rank[order - 1]
    # Most neighbours also follow each other without their first byte; only the others span several ranks.
    wide = np.flatnonzero(same)
    low, high = rank[order[wide - 1] + 1], rank[order[wide] + 1]
    wide, low, high = wide[high - low > 1], low[high - low > 1], high[high - low > 1]
    front = np.flatnonzero(closed)
    for _ in range(length - 1):
        still = ~closed[wide]
        wide, low, high = wide[still], low[still], high[still]
        split = wide[np.searchsorted(front, high, "right") > np.searchsorted(front, low, "right")]
        extended = before[front]
        extended = extended[~closed[extended]]
        closed[extended] = True
        front = np.sort(np.concatenate([extended, split[~closed[split]]]))
        if not len(front):
            break
        closed[front] = True
    return order, ~closed


def later_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the strings that also start earlier, as ranges (string, first, stop)."""
    order, deep = long_prefixes(data, bounds, length)
    groups = np.flatnonzero(~deep)
    least = np.minimum.reduceat(order, groups)
    later = np.sort(order[order != np.repeat(least, np.diff(np.append(groups, len(order))))])
    string = np.searchsorted(bounds, later, "right") - 1
    heads = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(string, prepend=-1) != 0))
    tails = np.append(heads[1:], len(later))[:len(heads)] - 1
    return string[heads], later[heads] - bounds[string[heads]], later[tails] - bounds[string[heads]] + 1


def repeats_in_part(table: pa.Table, length: int) -> pa.Table:
    """Windows of a part's runs that also start earlier, as ranges per block."""
    column = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    owner, start, size, anchor, data = (column(n, k) for n, k in (("owner", np.int64), ("start", np.int64), ("size", np.int64), ("anchor", np.uint64), ("data", np.uint8)))
    counts = [len(x.as_buffer()) // 8 for x in table["start"]]
    block, hashed = np.repeat(table["block"].to_numpy(), counts), np.repeat(table["hashed"].to_numpy(), counts)
    # Single windows have a hash for their bytes, and another one as anchor.
    width = np.where(hashed, 8, size)
    begin = np.cumsum(width) - width
    by = np.lexsort((start, block, owner))
    # Equal runs first: all but the earliest go as a whole.
    codes = batches.pieces(data, np.ones(len(data), bool), width).dictionary_encode().indices.to_numpy().astype(np.int64)
    codes = codes * len(codes) + np.unique(anchor, return_inverse=True)[1]
    earliest = np.sort(np.unique(codes[by], return_index=True)[1])
    again = np.ones(len(by), bool)
    again[earliest] = False
    gone = by[again]
    spans = [(block[gone], start[gone], start[gone] + size[gone] - length + 1)]
    within = column("gone", np.int64).reshape(-1, 2)
    spans.append((np.repeat(table["block"].to_numpy(), [len(x.as_buffer()) // 16 for x in table["gone"]]), within[:, 0], within[:, 1]))
    # Runs that differ but share an anchor may share windows.
    left = by[earliest]
    left = left[~hashed[left]]
    _, place, count = np.unique(anchor[left], return_inverse=True, return_counts=True)
    left = left[count[place] > 1]
    total = np.cumsum(np.bincount(np.unique(anchor[left], return_inverse=True)[1], size[left]))
    batch = (total // SORT_BYTES)[np.unique(anchor[left], return_inverse=True)[1]] if len(left) else left
    for number in np.unique(batch):
        own = left[batch == number]
        bounds = np.append(0, np.cumsum(size[own] + 1))
        joined = np.zeros(bounds[-1], np.uint8)
        joined[batches.ragged(bounds[:-1], size[own])] = data[batches.ragged(begin[own], size[own])]
        run, first, stop = later_windows(joined, bounds, length)
        spans.append((block[own[run]], start[own[run]] + first, start[own[run]] + stop))
    where, first, stop = (np.concatenate(x) for x in zip(*spans))
    by = np.argsort(where, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(where[by]) != 0)) if len(by) else by
    packed = [np.stack([first[by[a:b]], stop[by[a:b]]]).astype(np.int32).T.tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(by)))]
    return pa.table({"block": pa.array(where[by[cuts]], pa.int64()), "spans": pa.array(packed, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) instead of ``text``.

    A byte goes if any window of ``length`` bytes over it also starts earlier: in a text
    with a smaller id, or earlier in the same text.  Texts without an id come last; texts
    that share an id follow each other in any order.  Null and empty texts keep nothing.
    ``kept`` may be cut inside a character.  Columns of ``docs`` with the names of the
    results are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")}).drop(*RESULTS)
    whole = to_blocks(docs)
    blocks = whole.select(TEXTS)
    parts = max(1, blocks.select("block").count() // PART_BLOCKS)
    marks = stored(repeated_anchors(blocks, length, parts), "marks")
    runs = shared_runs(blocks, marks, length, parts)
    spans = stored(runs.groupBy("part").applyInArrow(lambda table: repeats_in_part(table, length), "block bigint, spans binary"), "spans")

    def cut(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, order in block_rows(batch_iter):
            runs = anchored_runs(text, length)
            again = ~unseen(runs, text, order)
            other = np.frombuffer(b"".join(f["spans"] for f in row["found"].as_py() or []), np.int32).reshape(-1, 2)
            change = np.zeros(len(text.data) + 1, np.int64)
            np.add.at(change, np.concatenate([runs.start[again], other[:, 0]]), 1)
            np.add.at(change, np.concatenate([runs.stop[again], other[:, 1]]) + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            heads = gone.copy()
            heads[1:] &= ~gone[:-1]
            heads[text.offsets[text.offsets < len(gone)]] = gone[text.offsets[text.offsets < len(gone)]]
            removed, sizes = text.totals(gone), np.diff(text.offsets)
            yield pa.RecordBatch.from_arrays([
                *row["rest"].values.flatten(), pa.array(sizes), pa.array(removed), pa.array(text.totals(heads)),
                batches.pieces(text.data, ~gone, sizes - removed).cast(pa.binary())], [*others, *RESULTS])

    others = [c for c in docs.columns if c != "text"]
    types = [columns(docs.drop("text")).replace("`: ", "` "), *(f"{n} {t}" for n, t in RESULTS.items())]
    return with_found(whole, spans, "spans", "left").mapInArrow(cut, ", ".join(types))


def kept_text(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` made of the bytes kept; characters that were cut are dropped."""
    whole = F.col("kept").cast("string")
    return rows.withColumn("text", F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))).otherwise(whole))
