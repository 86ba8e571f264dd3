"""Vectorised text handling for Arrow batches: whole texts as one byte array, words as integer codes.

All functions work on slices of bounded size (:func:`slices`), so a task's memory
does not grow with its partition; only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once.
SLICE_BYTES = 4 << 20


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Text(NamedTuple):
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is the UTF-8 of text i (null: empty)."""

    data: np.ndarray
    offsets: np.ndarray

    def totals(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return totals(mask, self.offsets)


class Words(NamedTuple):
    """Words of all texts in order; text i has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    vocabulary: pa.Array


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; empty ranges give 0."""
    running = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def utf8(column: pa.Array) -> Text:
    """The column's texts as one byte array."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Text(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def pieces(data: np.ndarray, keep: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive pieces of the kept bytes as an Arrow binary array."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data[keep])])


def words(text: Text, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Splits texts into maximal runs of non-separator bytes; equal words have equal codes within the slice."""
    data = LOWER[text.data] if lower else text.data
    solid = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[text.offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    coded = pieces(data, solid, ends - begins).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(codes, np.searchsorted(begins, text.offsets), begins, ends, coded.dictionary)


def hashes(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of each distinct word, the same in every task."""
    lengths = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    _, offsets, data = vocabulary.buffers()
    start = int(np.frombuffer(offsets, np.int64)[vocabulary.offset])
    data = np.frombuffer(data, np.uint8)[start:start + int(lengths.sum())]
    ends = np.cumsum(lengths)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(ends - lengths, lengths).astype(np.uint64)
    mixed = mix((data.astype(np.uint64) + np.uint64(1)) ^ (place << np.uint64(8)) ^ np.uint64(seed << 40))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed, out=running[1:])
    return mix(running[ends] - running[ends - lengths])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (two multiply-xorshift rounds)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(split: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles as (text number, hash), sorted by both.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    word = hashes(split.vocabulary)[split.codes]
    counts = np.diff(split.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(len(word), np.uint64)
    last = np.repeat(split.bounds[1:], counts)
    place = np.arange(len(word))
    for step in range(size):
        inside = place + step < last
        rolled = np.where(inside, mix(rolled + np.uint64(step + 1) + np.roll(word, -step)), rolled)
    whole = np.repeat(np.minimum(counts, size), counts)
    full = place + whole <= last
    short = np.repeat(counts < size, counts)
    full &= ~short | (place == np.repeat(split.bounds[:-1], counts))
    owner, rolled = owner[full], rolled[full]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for start, stop in zip(bounds[:-1], bounds[1:]):
        rolled[start:stop].sort()
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    return owner[fresh], rolled[fresh]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i] + 1, ...`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ranges of a numeric array as Arrow binary values."""
    width = values.dtype.itemsize
    offsets = (np.asarray(bounds, np.int64) * width).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def add_columns(rows: DataFrame, added: dict[str, str], compute: Callable[[pa.RecordBatch], list[pa.Array]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with columns computed from bounded slices of their texts.

    ``added`` maps the new names to SQL types; columns of ``rows`` with these names are
    replaced, and those in ``drop`` are read but not returned.
    """
    kept = [f for f in rows.schema.fields if f.name not in (*added, *drop)]
    names = [f.name for f in kept]

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batch_iter):
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *compute(batch)], [*names, *added])

    types = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` {t}" for n, t in added.items())]
    return rows.mapInArrow(run, ", ".join(types))
