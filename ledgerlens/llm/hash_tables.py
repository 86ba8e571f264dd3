"""Large lookup tables as sorted hash arrays in the shared folder, read by many tasks through memory maps.

A table maps 64-bit hashes to whole numbers.  Its entries are spread over parts by hash.
A part keeps the low 32 bits of each hash, sorted within small cells that the high bits
choose, so far more than 32 bits tell two entries apart, and a lookup searches one cell.
Each different value is stored once; entries hold its number in one byte, and the few entries
with rarer values are listed apart.

Tasks map the files and share their pages, so no task holds a table in its own memory.
"""

from __future__ import annotations

import functools
import mmap
import os
import sys
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa

from ledgerlens.llm.batches import mix

#: Entries that one cell holds on average.
CELL = 32
LOW = np.uint64(0xFFFFFFFF)


def mounted(folder: str) -> str:
    """The path under which every machine sees a shared folder; raises if it is not mounted as a file system."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{folder}: tables are memory-mapped, so spark.checkpoint.dir must be a mounted folder")
    return unquote(place.path)


class Part(NamedTuple):
    """The arrays of one part, as they lie in its file; entries are in the order of their keys."""

    values: np.ndarray
    keys: np.ndarray
    cells: np.ndarray
    rare: np.ndarray
    rare_numbers: np.ndarray
    numbers: np.ndarray

    def values_at(self, places: np.ndarray, width: int) -> np.ndarray:
        numbers = self.numbers[places].astype(np.int64)
        rare = numbers == RARE
        numbers[rare] = self.rare_numbers[np.searchsorted(self.rare, places[rare])]
        return self.values.reshape(-1, width)[numbers]


TYPES = (np.int64, np.uint32, np.uint32, np.uint32, np.uint32, np.uint8)
#: The number of an entry whose value is listed apart.
RARE = 255


def save(path: str, part: Part) -> None:
    """Writes a part at once, so that a repeated task leaves a whole file too."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    own = f"{path}.{os.getpid()}.{os.urandom(4).hex()}"
    with open(own, "wb") as file:
        file.write(np.array([a.size for a in part], np.int64).tobytes())
        for array, kind in zip(part, TYPES):
            file.write(np.ascontiguousarray(array, kind).tobytes())
    os.replace(own, path)


@functools.lru_cache(maxsize=1 << 14)
def mapped(path: str) -> Part:
    """A part as memory maps; one that was never written is empty."""
    if not os.path.exists(path):
        return Part(*(np.zeros(0, kind) for kind in TYPES))
    with open(path, "rb") as file:
        # The map outlives the file's descriptor, so many parts can stay open.
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **({"trackfd": False} if sys.version_info >= (3, 13) else {}))
    sizes, start, arrays = np.frombuffer(data, np.int64, len(TYPES)), 8 * len(TYPES), []
    for size, kind in zip(sizes.tolist(), TYPES):
        arrays.append(np.frombuffer(data, kind, size, start) if size else np.zeros(0, kind))
        start += size * np.dtype(kind).itemsize
    return Part(*arrays)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each hash."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal hashes as equal numbers from 0, and where each number first occurs."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first = np.zeros(int(codes.max(initial=-1)) + 1, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first


class HashTable(NamedTuple):
    """``folder`` holds the arrays of ``parts`` parts; ``name`` tells tables in one folder apart."""

    folder: str
    name: str
    parts: int

    def file(self, part: int) -> str:
        return f"{self.folder}/{self.name}-{part}"

    def cells(self, hashes: np.ndarray, entries: int) -> np.ndarray:
        return (hashes >> np.uint64(32)) // np.uint64(self.parts) % np.uint64(entries // CELL + 1)

    def write(self, part: int, hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Stores all entries of one part, and returns the order in which it holds them.

        Each row of a two-dimensional ``values`` belongs to one hash.
        """
        cells = self.cells(hashes, len(hashes))
        order = np.argsort(cells << np.uint64(32) | hashes & LOW)
        numbers, first = numbered(functools.reduce(lambda found, row: mix(found + row.astype(np.uint64) + np.uint64(1)), values.reshape(len(hashes), -1).T, np.zeros(len(hashes), np.uint64)))
        by_use = np.argsort(-np.bincount(numbers), kind="stable")
        numbers = np.argsort(by_use)[numbers][order]
        starts = np.searchsorted(cells[order], np.arange(len(hashes) // CELL + 2, dtype=np.uint64))
        rare = np.flatnonzero(numbers >= RARE)
        save(self.file(part), Part(values[first[by_use]], (hashes & LOW)[order], starts, rare, numbers[rare], np.minimum(numbers, RARE)))
        return order

    def find(self, hashes: np.ndarray, owner: np.ndarray, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash in the part ``owner`` (-1: none), and its ``width`` values (0 where there is none)."""
        places, found = np.full(len(hashes), -1, np.int64), np.zeros((len(hashes), width), np.int64)
        order = np.argsort(owner, kind="stable")
        owners, begins = np.unique(owner[order], return_index=True)
        for part, mine in zip(owners.tolist(), np.split(order, begins[1:])):
            held = mapped(self.file(part))
            keys, starts = held.keys, held.cells
            if not len(keys):
                continue
            cell, low = self.cells(hashes[mine], len(keys)).astype(np.int64), (hashes[mine] & LOW).astype(np.uint32)
            first, end = starts[cell].astype(np.int64), starts[cell + 1].astype(np.int64)
            last = end
            while (searched := first < last).any():
                middle = (first + last) >> 1
                less = searched & (keys[np.minimum(middle, len(keys) - 1)] < low)
                first, last = np.where(less, middle + 1, first), np.where(searched & ~less, middle, last)
            hit = (first < end) & (keys[np.minimum(first, len(keys) - 1)] == low)
            places[mine[hit]] = first[hit]
            found[mine[hit]] = held.values_at(first[hit], width)
        return places, found
