"""Counts of number tuples as sorted arrays: adding them up, and packing them for a shuffle or a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sort_key(ids: np.ndarray) -> np.ndarray:
    """One number per column of ``ids`` that sorts like the column; rows after the first must not be negative."""
    key = ids[0]
    for row in ids[1:]:
        bits = int(row.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key << bits | row
    return key


def merged(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``ids`` in ascending order, with their counts added up."""
    if not len(counts):
        return ids, counts
    key = sort_key(ids)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return ids[:, order[first]], np.add.reduceat(counts[order], first)


def packed(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted columns with counts, byte by byte of equal weight, which compresses well."""
    table = np.vstack([ids, counts[None]]).astype(np.int64, order="C")
    table[0, 1:] -= table[0, :-1].copy()
    return pa.Codec("zstd", compression_level=3).compress(np.ascontiguousarray(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)), asbytes=True)


def unpacked(data: pa.Buffer, size: int, rows: int) -> np.ndarray:
    """The columns of a block, with their counts in the last of ``rows`` rows."""
    plain = np.frombuffer(pa.decompress(data, rows * size * 8, "zstd"), np.uint8).reshape(rows, 8, size)
    table = np.ascontiguousarray(plain.transpose(0, 2, 1)).view(np.int64).reshape(rows, size)
    table[0] = np.cumsum(table[0])
    return table
