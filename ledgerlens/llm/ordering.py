"""Range partitions in key order, cut by the caller so that only one pass computes the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

#: Rows that one partition holds on average, and most partitions.
PART_ROWS, MOST_PARTS = 4096, 20_000


def cuts(rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> np.ndarray:
    """Ascending keys at which ranges of about ``part_rows`` rows begin; the first range lies before them.

    Only the key column is read.  Equal keys always share a range; nulls belong to the first.
    """
    n = rows.select(key).count()
    parts = min(MOST_PARTS, -(-n // part_rows))
    if parts < 2:
        return np.zeros(0, np.int64)
    found = rows.approxQuantile(key, [k / parts for k in range(1, parts)], 1 / (8 * parts))
    return np.unique(np.array(found).astype(np.int64))


def part_of(keys, found: np.ndarray) -> np.ndarray:
    """The range of each key of an Arrow column."""
    lowest = np.iinfo(np.int64).min
    return np.searchsorted(found, keys.fill_null(lowest).to_numpy(zero_copy_only=False), "right")
