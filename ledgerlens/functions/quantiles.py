"""Exact order statistics and percentiles without gathering the values in one task.

Spark's exact ``percentile`` aggregate merges every distinct value into a
single task, which stops working once the population is large.  Here the
k-th smallest value is found by histogram refinement instead:

1. one aggregation gives the count, minimum and maximum;
2. each pass splits the open value ranges into ``buckets`` equal-width
   buckets with one grouped ``count``/``min``/``max`` (a partial aggregation,
   so the shuffle carries at most ``buckets`` rows per partition and range);
3. the bucket holding each wanted rank becomes the next range, shrunk to the
   actual minimum and maximum inside it;
4. a range that holds a single value, or at most ``collect_limit`` values,
   is resolved directly.

The driver only ever sees bucket counts and at most ``collect_limit``
values per wanted rank, whatever the size of the data, and a hot value
shared by many rows ends a range at once instead of skewing a sort.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_statistics(values: DataFrame, col: str, ranks, buckets: int = 4096,
                     collect_limit: int = 4096) -> tuple[dict[int, float], int]:
    """Exact values at zero-based ``ranks`` of the non-null, non-NaN ``col``, ascending.

    ``ranks`` is a list of ranks or a function from the population size ``n``
    to such a list.  Returns the values by rank (ranks outside the population
    are left out) and ``n``.
    """
    v = F.col(col).cast("double")
    data = values.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        head = data.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        n = head["n"]
        asked = ranks(n) if callable(ranks) else ranks
        wanted = sorted({int(k) for k in asked if 0 <= int(k) < n})
        if not wanted:
            return {}, n
        # Each open range: (lo, hi, count in range, {global rank: rank within range}).
        open_ranges = [(head["lo"], head["hi"], n, {k: k for k in wanted})]
        found: dict[int, float] = {}
        while open_ranges:
            still_open = []
            small = []
            for lo, hi, cnt, targets in open_ranges:
                if lo == hi:
                    found.update({k: lo for k in targets})
                elif cnt <= collect_limit:
                    small.append((lo, hi, targets))
                else:
                    still_open.append((lo, hi, cnt, targets))
            if small:
                cond = None
                for lo, hi, _ in small:
                    c = F.col("v").between(lo, hi)
                    cond = c if cond is None else cond | c
                pool = sorted(r["v"] for r in data.where(cond).collect())
                for lo, hi, targets in small:
                    inside = [x for x in pool if lo <= x <= hi]
                    found.update({k: inside[local] for k, local in targets.items()})
            if not still_open:
                break
            refined = _refine(data, still_open, buckets)
            before = {(lo, hi, cnt) for lo, hi, cnt, _ in still_open}
            if all((lo, hi, cnt) in before for lo, hi, cnt, _ in refined):
                raise ArithmeticError("quantile search made no progress; the values are not finite numbers")
            open_ranges = refined
        return found, n
    finally:
        data.unpersist()


def _refine(data: DataFrame, ranges, buckets: int):
    """One histogram pass over all open ranges; returns the narrower ranges."""
    which = None
    pos = None
    for i, (lo, hi, _, _) in enumerate(ranges):
        inside = F.col("v").between(lo, hi)
        # Halved operands keep hi - lo finite for any pair of finite doubles.
        width = hi / 2 - lo / 2
        b = F.least(F.floor((F.col("v") / 2 - F.lit(lo / 2)) / F.lit(width) * buckets), F.lit(buckets - 1))
        which = F.when(inside, F.lit(i)) if which is None else which.when(inside, F.lit(i))
        pos = F.when(inside, b) if pos is None else pos.when(inside, b)
    hist = (data.select(which.alias("r"), pos.alias("b"), "v").where(F.col("r").isNotNull())
            .groupBy("r", "b").agg(F.count("v").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect())
    per_range: dict[int, list] = {}
    for row in hist:
        per_range.setdefault(row["r"], []).append((row["b"], row["c"], row["lo"], row["hi"]))
    narrowed: dict[tuple, tuple] = {}
    for i, (_, _, _, targets) in enumerate(ranges):
        cells = sorted(per_range.get(i, []))
        starts = []
        acc = 0
        for _, c, _, _ in cells:
            starts.append(acc)
            acc += c
        for k, local in targets.items():
            j = _locate(starts, local)
            _, c, lo, hi = cells[j]
            key = (lo, hi)
            entry = narrowed.setdefault(key, (lo, hi, c, {}))
            entry[3][k] = local - starts[j]
    return list(narrowed.values())


def _locate(starts: list[int], rank: int) -> int:
    """Index of the last bucket whose first rank is at most ``rank``."""
    lo, hi = 0, len(starts) - 1
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if starts[mid] <= rank:
            lo = mid
        else:
            hi = mid - 1
    return lo


def interpolated_percentiles(values: DataFrame, col: str, qs,
                             scale: float = 1.0) -> tuple[dict[float, float | None], int]:
    """Exact linearly interpolated quantiles ``qs`` of ``col``, each a fraction of ``scale``.

    With ``n`` sorted values the quantile ``q`` sits at zero-based position
    ``(n - 1) * q / scale`` between its two neighbours (``scale=100`` takes
    percentiles; the product is formed before the division, so whole
    positions stay exact).  Returns the quantiles (None when there are no
    values) and ``n``.
    """
    def position(n, q):
        return (n - 1) * q / scale

    def neighbours(n):
        ranks = set()
        for q in qs:
            pos = position(n, q)
            ranks.update((math.floor(pos), math.ceil(pos)))
        return ranks

    stats, n = order_statistics(values, col, neighbours)
    if n == 0:
        return {q: None for q in qs}, 0
    out = {}
    for q in qs:
        pos = position(n, q)
        lo_k, hi_k = math.floor(pos), math.ceil(pos)
        a, b = stats[lo_k], stats[hi_k]
        out[q] = a if lo_k == hi_k else a + (b - a) * (pos - lo_k)
    return out, n


def order_statistics_by_day(states: DataFrame, col: str, ranks, days: int, buckets: int = 4096,
                            collect_limit: int = 4096) -> tuple[list[dict[int, float]], list[int]]:
    """Exact order statistics of a changing population, for each of the days 1 to ``days``.

    A state holds a value of ``col`` from ``day`` to the day before ``until``.  ``ranks`` gives the wanted
    zero-based ranks for a population size.  Returns the values by rank and the population size per day.

    The search is that of ``order_statistics``, for all days at once: each value enters its bucket on one day
    and leaves it on another, so the buckets' sizes of every day follow from their sizes of the day before.
    """
    change = F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    data = (states.select(F.col(col).cast("double").alias("v"), "day", "until").where(F.col("v").isNotNull() & ~F.isnan("v"))
            .select("v", change.alias("e")).select("v", F.col("e.day").alias("day"), F.col("e.n").alias("n"))
            .groupBy("v", "day").agg(F.sum("n").alias("n")).where("n != 0").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        lo, hi, held = data.agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
        moves = {r["day"]: r["n"] for r in data.groupBy("day").agg(F.sum("n").alias("n")).collect()}  # one row per day
        sizes = list(np.cumsum([moves.get(d, 0) for d in range(1, days + 1)], dtype=np.int64).tolist())
        found: list[dict[int, float]] = [{} for _ in sizes]
        # Per open range of values: its number of changes, and what is sought in it as (day, rank, rank within the range).
        open_ranges = {(lo, hi): (held, [(d, k, k) for d, n in enumerate(sizes) for k in ranks(n) if 0 <= k < n])}
        while open_ranges := {r: x for r, x in open_ranges.items() if x[1]}:
            for (lo, hi), (_, sought) in list(open_ranges.items()):
                if lo == hi:
                    for d, k, _ in sought:
                        found[d][k] = lo
                    del open_ranges[lo, hi]
            if not open_ranges:
                break
            exact = sum(held for held, _ in open_ranges.values()) <= collect_limit
            cells = _changes_per_cell(data, list(open_ranges), None if exact else max(16, buckets // len(open_ranges)))
            narrowed: dict[tuple, tuple] = {}
            for i, (_, sought) in enumerate(open_ranges.values()):
                bounds, held, counts = _sizes_by_day(cells.get(i, []), days)
                for d, k, local in sought:
                    below = np.cumsum(counts[:, d])
                    j = int(np.searchsorted(below, local, "right"))
                    entry = narrowed.setdefault(bounds[j], (held[j], []))
                    entry[1].append((d, k, local - int(below[j] - counts[j, d])))
            if not exact and all(r in open_ranges and narrowed[r][0] == open_ranges[r][0] for r in narrowed):
                raise ArithmeticError("quantile search made no progress; the values are not finite numbers")
            open_ranges = narrowed
        return found, sizes
    finally:
        data.unpersist()


def _changes_per_cell(data: DataFrame, ranges, buckets: int | None) -> dict[int, list]:
    """Changes per range, cell and day; cells are single values without ``buckets``."""
    which = cell = None
    for i, (lo, hi) in enumerate(ranges):
        inside = F.col("v").between(lo, hi)
        place = (F.col("v") if buckets is None else
                 F.least(F.floor((F.col("v") / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2) * buckets), F.lit(buckets - 1)).cast("double"))
        which = F.when(inside, F.lit(i)) if which is None else which.when(inside, F.lit(i))
        cell = F.when(inside, place) if cell is None else cell.when(inside, place)
    rows = (data.select(which.alias("r"), cell.alias("cell"), "v", "day", "n").where(F.col("r").isNotNull())
            .groupBy("r", "cell", "day").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("held"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
    out: dict[int, list] = {}
    for row in rows:
        out.setdefault(row["r"], []).append(row)
    return out


def _sizes_by_day(rows: list, days: int):
    """Value bounds and number of changes of each cell in ascending order, and its size on each day."""
    cells: dict[float, list] = {}
    for row in rows:
        cells.setdefault(row["cell"], []).append(row)
    order = sorted(cells)
    counts = np.zeros((len(order), days + 2), np.int64)
    for j, c in enumerate(order):
        for row in cells[c]:
            counts[j, row["day"] - 1] += row["n"]
    bounds = [(min(r["lo"] for r in cells[c]), max(r["hi"] for r in cells[c])) for c in order]
    return bounds, [sum(r["held"] for r in cells[c]) for c in order], np.cumsum(counts, axis=1)


def interpolated_percentiles_by_day(states: DataFrame, col: str, qs, days: int) -> list[list[float | None]]:
    """The exact, linearly interpolated quantiles ``qs`` on each of the days 1 to ``days``; None without values.

    States are those of ``order_statistics_by_day``; positions are those of ``interpolated_percentiles``.
    """
    def position(n: int, q: float) -> float:
        return (n - 1) * (q * 100) / 100

    found, sizes = order_statistics_by_day(states, col, lambda n: {f(position(n, q)) for q in qs for f in (math.floor, math.ceil)}, days)

    def value(values: dict[int, float], n: int, q: float) -> float | None:
        if n == 0:
            return None
        at = position(n, q)
        below, above = values[math.floor(at)], values[math.ceil(at)]
        return below if below == above else below + (above - below) * (at - math.floor(at))

    return [[value(values, n, q) for q in qs] for values, n in zip(found, sizes)]
