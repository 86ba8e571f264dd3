"""Equal-width histograms computed as Spark aggregations.

The value range comes from one grouped ``min``/``max`` (one row per
measure, so the driver reads a handful of numbers); each value then gets its
bin from arithmetic on those literals, so the counting is a plain partial
aggregation with map-side combine.  Empty bins are filled from a grid of
``bins`` rows per measure, a size set by the parameters, not the data.

Bin rules: ``lo`` and ``hi`` are the smallest and largest value, widened by
0.5 each way when equal; ``w = (hi - lo) / bins``; value ``x`` goes to bin
``floor((x - lo) / w) + 1`` and the maximum to the last bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, value_col: str, bins: int, measure_col: str | None = None) -> DataFrame:
    """Histogram of ``value_col`` in ``bins`` equal-width bins.

    ``values`` holds one row per observation; nulls and NaN are left out.
    With ``measure_col`` one histogram is built per distinct measure.
    Output: ``[measure,] bin INT, lower DOUBLE, upper DOUBLE, count BIGINT``,
    every bin present, none for a measure without values.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = values.sparkSession
    keys = [measure_col] if measure_col else []
    x = F.col(value_col).cast("double")
    obs = values.select(*keys, x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))

    grouped = obs.groupBy(*keys)
    ranges = {}
    for row in grouped.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect():
        lo, hi = row["lo"], row["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[row[measure_col] if measure_col else None] = (lo, (hi - lo) / float(bins))

    schema = (f"{measure_col} string, " if measure_col else "") + "bin int, lower double, upper double, count bigint"
    if not ranges:
        return spark.createDataFrame([], schema)

    def bin_of(lo, w):
        return F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")

    if measure_col:
        expr = None
        for m, (lo, w) in ranges.items():
            cond = F.col(measure_col) == m
            expr = F.when(cond, bin_of(lo, w)) if expr is None else expr.when(cond, bin_of(lo, w))
    else:
        (lo, w), = ranges.values()
        expr = bin_of(lo, w)
    counts = obs.select(*keys, expr.alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))

    grid_rows = []
    for m, (lo, w) in ranges.items():
        for i in range(1, bins + 1):
            cells = (lo + (i - 1) * w, lo + i * w)
            grid_rows.append(((m,) if measure_col else ()) + (i,) + cells)
    grid = spark.createDataFrame(grid_rows, (f"{measure_col} string, " if measure_col else "")
                                 + "bin int, lower double, upper double")
    out = grid.join(counts, keys + ["bin"], "left").select(
        *keys, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out.orderBy(*keys, "bin")
