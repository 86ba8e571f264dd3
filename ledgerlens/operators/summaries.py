"""Small summaries of every hour's payments, from which any period can be estimated later.

An hour keeps its exact number of payments, a HyperLogLog sketch of its senders and a KLL sketch
of its amounts.  Sketches have a bounded size and can be merged, so a period is answered from
the stored hours alone.  Periods are put together from blocks of 1, 2, 4, ... hours that many
periods share, so a period merges a number of blocks that grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import scoped_payments

#: Sizes of the sketches: senders are off by about 0.8%, ranks of amounts by about 0.3%.
SENDER_BITS, AMOUNT_SIZE = 14, 1024
#: All runs of whole days within a month of 31 days, as first and last step.
MONTH_RUNS = [(24 * first - 23, 24 * last) for first in range(1, 32) for last in range(first, 32)]


def store_hourly_summaries(ledger: DataFrame, path: str) -> DataFrame:
    """One row per hour with monitored payments, written to ``path``: ``step, payments, senders, amounts``.

    ``senders`` and ``amounts`` are null where an hour has none.
    """
    rows = scoped_payments(ledger, "step")
    rows.groupBy("step").agg(
        F.count(F.lit(1)).alias("payments"), F.hll_sketch_agg("nameOrig", SENDER_BITS).alias("senders"),
        F.kll_sketch_agg_double("amount", AMOUNT_SIZE).alias("amounts")).write.mode("overwrite").parquet(path)
    return ledger.sparkSession.read.parquet(path)


def blocks_of(first: int, last: int) -> list[tuple[int, int]]:
    """The fewest blocks that make up the steps ``first`` to ``last``, as (size, number); a block starts at size * number."""
    found = []
    while first <= last:
        size = 1
        while first % (2 * size) == 0 and first + 2 * size - 1 <= last:
            size *= 2
        found.append((size, first // size))
        first += size
    return found


def merged(rows: DataFrame, *keys: str) -> DataFrame:
    """Summaries of the same keys merged into one."""
    return rows.groupBy(*keys).agg(F.sum("payments").alias("payments"), F.hll_union_agg("senders").alias("senders"),
                                   F.kll_merge_agg_double("amounts").alias("amounts"))


def period_summaries(hours: DataFrame, periods=MONTH_RUNS) -> DataFrame:
    """Per period its exact ``payments``, and estimates of its distinct ``senders``, ``median_amount`` and ``p95_amount``.

    ``hours`` are stored summaries, ``periods`` pairs of first and last step, both inclusive.
    """
    spark = hours.sparkSession
    wanted = sorted(set(periods))
    parts = spark.createDataFrame([(a, b, size, k) for a, b in wanted for size, k in blocks_of(a, b)], "from_step bigint, to_step bigint, size bigint, block bigint")
    sizes = sorted({size for a, b in wanted for size, _ in blocks_of(a, b)})
    sized = hours.withColumn("size", F.explode(F.array(*(F.lit(s).cast("bigint") for s in sizes)))) if sizes else hours.withColumn("size", F.lit(1).cast("bigint"))
    placed = sized.withColumn("block", F.floor(F.col("step") / F.col("size"))).join(parts.select("size", "block").distinct(), ["size", "block"])
    found = merged(parts.join(merged(placed, "size", "block"), ["size", "block"]), "from_step", "to_step")
    every = spark.createDataFrame(wanted, "from_step bigint, to_step bigint")
    quantile = lambda q: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    return every.join(found, ["from_step", "to_step"], "left").select(
        "from_step", "to_step", F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce(F.hll_sketch_estimate("senders"), F.lit(0)).alias("senders"),
        quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount"))
