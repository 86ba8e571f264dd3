"""Rings: senders and receivers that pay each other far more densely than ordinary customers do.

Senders and receivers form a two-sided graph with one edge per pair that paid, however often.
Its density is edges per account.  Peeling removes, pass by pass, all accounts whose number of
partners lies below 2 * (1 + slack) times the density of what is left.  The densest of these
remainders has at least 1 / (2 * (1 + slack)) of the greatest density that any group has, after
a number of passes that grows with the logarithm of the accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import monitored


def paying_pairs(payments: DataFrame) -> DataFrame:
    """Distinct ``sender, receiver`` of monitored payments between two different accounts."""
    pairs = monitored(payments).select(F.col("nameOrig").alias("sender"), F.col("nameDest").alias("receiver"))
    return pairs.where("sender != receiver").distinct()  # null accounts fail the comparison


def densest_group(pairs: DataFrame, work_dir: str, slack: float = 0.1) -> tuple[DataFrame, float]:
    """The pairs of a group of nearly the greatest density, with each side's number of ``receivers`` and ``senders``.

    Every pass stores what is left, so it reads one table that shrinks by a constant factor.
    """
    spark, left, best, step = pairs.sparkSession, pairs, (None, 0.0), 0
    while True:
        paid = left.groupBy("sender").agg(F.count(F.lit(1)).alias("receivers"))
        got = left.groupBy("receiver").agg(F.count(F.lit(1)).alias("senders"))
        left.join(paid, "sender").join(got, "receiver").write.mode("overwrite").parquet(f"{work_dir}/pass={step}")
        left = spark.read.parquet(f"{work_dir}/pass={step}")
        edges, senders, receivers = left.agg(F.count(F.lit(1)), F.count_distinct("sender"), F.count_distinct("receiver")).first()
        if edges == 0:
            return best
        density = edges / (senders + receivers)
        if density > best[1]:
            best = left, density
        least = 2 * (1 + slack) * density
        left, step = left.where((F.col("receivers") > least) & (F.col("senders") > least)).select("sender", "receiver"), step + 1


def dense_payment_groups(payments: DataFrame, work_dir: str, min_density: float = 1.0, slack: float = 0.1) -> DataFrame:
    """Groups of at least ``min_density``, densest first: ``group_no, account_id, role, partners, density``.

    The pairs of a group are removed before the next one is sought, so an account can be in several groups.
    Intermediate tables go to ``work_dir``.
    """
    if min_density <= 0:
        raise ValueError("min_density must be above 0")
    spark, found = payments.sparkSession, []
    paying_pairs(payments).write.mode("overwrite").parquet(f"{work_dir}/pairs=0")
    while True:
        pairs = spark.read.parquet(f"{work_dir}/pairs={len(found)}")
        group, density = densest_group(pairs, f"{work_dir}/group={len(found) + 1}", slack)
        if density < min_density:
            break
        sides = [group.select(F.col(account).alias("account_id"), F.lit(role).alias("role"), F.col(partners).alias("partners")).distinct()
                 for account, role, partners in (("sender", "sender", "receivers"), ("receiver", "receiver", "senders"))]
        found.append(sides[0].unionByName(sides[1]).select(F.lit(len(found) + 1).cast("bigint").alias("group_no"), "*", F.lit(density).alias("density")))
        pairs.join(group, ["sender", "receiver"], "left_anti").write.mode("overwrite").parquet(f"{work_dir}/pairs={len(found)}")
    nothing = spark.createDataFrame([], "group_no bigint, account_id string, role string, partners bigint, density double")
    return reduce(DataFrame.unionByName, found, nothing)
