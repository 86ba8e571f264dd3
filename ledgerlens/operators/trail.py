"""Following labelled fraud money onward, payment by payment, over any number of hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import clean_amount
from ledgerlens.operators.movement import payment_edges
from ledgerlens.sources.ledger import monitored
from ledgerlens.sources.workspace import fresh_folder


def fraud_money_trail(payments: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """Every payment that may carry labelled fraud money, with the fewest hops from a labelled payment.

    A monitored payment is on the trail when it is labelled, or when its
    sender received a payment of the trail 1 to ``max_step_gap`` hours before.
    The search goes level by level: each level's receivers, one row per
    account and hour, are matched with the payments that leave them soon
    after, keyed on (account, time bin) so that a hub is spread over time.
    Every level is stored as Parquet, which cuts the lineage, and only its
    row count reaches the driver.  Copies of a payment count once.
    """
    if max_step_gap < 1:
        raise ValueError("max_step_gap must be at least 1")
    spark, g = payments.sparkSession, max_step_gap
    folder = fresh_folder(spark, "fraud-trail")
    labels = monitored(payments).groupBy("txn_id").agg(F.max("isFraud").alias("isFraud"))
    edges = payment_edges(payments).dropDuplicates(["txn_id"]).join(labels, "txn_id").select(
        "txn_id", "step", "nameOrig", "nameDest", clean_amount(F.col("amount")).alias("amount"), "isFraud",
        F.floor(F.col("step") / g).alias("step_bin"))
    edges.write.parquet(f"{folder}/payments")
    edges = spark.read.parquet(f"{folder}/payments")

    hops, level = 0, edges.where(F.col("isFraud") == 1)
    while True:
        level.drop("isFraud", "step_bin").write.parquet(f"{folder}/trail/hops={hops}")
        found = spark.read.parquet(f"{folder}/trail/hops={hops}")
        trail = spark.read.parquet(f"{folder}/trail")
        if found.isEmpty():
            return trail.select("txn_id", "step", "nameOrig", "nameDest", "amount", F.col("hops").cast("bigint"))
        arrivals = found.select(F.col("nameDest").alias("holder"), F.col("step").alias("since")).distinct().select(
            "*", F.explode(F.sequence(F.floor((F.col("since") + 1) / g), F.floor((F.col("since") + g) / g))).alias("b"))
        onward = ((F.col("nameOrig") == F.col("holder")) & (F.col("step_bin") == F.col("b"))
                  & (F.col("step") > F.col("since")) & (F.col("step") - F.col("since") <= g))
        level = edges.join(arrivals, onward, "left_semi").join(trail.select("txn_id"), "txn_id", "left_anti")
        hops += 1
