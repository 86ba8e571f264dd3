"""How much labelled fraud money each account received and still holds.

Money mixes in an account: a payment carries the same share of fraud money as the payer's
balance.  Balances depend on amounts alone, so they are found first, with running sums per
account and hour.  Fraud money then moves forward in time, one period after another.  Within a
period it moves hop by hop: each round takes the amounts that arrived in the round before
through their accounts' later hours and on to the receivers.  Shares of a sum add up to the
share of the whole, so rounds only ever handle what is new, and each payment is read once per
hop within its period, however long the trail is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import CENTS
from ledgerlens.sources.ledger import monitored

#: Fraud money, in cents over all accounts, that may stay where it is when a period ends.
LEFT_OUT = 0.001


def payments_in_cents(ledger: DataFrame) -> DataFrame:
    """Monitored payments between known accounts, once per ``txn_id``: ``step, payer, payee, cents, isFraud``."""
    rows = monitored(ledger).where(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("step").isNotNull()
                                   & ~F.isnan("amount") & (F.abs("amount") < float("inf")))
    cents = (F.col("amount").cast(CENTS) * 100).cast("bigint")
    return rows.dropDuplicates(["txn_id"]).select(
        "step", F.col("nameOrig").alias("payer"), F.col("nameDest").alias("payee"), cents.alias("cents"), F.coalesce("isFraud", F.lit(0)).alias("isFraud")).where("cents > 0")


def paying_hours(payments: DataFrame) -> DataFrame:
    """Per account and hour in which it pays: the larger of its balance and what it pays, and the share it keeps.

    A balance that never falls below 0 is the running sum of all moves less its lowest point so far.
    """
    sides = payments.select(F.col("payer").alias("account"), "step", F.col("cents").alias("paid"), F.lit(0).alias("got")).unionByName(
        payments.select(F.col("payee").alias("account"), "step", F.lit(0).alias("paid"), F.col("cents").alias("got")))
    hours = sides.groupBy("account", "step").agg(F.sum("paid").alias("paid"), F.sum("got").alias("got"))
    earlier = Window.partitionBy("account").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sums = hours.withColumn("sum", F.coalesce(F.sum(F.col("got") - F.col("paid")).over(earlier), F.lit(0)))
    lowest = F.least(F.coalesce(F.min(F.col("sum") - F.col("paid")).over(earlier), F.lit(0)), F.lit(0))
    base = F.greatest(F.col("balance"), F.col("paid")).cast("double")
    return (sums.withColumn("balance", F.col("sum") - lowest).where("paid > 0")
            .select("account", "step", base.alias("base"), (1 - F.col("paid") / base).alias("keeps")))


def passed_on(arrived: DataFrame, hours: DataFrame) -> DataFrame:
    """What happens to fraud money that ``arrived`` (``account, step, taint``): ``got``, what is ``left`` at the period's
    end, and in ``out`` the fraud money per cent paid in each later hour.

    An account has at most one arrival and one payment entry per hour of the period.
    """
    events = arrived.select("account", "step", F.lit(1).alias("order"), "taint", F.lit(0.0).alias("base"), F.lit(1.0).alias("keeps")).unionByName(
        hours.join(arrived.select("account").distinct(), "account", "left_semi").select(
            "account", "step", F.lit(0).alias("order"), F.lit(0.0).alias("taint"), "base", "keeps"))
    # Payments of an hour come before what arrives in it.
    grouped = events.groupBy("account").agg(F.array_sort(F.collect_list(F.struct("step", "order", "taint", "base", "keeps"))).alias("events"), F.sum("taint").alias("got"))
    start = F.struct(F.lit(0.0).alias("held"), F.array().cast("array<struct<step:bigint,rate:double>>").alias("out"))

    def move(state, event):
        pays = (event["order"] == 0) & (state["held"] > 0)
        rate = F.array(F.struct(event["step"].alias("step"), (state["held"] / event["base"]).alias("rate")))
        return F.struct((state["held"] * event["keeps"] + event["taint"]).alias("held"), F.when(pays, F.concat(state["out"], rate)).otherwise(state["out"]).alias("out"))

    end = grouped.select("account", "got", F.aggregate("events", start, move).alias("end"))
    return end.select("account", "got", F.col("end.held").alias("left"), F.col("end.out").alias("out"))


def tainted_amounts(ledger: DataFrame, work_dir: str, period: int = 168) -> DataFrame:
    """Per account with at least 0.01 of fraud money: ``received``, all that reached it, and ``held``, what it has left.

    Time is cut into periods of ``period`` hours; intermediate tables go to ``work_dir``.
    """
    spark = ledger.sparkSession

    def kept(rows: DataFrame, name: str, *by: str) -> DataFrame:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{work_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{name}")

    number = F.floor(F.col("step") / period).alias("period")
    single = kept(payments_in_cents(ledger), "payments")
    hours = kept(paying_hours(single).select("*", number), "hours", "period")
    # Labelled payments bring their whole sum; the others pass on a share.
    all_sums = kept(single.groupBy("step", "payer", "payee", (F.col("isFraud") == 1).alias("labelled")).agg(
        F.sum("cents").alias("cents")).select("*", number), "sums", "period")
    periods = sorted(r["period"] for r in all_sums.select("period").distinct().collect())  # one row per period
    nothing = spark.createDataFrame([], "account string, left double")
    held, received = nothing, []
    for p in periods:
        sums = all_sums.where((F.col("period") == p) & ~F.col("labelled"))
        mine = hours.where(F.col("period") == p)
        fresh = all_sums.where((F.col("period") == p) & F.col("labelled")).groupBy(F.col("payee").alias("account"), "step").agg(
            F.sum("cents").cast("double").alias("taint"), F.sum("cents").cast("double").alias("counted"))
        before = held.select("account", F.lit(p * period - 1).cast("bigint").alias("step"), F.col("left").alias("taint"), F.lit(0.0).alias("counted"))
        arrived, lefts = fresh.unionByName(before), []
        while True:
            arrived = kept(arrived, f"period={p}/arrived={len(lefts)}")
            if (arrived.agg(F.sum("taint")).first()[0] or 0) <= LEFT_OUT:
                break
            received.append(arrived.groupBy("account").agg(F.sum("counted").alias("received")))
            moved = kept(passed_on(arrived.groupBy("account", "step").agg(F.sum("taint").alias("taint")), mine), f"period={p}/moved={len(lefts)}")
            lefts.append(moved.select("account", "left"))
            rates = moved.select(F.col("account").alias("payer"), F.inline("out"))
            taint = F.sum(F.col("rate") * F.col("cents"))
            arrived = rates.join(sums, ["payer", "step"]).groupBy(F.col("payee").alias("account"), "step").agg(taint.alias("taint"), taint.alias("counted"))
        held = kept(reduce(DataFrame.unionByName, lefts, nothing).groupBy("account").agg(F.sum("left").alias("left")).where("left > 0"), f"period={p}/held")
    got = reduce(DataFrame.unionByName, received, spark.createDataFrame([], "account string, received double"))
    total = got.groupBy("account").agg(F.sum("received").alias("received")).where("received >= 1")
    rounded = lambda c: F.round(F.coalesce(F.col(c), F.lit(0.0)) / 100, 2)
    return total.join(held, "account", "left").select(F.col("account").alias("account_id"), rounded("received").alias("received"), rounded("left").alias("held"))
