"""Alerts as each day's screening would have raised them, for all days from one pass over the ledger.

Every rule's state is kept per arrival day and added up over time, so a sender (or a sender's
bucket) has one row per day on which something new arrived, not one per day screened.  Such a
row holds from its day until the next one, and an alert it raises counts for all days between.
The thresholds of velocity alerts come from one search over all days
(``functions.quantiles.order_statistics_by_day``).  Two payments of a chain raise their alert on
the day the later one arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import DORMANT_ACTIVITY, RAPID_MOVEMENT, RULE_CODES, STRUCTURING, VELOCITY_SPIKE
from ledgerlens.functions.money import cents
from ledgerlens.functions.quantiles import interpolated_percentiles_by_day
from ledgerlens.operators.movement import hop_pairs, payment_edges
from ledgerlens.operators.quality import MONTH_START_UTC
from ledgerlens.sources.ledger import scoped_payments


def with_arrival_day(ledger: DataFrame, start_utc: str = MONTH_START_UTC) -> DataFrame:
    """``ledger`` with ``day``, the first day whose end lies after the record's arrival (1 at least)."""
    start = F.unix_micros(F.to_timestamp(F.lit(start_utc + "+00:00")))
    day = F.floor((F.unix_micros("received_at") - start) / F.lit(86_400_000_000)) + 1
    return ledger.withColumn("day", F.greatest(day, F.lit(1)))


def _held(states: DataFrame, keys: list[str], days: int) -> DataFrame:
    """States with ``until``, the day on which the next state of the same key replaces them."""
    following = Window.partitionBy(*keys).orderBy("day")
    return states.withColumn("until", F.coalesce(F.lead("day").over(following), F.lit(days + 1)))


def structuring_spans(rows: DataFrame, days: int, window: int = 72, individual_max: float = 10000,
                      combined_min: float = 10000, min_count: int = 2) -> DataFrame:
    """``account_id, day, until`` of every state in which a sender's bucket raises a structuring alert."""
    small = scoped_payments(rows, "nameOrig", "step").where(F.col("amount") < individual_max)
    keys = ["nameOrig", "bucket"]
    # A receiver counts from the first day on which one of its payments arrived.
    receivers = small.groupBy("nameOrig", F.floor(F.col("step") / window).alias("bucket"), "nameDest", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("amount"))).alias("total"))
    first = F.row_number().over(Window.partitionBy(*keys, "nameDest").orderBy("day")) == 1
    per_day = receivers.withColumn("fresh", (first & F.col("nameDest").isNotNull()).cast("int")).groupBy(*keys, "day").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("fresh").alias("receivers"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    states = per_day.select(*keys, "day", *(F.sum(c).over(so_far).alias(c) for c in ("n", "total", "receivers")))
    fires = (F.col("n") >= min_count) & (F.col("total") >= F.lit(combined_min)) & (F.col("receivers") > 1)
    return _held(states, keys, days).where(fires).select(F.col("nameOrig").alias("account_id"), "day", "until")


def sender_states(rows: DataFrame, days: int) -> DataFrame:
    """Per sender and arrival day: totals, first and last hour and earliest payment of all that has arrived."""
    payments = scoped_payments(rows, "nameOrig")
    stepped = F.col("step").isNotNull()
    per_day = payments.groupBy("nameOrig", "day").agg(
        F.count("amount").alias("n"), F.sum(cents(F.col("amount"))).alias("total"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"),
        F.min(F.when(stepped & F.col("amount").isNotNull(), F.struct("step", "txn_id", "amount"))).alias("earliest"))
    so_far = Window.partitionBy("nameOrig").orderBy("day")
    states = per_day.select(
        "nameOrig", "day", F.sum("n").over(so_far).alias("n"),
        F.coalesce(F.sum("total").over(so_far).cast("double"), F.lit(0.0)).alias("total"),
        F.min("first_step").over(so_far).alias("first_step"), F.max("last_step").over(so_far).alias("last_step"),
        F.min("earliest").over(so_far)["amount"].alias("earliest_amount"))
    return _held(states, ["nameOrig"], days).withColumnRenamed("nameOrig", "account_id")


def dormancy_spans(states: DataFrame, min_gap: int = 30, min_reactivation_amount: float = 50000) -> DataFrame:
    """``account_id, day, until`` of every sender state that raises a dormancy alert."""
    return states.where((F.col("last_step") - F.col("first_step") >= min_gap)
                        & (F.col("earliest_amount") >= min_reactivation_amount)).select("account_id", "day", "until")


def velocity_spans(states: DataFrame, days: int, percentile: float = 95, min_count: int = 2) -> DataFrame:
    """``account_id, day, until`` for each day on which a sender's total reaches that day's threshold."""
    thresholds = [t for t, in interpolated_percentiles_by_day(states, "total", [percentile / 100], days)]
    known = [t for t in thresholds if t is not None]
    if not known:
        return states.where(F.lit(False)).select("account_id", "day", "until")
    at = F.array(*(F.lit(t).cast("double") for t in thresholds))
    firing = F.filter(F.sequence("day", F.col("until") - 1), lambda d: F.col("total") >= F.get(at, d.cast("int") - 1))
    candidates = states.where((F.col("n") >= min_count) & (F.col("total") >= min(known)))
    return candidates.select("account_id", F.explode(firing).alias("day")).withColumn("until", F.col("day") + 1)


def movement_spans(rows: DataFrame, days: int, max_step_gap: int = 24) -> DataFrame:
    """``account_id, day, until`` of every two-hop chain, from the arrival of its second record on."""
    # The day travels in the place of the payment's id, which the pairing hands through.
    edges = payment_edges(rows.drop("txn_id").withColumnRenamed("day", "txn_id"))
    return hop_pairs(edges, edges, max_step_gap).select(
        F.col("account_a").alias("account_id"), F.greatest("txn_id_1", "txn_id_2").alias("day"), F.lit(days + 1).alias("until"))


def daily_alert_history(ledger: DataFrame, states_path: str) -> DataFrame:
    """Per day and rule: its ``alerts`` over all records received by the day's end, and ``new_accounts`` flagged
    for the first time.

    Days run from 1 to the one in which the last record arrived.  Sender states are stored at ``states_path``, as
    several rules read them.
    """
    spark = ledger.sparkSession
    rows = with_arrival_day(ledger)
    days = rows.agg(F.max("day")).first()[0] or 0
    sender_states(rows, days).write.mode("overwrite").parquet(states_path)
    states = spark.read.parquet(states_path)
    spans = {STRUCTURING: structuring_spans(rows, days), VELOCITY_SPIKE: velocity_spans(states, days),
             DORMANT_ACTIVITY: dormancy_spans(states), RAPID_MOVEMENT: movement_spans(rows, days)}
    # Spans are counted per account first, so that one account's many alerts are combined where they arise.
    parts = [s.groupBy("account_id", "day", "until").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit(r)) for r, s in spans.items()]
    found = reduce(DataFrame.unionByName, parts)
    changes = found.select("rule", F.inline(F.array(
        F.struct("day", F.col("n").alias("change"), F.lit(0).alias("new")),
        F.struct(F.col("until").alias("day"), (-F.col("n")).alias("change"), F.lit(0).alias("new")))))
    firsts = found.groupBy("rule", "account_id").agg(F.min("day").alias("day")).select("rule", "day", F.lit(0).cast("bigint").alias("change"), F.lit(1).alias("new"))
    grid = spark.createDataFrame([(r, d, 0, 0) for r in RULE_CODES for d in range(1, days + 1)], "rule string, day bigint, change bigint, new int")
    per_day = changes.unionByName(firsts).unionByName(grid).groupBy("rule", "day").agg(F.sum("change").alias("change"), F.sum("new").alias("new_accounts"))
    so_far = Window.partitionBy("rule").orderBy("day")
    return per_day.select("day", "rule", F.sum("change").over(so_far).alias("alerts"), "new_accounts").where(F.col("day") <= days)
