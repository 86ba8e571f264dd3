"""Risk that spreads from alerted accounts along the money they pay.

Each account passes a damped share of its risk on to those it pays, in proportion to the
amounts.  Only accounts that pay others can pass risk on, so the rest can wait for one last
step.  Among those left, again some pay none of the others left, and so on.  The repeated rounds
run over the few payments at the core, where money can circle; then each layer around it, from
the inside out, gets its risk in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.taint import payments_in_cents

#: Rounds computed in one job.
AT_ONCE = 8


def payment_shares(payments: DataFrame) -> DataFrame:
    """``payer, payee, share``: what the payer paid this payee, divided by all that it paid others."""
    sums = payments_in_cents(payments.withColumn("step", F.lit(0).cast("bigint"))).where("payer != payee").groupBy("payer", "payee").agg(F.sum("cents").alias("cents"))
    return sums.join(sums.groupBy("payer").agg(F.sum("cents").alias("total")), "payer").select("payer", "payee", (F.col("cents") / F.col("total")).alias("share"))


def received_risk(risk: DataFrame, shares: DataFrame, damping: float) -> DataFrame:
    """What each payee gets of its payers' risk."""
    return shares.join(risk, shares["payer"] == risk["account_id"]).groupBy(F.col("payee").alias("account_id")).agg(
        (damping * F.sum(F.col("risk") * F.col("share"))).alias("risk"))


def alert_risk_spread(alerts: DataFrame, payments: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``account_id, alerted, risk`` of every account that is alerted, pays or is paid.

    An alerted account starts with a risk of 1.  What a round adds shrinks by ``damping`` at least from round to round, so
    the rounds end once all that could still follow, for all accounts together, is at most ``tolerance``.
    Intermediate tables go to ``work_dir``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = payments.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    shares = kept(payment_shares(payments), "shares")
    alerted = kept(alerts.where(F.col("account_id").isNotNull()).select("account_id", F.lit(1.0).alias("risk")).distinct(), "alerted")
    layers, core, before, left = [], shares, float("inf"), shares.count()
    while 2 * left < before:  # as long as a layer takes more than half of the payments off
        before = left
        payers = core.select(F.col("payer").alias("account_id")).distinct()
        core = kept(core.join(payers, core["payee"] == payers["account_id"], "left_semi"), f"layer={len(layers)}")
        layers.append((core, kept(alerted.join(payers, "account_id", "left_semi"), f"alerted-layer={len(layers)}")))
        left = core.count()
    between, start = layers.pop()
    risk, total, rounds, follows = start, start.count(), 0, float("inf")
    while follows > tolerance:
        for _ in range(AT_ONCE):
            risk = start.unionByName(received_risk(risk, between, damping)).groupBy("account_id").agg(F.sum("risk").alias("risk"))
        rounds += AT_ONCE
        risk = kept(risk, f"round={rounds}")
        before, total = total, risk.agg(F.coalesce(F.sum("risk"), F.lit(0.0))).first()[0]
        follows = (total - before) * damping ** AT_ONCE / (1 - damping ** AT_ONCE) / (1 - damping)  # with the layers around
    for paid, begin in reversed(layers):
        risk = begin.unionByName(received_risk(risk, paid, damping)).groupBy("account_id").agg(F.sum("risk").alias("risk"))
    everyone = shares.select(F.col("payer").alias("account_id")).unionByName(shares.select(F.col("payee").alias("account_id"))).select("account_id", F.lit(0.0).alias("risk"), F.lit(False).alias("alerted"))
    parts = everyone.distinct().unionByName(received_risk(risk, shares, damping).withColumn("alerted", F.lit(False))).unionByName(alerted.withColumn("alerted", F.lit(True)))
    return parts.groupBy("account_id").agg(F.max("alerted").alias("alerted"), F.sum("risk").alias("risk"))
