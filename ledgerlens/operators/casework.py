"""Case views for investigators: the payments around alerted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import cent_sum, cent_total
from ledgerlens.operators.kpis import ordered_rules
from ledgerlens.sources.ledger import monitored


def alerted_account_transactions(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every monitored payment sent or received by an alerted account, once per role.

    Alerted accounts are the distinct non-null ``account_id`` values.  The
    payments are joined to them twice, on the sender and on the receiver, so
    a self-payment appears in both roles.  The account set is deduplicated
    first, so each payment matches an account at most once per role.
    """
    accounts = alerts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    rows = monitored(ledger).select("txn_id", "step", "type", "amount", "nameOrig", "nameDest")
    sent = rows.join(accounts, rows["nameOrig"] == accounts["account_id"]).select(
        "account_id", F.lit("sender").alias("role"), "txn_id", "step", "type", "amount",
        F.col("nameDest").alias("counterparty"))
    received = rows.join(accounts, rows["nameDest"] == accounts["account_id"]).select(
        "account_id", F.lit("receiver").alias("role"), "txn_id", "step", "type", "amount",
        F.col("nameOrig").alias("counterparty"))
    return sent.unionByName(received)


def alert_case_summary(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per alerted account: its alerts, and its monitored payments out and in with their counterparties.

    Alert side: ``alert_count`` rows, ``total_alert_amount`` (cent-rounded
    sum) and ``rules`` (distinct codes, reporting order).  Ledger side:
    ``payments_sent``/``amount_sent`` as sender, ``payments_received``/
    ``amount_received`` as receiver and ``counterparties``, the distinct
    accounts on the other side; 0 when the account has no monitored payment.
    Only payments of alerted accounts are aggregated, first per (account,
    direction, counterparty), so a hub account is reduced map-side.
    """
    per_account = alerts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        cent_total(F.col("alert_amount")).alias("total_alert_amount"),
        ordered_rules(F.col("rule")).alias("rules"))
    rows = monitored(ledger)
    out = rows.where(F.col("nameOrig").isNotNull()).select(
        F.col("nameOrig").alias("account_id"), F.lit(True).alias("outgoing"), "amount",
        F.col("nameDest").alias("counterparty"))
    inc = rows.where(F.col("nameDest").isNotNull()).select(
        F.col("nameDest").alias("account_id"), F.lit(False).alias("outgoing"), "amount",
        F.col("nameOrig").alias("counterparty"))
    flows = (out.unionByName(inc).join(per_account.select("account_id"), "account_id", "left_semi")
             .groupBy("account_id", "outgoing", "counterparty")
             .agg(F.count(F.lit(1)).alias("n"), cent_sum(F.col("amount")).alias("cents")))
    totals = flows.groupBy("account_id").agg(
        F.sum(F.when(F.col("outgoing"), F.col("n"))).alias("payments_sent"),
        F.sum(F.when(F.col("outgoing"), F.col("cents"))).alias("amount_sent"),
        F.sum(F.when(~F.col("outgoing"), F.col("n"))).alias("payments_received"),
        F.sum(F.when(~F.col("outgoing"), F.col("cents"))).alias("amount_received"),
        F.count_distinct("counterparty").alias("counterparties"))
    zero = F.lit(0)
    return per_account.join(totals, "account_id", "left").select(
        "account_id", "alert_count", "total_alert_amount", "rules",
        F.coalesce("payments_sent", zero).cast("bigint").alias("payments_sent"),
        F.coalesce("amount_sent", zero).cast("double").alias("amount_sent"),
        F.coalesce("payments_received", zero).cast("bigint").alias("payments_received"),
        F.coalesce("amount_received", zero).cast("double").alias("amount_received"),
        F.coalesce("counterparties", zero).cast("bigint").alias("counterparties"))


def mule_accounts(ledger: DataFrame, min_senders: int = 3, min_receivers: int = 3,
                  min_pass_through: float = 0.8) -> DataFrame:
    """Money-mule pattern per account and simulated day: funds in from several senders passed on to several
    receivers.

    A day is 24 steps (``floor((step - 1) / 24) + 1``).  An account-day is
    flagged when it received monitored payments from at least
    ``min_senders`` distinct senders, sent to at least ``min_receivers``
    distinct receivers, and sent at least ``min_pass_through`` of what it
    received (cent-rounded sums).  Both sides are grouped per (account, day)
    before they meet, and distinct counts spread a hub over its
    counterparties first, so a busy account never lands whole in one task.
    """
    rows = monitored(ledger).where(F.col("step").isNotNull())
    day = (F.floor((F.col("step") - 1) / 24) + 1).alias("day")
    inflow = rows.where(F.col("nameDest").isNotNull()).groupBy(F.col("nameDest").alias("account_id"), day).agg(
        F.count_distinct("nameOrig").alias("senders_in"), cent_sum(F.col("amount")).alias("cents_in"))
    outflow = rows.where(F.col("nameOrig").isNotNull()).groupBy(F.col("nameOrig").alias("account_id"), day).agg(
        F.count_distinct("nameDest").alias("receivers_out"), cent_sum(F.col("amount")).alias("cents_out"))
    both = inflow.join(outflow, ["account_id", "day"])
    ratio = F.try_divide(F.col("cents_out").cast("double"), F.col("cents_in").cast("double"))
    return both.where((F.col("senders_in") >= min_senders) & (F.col("receivers_out") >= min_receivers)
                      & (ratio >= min_pass_through)).select(
        "account_id", F.col("day").cast("bigint"), F.col("senders_in").cast("bigint"),
        F.col("cents_in").cast("double").alias("amount_in"), F.col("receivers_out").cast("bigint"),
        F.col("cents_out").cast("double").alias("amount_out"), ratio.alias("pass_through"))
