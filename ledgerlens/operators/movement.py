"""Rapid movement: A pays B, then B pays someone other than A within a short time.

A plain join on the intermediary would pair every payment into an account
with every payment out of it over all history, and put a hub account's
rows in one task.  Instead each payment out (hop 2) gets the time bin
``floor(step / g)`` for ``g = max_step_gap``, and each payment in (hop 1) is
exploded over the one or two bins its window ``(step, step + g]`` touches.
The join key is (account, bin), so a hub is spread over its time bins, each
qualifying pair meets in exactly one bin (nothing to deduplicate), and the
exact interval and ``C != A`` tests run as the join's residual condition.
Adaptive execution can split a bin that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import RAPID_MOVEMENT
from ledgerlens.functions.money import CENTS
from ledgerlens.sources.ledger import monitored


def payment_edges(ledger: DataFrame) -> DataFrame:
    """Monitored payments with both accounts and a step, as graph edges."""
    rows = monitored(ledger).where(
        F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("step").isNotNull())
    tid = F.col("txn_id") if "txn_id" in ledger.columns else F.lit(None).cast("bigint")
    return rows.select(tid.alias("txn_id"), "step", "nameOrig", "nameDest", "amount")


def hop_pairs(first: DataFrame, second: DataFrame, max_step_gap: int) -> DataFrame:
    """Pairs (hop 1 from ``first``, hop 2 from ``second``) with 0 < step_2 - step_1 <= g and C != A."""
    g = max_step_gap
    hop1 = first.select(
        F.col("txn_id").alias("txn_id_1"), F.col("step").alias("step_1"),
        F.col("nameOrig").alias("account_a"), F.col("nameDest").alias("account_b"),
        F.col("amount").alias("amount_1"),
        F.explode(F.sequence(F.floor((F.col("step") + 1) / g), F.floor((F.col("step") + g) / g))).alias("bin"))
    hop2 = second.select(
        F.col("txn_id").alias("txn_id_2"), F.col("step").alias("step_2"),
        F.col("nameOrig").alias("account_b"), F.col("nameDest").alias("account_c"),
        F.col("amount").alias("amount_2"), F.floor(F.col("step") / g).alias("bin"))
    cond = ((hop1["account_b"] == hop2["account_b"]) & (hop1["bin"] == hop2["bin"])
            & (hop2["step_2"] > hop1["step_1"]) & (hop2["step_2"] - hop1["step_1"] <= g)
            & (hop2["account_c"] != hop1["account_a"]))
    return hop1.join(hop2, cond, "inner").select(
        "txn_id_1", "step_1", "account_a", hop1["account_b"].alias("account_b"), "amount_1",
        "txn_id_2", "step_2", "account_c", "amount_2",
        (F.col("step_2") - F.col("step_1")).alias("step_gap"))


def chain_evidence(ledger: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """Every two-hop pair behind a rapid-movement alert; repeated payments give repeated pairs."""
    if max_step_gap < 1:
        raise ValueError("max_step_gap must be at least 1")
    edges = payment_edges(ledger)
    return hop_pairs(edges, edges, max_step_gap).withColumn("rule", F.lit(RAPID_MOVEMENT))


def pairs_to_alerts(pairs: DataFrame) -> DataFrame:
    """Two-hop pairs in the five-column alert layout; the originator A is the flagged account."""
    details = F.concat(
        F.lit("Funds moved through intermediary "), F.col("account_b"), F.lit(" to "), F.col("account_c"),
        F.lit(" within "), F.col("step_gap").cast("string"), F.lit(" hours"))
    return pairs.select(
        F.col("account_a").alias("account_id"),
        F.lit(RAPID_MOVEMENT).alias("rule"),
        F.col("amount_1").alias("alert_amount"),
        details.alias("alert_details"),
        F.lit(2).cast("bigint").alias("transaction_count"),
    )


def rapid_movement_alerts(ledger: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """One alert per qualifying pair of payments; identical pairs give identical rows."""
    return pairs_to_alerts(chain_evidence(ledger, max_step_gap))


def amount_matched_chains(ledger: DataFrame, min_ratio: float, max_ratio: float,
                          max_step_gap: int = 24) -> DataFrame:
    """Two-hop pairs whose second payment passes on ``min_ratio`` to ``max_ratio`` of the first."""
    pairs = chain_evidence(ledger, max_step_gap).where(
        F.col("amount_1").isNotNull() & F.col("amount_2").isNotNull() & (F.col("amount_1") > 0))
    ratio = F.col("amount_2") / F.col("amount_1")
    return pairs.withColumn("ratio", ratio).where(F.col("ratio").between(min_ratio, max_ratio)).select(
        "txn_id_1", "txn_id_2", "account_a", "account_b", "account_c",
        "step_1", "step_2", "amount_1", "amount_2", "ratio")


def intermediary_hubs(ledger: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """Per intermediary B: chains through it, distinct originators, destinations and payments in and out."""
    return chain_evidence(ledger, max_step_gap).groupBy("account_b").agg(
        F.count(F.lit(1)).alias("chain_count"),
        F.count_distinct("account_a").alias("originators"),
        F.count_distinct("account_c").alias("destinations"),
        F.count_distinct("txn_id_1").alias("in_payments"),
        F.count_distinct("txn_id_2").alias("out_payments"),
    )


def multi_hop_chains(ledger: DataFrame, hops: int = 3, max_step_gap: int = 24) -> DataFrame:
    """Chains of ``hops`` payments, each within ``max_step_gap`` of the previous, visiting no account twice.

    Each extension is the same binned join as the two-hop rule, keyed on the
    chain's last account and the time bin of the next payment; exact copies
    of one ``txn_id`` count once.  A hub can make the true output very large;
    it is returned whole.
    """
    if not 2 <= hops <= 4:
        raise ValueError("hops must be between 2 and 4")
    g = max_step_gap
    edges = payment_edges(ledger).dropDuplicates(["txn_id"])
    chains = edges.where(F.col("nameOrig") != F.col("nameDest")).select(
        F.array("txn_id").alias("txn_ids"), F.array("nameOrig", "nameDest").alias("accounts"),
        F.col("step").alias("first_step"), F.col("step").alias("last_step"),
        F.col("amount").alias("first_amount"), F.col("amount").alias("last_amount"),
        F.col("nameDest").alias("tail"))
    nxt = edges.select(
        F.col("txn_id").alias("n_txn"), F.col("step").alias("n_step"), F.col("nameOrig").alias("n_from"),
        F.col("nameDest").alias("n_to"), F.col("amount").alias("n_amount"),
        F.floor(F.col("step") / g).alias("n_bin"))
    for _ in range(hops - 1):
        ext = chains.withColumn(
            "bin", F.explode(F.sequence(F.floor((F.col("last_step") + 1) / g),
                                        F.floor((F.col("last_step") + g) / g))))
        cond = ((ext["tail"] == nxt["n_from"]) & (ext["bin"] == nxt["n_bin"])
                & (nxt["n_step"] > ext["last_step"]) & (nxt["n_step"] - ext["last_step"] <= g)
                & ~F.array_contains(ext["accounts"], nxt["n_to"]))
        chains = ext.join(nxt, cond, "inner").select(
            F.concat("txn_ids", F.array("n_txn")).alias("txn_ids"),
            F.concat("accounts", F.array("n_to")).alias("accounts"),
            "first_step", F.col("n_step").alias("last_step"), "first_amount",
            F.col("n_amount").alias("last_amount"), F.col("n_to").alias("tail"))
    return chains.drop("tail")


def takeover_cashouts(ledger: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """Account-takeover pattern: a TRANSFER from A to B, then a CASH_OUT by B of the same amount, to the cent,
    in the same hour or up to ``max_step_gap`` hours later.

    The join key is (B, amount in cents), which is very selective, so even a
    hub receiver is split across its many amounts.  ``labelled_fraud`` is
    true when both payments carry the fraud label.
    """
    edges = monitored(ledger).where(
        F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("step").isNotNull()
        & F.col("amount").isNotNull() & ~F.isnan("amount"))
    cents = F.col("amount").cast(CENTS)
    out = edges.where(F.col("type") == "TRANSFER").select(
        F.col("txn_id").alias("transfer_txn_id"), F.col("step").alias("transfer_step"),
        F.col("nameOrig").alias("account_a"), F.col("nameDest").alias("account_b"),
        cents.alias("cents"), F.col("amount"), F.col("isFraud").alias("f1"))
    cash = edges.where(F.col("type") == "CASH_OUT").select(
        F.col("txn_id").alias("cashout_txn_id"), F.col("step").alias("cashout_step"),
        F.col("nameOrig").alias("b"), F.col("nameDest").alias("account_c"), cents.alias("c2"),
        F.col("isFraud").alias("f2"))
    cond = ((out["account_b"] == cash["b"]) & (out["cents"] == cash["c2"])
            & (cash["cashout_step"] >= out["transfer_step"])
            & (cash["cashout_step"] - out["transfer_step"] <= max_step_gap))
    return out.join(cash, cond).select(
        "transfer_txn_id", "cashout_txn_id", "account_a", "account_b", "account_c", "transfer_step",
        "cashout_step", "amount",
        F.coalesce((F.col("f1") == 1) & (F.col("f2") == 1), F.lit(False)).alias("labelled_fraud"))


def round_trips(ledger: DataFrame, max_step_gap: int = 24) -> DataFrame:
    """Round-tripping: A pays B, then B pays A back 1 to ``max_step_gap`` hours later (A and B differ).

    The rapid-movement rule leaves these pairs out (C must differ from A);
    here they are the finding.  Same binned join on (account, time bin).
    """
    if max_step_gap < 1:
        raise ValueError("max_step_gap must be at least 1")
    g = max_step_gap
    edges = payment_edges(ledger).where(F.col("nameOrig") != F.col("nameDest"))
    hop1 = edges.select(
        F.col("txn_id").alias("txn_id_1"), F.col("step").alias("step_1"), F.col("nameOrig").alias("account_a"),
        F.col("nameDest").alias("account_b"), F.col("amount").alias("amount_1"),
        F.explode(F.sequence(F.floor((F.col("step") + 1) / g), F.floor((F.col("step") + g) / g))).alias("bin"))
    hop2 = edges.select(
        F.col("txn_id").alias("txn_id_2"), F.col("step").alias("step_2"), F.col("nameOrig").alias("back_from"),
        F.col("nameDest").alias("back_to"), F.col("amount").alias("amount_2"), F.floor(F.col("step") / g).alias("bin"))
    cond = ((hop1["account_b"] == hop2["back_from"]) & (hop1["account_a"] == hop2["back_to"])
            & (hop1["bin"] == hop2["bin"]) & (hop2["step_2"] > hop1["step_1"])
            & (hop2["step_2"] - hop1["step_1"] <= g))
    return hop1.join(hop2, cond).select(
        "txn_id_1", "txn_id_2", "account_a", "account_b", "step_1", "step_2", "amount_1", "amount_2")
