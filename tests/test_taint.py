"""Fraud money per account equals an hour-by-hour simulation, and none is lost."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import ledger_from_rows
from ledgerlens.operators import taint
from ledgerlens.plans import jobs
from ledgerlens.sources.workspace import fresh_folder


def simulated(payments):
    """Received and held fraud money per account, by going through all payments hour by hour."""
    balance, held, received = defaultdict(float), defaultdict(float), defaultdict(float)
    by_step = defaultdict(list)
    for p in payments:
        by_step[p["step"]].append(p)
    for step in sorted(by_step):
        paid, arrives = defaultdict(int), []
        for p in by_step[step]:
            paid[p["payer"]] += p["cents"]
        for p in by_step[step]:
            share = held[p["payer"]] * p["cents"] / max(balance[p["payer"]], paid[p["payer"]])
            arrives.append((p["payee"], p["cents"], p["cents"] if p["isFraud"] == 1 else share))
        for account, total in paid.items():
            held[account] -= held[account] * total / max(balance[account], total)
            balance[account] = max(balance[account] - total, 0)
        for account, cents, fraud in arrives:
            balance[account] += cents
            held[account] += fraud
            received[account] += fraud
    return {a: (r / 100, held[a] / 100) for a, r in received.items() if r >= 1}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_amounts_equal_the_simulation(spark, tables_root, tables):
    folder = f"{tables_root}/{tables}"
    both = jobs.table(spark, folder, "ledger").unionByName(jobs.table(spark, folder, "partner_ledger"))
    expected = simulated(taint.payments_in_cents(both).collect())
    got = {r["account_id"]: (r["received"], r["held"]) for r in jobs.tainted_amounts(spark, folder).collect()}
    assert {a for a, (r, _) in expected.items() if r >= 0.02} <= got.keys() <= expected.keys()
    for account, amounts in got.items():
        assert amounts == pytest.approx(expected[account], abs=0.011)


def test_fraud_money_is_shared_out_and_kept(spark):
    """Made-up payments: B gets 100 of fraud money and 300 clean, pays half of it on, then C pays everything to D and back."""
    rows = [(1, 1, "TRANSFER", 100.0, "A", "B"), (2, 2, "TRANSFER", 300.0, "X", "B"), (3, 3, "CASH_OUT", 200.0, "B", "C"),
            (4, 4, "TRANSFER", 200.0, "C", "D"), (5, 200, "TRANSFER", 50.0, "D", "C"), (6, 4, "TRANSFER", float("inf"), "C", "E"), (5, 200, "TRANSFER", 50.0, "D", "C")]
    ledger = ledger_from_rows(spark, rows).withColumn("isFraud", (F.col("txn_id") == 1).cast("int"))
    found = taint.tainted_amounts(ledger, fresh_folder(spark, "taint"))
    assert {tuple(r) for r in found.collect()} == {("B", 100.0, 50.0), ("C", 62.5, 12.5), ("D", 50.0, 37.5)}
    assert taint.tainted_amounts(ledger.where("false"), fresh_folder(spark, "taint")).isEmpty()
