"""Explorer filters against a plain Python version, and empty or degenerate inputs."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.codes import RULE_LABELS
from ledgerlens.operators import explorer, kpis, profiling, velocity
from ledgerlens.plans import batch, jobs

from conftest import ledger_from_rows


@pytest.fixture(scope="module")
def alert_rows(spark, tables_root):
    df = jobs.table(spark, f"{tables_root}/odd", "alert_log")
    return df, [tuple(r) for r in df.collect()]


def label(rule):
    return RULE_LABELS.get(rule, rule) if rule is not None else None


@pytest.mark.parametrize("rule_label,lo,hi,search,literal", [
    ("Dormant Activity", None, None, "", False),
    ("All", 50000.0, 250000.0, "", False),
    ("All", None, None, "c1.3", False),
    ("All", None, None, "C1", True),
    ("Rapid Movement", 1000.0, None, "^c[0-4]", False),
    ("velocity_spike", None, None, "", False),
])
def test_explore_alerts_matches_plain_filtering(alert_rows, rule_label, lo, hi, search, literal):
    df, rows = alert_rows
    got = explorer.explore_alerts(df, rule_label, lo, hi, search, literal).collect()
    expected = []
    for account, rule, amount, details, count in rows:
        lab = label(rule)
        if rule_label != "All" and lab != rule_label:
            continue
        if lo is not None or hi is not None:
            if amount is None or (lo is not None and amount < lo) or (hi is not None and amount > hi):
                continue
        if search:
            pattern = re.escape(search) if literal else search
            if account is None or not re.search(pattern, account, re.IGNORECASE):
                continue
        expected.append((account, lab, amount, count, details))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    amounts = [r["alert_amount"] for r in got]
    present = [a for a in amounts if a is not None]
    assert present == sorted(present, reverse=True) and amounts[:len(present)] == present
    counts = explorer.explorer_rule_counts(df, rule_label, lo, hi, search, literal).collect()
    assert sum(r["count"] for r in counts) == sum(1 for r in expected if r[1] is not None)


def test_literal_search_treats_regex_characters_as_text(spark):
    df = spark.createDataFrame([("A.B(1)", "STRUCTURING", 1.0, "x", 1), ("AXB(1)", "STRUCTURING", 1.0, "x", 1)],
                               "account_id string, rule string, alert_amount double, alert_details string, "
                               "transaction_count bigint")
    assert [r["account_id"] for r in explorer.search_accounts(df, "a.b(", literal=True).collect()] == ["A.B(1)"]
    assert explorer.search_accounts(df, "a.b", literal=False).count() == 2


def test_empty_ledger_gives_empty_results_and_null_scalars(spark):
    empty = ledger_from_rows(spark, [])
    assert batch.all_alerts(empty).count() == 0
    row = velocity.velocity_threshold(spark, empty).first()
    assert (row["threshold"], row["senders"]) == (None, 0)
    share = profiling.monitored_share(empty).first()
    assert (share["kept_rows"], share["total_rows"], share["kept_percent"]) == (0, 0, None)
    assert profiling.amount_histogram(empty).count() == 0
    stats = {r["measure"]: r for r in profiling.sender_velocity_stats(spark, empty).collect()}
    assert stats["total_tx"]["n"] == 0 and stats["total_tx"]["p50"] is None
    alerts = batch.all_alerts(empty)
    summary = kpis.alert_summary(alerts).first()
    assert (summary["total_alerts"], summary["total_flagged_amount"], summary["active_rules"]) == (0, 0.0, 0)
    bounds = explorer.alert_amount_bounds(alerts).first()
    assert (bounds["min_amount"], bounds["max_amount"]) == (None, None)


def test_percentile_on_an_exact_sender(spark):
    # 21 senders paying 1..21 (made-up amounts): the 95th percentile lands exactly on the 20th total.
    rows = [(i, 1, "TRANSFER", float(i), f"S{i}", "D") for i in range(1, 22)]
    row = velocity.velocity_threshold(spark, ledger_from_rows(spark, rows)).first()
    assert row["threshold"] == 20.0 and row["senders"] == 21


def test_nulls_nan_and_ties(spark):
    # Made-up rows: a null sender, a NaN amount, a null receiver, two payments tied on the first step.
    rows = [(1, 10, "TRANSFER", 60000.0, "T1", "D1"), (2, 10, "TRANSFER", 50.0, "T1", "D2"),
            (3, 50, "TRANSFER", float("nan"), "T1", "D3"), (4, 5, "TRANSFER", 7000.0, None, "D1"),
            (5, 6, "CASH_OUT", 7000.0, "T2", None), (6, 7, "CASH_OUT", 7000.0, "T2", "D4")]
    led = ledger_from_rows(spark, rows)
    dorm = batch.all_alerts(led).where(F.col("rule") == "DORMANT_ACTIVITY").collect()
    assert [(r["account_id"], r["alert_amount"], r["transaction_count"]) for r in dorm] == [("T1", 60000.0, 2)]
    struct = batch.all_alerts(led).where(F.col("rule") == "STRUCTURING").collect()
    assert struct == []


def test_negative_steps_floor_into_their_own_bucket(spark):
    # Made-up payments at hours -1 and 0: floor(-1 / 72) is -1, so they never share a bucket.
    rows = [(1, -1, "TRANSFER", 6000.0, "N1", "D1"), (2, 0, "TRANSFER", 6000.0, "N1", "D2"),
            (3, -2, "TRANSFER", 6000.0, "N2", "D1"), (4, -1, "TRANSFER", 6000.0, "N2", "D2")]
    from ledgerlens.operators import structuring
    ev = structuring.structuring_evidence(ledger_from_rows(spark, rows)).collect()
    assert [(r["nameOrig"], r["bucket"], r["steps"]) for r in ev] == [("N2", -1, [-2, -1])]


def test_self_payment_is_a_first_hop(spark):
    # Made-up: A pays itself, then pays C; the pair counts because C differs from A.
    rows = [(1, 1, "TRANSFER", 10.0, "A", "A"), (2, 2, "TRANSFER", 11.0, "A", "C")]
    from ledgerlens.operators import movement
    pairs = [(r["txn_id_1"], r["txn_id_2"]) for r in movement.chain_evidence(ledger_from_rows(spark, rows)).collect()]
    assert pairs == [(1, 2)]


def test_single_sender_threshold_is_its_total(spark):
    rows = [(1, 1, "TRANSFER", 10.0, "A", "B"), (2, 2, "CASH_OUT", 5.5, "A", "C")]
    row = velocity.velocity_threshold(spark, ledger_from_rows(spark, rows)).first()
    assert (row["threshold"], row["senders"]) == (15.5, 1)
    assert [r["account_id"] for r in velocity.velocity_alerts(ledger_from_rows(spark, rows)).collect()] == ["A"]


def test_empty_tables_round_trip(spark):
    from ledgerlens.sources.alerts_csv import read_alerts_csv, write_alerts_csv
    from ledgerlens.sources.workspace import fresh_folder
    empty = ledger_from_rows(spark, [])
    alerts = batch.all_alerts(empty)
    path = fresh_folder(spark, "alerts-export")
    assert batch.alert_run(spark, empty, path).count() == 0
    write_alerts_csv(alerts, path)
    assert read_alerts_csv(spark, path).count() == 0
    assert batch.ingest_ledger(spark, empty, fresh_folder(spark, "transactions")).count() == 0
