"""Hand-derived results of every rule on a small ledger that sits on each rule's edges."""

import pytest

from ledgerlens.operators import dormancy, explorer, kpis, movement, profiling, structuring, velocity
from ledgerlens.plans import batch

EXPECTED_ALERTS = [
    ("S1", "STRUCTURING", 10000.0,
     "Sender made 2 sub-threshold transactions totaling $10000.0 across 2 destinations within a 3 day window", 2),
    ("V1", "VELOCITY_SPIKE", 12465679.15, "Sender exceeds 95th percentile threshold across 3 transactions", 3),
    ("M1", "DORMANT_ACTIVITY", 50000.0, "Account dormant for 30 hours then reactivated with $50000.0", 2),
    ("V1", "DORMANT_ACTIVITY", 12345678.9, "Account dormant for 34 hours then reactivated with $12345678.9", 3),
    ("A", "RAPID_MOVEMENT", 700.0, "Funds moved through intermediary B to C within 24 hours", 2),
    ("A", "RAPID_MOVEMENT", 700.0, "Funds moved through intermediary B to C within 24 hours", 2),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_alerts_match_hand_derivation(boundary_ledger):
    assert rows(batch.all_alerts(boundary_ledger)) == sorted(EXPECTED_ALERTS)


def test_velocity_threshold_interpolates_between_neighbours(spark, boundary_ledger):
    row = velocity.velocity_threshold(spark, boundary_ledger).first()
    assert row["senders"] == 11
    assert row["threshold"] == pytest.approx(6682842.075, abs=1e-6)


def test_structuring_edges(boundary_ledger):
    got = {r["account_id"] for r in structuring.structuring_alerts(boundary_ledger).collect()}
    # S1 totals exactly 10000; S2 straddles a bucket edge; S3 has one receiver; S4 pays exactly 10000; S5 pays a PAYMENT.
    assert got == {"S1"}


def test_band_structuring_defaults_and_wide_band(boundary_ledger):
    assert structuring.band_structuring(boundary_ledger).count() == 0
    wide = structuring.band_structuring(boundary_ledger, window=72, min_amount=8000).collect()
    assert [(r["nameOrig"], r["transaction_count"], r["total_amount"], r["steps"]) for r in wide] == [
        ("S4", 2, 19000.0, [5, 6])]


def test_dormancy_measures_span_not_idle_time(boundary_ledger):
    got = {r["account_id"] for r in dormancy.dormancy_alerts(boundary_ledger).collect()}
    assert got == {"M1", "V1"}


def test_rapid_movement_keeps_identical_pairs(boundary_ledger):
    pairs = movement.chain_evidence(boundary_ledger).collect()
    assert sorted((r["txn_id_1"], r["txn_id_2"]) for r in pairs) == [(20, 23), (20, 24)]


def test_kpis(spark, boundary_ledger):
    alerts = batch.all_alerts(boundary_ledger)
    summary = kpis.alert_summary(alerts).first()
    assert summary["total_alerts"] == 6
    assert summary["total_flagged_amount"] == pytest.approx(24872758.05)
    assert summary["active_rules"] == 4
    top = kpis.top_accounts(alerts).collect()
    assert [(r["account_id"], r["rules_triggered"]) for r in top] == [
        ("V1", "VELOCITY_SPIKE, DORMANT_ACTIVITY"), ("M1", "DORMANT_ACTIVITY"), ("S1", "STRUCTURING"),
        ("A", "RAPID_MOVEMENT")]
    assert top[0]["total_alert_amount"] == pytest.approx(24811358.05)
    labelled = kpis.top_accounts_labeled(alerts).first()
    assert labelled["rules_triggered"] == "Velocity Spike, Dormant Activity"
    zero = kpis.rule_counts_zero_filled(spark, alerts).collect()
    assert [(r["rule"], r["alert_count"]) for r in zero] == [
        ("STRUCTURING", 1), ("VELOCITY_SPIKE", 1), ("DORMANT_ACTIVITY", 2), ("RAPID_MOVEMENT", 2)]


def test_amount_bounds_hide_the_largest_alert_with_cents(boundary_ledger):
    alerts = batch.all_alerts(boundary_ledger)
    b = explorer.alert_amount_bounds(alerts).first()
    assert (b["min_amount"], b["max_amount"]) == (700, 12465679)
    assert explorer.alerts_in_amount_range(alerts, b["min_amount"], b["max_amount"]).count() == 5


def test_profiling_on_boundary(boundary_ledger):
    share = profiling.monitored_share(boundary_ledger).first()
    assert (share["kept_rows"], share["total_rows"], share["kept_percent"]) == (24, 25, 96.0)
    assert profiling.watch_zone_count(boundary_ledger).first()["watch_zone_rows"] == 1
    bands = {r["band"]: (r["band_rows"], r["band_senders"]) for r in profiling.band_summary(boundary_ledger).collect()}
    assert bands["9000-10000"] == (2, 1)
    assert [r["nameOrig"] for r in profiling.dormant_candidates(boundary_ledger).collect()] == ["M2"]
    sub = profiling.sub_threshold_summary(boundary_ledger).first()
    assert tuple(sub) == (16, 9, 4, 3)
