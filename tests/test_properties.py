"""Laws the jobs must keep: order and partitioning do not matter, rewrites equal plain forms, counts add up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.histogram import histogram
from ledgerlens.functions.quantiles import interpolated_percentiles, order_statistics
from ledgerlens.operators import kpis, movement, structuring
from ledgerlens.plans import batch, jobs

from conftest import ledger_from_rows


def _same_nan(v):
    if isinstance(v, list):
        return tuple(_same_nan(x) for x in v)
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def bag(df):
    return Counter(tuple(_same_nan(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def ledger(spark, tables_root):
    return jobs.table(spark, f"{tables_root}/sf0.01", "ledger")


def test_alerts_ignore_row_order_and_partitioning(ledger):
    base = bag(batch.all_alerts(ledger))
    shuffled = ledger.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    assert bag(batch.all_alerts(shuffled)) == base
    assert bag(batch.all_alerts(ledger.coalesce(1))) == base


def test_out_of_scope_rows_change_nothing(spark, ledger):
    base = bag(batch.all_alerts(ledger))
    noise = ledger.where(F.col("type") == "TRANSFER").limit(500).withColumn("type", F.lit("PAYMENT"))
    assert bag(batch.all_alerts(ledger.unionByName(noise))) == base


def test_binned_two_hop_join_equals_plain_join(ledger):
    edges = ledger.where(F.col("type").isin("TRANSFER", "CASH_OUT") & F.col("nameOrig").isNotNull()
                         & F.col("nameDest").isNotNull() & F.col("step").isNotNull())
    h1, h2 = edges.alias("h1"), edges.alias("h2")
    plain = h1.join(h2, (F.col("h1.nameDest") == F.col("h2.nameOrig")) & (F.col("h2.step") > F.col("h1.step"))
                    & (F.col("h2.step") - F.col("h1.step") <= 24) & (F.col("h2.nameDest") != F.col("h1.nameOrig")))
    plain = plain.select(F.col("h1.txn_id"), F.col("h2.txn_id"))
    binned = movement.chain_evidence(ledger).select("txn_id_1", "txn_id_2")
    assert bag(plain) == bag(binned)


@pytest.mark.parametrize("gap", [1, 5, 24, 100])
def test_binned_join_at_other_gaps(spark, gap):
    rng = random.Random(gap)
    rows = [(i, rng.randint(-30, 200), "TRANSFER", float(rng.randint(1, 99)), f"C{rng.randint(0, 6)}",
             f"C{rng.randint(0, 6)}") for i in range(400)]
    led = ledger_from_rows(spark, rows)
    expected = Counter()
    for a in rows:
        for b in rows:
            if a[5] == b[4] and 0 < b[1] - a[1] <= gap and b[5] != a[4]:
                expected[(a[0], b[0])] += 1
    got = bag(movement.chain_evidence(led, gap).select("txn_id_1", "txn_id_2"))
    assert got == expected


def test_alert_counts_by_rule_sum_to_total(spark, tables_root):
    alerts = jobs.table(spark, f"{tables_root}/odd", "alert_log")
    total = kpis.total_alert_count(alerts).first()["total_alerts"]
    by_rule = sum(r["alert_count"] for r in kpis.alerts_by_rule(alerts).collect())
    missing_account_or_rule = alerts.where(F.col("rule").isNull() | F.col("account_id").isNull()).count()
    assert by_rule + missing_account_or_rule == total


def test_histogram_counts_sum_to_values(ledger):
    h = histogram(ledger.select("amount"), "amount", 37).collect()
    assert len(h) == 37
    n = ledger.where(F.col("amount").isNotNull() & ~F.isnan("amount")).count()
    assert sum(r["count"] for r in h) == n


def test_histogram_of_a_constant_column_widens_the_range(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    h = histogram(df, "x", 4).collect()
    assert (h[0]["lower"], h[-1]["upper"]) == (4.5, 5.5)
    assert sum(r["count"] for r in h) == 2


def test_structuring_evidence_projects_to_alerts(ledger):
    ev = structuring.structuring_evidence(ledger).collect()
    al = structuring.structuring_alerts(ledger).collect()
    assert Counter((r["nameOrig"], r["total_amount"], r["transaction_count"]) for r in ev) == \
        Counter((r["account_id"], r["alert_amount"], r["transaction_count"]) for r in al)
    assert all(r["steps"] == sorted(r["steps"]) and len(r["steps"]) == r["transaction_count"] for r in ev)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
       st.integers(min_value=2, max_value=8))
def test_order_statistics_match_sorting(spark, values, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranks = sorted({0, len(values) - 1, len(values) // 2})
    got, n = order_statistics(df, "v", ranks, buckets=buckets, collect_limit=3)
    ordered = sorted(values)
    assert n == len(values)
    assert got == {k: float(ordered[k]) for k in ranks}


def test_percentiles_match_numpy_with_a_hot_value(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([np.full(3000, 7.0), rng.lognormal(8, 2, 5000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got, n = interpolated_percentiles(df, "v", [25, 50, 95, 99], scale=100.0)
    assert n == len(values)
    for p, v in got.items():
        assert v == pytest.approx(np.percentile(values, p), rel=1e-12)


def test_order_statistics_with_extreme_and_close_values(spark):
    # Made-up values spanning the whole double range plus a cluster of near-equal ones.
    values = [-1e308, 1e308, 0.0, -0.5, 1e15, 1e15 + 0.25, 1e15 + 0.5] + [3.0] * 50 + [float(i) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    ranks = [0, 1, 2, 2500, len(values) - 3, len(values) - 2, len(values) - 1]
    got, n = order_statistics(df, "v", ranks, buckets=16, collect_limit=8)
    assert n == len(values)
    assert got == {k: ordered[k] for k in ranks}


INVARIANT = ["structuring_evidence", "band_structuring", "velocity_evidence", "dormancy_evidence", "chain_evidence",
             "multi_hop_chains", "idle_gap_reactivation", "rolling_structuring", "takeover_cashouts",
             "sender_activity", "sender_velocity", "duplicate_deliveries", "excluded_type_variants",
             "late_arrival_profile", "mule_accounts", "amount_histogram", "band_summary"]
