"""Approximate and open-ended queries against exact computations and their stated error bounds."""

import math

import numpy as np
import pytest

from ledgerlens.operators import profiling, velocity
from ledgerlens.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger(request, spark, tables_root):
    return jobs.table(spark, f"{tables_root}/{request.param}", "ledger")


@pytest.fixture(scope="module")
def scoped(ledger):
    pdf = ledger.where("type IN ('TRANSFER', 'CASH_OUT')").toPandas()
    pdf["amount"] = pdf["amount"].where(~pdf["amount"].isna(), None)
    return pdf


def exact_totals(scoped):
    s = scoped[scoped["nameOrig"].notna()].copy()
    s["cents"] = s["amount"].apply(lambda a: None if a is None or (isinstance(a, float) and math.isnan(a))
                                   else round(a * 100))
    return np.sort(s.groupby("nameOrig")["cents"].sum(min_count=0).fillna(0).to_numpy() / 100.0)


def test_distinct_senders_within_five_percent(ledger, scoped):
    row = profiling.distinct_senders_approx(ledger).first()
    senders = scoped["nameOrig"].dropna().nunique()
    receivers = scoped["nameDest"].dropna().nunique()
    assert abs(row["senders"] - senders) <= 0.05 * senders
    assert abs(row["receivers"] - receivers) <= 0.05 * receivers
    assert row["rows"] == len(scoped)


def test_sender_total_quantiles_rank_error(ledger, scoped):
    totals = exact_totals(scoped)
    n = len(totals)
    for r in profiling.sender_total_quantiles_approx(ledger).collect():
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = np.nonzero(np.isclose(totals, r["value"], rtol=0, atol=0.005))[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= 0.001 * n + 1


def test_velocity_threshold_approx_rank_bounds(spark, ledger, scoped):
    totals = exact_totals(scoped)
    n = len(totals)
    row = velocity.velocity_threshold_approx(spark, ledger).first()
    r = (n - 1) * 95 / 100
    e = math.ceil(0.001 * n)
    lo_rank = min(max(math.floor(r) + 1 - e, 1), n)
    hi_rank = min(max(math.ceil(r) + 1 + e, 1), n)
    assert row["senders"] == n
    assert totals[lo_rank - 1] - 0.005 <= row["threshold"] <= totals[hi_rank - 1] + 0.005
