"""Periods of steady activity against all possible cuts, and estimated periods against exact ones."""

import math
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ledger_from_rows
from ledgerlens.operators import change_points, summaries
from ledgerlens.plans import jobs
from ledgerlens.sources.workspace import fresh_folder


def cost(series, ends, penalty):
    total = penalty * (len(ends) - 1)
    for start, stop in zip([0, *ends[:-1]], ends):
        c = sum(series[start:stop])
        total += 2 * c * math.log((stop - start) / c) if c else 0
    return total


@pytest.mark.parametrize("penalty", [0.5, 3.0, 15.0])
def test_cuts_are_the_best_of_all(penalty):
    pick = np.random.default_rng(int(penalty * 2))
    for _ in range(40):
        series = pick.poisson(pick.choice([0.1, 1, 9], 9)).tolist()
        steps = np.flatnonzero(series) + 1
        if len(steps):
            found = change_points.best_cuts(steps, np.array(series)[steps - 1], 9, penalty).tolist()
            every = (cost(series, [*cut, 9], penalty) for n in range(9) for cut in combinations(range(1, 9), n))
            assert cost(series, found, penalty) == pytest.approx(min(every), abs=1e-6)


def test_periods_cover_every_hour_and_payment(spark, tables_root):
    folder = f"{tables_root}/odd"
    found = jobs.activity_change_points(spark, folder)
    sums = found.groupBy("account_id").agg(F.sum(F.expr("to_step - from_step + 1")).alias("hours"), F.min("from_step").alias("first"), F.max("to_step").alias("last"), F.sum("payments").alias("n"))
    assert sums.where("hours != 744 or first != 1 or last != 744").isEmpty()
    both = " UNION ALL BY NAME ".join(f"SELECT * FROM read_parquet('{folder}/{t}.parquet')" for t in ("ledger", "partner_ledger"))
    expected = duckdb.connect().execute(f"SELECT nameOrig, count(DISTINCT txn_id) FROM ({both}) WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND step BETWEEN 1 AND 744 GROUP BY 1").fetchall()
    assert {r["account_id"]: r["n"] for r in sums.collect()} == dict(expected)
    burst = ledger_from_rows(spark, [(k, 100 + k % 5, "TRANSFER", 1.0, "A", "B") for k in range(60)] + [(99, 700, "TRANSFER", None, "A", None)] * 2)
    assert [tuple(r)[1:4] for r in change_points.activity_change_points(burst).collect()] == [(1, 99, 0), (100, 104, 60), (105, 744, 1)]


def test_estimated_periods_are_near_the_exact_ones(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    rows = jobs.table(spark, folder, "ledger").where("type in ('TRANSFER', 'CASH_OUT') and step is not null").select("step", "nameOrig", F.nanvl("amount", F.lit(None).cast("double")).alias("amount")).toPandas()
    found = jobs.hourly_summaries(spark, folder).collect()
    assert len(found) == 496
    for r in found[::7]:
        part = rows[rows.step.between(r["from_step"], r["to_step"])]
        amounts = np.sort(part.amount.dropna().to_numpy())
        assert r["payments"] == len(part) and r["senders"] == pytest.approx(part.nameOrig.nunique(), rel=0.05)
        for q, value in ((0.5, r["median_amount"]), (0.95, r["p95_amount"])):
            low, high = np.searchsorted(amounts, value, "left") + 1, np.searchsorted(amounts, value, "right")
            wanted, slack = math.ceil(q * len(amounts)), 0.01 * len(amounts) + 1
            assert high >= low and low - slack <= wanted <= high + slack


def test_empty_periods_and_hours_without_senders_or_amounts(spark):
    ledger = ledger_from_rows(spark, [(1, 5, "TRANSFER", None, None, "B"), (2, 6, "TRANSFER", float("nan"), "A", "B"), (3, 9, "CASH_OUT", 7.0, "A", "B"), (4, -3, "CASH_OUT", 8.0, "C", "B")])
    hours = summaries.store_hourly_summaries(ledger, fresh_folder(spark, "hours"))
    found = summaries.period_summaries(hours, [(1, 5), (5, 9), (20, 30), (-5, 9)]).orderBy("from_step", "to_step").collect()
    assert [tuple(r) for r in found] == [(-5, 9, 4, 2, 7.0, 8.0), (1, 5, 1, 0, None, None), (5, 9, 3, 1, 7.0, 7.0), (20, 30, 0, 0, None, None)]
    assert summaries.period_summaries(summaries.store_hourly_summaries(ledger.where("false"), fresh_folder(spark, "hours"))).where("payments > 0").isEmpty()
