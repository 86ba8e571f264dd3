"""Cases join all alerted accounts that paid each other, and only those."""

import random

import duckdb
import pytest

from conftest import ledger_from_rows
from ledgerlens.operators import cases
from ledgerlens.sources.workspace import fresh_folder


def plain_groups(accounts, links):
    """The first account of each group, by merging sets."""
    group = {a: {a} for a in accounts}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {a: min(g) for a, g in group.items()}


def test_groups_of_chains_stars_and_random_links(spark):
    pick = random.Random(7)
    accounts = [f"n{k:03}" for k in range(300)]
    order = pick.sample(accounts[:120], 120)
    links = list(zip(order, order[1:])) + [("n150", f"n{k}") for k in range(151, 190)] + [(pick.choice(accounts[200:]), pick.choice(accounts[200:])) for _ in range(60)]
    found = cases.linked_groups(spark.createDataFrame([(a,) for a in accounts], "account string"), spark.createDataFrame(links, "a string, b string"), fresh_folder(spark, "cases"))
    assert {r["account"]: r["first"] for r in found.collect()} == plain_groups(accounts, links)


def test_no_alerts_and_one_account_alone(spark):
    ledger = ledger_from_rows(spark, [(1, 1, "TRANSFER", float("nan"), "A", "B"), (2, 1, "TRANSFER", 5.0, "A", "A"), (1, 1, "TRANSFER", float("nan"), "A", "B")])
    alerts = spark.createDataFrame([("A", "VELOCITY_SPIKE"), ("A", "STRUCTURING"), ("B", "STRUCTURING"), ("Z", "STRUCTURING")], "account_id string, rule string")
    found = cases.investigation_cases(alerts, ledger, fresh_folder(spark, "cases")).orderBy("case_id").collect()
    assert [tuple(r) for r in found] == [("A", ["A", "B"], 3, ["STRUCTURING", "VELOCITY_SPIKE"], 1, 0.0), ("Z", ["Z"], 1, ["STRUCTURING"], 0, 0.0)]
    assert cases.investigation_cases(alerts.where("false"), ledger, fresh_folder(spark, "cases")).isEmpty()
