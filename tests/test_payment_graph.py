"""Rings and spread risk against plain versions on small and given graphs."""

from itertools import combinations

import numpy as np
import pytest

from conftest import ledger_from_rows
from ledgerlens.operators import rings, risk_spread
from ledgerlens.plans import jobs
from ledgerlens.sources.workspace import fresh_folder


def payments(spark, pairs, amounts=None):
    """One made-up payment per pair of accounts."""
    return ledger_from_rows(spark, [(k, 1, "TRANSFER", float(amounts[k]) if amounts else 5.0, a, b) for k, (a, b) in enumerate(pairs)])


def density(pairs):
    return len(pairs) / (len({a for a, _ in pairs}) + len({b for _, b in pairs})) if pairs else 0


def greatest_density(pairs):
    """By trying every set of senders; given the senders, receivers join in order of their partners."""
    senders, best = sorted({a for a, _ in pairs}), 0
    for n in range(1, len(senders) + 1):
        for chosen in combinations(senders, n):
            partners = sorted((sum((a, b) in pairs for a in chosen) for b in {b for _, b in pairs}), reverse=True)
            best = max(best, *(sum(partners[:k]) / (n + k) for k in range(1, len(partners) + 1)))
    return best


def test_groups_keep_their_guarantee(spark):
    """Two rings of different density that share an account, among customers who pay one shop or a few friends."""
    ring = {(f"a{i}", f"b{j}") for i in range(6) for j in range(6)}
    small = {(f"c{i}", f"d{j}") for i in range(3) for j in range(4)} | {("a0", "d0")}
    left = ring | small | {(f"x{i}", "shop") for i in range(40)} | {("x1", "x2"), ("x2", "x3"), ("x3", "a1")}
    rows = payments(spark, [*left, *list(ring)[:5], ("a0", "a0"), ("a0", None)])
    groups = {}
    for r in rings.dense_payment_groups(rows, fresh_folder(spark, "rings")).collect():
        groups.setdefault(r["group_no"], []).append(r)
    assert sorted(groups) == [1, 2]
    for number in sorted(groups):
        sides = {role: {r["account_id"]: r["partners"] for r in groups[number] if r["role"] == role} for role in ("sender", "receiver")}
        own = {(a, b) for a, b in left if a in sides["sender"] and b in sides["receiver"]}
        assert {r["density"] for r in groups[number]} == {density(own)}
        assert sides["sender"] == {a: sum(x == a for x, _ in own) for a in sides["sender"]}
        assert density(own) >= max(1, greatest_density({p for p in left if p[1] != "shop"}) / 2.2)
        left -= own
    assert set(ring).isdisjoint(left) and greatest_density({p for p in left if p[1] != "shop"}) < 2.2
    assert rings.dense_payment_groups(rows.where("false"), fresh_folder(spark, "rings")).isEmpty()


@pytest.mark.parametrize("damping", [0.0, 0.85])
def test_risk_equals_the_dense_solution(spark, damping):
    """Made-up payments with loops, mutual payers and accounts that no alert reaches."""
    pick = np.random.default_rng(3)
    pairs = [(f"n{a}", f"n{b}") for a, b in pick.integers(0, 25, (60, 2))] + [("p", "q"), ("q", "p"), ("far", "off")]
    amounts = [round(float(x), 2) for x in pick.uniform(1, 100, len(pairs))]
    alerts = spark.createDataFrame([("n1",), ("n1",), ("q",), ("silent",), (None,)], "account_id string")
    names = sorted({x for p in pairs if p[0] != p[1] for x in p} | {"silent"})
    at, paid = {n: k for k, n in enumerate(names)}, np.zeros((len(names), len(names)))
    for (a, b), x in zip(pairs, amounts):
        if a != b:
            paid[at[a], at[b]] += x
    shares = paid / np.maximum(paid.sum(axis=1, keepdims=True), 1e-9)
    seed = np.array([float(n in ("n1", "q", "silent")) for n in names])
    expected = np.linalg.solve(np.eye(len(names)) - damping * shares.T, seed)
    found = risk_spread.alert_risk_spread(alerts, payments(spark, pairs, amounts), fresh_folder(spark, "risk"), damping).collect()
    assert {r["account_id"]: r["risk"] for r in found} == pytest.approx(dict(zip(names, expected)), abs=1e-4)
    assert {r["account_id"] for r in found if r["alerted"]} == {"n1", "q", "silent"}


def test_risk_rounds_run_over_the_core_only(spark):
    """Made-up payments: a and b pay each other; money leaves them over one or two accounts that pay nothing back."""
    chains = [(f"c{n}-{hop}", f"c{n}-{hop + 1}") for n in range(40) for hop in range(n % 2)]
    pairs = [("a", "b"), ("b", "a")] + [("b", f"c{n}-0") for n in range(40)] + chains
    work = fresh_folder(spark, "risk")
    alerts = spark.createDataFrame([("a",), ("c3-1",)], "account_id string")
    found = {r["account_id"]: r["risk"] for r in risk_spread.alert_risk_spread(alerts, payments(spark, pairs, [1.0] * len(pairs)), work).collect()}
    a = 1 / (1 - 0.85 ** 2 / 41)
    first = 0.85 * 0.85 * a / 41
    expected = {"a": a, "b": 0.85 * a, "c2-0": first, "c3-0": first, "c3-1": 1 + 0.85 * first, "c5-1": 0.85 * first}
    assert {name: found[name] for name in expected} == pytest.approx(expected, abs=1e-4)
    sizes = [spark.read.parquet(f"{work}/layer={n}").count() for n in range(3)]
    assert sizes == [22, 2, 2]


def test_given_tables(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    (edges,), = jobs.dense_payment_groups(spark, folder).where("role = 'sender' and group_no = 1").selectExpr("sum(partners)").collect()
    assert edges > 0
    found = jobs.alert_risk_spread(spark, folder)
    assert found.where("alerted and risk < 1").isEmpty() and found.count() == found.select("account_id").distinct().count()
