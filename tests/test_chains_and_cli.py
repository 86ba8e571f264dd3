"""Multi-hop chains against plain enumeration, and the command line on the smallest tables."""

import random
from collections import Counter

import pytest

from ledgerlens.operators import movement
from ledgerlens.plans import cli
from ledgerlens.sources.workspace import fresh_folder

from conftest import ledger_from_rows


def brute_chains(rows, hops, gap):
    by_sender = {}
    for r in rows:
        by_sender.setdefault(r[4], []).append(r)
    out = Counter()

    def extend(path):
        if len(path) == hops:
            accounts = [path[0][4]] + [p[5] for p in path]
            if len(set(accounts)) == len(accounts):
                out[tuple(p[0] for p in path)] += 1
            return
        last = path[-1]
        for nxt in by_sender.get(last[5], []):
            if 0 < nxt[1] - last[1] <= gap:
                extend(path + [nxt])

    for r in rows:
        extend([r])
    return out


@pytest.mark.parametrize("hops", [2, 3, 4])
def test_multi_hop_chains_match_enumeration(spark, hops):
    rng = random.Random(hops)
    # Made-up payments among eight accounts, with a repeated delivery of one record.
    rows = [(i, rng.randint(1, 60), "TRANSFER", float(rng.randint(1, 500)), f"C{rng.randint(0, 7)}",
             f"C{rng.randint(0, 7)}") for i in range(120)]
    ledger = ledger_from_rows(spark, rows + [rows[0]])
    got = Counter(tuple(r["txn_ids"]) for r in movement.multi_hop_chains(ledger, hops=hops, max_step_gap=10).collect())
    assert got == brute_chains(rows, hops, 10)
    assert all(v == 1 for v in got.values())


def test_command_line_screen_and_land(spark, tables_root, capsys):
    tables = f"{tables_root}/sf0.001"
    cli.main(["screen", "--ledger", f"{tables}/ledger.parquet", "--transactions", fresh_folder(spark, "tx"),
              "--alerts", fresh_folder(spark, "alerts")])
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == [
        "STRUCTURING", "VELOCITY_SPIKE", "DORMANT_ACTIVITY", "RAPID_MOVEMENT"]
    cli.main(["land", "--drop", f"{tables}/ledger_drop.parquet", "--ledger", f"{tables}/ledger.parquet",
              "--out", fresh_folder(spark, "landing"), "--merged", fresh_folder(spark, "merged")])
    out = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(out) == {"loaded", "quarantined", "merged"}


def test_round_trips_and_mules_on_made_up_payments(spark):
    # Made-up payments: A pays B and B pays A back 5 hours later, then A pays B again an hour after that
    # (so B to A to B is a round trip too); M collects from three senders on day 1 and passes 90% on to
    # three receivers the same day.
    rows = [(1, 10, "TRANSFER", 500.0, "A", "B"), (2, 15, "CASH_OUT", 480.0, "B", "A"),
            (3, 16, "TRANSFER", 100.0, "A", "B"), (4, 50, "TRANSFER", 10.0, "B", "A"),
            (10, 2, "TRANSFER", 1000.0, "S1", "M"), (11, 3, "TRANSFER", 1000.0, "S2", "M"),
            (12, 4, "TRANSFER", 1000.0, "S3", "M"), (13, 5, "CASH_OUT", 900.0, "M", "R1"),
            (14, 6, "CASH_OUT", 900.0, "M", "R2"), (15, 7, "TRANSFER", 900.0, "M", "R3"),
            (16, 30, "TRANSFER", 5000.0, "S4", "M")]
    ledger = ledger_from_rows(spark, rows)
    trips = [(r["txn_id_1"], r["txn_id_2"]) for r in movement.round_trips(ledger).collect()]
    assert sorted(trips) == [(1, 2), (2, 3)]
    from ledgerlens.operators import casework
    mules = casework.mule_accounts(ledger).collect()
    assert [(r["account_id"], r["day"], r["senders_in"], r["receivers_out"], r["pass_through"]) for r in mules] == [
        ("M", 1, 3, 3, 0.9)]
