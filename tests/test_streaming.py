"""Streaming jobs over landed files, with a stop and restart, end with the batch results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import ledger_from_rows
from ledgerlens.operators import dormancy, movement, structuring, velocity
from ledgerlens.plans import jobs
from ledgerlens.sources.workspace import fresh_folder
from ledgerlens.streaming.counts import live_alert_counts
from ledgerlens.streaming.ingest import start_ingest
from ledgerlens.streaming.movement import MovementStream
from ledgerlens.streaming.reactivation import ReactivationStream
from ledgerlens.streaming.senders import SenderStream, batch_profile, merge_profiles
from ledgerlens.streaming.source import ledger_stream, run_to_end
from ledgerlens.streaming.structuring import StructuringStream


def bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def ledger(spark, tables_root):
    return jobs.table(spark, f"{tables_root}/sf0.001", "ledger")


def replay(spark, ledger, start):
    """Land the ledger in three received_at slices; run after the first and again (a restart) after the rest."""
    work = fresh_folder(spark, "stream-test")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    us = F.unix_micros("received_at")
    cuts = ledger.select(F.percentile_approx(us, [1 / 3, 2 / 3])).first()[0]
    slices = [ledger.where(us < cuts[0]), ledger.where((us >= cuts[0]) & (us < cuts[1])), ledger.where(us >= cuts[1])]
    slices[0].write.mode("append").parquet(landing)
    run_to_end(start(ledger_stream(spark, landing, files_per_trigger=1), checkpoint, work))
    for part in slices[1:]:
        part.write.mode("append").parquet(landing)
    run_to_end(start(ledger_stream(spark, landing, files_per_trigger=1), checkpoint, work))
    return work


def test_stream_ingest(spark, ledger):
    work = replay(spark, ledger, lambda s, c, w: start_ingest(s, f"{w}/table", c))
    assert bag(spark.read.parquet(f"{work}/table")) == bag(ledger.where(F.col("type").isin("TRANSFER", "CASH_OUT")))


def test_stream_rules_and_counts(spark, ledger):
    rules = {}

    def start_structuring(s, c, w):
        return rules.setdefault("s", StructuringStream(spark, f"{w}/state")).start(s, c)

    def start_senders(s, c, w):
        return rules.setdefault("v", SenderStream(spark, f"{w}/state")).start(s, c)

    replay(spark, ledger, start_structuring)
    replay(spark, ledger, start_senders)
    replay(spark, ledger, lambda s, c, w: rules.setdefault("m", MovementStream(spark, f"{w}/state")).start(s, c))
    movement_alerts = rules["m"].alerts()
    assert bag(rules["s"].alerts()) == bag(structuring.structuring_alerts(ledger))
    assert bag(rules["v"].alerts()) == bag(velocity.velocity_alerts(ledger).unionByName(dormancy.dormancy_alerts(ledger)))
    assert bag(movement_alerts) == bag(movement.rapid_movement_alerts(ledger))
    counts = {r["rule"]: r["alert_count"] for r in
              live_alert_counts(spark, rules["s"].alerts(), rules["v"].alerts(), movement_alerts).collect()}
    expected = Counter(r["rule"] for r in movement.rapid_movement_alerts(ledger).collect())
    assert counts["RAPID_MOVEMENT"] == expected["RAPID_MOVEMENT"]
    assert list(counts) == ["STRUCTURING", "VELOCITY_SPIKE", "DORMANT_ACTIVITY", "RAPID_MOVEMENT"]


def test_files_that_landed_together_are_one_micro_batch(spark, ledger):
    """However many files the records come in, the stored state is gone over once."""
    work, batches = fresh_folder(spark, "stream-test"), []

    class Recorder(SenderStream):
        def process(self, batch, batch_id):
            batches.append(batch.count())
            super().process(batch, batch_id)

    rule = Recorder(spark, f"{work}/state")
    for _ in range(2):
        ledger.repartition(6).write.mode("append").parquet(f"{work}/landing")
        run_to_end(rule.start(ledger_stream(spark, f"{work}/landing"), f"{work}/checkpoint"))
    assert batches == [ledger.count()] * 2
    twice = ledger.unionByName(ledger)
    assert bag(rule.alerts()) == bag(velocity.velocity_alerts(twice).unionByName(dormancy.dormancy_alerts(twice)))


def test_a_small_batch_leaves_one_file_per_bucket(spark):
    """Made-up payments of 200 senders in two buckets."""
    rule = StructuringStream(spark, fresh_folder(spark, "stream-test"))
    rule.process(ledger_from_rows(spark, [(t, t % 2 * 72, "TRANSFER", 6000.0, f"S{t}", "X") for t in range(200)]), 0)
    assert spark.read.parquet(rule.partials_dir).select("bucket", F.input_file_name()).distinct().count() == 2


def test_sender_profiles_are_merged_without_sorting(spark, ledger):
    profile = batch_profile(ledger)
    plan = merge_profiles(profile.unionByName(profile))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_stream_alerts_are_empty_before_any_state(spark):
    work = fresh_folder(spark, "stream-test")
    assert StructuringStream(spark, f"{work}/a").alerts().count() == 0
    assert SenderStream(spark, f"{work}/b").alerts().count() == 0
    assert StructuringStream(spark, f"{work}/a").alerts().columns == [
        "account_id", "rule", "alert_amount", "alert_details", "transaction_count"]


def test_a_far_future_step_hides_no_later_pair(spark):
    """Made-up payments: the first record has a wrong step, and the pair A-B-C arrives in two later batches."""
    rule = MovementStream(spark, fresh_folder(spark, "stream-test"))
    batches = [[(1, 5000, "TRANSFER", 1.0, "X", "Y")], [(2, 30, "TRANSFER", 7.0, "B", "C")], [(3, 20, "TRANSFER", 8.0, "A", "B")]]
    for number, rows in enumerate(batches):
        rule.process(ledger_from_rows(spark, rows), number)
    rule.process(ledger_from_rows(spark, batches[2]), 2)  # replayed after a failure
    assert bag(rule.alerts()) == bag(movement.rapid_movement_alerts(ledger_from_rows(spark, sum(batches, []))))
    assert rule.alerts().count() == 1


def late_batches():
    """Made-up payments (bucket, arrival hour): bucket 0 closes with the third batch and gets a late payment in the fourth."""
    pay = lambda t, s, hour, who="A", to="X": (t, s, "TRANSFER", 6000.0, who, to, hour)
    return [[pay(1, 5, 6), pay(2, 6, 6, to="Y")], [pay(3, 80, 81), pay(4, 7, 82, "B")], [pay(5, 310, 311)], [pay(6, 9, 320, "B", "Z"), pay(7, 311, 320)], [pay(8, 320, 330)]]


def arriving(spark, rows):
    return ledger_from_rows(spark, [r[:6] for r in rows]).drop("received_at").join(
        spark.createDataFrame([(r[0], r[6]) for r in rows], "txn_id bigint, hour int"), "txn_id").withColumn(
        "received_at", F.expr("timestamp'2026-03-01 00:00:00+00:00' + make_interval(0,0,0,0,hour)")).drop("hour")


def closed_state(rule):
    return sorted((r["bucket"], r["account_id"], r["payments"], r["total"], r["receivers"]) for r in rule.closed_buckets().collect())


CLOSED = [(0, "A", 2, 12000.0, ["X", "Y"]), (0, "B", 2, 12000.0, ["X", "Z"])]


@pytest.mark.parametrize("stop_before", ["_switch", "_drop_partials"])
def test_closed_buckets_survive_a_stop_at_any_point(spark, monkeypatch, stop_before):
    """Each batch that merges stops once, before the switch or before partials are removed, and is replayed by a new process."""
    state, rows = fresh_folder(spark, "stream-test"), []
    for number, batch in enumerate(late_batches()):
        records = arriving(spark, batch)

        def fail(*_):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(StructuringStream, stop_before, fail)
            try:
                StructuringStream(spark, state).process(records, number)
            except RuntimeError:
                pass
        rule = StructuringStream(spark, state)
        rule.process(records, number)
        rows += batch
        assert bag(rule.alerts()) == bag(structuring.structuring_alerts(ledger_from_rows(spark, [r[:6] for r in rows])))
    assert closed_state(rule) == CLOSED
    assert {r["bucket"] for r in spark.read.parquet(rule.partials_dir).select("bucket").collect()} == {1, 4}


def test_buckets_that_close_together_are_merged_together(spark):
    """Made-up payments in buckets 0, 1 and 4; the record of hour 700 closes all three, and late ones follow to two of them."""
    rule = StructuringStream(spark, fresh_folder(spark, "stream-test"))
    pay = lambda t, s, hour, to: (t, s, "TRANSFER", 6000.0, "A", to, hour)
    rule.process(arriving(spark, [pay(1, 5, 6, "X"), pay(2, 80, 81, "X"), pay(3, 300, 301, "X"), pay(4, 699, 700, "X")]), 0)
    rule.process(arriving(spark, [pay(5, 6, 701, "Y"), pay(6, 301, 701, "Y")]), 1)
    switches = spark.read.parquet(rule.switches_dir)
    assert switches.select(F.input_file_name()).distinct().count() == 2
    assert sorted(map(tuple, switches.collect())) == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (4, 0, 0), (4, 1, 1)]
    assert closed_state(rule) == [(0, "A", 2, 12000.0, ["X", "Y"]), (1, "A", 1, 6000.0, ["X"]), (4, "A", 2, 12000.0, ["X", "Y"])]


def test_buckets_that_were_never_open_leave_no_partials_to_remove(spark, monkeypatch):
    """Made-up payments in 40 buckets arrive at once, after all but the last four have closed."""
    removed, drop = [], StructuringStream._drop_partials
    monkeypatch.setattr(StructuringStream, "_drop_partials", lambda rule, bucket: (removed.append(bucket), drop(rule, bucket)))
    rule = StructuringStream(spark, fresh_folder(spark, "stream-test"))
    rows = [(2 * b + k, 72 * b, "TRANSFER", 6000.0, "A", to, 72 * 40) for b in range(40) for k, to in enumerate("XY")]
    rule.process(arriving(spark, rows), 0)
    assert removed == []
    assert {r["bucket"] for r in spark.read.parquet(rule.partials_dir).select("bucket").collect()} == {36, 37, 38, 39}
    assert bag(rule.alerts()) == bag(structuring.structuring_alerts(ledger_from_rows(spark, [r[:6] for r in rows])))


def test_silence_raises_alerts_and_late_payments_withdraw_them(spark):
    """Made-up payments: A and B wake up at hour 100; others move the clock on; a late payment of B breaks its silence."""
    state = fresh_folder(spark, "stream-test")
    big = lambda t, s, who: (t, s, "TRANSFER", 60000.0, who, "X")
    steps = [([big(1, 10, "A"), big(2, 10, "B"), big(3, 100, "A"), big(4, 100, "B")], []),
             ([big(5, 129, "C")], []),
             ([big(6, 130, "C")], [("A", 3), ("B", 4)]),
             ([big(7, 125, "B")], [("A", 3)]),
             ([(8, 400, "PAYMENT", 1.0, "A", "X")], [("A", 3)]),
             ([big(9, 161, "B")], [("A", 3)]),
             ([big(10, 75, "A"), big(11, 191, "D")], [("B", 9)])]
    for number, (rows, standing) in enumerate(steps):
        for _ in range(2):  # each batch is replayed by a new process
            rule = ReactivationStream(spark, state, parts=2)
            rule.process(ledger_from_rows(spark, rows), number)
        assert sorted((r["account_id"], r["txn_id"]) for r in rule.alerts().collect()) == standing
    assert rule.alerts().collect() == [("B", 9, 161, 36, 60000.0, 191)]
