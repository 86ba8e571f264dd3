"""Hand-worked cases of the reports, the fraud trail, the alert comparison and CSV input; all payments are made up."""

import tempfile
from collections import Counter

import pytest
from conftest import ledger_from_rows
from pyspark.sql import functions as F

from ledgerlens.operators.reports import cash_threshold_reports
from ledgerlens.operators.trail import fraud_money_trail
from ledgerlens.plans import batch, jobs
from ledgerlens.sources.ledger import MissingColumnsError, read_ledger_csv, write_ledger_csv
from ledgerlens.sources.workspace import fresh_folder


def test_cash_adds_up_per_day_and_direction(spark):
    ledger = ledger_from_rows(spark, [
        (1, 1, "CASH_IN", 6000.0, "A", "X"), (2, 24, "CASH_IN", 4000.0, "A", "X"), (2, 24, "CASH_IN", 4000.0, "A", "X"),
        (3, 25, "CASH_IN", 9999.99, "A", "X"), (4, 2, "CASH_OUT", 9000.0, "A", "X"), (5, 30, "CASH_OUT", 10000.0, "B", "X"),
        (6, 3, "CASH_IN", float("nan"), "C", "X"), (7, None, "CASH_IN", 20000.0, "C", "X")])
    assert sorted(map(tuple, cash_threshold_reports(ledger).collect())) == [
        ("A", 1, "CASH_IN", 2, 10000.0, 6000.0, True), ("B", 2, "CASH_OUT", 1, 10000.0, 10000.0, False)]


def test_trail_follows_money_over_many_hops(spark):
    rows = [(i, 1 + 20 * i, "TRANSFER", 5.0, f"N{i}", f"N{i + 1}") for i in range(6)]
    rows += [(10, 1, "TRANSFER", 5.0, "N1", "Z"), (11, 200, "TRANSFER", 5.0, "N6", "Z")]  # same hour; too late
    ledger = ledger_from_rows(spark, rows).withColumn("isFraud", (F.col("txn_id") == 0).cast("int"))
    assert {r["txn_id"]: r["hops"] for r in fraud_money_trail(ledger).collect()} == {i: i for i in range(6)}
    assert fraud_money_trail(ledger.withColumn("isFraud", F.lit(0))).count() == 0


def test_alert_changes_turn_the_alerts_before_into_those_after(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    ledger = jobs.table(spark, folder, "ledger")
    bag = lambda rows: Counter(tuple(r) for r in rows)
    expected = bag(batch.all_alerts(ledger.dropDuplicates(["txn_id"])).collect())
    for *alert, change, copies in jobs.alert_changes_after_drop(spark, folder).collect():
        expected[tuple(alert)] += copies if change == "new" else -copies
    merged = jobs.upsert_ledger_drop(spark, folder)
    assert +expected == bag(batch.all_alerts(merged).collect()) and min(expected.values()) >= 0


def test_csv_files_with_different_column_orders_read_alike(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/odd", "ledger")
    folder = fresh_folder(spark, "csv")
    write_ledger_csv(ledger.where("txn_id % 2 = 0"), f"{folder}/a")
    write_ledger_csv(ledger.where("txn_id % 2 <> 0").select(*ledger.columns[::-1]), f"{folder}/b")
    read = read_ledger_csv(spark, f"{folder}/*").select(*ledger.columns)
    assert Counter(map(str, read.collect())) == Counter(map(str, ledger.collect()))


def test_one_large_csv_file_is_read_by_several_tasks(spark):
    folder = fresh_folder(spark, "csv")
    write_ledger_csv(ledger_from_rows(spark, [(1, 1, "TRANSFER", 1.0, "A", "B")]).crossJoin(
        spark.range(20000).select(F.lit("x" * 500).alias("note"))).coalesce(1), folder)
    read = read_ledger_csv(spark, folder)
    assert read.rdd.getNumPartitions() > 1 and read.count() == 20000


def test_a_csv_file_without_a_required_column_stops_the_run(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, header in (("a", "step,type,amount,nameOrig,nameDest"), ("b", "step,type,amount,nameOrig")):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(header + "\n1,TRANSFER,5,A,B\n")
    target = fresh_folder(spark, "transactions")
    with pytest.raises(MissingColumnsError, match="nameDest"):
        batch.csv_screening_run(spark, folder, target, f"{target}-alerts")
    with pytest.raises(Exception):
        spark.read.parquet(target)
