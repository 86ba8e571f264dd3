"""Sinks and sources: what is written reads back unchanged, and reruns leave the same tables."""

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import ledger_from_rows
from ledgerlens.plans import batch, jobs
from ledgerlens.sources import landing
from ledgerlens.sources.alerts_csv import read_alerts_csv, write_alerts_csv
from ledgerlens.sources.ledger import MissingColumnsError, read_ledger_csv, write_ledger_csv
from ledgerlens.sources.workspace import fresh_folder


def _same_nan(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def bag(df):
    return Counter(tuple(_same_nan(v) for v in r) for r in df.collect())


def test_alert_csv_keeps_awkward_text(spark):
    # Made-up alert rows for the test: quotes, commas, line breaks, non-ASCII text, padding and nulls.
    rows = [("C1", "MANUAL_REVIEW", 12.5, 'He said "move it", then left\nsecond line', 1),
            ("C2", "STRUCTURING ", None, "", 2),
            (None, None, 1.23456789e7, None, 3),
            (" C3", "velocity_spike", -0.01, "Überweisung über 9.999,00 €; ok", 4)]
    alerts = spark.createDataFrame(rows, "account_id string, rule string, alert_amount double, "
                                         "alert_details string, transaction_count bigint")
    path = fresh_folder(spark, "csv-test")
    write_alerts_csv(alerts, path)
    write_alerts_csv(alerts, path)
    assert bag(read_alerts_csv(spark, path)) == bag(alerts)


def test_alert_log_round_trip(spark, tables_root):
    alerts = jobs.table(spark, f"{tables_root}/odd", "alert_log")
    assert bag(jobs.alerts_csv_round_trip(spark, f"{tables_root}/odd")) == bag(alerts)


def test_alert_run_export_equals_returned_rows(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/sf0.001", "ledger")
    path = fresh_folder(spark, "alerts-export")
    first = bag(batch.alert_run(spark, ledger, path))
    again = bag(batch.alert_run(spark, ledger, path))
    assert first == again == bag(batch.all_alerts(ledger))


def test_ingest_is_idempotent(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/odd", "ledger")
    path = fresh_folder(spark, "transactions")
    once = bag(batch.ingest_ledger(spark, ledger, path))
    twice = bag(batch.ingest_ledger(spark, ledger, path))
    assert once == twice
    assert sum(once.values()) == ledger.where(F.col("type").isin("TRANSFER", "CASH_OUT")).count()


def test_ingest_requires_columns_before_writing(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/sf0.001", "ledger").drop("nameDest")
    path = fresh_folder(spark, "transactions")
    with pytest.raises(MissingColumnsError):
        batch.ingest_ledger(spark, ledger, path)
    with pytest.raises(Exception):
        spark.read.parquet(path).count()


def test_ledger_csv_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("nameDest,amount,step,type,nameOrig,txn_id\nD1,6000.5,3,TRANSFER,S1,1\n")
    row = read_ledger_csv(spark, f"{folder}/a.csv").first()
    assert (row["txn_id"], row["step"], row["amount"], row["nameOrig"], row["nameDest"]) == (1, 3, 6000.5, "S1", "D1")


def test_ledger_csv_keeps_every_text(spark):
    """Made-up account names with everything that CSV treats specially; one file has line breaks, the other none."""
    names = ["", None, " padded ", 'a "quoted" name', '"', '""', "back\\slash\\", "comma, name", "\\N", "null", "#x", "名前"]
    broken = ["line\nbreak", "two\r\nbreaks\n", '"\n"', "\n"]
    rows = lambda texts: ledger_from_rows(spark, [(k, 1, "TRANSFER", None, t, texts[k - 1]) for k, t in enumerate(texts)])
    folder = fresh_folder(spark, "csv")
    write_ledger_csv(rows(names).coalesce(1), f"{folder}/a")
    write_ledger_csv(rows(names + broken).coalesce(1), f"{folder}/b")
    read = read_ledger_csv(spark, f"{folder}/*")
    assert Counter(map(str, read.collect())) == Counter(map(str, rows(names).collect() + rows(names + broken).collect()))


def test_drop_lines_split_exactly_once(spark, tables_root):
    drop = jobs.table(spark, f"{tables_root}/odd", "ledger_drop")
    loaded, rejected = landing.load_drop(spark, drop, fresh_folder(spark, "ledger-drop"))
    keys = Counter(tuple(r) for r in loaded.select("file_name", "line_no").collect())
    keys.update(tuple(r) for r in rejected.select("file_name", "line_no").collect())
    distinct = Counter(tuple(r) for r in drop.select("file_name", "line_no").distinct().collect())
    assert keys == distinct


def test_field_parsing(spark):
    # Made-up raw fields in the forms the landing files use.
    drop = spark.createDataFrame(
        [("f", 2, "12", " 7", "TRANSFER", " 1234.50 ", "C1", "1.234500E+03", "", "C2", "n/a", "NaN", " 1", "yes"),
         ("f", 3, "TX12", "7", "TRANSFER", "1", "C1", None, None, "C2", None, None, None, None),
         ("f", 4, "13.0", "12.5", "TRANSFER", "1", "C1", None, None, "C2", None, None, None, None),
         ("f", 5, "14", "7", "TRANSFER", "1,234.50", "C1", None, None, "C2", None, None, None, None),
         ("f", 6, "15", "7", "  ", "1", "C1", None, None, "C2", None, None, None, None)],
        "file_name string, line_no bigint, txn_id string, step string, type string, amount string, "
        "nameOrig string, oldbalanceOrg string, newbalanceOrig string, nameDest string, oldbalanceDest string, "
        "newbalanceDest string, isFraud string, isFlaggedFraud string")
    classified = landing.classify_lines(drop)
    reasons = {r["line_no"]: r["reason"] for r in classified.collect()}
    assert reasons == {2: None, 3: "bad_txn_id", 4: "bad_step", 5: "bad_amount", 6: "missing_type"}
    row = landing.typed_lines(classified).first()
    assert (row["txn_id"], row["step"], row["amount"], row["oldbalanceOrg"], row["newbalanceOrig"],
            row["oldbalanceDest"], row["isFraud"], row["isFlaggedFraud"]) == (12, 7, 1234.5, 1234.5, None, None, 1, None)


def test_upsert_is_idempotent_and_unique(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/odd", "ledger")
    drop = jobs.table(spark, f"{tables_root}/odd", "ledger_drop")
    valid = landing.typed_lines(landing.classify_lines(drop))
    merged = landing.upsert_drop(spark, ledger, valid, fresh_folder(spark, "ledger-merged"))
    assert merged.count() == merged.select("txn_id").distinct().count()
    again = landing.upsert_drop(spark, merged.drop("source"), valid, fresh_folder(spark, "ledger-merged"))
    strip = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest"]
    assert bag(again.select(*strip)) == bag(merged.select(*strip))


def test_whole_number_detects_small_fractions(spark):
    from ledgerlens.functions.parsing import as_bigint, is_whole_number
    # Made-up raw fields.
    df = spark.createDataFrame([("12.0",), ("12.0000001",), ("1.2E1",), ("-3",), ("9223372036854775808",)], "f string")
    got = [(r[0], r[1]) for r in df.select(is_whole_number(df["f"]), as_bigint(df["f"])).collect()]
    assert got == [(True, 12), (False, None), (True, 12), (True, -3), (False, None)]
