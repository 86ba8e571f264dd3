"""End-to-end batch jobs: ingest, alert run, screening run and the dashboard overview.

Each job is one lazy plan per output.  Sinks write with overwrite, so a
rerun, also after a stop part-way, leaves the same tables, and each job
returns what it reads back from its sink.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_COLUMNS, RULE_CODES
from ledgerlens.operators.dormancy import dormancy_alerts
from ledgerlens.operators.kpis import alert_summary
from ledgerlens.operators.movement import rapid_movement_alerts
from ledgerlens.operators.structuring import structuring_alerts
from ledgerlens.operators.velocity import sender_totals, threshold_of
from ledgerlens.operators.velocity import velocity_alerts
from ledgerlens.sources.alerts_csv import read_alerts_csv, write_alerts_csv
from ledgerlens.sources.landing import classify_lines, typed_lines, upsert_drop
from ledgerlens.sources.ledger import REQUIRED_COLUMNS, monitored, read_ledger_csv, require_columns
from ledgerlens.sources.transactions import read_transactions, report_stored_count, write_transactions

log = logging.getLogger(__name__)

# The rules of a default run, in reporting order.
DEFAULT_RULES = (structuring_alerts, velocity_alerts, dormancy_alerts, rapid_movement_alerts)


def ingest_ledger(spark: SparkSession, ledger: DataFrame, transactions_path: str) -> DataFrame:
    """Check the required columns, keep the monitored types and store them as the transactions table.

    Nothing is deduplicated, trimmed or corrected.  The stored row count is
    read back and logged.  Returns the stored table.
    """
    require_columns(ledger)
    write_transactions(monitored(ledger), transactions_path)
    stored = read_transactions(spark, transactions_path)
    report_stored_count(stored)
    return stored


def all_alerts(ledger: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The bag union of the rules' alerts, in rule order; repeated rows are kept."""
    parts = [rule(ledger).select(*ALERT_COLUMNS) for rule in rules]
    return reduce(DataFrame.unionByName, parts)


def alert_run(spark: SparkSession, ledger: DataFrame, export_path: str, rules=DEFAULT_RULES) -> DataFrame:
    """Raise the alerts of ``rules`` over ``ledger``, export them as CSV and return the export read back."""
    write_alerts_csv(all_alerts(ledger, rules), export_path)
    return read_alerts_csv(spark, export_path)


def csv_screening_run(spark: SparkSession, csv_path: str, transactions_path: str, export_path: str) -> DataFrame:
    """The screening batch from exported CSV files: store the monitored payments, raise and export the alerts.

    A file without a required column stops the run before anything is written.
    """
    ledger = read_ledger_csv(spark, csv_path, required=REQUIRED_COLUMNS)
    return alert_run(spark, ingest_ledger(spark, ledger, transactions_path), export_path)


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts found more often in one of two alert tables, compared as whole rows.

    ``change`` is 'new' or 'withdrawn' and ``copies`` the difference in
    number.  An alert whose amount, count or text changed gives one of each.
    """
    sides = before.select(*ALERT_COLUMNS, F.lit(-1).alias("n")).unionByName(after.select(*ALERT_COLUMNS, F.lit(1).alias("n")))
    return sides.groupBy(*ALERT_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") != 0).select(
        *ALERT_COLUMNS, F.when(F.col("n") > 0, "new").otherwise("withdrawn").alias("change"), F.abs("n").alias("copies"))


def alert_changes_after_drop(spark: SparkSession, ledger: DataFrame, drop: DataFrame, work_dir: str) -> DataFrame:
    """Alerts that appear or vanish once landed payments and corrections are merged into the ledger.

    Both ledgers hold each payment once and are stored in ``work_dir``, as every rule reads them.
    """
    ledger.dropDuplicates(["txn_id"]).write.mode("overwrite").parquet(f"{work_dir}/before")
    merged = upsert_drop(spark, ledger, typed_lines(classify_lines(drop)), f"{work_dir}/after")
    return alert_changes(all_alerts(spark.read.parquet(f"{work_dir}/before")), all_alerts(merged))


def count_per_rule(spark: SparkSession, alerts: DataFrame) -> DataFrame:
    """One row per rule code in reporting order with its alert rows, 0 when it raised none."""
    known = spark.createDataFrame([(c, i) for i, c in enumerate(RULE_CODES, start=1)], "rule string, rule_order int")
    counts = alerts.groupBy("rule").agg(F.count(F.lit(1)).alias("alert_count"))
    return (known.join(counts, "rule", "left")
            .select("rule", "rule_order", F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"))
            .orderBy("rule_order"))


def screening_run(spark: SparkSession, ledger: DataFrame, transactions_path: str, export_path: str) -> DataFrame:
    """The whole batch: ingest, store, raise and export alerts from the stored table, count per rule."""
    stored = ingest_ledger(spark, ledger, transactions_path)
    exported = alert_run(spark, stored, export_path)
    return count_per_rule(spark, exported)


def dashboard_overview(spark: SparkSession, alerts: DataFrame, ledger: DataFrame,
                       percentile: float = 95) -> DataFrame:
    """The overview tiles: alert total, flagged amount, active rules and the computed velocity threshold."""
    threshold, _ = threshold_of(sender_totals(ledger), percentile)
    return alert_summary(alerts).withColumn("velocity_threshold", F.lit(threshold).cast("double"))
