"""Command-line entry for scheduled batch runs, for use with ``spark-submit``.

    spark-submit --py-files ledgerlens.zip ledgerlens/plans/cli.py screen \\
        --ledger /shared/ledger --transactions /shared/tx --alerts /shared/alerts
    spark-submit --py-files ledgerlens.zip ledgerlens/plans/cli.py land \\
        --drop /shared/drop --ledger /shared/ledger --out /shared/landing --merged /shared/ledger-merged

With PySpark installed locally, ``python -m ledgerlens.plans.cli ...`` runs the same commands.

``screen`` reads the ledger as Parquet, or with ``--csv`` as CSV files, stores the transactions table, exports the alerts as CSV and
prints the alert count per rule.  ``land`` loads a landing table (valid lines
and quarantine) and writes the ledger merged with its restatements.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.plans import batch
from ledgerlens.sources import landing


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    screen = sub.add_parser("screen", help="ingest the ledger, raise and export alerts, count per rule")
    screen.add_argument("--ledger", required=True, help="ledger path")
    screen.add_argument("--csv", action="store_true", help="the ledger is a folder of CSV files with headers")
    screen.add_argument("--transactions", required=True, help="where to store the transactions table")
    screen.add_argument("--alerts", required=True, help="where to write the alert CSV export")
    land = sub.add_parser("land", help="validate landed lines and merge them into the ledger")
    land.add_argument("--drop", required=True, help="landing table Parquet path")
    land.add_argument("--ledger", required=True, help="ledger Parquet path")
    land.add_argument("--out", required=True, help="folder for the loaded and quarantined lines")
    land.add_argument("--merged", required=True, help="where to write the merged ledger")
    parser.add_argument("--spark-ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"ledgerlens-{args.command}")
             .config("spark.ui.enabled", "true" if args.spark_ui else "false").getOrCreate())
    if args.command == "screen":
        if args.csv:
            alerts = batch.csv_screening_run(spark, args.ledger, args.transactions, args.alerts)
            counts = batch.count_per_rule(spark, alerts)
        else:
            counts = batch.screening_run(spark, spark.read.parquet(args.ledger), args.transactions, args.alerts)
        for row in counts.collect():
            print(f"{row['rule']}\t{row['alert_count']}")
    else:
        loaded, rejected = landing.load_drop(spark, spark.read.parquet(args.drop), args.out)
        merged = landing.upsert_drop(spark, spark.read.parquet(args.ledger), loaded, args.merged)
        print(f"loaded\t{loaded.count()}\nquarantined\t{rejected.count()}\nmerged\t{merged.count()}")


if __name__ == "__main__":
    main()
