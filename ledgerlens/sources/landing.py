"""Landed ledger CSV lines: validation, typing, quarantine and merge into the ledger.

The landing table holds one row per data line of a delivered file, every
field as raw text: ``file_name, line_no`` and the twelve ledger fields.  A
file may be delivered twice, so lines repeat exactly; a line may restate a
``txn_id`` the ledger already holds (a correction) or add a new payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import as_bigint, as_double, as_flag, is_blank, is_numeric, is_whole_number
from ledgerlens.sources.ledger import require_columns

LINE_KEY = ("file_name", "line_no")


# Fields taken from a line into the ledger, in ledger order.
PAYMENT_FIELDS = ("txn_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                  "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")

# Fields compared when a landed line restates a stored payment.
AUDITED_FIELDS = ("step", "type", "amount", "nameOrig", "nameDest")


# Reasons a line is set aside, in the order they are tested, each with the test that fails.
_FAILING = {
    "bad_txn_id": lambda: ~is_whole_number(F.col("txn_id")),
    "bad_step": lambda: ~is_whole_number(F.col("step")),
    "bad_amount": lambda: ~is_numeric(F.col("amount")),
    "missing_type": lambda: is_blank(F.col("type")),
    "missing_sender": lambda: is_blank(F.col("nameOrig")),
    "missing_receiver": lambda: is_blank(F.col("nameDest")),
}
REJECT_REASONS = tuple(_FAILING)


def _reason() -> F.Column:
    """The first failing test's reason, null for a valid line."""
    expr = None
    for reason in REJECT_REASONS:
        fails = _FAILING[reason]()
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr


def classify_lines(drop: DataFrame) -> DataFrame:
    """Distinct landed lines with ``reason``: null for a valid line, else the first failing test.

    Fields are bound by column name; a landing table without the declared
    columns fails before any data is read.
    """
    require_columns(drop, LINE_KEY + PAYMENT_FIELDS)
    return drop.dropDuplicates(list(LINE_KEY)).withColumn("reason", _reason())


def typed_lines(classified: DataFrame) -> DataFrame:
    """Valid lines as typed payments; text fields keep their exact text."""
    f = F.col
    return classified.where(f("reason").isNull()).select(
        "file_name", "line_no",
        as_bigint(f("txn_id")).alias("txn_id"),
        as_bigint(f("step")).alias("step"),
        f("type"),
        as_double(f("amount")).alias("amount"),
        f("nameOrig"),
        as_double(f("oldbalanceOrg")).alias("oldbalanceOrg"),
        as_double(f("newbalanceOrig")).alias("newbalanceOrig"),
        f("nameDest"),
        as_double(f("oldbalanceDest")).alias("oldbalanceDest"),
        as_double(f("newbalanceDest")).alias("newbalanceDest"),
        as_flag(f("isFraud")).alias("isFraud"),
        as_flag(f("isFlaggedFraud")).alias("isFlaggedFraud"),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their first failing reason and the amount field as written."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("amount").alias("raw_amount"))


def load_drop(spark: SparkSession, drop: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a landing table, store valid lines at ``out_dir/loaded`` and rejects at ``out_dir/quarantine``.

    Both tables are replaced on every run, so loading the same drop again, or
    again after a stop, adds nothing.  Returns the two stored tables.
    """
    classified = classify_lines(drop)
    typed_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/loaded")
    quarantined_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/loaded"), spark.read.parquet(f"{out_dir}/quarantine")


def latest_restatements(valid: DataFrame) -> DataFrame:
    """Per ``txn_id`` the winning landed line: greatest ``file_name``, then greatest ``line_no``."""
    fields = [c for c in PAYMENT_FIELDS if c != "txn_id"]
    won = valid.groupBy("txn_id").agg(
        F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("w"))
    return won.select("txn_id", *[F.col(f"w.{c}").alias(c) for c in fields])


def merge_into_ledger(ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the winning landed line where there is one, else the ledger record.

    Landed rows have ``source = 'drop'`` and a null ``received_at``; ledger
    rows keep their values and have ``source = 'ledger'``.  Nothing is
    trimmed, filtered or corrected.  Ledger records and landed lines form one
    union with a rank (landed lines above ledger records, then greatest
    ``file_name`` and ``line_no``), and one ``max_by`` per ``txn_id`` keeps
    the winner: a single shuffle with map-side combine.
    """
    carried = [c for c in PAYMENT_FIELDS if c != "txn_id"] + ["received_at", "source"]
    from_ledger = ledger.select(
        *PAYMENT_FIELDS, "received_at", F.lit("ledger").alias("source"),
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("f"),
                 F.lit(None).cast("bigint").alias("l")).alias("rank"))
    from_drop = valid.select(
        *PAYMENT_FIELDS, F.lit(None).cast("timestamp").alias("received_at"), F.lit("drop").alias("source"),
        F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("rank"))
    won = from_ledger.unionByName(from_drop).groupBy("txn_id").agg(
        F.max_by(F.struct(*carried), F.col("rank")).alias("w"))
    return won.select("txn_id", *[F.col(f"w.{c}").alias(c) for c in carried])


def upsert_drop(spark: SparkSession, ledger: DataFrame, valid: DataFrame, path: str) -> DataFrame:
    """Write the merged ledger to ``path``, replacing any earlier one, and read it back."""
    merge_into_ledger(ledger, valid).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restatement_audit(ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """For each stored ``txn_id`` that a landed line restates, the old and new values and what changed.

    The ledger meets the restated ids first, so only restated records are deduplicated.
    """
    old = ledger.select(
        "txn_id", *[F.col(c).alias(f"old_{c}") for c in AUDITED_FIELDS])
    new = latest_restatements(valid).select(
        "txn_id", *[F.col(c).alias(f"new_{c}") for c in AUDITED_FIELDS])
    both = old.join(new, "txn_id").dropDuplicates(["txn_id"])
    flags = [F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in AUDITED_FIELDS]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    cols = ["txn_id"]
    for c in AUDITED_FIELDS:
        cols += [f"old_{c}", f"new_{c}"]
    return both.select(*cols, changed.alias("changed"))
