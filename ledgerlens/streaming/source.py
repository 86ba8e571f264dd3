"""Arriving ledger records as a stream: Parquet files landing in a folder, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.ledger import LEDGER_TYPES

LEDGER_DDL = ", ".join(f"{c} {t}" for c, t in LEDGER_TYPES.items())


def ledger_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``landing_dir``.

    The schema is declared, so a new file cannot change it.  A micro-batch takes
    all files that have landed since the last one: the rules go over their
    stored state once per micro-batch, so the work must not depend on how many
    files the records come in.  ``files_per_trigger`` bounds a micro-batch, which
    then takes the oldest files.  The file source records which files each
    micro-batch read, so a restart resumes after the last committed batch.
    """
    reader = spark.readStream.schema(LEDGER_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
