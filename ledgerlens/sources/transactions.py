"""The stored transactions table: the monitored ledger rows that every rule reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_transactions(df: DataFrame, path: str) -> None:
    """Store ``df`` as the transactions table at ``path``, replacing any earlier table.

    Overwrite makes a rerun, also after a stop part-way, leave the same table
    rather than a doubled one.
    """
    df.write.mode("overwrite").parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The stored transactions table; a missing table raises."""
    return spark.read.parquet(path)


def stored_row_count(table: DataFrame) -> DataFrame:
    """One row: ``total``, the rows of the stored table."""
    return table.agg(F.count(F.lit(1)).alias("total"))


def preview(table: DataFrame, n: int = 5, order_by=("txn_id",)) -> DataFrame:
    """The first ``n`` rows by ``order_by``, so a quick look is repeatable."""
    return table.orderBy(*order_by).limit(n)


def report_stored_count(table: DataFrame) -> int:
    """Count the stored rows and log the figure, as the load check does."""
    total = stored_row_count(table).first()["total"]
    log.info("transactions table holds %d rows", total)
    return total
