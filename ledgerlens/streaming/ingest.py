"""Continuous load of arriving ledger records into the transactions table.

The Parquet file sink commits each micro-batch's files in its metadata log
together with the checkpoint, so a stop and restart at any point neither
loses a record nor writes one twice, and readers of the table see only
committed files.  Nothing is dropped for lateness: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.ledger import monitored


def start_ingest(records: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append the monitored rows of the ``records`` stream, unchanged, to the table at ``table_dir``."""
    writer = (monitored(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)
