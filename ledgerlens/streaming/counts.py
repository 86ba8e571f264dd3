"""A live count of alerts per rule across the streaming rules' current alert tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ALERT_COLUMNS, RULE_CODES


def live_alert_counts(spark: SparkSession, *alert_tables: DataFrame) -> DataFrame:
    """One row per rule code in reporting order with its current alert rows, 0 when none."""
    alerts = reduce(DataFrame.unionByName, [t.select(*ALERT_COLUMNS) for t in alert_tables])
    known = spark.createDataFrame([(c, i) for i, c in enumerate(RULE_CODES, start=1)], "rule string, o int")
    counts = alerts.groupBy("rule").agg(F.count(F.lit(1)).alias("alert_count"))
    return (known.join(counts, "rule", "left")
            .select("rule", F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"), "o")
            .orderBy("o").drop("o"))
