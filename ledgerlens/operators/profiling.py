"""Ledger profiling and rule diagnostics: the figures an analyst checks before tuning the rules.

All inputs are the monitored ledger rows unless a function says it reads the
whole ledger.  Repeated rows count each time, NaN amounts count as missing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerlens.functions.codes import is_monitored
from ledgerlens.functions.histogram import histogram
from ledgerlens.functions.money import cent_total, clean_amount
from ledgerlens.functions.quantiles import interpolated_percentiles_by_day
from ledgerlens.operators.dormancy import arrival_order, earliest_amount
from ledgerlens.operators.velocity import sender_totals
from ledgerlens.sources.ledger import monitored, scoped_payments
from ledgerlens.sources.workspace import stored


def column_profile(ledger: DataFrame) -> DataFrame:
    """One row per column: position, Spark SQL type, missing values (nulls, and NaN for doubles)."""
    fields = ledger.schema.fields
    missing = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        gap = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            gap = gap | F.isnan(c)
        missing.append(F.count_if(gap).alias(f"m{i}"))
    counts = ledger.agg(F.count(F.lit(1)).alias("row_count"), *missing)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"m{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(rows), "row_count", F.lit(len(fields)).alias("column_count")).select(
        "column_name", F.col("position").cast("int"), "data_type", F.col("null_count").cast("bigint"),
        F.col("row_count").cast("bigint"), F.col("column_count").cast("int"))


def monitored_share(ledger: DataFrame) -> DataFrame:
    """Rows kept by the type filter, all rows, and the kept share in percent (one decimal, half up)."""
    counts = ledger.agg(F.count_if(is_monitored("type")).alias("kept_rows"), F.count(F.lit(1)).alias("total_rows"))
    # Tenths of a percent in whole numbers, so the share is rounded only once.
    tenths = F.expr("(2000 * kept_rows + total_rows) div nullif(2 * total_rows, 0)")
    return counts.select("kept_rows", "total_rows", (tenths / 10).alias("kept_percent"))


def amount_band(ledger: DataFrame, lo: float | None = None, hi: float = 10000, closed: bool = False) -> DataFrame:
    """Monitored payments with ``amount >= lo`` (when given) and ``amount < hi`` (``<=`` when closed)."""
    amount = clean_amount(F.col("amount"))
    cond = amount <= hi if closed else amount < hi
    if lo is not None:
        cond = cond & (amount >= lo)
    return monitored(ledger).where(cond).select("txn_id", "step", "type", "amount", "nameOrig", "nameDest")


def type_counts(ledger: DataFrame) -> DataFrame:
    """Rows per exact type over the whole ledger, largest first."""
    return (ledger.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), "type"))


def fraud_by_type(ledger: DataFrame) -> DataFrame:
    """Labelled fraud per exact type over the whole ledger, largest first; fraud-free types show 0."""
    return (ledger.where(F.col("type").isNotNull()).groupBy("type")
            .agg(F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("fraud_count"))
            .orderBy(F.desc("fraud_count"), "type"))


def _scoped_amounts(ledger: DataFrame) -> DataFrame:
    return scoped_payments(ledger).where(F.col("amount").isNotNull()).select("amount")


def amount_histogram(ledger: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of monitored amounts; the bins are linear."""
    return histogram(_scoped_amounts(ledger), "amount", bins)


def sub_threshold_histogram(ledger: DataFrame, bins: int = 100, threshold: float = 10000) -> DataFrame:
    """Equal-width histogram of monitored amounts below ``threshold`` over that subset's own range."""
    return histogram(_scoped_amounts(ledger).where(F.col("amount") < threshold), "amount", bins)


def watch_zone_count(ledger: DataFrame, lo: float = 9000, hi: float = 10000) -> DataFrame:
    """One row: monitored payments with ``lo <= amount < hi``, just under the reporting threshold."""
    amount = clean_amount(F.col("amount"))
    return monitored(ledger).agg(F.count_if((amount >= lo) & (amount < hi)).alias("watch_zone_rows"))


def hourly_volume(ledger: DataFrame) -> DataFrame:
    """Monitored payments per hour; hours without payments are absent."""
    return (monitored(ledger).where(F.col("step").isNotNull()).groupBy("step")
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy("step"))


def hourly_fraud(ledger: DataFrame) -> DataFrame:
    """Labelled fraud among monitored payments per hour; fraud-free hours are absent."""
    return (monitored(ledger).where(F.col("step").isNotNull() & (F.col("isFraud") == 1)).groupBy("step")
            .agg(F.count(F.lit(1)).alias("fraud_count")).orderBy("step"))


def sender_hour_counts(ledger: DataFrame) -> DataFrame:
    """Monitored payments per (hour, sender)."""
    return (monitored(ledger).where(F.col("step").isNotNull() & F.col("nameOrig").isNotNull())
            .groupBy("step", "nameOrig").agg(F.count(F.lit(1)).alias("tx_count")))


def sender_hour_distribution(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Sender-hours per payment count, for the ``n`` smallest counts."""
    return (sender_hour_counts(ledger).groupBy("tx_count").agg(F.count(F.lit(1)).alias("sender_hours"))
            .orderBy("tx_count").limit(n))


def max_sender_hour_count(ledger: DataFrame) -> DataFrame:
    """One row: the most monitored payments one sender made in one hour."""
    return sender_hour_counts(ledger).agg(F.max("tx_count").alias("max_tx_count"))


def sender_velocity(ledger: DataFrame) -> DataFrame:
    """Per sender: payments, exact value moved, active hours and payments per active hour."""
    return scoped_payments(ledger, "nameOrig").groupBy("nameOrig").agg(
        F.count("amount").alias("total_tx"),
        cent_total(F.col("amount")).alias("total_amount"),
        F.count_distinct("step").alias("steps_active"),
    ).withColumn("avg_tx_per_step", F.try_divide(F.col("total_tx").cast("double"), F.col("steps_active")))


VELOCITY_MEASURES = ("total_tx", "steps_active", "avg_tx_per_step")


def sender_velocity_stats(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of the velocity measures."""
    sv = sender_velocity(ledger).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = []
        for m in VELOCITY_MEASURES:
            c = F.col(m).cast("double")
            aggs += [F.count(c).alias(f"{m}_n"), exact_mean(c).alias(f"{m}_mean"),
                     F.stddev_samp(c).alias(f"{m}_std"), F.min(c).alias(f"{m}_min"), F.max(c).alias(f"{m}_max")]
        moments = sv.agg(*aggs).first()
        # The measures are three populations of one search, each present on a day of its own.
        measures = sv.select(F.inline(F.array(*(
            F.struct(F.col(m).cast("double").alias("v"), F.lit(i).alias("day"), F.lit(i + 1).alias("until"))
            for i, m in enumerate(VELOCITY_MEASURES, start=1)))))
        quartiles = interpolated_percentiles_by_day(measures, "v", (0.25, 0.5, 0.75), len(VELOCITY_MEASURES))
        rows = []
        for m, quarts in zip(VELOCITY_MEASURES, quartiles):
            n = moments[f"{m}_n"]
            std = moments[f"{m}_std"] if n >= 2 else None
            rows.append((m, n, moments[f"{m}_mean"], std, moments[f"{m}_min"], *quarts, moments[f"{m}_max"]))
    finally:
        sv.unpersist()
    return spark.createDataFrame(
        rows, "measure string, n bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")


def sender_velocity_histograms(ledger: DataFrame, bins: int = 50) -> DataFrame:
    """50-bin histograms of senders' payment counts and payments per active hour."""
    sv = stored(sender_velocity(ledger), "sender-velocity")
    long = sv.select(F.inline(F.array(
        F.struct(F.lit("total_tx").alias("measure"), F.col("total_tx").cast("double").alias("value")),
        F.struct(F.lit("avg_tx_per_step").alias("measure"), F.col("avg_tx_per_step").alias("value")))))
    return histogram(long, "value", bins, measure_col="measure")


def exact_mean(x: F.Column) -> F.Column:
    """Mean of the non-null values summed as a wide decimal, so it does not depend on row order."""
    return F.try_divide(F.sum(x.try_cast("decimal(38,10)")), F.count(x)).cast("double")


def sender_activity(ledger: DataFrame) -> DataFrame:
    """Per sender: first and last hour, payment count, earliest amount, mean opening balance, span.

    The mean balance is exact to ten decimals (a decimal sum), so it does not change with partitioning.
    """
    rows = scoped_payments(ledger, "nameOrig").withColumn("oldbalanceOrg", clean_amount(F.col("oldbalanceOrg")))
    first = earliest_amount(F.when(F.col("step").isNotNull(), F.col("amount")), arrival_order())
    return rows.groupBy("nameOrig").agg(
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count("amount").alias("tx_count"),
        first.alias("first_amount"),
        exact_mean(F.col("oldbalanceOrg")).alias("avg_balance"),
    ).withColumn("step_span", F.col("last_step") - F.col("first_step"))


def is_dormant_candidate(min_span: int = 100, max_payments: int = 2) -> F.Column:
    """A long span with few payments."""
    return (F.col("step_span") > min_span) & (F.col("tx_count") <= max_payments)


def dormant_candidates(ledger: DataFrame, min_span: int = 100, max_payments: int = 2) -> DataFrame:
    """Senders with a span over ``min_span`` hours but at most ``max_payments`` payments; no amount test."""
    return sender_activity(ledger).where(is_dormant_candidate(min_span, max_payments))


def dormancy_histograms(ledger: DataFrame, bins: int = 50) -> DataFrame:
    """Histograms of all senders' spans and of dormant candidates' earliest amounts."""
    senders = stored(sender_activity(ledger).select("step_span", "tx_count", "first_amount"), "sender-activity")
    spans = senders.select(F.lit("step_span").alias("measure"), F.col("step_span").cast("double").alias("value"))
    firsts = senders.where(is_dormant_candidate()).select(F.lit("first_amount").alias("measure"), F.col("first_amount").alias("value"))
    return histogram(spans.unionByName(firsts), "value", bins, measure_col="measure")


BANDS = (("9000-10000", 9000.0, 10000.0), ("8000-10000", 8000.0, 10000.0))


def band_summary(ledger: DataFrame, bands=BANDS) -> DataFrame:
    """Per closed amount band: monitored rows, rows in the band and distinct senders in the band."""
    rows = scoped_payments(ledger)
    aggs = [F.count(F.lit(1)).alias("scoped_rows")]
    for i, (_, lo, hi) in enumerate(bands):
        inside = F.col("amount").between(lo, hi)
        aggs += [F.count_if(inside).alias(f"r{i}"), F.count_distinct(F.when(inside, F.col("nameOrig"))).alias(f"s{i}")]
    counts = rows.agg(*aggs)
    out = F.array(*[
        F.struct(F.lit(name).alias("band"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                 F.col(f"r{i}").alias("band_rows"), F.col(f"s{i}").alias("band_senders"))
        for i, (name, lo, hi) in enumerate(bands)])
    return counts.select("scoped_rows", F.inline(out)).select(
        "band", "lo", "hi", "scoped_rows", F.col("band_rows").cast("bigint"), F.col("band_senders").cast("bigint"))


def band_sender_activity(ledger: DataFrame, lo: float = 9000, hi: float = 10000, n: int = 10) -> DataFrame:
    """For senders with any payment in ``[lo, hi]``: senders per total payment count, most frequent first."""
    per_sender = scoped_payments(ledger, "nameOrig").groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.max(F.col("amount").between(lo, hi)).alias("in_band"))
    return (per_sender.where(F.col("in_band")).groupBy("payment_count")
            .agg(F.count(F.lit(1)).alias("senders"))
            .orderBy(F.desc("senders"), "payment_count").limit(n))


def band_repeat_distribution(ledger: DataFrame, lo: float = 8000, hi: float = 10000, n: int = 10) -> DataFrame:
    """Senders per count of in-band payments, most frequent first."""
    per_sender = (scoped_payments(ledger, "nameOrig").where(F.col("amount").between(lo, hi))
                  .groupBy("nameOrig").agg(F.count(F.lit(1)).alias("band_count")))
    return (per_sender.groupBy("band_count").agg(F.count(F.lit(1)).alias("senders"))
            .orderBy(F.desc("senders"), "band_count").limit(n))


def _sub_threshold(ledger: DataFrame, threshold: float) -> DataFrame:
    return scoped_payments(ledger, "nameOrig").where(F.col("amount") < threshold)


def sub_threshold_summary(ledger: DataFrame, threshold: float = 10000) -> DataFrame:
    """Sub-threshold rows, senders, repeat senders and distinct per-sender counts."""
    per_sender = _sub_threshold(ledger, threshold).groupBy("nameOrig").agg(F.count(F.lit(1)).alias("c"))
    return per_sender.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("senders"),
        F.count_if(F.col("c") > 1).alias("repeat_senders"),
        F.count_distinct("c").alias("distinct_count_values"))


def repeat_sender_transactions(ledger: DataFrame, threshold: float = 10000) -> DataFrame:
    """Sub-threshold payments of senders with more than one, by sender then hour."""
    rows = _sub_threshold(ledger, threshold)
    repeaters = rows.groupBy("nameOrig").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    return (rows.join(repeaters.select("nameOrig"), "nameOrig", "left_semi")
            .select("step", "nameOrig", "nameDest", "amount", "type")
            # The trailing keys only split runs of equal (sender, hour) keys across sort tasks.
            .orderBy("nameOrig", F.asc_nulls_last("step"), "nameDest", "amount", "type"))


def distinct_senders_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders and receivers (HyperLogLog++) and the exact row count."""
    return monitored(ledger).agg(
        F.approx_count_distinct("nameOrig", rsd).alias("senders"),
        F.approx_count_distinct("nameDest", rsd).alias("receivers"),
        F.count(F.lit(1)).alias("rows"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def sender_total_quantiles_approx(ledger: DataFrame, qs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-sender totals, one row per quantile; none without senders."""
    totals = sender_totals(ledger)
    agg = totals.agg(F.percentile_approx("total_amount", list(qs), accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.where(F.col("n") > 0).select(F.inline(pairs), "n").select(
        F.col("q").cast("double"), F.col("value").cast("double"), F.col("n").cast("bigint"))
