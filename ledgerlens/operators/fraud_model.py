"""Fraud scores for new payments, learned from payments whose investigation is finished.

Each payment is described by what was known in its own hour: its amount and balances, what its
sender had received and sent so far, whether it passes on a sum that just came in to the cent,
and how its receiver had been used.  A random forest learns from the labelled past which of
these go with fraud; both steps run distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import CENTS
from ledgerlens.sources.ledger import scoped_payments

FEATURES = ["amount_size", "is_transfer", "passes_on", "hours_since_same_sum", "share_of_inflow", "sent_before", "received_before",
            "receiver_got", "receiver_sent", "balance_size", "emptied", "receiver_balance_size"]
#: Hours within which an equal sum counts as passed on.
SAME_SUM_HOURS = 72


def account_hours(payments: DataFrame) -> DataFrame:
    """Per account and hour with a payment: what it had sent before the hour, and received up to its end.

    Windows see one row per account and hour, however many payments an account has.
    """
    sides = payments.select(F.col("nameOrig").alias("account"), "step", F.lit(1).alias("sent"), F.lit(0).alias("got"), F.lit(None).cast(CENTS).alias("inflow")).unionByName(
        payments.select(F.col("nameDest").alias("account"), "step", F.lit(0).alias("sent"), F.lit(1).alias("got"), F.col("cents").alias("inflow")))
    hours = sides.where(F.col("account").isNotNull()).groupBy("account", "step").agg(F.sum("sent").alias("sent"), F.sum("got").alias("got"), F.sum("inflow").alias("inflow"))
    by_hour = Window.partitionBy("account").orderBy("step")
    earlier, recent = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rangeBetween(-SAME_SUM_HOURS, 0)
    return hours.select(
        "account", "step", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("sent_before"), F.sum("got").over(by_hour).alias("received"),
        F.coalesce(F.sum("inflow").over(recent).cast("double"), F.lit(0.0)).alias("recent_inflow"))


def same_sum_steps(payments: DataFrame) -> DataFrame:
    """Per sender, hour and sum sent: the last hour, up to then, in which the same sum came in."""
    sums = payments.where(F.col("cents").isNotNull())
    moves = sums.select(F.col("nameOrig").alias("account"), "cents", "step", F.lit(None).cast("bigint").alias("came")).unionByName(
        sums.where(F.col("nameDest").isNotNull()).select(F.col("nameDest").alias("account"), "cents", "step", F.col("step").alias("came")))
    hours = moves.groupBy("account", "cents", "step").agg(F.max("came").alias("came"))
    return hours.select("account", "cents", "step", F.max("came").over(Window.partitionBy("account", "cents").orderBy("step")).alias("came"))


def described(ledger: DataFrame) -> DataFrame:
    """Each monitored payment with a step, once, with ``FEATURES``; missing numbers count as 0."""
    payments = scoped_payments(ledger, "step").dropDuplicates(["txn_id"]).select(
        "txn_id", "step", "type", "nameOrig", "nameDest", "isFraud", F.col("amount"), F.expr(f"try_cast(amount AS {CENTS})").alias("cents"),
        "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest")
    hours = account_hours(payments)
    sender = hours.select(F.col("account").alias("nameOrig"), "step", "sent_before", F.col("received").alias("received_before"), "recent_inflow")
    receiver = hours.select(F.col("account").alias("nameDest"), "step", F.col("received").alias("receiver_got"), F.col("sent_before").alias("receiver_sent"))
    same = same_sum_steps(payments).withColumnRenamed("account", "nameOrig")
    rows = payments.join(sender, ["nameOrig", "step"], "left").join(receiver, ["nameDest", "step"], "left").join(same, ["nameOrig", "cents", "step"], "left")
    size = lambda c: F.log1p(F.greatest(F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0)))
    since = F.col("step") - F.col("came")
    found = {
        "amount_size": size("amount"), "is_transfer": (F.col("type") == "TRANSFER").cast("double"),
        "passes_on": (since <= SAME_SUM_HOURS).cast("double"), "hours_since_same_sum": F.least(F.coalesce(since, F.lit(1000)), F.lit(1000)),
        "share_of_inflow": F.least(F.col("amount") / F.greatest("recent_inflow", F.lit(1.0)), F.lit(100.0)),
        "balance_size": size("oldbalanceOrg"), "emptied": ((F.col("newbalanceOrig") == 0) & (F.col("oldbalanceOrg") > 0)).cast("double"),
        "receiver_balance_size": size("oldbalanceDest")}
    rows = rows.withColumns(found)
    return rows.select("txn_id", "step", "isFraud", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES))


def fraud_risk_scores(ledger: DataFrame, features_path: str, last_known_step: int = 504, trees: int = 60, depth: int = 8) -> DataFrame:
    """``txn_id, step, fraud_score`` (0 to 1) of every payment after ``last_known_step``.

    Only labels up to that step are learned from.  Without both labelled fraud and other payments there, every score is
    the labelled share of fraud (0 without any label).  The features are stored at ``features_path``, as training reads
    them several times.
    """
    described(ledger).write.mode("overwrite").parquet(features_path)
    rows = ledger.sparkSession.read.parquet(features_path)
    new = rows.where(F.col("step") > last_known_step)
    known = rows.where((F.col("step") <= last_known_step) & F.col("isFraud").isin(0, 1)).withColumn("label", F.col("isFraud").cast("double"))
    n, fraud = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < fraud < n:
        return new.select("txn_id", "step", F.lit(fraud / max(n, 1)).alias("fraud_score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Both classes weigh the same, or trees would hardly split for the rare one.
    weighted = known.withColumn("weight", F.when(F.col("label") == 1, F.lit(n / (2 * fraud))).otherwise(F.lit(n / (2 * (n - fraud)))))
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1)
    model = forest.fit(vectors.transform(weighted).select("features", "label", "weight"))
    scored = model.transform(vectors.transform(new))
    return scored.select("txn_id", "step", F.get(vector_to_array("probability"), F.lit(1)).alias("fraud_score"))
