"""Fraud scores draw on no later payment or label, and find fraud far more often than chance."""

from pyspark.sql import functions as F

from conftest import ledger_from_rows
from ledgerlens.operators import fraud_model
from ledgerlens.plans import jobs
from ledgerlens.sources.workspace import fresh_folder


def test_features_do_not_change_with_later_payments(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/sf0.01", "ledger")
    early = F.col("step") <= 300
    known = {r["txn_id"]: r for r in fraud_model.described(ledger.where(early)).collect()}
    assert known == {r["txn_id"]: r for r in fraud_model.described(ledger).where(early).collect()}


def test_the_riskiest_hundredth_holds_ten_times_the_fraud(spark, tables_root):
    ledger = jobs.table(spark, f"{tables_root}/sf0.1", "ledger")
    hidden = ledger.withColumn("isFraud", F.when(F.col("step") <= 504, F.col("isFraud")))
    scores = fraud_model.fraud_risk_scores(hidden, fresh_folder(spark, "features"))
    labels = ledger.select("txn_id", "isFraud").dropDuplicates(["txn_id"])
    rows = scores.join(labels, "txn_id").orderBy(F.desc("fraud_score"), "txn_id").select("isFraud", "fraud_score").collect()
    share = lambda part: sum(r["isFraud"] for r in part) / len(part)
    assert share(rows[:len(rows) // 100]) >= 10 * share(rows)
    assert all(0 <= r["fraud_score"] <= 1 for r in rows)


def test_without_labelled_fraud_every_score_is_the_known_share(spark):
    ledger = ledger_from_rows(spark, [(1, 5, "TRANSFER", 10.0, "A", "B"), (2, 600, "CASH_OUT", None, "B", None), (2, 600, "CASH_OUT", None, "B", None)])
    assert [tuple(r) for r in fraud_model.fraud_risk_scores(ledger, fresh_folder(spark, "features")).collect()] == [(2, 600, 0.0)]
