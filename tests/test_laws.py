"""Cross-query laws over the real tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation, movement
from ledgerlens.plans import batch, jobs
from ledgerlens.sources import transactions
from ledgerlens.sources.workspace import fresh_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger(request, spark, tables_root):
    return jobs.table(spark, f"{tables_root}/{request.param}", "ledger")


def test_hub_chain_counts_sum_to_rapid_movement_alerts(ledger):
    hubs = movement.intermediary_hubs(ledger).agg(F.sum("chain_count")).first()[0] or 0
    assert hubs == movement.rapid_movement_alerts(ledger).count()


def test_sweep_at_defaults_equals_each_rule(ledger):
    sweep = {(r["rule"], r["value"]): r["alert_count"] for r in evaluation.rule_parameter_sweep(ledger).collect()}
    alerts = batch.all_alerts(ledger).groupBy("rule").count().collect()
    own = {r["rule"]: r["count"] for r in alerts}
    defaults = {"STRUCTURING": 72.0, "VELOCITY_SPIKE": 95.0, "DORMANT_ACTIVITY": 30.0, "RAPID_MOVEMENT": 24.0}
    for rule, value in defaults.items():
        assert sweep[(rule, value)] == own.get(rule, 0)


def test_stored_count_equals_ingested_rows(spark, ledger):
    stored = batch.ingest_ledger(spark, ledger, fresh_folder(spark, "transactions"))
    assert transactions.stored_row_count(stored).first()["total"] == stored.count()
    assert stored.count() == ledger.where(F.col("type").isin("TRANSFER", "CASH_OUT")).count()
