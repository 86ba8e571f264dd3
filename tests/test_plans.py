"""Physical plans: filters reach the scan, no Python UDFs, no cartesian products or unpartitioned windows."""

import pytest

from ledgerlens.plans import jobs

PLAN_QUERIES = ["structuring_alerts", "dormancy_alerts", "rapid_movement_alerts", "chain_evidence",
                "multi_hop_chains", "rolling_structuring", "idle_gap_reactivation", "sender_activity",
                "amount_histogram", "top_accounts", "alerted_account_transactions", "upsert_ledger_drop",
                "restatement_audit", "duplicate_deliveries", "intermediary_hubs", "peer_baseline_outliers",
                "alert_case_summary", "takeover_cashouts", "balance_consistency", "rule_fraud_precision",
                "mule_accounts", "round_trips", "explore_alerts", "repeat_sender_transactions"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_shape(spark, tables_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{tables_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan uses {bad}"
    assert "SinglePartition" not in plan or "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["structuring_alerts", "rapid_movement_alerts", "dormancy_alerts"])
def test_type_filter_and_pruning_reach_the_scan(spark, tables_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{tables_root}/sf0.001"))
    assert "PushedFilters: [In(type, [CASH_OUT,TRANSFER])" in plan
    assert "oldbalanceDest" not in plan
