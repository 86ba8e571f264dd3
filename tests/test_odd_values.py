"""Hand-worked results for very large amounts and unusual spellings of fields."""

import pytest
from conftest import ledger_from_rows
from pyspark.sql import functions as F

from ledgerlens.functions import parsing
from ledgerlens.operators import kpis, movement, profiling, quality


def test_large_amounts_stay_in_totals(spark):
    ledger = ledger_from_rows(spark, [(1, 5, "TRANSFER", 2e16, "A", "B"), (2, 6, "TRANSFER", 5.0, "A", "B"), (3, 6, "CASH_OUT", 2e16, "B", "C")])
    totals = {r.nameOrig: r.total_amount for r in profiling.sender_velocity(ledger).collect()}
    assert totals["A"] == 2e16 + 5
    assert [(r.transfer_txn_id, r.cashout_txn_id) for r in movement.takeover_cashouts(ledger).collect()] == [(1, 3)]
    alerts = spark.createDataFrame([("A", "R", 2e16, "", 1), ("A", "R", 5.0, "", 1)], "account_id string, rule string, alert_amount double, alert_details string, transaction_count bigint")
    assert kpis.total_flagged_amount(alerts).first()[0] == 2e16 + 5


@pytest.mark.parametrize("amount", [1e30, float("inf"), float("-inf")])
def test_an_amount_that_cannot_be_held_raises(spark, amount):
    ledger = ledger_from_rows(spark, [(1, 5, "TRANSFER", amount, "A", "B")])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        profiling.sender_velocity(ledger).collect()


def test_share_is_rounded_once(spark):
    kinds = spark.range(20000).select(F.when(F.col("id") < 2469, "TRANSFER").otherwise("PAYMENT").alias("type"))
    assert profiling.monitored_share(kinds).first().kept_percent == 12.3  # 12.345
    assert profiling.monitored_share(kinds.limit(0)).first().kept_percent is None


@pytest.mark.parametrize("field,number", [("12.0", 12), (" 7", 7), ("1e-30", None), ("12\n", None), ("12.0000000000000000000001", None), ("1.2e1", 12), ("9223372036854775807", 2**63 - 1), ("-3", -3), ("", None), (None, None)])
def test_whole_numbers(spark, field, number):
    assert spark.createDataFrame([(field,)], "f string").select(parsing.as_bigint(F.col("f"))).first()[0] == number


def test_white_space_of_any_script_is_trimmed(spark):
    rows = spark.createDataFrame([(" cash-out　",), (" Transfer\t",)], "type string")
    assert [r[0] for r in rows.select(quality.normalized_type(F.col("type"))).collect()] == ["CASH_OUT", "TRANSFER"]


def test_a_number_too_large_for_a_double_is_none(spark):
    fields = spark.createDataFrame([("1e400",), ("-1e400",), ("1e300",)], "f string")
    assert [r[0] for r in fields.select(parsing.as_double(F.col("f"))).collect()] == [None, None, 1e300]
