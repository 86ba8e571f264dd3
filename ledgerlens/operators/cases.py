"""Investigation cases: alerted accounts that paid each other, directly or through others.

Linked accounts are joined by contraction: every account hands over to its smallest linked
account, links then connect what is left, and the rounds end when no links remain.  Each round
at least halves the accounts that still have links, and a busy account is only ever part of a
minimum, which tasks compute in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import RULE_CODES
from ledgerlens.functions.money import CENTS, cents
from ledgerlens.sources.ledger import monitored


def linked_groups(accounts: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """``account, first``: for each of ``accounts`` (``account``) the first account, in text order, that ``links`` (``a, b``) join it to."""
    spark = accounts.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    groups, step = kept(accounts.select("account", F.col("account").alias("first")), "groups=0"), 0
    both = kept(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct(), "links=0")
    while not both.isEmpty():
        step += 1
        hands = kept(both.groupBy("a").agg(F.min("b").alias("least")).where("least < a").select(F.col("a").alias("old"), F.col("least").alias("new")), f"hands={step}")
        # Follow two more hand-overs at once, so that long chains need fewer rounds.
        for hop in range(2):
            onward = hands.select(F.col("old").alias("new"), F.col("new").alias("next"))
            hands = kept(hands.join(onward, "new", "left").select("old", F.coalesce("next", "new").alias("new")), f"hands={step}.{hop}")

        def renamed(rows: DataFrame, column: str) -> DataFrame:
            return rows.join(hands.withColumnRenamed("old", column), column, "left").withColumn(column, F.coalesce("new", column)).drop("new")

        groups = kept(renamed(groups, "first").select("account", "first"), f"groups={step}")
        both = kept(renamed(renamed(both, "a"), "b").where("a != b").distinct(), f"links={step}")
    return groups


def investigation_cases(alerts: DataFrame, payments: DataFrame, work_dir: str) -> DataFrame:
    """One row per case: its accounts, alert rows, rules, and the payments between its accounts.

    ``alerts`` are read several times, so pass a stored table.  Copies of a payment count once; missing amounts count as 0.
    """
    per_account = alerts.groupBy(F.col("account_id").alias("account")).agg(F.count(F.lit(1)).alias("alerts"), F.collect_set("rule").alias("rules"))
    flagged = per_account.select("account")
    single = monitored(payments).where("nameOrig != nameDest").select("txn_id", F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"), cents(F.col("amount")).alias("amount"))
    # Only payments between alerted accounts matter, and few are.
    inside = single.join(flagged.withColumnRenamed("account", "a"), "a", "left_semi").join(flagged.withColumnRenamed("account", "b"), "b", "left_semi").dropDuplicates(["txn_id"])
    inside.write.mode("overwrite").parquet(f"{work_dir}/inside")
    inside = alerts.sparkSession.read.parquet(f"{work_dir}/inside")
    groups = linked_groups(flagged, inside.select("a", "b"), work_dir)
    moved = inside.join(groups, inside["a"] == groups["account"]).groupBy("first").agg(
        F.count(F.lit(1)).alias("inside_payments"), F.sum("amount").alias("inside_amount"))
    cases = groups.join(per_account, "account").groupBy("first").agg(
        F.array_sort(F.collect_list("account")).alias("accounts"), F.sum("alerts").alias("alerts"), F.array_distinct(F.flatten(F.collect_list("rules"))).alias("found"))
    in_order = F.filter(F.array(*(F.lit(c) for c in RULE_CODES)), lambda code: F.array_contains("found", code))
    return cases.join(moved, "first", "left").select(
        F.col("first").alias("case_id"), "accounts", "alerts", in_order.alias("rules"), F.coalesce("inside_payments", F.lit(0)).alias("inside_payments"),
        F.coalesce("inside_amount", F.lit(0).cast(CENTS)).cast("double").alias("inside_amount"))
