"""Runnable jobs: each reads the tables in a folder and returns one result DataFrame.

A tables folder holds ``ledger.parquet`` (the payment ledger),
``ledger_drop.parquet`` (newly landed CSV lines as raw text),
``partner_ledger.parquet`` (payments of a partner network),
``accounts.parquet`` (the account register) and
``alert_log.parquet`` (alerts exported by earlier screening runs).  Every
job takes ``(spark, tables_dir)``.  Jobs that write tables put them in a new
folder under the cluster's shared ``spark.checkpoint.dir`` and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cases, casework, change_points, dormancy, evaluation, explorer, extensions, fraud_model, history, kpis, movement
from ledgerlens.operators import profiling, quality, reports, rings, risk_spread, structuring, summaries, taint, trail, velocity
from ledgerlens.plans import batch
from ledgerlens.sources import landing
from ledgerlens.sources.ledger import monitored
from ledgerlens.sources import transactions
from ledgerlens.sources.workspace import fresh_folder
from ledgerlens.sources.alerts_csv import read_alerts_csv, write_alerts_csv


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ledger(spark, d):
    return table(spark, d, "ledger")


def _both_networks(spark, d):
    """Payments of the ledger and of the partner network, which share one account id space."""
    return _ledger(spark, d).unionByName(table(spark, d, "partner_ledger"))


def _alerts(spark, d):
    return table(spark, d, "alert_log")


def _drop(spark, d):
    return table(spark, d, "ledger_drop")


# Detection rules and their evidence.

def structuring_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per firing (sender, bucket), in the five-column alert layout."""
    return structuring.structuring_alerts(_ledger(spark, tables_dir))


def structuring_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups behind the structuring alerts, with every step of the group, ascending."""
    return structuring.structuring_evidence(_ledger(spark, tables_dir))


def band_structuring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prototype view: repeated payments inside a closed amount band within one bucket, with their steps."""
    return structuring.band_structuring(_ledger(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per firing sender, in the five-column alert layout."""
    return velocity.velocity_alerts(_ledger(spark, tables_dir))


def velocity_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing senders with their total, payment count and the threshold they were compared to."""
    return velocity.velocity_evidence(_ledger(spark, tables_dir))


def velocity_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``threshold`` (null without senders) and ``senders``, the population size."""
    return velocity.velocity_threshold(spark, _ledger(spark, tables_dir))


def velocity_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: an approximate threshold from ``percentile_approx`` and the exact sender count."""
    return velocity.velocity_threshold_approx(spark, _ledger(spark, tables_dir))


def dormancy_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per firing sender, in the five-column alert layout."""
    return dormancy.dormancy_alerts(_ledger(spark, tables_dir))


def dormancy_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing senders with their span and earliest payment."""
    return dormancy.dormancy_evidence(_ledger(spark, tables_dir))


def rapid_movement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per qualifying pair of payments; identical pairs give identical rows."""
    return movement.rapid_movement_alerts(_ledger(spark, tables_dir))


def chain_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-hop pair behind a rapid-movement alert; repeated payments give repeated pairs."""
    return movement.chain_evidence(_ledger(spark, tables_dir))


def amount_matched_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs passing on 90% to 110% of the first payment."""
    return movement.amount_matched_chains(_ledger(spark, tables_dir), min_ratio=0.9, max_ratio=1.1)


def intermediary_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intermediary B: chains through it, distinct originators, destinations and payments in and out."""
    return movement.intermediary_hubs(_ledger(spark, tables_dir))


def multi_hop_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of ``hops`` payments, each within ``max_step_gap`` of the previous, visiting no account
    twice.
    """
    return movement.multi_hop_chains(_ledger(spark, tables_dir), hops=3)


def idle_gap_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that end a real idle period: at least ``min_gap`` hours after the sender's previous
    payment and at least ``min_reactivation_amount`` in size.
    """
    return extensions.idle_gap_reactivation(_ledger(spark, tables_dir))


def rolling_structuring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structuring over a trailing window: for each sender and each hour ``end_step`` with a sub-
    threshold payment, the payments with ``end_step - window < step <= end_step``.
    """
    return extensions.rolling_structuring(_ledger(spark, tables_dir))


def peer_baseline_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender-days whose value sent spikes against the sender's own history or its peer group."""
    return extensions.peer_baseline_outliers(_ledger(spark, tables_dir))


# Pipelines with sinks.

def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the required columns, keep the monitored types and store them as the transactions table."""
    return batch.ingest_ledger(spark, _ledger(spark, tables_dir), fresh_folder(spark, "transactions"))


def stored_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the required columns, keep the monitored types and store them as the transactions table."""
    stored = batch.ingest_ledger(spark, _ledger(spark, tables_dir), fresh_folder(spark, "transactions"))
    return transactions.stored_row_count(stored)


def ledger_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` rows by ``order_by``, so a quick look is repeatable."""
    rows = monitored(_ledger(spark, tables_dir)).select("txn_id", "step", "type", "amount", "nameOrig", "nameDest")
    return transactions.preview(rows, 5)


def alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise the alerts of ``rules`` over ``ledger``, export them as CSV and return the export read back."""
    return batch.alert_run(spark, _ledger(spark, tables_dir), fresh_folder(spark, "alerts-export"))


def screening_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch: ingest, store, raise and export alerts from the stored table, count per rule."""
    return batch.screening_run(spark, _ledger(spark, tables_dir), fresh_folder(spark, "transactions"),
                               fresh_folder(spark, "alerts-export"))


def alerts_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_folder(spark, "alerts-export")
    write_alerts_csv(_alerts(spark, tables_dir), path)
    return read_alerts_csv(spark, path)


def load_ledger_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse a landing table, store valid lines at ``out_dir/loaded`` and rejects at
    ``out_dir/quarantine``.
    """
    loaded, _ = landing.load_drop(spark, _drop(spark, tables_dir), fresh_folder(spark, "ledger-drop"))
    return loaded


def quarantine_ledger_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse a landing table, store valid lines at ``out_dir/loaded`` and rejects at
    ``out_dir/quarantine``.
    """
    _, rejected = landing.load_drop(spark, _drop(spark, tables_dir), fresh_folder(spark, "ledger-drop"))
    return rejected


def upsert_ledger_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed payments; text fields keep their exact text."""
    valid = landing.typed_lines(landing.classify_lines(_drop(spark, tables_dir)))
    return landing.upsert_drop(spark, _ledger(spark, tables_dir), valid, fresh_folder(spark, "ledger-merged"))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed payments; text fields keep their exact text."""
    valid = landing.typed_lines(landing.classify_lines(_drop(spark, tables_dir)))
    return landing.restatement_audit(_ledger(spark, tables_dir), valid)


# KPIs and the explorer over the alert log.

def total_alert_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``total_alerts``, every row counted."""
    return kpis.total_alert_count(_alerts(spark, tables_dir))


def alerts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null rule code: rows with an account, largest first, then by code."""
    return kpis.alerts_by_rule(_alerts(spark, tables_dir))


def total_flagged_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``total_flagged_amount``, the exact sum of cent-rounded amounts, 0 when none."""
    return kpis.total_flagged_amount(_alerts(spark, tables_dir))


def active_rule_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``active_rules``, distinct non-null rule codes as exact text."""
    return kpis.active_rule_count(_alerts(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row KPI bundle: total alerts, flagged amount and active rules in a single pass."""
    return kpis.alert_summary(_alerts(spark, tables_dir))


def top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` accounts with the largest total alert amount, ties by account id."""
    return kpis.top_accounts(_alerts(spark, tables_dir))


def top_accounts_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``top_accounts`` with each listed rule code turned into its display label."""
    return kpis.top_accounts_labeled(_alerts(spark, tables_dir))


def rule_counts_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per known rule code with its label and count, 0 when it raised nothing."""
    return kpis.rule_counts_zero_filled(spark, _alerts(spark, tables_dir))


def multi_rule_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts flagged by two or more distinct known rules, with those rules in reporting order."""
    return kpis.multi_rule_accounts(_alerts(spark, tables_dir))


def unknown_rule_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule values other than the four known codes (null as its own group), with row counts."""
    return kpis.unknown_rule_codes(_alerts(spark, tables_dir))


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview tiles: alert total, flagged amount, active rules and the computed velocity threshold."""
    return batch.dashboard_overview(spark, _alerts(spark, tables_dir), _ledger(spark, tables_dir))


def label_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with known rule codes replaced by their labels; other values unchanged."""
    return explorer.label_rules(_alerts(spark, tables_dir))


def alert_amount_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest alert amount, each truncated toward zero, for the amount slider."""
    return explorer.alert_amount_bounds(_alerts(spark, tables_dir))


def alerts_for_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled alerts of one rule, chosen by display label; ``'All'`` keeps every alert."""
    return explorer.alerts_for_rule(_alerts(spark, tables_dir))


def alerts_in_amount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with ``lo <= alert_amount <= hi``; a missing end defaults to the table's own extreme."""
    return explorer.alerts_in_amount_range(_alerts(spark, tables_dir))


def search_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts whose account id contains a case-insensitive match of ``text``."""
    return explorer.search_accounts(_alerts(spark, tables_dir))


def explore_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, filtered alerts, largest amount first (nulls last)."""
    return explorer.explore_alerts(_alerts(spark, tables_dir))


def explorer_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled rule among the explorer's rows: count, smallest first, then by rule."""
    return explorer.explorer_rule_counts(_alerts(spark, tables_dir))


def alerted_account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitored payment sent or received by an alerted account, once per role."""
    return casework.alerted_account_transactions(_alerts(spark, tables_dir), _ledger(spark, tables_dir))


def rule_fraud_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule code: alert rows, distinct alerted accounts, those that sent labelled fraud, and the share."""
    ledger = _ledger(spark, tables_dir)
    return evaluation.rule_fraud_precision(spark, ledger, batch.all_alerts(ledger))


def rule_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert count of each rule at each grid value of one parameter, the others at their defaults."""
    return evaluation.rule_parameter_sweep(_ledger(spark, tables_dir))


# Ledger profiling and data quality.

def monitored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitored(_ledger(spark, tables_dir)).select(
        "txn_id", "step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg", "isFraud")


def monitored_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by the type filter, all rows, and the kept share in percent (one decimal, half up)."""
    return profiling.monitored_share(_ledger(spark, tables_dir))


def amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored payments with ``amount >= lo`` (when given) and ``amount < hi`` (``<=`` when closed)."""
    return profiling.amount_band(_ledger(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column: position, Spark SQL type, missing values (nulls, and NaN for doubles)."""
    return profiling.column_profile(_ledger(spark, tables_dir))


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact type over the whole ledger, largest first."""
    return profiling.type_counts(_ledger(spark, tables_dir))


def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled fraud per exact type over the whole ledger, largest first; fraud-free types show 0."""
    return profiling.fraud_by_type(_ledger(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of monitored amounts; the bins are linear."""
    return profiling.amount_histogram(_ledger(spark, tables_dir))


def sub_threshold_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of monitored amounts below ``threshold`` over that subset's own range."""
    return profiling.sub_threshold_histogram(_ledger(spark, tables_dir))


def watch_zone_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: monitored payments with ``lo <= amount < hi``, just under the reporting threshold."""
    return profiling.watch_zone_count(_ledger(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored payments per hour; hours without payments are absent."""
    return profiling.hourly_volume(_ledger(spark, tables_dir))


def hourly_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled fraud among monitored payments per hour; fraud-free hours are absent."""
    return profiling.hourly_fraud(_ledger(spark, tables_dir))


def sender_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored payments per (hour, sender)."""
    return profiling.sender_hour_counts(_ledger(spark, tables_dir))


def sender_hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender-hours per payment count, for the ``n`` smallest counts."""
    return profiling.sender_hour_distribution(_ledger(spark, tables_dir))


def max_sender_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the most monitored payments one sender made in one hour."""
    return profiling.max_sender_hour_count(_ledger(spark, tables_dir))


def sender_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: payments, exact value moved, active hours and payments per active hour."""
    return profiling.sender_velocity(_ledger(spark, tables_dir))


def sender_velocity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of the velocity measures."""
    return profiling.sender_velocity_stats(spark, _ledger(spark, tables_dir))


def sender_velocity_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin histograms of senders' payment counts and payments per active hour."""
    return profiling.sender_velocity_histograms(_ledger(spark, tables_dir))


def sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: first and last hour, payment count, earliest amount, mean opening balance, span."""
    return profiling.sender_activity(_ledger(spark, tables_dir))


def dormant_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders with a span over ``min_span`` hours but at most ``max_payments`` payments; no amount test."""
    return profiling.dormant_candidates(_ledger(spark, tables_dir))


def dormancy_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of all senders' spans and of dormant candidates' earliest amounts."""
    return profiling.dormancy_histograms(_ledger(spark, tables_dir))


def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed amount band: monitored rows, rows in the band and distinct senders in the band."""
    return profiling.band_summary(_ledger(spark, tables_dir))


def band_sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For senders with any payment in ``[lo, hi]``: senders per total payment count, most frequent first."""
    return profiling.band_sender_activity(_ledger(spark, tables_dir))


def band_repeat_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders per count of in-band payments, most frequent first."""
    return profiling.band_repeat_distribution(_ledger(spark, tables_dir))


def sub_threshold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-threshold rows, senders, repeat senders and distinct per-sender counts."""
    return profiling.sub_threshold_summary(_ledger(spark, tables_dir))


def repeat_sender_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-threshold payments of senders with more than one, by sender then hour."""
    return profiling.repeat_sender_transactions(_ledger(spark, tables_dir))


def distinct_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct senders and receivers (HyperLogLog++) and the exact row count."""
    return profiling.distinct_senders_approx(_ledger(spark, tables_dir))


def sender_total_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-sender totals, one row per quantile; none without senders."""
    return profiling.sender_total_quantiles_approx(_ledger(spark, tables_dir))


def excluded_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the exact type filter drops although they look like a monitored type, per written form."""
    return quality.excluded_type_variants(_ledger(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``txn_id`` delivered more than once: copies, first and last arrival, whether the copies agree."""
    return quality.duplicate_deliveries(_ledger(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per simulated day: rows, rows that arrived more than ``late_after_hours`` after their hour,
    worst delay.
    """
    return quality.late_arrival_profile(_ledger(spark, tables_dir))


def takeover_cashouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-takeover pattern: a TRANSFER from A to B, then a CASH_OUT by B of the same amount, to
    the cent, in the same hour or up to ``max_step_gap`` hours later.
    """
    return movement.takeover_cashouts(_ledger(spark, tables_dir))


def balance_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact payment type: rows whose balances do not move by the amount, on either side."""
    return quality.balance_consistency(_ledger(spark, tables_dir))


def all_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four rules' alerts combined, without the export."""
    return batch.all_alerts(_ledger(spark, tables_dir))


def alert_case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alerted account: its alerts, and its monitored payments out and in with their
    counterparties.
    """
    return casework.alert_case_summary(_alerts(spark, tables_dir), _ledger(spark, tables_dir))


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-tripping: A pays B, then B pays A back 1 to ``max_step_gap`` hours later (A and B differ)."""
    return movement.round_trips(_both_networks(spark, tables_dir))


def mule_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-mule pattern per account and simulated day: funds in from several senders passed on to
    several receivers.
    """
    return casework.mule_accounts(_ledger(spark, tables_dir))


def cash_threshold_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose cash paid in, or out, within one day reaches the reporting threshold."""
    return reports.cash_threshold_reports(_ledger(spark, tables_dir))


def risk_weighted_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity and dormancy alerts weighted by customer risk rating and account age."""
    ledger = _ledger(spark, tables_dir)
    alerts = velocity.velocity_alerts(ledger).unionByName(dormancy.dormancy_alerts(ledger))
    return reports.risk_weighted_alerts(alerts, table(spark, tables_dir, "accounts"))


def flagged_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment behind at least one alert, once, with the rules it contributed to."""
    return reports.flagged_payments(_ledger(spark, tables_dir))


def alert_changes_after_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that appear or vanish once landed payments and corrections are merged into the ledger."""
    return batch.alert_changes_after_drop(spark, _ledger(spark, tables_dir), _drop(spark, tables_dir),
                                          fresh_folder(spark, "alert-changes"))


def fraud_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of both networks that may carry labelled fraud money, with their hops from its source."""
    return trail.fraud_money_trail(_both_networks(spark, tables_dir))


def daily_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and rule: alerts that day's screening would have raised, and accounts flagged for the first time."""
    return history.daily_alert_history(_ledger(spark, tables_dir), fresh_folder(spark, "sender-states"))


def fraud_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for payments after the last investigated hour, learned from the labels before it."""
    return fraud_model.fraud_risk_scores(_ledger(spark, tables_dir), fresh_folder(spark, "payment-features"))


def tainted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled fraud money that each account of both networks received and still holds."""
    return taint.tainted_amounts(_both_networks(spark, tables_dir), fresh_folder(spark, "tainted-amounts"))


def dense_payment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of senders and receivers of both networks that pay each other unusually densely."""
    return rings.dense_payment_groups(_both_networks(spark, tables_dir), fresh_folder(spark, "payment-groups"))


def alert_risk_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of every account, spread from alerted accounts along payments of both networks."""
    return risk_spread.alert_risk_spread(_alerts(spark, tables_dir), _both_networks(spark, tables_dir), fresh_folder(spark, "risk-spread"))


def activity_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's month, cut into the periods of steady activity that explain its hours best."""
    return change_points.activity_change_points(_both_networks(spark, tables_dir))


def hourly_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, senders and typical amounts of every run of days, from stored summaries of each hour."""
    return summaries.period_summaries(summaries.store_hourly_summaries(_ledger(spark, tables_dir), fresh_folder(spark, "hourly-summaries")))


def investigation_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerted accounts grouped into cases by the payments between them, over both networks."""
    work = fresh_folder(spark, "investigation-cases")
    alerts = batch.alert_run(spark, _ledger(spark, tables_dir), f"{work}/alerts")
    return cases.investigation_cases(alerts, _both_networks(spark, tables_dir), work)
