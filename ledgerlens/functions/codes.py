"""Payment types, rule codes and display labels, with the column expressions that use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment types screened for laundering; the match is exact (case and spaces count).
MONITORED_TYPES = ("TRANSFER", "CASH_OUT")

# Rule codes in their fixed reporting order.
STRUCTURING = "STRUCTURING"
VELOCITY_SPIKE = "VELOCITY_SPIKE"
DORMANT_ACTIVITY = "DORMANT_ACTIVITY"
RAPID_MOVEMENT = "RAPID_MOVEMENT"
RULE_CODES = (STRUCTURING, VELOCITY_SPIKE, DORMANT_ACTIVITY, RAPID_MOVEMENT)

# Display labels shown to reviewers, one per rule code.
RULE_LABELS = {
    "STRUCTURING": "Structuring",
    "VELOCITY_SPIKE": "Velocity Spike",
    "DORMANT_ACTIVITY": "Dormant Activity",
    "RAPID_MOVEMENT": "Rapid Movement",
}

# Column names and types of every alert table, in their fixed order.
ALERT_COLUMNS = ("account_id", "rule", "alert_amount", "alert_details", "transaction_count")
ALERT_DDL = (
    "account_id STRING, rule STRING, alert_amount DOUBLE, "
    "alert_details STRING, transaction_count BIGINT"
)


def is_monitored(type_col: Column | str = "type", types=MONITORED_TYPES) -> Column:
    """True when the payment type equals one of ``types`` exactly."""
    return F.col(type_col).isin(list(types)) if isinstance(type_col, str) else type_col.isin(list(types))


def label_rule(rule: Column) -> Column:
    """Replace a known rule code by its label; other values, and null, pass through."""
    expr = None
    for code, label in RULE_LABELS.items():
        expr = (F.when(rule == code, F.lit(label)) if expr is None
                else expr.when(rule == code, F.lit(label)))
    return expr.otherwise(rule)


def rule_ordinal(rule: Column) -> Column:
    """1 to 4 for the known codes in reporting order, 5 for anything else."""
    expr = None
    for i, code in enumerate(RULE_CODES, start=1):
        expr = F.when(rule == code, F.lit(i)) if expr is None else expr.when(rule == code, F.lit(i))
    return expr.otherwise(F.lit(len(RULE_CODES) + 1))


def ordinal_suffix(p: float) -> str:
    """Text for a percentile: 95 -> '95th', 91 -> '91st', 97.5 -> '97.5th'."""
    if float(p).is_integer():
        n = int(p)
        if 10 <= n % 100 <= 20:
            return f"{n}th"
        return f"{n}" + {1: "st", 2: "nd", 3: "rd"}.get(n % 10, "th")
    return f"{p:g}th"
