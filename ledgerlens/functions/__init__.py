"""Column expressions and small distributed helpers shared by the operators."""

from ledgerlens.functions.codes import (
    ALERT_COLUMNS,
    ALERT_DDL,
    DORMANT_ACTIVITY,
    MONITORED_TYPES,
    RAPID_MOVEMENT,
    RULE_CODES,
    RULE_LABELS,
    STRUCTURING,
    VELOCITY_SPIKE,
    is_monitored,
    label_rule,
    ordinal_suffix,
    rule_ordinal,
)
from ledgerlens.functions.histogram import histogram
from ledgerlens.functions.money import cent_sum, cent_total, cents, clean_amount, money_text
from ledgerlens.functions.quantiles import interpolated_percentiles, order_statistics

__all__ = [
    "ALERT_COLUMNS", "ALERT_DDL", "DORMANT_ACTIVITY", "MONITORED_TYPES", "RAPID_MOVEMENT",
    "RULE_CODES", "RULE_LABELS", "STRUCTURING", "VELOCITY_SPIKE", "cent_sum", "cent_total",
    "cents", "clean_amount", "histogram", "interpolated_percentiles", "is_monitored",
    "label_rule", "money_text", "order_statistics", "ordinal_suffix", "rule_ordinal",
]
