"""Column functions: payload parsing, business rules and exact money."""

from dealbook.functions.money import (
    CRORE, LAKH, as_money, difference, exact_sum, flag_sum, in_unit, money_avg, money_sum, rounded, sum_of,
)
from dealbook.functions.parsing import (
    iso_utc_text, json_boolean, json_number, json_whole_number, utc_date, utc_instant,
    utc_timestamp,
)
from dealbook.functions.rules import (
    clean_stage, field_fallback, fiscal_year, month_label, stage_flags, stage_order,
    to_home_currency, weighted_value,
)

__all__ = [
    "CRORE", "LAKH", "as_money", "difference", "exact_sum", "flag_sum", "in_unit", "money_avg", "money_sum",
    "rounded", "sum_of", "iso_utc_text", "json_boolean", "json_number", "json_whole_number",
    "utc_date", "utc_instant", "utc_timestamp", "clean_stage", "field_fallback", "fiscal_year",
    "month_label",
    "stage_flags", "stage_order", "to_home_currency", "weighted_value",
]
