"""Column expressions shared by the operators: text parsing, local time and exact rounding."""

from airlake.functions.parsing import (
    indoor_flag,
    local_date,
    local_hour,
    parse_double,
    parse_long,
    parse_utc_timestamp,
    to_decimal,
)
from airlake.functions.rounding import mean_half_up, pct_half_up

__all__ = [
    "indoor_flag",
    "local_date",
    "local_hour",
    "mean_half_up",
    "parse_double",
    "parse_long",
    "parse_utc_timestamp",
    "pct_half_up",
    "to_decimal",
]
