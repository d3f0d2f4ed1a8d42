"""Column expressions shared by all operators; all run inside the JVM."""

from orderlake.functions.coerce import lenient, null_if_token, strict
from orderlake.functions.dates import (
    base_name,
    date_token,
    day_of,
    file_date,
    folder_name,
    in_day_window,
    month_key,
    parse_day,
    token_date,
)
from orderlake.functions.money import (
    exact_amount,
    exact_money,
    line_amount,
    money_sum,
    order_total,
    ratio_half_up_2,
    round_half_even_2,
    zero_if_missing,
)
from orderlake.functions.status import completed_flag, is_cancelled, is_completed

__all__ = [
    "base_name",
    "completed_flag",
    "date_token",
    "day_of",
    "exact_amount",
    "exact_money",
    "file_date",
    "folder_name",
    "in_day_window",
    "is_cancelled",
    "is_completed",
    "lenient",
    "line_amount",
    "money_sum",
    "month_key",
    "null_if_token",
    "order_total",
    "parse_day",
    "ratio_half_up_2",
    "round_half_even_2",
    "strict",
    "token_date",
    "zero_if_missing",
]
