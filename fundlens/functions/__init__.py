"""Column expressions and ordered-series helpers shared by the operators."""

from fundlens.functions.exprs import (
    date_lit,
    in_date_range,
    nan_to_null,
    parse_date,
    pct,
    round_half_away,
    select_tickers,
)
from fundlens.functions.series import number_rows, previous_row

__all__ = [
    "date_lit",
    "in_date_range",
    "nan_to_null",
    "number_rows",
    "parse_date",
    "pct",
    "previous_row",
    "round_half_away",
    "select_tickers",
]
