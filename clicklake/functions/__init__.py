"""Column expressions shared by the operators; all are built-in Spark functions."""

from clicklake.functions.numeric import half_up_ratio, money_of, money_parts, money_total
from clicklake.functions.parsing import parse_utc_time, to_double, to_long
from clicklake.functions.text import clean_text, is_blank

__all__ = [
    "clean_text",
    "half_up_ratio",
    "is_blank",
    "money_of",
    "money_parts",
    "money_total",
    "parse_utc_time",
    "to_double",
    "to_long",
]
