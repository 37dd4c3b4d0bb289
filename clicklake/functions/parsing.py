"""Strict text-to-value parsing that yields NULL instead of failing.

Spark 4 runs with ANSI mode on, where a bad cast throws.  These expressions
validate the text shape first and use the ``try_*`` family, so a dirty value
becomes NULL and never aborts a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits: the only accepted form of an integer id.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits, an optional dot with digits, an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The exact shape of the default event-time format.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)


def strip_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``."""
    if not suffix:
        return text
    return F.when(
        text.endswith(suffix), text.substr(F.lit(1), F.length(text) - F.lit(len(suffix)))
    ).otherwise(text)


def parse_utc_time(col, fmt: str = "yyyy-MM-dd HH:mm:ss", suffix: str = " UTC") -> Column:
    """Parse event-time text in the session time zone (the jobs pin it to UTC).

    Surrounding spaces are removed, then one trailing ``suffix``.  The rest must
    match ``fmt`` exactly and name a real calendar second; anything else
    (ISO ``T``/``Z`` forms, fractions, other zones, 2024-02-30) is NULL.
    """
    text = strip_suffix(F.trim(_col(col)), suffix)
    if fmt == SECONDS_FORMAT:
        # Exact shape first, then Spark's native text-to-timestamp cast, which
        # rejects impossible calendar values and is much cheaper than a
        # pattern-driven parser on billions of rows.
        return F.when(text.rlike(SECONDS_PATTERN), text.try_cast("timestamp"))
    return F.try_to_timestamp(text, F.lit(fmt))


def to_long(col) -> Column:
    """Trimmed decimal-integer text within the signed 64-bit range, else NULL."""
    text = F.trim(_col(col))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def to_double(col) -> Column:
    """Trimmed decimal text as a finite double, else NULL (NaN, infinity, ``12,50``)."""
    text = F.trim(_col(col))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
