"""Exact money sums and half-up rounding of ratios.

Doubles cannot hold most two-decimal prices exactly, and rounding a ratio that
was already rounded once can flip a half.  Money is therefore summed as a
decimal, and ratios are rounded with integer arithmetic on exact operands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough integer digits for any realistic money total, and scale for exact
# two-decimal (or finer) prices.
MONEY_TYPE = "decimal(30,8)"
WHOLE_TYPE = "decimal(38,0)"
# Prices from here on don't fit the money type and are summed as doubles.
MONEY_LIMIT = 1e21


def _col(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)


def money_parts(price, keep=None) -> dict[str, Column]:
    """Aggregates that add up ``price`` over rows where ``keep`` holds, for ``money_of``.

    ``exact`` is a sum of decimals, so it doesn't depend on row order; ``huge``
    adds up prices of ``MONEY_LIMIT`` or more, infinite ones included, as
    doubles; ``has_nan`` tells of a NaN.  Parts of parts can be added up again.
    """
    p = _col(price)
    cond = F.lit(True) if keep is None else keep
    fits = F.abs(p) < MONEY_LIMIT
    return {
        "exact": F.sum(F.when(cond & fits, F.when(fits, p).cast(MONEY_TYPE))),
        "huge": F.sum(F.when(cond & ~fits & ~F.isnan(p), p.cast("double"))),
        "has_nan": F.max(F.when(cond & F.isnan(p), F.lit(1))),
    }


def money_of(exact: Column, huge: Column, has_nan: Column, digits: int = 2) -> Column:
    """The total of ``money_parts``, rounded half up; NULL if no price was added."""
    return F.when(has_nan == 1, F.lit(float("nan"))).otherwise(
        F.when(huge.isNull(), F.round(exact, digits).cast("double")).otherwise(
            huge + F.coalesce(exact.cast("double"), F.lit(0.0))
        )
    )


def money_total(price, keep=None, digits: int = 2) -> Column:
    """Aggregate: sum of ``price`` over rows where ``keep`` holds, exact and rounded half up.

    A NaN among the summed prices makes the total NaN; NULL prices are skipped
    and a group with none left gives NULL.  See ``money_parts`` for huge prices.
    """
    return money_of(**money_parts(price, keep), digits=digits)


def _whole(col: Column, scale: int) -> Column:
    """``col`` times 10**scale as an exact whole decimal."""
    return (col.cast("decimal(38,12)") * F.lit(10**scale)).cast(WHOLE_TYPE)


def half_up_ratio(numerator, denominator, factor: int = 100, digits: int = 2,
                  scale: int = 6) -> Column:
    """``round(factor * numerator / denominator, digits)``, halves away from zero, exactly.

    Both operands are scaled by ``10**scale`` to whole decimals (exact for
    counts and for values with at most ``scale`` decimals); the rounded quotient
    is then ``floor((2|n| + |d|) / 2|d|)`` by exact integral division, so no
    intermediate rounding can flip a half.  NULL when either operand is NULL or
    the denominator is 0.
    """
    n = _whole(_col(numerator), scale) * F.lit(factor * 10**digits)
    d = _whole(_col(denominator), scale)
    negative = (n < 0) != (d < 0)
    top = (F.abs(n) * 2 + F.abs(d)).cast(WHOLE_TYPE)
    bottom = (F.abs(d) * 2).cast(WHOLE_TYPE)
    units = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    signed = F.when(negative, -units).otherwise(units)
    return F.when(d != 0, signed / F.lit(10**digits))
