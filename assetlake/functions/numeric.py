"""Numeric column expressions.

Rounding is half away from zero on the shortest decimal form of a double,
which is what Spark's ``round`` on doubles does (``round(1.005, 2)`` is 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x, digits: int) -> Column:
    """Round half away from zero to ``digits`` places."""
    return F.round(col(x), digits)


def pct_change(cur, prev, scale: float = 100.0, digits: int | None = 2) -> Column:
    """``(cur - prev) / prev * scale`` when ``prev > 0``, else NULL.

    ``scale`` 100 gives a percentage, 1 a fraction; ``digits`` None leaves the
    result unrounded.  The operation order is fixed so that results round
    identically everywhere.
    """
    cur, prev = col(cur), col(prev)
    change = (cur - prev) / prev
    if scale != 1:
        change = change * F.lit(scale)
    if digits is not None:
        change = F.round(change, digits)
    return F.when(prev > 0, change)


def to_whole(x) -> Column:
    """Round half away from zero to a whole number as ``decimal(38,0)``.

    Large values such as 1e20 fit; values beyond 38 digits become NULL
    rather than failing the job.
    """
    return F.round(col(x), 0).try_cast("decimal(38,0)")


def to_fixed(x, digits: int, first_scale: int = 5) -> Column:
    """Cast to ``decimal(38, first_scale)``, then round to ``digits`` places.

    The first cast already rounds, so 1.234996 becomes 1.23500 and then
    1.24: two roundings, as the published price changes are defined.
    """
    fixed = col(x).try_cast(f"decimal(38,{first_scale})")
    return F.round(fixed, digits).cast(f"decimal(38,{digits})")


def zero_to_null(x) -> Column:
    """Zero means unknown for market caps and ranks."""
    return F.nullif(col(x), F.lit(0.0))


def impute_fdv(fdv, supply, price, market_cap) -> Column:
    """Fully diluted valuation with fallbacks.

    Valuation and total supply both 0: the market cap.  Valuation 0: price
    times total supply.  Otherwise the valuation.  Comparisons with NULL are
    false, so a NULL valuation stays NULL.
    """
    fdv, supply, price, market_cap = col(fdv), col(supply), col(price), col(market_cap)
    return (F.when((fdv == 0) & (supply == 0), market_cap)
            .when(fdv == 0, price * supply)
            .otherwise(fdv))


def return_since(now, then) -> Column:
    """Return earned since a point, from cumulative returns: ``(1+now)/(1+then) - 1``.

    NULL when the divisor is 0 or an input is NULL.
    """
    now, then = col(now), col(then)
    divisor = F.lit(1.0) + then
    return F.when(divisor != 0, (F.lit(1.0) + now) / divisor - F.lit(1.0))


def trend(position) -> Column:
    """Map a 0/1 position to a -1/+1 trend."""
    return F.lit(2) * col(position) - F.lit(1)
