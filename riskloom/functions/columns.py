"""Column expressions for the transaction clock, amount tiers and ratios.

``Time`` is seconds since the start of the observation window, so hour of day
and day are plain arithmetic on seconds rather than timestamp functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Amount tiers in size order with their inclusive upper bounds (right-closed:
# exactly 10.00 is micro, 100.00 small, 1000.00 medium).
TIER_ORDER = ["micro", "small", "medium", "large"]
TIER_UPPER_BOUNDS = [10.0, 100.0, 1000.0]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(time_col: str | Column = "time_seconds") -> Column:
    """``(t mod 86400) div 3600`` as an int."""
    t = _col(time_col)
    return F.floor(F.pmod(t, F.lit(float(SECONDS_PER_DAY))) / SECONDS_PER_HOUR).cast("int")


def day_of_window(time_col: str | Column = "time_seconds") -> Column:
    """``t div 86400`` as an int."""
    return F.floor(_col(time_col) / SECONDS_PER_DAY).cast("int")


def amount_tier(amount_col: str | Column = "amount", closed: str = "right") -> Column:
    """Amount tier label.

    ``closed="right"`` (default) puts a boundary amount in the lower tier;
    ``closed="left"`` puts it in the upper tier.
    """
    a = _col(amount_col)
    if closed == "right":
        cmp = [a <= b for b in TIER_UPPER_BOUNDS]
    elif closed == "left":
        cmp = [a < b for b in TIER_UPPER_BOUNDS]
    else:
        raise ValueError("closed must be 'right' or 'left'")
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(cmp[0], F.lit(TIER_ORDER[0]))
        .when(cmp[1], F.lit(TIER_ORDER[1]))
        .when(cmp[2], F.lit(TIER_ORDER[2]))
        .otherwise(F.lit(TIER_ORDER[3]))
    )


def tier_rank(tier_col: str | Column = "amount_bucket") -> Column:
    """1-4 position of a tier label in size order."""
    t = _col(tier_col)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TIER_ORDER, start=1))):
        expr = F.when(t == name, F.lit(i)).otherwise(expr)
    return expr


def is_night(hour_col: str | Column = "hour_of_day") -> Column:
    """1 for hours 0-5 inclusive."""
    return _col(hour_col).between(0, 5).cast("int")


def is_business_hours(hour_col: str | Column = "hour_of_day") -> Column:
    """1 for hours 9-17 inclusive (until 17:59)."""
    return _col(hour_col).between(9, 17).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """``100 * num / den`` rounded half away from zero, NULL on a zero denominator."""
    value = F.lit(100.0) * safe_ratio(num, den)
    return F.round(value, digits) if digits is not None else value


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as a bigint (0 on no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even on the binary value, scale back: ``rint(x * 10^n) / 10^n``.

    This is how NumPy and pandas round, so 0.575 gives 0.57 (its double is
    just below 0.575), where decimal rounding of the printed value would give 0.58.
    """
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale
