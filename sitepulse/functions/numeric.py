"""Exact rounding of means and ratios.

Averaging doubles and then rounding lands on the wrong side of a tie often
enough to matter (small groups hit exact ties like 21.375).  Readings carry at
most ``scale`` decimals, so they are turned into integers at that scale, summed
as longs, and the rounded mean is computed with integer arithmetic.  The result
is the correctly rounded value of the exact decimal mean, and it is the same
on any engine and any partitioning.
"""

from pyspark.sql import Column, functions as F

from sitepulse.rules import READING_SCALE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def scaled_long(c, scale: int = READING_SCALE) -> Column:
    """The reading as a long at ``scale`` decimals (21.37 -> 21370 at scale 3)."""
    return F.round(_col(c) * F.lit(10 ** scale)).cast("long")


def round_div(num: Column, den: Column, half_even: bool) -> Column:
    """num / den rounded to an integer, for integral columns with den > 0.

    Ties go away from zero, or to the even neighbour when ``half_even``.
    """
    a = F.abs(num)
    # Integral division stays exact for any long, where a double would not
    # above 2^53.
    q = F.call_function("div", a, den)
    r = a - q * den
    up = (r * 2) > den
    tie = (r * 2) == den
    if half_even:
        bump = up | (tie & (F.pmod(q, F.lit(2)) == 1))
    else:
        bump = up | tie
    return F.signum(num).cast("long") * (q + bump.cast("long"))


def ratio_half_up(num, den, digits: int) -> Column:
    """num / den rounded to ``digits`` decimals half away from zero, as double.

    ``num`` and ``den`` are integral columns; null when ``den`` is 0 or null.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    n = round_div(num * F.lit(10 ** digits), den, half_even=False)
    return F.when(den > 0, n / F.lit(float(10 ** digits)))


def ratio_half_even(num, den, digits: int) -> Column:
    """num / den rounded to ``digits`` decimals half to even, as double."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    n = round_div(num * F.lit(10 ** digits), den, half_even=True)
    return F.when(den > 0, n / F.lit(float(10 ** digits)))


def mean_from_sums(s, n, digits: int = 2, scale: int = READING_SCALE, half_even: bool = False) -> Column:
    """The rounded mean of ``n`` readings whose scaled longs add up to ``s``; null without readings."""
    s, n = _col(s), _col(n)
    return F.when(n > 0, round_div(s, n * F.lit(10 ** (scale - digits)), half_even) / F.lit(float(10 ** digits)))


def _scaled_mean(c, digits: int, scale: int, half_even: bool) -> Column:
    return mean_from_sums(F.sum(scaled_long(c, scale)), F.count(_col(c)), digits, scale, half_even)


def mean_half_up(c, digits: int = 2, scale: int = READING_SCALE) -> Column:
    """Aggregate: mean of non-null values, rounded half away from zero."""
    return _scaled_mean(c, digits, scale, half_even=False)


def mean_half_even(c, digits: int = 1, scale: int = READING_SCALE) -> Column:
    """Aggregate: mean of non-null values, rounded half to even."""
    return _scaled_mean(c, digits, scale, half_even=True)
