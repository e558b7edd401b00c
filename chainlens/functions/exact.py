"""Exact arithmetic on amounts and ratios.

Amounts are decimals with 8 places. Ratios are formed from whole units of
1e-8 (satoshis) held as ``decimal(38,0)``, so no binary-float rounding enters
a reported figure. Rounding to a few places is half-to-even on the exact
ratio: 1/8 = 0.125 becomes 0.12 and 21/40 = 0.525 becomes 0.52.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATS_PER_COIN = 100_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sats(amount: Column | str) -> Column:
    """Amount in coins -> whole units of 1e-8 as decimal(38,0), exactly."""
    return (_col(amount) * F.lit(SATS_PER_COIN)).cast("decimal(38,0)")


def floor_div(num: Column | str, den: Column | str) -> Column:
    """floor(num / den) for longs, also for negative numerators."""
    n, d = _col(num), _col(den)
    return F.call_function("div", n - F.pmod(n, d), d)


def half_even_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Round the exact ratio num/den of non-negative integers half-to-even.

    With q = (10^places * num) div den and r the remainder, q is bumped when
    2r > den, or when 2r == den and q is odd. A zero or null denominator gives
    null. Inputs must be integral (longs or decimals with scale 0).
    """
    scale = 10**places
    zero = F.lit(0).cast("decimal(38,0)")
    n = _col(num).cast("decimal(38,0)")
    d = F.nullif(_col(den).cast("decimal(38,0)"), zero)
    scaled = n * F.lit(scale)
    q = F.call_function("div", scaled, d)
    r = scaled - q * d
    bump = F.when((r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1)), 1).otherwise(0)
    return (q + bump).cast("double") / F.lit(float(scale))


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num/den as a double; null when den is 0 or null."""
    d = F.nullif(_col(den).cast("double"), F.lit(0.0))
    return _col(num).cast("double") / d
