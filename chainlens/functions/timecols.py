"""Time helpers that do not depend on the session time zone.

Ledger times are epoch seconds. Days are UTC days, computed with integer
arithmetic so a session configured for another zone gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp -> whole epoch seconds (floored)."""
    return F.unix_seconds(_col(ts))


def floor_to(seconds: Column | str, width: int) -> Column:
    """Start of the width-second bucket holding ``seconds`` (epoch aligned)."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width))


def utc_day(seconds: Column | str) -> Column:
    """Epoch seconds -> UTC calendar date."""
    s = _col(seconds)
    return F.date_from_unix_date(F.call_function("div", s - F.pmod(s, F.lit(SECONDS_PER_DAY)), F.lit(SECONDS_PER_DAY)).cast("int"))
