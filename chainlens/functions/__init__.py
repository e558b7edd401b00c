"""Column expressions shared by the operators. All are Spark built-ins."""

from chainlens.functions.exact import exact_ratio, floor_div, half_even_ratio, sats
from chainlens.functions.ledger import (
    credited_address,
    first_address,
    is_coinbase,
    payout_first_addressed,
    payout_output_zero,
)
from chainlens.functions.timecols import utc_day, epoch_seconds, floor_to

__all__ = [
    "half_even_ratio",
    "exact_ratio",
    "sats",
    "floor_div",
    "credited_address",
    "first_address",
    "is_coinbase",
    "payout_first_addressed",
    "payout_output_zero",
    "utc_day",
    "epoch_seconds",
    "floor_to",
]
