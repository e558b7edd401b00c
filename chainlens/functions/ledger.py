"""Column expressions over raw transaction documents.

A coinbase transaction has exactly one input and that input carries a
``coinbase`` field; everything else is ordinary. An output is credited to
the first address of its ``scriptPubKey`` or, when the list is absent or
empty, to the literal ``'nonstandard'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONSTANDARD = "nonstandard"
"""Address recorded for outputs that carry no usable address."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_coinbase(vin: Column | str = "vin") -> Column:
    """True exactly when the input list has one element whose coinbase is set.

    Reads only the ``coinbase`` field of the inputs (as an array), so a
    Parquet scan can skip the other input fields.
    """
    marks = _col(vin).getField("coinbase")
    return F.coalesce((F.size(marks) == 1) & F.get(marks, 0).isNotNull(), F.lit(False))


def first_address(output: Column) -> Column:
    """First address of an output struct, null if the list is absent or empty."""
    return F.get(output.getField("scriptPubKey").getField("addresses"), 0)


def has_address(output: Column) -> Column:
    return F.coalesce(F.size(output.getField("scriptPubKey").getField("addresses")) > 0, F.lit(False))


def credited_address(output: Column) -> Column:
    """The address an output is credited to: its first address or 'nonstandard'."""
    return F.when(has_address(output), first_address(output)).otherwise(F.lit(NONSTANDARD))


def _payouts(vout: Column | str) -> Column:
    """Outputs as structs of (n, value, addresses), built from per-field arrays.

    Going through the field arrays lets a Parquet scan read only these three
    leaves of ``vout``.
    """
    v = _col(vout)
    return F.arrays_zip(
        v.getField("n").alias("n"),
        v.getField("value").alias("value"),
        v.getField("scriptPubKey").getField("addresses").alias("addresses"),
    )


def _addressed(o: Column) -> Column:
    return F.coalesce(F.size(o.getField("addresses")) > 0, F.lit(False))


def payout_output_zero(vout: Column | str = "vout") -> Column:
    """The coinbase payout under the default rule: the output with n = 0.

    Returns a struct (n, value, addresses) only when that output has an
    address, else null; later outputs are never consulted.
    """
    out0 = F.get(F.filter(_payouts(vout), lambda o: o.getField("n") == 0), 0)
    return F.when(_addressed(out0), out0)


def payout_first_addressed(vout: Column | str = "vout") -> Column:
    """The coinbase payout under the first-addressed rule.

    The output with the smallest n whose address list is non-empty, as a
    struct (n, value, addresses), or null.
    """
    addressed = F.filter(_payouts(vout), _addressed)
    ordered = F.array_sort(
        addressed,
        lambda a, b: F.when(a.getField("n") < b.getField("n"), -1)
        .when(a.getField("n") > b.getField("n"), 1)
        .otherwise(0),
    )
    return F.get(ordered, 0)


def payout_address(payout: Column) -> Column:
    """The miner of a payout struct: its first address."""
    return F.get(payout.getField("addresses"), 0)
