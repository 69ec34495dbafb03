"""Reward arithmetic.

Points are the purchase total ``price * quantity`` in double precision,
truncated toward zero to a 32-bit integer: NaN earns 0 and totals beyond the
32-bit range saturate, so ``4.35 * 100`` earns 434, ``-1.9`` earns -1 and
``3e9`` earns 2147483647.  A reward is filed under the customer's name,
``lastName,firstName``, with a missing part written as the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647.0
INT_MIN = -2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """``price * quantity`` as a double."""
    return _col(price).cast("double") * _col(quantity).cast("double")


def reward_points(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Points one purchase earns: its total truncated, saturated, NaN as 0."""
    amount = purchase_amount(price, quantity)
    clamped = F.greatest(F.least(amount, F.lit(INT_MAX)), F.lit(INT_MIN))
    return F.when(F.isnan(amount), F.lit(0)).otherwise(clamped.cast("int")).cast("int")


def name_key(last: Column | str = "lastName", first: Column | str = "firstName") -> Column:
    """``lastName,firstName`` with a null part written as ``null``."""
    return F.concat(
        F.coalesce(_col(last), F.lit("null")), F.lit(","), F.coalesce(_col(first), F.lit("null"))
    )
