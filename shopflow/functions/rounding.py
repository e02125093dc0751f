"""Exact ratios rounded half up to two places.

Rounding a binary double can land on the wrong side of a tie (29/200 is stored
just below 0.145), so ratios are rounded from the integer counts instead:
``floor((200*n + d) / (2*d)) / 100``, and 0.0 when the divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(n: Column, d: Column) -> Column:
    """``n / d`` rounded half up to two places from the exact counts; 0.0 if ``d`` is 0."""
    n = n.cast("long")
    d = d.cast("long")
    hundredths = F.floor(F.try_divide(F.lit(200) * n + d, F.lit(2) * d))
    return F.coalesce(hundredths.cast("double") / F.lit(100.0), F.lit(0.0))
