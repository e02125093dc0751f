"""Banding of a numeric column into labelled ranges (a CASE WHEN ladder)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A band is (label, low, high), both ends included; None leaves an end open.
Band = tuple[str, "int | None", "int | None"]

# Visit-length bands in seconds; the first also takes sessions of 0 seconds.
VISIT_BANDS: tuple[Band, ...] = (
    ("1s_3s", 0, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
)

# Step-length bands in actions per session.
STEP_BANDS: tuple[Band, ...] = (
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
)


def in_band(value: Column, low, high) -> Column:
    """True when ``value`` lies in [low, high]; an open end always passes."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= F.lit(low))
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return cond


def band_label(value: Column, bands: Sequence[Band], default=None) -> Column:
    """The label of the first band containing ``value``, else ``default``."""
    expr = None
    for label, low, high in bands:
        cond = in_band(value, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def label_bands(df: DataFrame, column: str, bands: Sequence[Band], label_column: str, default=None) -> DataFrame:
    """Add ``label_column`` holding the first matching band of ``column``."""
    return df.withColumn(label_column, band_label(F.col(column), bands, default))
