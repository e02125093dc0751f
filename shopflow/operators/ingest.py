"""Typing of the raw action log, with bad rows set aside.

The raw log keeps every field as the collector wrote it.  ``ingest_actions``
returns the rows that type cleanly; ``quarantine_actions`` returns the others
with the first check each one fails, so that the two together account for every
input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import (
    empty_to_null,
    list_is_valid,
    parse_action_time,
    parse_day,
    parse_id_list,
)
from shopflow.schemas import ACTIONS, ID_LIST_COLUMNS, RAW_ACTIONS

# Order in which validity checks are reported for a rejected row.
REJECT_REASONS = ("session_id", "date", "action_time", "id_list")


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw columns plus every parsed value, each computed once in one projection."""
    lists_ok = F.lit(True)
    for name in ID_LIST_COLUMNS:
        lists_ok = lists_ok & list_is_valid(F.col(name))
    return raw.select(
        *RAW_ACTIONS.fieldNames(),
        parse_day(F.col("date")).alias("_day"),
        parse_action_time(F.col("action_time")).alias("_time"),
        lists_ok.alias("_lists_ok"),
        *[parse_id_list(F.col(name)).alias(f"_{name}") for name in ID_LIST_COLUMNS],
    )


def _reason() -> F.Column:
    """The first failing check of a parsed row, or null when it is valid."""
    return (
        F.when(F.col("session_id").isNull(), F.lit("session_id"))
        .when(F.col("_day").isNull(), F.lit("date"))
        .when(F.col("_time").isNull(), F.lit("action_time"))
        .when(~F.col("_lists_ok"), F.lit("id_list"))
    )


# Columns copied as they are; only these may be pruned when unused.
PASSTHROUGH_COLUMNS = ("user_id", "session_id", "page_id", "search_keyword", "click_category_id",
                       "click_product_id", "city_id")
PARSED_ROW = T.StructType([f for f in ACTIONS.fields if f.name not in PASSTHROUGH_COLUMNS])


def _parsed_row() -> F.Column:
    """The parsed values of a row: day, time and the four id lists."""
    return F.struct(
        F.col("_day").alias("date"),
        F.col("_time").alias("action_time"),
        *[F.col(f"_{name}").alias(name) for name in ID_LIST_COLUMNS],
    )


def date_prefilter(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Keep raw rows whose day text lies in [start, end].

    Valid days are ``yyyy-MM-dd`` text, whose order is the calendar order, so
    this string comparison matches the typed one and can be pushed into the
    Parquet scan.  Rows it drops could only be out of range or invalid.
    """
    if start is not None:
        raw = raw.where(F.col("date") >= F.lit(str(start)))
    if end is not None:
        raw = raw.where(F.col("date") <= F.lit(str(end)))
    return raw


def ingest_actions(raw: DataFrame) -> DataFrame:
    """Typed valid actions: days and times parsed, id lists split, empty text null.

    Repeated rows stay repeated; ``date`` keeps the logged day even where it
    differs from the day of ``action_time``.  Each value is parsed once: a
    generator emits the parsed values of a valid row and nothing for an
    invalid one, which drops the row.  (A filter would be pushed below the
    parsing projection and parse every field a second time.)  Plain columns
    pass through the generator, so columns a query does not use are pruned
    from the scan.
    """
    empty = F.array().cast(T.ArrayType(PARSED_ROW))
    keep = F.when(_reason().isNull(), F.array(_parsed_row())).otherwise(empty)
    typed = _parsed(raw).select(*PASSTHROUGH_COLUMNS, F.inline(keep))
    return typed.select(*[
        empty_to_null(F.col(name)).alias(name) if name == "search_keyword" else F.col(name)
        for name in ACTIONS.fieldNames()
    ])


def quarantine_actions(raw: DataFrame) -> DataFrame:
    """Rows that fail typing, unchanged, with the first check they fail."""
    checked = _parsed(raw).select(*RAW_ACTIONS.fieldNames(), _reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def typed_or_rejected(raw: DataFrame) -> DataFrame:
    """Every raw row once: typed as ``accepted``, or as it is with the first failing check as ``rejected``.

    Of the two columns one is null, so a stored copy serves readers of either after one
    scan of the log.
    """
    typed = [F.col(name) if name in PASSTHROUGH_COLUMNS else F.col("_row")[name].alias(name) for name in ACTIONS.fieldNames()]
    typed = [empty_to_null(F.col(name)).alias(name) if name == "search_keyword" else column for name, column in zip(ACTIONS.fieldNames(), typed)]
    checked = _parsed(raw).select("*", _parsed_row().alias("_row"), _reason().alias("reason"))
    return checked.select(
        F.when(F.col("reason").isNull(), F.struct(*typed)).alias("accepted"),
        F.when(F.col("reason").isNotNull(), F.struct(*RAW_ACTIONS.fieldNames(), "reason")).alias("rejected"))
