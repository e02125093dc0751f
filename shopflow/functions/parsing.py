"""Column expressions that type raw text: days, times and id lists.

They are built from Spark's own functions, so they run inside generated code
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: a logged day, an action time whose hour has one or two
# digits, and one integer token of an id list.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A comma list whose non-empty tokens, spaces around them dropped, are signed
# digit runs.  Possessive quantifiers keep matching linear on long inputs.
LIST_PATTERN = r"^ *+(?:[+-]?[0-9]++)? *+(?:, *+(?:[+-]?[0-9]++)? *+)*+\z"

DAY_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd H:mm:ss"


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` on a real calendar day as a date, else null."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, DAY_FORMAT))


def parse_action_time(text: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` on a real day and time as a UTC timestamp, else null."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def list_tokens(text: Column) -> Column:
    """Comma-separated tokens with surrounding spaces dropped and empty ones skipped.

    Spaces are removed before a plain one-character split.  For a list of
    valid shape (``LIST_PATTERN``) spaces only surround tokens, so this equals
    trimming each token; other lists are rejected by the shape check.
    """
    return F.array_remove(F.split(F.replace(text, F.lit(" "), F.lit("")), ","), "")


def is_integer(token: Column) -> Column:
    """True when the token is a whole number that fits a 64-bit integer."""
    return token.rlike(INTEGER_PATTERN) & token.try_cast("bigint").isNotNull()


def _list_ids(text: Column) -> Column:
    return list_tokens(text).try_cast("array<bigint>")


def list_is_valid(text: Column) -> Column:
    """True when every token of the list is an integer; a null list is valid.

    The shape (signed digit runs between commas and spaces) is one regular
    expression; a token too large for 64 bits casts to null, which the
    null marker of ``array_join`` reveals.  Neither step needs a lambda, so
    typing stays inside generated code.
    """
    no_overflow = ~F.array_join(_list_ids(text).cast("array<string>"), ",", "!").contains("!")
    return F.coalesce(text.rlike(LIST_PATTERN) & no_overflow, F.lit(True))


def parse_id_list(text: Column) -> Column:
    """The list's integer ids, order and repeats kept; null when it has no token."""
    ids = _list_ids(text)
    return F.when(F.size(ids) > 0, ids)


def empty_to_null(text: Column) -> Column:
    """Turn an empty string into null; other text is kept exactly."""
    return F.nullif(text, F.lit(""))


def single_json_object(text: Column, schema: str) -> Column:
    """``text`` parsed as one JSON object of type ``schema``; null if it is anything else.

    ``from_json`` stops after the first value and ignores what follows it, so the text is
    read as the only element of an array.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>")
    return F.when(F.size(parsed) == 1, F.try_element_at(parsed, F.lit(1)))
