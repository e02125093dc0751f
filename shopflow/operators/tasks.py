"""Stored analysis requests and their parameters.

A task's ``task_param`` is a JSON object of string arrays; each parameter is
the first element of its array.  A list parameter such as ``"Engineer,Teacher"``
is one comma-joined element.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import DAY_PATTERN, INTEGER_PATTERN, single_json_object

# JSON keys of task parameters and the column each one becomes.
PARAMETER_KEYS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "target_page_flow",
}


def task_parameters(tasks: DataFrame) -> DataFrame:
    """One row per task with its ten typed parameters.

    A parameter is null when its key is absent, its array is empty, the first
    element is empty, or ``task_param`` is null or not a JSON object.  Unknown
    keys are ignored.
    """
    params = single_json_object(F.col("task_param"), "map<string,array<string>>")

    def first(key: str):
        return F.nullif(F.try_element_at(F.try_element_at(params, F.lit(key)), F.lit(1)), F.lit(""))

    def as_date(key: str):
        text = first(key)
        return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))

    def as_int(key: str):
        text = first(key)
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))

    return tasks.select(
        "task_id",
        "task_type",
        as_date("startDate").alias("start_date"),
        as_date("endDate").alias("end_date"),
        as_int("startAge").alias("start_age"),
        as_int("endAge").alias("end_age"),
        *[first(key).alias(col) for key, col in PARAMETER_KEYS.items() if col not in (
            "start_date", "end_date", "start_age", "end_age")],
    )


def _split(text: str | None) -> list[str] | None:
    if text is None or text == "":
        return None
    return text.split(",")


@dataclass(frozen=True)
class TaskParameters:
    """Typed parameters of one task, as the jobs consume them."""

    task_id: int
    task_type: str | None = None
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None
    target_page_flow: str | None = None

    def professional_list(self) -> list[str] | None:
        return _split(self.professionals)

    def city_list(self) -> list[str] | None:
        return _split(self.cities)

    def keyword_list(self) -> list[str] | None:
        return _split(self.keywords)

    def category_id_list(self) -> list[int] | None:
        tokens = _split(self.category_ids)
        if tokens is None:
            return None
        return [number for number in map(_integer, tokens) if number is not None]

    def page_flow(self) -> list[int] | None:
        """The target page flow as page ids, or None unless it has two or more integer pages."""
        tokens = _split(self.target_page_flow)
        if tokens is None:
            return None
        pages = [_integer(t) for t in tokens]
        return None if None in pages or len(pages) < 2 else pages


def _integer(text: str) -> int | None:
    """A token of a stored list as a 64-bit integer; None for any other text."""
    token = text.strip(" ")
    number = int(token) if re.fullmatch("[+-]?[0-9]+", token) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _to_parameters(row) -> TaskParameters:
    return TaskParameters(**row.asDict())


def load_task(tasks: DataFrame, task_id: int) -> TaskParameters:
    """The parameters of one stored task; an unknown id is an error."""
    rows = task_parameters(tasks.where(F.col("task_id") == F.lit(task_id))).collect()
    if not rows:
        raise KeyError(f"no analysis task with id {task_id}")
    return _to_parameters(rows[0])
