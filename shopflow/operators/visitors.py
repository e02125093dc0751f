"""Visitor reports: traffic by day and area, search terms, and returning users."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def traffic_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Actions, sessions, users and paying users per (date, area), per date, per area and overall.

    A total has null in the columns it runs over.  Actions of unknown cities have no area
    and count in the totals over areas only.  Actions are first merged per day, area,
    session and user, so the four groupings expand those rows rather than the log.
    """
    areas = cities.select(F.col("city_id").cast("long").alias("city_id"), "area")
    visits = (
        actions.join(areas, "city_id", "left").groupBy("date", "area", "session_id", "user_id")
        .agg(F.count("*").alias("actions"), F.bool_or(F.col("pay_category_ids").isNotNull()).alias("pays"))
    )
    day, area = F.col("date"), F.col("area")
    return (
        visits.groupingSets([[day, area], [day], [area], []], day, area)
        .agg(
            F.sum("actions").alias("action_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct(F.when(F.col("pays"), F.col("user_id"))).alias("paying_user_count"),
            F.grouping("area").alias("all_areas"),
        )
        .where((F.col("all_areas") == 1) | area.isNotNull())
        .drop("all_areas")
    )


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Composed Unicode form (NFC), which Spark has no function for."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def search_keyword_report(actions: DataFrame) -> DataFrame:
    """Per search term: its searches, their sessions, and the sessions that click a category afterwards.

    Terms are compared in lower case and composed form, without outer spaces.  Searches
    are counted per session and spelling before the terms are normalised.
    """
    time = F.col("action_time")
    searches = (
        actions.where(F.col("search_keyword").isNotNull())
        .groupBy("session_id", F.lower("search_keyword").alias("spelling"))
        .agg(F.count("*").alias("searches"), F.min(time).alias("first"))
        .withColumn("keyword", F.trim(_composed("spelling")))
        .where(F.col("keyword") != "")
        .groupBy("session_id", "keyword").agg(F.sum("searches").alias("searches"), F.min("first").alias("first"))
    )
    clicks = actions.where(F.col("click_category_id").isNotNull()).groupBy("session_id").agg(F.max(time).alias("last_click"))
    return searches.join(clicks, "session_id", "left").groupBy("keyword").agg(
        F.sum("searches").alias("search_count"),
        F.count("*").alias("session_count"),
        F.count_if(F.col("last_click") > F.col("first")).alias("click_session_count"),
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many are active again each number of days later.

    Days are those of the action times.  ``share`` relates a count to the users of day 0.
    """
    active = actions.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("action_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        active.withColumn("first_day", first)
        .groupBy("first_day", F.date_diff("day", "first_day").alias("day_offset")).agg(F.count("*").alias("user_count"))
    )
    start = F.max(F.when(F.col("day_offset") == 0, F.col("user_count"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("user_count") / start)
