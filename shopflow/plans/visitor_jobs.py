"""Visitor reports over a warehouse root, each a function of (spark, root).

All of them read the valid actions of every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import configure
from shopflow.operators import ingest, visitors
from shopflow.sources import tables


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_actions(tables.raw_actions(configure(spark), root))


def traffic_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions, sessions, users and paying users per day and area, with totals."""
    return visitors.traffic_report(_actions(spark, root), tables.cities(spark, root))


def search_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches, sessions and sessions with a later click, per search term."""
    return visitors.search_keyword_report(_actions(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users active again a number of days after their first day."""
    return visitors.user_retention(_actions(spark, root))
