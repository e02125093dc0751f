"""Category reports over a warehouse root, each a function of (spark, root).

All of them read the valid actions of every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import configure, fresh_dir
from shopflow.operators import categories as cat
from shopflow.operators import ingest
from shopflow.sinks.storage import store
from shopflow.sources import tables


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_actions(tables.raw_actions(configure(spark), root))


def explode_order_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordered category id of each action."""
    return cat.explode_order_category_ids(_actions(spark, root))


def category_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per category."""
    return cat.category_click_counts(_actions(spark, root))


def category_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered-id occurrences per category."""
    return cat.category_order_counts(_actions(spark, root))


def category_pay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Paid-id occurrences per category."""
    return cat.category_pay_counts(_actions(spark, root))


def visited_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clicked, ordered or paid categories."""
    return cat.visited_categories(_actions(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Click, order and payment counts per visited category."""
    return cat.category_stats(_actions(spark, root))


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every visited category with its rank."""
    return cat.category_ranking(cat.category_stats(_actions(spark, root)))


def top_categories(spark: SparkSession, root: str, n: int = 10, out: str | None = None) -> DataFrame:
    """The top ``n`` categories, written as the top-ten table and read back."""
    top = cat.top_categories(cat.category_stats(_actions(spark, root)), n)
    out = out or fresh_dir(spark, "top10-category")
    top.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def category_session_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per category per session."""
    return cat.category_session_clicks(_actions(spark, root))


def top_category_session_clicks(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per-session click counts of the top ``n`` categories, from counts per session that are stored once."""
    per_session = store(cat.category_stats(_actions(spark, root), keys=("session_id",)), "category-sessions")
    return cat.clicks_by_session(per_session, cat.top_categories(cat.sum_over_sessions(per_session), n))


def top_sessions_per_category(spark: SparkSession, root: str, n: int = 10, out: str | None = None) -> DataFrame:
    """The ``n`` most active sessions of each top category, written and read back."""
    result = cat.top_sessions_per_category(top_category_session_clicks(spark, root), n)
    out = out or fresh_dir(spark, "top10-category-session")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def top_session_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Actions of the sessions ranking among any top category's top sessions, each once, written and read back.

    The raw log is cut down to those sessions before its rows are typed.
    """
    sessions = top_sessions_per_category(spark, root).select("session_id").distinct()
    raw = tables.raw_actions(spark, root).join(F.broadcast(sessions), "session_id", "left_semi")
    out = out or fresh_dir(spark, "session-detail")
    ingest.ingest_actions(raw).select(*cat.DETAIL_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def category_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that click, then order, then pay for each category."""
    return cat.category_purchase_funnel(_actions(spark, root))
