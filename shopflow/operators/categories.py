"""Category activity: click, order and payment counts, rankings and top sessions.

Clicks carry one ``click_category_id``; orders and payments carry lists of
category ids, and every occurrence counts, repeats included.  The three counts
are built in one pass: each action becomes its (category, kind) events, which
one aggregation sums with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ranking import global_rank, rank_in_group, top_n



def category_order() -> tuple[Column, ...]:
    """Clicks, then orders, then payments, all descending; then category id ascending."""
    return (
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    )

DETAIL_COLUMNS = (
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


# Event kinds in the exploded (category, kind) rows.
CLICK, ORDER, PAY = 1, 2, 3


def _category_events(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One (category_id, kind) row per click, ordered id and paid id of each action.

    Built from array concatenation and one ``explode`` of zipped arrays, with
    no lambda functions, so it runs inside generated code.
    """
    empty = F.array().cast("array<bigint>")
    click = F.when(F.col("click_category_id").isNotNull(), F.array("click_category_id")).otherwise(empty)
    orders = F.coalesce(F.col("order_category_ids"), empty)
    pays = F.coalesce(F.col("pay_category_ids"), empty)
    kinds = F.concat(
        F.array_repeat(F.lit(CLICK), F.size(click)),
        F.array_repeat(F.lit(ORDER), F.size(orders)),
        F.array_repeat(F.lit(PAY), F.size(pays)),
    )
    lists = actions.select(*keys, F.concat(click, orders, pays).alias("category_id"), kinds.alias("kind"))
    return lists.select(*keys, F.explode(F.arrays_zip("category_id", "kind")).alias("e")).select(*keys, "e.*")


def explode_order_category_ids(actions: DataFrame) -> DataFrame:
    """One (session_id, category_id) row per ordered category id; repeats kept."""
    return actions.select("session_id", F.explode("order_category_ids").alias("category_id"))


def category_click_counts(actions: DataFrame) -> DataFrame:
    """Clicks per category, repeated rows included."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _list_counts(actions: DataFrame, column: str, count_name: str) -> DataFrame:
    return (
        actions.select(F.explode(column).alias("category_id"))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def category_order_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category id in order lists, repeats included."""
    return _list_counts(actions, "order_category_ids", "order_count")


def category_pay_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category id in payment lists, repeats included."""
    return _list_counts(actions, "pay_category_ids", "pay_count")


def visited_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories clicked, ordered or paid for."""
    return _category_events(actions).select("category_id").distinct()


def category_stats(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Click, order and payment counts of every visited category, 0 where absent (per ``keys``)."""
    kind = F.col("kind")
    return _category_events(actions, keys).groupBy(*keys, "category_id").agg(
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"),
    )


def category_ranking(stats: DataFrame) -> DataFrame:
    """All categories ranked by clicks, orders, payments (descending), then id."""
    return global_rank(stats, category_order())


def top_categories(stats: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories of the ranking, with their rank."""
    return top_n(stats, category_order(), n).select(
        "category_id", "click_count", "order_count", "pay_count", "rank"
    )


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session), repeated rows included."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def sum_over_sessions(per_session: DataFrame) -> DataFrame:
    """``category_stats`` of all sessions together, from those of each session."""
    return per_session.groupBy("category_id").agg(
        *[F.sum(name).alias(name) for name in ("click_count", "order_count", "pay_count")])


def clicks_by_session(per_session: DataFrame, top: DataFrame) -> DataFrame:
    """``top_category_session_clicks`` from the ``category_stats`` of each session."""
    return (per_session.where(F.col("click_count") > 0)
            .join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
            .select("category_id", "session_id", "click_count"))


def top_category_session_clicks(actions: DataFrame, top: DataFrame) -> DataFrame:
    """``category_session_clicks`` for the categories of ``top`` only.

    The top categories (at most ``n`` rows) filter the clicks before they are
    counted, so only their clicks are shuffled.
    """
    wanted = F.broadcast(top.select(F.col("category_id").alias("click_category_id")))
    return category_session_clicks(actions.join(wanted, "click_category_id", "left_semi"))


def top_sessions_per_category(session_clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-clicking sessions of each category (ties by session id)."""
    order = (F.col("click_count").desc(), F.col("session_id").asc())
    return rank_in_group(session_clicks, ["category_id"], order, n, rank_col="_rank").select(
        "category_id", "session_id", "click_count"
    )


def top_session_details(actions: DataFrame, top_sessions: DataFrame) -> DataFrame:
    """Actions of the top sessions, each action once even if its session ranks twice.

    The session list has at most (categories x n) rows and is broadcast.
    """
    sessions = F.broadcast(top_sessions.select("session_id").distinct())
    return actions.join(sessions, "session_id", "left_semi").select(*DETAIL_COLUMNS)


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked category, the sessions that click it, later order it, and later still pay for it.

    Each step is the earliest one after the step before it; equal times are not later.
    Events of one second are merged first, so a session brings at most one row for each
    category and second to the windows.
    """
    kind, at = F.col("kind"), F.col("action_time")
    seconds = _category_events(actions, ("session_id", "action_time")).groupBy("session_id", "category_id", "action_time").agg(
        F.bool_or(kind == CLICK).alias("clicks"), F.bool_or(kind == ORDER).alias("orders"), F.bool_or(kind == PAY).alias("pays"))
    visit = Window.partitionBy("session_id", "category_id")
    steps = (
        seconds.withColumn("clicked", F.min(F.when(F.col("clicks"), at)).over(visit))
        .withColumn("ordered", F.min(F.when(F.col("orders") & (at > F.col("clicked")), at)).over(visit))
        .groupBy("session_id", "category_id")
        .agg(F.min("clicked").alias("clicked"), F.min("ordered").alias("ordered"),
             F.min(F.when(F.col("pays") & (at > F.col("ordered")), at)).alias("paid"))
    )
    return steps.where(F.col("clicked").isNotNull()).groupBy("category_id").agg(
        F.count("clicked").alias("click_sessions"), F.count("ordered").alias("order_sessions"), F.count("paid").alias("pay_sessions"))
