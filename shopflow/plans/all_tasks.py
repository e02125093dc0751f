"""Reports for every stored task of a type in one plan.

Rather than one plan per task, rows are tagged with every task whose date
range covers them, by a join on the month of its date.  Where the report allows, actions are first aggregated per day
(per session and day, or per day, city and product), so the copies made for
overlapping tasks are of small partial rows, not of raw actions.  Each report
then groups by ``task_id`` as well as its own keys: the log is scanned and
typed once whatever the number of tasks.

Per-task filters read the task's parameters from columns joined onto each
session (``p_`` prefix), so one expression serves every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import INTEGER_PATTERN
from shopflow.functions.rounding import half_up_ratio
from shopflow.operators import categories as cat, funnel
from shopflow.operators.ingest import date_prefilter, ingest_actions
from shopflow.operators.products import (
    area_products_with_info,
    area_top_products,
    city_info_text,
    clicks_with_cities,
)
from shopflow.operators.ranking import rank_in_group
from shopflow.operators.sessions import band_counters, ratio_columns, sessions_with_users
from shopflow.operators.tasks import task_parameters


def task_table(tasks: DataFrame, task_type: str) -> DataFrame:
    """Typed parameters of the stored tasks of ``task_type``."""
    return task_parameters(tasks.where(F.col("task_type") == F.lit(task_type)))


def _prefilter_bounds(params: DataFrame):
    """The widest [start, end] over all tasks, or open ends if any task leaves one open."""
    row = params.agg(
        F.min("start_date").alias("lo"), F.max("end_date").alias("hi"),
        F.count_if(F.col("start_date").isNull()).alias("open_lo"),
        F.count_if(F.col("end_date").isNull()).alias("open_hi"),
    ).first()
    lo = None if row is None or row["open_lo"] else row["lo"]
    hi = None if row is None or row["open_hi"] else row["hi"]
    return lo, hi


def task_ranges(params: DataFrame) -> DataFrame:
    """(task_id, start_date, end_date) of the tasks, one row each; a null end is open."""
    return params.select("task_id", "start_date", "end_date")


def typed_actions_for(raw_actions: DataFrame, params: DataFrame) -> DataFrame:
    """Typed valid actions, pre-filtered on the widest range of the tasks."""
    lo, hi = _prefilter_bounds(params)
    return ingest_actions(date_prefilter(raw_actions, lo, hi))


def tag_with_tasks(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` (with a ``date`` column) once per task whose range holds the date, with ``task_id``.

    A range is listed under every month it touches, so a row meets only the tasks of its
    month, whatever their number.  Dates before the first bound of any task, or after the
    last, count as the day next to it; so an open end reaches no further than that.
    """
    bounds = ranges.select(F.explode(F.array("start_date", "end_date")).alias("day"))
    first, last = bounds.select(F.coalesce("day", F.lit("2000-01-01").cast("date")).alias("day")).agg(
        F.date_sub(F.greatest(F.min("day"), F.lit("0001-01-02").cast("date")), 1),
        F.date_add(F.least(F.max("day"), F.lit("9999-12-30").cast("date")), 1)).first()
    if first is None:  # there are no tasks
        return rows.limit(0).select(F.lit(None).cast("long").alias("task_id"), *rows.columns)
    first, last = (F.lit(day.isoformat()).cast("date") for day in (first, last))
    month = lambda day: F.year(day) * 12 + F.month(day)
    start, end = F.coalesce("start_date", first), F.coalesce("end_date", last)
    months = ranges.select("task_id", start.alias("_from"), end.alias("_to"),
                           F.explode(F.sequence(month(start), F.greatest(month(start), month(end)))).alias("_month"))
    day = F.least(F.greatest(F.col("date"), first), last)
    dated = rows.where("date IS NOT NULL").withColumns({"_day": day, "_month": month(day)})
    return dated.join(months, (dated["_month"] == months["_month"]) & F.col("_day").between(F.col("_from"), F.col("_to"))).select(
        "task_id", *rows.columns)


def session_summary_by_task(actions: DataFrame, ranges: DataFrame) -> DataFrame:
    """``session_summary`` of every task's in-range actions, keyed by (task_id, session_id).

    Each session is first summarised per logged day (a partial summary with
    map-side aggregation); only those partial rows, far fewer than actions,
    are copied to the tasks whose range holds the day and merged per task.
    """
    daily = actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("keywords"),
        F.collect_set("click_category_id").alias("categories"),
        F.min("action_time").alias("first"),
        F.max("action_time").alias("last"),
        F.count(F.lit(1)).alias("steps"),
    )
    first, last = F.min("first"), F.max("last")
    return tag_with_tasks(daily, ranges).groupBy("task_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("keywords")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("click_category_ids"),
        first.alias("start_time"),
        (F.unix_seconds(last) - F.unix_seconds(first)).alias("visit_length"),
        F.sum("steps").alias("step_length"),
    )


def _param_columns(params: DataFrame) -> DataFrame:
    """Each task's filter values, split into arrays once on the small task table."""
    def split(name: str):
        return F.split(F.col(name), ",")

    number = lambda t: F.when(F.trim(t).rlike(INTEGER_PATTERN), F.trim(t).try_cast("bigint"))
    ids = F.filter(F.transform(split("category_ids"), number), lambda x: x.isNotNull())
    return params.select(
        "task_id",
        F.col("start_age").alias("p_start_age"),
        F.col("end_age").alias("p_end_age"),
        split("professionals").alias("p_professionals"),
        split("cities").alias("p_cities"),
        F.col("sex").alias("p_sex"),
        split("keywords").alias("p_keywords"),
        ids.alias("p_category_ids"),
    )


def task_filter() -> Column:
    """Every supplied filter of the row's task passes; a missing parameter passes all."""
    return (
        (F.col("p_start_age").isNull() | F.col("p_end_age").isNull()
         | F.coalesce(F.col("age").between(F.col("p_start_age"), F.col("p_end_age")), F.lit(False)))
        & (F.col("p_professionals").isNull()
           | F.coalesce(F.array_contains("p_professionals", F.col("professional")), F.lit(False)))
        & (F.col("p_cities").isNull() | F.coalesce(F.array_contains("p_cities", F.col("city")), F.lit(False)))
        & (F.col("p_keywords").isNull()
           | F.coalesce(F.arrays_overlap("search_keywords", "p_keywords"), F.lit(False)))
        & (F.col("p_category_ids").isNull()
           | F.coalesce(F.arrays_overlap("click_category_ids", "p_category_ids"), F.lit(False)))
        & (F.col("p_sex").isNull() | F.coalesce(F.col("sex") == F.col("p_sex"), F.lit(False)))
    )


def kept_sessions_by_task(summaries: DataFrame, users: DataFrame, params: DataFrame) -> DataFrame:
    """Per task, its sessions (summarised from in-range actions) that pass its filters."""
    with_users = sessions_with_users(summaries, users)
    joined = with_users.join(F.broadcast(_param_columns(params)), "task_id")
    return joined.where(task_filter()).select(*with_users.columns)


def session_stats_by_task(raw_actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per session task: kept-session count and the fifteen band ratios (0.0 with no sessions)."""
    params = task_table(tasks, "session")
    actions = typed_actions_for(raw_actions, params)
    summaries = session_summary_by_task(actions, task_ranges(params))
    kept = kept_sessions_by_task(summaries, users, params)
    counted = kept.groupBy("task_id").agg(F.count(F.lit(1)).alias("session_count"), *band_counters())
    every = params.select("task_id").join(counted, "task_id", "left").fillna(0)
    d = F.col("session_count")
    ratios = [half_up_ratio(F.col(c.replace("_ratio", "_n")), d).alias(c) for c in ratio_columns()]
    return every.select("task_id", "session_count", *ratios)


def top_categories_by_task(raw_actions: DataFrame, users: DataFrame, tasks: DataFrame, n: int = 10) -> DataFrame:
    """Per session task, its top ``n`` categories over the actions of its kept sessions.

    Category events are counted per (session, day, category) and meet the tasks that keep
    their session there, so these counts are shuffled once, not once for every task.
    """
    params = task_table(tasks, "session")
    actions = typed_actions_for(raw_actions, params)
    ranges = task_ranges(params)
    kept = kept_sessions_by_task(session_summary_by_task(actions, ranges), users, params)
    keeping = kept.select("task_id", "session_id").join(F.broadcast(ranges), "task_id")
    per_day = cat.category_stats(actions, keys=("session_id", "date"))
    in_range = (F.coalesce(F.col("date") >= F.col("start_date"), F.lit(True))
                & F.coalesce(F.col("date") <= F.col("end_date"), F.lit(True)))
    stats = per_day.join(keeping, "session_id").where(in_range).groupBy("task_id", "category_id").agg(
        F.sum("click_count").alias("click_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("pay_count").alias("pay_count"),
    )
    return rank_in_group(stats, ["task_id"], cat.category_order(), n).select(
        "task_id", "category_id", "click_count", "order_count", "pay_count", "rank")


def _flows(params: DataFrame) -> DataFrame:
    """Page tasks whose flow splits into two or more integer pages, as (task_id, flow array)."""
    pages = F.transform(F.split(F.col("target_page_flow"), ","), lambda t: F.trim(t))
    usable = params.where(F.col("target_page_flow").isNotNull()).select("task_id", pages.alias("pages")).where(
        (F.size("pages") >= 2) & F.forall("pages", lambda t: t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()))
    return usable.select("task_id", F.transform("pages", lambda t: t.try_cast("bigint")).alias("flow"))


def page_rates_by_task(raw_actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per page task with a usable flow: each hop's pv and conversion rate within its date range.

    Views are copied and paired once for each distinct date range, not for each task.
    """
    params = task_table(tasks, "page")
    same_range = Window.partitionBy("start_date", "end_date")
    flows = params.select("task_id", "start_date", "end_date").join(_flows(params), "task_id").withColumn(
        "range_id", F.min("task_id").over(same_range))
    ranges = flows.select(F.col("range_id").alias("task_id"), "start_date", "end_date").distinct()
    tagged = tag_with_tasks(typed_actions_for(raw_actions, flows), ranges).withColumnRenamed("task_id", "range_id")
    views = funnel.views_with_previous(tagged, keys=("range_id",))
    hops = flows.select("task_id", "range_id", F.posexplode(F.arrays_zip(
        F.slice("flow", 1, F.size("flow") - 1).alias("from_page"),
        F.slice("flow", 2, F.size("flow") - 1).alias("to_page"))).alias("pos", "hop")).select(
        "task_id", "range_id", (F.col("pos") + 1).cast("int").alias("step"),
        F.col("hop.from_page").alias("from_page"), F.col("hop.to_page").alias("to_page"))
    hop = ["range_id", "from_page", "to_page"]
    counts = (views.join(F.broadcast(hops.select(*hop).distinct()), hop, "left_semi")
              .groupBy(*hop).agg(F.count(F.lit(1)).alias("pv")))
    starts = flows.select("task_id", "range_id", F.element_at("flow", 1).alias("to_page"))
    start = ["range_id", "to_page"]
    start_pv = (views.join(F.broadcast(starts.select(*start).distinct()), start, "left_semi")
                .groupBy(*start).agg(F.count(F.lit(1)).alias("start_pv"))
                .join(starts, start).select("task_id", "start_pv"))
    rated = (hops.join(counts, hop, "left")
             .join(start_pv, "task_id", "left")
             .select("task_id", "step", "from_page", "to_page", F.coalesce("pv", F.lit(0)).cast("long").alias("pv"),
                     F.coalesce("start_pv", F.lit(0)).alias("start_pv")))
    previous = F.lag("pv").over(Window.partitionBy("task_id").orderBy("step"))
    divisor = F.when(F.col("step") == 1, F.col("start_pv")).otherwise(previous)
    return rated.select("task_id", "step", "from_page", "to_page", "pv",
                        half_up_ratio(F.col("pv"), divisor).alias("convert_rate"))


def area_top_products_by_task(raw_actions: DataFrame, cities: DataFrame, products: DataFrame, tasks: DataFrame,
                              n: int = 3) -> DataFrame:
    """Per product task, the ``n`` most clicked catalogue products of each area in its date range.

    Clicks are counted per (day, city, product) before being copied to the
    tasks whose range holds the day.
    """
    params = task_table(tasks, "product")
    actions = typed_actions_for(raw_actions, params)
    daily = (actions.where(F.col("click_product_id").isNotNull())
             .groupBy("date", "city_id", F.col("click_product_id").alias("product_id"))
             .agg(F.count(F.lit(1)).alias("clicks")))
    tagged = tag_with_tasks(daily, task_ranges(params))
    city = clicks_with_cities(tagged, cities, keys=("task_id", "clicks"))
    per_area = city.groupBy("task_id", "area", "product_id").agg(
        F.sum("clicks").alias("click_count"),
        F.array_join(F.array_sort(F.collect_set(city_info_text("city_id", "city_name"))), ",").alias("city_infos"),
    )
    with_info = area_products_with_info(per_area, products)
    return area_top_products(with_info, n, keys=("task_id",))
