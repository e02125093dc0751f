"""Session reports over a warehouse root, each a function of (spark, root).

Parameters default to the stored analysis tasks that define them (a task's
date range, age range or filters), so a report is reproducible from the
warehouse alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import configure, fresh_dir
from shopflow.operators import ingest, sessions as ses
from shopflow.operators import filters
from shopflow.operators.filters import filter_any_of, filter_equal, filter_range
from shopflow.operators.tasks import load_task, task_parameters as expand_tasks
from shopflow.plans import all_tasks
from shopflow.plans import sessions as plan
from shopflow.sinks.storage import store_accepted
from shopflow.sources import tables


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_actions(tables.raw_actions(configure(spark), root))


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_summary(_actions(spark, root))


def _with_users(spark: SparkSession, root: str) -> DataFrame:
    return ses.sessions_with_users(_summaries(spark, root), tables.users(spark, root))


def ingest_actions(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Typed valid actions of the raw log; the rows that cannot be typed are written to ``rejects``."""
    rows = ingest.typed_or_rejected(tables.raw_actions(configure(spark), root))
    return store_accepted(rows, "actions", rejects or fresh_dir(spark, "action-rejects"))


def quarantine_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected action rows with the first failing check, written to their own table and read back."""
    rejects = ingest.quarantine_actions(tables.raw_actions(configure(spark), root))
    out = out or fresh_dir(spark, "action-rejects")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def task_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Every stored task's typed parameters."""
    return expand_tasks(tables.tasks(configure(spark), root))


def actions_in_date_range(spark: SparkSession, root: str, task_id: int = 2) -> DataFrame:
    """Valid actions whose logged day lies in a task's date range (task 2 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    raw = ingest.date_prefilter(tables.raw_actions(spark, root), params.start_date, params.end_date)
    return filters.actions_in_date_range(ingest.ingest_actions(raw), params.start_date, params.end_date)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per session over all dates."""
    return _summaries(spark, root)


def sessions_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Session summaries with their user's attributes; unknown users drop out."""
    return _with_users(spark, root)


def filter_sessions_by_age(spark: SparkSession, root: str, task_id: int = 1) -> DataFrame:
    """Sessions whose user's age lies in a task's age range (task 1 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    return filter_range(_with_users(spark, root), "age", params.start_age, params.end_age)


def filter_sessions_any_of(spark: SparkSession, root: str, task_id: int = 4) -> DataFrame:
    """Sessions whose home city and searched keywords match a task's lists (task 4 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    kept = filter_any_of(_with_users(spark, root), "city", params.city_list())
    return filter_any_of(kept, "search_keywords", params.keyword_list())


def filter_sessions_by_sex(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Sessions whose user's sex equals a task's value exactly (task 3 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    return filter_equal(_with_users(spark, root), "sex", params.sex)


def filter_sessions(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Sessions of a task's date range that pass all its filters (task 3 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    actions = plan.actions_for_task(tables.raw_actions(spark, root), params)
    return plan.kept_sessions(actions, tables.users(spark, root), params)


def session_details(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """In-range actions of the sessions a task keeps (task 3 by default)."""
    params = load_task(tables.tasks(configure(spark), root), task_id)
    actions = plan.actions_for_task(tables.raw_actions(spark, root), params)
    return plan.session_details(actions, plan.kept_sessions(actions, tables.users(spark, root), params))


def session_length_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each session's visit-length and step-length band."""
    return ses.session_length_labels(_summaries(spark, root))


def visit_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions in each of the nine visit-length bands."""
    return ses.visit_length_histogram(_summaries(spark, root))


def step_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions in each of the six step-length bands."""
    return ses.step_length_histogram(_summaries(spark, root))


def session_aggr_stat(spark: SparkSession, root: str) -> DataFrame:
    """Session count and the fifteen band ratios over all sessions."""
    return ses.session_aggr_stat(_summaries(spark, root))


def sessions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sessions by the date and hour they start."""
    return ses.sessions_per_hour(_summaries(spark, root))


def sample_sessions(spark: SparkSession, root: str, n: int = 100, seed: int = 42,
                    out: str | None = None) -> DataFrame:
    """A repeatable stratified sample of ``n`` sessions, written as session_random_extract."""
    sample = ses.sample_sessions(_summaries(spark, root), n, seed)
    out = out or fresh_dir(spark, "session-random-extract")
    sample.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def session_stats_per_task(spark: SparkSession, root: str) -> DataFrame:
    """Session count and band ratios for every stored session task, in one plan."""
    task_table = tables.tasks(configure(spark), root)
    return all_tasks.session_stats_by_task(tables.raw_actions(spark, root), tables.users(spark, root), task_table)


def top_categories_per_task(spark: SparkSession, root: str) -> DataFrame:
    """Top ten categories for every stored session task, each over its kept sessions, in one plan."""
    task_table = tables.tasks(configure(spark), root)
    return all_tasks.top_categories_by_task(tables.raw_actions(spark, root), tables.users(spark, root), task_table)


def sample_session_quotas(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """How many sessions a sample of ``n`` takes from each date and hour."""
    return ses.sample_quotas(ses.sessions_per_hour(_summaries(spark, root)), n)


def session_random_extract_by_task(spark: SparkSession, root: str, n: int = 100, seed: int = 42,
                                   out: str | None = None) -> DataFrame:
    """A stratified sample of the sessions that each stored session task keeps, written as session_random_extract."""
    params = all_tasks.task_table(tables.tasks(configure(spark), root), "session")
    actions = all_tasks.typed_actions_for(tables.raw_actions(spark, root), params)
    summaries = all_tasks.session_summary_by_task(actions, all_tasks.task_ranges(params))
    kept = all_tasks.kept_sessions_by_task(summaries, tables.users(spark, root), params).checkpoint()
    out = out or fresh_dir(spark, "session-random-extract")
    ses.sample_sessions(kept, n, seed, keys=("task_id",)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
