"""The sessions job: for a stored task, filter its users' sessions and report on them.

For one task the job types the action log (setting bad rows aside), keeps the
actions in the task's date range, summarises sessions from those rows, adds
user attributes and applies the task's filters.  Over the kept sessions it
reports band ratios, a stratified sample, the top categories, each top
category's most active sessions and those sessions' actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.categories import category_stats, top_categories
from shopflow.operators.filters import actions_in_date_range, filter_sessions
from shopflow.operators.ingest import date_prefilter, ingest_actions
from shopflow.operators.sessions import session_summary, sessions_with_users
from shopflow.operators.tasks import TaskParameters


# Actions that one task joins to their sessions and counts.  Its memory holds one entry for each of them at worst.
ACTIONS_A_TASK = 250_000


def actions_for_task(raw_actions: DataFrame, params: TaskParameters) -> DataFrame:
    """Valid typed actions in the task's date range (a missing bound is open).

    The range is also applied to the raw day text, which Parquet can test in
    the scan; on a date-partitioned store it prunes whole folders.
    """
    raw = date_prefilter(raw_actions, params.start_date, params.end_date)
    return actions_in_date_range(ingest_actions(raw), params.start_date, params.end_date)


def kept_sessions(actions: DataFrame, users: DataFrame, params: TaskParameters) -> DataFrame:
    """Sessions summarised from ``actions`` that pass every filter of the task."""
    return filter_sessions(sessions_with_users(session_summary(actions), users), params)


def session_details(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """The actions of the kept sessions (a semi join on session_id)."""
    return actions.join(sessions.select("session_id"), "session_id", "left_semi").select(*actions.columns)


def dealt_for_details(sessions: DataFrame) -> DataFrame:
    """Stored session summaries, dealt by session into so many parts that their actions fit a task each.

    A join of the log with these parts takes over their number, and so does a grouping by
    session after it, whatever the session's number of shuffle partitions.  Summaries whose
    actions fit one task stay as they are.
    """
    actions = sessions.agg(F.sum("step_length")).first()[0] or 0
    if actions <= ACTIONS_A_TASK:
        return sessions
    default = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sessions.repartition(max(default, -(-actions // ACTIONS_A_TASK)), "session_id")


def task_top_categories(raw_actions: DataFrame, users: DataFrame, params: TaskParameters,
                        n: int = 10) -> DataFrame:
    """Top ``n`` categories over the actions of the task's kept sessions, tagged with task_id."""
    actions = actions_for_task(raw_actions, params)
    details = session_details(actions, kept_sessions(actions, users, params))
    top = top_categories(category_stats(details), n)
    return top.select(F.lit(params.task_id).cast("long").alias("task_id"), *top.columns)
