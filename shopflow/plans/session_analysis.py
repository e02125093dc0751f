"""The whole sessions job for one stored task, with every side table it writes.

Outputs go under ``out`` (by default a fresh folder under the shared
checkpoint folder):

- ``action_rejects``: raw rows that fail typing
- ``session_aggr_stat``: session count and band ratios, tagged with task_id
- ``session_random_extract``: the stratified sample of sessions
- ``top10_category``: the top ten categories
- ``top10_category_session``: each top category's ten most active sessions
- ``session_detail``: those sessions' actions

One pass over the log types it, and stores the task's actions and the rejected rows; the kept sessions and their counts per
(session, category), which feed several outputs, are checkpointed.  So a lost executor
costs a re-read, not a recomputation from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import configure, fresh_dir
from shopflow.operators import categories as cat
from shopflow.operators import ingest
from shopflow.operators.filters import in_date_range, where_computed
from shopflow.operators.sessions import sample_sessions, session_aggr_stat
from shopflow.operators.tasks import load_task
from shopflow.plans import sessions as plan
from shopflow.sinks.storage import store_accepted
from shopflow.sinks.versioned import append, tag_task
from shopflow.sources import tables


def run_session_analysis(spark: SparkSession, root: str, task_id: int, out: str, seed: int = 42,
                         n_categories: int = 10, n_sessions: int = 10, n_sample: int = 100) -> DataFrame:
    """Run the sessions job for ``task_id`` and append its tables under ``out``; returns this run's top categories.

    A later run into the same ``out`` reads nothing that an earlier one has written.
    """
    configure(spark)
    params = load_task(tables.tasks(spark, root), task_id)
    rows = ingest.typed_or_rejected(tables.raw_actions(spark, root))
    wanted = F.col("accepted").isNull() | in_date_range(F.col("accepted.date"), params.start_date, params.end_date)
    actions = store_accepted(where_computed(rows, wanted), "task-actions", f"{out}/action_rejects", mode="append")
    kept = plan.kept_sessions(actions, tables.users(spark, root), params).checkpoint()
    details = plan.session_details(actions, plan.dealt_for_details(kept))
    per_session = cat.category_stats(details, keys=("session_id",)).checkpoint()

    tag_task(session_aggr_stat(kept), task_id).write.mode("append").parquet(f"{out}/session_aggr_stat")
    tag_task(sample_sessions(kept, n_sample, seed), task_id).write.mode("append").parquet(
        f"{out}/session_random_extract")

    top = cat.top_categories(cat.sum_over_sessions(per_session), n_categories).checkpoint()
    tag_task(top, task_id).write.mode("append").parquet(f"{out}/top10_category")

    top_sessions = cat.top_sessions_per_category(cat.clicks_by_session(per_session, top), n_sessions).checkpoint()
    tag_task(top_sessions, task_id).write.mode("append").parquet(f"{out}/top10_category_session")

    tag_task(cat.top_session_details(actions, top_sessions), task_id).write.mode("append").parquet(
        f"{out}/session_detail")
    return tag_task(top, task_id)


def session_analysis_job(spark: SparkSession, root: str, task_id: int = 1, out: str | None = None) -> DataFrame:
    """Run the sessions job for a task (task 1 by default) and return its top-ten categories."""
    return run_session_analysis(spark, root, task_id, out or fresh_dir(spark, "session-job")).select(
        "task_id", "category_id", "click_count", "order_count", "pay_count", "rank")


def append_task_results(spark: SparkSession, root: str, task_ids: tuple[int, ...] = (1, 2),
                        out: str | None = None) -> DataFrame:
    """Append each task's top-ten categories, tagged with its id, to one results table.

    The table starts empty; each run only appends, so stored rows never change
    and a repeated run appends its rows again.
    """
    configure(spark)
    out = out or fresh_dir(spark, "task-results")
    task_table = tables.tasks(spark, root)
    raw, users = tables.raw_actions(spark, root), tables.users(spark, root)
    for task_id in task_ids:
        append(plan.task_top_categories(raw, users, load_task(task_table, task_id)), out)
    return spark.read.parquet(out).select(
        "task_id", "category_id", "click_count", "order_count", "pay_count", "rank")
