"""Page-flow reports over a warehouse root, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import configure, fresh_dir
from shopflow.operators import funnel, ingest
from shopflow.operators.tasks import load_task
from shopflow.plans.all_tasks import page_rates_by_task
from shopflow.sinks.versioned import append
from shopflow.sources import tables


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_actions(tables.raw_actions(configure(spark), root))


def _flow(spark: SparkSession, root: str, task_id: int) -> list[int]:
    flow = load_task(tables.tasks(configure(spark), root), task_id).page_flow()
    if flow is None:
        raise ValueError(f"task {task_id} has no usable target page flow")
    return flow


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every page view paired with the view before it in its session."""
    return funnel.page_transitions(_actions(spark, root))


def page_split_counts(spark: SparkSession, root: str, task_id: int = 6) -> DataFrame:
    """Transitions matching each hop of a task's flow (task 6 by default), over all dates."""
    return funnel.page_split_counts(funnel.page_transitions(_actions(spark, root)), _flow(spark, root, task_id))


def start_page_views(spark: SparkSession, root: str, task_id: int = 6) -> DataFrame:
    """Views of the first page of a task's flow, over all dates."""
    return funnel.start_page_views(_actions(spark, root), _flow(spark, root, task_id))


def page_convert_rates(spark: SparkSession, root: str, task_id: int = 6) -> DataFrame:
    """Conversion rate of each hop of a task's flow, over all dates."""
    return funnel.page_convert_rates(_actions(spark, root), _flow(spark, root, task_id))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """The page-to-page transition matrix with shares."""
    return funnel.page_transition_counts(funnel.page_transitions(_actions(spark, root)))


def page_funnel_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hop rates of every stored page task within its date range.

    Also writes each task's folded report text (page_split_convert_rate)
    under ``out``.  The rates feed both outputs, so they are checkpointed
    once.
    """
    configure(spark)
    rates = page_rates_by_task(tables.raw_actions(spark, root), tables.tasks(spark, root)).checkpoint()
    out = out or fresh_dir(spark, "page-funnel")
    append(funnel.funnel_report(rates), f"{out}/page_split_convert_rate")
    return rates


def funnel_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each page task's hop rates folded into its one-line report, written and read back."""
    configure(spark)
    rates = page_rates_by_task(tables.raw_actions(spark, root), tables.tasks(spark, root))
    out = out or fresh_dir(spark, "page-split-convert-rate")
    append(funnel.funnel_report(rates), out)
    return spark.read.parquet(out)
