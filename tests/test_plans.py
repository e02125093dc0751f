"""Physical plans: filters reach the scan, no Python runs, typing stays in generated code."""

import pytest

from shopflow.operators import ads, funnel, ingest
from shopflow.plans import category_jobs, funnel_jobs, session_jobs
from shopflow.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_date_range_reaches_the_scan(spark, data_dir):
    plan = _plan(session_jobs.actions_in_date_range(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-05), LessThanOrEqual(date,2026-03-20)]" \
        in plan


def test_typing_runs_in_generated_code(spark, data_dir):
    df = session_jobs.actions_in_date_range(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    typing = [line.strip() for line in plan.splitlines() if "Generate inline" in line]
    assert typing and all(line.lstrip("+- ").startswith("*(") for line in typing)


def test_typing_with_rejects_runs_in_generated_code(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for rows in (ingest.typed_or_rejected(tables.raw_actions(spark, root)), ads.parsed_or_malformed(tables.ad_click_log(spark, root))):
        steps = [line.lstrip(" +-") for line in _plan(rows).splitlines() if line.lstrip(" +-").startswith(("*", "Project"))]
        assert len(steps) > 2 and all(line.startswith("*(1)") for line in steps)


def test_transitions_window_splits_sessions_into_time_chunks(spark, data_dir):
    actions = session_jobs.ingest_actions(spark, f"{data_dir}/sf0.001")
    plan = _plan(funnel.pair_within_chunks(actions))
    windows = [line for line in plan.splitlines() if "Window [lag(" in line]
    assert windows and all("_chunk" in line.split("windowspecdefinition(")[1].split(",")[1] for line in windows)


@pytest.mark.parametrize("report", [funnel_jobs.page_transitions, funnel_jobs.page_transition_counts,
                                    category_jobs.top_category_session_clicks], ids=lambda report: report.__name__)
def test_reports_of_several_steps_read_stored_rows(spark, data_dir, report):
    assert "user_visit_action" not in _plan(report(spark, f"{data_dir}/sf0.001"))
