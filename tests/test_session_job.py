"""The sessions job's side tables against the same outputs built operator by operator."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import categories as cat
from shopflow.operators import ingest
from shopflow.operators import sessions as ses
from shopflow.operators.tasks import load_task
from shopflow.plans import session_analysis
from shopflow.plans import sessions as plan
from shopflow.plans.session_analysis import run_session_analysis
from shopflow.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_side_tables_match_the_operators(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = scratch
    first = _rows(run_session_analysis(spark, root, 1, out))
    params = load_task(tables.tasks(spark, root), 1)
    actions = plan.actions_for_task(tables.raw_actions(spark, root), params)
    kept = plan.kept_sessions(actions, tables.users(spark, root), params)
    details = plan.session_details(actions, kept)
    top = cat.top_categories(cat.category_stats(details), 10)
    top_sessions = cat.top_sessions_per_category(cat.top_category_session_clicks(details, top), 10)

    def stored(name):
        return spark.read.parquet(f"{out}/{name}").drop("task_id")

    assert _rows(stored("top10_category")) == _rows(top)
    assert _rows(stored("top10_category_session")) == _rows(top_sessions)
    assert _rows(stored("session_detail")) == _rows(cat.top_session_details(details, top_sessions))
    assert _rows(stored("session_aggr_stat")) == _rows(ses.session_aggr_stat(kept))
    sample = stored("session_random_extract")
    assert sample.count() == sample.select("session_id").distinct().count() > 0
    assert sample.join(kept, "session_id", "left_anti").count() == 0
    assert stored("action_rejects").where(F.col("reason").isNull()).count() == 0

    # a second run over other data appends its own results only
    other = run_session_analysis(spark, f"{data_dir}/sf0.001", 1, out)
    alone = run_session_analysis(spark, f"{data_dir}/sf0.001", 1, f"{scratch}-alone")
    assert _rows(other) == _rows(alone) != first
    assert stored("top10_category_session").count() == top_sessions.count() + spark.read.parquet(
        f"{scratch}-alone/top10_category_session").count()


def test_date_range_does_not_parse_the_log_again(spark, data_dir, scratch, monkeypatch):
    class Stored(Exception):
        pass

    def stop(rows, *_, **__):
        raise Stored(rows)

    monkeypatch.setattr(session_analysis, "store_accepted", stop)
    root = f"{data_dir}/sf0.001"
    with pytest.raises(Stored) as stored:
        run_session_analysis(spark, root, 1, scratch)
    typed = ingest.typed_or_rejected(tables.raw_actions(spark, root))
    patterns = [df._jdf.queryExecution().executedPlan().toString().count("RLIKE") for df in (stored.value.args[0], typed)]
    assert patterns[0] == patterns[1] > 0
