"""Rows tagged with stored tasks, exact sample quotas, and typing with two outputs."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from shopflow.operators import ads, ingest
from shopflow.operators.sessions import sample_quotas
from shopflow.operators.tasks import TaskParameters
from shopflow.plans.all_tasks import tag_with_tasks, top_categories_by_task
from shopflow.schemas import TABLES
from shopflow.sinks.storage import store_accepted
from tests.rows import actions_df, log_df, raw_action

RANGES = "task_id long, start_date date, end_date date"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _brute_force(days, ranges):
    return sorted((task, day) for day in days if day for task, start, end in ranges
                  if (start is None or day >= start) and (end is None or day <= end))


def test_rows_meet_the_tasks_of_their_dates(spark):
    source = random.Random(6)
    day = lambda: dt.date(2025, 12, 1) + dt.timedelta(days=source.randrange(200))
    ranges = [(i, source.choice([None, day()]), source.choice([None, day()])) for i in range(80)]
    ranges += [(80, dt.date(1, 1, 1), dt.date(9999, 12, 30)), (81, day(), dt.date(1999, 1, 1)), (82, None, None)]
    days = [day() for _ in range(60)] + [None, dt.date(1950, 1, 1), dt.date(2300, 1, 1)]
    rows = spark.createDataFrame([(d,) for d in days], "date date")
    for chosen in (ranges, ranges[-1:], []):
        found = tag_with_tasks(rows, spark.createDataFrame(chosen, RANGES)).select("task_id", "date").collect()
        assert sorted(map(tuple, found)) == _brute_force(days, chosen)


def test_many_tasks_need_no_nested_loop(spark):
    start = dt.date(2026, 1, 1)
    ranges = spark.range(10_000).select(F.col("id").alias("task_id"), F.date_add(F.lit(start), (F.col("id") % 50).cast("int")).alias("start_date"),
                                        F.date_add(F.lit(start), (F.col("id") % 70).cast("int")).alias("end_date"))
    rows = spark.range(20).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"), "id")
    tagged = tag_with_tasks(rows, ranges)
    assert "NestedLoop" not in _plan(tagged) and "Cartesian" not in _plan(tagged)
    assert tagged.count() == rows.join(ranges, F.col("date").between(F.col("start_date"), F.col("end_date"))).count()


def test_quotas_compare_remainders_exactly(spark):
    # neighbouring Fibonacci numbers: the two largest shares differ by less than 1e-18
    f = [1, 1]
    while len(f) < 46:
        f.append(f[-1] + f[-2])
    days = sorted([(f[44], f[43]), (f[43], f[42])], key=lambda x: Fraction(x[1], x[0]))
    rows = [(dt.date(2026, 3, d), hour, n) for d, (total, most) in enumerate(days, 1) for hour, n in enumerate((most, total - most))]
    strata = spark.createDataFrame(rows, "date date, hour int, session_count long")
    quotas = {(r["date"].day, r["hour"]): r["quota"] for r in sample_quotas(strata, 1).collect()}
    assert quotas == {(1, 0): 0, (1, 1): 0, (2, 0): 1, (2, 1): 0}


def test_odd_numbers_in_stored_lists():
    # made-up lists with tokens that only look like numbers
    params = TaskParameters(task_id=1, category_ids="+-5, ²,7 ,-3,99999999999999999999,+4,٣", target_page_flow="1,+-2")
    assert params.category_id_list() == [7, -3, 4] and params.page_flow() is None
    assert TaskParameters(task_id=1, target_page_flow="1, +2").page_flow() == [1, 2]


def test_one_pass_types_and_rejects(spark, scratch):
    # made-up rows, some of them malformed
    raw = actions_df(spark, [raw_action(order_category_ids="1, 2,", search_keyword=""), raw_action(date="2026/03/01"), raw_action(session_id=None),
                             raw_action(pay_product_ids="x", search_keyword="a"), raw_action(action_time="2026-03-01 9:00:00", user_id=None)])
    log = log_df(spark, [(1, 0, "2026-03-01 10:00:00", "1772359200000 P C 1 2"), (2, 0, "2026-03-01 10:00:00", None), (3, 1, "2026-03-01 10:00:00", "1 P C 1 2")])
    for name, source, both, typed, rejected in (
        ("actions", raw, ingest.typed_or_rejected, ingest.ingest_actions, ingest.quarantine_actions),
        ("clicks", log, ads.parsed_or_malformed, ads.parse_ad_clicks, ads.malformed_ad_clicks),
    ):
        source.write.parquet(f"{scratch}/{name}")
        source = spark.read.schema(source.schema).parquet(f"{scratch}/{name}")
        assert _plan(both(source)).count("FileScan parquet") == 1
        accepted = store_accepted(both(source), name, f"{scratch}/{name}-rejects")
        for found, expected in ((accepted, typed(source)), (spark.read.parquet(f"{scratch}/{name}-rejects"), rejected(source))):
            assert found.columns == expected.columns and [t for _, t in found.dtypes] == [t for _, t in expected.dtypes]
            assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_category_counts_are_shuffled_once_for_all_tasks(spark):
    tables = [spark.createDataFrame([], TABLES[name]) for name in ("user_visit_action", "user_info", "analysis_task")]
    plan = top_categories_by_task(*tables)._jdf.queryExecution().analyzed().toString()
    # only session summaries are copied to the months of the tasks
    assert plan.count("_month#") and plan.count("explode(sequence(") == 1
