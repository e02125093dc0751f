import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions.rounding import half_up_ratio
from shopflow.operators import sessions as ses
from shopflow.operators.ingest import ingest_actions
from shopflow.operators.labels import STEP_BANDS, VISIT_BANDS
from shopflow.sources import tables
from tests.rows import actions_df, raw_action


def _session(spark, sid, seconds, steps):
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = []
    for i in range(steps):
        t = base + dt.timedelta(seconds=seconds if i == steps - 1 and steps > 1 else 0)
        rows.append(raw_action(session_id=sid, action_time=t.strftime("%Y-%m-%d %H:%M:%S")))
    return rows


def test_summary_of_one_session(spark):
    rows = [
        raw_action(user_id=9, action_time="2026-03-01 10:00:00", search_keyword="b"),
        raw_action(user_id=3, action_time="2026-03-01 10:00:07", search_keyword="B"),
        raw_action(user_id=None, action_time="2026-03-02 0:00:01", search_keyword="b", click_category_id=5),
        raw_action(user_id=3, action_time="2026-03-01 10:00:00", click_category_id=2),
    ]
    out = ses.session_summary(ingest_actions(actions_df(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert r["user_id"] == 3
    assert r["search_keywords"] == ["B", "b"]
    assert r["click_category_ids"] == [2, 5]
    assert r["start_time"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert r["visit_length"] == 14 * 3600 + 1
    assert r["step_length"] == 4


def test_empty_arrays_not_null(spark):
    out = ses.session_summary(ingest_actions(actions_df(spark, [raw_action()]))).first()
    assert out["search_keywords"] == [] and out["click_category_ids"] == []


@pytest.mark.parametrize("seconds,label", [(0, "1s_3s"), (3, "1s_3s"), (4, "4s_6s"), (30, "10s_30s"),
                                           (31, "30s_60s"), (60, "30s_60s"), (61, "1m_3m"), (180, "1m_3m"),
                                           (181, "3m_10m"), (600, "3m_10m"), (601, "10m_30m"),
                                           (1800, "10m_30m"), (1801, "30m")])
def test_visit_band_edges(spark, seconds, label):
    df = spark.createDataFrame([("s", seconds, 1)], "session_id string, visit_length long, step_length long")
    assert ses.session_length_labels(df).first()["visit_label"] == label


@pytest.mark.parametrize("steps,label", [(1, "1_3"), (3, "1_3"), (4, "4_6"), (9, "7_9"), (10, "10_30"),
                                         (30, "10_30"), (31, "30_60"), (60, "30_60"), (61, "60")])
def test_step_band_edges(spark, steps, label):
    df = spark.createDataFrame([("s", 0, steps)], "session_id string, visit_length long, step_length long")
    assert ses.session_length_labels(df).first()["step_label"] == label


def test_histograms_keep_empty_bands_and_sum_to_sessions(spark):
    df = spark.createDataFrame([("a", 2, 1), ("b", 5, 5), ("c", 5, 5), ("d", 6, 4)],
                               "session_id string, visit_length long, step_length long").repartition(2)
    visit = {r["bucket"]: r["session_count"] for r in ses.visit_length_histogram(df).collect()}
    assert list(visit) == [b for b, _, _ in VISIT_BANDS] or set(visit) == {b for b, _, _ in VISIT_BANDS}
    assert visit["1s_3s"] == 1 and visit["4s_6s"] == 3 and sum(visit.values()) == 4
    step = {r["bucket"]: r["session_count"] for r in ses.step_length_histogram(df).collect()}
    assert set(step) == {b for b, _, _ in STEP_BANDS} and step["4_6"] == 3 and sum(step.values()) == 4


def test_half_up_is_exact_on_ties(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (0, 0), (5, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.15, 0.33, 0.67, 0.0, 0.0, 0.13]


def test_aggr_stat_of_no_sessions_is_zero(spark):
    df = spark.createDataFrame([], "session_id string, visit_length long, step_length long")
    row = ses.session_aggr_stat(df).first()
    assert row["session_count"] == 0
    assert all(row[c] == 0.0 for c in ses.ratio_columns())


def _sessions_for_sampling(spark):
    # Made-up sessions over three days with uneven hours.
    rows = []
    for day in (1, 2, 3):
        for hour, count in ((1, 5), (2, 1), (3, 13 * day)):
            for i in range(count):
                rows.append((f"s-{day}-{hour}-{i}", dt.datetime(2026, 3, day, hour, i % 60), [], []))
    return spark.createDataFrame(rows, "session_id string, start_time timestamp, search_keywords array<string>, "
                                       "click_category_ids array<bigint>")


def _brute_force_quotas(counts, n):
    days = sorted({d for d, _ in counts})
    totals = {d: sum(c for (dd, _), c in counts.items() if dd == d) for d in days}
    raw = {k: n * c / (len(days) * totals[k[0]]) for k, c in counts.items()}
    floors = {k: int(v) for k, v in raw.items()}
    short = n - sum(floors.values())
    order = sorted(raw, key=lambda k: (-(raw[k] - floors[k]), k))
    for k in order[:short]:
        floors[k] += 1
    return {k: min(v, counts[k]) for k, v in floors.items()}


def test_sample_quotas_and_repeatability(spark):
    sessions = _sessions_for_sampling(spark)
    counts = {(r["date"], r["hour"]): r["session_count"] for r in ses.sessions_per_hour(sessions).collect()}
    expected = _brute_force_quotas(counts, 10)
    first = ses.sample_sessions(sessions, 10, seed=7).collect()
    again = ses.sample_sessions(sessions.repartition(5), 10, seed=7).collect()
    assert sorted(r["session_id"] for r in first) == sorted(r["session_id"] for r in again)
    got = {}
    for r in first:
        key = (r["start_time"].date(), r["start_time"].hour)
        got[key] = got.get(key, 0) + 1
    assert {k: v for k, v in expected.items() if v} == got
    assert len({r["session_id"] for r in first}) == len(first)


def test_sample_quotas_on_the_tables(spark, data_dir):
    from shopflow.plans import session_jobs

    sessions = session_jobs.session_summary(spark, f"{data_dir}/sf0.01")
    counts = {(r["date"], r["hour"]): r["session_count"] for r in ses.sessions_per_hour(sessions).collect()}
    expected = {k: v for k, v in _brute_force_quotas(counts, 100).items() if v}
    sample = ses.sample_sessions(sessions, 100, seed=42).collect()
    got = {}
    for r in sample:
        key = (r["start_time"].date(), r["start_time"].hour)
        got[key] = got.get(key, 0) + 1
    assert got == expected
    assert len({r["session_id"] for r in sample}) == len(sample) == sum(expected.values())


def test_label_bands_first_match_and_default(spark):
    from shopflow.operators.labels import label_bands

    grades = spark.createDataFrame([(85,), (90,), (60,), (73,), (12,)], "grade int")
    bands = [("A", 90, None), ("B", 80, None), ("C", 70, None), ("D", 60, None)]
    got = [r["level"] for r in label_bands(grades, "grade", bands, "level", default="E").collect()]
    assert got == ["B", "A", "D", "C", "E"]


def test_samples_by_group_equal_single_samples(spark, data_dir):
    actions = ingest_actions(tables.raw_actions(spark, f"{data_dir}/sf0.001"))
    sessions = ses.session_summary(actions)
    both = sessions.select(F.lit(1).alias("task_id"), "*").union(sessions.where("step_length > 5").select(F.lit(2), "*"))
    found = ses.sample_sessions(both, 100, 3, keys=("task_id",))
    for task, own in ((1, sessions), (2, sessions.where("step_length > 5"))):
        single = {row["session_id"] for row in ses.sample_sessions(own, 100, 3).collect()}
        assert {row["session_id"] for row in found.where(F.col("task_id") == task).collect()} == single
