from shopflow.operators import funnel
from shopflow.operators.ingest import ingest_actions
from tests.rows import actions_df, raw_action


def _views(spark, sessions):
    rows = []
    for sid, pages in sessions.items():
        for i, page in enumerate(pages):
            rows.append(raw_action(session_id=sid, page_id=page, action_time=f"2026-03-01 10:00:{i:02d}"))
    return ingest_actions(actions_df(spark, rows))


def test_transitions_count_actions_minus_sessions(spark):
    actions = _views(spark, {"a": [1, 2, 3], "b": [1, 1], "c": [5]})
    pairs = sorted((r["session_id"], r["from_page"], r["to_page"])
                   for r in funnel.page_transitions(actions).collect())
    assert pairs == [("a", 1, 2), ("a", 2, 3), ("b", 1, 1)]


def test_ties_in_time_order_by_page(spark):
    rows = [raw_action(session_id="a", page_id=p, action_time="2026-03-01 10:00:00") for p in (3, 1, 2)]
    pairs = [(r["from_page"], r["to_page"]) for r in funnel.page_transitions(ingest_actions(actions_df(spark, rows)))
             .orderBy("from_page").collect()]
    assert pairs == [(1, 2), (2, 3)]


def test_rates_may_exceed_one_and_zero_divisor_gives_zero(spark):
    actions = _views(spark, {"a": [1, 2, 3], "b": [2, 3], "c": [2, 3], "d": [9, 9]})
    rates = {r["step"]: (r["pv"], r["convert_rate"]) for r in funnel.page_convert_rates(actions, [1, 2, 3, 4, 5])
             .collect()}
    assert rates == {1: (1, 1.0), 2: (3, 3.0), 3: (0, 0.0), 4: (0, 0.0)}


def test_repeated_pair_in_flow_is_counted_per_step(spark):
    actions = _views(spark, {"a": [1, 2, 1, 2]})
    rates = funnel.page_convert_rates(actions, [1, 2, 1, 2]).orderBy("step").collect()
    assert [(r["from_page"], r["to_page"], r["pv"]) for r in rates] == [(1, 2, 2), (2, 1, 1), (1, 2, 2)]


def test_transition_shares_sum_to_one(spark):
    actions = _views(spark, {"a": [1, 2, 1, 3], "b": [1, 2]})
    matrix = funnel.page_transition_counts(funnel.page_transitions(actions)).collect()
    by_source = {}
    for r in matrix:
        by_source[r["from_page"]] = by_source.get(r["from_page"], 0) + r["share"]
    assert all(abs(v - 1.0) < 1e-12 for v in by_source.values())


def test_report_text(spark):
    rates = spark.createDataFrame([(6, 2, 2, 3, 3, 1.02), (6, 1, 1, 2, 1, 0.5), (7, 1, 3, 4, 0, 0.0)],
                                  "task_id long, step int, from_page long, to_page long, pv long, convert_rate double")
    got = {r["task_id"]: r["convert_rate"] for r in funnel.funnel_report(rates).collect()}
    assert got == {6: "1_2=0.5|2_3=1.02", 7: "3_4=0.0"}


def test_chunked_sessions_pair_across_chunk_borders(spark):
    rows = []
    for sid, times in {"a": [0, 1, 1, 5, 9, 30, 31], "b": [2, 2, 40], "c": [7]}.items():
        for i, t in enumerate(times):
            rows.append(raw_action(session_id=sid, page_id=(i * 3) % 4, action_time=f"2026-03-01 10:00:{t:02d}"))
    actions = ingest_actions(actions_df(spark, rows))

    def pairs(chunk):
        return sorted(tuple(r) for r in funnel.page_transitions(actions, chunk_seconds=chunk).collect())

    whole = pairs(10 ** 9)
    assert len(whole) == len(rows) - 3
    assert pairs(1) == whole and pairs(3) == whole and pairs(10) == whole
