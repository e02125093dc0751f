import datetime as dt

from shopflow.operators import categories, visitors
from shopflow.operators.ingest import ingest_actions
from tests.rows import actions_df, raw_action


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _actions(spark, *rows):
    return ingest_actions(actions_df(spark, [raw_action(**row) for row in rows]))


def _at(second):
    return f"2026-03-01 10:00:{second:02d}"


def test_traffic_counts_visitors_once_in_totals(spark):
    cities = spark.createDataFrame([(1, "Hollin", "North"), (2, "Lisk", "South")], "city_id int, city_name string, area string")
    actions = _actions(spark, {"city_id": 1}, {"city_id": 2, "pay_category_ids": "4"}, {"city_id": 9, "session_id": "s2", "user_id": None})
    day = dt.date(2026, 3, 1)
    expected = [("North", 1, 1, 1, 0), ("South", 1, 1, 1, 1), (None, 3, 2, 1, 1)]
    got = _rows(visitors.traffic_report(actions, cities))
    assert got == sorted([(date, *row) for date in (day, None) for row in expected], key=str)
    assert _rows(visitors.traffic_report(actions.limit(0), cities)) == []


def test_search_terms_ignore_case_composition_and_outer_spaces(spark):
    actions = _actions(
        spark, {"search_keyword": " Caf\u00e9 ", "action_time": _at(1)}, {"search_keyword": "cafe\u0301", "action_time": _at(5)},
        {"click_category_id": 1, "action_time": _at(3)}, {"search_keyword": "cafe", "action_time": _at(3)},
        {"search_keyword": "  "}, {"search_keyword": "CAF\u00c9", "session_id": "s2"})
    assert _rows(visitors.search_keyword_report(actions)) == [("cafe", 1, 1, 0), ("caf\u00e9", 3, 2, 1)]


def test_retention_counts_days_since_the_first(spark):
    actions = _actions(spark, *[{"user_id": user, "action_time": f"2026-03-0{day} 1:00:00"} for user, day in
                                ((1, 1), (1, 1), (1, 3), (2, 1), (3, 2), (None, 1))])
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert _rows(visitors.user_retention(actions)) == [(first, 0, 2, 1.0), (first, 2, 1, 0.5), (second, 0, 1, 1.0)]


def test_purchase_steps_must_follow_each_other(spark):
    actions = _actions(
        spark,
        {"pay_category_ids": "1", "action_time": _at(0)}, {"click_category_id": 1, "action_time": _at(1)},
        {"order_category_ids": "1,1,2", "action_time": _at(2)}, {"pay_category_ids": "1", "action_time": _at(3)},
        {"session_id": "s2", "click_category_id": 1, "order_category_ids": "1"},  # ordered at the same time, not later
        {"session_id": "s3", "click_category_id": 2, "action_time": _at(1)}, {"session_id": "s3", "order_category_ids": "2", "action_time": _at(4)},
        {"session_id": "s3", "pay_category_ids": "2", "action_time": _at(4)}, {"session_id": "s4", "order_category_ids": "3"})
    assert _rows(categories.category_purchase_funnel(actions)) == [(1, 2, 1, 1), (2, 1, 1, 0)]
