import datetime as dt

from shopflow.operators.ingest import ingest_actions, quarantine_actions
from tests.rows import actions_df, raw_action


def test_valid_rows_are_typed(spark):
    rows = [
        raw_action(action_time="2026-03-01 7:05:09", search_keyword="", order_category_ids=" 7, 7,,",
                   pay_category_ids=",3", pay_product_ids=""),
        raw_action(session_id="s2", date="2026-03-02", action_time="2026-03-01 23:59:59",
                   search_keyword="  Mixed Case ", order_product_ids="+4,-5"),
    ]
    out = {r["session_id"]: r for r in ingest_actions(actions_df(spark, rows)).collect()}
    first = out["s1"]
    assert first["action_time"] == dt.datetime(2026, 3, 1, 7, 5, 9)
    assert first["search_keyword"] is None
    assert first["order_category_ids"] == [7, 7]
    assert first["pay_category_ids"] == [3]
    assert first["pay_product_ids"] is None
    second = out["s2"]
    assert second["date"] == dt.date(2026, 3, 2)
    assert second["search_keyword"] == "  Mixed Case "
    assert second["order_product_ids"] == [4, -5]


def test_rejects_carry_the_first_failing_check(spark):
    # Made-up raw rows, one per way a field can fail to type.
    rows = [
        raw_action(session_id=None, date="bad"),
        raw_action(session_id="d1", date="2026/03/05"),
        raw_action(session_id="d2", date="2026-02-30"),
        raw_action(session_id="d3", date=""),
        raw_action(session_id="d4", date="null"),
        raw_action(session_id="t1", action_time="2026-03-05 24:10:00"),
        raw_action(session_id="t2", action_time="2026-02-30 10:00:00"),
        raw_action(session_id="t3", action_time="2026-03-05T07:05:09Z"),
        raw_action(session_id="t4", action_time="2026-03-05 007:05:09"),
        raw_action(session_id="t5", action_time=None),
        raw_action(session_id="t6", action_time="2026-03-05 07:05:60"),
        raw_action(session_id="l1", order_category_ids="179,6,x"),
        raw_action(session_id="l2", pay_product_ids="99999999999999999999"),
        raw_action(session_id="ok"),
    ]
    raw = actions_df(spark, rows)
    reasons = {r["session_id"]: r["reason"] for r in quarantine_actions(raw).collect()}
    assert reasons == {
        None: "session_id", "d1": "date", "d2": "date", "d3": "date", "d4": "date",
        "t1": "action_time", "t2": "action_time", "t3": "action_time", "t4": "action_time",
        "t5": "action_time", "t6": "action_time", "l1": "id_list", "l2": "id_list",
    }
    assert [r["session_id"] for r in ingest_actions(raw).collect()] == ["ok"]


def test_every_row_lands_on_exactly_one_side(spark, data_dir):
    from shopflow.sources.tables import raw_actions

    raw = raw_actions(spark, f"{data_dir}/sf0.001")
    assert ingest_actions(raw).count() + quarantine_actions(raw).count() == raw.count()


def test_repeated_rows_stay_repeated(spark):
    raw = actions_df(spark, [raw_action(), raw_action()])
    assert ingest_actions(raw).count() == 2
