"""Builders of small raw tables for the tests."""

from shopflow.schemas import AD_CLICK_LOG, RAW_ACTIONS, USERS


def raw_action(date="2026-03-01", user_id=1, session_id="s1", page_id=1, action_time="2026-03-01 10:00:00",
               search_keyword=None, click_category_id=None, click_product_id=None, order_category_ids=None,
               order_product_ids=None, pay_category_ids=None, pay_product_ids=None, city_id=1):
    return (date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
            order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, RAW_ACTIONS)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USERS)


def log_df(spark, rows):
    import datetime as dt

    fixed = [(o, p, a if isinstance(a, dt.datetime) else dt.datetime.fromisoformat(a), v) for o, p, a, v in rows]
    return spark.createDataFrame(fixed, AD_CLICK_LOG)
