"""Declared schemas of the input tables and of the typed action log.

Inputs are read with these schemas rather than inferred ones, so a file that
drifts fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_ACTIONS = _struct(
    ("date", _S),
    ("user_id", _L),
    ("session_id", _S),
    ("page_id", _L),
    ("action_time", _S),
    ("search_keyword", _S),
    ("click_category_id", _L),
    ("click_product_id", _L),
    ("order_category_ids", _S),
    ("order_product_ids", _S),
    ("pay_category_ids", _S),
    ("pay_product_ids", _S),
    ("city_id", _L),
)

ID_LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

ACTIONS = _struct(
    ("date", T.DateType()),
    ("user_id", _L),
    ("session_id", _S),
    ("page_id", _L),
    ("action_time", T.TimestampType()),
    ("search_keyword", _S),
    ("click_category_id", _L),
    ("click_product_id", _L),
    ("order_category_ids", T.ArrayType(_L)),
    ("order_product_ids", T.ArrayType(_L)),
    ("pay_category_ids", T.ArrayType(_L)),
    ("pay_product_ids", T.ArrayType(_L)),
    ("city_id", _L),
)

USERS = _struct(
    ("user_id", _L),
    ("username", _S),
    ("name", _S),
    ("age", _I),
    ("professional", _S),
    ("city", _S),
    ("sex", _S),
)

PRODUCTS = _struct(("product_id", _L), ("product_name", _S), ("extend_info", _S))

CITIES = _struct(("city_id", _I), ("city_name", _S), ("area", _S))

TASKS = _struct(
    ("task_id", _L),
    ("task_name", _S),
    ("create_time", _S),
    ("start_time", _S),
    ("finish_time", _S),
    ("task_type", _S),
    ("task_status", _S),
    ("task_param", _S),
)

AD_CLICK_LOG = _struct(
    ("log_offset", _L),
    ("topic_partition", _I),
    ("arrival_time", T.TimestampType()),
    ("value", _S),
)

AD_CLICKS = _struct(
    ("log_offset", _L),
    ("arrival_time", T.TimestampType()),
    ("ts", T.TimestampType()),
    ("date", T.DateType()),
    ("province", _S),
    ("city", _S),
    ("user_id", _L),
    ("ad_id", _L),
)

TABLES = {
    "user_visit_action": RAW_ACTIONS,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "city_info": CITIES,
    "analysis_task": TASKS,
    "ad_click_log": AD_CLICK_LOG,
}
