"""DuckDB statements of what the regional-product reports in ``product_jobs`` return."""

from shopflow.plans.typed_actions_sql import TASK_PARAMETERS_CTE, TYPED_ACTIONS_CTE

_STATUS = ("CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT' "
           "AND (extend_info ->> '$.product_status') = '0' THEN 'Self' ELSE 'Third Party' END")

# Everything over the date range of task 9.
_PRODUCTS = TYPED_ACTIONS_CTE + "," + TASK_PARAMETERS_CTE + f""",
p AS (SELECT * FROM task_params WHERE task_id = 9),
clicks AS (
  SELECT a.city_id, a.click_product_id AS product_id FROM actions a, p
  WHERE (p.start_date IS NULL OR a.date >= p.start_date) AND (p.end_date IS NULL OR a.date <= p.end_date)
    AND a.click_product_id IS NOT NULL
),
with_cities AS (
  SELECT k.city_id, c.city_name, c.area, k.product_id FROM clicks k JOIN city_info c ON k.city_id = c.city_id
),
per_area AS (
  SELECT area, product_id, count(*) AS click_count,
         string_agg(DISTINCT CAST(city_id AS VARCHAR) || ':' || city_name, ',' ORDER BY CAST(city_id AS VARCHAR) || ':' || city_name) AS city_infos
  FROM with_cities GROUP BY area, product_id
),
with_info AS (
  SELECT a.area, a.product_id, a.click_count, a.city_infos, i.product_name, {_STATUS} AS product_status
  FROM per_area a JOIN product_info i ON a.product_id = i.product_id
),
top AS (
  SELECT area, 'D Level' AS area_level, product_id, city_infos, click_count, product_name, product_status
  FROM with_info QUALIFY row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) <= 3
)
"""

PRODUCT_CLICKS_SQL = _PRODUCTS + "SELECT * FROM clicks"

CLICKS_WITH_CITIES_SQL = _PRODUCTS + "SELECT * FROM with_cities"

AREA_PRODUCT_CLICKS_SQL = _PRODUCTS + "SELECT * FROM per_area"

PRODUCT_CITY_NAMES_SQL = _PRODUCTS + """
SELECT product_id, string_agg(DISTINCT city_name, ',' ORDER BY city_name) AS city_names
FROM with_cities GROUP BY product_id"""

AREA_PRODUCTS_WITH_INFO_SQL = _PRODUCTS + "SELECT * FROM with_info"

AREA_TOP_PRODUCTS_SQL = _PRODUCTS + "SELECT * FROM top"

AREA_TOP_PRODUCTS_JOB_SQL = TYPED_ACTIONS_CTE + "," + TASK_PARAMETERS_CTE + f""",
product_tasks AS (SELECT * FROM task_params WHERE task_type = 'product'),
clicks AS (
  SELECT t.task_id, a.city_id, a.click_product_id AS product_id FROM actions a JOIN product_tasks t
    ON (t.start_date IS NULL OR a.date >= t.start_date) AND (t.end_date IS NULL OR a.date <= t.end_date)
  WHERE a.click_product_id IS NOT NULL
),
per_area AS (
  SELECT k.task_id, c.area, k.product_id, count(*) AS click_count,
         string_agg(DISTINCT CAST(c.city_id AS VARCHAR) || ':' || c.city_name, ','
                    ORDER BY CAST(c.city_id AS VARCHAR) || ':' || c.city_name) AS city_infos
  FROM clicks k JOIN city_info c ON k.city_id = c.city_id GROUP BY k.task_id, c.area, k.product_id
)
SELECT a.task_id, a.area, 'D Level' AS area_level, a.product_id, a.city_infos, a.click_count, i.product_name,
       {_STATUS} AS product_status
FROM per_area a JOIN product_info i ON a.product_id = i.product_id
QUALIFY row_number() OVER (PARTITION BY a.task_id, a.area ORDER BY a.click_count DESC, a.product_id) <= 3"""

RELATED_PRODUCTS_SQL = TYPED_ACTIONS_CTE + """,
clicked AS (SELECT DISTINCT session_id, click_product_id AS p FROM actions WHERE click_product_id IS NOT NULL),
pairs AS (
  SELECT a.p AS product_id, b.p AS related_product_id, count(*) AS session_count
  FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY session_count DESC, related_product_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10"""
