"""DuckDB SQL that types the action log, shared by the check statements.

These statements state, in plain SQL over the raw tables, what the Spark jobs
return; the tests run both and compare.  ``TYPED_ACTIONS_CTE`` defines
``checked`` (raw rows with the first failing check in ``reason``) and
``actions`` (the typed valid rows).
"""

_LIST = "list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: x <> '')"
_LIST_OK = ("coalesce(list_bool_and(list_transform({t}, lambda x: regexp_full_match(x, '[+-]?[0-9]+') "
            "AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true)")
_IDS = "CASE WHEN len({t}) > 0 THEN list_transform({t}, lambda x: CAST(x AS BIGINT)) END"

TYPED_ACTIONS_CTE = f"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS _day,
    CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS _time,
    {_LIST.format(c='order_category_ids')} AS _oc,
    {_LIST.format(c='order_product_ids')} AS _op,
    {_LIST.format(c='pay_category_ids')} AS _pc,
    {_LIST.format(c='pay_product_ids')} AS _pp
  FROM user_visit_action
),
checked AS (
  SELECT *,
    CASE WHEN session_id IS NULL THEN 'session_id'
         WHEN _day IS NULL THEN 'date'
         WHEN _time IS NULL THEN 'action_time'
         WHEN NOT ({_LIST_OK.format(t='_oc')} AND {_LIST_OK.format(t='_op')}
                   AND {_LIST_OK.format(t='_pc')} AND {_LIST_OK.format(t='_pp')}) THEN 'id_list'
    END AS reason
  FROM parsed
),
actions AS (
  SELECT _day AS date, user_id, session_id, page_id, _time AS action_time,
    nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
    {_IDS.format(t='_oc')} AS order_category_ids,
    {_IDS.format(t='_op')} AS order_product_ids,
    {_IDS.format(t='_pc')} AS pay_category_ids,
    {_IDS.format(t='_pp')} AS pay_product_ids,
    city_id
  FROM checked WHERE reason IS NULL
)
"""

# One summary row per session of ``actions`` (append after a CTE list that
# defines ``actions``).
SESSIONS_OF_ACTIONS = """
sessions AS (
  SELECT session_id, min(user_id) AS user_id,
    coalesce(list_sort(array_agg(DISTINCT search_keyword) FILTER (WHERE search_keyword IS NOT NULL)), []) AS search_keywords,
    coalesce(list_sort(array_agg(DISTINCT click_category_id) FILTER (WHERE click_category_id IS NOT NULL)), []) AS click_category_ids,
    min(action_time) AS start_time,
    CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length
  FROM actions GROUP BY session_id
)
"""

USERS_OF_SESSIONS = """
with_users AS (
  SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.visit_length,
         s.step_length, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
)
"""

# Typed task parameters: first element of each JSON array, empty text as null.
TASK_PARAMETERS_CTE = """
task_json AS (
  SELECT task_id, task_type,
    CASE WHEN json_valid(task_param) AND json_type(task_param) = 'OBJECT' THEN task_param END AS j
  FROM analysis_task
),
task_text AS (
  SELECT task_id, task_type,
    nullif(j ->> '$.startDate[0]', '') AS start_date_t,
    nullif(j ->> '$.endDate[0]', '') AS end_date_t,
    nullif(j ->> '$.startAge[0]', '') AS start_age_t,
    nullif(j ->> '$.endAge[0]', '') AS end_age_t,
    nullif(j ->> '$.professionals[0]', '') AS professionals,
    nullif(j ->> '$.cities[0]', '') AS cities,
    nullif(j ->> '$.sex[0]', '') AS sex,
    nullif(j ->> '$.keywords[0]', '') AS keywords,
    nullif(j ->> '$.categoryIds[0]', '') AS category_ids,
    nullif(j ->> '$.targetPageFlow[0]', '') AS target_page_flow
  FROM task_json
),
task_params AS (
  SELECT task_id, task_type,
    CASE WHEN regexp_full_match(start_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(start_date_t, '%Y-%m-%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(end_date_t, '%Y-%m-%d') AS DATE) END AS end_date,
    CASE WHEN regexp_full_match(start_age_t, '[+-]?[0-9]+') THEN TRY_CAST(start_age_t AS INTEGER) END AS start_age,
    CASE WHEN regexp_full_match(end_age_t, '[+-]?[0-9]+') THEN TRY_CAST(end_age_t AS INTEGER) END AS end_age,
    professionals, cities, sex, keywords, category_ids, target_page_flow
  FROM task_text
)
"""


def half_up_sql(n: str, d: str) -> str:
    """DuckDB text of ``n/d`` rounded half up to two places from the counts; 0.0 when d is 0."""
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE floor((200 * ({n}) + ({d})) / (2 * ({d}))) / 100.0 END)"
