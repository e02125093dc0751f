"""DuckDB statements of what the session reports in ``session_jobs`` return.

Each constant states over the raw tables what the same-named report returns.
"""

from shopflow.operators.labels import STEP_BANDS, VISIT_BANDS
from shopflow.plans.typed_actions_sql import (
    SESSIONS_OF_ACTIONS,
    TASK_PARAMETERS_CTE,
    TYPED_ACTIONS_CTE,
    USERS_OF_SESSIONS,
    half_up_sql,
)

RAW_COLUMNS = ("date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, "
               "click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id")


def _band_sql(column: str, low, high) -> str:
    parts = []
    if low is not None:
        parts.append(f"{column} >= {low}")
    if high is not None:
        parts.append(f"{column} <= {high}")
    return " AND ".join(parts) or "true"


def _label_sql(column: str, bands) -> str:
    whens = " ".join(f"WHEN {_band_sql(column, lo, hi)} THEN '{label}'" for label, lo, hi in bands)
    return f"CASE {whens} END"


def _ratio_columns_sql(prefix_n: str = "") -> str:
    cols = []
    for label, lo, hi in VISIT_BANDS:
        cols.append(f"count(*) FILTER (WHERE {_band_sql('visit_length', lo, hi)}) AS visit_length_{label}_n")
    for label, lo, hi in STEP_BANDS:
        cols.append(f"count(*) FILTER (WHERE {_band_sql('step_length', lo, hi)}) AS step_length_{label}_n")
    return ", ".join(cols)


def _ratios_sql() -> str:
    names = [f"visit_length_{label}" for label, _, _ in VISIT_BANDS] + [
        f"step_length_{label}" for label, _, _ in STEP_BANDS]
    return ", ".join(f"{half_up_sql(name + '_n', 'session_count')} AS {name}_ratio" for name in names)


_SESSIONS = TYPED_ACTIONS_CTE + "," + SESSIONS_OF_ACTIONS
_WITH_USERS = _SESSIONS + "," + USERS_OF_SESSIONS
_PARAMS = "," + TASK_PARAMETERS_CTE

INGEST_ACTIONS_SQL = TYPED_ACTIONS_CTE + "SELECT * FROM actions"

QUARANTINE_ACTIONS_SQL = TYPED_ACTIONS_CTE + f"SELECT {RAW_COLUMNS}, reason FROM checked WHERE reason IS NOT NULL"

TASK_PARAMETERS_SQL = "WITH " + TASK_PARAMETERS_CTE + """
SELECT task_id, task_type, start_date, end_date, start_age, end_age, professionals, cities, sex, keywords,
       category_ids, target_page_flow
FROM task_params"""

ACTIONS_IN_DATE_RANGE_SQL = TYPED_ACTIONS_CTE + _PARAMS + """
SELECT a.* FROM actions a, (SELECT * FROM task_params WHERE task_id = 2) p
WHERE (p.start_date IS NULL OR a.date >= p.start_date) AND (p.end_date IS NULL OR a.date <= p.end_date)"""

SESSION_SUMMARY_SQL = _SESSIONS + "SELECT * FROM sessions"

SESSIONS_WITH_USERS_SQL = _WITH_USERS + "SELECT * FROM with_users"

FILTER_SESSIONS_BY_AGE_SQL = _WITH_USERS + _PARAMS + """
SELECT s.* FROM with_users s, (SELECT * FROM task_params WHERE task_id = 1) p
WHERE p.start_age IS NULL OR p.end_age IS NULL OR s.age BETWEEN p.start_age AND p.end_age"""

FILTER_SESSIONS_ANY_OF_SQL = _WITH_USERS + _PARAMS + """
SELECT s.* FROM with_users s, (SELECT * FROM task_params WHERE task_id = 4) p
WHERE (p.cities IS NULL OR list_contains(string_split(p.cities, ','), s.city))
  AND (p.keywords IS NULL OR list_has_any(s.search_keywords, string_split(p.keywords, ',')))"""

FILTER_SESSIONS_BY_SEX_SQL = _WITH_USERS + _PARAMS + """
SELECT s.* FROM with_users s, (SELECT * FROM task_params WHERE task_id = 3) p
WHERE p.sex IS NULL OR s.sex = p.sex"""

# Per task: in-range actions, their sessions with users, and the kept sessions.
_TASK_SESSIONS = TYPED_ACTIONS_CTE + _PARAMS + """,
task_actions AS (
  SELECT p.task_id, a.* FROM actions a JOIN task_params p
    ON (p.start_date IS NULL OR a.date >= p.start_date) AND (p.end_date IS NULL OR a.date <= p.end_date)
),
task_sessions AS (
  SELECT task_id, session_id, min(user_id) AS user_id,
    coalesce(list_sort(array_agg(DISTINCT search_keyword) FILTER (WHERE search_keyword IS NOT NULL)), []) AS search_keywords,
    coalesce(list_sort(array_agg(DISTINCT click_category_id) FILTER (WHERE click_category_id IS NOT NULL)), []) AS click_category_ids,
    min(action_time) AS start_time,
    CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length
  FROM task_actions GROUP BY task_id, session_id
),
task_kept AS (
  SELECT s.task_id, s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time,
         s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
  FROM task_sessions s JOIN user_info u ON s.user_id = u.user_id JOIN task_params p ON p.task_id = s.task_id
  WHERE (p.start_age IS NULL OR p.end_age IS NULL OR u.age BETWEEN p.start_age AND p.end_age)
    AND (p.professionals IS NULL OR list_contains(string_split(p.professionals, ','), u.professional))
    AND (p.cities IS NULL OR list_contains(string_split(p.cities, ','), u.city))
    AND (p.keywords IS NULL OR list_has_any(s.search_keywords, string_split(p.keywords, ',')))
    AND (p.category_ids IS NULL OR list_has_any(s.click_category_ids,
           list_transform(string_split(p.category_ids, ','), lambda x: TRY_CAST(trim(x) AS BIGINT))))
    AND (p.sex IS NULL OR u.sex = p.sex)
),
task_details AS (
  SELECT a.* FROM task_actions a SEMI JOIN task_kept k ON a.task_id = k.task_id AND a.session_id = k.session_id
),
task_events AS (
  SELECT task_id, click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM task_details
    WHERE click_category_id IS NOT NULL
  UNION ALL SELECT task_id, unnest(order_category_ids), 0, 1, 0 FROM task_details WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT task_id, unnest(pay_category_ids), 0, 0, 1 FROM task_details WHERE pay_category_ids IS NOT NULL
),
task_top AS (
  SELECT * FROM (
    SELECT task_id, category_id, CAST(sum(c) AS BIGINT) AS click_count, CAST(sum(o) AS BIGINT) AS order_count,
           CAST(sum(p) AS BIGINT) AS pay_count
    FROM task_events GROUP BY task_id, category_id
  ) QUALIFY row_number() OVER (PARTITION BY task_id
      ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
)
"""

_TOP_COLUMNS = """task_id, category_id, click_count, order_count, pay_count,
  CAST(row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                          category_id) AS INTEGER) AS rank"""

FILTER_SESSIONS_SQL = _TASK_SESSIONS + """
SELECT session_id, user_id, search_keywords, click_category_ids, start_time, visit_length, step_length,
       age, professional, city, sex
FROM task_kept WHERE task_id = 3"""

SESSION_DETAILS_SQL = _TASK_SESSIONS + f"SELECT {RAW_COLUMNS} FROM task_details WHERE task_id = 3"

TOP_CATEGORIES_PER_TASK_SQL = _TASK_SESSIONS + f"""
SELECT {_TOP_COLUMNS} FROM task_top
WHERE task_id IN (SELECT task_id FROM analysis_task WHERE task_type = 'session')"""

SESSION_ANALYSIS_JOB_SQL = _TASK_SESSIONS + f"SELECT {_TOP_COLUMNS} FROM task_top WHERE task_id = 1"

APPEND_TASK_RESULTS_SQL = _TASK_SESSIONS + f"SELECT {_TOP_COLUMNS} FROM task_top WHERE task_id IN (1, 2)"

SESSION_STATS_PER_TASK_SQL = _TASK_SESSIONS + f""",
counted AS (
  SELECT t.task_id, count(k.session_id) AS session_count,
    {_ratio_columns_sql().replace('count(*) FILTER', 'count(k.session_id) FILTER')}
  FROM (SELECT task_id FROM analysis_task WHERE task_type = 'session') t
  LEFT JOIN task_kept k ON k.task_id = t.task_id
  GROUP BY t.task_id
)
SELECT task_id, session_count, {_ratios_sql()} FROM counted"""

SESSION_LENGTH_LABELS_SQL = _SESSIONS + f"""
SELECT session_id, visit_length, step_length,
       {_label_sql('visit_length', VISIT_BANDS)} AS visit_label,
       {_label_sql('step_length', STEP_BANDS)} AS step_label
FROM sessions"""


def _histogram_sql(column: str, bands) -> str:
    labels = ", ".join(f"('{label}', {i})" for i, (label, _, _) in enumerate(bands))
    return _SESSIONS + f""",
labelled AS (SELECT {_label_sql(column, bands)} AS bucket FROM sessions),
bands(bucket, pos) AS (VALUES {labels})
SELECT b.bucket, count(l.bucket) AS session_count
FROM bands b LEFT JOIN labelled l ON l.bucket = b.bucket
GROUP BY b.bucket"""


VISIT_LENGTH_HISTOGRAM_SQL = _histogram_sql("visit_length", VISIT_BANDS)

STEP_LENGTH_HISTOGRAM_SQL = _histogram_sql("step_length", STEP_BANDS)

SESSION_AGGR_STAT_SQL = _SESSIONS + f""",
counted AS (SELECT count(*) AS session_count, {_ratio_columns_sql()} FROM sessions)
SELECT session_count, {_ratios_sql()} FROM counted"""

SESSIONS_PER_HOUR_SQL = _SESSIONS + """
SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
FROM sessions GROUP BY 1, 2"""
