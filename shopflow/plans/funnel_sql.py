"""DuckDB statements of what the page-flow reports in ``funnel_jobs`` return."""

from shopflow.plans.typed_actions_sql import TASK_PARAMETERS_CTE, TYPED_ACTIONS_CTE, half_up_sql

_TRANSITIONS = TYPED_ACTIONS_CTE + """,
views AS (SELECT session_id, action_time, page_id FROM actions WHERE page_id IS NOT NULL),
transitions AS (
  SELECT * FROM (
    SELECT session_id, action_time,
           lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS from_page,
           page_id AS to_page
    FROM views
  ) WHERE from_page IS NOT NULL
)
"""

# Hops of every page task whose flow has two or more integer pages, with the
# task's date range; ``hop_actions`` are the valid actions of each task's range.
_TASK_HOPS = TYPED_ACTIONS_CTE + "," + TASK_PARAMETERS_CTE + """,
flows AS (
  SELECT task_id, start_date, end_date,
         list_transform(string_split(target_page_flow, ','), lambda x: trim(x)) AS pages
  FROM task_params WHERE task_type = 'page' AND target_page_flow IS NOT NULL
),
usable AS (
  SELECT task_id, start_date, end_date, list_transform(pages, lambda x: CAST(x AS BIGINT)) AS flow FROM flows
  WHERE len(pages) >= 2 AND list_bool_and(list_transform(pages, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
),
hops AS (
  SELECT task_id, CAST(i AS INTEGER) AS step, flow[i] AS from_page, flow[i + 1] AS to_page
  FROM usable, generate_series(1, len(flow) - 1) AS g(i)
),
hop_actions AS (
  SELECT u.task_id, a.session_id, a.action_time, a.page_id FROM actions a JOIN usable u
    ON (u.start_date IS NULL OR a.date >= u.start_date) AND (u.end_date IS NULL OR a.date <= u.end_date)
),
task_transitions AS (
  SELECT * FROM (
    SELECT task_id, lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS from_page,
           page_id AS to_page
    FROM hop_actions WHERE page_id IS NOT NULL
  ) WHERE from_page IS NOT NULL
),
hop_pv AS (
  SELECT h.task_id, h.step, h.from_page, h.to_page,
    (SELECT count(*) FROM task_transitions t
      WHERE t.task_id = h.task_id AND t.from_page = h.from_page AND t.to_page = h.to_page) AS pv,
    (SELECT count(*) FROM hop_actions a
      WHERE a.task_id = h.task_id AND a.page_id = (SELECT flow[1] FROM usable u WHERE u.task_id = h.task_id)) AS start_pv
  FROM hops h
),
rates AS (
  SELECT task_id, step, from_page, to_page, pv,
    {rate} AS convert_rate
  FROM (SELECT *, lag(pv) OVER (PARTITION BY task_id ORDER BY step) AS prev_pv FROM hop_pv)
)
""".replace("{rate}", half_up_sql("pv", "CASE WHEN step = 1 THEN start_pv ELSE prev_pv END"))

PAGE_TRANSITIONS_SQL = _TRANSITIONS + "SELECT * FROM transitions"

PAGE_TRANSITION_COUNTS_SQL = _TRANSITIONS + """
SELECT from_page, to_page, pv, pv / sum(pv) OVER (PARTITION BY from_page) AS share
FROM (SELECT from_page, to_page, count(*) AS pv FROM transitions GROUP BY 1, 2)"""

# The flow of task 6 over all dates.
_FLOW_6 = _TRANSITIONS + "," + TASK_PARAMETERS_CTE + """,
flow AS (
  SELECT list_transform(string_split(target_page_flow, ','), lambda x: CAST(trim(x) AS BIGINT)) AS pages
  FROM task_params WHERE task_id = 6
),
steps AS (
  SELECT CAST(i AS INTEGER) AS step, pages[i] AS from_page, pages[i + 1] AS to_page
  FROM flow, generate_series(1, len(pages) - 1) AS g(i)
),
split AS (
  SELECT s.step, s.from_page, s.to_page,
    (SELECT count(*) FROM transitions t WHERE t.from_page = s.from_page AND t.to_page = s.to_page) AS pv
  FROM steps s
),
start_pv AS (SELECT count(*) AS pv FROM actions WHERE page_id = (SELECT pages[1] FROM flow))
"""

PAGE_SPLIT_COUNTS_SQL = _FLOW_6 + "SELECT from_page, to_page, pv FROM split"

START_PAGE_VIEWS_SQL = _FLOW_6 + "SELECT pv FROM start_pv"

PAGE_CONVERT_RATES_SQL = _FLOW_6 + """
SELECT step, from_page, to_page, pv, {rate} AS convert_rate
FROM (SELECT s.*, lag(s.pv) OVER (ORDER BY s.step) AS prev_pv, (SELECT pv FROM start_pv) AS start_pv FROM split s)
""".replace("{rate}", half_up_sql("pv", "CASE WHEN step = 1 THEN start_pv ELSE prev_pv END"))

PAGE_FUNNEL_JOB_SQL = _TASK_HOPS + "SELECT * FROM rates"

FUNNEL_REPORT_SQL = _TASK_HOPS + """
SELECT task_id, string_agg(from_page || '_' || to_page || '=' ||
         regexp_replace(CAST(CAST(convert_rate AS DECIMAL(38, 2)) AS VARCHAR), '(\\.[0-9])0$', '\\1'), '|'
         ORDER BY step) AS convert_rate
FROM rates GROUP BY task_id"""
