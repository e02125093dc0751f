"""DuckDB statements of what the visitor reports in ``visitor_jobs`` return."""

from shopflow.plans.typed_actions_sql import TYPED_ACTIONS_CTE

TRAFFIC_REPORT_SQL = TYPED_ACTIONS_CTE + """,
placed AS (SELECT a.*, c.area FROM actions a LEFT JOIN city_info c ON a.city_id = c.city_id),
measures AS (
  SELECT date, area, grouping(area) AS all_areas, count(*) AS action_count, count(DISTINCT session_id) AS session_count,
         count(DISTINCT user_id) AS user_count,
         count(DISTINCT user_id) FILTER (WHERE pay_category_ids IS NOT NULL) AS paying_user_count
  FROM placed GROUP BY GROUPING SETS ((date, area), (date), (area), ())
)
SELECT date, area, action_count, session_count, user_count, paying_user_count FROM measures
WHERE (all_areas = 1 OR area IS NOT NULL) AND action_count > 0"""

SEARCH_KEYWORD_REPORT_SQL = TYPED_ACTIONS_CTE + """,
searches AS (
  SELECT session_id, trim(nfc_normalize(lower(search_keyword)), ' ') AS keyword, action_time
  FROM actions WHERE search_keyword IS NOT NULL
),
firsts AS (
  SELECT session_id, keyword, count(*) AS n, min(action_time) AS first_search
  FROM searches WHERE keyword <> '' GROUP BY 1, 2
)
SELECT keyword, CAST(sum(n) AS BIGINT) AS search_count, count(*) AS session_count,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM actions a WHERE a.session_id = f.session_id AND a.click_category_id IS NOT NULL
         AND a.action_time > f.first_search)) AS click_session_count
FROM firsts f GROUP BY keyword"""

USER_RETENTION_SQL = TYPED_ACTIONS_CTE + """,
active AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM actions WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY 1),
cohorts AS (SELECT first_day, count(*) AS users FROM firsts GROUP BY 1)
SELECT f.first_day, CAST(a.day - f.first_day AS INTEGER) AS day_offset, count(*) AS user_count,
       count(*) / any_value(c.users) AS share
FROM active a JOIN firsts f USING (user_id) JOIN cohorts c USING (first_day) GROUP BY 1, 2"""
