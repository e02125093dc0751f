"""DuckDB statements of what the category reports in ``category_jobs`` return."""

from shopflow.plans.typed_actions_sql import TYPED_ACTIONS_CTE

_EVENTS = TYPED_ACTIONS_CTE + """,
events AS (
  SELECT session_id, click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM actions
    WHERE click_category_id IS NOT NULL
  UNION ALL SELECT session_id, unnest(order_category_ids), 0, 1, 0 FROM actions WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT session_id, unnest(pay_category_ids), 0, 0, 1 FROM actions WHERE pay_category_ids IS NOT NULL
),
stats AS (
  SELECT category_id, CAST(sum(c) AS BIGINT) AS click_count, CAST(sum(o) AS BIGINT) AS order_count,
         CAST(sum(p) AS BIGINT) AS pay_count
  FROM events GROUP BY category_id
),
ranking AS (
  SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
                 AS INTEGER) AS rank
  FROM stats
),
top AS (SELECT * FROM ranking WHERE rank <= 10),
session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions WHERE click_category_id IS NOT NULL GROUP BY 1, 2
),
top_session_clicks AS (SELECT * FROM session_clicks WHERE category_id IN (SELECT category_id FROM top)),
top_sessions AS (
  SELECT category_id, session_id, click_count FROM top_session_clicks
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10
)
"""

EXPLODE_ORDER_CATEGORY_IDS_SQL = TYPED_ACTIONS_CTE + """
SELECT session_id, unnest(order_category_ids) AS category_id FROM actions WHERE order_category_ids IS NOT NULL"""

CATEGORY_CLICK_COUNTS_SQL = _EVENTS + """
SELECT category_id, count(*) AS click_count FROM events WHERE c = 1 GROUP BY category_id"""

CATEGORY_ORDER_COUNTS_SQL = _EVENTS + """
SELECT category_id, count(*) AS order_count FROM events WHERE o = 1 GROUP BY category_id"""

CATEGORY_PAY_COUNTS_SQL = _EVENTS + """
SELECT category_id, count(*) AS pay_count FROM events WHERE p = 1 GROUP BY category_id"""

VISITED_CATEGORIES_SQL = _EVENTS + "SELECT DISTINCT category_id FROM events"

CATEGORY_STATS_SQL = _EVENTS + "SELECT * FROM stats"

CATEGORY_RANKING_SQL = _EVENTS + "SELECT * FROM ranking"

TOP_CATEGORIES_SQL = _EVENTS + "SELECT * FROM top"

CATEGORY_SESSION_CLICKS_SQL = _EVENTS + "SELECT * FROM session_clicks"

TOP_CATEGORY_SESSION_CLICKS_SQL = _EVENTS + "SELECT * FROM top_session_clicks"

TOP_SESSIONS_PER_CATEGORY_SQL = _EVENTS + "SELECT * FROM top_sessions"

TOP_SESSION_DETAILS_SQL = _EVENTS + """
SELECT user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM actions WHERE session_id IN (SELECT session_id FROM top_sessions)"""

CATEGORY_PURCHASE_FUNNEL_SQL = TYPED_ACTIONS_CTE + """,
clicked AS (
  SELECT session_id, click_category_id AS category_id, min(action_time) AS t1 FROM actions
  WHERE click_category_id IS NOT NULL GROUP BY 1, 2
),
ordered AS (
  SELECT c.session_id, c.category_id, min(a.action_time) AS t2 FROM clicked c
  JOIN actions a ON a.session_id = c.session_id AND a.action_time > t1 AND list_contains(a.order_category_ids, c.category_id)
  GROUP BY 1, 2
),
paid AS (
  SELECT DISTINCT o.session_id, o.category_id FROM ordered o
  JOIN actions a ON a.session_id = o.session_id AND a.action_time > t2 AND list_contains(a.pay_category_ids, o.category_id)
)
SELECT c.category_id, count(*) AS click_sessions, count(o.session_id) AS order_sessions, count(p.session_id) AS pay_sessions
FROM clicked c LEFT JOIN ordered o USING (session_id, category_id) LEFT JOIN paid p USING (session_id, category_id)
GROUP BY 1"""
