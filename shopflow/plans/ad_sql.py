"""DuckDB statements of what the ad-click reports in ``ad_jobs`` return."""

from shopflow.plans.typed_actions_sql import TYPED_ACTIONS_CTE

PARSED_CLICKS_CTE = """
WITH msgs AS (
  SELECT log_offset, arrival_time, value,
         string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ' ') AS f
  FROM ad_click_log
),
clicks AS (
  SELECT log_offset, arrival_time, epoch_ms(CAST(f[1] AS BIGINT)) AS ts,
         CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS date, f[2] AS province, f[3] AS city,
         CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
         CAST(timezone('UTC', arrival_time) AS DATE) AS batch_day
  FROM msgs
  WHERE value IS NOT NULL AND len(f) = 5
    AND regexp_full_match(f[1], '[0-9]{13}')
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
user_ad AS (SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3),
stat AS (SELECT date, province, city, ad_id, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3, 4)
"""

PARSE_AD_CLICKS_SQL = PARSED_CLICKS_CTE + """
SELECT log_offset, arrival_time, ts, date, province, city, user_id, ad_id FROM clicks"""

AD_USER_DAILY_COUNTS_SQL = PARSED_CLICKS_CTE + "SELECT * FROM user_ad"

ABUSIVE_USERS_SQL = PARSED_CLICKS_CTE + "SELECT DISTINCT user_id FROM user_ad WHERE click_count > 100"

EXCLUDE_BLACKLISTED_SQL = PARSED_CLICKS_CTE + """
SELECT log_offset, arrival_time, ts, date, province, city, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM user_ad WHERE click_count > 100)"""

AD_STAT_SQL = PARSED_CLICKS_CTE + "SELECT * FROM stat"

PROVINCE_TOP_ADS_SQL = PARSED_CLICKS_CTE + """
SELECT date, province, ad_id, click_count FROM (
  SELECT date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM stat GROUP BY 1, 2, 3
) QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) <= 3"""

AD_CLICK_TREND_SQL = PARSED_CLICKS_CTE + """,
bounds AS (SELECT date_trunc('minute', max(ts)) AS as_of FROM clicks)
SELECT CAST(bucket AS DATE) AS date, strftime(bucket, '%H') AS hour, strftime(bucket, '%M') AS minute, ad_id,
       count(*) AS click_count
FROM (SELECT date_trunc('minute', ts) AS bucket, ad_id FROM clicks, bounds
      WHERE ts >= as_of - INTERVAL 59 MINUTE AND ts < as_of + INTERVAL 1 MINUTE)
GROUP BY bucket, ad_id"""

DYNAMIC_BLACKLIST_BY_DAY_SQL = PARSED_CLICKS_CTE + """,
daily AS (SELECT user_id, date, ad_id, batch_day, count(*) AS n FROM clicks GROUP BY 1, 2, 3, 4),
running AS (
  SELECT user_id, batch_day,
         sum(n) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch_day) AS total
  FROM daily
)
SELECT user_id, min(batch_day) AS banned_on FROM running WHERE total > 100 GROUP BY user_id"""

SLIDING_AD_COUNTS_SQL = PARSED_CLICKS_CTE + """,
starts AS (
  SELECT ad_id, floor(epoch_us(ts) / 10000000) - g.j AS slot
  FROM clicks, generate_series(0, 359) AS g(j)
)
SELECT make_timestamp(CAST(slot * 10000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(slot * 10000000 + 3600000000 AS BIGINT)) AS window_end,
       ad_id, count(*) AS click_count
FROM starts GROUP BY slot, ad_id"""

MALFORMED_AD_CLICKS_SQL = """
WITH msgs AS (
  SELECT log_offset, topic_partition, arrival_time, value,
         string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ' ') AS f
  FROM ad_click_log
),
checked AS (
  SELECT log_offset, topic_partition, arrival_time, value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(f) <> 5 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[0-9]{13}') THEN 'time'
         WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL) THEN 'ad_id'
    END AS reason
  FROM msgs
)
SELECT * FROM checked WHERE reason IS NOT NULL"""


PROVINCE_TOP_ADS_BY_ARRIVAL_DAY_SQL = PARSED_CLICKS_CTE + """
SELECT arrival_day, date, province, ad_id, click_count FROM (
  SELECT d.arrival_day, c.date, c.province, c.ad_id, count(*) AS click_count
  FROM (SELECT DISTINCT batch_day AS arrival_day FROM clicks) d JOIN clicks c ON c.batch_day <= d.arrival_day
  GROUP BY 1, 2, 3, 4
) QUALIFY row_number() OVER (PARTITION BY arrival_day, date, province ORDER BY click_count DESC, ad_id) <= 3"""

DISTINCT_AD_CLICKS_SQL = PARSED_CLICKS_CTE + """
SELECT log_offset, arrival_time, ts, date, province, city, user_id, ad_id FROM clicks
QUALIFY row_number() OVER (PARTITION BY ts, province, city, user_id, ad_id ORDER BY log_offset) = 1"""

AD_CONVERSIONS_SQL = PARSED_CLICKS_CTE + "," + TYPED_ACTIONS_CTE.strip().removeprefix("WITH") + """,
payments AS (
  SELECT row_number() OVER () AS payment, user_id, action_time FROM actions
  WHERE pay_category_ids IS NOT NULL AND user_id IS NOT NULL
),
credited AS (
  SELECT p.payment, any_value(p.user_id) AS user_id, arg_max(c.ad_id, (c.ts, c.log_offset)) AS ad_id
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.ts <= p.action_time GROUP BY p.payment
),
paid AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS users FROM credited GROUP BY 1)
SELECT c.ad_id, count(*) AS click_count, coalesce(any_value(p.payments), 0) AS payment_count,
       coalesce(any_value(p.users), 0) AS user_count
FROM clicks c LEFT JOIN paid p USING (ad_id) GROUP BY 1"""
