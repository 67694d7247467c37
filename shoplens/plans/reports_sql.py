"""Reference SQL (DuckDB) for the dashboard queries (day 2026-03-05)."""

from shoplens.plans.changes_sql import _MESSAGES
from shoplens.plans.logs_sql import _STARTUPS

# Daily-active table (dau) and order table (orders) side by side.
_BOTH = (
    _STARTUPS
    + ","
    + _MESSAGES
    + """,
order_rows AS (
    SELECT json_extract_string(value, '$.id') AS id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.total_amount'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
                THEN TRY_CAST(trim(json_extract_string(value, '$.total_amount')) AS DECIMAL(18,2)) END AS total_amount,
           CAST(substr(json_extract_string(value, '$.create_time'), 1, 10) AS DATE) AS create_date,
           substr(json_extract_string(value, '$.create_time'), 12, 2) AS create_hour,
           exec_ts, change_id, row_index
    FROM checked WHERE topic = 'order_info' AND reason IS NULL
),
orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exec_ts DESC, change_id DESC, row_index DESC) AS rn
        FROM order_rows) WHERE rn = 1
),
per_day AS (
    SELECT day, sum(dau) AS dau, sum(new_mid) AS new_mid, sum(orders) AS orders,
           CAST(sum(order_amount) AS DECIMAL(28,2)) AS order_amount
    FROM (
        SELECT log_date AS day, count(*) AS dau, 0 AS new_mid, 0 AS orders, NULL::DECIMAL(28,2) AS order_amount FROM dau GROUP BY 1
        UNION ALL
        SELECT first_day, 0, count(*), 0, NULL FROM (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid) GROUP BY 1
        UNION ALL
        SELECT create_date, 0, 0, count(*), sum(total_amount) FROM orders GROUP BY 1
    ) GROUP BY day
),
hourly AS (
    SELECT d.day, h.hour,
           coalesce((SELECT count(*) FROM dau WHERE log_date = d.day AND log_hour = h.hour), 0) AS dau,
           CAST(coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = d.day AND create_hour = h.hour), 0) AS DECIMAL(28,2)) AS order_amount
    FROM (SELECT day FROM per_day) d,
         (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h
)"""
)

REALTIME_TOTALS_SQL = (
    _BOTH
    + """
SELECT 'dau' AS id, 'Daily active devices' AS name, CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2026-03-05') AS DOUBLE) AS value
UNION ALL
SELECT 'new_mid', 'New devices', CAST((SELECT count(*) FROM (SELECT mid, min(log_date) AS f FROM dau GROUP BY mid) WHERE f = DATE '2026-03-05') AS DOUBLE)
UNION ALL
SELECT 'order_amount', 'Order amount', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2026-03-05') AS DOUBLE)
"""
)

REALTIME_HOUR_SQL = (
    _BOTH
    + """
SELECT h.hour,
       CAST(coalesce((SELECT count(*) FROM dau WHERE log_date = DATE '2026-03-05' AND log_hour = h.hour), 0) AS DOUBLE) AS today,
       CAST(coalesce((SELECT count(*) FROM dau WHERE log_date = DATE '2026-03-04' AND log_hour = h.hour), 0) AS DOUBLE) AS yesterday
FROM (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h
"""
)

DAILY_ACTIVITY_SUMMARY_SQL = _BOTH + "\nSELECT day, dau, new_mid, orders, order_amount FROM per_day\n"

HOURLY_SERIES_ALL_DAYS_SQL = _BOTH + "\nSELECT day, hour, dau, order_amount FROM hourly\n"

_VALID_DATE = "regexp_full_match(for_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(for_date, '%Y-%m-%d') IS NOT NULL"

REALTIME_TOTALS_ALL_REQUESTS_SQL = (
    _BOTH
    + f"""
SELECT r.request_id, CAST(coalesce(p.dau, 0) AS BIGINT) AS dau, CAST(coalesce(p.new_mid, 0) AS BIGINT) AS new_mid,
       p.order_amount
FROM (SELECT request_id, CAST(for_date AS DATE) AS day FROM search_requests
      WHERE endpoint = 'realtime-total' AND coalesce({_VALID_DATE}, false)) r
LEFT JOIN per_day p ON p.day = r.day
"""
)

REALTIME_HOUR_ALL_REQUESTS_SQL = (
    _BOTH
    + f"""
SELECT r.request_id, g.hour,
       coalesce(CASE WHEN r.metric = 'dau' THEN CAST(t.dau AS DOUBLE) ELSE CAST(t.order_amount AS DOUBLE) END, 0.0) AS today,
       coalesce(CASE WHEN r.metric = 'dau' THEN CAST(y.dau AS DOUBLE) ELSE CAST(y.order_amount AS DOUBLE) END, 0.0) AS yesterday
FROM (SELECT request_id, metric, CAST(for_date AS DATE) AS day FROM search_requests
      WHERE endpoint = 'realtime-hour' AND metric IN ('dau', 'order_amount') AND coalesce({_VALID_DATE}, false)) r
CROSS JOIN (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) g
LEFT JOIN hourly t ON t.day = r.day AND t.hour = g.hour
LEFT JOIN hourly y ON y.day = r.day - 1 AND y.hour = g.hour
"""
)

DASHBOARD_ACTIVITY_TILES_SQL = (
    _STARTUPS
    + """,
grid AS (
    SELECT log_date, lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour
    FROM (SELECT DISTINCT log_date FROM startups), range(24) r(h)
),
figures AS (
    SELECT g.log_date, g.log_hour, count(s.mid) AS startups, count(DISTINCT s.mid) AS dau_so_far,
           count(DISTINCT s.mid) FILTER (WHERE s.mid NOT IN (SELECT mid FROM startups e WHERE e.log_date < g.log_date)) AS new_so_far,
           count(DISTINCT s.mid) FILTER (WHERE s.log_hour = g.log_hour) AS active_in_hour
    FROM grid g LEFT JOIN startups s ON s.log_date = g.log_date AND s.log_hour <= g.log_hour
    GROUP BY g.log_date, g.log_hour
)
SELECT t.*, (t.startups - y.startups) * 100 / nullif(y.startups, 0) AS startups_change,
       (t.dau_so_far - y.dau_so_far) * 100 / nullif(y.dau_so_far, 0) AS dau_so_far_change,
       (t.new_so_far - y.new_so_far) * 100 / nullif(y.new_so_far, 0) AS new_so_far_change,
       (t.active_in_hour - y.active_in_hour) * 100 / nullif(y.active_in_hour, 0) AS active_in_hour_change
FROM figures t LEFT JOIN figures y ON y.log_date = t.log_date - 1 AND y.log_hour = t.log_hour
"""
)
