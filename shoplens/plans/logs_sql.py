"""Reference SQL (DuckDB) for the app-log queries, over a view named ``app_logs``.

Each constant is a complete statement stating what its query returns; the
tests run it next to the Spark query and compare the rows.
"""

# Requests once per recv_id, whether the body is a JSON object, and tm/day/hour in UTC.
_REQUESTS = """
req AS (
    SELECT DISTINCT ON (recv_id) recv_id, received_at, body FROM app_logs
),
cls AS (
    SELECT recv_id, received_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           epoch_ms(received_at) AS tm
    FROM req
),
cls2 AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(body, '$.mid') END AS mid,
           CASE WHEN is_object THEN json_extract_string(body, '$.type') END AS log_type,
           DATE '1970-01-01' + CAST(floor(tm / 86400000) AS INTEGER) AS log_date,
           lpad(CAST(CAST(floor((tm % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
    FROM cls
),
valid AS (
    SELECT * FROM cls2 WHERE is_object AND mid IS NOT NULL AND mid <> ''
)"""

_STARTUPS = (
    "WITH "
    + _REQUESTS
    + """,
startups AS (
    SELECT recv_id,
           mid,
           json_extract_string(body, '$.uid') AS uid,
           json_extract_string(body, '$.appid') AS appid,
           json_extract_string(body, '$.area') AS area,
           json_extract_string(body, '$.os') AS os,
           json_extract_string(body, '$.ch') AS ch,
           json_extract_string(body, '$.type') AS type,
           json_extract_string(body, '$.vs') AS vs,
           log_date, log_hour, tm
    FROM valid WHERE log_type = 'startup'
),
dau AS (
    SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, tm
    FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY tm, recv_id) AS rn FROM startups)
    WHERE rn = 1
)"""
)

LOG_REJECTS_SQL = (
    "WITH "
    + _REQUESTS
    + """
SELECT recv_id, received_at, body,
       CASE WHEN is_object THEN 'no_device' ELSE 'unparsable' END AS reason
FROM cls2
WHERE NOT (is_object AND mid IS NOT NULL AND mid <> '')
"""
)

TYPED_STARTUP_LOGS_SQL = _STARTUPS + "\nSELECT * FROM startups\n"

TYPED_EVENT_LOGS_SQL = (
    "WITH "
    + _REQUESTS
    + """
SELECT recv_id,
       mid,
       json_extract_string(body, '$.uid') AS uid,
       json_extract_string(body, '$.os') AS os,
       json_extract_string(body, '$.appid') AS appid,
       json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.ch') AS ch,
       json_extract_string(body, '$.type') AS type,
       json_extract_string(body, '$.evid') AS evid,
       json_extract_string(body, '$.pgid') AS pgid,
       json_extract_string(body, '$.npgid') AS npgid,
       json_extract_string(body, '$.itemid') AS itemid,
       log_date, log_hour, tm
FROM valid WHERE log_type IS DISTINCT FROM 'startup'
"""
)

DAILY_ACTIVE_DEVICES_SQL = _STARTUPS + "\nSELECT * FROM dau\n"

DAU_TOTAL_SQL = _STARTUPS + "\nSELECT count(*) AS dau FROM dau WHERE log_date = DATE '2026-03-05'\n"

DAU_HOURLY_SQL = (
    _STARTUPS
    + "\nSELECT log_hour, count(*) AS devices FROM dau WHERE log_date = DATE '2026-03-05' GROUP BY log_hour\n"
)

NEW_DEVICES_SQL = (
    _STARTUPS
    + """
SELECT count(*) AS new_mid
FROM (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid)
WHERE first_day = DATE '2026-03-05'
"""
)

DAU_DEDUP_METRICS_SQL = (
    _STARTUPS
    + """
SELECT log_date, count(*) AS startup_logs, count(DISTINCT mid) AS devices
FROM startups GROUP BY log_date
"""
)

DEVICE_FIRST_SEEN_SQL = (
    _STARTUPS
    + """
SELECT mid, arg_min(log_date, (log_date, tm)) AS first_day, arg_min(tm, (log_date, tm)) AS first_tm
FROM dau GROUP BY mid
"""
)

DEVICE_RETENTION_SQL = (
    _STARTUPS
    + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid),
cohorts AS (SELECT first_date, count(*) AS devices FROM firsts GROUP BY first_date),
back AS (
    SELECT f.first_date, d.log_date, count(*) AS returned
    FROM dau d JOIN firsts f ON d.mid = f.mid GROUP BY f.first_date, d.log_date
)
SELECT c.first_date, d.log_date, CAST(d.log_date - c.first_date AS INTEGER) AS day_no, c.devices,
       coalesce(b.returned, 0) AS returned, coalesce(b.returned, 0) / c.devices AS rate
FROM cohorts c
JOIN (SELECT DISTINCT log_date FROM dau) d ON d.log_date >= c.first_date
LEFT JOIN back b ON b.first_date = c.first_date AND b.log_date = d.log_date
"""
)

DAILY_ACTIVE_BATCHES_SQL = (
    _STARTUPS
    + """
SELECT log_date, log_hour, count(*) AS logs_read,
       count(*) FILTER (log_hour = first_hour) AS logs_unseen,
       count(DISTINCT mid) FILTER (log_hour = first_hour) AS devices_added
FROM (SELECT *, min(log_hour) OVER (PARTITION BY log_date, mid) AS first_hour FROM startups)
GROUP BY log_date, log_hour
"""
)

DEVICE_SESSIONS_SQL = (
    "WITH "
    + _REQUESTS
    + """,
logs AS (
    SELECT recv_id, mid, tm, coalesce(log_type = 'startup', false) AS is_startup,
           json_extract_string(body, '$.evid') AS evid, json_extract_string(body, '$.itemid') AS itemid
    FROM valid
),
marked AS (
    SELECT *, CASE WHEN is_startup OR coalesce(tm - lag(tm) OVER w > 1800000, true) THEN 1 ELSE 0 END AS opens
    FROM logs WINDOW w AS (PARTITION BY mid ORDER BY tm, recv_id)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY tm, recv_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT arg_min(recv_id, (tm, recv_id)) AS recv_id, mid, min(tm) AS start_tm, max(tm) AS end_tm, count(*) AS logs,
       count(DISTINCT itemid) FILTER (WHERE evid = 'clickItem' AND NOT is_startup) AS items_viewed,
       coalesce(bool_or(evid = 'addCart' AND NOT is_startup), false) AS added_to_cart
FROM numbered GROUP BY mid, session
"""
)
