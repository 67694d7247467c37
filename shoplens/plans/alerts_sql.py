"""Reference SQL (DuckDB) for the alert queries, over a view named ``app_logs``.

Windows are enumerated per event: the 60 window starts s with
s <= tm < s + 300000 and s a multiple of 5000 ms.
"""

from shoplens.plans.logs_sql import _REQUESTS

_PROFILES = (
    "WITH "
    + _REQUESTS
    + """,
events AS (
    SELECT recv_id, mid,
           json_extract_string(body, '$.uid') AS uid,
           json_extract_string(body, '$.evid') AS evid,
           json_extract_string(body, '$.itemid') AS itemid,
           tm
    FROM valid WHERE log_type IS DISTINCT FROM 'startup'
),
win AS (
    SELECT e.*, (tm // 5000) * 5000 - k * 5000 AS ws
    FROM events e, range(0, 60) r(k)
),
profiles AS (
    SELECT mid,
           make_timestamp(ws * 1000) AS window_start,
           make_timestamp((ws + 300000) * 1000) AS window_end,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
           list(evid ORDER BY tm, evid, recv_id) FILTER (WHERE evid IS NOT NULL) AS events,
           coalesce(bool_or(evid = 'clickItem'), false) AS clicked,
           ws
    FROM win GROUP BY mid, ws
),
candidates AS (
    SELECT mid, window_start, window_end, uids, item_ids, events, clicked, ws + 300000 - 1 AS ts
    FROM profiles WHERE len(uids) >= 3 AND NOT clicked
)"""
)

DEVICE_WINDOW_PROFILES_SQL = (
    _PROFILES
    + """
SELECT mid, window_start, window_end, uids, item_ids, coalesce(events, []) AS events, clicked FROM profiles
"""
)

ALERT_CANDIDATES_SQL = _PROFILES + "\nSELECT * FROM candidates\n"

COUPON_ALERTS_SQL = (
    _PROFILES
    + """
SELECT alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT *, mid || '_' || CAST(ts // 60000 AS VARCHAR) AS alert_id,
           row_number() OVER (PARTITION BY mid || '_' || CAST(ts // 60000 AS VARCHAR) ORDER BY ts DESC) AS rn
    FROM candidates
) WHERE rn = 1
"""
)

ALERT_DAILY_SUMMARY_SQL = (
    _PROFILES
    + """,
alerts AS (
    SELECT * FROM (
        SELECT *, mid || '_' || CAST(ts // 60000 AS VARCHAR) AS alert_id,
               row_number() OVER (PARTITION BY mid || '_' || CAST(ts // 60000 AS VARCHAR) ORDER BY ts DESC) AS rn
        FROM candidates
    ) WHERE rn = 1
)
SELECT d.day, d.alerts, d.devices, coalesce(a.accounts, 0) AS accounts
FROM (SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day,
             count(DISTINCT alert_id) AS alerts, count(DISTINCT mid) AS devices
      FROM alerts GROUP BY 1) d
LEFT JOIN (SELECT day, count(DISTINCT u) AS accounts
           FROM (SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, unnest(uids) AS u FROM alerts)
           GROUP BY day) a USING (day)
"""
)
