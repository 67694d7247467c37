"""Reference SQL (DuckDB) for the change-feed queries, over a view named ``db_changes``."""

# Routed rows of entries counted once, and their reject reason (null when accepted).
_MESSAGES = """
entries AS (
    SELECT DISTINCT ON (change_id) * FROM db_changes
),
msgs AS (
    SELECT change_id, CAST(u.i - 1 AS INTEGER) AS row_index, table_name AS topic,
           after_images[u.i] AS value, exec_ts
    FROM entries, LATERAL (SELECT unnest(range(1, len(after_images) + 1)) AS i) u
    WHERE database_name = 'mall' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
      AND table_name IN ('order_info', 'order_detail', 'user_info')
),
parsed AS (
    SELECT *,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM msgs
),
fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(value, '$.id') END AS f_id,
           CASE WHEN is_object THEN json_extract_string(value, '$.order_id') END AS f_order_id,
           CASE WHEN is_object THEN json_extract_string(value, '$.create_time') END AS f_create_time
    FROM parsed
),
checked AS (
    SELECT *,
           CASE
             WHEN NOT is_object THEN 'unparsable'
             WHEN f_id IS NULL OR f_id = '' THEN 'no_id'
             WHEN topic = 'order_detail' AND (f_order_id IS NULL OR f_order_id = '') THEN 'no_id'
             WHEN topic = 'order_info' AND NOT coalesce(
                  regexp_full_match(f_create_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  AND try_strptime(f_create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'no_time'
           END AS reason
    FROM fields
)"""

_ORDERS = (
    "WITH "
    + _MESSAGES
    + """,
order_rows AS (
    SELECT json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.province_id') AS province_id,
           json_extract_string(value, '$.consignee') AS consignee,
           json_extract_string(value, '$.order_comment') AS order_comment,
           CASE WHEN json_extract_string(value, '$.consignee_tel') IS NOT NULL
                THEN substr(json_extract_string(value, '$.consignee_tel'), 1, 4) || '*******' END AS consignee_tel,
           json_extract_string(value, '$.order_status') AS order_status,
           json_extract_string(value, '$.payment_way') AS payment_way,
           json_extract_string(value, '$.user_id') AS user_id,
           json_extract_string(value, '$.img_url') AS img_url,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.total_amount'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
                THEN TRY_CAST(trim(json_extract_string(value, '$.total_amount')) AS DECIMAL(18,2)) END AS total_amount,
           json_extract_string(value, '$.expire_time') AS expire_time,
           json_extract_string(value, '$.delivery_address') AS delivery_address,
           json_extract_string(value, '$.create_time') AS create_time,
           json_extract_string(value, '$.operate_time') AS operate_time,
           json_extract_string(value, '$.tracking_no') AS tracking_no,
           json_extract_string(value, '$.parent_order_id') AS parent_order_id,
           json_extract_string(value, '$.out_trade_no') AS out_trade_no,
           json_extract_string(value, '$.trade_body') AS trade_body,
           CAST(substr(json_extract_string(value, '$.create_time'), 1, 10) AS DATE) AS create_date,
           substr(json_extract_string(value, '$.create_time'), 12, 2) AS create_hour,
           exec_ts, change_id, row_index
    FROM checked WHERE topic = 'order_info' AND reason IS NULL
),
orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exec_ts DESC, change_id DESC, row_index DESC) AS rn
        FROM order_rows) WHERE rn = 1
)"""
)

_LINES = """
line_rows AS (
    SELECT json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.order_id') AS order_id,
           json_extract_string(value, '$.sku_name') AS sku_name,
           json_extract_string(value, '$.sku_id') AS sku_id,
           json_extract_string(value, '$.img_url') AS img_url,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.order_price'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
                THEN TRY_CAST(trim(json_extract_string(value, '$.order_price')) AS DECIMAL(18,2)) END AS order_price,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.sku_num'), '\\s*[+-]?\\d+\\s*')
                THEN TRY_CAST(trim(json_extract_string(value, '$.sku_num')) AS INTEGER) END AS sku_num,
           exec_ts AS arrival_ts, exec_ts, change_id, row_index
    FROM checked WHERE topic = 'order_detail' AND reason IS NULL
),
lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exec_ts DESC, change_id DESC, row_index DESC) AS rn
        FROM line_rows) WHERE rn = 1
)"""

_USERS = """
user_rows AS (
    SELECT json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.login_name') AS login_name,
           json_extract_string(value, '$.user_level') AS user_level,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.birthday'), '\\d{4}-\\d{2}-\\d{2}')
                THEN CAST(try_strptime(json_extract_string(value, '$.birthday'), '%Y-%m-%d') AS DATE) END AS birthday,
           json_extract_string(value, '$.gender') AS gender,
           exec_ts, change_id, row_index
    FROM checked WHERE topic = 'user_info' AND reason IS NULL
),
users AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exec_ts DESC, change_id DESC, row_index DESC) AS rn
        FROM user_rows) WHERE rn = 1
)"""

_SALES = (
    _ORDERS
    + ","
    + _LINES
    + ","
    + _USERS
    + """,
sales AS (
    SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
           l.sku_id,
           u.gender AS user_gender,
           CASE WHEN u.id IS NULL THEN 0
                ELSE CAST(floor((o.create_date - u.birthday) / 365) AS INTEGER) END AS user_age,
           u.user_level,
           l.order_price AS sku_price, l.sku_name, o.create_date AS dt
    FROM lines l
    JOIN orders o ON l.order_id = o.id
         AND abs(epoch_us(l.arrival_ts) - epoch_us(o.exec_ts)) <= 3600000000
    LEFT JOIN users u ON o.user_id = u.id
)"""
)

CHANGE_INGEST_SQL = "WITH " + _MESSAGES + "\nSELECT change_id, row_index, topic, value, exec_ts FROM msgs\n"

CHANGE_REJECTS_SQL = (
    "WITH " + _MESSAGES + "\nSELECT change_id, row_index, topic, value, reason FROM checked WHERE reason IS NOT NULL\n"
)

ORDER_FACTS_SQL = _ORDERS + "\nSELECT * EXCLUDE (exec_ts, change_id, row_index) FROM orders\n"

ORDER_AMOUNT_TOTAL_SQL = (
    _ORDERS
    + "\nSELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_amount FROM orders WHERE create_date = DATE '2026-03-05'\n"
)

ORDER_AMOUNT_HOURLY_SQL = (
    _ORDERS
    + """
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_amount
FROM orders WHERE create_date = DATE '2026-03-05' GROUP BY create_hour
"""
)

TYPED_ORDER_LINES_SQL = (
    "WITH "
    + _MESSAGES
    + ","
    + _LINES
    + "\nSELECT id, order_id, sku_name, sku_id, img_url, order_price, sku_num, arrival_ts FROM lines\n"
)

USER_DIMENSION_SQL = (
    "WITH " + _MESSAGES + "," + _USERS + "\nSELECT id, login_name, user_level, birthday, gender FROM users\n"
)

SALE_DETAILS_SQL = _SALES + "\nSELECT * FROM sales\n"

ORDER_LINE_PAIRING_SQL = (
    _ORDERS
    + ","
    + _LINES
    + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       o.id IS NOT NULL AS has_order, l.id IS NOT NULL AS has_line
FROM orders o FULL OUTER JOIN lines l ON o.id = l.order_id
"""
)

UNJOINED_ORDER_LINES_SQL = (
    _ORDERS
    + ","
    + _LINES
    + """
SELECT l.id AS order_detail_id, l.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order'
            WHEN epoch_us(l.arrival_ts) - epoch_us(o.exec_ts) < -3600000000 THEN 'too_early'
            ELSE 'too_late' END AS reason,
       CASE WHEN o.id IS NOT NULL
            THEN CAST(trunc((epoch_us(l.arrival_ts) - epoch_us(o.exec_ts)) / 1000000) AS BIGINT) END AS gap_seconds
FROM lines l LEFT JOIN orders o ON l.order_id = o.id
WHERE o.id IS NULL OR abs(epoch_us(l.arrival_ts) - epoch_us(o.exec_ts)) > 3600000000
"""
)

# Tokens: lower-case, each Han character alone, other letter/digit runs whole.
SALE_DETAIL_TOKENS_SQL = (
    _SALES
    + """,
toks AS (
    SELECT order_detail_id,
           regexp_extract_all(regexp_replace(lower(sku_name), '(\\p{Han})', ' \\1 ', 'g'), '[\\p{L}\\p{N}]+') AS t
    FROM sales
),
each_tok AS (
    SELECT order_detail_id, unnest(t) AS token, len(t) AS doc_len FROM toks
)
SELECT order_detail_id, token, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(doc_len) AS INTEGER) AS doc_len
FROM each_tok GROUP BY order_detail_id, token
"""
)

PROVINCE_SALES_MAP_SQL = (
    _ORDERS
    + ","
    + _LINES
    + """,
units AS (SELECT order_id, sum(sku_num) AS units FROM lines GROUP BY order_id)
SELECT o.create_date, coalesce(o.province_id, '') AS province_id, count(*) AS orders,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS order_amount
FROM orders o LEFT JOIN units u ON u.order_id = o.id
GROUP BY 1, 2
"""
)

FIRST_PURCHASE_ORDERS_SQL = (
    _ORDERS
    + """
SELECT id, user_id, create_date,
       CASE WHEN user_id <> '' THEN
            CAST(row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 AS INTEGER) END AS is_first_consumer
FROM orders
"""
)

ORDER_TABLE_RECONCILIATION_SQL = (
    _ORDERS
    + """,
images AS (
    SELECT change_id, exec_ts, event_type, CASE WHEN event_type = 'DELETE' THEN before_images ELSE after_images END AS im
    FROM entries
    WHERE database_name = 'mall' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
image_rows AS (
    SELECT change_id, exec_ts, event_type, u.i, im[u.i] AS value
    FROM images, LATERAL (SELECT unnest(range(1, len(im) + 1)) AS i) u
),
objects AS (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS o FROM image_rows
),
newest AS (
    SELECT json_extract_string(o, '$.id') AS id, event_type, json_extract_string(o, '$.order_status') AS status,
           CASE WHEN regexp_full_match(json_extract_string(o, '$.total_amount'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
                THEN TRY_CAST(trim(json_extract_string(o, '$.total_amount')) AS DECIMAL(18,2)) END AS amount,
           row_number() OVER (PARTITION BY json_extract_string(o, '$.id') ORDER BY exec_ts DESC, change_id DESC, i DESC) AS rn
    FROM objects WHERE json_extract_string(o, '$.id') <> ''
),
shop AS (SELECT * FROM newest WHERE rn = 1 AND event_type <> 'DELETE')
SELECT coalesce(o.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'deleted' WHEN o.id IS NULL THEN 'missing' ELSE 'changed' END AS issue,
       o.order_status AS stored_status, s.status AS shop_status, o.total_amount AS stored_amount, s.amount AS shop_amount
FROM orders o FULL OUTER JOIN shop s ON o.id = s.id
WHERE o.id IS NULL OR s.id IS NULL OR o.order_status IS DISTINCT FROM s.status OR o.total_amount IS DISTINCT FROM s.amount
"""
)

SALE_DETAILS_AS_OF_ORDER_SQL = (
    _SALES
    + """,
version_rows AS (
    SELECT after_images[u.i] AS value, exec_ts, change_id, u.i AS row_index
    FROM entries, LATERAL (SELECT unnest(range(1, len(after_images) + 1)) AS i) u
    WHERE database_name = 'mall' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE') AND table_name = 'user_info'
),
versions AS (
    SELECT json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.user_level') AS level,
           json_extract_string(value, '$.gender') AS gender,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.birthday'), '\\d{4}-\\d{2}-\\d{2}')
                THEN CAST(try_strptime(json_extract_string(value, '$.birthday'), '%Y-%m-%d') AS DATE) END AS birthday,
           exec_ts, change_id, row_index
    FROM (SELECT * FROM version_rows WHERE json_valid(value))
    WHERE json_type(value) = 'OBJECT' AND json_extract_string(value, '$.id') <> ''
)
SELECT s.order_detail_id, s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id, v.gender AS user_gender,
       CASE WHEN v.id IS NULL THEN 0 ELSE CAST(floor((s.dt - v.birthday) / 365) AS INTEGER) END AS user_age,
       v.level AS user_level, s.sku_price, s.sku_name, s.dt
FROM sales s JOIN orders o ON o.id = s.order_id
LEFT JOIN versions v ON v.id = s.user_id AND v.exec_ts <= o.exec_ts
QUALIFY row_number() OVER (PARTITION BY s.order_detail_id ORDER BY v.exec_ts DESC NULLS LAST, v.change_id DESC, v.row_index DESC) = 1
"""
)
