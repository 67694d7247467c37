"""Reference SQL (DuckDB) for the search queries (day 2026-03-05, keyword "Kestrel")."""

from shoplens.plans.changes_sql import _SALES

# Tokenizer: lower-case, a space around each Han character, then runs of letters and digits.
_TOKENS = "regexp_extract_all(regexp_replace(lower({x}), '(\\p{{Han}})', ' \\1 ', 'g'), '[\\p{{L}}\\p{{N}}]+')"

_HITS = (
    _SALES
    + """,
st AS (SELECT *, """
    + _TOKENS.format(x="sku_name")
    + """ AS toks FROM sales),
q AS (SELECT DISTINCT unnest("""
    + _TOKENS.format(x="'Kestrel'")
    + """) AS token),
hits AS (
    SELECT st.* FROM st
    WHERE dt = DATE '2026-03-05'
      AND (SELECT count(*) FROM q) > 0
      AND (SELECT count(*) FROM q WHERE NOT list_contains(st.toks, q.token)) = 0
)"""
)

_SALE_COLS = "order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age, user_level, sku_price, sku_name, dt"

SEARCH_HITS_SQL = _HITS + f"\nSELECT {_SALE_COLS} FROM hits\n"

SEARCH_TOTAL_SQL = _HITS + "\nSELECT count(*) AS total FROM hits\n"

SEARCH_GENDER_COUNTS_SQL = (
    _HITS
    + """
SELECT user_gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL
GROUP BY user_gender ORDER BY hits DESC, user_gender LIMIT 2
"""
)

SEARCH_AGE_COUNTS_SQL = (
    _HITS
    + """
SELECT user_age, count(*) AS hits FROM hits WHERE user_age IS NOT NULL
GROUP BY user_age ORDER BY hits DESC, user_age LIMIT 100
"""
)

SEARCH_GENDER_SHARES_SQL = (
    _HITS
    + """,
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE user_gender = 'M') AS m,
             count(*) FILTER (WHERE user_gender = 'F') AS f FROM hits)
SELECT 'M' AS name, CASE WHEN total = 0 THEN 0.0 ELSE floor(m * 1000.0 / total + 0.5) / 10.0 END AS value FROM t
UNION ALL
SELECT 'F', CASE WHEN total = 0 THEN 0.0 ELSE floor(f * 1000.0 / total + 0.5) / 10.0 END FROM t
"""
)

SEARCH_AGE_BAND_SHARES_SQL = (
    _HITS
    + """,
ages AS (
    SELECT user_age, count(*) AS n FROM hits WHERE user_age IS NOT NULL
    GROUP BY user_age ORDER BY n DESC, user_age LIMIT 100
),
bands AS (
    SELECT coalesce(sum(n) FILTER (WHERE user_age < 20), 0) AS b0,
           coalesce(sum(n) FILTER (WHERE user_age >= 20 AND user_age < 30), 0) AS b1,
           coalesce(sum(n) FILTER (WHERE user_age >= 30), 0) AS b2,
           (SELECT count(*) FROM hits) AS total
    FROM ages
)
SELECT '20' AS name, CASE WHEN total = 0 THEN 0.0 ELSE floor(b0 * 1000.0 / total + 0.5) / 10.0 END AS value FROM bands
UNION ALL SELECT '20_30', CASE WHEN total = 0 THEN 0.0 ELSE floor(b1 * 1000.0 / total + 0.5) / 10.0 END FROM bands
UNION ALL SELECT '30_', CASE WHEN total = 0 THEN 0.0 ELSE floor(b2 * 1000.0 / total + 0.5) / 10.0 END FROM bands
"""
)

_RANKED = (
    _HITS
    + """,
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM st),
dfreq AS (
    SELECT q.token, (SELECT count(*) FROM st WHERE list_contains(st.toks, q.token)) AS n_t FROM q
),
terms AS (
    SELECT h.order_detail_id,
           ln(1 + (s.n_docs - d.n_t + 0.5) / (d.n_t + 0.5))
             * len(list_filter(h.toks, lambda x: x = d.token)) * 2.2
             / (len(list_filter(h.toks, lambda x: x = d.token)) + 1.2 * (0.25 + 0.75 * len(h.toks) / s.avgdl)) AS term
    FROM hits h CROSS JOIN dfreq d CROSS JOIN stats s
),
scored AS (SELECT order_detail_id, sum(term) AS score FROM terms GROUP BY order_detail_id),
ranked AS (
    SELECT order_detail_id, score,
           CAST(row_number() OVER (ORDER BY round(score, 6) DESC, order_detail_id) AS INTEGER) AS rank
    FROM scored
)"""
)

SEARCH_RANKED_HITS_SQL = _RANKED + "\nSELECT order_detail_id, score, rank FROM ranked\n"

SEARCH_PAGE_SQL = (
    _RANKED
    + f"""
SELECT {', '.join('h.' + c for c in _SALE_COLS.split(', '))}, r.rank
FROM ranked r JOIN hits h USING (order_detail_id)
WHERE r.rank > 0 AND r.rank <= 10
"""
)

# Logged sale searches with a valid date, their distinct keyword tokens, and their hits.
_REQUEST_HITS = (
    _SALES
    + """,
st AS (SELECT *, """
    + _TOKENS.format(x="sku_name")
    + """ AS toks FROM sales),
req AS (
    SELECT request_id, CAST(for_date AS DATE) AS day, coalesce(page_no, 0) AS page_no, coalesce(page_size, 0) AS page_size,
           list_distinct("""
    + _TOKENS.format(x="coalesce(keyword, '')")
    + """) AS q
    FROM search_requests
    WHERE endpoint = 'sale_detail'
      AND coalesce(regexp_full_match(for_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(for_date, '%Y-%m-%d') IS NOT NULL, false)
),
rhits AS (
    SELECT r.request_id, s.*
    FROM req r JOIN st s ON s.dt = r.day
    WHERE len(r.q) > 0 AND len(list_filter(r.q, lambda t: NOT list_contains(s.toks, t))) = 0
)"""
)

SEARCH_REQUEST_HIT_COUNTS_SQL = (
    _REQUEST_HITS
    + """
SELECT r.request_id, (SELECT count(*) FROM rhits h WHERE h.request_id = r.request_id) AS total FROM req r
"""
)

SEARCH_REQUEST_FACETS_SQL = (
    _REQUEST_HITS
    + """,
ages AS (
    SELECT request_id, user_age, count(*) AS n,
           row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, user_age) AS k
    FROM rhits WHERE user_age IS NOT NULL GROUP BY request_id, user_age
),
counts AS (
    SELECT r.request_id,
           (SELECT count(*) FROM rhits h WHERE h.request_id = r.request_id) AS total,
           (SELECT count(*) FROM rhits h WHERE h.request_id = r.request_id AND user_gender = 'M') AS m,
           (SELECT count(*) FROM rhits h WHERE h.request_id = r.request_id AND user_gender = 'F') AS f,
           coalesce((SELECT sum(n) FROM ages a WHERE a.request_id = r.request_id AND k <= 100 AND user_age < 20), 0) AS b0,
           coalesce((SELECT sum(n) FROM ages a WHERE a.request_id = r.request_id AND k <= 100 AND user_age >= 20 AND user_age < 30), 0) AS b1,
           coalesce((SELECT sum(n) FROM ages a WHERE a.request_id = r.request_id AND k <= 100 AND user_age >= 30), 0) AS b2
    FROM req r
)
SELECT request_id, total,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(m * 1000.0 / total + 0.5) / 10.0 END AS m_share,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(f * 1000.0 / total + 0.5) / 10.0 END AS f_share,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(b0 * 1000.0 / total + 0.5) / 10.0 END AS band_20,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(b1 * 1000.0 / total + 0.5) / 10.0 END AS band_20_30,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(b2 * 1000.0 / total + 0.5) / 10.0 END AS band_30
FROM counts
"""
)

SEARCH_REQUEST_PAGES_SQL = (
    _REQUEST_HITS
    + """,
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM st),
rtok AS (SELECT DISTINCT request_id, unnest(q) AS token FROM req),
dfreq AS (
    SELECT token, (SELECT count(*) FROM st WHERE list_contains(st.toks, d.token)) AS n_t
    FROM (SELECT DISTINCT token FROM rtok) d
),
terms AS (
    SELECT h.request_id, h.order_detail_id,
           ln(1 + (s.n_docs - d.n_t + 0.5) / (d.n_t + 0.5))
             * len(list_filter(h.toks, lambda x: x = d.token)) * 2.2
             / (len(list_filter(h.toks, lambda x: x = d.token)) + 1.2 * (0.25 + 0.75 * len(h.toks) / s.avgdl)) AS term
    FROM rhits h JOIN rtok t ON t.request_id = h.request_id JOIN dfreq d ON d.token = t.token CROSS JOIN stats s
),
ranked AS (
    SELECT request_id, order_detail_id,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(sum(term), 6) DESC, order_detail_id) AS INTEGER) AS rank
    FROM terms GROUP BY request_id, order_detail_id
)
SELECT k.request_id, k.rank, k.order_detail_id
FROM ranked k JOIN req r USING (request_id)
WHERE r.page_no >= 1 AND r.page_size >= 1 AND k.rank > (r.page_no - 1) * r.page_size AND k.rank <= r.page_no * r.page_size
"""
)

SALE_KEYWORD_SUGGEST_SQL = (
    _SALES
    + """,
st AS (SELECT list_distinct("""
    + _TOKENS.format(x="sku_name")
    + """) AS toks FROM sales WHERE dt = DATE '2026-03-05')
SELECT token, count(*) AS hits FROM (SELECT unnest(toks) AS token FROM st)
GROUP BY token ORDER BY hits DESC, token LIMIT 20
"""
)
