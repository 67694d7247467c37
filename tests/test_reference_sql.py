"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest scale and on the folder of odd rows (nulls, repeated
rows and keys, malformed text).
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import duck
from shoplens.plans import alerts, alerts_sql, changes, changes_sql, jobs, logs, logs_sql, reports, reports_sql, search, search_sql

CASES = {
    logs: (logs_sql, ["log_rejects", "typed_startup_logs", "typed_event_logs", "daily_active_devices", "dau_total",
                      "dau_hourly", "new_devices", "dau_dedup_metrics", "device_first_seen", "device_retention",
                      "device_sessions"]),
    jobs: (logs_sql, ["daily_active_batches"]),
    changes: (changes_sql, ["change_ingest", "change_rejects", "order_facts", "order_amount_total", "order_amount_hourly",
                            "typed_order_lines", "user_dimension", "sale_details", "order_line_pairing",
                            "unjoined_order_lines", "sale_detail_tokens", "province_sales_map", "first_purchase_orders",
                            "order_table_reconciliation"]),
    reports: (reports_sql, ["realtime_totals", "realtime_hour", "daily_activity_summary", "hourly_series_all_days",
                            "realtime_totals_all_requests", "realtime_hour_all_requests",
                            "dashboard_activity_tiles"]),
    search: (search_sql, ["search_hits", "search_total", "search_gender_counts", "search_age_counts",
                          "search_gender_shares", "search_age_band_shares", "search_ranked_hits", "search_page",
                          "search_request_hit_counts", "search_request_facets", "search_request_pages",
                          "sale_keyword_suggest"]),
    alerts: (alerts_sql, ["device_window_profiles", "alert_candidates", "coupon_alerts", "alert_daily_summary"]),
}
PARAMS = [(mod, sql_mod, name) for mod, (sql_mod, names) in CASES.items() for name in names]
PARAMS.append((jobs, changes_sql, "sale_details_as_of_order"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,sql_mod,name", PARAMS, ids=[p[2] for p in PARAMS])
def test_query_matches_reference_sql(spark, folder, mod, sql_mod, name):
    import os

    from tables import tables_root

    root = os.path.join(tables_root(), folder)
    df = getattr(mod, name)(spark, root)
    assert_same_rows(df, duck(root, getattr(sql_mod, f"{name.upper()}_SQL")), f"{name}@{folder}")
