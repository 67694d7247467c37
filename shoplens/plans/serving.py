"""Replaying the dashboard's request log: every request with its full response.

Each logged request is resolved (a missing date means the UTC day it was
asked on), checked, and answered as the dashboard would receive it:

* ``realtime-total``  - ``[{id, name, value}, ...]`` for dau, new_mid, order_amount;
* ``realtime-hour``   - ``{"today": {hour: value}, "yesterday": {hour: value}}``, 24 hours each;
* ``sale_detail``     - ``{total, stat: [{title, options: [{name, value}]}], detail: [rows of the page]}``.

``status`` is ``ok``, ``bad_date``, ``unknown_metric``, ``retired`` (the map
endpoint) or ``unknown_endpoint``; only ``ok`` requests carry a response.
All requests are answered together: per-day figures, hourly series and
search hits are each computed once and joined to the requests that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import percent, quote, series_map, strict_date, utc_date
from shoplens.operators import activity, orders, sales, search
from shoplens.operators import reports as report_ops
from shoplens.operators.reports import TOTAL_NAMES
from shoplens.plans import changes, logs
from shoplens.plans.search import found_names, search_facets, search_pages, with_terms
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources import read_search_requests, table_path

# Responses keep null values (a day without orders has a null amount).
KEEP_NULLS = "map('ignoreNullFields', 'false')"
HOURS = "transform(sequence(0, 23), h -> lpad(CAST(h AS STRING), 2, '0'))"

STATUS = """CASE
    WHEN endpoint = 'realtime-map' THEN 'retired'
    WHEN endpoint NOT IN ('realtime-total', 'realtime-hour', 'sale_detail') THEN 'unknown_endpoint'
    WHEN day IS NULL THEN 'bad_date'
    WHEN endpoint = 'realtime-hour' AND (metric IS NULL OR metric NOT IN ('dau', 'order_amount')) THEN 'unknown_metric'
    ELSE 'ok'
END"""


def resolved_requests(spark: SparkSession, root: str) -> DataFrame:
    """All requests with ``day`` (a missing date means the day asked on) and ``status``."""
    req = read_search_requests(spark, table_path(root, "search_requests"))
    asked_on = utc_date("unix_millis(requested_at)")
    with_day = req.selectExpr("*", f"CASE WHEN for_date IS NULL THEN {asked_on} ELSE {strict_date('for_date')} END AS day")
    return with_day.selectExpr("*", f"{STATUS} AS status")


def _totals_responses(ok: DataFrame, summary: DataFrame) -> DataFrame:
    items = ", ".join(
        f"named_struct('id', '{k}', 'name', '{v}', 'value', CAST({c} AS DOUBLE))"
        for k, v, c in (
            ("dau", TOTAL_NAMES["dau"], "coalesce(dau, 0)"),
            ("new_mid", TOTAL_NAMES["new_mid"], "coalesce(new_mid, 0)"),
            ("order_amount", TOTAL_NAMES["order_amount"], "order_amount"),
        )
    )
    return ok.where("endpoint = 'realtime-total'").join(summary, "day", "left").selectExpr(
        "request_id", f"to_json(array({items}), {KEEP_NULLS}) AS response"
    )


def _hour_responses(ok: DataFrame, series: DataFrame) -> DataFrame:
    req = ok.where("endpoint = 'realtime-hour'").selectExpr("request_id", "metric", "day", f"explode({HOURS}) AS hour")
    t = series.selectExpr("day AS t_day", "hour AS t_hour", "dau AS t_dau", "order_amount AS t_amount")
    y = series.selectExpr("day AS y_day", "hour AS y_hour", "dau AS y_dau", "order_amount AS y_amount")
    j = req.join(t, F.expr("day = t_day AND hour = t_hour"), "left").join(
        y, F.expr("date_sub(day, 1) = y_day AND hour = y_hour"), "left"
    )
    pick = "coalesce(CASE WHEN metric = 'dau' THEN CAST({p}_dau AS DOUBLE) ELSE CAST({p}_amount AS DOUBLE) END, 0.0D)"
    # 24 rows per request: the group is bounded by construction.
    return j.groupBy("request_id").agg(
        F.expr(
            "to_json(named_struct("
            f"'today', {series_map('hour', pick.format(p='t'))}, "
            f"'yesterday', {series_map('hour', pick.format(p='y'))}"
            f"), {KEEP_NULLS}) AS response"
        )
    )


def _sale_responses(ok: DataFrame, sales: DataFrame) -> DataFrame:
    asked = ok.where("endpoint = 'sale_detail'").selectExpr(
        "request_id",
        "day",
        "coalesce(page_no, 0) AS page_no",
        "coalesce(page_size, 0) AS page_size",
        f"{search.keyword_tokens('keyword')} AS q",
    )
    req = with_terms(asked)
    found = found_names(req, sales)
    rows = search_pages(req, found, sales).join(sales, "order_detail_id")
    fields = ", ".join(f"'{c}', {c}" for c in (*schemas.SALE_COLUMNS, "rank"))
    # Page rows in rank order; a page holds at most page_size rows.
    page = ["day", "terms", "page_no", "page_size"]
    detail = rows.groupBy(*page).agg(
        F.expr(f"array_sort(collect_list(named_struct('rank', rank, 'row', named_struct({fields})))) AS _d")
    ).selectExpr(*page, "transform(_d, x -> x.row) AS detail")
    total = "coalesce(total, 0)"
    opt = "named_struct('name', '{n}', 'value', {v})"
    gender = ", ".join(opt.format(n=n, v=percent(f"coalesce({c}, 0)", total)) for n, c in (("M", "m"), ("F", "f")))
    age = ", ".join(
        opt.format(n=n, v=percent(f"coalesce(b{i}, 0)", total)) for i, n in enumerate(("20", "20_30", "30_"))
    )
    return (
        req.join(search_facets(found, sales), ["day", "terms"], "left")
        .join(detail, page, "left")
        .selectExpr(
            "request_id",
            "to_json(named_struct("
            f"'total', CAST({total} AS BIGINT), "
            f"'stat', array(named_struct('title', 'gender', 'options', array({gender})), "
            f"named_struct('title', 'age', 'options', array({age}))), "
            f"'detail', coalesce(detail, array())), {KEEP_NULLS}) AS response",
        )
    )


def answer_sale_search(sales: DataFrame, day, keyword: str | None, page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One product search answered from a sale table: a row whose ``response`` has the total, the shares and the page."""
    request = sales.sparkSession.range(1).selectExpr(
        "id AS request_id", "'sale_detail' AS endpoint", f"{activity.day_literal(day)} AS day",
        f"{quote(keyword)} AS keyword", f"{int(page_no)} AS page_no", f"{int(page_size)} AS page_size",
    )
    return _sale_responses(request, sales).select("response")


def serve_dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request with its resolved day, status and JSON response.

    The daily-active table, the order table and the sale table are each built
    once and checkpointed; every response is read from those, as the live
    service reads its stored tables.
    """
    ensure_checkpoint_dir(spark)
    dau = logs.daily_active_devices(spark, root).checkpoint(eager=True)
    msgs = changes.messages(spark, root)
    order_rows = orders.order_facts(msgs, keep_version=True).checkpoint(eager=True)
    sale_rows = sales.sale_details(order_rows, sales.order_lines(msgs), sales.latest_users(msgs)).checkpoint(eager=True)
    summary = report_ops.activity_summary(activity.daily_counts(dau), orders.daily_order_figures(order_rows))
    dau_hours = dau.groupBy(F.expr("log_date AS day"), F.expr("log_hour AS hour")).agg(F.expr("count(1) AS dau"))
    series = report_ops.full_hourly_series(dau_hours, orders.hourly_order_amounts(order_rows))
    req = resolved_requests(spark, root)
    ok = req.where("status = 'ok'")
    responses = (
        _totals_responses(ok, summary)
        .unionByName(_hour_responses(ok, series))
        .unionByName(_sale_responses(ok, sale_rows))
    )
    return req.join(responses, "request_id", "left").select(
        "request_id", "endpoint", "day", "status", "response"
    )
