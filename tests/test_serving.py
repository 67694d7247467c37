"""One search answered by itself equals its answer among all logged requests."""

from __future__ import annotations

import os

from tables import tables_root
from shoplens.operators import search
from shoplens.plans import changes, serving
from shoplens.plans.search import scored_hits


def test_one_search_is_answered_like_the_logged_one(spark):
    root = os.path.join(tables_root(), "sf0.001")
    asked = serving.resolved_requests(spark, root).where("endpoint = 'sale_detail' AND status = 'ok' AND keyword IS NOT NULL")
    replies = {r.request_id: r.response for r in serving.serve_dashboard_requests(spark, root).collect()}
    sales = changes.sale_details(spark, root).checkpoint(eager=True)
    for r in asked.orderBy("request_id").limit(3).collect():
        got = serving.answer_sale_search(sales, r.day, r.keyword, r.page_no or 0, r.page_size or 0).collect()
        assert [g.response for g in got] == [replies[r.request_id]]


def test_best_page_equals_the_page_of_the_full_ranking(spark):
    root = os.path.join(tables_root(), "odd")
    hits = scored_hits(spark, root).checkpoint(eager=True)
    ranked = search.rank_hits(hits)
    for page, size in ((1, 3), (2, 3), (3, 50), (10_001, 1), (0, 5)):
        want = sorted((r.rank, r.order_detail_id) for r in search.paginate(ranked, page, size).collect())
        assert sorted((r.rank, r.order_detail_id) for r in search.best_page(hits, page, size).collect()) == want
