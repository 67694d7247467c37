"""Searches of the request log: repeated requests and repeated sales add no pairs to work out. All rows are made up."""

from __future__ import annotations

import json
from datetime import date

import pytest

from shoplens.operators import search as ops
from shoplens.plans import search, serving

DAY = date(2026, 3, 5)
NAMES = ("Red Lamp", "Red Lamp Pro", "Blue Lamp", "red red kettle", None)
PAGES = ((1, 3), (2, 3), (9, 7), (400, 50), (0, 5))


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (f"{i:03}", f"o{i}", "1001", None, f"u{i}", "s", None, NAMES[i % 5], DAY, ("M", "F", None)[i % 3], "1", (None, 17, 25, 40)[i % 4])
        for i in range(300)
    ]
    names = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, sku_id string, "
             "sku_price decimal(10,2), sku_name string, dt date, user_gender string, user_level string, user_age int")
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="module")
def requests(spark):
    words = (["red"], ["lamp", "red"], ["red", "lamp"], ["lamp"], ["none"], ["red", "none"], [])
    rows = [(i, DAY, *PAGES[i % 5], words[i % 7]) for i in range(350)]
    schema = "request_id long, day date, page_no int, page_size int, q array<string>"
    return search.with_terms(spark.createDataFrame(rows, schema))


def test_a_search_meets_a_name_once(requests, sales):
    rows = search.found_names(requests, sales).collect()
    found = {(tuple(r.terms), r.sku_name): r.hits for r in rows}
    assert len(rows) == len(found) == 8
    assert found[("lamp", "red"), "Red Lamp"] == 60
    assert {name for terms, name in found if terms == ("red",)} == {"Red Lamp", "Red Lamp Pro", "red red kettle"}


def test_shares_equal_those_of_single_searches(requests, sales):
    facets = {tuple(r.terms): r for r in search.search_facets(search.found_names(requests, sales), sales, age_buckets=2).collect()}
    assert set(facets) == {("red",), ("lamp", "red"), ("lamp",)}
    for terms, got in facets.items():
        hits = ops.search_hits(sales, DAY, " ".join(terms))
        genders = {r.user_gender: r.hits for r in ops.gender_counts(hits).collect()}
        bands = ops.age_counts(hits, 2).selectExpr(*ops.band_sums("hits")).first()
        assert (got.total, got.m, got.f) == (hits.count(), genders["M"], genders["F"])
        assert (got.b0, got.b1, got.b2) == tuple(bands)


def test_pages_equal_those_of_single_searches(requests, sales):
    pages = {}
    for r in search.search_pages(requests, search.found_names(requests, sales), sales).collect():
        pages.setdefault((tuple(r.terms), r.page_no, r.page_size), []).append((r.rank, r.order_detail_id))
    for terms in (("red",), ("lamp", "red"), ("lamp",)):
        word = " ".join(terms)
        ranked = ops.rank_hits(ops.bm25_scores(ops.search_hits(sales, DAY, word), sales, word)).collect()
        for page, size in PAGES:
            want = sorted((r.rank, r.order_detail_id) for r in ranked if (page - 1) * size < r.rank <= page * size and page > 0)
            assert sorted(pages.get((terms, page, size), [])) == want


def test_a_repeated_request_gets_the_same_answer(spark, sales):
    asked = spark.range(3).selectExpr(
        "id AS request_id", "'sale_detail' AS endpoint", f"DATE '{DAY}' AS day", "'lamp red' AS keyword", "1 AS page_no", "2 AS page_size"
    )
    replies = serving._sale_responses(asked, sales).collect()
    one = serving.answer_sale_search(sales, DAY, "Red Lamp", 1, 2).first().response
    assert [r.response for r in replies] == [one] * 3
    assert [row["order_detail_id"] for row in json.loads(one)["detail"]] == ["000", "005"]
