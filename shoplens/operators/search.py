"""Keyword search over the sale table: matching, facets, BM25 ranking and paging.

A keyword and a product name are split into the same tokens
(:func:`shoplens.functions.tokenize`); a row matches when its name holds
every distinct keyword token, in any order. An empty keyword matches
nothing. Facets count all hits, not only the returned page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import AGE_BANDS, age_band, percent, quote, tokenize
from shoplens.operators.activity import day_literal
from shoplens.operators.ranking import rank_rows

# BM25 parameters.
K1 = 1.2
B = 0.75

# Hit order: score rounded to 6 places, highest first, then id.
RANK_ORDER = ("round(score, 6) DESC", "order_detail_id ASC")


def keyword_tokens(keyword: str) -> str:
    """Distinct tokens of a keyword expression (a null keyword has none)."""
    return "array_distinct(" + tokenize(f"coalesce({keyword}, '')") + ")"


def matches(name_tokens: str, query_tokens: str) -> str:
    """True when the name tokens include every query token and the query has any."""
    return f"(size({query_tokens}) > 0 AND size(array_except({query_tokens}, {name_tokens})) = 0)"


def search_hits(sales: DataFrame, day, keyword: str | None) -> DataFrame:
    """Sale rows of ``day`` whose product name holds every token of ``keyword``."""
    q = keyword_tokens(quote(keyword))
    return sales.where(f"dt = {day_literal(day)} AND {matches(tokenize('sku_name'), q)}")


def search_total(hits: DataFrame) -> DataFrame:
    """Number of hits (0 when none)."""
    return hits.selectExpr("count(1) AS total")


def top_terms(hits: DataFrame, field: str, size: int, count_col: str = "hits") -> DataFrame:
    """The ``size`` largest buckets of ``field`` (nulls have none); ties go to the smaller key."""
    return (
        hits.where(f"{field} IS NOT NULL")
        .groupBy(field)
        .agg(F.expr(f"count(1) AS {count_col}"))
        .orderBy(F.col(count_col).desc(), F.col(field).asc())
        .limit(size)
    )


def gender_counts(hits: DataFrame, size: int = 2) -> DataFrame:
    """Hits by buyer gender, the ``size`` largest buckets."""
    return top_terms(hits, "user_gender", size)


def age_counts(hits: DataFrame, size: int = 100) -> DataFrame:
    """Hits by buyer age, the ``size`` largest buckets."""
    return top_terms(hits, "user_age", size)


def share_rows(one_row: DataFrame, names, count_cols, total: str) -> DataFrame:
    """Turns one row of counts into ``(name, value)`` percent rows, in the given order."""
    items = ", ".join(
        f"named_struct('name', {quote(n)}, 'value', {percent(c, total)})" for n, c in zip(names, count_cols)
    )
    return one_row.selectExpr(f"inline(array({items}))")


def gender_shares(hits: DataFrame) -> DataFrame:
    """Percent of hits bought by ``M`` and by ``F``; the divisor is all hits."""
    agg = hits.selectExpr(
        "count(1) AS total", "count_if(user_gender = 'M') AS m", "count_if(user_gender = 'F') AS f"
    )
    return share_rows(agg, ("M", "F"), ("m", "f"), "total")


def band_sums(count_col: str) -> list[str]:
    """Aggregate expressions summing ``count_col`` into the age bands ``b0``, ``b1``, ``b2``."""
    return [
        f"coalesce(sum(CASE WHEN {age_band('user_age')} = {quote(b)} THEN {count_col} END), 0) AS b{i}"
        for i, b in enumerate(AGE_BANDS)
    ]


def age_band_shares(hits: DataFrame, buckets: int = 100) -> DataFrame:
    """Percent of hits in each age band, counted over the top ``buckets`` age buckets."""
    per_band = age_counts(hits, buckets).selectExpr(*band_sums("hits"))
    # The total is a one-row aggregate, evaluated once as a scalar subquery.
    with_total = per_band.withColumn("total", search_total(hits).select("total").scalar())
    return share_rows(with_total, AGE_BANDS, ("b0", "b1", "b2"), "total")


def bm25_term(n_docs: str, avgdl: str, n_t: str, tf: str, doc_len: str) -> str:
    """One token's BM25 contribution (k1 = 1.2, b = 0.75, idf = ln(1 + (N - n + 0.5) / (n + 0.5)))."""
    idf = f"ln(1.0 + ({n_docs} - {n_t} + 0.5) / ({n_t} + 0.5))"
    norm = f"{K1} * ({1 - B} + {B} * CAST({doc_len} AS DOUBLE) / {avgdl})"
    return f"({idf} * CAST({tf} AS DOUBLE) * {K1 + 1} / (CAST({tf} AS DOUBLE) + {norm}))"


def bm25_scores(hits: DataFrame, corpus: DataFrame, keyword: str | None) -> DataFrame:
    """Adds ``score``: BM25 of each hit's name for ``keyword``, statistics over all of ``corpus``.

    ``corpus`` is the whole sale table. Its size, mean name length and the
    document frequency of each keyword token are aggregates evaluated once
    as scalar subqueries; the frequencies form a map with one entry per
    keyword token, so the hits are scored in place with no join.
    """
    q = keyword_tokens(quote(keyword))
    toks = tokenize("sku_name")
    stats = corpus.selectExpr(f"size({toks}) AS dl").selectExpr("named_struct('n', count(1), 'avgdl', avg(dl)) AS s")
    doc_freq = (
        corpus.selectExpr(f"explode(array_intersect(array_distinct({toks}), {q})) AS token")
        .groupBy("token")
        .agg(F.expr("count(1) AS n_t"))
        .selectExpr("map_from_entries(collect_list(struct(token, n_t))) AS m")
    )
    # Subqueries cannot sit inside a lambda, so their values ride along as columns.
    scored = hits.withColumns(
        {"_stats": stats.select("s").scalar(), "_dfm": doc_freq.select("m").scalar()}
    ).selectExpr("*", f"{toks} AS _toks")
    term = bm25_term("_stats.n", "_stats.avgdl", "coalesce(element_at(_dfm, t), 0)", "size(filter(_toks, x -> x = t))", "size(_toks)")
    return scored.selectExpr("*", f"aggregate({q}, 0.0D, (acc, t) -> acc + {term}) AS score").drop(
        "_stats", "_dfm", "_toks"
    )


def rank_hits(scored: DataFrame, group_by=()) -> DataFrame:
    """Adds ``rank``: position by score rounded to 6 places (descending), then id."""
    return rank_rows(scored, RANK_ORDER, group_by=group_by)


def paginate(ranked: DataFrame, page: int, size: int) -> DataFrame:
    """Rows with ``(page - 1) * size < rank <= page * size``; nothing for page or size below 1."""
    if page < 1 or size < 1:
        return ranked.where("false")
    return ranked.where(f"rank > {(page - 1) * size} AND rank <= {page * size}")


FAR_PAGE = 10_000


def best_page(scored: DataFrame, page: int, size: int) -> DataFrame:
    """``paginate(rank_hits(scored), page, size)`` without ranking all hits.

    Every task keeps only its best ``page * size`` hits and those few are put in
    order. Pages beyond the first ``FAR_PAGE`` hits are read from the full ranking.
    """
    if page < 1 or size < 1 or page * size > FAR_PAGE:
        return paginate(rank_hits(scored), page, size)
    best = scored.orderBy(F.expr("round(score, 6)").desc(), "order_detail_id").limit(page * size)
    return paginate(best.selectExpr("*", f"row_number() OVER (ORDER BY {', '.join(RANK_ORDER)}) AS rank"), page, size)


def keyword_suggestions(sales: DataFrame, day, size: int = 20) -> DataFrame:
    """The ``size`` tokens found in most of ``day``'s sale rows: ``token, hits``; ties go to the smaller token.

    Each row counts a token once. The count is combined map-side, so a very
    common token costs one small shuffle.
    """
    return (
        sales.where(f"dt = {day_literal(day)}")
        .selectExpr(f"explode(array_distinct({tokenize('sku_name')})) AS token")
        .groupBy("token")
        .agg(F.expr("count(1) AS hits"))
        .orderBy(F.col("hits").desc(), F.col("token").asc())
        .limit(size)
    )
