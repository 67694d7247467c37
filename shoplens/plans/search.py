"""Search queries over the sale table: one keyword on one day, or every logged search request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import percent, strict_date, tokenize
from shoplens.operators import search
from shoplens.plans import changes
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources import read_search_requests, table_path

DEFAULT_DAY = "2026-03-05"
DEFAULT_KEYWORD = "Kestrel"


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return changes.sale_details(spark, root)


def search_hits(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of a day whose product name holds every word of the keyword."""
    return search.search_hits(_sales(spark, root), day, keyword).select(*schemas.SALE_COLUMNS)


def search_total(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Number of hits of a search, before paging."""
    return search.search_total(search_hits(spark, root, day, keyword))


def search_gender_counts(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A search's hits by buyer gender, the two largest buckets."""
    return search.gender_counts(search_hits(spark, root, day, keyword))


def search_age_counts(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A search's hits by buyer age, the hundred largest buckets."""
    return search.age_counts(search_hits(spark, root, day, keyword))


def search_gender_shares(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of a search's hits bought by male and by female users."""
    return search.gender_shares(search_hits(spark, root, day, keyword))


def search_age_band_shares(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of a search's hits in the three buyer age bands."""
    return search.age_band_shares(search_hits(spark, root, day, keyword))


def scored_hits(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """All sale columns of each hit, with its BM25 ``score``."""
    sales = _sales(spark, root)
    return search.bm25_scores(search.search_hits(sales, day, keyword), sales, keyword)


def search_ranked_hits(spark: SparkSession, root: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A search's hits ranked by BM25 relevance of the product name."""
    return search.rank_hits(scored_hits(spark, root, day, keyword)).select("order_detail_id", "score", "rank")


def search_page(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """One page of a search's ranked hits, pages numbered from 1."""
    return search.best_page(scored_hits(spark, root, day, keyword), page, size).select(*schemas.SALE_COLUMNS, "rank")


def sale_keyword_suggest(spark: SparkSession, root: str, day: str = DEFAULT_DAY, size: int = 20) -> DataFrame:
    """The most frequent search tokens among a day's sale rows, to suggest keywords."""
    return search.keyword_suggestions(_sales(spark, root), day, size)


# -- replaying the request log ------------------------------------------------
def sale_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged sale searches with a valid ``yyyy-MM-dd`` date: ``request_id, day, page_no, page_size, q``."""
    req = read_search_requests(spark, table_path(root, "search_requests"))
    return (
        req.where("endpoint = 'sale_detail'")
        .selectExpr("*", f"{strict_date('for_date')} AS day")
        .where("day IS NOT NULL")
        .selectExpr(
            "request_id",
            "day",
            "coalesce(page_no, 0) AS page_no",
            "coalesce(page_size, 0) AS page_size",
            f"{search.keyword_tokens('keyword')} AS q",
        )
    )


def stored_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sale columns that searches read, stored once since several steps read them."""
    ensure_checkpoint_dir(spark)
    return _sales(spark, root).select("order_detail_id", "dt", "sku_name", "user_gender", "user_age").checkpoint()


def with_terms(requests: DataFrame) -> DataFrame:
    """Adds ``terms``, the sorted tokens: requests equal in ``day`` and ``terms`` ask the same search."""
    return requests.selectExpr("*", "array_sort(q) AS terms")


def found_names(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """``day, terms, sku_name, hits, score``: the product names that each search finds among its day's sales.

    A search is worked out once, however many requests ask it, and a name once
    a day, however often it is sold. So a sale meets at most as many searches as
    its name has sets of words. Searches and names meet through the search's
    rarest token; the others are looked up in the name. Document frequencies
    and corpus statistics cover the whole sale table.
    """
    toks = tokenize("sku_name")
    names = sales.groupBy("dt", "sku_name").agg(F.expr("count(1) AS hits")).selectExpr("*", f"{toks} AS toks")
    stats = names.selectExpr("named_struct('n', sum(hits), 'avgdl', sum(hits * size(toks)) / sum(hits)) AS s")
    name_tok = names.selectExpr("dt AS day", "sku_name", "hits", "toks", "explode(array_distinct(toks)) AS token")
    searches = requests.where("size(terms) > 0").select("day", "terms").distinct()
    asked = searches.selectExpr("day", "terms", "explode(terms) AS token")
    doc_freq = (
        name_tok.join(asked.select("token").distinct(), "token", "left_semi")
        .groupBy("token")
        .agg(F.expr("sum(hits) AS n_t"))
    )
    weighed = (
        asked.join(doc_freq, "token")
        .groupBy("day", "terms")
        .agg(F.expr("array_sort(collect_list(struct(n_t, token))) AS found"))
        .where("size(found) = size(terms)")
        .selectExpr("*", "found[0].token AS token")
    )
    pairs = (
        weighed.join(name_tok, ["day", "token"])
        .where(search.matches("toks", "terms"))
        .withColumn("_stats", stats.select("s").scalar())
    )
    term = search.bm25_term("_stats.n", "_stats.avgdl", "t.n_t", "size(filter(toks, x -> x = t.token))", "size(toks)")
    return pairs.selectExpr("day", "terms", "sku_name", "hits", f"aggregate(found, 0.0D, (acc, t) -> acc + {term}) AS score")


def search_facets(found: DataFrame, sales: DataFrame, age_buckets: int = 100) -> DataFrame:
    """Each search's hits: ``day, terms, total``, buyers by gender ``m, f`` and by age band ``b0, b1, b2``."""
    buyers = sales.groupBy(F.expr("dt AS day"), "sku_name", "user_gender", "user_age").agg(F.expr("count(1) AS n"))
    counts = (
        found.select("day", "terms", "sku_name")
        .join(buyers, ["day", "sku_name"])
        .groupBy("day", "terms", "user_age")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("coalesce(sum(CASE WHEN user_gender = 'M' THEN n END), 0) AS m"),
            F.expr("coalesce(sum(CASE WHEN user_gender = 'F' THEN n END), 0) AS f"),
        )
    )
    # A search has at most one row for each age here; hits without an age come last and are in no band.
    order = "ORDER BY user_age IS NULL, n DESC, user_age"
    return (
        counts.selectExpr("*", f"row_number() OVER (PARTITION BY day, terms {order}) <= {age_buckets} AS _top")
        .groupBy("day", "terms")
        .agg(
            F.expr("sum(n) AS total"), F.expr("sum(m) AS m"), F.expr("sum(f) AS f"),
            *[F.expr(e) for e in search.band_sums("CASE WHEN _top THEN n END")],
        )
    )


def search_pages(requests: DataFrame, found: DataFrame, sales: DataFrame) -> DataFrame:
    """``day, terms, page_no, page_size, rank, order_detail_id``: the hits on every requested page, each page once.

    Hits of one name differ in their ids only. So a name whose score leaves it
    ``k`` places up to the end of the last page asked for gives its first ``k``
    sales to the ranking, and names beyond that page give none.
    """
    pages = (
        requests.where("page_no >= 1 AND page_size >= 1")
        .select("day", "terms", "page_no", "page_size")
        .distinct()
        .selectExpr("*", "CAST(page_no AS BIGINT) * page_size AS page_end")
    )
    last = pages.groupBy("day", "terms").agg(F.expr("max(page_end) AS last"))
    better = (
        "sum(hits) OVER (PARTITION BY day, terms ORDER BY round(score, 6) DESC) "
        "- sum(hits) OVER (PARTITION BY day, terms, round(score, 6))"
    )
    wanted = found.join(last, ["day", "terms"]).selectExpr("*", f"last - ({better}) AS places").where("places > 0")
    sold = sales.selectExpr(
        "dt AS day", "sku_name", "order_detail_id",
        "row_number() OVER (PARTITION BY dt, sku_name ORDER BY order_detail_id) AS nth",
    )
    hits = wanted.join(sold, ["day", "sku_name"]).where("nth <= places").select("day", "terms", "score", "order_detail_id")
    return (
        search.rank_hits(hits, group_by=["day", "terms"])
        .join(pages, ["day", "terms"])
        .where("rank > page_end - page_size AND rank <= page_end")
        .select("day", "terms", "page_no", "page_size", "rank", "order_detail_id")
    )


def search_request_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each logged sale search with its number of hits."""
    requests = with_terms(sale_search_requests(spark, root))
    counts = found_names(requests, stored_sales(spark, root)).groupBy("day", "terms").agg(F.expr("sum(hits) AS total"))
    return requests.join(counts, ["day", "terms"], "left").selectExpr(
        "request_id", "CAST(coalesce(total, 0) AS BIGINT) AS total"
    )


def search_request_facets(spark: SparkSession, root: str, age_buckets: int = 100) -> DataFrame:
    """Each logged sale search with its gender shares and age-band shares."""
    requests = with_terms(sale_search_requests(spark, root))
    sales = stored_sales(spark, root)
    out = requests.join(search_facets(found_names(requests, sales), sales, age_buckets), ["day", "terms"], "left")
    total = "coalesce(total, 0)"
    return out.selectExpr(
        "request_id",
        f"CAST({total} AS BIGINT) AS total",
        f"{percent('coalesce(m, 0)', total)} AS m_share",
        f"{percent('coalesce(f, 0)', total)} AS f_share",
        *[f"{percent(f'coalesce(b{i}, 0)', total)} AS {name}" for i, name in enumerate(("band_20", "band_20_30", "band_30"))],
    )


def search_request_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ranked rows of each logged sale search's requested page."""
    requests = with_terms(sale_search_requests(spark, root))
    sales = stored_sales(spark, root)
    pages = search_pages(requests, found_names(requests, sales), sales)
    return requests.join(pages, ["day", "terms", "page_no", "page_size"]).select("request_id", "rank", "order_detail_id")
