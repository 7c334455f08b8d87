"""Enrich budget rows by joining each film name to its search hit, detail page and reviews page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from reelmood.functions.urls import DEFAULT_SITES, REVIEWS, Sites
from reelmood.operators import extraction
from reelmood.operators.joins import lookup_join
from reelmood.operators.ranking import top_k

MATCHED = "matched"
DEFAULT_FILM_LIMIT = 5000


def select_first_listed(
    budget_rows: DataFrame, limit: int = DEFAULT_FILM_LIMIT
) -> DataFrame:
    """Return the first ``limit`` budget rows in list order, ranked from 1."""
    return top_k(budget_rows, ["list_url", "list_pos"], limit)


def join_details_with_reviews(
    fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Join each detail page to its title's ``reviews`` array, dropping titles without a reviews page."""
    details = extraction.parse_movie_details(fetches, sites)
    return lookup_join(
        details, extraction.parse_review_lists(fetches, sites), "title_id"
    ).select(*details.columns, "reviews")


def build_match_report(
    budget_rows: DataFrame, fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Add the match ``outcome``, the search hit's ``title_id`` and, if fully matched, the ``title`` to each budget row.

    Reviews pages only need an existence check here, so their HTML is neither read nor parsed.
    """
    review_fetches = extraction.filter_successful_fetches(fetches).filter(
        sites.is_kind(col("url"), REVIEWS)
    )
    reviewed_titles = review_fetches.select(
        sites.subject(col("url"), REVIEWS).alias("title_id")
    ).distinct()
    matches = _join_pages(budget_rows, fetches, reviewed_titles, sites)
    title = when(col("outcome") == MATCHED, col("title"))
    return matches.select(
        *budget_rows.columns, "outcome", "title_id", title.alias("title")
    )


def raw_movies(
    budget_rows: DataFrame, fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Build one raw movie per budget row. If any page is missing, only its ``budget`` and ``gross`` are populated."""
    matches = _join_pages(
        budget_rows, fetches, extraction.parse_review_lists(fetches, sites), sites
    )
    is_matched = col("outcome") == MATCHED
    fields = (
        when(is_matched, col(name)).alias(name)
        for name in (*extraction.DETAIL_FIELDS, "reviews")
    )
    return matches.select("list_url", "list_pos", "budget", "gross", *fields)


def find_blocking_urls(
    budget_rows: DataFrame, fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Count blocked budget rows by the URL of their first missing page, and include that URL's fetch history."""
    name_counts = budget_rows.groupBy("name").agg(count("*").alias("rows"))
    hits = extraction.parse_search_hits(fetches, sites).withColumn(
        "searched", lit(True)
    )
    required_urls = when(
        col("searched").isNull(), array(sites.search_url(col("name")))
    ).when(
        col("title_id").isNotNull(),
        array(sites.link_url(col("href")), sites.reviews_url(col("title_id"))),
    )
    routes = (
        name_counts.join(hits, "name", "left")
        .groupBy(required_urls.alias("route"))
        .agg(F.sum("rows").alias("rows"))
    )
    steps = routes.select("*", posexplode("route").alias("step", "url"))
    missing = lookup_join(
        steps, summarize_fetch_history(fetches), "url", "left"
    ).filter(~col("has_page").eqNullSafe(True))
    fetch_summary = struct(
        "url", zeroifnull("attempts").alias("attempts"), "last_status"
    )
    blocked = missing.groupBy("route", "rows").agg(
        min_by(fetch_summary, "step").alias("first")
    )
    return (
        blocked.groupBy("first.url", "first.attempts", "first.last_status")
        .agg(F.sum("rows").alias("blocked_rows"))
        .select("url", "blocked_rows", "attempts", "last_status")
    )


def summarize_fetch_history(fetches: DataFrame) -> DataFrame:
    """Return the number of distinct ``attempts``, the ``last_status`` and whether any fetch succeeded, per ``url``."""
    attempts = fetches.select("url", "fetch_id", "fetched_at", "status").distinct()
    return attempts.groupBy("url").agg(
        count("*").alias("attempts"),
        max_by("status", struct(*extraction.FETCH_ORDER)).alias("last_status"),
        bool_or(col("status").eqNullSafe(extraction.STATUS_OK)).alias("has_page"),
    )


def _join_pages(
    budget_rows: DataFrame, fetches: DataFrame, reviews: DataFrame, sites: Sites
) -> DataFrame:
    """Left-join the three page tables to the budget rows, widest last. Join keys are unique, so there is no fan-out."""
    hits = extraction.parse_search_hits(fetches, sites).select(
        "name",
        "title_id",
        sites.link_url(col("href")).alias("url"),
        lit(True).alias("has_search_page"),
    )
    details = extraction.parse_movie_details(fetches, sites).drop("title_id")
    joined = lookup_join(budget_rows, hits, "name", "left")
    joined = lookup_join(
        joined, details.withColumn("has_detail_page", lit(True)), "url", "left"
    )
    joined = lookup_join(
        joined, reviews.withColumn("has_reviews_page", lit(True)), "title_id", "left"
    )
    outcome = (
        when(col("has_search_page").isNull(), "no_search_page")
        .when(col("title_id").isNull(), "no_hit")
        .when(col("has_detail_page").isNull(), "no_detail_page")
        .when(col("has_reviews_page").isNull(), "no_reviews_page")
        .otherwise(MATCHED)
    )
    return joined.withColumn("outcome", outcome)
