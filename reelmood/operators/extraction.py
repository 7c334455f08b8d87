"""Parse a crawler's fetch log into typed rows: budgets, search hits, movie details and reviews.

The log has one row per fetch: ``fetch_id``, ``url``, ``fetched_at``, ``status`` and ``html``. Jobs that need several
page kinds should materialise the output of ``parse_latest_pages`` and pass it to the extractors instead of the log.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.functions import markup
from reelmood.functions.text import (
    parse_decimal,
    parse_dollars,
    parse_integer,
    trim_whitespace,
)
from reelmood.functions.times import utc_day
from reelmood.functions.urls import (
    BUDGETS,
    DEFAULT_SITES,
    DETAIL,
    REVIEWS,
    SEARCH,
    Sites,
)
from reelmood.operators.costly import repartition_if_small
from reelmood.operators.ranking import latest_per_key

STATUS_OK = 200
FETCH_ORDER = ("fetched_at", "fetch_id")
DETAIL_FIELDS = ("title", "genres", "score", "year", "director", "actors")
# Table cells for each film in a budget list, in column order.
BUDGET_CELLS = ("rank", "date", "name", "budget", "home_gross", "world_gross")
# Detail page titles end with " - " followed by the four-letter site name.
SITE_SUFFIX_LENGTH = 7
# Maps each page kind to its raw field extractor and the DDL schema of its output.
EXTRACTORS = {
    BUDGETS: (markup.pick_cells, "cells array<string>"),
    SEARCH: (markup.pick_first_hit, "href string"),
    DETAIL: (
        markup.pick_marked_spans,
        "page_title string, spans array<struct<itemprop:string,id:string,text:string>>",
    ),
    REVIEWS: (
        markup.pick_headings,
        "headings array<struct<title:string,stars:string,content:string>>",
    ),
}
PARSED_PAGE_SCHEMA = ", ".join(
    [
        "url string, fetch_id bigint, fetched_at timestamp, kind string",
        *(ddl for _, ddl in EXTRACTORS.values()),
    ]
)


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep fetches that returned HTTP 200."""
    return fetches.where(col("status") == STATUS_OK).select(
        "url", "fetch_id", "fetched_at", "html"
    )


def parse_latest_pages(
    fetches: DataFrame,
    sites: Sites = DEFAULT_SITES,
    kinds: Sequence[str] = tuple(EXTRACTORS),
) -> DataFrame:
    """Parse the latest successful fetch per URL of the given kinds, replacing its HTML with ``kind`` and raw fields.

    Filtering and deduplication run first because parsing is far more expensive.
    """
    url = col("url")
    matching_fetches = filter_successful_fetches(fetches).where(
        reduce(or_, (sites.is_kind(url, kind) for kind in kinds))
    )
    kind = coalesce(*(when(sites.is_kind(url, kind), kind) for kind in kinds))
    return _extract_raw_fields(
        latest_per_key(matching_fetches, ["url"], FETCH_ORDER).withColumn("kind", kind),
        kinds,
    )


def parse_budget_rows(fetches: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Return one row per listed film: ``list_url``, ``list_pos``, ``name``, ``budget`` and worldwide ``gross``.

    A page's cells are split into groups of six because the HTML row tags are unreliable. An incomplete
    trailing group is dropped, and non-integer amounts become null.
    """
    pages = _get_parsed_pages(fetches, BUDGETS, sites)

    def get_column_cells(name: str) -> Column:
        offset = BUDGET_CELLS.index(name)
        return F.filter(
            "cells", lambda _, index: index % len(BUDGET_CELLS) == offset
        ).alias(name)

    groups = arrays_zip(
        get_column_cells("name"),
        get_column_cells("budget"),
        get_column_cells("world_gross"),
    )
    films = pages.select(
        col("url").alias("list_url"), posexplode(groups).alias("list_pos", "film")
    )
    return films.where(col("film.world_gross").isNotNull()).select(
        "list_url",
        "list_pos",
        trim_whitespace(col("film.name")).alias("name"),
        parse_dollars(col("film.budget")).alias("budget"),
        parse_dollars(col("film.world_gross")).alias("gross"),
    )


def parse_search_hits(fetches: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Return each searched ``name`` with the ``href`` and ``title_id`` of its first hit, or nulls if it has none."""
    pages = _get_parsed_pages(fetches, SEARCH, sites)
    name = sites.subject(col("url"), SEARCH)
    return pages.select(
        name.alias("name"), "href", get(split("href", "/"), 2).alias("title_id")
    )


def parse_movie_details(fetches: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Return one row per detail page: ``url``, ``title_id`` and the ``DETAIL_FIELDS``."""
    details = _with_detail_fields(_get_parsed_pages(fetches, DETAIL, sites))
    return details.select(
        "url", sites.subject(col("url"), DETAIL).alias("title_id"), *DETAIL_FIELDS
    )


def parse_review_lists(fetches: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Return ``title_id`` and the ordered ``reviews`` per reviews page, dropping reviews that lack a rating or body."""
    pages = _get_parsed_pages(fetches, REVIEWS, sites)

    def parse_review(heading: Column) -> Column:
        score = parse_decimal(substring_index(heading["stars"], "/", 1))
        return struct(
            heading["title"].alias("title"),
            score.alias("score"),
            heading["content"].alias("content"),
        )

    reviews = F.filter(
        transform("headings", parse_review),
        lambda review: review["score"].isNotNull() & review["content"].isNotNull(),
    )
    return pages.select(
        sites.subject(col("url"), REVIEWS).alias("title_id"), reviews.alias("reviews")
    )


def count_daily_fallbacks(
    fetches: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Count the detail ``pages`` fetched per UTC day, and how many fell back to each field's default value."""
    pages = (
        filter_successful_fetches(fetches)
        .where(sites.is_kind(col("url"), DETAIL))
        .dropDuplicates(["fetch_id"])
    )
    daily_pages = pages.select(
        utc_day(col("fetched_at")).alias("day"), lit(DETAIL).alias("kind"), "html"
    )
    details = _with_detail_fields(_extract_raw_fields(daily_pages, [DETAIL]))
    return details.groupBy("day").agg(
        count("*").alias("pages"),
        count_if(col("title") == "").alias("no_title"),
        count_if(size("genres") == 0).alias("no_genres"),
        count_if(col("score") == 0).alias("no_score"),
        count_if(col("year") == 0).alias("no_year"),
        count_if(col("director") == "").alias("no_director"),
        count_if(size("actors") == 0).alias("no_actors"),
    )


def _get_parsed_pages(fetches: DataFrame, kind: str, sites: Sites) -> DataFrame:
    is_raw_log = "html" in fetches.columns
    return (
        parse_latest_pages(fetches, sites, [kind])
        if is_raw_log
        else fetches.where(col("kind") == kind)
    )


def _with_detail_fields(pages: DataFrame) -> DataFrame:
    """Add the detail fields. Each defaults independently to ``''``, 0 or an empty array."""

    def get_span_texts(attribute: str, value: str) -> Column:
        return F.filter("spans", lambda span: span[attribute] == value)["text"]

    def get_first_text(attribute: str, value: str) -> Column:
        return get(get_span_texts(attribute, value), 0)

    title = left("page_title", length("page_title") - SITE_SUFFIX_LENGTH)
    year_text = regexp_extract(get_first_text("id", "titleYear"), r"(?s)\A.(.*).\z", 1)
    fields = {
        "title": coalesce(title, lit("")),
        "genres": get_span_texts("itemprop", "genre"),
        "score": zeroifnull(parse_decimal(get_first_text("itemprop", "ratingValue"))),
        "year": zeroifnull(parse_integer(year_text)),
        "director": coalesce(
            trim_whitespace(get_first_text("itemprop", "director")), lit("")
        ),
        "actors": transform(
            get_span_texts("itemprop", "actors"),
            lambda name: replace(trim_whitespace(name), lit(",")),
        ),
    }
    return pages.withColumns(fields)


def _extract_raw_fields(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse each page once and replace its ``html`` with the raw fields for its ``kind``."""
    extracted_ddl = ", ".join(EXTRACTORS[kind][1] for kind in kinds)
    passthrough_schema = pages.drop("html").schema
    extracted_schema = StructType.fromDDL(extracted_ddl)
    arrow_schema = to_arrow_schema(extracted_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_pages = zip(batch["kind"].to_pylist(), batch["html"])
            rows = [
                EXTRACTORS[kind][0](markup.Page(html.as_py()))
                for kind, html in raw_pages
            ]
            passthrough = batch.drop_columns("html")
            extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                [*passthrough.columns, *extracted.columns],
                [*passthrough.column_names, *extracted.column_names],
            )

    return repartition_if_small(pages).mapInArrow(
        parse_batches, StructType([*passthrough_schema, *extracted_schema])
    )
