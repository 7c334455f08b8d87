"""Incrementally updates a movie catalog from a crawl and publishes only new or changed movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelmood.functions.urls import DEFAULT_SITES, Sites
from reelmood.operators import enrichment, extraction
from reelmood.operators.messages import encode_movie_message
from reelmood.schemas import MOVIE_FIELDS, RAW_MOVIE_SCHEMA
from reelmood.sources.keyed_table import KeyedTable
from reelmood.sources.topics import RAW_TOPIC, Broker
from reelmood.workspace import truncate_lineage

LIST_POSITION_KEY = ["list_url", "list_pos"]
LIST_POSITION_SCHEMA = f"list_url string, list_pos int, movie {RAW_MOVIE_SCHEMA.simpleString()}, digest string, revision int"


class CrawlCatalog:
    """State persisted between batches: the latest parsed page per URL and the movie at each list position."""

    def __init__(self, spark: SparkSession, path: str):
        self.pages = KeyedTable(
            spark,
            f"{path}/pages",
            extraction.PARSED_PAGE_SCHEMA,
            ["url"],
            extraction.FETCH_ORDER,
        )
        self.places = KeyedTable(
            spark,
            f"{path}/places",
            LIST_POSITION_SCHEMA,
            LIST_POSITION_KEY,
            ["revision"],
        )

    def movies(self) -> DataFrame:
        """Return the raw movie at each position in the budget lists."""
        return (
            self.places.read()
            .filter(col("digest").isNotNull())
            .select(*LIST_POSITION_KEY, "movie.*")
        )


def publish_changes(
    fetches: DataFrame,
    catalog: CrawlCatalog,
    broker: Broker,
    topic: str = RAW_TOPIC,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Merge a batch of fetches and return the list positions whose ``change_kind`` is new, changed or removed.

    New and changed movies are published. Only the pages in this batch are parsed, and stored movies are compared by
    digest. The job is idempotent: rerunning a batch publishes no duplicates, even after a partial failure.
    """
    catalog.pages.upsert(extraction.parse_latest_pages(fetches, sites))
    pages = catalog.pages.read()
    movies = enrichment.raw_movies(
        extraction.parse_budget_rows(pages, sites), pages, sites
    )
    movie = struct(*MOVIE_FIELDS)
    current = movies.select(
        *LIST_POSITION_KEY,
        movie.alias("movie"),
        sha2(to_json(movie), 256).alias("digest"),
    )
    previous = catalog.places.read().select(
        *LIST_POSITION_KEY, col("digest").alias("before")
    )
    changes = truncate_lineage(
        current.join(previous, LIST_POSITION_KEY, "full").filter(
            ~col("digest").eqNullSafe(col("before"))
        )
    )
    change_count, checksum = changes.agg(
        count("*"), bit_xor(xxhash64(*LIST_POSITION_KEY, "digest"))
    ).first()
    if change_count:
        revision = catalog.places.revision() + 1
        messages = (
            changes.filter(col("digest").isNotNull())
            .select("movie.*")
            .select(encode_movie_message())
        )
        broker.publish(topic, messages, f"catalog-{revision}-{checksum % 2**64:016x}")
        catalog.places.upsert(changes.withColumn("revision", lit(revision)))
    change_kind = (
        when(col("before").isNull(), "new")
        .when(col("digest").isNull(), "removed")
        .otherwise("changed")
    )
    return changes.select(
        *LIST_POSITION_KEY, change_kind.alias("change_kind"), "movie.*"
    )
