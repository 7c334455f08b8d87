"""Jobs that process the crawler's fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.functions.urls import DEFAULT_SITES, Sites
from reelmood.operators import enrichment, extraction
from reelmood.operators.messages import encode_movie_message
from reelmood.sources.keyed_table import KeyedTable
from reelmood.sources.models import ModelStore
from reelmood.sources.topics import RAW_TOPIC, Broker
from reelmood.streaming.application import process_movies
from reelmood.streaming.runner import drain
from reelmood.workspace import truncate_lineage

PAGE_SCHEMA = (
    "url string, kind string, fetch_id bigint, fetched_at timestamp, html string"
)


def publish_listed_films(
    fetches: DataFrame,
    broker: Broker,
    topic: str = RAW_TOPIC,
    limit: int | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Publish and return one raw movie per film on the budget lists, optionally only the first ``limit``."""
    pages = truncate_lineage(extraction.parse_latest_pages(fetches, sites))
    budget_rows = extraction.parse_budget_rows(pages, sites)
    if limit is not None:
        budget_rows = enrichment.select_first_listed(budget_rows, limit)
    movies = truncate_lineage(enrichment.raw_movies(budget_rows, pages, sites))
    broker.publish(topic, movies.select(encode_movie_message()))
    return movies


def fetch_and_process(
    fetches: DataFrame,
    broker: Broker,
    store: ModelStore,
    state_folder: str,
    limit: int | None = None,
    sites: Sites = DEFAULT_SITES,
) -> None:
    """Process a crawl end to end, through the raw and classified topics to the five result topics."""
    stream_jobs = process_movies(broker, store, state_folder)
    publish_listed_films(fetches, broker, RAW_TOPIC, limit, sites)
    drain(*stream_jobs)


def page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest page for each URL."""
    return KeyedTable(spark, path, PAGE_SCHEMA, ["url"], extraction.FETCH_ORDER)


def merge_fetches(
    fetches: DataFrame, table: KeyedTable, sites: Sites = DEFAULT_SITES
) -> None:
    """Upsert one batch of the fetch log. Failed or older fetches never overwrite a stored page."""
    table.upsert(
        extraction.filter_successful_fetches(fetches).withColumn(
            "kind", sites.kind(col("url"))
        )
    )
