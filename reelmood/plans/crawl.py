"""Queries that build movie records from the crawler's fetch log."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from reelmood.functions.times import utc_day
from reelmood.jobs import crawl, crawl_changes
from reelmood.operators import enrichment, extraction
from reelmood.operators.results import RESULT_TOPICS
from reelmood.operators.snapshots import current_results
from reelmood.plans import inputs
from reelmood.sources.topics import FolderBroker
from reelmood.workspace import create_scratch_folder

CRAWL_LOADS = 3
# UTC start dates of the second and third incremental crawl loads.
LOAD_STARTS = (date(2024, 2, 10), date(2024, 3, 10))


def upsert_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the fetch log into a table of each URL's latest successful fetch."""
    table = crawl.page_table(spark, create_scratch_folder(spark))
    for load_df in inputs.split_into_loads(
        inputs.fetches(spark, data_dir), "fetch_id", CRAWL_LOADS
    ):
        crawl.merge_fetches(load_df, table)
    return table.read()


def extract_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, budget and worldwide gross of each movie on the budget lists."""
    return extraction.parse_budget_rows(inputs.fetches(spark, data_dir))


def extract_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first hit of each search."""
    return extraction.parse_search_hits(inputs.fetches(spark, data_dir))


def extract_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, genres, rating, year, director and cast from each detail page."""
    return extraction.parse_movie_details(inputs.fetches(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all rated reviews from the review pages."""
    review_lists_df = extraction.parse_review_lists(inputs.fetches(spark, data_dir))
    reviews_df = review_lists_df.select(
        "title_id", posexplode("reviews").alias("review_pos", "review")
    )
    return reviews_df.select("title_id", "review_pos", "review.*")


def attach_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's details with nested reviews, whether or not it appears on a budget page."""
    return enrichment.join_details_with_reviews(inputs.fetches(spark, data_dir))


def enrich_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed movie with its matched title, or with the lookup that failed."""
    return enrichment.build_match_report(
        extract_budgets(spark, data_dir), inputs.fetches(spark, data_dir)
    )


def first_n_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 movies on the budget lists."""
    return enrichment.select_first_listed(extract_budgets(spark, data_dir))


def crawl_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL the crawler still needs to fetch, with the number of listed movies it blocks."""
    return enrichment.find_blocking_urls(
        extract_budgets(spark, data_dir), inputs.fetches(spark, data_dir)
    )


def extraction_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per detail field and day. A spike indicates that the site's markup has changed."""
    return extraction.count_daily_fallbacks(inputs.fetches(spark, data_dir))


def fetch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish one raw record per listed movie."""
    return crawl.publish_listed_films(
        inputs.fetches(spark, data_dir),
        FolderBroker(spark, create_scratch_folder(spark)),
    )


def crawl_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, classify and aggregate movies end to end, and return the five published results."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir)
    crawl.fetch_and_process(
        inputs.fetches(spark, data_dir),
        broker,
        inputs.models(spark, data_dir),
        work_dir,
    )
    return current_results(broker.read(*RESULT_TOPICS))


def publish_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl in three loads, publish each load's new or updated movies, and return all changes."""
    work_dir = create_scratch_folder(spark)
    catalog = crawl_changes.CrawlCatalog(spark, f"{work_dir}/catalog")
    broker = inputs.broker(spark, data_dir, work_dir)
    load_number_col = sum(
        (
            (utc_day(col("fetched_at")) >= start_date).cast("int")
            for start_date in LOAD_STARTS
        ),
        lit(1),
    )

    def publish_load_changes(load_number: int) -> DataFrame:
        load_df = inputs.fetches(spark, data_dir).filter(load_number_col == load_number)
        return crawl_changes.publish_changes(load_df, catalog, broker).select(
            lit(load_number).alias("load_no"), "*"
        )

    return reduce(
        DataFrame.unionByName, map(publish_load_changes, range(1, len(LOAD_STARTS) + 2))
    )
