"""Load job inputs from the tables in a data directory."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from reelmood.learning.stop_words import StopWords, read_stop_words
from reelmood.operators.results import RESULT_TOPICS, scored_movies
from reelmood.sources.models import ModelStore
from reelmood.sources.tables import read_table, table_path
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, FolderBroker

LOG_TABLE_BY_TOPIC = {
    RAW_TOPIC: "raw_messages",
    CLASSIFIED_TOPIC: "classified_messages",
    **dict.fromkeys(RESULT_TOPICS, "result_messages"),
}


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classified movies, one row per message delivery."""
    return read_table(spark, data_dir, "movies")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies that have reviews and add their ``sentiment_score``."""
    return scored_movies(movies(spark, data_dir))


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawler's fetch log."""
    return read_table(spark, data_dir, "crawl_pages")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all corpus files, both labelled and unlabelled."""
    return read_table(spark, data_dir, "corpus_files")


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Read the stop words excluded from training."""
    return read_stop_words(read_table(spark, data_dir, "stop_words"))


def models(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the store of saved sentiment classifiers."""
    return ModelStore(spark, table_path(data_dir, "sentiment_models"))


def broker(
    spark: SparkSession, data_dir: str, work_dir: str, *mounted_topics: str
) -> FolderBroker:
    """Create a broker under ``work_dir`` that reads ``mounted_topics`` from the log tables in ``data_dir``."""
    mounts = {
        topic: table_path(data_dir, LOG_TABLE_BY_TOPIC[topic])
        for topic in mounted_topics
    }
    return FolderBroker(spark, f"{work_dir}/topics", mounts)


def split_into_loads(log_df: DataFrame, id_col: str, num_loads: int) -> list[DataFrame]:
    """Split a log into consecutive loads of roughly equal size, using approximate quantiles of ``id_col``."""
    row_id = col(id_col)
    boundaries = log_df.agg(
        percentile_approx(row_id, [index / num_loads for index in range(1, num_loads)])
    ).first()[0]
    boundary_predicates = [
        lit(True),
        *(row_id > boundary for boundary in boundaries or [0] * (num_loads - 1)),
        lit(False),
    ]
    return [
        log_df.filter(is_after_start & ~is_after_end)
        for is_after_start, is_after_end in pairwise(boundary_predicates)
    ]
