"""Running aggregations over the classified topic.

No watermarks are used: movies are counted however late they arrive, so state can never be evicted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, zeroifnull

from reelmood.functions.movie import truncated_mean
from reelmood.functions.times import utc_day
from reelmood.operators import results
from reelmood.operators.messages import decode_classified
from reelmood.operators.snapshots import encode_snapshots
from reelmood.sources.folders import Folder
from reelmood.sources.tables import AppendTable, SnapshotTable, empty_dataframe
from reelmood.sources.topics import CLASSIFIED_TOPIC, EARLIEST, Broker, headers
from reelmood.streaming.runner import (
    MicroBatch,
    StreamJob,
    each_batch,
    materialize_aggregate,
)
from reelmood.streaming.shortlist import RankingSpec, TopKStore, read_state

TOTALS_SCHEMA = "topic string, name string, movies bigint, score_sum bigint, rating_sum decimal(38,6)"
GENRE_SUMS_SCHEMA = (
    "genre string, history_movies bigint, stream_movies bigint, score_sum bigint"
)
ROLLING_SCHEMA = "window_start date, genre string, movies bigint, mean_sentiment double"


def read_scored_stream(
    broker: Broker, topic: str = CLASSIFIED_TOPIC, start: str = EARLIEST
) -> DataFrame:
    """Stream the valid, reviewed movies from a classified topic, with their ``sentiment_score``."""
    return results.scored_movies(decode_classified(broker.stream(topic, start=start)))


def publish_running_results(
    broker: Broker,
    checkpoint: str,
    topic: str = CLASSIFIED_TOPIC,
    start: str = EARLIEST,
    history: DataFrame | None = None,
) -> StreamJob:
    """Maintain the five all-time results and publish each non-empty one to its own topic after every batch.

    A single query computes all five, so each message is parsed once and batch cost scales with the keys updated.
    ``start`` is ``earliest``, ``latest`` or a topic position. Totals are seeded from the classified movies
    in ``history``. Both arguments apply only to a new checkpoint; a restart resumes from the saved state.
    """
    seed_dir = Folder(broker.spark, checkpoint) / "history"
    start_file = Folder(broker.spark, checkpoint) / "start"
    if not start_file.exists():
        if history is not None:
            history_totals = results.aggregate_result_totals(
                results.scored_movies(history)
            )
            SnapshotTable(broker.spark, seed_dir.path, TOTALS_SCHEMA).replace(
                history_totals
            )
        start_file.write_text(broker.position(topic, start))
    # Read the historical totals as a second streaming source so the checkpoint ensures they are added exactly once.
    seed_streams = [
        broker.spark.readStream.schema(TOTALS_SCHEMA).parquet((seed_dir / version).path)
        for version in seed_dir.names()[-1:]
    ]
    totals = results.aggregate_result_totals(
        read_scored_stream(broker, topic, start_file.read_text()), *seed_streams
    )
    top_k_store = TopKStore(
        totals,
        RankingSpec(
            ["topic", "name"], results.leaderboard_groups(), results.leaderboard_order()
        ),
        checkpoint,
    )

    def publish_batch(batch: MicroBatch) -> None:
        snapshots = encode_snapshots(
            results.to_result_entries(top_k_store.after(batch))
        )
        broker.route(
            snapshots.select("*", headers(batch=lit(batch.number))), batch.name
        )

    return each_batch(totals, publish_batch, checkpoint, "update", large_state=True)


def read_result_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the totals for every key from the checkpointed state of ``publish_running_results``."""
    empty_totals = empty_dataframe(spark, TOTALS_SCHEMA)
    return (
        read_state(spark, checkpoint, empty_totals.columns)
        if (Folder(spark, checkpoint) / "commits").names()
        else empty_totals
    )


def leaderboard_table(
    spark: SparkSession, path: str, key: str, key_type: str = "string"
) -> SnapshotTable:
    """Return the table that stores the latest leaderboard from ``publish_leaderboard``."""
    return SnapshotTable(
        spark, path, f"rank int, {key} {key_type}, movies bigint, value int"
    )


def publish_leaderboard(
    scored_movies: DataFrame,
    key: str,
    broker: Broker,
    topic: str,
    table: SnapshotTable,
    checkpoint: str,
) -> StreamJob:
    """Maintain the top ten ``key`` values by mean sentiment in ``table`` and publish snapshots to ``topic``.

    High-cardinality keys are supported, since batch cost scales with the keys updated.
    """
    agg_exprs = count("*").alias("movies"), F.sum("sentiment_score").alias("score_sum")
    totals = scored_movies.groupBy(key).agg(*agg_exprs)
    mean_score = truncated_mean(col("score_sum"), col("movies"))
    top_k_store = TopKStore(
        totals, RankingSpec([key], [], [mean_score.desc(), key]), checkpoint
    )

    def publish_batch(batch: MicroBatch) -> None:
        table.replace(
            results.rank_means(
                top_k_store.after(batch).select(
                    key, "movies", mean_score.alias("value")
                ),
                key,
            )
        )
        leaderboard = table.read().select(
            lit(topic).alias("topic"), col(key).cast("string").alias("name"), "value"
        )
        broker.route(encode_snapshots(leaderboard), batch.name)

    return each_batch(totals, publish_batch, checkpoint, "update", large_state=True)


def genre_totals_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of per-genre totals written by ``maintain_genre_totals``."""
    return SnapshotTable(spark, path, f"{GENRE_SUMS_SCHEMA}, value int")


def maintain_genre_totals(
    history: DataFrame,
    broker: Broker,
    table: SnapshotTable,
    checkpoint: str,
    topic: str = CLASSIFIED_TOPIC,
) -> StreamJob:
    """Maintain per-genre totals across the stored movies in ``history`` and the entire classified topic.

    The history is aggregated once, on the first run. Its totals are then read as a second streaming source, so
    the checkpoint ensures they are added exactly once, like any other batch.
    """
    movie_count = count("*")
    score = col("sentiment_score")
    seed_table = AppendTable(broker.spark, f"{checkpoint}/history", GENRE_SUMS_SCHEMA)
    if not seed_table.folder.names():
        history_by_genre = results.explode_genre_credits(
            results.scored_movies(history)
        ).groupBy("genre")
        seed_table.append(
            history_by_genre.agg(
                movie_count.alias("history_movies"), F.sum(score).alias("score_sum")
            )
        )
    seed_stream = broker.spark.readStream.schema(GENRE_SUMS_SCHEMA).parquet(
        seed_table.folder.path, recursiveFileLookup=True
    )
    live_stream = results.explode_genre_credits(
        read_scored_stream(broker, topic)
    ).select("genre", lit(1).alias("stream_movies"), score.alias("score_sum"))
    agg_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("history_movies", "stream_movies", "score_sum")
    )
    totals = (
        seed_stream.unionByName(live_stream, allowMissingColumns=True)
        .groupBy("genre")
        .agg(*agg_exprs)
    )
    mean_score = truncated_mean(
        col("score_sum"), col("history_movies") + col("stream_movies")
    )
    return materialize_aggregate(
        totals.withColumn("value", mean_score), table, f"{checkpoint}/totals"
    )


def rolling_means_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of windowed means written by ``maintain_rolling_genre_means``."""
    return SnapshotTable(spark, path, ROLLING_SCHEMA)


def maintain_rolling_genre_means(
    broker: Broker,
    table: SnapshotTable,
    checkpoint: str,
    topic: str = CLASSIFIED_TOPIC,
    window_days: int = 7,
) -> StreamJob:
    """Maintain each genre's mean score over sliding windows of ``window_days`` days, starting at each UTC midnight.

    State holds one row per day and genre. Windows are rolled up from these daily totals, so each movie is
    aggregated once instead of once per window.
    """

    def write_rolling_means(batch: MicroBatch) -> None:
        window_start = date_sub("day", col("age")).alias("window_start")
        windows = batch.rows.withColumn(
            "age", explode(lit(list(range(window_days))))
        ).groupBy(window_start, "genre")
        movie_count = F.sum("movies")
        table.replace(
            windows.agg(
                movie_count.alias("movies"),
                (F.sum("score_sum") / movie_count).alias("mean_sentiment"),
            )
        )

    movie_genres = results.explode_genre_credits(read_scored_stream(broker, topic))
    daily_totals = movie_genres.groupBy(
        utc_day(col("sent_at")).alias("day"), "genre"
    ).agg(count("*").alias("movies"), F.sum("sentiment_score").alias("score_sum"))
    return each_batch(daily_totals, write_rolling_means, checkpoint, "complete")
