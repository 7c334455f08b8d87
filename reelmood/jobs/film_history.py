"""Maintains an SCD Type 2 history of each film's gross, rating, review count and sentiment score.

The table keeps a row for every timestamp at which a film was received, because a late-arriving record can split an
existing validity period. Only rows that start a period carry its ``version`` and ``valid_to``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reelmood.functions.movie import review_count, sentiment_score
from reelmood.operators.films import FILM_KEY
from reelmood.operators.joins import lookup_join
from reelmood.operators.ordering import with_position, with_previous
from reelmood.operators.ranking import latest_per_key
from reelmood.sources.keyed_table import KeyedTable
from reelmood.workspace import truncate_lineage, scratch_scope

TRACKED_COLUMNS = ("gross", "score", "review_count", "sentiment_score")
HISTORY_KEY = (*FILM_KEY, "received_at")
HISTORY_SCHEMA = (
    "title string, year int, received_at timestamp, movie_id bigint, gross bigint, score double, review_count int, "
    "sentiment_score int, version int, valid_to timestamp, revision int"
)


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``merge_film_history``."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, HISTORY_KEY, ["revision"])


def merge_film_history(movies: DataFrame, table: KeyedTable) -> None:
    """Merge one batch of stored movies, recomputing only the affected films and upserting only changed rows."""
    tracked_columns = (
        "gross",
        "score",
        review_count().alias("review_count"),
        sentiment_score().alias("sentiment_score"),
    )
    incoming = movies.filter(col("title") != "").select(
        *HISTORY_KEY, "movie_id", *tracked_columns
    )
    with scratch_scope():
        existing = truncate_lineage(
            lookup_join(
                table.read(), incoming.select(*FILM_KEY).distinct(), FILM_KEY
            ).drop("revision")
        )
        records = truncate_lineage(
            latest_per_key(
                existing.select(incoming.columns).union(incoming),
                HISTORY_KEY,
                ["movie_id"],
            )
        )
        changed = (
            records.join(_build_validity_periods(records), list(HISTORY_KEY), "left")
            .select(existing.columns)
            .subtract(existing)
        )
        table.upsert(changed.withColumn("revision", lit(table.revision() + 1)))


def read_periods(table: KeyedTable) -> DataFrame:
    """Return one row per film and ``version``, with the values in effect from ``valid_from`` to ``valid_to``."""
    period_starts = table.read().filter(col("version").isNotNull())
    return period_starts.select(
        *FILM_KEY,
        "version",
        col("received_at").alias("valid_from"),
        "valid_to",
        *TRACKED_COLUMNS
    )


def _build_validity_periods(records: DataFrame) -> DataFrame:
    """Return each film's state changes, with the ``version`` and ``valid_to`` of the period each one starts."""
    states = with_previous(
        records.select(*HISTORY_KEY, struct(*TRACKED_COLUMNS).alias("state")),
        FILM_KEY,
        ["received_at"],
        "state",
    )
    changes = states.filter(~col("state").eqNullSafe(col("previous"))).select(
        *HISTORY_KEY
    )
    period_starts = with_position(changes, FILM_KEY, ["received_at"])
    period_ends = period_starts.select(
        *FILM_KEY,
        (col("position") - 1).alias("position"),
        col("received_at").alias("valid_to")
    )
    version = (col("position") + 1).cast("int").alias("version")
    return period_starts.join(period_ends, [*FILM_KEY, "position"], "left").select(
        *HISTORY_KEY, version, "valid_to"
    )
