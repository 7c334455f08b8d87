"""Encode, decode and chart snapshots. A snapshot is a complete result as a JSON object of names to integers.

Snapshots within a topic are ordered by ``sent_at`` and then ``message_id``, never by arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    forall,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegerType, MapType, StringType

from reelmood.functions import json_text, strict_json
from reelmood.functions.text import parse_integer
from reelmood.functions.times import utc_day
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.json_parsing import parse_oversized_json, with_parsed_json
from reelmood.operators.ordering import with_previous
from reelmood.operators.ranking import latest_per_key
from reelmood.operators.results import YEARS
from reelmood.workspace import truncate_lineage

SNAPSHOT_ORDER = ("sent_at", "message_id")


def encode_snapshots(results_df: DataFrame) -> DataFrame:
    """Aggregate results into one row per ``topic``, with the count of ``entries`` and a JSON ``msg_value``.

    Each result is small: a leaderboard or the list of genres. An empty result yields no row, so it is not published.
    """
    entries = sort_array(collect_list(struct("name", "value")))
    return results_df.groupBy("topic").agg(
        count("*").cast("int").alias("entries"),
        to_json(map_from_entries(entries)).alias("msg_value"),
    )


def decode_snapshots(messages_df: DataFrame) -> DataFrame:
    """Parse messages and keep the valid snapshots, replacing ``msg_value`` with an ``entries`` map.

    A valid snapshot has at least one entry and only 32-bit integer values. Any other value invalidates the message.
    """
    parsed_df = with_parsed_json(
        repartition_if_small(messages_df), "parsed", col("msg_value")
    )
    values = map_values(col("parsed").try_cast("map<string,variant>"))
    all_integers = forall(
        values, lambda value: strict_json.conforms_to_type(value, IntegerType())
    )
    entries = when(
        all_integers,
        col("parsed").try_cast("map<string,bigint>").cast("map<string,int>"),
    )
    fallback_entries = parse_oversized_json(
        col("msg_value"), col("parsed"), _parse_entries, "map<string,int>"
    )
    decoded_df = with_column_evaluated_once(
        parsed_df, "entries", coalesce(entries, fallback_entries)
    )
    return decoded_df.filter(size("entries") > 0).drop("parsed", "msg_value")


def explode_snapshot_entries(snapshots_df: DataFrame) -> DataFrame:
    """Explode decoded snapshots into one row per entry, with its ``name`` and ``value``."""
    return snapshots_df.select("*", explode("entries").alias("name", "value")).drop(
        "entries"
    )


def latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest decoded snapshot for each topic. Streaming state holds one snapshot per topic."""
    return latest_per_key(
        snapshots_df.select("topic", *SNAPSHOT_ORDER, "entries"),
        ["topic"],
        SNAPSHOT_ORDER,
    )


def current_results(messages_df: DataFrame) -> DataFrame:
    """Return the ``topic``, ``name`` and ``value`` rows of each result topic's latest snapshot."""
    return explode_snapshot_entries(
        latest_snapshots(decode_snapshots(messages_df))
    ).select("topic", "name", "value")


def chart_points(snapshots_df: DataFrame) -> DataFrame:
    """Return the plottable entries. The years topic requires a numeric ``year``; for other topics it is null."""
    is_years_topic = col("topic") == YEARS
    points_df = explode_snapshot_entries(snapshots_df).withColumn(
        "year", when(is_years_topic, parse_integer(col("name")))
    )
    return points_df.filter(~is_years_topic | col("year").isNotNull())


def daily_year_chart(snapshots_df: DataFrame) -> DataFrame:
    """Return each UTC day's final top-years chart, taking the maximum value when names parse to the same year."""
    year_snapshots_df = snapshots_df.filter(col("topic") == YEARS).select(
        "topic", *SNAPSHOT_ORDER, "entries", utc_day(col("sent_at")).alias("day")
    )
    points_df = chart_points(latest_per_key(year_snapshots_df, ["day"], SNAPSHOT_ORDER))
    return points_df.groupBy("day", "year").agg(F.max("value").alias("value"))


def diff_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per entry added, removed or updated between consecutive snapshots of a topic."""
    # Range partitioning scans its input twice, so materialize the snapshots to parse them only once.
    materialized_df = truncate_lineage(
        snapshots_df.select("topic", *SNAPSHOT_ORDER, "entries")
    )
    lagged_df = with_previous(materialized_df, ["topic"], SNAPSHOT_ORDER, "entries")
    previous_entries = coalesce("previous", create_map().cast("map<string,int>"))
    value_pairs = explode(
        map_zip_with(previous_entries, "entries", _change_struct)
    ).alias("name", "values")
    changes_df = lagged_df.select("*", value_pairs).select(
        "message_id", "name", "topic", "sent_at", "values.*"
    )
    return changes_df.filter(~col("old_value").eqNullSafe(col("new_value")))


def _change_struct(_name: Column, old: Column, new: Column) -> Column:
    return struct(old.alias("old_value"), new.alias("new_value"))


def _parse_entries(text: str) -> dict[str, int] | None:
    try:
        return json_text.read_as(
            json_text.parse(text), MapType(StringType(), IntegerType())
        )
    except (TypeError, ValueError):
        return None
