"""Chat formatting: deduplicate cumulative conversation snapshots and render the remaining conversations.

A chat service that logs the full history with every request stores one conversation many times, each snapshot a
prefix of the next. Each turn is assigned a rolling hash of the preceding turns. A snapshot whose full hash matches one
of these prefix hashes is superseded by a longer one, so an anti join leaves only the maximal conversations.
Deduplication uses digests only; the texts are shuffled once, for rendering. Only built-in DataFrame functions are used.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

* Turns are ordered by ``turn`` (nulls last), then by role and the MD5 of the text. Conversations are compared by
  this order, not by the turn numbers themselves.
* Duplicate rows count once. A null role is treated as ``unknown`` and a null text as empty.
* Rows with a null ``conv_id`` are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelmood.llm.columns import null_to_empty, prefix_scan
from reelmood.llm.slices import SUM, XOR, with_running_aggregates
from reelmood.operators.ordering import with_range_slices
from reelmood.workspace import truncate_lineage

# Two independent 64-bit halves of the rolling hash.
HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``turn_start``, role, ``role_end``, text, ``turn_end``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, keeping the lowest ``conv_id`` among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (number of identical conversations), ``text`` and
    ``loss_spans``: the end-exclusive code point ranges covering the text and end marker of turns in ``trained_roles``.
    A conversation with more than ``turns_per_part`` turns is split into multiple rows, indexed by a zero-based
    ``part``, so that no task has to hold all of it in memory.
    """
    turns = _normalize_turns(chat_log)
    hashed = _with_prefix_hashes(turns)
    last_part = floor((col("n_turns") - 1) / turns_per_part)
    parts = _drop_prefix_duplicates(hashed).withColumn(
        "part", explode(sequence(lit(0).cast("long"), last_part))
    )
    overflow = hashed.select(
        "conv_id", "place", floor(col("position") / turns_per_part).alias("part")
    )
    # Materialize so that the planner sees how small this is and joins it without shuffling the texts.
    overflow = truncate_lineage(overflow.filter(col("part") > 0))
    grouped_turns = (
        turns.join(overflow, ["conv_id", "place"], "left")
        .fillna({"part": 0})
        .join(parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(sort_array(collect_set(struct("place", "text"))).alias("turns"))
    )
    rendered = {
        "text": _render_turns(col("turns"), template),
        "loss_spans": _loss_spans(col("turns"), template),
    }
    return grouped_turns.withColumns(rendered).drop("turns")


def _normalize_turns(chat_log: DataFrame) -> DataFrame:
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        md5(null_to_empty("text")).alias("digest"),
    )
    valid_turns = chat_log.filter(col("conv_id").isNotNull())
    return valid_turns.select(
        "conv_id", sort_key.alias("place"), null_to_empty("text").alias("text")
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its ``position`` and the hash of all preceding turns in ``HASH_COLUMNS``."""
    sliced = with_range_slices(
        turns.select("conv_id", "place").distinct(), ["conv_id", "place"]
    )
    numbered = with_running_aggregates(
        sliced, "conv_id", ["place"], SUM, {"position": lit(1)}
    )
    return truncate_lineage(
        with_running_aggregates(
            numbered,
            "conv_id",
            ["place"],
            XOR,
            {name: _turn_hash(name) for name in HASH_COLUMNS},
        )
    )


def _turn_hash(salt: str) -> Column:
    return xxhash64(lit(salt), "position", "place.role", "place.digest")


def _drop_prefix_duplicates(hashed: DataFrame) -> DataFrame:
    full_hashes = [bit_xor(_turn_hash(name)).alias(name) for name in HASH_COLUMNS]
    snapshots = hashed.groupBy("conv_id").agg(count("*").alias("n_turns"), *full_hashes)
    deduplicated = snapshots.groupBy("n_turns", *HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefixes = (
        hashed.filter(col("position") > 0)
        .select(col("position").alias("n_turns"), *HASH_COLUMNS)
        .distinct()
    )
    return deduplicated.join(prefixes, ["n_turns", *HASH_COLUMNS], "left_anti").drop(
        *HASH_COLUMNS
    )


def _written(turn: Column, template: ChatTemplate) -> Column:
    header = concat(
        lit(template.turn_start), turn["place"]["role"], lit(template.role_end)
    )
    return concat(header, turn["text"], lit(template.turn_end))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: _written(turn, template)), "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) - len(template.turn_end)
        is_trained_role = turn["place"]["role"].isin(*template.trained_roles)
        return when(is_trained_role, struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_scan(
        transform(turns, lambda turn: length(_written(turn, template)))
    )
    return array_compact(zip_with(turns, end_offsets, build_span))
