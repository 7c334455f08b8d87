"""Mixes sources to target weights, where a document may belong to several sources.

Word counts are aggregated by source membership pattern, and a minimum-cost flow decides how many words each pattern
contributes to the quota of each of its sources. The documents of a pattern then get cumulative word offsets in a
seeded order, repeated once per allowed epoch, and its sources are allocated consecutive offset ranges. Each copy of a
document is assigned to the range that contains its midpoint. As a result, documents are never split, a pattern's
allocation is met to within half a document, and no document is repeated before all others in its pattern are sampled.
If half a document is a significant error for a pattern, that document is swapped with shorter ones. Offsets are
computed over range partitions, regardless of source skew.

A null source is treated as a separate source, which also covers null and empty source lists. A null size is treated
as 0, and documents of size 0 are never sampled. Duplicate rows are all counted and are sampled equally often.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from reelmood.llm.columns import WORD, document_key, extract_matches, unique_column_name
from reelmood.llm.quota_flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_quota_flow,
)
from reelmood.operators.costly import repartition_if_small
from reelmood.operators.joins import lookup_join
from reelmood.operators.ordering import with_position
from reelmood.workspace import truncate_lineage

# A document that straddles the end of a pattern's allocation is blocking if it causes a relative error above this.
MAX_QUOTA_DEVIATION = 0.01
MAX_REORDER_PASSES = 4

SOURCE_RANGE_TYPE = pa.struct(
    {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
ALLOCATION_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "pattern_size": pa.int64(),
        "stretches": pa.list_(SOURCE_RANGE_TYPE),
    }
)
QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Configures a mix of ``share`` times the corpus word count, with at most ``max_repeats`` copies per document.

    ``weights`` maps each source to its relative weight, and unlisted sources get no quota. If it is a sequence, the
    weights are assigned cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[Source, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def targets(
        self, source_sizes: Mapping[Source, int], corpus_size: int
    ) -> dict[Source, float]:
        """Return the target word count for each source."""
        weights = self.weights
        if not isinstance(weights, Mapping):
            weights = dict(
                zip(
                    sorted(source_sizes, key=lambda source: (source is None, source)),
                    cycle(weights),
                )
            )
        limits = {
            source: size * self.max_repeats for source, size in source_sizes.items()
        }
        return compute_capped_targets(limits, weights, self.share * corpus_size)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a ``MixConfig``.

    ``draws`` has one row per distinct ``key``, ``size`` and ``sources``, with its row count in ``rows`` and the
    source that each copy counts towards in ``charged_to``. ``quotas`` has one row per ``source``, with its
    ``source_size``, its ``target`` and the number of words ``routed`` to it. That number is below the target only
    when overlapping sources exhaust their shared documents.
    """

    draws: DataFrame
    quotas: DataFrame


def plan_mix(items: DataFrame, config: MixConfig) -> MixPlan:
    """Build a sampling plan for ``items``, which have a ``key`` of any type, a ``size`` and a list of ``sources``."""
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    pattern = _source_pattern(col("sources")).alias("pattern")
    distinct_items = truncate_lineage(
        items.groupBy("key", size, pattern).agg(count("*").alias("rows"))
    )
    word_count = _total_words()
    # Collects only one row per distinct combination of sources.
    pattern_sizes = dict(
        sorted(distinct_items.groupBy("pattern").agg(F.sum(word_count)).collect())
    )
    allocations, quotas = _allocate_quotas(items.sparkSession, pattern_sizes, config)
    distinct_items = distinct_items.withColumns(
        {"tier": lit(0), "lot": xxhash64(lit(config.seed), "key")}
    )
    positioned = _assign_offsets(distinct_items, allocations)
    for _ in range(MAX_REORDER_PASSES):
        if (blocking_items := _find_blocking_items(positioned)).isEmpty():
            break
        positioned = _assign_offsets(
            _reorder_blocking_items(positioned, blocking_items).select(
                distinct_items.columns
            ),
            allocations,
        )

    def find_source_range(epoch: Column) -> Column:
        midpoint = (
            epoch * col("pattern_size") + col("position") + shiftright(word_count, 1)
        )
        return F.filter(
            "stretches",
            lambda source_range: (word_count > 0)
            & midpoint.between(source_range["start"], source_range["end"] - 1),
        )

    charged_to = flatten(
        transform(sequence(lit(0), lit(config.max_repeats - 1)), find_source_range)
    )["source"]
    sources = from_json("pattern", "array<string>").alias("sources")
    return MixPlan(
        positioned.select(
            "key", "size", sources, "rows", charged_to.alias("charged_to")
        ),
        quotas,
    )


def to_mix_items(docs: DataFrame, sources: Column | None = None) -> DataFrame:
    """Convert documents to ``plan_mix`` items sized by word count. ``sources`` defaults to the ``source`` column."""
    sources = array("source") if sources is None else sources
    texts = repartition_if_small(
        docs.select("doc_id", "text", sources.alias("sources"))
    )
    return texts.select(
        document_key().alias("key"),
        F.size(extract_matches("text", WORD)).alias("size"),
        "sources",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, sources: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as it is sampled, with all columns unchanged."""
    sources = array("source") if sources is None else sources
    key_col = unique_column_name(docs, "key")
    copy_col = unique_column_name(docs, "copy")
    draws = plan_mix(to_mix_items(docs, sources), config).draws.select(
        struct("key", _source_pattern(col("sources")).alias("pattern")).alias(key_col),
        col("charged_to").alias(copy_col),
    )
    keyed_docs = docs.withColumn(
        key_col,
        struct(document_key().alias("key"), _source_pattern(sources).alias("pattern")),
    )
    return (
        lookup_join(keyed_docs, draws, key_col)
        .withColumn(copy_col, explode(copy_col))
        .drop(key_col, copy_col)
    )


def _source_pattern(sources: Column) -> Column:
    distinct_sources = sort_array(array_distinct(sources.cast("array<string>")))
    return when(F.size(distinct_sources) > 0, to_json(distinct_sources)).otherwise(
        "[null]"
    )


def _total_words() -> Column:
    return col("size") * col("rows")


def _assign_offsets(items: DataFrame, allocations: DataFrame) -> DataFrame:
    positioned = with_position(
        items, ["pattern"], ["tier", "lot", "key", "size"], _total_words()
    )
    return truncate_lineage(lookup_join(positioned, allocations, "pattern"))


def _find_blocking_items(positioned: DataFrame) -> DataFrame:
    """Return each pattern's blocking item, if any, as ``obstacle``. Only sources with few documents have one."""
    allocated_words = array_max("stretches.end")
    remaining_words = try_mod(allocated_words, col("pattern_size")) - col("position")
    # If a document has not been moved to the front yet, doing so may give a smaller error than an incomplete fill.
    max_shortfall = when(
        col("tier") == 0, allocated_words * MAX_QUOTA_DEVIATION
    ).otherwise(_total_words() - remaining_words)
    blocking_item = struct(
        "position", remaining_words.alias("room"), max_shortfall.alias("to_beat")
    ).alias("obstacle")
    is_blocking = (col("tier") <= 0) & (
        least(remaining_words, _total_words() - remaining_words)
        > allocated_words * MAX_QUOTA_DEVIATION
    )
    return positioned.filter(is_blocking).select("pattern", blocking_item)


def _reorder_blocking_items(
    positioned: DataFrame, blocking_items: DataFrame
) -> DataFrame:
    """Move oversized items to the back if shorter ones can fill the gap, or else the blocking item to the front."""
    remaining_words = col("obstacle.room")
    offset = col("position") - col("obstacle.position")
    fill_size = zeroifnull(
        F.sum(when((offset > 0) & (_total_words() <= remaining_words), _total_words()))
    )
    can_fill = (remaining_words - fill_size < col("obstacle.to_beat")).alias("can_fill")
    fill_decisions = (
        lookup_join(positioned, blocking_items, "pattern")
        .groupBy("pattern", "obstacle")
        .agg(can_fill)
    )
    tier = (
        when(col("can_fill") & (offset >= 0) & (_total_words() > remaining_words), 1)
        .when(offset == 0, -1)
        .otherwise(col("tier"))
    )
    return lookup_join(positioned, fill_decisions, "pattern", "left").withColumn(
        "tier", tier
    )


def _allocate_quotas(
    spark: SparkSession, pattern_sizes: Mapping[str, int], config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each pattern's per-source offset ranges and the ``quotas`` table of ``MixPlan``."""
    parsed_patterns: dict[str, Pattern] = {
        pattern: tuple(json.loads(pattern)) for pattern in pattern_sizes
    }
    source_sizes = defaultdict(int)
    for pattern, size in pattern_sizes.items():
        for source in parsed_patterns[pattern]:
            source_sizes[source] += size
    targets = config.targets(source_sizes, sum(pattern_sizes.values()))
    sizes = {parsed_patterns[pattern]: size for pattern, size in pattern_sizes.items()}
    flows = solve_quota_flow(
        sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_repeats,
    )

    source_ranges = defaultdict(list)
    next_offset = defaultdict(int)
    for source, inflows in flows.items():
        for source_pattern, word_count in inflows.items():
            source_ranges[source_pattern].append(
                (
                    source,
                    next_offset[source_pattern],
                    next_offset[source_pattern] + word_count,
                )
            )
            next_offset[source_pattern] += word_count
    allocations = [
        list(pattern_sizes),
        list(pattern_sizes.values()),
        [source_ranges[parsed_patterns[pattern]] for pattern in pattern_sizes],
    ]
    routed = [inflows.total() for inflows in flows.values()]
    quotas = [
        list(targets),
        list(source_sizes.values()),
        list(targets.values()),
        routed,
    ]
    return spark.createDataFrame(
        pa.table(allocations, schema=ALLOCATION_SCHEMA)
    ), spark.createDataFrame(pa.table(quotas, schema=QUOTA_SCHEMA))
