"""Finds and redacts personal data by bootstrapping (after Agichtein and Gravano, "Snowball", 2000).

The identifiers that rules recognise are the seeds. The words around them become patterns, such as *call me at ...*.
Patterns and identifiers form a graph, on which confidence flows back and forth: a pattern is as good as the
identifiers that it frames, and an identifier as good as its best pattern. Reliable patterns then mark identifiers
that no rule knows, such as a local phone number, and those support further patterns. Everything is done with
DataFrame functions.

A null text has no spans and stays null. Repeated rows get the same spans, and add nothing to a pattern's support,
which counts distinct identifiers. Ids may be null or shared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    repeat,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from reelmood.llm.columns import (
    document_key,
    slice_from,
    let,
    extract_matches,
    null_to_empty,
    unique_column_name,
)
from reelmood.llm.identifier_rules import rule_spans
from reelmood.llm.spans import (
    split_chars,
    slice_text,
    find_spans,
    empty_spans,
    replace_spans,
)
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.joins import broadcast_if_small, lookup_join
from reelmood.workspace import IterationCheckpointer, truncate_lineage

# A candidate identifier is a token containing a digit, @ or _, plus any digit groups that continue it.
CANDIDATE_PREFILTER = "[0-9@_]"
CANDIDATE = (
    r"(?U)(?<![\w@./+-])(?:\((?=[0-9]++\) [0-9]))?(?=[\p{L}./+-]*+[0-9@_])"
    r"\+?[\w@]++(?:(?:[./+-]|(?<=[0-9])\)? (?=[0-9]))[\w@]++)*+"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_WORD = r"\p{L}+"
WORD_SEPARATOR = r"\P{L}+"
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a context pattern as reliable.

    A pattern must match at least ``min_support`` known identifiers of one kind. At least a ``min_selectivity``
    fraction of its phrase's occurrences in the corpus must be next to a candidate, which excludes words like *the*.
    Its confidence must reach ``min_confidence``. Confidence is the summed confidence of those known identifiers,
    divided by one plus the number of all identifiers it matches, with each unknown one counted as ``unknown_weight``.
    """

    min_support: int = 3
    min_selectivity: float = 0.2
    min_confidence: float = 0.6
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``rule_spans`` and ``learned_spans`` for each row of ``docs``. Other columns are ignored.

    A span has ``start``, ``end``, ``kind`` and ``value``. Learned spans are sorted by start and overlap no other span.
    ``seeds`` optionally provides additional known identifiers of any kind, as ``kind`` and ``value`` columns.
    """
    texts = _with_document_keys(docs)
    scanned = truncate_lineage(_scan_texts(texts))
    with_spans = scanned.join(
        _find_learned_spans(texts, scanned, seeds, settings), "key", "left"
    )
    return with_spans.select(
        "doc_id",
        "rule_spans",
        coalesce("learned_spans", empty_spans()).alias("learned_spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``[EMAIL]``, keeping all rows and columns."""
    key_col = unique_column_name(docs, "key")
    learned_col = unique_column_name(docs, "learned")
    keyed_docs = repartition_if_small(docs).withColumn(key_col, document_key())
    texts = _with_document_keys(docs)
    with_spans = keyed_docs.join(
        _find_learned_spans(texts, _scan_texts(texts), seeds, settings).toDF(
            key_col, learned_col
        ),
        key_col,
        "left",
    )
    spans = concat(rule_spans(col("text")), coalesce(learned_col, empty_spans()))
    redacted = replace_spans(
        col("text"), spans, lambda kind, _: format_string("[%s]", upper(kind))
    )
    return with_spans.withColumn("text", redacted).drop(key_col, learned_col)


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select("doc_id", "text")).withColumns(
        {"key": document_key(), "text": null_to_empty("text")}
    )


def _find_learned_spans(
    texts: DataFrame,
    scanned: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
) -> DataFrame:
    """Return the candidate spans that match a provided seed or a reliable pattern, grouped by document ``key``."""
    mentions = truncate_lineage(_collect_mentions(scanned, seeds))
    known_identifiers = mentions.filter(col("kind").isNotNull()).select(
        "value", lit(1.0).alias("confidence"), "kind"
    )
    patterns = _bootstrap_patterns(
        _build_pattern_graph(texts, mentions, settings), known_identifiers, settings
    )
    candidates = mentions.filter(~col("by_rule"))
    pattern_matches = lookup_join(
        candidates.withColumn("pattern", explode("patterns")).drop("kind"),
        patterns,
        "pattern",
    )
    seed_matches = candidates.filter(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    accepted = _select_most_confident(
        pattern_matches.drop("pattern").unionByName(seed_matches),
        "key",
        "start",
        "end",
        "value",
    )
    spans = sort_array(collect_list(struct("start", "end", "kind", "value")))
    return broadcast_if_small(
        truncate_lineage(accepted.groupBy("key").agg(spans.alias("learned_spans")))
    )


def _scan_texts(texts: DataFrame) -> DataFrame:
    """Add ``rule_spans`` and ``mentions`` to each row and drop ``text``."""
    # Every rule match also contains a digit or @, so texts that fail the prefilter can be skipped.
    prefiltered = texts.withColumn(
        "text", when(col("text").rlike(CANDIDATE_PREFILTER), col("text"))
    )
    with_rule_spans = with_column_evaluated_once(
        prefiltered, "rule_spans", rule_spans(col("text"))
    )
    masked_text = replace_spans(
        col("text"), col("rule_spans"), lambda _, length: repeat(lit("\n"), length)
    )

    def extract_mentions(text: Column) -> Column:
        candidates = when(
            text.rlike(CANDIDATE_PREFILTER), find_spans(text, CANDIDATE, None)
        ).otherwise(empty_spans())
        spans = concat(
            "rule_spans",
            F.filter(
                candidates, lambda span: F.length(span["value"]) >= MIN_CANDIDATE_LENGTH
            ),
        )
        return let(
            split_chars(text),
            lambda chars: transform(
                spans,
                lambda span: span.withField("patterns", _context_patterns(chars, span)),
            ),
        )

    return with_column_evaluated_once(
        with_rule_spans, "mentions", let(masked_text, extract_mentions)
    ).drop("text")


def _collect_mentions(scanned: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return one row per rule match or candidate, with its context ``patterns``. Only seeds have a ``kind``."""
    mentions = scanned.select("key", inline("mentions")).withColumn(
        "by_rule", col("kind").isNotNull()
    )
    if seeds is None:
        return mentions
    seed_kinds = seeds.groupBy("value").agg(F.min("kind").alias("given"))
    return (
        lookup_join(mentions, seed_kinds, "value", "left")
        .withColumn("kind", coalesce("kind", "given"))
        .drop("given")
    )


def _context_patterns(chars: Column, span: Column) -> Column:
    """Return the unigram and bigram before a span and the bigram after it, as structs of ``side`` and ``phrase``."""
    before = slice_text(
        chars, greatest(span["start"] - CONTEXT_CHARS, lit(0)), span["start"]
    )
    after = slice_text(chars, span["end"], span["end"] + CONTEXT_CHARS)

    def build_patterns(words: Column) -> Column:
        left, right = words[0], words[1]
        phrases = [
            ("before", try_element_at(left, lit(-1))),
            (
                "before",
                _bigram(try_element_at(left, lit(-2)), try_element_at(left, lit(-1))),
            ),
            ("after", _bigram(get(right, 0), get(right, 1))),
        ]
        patterns = array(
            *(
                struct(lit(side).alias("side"), phrase.alias("phrase"))
                for side, phrase in phrases
            )
        )
        return F.filter(patterns, lambda pattern: pattern["phrase"].isNotNull())

    return let(array(_context_words(before), _context_words(after)), build_patterns)


def _context_words(text: Column) -> Column:
    return extract_matches(lower(text), CONTEXT_WORD)


def _bigram(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct (``pattern``, ``value``) edges for patterns that meet the support and selectivity thresholds."""
    edges = truncate_lineage(
        mentions.withColumn("pattern", explode("patterns"))
        .groupBy("pattern", "value")
        .count()
    )
    frequent_patterns = truncate_lineage(
        edges.groupBy("pattern")
        .agg(count("*").alias("values"), F.sum("count").alias("framing"))
        .filter(col("values") >= settings.min_support)
        .withColumn("phrase", col("pattern.phrase"))
    )
    selective_patterns = frequent_patterns.join(
        _count_phrase_occurrences(texts, frequent_patterns), "phrase", "left"
    ).filter(col("framing") >= settings.min_selectivity * zeroifnull("occurrences"))
    return truncate_lineage(
        lookup_join(edges, selective_patterns.select("pattern"), "pattern").select(
            "pattern", "value"
        )
    )


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each one- or two-word ``phrase`` in the texts.

    Every unigram and bigram in the corpus is looked up, so the join key is an integer hash, which is much cheaper
    than a string. Counts are still exact, because phrases with colliding hashes are grouped into separate rows.
    """
    words = col("words")
    phrase_hashes = broadcast_if_small(phrases.select(F.hash("phrase").alias("hash")))
    return (
        texts.select(split(lower("text"), WORD_SEPARATOR).alias("words"))
        .select(
            inline(arrays_zip(words, slice_from(words, 1))).alias("word", "following")
        )
        .select(
            explode(array("word", _bigram(col("word"), col("following")))).alias(
                "phrase"
            )
        )
        .join(phrase_hashes, F.hash("phrase") == col("hash"), "left_semi")
        .groupBy("phrase")
        .agg(count("*").alias("occurrences"))
    )


def _bootstrap_patterns(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Iterate until no new patterns appear. Return each reliable ``pattern`` with its ``confidence`` and ``kind``."""
    checkpointer = IterationCheckpointer()
    patterns = checkpointer.advance(_score_patterns(graph, seeds, settings))
    previous_count = 0
    while (current_count := patterns.count()) > previous_count:
        discovered = lookup_join(graph, patterns, "pattern").drop("pattern")
        scored = _score_patterns(graph, seeds.unionByName(discovered), settings)
        patterns = checkpointer.advance(
            _select_most_confident(patterns.unionByName(scored), "pattern")
        )
        previous_count = current_count
    return patterns


def _score_patterns(
    graph: DataFrame, identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    scored_edges = lookup_join(
        graph, _select_most_confident(identifiers, "value"), "value", "left"
    )
    # Sum as decimals so that order-dependent rounding cannot push a pattern over the threshold.
    evidence = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
    by_kind = scored_edges.groupBy("pattern", "kind").agg(
        evidence.alias("evidence"), count("*").alias("support")
    )
    weight = when(col("kind").isNull(), settings.unknown_weight).otherwise(1.0)
    totals = by_kind.groupBy("pattern").agg(
        F.max(struct("evidence", "support", "kind")).alias("best"),
        F.sum(weight * col("support")).alias("framed"),
    )
    confidence = col("best.evidence") / (col("framed") + 1)
    is_reliable = (col("best.support") >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    return totals.filter(is_reliable).select(
        "pattern", confidence.alias("confidence"), "best.kind"
    )


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.*")
    )
