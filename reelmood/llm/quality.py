"""Quality filtering based on heuristic text metrics and a likelihood ratio of hashed n-grams.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the whole corpus
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's score is the mean
log-likelihood ratio of its n-grams. The model has a fixed size, so scoring is a per-row operation and no text is
shuffled. Only DataFrame functions are used.

Null text is treated as empty and fails the base rules. Duplicate rows get the same result. Duplicates and
near-duplicates are downweighted during fitting, since a good text would otherwise fail just for being common. A
document with a null id is never trusted, but is evaluated like any other.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelmood.llm.columns import WORD, slice_from, let, extract_matches, null_to_empty
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.workspace import truncate_lineage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"
# Token pattern for the model. Punctuation is split from adjacent words.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
# Weights are integer multiples of this many nats, so sums are independent of summation order.
WEIGHT_UNIT = 1e-4
# Text similar to the trusted documents scores about 0 or more; the margin keeps short texts from failing by chance.
MIN_SCORE = -0.15
# A text's snippets are split into this many consecutive parts, each with its own min-hash. Texts are duplicates if all
# their min-hashes match, so a shared passage can only cause a match if it overlaps every part.
NUM_SIGNATURES = 3
SNIPPET_PATTERN = r"[^.\n]{40}"
# Duplicate groups below this fraction of the corpus are too small to bias the counts.
HARMLESS_SHARE = 1e-5
FULL_WEIGHT = 2**16


@dataclass(frozen=True)
class QualityModel:
    """Stores log(trusted probability / corpus probability) for each hash bucket, in units of ``WEIGHT_UNIT``."""

    weights: tuple[int, ...]

    def score(self, text: Column | str) -> Column:
        """Return the mean log-likelihood ratio of the text's n-grams in nats, or 0 if it has none."""
        # The optimizer constant-folds this into one array, which is much faster than passing each weight as a literal.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def score_token(token: Column, next_token: Column) -> Column:
            unigram, bigram = _buckets(token, next_token, len(self.weights))
            return weights[unigram] + weights[bigram]

        def compute_mean_score(tokens: Column) -> Column:
            total = _array_sum(zip_with(tokens, slice_from(tokens, 1), score_token))
            return total * WEIGHT_UNIT / greatest(2 * size(tokens), lit(1))

        return let(extract_matches(text, TOKEN), compute_mean_score)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 2**16,
    max_trusted: int = 250_000,
    pseudo_count: float = 8.0,
) -> QualityModel:
    """Fit the model by counting n-grams in all ``docs`` and in those whose ``doc_id`` is in ``trusted``, in one pass.

    The trusted sample is limited to ``max_trusted`` ids, selected by hash, to bound the broadcast size. Both
    multinomials are smoothed with the same proportion of the uniform distribution, equal to ``pseudo_count`` trusted
    n-grams per bucket, so sparse buckets get a weight near 0. Without trusted documents, all weights are 0.
    """
    trusted_sample = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    tokens = col("tokens")
    counts = truncate_lineage(
        _downweight_duplicates(
            repartition_if_small(docs.select("doc_id", "text")),
            max(1.0, docs.count() * HARMLESS_SHARE),
        )
        .join(broadcast(trusted_sample.withColumn("trusted", lit(1))), "doc_id", "left")
        .select("trusted", "weight", extract_matches("text", TOKEN).alias("tokens"))
        .select(
            "trusted",
            "weight",
            inline(arrays_zip(tokens, slice_from(tokens, 1))).alias(
                "token", "following"
            ),
        )
        .withColumn(
            "bucket",
            explode(array(*_buckets(col("token"), col("following"), num_buckets))),
        )
        .groupBy("bucket")
        .agg(
            (F.sum(zeroifnull("trusted") * col("weight")) / FULL_WEIGHT).alias(
                "in_trusted"
            ),
            (F.sum("weight") / FULL_WEIGHT).alias("in_corpus"),
        )
    )
    trusted_share = (
        counts.agg(F.round(F.sum("in_trusted") / F.sum("in_corpus"), 12)).first()[0]
        or 0.0
    )
    ratio = (col("in_trusted") + pseudo_count) / (
        col("in_corpus") * trusted_share + pseudo_count
    )
    weights = dict(
        counts.select(
            "bucket", F.round(log(ratio) / WEIGHT_UNIT).cast("long")
        ).collect()
    )
    return QualityModel(tuple(weights.get(bucket, 0) for bucket in range(num_buckets)))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, the ``text_metrics`` fields, ``base_failed``, ``kept`` and ``score`` for each input row.

    A text fails the base rules if it has fewer than 20 words, or over 30% of its words are in repeated windows. Any
    other text is kept if its score is at least ``min_score``. Other input columns are ignored.
    """
    evaluation = struct(
        text_metrics("text").alias("measures"), model.score("text").alias("score")
    )
    scored = with_column_evaluated_once(
        repartition_if_small(docs.select("doc_id", "text")), "judged", evaluation
    ).select("doc_id", "judged.*")
    base_failed = _fails_base_rules(col("measures"))
    is_kept = ~base_failed & (col("score") >= min_score)
    return scored.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return repartition_if_small(docs).filter(
        (model.score("text") >= min_score)
        & ~let(text_metrics("text"), _fails_base_rules)
    )


def text_metrics(text: Column | str) -> Column:
    """Compute a struct of count metrics for the text.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines
    that contain a word and duplicate an earlier line; and ``n_repeat_words``, the words in repeated 8-word windows.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(text, WORD), compute_metrics)


def _downweight_duplicates(docs: DataFrame, max_copies: float) -> DataFrame:
    """Add a ``weight`` so that documents with the same signature together count as at most ``max_copies`` documents."""
    text = null_to_empty("text")

    def compute_signature(hashes: Column) -> Column:
        boundaries = [
            (size(hashes) * part / NUM_SIGNATURES).cast("int")
            for part in range(NUM_SIGNATURES + 1)
        ]
        min_hashes = [
            array_min(F.slice(hashes, start + 1, end - start))
            for start, end in pairwise(boundaries)
        ]
        return when(size(hashes) >= NUM_SIGNATURES, xxhash64(*min_hashes)).otherwise(
            xxhash64(text)
        )

    hashes = transform(
        extract_matches(text, SNIPPET_PATTERN), lambda snippet: xxhash64(snippet)
    )
    with_signatures = with_column_evaluated_once(
        docs, "signature", let(hashes, compute_signature)
    )
    # Safe to broadcast: at most 1 / HARMLESS_SHARE signatures exceed the threshold.
    frequent_signatures = (
        with_signatures.groupBy("signature").count().filter(col("count") > max_copies)
    )
    with_counts = with_signatures.join(
        broadcast(truncate_lineage(frequent_signatures)), "signature", "left"
    )
    return with_counts.withColumn(
        "weight", ceil(FULL_WEIGHT * max_copies / greatest(lit(max_copies), "count"))
    )


def _buckets(
    token: Column, next_token: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of a token's unigram and bigram. All bigrams of two identical tokens share one bucket."""
    bigram_hash = when(token == next_token, 0).otherwise(
        xxhash64(token, lit(0), next_token)
    )
    return pmod(xxhash64(token), lit(num_buckets)), pmod(bigram_hash, lit(num_buckets))


def _fails_base_rules(measures: Column) -> Column:
    word_count = measures["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _may_have_repeats(words: Column) -> Column:
    """Check whether any two windows have the same hash. This cheap prefilter lets most texts skip the exact count."""

    def double_window(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda current: zip_with(
                current, slice_from(current, width), lambda a, b: xxhash64(a, b)
            ),
        )

    hashes = words
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = double_window(hashes, 2**step)
    return (size(words) > REPEAT_WINDOW) & (let(hashes, _count_duplicates) > 0)


def _count_repeated_words(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def start_if_repeated(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return when(
                (window["words"] == prev_window["words"])
                | (window["words"] == next_window["words"]),
                window["start"],
            )

        return sort_array(array_compact(transform(sorted_windows, start_if_repeated)))

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = zip_with(
            starts,
            slice_from(starts, 1),
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return _array_sum(covered_lengths)

    windows = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_window)
    return let(let(sort_array(windows), find_repeated_starts), count_covered_words)
