"""Column expressions to find and replace text spans. Offsets are zero-based code points, end exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from reelmood.llm.columns import let, extract_matches, prefix_scan

SPANS_TYPE = "array<struct<start int, end int, kind string, value string>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def find_spans(text: Column, pattern: str, kind: str | None) -> Column:
    """Find the leftmost, non-overlapping matches of ``pattern``, deriving offsets from the gaps between them."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(end - F.length(value), end, lit(kind), value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value))
        )
        return when(
            size(matches) > 0, zip_with(matches, ends, build_span).cast(SPANS_TYPE)
        ).otherwise(empty_spans())

    return let(extract_matches(text, pattern), locate_matches)


def split_chars(text: Column) -> Column:
    """Split text into code points. Unlike ``substring``, slicing the array does not rescan the text from the start."""
    return split(text, "")


def slice_text(chars: Column, start: Column, end: Column) -> Column:
    """Return the text from ``start`` to ``end`` of a ``split_chars`` array, or an empty string if ``end <= start``."""
    return concat_ws("", F.slice(chars, start + 1, greatest(end - start, lit(0))))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(kind, length)``.

    When spans overlap, each replaces only the part not covered by earlier spans. Fully covered spans are skipped.
    """

    def splice_text(inputs: Column) -> Column:
        chars, max_ends = inputs["chars"], inputs["reach"]

        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            length = span["end"] - greatest(span["start"], prev_end)
            return when(
                length > 0,
                concat(
                    slice_text(chars, prev_end, span["start"]),
                    replacement(span["kind"], length),
                ),
            )

        return concat_ws(
            "",
            transform(inputs["spans"], build_fragment),
            slice_text(chars, array_max(max_ends), size(chars)),
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        inputs = struct(
            sorted_spans.alias("spans"),
            max_ends.alias("reach"),
            split_chars(text).alias("chars"),
        )
        return when(size(sorted_spans) > 0, let(inputs, splice_text)).otherwise(text)

    return let(sort_array(spans), apply_replacements)
