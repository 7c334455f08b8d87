"""Point-in-time URL filtering: each capture is evaluated against the list entries active at its fetch time.

The entries of a rule are converted to validity intervals, each ending at the next entry or at its own expiry. Captures
are matched to candidate rules by URL, and an as-of join finds the interval containing their timestamp. Both steps sort
by rule and time and run on range slices, so skew (a host with a third of all captures, or a rule with a very long
history) does not overload a single task, and no capture is joined to more than one entry per rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    try_url_decode,
    unix_micros,
    when,
    zeroifnull,
    zip_with,
)

from reelmood.llm.columns import let, extract_matches, prefix_scan, unique_column_name
from reelmood.llm.slices import MAX, MIN, with_running_aggregates
from reelmood.operators.costly import with_column_evaluated_once
from reelmood.operators.joins import lookup_join
from reelmood.operators.ordering import with_range_slices
from reelmood.workspace import truncate_lineage

# In order of precedence, to break ties between entries with the same rule and timestamp.
ACTIONS = ("block", "allow", "remove")
# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
EARLIEST, LATEST = -(2**63), 2**63 - 1


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, ``rule`` and ``listed_at`` to ``captures``, which must have ``url`` and ``fetched_at``.

    See ``build_validity_intervals`` for the schema of ``entries``. A rule matches its host, all subdomains, and any
    path that starts with its segments. Matching normalises case, percent-encoding and dot segments, and ignores ports
    and query strings. Among active rules, the longest host takes precedence, then the longest path.

    If no active rule matches (e.g. for a null URL), ``blocked`` is false and the other two columns are null. A capture
    with a null timestamp is evaluated against the final state of the lists. All rows are preserved, including
    duplicates. Existing columns are preserved unless they share a name with one of the three new columns.
    """
    key_col = unique_column_name(captures, "capture")
    match_col = unique_column_name(captures, "verdict")
    fetch_time = coalesce(_to_micros("fetched_at"), lit(LATEST - 1))
    keyed = captures.withColumn(key_col, struct("url", fetch_time.alias("time")))
    intervals = truncate_lineage(build_validity_intervals(entries))
    active = _as_of_join(
        _match_candidate_rules(
            keyed.select(col(key_col).alias("capture")).distinct(), intervals
        ),
        intervals,
    )
    best_matches = active.groupBy("capture").agg(
        F.max(struct("labels", "segments", "rule", "action", "valid_from"))
    )
    new_columns = {
        "blocked": col(match_col)["action"].eqNullSafe("block"),
        "rule": col(match_col)["rule"],
        "listed_at": timestamp_micros(
            nullif(col(match_col)["valid_from"], lit(EARLIEST))
        ),
    }
    return (
        lookup_join(keyed, best_matches.toDF(key_col, match_col), key_col, "left")
        .withColumns(new_columns)
        .drop(key_col, match_col)
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval ``[valid_from, valid_to)`` in epoch microseconds.

    ``entries`` has a ``rule`` (a host with an optional path), an ``action`` (``block``, ``allow`` or ``remove``,
    which only closes the previous interval), ``listed_at`` and, optionally, ``expires_at``. A null timestamp means
    unbounded. Entries with no host or an unknown action are ignored. The result also includes the ``action``, the
    normalised ``rule``, and its counts of host ``labels`` and path ``segments``.
    """
    expiry = _to_micros("expires_at") if "expires_at" in entries.columns else lit(None)
    timestamped = entries.filter(col("action").isin(*ACTIONS)).select(
        "rule",
        "action",
        coalesce(_to_micros("listed_at"), lit(EARLIEST)).alias("valid_from"),
        coalesce(expiry, lit(LATEST)).alias("expiry"),
    )
    labels = col("address.labels")
    segments = col("address.segments")
    precedence = -array_position(lit(list(ACTIONS)), col("action"))
    rule_columns = {
        "rule": _format_rule(labels, segments),
        "labels": size(labels),
        "segments": size(segments),
    }
    changes = (
        with_column_evaluated_once(timestamped, "address", _parse_url(col("rule")))
        .filter(size(labels) > 0)
        .withColumns(rule_columns)
        .groupBy(*rule_columns, "valid_from")
        .agg(F.max(struct(precedence, "action", "expiry")).alias("entry"))
    )
    latest_first = [desc("valid_from")]
    sliced = with_range_slices(changes, ["rule", *latest_first])
    with_next_start = with_running_aggregates(
        sliced, "rule", latest_first, MIN, {"next": col("valid_from")}
    )
    valid_to = least("next", "entry.expiry").alias("valid_to")
    intervals = with_next_start.select(
        *rule_columns, "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        (col("action") != "remove") & (col("valid_from") < col("valid_to"))
    )


def _to_micros(time_column: str) -> Column:
    return unix_micros(col(time_column).cast("timestamp"))


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address counts as a single label."""
    host, path = (regexp_extract(lower(url), URL_PATTERN, group) for group in (1, 2))
    labels = when(host.rlike(r"^(?:[0-9][0-9.]*+|\[.*)$"), array(host)).otherwise(
        extract_matches(host, r"[^.*]+")
    )
    decoded_path = lower(
        coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    )
    segments = array_remove(extract_matches(decoded_path, "[^/]+"), ".")
    return struct(
        labels.alias("labels"), let(segments, _remove_dot_segments).alias("segments")
    )


def _remove_dot_segments(names: Column) -> Column:
    """Remove each ``..`` path segment along with the preceding segment it cancels."""

    def build_keep_mask(depths: Column) -> Column:
        suffix_min = reverse(prefix_scan(reverse(depths), least))
        return zip_with(depths, suffix_min, lambda depth, min_depth: depth == min_depth)

    depths = prefix_scan(
        transform(names, lambda name: when(name == "..", -1).otherwise(1))
    )
    masked = zip_with(
        names,
        let(depths, build_keep_mask),
        lambda name, keep: when(keep & (name != ".."), name),
    )
    return when(array_contains(names, ".."), array_compact(masked)).otherwise(names)


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _match_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each ``capture`` with every ``rule`` matching its URL, probing only up to the maximum rule depths."""
    max_labels, max_segments = intervals.agg(
        zeroifnull(F.max("labels")), zeroifnull(F.max("segments"))
    ).first()
    labels = col("address.labels")
    segments = col("address.segments")
    host_depth = col("host_depth")
    path_depth = col("path_depth")
    rule = _format_rule(
        F.slice(labels, -host_depth, host_depth), F.slice(segments, 1, path_depth)
    )
    candidates = (
        with_column_evaluated_once(captures, "address", _parse_url(col("capture.url")))
        .filter(size(labels) > 0)
        .withColumn(
            "host_depth",
            explode(sequence(lit(1), least(size(labels), lit(max(max_labels, 1))))),
        )
        .withColumn(
            "path_depth",
            explode(sequence(lit(0), least(size(segments), lit(max_segments)))),
        )
        .select("capture", rule.alias("rule"))
    )
    return lookup_join(candidates, intervals.select("rule").distinct(), "rule")


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's active interval at capture time, dropping unmatched candidates."""
    interval = struct("valid_from", "valid_to", "action", "labels", "segments").alias(
        "opened"
    )
    timeline = intervals.select(
        "rule", col("valid_from").alias("time"), interval
    ).unionByName(
        candidates.select("rule", "capture.time", "capture"), allowMissingColumns=True
    )
    # Interval rows have a null capture, so they sort before captures with the same timestamp.
    order = ["time", "capture"]
    latest = with_running_aggregates(
        with_range_slices(timeline, ["rule", *order]),
        "rule",
        order,
        MAX,
        {"latest": col("opened")},
    )
    return latest.filter(col("capture.time") < col("latest.valid_to")).select(
        "capture", "rule", "latest.*"
    )
