"""Compare results as multisets of rows, with a small tolerance for floats."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _flatten(value) -> list:
    return (
        [leaf for item in value for leaf in _flatten(item)]
        if isinstance(value, list | tuple)
        else [value]
    )


def _sort_key(row) -> list:
    """Sort by non-float values first so that floating-point rounding does not affect row order."""
    leaves = sorted(_flatten(row), key=lambda leaf: isinstance(leaf, float))
    return [(type(leaf).__name__, leaf) for leaf in leaves]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
