"""Check that every query runs when all input tables are empty except for one saved model."""

import pytest

from reelmood.plans.directory import discover_queries
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import make_model_record, write_tables

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "evaluate_accuracy": [(1, 0, 0, 0, 0, 0, None)],
    "hand_label_accuracy": [(1, 0, 0, 0, 0, 0, None)],
    "model_roundtrip": [("great", 1 + 5 / 7, 1.0, 0.5)],
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        sentiment_models=[make_model_record(1, 0, 0.5, great=1.0)],
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert collect_sorted_tuples(
        discover_queries()[name](spark, empty_dir)
    ) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
