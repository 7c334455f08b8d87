import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from reelmood.llm.mixing import MixConfig, mix_documents, plan_mix
from reelmood.llm.quota_flow import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    solve_quota_flow,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "key long, size long, sources array<string>"


def test_excess_is_redistributed_until_targets_are_within_limits():
    limits = {"a": 30, "b": 300, "c": 2670, "d": 9}
    weights = {"a": 5, "b": 2, "c": 1}
    assert compute_capped_targets(limits, weights, 1000) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last():
    sizes = dict.fromkeys([None, "b", "B", "a10", "a2"], 300)
    assert MixConfig((5, 2, 1)).targets(sizes, 1500) == {
        "B": 500,
        "a10": 200,
        "a2": 100,
        "b": 500,
        None: 200,
    }


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 3) for pattern in [("a", "b"), ("b", "c"), ("a",)]}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def evaluate_objective(flows) -> tuple:
        pattern_flow, source_flow = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, flows):
            pattern_flow[pattern] += flow
            source_flow[source] += flow
        is_feasible = all(pattern_flow[p] <= 2 * sizes[p] for p in sizes) and all(
            source_flow[s] <= quotas[s] for s in quotas
        )
        cost = sum(
            -(-word * COST_STEPS_PER_PASS // sizes[p])
            for p in sizes
            for word in range(1, pattern_flow[p] + 1)
        )
        return is_feasible, pattern_flow.total(), -cost

    solution = solve_quota_flow(sizes, quotas, max_passes=2)
    optimum = max(
        map(
            evaluate_objective,
            product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert (
        evaluate_objective([solution[source][pattern] for pattern, source in arcs])
        == optimum
    )


def test_sources_meet_targets_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    memberships = [["hot"]] * 6 + [["a"], ["a", "b"], ["b", "hot", "b"], None]
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(key, rng.randint(1, 40), rng.choice(memberships)) for key in range(2000)],
    )
    config = MixConfig({"hot": 1, "a": 2, "b": 2, None: 9})
    mix = plan_mix(items, config)
    draws = sorted(mix.draws.collect())
    size_by_source = Counter()
    for draw in draws:
        assert len(draw.charged_to) <= 3 and set(draw.charged_to) <= set(draw.sources)
        for source in draw.charged_to:
            size_by_source[source] += draw.size
    assert size_by_source == pytest.approx(
        {row.source: row.target for row in mix.quotas.collect()}, abs=80
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(plan_mix(items.repartition(7), config).draws.collect()) == draws


def test_small_source_with_long_document_meets_target(spark):
    rows = [
        (100 * source + n, 20 if n else 700, [str(source)])
        for source in range(12)
        for n in range(51)
    ]
    mix = plan_mix(
        table(spark, ITEMS_SCHEMA, rows), MixConfig((7, 8, 9, 10), share=1.5)
    )
    size_by_source = mix.draws.groupBy(col("sources")[0]).agg(
        F.sum(col("size") * size("charged_to"))
    )
    assert dict(size_by_source.collect()) == pytest.approx(
        {row.source: row.target for row in mix.quotas.collect()}, rel=0.01
    )


def test_upsampling_preserves_all_columns(spark):
    rows = [
        (1, "w " * 50_000, "a"),
        (1, "w " * 50_000, "a"),
        (None, "v " * 100_000, None),
        (2, "u " * 200_000, "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, None, "a"), (4, "", "c")])
    )
    mixed = mix_documents(docs, MixConfig({"a": 3, None: 1, "c": 1}))
    assert mixed.columns == docs.columns
    assert collect_multiset(mixed.select("doc_id", "key", length("text"))) == {
        (1, "key", 100_000): 6,
        (None, "key", 200_000): 1,
    }


def test_empty_table(spark):
    assert mix_documents(documents(spark, []), MixConfig((1,))).isEmpty()
