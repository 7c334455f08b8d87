"""Tests for the query plan properties that determine scalability on a cluster."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, row_number

from reelmood.operators import costly, ordering, people
from reelmood.operators.joins import lookup_join
from reelmood.operators.messages import (
    judge_raw_messages,
    explode_raw_documents,
    select_valid_movies,
)
from reelmood.operators.results import leaderboard_groups, leaderboard_order
from reelmood.plans import crawl, results, reviews
from reelmood.sources.tables import SnapshotTable, read_table
from reelmood.streaming.shortlist import RankingSpec, TopKStore
from tests.support.compare import collect_sorted_tuples

# Simulate a large join with a few thousand rows: disable broadcast joins and lower the skewed partition threshold.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def plan_of(result) -> str:
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def execute_and_get_plan(result) -> str:
    result.collect()
    return plan_of(result)


@pytest.fixture(autouse=True)
def whole_plan_lines(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "query",
    [
        results.movie_sentiment_score,
        results.genre_sentiment,
        results.top_actors,
        results.results_per_distinct_film,
    ],
)
def test_score_queries_prune_review_text_from_scan(spark, awkward_dir, query):
    assert set(
        re.findall(r"reviews:array<struct<(.*?)>>", plan_of(query(spark, awkward_dir)))
    ) == {"sentiment:int"}


def test_page_filters_are_pushed_down(spark, awkward_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[.*?\]", plan_of(crawl.extract_budgets(spark, awkward_dir))
    )[0]
    assert "EqualTo(status,200)" in pushed_filters
    assert "StringStartsWith(url,http://ledger.example/budgets/)" in pushed_filters


@pytest.mark.parametrize("query", [results.results_per_distinct_film])
def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(query(spark, awkward_dir))
    )


def test_top_k_store_ranks_and_truncates_in_one_shuffle(spark, tmp_path, monkeypatch):
    expected_rows = [
        ("actors", "a", 1, 9, False),
        ("actors", None, 1, 8, False),
        ("actors", "b", 1, 7, True),
    ]
    expected_rows += [("genre", "", 1, 0, False)] * 2
    rows_below_cutoff = [
        ("actors", "b", 1, 7, False),
        ("actors", "c", 1, 6, True),
        ("actors", "d", 1, 5, False),
    ]
    schema = "topic string, name string, movies long, score_sum long, cutoff boolean"
    totals_df = spark.createDataFrame(expected_rows + rows_below_cutoff, schema)
    written_dfs = []
    monkeypatch.setattr(SnapshotTable, "replace", lambda _, df: written_dfs.append(df))
    store = TopKStore(
        totals_df.drop("cutoff"),
        RankingSpec(["topic", "name"], leaderboard_groups(), leaderboard_order()),
        tmp_path,
    )
    store._store(totals_df)
    store._store(totals_df.withColumn("cutoff", lit(False)))
    assert Counter(
        map(tuple, written_dfs[0].select(*totals_df.columns).collect())
    ) == Counter(expected_rows)
    for plan in map(plan_of, written_dfs):
        assert plan.count("Exchange") == 1
        assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query", [reviews.predict_sentiment, reviews.explain_movie_sentiment]
)
def test_small_model_avoids_shuffle(spark, awkward_dir, query):
    assert "Exchange" not in plan_of(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        reviews.compare_models,
        reviews.approx_margin_quantiles,
        reviews.review_star_agreement,
    ],
)
def test_scoring_udf_is_evaluated_once(spark, awkward_dir, query):
    assert plan_of(query(spark, awkward_dir)).count("ArrowEvalPython") == 1


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    assert "Exchange" not in plan_of(costly.repartition_if_small(spark.range(10)))
    assert "Exchange" not in plan_of(costly.repartition_if_small(spark.range(10**10)))
    is_parallel = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in plan_of(costly.repartition_if_small(spark.range(10**5)))
    ) == is_parallel


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition(spark, configure, how):
    configure(LARGE_JOIN_CONF)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(500).groupBy(col("id").alias("key")).count()
    assert "skew=true" in execute_and_get_plan(
        lookup_join(skewed_df, lookup_df, "key", how)
    )


@pytest.mark.parametrize("report", [people.career_trends, people.partnerships])
def test_skewed_director_key_triggers_skew_join(spark, configure, report):
    configure(LARGE_JOIN_CONF)
    scored_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS movie_id",
        "if(id % 3 = 0, 'Hot', string(id % 1000)) AS director",
        "array(string(id % 15000)) AS actors",
        "2000 AS year",
        "int(id % 11) AS sentiment_score",
    )
    assert "skew=true" in execute_and_get_plan(report(scored_df))


def test_distributed_window_operators_match_reference_results(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    rng = random.Random(2)
    group_sizes = {"hot": 400, "odd": 51, "pair": 2, "single": 1}
    values = {
        group: [float(rng.randint(0, 150)) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, value, i) for group in values for i, value in enumerate(values[group])
    ]
    df = spark.createDataFrame(rows, "group string, value double, number int")
    window = Window.partitionBy("group").orderBy("value", "number")
    numbered_df = df.withColumn("position", row_number().over(window) - 1)
    lagged_df = df.withColumn("previous", lag("number").over(window))
    assert collect_sorted_tuples(
        ordering.with_position(df, ["group"], ["value", "number"])
    ) == collect_sorted_tuples(numbered_df)
    assert collect_sorted_tuples(
        ordering.with_previous(df, ["group"], ["value", "number"], "number")
    ) == collect_sorted_tuples(lagged_df)
    medians = dict(
        collect_sorted_tuples(ordering.exact_median(df, ["group"], df.value))
    )
    assert medians == {
        group: statistics.median(group_values) for group, group_values in values.items()
    }
