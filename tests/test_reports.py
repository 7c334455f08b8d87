import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmood.jobs import film_history
from reelmood.plans import results, results_sql
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import (
    make_arrow_table,
    at,
    load,
    movie,
    run_sql,
    write_tables,
)


def scored(data_dir: str) -> list[tuple[dict, int]]:
    reviewed_movies = (row for row in load(data_dir, "movies") if row["reviews"])
    movie_sentiments = (
        (row, [review["sentiment"] for review in row["reviews"]])
        for row in reviewed_movies
    )
    return [
        (row, 10 * sum(sentiments) // len(sentiments))
        for row, sentiments in movie_sentiments
    ]


def test_snapshots_contain_all_five_results(spark, data_dir):
    snapshots = collect_dicts(results.to_snapshot(spark, data_dir))
    assert all(row["entries"] == len(json.loads(row["snapshot"])) for row in snapshots)
    entries = [
        {"topic": row["topic"], "name": name, "value": value}
        for row in snapshots
        for name, value in json.loads(row["snapshot"], object_pairs_hook=list)
    ]
    expected = run_sql(
        data_dir, f"WITH {results_sql.scored('movies')} {results_sql.all_results}"
    )
    assert_same_rows(entries, expected.to_pylist())


@pytest.mark.parametrize(
    ("ratings", "mean"),
    [
        ([6.7, 9.4, 7.9], 8),
        ([7.9999996], 8),
        ([7.999999], 7),
        ([-1.5, -2.0], -1),
        ([1e18, -5e17, -5e17, 8.0], 2),
        ([1.5e308, -1e308, -5e307, 1e36, -1e36, 30.5], 5),
        ([1e18, 8.0, 8.0], None),
    ],
)
def test_mean_rating_is_exact_and_truncated(spark, tmp_path, ratings, mean):
    data_dir = write_tables(
        tmp_path, movies=[movie([1, 1, 0], score=rating) for rating in ratings]
    )
    assert collect_sorted_tuples(results.score_vs_sentiment(spark, data_dir)) == [
        (len(ratings), mean, 6)
    ]


def expected_adjusted_scores(data_dir: str) -> list[tuple]:
    rows, scores = zip(*scored(data_dir))
    movie_credits = [
        {("director", row["director"]), *(("actor", actor) for actor in row["actors"])}
        for row in rows
    ]
    movie_counts = Counter(
        person for people in movie_credits for person in people if person[1]
    )
    design = np.array(
        [[person in people for person in movie_counts] for people in movie_credits],
        float,
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(movie_counts)),
        design.T @ (scores - np.mean(scores)),
    )
    return [
        (
            *person,
            movie_counts[person],
            pytest.approx(adjusted, abs=min(0.002, 0.01 * abs(adjusted))),
        )
        for person, adjusted in sorted(zip(movie_counts, np.mean(scores) + effects))
    ]


def expected_centrality(data_dir: str) -> list[tuple]:
    co_stars = defaultdict(set)
    for row in load(data_dir, "movies"):
        for actor in set(row["actors"]) - {""}:
            co_stars[actor] |= set(row["actors"]) - {"", actor}
    actors = sorted(actor for actor in co_stars if co_stars[actor])
    adjacency = np.array(
        [[other in co_stars[actor] for other in actors] for actor in actors], float
    )
    pagerank = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(actors), 0.15),
    )
    return [
        (actor, len(co_stars[actor]), pytest.approx(value, rel=0.005))
        for actor, value in zip(actors, pagerank)
    ]


def test_history_merge_splits_period_on_late_data_and_is_idempotent(spark, tmp_path):
    def make_batch(*rows: tuple):
        movies = [
            movie(movie_id=movie_id, received_at=at(hour), gross=gross)
            for movie_id, hour, gross in rows
        ]
        return spark.createDataFrame(make_arrow_table("movies", movies))

    table = film_history.history_table(spark, tmp_path)
    initial_df = make_batch((1, 0, 5), (2, 4, 5), (3, 6, 9))
    for batch_df in (initial_df, make_batch((4, 2, 7), (5, 6, 5)), initial_df):
        film_history.merge_film_history(batch_df, table)
    periods = collect_sorted_tuples(
        film_history.read_periods(table), "version", "valid_from", "valid_to", "gross"
    )
    assert periods == [(1, at(0), at(2), 5), (2, at(2), at(4), 7), (3, at(4), None, 5)]
