from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmood.jobs import rescoring
from reelmood.learning import evaluation, themes
from reelmood.learning.term_table import BROADCAST_LIMIT_SETTING
from reelmood.plans import inputs, reviews, reviews_sql
from reelmood.sources.corpus import select_labelled_texts
from reelmood.sources.tables import read_table
from tests.support import awkward, plain_learning
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.effort import measured
from tests.support.tables import (
    at,
    load,
    make_model_record,
    movie,
    run_sql,
    write_tables,
)


def without_verdicts(movie: dict) -> dict:
    base_fields = {
        name: value
        for name, value in movie.items()
        if name not in ("changed", "sentiment_score")
    }
    return {
        **base_fields,
        "reviews": [{**review, "sentiment": None} for review in movie["reviews"]],
    }


@pytest.mark.parametrize(
    "name",
    [
        "predict_sentiment",
        "compare_models",
        "review_star_agreement",
        "explain_movie_sentiment",
    ],
)
def test_model_over_broadcast_limit_gives_same_results(
    spark, awkward_dir, configure, name
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    expected = run_sql(awkward_dir, getattr(reviews_sql, name.upper())).to_pylist()
    assert_same_rows(getattr(reviews, name)(spark, awkward_dir), expected)


def test_rescoring_changes_only_sentiment_fields(spark, awkward_dir, tmp_path):
    table = rescoring.rescored_table(spark, tmp_path)
    rescoring.rescore_with_model(
        inputs.movies(spark, awkward_dir), inputs.models(spark, awkward_dir), table
    )
    expected = [
        without_verdicts(movie)
        for movie in load(awkward_dir, "movies")
        if movie["reviews"]
    ]
    assert_same_rows(map(without_verdicts, collect_dicts(table.read())), expected)


def test_compare_models_is_empty_for_single_model(spark, tmp_path):
    tables = {
        **awkward.TABLES,
        "sentiment_models": awkward.TABLES["sentiment_models"][:1],
    }
    assert reviews.compare_models(spark, write_tables(tmp_path, **tables)).isEmpty()


def test_approx_margin_quantiles_are_within_rank_tolerance(spark, data_dir):
    margin_fn = plain_learning.load_latest_margin_fn(data_dir)
    margins_by_genre = defaultdict(list)
    for movie in load(data_dir, "movies"):
        for review in movie["reviews"]:
            for genre in set(movie["genres"]):
                margins_by_genre[genre].append(margin_fn(review["content"]))
    actual = collect_sorted_tuples(reviews.approx_margin_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (genre, len(margins)) for genre, margins in margins_by_genre.items()
    )
    for genre, _, *estimates in actual:
        margins = np.array(margins_by_genre[genre])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert np.mean(margins < estimate - 1e-9) <= quantile + 0.002
            assert np.mean(margins <= estimate + 1e-9) >= quantile - 0.002


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    stop_words = plain_learning.stop_words(data_dir)
    counts_by_sentiment = defaultdict(Counter)
    for movie in load(data_dir, "movies"):
        for review in movie["reviews"]:
            counts_by_sentiment[review["sentiment"]].update(
                plain_learning.terms(review["content"], stop_words)
            )
    actual = collect_dicts(reviews.approx_frequent_terms(spark, data_dir))
    for sentiment, counts in counts_by_sentiment.items():
        total = counts.total()
        rows_by_term = {
            row["term"]: row for row in actual if row["sentiment"] == sentiment
        }
        assert {
            term for term, count in counts.items() if count >= 0.005 * total
        } <= rows_by_term.keys()
        for term, row in rows_by_term.items():
            assert counts[term] >= 0.004 * total
            assert (row["total"], row["occurrences"]) == (
                total,
                pytest.approx(counts[term], abs=0.0003 * total),
            )


def test_themes_account_for_every_review(spark, data_dir):
    all_reviews = [
        review for movie in load(data_dir, "movies") for review in movie["reviews"]
    ]
    actual = collect_dicts(reviews.review_themes(spark, data_dir))
    assert sum(theme["reviews"] for theme in actual) == len(all_reviews)
    positive_count = sum(theme["reviews"] * theme["positive_share"] for theme in actual)
    assert positive_count == pytest.approx(
        sum(review["sentiment"] for review in all_reviews)
    )
    assert len(actual) > 4
    assert all(
        bool(theme["words"]) == (theme["theme"] != themes.NO_THEME) for theme in actual
    )
    assert not plain_learning.stop_words(data_dir) & {
        word for theme in actual for word in theme["words"]
    }


def test_highly_compressible_reviews_are_clustered_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(themes, "MAX_TERMS_PER_TASK", 50_000, raising=False)
    words_expr = "transform(sequence(1, 100), word -> concat('w', id % 2, '_', word))"
    texts_df = spark.range(4000, numPartitions=1).selectExpr(
        "id % 2 AS subject", f"array_join({words_expr}, ' ') AS content"
    )
    with measured(spark) as metrics:
        clustered_df = themes.assign_themes(texts_df, [], themes=2)
    actual = collect_sorted_tuples(clustered_df.groupBy("subject", "theme").count())
    assert actual in ([(0, 1, 2000), (1, 2, 2000)], [(0, 2, 2000), (1, 1, 2000)])
    assert metrics.read_bytes_per_task < 2_000_000


def test_clustering_recovers_synthetic_themes(spark):
    theme_words = [
        ["music", "songs", "violin"],
        ["chase", "crash", "stunts"],
        ["jokes", "laughs", "puns"],
    ]
    rows = [
        (
            " ".join(["the film", *words, words[i % 3]]),
            int(words is theme_words[0]),
            5.0,
        )
        for words in theme_words
        for i in range(12)
    ]
    texts_df = spark.createDataFrame(
        [*rows, ("the", 0, 1.0)], "content string, sentiment int, stars double"
    )
    summary_df = themes.describe_themes(
        themes.assign_themes(texts_df.coalesce(2), ["the"], themes=3), words=3
    )
    actual = {
        tuple(sorted(row["words"])): (row["reviews"], row["positive_share"])
        for row in collect_dicts(summary_df)
    }
    assert actual == {
        (): (1, 0.0),
        **{tuple(words): (12, float(words is theme_words[0])) for words in theme_words},
    }


def test_total_size_of_broadcast_models_stays_within_limit(
    spark, awkward_dir, configure
):
    models = inputs.models(spark, awkward_dir).models()
    limit = max(model.size_bytes for model in models)
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    counts_df = evaluation.confusion_counts(
        select_labelled_texts(inputs.corpus_files(spark, awkward_dir), "test"), models
    )
    assert_same_rows(
        counts_df, run_sql(awkward_dir, reviews_sql.EVALUATE_ACCURACY).to_pylist()
    )
    assert (
        0
        < sum(model.size_bytes for model in models if "broadcast" in vars(model))
        <= limit
    )


def test_calibrated_scores_match_reference_platt_scaling(spark, data_dir):
    margin_fn = plain_learning.load_latest_margin_fn(data_dir)
    margins = {
        row["movie_id"]: [margin_fn(review["content"]) for review in row["reviews"]]
        for row in load(data_dir, "movies")
    }
    labels = sorted(
        load(data_dir, "review_labels"),
        key=lambda label: (label["labelled_at"], label["label_id"]),
    )
    manual_labels = {
        (row["movie_id"], row["review_pos"]): row["label"]
        for row in labels
        if row["label"] in ("pos", "neg")
    }
    samples = [
        (margins[movie_id][pos], label == "pos")
        for (movie_id, pos), label in manual_labels.items()
        if 0 <= pos < len(margins.get(movie_id, []))
    ]
    design = np.array([(margin, 1) for margin, _ in samples])
    is_positive = np.array([label for _, label in samples])
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefficients))
        coefficients -= np.linalg.solve(
            design.T * p * (1 - p) @ design, design.T @ (p - targets)
        )
    expected = [
        (
            movie_id,
            len(movie_margins),
            pytest.approx(
                np.mean(10 / (1 + np.exp(-np.polyval(coefficients, movie_margins)))),
                rel=1e-3,
            ),
        )
        for movie_id, movie_margins in sorted(margins.items())
        if movie_margins
    ]
    assert (
        collect_sorted_tuples(reviews.calibrate_sentiment(spark, data_dir)) == expected
    )


@pytest.mark.parametrize(
    ("sentiments", "given"), [([1, 0], ["pos", "pos"]), ([1, 1], ["pos", "neg"])]
)
def test_calibration_is_empty_for_single_class_or_constant_margin(
    spark, tmp_path, sentiments, given
):
    labels = [
        {
            "label_id": i,
            "movie_id": 1,
            "review_pos": i,
            "label": label,
            "labelled_at": at(0),
        }
        for i, label in enumerate(given)
    ]
    tables = {
        "movies": [movie(sentiments, movie_id=1)],
        "sentiment_models": [make_model_record(1, 0, 0.0, great=1.0)],
    }
    assert reviews.calibrate_sentiment(
        spark, write_tables(tmp_path, review_labels=labels, **tables)
    ).isEmpty()
