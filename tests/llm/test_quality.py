import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelmood.llm.quality import (
    QualityModel,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)


def expected_quality_result(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
    ]
    texts.append("é🙂 <b>| #\n\né🙂 <b>| #\nx\r\nx\n")
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, size)} {generate_text(1, 15)}"
        for size in (69, 70, 100_000)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randrange(70)))
        for _ in range(80)
    ]
    rows = [*enumerate(texts), (None, texts[7]), (7, texts[7])]
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), QualityModel((0,))
    )
    assert collect_multiset(result.drop("score")) == Counter(
        (doc_id, *expected_quality_result(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(result)


def test_scores_equal_mean_multinomial_log_likelihood_ratio(spark):
    texts = ["a b a b c", "a c, b", "x x y!", "b"]

    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + [
            "twice" if a == b else (a, b) for a, b in zip(tokens, [*tokens[1:], None])
        ]

    trusted_counts, corpus_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts[:2], texts)
    )
    trusted_fraction = trusted_counts.total() / corpus_counts.total()
    log_ratios = [
        [
            math.log(
                (trusted_counts[g] + 1) / (corpus_counts[g] * trusted_fraction + 1)
            )
            for g in extract_ngrams(text)
        ]
        for text in texts
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs,
        table(spark, "doc_id long", [(0,), (1,), (1,), (None,), (99,)]),
        pseudo_count=1,
    )
    scores = [row.score for row in sorted(evaluate_quality(docs, model).collect())]
    assert scores == pytest.approx(
        [sum(doc_ratios) / len(doc_ratios) for doc_ratios in log_ratios], abs=1e-4
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 1
    model = fit_quality_model(docs, labels.filter(~is_held_out & (col("quality") == 1)))
    predictions = (
        evaluate_quality(docs, model)
        .join(labels, "doc_id")
        .filter(is_held_out & ~col("base_failed"))
    )
    confusion_matrix = collect_multiset(predictions.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_heavily_duplicated_high_quality_documents_pass_filter(spark):
    sentences = [generate_text(500 + i, 15) for i in range(20)]
    near_duplicates = [
        ". ".join([*sentences[: i % 20], generate_text(i, 3), *sentences[i % 20 :]])
        for i in range(150)
    ]
    unique_texts = [generate_text(i, 300) + "." for i in range(150)]
    docs = documents(
        spark,
        enumerate(unique_texts + near_duplicates + [generate_text(999, 99)] * 150),
    )
    model = fit_quality_model(docs, docs.filter("doc_id < 75"))
    assert filter_by_quality(docs, model).count() == 450


def test_documents_sharing_only_one_passage_are_not_downweighted(spark, monkeypatch):
    texts = [
        f"{generate_text(i, 60)}.\n{generate_text(999, 30)}.\n{generate_text(500 + i, 60)}."
        for i in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(docs, docs.filter("doc_id < 30"))
    monkeypatch.setattr("reelmood.llm.quality.HARMLESS_SHARE", 1.0)
    unweighted_model = fit_quality_model(docs, docs.filter("doc_id < 30"))
    assert sum(a != b for a, b in zip(model.weights, unweighted_model.weights)) == 0


def test_applies_only_base_rules_without_trusted_documents(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = filter_by_quality(docs, fit_quality_model(docs, docs.limit(0)))
    assert collect_multiset(filtered) == collect_multiset(
        docs.filter(col("text").isNotNull())
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, fit_quality_model(docs, docs)).isEmpty()
