import math
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, split

from reelmood.llm.license_matching import match_templates
from reelmood.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    COMMON_LICENSES,
    Template,
)
from reelmood.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = {
    template.license: template.text for template in reversed(COMMON_LICENSES)
}
NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_pruned_similarity_search_matches_brute_force(spark):
    template_tokens = enumerate(template.text.split() for template in COMMON_LICENSES)
    texts = [
        f"{generate_text(i, 9)}\n{' '.join(words[i % 3 :])} {generate_text(i, i % 4)}"
        for i, words in template_tokens
    ]
    texts += [
        generate_text(seed, 30) + " the license of software" for seed in range(20)
    ]

    def tokenize(text: str) -> tuple:
        return tuple(re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*", text.lower()))

    doc_freq = Counter(term for text in texts for term in set(tokenize(text)))

    def compute_normalized_tfidf(tokens: tuple) -> dict:
        weights = {
            t: n * (math.log((1 + len(texts)) / (1 + doc_freq[t])) + 1)
            for t, n in Counter(tokens).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_tokens = [tokenize(template.text) for template in COMMON_LICENSES]

    def get_candidate_passages(text: str) -> dict:
        sentences = [
            tokens
            for tokens in map(tokenize, re.split(r"""\n|[.!?]["')\]]*\s""", text))
            if tokens
        ]
        windows = [
            sum(sentences[start:end], ())
            for start, end in combinations(range(len(sentences) + 1), 2)
        ]
        exact_matches = [
            tokens
            for tokens in template_tokens
            if f" {' '.join(tokens)} " in f" {' '.join(tokenize(text))} "
        ]
        length_exempt = [
            *map(tokenize, [text, *text.split("\n")]),
            *sentences,
            *exact_matches,
        ]
        return {window: len(window) for window in windows} | dict.fromkeys(
            length_exempt, 0
        )

    templates = [
        (template.license, compute_normalized_tfidf(tokens), len(tokens))
        for template, tokens in zip(COMMON_LICENSES, template_tokens)
    ]
    passages = [
        (file, compute_normalized_tfidf(tokens), window_size)
        for file, text in enumerate(texts)
        for tokens, window_size in get_candidate_passages(text).items()
    ]
    similarities = [
        (
            file,
            name,
            sum(weight * template.get(term, 0) for term, weight in passage.items()),
        )
        for file, passage, window_size in passages
        for name, template, template_size in templates
        if window_size <= 2 * template_size
    ]
    expected = sorted(row for row in similarities if row[2] >= 0.7)
    files = table(spark, "file long, text string", enumerate(texts))
    actual = sorted(match_templates(files, COMMON_LICENSES, 0.7).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_detects_all_notices_in_large_sample(spark, sample_dir):
    docs = spark.read.parquet(
        str(Path(sample_dir).with_name("sf0.1") / "documents.parquet")
    )
    lines = docs.select("doc_id", explode(split("text", "\n")).alias("line")).filter(
        col("line").isin(*NOTICES)
    )
    expected = {doc_id: NOTICES[line] for doc_id, line in lines.collect()}
    scanned = scan_licenses(docs.withColumn("path", lit("text.txt"))).filter(
        "origin = 'header'"
    )
    actual = dict(scanned.select("doc_id", "license").collect())
    assert len(actual) == len(expected)
    assert actual == expected and set(actual.values()) == set(NOTICES.values())


def test_similarity_is_stable_across_corpus_sizes(spark):
    templates = [
        *COMMON_LICENSES,
        Template("with an unseen term", "Copyright. All rights reserved."),
    ]

    def compute_similarities(corpus_size: int) -> dict:
        filler_docs = spark.range(corpus_size).select(
            col("id").cast("string"), lit("this is the work")
        )
        files = table(spark, "file string, text string", zip(NOTICES, NOTICES)).union(
            filler_docs
        )
        best_matches = (
            match_templates(files, templates, 0.75)
            .groupBy("file", "license")
            .max("similarity")
        )
        return {
            (file, name): similarity
            for file, name, similarity in best_matches.collect()
        }

    small_corpus_scores = compute_similarities(1000)
    large_corpus_scores = compute_similarities(1_000_000)
    assert large_corpus_scores.keys() >= {
        *NOTICES.items(),
        ("All rights reserved.", "with an unseen term"),
    }
    assert large_corpus_scores == pytest.approx(small_corpus_scores, abs=1e-3)


def test_detects_inline_and_multiline_notices(spark):
    paragraphs = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace(" Neither", "\n\n3. Neither")
        .replace(". THIS", ".\n\nTHIS")
    )
    cases = [
        (
            f"{generate_text(1, 5)}. It is released under the MIT License. {generate_text(2, 30)}",
            "MIT",
        ),
        (
            f"{generate_text(3, 30)} Released under the MIT License {generate_text(4, 30)}",
            "MIT",
        ),
        (
            f"{generate_text(5, 30)}\n# Licensed under Apache\n# License, Version 2.0\n{generate_text(6, 30)}",
            "Apache-2.0",
        ),
        (f"{paragraphs}\n\n{generate_text(7, 1000)}", "BSD-3-Clause"),
        (f"{generate_text(8, 30)} all rights of {generate_text(9, 30)}", None),
    ]
    files = table(spark, SCHEMA, [(i, None, text) for i, (text, _) in enumerate(cases)])
    assert [
        row.license for row in scan_licenses(files).orderBy("doc_id").collect()
    ] == [name for _, name in cases]


def test_resolves_declared_and_inherited_licenses(spark):
    header = (
        "/*\n * "
        + LICENSE_TEXTS["Apache-2.0"].replace("\n", "\n * ")
        + "\n */\n\n"
        + generate_text(1, 200)
    )
    cases = [
        (
            (1, "repo/LICENSE", "Copyright 2020 Nobody\n\n" + LICENSE_TEXTS["MIT"]),
            ("MIT", "repo/LICENSE", "license_file"),
        ),
        (
            (2, "repo/a.c", generate_text(2, 100_000)),
            ("MIT", "repo/LICENSE", "inherited"),
        ),
        ((3, "repo//src/deep/b.c", None), ("MIT", "repo/LICENSE", "inherited")),
        ((3, "repo//src/deep/b.c", None), ("MIT", "repo/LICENSE", "inherited")),
        ((4, "repo/src/c.c", header), ("Apache-2.0", "repo/src/c.c", "header")),
        (
            (
                5,
                "repo/lib/COPYING.txt",
                LICENSE_TEXTS["BSD-3-Clause"] + "\nAll rights reserved.",
            ),
            ("BSD-3-Clause", "repo/lib/COPYING.txt", "license_file"),
        ),
        (
            (None, "repo/lib/x/d.c", ""),
            ("BSD-3-Clause", "repo/lib/COPYING.txt", "inherited"),
        ),
        ((6, "repo/library/license.py", ""), ("MIT", "repo/LICENSE", "inherited")),
        (
            (7, "repo/odd/LICENCE.md", "Ask us first."),
            ("NOASSERTION", "repo/odd/LICENCE.md", "license_file"),
        ),
        ((8, "repo/odd/e.c", "x"), ("NOASSERTION", "repo/odd/LICENCE.md", "inherited")),
        (
            (9, None, generate_text(3, 5000) + "\nLicensed under CC BY-NC 4.0."),
            ("CC-BY-NC-4.0", None, "header"),
        ),
        ((10, None, None), (None, None, "none")),
        ((11, "other/f.c", "Licensed under the Frobnitz Terms."), (None, None, "none")),
    ]
    result = scan_licenses(
        with_conflicting_columns(table(spark, SCHEMA, [row for row, _ in cases]))
    )
    assert collect_multiset(result.drop("similarity")) == Counter(
        (*row[:2], *expected) for row, expected in cases
    )


def test_root_folder_tie_is_broken_by_smallest_license_id(spark):
    rows = [
        (1, "LICENSE-MIT", LICENSE_TEXTS["MIT"]),
        (2, "LICENSE-APACHE", LICENSE_TEXTS["Apache-2.0"]),
        (3, "a/b.c", ""),
    ]
    assert (
        scan_licenses(table(spark, SCHEMA, rows)).filter("doc_id = 3").first().license
        == "Apache-2.0"
    )


def test_empty_table(spark):
    assert scan_licenses(table(spark, SCHEMA, [])).isEmpty()
