"""Tests for PII detection and redaction. All addresses, numbers and account names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5, size, translate

from reelmood.llm.identifier_rules import rule_spans
from reelmood.llm.personal_data import (
    _count_phrase_occurrences,
    find_personal_data,
    redact_personal_data,
)
from reelmood.llm.queries import personal_data_spans
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "b.c", "@", "@d.e", "_", ".", " ", "🙂", "\n"]
    fragments += [
        "9",
        "1.2",
        "0255.",
        "256.",
        "4111 1111 1111 1111",
        "+1 (23) ",
        "45-678",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = personal_data_spans(spark, str(tmp_path))
    assert not uses_python_udf(result)
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        expected = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        assert row[1:6] == (
            *map(len, expected),
            hashlib.sha256(",".join(sum(expected, [])).encode()).hexdigest(),
        )
        assert set(sum(expected, [])) <= set(row.spans.split(","))


def test_long_inputs_match_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000 + " .1",
        "1 " * 200_000,
        "a@" + "b." * 200_000,
        "+1" + "(" * 400_000,
    ]
    span_counts = documents(spark, enumerate(texts)).select(
        "doc_id", size(rule_spans(col("text")))
    )
    assert dict(span_counts.collect()) == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0}


def test_bootstraps_patterns_from_discovered_identifiers(spark):
    texts = [
        f"{generate_text(n, 9)} ring me on +1 202 555 01{n:02} {generate_text(-n, 9)}"
        for n in range(1, 31)
    ]
    texts += [
        f"{generate_text(n, 9)} Ring me on: 555-01{n} {generate_text(-n, 9)}"
        for n in range(40, 50)
    ]
    texts += [
        f"{generate_text(n + 99, 9)} fax 555-01{n} {generate_text(-n - 199, 9)}"
        for n in range(40, 50)
    ]
    texts += [
        f"{generate_text(n, 9)} the {n}@mail.test and " + "the cat " * 30
        for n in range(9)
    ]
    eval_texts = [
        "fax (202) 555-0177 today",
        "fax machine",
        "the 555-0188 bus",
        "order 555-0199",
        "see user_42 there",
    ]
    seeds = table(spark, "kind string, value string", [("account", "user_42")])
    result = find_personal_data(
        documents(spark, enumerate(eval_texts + texts)), seeds
    ).filter(col("doc_id") < len(eval_texts))
    assert [
        [tuple(span) for span in row.learned_spans] for row in sorted(result.collect())
    ] == [
        [(4, 18, "phone", "(202) 555-0177")],
        [],
        [],
        [],
        [(4, 11, "account", "user_42")],
    ]


def test_returns_rule_spans_for_every_row_without_rescanning_input(spark, tmp_path):
    email = (3, 11, "email", "a@b.test")
    ip = (0, 8, "ip", "10.0.0.1")
    cases = [(1, "to a@b.test", (email,))] * 2 + [
        (1, "10.0.0.1", (ip,)),
        (None, "10.0.0.1", (ip,)),
    ]
    cases += [
        (None, None, ()),
        (2, None, ()),
        (2, "", ()),
        (3, "no sign", ()),
        (4, "user_42", ()),
    ]
    table(spark, "doc_id int, text string", [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result = find_personal_data(docs)
    assert not set(result.inputFiles()) & set(docs.inputFiles())
    assert result.dtypes[0] == ("doc_id", "int")
    actual = Counter(
        (row.doc_id, tuple(row.rule_spans), tuple(row.learned_spans))
        for row in result.collect()
    )
    assert actual == Counter((doc_id, spans, ()) for doc_id, _, spans in cases)


def test_phrase_counts_are_exact_and_use_hashed_join_key(spark):
    texts = [
        None,
        "",
        " ",
        *["Call me, call ME!"] * 2,
        "...me 7call\nme",
        "recall mé",
        "𐐀x🙂É",
        "call",
    ]
    expected = {"call": 6, "me": 6, "call me": 5, "me call": 3, "𐐨x": 1, "𐐨x é": 1}
    phrases = table(spark, "phrase string", zip([*expected, "call me", "x", "me me"]))
    result = _count_phrase_occurrences(
        documents(spark, [(None, text) for text in texts]), phrases
    )
    assert collect_multiset(result) == Counter(expected.items())
    assert re.search(
        r"BroadcastHashJoin \[hash\(phrase",
        result._jdf.queryExecution().executedPlan().toString(),
    )


def test_hash_collisions_do_not_inflate_phrase_counts(spark):
    word = translate(md5(col("id").cast("string")), "0123456789", "ghijklmnop")
    words_by_hash = (
        spark.range(200_000)
        .groupBy(F.hash(word))
        .agg(collect_list(word).alias("words"))
    )
    target, colliding_word = words_by_hash.filter(size("words") == 2).first().words
    docs = documents(spark, [(1, f"{colliding_word} {target} {colliding_word}")])
    assert (
        dict(
            _count_phrase_occurrences(
                docs, table(spark, "phrase string", [(target,)])
            ).collect()
        )[target]
        == 1
    )


def test_redaction_preserves_rows_columns_and_non_pii_text(spark):
    cases = [
        (
            1,
            "🙂 a@b.test, 10.0.0.1 or +1 202 555 0100.",
            "🙂 [EMAIL], [IP] or [PHONE].",
        ),
        (1, "x@10.0.0.1 and 4111-1111-1111-1111", "[EMAIL] and [CARD]"),
        (None, "a@b.test; " * 20_000, "[EMAIL]; " * 20_000),
        (2, "4111 1111 1111 1112 in 2024", "4111 1111 1111 1112 in 2024"),
        (3, None, None),
        (3, None, None),
        (4, "", ""),
        *(
            (
                n,
                f"{generate_text(n, 3)} tel +1 202 555 01{n}",
                f"{generate_text(n, 3)} tel [PHONE]",
            )
            for n in range(10, 15)
        ),
        (20, "tel 555-0123!", "tel [PHONE]!"),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert collect_multiset(redacted.select("doc_id", "text", "learned")) == Counter(
        (i, text, "learned") for i, _, text in cases
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
