"""Tests for JSON message parsing and serialization. The malformed messages are synthetic test data."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, regexp_replace, size

from reelmood.functions import json_text, text
from reelmood.jobs import catalog, messaging
from reelmood.operators import messages as codec
from reelmood.operators import snapshots
from reelmood.operators.catalog import validate_catalogs
from reelmood.operators.json_parsing import with_parsed_json
from reelmood.plans import messages as queries
from reelmood.plans import messages_sql, steps
from reelmood.sources.tables import read_table
from reelmood.sources.text_files import read_text_files
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import (
    make_arrow_table,
    load,
    messages,
    movie,
    run_sql,
    write_files,
)

INVALID_JSON = object()
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def strict_loads(value: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(value, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def canonical(value) -> str:
    """Serialize to JSON with sorted keys for comparison, keeping 9 and 9.0 distinct."""
    return json.dumps(value, sort_keys=True)


def topic(spark, *values):
    return spark.createDataFrame(make_arrow_table("raw_messages", messages(*values)))


def test_parser_accepts_only_a_single_strict_json_value(spark):
    tokens = [*'{}[],:" \n\\', '"a"', '"a":', "1", "01", "-", ".5", "e2", "null"]
    tokens += ["NaN", "'a'", "/**/", "\ufeff", "\xa0"]
    rng = random.Random(1)
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(20_000)}
    texts |= {'{"a":1,"a":2}', "[1,]", "1],[2", '"\t"', "-Infinity", '{"a":1} {"a":1}'}
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    valid_df = with_parsed_json(df, "json", col("text")).filter("json IS NOT NULL")
    expected = {value for value in texts if strict_loads(value) is not INVALID_JSON}
    assert len(expected) > 50
    assert {value for (value,) in collect_sorted_tuples(valid_df, "text")} == expected
    assert {
        value for value in texts if json_text.documents(value) is not None
    } == expected


def test_split_messages_preserves_documents(spark, data_dir):
    payloads = {
        message["message_id"]: strict_loads(message["msg_value"])
        for message in load(data_dir, "raw_messages")
    }
    expected = [
        (
            message_id,
            position,
            TYPE_NAMES.get(type(document), "number"),
            canonical(document),
        )
        for message_id, value in payloads.items()
        if value is not INVALID_JSON
        for position, document in enumerate(
            value if isinstance(value, list) else [value]
        )
    ]
    actual = collect_sorted_tuples(queries.split_messages(spark, data_dir))
    assert [
        (*row, canonical(json.loads(document))) for *row, document in actual
    ] == sorted(expected)


def test_duplicate_json_keys_use_last_value(spark):
    valid_json = json.dumps(movie())
    invalid_first = '{"year":"x",' + valid_json[1:]
    invalid_last = valid_json[:-1] + ',"year":"x"}'
    validated_df = codec.check_classified(topic(spark, invalid_first, invalid_last))
    assert collect_sorted_tuples(
        validated_df, "message_id", "reason", "movie.year"
    ) == [(1, None, 1994), (2, "wrong_type", None)]
    decoded_df = snapshots.decode_snapshots(
        topic(spark, '{"a":"x","a":2}', '{"a":2,"a":null}')
    )
    assert collect_sorted_tuples(decoded_df, "message_id", "entries") == [
        (1, [("a", 2)])
    ]


@pytest.mark.parametrize(
    ("before", "after", "reason"),
    [
        ('"budget": 100', '"budget": 1e2', "wrong_type"),
        ('"budget": 100', f'"budget": {-(2**63)}', None),
        ('"budget": 100', '"b\\u0075dget": -0', None),
        ('"score": 7.5', '"score": 75E-1', None),
        ('"score": 7.5', '"score": NaN', "invalid_json"),
        ('"sentiment": 1', '"sentiment": 2', "bad_sentiment"),
        ('"sentiment": 1', '"feeling": 1', "missing_field"),
    ],
)
def test_classified_message_rejection_reasons(spark, before, after, reason):
    validated_df = codec.check_classified(
        topic(spark, json.dumps(movie()).replace(before, after))
    )
    assert collect_sorted_tuples(validated_df, "reason") == [(reason,)]


def test_encoded_movies_round_trip(spark, data_dir):
    expected = {
        row.pop("movie_id"): {
            name: value
            for name, value in row.items()
            if value is not None and name != "received_at"
        }
        for row in load(data_dir, "movies")
    }
    encoded_df = queries.encode_movies(spark, data_dir)
    lines = dict(collect_sorted_tuples(encoded_df))
    assert {movie_id: json.loads(line) for movie_id, line in lines.items()} == expected
    assert all(len(line.splitlines()) == 1 for line in lines.values())
    assert codec.select_valid_movies(codec.check_classified(encoded_df)).count() == len(
        expected
    )


def test_every_classified_message_is_stored_or_quarantined(
    spark, awkward_dir, tmp_path
):
    messages_df = read_table(spark, awkward_dir, "classified_messages")
    movies = messaging.decoded_table(spark, tmp_path / "a")
    rejects = messaging.quarantine_table(spark, tmp_path / "b")
    messaging.store_classified_messages(messages_df, movies, rejects)
    unmatched_df = messages_df.join(movies.read(), "message_id", "left_anti")
    assert collect_sorted_tuples(
        rejects.read(), "message_id", "msg_value"
    ) == collect_sorted_tuples(unmatched_df, "message_id", "msg_value")
    assert (
        len(
            {
                row["reason"]
                for row in collect_dicts(codec.explode_rejects(rejects.read()))
            }
            - {None}
        )
        == 5
    )


def test_raw_rejects_keep_their_original_message(spark, tmp_path):
    quarantine = messaging.quarantine_table(spark, tmp_path)
    mixed_payload = json.dumps([movie(), {"budget": 1}])
    messaging.audit_raw_messages(topic(spark, mixed_payload, "{", "[]"), quarantine)
    actual = collect_sorted_tuples(
        codec.explode_rejects(quarantine.read()),
        "message_id",
        "doc_pos",
        "reason",
        "msg_value",
    )
    assert actual == [
        (1, 1, "missing_field", mixed_payload),
        (2, 0, "invalid_json", "{"),
    ]


def test_export_overwrites_previous_output(spark, awkward_dir, tmp_path):
    for messages_df in (
        topic(spark, movie(title="Earlier")),
        read_table(spark, awkward_dir, "raw_messages"),
    ):
        catalog.export_raw_movies(messages_df, catalog.export_folder(spark, tmp_path))
    expected = run_sql(awkward_dir, messages_sql.EXPORT_CATALOG).to_pylist()
    assert_same_rows(catalog.export_folder(spark, tmp_path).read(), expected)


def test_catalog_replay_publishes_entries_unchanged(spark, broker, tmp_path):
    entries = {
        "z": movie(budget=1.0, more={"a": [None]}),
        "": "text",
        "n": None,
        "f": 9.0,
        "t": True,
        "a": [1, "x"],
    }
    dumps = {
        "good.json": json.dumps(entries, indent=2),
        "_twice.json": '{"k": 1, "j": 2, "k": 3}',
        "none.json": "{}",
    }
    dumps |= {"empty.json": "", "cut.json": '{"a": {', "list.json": "[{}]"}
    write_files(tmp_path / "dumps", dumps)
    unreadable_table = catalog.unreadable_files_table(spark, tmp_path / "report")
    catalog.replay_catalogs(
        read_text_files(spark, tmp_path / "dumps"), broker, unreadable_table
    )
    published = [
        canonical(json.loads(value))
        for (value,) in collect_sorted_tuples(broker.read("raw"), "msg_value")
    ]
    assert sorted(published) == sorted(map(canonical, [*entries.values(), 2, 3]))
    assert dict(collect_sorted_tuples(unreadable_table.read())) == {
        "cut.json": "invalid_json",
        "empty.json": "invalid_json",
        "list.json": "not_object",
    }


def test_dry_run_lists_entries_and_unreadable_files(spark, data_dir):
    expected = {}
    for file in load(data_dir, "catalog_files"):
        dump = strict_loads(file["content"])
        entries = (
            {name: canonical(value) for name, value in dump.items()}
            if isinstance(dump, dict)
            else {None: None}
        )
        expected |= {(file["path"], name): value for name, value in entries.items()}
    actual = collect_sorted_tuples(
        steps.read_catalog(spark, data_dir), "path", "entry_name", "msg_value"
    )
    assert len(actual) == len(expected)
    assert {
        (path, name): value and canonical(json.loads(value))
        for path, name, value in actual
    } == expected


def test_large_message_is_fully_parsed_and_quarantined_once(spark):
    validated_df = codec.judge_raw_messages(
        topic(spark, [*(movie(year=year) for year in range(20_000)), *range(20_000)])
    )
    counts_df = codec.explode_raw_documents(validated_df).agg(
        count_distinct("movie.year"), count("reason")
    )
    assert collect_sorted_tuples(counts_df) == [(20_000, 20_000)]
    assert collect_sorted_tuples(
        codec.select_rejected_raw(validated_df).select(size("rejects"))
    ) == [(20_000,)]


def test_numbers_are_parsed_strictly(spark):
    cases = {
        "\xa0+007\n": (7, 7.0),
        "-7.50": (None, -7.5),
        "2147483648": (None, 2147483648.0),
        **dict.fromkeys(
            ["", "7.", ".5", "1e3", "1_0", "1 0", "7d", "NaN", "٧", "\x1f7", "9" * 400],
            (None, None),
        ),
    }
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    parsed_df = df.select(
        "value", text.parse_integer(df.value), text.parse_decimal(df.value)
    )
    assert {
        value: tuple(numbers) for value, *numbers in collect_sorted_tuples(parsed_df)
    } == cases


def dumps_with_extra_fields(document: dict, extra_fields: str) -> str:
    return f"{json.dumps(document)[:-1]}, {extra_fields}}}"


def test_json_members_preserve_numeric_precision(spark):
    numbers = [
        "0.12345678901234567890123",
        "9007199254740993.0",
        "1e400",
        '{"n": [1e-400]}',
    ]
    expected = [json.loads(number, parse_float=Decimal) for number in numbers]
    documents_df = codec.split_documents(
        topic(spark, f"[{', '.join(numbers)}]")
    ).select("doc_pos", "document")
    dump = (
        "{"
        + ", ".join(f'"{name}": {number}' for name, number in enumerate(numbers))
        + "}"
    )
    entries_df = validate_catalogs(
        spark.createDataFrame([("dump", dump)], "path string, content string")
    )
    for actual_df in (documents_df, entries_df.select("entry_name", "msg_value")):
        assert [
            json.loads(value, parse_float=Decimal)
            for _, value in collect_sorted_tuples(actual_df)
        ] == expected


def test_valid_json_of_any_size_or_depth_is_accepted(spark):
    extra_fields = [
        f'"long": "{"x" * 21_000_000}"',
        f'"{"n" * 60_000}": 1',
        f'"digits": {"7" * 5000}',
    ]
    extra_fields += [f'"deep": {"[" * depth}{"]" * depth}' for depth in (1100, 100_000)]
    payloads = [dumps_with_extra_fields(movie(), field) for field in extra_fields]
    malformed_json = dumps_with_extra_fields(
        movie(), f'"deep": {"[" * 100_000}1 2{"]" * 100_000}'
    )
    validated_df = codec.check_classified(topic(spark, *payloads, malformed_json))
    assert collect_sorted_tuples(validated_df, "reason", "movie.year") == [
        (None, 1994)
    ] * len(payloads) + [("invalid_json", None)]
    documents_df = codec.explode_raw_documents(
        codec.judge_raw_messages(
            topic(spark, f"[1, {payloads[-1]}, {json.dumps(movie())}]")
        )
    )
    assert collect_sorted_tuples(documents_df, "doc_pos", "reason") == [
        (0, "not_object"),
        (1, None),
        (2, None),
    ]
    snapshot_df = snapshots.decode_snapshots(topic(spark, {"n" * 60_000: 7}))
    assert collect_sorted_tuples(snapshot_df, "entries") == [([("n" * 60_000, 7)],)]


def test_fallback_parser_gives_same_validation_results(spark, awkward_dir):
    oversized_key_prefix = lit(f'{{"{"n" * 60_000}": 1, "')
    for table_name, validate in (
        ("raw_messages", codec.judge_raw_messages),
        ("classified_messages", codec.check_classified),
    ):
        messages_df = read_table(spark, awkward_dir, table_name)
        oversized_df = messages_df.withColumn(
            "msg_value",
            regexp_replace("msg_value", r'(?<=\A|\A\[)\{\s*"', oversized_key_prefix),
        )
        assert_same_rows(
            validate(oversized_df).drop("msg_value"),
            collect_dicts(validate(messages_df).drop("msg_value")),
        )


def test_dump_exceeding_variant_size_limit_yields_all_entries(spark, tmp_path):
    entry = movie(contents=["word " * 20_000])
    write_files(tmp_path, {"large.json": json.dumps(dict.fromkeys(range(1400), entry))})
    assert (tmp_path / "large.json").stat().st_size > 128 * 2**20
    assert collect_sorted_tuples(
        validate_catalogs(read_text_files(spark, tmp_path)).groupBy("reason").count()
    ) == [(None, 1400)]
