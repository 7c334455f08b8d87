"""Tests for streaming jobs across micro-batches, restarts and crash recovery."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from reelmood.jobs.archive import CompactedArchive, recover_results, replay_archive
from reelmood.learning.model import Model
from reelmood.learning.term_table import BROADCAST_LIMIT_SETTING
from reelmood.operators import results
from reelmood.operators.messages import QUARANTINE_SCHEMA, explode_rejects
from reelmood.operators.snapshots import current_results
from reelmood.plans import charts_sql, inputs, messages_sql, streams, streams_sql
from reelmood.sources import tables
from reelmood.sources.archive import read_archive
from reelmood.sources.models import ModelStore
from reelmood.sources.tables import AppendTable, empty_dataframe, read_table
from reelmood.streaming import (
    annotation,
    archiving,
    classification,
    dashboard,
    hygiene,
    running_results,
    shortlist,
)
from reelmood.streaming.application import process_movies
from reelmood.streaming.runner import drain, each_batch, start
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.effort import measured
from tests.support.tables import make_arrow_table, load, messages, movie, run_sql


def publish_messages(broker, topic: str, *values, **message_kwargs) -> None:
    broker.publish(
        topic,
        broker.spark.createDataFrame(
            make_arrow_table("raw_messages", messages(*values, **message_kwargs))
        ),
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch, forcing a replay."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint / "commits").iterdir()
        if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def run_with_crash_recovery(
    make_job, checkpoint: Path, broker, topic: str | None, messages_df
) -> None:
    """Publish messages as two loads in reverse order, forcing the job to replay its first batch in between."""
    for load_index, load_df in enumerate(
        reversed(inputs.split_into_loads(messages_df, "message_id", 2))
    ):
        if load_index:
            delete_last_commit(checkpoint)
        if topic:
            broker.publish(topic, load_df)
        else:
            broker.route(load_df)
        drain(make_job())


def read_snapshots(broker, topic: str) -> list[dict]:
    return [
        json.loads(value)
        for _, value in collect_sorted_tuples(
            broker.read(topic), "sent_at", "msg_value"
        )
    ]


def make_constant_model(spark, margin: float) -> Model:
    return Model(
        empty_dataframe(spark, "term string, idf double, weight double"), 0, margin
    )


@pytest.fixture
def checkpoint(tmp_path) -> Path:
    return tmp_path / "checkpoint"


@pytest.fixture
def raw_log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_messages")


@pytest.fixture
def classified_log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "classified_messages")


@pytest.fixture
def expect(awkward_dir):
    """Return a helper that asserts a DataFrame matches a SQL query, comparing only the query's columns."""

    def assert_matches_sql(actual_df, sql: str) -> None:
        expected = run_sql(awkward_dir, sql)
        assert_same_rows(actual_df.select(expected.column_names), expected.to_pylist())

    return assert_matches_sql


def test_publishes_snapshots_to_all_result_topics_per_batch(broker, checkpoint):
    job = running_results.publish_running_results(broker, checkpoint)
    publish_messages(broker, "save", movie([]), "{")
    drain(job)
    assert broker.read(*results.RESULT_TOPICS).isEmpty()
    publish_messages(
        broker,
        "save",
        movie([1, 1, 0], genres=["Drama", "Crime"], score=8.5, actors=["Ann", "Bob"]),
        movie(score=7),
    )
    drain(job)
    publish_messages(
        broker,
        "save",
        movie(
            [1, 0, 0],
            genres=["Comedy"],
            score=0.0,
            year=0,
            director="",
            actors=["Bob", "Bob"],
        ),
        movie([0, 0], genres=[], score=6.4, year=2001, director=None, actors=[]),
        movie(
            [1, 1, 1, 0],
            genres=["Crime", "Crime"],
            score=9.1,
            year=2001,
            director="Eve",
            actors=["Cy"],
        ),
    )
    drain(job)
    assert {
        topic: read_snapshots(broker, topic) for topic in results.RESULT_TOPICS
    } == {
        "genre": [{"Crime": 6, "Drama": 8}, {"Comedy": 3, "Crime": 6, "Drama": 8}],
        "director": [{"Dee": 8}, {"Dee": 8, "Eve": 7, "": 3}],
        "actors": [{"Ann": 8, "Bob": 6}, {"Ann": 8, "Cy": 7, "Bob": 4}],
        "years": [{"1994": 8}, {"1994": 8, "2001": 3}],
        "score": [{"score": 7, "sentiment": 8}, {"score": 6, "sentiment": 5}],
    }


def test_rating_overflow_does_not_fail_results_job(broker, checkpoint):
    double_overflow_json = json.dumps(movie()).replace("7.5", "1e400")
    publish_messages(
        broker,
        "save",
        movie(score=1e300),
        movie(score=9e17),
        movie(score=9e17),
        double_overflow_json,
    )
    drain(running_results.publish_running_results(broker, checkpoint))
    assert read_snapshots(broker, "score") == [{"sentiment": 10}]


def test_large_offsetting_ratings_sum_without_precision_loss(broker, checkpoint):
    for ratings in ([1e18, -5e17], [-5e17, 8]):
        publish_messages(broker, "save", *(movie(score=rating) for rating in ratings))
        drain(running_results.publish_running_results(broker, checkpoint))
    assert read_snapshots(broker, "score")[-1] == {"score": 2, "sentiment": 10}


def test_scans_full_state_only_when_shortlist_is_exhausted(
    broker, checkpoint, monkeypatch
):
    scans, read_state = [], shortlist.read_state
    monkeypatch.setattr(shortlist, "SHORTLIST_SIZE", 13)
    monkeypatch.setattr(
        shortlist,
        "read_state",
        lambda *args: scans.append(args[-1]) or read_state(*args),
    )
    job = running_results.publish_running_results(broker, checkpoint)
    for sentiment, actors in ((1, "abcdefghijklmnopqrst"), (0, "ab"), (0, "cz")):
        publish_messages(broker, "save", movie([sentiment], actors=list(actors)))
        drain(job)
    delete_last_commit(checkpoint)
    drain(job)
    assert [
        "".join(leaderboard) for leaderboard in read_snapshots(broker, "actors")
    ] == ["abcdefghij", "cdefghijkl", "defghijklm"]
    assert scans == [1]


def test_job_started_from_latest_preserves_offsets_across_restarts(broker, checkpoint):
    publish_messages(broker, "save", movie(genres=["Backlog"]))
    for new_genres in ([], ["First"], ["Second"]):
        for genre in new_genres:
            publish_messages(broker, "save", movie(genres=[genre]), hours=-99)
        drain(
            running_results.publish_running_results(broker, checkpoint, start="latest")
        )
    assert read_snapshots(broker, "genre") == [
        {"First": 10},
        {"First": 10, "Second": 10},
    ]


def test_recovery_does_not_reread_archived_messages_from_topic(
    spark, broker, checkpoint, tmp_path
):
    publish_messages(
        broker, "save", movie([1], actors=list("abcdefghijk")), movie([]), "", None
    )
    drain(archiving.archive_topic(broker, tmp_path / "archive", tmp_path / "archiver"))
    for expired_file in (tmp_path / "topics").rglob("*.parquet"):
        expired_file.write_bytes(b"no longer readable")
    archive = CompactedArchive(spark, tmp_path / "archive", tmp_path / "compacted")
    for actor in "ab":
        publish_messages(broker, "save", movie([0], actors=[actor]))
        drain(recover_results(archive, tmp_path / "archiver", broker, checkpoint))
    assert read_snapshots(broker, "actors")[-1] == {
        "a": 5,
        **dict.fromkeys("cdefghijk", 10),
    }
    assert (
        archive.movies.read().count(),
        collect_sorted_tuples(archive.rejects.read()),
    ) == (2, [("", "invalid_json")])


def publish_and_archive(broker, base_dir: Path, *values) -> None:
    publish_messages(broker, "save", *values)
    drain(archiving.archive_topic(broker, base_dir / "archive", base_dir / "archiver"))


def read_compacted_rows(spark, base_dir: Path) -> tuple[str, list[str]]:
    """Reopen the compacted archive and return its concatenated titles and its rejected lines."""
    reader = CompactedArchive(spark, base_dir / "archive", base_dir / "compacted")
    titles = "".join(
        title for (title,) in collect_sorted_tuples(reader.movies.read(), "title")
    )
    return titles, [
        line for (line,) in collect_sorted_tuples(reader.rejects.read(), "msg_value")
    ]


def test_incremental_compaction_reads_only_new_files(spark, broker, tmp_path):
    archive = CompactedArchive(spark, tmp_path / "archive", tmp_path / "compacted")
    assert (
        archive.compact(),
        archive.movies.rows_written(),
        archive.rejects.rows_written(),
    ) == (None, 0, 0)
    # The malformed messages and corrupted files are synthetic test data.
    loads = [
        [movie(title="a"), "{", None],
        [movie(title="a"), movie([], title="b")],
        ["{", ""],
        [None],
    ]
    for batch_id, values in enumerate(loads):
        publish_and_archive(broker, tmp_path, *values)
        assert archive.compact() == batch_id
        for file in (tmp_path / "archive").glob("*.txt"):
            file.write_bytes(b"x" * file.stat().st_size)
    files_before = set((tmp_path / "compacted").rglob("*"))
    archive.compact()
    assert set((tmp_path / "compacted").rglob("*")) == files_before
    assert read_compacted_rows(spark, tmp_path) == ("aab", ["", "{", "{"])
    assert (archive.movies.rows_written(), archive.rejects.rows_written()) == (3, 3)


@pytest.mark.parametrize("cause", ["failure", "other writer", "many writes"])
def test_compaction_falls_back_to_full_rewrite_when_it_cannot_append(
    spark, broker, tmp_path, monkeypatch, cause
):
    archive = CompactedArchive(spark, tmp_path / "archive", tmp_path / "compacted")
    publish_and_archive(broker, tmp_path, movie(title="a"))
    archive.compact()
    publish_and_archive(broker, tmp_path, movie(title="b"), "")
    if cause == "failure":
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                archive.rejects._written[-1], "add", Mock(side_effect=OSError)
            )
            archive.compact()
    elif cause == "other writer":
        CompactedArchive(spark, tmp_path / "archive", tmp_path / "compacted").compact()
    else:
        monkeypatch.setattr(tables, "WRITES_PER_VERSION", 1)
    archive.compact()
    assert read_compacted_rows(spark, tmp_path) == ("ab", [""])
    assert (archive.movies.rows_written(), len(archive.movies.read().inputFiles())) == (
        2,
        1,
    )


def test_annotation_modifies_only_sentiments(spark):
    movie_json = json.dumps(movie([0], director=None), indent=1)
    movie_json = movie_json.replace(
        '"sentiment": 0', '"sentiment": [], "by": {"a": null}'
    )
    input_json = (
        '{"reviews": 1, "exact": [0.12345678901234567890123, 1e400], "\\u00e9": "a\u2028b",'
        + movie_json[1:]
    )
    messages_df = spark.createDataFrame(
        make_arrow_table("raw_messages", messages(f"[7, {input_json}]", movie([]), "{"))
    )
    ((annotated_json,),) = collect_sorted_tuples(
        annotation.annotate_messages(messages_df, make_constant_model(spark, 1)),
        "msg_value",
    )
    expected = json.loads(input_json, parse_float=Decimal)
    expected["reviews"][0]["sentiment"] = 1
    assert (
        json.loads(annotated_json, parse_float=Decimal),
        len(annotated_json.splitlines()),
    ) == (expected, 1)


def test_annotated_sentiments_match_classification_output(spark, data_dir):
    expected = run_sql(data_dir, streams_sql.STREAM_CLASSIFY).select(
        ["message_id", "doc_pos", "sentiments"]
    )
    annotated_df = streams.stream_annotate_documents(spark, data_dir)
    assert_same_rows(annotated_df.select(expected.column_names), expected.to_pylist())
    for value, extra_fields in collect_sorted_tuples(
        annotated_df, "msg_value", "extra_fields"
    ):
        assert extra_fields == sorted(json.loads(value).keys() - movie().keys())


def test_results_job_recovers_from_crash(broker, checkpoint, classified_log, expect):
    def make_job():
        return running_results.publish_running_results(broker, checkpoint)

    run_with_crash_recovery(make_job, checkpoint, broker, "save", classified_log)
    expect(
        current_results(broker.read(*results.RESULT_TOPICS)),
        streams_sql.STREAM_ALL_RESULTS,
    )
    assert len(read_snapshots(broker, "genre")) == 2


def test_unchanged_actor_enters_leaderboard_when_leader_mean_drops(
    spark, broker, checkpoint, tmp_path
):
    credits_df = results.explode_actor_credits(
        running_results.read_scored_stream(broker)
    )
    table = running_results.leaderboard_table(spark, tmp_path / "board", "actor")
    job = running_results.publish_leaderboard(
        credits_df, "actor", broker, "actors", table, checkpoint
    )
    top_actors = list("abcdefghij")
    for batch in (
        [movie([])],
        [movie(actors=top_actors), movie([1, 1, 0], actors=["z"])],
        [movie([0], actors=["a"])],
    ):
        publish_messages(broker, "save", *batch)
        drain(job)
    assert read_snapshots(broker, "actors") == [
        dict.fromkeys(top_actors, 10),
        {**dict.fromkeys(top_actors[1:], 10), "z": 6},
    ]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_classification_recovers_from_crash(
    spark,
    awkward_dir,
    broker,
    checkpoint,
    raw_log,
    expect,
    tmp_path,
    configure,
    broadcast_limit,
):
    def make_job():
        return classification.classify_topic(
            broker, inputs.models(spark, awkward_dir), tmp_path / "bad", checkpoint
        )

    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    run_with_crash_recovery(make_job, checkpoint, broker, "raw", raw_log)
    published_df = classification.read_classified(broker).selectExpr(
        "*", "reviews.sentiment AS sentiments"
    )
    expect(published_df, streams_sql.STREAM_CLASSIFY)
    quarantined_df = AppendTable(spark, tmp_path / "bad", QUARANTINE_SCHEMA).read()
    expect(explode_rejects(quarantined_df), messages_sql.QUARANTINE_RAW_MOVIES)


@pytest.mark.parametrize(
    ("values", "rejects", "published"),
    [
        # The malformed messages are synthetic test data.
        ([movie(), [movie(), 7, movie([])], "{", None], 3, 2),
        ([movie(), movie()], 0, 2),
        ([None, ""], 2, 0),
        ([movie([]), []], 0, 0),
        ([], 0, 0),
    ],
)
def test_classification_avoids_shuffles_and_empty_writes(
    spark, broker, checkpoint, tmp_path, monkeypatch, values, rejects, published
):
    store = ModelStore(spark, tmp_path / "models")
    batch_metrics = []
    store.save(make_constant_model(spark, 1))

    def each_batch_with_metrics(stream_df, handler, checkpoint_dir):
        def measure_batch(batch):
            with measured(spark) as metrics:
                handler(batch)
            batch_metrics.append(metrics)

        return each_batch(stream_df, measure_batch, checkpoint_dir)

    monkeypatch.setattr(classification, "each_batch", each_batch_with_metrics)
    for _ in range(2):
        publish_messages(broker, "raw", *values)
    drain(classification.classify_topic(broker, store, tmp_path / "bad", checkpoint))
    quarantine = AppendTable(spark, tmp_path / "bad", QUARANTINE_SCHEMA)
    assert (
        explode_rejects(quarantine.read()).count(),
        broker.read("save").count(),
    ) == (2 * rejects, 2 * published)
    assert (len(quarantine.folder.names()), len((broker.root / "save").names())) == (
        bool(rejects),
        bool(published),
    )
    assert [metrics.shuffled_rows for metrics in batch_metrics] == [0]


def test_running_application_loads_new_model_without_restart(spark, broker, tmp_path):
    ModelStore(spark, tmp_path / "models").save(make_constant_model(spark, -1))
    store = ModelStore(spark, tmp_path / "models")
    queries = start(
        *process_movies(
            broker, store, tmp_path / "state", choose=classification.model_at_send_time
        )
    )
    tomorrow_offset_hours = (
        datetime.now(UTC) - datetime(2024, 1, 1, tzinfo=UTC)
    ) / timedelta(hours=1) + 24
    try:
        publish_messages(
            broker,
            "raw",
            movie(sentimentScore=3, director=None),
            first_id=1,
            hours=tomorrow_offset_hours,
        )
        queries[0].processAllAvailable()
        ModelStore(spark, tmp_path / "models").save(make_constant_model(spark, 1))
        publish_messages(
            broker, "raw", movie([0]), first_id=2, hours=tomorrow_offset_hours
        )
        publish_messages(broker, "raw", movie(), first_id=3, hours=0)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    predictions = collect_sorted_tuples(
        classification.read_classified(broker),
        "message_id",
        "model_id",
        "reviews.sentiment",
    )
    assert predictions == [(1, 1, [0]), (2, 2, [1]), (3, 1, [0])]
    assert read_snapshots(broker, "genre")[-1] == {"Drama": 3}
    ((key, value),) = collect_sorted_tuples(
        broker.read("save").filter("headers.message_id = '1'"), "msg_key", "msg_value"
    )
    unchanged_fields = {
        name: field for name, field in movie().items() if name != "director"
    }
    assert (key, json.loads(value)) == (
        None,
        {**unchanged_fields, "reviews": [{**movie()["reviews"][0], "sentiment": 0}]},
    )


def test_classification_fails_to_start_without_model(spark, broker, tmp_path):
    with pytest.raises(LookupError):
        process_movies(
            broker, ModelStore(spark, tmp_path / "models"), tmp_path / "state"
        )


def test_archive_is_exactly_once_and_replayable_after_crash(
    spark, broker, checkpoint, tmp_path
):
    # Synthetic values that are unsafe in a line-delimited format or resemble escape sequences.
    values = [
        "\ufeffmark",
        "",
        " ",
        "two\nlines",
        "cr\r",
        "\\n",
        "\\a%20+",
        "\0",
        "😀 ",
        "same",
        "same",
        "{",
    ]
    messages_df = spark.createDataFrame(
        make_arrow_table("raw_messages", messages(*values, None))
    )
    make_job = partial(archiving.archive_topic, broker, tmp_path / "a", checkpoint)
    run_with_crash_recovery(make_job, checkpoint, broker, "save", messages_df)
    assert collect_sorted_tuples(read_archive(spark, tmp_path / "a")) == sorted(
        zip(values)
    )
    replay_archive(tmp_path / "a", broker, "again")
    assert collect_sorted_tuples(broker.read("again"), "msg_value") == sorted(
        zip(values)
    )


def test_film_upsert_is_idempotent_after_crash(
    spark, awkward_dir, broker, checkpoint, classified_log, expect, tmp_path
):
    def make_job():
        table = archiving.film_table(spark, tmp_path / "films")
        return archiving.merge_films(
            inputs.movies(spark, awkward_dir), broker, table, checkpoint
        )

    run_with_crash_recovery(make_job, checkpoint, broker, "save", classified_log)
    films_df = results.with_sentiment_score(
        archiving.film_table(spark, tmp_path / "films").read()
    )
    expect(
        films_df.selectExpr("*", "size(reviews) AS review_count"),
        streams_sql.UPSERT_MOVIES,
    )


def test_historical_data_is_read_and_backfilled_once(
    spark, awkward_dir, broker, checkpoint, classified_log, expect, tmp_path
):
    table = running_results.genre_totals_table(spark, tmp_path / "genres")
    movies_df = inputs.movies(spark, awkward_dir)
    history_dfs = iter(
        [movies_df, movies_df.filter("assert_true(movie_id < 0) IS NULL")]
    )

    def make_job():
        return running_results.maintain_genre_totals(
            next(history_dfs), broker, table, checkpoint
        )

    run_with_crash_recovery(
        make_job, checkpoint / "totals", broker, "save", classified_log
    )
    expect(table.read(), streams_sql.STREAM_RESULTS_FROM_HISTORY)


def test_rolling_windows_include_late_arriving_movies(
    spark, broker, checkpoint, classified_log, expect, tmp_path
):
    table = running_results.rolling_means_table(spark, tmp_path / "windows")

    def make_job():
        return running_results.maintain_rolling_genre_means(broker, table, checkpoint)

    run_with_crash_recovery(make_job, checkpoint, broker, "save", classified_log)
    expect(table.read(), streams_sql.STREAM_ROLLING_GENRE_SENTIMENT)


def test_late_messages_are_counted_by_event_time_hour(
    spark, broker, checkpoint, raw_log, expect, tmp_path
):
    table = hygiene.health_table(spark, tmp_path / "health")
    run_with_crash_recovery(
        lambda: hygiene.monitor_raw_topic(broker, table, checkpoint),
        checkpoint,
        broker,
        "raw",
        raw_log,
    )
    expect(table.read(), streams_sql.STREAM_TOPIC_HEALTH)


def test_late_snapshot_does_not_overwrite_newer_snapshot(
    spark, awkward_dir, broker, checkpoint, expect, tmp_path
):
    table = dashboard.chart_table(spark, tmp_path / "charts")
    messages_df = read_table(spark, awkward_dir, "result_messages")
    run_with_crash_recovery(
        lambda: dashboard.maintain_chart_table(broker, table, checkpoint),
        checkpoint,
        broker,
        None,
        messages_df,
    )
    expect(table.read(), charts_sql.STREAM_DASHBOARD_FEED)


def assert_exactly_once_delivery(deduplicated_df, data_dir: str) -> None:
    sent_by_id = {
        row["message_id"]: (row["sent_at"], row["msg_value"])
        for row in load(data_dir, "classified_messages")
    }
    actual_rows = collect_dicts(deduplicated_df)
    assert all(
        sent_by_id[row["message_id"]] == (row["sent_at"], row["msg_value"])
        for row in actual_rows
    )
    unique_messages = {
        message for message in sent_by_id.values() if message[1] is not None
    }
    assert Counter(sent_by_id[row["message_id"]] for row in actual_rows) == Counter(
        unique_messages
    )


def test_deduplicates_retries(spark, data_dir):
    assert_exactly_once_delivery(streams.stream_drop_retries(spark, data_dir), data_dir)


def test_deduplicates_retries_across_batches_and_crashes(
    awkward_dir, broker, checkpoint, classified_log
):
    make_job = partial(hygiene.drop_retries, broker, "clean", checkpoint)
    run_with_crash_recovery(make_job, checkpoint, broker, "save", classified_log)
    assert_exactly_once_delivery(broker.read("clean"), awkward_dir)


def test_snapshot_history_matches_first_and_final_batch_results(
    spark, awkward_dir, classified_log, expect
):
    history_df = streams.stream_snapshot_history(spark, awkward_dir)
    expected_keys = {
        (batch, topic)
        for batch in range(streams.HISTORY_LOADS)
        for topic in results.RESULT_TOPICS
    }
    assert set(collect_sorted_tuples(history_df, "batch", "topic")) == expected_keys
    expect(
        history_df.filter(history_df.batch == streams.HISTORY_LOADS - 1),
        streams_sql.STREAM_ALL_RESULTS,
    )
    first_load_df = inputs.split_into_loads(
        classified_log, "message_id", streams.HISTORY_LOADS
    )[0]
    first_load_subquery = f"(FROM classified_messages WHERE message_id <= {first_load_df.groupBy().max().first()[0]})"
    expect(
        history_df.filter("batch = 0"),
        streams_sql.STREAM_ALL_RESULTS.replace(
            "classified_messages", first_load_subquery
        ),
    )
