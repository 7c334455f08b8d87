import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit

from reelmood import workspace
from reelmood.jobs import archive
from reelmood.sources import corpus, tables, topics
from reelmood.sources.archive import read_legacy_archive
from reelmood.sources.folders import Folder
from reelmood.sources.keyed_table import LOADS_PER_TIER, KeyedTable
from reelmood.sources.text_files import read_text_files
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import at, movie, write_files


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = tables.SnapshotTable(spark, tmp_path, "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert [entry.name for entry in tmp_path.iterdir()] == table.versions()


def test_writer_removes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 1)
    (tmp_path / "notes.txt").write_text("keep me")
    tables.SnapshotTable(spark, tmp_path, "id bigint").replace(spark.range(1))
    table = tables.SnapshotTable(spark, tmp_path, "id bigint")
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    assert [int(name.split("=")[1]) for name in table.versions()] == [1, 3]
    assert table.read().count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_upsert_rewrites_only_buckets_over_compaction_threshold(spark, tmp_path):
    def make_batch(start: int, end: int, revision: int):
        return spark.range(start, end, numPartitions=1).select(
            "id", lit(revision).alias("revision")
        )

    def list_files(kind: str) -> set[str]:
        return {file for file in table.read().inputFiles() if f"/{kind}-" in file}

    table = KeyedTable(
        spark, tmp_path, "id bigint, revision int", ["id"], ["revision"], buckets=4
    )
    table.upsert(make_batch(0, 20_000, 5))
    initial_base_files = list_files("base")
    for batch_id in range(LOADS_PER_TIER + 4):
        table.upsert(
            (
                make_batch(19_999, 20_001, 6)
                if batch_id == 0
                else make_batch(19_998, 20_002, 4)
            ),
            f"load {batch_id}",
        )
    expected = [(19_997, 5), (19_998, 5), (19_999, 6), (20_000, 6), (20_001, 4)]
    assert (
        list_files("base") == initial_base_files
        and len(list_files("pending")) < LOADS_PER_TIER
    )
    assert (
        table.read().count(),
        collect_sorted_tuples(table.read().filter("id > 19996")),
    ) == (20_002, expected)

    versions_before_replay = table.versions()
    table.upsert(make_batch(19_998, 20_002, 4), f"load {batch_id}")
    assert table.versions() == versions_before_replay
    table.upsert(make_batch(0, 19_000, 1).filter("pmod(xxhash64(id), 4) = 1"))
    assert {
        file.split("/")[-2] for file in initial_base_files - list_files("base")
    } == {"bucket=1"}
    assert (
        table.read().count(),
        collect_sorted_tuples(table.read().filter("id > 19996")),
    ) == (20_002, expected)


def test_direct_read_returns_only_latest_export(spark, tmp_path):
    for row_count in (3, 2, 2):
        tables.PublishedTable(spark, tmp_path, "id bigint", "json").replace(
            spark.range(row_count)
        )
    assert collect_sorted_tuples(spark.read.json(str(tmp_path)), "id") == [(0,), (1,)]


def test_compaction_overwrites_only_affected_day_partitions(spark, tmp_path):
    def make_line(title: str) -> str:
        return f"(null,{json.dumps(movie(title=title))})\n"

    first_day, second_day = (
        f"save-{int(at(hours).timestamp() * 1000)}.txt" for hours in (23.9, 24)
    )
    # The truncated line is synthetic test data.
    files = {f"{first_day}/part-{i}": make_line("One") for i in range(5)}
    files |= {
        f"{first_day}/_temporary/0/part-0": make_line("Unfinished"),
        f"{second_day}/part-0": make_line("Two") + "(null,{\n",
    }
    write_files(tmp_path / "old", files)
    write_files(tmp_path / "redone", {f"{second_day}/part-0": make_line("Redone")})
    movies = archive.daily_movie_table(spark, tmp_path / "movies")
    rejects = archive.rejected_line_table(spark, tmp_path / "damaged")
    write_files(tmp_path / "ruined", {f"{first_day}/part-0": "(null,{\n"})
    for folder in ("old", "old"):
        archive.compact_old_archive(
            read_legacy_archive(spark, tmp_path / folder), movies, rejects
        )
    assert collect_sorted_tuples(rejects.read(), "path", "line", "reason") == [
        (f"{second_day}/part-0", "(null,{", "not_a_pair")
    ]
    archive.compact_old_archive(
        read_legacy_archive(spark, tmp_path / "redone"), movies, rejects
    )
    assert collect_sorted_tuples(movies.read(), "day", "title") == [
        (date(2024, 1, 1), "One")
    ] * 5 + [(date(2024, 1, 2), "Redone")]
    assert len(movies.read().inputFiles()) == 2
    assert rejects.read().isEmpty()
    archive.compact_old_archive(
        read_legacy_archive(spark, tmp_path / "ruined"), movies, rejects
    )
    assert (collect_sorted_tuples(movies.read(), "title"), rejects.read().count()) == (
        [("Redone",)],
        1,
    )


def test_nested_folders_are_read_recursively(spark, tmp_path):
    files = {"top": "0", "a/one": "1", "a/b/c/three": "3", "d/one": "2"}
    write_files(tmp_path, files | {".hidden/skipped": ""})
    assert dict(read_text_files(spark, tmp_path).collect()) == files


def test_read_corpus_loads_all_labelled_texts(spark, tmp_path):
    texts = {
        "pos/a.txt": "two\r\nlines 😀\n",
        "pos/_b.txt": "underscore",
        "neg/empty.txt": "",
        "neg/a b%20.txt": "x",
    }
    ignored_files = dict.fromkeys(
        ["pos/.hidden.txt", "pos/deep/a.txt", "pos/a.TXT", "unsup/a.txt"], "skipped"
    )
    write_files(tmp_path / "my texts é", texts | ignored_files)
    write_files(tmp_path / "held-out", {"neg/1.txt": "held out"})
    corpus_df = corpus.read_corpus(
        spark, tmp_path / "my texts é", tmp_path / "held-out"
    )
    labelled_df = corpus.select_labelled_texts(corpus_df)
    assert corpus_df.count() == labelled_df.count()
    expected = [
        (f"train/{name}", "train", name[:3], text) for name, text in texts.items()
    ]
    assert collect_sorted_tuples(labelled_df) == sorted(
        [*expected, ("test/neg/1.txt", "test", "neg", "held out")]
    )


def test_publish_with_delivery_id_is_idempotent(spark, broker):
    outgoing_df = spark.createDataFrame(
        [("a", "1"), ("b", "2"), ("b", "2")], "topic string, msg_value string"
    )
    for delivery_id in ("first", "first", None):
        broker.route(outgoing_df, delivery_id)
        broker.publish("c", outgoing_df, delivery_id)
    received_df = broker.read("a", "b", "c", "never used")
    assert collect_sorted_tuples(received_df.groupBy("topic").count()) == [
        ("a", 2),
        ("b", 4),
        ("c", 6),
    ]
    assert received_df.select("message_id").distinct().count() == 12
    assert received_df.filter("msg_key IS NOT NULL OR sent_at IS NULL").isEmpty()


def test_mounted_topic_is_read_only(spark, tmp_path):
    broker = topics.FolderBroker(spark, tmp_path, {"raw": str(tmp_path / "log")})
    with pytest.raises(ValueError, match="mounted"):
        broker.publish("raw", spark.sql("SELECT '{}' AS msg_value"))


def test_messages_round_trip_through_kafka_records(spark):
    outgoing_df = spark.sql("SELECT 'save' AS topic, 'é' AS msg_value").select(
        "*", topics.headers(doc_pos=lit(3))
    )
    records_df = topics.to_kafka_records(outgoing_df)
    assert records_df.columns == ["topic", "value", "headers"]
    kafka_columns = {
        "key": lit(None).cast("binary"),
        "value": records_df.value.cast("binary"),
        "timestamp": lit(at(1)),
    }
    kafka_columns |= {
        "partition": lit(2),
        "offset": lit(7),
        "headers": concat("headers", "headers"),
    }
    incoming_df = topics.from_kafka_records(records_df.withColumns(kafka_columns))
    assert (
        incoming_df.dtypes
        == tables.empty_dataframe(spark, topics.MESSAGE_SCHEMA).dtypes
    )
    assert collect_sorted_tuples(incoming_df) == [
        ("save", 2 * 2**48 + 7, at(1), None, "é", [("doc_pos", "3")])
    ]


def test_open_broker_selects_transport_from_address(spark, tmp_path):
    kafka_broker = topics.open_broker(
        spark, "kafka://one.example:9092,two.example:9092"
    )
    assert kafka_broker.source_options(["raw", "save"])["subscribe"] == "raw,save"
    assert (
        kafka_broker.sink_options()["kafka.bootstrap.servers"]
        == "one.example:9092,two.example:9092"
    )
    assert isinstance(topics.open_broker(spark, str(tmp_path)), topics.FolderBroker)


def test_scratch_folders_are_created_under_shared_folder(spark, tmp_path, monkeypatch):
    shared_folder = spark.conf.get(
        workspace.SHARED_FOLDER_SETTING, None
    ) or workspace.get_shared_folder(spark)
    assert (
        workspace.create_scratch_folder(spark)
        .removeprefix("file:")
        .startswith(shared_folder.removeprefix("file:"))
    )
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.reelmood.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.get_shared_folder(spark)


def test_intermediate_checkpoints_are_cleaned_up(spark):
    def checkpoint_exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    unscoped_df = workspace.truncate_lineage(spark.range(3))
    with workspace.scratch_scope():
        checkpointer = workspace.IterationCheckpointer()
        checkpoints = [unscoped_df]
        for _ in range(3):
            checkpoints.append(
                checkpointer.advance(checkpoints[-1].selectExpr("2 * id AS id"))
            )
        assert collect_sorted_tuples(checkpoints[-1]) == [(0,), (8,), (16,)]
        assert list(map(checkpoint_exists, checkpoints)) == [True, False, True, True]
    assert list(map(checkpoint_exists, checkpoints)) == [True, False, False, False]
