"""End-to-end tests that run the CLI commands in the order an operator would."""

import json

import pytest

from reelmood import cli
from reelmood.jobs import archive, catalog, crawl, film_history, messaging, rescoring
from reelmood.streaming import archiving, dashboard, hygiene
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import movie, write_files


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a helper that runs a CLI command, expanding ``@`` to ``tmp_path``, and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_commands_end_to_end(spark, run, broker, tmp_path, awkward_dir):
    dump = {"a": movie([1, 1, 0]), "b": movie([1], title="Beta"), "c": {"budget": 1}}
    files = {
        "train/pos/1.txt": "A great film",
        "train/neg/1.txt": "A dull film",
        "test/pos/1.txt": "So GREAT",
    }
    write_files(
        tmp_path, files | {"dumps/a.json": json.dumps(dump), "dumps/b.json": ""}
    )

    assert (
        run("train --train @train --test @test --models @models")
        == "Accuracy: 1.0000\n"
    )
    assert "3 entries; unreadable files: 1" in run(
        "replay-catalog --dumps @dumps --broker @topics --rejects @unread"
    )
    run("process --broker @topics --models @models --state @state/process --drain")
    run("dashboard --broker @topics --output @charts --state @state/charts --drain")
    charts_df = dashboard.chart_table(spark, tmp_path / "charts").read()
    assert ("genre", "Drama", 8) in collect_sorted_tuples(
        charts_df, "topic", "name", "value"
    )

    run("archive --broker @topics --archive @archive --state @state/archive --drain")
    run("replay-archive --broker @topics --archive @archive --classified-topic again")
    run(
        "drop-retries --broker @topics --classified-topic again --clean-topic clean --state @state/clean --drain"
    )
    run(
        "decode --broker @topics --classified-topic clean --output @decoded --rejects @undecoded"
    )
    assert collect_sorted_tuples(
        messaging.decoded_table(spark, tmp_path / "decoded").read(), "title"
    ) == [("Alpha",), ("Beta",)]

    run(
        "annotate --broker @topics --classified-topic edited --models @models --state @state/edit --drain"
    )
    assert broker.read("edited").count() == 2
    run(
        "aggregate --broker @topics --classified-topic edited --start latest --state @state/late --drain"
    )
    run("compact-archive --archive @archive --output @typed")
    archive_args = "--archive @archive --archive-state @state/archive --output @typed"
    run(f"recover --broker @topics {archive_args} --state @state/recovered --drain")
    assert (
        collect_sorted_tuples(broker.read("genre"), "msg_value")
        == [('{"Drama":8}',)] * 2
    )

    movies_path = f"{awkward_dir}/movies.parquet"
    run(
        f"merge-films --broker @topics --movies {movies_path} --output @films --state @state/films --drain"
    )
    assert ("Beta", "message") in collect_sorted_tuples(
        archiving.film_table(spark, tmp_path / "films").read(), "title", "source"
    )
    run("watch-raw --broker @topics --output @health --state @state/health --drain")
    assert collect_sorted_tuples(
        hygiene.health_table(spark, tmp_path / "health").read(), "invalid", "passed"
    ) == [(1, 2)]
    run("export-catalog --broker @topics --output @export")
    assert catalog.export_folder(spark, tmp_path / "export").read().count() == 2


def test_crawl_commands(spark, run, tmp_path, awkward_dir):
    crawl_args = f"--crawl {awkward_dir}/crawl_pages.parquet"
    assert (
        run(f"fetch {crawl_args} --broker @other --limit 3") == "Published 3 movies\n"
    )
    models_path = f"{awkward_dir}/sentiment_models.parquet"
    assert "Dee" in run(
        f"run-all {crawl_args} --broker @topics --models {models_path} --state @state"
    )
    assert "Changed places" in run(
        f"publish-changes {crawl_args} --broker @changes --output @catalog"
    )
    run(f"merge-pages {crawl_args} --output @pages")
    assert (
        crawl.page_table(spark, tmp_path / "pages")
        .read()
        .filter("kind = 'budgets'")
        .count()
        == 3
    )


def test_legacy_archive_commands(spark, run, tmp_path):
    write_files(
        tmp_path,
        {"old/save-1000.txt/part-0": f"(null,{json.dumps(movie(director='Eve'))})\n"},
    )
    run("compact-old-archive --archive @old --output @movies --rejects @damaged")
    assert archive.daily_movie_table(spark, tmp_path / "movies").read().count() == 1
    run("rebuild-results --archive @old --broker @topics")
    assert "Eve" in run("results --broker @topics")


def test_stored_table_commands(spark, run, tmp_path, awkward_dir):
    run(
        f"rescore --movies {awkward_dir}/movies.parquet --models {awkward_dir}/sentiment_models.parquet --output @new"
    )
    assert not rescoring.rescored_table(spark, tmp_path / "new").read().isEmpty()
    run(f"merge-history --movies {awkward_dir}/movies.parquet --output @history")
    assert film_history.history_table(spark, tmp_path / "history").exists()
    assert "genre_sentiment: The truncated mean" in run("queries")
    assert "Comédie" in run(f"query --name genre_sentiment --data {awkward_dir}")
    run(f"query --name top_years --data {awkward_dir} --save-as @years")
    assert spark.read.parquet(str(tmp_path / "years")).count() == 10
