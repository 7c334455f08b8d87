"""Movie review sentiment analytics on Apache Spark: one command per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.urls import DEFAULT_SITES, Sites
from reelmood.jobs import (
    archive,
    catalog,
    crawl,
    crawl_changes,
    film_history,
    messaging,
    rescoring,
    training,
)
from reelmood.learning.stop_words import read_stop_words
from reelmood.operators.results import RESULT_TOPICS
from reelmood.operators.snapshots import current_results
from reelmood.plans.directory import discover_queries
from reelmood.session import build_session
from reelmood.sources.archive import read_legacy_archive
from reelmood.sources.models import ModelStore
from reelmood.sources.topics import (
    CLASSIFIED_TOPIC,
    EARLIEST,
    LATEST,
    RAW_TOPIC,
    open_broker,
)
from reelmood.streaming import (
    annotation,
    archiving,
    classification,
    dashboard,
    hygiene,
    runner,
    running_results,
)
from reelmood.streaming.application import process_movies

# Option definitions for all subcommands. Options without a default are required.
OPTIONS = {
    "broker": {"help": "where the topics are: kafka://host:port, or a folder"},
    "raw-topic": {"default": RAW_TOPIC, "help": "the topic of unclassified movies"},
    "classified-topic": {
        "default": CLASSIFIED_TOPIC,
        "help": "the topic of classified movies",
    },
    "clean-topic": {"help": "the topic that gets each delivery once"},
    "crawl": {"help": "the crawler's fetch log, in Parquet"},
    "limit": {
        "default": None,
        "type": int,
        "help": "use only the first so many listed films",
    },
    "budget-site": {
        "default": DEFAULT_SITES.budget_lists,
        "help": "how the URLs of budget lists start",
    },
    "film-site": {
        "default": DEFAULT_SITES.films,
        "help": "scheme and host of the film database",
    },
    "search-url": {
        "default": DEFAULT_SITES.search,
        "help": "a search URL after the host, with {} for the name",
    },
    "reviews-url": {
        "default": DEFAULT_SITES.reviews,
        "help": "a reviews URL after the host, with {} for the id",
    },
    "dumps": {"help": "a folder of JSON catalog dumps"},
    "train": {"help": "a folder with pos/ and neg/ training texts"},
    "test": {"help": "a folder with pos/ and neg/ test texts"},
    "stop-words": {
        "default": None,
        "help": "a file with one word per line, instead of Spark's English list",
    },
    "penalty": {
        "default": 1.0,
        "type": float,
        "help": "C: how dearly a training error is paid for",
    },
    "models": {"help": "the folder of saved models"},
    "by-send-time": {
        "default": False,
        "action": "store_true",
        "help": "use the model of each message's time",
    },
    "movies": {"help": "the stored movies, in Parquet"},
    "archive": {"help": "the folder of the text archive"},
    "output": {"help": "the folder of the table to write"},
    "rejects": {"help": "the folder of the table of rejected input"},
    "state": {
        "help": "a shared folder for this job's checkpoints; name it again to resume"
    },
    "archive-state": {"help": "the --state of the command that writes the archive"},
    "start": {
        "default": EARLIEST,
        "choices": (EARLIEST, LATEST),
        "help": "where a new job begins in the topic",
    },
    "interval": {
        "default": runner.DEFAULT_INTERVAL,
        "help": "how often to look for new messages",
    },
    "drain": {
        "default": False,
        "action": "store_true",
        "help": "process what has arrived, then stop",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "data": {"help": "the data folder, with one NAME.parquet per table"},
    "save-as": {
        "default": None,
        "help": "a new folder for the whole result in Parquet, instead of a preview",
    },
}
CRAWL_OPTIONS = ("crawl", "budget-site", "film-site", "search-url", "reviews-url")
STREAM_OPTIONS = ("broker", "state", "interval", "drain")
PREVIEW_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register the decorated function as subcommand ``name``, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("fetch", *CRAWL_OPTIONS, "broker", "raw-topic", "limit")
def _fetch(spark, args):
    """Publish one raw movie per film on the crawled budget lists."""
    fetches_df = spark.read.parquet(args.crawl)
    broker = open_broker(spark, args.broker)
    movies_df = crawl.publish_listed_films(
        fetches_df, broker, args.raw_topic, args.limit, _sites_from_args(args)
    )
    print(f"Published {movies_df.count()} movies")


@command("merge-pages", *CRAWL_OPTIONS, "output")
def _merge_pages(spark, args):
    """Merge a fetch log batch into the table of current pages."""
    crawl.merge_fetches(
        spark.read.parquet(args.crawl),
        crawl.page_table(spark, args.output),
        _sites_from_args(args),
    )


@command("publish-changes", *CRAWL_OPTIONS, "broker", "raw-topic", "output")
def _publish_changes(spark, args):
    """Merge a fetch log batch into a catalog and publish new or updated films."""
    fetches_df = spark.read.parquet(args.crawl)
    crawl_catalog = crawl_changes.CrawlCatalog(spark, args.output)
    changes_df = crawl_changes.publish_changes(
        fetches_df,
        crawl_catalog,
        open_broker(spark, args.broker),
        args.raw_topic,
        _sites_from_args(args),
    )
    print(f"Changed places: {changes_df.count()}")


@command("replay-catalog", "dumps", "broker", "raw-topic", "rejects")
def _replay_catalog(spark, args):
    """Publish every entry from a folder of JSON dumps."""
    rejects_table = catalog.unreadable_files_table(spark, args.rejects)
    entries_df = catalog.replay_folder(
        args.dumps, open_broker(spark, args.broker), rejects_table, args.raw_topic
    )
    print(
        f"Published {entries_df.count()} entries; unreadable files: {rejects_table.read().count()}"
    )


@command("export-catalog", "broker", "raw-topic", "output")
def _export_catalog(spark, args):
    """Export valid movies from the raw topic as JSON files."""
    messages_df = open_broker(spark, args.broker).read(args.raw_topic)
    catalog.export_raw_movies(messages_df, catalog.export_folder(spark, args.output))


@command("train", "train", "test", "models", "stop-words", "penalty")
def _train(spark, args):
    """Train and save a classifier, and print its accuracy on the test set."""
    stop_words = (
        read_stop_words(spark.read.text(args.stop_words)) if args.stop_words else None
    )
    metrics = training.train_from_folders(
        spark, args.train, args.test, args.models, stop_words, args.penalty
    ).first()
    if metrics is None:
        raise SystemExit(
            "No accuracy: there must be pos and neg training texts, and at least one test text"
        )
    print(f"Accuracy: {metrics.accuracy:.4f}")


@command(
    "process",
    *STREAM_OPTIONS,
    "models",
    "raw-topic",
    "classified-topic",
    "by-send-time",
)
def _process(spark, args):
    """Classify incoming raw movies and continuously update the five aggregates."""
    model_selector = (
        classification.model_at_send_time
        if args.by_send_time
        else classification.newest_model
    )
    broker = open_broker(spark, args.broker)
    store = ModelStore(spark, args.models)
    _run_streaming_jobs(
        spark,
        args,
        *process_movies(
            broker,
            store,
            args.state,
            args.raw_topic,
            args.classified_topic,
            model_selector,
        ),
    )


@command("annotate", *STREAM_OPTIONS, "models", "raw-topic", "classified-topic")
def _annotate(spark, args):
    """Add review sentiments to incoming raw movies, preserving all other fields."""
    broker = open_broker(spark, args.broker)
    store = ModelStore(spark, args.models)
    _run_streaming_jobs(
        spark,
        args,
        annotation.annotate_topic(
            broker, store, args.state, args.raw_topic, args.classified_topic
        ),
    )


@command("aggregate", *STREAM_OPTIONS, "classified-topic", "start")
def _aggregate(spark, args):
    """Continuously update the five aggregates from the classified topic's earliest or latest offset."""
    broker = open_broker(spark, args.broker)
    _run_streaming_jobs(
        spark,
        args,
        running_results.publish_running_results(
            broker, args.state, args.classified_topic, args.start
        ),
    )


@command(
    "recover", *STREAM_OPTIONS, "classified-topic", "archive", "archive-state", "output"
)
def _recover(spark, args):
    """Bootstrap new state for the five aggregates from the archive, then resume consuming the topic."""
    broker = open_broker(spark, args.broker)
    compacted = archive.CompactedArchive(spark, args.archive, args.output)
    _run_streaming_jobs(
        spark,
        args,
        archive.recover_results(
            compacted, args.archive_state, broker, args.state, args.classified_topic
        ),
    )


@command("run-all", *CRAWL_OPTIONS, "broker", "models", "state", "limit")
def _run_all(spark, args):
    """Fetch movies, process all available messages, and print the five aggregates."""
    broker = open_broker(spark, args.broker)
    store = ModelStore(spark, args.models)
    crawl.fetch_and_process(
        spark.read.parquet(args.crawl),
        broker,
        store,
        args.state,
        args.limit,
        _sites_from_args(args),
    )
    _results(spark, args)


@command("results", "broker")
def _results(spark, args):
    """Print the latest snapshot of each of the five aggregates."""
    results_df = current_results(open_broker(spark, args.broker).read(*RESULT_TOPICS))
    _preview(results_df.orderBy("topic", results_df["value"].desc(), "name"))


@command("dashboard", *STREAM_OPTIONS, "output")
def _dashboard(spark, args):
    """Maintain a table of the latest data points for the five charts."""
    chart_table = dashboard.chart_table(spark, args.output)
    _run_streaming_jobs(
        spark,
        args,
        dashboard.maintain_chart_table(
            open_broker(spark, args.broker), chart_table, args.state
        ),
    )


@command("archive", *STREAM_OPTIONS, "archive", "classified-topic")
def _archive(spark, args):
    """Archive the classified topic as text files."""
    broker = open_broker(spark, args.broker)
    _run_streaming_jobs(
        spark,
        args,
        archiving.archive_topic(
            broker, args.archive, args.state, args.classified_topic
        ),
    )


@command("merge-films", *STREAM_OPTIONS, "movies", "output", "classified-topic")
def _merge_films(spark, args):
    """Upsert stored movies and the classified topic into a table of each film's latest version."""
    movies_df = spark.read.parquet(args.movies)
    film_table = archiving.film_table(spark, args.output)
    broker = open_broker(spark, args.broker)
    _run_streaming_jobs(
        spark,
        args,
        archiving.merge_films(
            movies_df, broker, film_table, args.state, args.classified_topic
        ),
    )


@command("drop-retries", *STREAM_OPTIONS, "classified-topic", "clean-topic")
def _drop_retries(spark, args):
    """Deduplicate producer retries in the classified topic and publish to the clean topic."""
    broker = open_broker(spark, args.broker)
    _run_streaming_jobs(
        spark,
        args,
        hygiene.drop_retries(
            broker, args.clean_topic, args.state, args.classified_topic
        ),
    )


@command("watch-raw", *STREAM_OPTIONS, "raw-topic", "output")
def _watch_raw(spark, args):
    """Track hourly counts of how many raw messages reach the classifier."""
    health_table = hygiene.health_table(spark, args.output)
    _run_streaming_jobs(
        spark,
        args,
        hygiene.monitor_raw_topic(
            open_broker(spark, args.broker), health_table, args.state, args.raw_topic
        ),
    )


@command("decode", "broker", "classified-topic", "output", "rejects")
def _decode(spark, args):
    """Decode the classified topic into a typed movie table."""
    movie_table = messaging.decoded_table(spark, args.output)
    rejects_table = messaging.quarantine_table(spark, args.rejects)
    messaging.store_classified_messages(
        open_broker(spark, args.broker).read(args.classified_topic),
        movie_table,
        rejects_table,
    )


@command("rescore", "movies", "models", "output")
def _rescore(spark, args):
    """Rescore the stored movies with the latest model."""
    table = rescoring.rescored_table(spark, args.output)
    rescoring.rescore_with_model(
        spark.read.parquet(args.movies), ModelStore(spark, args.models), table
    )


@command("replay-archive", "archive", "broker", "classified-topic")
def _replay_archive(spark, args):
    """Replay messages from a text archive to the classified topic."""
    archive.replay_archive(
        args.archive, open_broker(spark, args.broker), args.classified_topic
    )


@command("merge-history", "movies", "output")
def _merge_history(spark, args):
    """Merge a batch of stored movies into the film version history table."""
    film_history.merge_film_history(
        spark.read.parquet(args.movies), film_history.history_table(spark, args.output)
    )


@command("compact-archive", "archive", "output")
def _compact_archive(spark, args):
    """Compact the text archive into tables of typed movies and rejected lines."""
    archive.CompactedArchive(spark, args.archive, args.output).compact()


@command("compact-old-archive", "archive", "output", "rejects")
def _compact_old_archive(spark, args):
    """Compact a legacy archive into a table partitioned by day."""
    movie_table = archive.daily_movie_table(spark, args.output)
    rejects_table = archive.rejected_line_table(spark, args.rejects)
    archive.compact_old_archive(
        read_legacy_archive(spark, args.archive), movie_table, rejects_table
    )


@command("rebuild-results", "archive", "broker")
def _rebuild_results(spark, args):
    """Recompute the five aggregates from a legacy archive and publish them."""
    archive.rebuild_results(
        read_legacy_archive(spark, args.archive), open_broker(spark, args.broker)
    )


@command("query", "name", "data", "save-as")
def _query(spark, args):
    """Run a predefined query against a data folder."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        _preview(result_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``, which defaults to ``sys.argv[1:]``."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        COMMANDS[args.command][0](build_session(f"reelmood {args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _sites_from_args(args: argparse.Namespace) -> Sites:
    return Sites(args.budget_site, args.film_site, args.search_url, args.reviews_url)


def _run_streaming_jobs(
    spark: SparkSession, args: argparse.Namespace, *jobs: runner.StreamJob
) -> None:
    if args.drain:
        runner.drain(*jobs)
    else:
        runner.start(*jobs, interval=args.interval)
        spark.streams.awaitAnyTermination()


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=60)
