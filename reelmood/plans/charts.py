"""Queries that build chart data from the result topics."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import snapshots
from reelmood.operators.results import RESULT_TOPICS
from reelmood.plans import inputs
from reelmood.sources.tables import read_table
from reelmood.streaming import dashboard
from reelmood.streaming.runner import drain
from reelmood.workspace import create_scratch_folder


def stream_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result topics and return each chart's points from its latest snapshot."""
    work_dir = create_scratch_folder(spark)
    chart_table = dashboard.chart_table(spark, f"{work_dir}/charts")
    drain(
        dashboard.maintain_chart_table(
            inputs.broker(spark, data_dir, work_dir, *RESULT_TOPICS),
            chart_table,
            f"{work_dir}/checkpoint",
        )
    )
    return chart_table.read()


def from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result topics and return the full history of snapshot entries."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, *RESULT_TOPICS)
    drain(
        dashboard.record_history(
            broker, f"{work_dir}/history", f"{work_dir}/checkpoint"
        )
    )
    return dashboard.read_history(spark, f"{work_dir}/history").drop("batch")


def year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-years chart as of the end of each UTC day."""
    return snapshots.daily_year_chart(
        snapshots.decode_snapshots(read_table(spark, data_dir, "result_messages"))
    )


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, removed or updated between consecutive snapshots."""
    return snapshots.diff_snapshots(
        snapshots.decode_snapshots(read_table(spark, data_dir, "result_messages"))
    )
