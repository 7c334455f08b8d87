"""Current and legacy text archive formats for classified messages.

The current format stores one message per line. The legacy format stores ``(null,MESSAGE)`` lines in one
``save-MILLISECONDS.txt`` directory per batch, with uncommitted files left in nested subdirectories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    substr,
    timestamp_millis,
    url_decode,
    url_encode,
    when,
)

from reelmood.functions.times import utc_day
from reelmood.operators.messages import check_classified
from reelmood.sources.folders import Folder
from reelmood.sources.tables import empty_dataframe

# A message that cannot round-trip as a line (it contains a line break, or starts with a byte order mark or
# this marker) is URL-encoded and prefixed with the marker. JSON never starts with a backslash.
ESCAPE_MARKER = "\\"
NEEDS_ESCAPE_PATTERN = r"\A[\\\ufeff]|[\r\n]"

COMMITTED_FILE_PATTERN = r"\Asave-([0-9]{1,14})\.txt/[^/]+\z"
PAIR_START = "(null,"
PAIR_END = ")"
NOT_A_PAIR = "not_a_pair"


def encode_archive_line(value: Column) -> Column:
    """Encode a message as a single archive line, escaping it if needed."""
    return when(
        value.rlike(NEEDS_ESCAPE_PATTERN), concat(lit(ESCAPE_MARKER), url_encode(value))
    ).otherwise(value)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``msg_value`` of every archived message, ignoring files from failed batches."""
    if not Folder(spark, archive_dir).exists():
        return empty_dataframe(spark, "msg_value string")
    line = col("value")
    decoded = when(
        line.startswith(ESCAPE_MARKER), url_decode(substr(line, lit(2)))
    ).otherwise(line)
    return spark.read.text(str(archive_dir)).select(decoded.alias("msg_value"))


def last_archived_batch(spark: SparkSession, archive_dir: str) -> int | None:
    """Return the ID of the last batch committed to the archive, or None if there is none."""
    commit_logs = (Folder(spark, archive_dir) / "_spark_metadata").names()
    return max(
        (int(name.removesuffix(".compact")) for name in commit_logs), default=None
    )


def read_legacy_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each ``line`` from a legacy archive's batch directories, with its archive-relative file ``path``."""
    relative_path = regexp_extract(col("_metadata.file_path"), r".*/(save-[^/]*/.*)", 1)
    lines_df = spark.read.text(str(archive_dir), recursiveFileLookup=True)
    return lines_df.select(relative_path.alias("path"), col("value").alias("line"))


def validate_legacy_lines(lines_df: DataFrame) -> DataFrame:
    """Validate committed lines, adding ``batch_at``, ``day`` and a classified ``movie`` or rejection ``reason``."""
    line = col("line")
    is_pair = line.startswith(PAIR_START) & line.endswith(PAIR_END)
    payload = substr(
        line, lit(len(PAIR_START) + 1), length(line) - len(PAIR_START + PAIR_END)
    )
    batch_at = timestamp_millis(
        regexp_extract("path", COMMITTED_FILE_PATTERN, 1).try_cast("bigint")
    )
    committed_df = lines_df.filter(
        col("path").rlike(COMMITTED_FILE_PATTERN)
    ).withColumns(
        {
            "batch_at": batch_at,
            "day": utc_day(batch_at),
            "message": when(is_pair, payload),
        }
    )
    validated_df = check_classified(committed_df, "message")
    return validated_df.withColumn(
        "reason", when(is_pair, col("reason")).otherwise(NOT_A_PAIR)
    ).drop("message")
