"""Readers for the labelled corpus: one document per ``.txt`` file, in ``pos`` and ``neg`` directories."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from reelmood.functions.movie import NEGATIVE, POSITIVE
from reelmood.sources.text_files import read_text_files
from reelmood.workspace import truncate_lineage

TRAIN = "train"
TEST = "test"
LABELLED_PATH_PATTERN = rf"\A({TRAIN}|{TEST})/({POSITIVE}|{NEGATIVE})/[^./][^/]*\.txt\z"
# Matches the two label subdirectories and their text files, relative to a split's directory.
LABELLED_ENTRY_PATTERN = rf"\A(?:{POSITIVE}|{NEGATIVE})(?:/[^/]+\.txt)?\z"


def select_labelled_texts(files_df: DataFrame, split: str | None = None) -> DataFrame:
    """Return ``path``, ``split``, ``label`` and ``text`` of ``SPLIT/LABEL/NAME.txt`` files in one or all splits."""
    path = col("path")
    if split is not None:
        files_df = files_df.filter(path.startswith(f"{split}/"))
    return files_df.filter(path.rlike(LABELLED_PATH_PATTERN)).select(
        "path",
        regexp_extract(path, LABELLED_PATH_PATTERN, 1).alias("split"),
        regexp_extract(path, LABELLED_PATH_PATTERN, 2).alias("label"),
        col("content").alias("text"),
    )


def read_corpus(spark: SparkSession, train_dir: str, test_dir: str) -> DataFrame:
    """Read the labelled training and test files into one DataFrame, prefixing paths with ``train/`` or ``test/``.

    The result is materialized so that the many small files are opened only once.
    """
    train_df, test_df = (
        read_text_files(spark, split_dir, LABELLED_ENTRY_PATTERN).withColumn(
            "path", concat(lit(f"{split}/"), "path")
        )
        for split, split_dir in ((TRAIN, train_dir), (TEST, test_dir))
    )
    return truncate_lineage(train_df.unionByName(test_df))


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")
