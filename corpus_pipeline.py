"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
including extra columns of any name. All columns are nullable, null text is treated as empty, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelmood.llm import mixing, personal_data, quality, queries, simhash, tokenizing
from reelmood.llm.columns import unique_column_name
from reelmood.session import build_session
from reelmood.workspace import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or unlike the trusted set. Duplicates are treated alike."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, queries.trusted_documents(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, once, even if it is repeated."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep every row, with tags in place of personal data. Where a text changes, so does its ``n_chars``."""
    original_length_col = unique_column_name(docs, "before")
    length = F.length("text").cast("long")
    redacted_df = personal_data.redact_personal_data(
        docs.withColumn(original_length_col, length)
    )
    n_chars = when(length != col(original_length_col), length).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share. Upsampling duplicates rows exactly."""
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return one row of ``input_ids`` per training sequence."""
    return queries.PACKER.pack(
        docs, tokenizing.get_tokenizer_path(queries.TOKENIZER), queries.END_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    scratch_dir = create_scratch_folder(spark)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, in Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
