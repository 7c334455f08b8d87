"""Predefined queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    format_string,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
)

from reelmood.llm import (
    chat,
    mixing,
    personal_data,
    quality,
    simhash,
    substrings,
    tokenizing,
    vector_search,
)
from reelmood.llm.identifier_rules import RULES
from reelmood.llm.packing import Packer
from reelmood.sources.tables import table_path

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)
PACKER = Packer(capacity=4096)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows of documents marked as high quality and not flagged as toxic."""
    return read(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping any that is a prefix of a longer one."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return per-document word counts and a hash of the remaining text."""
    deduped_df = substrings.remove_repeated_passages(
        read(spark, data_dir, "documents"), window=35
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    mix = mixing.plan_mix(
        mixing.to_mix_items(read(spark, data_dir, "documents")), MIX_CONFIG
    )
    draws_df = mix.draws.withColumn("row", explode(sequence(lit(1), "rows")))
    sampled_words = (col("size") * size("charged_to")).alias("taken")
    with_quotas_df = draws_df.join(
        mix.quotas, col("sources")[0].eqNullSafe(col("source"))
    )
    return with_quotas_df.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, likelihood ratio against the trusted documents, and keep flag."""
    docs = read(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.fit_quality_model(docs, trusted_documents(spark, data_dir))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each embedding whose id is divisible by 50."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding").alias("vector")
    )
    return vector_search.build_index(vectors_df).search(
        vectors_df.filter(col("vec_id") % 50 == 0), k=5
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and digest of the personal data that rules find, and all spans, learned ones included."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return sort_array(F.filter(spans, lambda span: span["kind"] == kind))

    def serialize_spans(spans: Column) -> Column:
        sorted_spans = concat(*(filter_by_kind(spans, kind) for kind in RULES))
        return concat_ws(
            ",",
            transform(
                sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    rule_spans = col("rule_spans")
    return personal_data.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(rule_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(concat(rule_spans, "learned_spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    docs = read(spark, data_dir, "documents")
    chunks_df = tokenizing.tokenize_and_chunk(
        docs, tokenizing.get_tokenizer_path(TOKENIZER), END_ID, PACKER.capacity
    )
    return PACKER.place(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and the smallest id of its group of near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
