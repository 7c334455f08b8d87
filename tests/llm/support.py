"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key KEY_ copy learned size rows position slice pattern piece score kept tokens words spans fingerprint part "
    "place file folder term capture verdict time count vector_ a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples. Omitted columns are null."""
    return table(
        spark,
        "doc_id long, text string, source string, lang string, n_chars long",
        rows,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 5) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(
        "".join("ba ke li mo nu ré si to va zu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def run_sql(data_dir: str, table_name: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        return pa.table(conn.sql(sql)).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
