"""Small test corpora and reference implementations for checking results. All texts are synthetic."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.scratch import create_small_dataframe

# Column names the operators use internally. Test tables include them with dummy values to catch name collisions.
CLASHING_COLUMNS = "block chunk count data key kept length part position row score size turn toxic vector".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text with a skewed word distribution and occasional full stops and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [". ", ".\n"]
    return "".join(
        f"w{int(vocabulary ** rng.random())}{rng.choice(separators)}"
        for _ in range(num_words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one",
    " one\ttwo\n",
    "ÉTÉ été İ ß 한국어 😀 a\xa0b\u2028c\x1c\x00 e\u0301",
    "été été İ ß 한국어 😀 a\xa0b\u2028c\x1c\x00 e\u0301",
    "it's <|endoftext|> here  \n\n  'll 1234",
    "x" * 3_000,
    "again " * 500,
    generate_text(0, 30_000),
]

# The edge-case texts with sequential IDs, plus a duplicate row and a row with a null ID.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    df = create_small_dataframe(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("nonsense") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def sql_result(data_dir: str, query: str) -> list[tuple]:
    """Run `query` against the corpus tables in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "labels", "conversations", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return [tuple(row.values()) for row in pa.table(connection.sql(query)).to_pylist()]
