"""Column expressions and small DataFrame transformations shared by several operators. All run inside the JVM."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import running_total, shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_id_and_text(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    valid_df = df.filter(F.col(id_column).isNotNull())
    return valid_df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Deterministically assign each document to one of `num_folds` folds, numbered from 0."""
    return F.crc32(doc_id.cast("string")) % num_folds


def with_shuffled_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    key: str,
    id_columns: Sequence[Column | str],
) -> DataFrame:
    """Add `output_column`: the sum of `value` over preceding rows with the same `key`, in pseudorandom order.

    Rows are ordered deterministically by a hash of `id_columns`. Each key is summed in hash range buckets,
    so a skewed key is spread across tasks. The number of buckets does not affect the result.
    """
    row_hash = F.xxhash64(*id_columns)
    bucket = F.shiftright(
        row_hash, 64 - shuffle_partitions(df.sparkSession).bit_length()
    )
    totals_df = running_total(
        df, output_column, value, [key], bucket, [row_hash, *id_columns]
    )
    return totals_df.withColumn(output_column, F.col(output_column) - value)
