"""Data skew utilities for operations that Spark would otherwise run in a single task per key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000
ROWS_PER_TASK = 250_000

# Maximum number of hot keys to broadcast.
MAX_HOT_KEYS = 100_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(
    rows: DataFrame, *keys: Column | str, row_count: int | None = None
) -> DataFrame:
    """Repartition by `keys` before a step that explodes rows or buffers them in memory.

    The partition count is explicit because adaptive query execution (AQE) sees only the small input size
    and would coalesce it into a few tasks. An estimated `row_count` scales the task count to bound task size.
    """
    spark = rows.sparkSession
    if row_count is None:
        return rows.repartition(shuffle_partitions(spark), *keys)
    return rows.repartition(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
        ),
        *keys,
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that AQE's skew join optimization can always split a hot key.

    AQE only splits a join that reads both sides directly from a shuffle and whose partitioning is
    not required downstream. A side already grouped by the join keys is not reshuffled, which prevents
    the split. Wrapping the keys in an identity expression before and after the join hides the
    partitioning from the planner.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    identity_exprs = {key: F.greatest(key, key) for key in join_keys}
    return (
        rows.withColumns(identity_exprs)
        .join(lookup.withColumns(identity_exprs), join_keys, how)
        .withColumns(identity_exprs)
    )


def repeat_rows(
    rows: DataFrame,
    repeat_count: Column,
    index_col: str,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Repeat each row `repeat_count` times, numbered from 1 in `index_col`. Large counts are split across tasks."""
    blocks = rows.filter(repeat_count > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), repeat_count, F.lit(block_rows)))
    )
    indices = F.sequence(
        "_from", F.least(repeat_count, F.col("_from") + (block_rows - 1))
    )
    return (
        spread(blocks, *blocks.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_from")
    )


def with_row_index(parquet_rows: DataFrame) -> DataFrame:
    """Add each row's `row_index` within its Parquet file so `salt_hot_keys` can distinguish duplicates.

    Duplicates compress so well in Parquet that even a very large number may land in one input partition.
    """
    return parquet_rows.withColumn("row_index", F.col("_metadata.row_index"))


def salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], key_counts: DataFrame, row_count: Column
) -> DataFrame:
    """Add a `salt` that splits each hot key into buckets, for a join with the output of `replicate_for_salts`.

    `key_counts` has one row per key with its `row_count`. Keys outside the top `MAX_HOT_KEYS` get
    salt 0 and still join correctly; each is too small a share of the data to matter. Duplicates differ
    only by position, so the salt is derived from the input partition ID and `row_index`, if present.
    Unlike a random salt, both are deterministic across task retries.
    """
    # Ordering by all columns breaks ties and lets Spark reuse the `key_counts` shuffle that the lookup already needs.
    top_keys = (
        key_counts.filter(row_count > ROWS_PER_BLOCK)
        .orderBy(row_count.desc(), *key_counts.columns)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(*keys, _pieces(row_count).alias("_pieces")))
    row_position = F.spark_partition_id() + (
        F.col("row_index") if "row_index" in rows.columns else 0
    )
    salt = F.nvl(F.pmod(row_position, "_pieces").cast("int"), F.lit(0))
    return (
        rows.join(hot_keys, list(keys), "left").withColumn("salt", salt).drop("_pieces")
    )


def replicate_for_salts(lookup: DataFrame, row_count: Column) -> DataFrame:
    """Replicate each lookup row for every `salt` that `salt_hot_keys` can assign to a key with `row_count` rows."""
    return lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), _pieces(row_count) - 1))
    )


def _pieces(row_count: Column) -> Column:
    return F.ceil(row_count / ROWS_PER_BLOCK).cast("int")


def running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `value` per `keys`, including the current row.

    Rows are ordered by `chunk`, then `order_by`; `keys` and `chunk` must not be null. Each chunk is summed
    independently and only the chunk totals enter the per-key window, so hot keys are not a bottleneck.
    """
    return _running_aggregate(
        rows,
        output_col,
        value,
        keys,
        chunk,
        order_by,
        F.sum,
        lambda chunk_sum, offset: chunk_sum + F.nvl(offset, F.lit(0)),
    )


def running_min(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Like `running_total`, but compute the cumulative minimum of `value`, ignoring nulls."""
    return _running_aggregate(
        rows, output_col, value, keys, chunk, order_by, F.min, F.least
    )


def _running_aggregate(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    chunk_key = [*keys, "_chunk"]
    chunk_window = (
        Window.partitionBy(*chunk_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked_rows = rows.withColumn("_chunk", chunk)
    prefix_aggregates = (
        chunked_rows.groupBy(*chunk_key)
        .agg(agg_fn(value).alias("_whole"))
        .select(
            *chunk_key,
            agg_fn(F.col("_whole")).over(prior_chunks_window).alias("_carried"),
        )
    )
    return (
        chunked_rows.withColumn(output_col, agg_fn(value).over(chunk_window))
        .join(prefix_aggregates, chunk_key, "left")
        .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carried")))
        .drop("_chunk", "_carried")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows per group, ranked from 1 in `place`.

    Spark also applies this window group limit before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= places)
