"""Duplicate detection for repeated and resent rows, using null-safe equality on their columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import ROWS_PER_BLOCK, spread
from clickloom.schemas import SOURCE_COLUMNS

# Maximum number of 8-byte fingerprints to broadcast.
BROADCAST_FINGERPRINTS = 4_000_000

# Number of hash buckets used to detect skew from heavily duplicated rows.
BUCKETS = 65_536


def count_duplicates(export: DataFrame, late: DataFrame) -> DataFrame:
    """Return the distinct source rows of both tables with their total (`copies`) and late (`late_copies`) counts.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for little benefit.
    Rows are repartitioned into small tasks first. Only skewed buckets, which hold heavily duplicated rows,
    are aggregated without repartitioning.
    """
    tagged_df = export.select(*SOURCE_COLUMNS, F.lit(False).alias("late")).unionByName(
        late.select(*SOURCE_COLUMNS, F.lit(True).alias("late"))
    )
    bucketed_df = tagged_df.withColumn(
        "bucket", F.pmod(F.xxhash64(*SOURCE_COLUMNS), BUCKETS)
    )
    bucket_sizes = (
        bucketed_df.groupBy("bucket")
        .count()
        .toArrow()
        .to_pandas()
        .set_index("bucket")["count"]
    )
    skewed_sizes = bucket_sizes[
        bucket_sizes > ROWS_PER_BLOCK + 2 * bucket_sizes.sum() / BUCKETS
    ]
    is_skewed = F.col("bucket").isin(skewed_sizes.index.tolist())
    balanced_df = spread(
        bucketed_df.where(~is_skewed),
        "bucket",
        row_count=int(bucket_sizes.sum() - skewed_sizes.sum()),
    )
    return _aggregate_duplicate_counts(balanced_df).union(
        _aggregate_duplicate_counts(bucketed_df.where(is_skewed))
    )


def _aggregate_duplicate_counts(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("bucket", *SOURCE_COLUMNS)
    return grouped.agg(
        F.count("*").alias("copies"), F.count_if("late").alias("late_copies")
    ).drop("bucket")


def find_duplicate_candidates(
    known: DataFrame, rows: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Return `columns` for the rows of `known` whose fingerprint matches a row in `rows`.

    The result includes every duplicate, plus rare hash collisions. If `row_count` (the size of `rows`) is small
    enough, the fingerprints are broadcast to avoid shuffling the large `known` side; otherwise this is a shuffle join.
    """
    fingerprint = F.xxhash64(*columns).alias("fingerprint")
    lookup_df = rows.select(fingerprint)
    lookup_df = (
        F.broadcast(lookup_df)
        if row_count <= BROADCAST_FINGERPRINTS
        else lookup_df.distinct()
    )
    return (
        known.select(*columns, fingerprint)
        .join(lookup_df, "fingerprint", "left_semi")
        .drop("fingerprint")
    )


def find_new_rows(
    rows: DataFrame, known: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Return the distinct values of `columns` found in `rows` but not in `known`. `row_count` is the size of `rows`."""
    tagged_df = rows.select(*columns, F.lit(False).alias("known")).unionByName(
        find_duplicate_candidates(known, rows, columns, row_count).withColumn(
            "known", F.lit(True)
        )
    )
    return (
        tagged_df.groupBy(*columns)
        .agg(F.max("known").alias("known"))
        .where(~F.col("known"))
        .drop("known")
    )
