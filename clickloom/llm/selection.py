"""Filter documents by an operator's keep/drop decisions while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sources.scratch import ScratchSpace

# Broadcast up to this many ids to avoid shuffling document text. Larger id tables use a shuffle join.
BROADCAST_IDS = 1_000_000


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is non-null and absent from `excluded`, with all columns."""
    ids, _ = _materialize_ids(excluded)
    return documents.filter(F.isnotnull("doc_id")).join(
        ids, documents["doc_id"] == ids["doc_id"], "anti"
    )


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `documents` for each `doc_id` that `decisions` marks as `kept` at least once.

    `decisions` must have one row for each row of `documents` with a non-null id. Rows that share an id
    are deduplicated by keeping the one with the lexicographically greatest text.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    with ScratchSpace(documents.sparkSession, "decisions") as scratch:
        dropped_or_duplicated = scratch.store(
            decisions_by_id.filter(~F.col("kept") | (F.col("rows") > 1))
        )
        unique_rows = exclude_ids(documents, dropped_or_duplicated)
        duplicate_ids, duplicate_id_count = _materialize_ids(
            dropped_or_duplicated.filter("kept")
        )
    if not duplicate_id_count:
        return unique_rows
    duplicate_rows = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "semi"
    )
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def _materialize_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the ids of `rows`. Returns the table, with a broadcast hint if it is small, and its row count."""
    with ScratchSpace(rows.sparkSession, "ids") as scratch:
        ids, count = scratch.store_and_count(rows.select("doc_id"))
        scratch.keep(ids)
    return F.broadcast(ids) if count <= BROADCAST_IDS else ids, count
