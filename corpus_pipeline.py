"""A five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the previous stage's output and the input data directory.
Stage outputs are materialized as Parquet, so losing an executor never recomputes an earlier stage.
All stages but the last preserve their input columns. Rows with a null `doc_id` are dropped up front,
null text is treated as empty, and each deduplication stage keeps at most one row per ID.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import curriculum, exact_dedup, jaccard_join, toxicity
from clickloom.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    read_corpus,
)
from clickloom.llm.selection import select_kept_documents, exclude_ids
from clickloom.session import build_session
from clickloom.sources.scratch import ScratchSpace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    model = toxicity.fit(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return exclude_ids(
        docs, toxicity.score(docs, model).filter(F.col("score") >= TOXICITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID in each group."""
    return select_kept_documents(docs, exact_dedup.find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on 5-word shingles), keeping the smallest ID per connected component."""
    components = jaccard_join.find_similar_components(docs)
    return select_kept_documents(
        docs, components.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and sort the documents into training order."""
    sizes = curriculum.document_sizes(docs)
    return curriculum.training_order(
        docs, curriculum.plan_mix(sizes, curriculum.ramp_schedule(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, once per occurrence in the mix."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing manifest of chunk positions."""
    source_docs = docs = read_corpus(spark, sf_dir)
    with ScratchSpace(spark, "pipeline") as scratch:
        for _, stage in STAGES:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                scratch.free(previous_docs)
        return scratch.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
