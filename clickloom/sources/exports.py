"""Read the shop's export files with the fixed source schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.skew import with_row_index
from clickloom.parameters import normalize_input_paths
from clickloom.schemas import CSV_FIELD_OPTIONS, SOURCE_SCHEMA

# Each file has a header row. Recursive lookup disables partition discovery, so paths never add columns.
CSV_FILE_OPTIONS = {
    **CSV_FIELD_OPTIONS,
    "header": "true",
    "recursiveFileLookup": "true",
}


def read_csv_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read all CSV files at `paths` (files, directories or globs) in a single scan.

    Blank lines and each file's first non-blank line are skipped. Fields map to columns by position,
    regardless of the header. Empty, missing and malformed fields are null; extra fields are dropped.
    """
    return (
        spark.read.schema(SOURCE_SCHEMA)
        .options(**CSV_FILE_OPTIONS)
        .csv(normalize_input_paths(paths))
    )


def read_parquet_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the nine source columns from the Parquet files at `paths` and add a per-file `row_index`."""
    reader = spark.read.schema(SOURCE_SCHEMA).option("recursiveFileLookup", "true")
    return with_row_index(reader.parquet(*normalize_input_paths(paths)))


def stream_csv_events(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files arriving under `input_dir`, using the same parsing rules as `read_csv_events`."""
    reader = spark.readStream.schema(SOURCE_SCHEMA).options(**CSV_FILE_OPTIONS)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.csv(input_dir)
