"""Run history kept as JSON marker files, `WAREHOUSE/_jobs/state=STATE/RUN_ID/marker.json`.

Loaders that keep such markers move a run's folder when its state changes, without rewriting the
body. So the path tells the state, and the body tells only the parameters or the error.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.runs import (
    FAILED,
    RUN_PARAMETER_COLUMNS,
    RUN_KEY,
    STARTED,
    STATES,
)
from clickloom.schemas import MARKER_SCHEMA
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import to_ledger_rows
from clickloom.sources.scratch import create_small_dataframe

MARKER_GLOB = "_jobs/state=*/*/marker.json"
MARKER_PATH = r"(?s)\A(.+)/_jobs/state=([^/]+)/([^/]+)/marker\.json\z"

# Body fields are parsed as variants to preserve their JSON types, which distinguishes "5" from 5.
BODY_FIELDS = (
    "timestamp",
    "startDate",
    "endDate",
    "sessionGapMinutes",
    "inputs",
    "error",
)
JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def read_marker_files(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Read `marker_path`, `modified_at` and `body` for the markers under `warehouse_path` (a directory or glob).

    Spark lists zero-byte files but returns no rows for them. A run that crashes while writing its marker
    leaves such a file, so these few markers are looked up separately and added with an empty body.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{warehouse_path}/{MARKER_GLOB}")
    )
    listed_uris = create_small_dataframe(
        spark,
        [(uri.replace(":///", ":/", 1),) for uri in files.inputFiles()],
        "uri string",
    )
    skipped_uris = listed_uris.subtract(
        files.select(F.regexp_replace("_metadata.file_path", r"\A(\w+):///", "$1:/"))
    )
    empty_files = [
        SharedPath(spark, unquote(row.uri)) for row in skipped_uris.collect()
    ]
    non_empty_markers = files.select(
        "path", times.to_utc_ntz("modificationTime"), F.col("content").cast("string")
    )
    empty_markers = create_small_dataframe(
        spark,
        [(str(path), path.modified_at(), "") for path in empty_files],
        MARKER_SCHEMA.toDDL(),
    )
    return empty_markers.union(non_empty_markers)


def parse_markers(markers: DataFrame) -> DataFrame:
    """Parse each marker into a typed row. Missing or mistyped fields are null, as are all fields of a truncated body."""
    return _parse_marker_columns(markers).drop("modified_at")


def markers_to_ledger_rows(markers: DataFrame) -> DataFrame:
    """Convert markers to rows for `RunLedger.append`, so that ledger reports include their runs.

    Moving a marker records no timestamp, so a success or recovery is logged at the run's start time and
    flagged `time_unknown`, which excludes it from duration metrics. A failed marker has been overwritten
    and no longer has the start details, so it yields only a failed row. Unknown states are ignored.
    """
    runs = _parse_marker_columns(markers).filter(F.col("state").isin(*STATES))
    runs = runs.withColumn("logged_at", F.coalesce("marked_at", "modified_at"))
    start_rows = (
        runs.filter(F.col("state") != FAILED)
        .groupBy(*RUN_KEY)
        .agg(
            F.max(F.struct("readable", "logged_at", *RUN_PARAMETER_COLUMNS)).alias(
                "best"
            )
        )
        .select(*RUN_KEY, F.lit(STARTED).alias("state"), "best.*")
        .drop("readable")
    )
    end_rows = runs.filter(F.col("state") != STARTED).select(
        *RUN_KEY, "state", "logged_at", "error_text"
    )
    end_rows = end_rows.withColumn("time_unknown", F.col("state") != FAILED)
    return to_ledger_rows(start_rows.unionByName(end_rows, allowMissingColumns=True))


def _parse_marker_columns(markers: DataFrame) -> DataFrame:
    warehouse, state, run_id = (
        F.regexp_extract("marker_path", MARKER_PATH, group) for group in (1, 2, 3)
    )
    return _with_json_fields(
        markers.filter(F.col("marker_path").rlike(MARKER_PATH))
    ).select(
        warehouse.alias("warehouse"),
        run_id.alias("run_id"),
        state.alias("state"),
        F.col("fields").isNotNull().alias("readable"),
        times.to_utc_ntz(
            _get_matching_string("timestamp", TIMESTAMP_PATTERN).try_cast(
                "timestamp_ltz"
            )
        ).alias("marked_at"),
        _get_matching_string("startDate", DATE_PATTERN)
        .try_cast("date")
        .alias("start_date"),
        _get_matching_string("endDate", DATE_PATTERN)
        .try_cast("date")
        .alias("end_date"),
        _get_typed_field("sessionGapMinutes", "int", "BIGINT").alias(
            "session_gap_minutes"
        ),
        _get_typed_field(
            "inputs", "array<string>", "ARRAY<STRING>", "ARRAY<VOID>"
        ).alias("inputs"),
        _get_typed_field("error", "string", "STRING").alias("error_text"),
        "modified_at",
    )


def _with_json_fields(markers: DataFrame) -> DataFrame:
    """Add a `fields` column with the parsed body, or null unless the body is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. The body is therefore parsed
    as the first element of an array, and is valid only if the second element is the expected sentinel.
    """
    sentinel = F.md5("body")
    schema = f"array<struct<seal: string, {', '.join(f'`{name}`: variant' for name in BODY_FIELDS)}>>"
    items = F.from_json(
        F.format_string('[%s,{"seal":"%s"}]', "body", sentinel), schema, JSON_OPTIONS
    )
    is_valid = F.col("body").rlike(r"\A\s*\{") & (F.get("items", 1)["seal"] == sentinel)
    return markers.withColumn("items", items).withColumn(
        "fields", F.when(is_valid, F.get("items", 0))
    )


def _get_typed_field(field: str, sql_type: str, *json_types: str) -> Column:
    value = F.col("fields")[field]
    return F.when(
        F.schema_of_variant(value).isin(*json_types),
        F.try_variant_get(value, "$", sql_type),
    )


def _get_matching_string(field: str, pattern: str) -> Column:
    return F.regexp_substr(_get_typed_field(field, "string", "STRING"), F.lit(pattern))
