"""Explicit schemas for all data the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw clickstream event, with fields in the column order of the shop's CSV export.
SOURCE_SCHEMA = _schema(
    event_time=StringType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)

# CSV parsing options: malformed fields become null, and backslashes are treated as literal characters.
CSV_FIELD_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

# Source columns that pass through to the stored table without being renamed.
PASSTHROUGH_COLUMNS = (
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)

# A sessionized event. event_date comes last because it is the partition column.
TABLE_SCHEMA = _schema(
    event_time_utc=TimestampNTZType(),
    event_time_kst=TimestampNTZType(),
    **{name: SOURCE_SCHEMA[name].dataType for name in PASSTHROUGH_COLUMNS},
    source_user_session=StringType(),
    session_id=StringType(),
    session_start_kst=TimestampNTZType(),
    event_date=DateType(),
)

# A late-arriving event, delivered after the main export.
DELIVERY_SCHEMA = _schema(
    delivery_no=IntegerType(),
    delivered_at=TimestampNTZType(),
    **{field.name: field.dataType for field in SOURCE_SCHEMA},
)

# The columns needed to sessionize another application's events, where the event time is already a timestamp.
APP_EVENT_SCHEMA = _schema(
    event_id=LongType(), ts=TimestampNTZType(), user_id=LongType()
)

# One line of an export file.
LINE_SCHEMA = _schema(
    file_path=StringType(), line_no=LongType(), line_text=StringType()
)

# A load's read and catalog options. Together with its date range, session gap and inputs, they are enough to rerun it.
LOAD_OPTIONS_SCHEMA = _schema(
    input_format=StringType(),
    strict=BooleanType(),
    continue_sessions=BooleanType(),
    repair_partitions=BooleanType(),
    database=StringType(),
    table=StringType(),
)

# A run state transition. Ledgers written by other loaders end at error_text; the remaining columns are read as null.
LEDGER_SCHEMA = _schema(
    run_id=StringType(),
    warehouse=StringType(),
    state=StringType(),
    logged_at=TimestampNTZType(),
    start_date=DateType(),
    end_date=DateType(),
    session_gap_minutes=IntegerType(),
    inputs=ArrayType(StringType()),
    error_text=StringType(),
    # The job type. Null means a load.
    job=StringType(),
    # The dates that a maintenance job processes, used instead of a date range.
    days=ArrayType(DateType()),
    options=LOAD_OPTIONS_SCHEMA,
    # Whether logged_at is a placeholder for a timestamp that was never recorded.
    time_unknown=BooleanType(),
)

# One JSON marker file of a load run.
MARKER_SCHEMA = _schema(
    marker_path=StringType(), modified_at=TimestampNTZType(), body=StringType()
)

# The parameters of a load request, as submitted by an operator.
REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    inputs=ArrayType(StringType()),
    start_date=StringType(),
    end_date=StringType(),
    session_gap_minutes=IntegerType(),
    repair_partitions=BooleanType(),
)
