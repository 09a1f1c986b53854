"""Helpers for building small synthetic test datasets."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.operators.events import usable_events
from clickloom.schemas import SOURCE_COLUMNS, SOURCE_SCHEMA

# Timestamps may be given as offsets in seconds from this base time (Tuesday 09:00 KST).
START_TIME = datetime(2019, 10, 1)
START_EPOCH_SECONDS = 1569888000
HOUR, DAY = 3600, 86400

# Seconds from START_TIME to the next midnight in KST.
KST_MIDNIGHT = 15 * HOUR


def utc(offset_seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=offset_seconds)


def kst(offset_seconds: float) -> datetime:
    return utc(offset_seconds + 9 * HOUR)


def october(day: int) -> date:
    return date(2019, 10, day)


def session_id(start_offset: int, user: int = 1) -> str:
    return f"{user}_{START_EPOCH_SECONDS + start_offset}"


def make_click(
    time: int | str | None,
    user: int | None = 1,
    kind: str = "view",
    product: int | None = 1,
    **overrides,
) -> dict:
    event_time = f"{utc(time)} UTC" if isinstance(time, int) else time
    return {
        "event_time": event_time,
        "event_type": kind,
        "product_id": product,
        "user_id": user,
        **overrides,
    }


def run(
    run_id: str,
    days: tuple[int, int] | None = None,
    warehouse: str = "w",
    gap: int = 5,
    **state_offsets,
) -> list[dict]:
    """Build ledger rows for a run over a range of October days, e.g. `run("a", (1, 2), started=0, success=60)`."""
    start_date, end_date = map(october, days) if days else (None, None)
    details = {
        "started": {
            "start_date": start_date,
            "end_date": end_date,
            "session_gap_minutes": gap,
        }
    }
    return [
        {
            "warehouse": warehouse,
            "run_id": run_id,
            "state": state,
            "logged_at": utc(offset),
            **details.get(state, {}),
        }
        for state, offset in state_offsets.items()
    ]


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = SOURCE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return usable_events(create_df(spark, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the rows of `df`, nulls last. Return scalars if one column is requested, otherwise tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_csv(path: Path, rows: list[dict]) -> str:
    records = [
        ["" if row.get(name) is None else str(row[name]) for name in SOURCE_COLUMNS]
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(",".join(fields) + "\n" for fields in [SOURCE_COLUMNS, *records]),
        encoding="utf-8",
    )
    return str(path)


def write_parquet(
    path: Path, rows: list[dict], schema: StructType = SOURCE_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def list_files_by_day(table_path: Path | str) -> dict[str, list[str]]:
    """Return the Parquet file names in each date partition. Names are unique to the write that created them."""
    return {
        partition.name.removeprefix("event_date="): sorted(
            file.name for file in partition.glob("*.parquet")
        )
        for partition in sorted(Path(table_path).glob("event_date=*"))
    }
