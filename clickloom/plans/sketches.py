"""Persist one compact user sketch per day, for estimating distinct users over any date range."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.estimates import sketch_users
from clickloom.sources.day_folder import write_days


def store_daily_sketches(events_df: DataFrame, path: str) -> None:
    """Overwrite only the sketches for the dates in `events_df`. Run this for the dates covered by each load."""
    write_days(sketch_users(events_df, "event_date"), path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the `users` sketch for each stored `event_date`."""
    return spark.read.schema("users binary, event_date date").parquet(path)
