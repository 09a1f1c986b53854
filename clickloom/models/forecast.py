"""Forecast each department's daily active users as a recent level multiplied by a weekday seasonal factor."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop
from clickloom.operators.events import filter_date_range
from clickloom.parameters import DayRange

LEVEL_DAYS = 7


def forecast_department_users(
    events: DataFrame, training_range: DayRange, horizon_days: int = 7
) -> DataFrame:
    """Return `forecast_users` and `actual_users` for the days after `training_range`, per department active in it.

    A weekday's seasonal factor is its median ratio to the centred 7-day moving average. The level is
    the median of the most recent deseasonalized values. Medians make the forecast robust to outliers
    such as sales or outages.
    """
    series = _daily_users(events, training_range, horizon_days)
    training_users = F.when(
        F.col("event_date") <= training_range.last, F.col("actual_users")
    )
    is_recent = F.col("event_date") > training_range.last - timedelta(days=LEVEL_DAYS)
    department_window = Window.partitionBy("department")
    centred_week_window = department_window.orderBy("event_date").rowsBetween(-3, 3)
    weekday_window = Window.partitionBy("department", F.weekday("event_date"))
    return (
        series.withColumn(
            "ratio",
            F.try_divide(
                training_users, F.avg(training_users).over(centred_week_window)
            ),
        )
        .withColumn("factor", F.nvl(F.median("ratio").over(weekday_window), F.lit(1.0)))
        .withColumn(
            "level",
            F.median(F.when(is_recent, F.try_divide(training_users, "factor"))).over(
                department_window
            ),
        )
        .filter(F.col("event_date") > training_range.last)
        .select(
            *series.columns,
            (F.nvl("level", F.lit(0.0)) * F.col("factor")).alias("forecast_users")
        )
    )


def _daily_users(
    events: DataFrame, training_range: DayRange, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily `actual_users` through the horizon for departments active in `training_range`."""
    date_range = DayRange(
        training_range.first, training_range.last + timedelta(days=horizon_days)
    )
    users_by_day = F.map_from_entries(F.collect_list(F.struct("event_date", "users")))
    return (
        filter_date_range(events, date_range)
        .groupBy(shop.department().alias("department"), "event_date")
        .agg(F.count_distinct("user_id").alias("users"))
        .groupBy("department")
        .agg(users_by_day.alias("users"), F.min("event_date").alias("first_date"))
        .filter(F.col("first_date") <= training_range.last)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(date_range.day_count - 1)))
        )
        .withColumn("event_date", F.date_add(F.lit(date_range.first), "day"))
        .withColumn(
            "actual_users", F.nvl(F.try_element_at("users", "event_date"), F.lit(0))
        )
        .select("department", "event_date", "actual_users")
    )
