"""Catalog operations for the session table, an external table partitioned by date."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.parameters import require_non_blank
from clickloom.schemas import TABLE_SCHEMA
from clickloom.sources.day_folder import list_retired_days
from clickloom.sources.filesystem import SharedPath

DEFAULT_DATABASE = "default"
DEFAULT_TABLE = "session_events"


@dataclass(frozen=True)
class CatalogTable:
    """A session table identifier in the SparkSession's current catalog. All methods are idempotent."""

    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE

    def __post_init__(self) -> None:
        for label, name in (
            ("the database name", self.database),
            ("the table name", self.table),
        ):
            if not re.fullmatch(r"[A-Za-z0-9_]+", require_non_blank(name, label)):
                raise ValueError(
                    f"{label} may hold only letters, digits and underscores, not {name!r}"
                )

    @property
    def sql_name(self) -> str:
        return f"`{self.database}`.`{self.table}`"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.sql_name)

    def create_if_missing(self, spark: SparkSession, path: str) -> None:
        """Create the database and the external table at `path` if missing. Partitions are visible once registered.

        Raises ValueError if the table already points to another location, since readers would never see `path`.
        """
        table_path = SharedPath(spark, path)
        if self.exists(spark):
            if (existing_location := self.location(spark)) != str(table_path):
                raise ValueError(
                    f"{self.sql_name} already stands for {existing_location}, not for {table_path}"
                )
            return
        table_path.make_folder()
        escaped_location = str(table_path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({TABLE_SCHEMA.toDDL()}) "
            f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY (event_date) LOCATION '{escaped_location}'"
        )

    def location(self, spark: SparkSession) -> str:
        """Return the table's location as an absolute path."""
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").first()[0]
        )
        return str(SharedPath(spark, metadata["location"]))

    def register_partitions(self, spark: SparkSession, path: str | None = None) -> None:
        """Register all date partitions in the catalog and drop retired ones, without reading or writing any data."""
        spark.catalog.recoverPartitions(self.sql_name)
        if retired_days := list_retired_days(spark, path or self.location(spark)):
            partition_specs = ", ".join(
                f"PARTITION (event_date = '{day}')" for day in retired_days
            )
            spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {partition_specs}")

    def refresh(self, spark: SparkSession) -> None:
        """Invalidate cached file listings after files in registered partitions have been replaced."""
        spark.catalog.refreshTable(self.sql_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's registered partitions."""
        return spark.table(self.sql_name)

    def drop(self, spark: SparkSession) -> None:
        """Drop the table from the catalog. It is external, so its data files are not deleted."""
        spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
