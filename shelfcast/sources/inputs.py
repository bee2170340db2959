"""Readers for the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.timeline import Timeline
from shelfcast.sources import files
from shelfcast.sources.schemas import (
    REQUIRED_COLUMNS,
    get_column_types,
    get_day_columns,
    to_ddl,
)
from shelfcast.sources.tables import Table

RAW_TABLES = ("sales_wide", "day_calendar", "sell_prices")


class Inputs:
    """Reads ``<folder>/<name>.parquet``, falling back to the table ``<folder>/<name>`` written by the CSV load."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. Raises if the table or a required column is missing."""
        paths = self._paths(name)
        columns = self.spark.read.parquet(*paths).columns
        return self.spark.read.schema(to_ddl(get_column_types(name, columns))).parquet(
            *paths
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(REQUIRED_COLUMNS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def size(self, name: str) -> int:
        """Return the size of an input table in bytes."""
        return sum(files.size(self.spark, path) for path in self._paths(name))

    def fingerprint(self, *names: str) -> list:
        """Return the paths, sizes and modification times of the given tables, used to detect stale results."""
        paths = [path for name in names for path in self._paths(name)]
        return [
            [
                path,
                files.size(self.spark, path),
                files.get_modification_time(self.spark, path),
            ]
            for path in paths
        ]

    @cached_property
    def sales_wide(self) -> DataFrame:
        """Sales in wide format, with one row per series and one column per day."""
        return self.read("sales_wide")

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar table with one row per day."""
        return self.read("day_calendar")

    @cached_property
    def days(self) -> int:
        """Number of day columns."""
        return len(get_day_columns(self.sales_wide.columns))

    @cached_property
    def timeline(self) -> Timeline:
        """Dates and weeks for the day columns and the calendar days that follow them."""
        timeline, days = run_concurrently(
            self.spark, lambda: Timeline.from_calendar(self.calendar), lambda: self.days
        )
        return timeline.with_history(days)

    def _paths(self, name: str) -> list[str]:
        path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, path):
            return [path]
        table_paths = Table(self.spark, f"{self.folder}/{name}").folders()
        if not table_paths:
            raise FileNotFoundError(f"the input table {name} is missing: {path}")
        return table_paths
