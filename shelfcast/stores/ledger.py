"""Append-only ledger of sales reports, used to update downstream tables incrementally."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.feed import (
    get_changed_sales,
    validate_reports,
    get_latest_reports,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import Table

WEEK_PARTITION_EXPR = "trunc(date, 'week')"
MONTH_PARTITION_EXPR = "trunc(date, 'month')"
# Bytes of sales export per series bucket: roughly 200,000 series of 420 days.
EXPORT_BYTES_PER_BUCKET = 64 << 20

# A redelivered report keeps its reported_at, so deduplication only needs to check that week's partition.
_REPORTED_WEEK_PARTITION_EXPR = (
    "coalesce(string(trunc(date(reported_at), 'week')), 'unknown')"
)


@dataclass(frozen=True)
class PendingChanges:
    """Ledger partitions with changes not yet applied to a table. A partition is one week of one series bucket.

    Attributes:
        parts: Names of the changed partitions.
        reports: All valid reports in those partitions, including ones already applied.
        since: Last ledger version applied to the table. Reports with a higher ``batch`` are new.
        mark: Properties to commit with the update, recording the table's new high-water mark.
    """

    parts: list[str]
    reports: DataFrame
    since: int
    mark: dict[str, int]

    @property
    def weeks(self) -> list[dt.date]:
        """Week start dates (Mondays) of the changed partitions."""
        return sorted(
            {dt.date.fromisoformat(part.partition("_")[0]) for part in self.parts}
        )

    @property
    def winners(self) -> DataFrame:
        """Latest report for each series and day in the changed partitions."""
        return get_latest_reports(self.reports)

    @property
    def corrections(self) -> DataFrame:
        """New ``sales`` values for the table, each with the previous value, if any, in ``replaced``."""
        return get_changed_sales(self.reports, f"batch <= {self.since}")

    @property
    def revisions(self) -> DataFrame:
        """Latest report for each series and day that has a new report."""
        if not self.since:
            return self.winners
        return get_latest_reports(
            self.reports.join(self._new("id", "date"), ["id", "date"], "left_semi")
        )

    def concerned(self, series_df: DataFrame) -> DataFrame:
        """Filter ``series_df`` to the series that have a new report."""
        return series_df.join(self._new("id"), "id", "left_semi").select(
            series_df.columns
        )

    @cached_property
    def last_date(self) -> dt.date:
        """Latest sales date in the reports."""
        return self.reports.agg(F.max("date")).first()[0]

    def months(
        self, before: Timeline, after: Timeline, lookahead: int = 0
    ) -> list[dt.date]:
        """Return the start of each month with a new day, a changed day, or a day up to ``lookahead`` after a change."""
        days = set(range(before.days + 1, after.days + 1))
        for monday in self.weeks:
            days.update(
                range(
                    max(after.day(monday), 1),
                    min(after.day(monday) + 6 + lookahead, after.days) + 1,
                )
            )
        return sorted({after.date(day).replace(day=1) for day in days})

    def _new(self, *keys: str) -> DataFrame:
        return self.reports.filter(f"batch > {self.since}").select(*keys).distinct()


class Ledger:
    """Stores valid reports partitioned by week and series bucket, and quarantines invalid ones.

    Redelivered reports are deduplicated and late reports are never dropped. A downstream table commits the ledger
    version it has applied atomically with its rows. A restart at any point therefore neither loses nor duplicates
    data, and no streaming state has to grow with the number of reports.
    """

    def __init__(self, inputs: Inputs, folder: str, buckets: int = 0) -> None:
        """Use an existing ledger's bucket count, else ``buckets``, else a count derived from the sales export size."""
        spark = inputs.spark
        path = f"{folder}/accepted_reports"
        stored_buckets = Table(spark, path).properties().get("buckets")
        self.buckets = (
            stored_buckets
            or buckets
            or inputs.size("sales_wide") // EXPORT_BYTES_PER_BUCKET + 1
        )
        self.by_part = f"concat_ws('_', string({WEEK_PARTITION_EXPR}), string(pmod(xxhash64(id), {self.buckets})))"
        self.accepted = Table(spark, path, self.by_part)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", _REPORTED_WEEK_PARTITION_EXPR
        )

    def add(self, feed_df: DataFrame, series_df: DataFrame, timeline: Timeline) -> None:
        """Validate reports against the known series and calendar, and append those not already stored."""
        reports_df = checkpoint(validate_reports(feed_df, series_df, timeline))
        invalid_df = reports_df.filter("fault IS NOT NULL").select(
            *feed_df.columns, "fault"
        )
        batch_col = F.lit(self.accepted.version() + 1).alias("batch")
        valid_df = reports_df.filter("fault IS NULL").select(
            *feed_df.columns, "id", "cat_id", batch_col
        )

        def append_new_reports(table: Table, df: DataFrame, **properties: int) -> None:
            table.append(
                rebalance_for_write(table.unseen(df, "report_id"), table), **properties
            )

        run_concurrently(
            feed_df.sparkSession,
            lambda: append_new_reports(self.quarantine, invalid_df),
            lambda: append_new_reports(self.accepted, valid_df, buckets=self.buckets),
        )

    def changes_for(self, table: Table) -> PendingChanges:
        """Return the changes since the last ledger version applied to ``table``."""
        since = table.properties().get("ledger_version", 0)
        parts = self.accepted.changed_since(since)
        return PendingChanges(
            parts,
            self.accepted.read(parts),
            since,
            {"ledger_version": self.accepted.version()},
        )


def rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` by the partitions of ``table`` to avoid small files. Skewed partitions are split up."""
    return (
        df.withColumn("target", F.expr(table.partition_by))
        .hint("rebalance", "target")
        .drop("target")
    )
