"""Storage for the daily sales panel, into which reported sales are upserted."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.timeline import Timeline
from shelfcast.operators.series import unpack
from shelfcast.session import with_isolated_session
from shelfcast.sources.tables import Table
from shelfcast.stores.ledger import MONTH_PARTITION_EXPR, Ledger

# Maximum open output files per task. A task that writes more months falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 128


class PanelStore:
    """Table of ``sales`` by ``id`` and ``date``, with the ``report_id`` and ``action`` of each row's last update."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, f"{folder}/panel", MONTH_PARTITION_EXPR)

    def start(
        self, series_df: DataFrame, timeline: Timeline, fingerprint: list
    ) -> None:
        """Initialize the panel from the sales export, unless it was already built from the same ``fingerprint``."""
        if not self.table.has(source=fingerprint):
            panel_df = unpack(series_df, timeline).selectExpr(
                "id", "date", "sales", "bigint(NULL) AS report_id", "'kept' AS action"
            )
            self.table.replace(
                _with_concurrent_writers(panel_df),
                source=fingerprint,
                days=timeline.days,
            )

    def merge(
        self, ledger: Ledger, series_df: DataFrame, export_timeline: Timeline
    ) -> None:
        """Upsert new ledger reports, rewriting only the affected months. New days are zero-filled for all series."""
        changes = ledger.changes_for(self.table)
        if not changes.weeks:
            return
        old_timeline = replace(export_timeline, days=self.table.properties()["days"])
        new_timeline = old_timeline.until(changes.last_date)
        new_df = unpack(
            series_df, new_timeline, new_timeline.dates(old_timeline.days + 1)
        )
        filled_df = new_df.selectExpr(
            "id",
            "date",
            "0 AS sales",
            "bigint(NULL) AS report_id",
            "'filled' AS action",
        )
        updates_df = changes.winners.selectExpr(
            "id", "date", "sales AS reported", "report_id AS winner"
        )
        target_df = self.table.read(
            changes.months(old_timeline, new_timeline)
        ).unionByName(filled_df)
        merged_df = target_df.join(updates_df, ["id", "date"], "left").selectExpr(
            "id",
            "date",
            "coalesce(reported, sales) AS sales",
            "coalesce(winner, report_id) AS report_id",
            f"nvl2(winner, if(date <= DATE'{export_timeline.last_date}', 'updated', 'inserted'), action) AS action",
        )
        self.table.replace_partitions(
            _with_concurrent_writers(merged_df), days=new_timeline.days, **changes.mark
        )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers to avoid sorting ``df`` by month, which would spill every row to disk.

    The setting uses an isolated session because a write in another thread fails if it changes after planning.
    """
    return with_isolated_session(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_WRITERS)}
    )
