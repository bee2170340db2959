"""Precomputed reports for all selections, used to serve single requests without recomputing the forecast."""

from dataclasses import asdict
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.literals import collection_literal
from shelfcast.operators.dictionary import UNKNOWN_CODE, code_column_names
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.layout import get_shuffle_partitions
from shelfcast.operators.models import FIRST_MEMBER, GLOBAL_MEMBER, ModelSet
from shelfcast.operators.reports import (
    REPORT_COLUMNS,
    DISPLAY_DAYS_TYPE,
    build_responses_from_validated,
    with_report_columns,
)
from shelfcast.operators.requests import REQUEST_LABELS, judge_requests, parse_requests
from shelfcast.operators.selections import build_selection_reports
from shelfcast.settings import ForecastSettings
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.tables import Table
from shelfcast.stores.features import (
    SegmentFeatures,
    stored_timeline,
    timeline_properties,
)
from shelfcast.stores.models import ModelStore

_SORT_COLUMNS = [*SEGMENT_KEY, "level", "item_id", "dept_id"]
# Keep row groups small, since each request reads one.
_WRITE_OPTIONS = {"parquet.block.size": str(4 << 20)}
_RESPONSE_COLUMNS = ["status", "error", "start_date", "horizon", *REPORT_COLUMNS]


def publish_selections(
    features: FeatureSet, models: ModelSet, settings: ForecastSettings, base_dir: str
) -> DataFrame:
    """Overwrite the reports under ``<base_dir>/selections`` and return the stored table.

    The features and models used to build them are saved alongside. The reports are committed last and reference
    those versions, so all responses come from one consistent snapshot.
    """
    spark = features.series.sparkSession
    reports, features_version, release = run_concurrently(
        spark,
        lambda: build_selection_reports(features, models, settings),
        lambda: SegmentFeatures(spark, f"{base_dir}/selections").save(features),
        lambda: ModelStore(spark, f"{base_dir}/selections")
        .save(models, features)
        .release(),
    )
    sorted_df = reports.repartitionByRange(
        get_shuffle_partitions(reports), *_SORT_COLUMNS
    ).sortWithinPartitions(_SORT_COLUMNS)
    labels = {
        column: features.dictionary.first_labels(column) for column in REQUEST_LABELS
    }
    properties = {
        "features": features_version,
        "release": release,
        "settings": asdict(settings),
        "labels": labels,
    }
    return (
        _reports(spark, base_dir)
        .replace(sorted_df, **properties, **timeline_properties(features.timeline))
        .read()
    )


class RequestHandler:
    """Serves single requests from the latest snapshot published in ``base_dir``. Reusable across requests."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        """Load the latest snapshot. Raises an error if nothing has been published."""
        table = _reports(spark, base_dir)
        self._spark = spark
        self._folder = f"{base_dir}/selections"
        version = table.version()
        self._features = SegmentFeatures(spark, self._folder)
        self._reports = table.read(version=version)
        self._published = table.properties(version)
        self._timeline = stored_timeline(self._published)
        self._settings = ForecastSettings(**self._published["settings"])

    def answer(self, body: str | None) -> dict[str, Any]:
        """Return the response to a request's JSON ``body``: a ``status`` and either an ``error`` or the report.

        Labels are validated against the published selections. A request starting the day after the history ends is
        served directly from them. Other start dates are recomputed from the features of that store and category.
        """
        parsed_df = parse_requests(
            self._spark.range(1, numPartitions=1).select(
                F.lit(body).cast("string").alias("body")
            )
        )
        request = parsed_df.first()
        report = next(
            iter(self._reports.filter(_build_selection_filter(request)).collect()), None
        )
        validated_df = self._check(request, parsed_df.schema, report)
        if (
            report
            and request.start_date != report.start_date
            and validated_df.first().status == "ok"
        ):
            features = self._features.load(
                self._published["features"], request.store_id, request.cat_id
            )
            response = build_responses_from_validated(
                validated_df, features, self._models, self._settings
            )
        else:
            response = self._from_published(validated_df, report)
        return {
            name: value
            for name, value in response.select(_RESPONSE_COLUMNS)
            .first()
            .asDict()
            .items()
            if value is not None
        }

    def _check(self, request: Row, schema: StructType, report: Row | None) -> DataFrame:
        """Validate the request like ``check_requests``. The label codes only distinguish known from unknown."""

        def is_known(column: str) -> bool:
            matching_df = self._reports.filter(
                (F.col("level") == "item") & (F.col(column) == F.lit(request[column]))
            )
            return not matching_df.isEmpty()

        code_columns = code_column_names(*REQUEST_LABELS).items()
        code_exprs = (
            f"{0 if report or is_known(column) else UNKNOWN_CODE} AS {code}"
            for column, code in code_columns
        )
        metadata_df = self._spark.sql(
            "VALUES (0L, timestamp(NULL)) AS request(request_id, received_at)"
        )
        request_df = metadata_df.withColumn(
            "fields", collection_literal(request.asDict(), schema.simpleString())
        )
        matched_df = request_df.selectExpr(
            *metadata_df.columns,
            "fields.*",
            *code_exprs,
            f"{bool(report)} AS has_series",
        )
        return judge_requests(
            matched_df,
            metadata_df.columns,
            self._published["labels"],
            self._timeline,
            self._settings,
        )

    def _from_published(self, validated_df: DataFrame, report: Row | None) -> DataFrame:
        history, units = (
            (list(zip(report.history, report.predicted)), report.forecast)
            if report
            else ([], [])
        )
        indexed_history = enumerate(history, self._timeline.days - len(history) + 1)
        display_days = collection_literal(
            [
                {"d": d, "actual": actual, "fitted": fitted}
                for d, (actual, fitted) in indexed_history
            ],
            DISPLAY_DAYS_TYPE,
        )
        forecast = F.slice(collection_literal(units, "array<bigint>"), 1, "horizon")
        columns = {
            "shown": F.when(F.col("status") == "ok", display_days),
            "forecast": forecast,
        }
        return with_report_columns(validated_df.withColumns(columns), self._timeline)

    @cached_property
    def _models(self) -> ModelSet:
        models = ModelStore(self._spark, self._folder).load(
            self._published["release"], need_global=False
        )
        return models.only(GLOBAL_MEMBER, FIRST_MEMBER)


def _reports(spark: SparkSession, base_dir: str) -> Table:
    return Table(spark, f"{base_dir}/selections/reports", options=_WRITE_OPTIONS)


def _build_selection_filter(request: Row) -> Column:
    level = (
        "item"
        if request.item_id is not None
        else "dept" if request.dept_id is not None else "cat"
    )
    condition = F.col("level") == level
    for column in [
        *SEGMENT_KEY,
        *(name for name in ("dept_id", "item_id") if request[name] is not None),
    ]:
        condition &= F.col(column) == F.lit(request[column])
    return condition
