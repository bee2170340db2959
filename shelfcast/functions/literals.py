"""Helpers for collecting small datasets and embedding them in a query plan as literals."""

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """Encode a list or dict as a single literal, since ``lit`` would add a plan node for every element."""
    return F.from_json(F.lit(json.dumps(value, default=dt.date.isoformat)), sql_type)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit:,} {description}")
    return rows
