"""Schemas of the input tables."""

import re
from collections.abc import Sequence

SERIES_LABELS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
SERIES_KEY = ["store_id", "item_id"]
SEGMENT_KEY = ["store_id", "cat_id"]
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")

REQUIRED_COLUMNS = {
    "sales_wide": dict.fromkeys(("id", *SERIES_LABELS), "string"),
    "day_calendar": {
        "date": "date",
        "wm_yr_wk": "bigint",
        "weekday": "string",
        "wday": "int",
        "month": "int",
        "year": "int",
        "d": "string",
        **dict.fromkeys(EVENT_COLUMNS, "string"),
    },
    "sell_prices": {
        "store_id": "string",
        "item_id": "string",
        "wm_yr_wk": "bigint",
        "sell_price": "double",
    },
    "sales_feed": {
        "report_id": "bigint",
        "reported_at": "timestamp_ntz",
        "store_id": "string",
        "item_id": "string",
        "date": "date",
        "sales": "int",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "saved_models": {
        "model_id": "bigint",
        "store_id": "string",
        "cat_id": "string",
        "member": "int",
        "base_score": "double",
        "features": "array<string>",
    },
    "model_nodes": {
        "model_id": "bigint",
        "tree": "int",
        "node": "int",
        "feature_index": "int",
        "threshold": "double",
        "left_node": "int",
        "right_node": "int",
        "leaf_value": "double",
    },
    "lineitem": {
        "l_suppkey": "bigint",
        "l_shipdate": "timestamp_ntz",
        "l_quantity": "double",
    },
}


def get_day_columns(columns: Sequence[str]) -> list[str]:
    """Return the day columns ``d_1``, ``d_2``, ... in day order. Raises if any are missing."""
    actual = {name for name in columns if re.fullmatch(r"d_[0-9]+", name)}
    expected = [f"d_{day}" for day in range(1, max(len(actual), 1) + 1)]
    missing = [name for name in expected if name not in actual]
    if missing:
        raise ValueError(
            f"day columns must run from d_1 without a gap, but {missing[0]} is missing"
        )
    return expected


def get_benefit_columns(columns: Sequence[str]) -> list[str]:
    """Return the calendar's SNAP benefit flag columns, one ``snap_<state>`` per state."""
    return [name for name in columns if name.startswith("snap_")]


def get_column_types(table_name: str, columns: Sequence[str]) -> dict[str, str]:
    """Return the declared types of a file's ``columns``, omitting undeclared columns."""
    required = REQUIRED_COLUMNS[table_name]
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{table_name} lacks the required columns {missing}")
    if table_name == "sales_wide":
        return required | dict.fromkeys(get_day_columns(columns), "int")
    if table_name == "day_calendar":
        return required | dict.fromkeys(get_benefit_columns(columns), "int")
    return required


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
