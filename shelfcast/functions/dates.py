"""Features and display labels derived from a date."""

# SQL expressions on the ``date`` column. Spark's ``weekday`` starts at Monday = 0, and ``weekofyear`` uses ISO weeks.
DATE_FEATURES = {
    "day": "dayofmonth(date)",
    "month": "month(date)",
    "year": "year(date)",
    "dayofweek": "weekday(date)",
    "weekofyear": "weekofyear(date)",
    "is_weekend": "int(weekday(date) >= 5)",
    "sin_dow": "sin(2 * pi() * weekday(date) / 7)",
    "cos_dow": "cos(2 * pi() * weekday(date) / 7)",
    "sin_month": "sin(2 * pi() * month(date) / 12)",
    "cos_month": "cos(2 * pi() * month(date) / 12)",
}


def date_features() -> list[str]:
    """Return aliased SQL expressions for the date parts and the cyclical day-of-week and month encodings."""
    return [f"{sql} AS {name}" for name, sql in DATE_FEATURES.items()]


def short_date_label(date: str) -> str:
    """Return SQL that formats a date as a chart label such as ``Jan 03``."""
    return f"date_format({date}, 'MMM dd')"


def long_date_label(date: str) -> str:
    """Return SQL that formats a date as a label such as ``Jan 03 (Sun)``."""
    return f"date_format({date}, 'MMM dd (EEE)')"
