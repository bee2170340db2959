"""Strict parsing of a forecast request's JSON ``body``, since Spark's JSON readers are too lenient."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.kernels.json_fields import parse_top_level_fields

REQUEST_FIELDS = ("store", "cat", "dept", "item", "date", "horizon")


def with_parsed_body(requests_df: DataFrame) -> DataFrame:
    """Add the ``parsed`` and raw ``horizon_text`` columns that the other expressions in this module require.

    Spark's parser also rejects some valid JSON: duplicate keys, deep nesting, very long keys and numbers. Fields
    outside ``REQUEST_FIELDS`` must not affect the result, so the few rejected bodies are reparsed without them.
    """
    parsed_df = requests_df.withColumn("parsed", F.expr(_parse_json_strict("body")))
    rejected_body = F.when(F.col("parsed").isNull(), F.col("body"))
    stripped_df = parsed_df.withColumn(
        "stripped", F.arrow_udf(_drop_unknown_fields, "string")(rejected_body)
    )
    return stripped_df.selectExpr(
        *requests_df.columns,
        f"coalesce(parsed, {_parse_json_strict('stripped')}) AS parsed",
        f"from_json({_truncate_long_integers('coalesce(stripped, body)')}, 'horizon string').horizon AS horizon_text",
    )


def _truncate_long_integers(body: str) -> str:
    """Truncate integers to 900 digits, as Spark's parser rejects more than 1,000. They remain out of range."""
    return rf"regexp_replace({body}, r'([:,\[]\s*+-?[1-9][0-9]{{899}})[0-9]+', '$1')"


def _parse_json_strict(body: str) -> str:
    """Parse the body in an array with its hash as a sentinel, to reject trailing text that Spark would ignore."""
    wrapped = f"try_parse_json(concat('[', {_truncate_long_integers(body)}, ',\"', md5({body}), '\"]'))"
    return f"if(try_variant_get({wrapped}, '$[1]', 'string') = md5({body}), try_variant_get({wrapped}, '$[0]'), NULL)"


def _drop_unknown_fields(bodies: pa.Array) -> pa.Array:
    """Keep only ``REQUEST_FIELDS`` in each JSON object, with nested values emptied. Non-objects become null."""

    def filter_fields(body: str) -> str | None:
        fields = parse_top_level_fields(body)
        known_fields = (
            f"{name}:{value}"
            for name, value in fields or ()
            if json.loads(name) in REQUEST_FIELDS
        )
        return None if fields is None else "{" + ",".join(known_fields) + "}"

    return pa.array(
        [filter_fields(body) if body else None for body in bodies.to_pylist()],
        pa.string(),
    )


def _field_type(field: str) -> str:
    return f"coalesce(schema_of_variant(try_variant_get(parsed, '$.{field}')), 'VOID')"


def string_field(field: str) -> str:
    """Return SQL for a field's value, or null if it is not a JSON string."""
    return f"if({_field_type(field)} = 'STRING', try_variant_get(parsed, '$.{field}', 'string'), NULL)"


def is_optional_string(field: str) -> str:
    """Return a SQL predicate that checks whether a field is a string, null or absent."""
    return f"{_field_type(field)} IN ('STRING', 'VOID')"


def trimmed_string_field(field: str) -> str:
    """Return SQL for a string field trimmed of Unicode whitespace, or null if the result is empty."""
    return rf"nullif(regexp_replace({string_field(field)}, r'(?U)\A\s+|(?<!\s)\s++\z', ''), '')"


def date_field(field: str) -> str:
    """Return SQL that parses a string field as a ``yyyy-MM-dd`` date, or null if it is invalid."""
    date_str = rf"regexp_substr({string_field(field)}, r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z')"
    return f"try_cast({date_str} AS date)"


def horizon_field() -> str:
    """Return SQL for the horizon as a double, or null unless it is an integer or digit string (of any size)."""
    is_negative_str = f"{_field_type('horizon')} = 'STRING' AND horizon_text LIKE '-%'"
    return rf"if(horizon_text RLIKE r'\A-?[0-9]+\z' AND NOT ({is_negative_str}), double(horizon_text), NULL)"
