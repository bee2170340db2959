"""Dictionary encoding of labels as integer codes, shared by training and serving."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import collection_literal
from shelfcast.functions.timeline import Timeline
from shelfcast.sources.schemas import EVENT_COLUMNS
from shelfcast.sources.scratch import checkpoint, materialize

CALENDAR_LABEL_COLUMNS = ("weekday", *EVENT_COLUMNS)
UNKNOWN_CODE = -1

# Columns with at most this many labels are looked up in a map literal. These low-cardinality columns hold the
# hot keys (state, store, category), which would skew a shuffle join.
MAX_INLINE_LABELS = 256
# Maximum total number of labels to index in a single task.
MAX_SINGLE_TASK_LABELS = 20_000

# ``monotonically_increasing_id`` stores the row number within a partition in its low bits.
_ROW_BITS = 33


def unpivot_labels(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into one ``column_name`` and ``label`` row per non-null value."""
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, label)",
        *passthrough_cols,
    ).filter("label IS NOT NULL")


def calendar_labels(calendar: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the calendar labels for dates up to the end of the sales history."""
    return unpivot_labels(
        calendar.filter(f"date <= DATE'{timeline.last_date}'"), CALENDAR_LABEL_COLUMNS
    )


def code_column_names(*columns: str) -> dict[str, str]:
    """Map each label column to the name of its code column, e.g. ``store_id`` to ``store_code``."""
    return {column: column.removesuffix("_id") + "_code" for column in columns}


class Dictionary:
    """A lookup table of ``column_name``, ``label`` and ``code``, optionally with additional values per label."""

    def __init__(self, table: DataFrame, entries: Iterable[dict] | None = None) -> None:
        """Wrap a table with assigned codes. Pass its rows as ``entries`` if they are already collected."""
        self.table = table
        self._heads = None if entries is None else _heads(entries)

    @classmethod
    def number(cls, labels: DataFrame) -> "Dictionary":
        """Build a dictionary from distinct labels, coded by 0-based rank within each column in code point order."""
        labels = checkpoint(labels)
        if labels.count() > MAX_SINGLE_TASK_LABELS:
            return cls(_index_across_partitions(labels))
        code_expr = (
            "row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code"
        )
        indexed = labels.coalesce(1).selectExpr("*", code_expr).toArrow()
        return cls(
            labels.sparkSession.createDataFrame(indexed).coalesce(1),
            indexed.to_pylist(),
        )

    def first_labels(self, column: str) -> list[str]:
        """Return a column's labels in code order, limited to the first ``MAX_INLINE_LABELS + 1``."""
        return [entry["label"] for entry in self._head(column)]

    def code(self, column: str, label: str) -> int:
        """Return the code of an exactly matching label. Raise ``ValueError`` if the label is unknown."""
        row = self.table.filter(
            (F.col("column_name") == column) & (F.col("label") == label)
        ).first()
        if row is None:
            raise ValueError(
                f"unknown {column} {label!r}; known ones include {self.first_labels(column)[:5]}"
            )
        return row.code

    def look_up(
        self,
        df: DataFrame,
        value_col: str,
        output_names: Mapping[str, str],
        default: int | None = None,
    ) -> DataFrame:
        """Look up ``value_col`` for each label column in ``output_names`` and add it under the mapped name."""
        value_type = self.table.schema[value_col].dataType.simpleString()
        lookups, temp_cols = {}, []
        for column, name in output_names.items():
            if len(self._head(column)) <= MAX_INLINE_LABELS:
                lookup_map = collection_literal(
                    {entry["label"]: entry[value_col] for entry in self._head(column)},
                    f"map<string, {value_type}>",
                )
                lookups[name] = F.try_element_at(lookup_map, F.expr(column))
            else:
                join_key = f"{column}_label"
                result_col = f"{column}_value"
                lookup_df = self.table.filter(f"column_name = '{column}'").selectExpr(
                    f"label AS {join_key}", f"{value_col} AS {result_col}"
                )
                df = df.join(lookup_df, F.expr(f"{column} = {join_key}"), "left")
                lookups[name] = F.expr(result_col)
                temp_cols += [join_key, result_col]
        fallback = F.lit(default)
        return df.withColumns(
            {name: F.coalesce(column, fallback) for name, column in lookups.items()}
        ).drop(*temp_cols)

    def encode(self, df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
        """Add each label column's code under its name in ``output_names``. Null and unseen labels are encoded as -1."""
        return self.look_up(df, "code", output_names, UNKNOWN_CODE)

    def _head(self, column: str) -> list[dict]:
        if self._heads is None:
            self._heads = _heads(
                self.table.filter(f"code <= {MAX_INLINE_LABELS}").toArrow().to_pylist()
            )
        return self._heads[column]


def _heads(entries: Iterable[dict]) -> dict[str, list[dict]]:
    entries_by_column = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: entry["code"]):
        if entry["code"] <= MAX_INLINE_LABELS:
            entries_by_column[entry["column_name"]].append(entry)
    return entries_by_column


def _index_across_partitions(labels: DataFrame) -> DataFrame:
    """Assign codes to the sorted labels in parallel, offsetting each partition by the count of preceding labels."""
    sorted_labels = materialize(
        labels.sort("column_name", "label").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    partition_expr = f"int(shiftright(serial, {_ROW_BITS}))"
    partition_counts = Counter()
    column_counts = Counter()
    for partition_id, column, count in sorted(
        sorted_labels.groupBy(F.expr(partition_expr), "column_name").count().collect()
    ):
        partition_counts[partition_id] += count
        column_counts[column] += count
    partition_offsets = list(
        accumulate(
            (
                partition_counts[partition_id]
                for partition_id in range(max(partition_counts))
            ),
            initial=0,
        )
    )
    column_offsets = dict(
        zip(column_counts, accumulate(column_counts.values(), initial=0))
    )
    global_rank = F.get(
        collection_literal(partition_offsets, "array<bigint>"), F.expr(partition_expr)
    ) + F.expr(f"serial % {1 << _ROW_BITS}")
    code = global_rank - F.try_element_at(
        collection_literal(column_offsets, "map<string, bigint>"), "column_name"
    )
    return sorted_labels.select(*labels.columns, code.cast("int").alias("code"))
