"""Versioned output tables with atomic commits.

Spark writes each change to a new directory under ``data/``. A numbered commit file under ``commits/`` then lists
the directories that make up the table. Readers use the latest commit, so an interrupted write is never visible
and a job can read the table it is overwriting. Each table supports a single writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import files

# Maximum directories per partition before compaction, so frequent small appends do not slow down reads.
MAX_FOLDERS = 64

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """A versioned table whose properties are committed atomically with its rows.

    Attributes:
        partition_by: SQL expression whose string values name the partitions. Each can be read or overwritten alone.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist."""
        # Versions are consecutive and a stream creates thousands, so use exponential search instead of listing them.
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )

    def properties(self, version: int | None = None) -> dict[str, Any]:
        """Return the table properties at ``version`` (default: latest)."""
        return self._state(version or self.version())["properties"]

    def has(self, **properties: Any) -> bool:
        """Return whether the table exists and was written with the given properties."""
        stored = self.properties()
        return all(
            name in stored and stored[name] == _json_round_trip(value)
            for name, value in properties.items()
        )

    def folders(self) -> list[str]:
        """Return the data directories of the latest version, for external readers."""
        return self._paths(self._state(self.version())["folders"].values())

    def stale_folders(self) -> list[str]:
        """Return directories left by old versions and interrupted writes. Deleting them is left to a retention job."""
        active_paths = self.folders()
        all_paths = (
            f"{self.path}/data/{name}"
            for name in files.list_dir(self.spark, f"{self.path}/data")
        )
        return [
            path
            for path in all_paths
            if not any(active.startswith(path) for active in active_paths)
        ]

    def partitions(self, version: int | None = None) -> list[str]:
        """Return the sorted names of the non-empty partitions at ``version`` (default: latest)."""
        return sorted(self._state(version or self.version())["folders"])

    def changed_since(self, version: int) -> list[str]:
        """Return the sorted names of the partitions written after ``version``."""
        previous = self._state(version)["folders"]
        current = self._state(self.version())["folders"]
        return sorted(
            partition
            for partition in current
            if current[partition] != previous.get(partition)
        )

    def read(
        self, partitions: Iterable[object] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at ``version`` (default: latest)."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"no complete table is stored at {self.path}")
        state = self._state(version)
        selected = (
            state["folders"]
            if partitions is None
            else sorted({str(name) for name in partitions})
        )
        return self._load(
            self._paths(state["folders"].get(name, []) for name in selected), state
        )

    def replace(self, df: DataFrame, **properties: Any) -> "Table":
        """Overwrite the whole table with ``df``."""
        return self.stage(df)(**properties)

    def stage(self, df: DataFrame) -> Callable[..., "Table"]:
        """Write ``df`` without committing, and return a function that commits it with the given properties."""
        version, folders = self.version(), self._write(df)
        return lambda **properties: self._commit(version, df, folders, properties)

    def replace_partitions(self, df: DataFrame, **properties: Any) -> "Table":
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        version = self.version()
        state = self._state(version)
        return self._commit(
            version,
            df,
            state["folders"] | self._write(df),
            state["properties"] | properties,
        )

    def adopt(
        self,
        schema_df: DataFrame,
        write: Callable[[str], Iterable[tuple[str, str]]],
        keep_others: bool,
        **properties: Any,
    ) -> "Table":
        """Commit files created by ``write``, like ``replace_partitions`` if ``keep_others``, else like ``replace``.

        Args:
            schema_df: DataFrame with the same schema as the files.
            write: Writes files to a new directory and returns ``(partition name, subdirectory)`` pairs.
        """
        version = self.version()
        folder = f"data/{uuid.uuid4().hex}"
        new_folders = {}
        state = self._state(version if keep_others else 0)
        for name, subfolder in sorted(write(f"{self.path}/{folder}")):
            new_folders.setdefault(name, []).append(f"{folder}/{subfolder}")
        return self._commit(
            version,
            schema_df,
            state["folders"] | new_folders,
            state["properties"] | properties,
        )

    def append(self, df: DataFrame, **properties: Any) -> "Table":
        """Append ``df``, compacting the small directories of any partition that has reached ``MAX_FOLDERS``."""
        version = self.version()
        state = self._state(version)
        to_compact = [
            folder
            for folders in state["folders"].values()
            for folder in self._to_merge(folders)
        ]
        retained = {
            name: [d for d in dirs if d not in to_compact]
            for name, dirs in state["folders"].items()
        }
        if to_compact:
            df = df.unionByName(self._load(self._paths([to_compact]), state))
        updated = {
            name: retained.get(name, []) + new_folders
            for name, new_folders in self._write(df).items()
        }
        return self._commit(
            version, df, retained | updated, state["properties"] | properties
        )

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` does not yet exist in the partitions that ``df`` maps to."""
        if not self.version():
            return df
        existing_df = self.read(self._partitions_of(df) if self.partition_by else None)
        return df.join(existing_df, key, "left_anti").select(df.columns)

    def append_new(self, df: DataFrame, key: str) -> "Table":
        """Idempotently append the rows of ``df`` whose ``key`` is not already stored."""
        return self.append(self.unseen(df, key))

    def _load(self, paths: list[str], state: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _to_merge(self, folders: list[str]) -> list[str]:
        """Select a partition's directories to compact: only the smaller half, so large ones are rarely rewritten."""
        if len(folders) < MAX_FOLDERS:
            return []
        by_size = sorted(
            folders, key=lambda folder: files.size(self.spark, f"{self.path}/{folder}")
        )
        return by_size[: len(folders) // 2 + 1]

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            row[0]
            for row in df.selectExpr(f"string({self.partition_by})")
            .distinct()
            .collect()
        ]

    def _paths(self, partition_folders: Iterable[list[str]]) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for folders in partition_folders
            for folder in folders
        ]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = f"data/{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        if not self.partition_by:
            df.write.save(output_path, self.file_format, **self.options)
            return {"": [folder]}
        output_df = df.selectExpr("*", f"{self.partition_by} AS {_PARTITION_COLUMN}")
        output_df.write.save(
            output_path, self.file_format, partitionBy=_PARTITION_COLUMN, **self.options
        )
        names = [
            name
            for name in files.list_dir(self.spark, output_path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {unquote(name.partition("=")[2]): [f"{folder}/{name}"] for name in names}

    def _state(self, version: int) -> dict[str, Any]:
        if not version:
            return {"folders": {}, "properties": {}}
        return json.loads(files.read_text(self.spark, self._commit_file(version)))

    def _commit(
        self, base_version: int, df: DataFrame, folders: dict, properties: dict
    ) -> "Table":
        state = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "properties": properties,
        }
        files.publish_text(
            self.spark, self._commit_file(base_version + 1), json.dumps(state)
        )
        return self

    def _is_unused(self, version: int) -> bool:
        return not files.exists(self.spark, self._commit_file(version))

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _json_round_trip(value: Any) -> Any:
    return json.loads(json.dumps(value))
