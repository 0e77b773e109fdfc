"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Overwriting Parquet in place deletes the old rows before the new ones are committed. Here every
write goes to a new directory and is committed by a numbered manifest that lists the table's
current parts::

    fact_sales/_data/write=w1f0c.../month_key=202301/part-*.parquet
    fact_sales/_versions/1.json

Nothing is overwritten or deleted, so a job may read the table that it replaces. The underscore
prefix hides the files from a plain Parquet read, which would mix rows from different versions.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.sources.literals import create_empty_df
from martwright.sources.locations import Location

FILE_COLUMN = "_file"


def _parse_partition_value(part: str) -> str:
    return part.rpartition("=")[2].partition("/")[0]


class StoredTable:
    """A versioned table at ``path``. Partition values must be non-null numbers, dates or slugs.

    ``partition_by`` is persisted in the manifest. Extra keyword arguments to the write methods are
    committed atomically with the rows as metadata, and exposed as ``notes``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.data = f"{self.path}/_data"

    def exists(self) -> bool:
        return self._version_file(1).exists()

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value written for each key."""
        return self._current()["notes"]

    @property
    def parts(self) -> list[str]:
        """The directories and files under ``data`` that make up the current version."""
        return self._current()["parts"]

    def read(
        self,
        partitions: Iterable | None = None,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``.

        If the table does not exist and ``if_missing`` provides a schema, return an empty DataFrame.
        """
        manifest = self._current()
        if not manifest["version"] and if_missing is not None:
            return create_empty_df(self.spark, if_missing)
        parts = manifest["parts"]
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            parts = [
                part
                for part in parts
                if _parse_partition_value(part) in partition_values
            ]
        return self._load(manifest, parts)

    def read_with_files(self) -> DataFrame:
        """Read all rows with a ``_file`` column for use in ``read_files`` and ``replace_files``."""
        path = F.col("_metadata.file_path") if self.parts else F.lit("")
        path_suffix = F.substring_index(path, "/write=", -1)
        return self.read().withColumn(
            FILE_COLUMN, F.concat(F.lit("write="), path_suffix)
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given files or parts, specified as paths relative to ``data``."""
        return self._load(self._current(), files)

    def write(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Replace the entire table with ``rows``."""
        return self._publish(rows, self._current(), [], notes)

    def append(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Append ``rows`` with schema evolution: new columns are null in existing rows."""
        return self.replace([], rows, **notes)

    def replace(
        self, partitions: Iterable, rows: DataFrame, **notes: Any
    ) -> StoredTable:
        """Replace the given partitions with ``rows``. Any that get no new rows become empty."""
        manifest = self._current()
        replaced = {str(value) for value in partitions}
        retained_parts = [
            part
            for part in manifest["parts"]
            if _parse_partition_value(part) not in replaced
        ]
        return self._publish(rows, manifest, retained_parts, notes)

    def replace_files(
        self, files: Sequence[str], rows: DataFrame, **notes: Any
    ) -> StoredTable:
        """Replace individual files or parts with ``rows`` to limit write amplification."""
        manifest = self._current()
        parts = set(manifest["parts"])
        for directory in parts & {file.rpartition("/")[0] for file in files}:
            parts.remove(directory)
            parts.update(self._children(directory))
        return self._publish(rows, manifest, sorted(parts - set(files)), notes)

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version}.json")

    def _children(self, directory: str) -> list[str]:
        names = Location(self.spark, f"{self.data}/{directory}").names()
        return [
            f"{directory}/{name}" for name in names if not name.startswith(("_", "."))
        ]

    def _current(self) -> dict[str, Any]:
        if version := self.version:
            return json.loads(self._version_file(version).read())
        return {"version": 0, "partition_by": None, "parts": [], "notes": {}}

    def _load(self, manifest: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data)
        return reader.parquet(*(f"{self.data}/{part}" for part in parts)).select(
            schema.names
        )

    def _publish(
        self, rows: DataFrame, manifest: dict, retained_parts: list[str], notes: dict
    ) -> StoredTable:
        write_dir = f"write=w{uuid4().hex}"
        partition_by = self.partition_by or manifest["partition_by"]
        if retained_parts and partition_by != manifest["partition_by"]:
            raise ValueError(
                f"only a write of all rows can change the layout of {self.path}"
            )
        if (
            retained_parts
            and rows.schema.toNullable().jsonValue() != manifest["schema"]
        ):
            rows = self._load(manifest, []).unionByName(rows, allowMissingColumns=True)
        rows.write.parquet(f"{self.data}/{write_dir}", partitionBy=partition_by)
        new_manifest = {
            "version": manifest["version"] + 1,
            "schema": rows.schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "parts": retained_parts
            + (self._children(write_dir) if partition_by else [write_dir]),
            "notes": manifest["notes"] | notes,
        }
        self._version_file(new_manifest["version"]).create(
            json.dumps(new_manifest).encode()
        )
        return self


def collect_source_files(rows: DataFrame) -> list[str]:
    """Collect the distinct source files of rows read with ``read_with_files``."""
    return [file for (file,) in rows.select(FILE_COLUMN).distinct().collect()]


def store(rows: DataFrame, path: str, **notes: Any) -> DataFrame:
    """Write ``rows`` as the table at ``path`` and read them back."""
    return StoredTable(rows.sparkSession, path).write(rows, **notes).read()


def store_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write ``tables`` to ``output_dir`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(store, df, f"{output_dir}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def laid_out(rows: DataFrame, partition_by: str, *sort_by: str) -> DataFrame:
    """Rebalance and sort for a partitioned write, avoiding small files and skewed tasks."""
    return rows.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )
