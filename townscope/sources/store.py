"""A directory of versioned Parquet tables with atomic writes.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses the
table. Each write therefore goes to a new directory, `<root>/<table>/version=<n>-<mode>`, and
becomes visible once its commit marker exists. An externally supplied `<root>/<table>.parquet`
provides the table's initial data. Files are never modified or deleted, so a DataFrame remains a
snapshot of the table at the time it was read. A single writer per table is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townscope.functions.columns import matches_any
from townscope.sources import folders
from townscope.sources.layout import write_files
from townscope.sources.local import create_local_df
from townscope.tables import STRING, Table

_COMMIT_MARKER = "_COMMITTED"
_REPLACE = "replace"
_APPEND = "append"
_PATCH = "patch"


def _parse_write_mode(version_path: str) -> str:
    return version_path.rpartition("-")[2]


def _as_table(table: Table | str) -> Table:
    return Table(table) if isinstance(table, str) else table


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast to the table's declared schema. Missing optional columns become null."""
    if not table.columns:
        return rows
    missing_optional = set(table.optional) - set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_optional else name} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def _restore_declared_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order, since partition discovery adds and reorders columns."""
    return rows.select(*table.columns) if table.columns else rows


def _get_partition_columns(table: Table) -> dict[str, Column]:
    """Return the partition columns. Strings are hashed, as they may be too long for a path."""
    return dict(
        (
            (f"{name}_hash", F.crc32(name))
            if table.columns[name] == STRING
            else (name, F.col(name))
        )
        for name in table.partition_by
    )


@dataclass(frozen=True)
class Store:
    """The tables stored under `root`. If `base` is set, its tables provide the initial data."""

    spark: SparkSession
    root: str
    base: Store | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Return an empty store in a scratch directory."""
        return cls(spark, folders.create_scratch_dir(spark, "store"))

    def writable_copy(self, root: str | None = None) -> Store:
        """Return a shallow clone that shares this store's files and writes changes under `root`."""
        return Store(
            self.spark,
            root or folders.create_scratch_dir(self.spark, "copy"),
            base=self,
        )

    def has(self, table: Table | str) -> bool:
        """Return whether the table has source files or committed versions, here or in `base`."""
        has_source = folders.exists(self.spark, self._delivery(table))
        return (
            has_source
            or bool(self.versions(table))
            or bool(self.base and self.base.has(table))
        )

    def delivered_schema(self, table: Table) -> StructType | None:
        """Return the schema of the table's externally supplied source files, if any.

        These are the only files that were not conformed to the declared schema on write.
        """
        if folders.exists(self.spark, self._delivery(table)):
            return self.spark.read.parquet(self._delivery(table)).schema
        return self.base.delivered_schema(table) if self.base else None

    def read(self, table: Table | str) -> DataFrame:
        """Return the current snapshot of a table."""
        table = _as_table(table)
        snapshot = self._current(table)
        if snapshot is None:
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        return snapshot

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist."""
        snapshot = self._current(table)
        return (
            create_local_df(self.spark, [], table.schema)
            if snapshot is None
            else snapshot
        )

    def replace(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._write(_as_table(table), rows, _REPLACE)

    def append(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return the written rows."""
        return self._write(_as_table(table), rows, _APPEND)

    def replace_where(
        self, table: Table, rows: DataFrame, where: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Replace the rows matching any equality filter in `where` and return the written rows.

        Existing files are not rewritten (merge-on-read): readers filter the older versions, using
        partition pruning where possible.
        """
        return self._write(table, rows, _PATCH, where)

    def compact(self, table: Table | str) -> None:
        """Compact a table that has had many small writes into a single version."""
        self.replace(table, self.read(table))

    def versions(self, table: Table | str) -> list[str]:
        """Return the table's active version directories, oldest first. Any others are obsolete."""
        markers = folders.glob_paths(
            self.spark, f"{self._folder(table)}/version=*/{_COMMIT_MARKER}"
        )
        committed = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        replace_indices = [
            i for i, path in enumerate(committed) if _parse_write_mode(path) == _REPLACE
        ]
        return committed[max(replace_indices, default=0) :]

    def _folder(self, table: Table | str) -> str:
        return f"{self.root}/{_as_table(table).name}"

    def _delivery(self, table: Table | str) -> str:
        return f"{self._folder(table)}.parquet"

    def _scan(
        self, table: Table, paths: Sequence[str], base_path: str | None = None
    ) -> DataFrame:
        if not table.columns:
            return self.spark.read.parquet(*paths)
        reader = self.spark.read.schema(table.schema)
        if base_path:
            reader = reader.option("basePath", base_path)
        return _restore_declared_columns(reader.parquet(*paths), table)

    def _initial(self, table: Table) -> DataFrame | None:
        if folders.exists(self.spark, self._delivery(table)):
            return self._scan(table, [self._delivery(table)])
        return self.base._current(table) if self.base else None

    def _current(self, table: Table) -> DataFrame | None:
        versions = self.versions(table)
        snapshot = (
            None
            if versions and _parse_write_mode(versions[0]) == _REPLACE
            else self._initial(table)
        )
        # Read consecutive appends in one scan. Each patch first filters out the rows it replaces.
        for patch_path, paths in groupby(
            versions, lambda path: _parse_write_mode(path) == _PATCH and path
        ):
            if patch_path and snapshot is not None:
                filters = json.loads(
                    folders.read_text(self.spark, f"{patch_path}/{_COMMIT_MARKER}")
                )
                snapshot = snapshot.where(~matches_any(filters))
            new_rows = self._scan(table, list(paths), self._folder(table))
            snapshot = new_rows if snapshot is None else snapshot.unionByName(new_rows)
        return snapshot

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        replace_filters: Sequence[Mapping] = (),
    ) -> DataFrame:
        table_dir = self._folder(table)
        all_versions = folders.glob_paths(self.spark, f"{table_dir}/version=*")
        last_version = (
            int(all_versions[-1].rpartition("=")[2].partition("-")[0])
            if all_versions
            else 0
        )
        version_path = f"{table_dir}/version={last_version + 1:09d}-{mode}"

        partition_columns = _get_partition_columns(table)
        rows = conform_to_schema(rows, table).withColumns(partition_columns)
        write_files(rows, table, list(partition_columns), version_path)
        written = _restore_declared_columns(
            self.spark.read.schema(rows.schema).parquet(version_path), table
        )
        is_noop = mode == _APPEND and self.has(table) and written.isEmpty()
        if not is_noop:
            marker_json = json.dumps(
                [dict(condition) for condition in replace_filters], default=str
            )
            folders.write_text(
                self.spark, f"{version_path}/{_COMMIT_MARKER}", marker_json
            )
        return written
