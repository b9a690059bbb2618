"""The warehouse: Parquet tables that are updated by writing new folders, never by overwriting.

Overwriting Parquet in place loses the table if the job fails, or if it reads the data it replaces.
So a job first *stages* its rows in a new folder, ``<layer>/<table>/write=<id>/<day>``, and then
*publishes* them by adding one small file to ``_catalog`` that lists the active folders.
Several tables and a job's progress markers can be published atomically, which lets every job
restart without losing or duplicating rows. Concurrency control is optimistic: a change is rejected
if the rows it was computed from have been modified since they were read.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import lru_cache
from typing import Any, Literal
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, count_if, expr, lit

from ledgermill.errors import ConstraintViolated, WriteConflict
from ledgermill.functions import in_period
from ledgermill.periods import Period
from ledgermill.schemas import TableSpec
from ledgermill.sources.filesystem import Folder
from ledgermill.sources.scratch import empty_dataframe

CATALOG_FOLDER = "_catalog"
ALL_ROWS = "all"
FILE = "_file"
UNPARTITIONED = ""
_INCREMENT_PREFIX = "write=add-"
# Money is stored in eleven bytes, and Snappy leaves most of the padding uncompressed.
_COMPRESSION = "zstd"

Days = Collection[date]


@dataclass(frozen=True)
class Change:
    """Rows that are written but not yet visible, and the stored rows that they will replace.

    Besides whole day partitions, it can replace individual files, listed in ``drops``. ``changed_days`` narrows
    the change to the days whose rows actually differ; for a versioned table, the earliest such day is enough.
    ``read_at`` is the warehouse version that the rows were computed from, or None to skip conflict detection.
    """

    spec: TableSpec
    replaces: Days | Literal["all"]
    folders: Mapping[str, str] = field(default_factory=dict)
    metrics: Mapping[str, Any] = field(default_factory=dict)
    linked: str | None = None
    drops: Collection[str] = ()
    changed_days: Days | None = None
    read_at: int | None = None

    @property
    def days(self) -> list[date]:
        """The days that have rows in this change. Only valid for a partitioned table."""
        return sorted(map(date.fromisoformat, self.folders))


def on_days(day_column: Column, days: Days) -> Column:
    """Build a filter for ``days`` that Spark can use to prune partitions and row groups."""
    if isinstance(days, Period):
        return in_period(day_column, days)
    return day_column.isin([day.isoformat() for day in days])


def stage_external_data(spec: TableSpec, path: str) -> Change:
    """Link the Parquet data at ``path`` as a table's content. The data is never copied or modified."""
    return Change(spec, ALL_ROWS, linked=path)


def stage_empty_table(spec: TableSpec) -> Change:
    """Stage a change that creates an empty table or truncates an existing one."""
    return Change(spec, ALL_ROWS)


class Warehouse:
    """The tables under ``root``. Each read returns a snapshot that is unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._catalog = Folder(spark, f"{self.root}/{CATALOG_FOLDER}")
        self._version = 0
        self._lock = threading.RLock()
        # Catalog files are immutable, so the latest one can be cached.
        self._read_catalog = lru_cache(maxsize=1)(self._catalog.read)

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self._state()["tables"]

    def version(self) -> int:
        """Return the latest published catalog version."""
        with self._lock:
            self._version = self._catalog.last_number(_version_file, self._version)
            return self._version

    def read(
        self, spec: TableSpec, days: Days | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read a table. If ``days`` is given, only those partitions are listed and read.

        ``with_file`` returns the rows as stored, without aggregating increments, and adds each
        row's source file in the column :data:`FILE`.
        """
        return self._read(spec, self._entry(spec), days, with_file)

    def read_files(self, spec: TableSpec, files: Collection[str]) -> DataFrame:
        """Read only the given files of a table."""
        entry = self._entry(spec)
        folders = set(map(_parent_folder, files))
        entry["folders"] = {
            day: sorted(folders.intersection(paths))
            for day, paths in entry.get("folders", {}).items()
        }
        return (
            self._read(spec, entry, None, True)
            .where(F.col(FILE).isin(list(files)))
            .drop(FILE)
        )

    def read_after(self, change: Change) -> DataFrame:
        """Read the whole table as it will be once ``change`` is published."""
        return self._read(
            change.spec, _apply_change(self._entry(change.spec), change, 0), None, False
        )

    def read_staged(self, change: Change) -> DataFrame:
        """Read the rows that ``change`` wrote, whether or not it has been published."""
        return self._scan(change.spec, list(change.folders.values()))

    def days(self, spec: TableSpec) -> set[date]:
        """Return the day partitions that have been written to a table, including empty ones."""
        return {date.fromisoformat(day) for day in self._entry(spec).get("folders", {})}

    def changed_at(self, spec: TableSpec) -> Callable[[date], int]:
        """Return a function that maps a day to the version that last changed the table's data for it."""
        return _day_version_lookup(spec, self._entry(spec))

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{quote(spec.name, safe='').replace('%', '+')}"

    def folders(self, spec: TableSpec) -> list[str]:
        """Return the paths of the active folders under the table's location."""
        folders_by_day = self._entry(spec).get("folders", {})
        return [
            f"{self.location(spec)}/{folder}"
            for folders in folders_by_day.values()
            for folder in folders
        ]

    def dropped_files(self, spec: TableSpec) -> list[str]:
        """Return the paths of the replaced files inside the table's active folders."""
        return [
            f"{self.location(spec)}/{file}"
            for file in self._entry(spec).get("dropped", [])
            if _is_managed_file(file)
        ]

    def last_id(self, spec: TableSpec, linked_too: bool = True) -> int:
        """Return the highest generated id in a table, or 0 if it is empty. Only linked data requires a scan."""
        entry = self._entry(spec)
        ids = [entry.get("last_id")]
        if entry.get("linked") and linked_too:
            ids.append(
                self._scan_linked(spec, entry).agg(F.max(spec.serial)).first()[0]
            )
        return _max_id(ids) or 0

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job published together with its rows."""
        return self._state()["marks"].get(name, default)

    def stage(
        self,
        spec: TableSpec,
        rows: DataFrame,
        replaces: Days | Literal["all"] = (),
        *,
        read_at: int | None = None,
        increments: bool = False,
        rebalance: bool = True,
        **metrics: Column,
    ) -> Change:
        """Write ``rows`` to a new folder, to replace some days, replace all rows or (by default) append.

        With ``increments``, the rows are aggregated by key with the stored rows on every read. Rebalancing
        produces few files per day while still splitting a very large day across tasks. ``metrics`` are aggregates
        over ``rows``, observed during the write, and may use columns that the table doesn't store. The
        ``rows`` metric is always included. A null in a required column raises :class:`ConstraintViolated`.
        """
        read_at = self.version() if read_at is None and replaces else read_at
        metrics |= {
            "rows": count(lit(1)),
            "null_rows": count_if(lacks_required_value(spec)),
        }
        if spec.serial:
            metrics["last_id"] = F.max(spec.serial)
        folder = f"{_INCREMENT_PREFIX if increments else 'write='}{uuid.uuid4()}"
        path = f"{self.location(spec)}/{folder}"
        partition_columns = [spec.day_column] if spec.day_column else []
        observation = Observation()
        rows = rows.hint("rebalance", *partition_columns) if rebalance else rows
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        output_df = observed_df.selectExpr(*_quoted_columns(spec)).to(spec.schema)
        output_df.write.partitionBy(partition_columns).parquet(
            path, compression=_COMPRESSION
        )
        stats = observation.get
        if stats["null_rows"]:
            raise ConstraintViolated(spec.name, stats["null_rows"])
        if not spec.day_column:
            return Change(
                spec,
                replaces,
                {UNPARTITIONED: folder} if stats["rows"] else {},
                stats,
                read_at=read_at,
            )
        folders = {
            name.split("=")[1]: f"{folder}/{name}"
            for name in Folder(self.spark, path).names()
            if "=" in name
        }
        if replaces and replaces != ALL_ROWS:
            unexpected_days = sorted(
                day for day in folders if date.fromisoformat(day) not in replaces
            )
            if unexpected_days:
                raise ValueError(
                    f"rows for {spec.name} lie outside the days they replace, first on {unexpected_days[0]}"
                )
        return Change(spec, replaces, folders, stats, read_at=read_at)

    def publish(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Commit ``changes`` and ``marks`` atomically."""
        with self._lock:
            state = self._state()
            for change in changes:
                if _has_write_conflict(
                    state["tables"].get(change.spec.name, {}), change
                ):
                    raise WriteConflict(
                        f"{change.spec.name} was changed by another job in the meantime"
                    )
            for change in changes:
                entry = state["tables"].get(change.spec.name, {})
                state["tables"][change.spec.name] = _apply_change(
                    entry, change, self._version + 1
                )
            state["marks"].update(marks or {})
            self._catalog.create(
                _version_file(self._version + 1), json.dumps(state).encode()
            )

    def reset(self) -> None:
        """Truncate every table and clear all progress markers. The data files are not deleted."""
        with self._lock:
            state = {
                "tables": {name: {} for name in self._state()["tables"]},
                "marks": {},
            }
            self._catalog.create(
                _version_file(self._version + 1), json.dumps(state).encode()
            )

    def _state(self) -> dict:
        version = self.version()
        return (
            json.loads(self._read_catalog(_version_file(version)))
            if version
            else {"tables": {}, "marks": {}}
        )

    def _entry(self, spec: TableSpec) -> dict:
        return self._state()["tables"].get(spec.name, {})

    def _read(
        self, spec: TableSpec, entry: dict, days: Days | None, with_file: bool
    ) -> DataFrame:
        plain_folders = []
        folders_to_merge = []
        dropped_files = entry.get("dropped", [])
        for day, folders in entry.get("folders", {}).items():
            if days is None or date.fromisoformat(day) in days:
                has_increments = any(
                    folder.startswith(_INCREMENT_PREFIX) for folder in folders
                )
                (
                    folders_to_merge
                    if has_increments and not with_file
                    else plain_folders
                ).extend(folders)
        df = self._scan(spec, plain_folders, dropped_files, with_file)
        if folders_to_merge:
            df = df.unionByName(
                _aggregate_by_key(
                    spec, self._scan(spec, folders_to_merge, dropped_files)
                )
            )
        if not entry.get("linked"):
            return df
        linked_df = self._scan_linked(spec, entry, with_file)
        return df.unionByName(
            linked_df
            if days is None
            else linked_df.where(on_days(F.col(spec.day_column), days))
        )

    def _scan(
        self,
        spec: TableSpec,
        folders: list[str],
        dropped_files: Collection[str] = (),
        with_file: bool = False,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(
                self.spark,
                spec.schema.add(FILE, "string") if with_file else spec.schema,
            )
        location = self.location(spec)
        reader = self.spark.read.schema(spec.schema).options(
            basePath=location, recursiveFileLookup=not spec.day_column
        )
        df = reader.parquet(*(f"{location}/{folder}" for folder in folders))
        file_expr = f"substring_index(_metadata.file_path, '/', {-3 if spec.day_column else -2})"
        return _exclude_dropped_files(
            spec,
            df,
            file_expr,
            list(filter(_is_managed_file, dropped_files)),
            with_file,
        )

    def _scan_linked(
        self, spec: TableSpec, entry: dict, with_file: bool = False
    ) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(entry["linked"])
        dropped_files = [
            file for file in entry.get("dropped", []) if not _is_managed_file(file)
        ]
        df = _exclude_dropped_files(
            spec, df, "_metadata.file_path", dropped_files, with_file
        )
        replaced_days = entry.get("unlinked_days")
        return (
            df.where(~F.col(spec.day_column).isin(replaced_days))
            if replaced_days
            else df
        )


def lacks_required_value(spec: TableSpec) -> Column:
    return expr(
        " OR ".join(
            [
                "false",
                *(
                    f"{column.name} IS NULL"
                    for column in spec.fields
                    if column.required
                ),
            ]
        )
    )


def _quoted_columns(spec: TableSpec) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in spec.columns]


def _exclude_dropped_files(
    spec: TableSpec,
    rows: DataFrame,
    file: str,
    dropped_files: list[str],
    with_file: bool,
) -> DataFrame:
    """Filter out dropped files. Spark pushes the path filter down to its file list, so they are never opened."""
    rows = rows.where(~expr(file).isin(dropped_files)) if dropped_files else rows
    return rows.selectExpr(
        *_quoted_columns(spec), *([f"{file} AS {FILE}"] if with_file else [])
    )


def _aggregate_by_key(spec: TableSpec, rows: DataFrame) -> DataFrame:
    aggregates = (
        call_function(col.fold, col.name).cast(col.type).alias(col.name)
        for col in spec.value_fields
    )
    return rows.groupBy(*spec.key).agg(*aggregates)


def _is_managed_file(file: str) -> bool:
    """Return whether a file is managed (path relative to the table's location) rather than linked (full path)."""
    return file.startswith("write=")


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _max_id(ids: Iterable[int | None]) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def _day_version_lookup(spec: TableSpec, entry: dict) -> Callable[[date], int]:
    day_versions = {
        date.fromisoformat(day): version
        for day, version in entry.get("changed_at", {}).items()
    }
    replaced_at = entry.get("replaced_at", 0)
    if spec.versioning:
        return lambda day: max(
            (version for start, version in day_versions.items() if start <= day),
            default=replaced_at,
        )
    return lambda day: day_versions.get(day, replaced_at)


def _has_write_conflict(entry: dict, change: Change) -> bool:
    """Check for writes since ``change.read_at``. Replacing disjoint days is safe; other writes may conflict."""
    if change.read_at is None:
        return False
    if change.replaces and change.replaces != ALL_ROWS:
        return (
            max(
                map(
                    _day_version_lookup(change.spec, entry),
                    [*change.replaces, *change.days],
                )
            )
            > change.read_at
        )
    return entry.get("written_at", 0) > change.read_at


def _apply_change(entry: dict, change: Change, version: int) -> dict:
    """Return a table's catalog entry with ``change`` applied."""
    replaced_days = (
        []
        if change.replaces == ALL_ROWS
        else [day.isoformat() for day in change.replaces]
    )
    if change.changed_days is not None:
        changed_days = [day.isoformat() for day in change.changed_days]
    elif change.replaces == ALL_ROWS:
        entry, changed_days = {"replaced_at": version}, []
    else:
        changed_days = [
            day or date.min.isoformat() for day in (*replaced_days, *change.folders)
        ]
    if change.replaces == ALL_ROWS:
        entry = entry | {"linked": change.linked, "folders": {}, "dropped": []}

    folders = entry.get("folders", {}) | {day: [] for day in replaced_days}
    for day, folder in change.folders.items():
        folders[day] = [*folders.get(day, []), folder]
    active_folders = {folder for paths in folders.values() for folder in paths}
    dropped_files = (*entry.get("dropped", []), *change.drops)
    return entry | {
        "folders": folders,
        "dropped": [
            file
            for file in dropped_files
            if not _is_managed_file(file) or _parent_folder(file) in active_folders
        ],
        "unlinked_days": (
            sorted({*entry.get("unlinked_days", []), *replaced_days})
            if entry.get("linked")
            else []
        ),
        "changed_at": entry.get("changed_at", {})
        | dict.fromkeys(changed_days, version),
        "written_at": (
            version
            if change.replaces or change.folders or change.drops
            else entry.get("written_at", 0)
        ),
        "last_id": _max_id([entry.get("last_id"), change.metrics.get("last_id")]),
    }
