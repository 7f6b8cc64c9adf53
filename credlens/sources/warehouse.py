"""A directory of Parquet tables with atomic multi-table transactions.

An import writes seven tables and must not double-count a file after a crash. Each write therefore
goes to a new directory, called a *load*, and is visible only once a commit file references it::

    <root>/tables/<table>/load=<id>/part-*.parquet
    <root>/commits/<version>.json

A job that fails before committing leaves unreferenced loads. Files are never overwritten or
deleted; ``Warehouse.unused_folders`` lists the paths that a retention job can clean up.
"""

import json
import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from threading import Lock
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import skew_aware_join
from credlens.execution.sizing import estimate_size_bytes
from credlens.execution.tasks import run_concurrently
from credlens.schemas import SCHEMAS
from credlens.sources.catalog_views import (
    catalog_view_source,
    define_catalog_view,
    qualify_view_name,
)
from credlens.sources.session_views import create_or_replace_view, get_view_source
from credlens.sources.storage import Location

# Once a table has more loads than this, ``Transaction.compact`` merges the smaller half.
MAX_LOADS = 32

# Deleting a row rewrites its file, so this limit bounds the cost of a single delete.
MAX_FILE_ROWS = 2**23

_MANAGED_TABLES_PREFIX = "tables/"
_SHARED_VIEWS = "shared_views"
_STALE_VIEWS_MESSAGE = (
    "another session has changed the warehouse; publish its views again"
)
_commit_lock = Lock()


class MissingTableError(LookupError):
    """The requested table does not exist in the warehouse."""


class ConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed; retry the job."""


@dataclass
class Manifest:
    """The contents of a commit file.

    ``marks`` stores job progress markers, so they are committed atomically with the table data.
    """

    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    loads: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A consistent view of the tables as of one commit, isolated from later commits."""

    def __init__(self, root: Location, manifest: Manifest) -> None:
        self.spark = root.spark
        self._root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def marks(self) -> dict[str, Any]:
        return self._manifest.marks

    def __contains__(self, name: str) -> bool:
        return name in self._manifest.schemas

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_loads(name, self.loads(name))

    def table_names(self) -> list[str]:
        return sorted(self._manifest.schemas)

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise MissingTableError(f"no table {name!r} in {self._root.uri}")
        return StructType.fromJson(self._manifest.schemas[name])

    def loads(self, name: str) -> list[str]:
        return list(self._manifest.loads.get(name, ()))

    def folder_of(self, load: str) -> str:
        """Return a load's URI. Managed loads are relative to the root; attached ones are absolute."""
        return (
            f"{self._root.uri}/{load}"
            if load.startswith(_MANAGED_TABLES_PREFIX)
            else load
        )

    def read_loads(self, name: str, loads: Iterable[str]) -> DataFrame:
        paths = [self.folder_of(load) for load in loads]
        if not paths:
            return create_literal_df(self.spark, [], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def rows_since(self, name: str, processed_loads: Iterable[str]) -> DataFrame:
        """Read the table incrementally, skipping loads that were already processed."""
        return self.read_loads(
            name, sorted(set(self.loads(name)) - set(processed_loads))
        )


class Transaction(Snapshot):
    """A set of writes published atomically on ``commit``, with read-your-writes semantics."""

    def __init__(self, warehouse: "Warehouse", base: Manifest) -> None:
        super().__init__(warehouse.root, Manifest(**asdict(base)))
        self._warehouse = warehouse
        self._base = base

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self._manifest.schemas[name] = schema.toNullable().jsonValue()
        self._manifest.loads[name] = []

    def attach(self, name: str, path: str | os.PathLike) -> None:
        """Register existing Parquet data as a table declared in ``SCHEMAS``, without copying it."""
        location = Location(self.spark, path)
        if not location.exists():
            raise FileNotFoundError(location.uri)
        self.create(name, SCHEMAS[name])
        self._manifest.loads[name].append(location.uri)

    def append(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append rows to each table, creating it if needed. Return the rows as written."""
        for name, df in tables.items():
            if name not in self:
                self.create(name, df.schema)
        return run_concurrently(
            self.spark, lambda name: self._write_load(name, tables[name]), tables
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite each table with the given rows. Return the rows as written."""
        for name, df in tables.items():
            self.create(name, df.schema)
        return self.append(tables)

    def remove_rows(self, name: str, keys_df: DataFrame, key: str) -> None:
        """Delete the rows with the given keys, rewriting only the files that contain them.

        The scan is filtered to the min/max key range, so Parquet can skip the rest of the table.
        """
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        if not self.loads(name) or min_key is None:
            return
        id_columns = dict.fromkeys([self.schema(name).names[0], key])
        in_range_df = self[name].filter(col(key).between(min_key, max_key))
        matched_df = skew_aware_join(
            in_range_df.select(*id_columns, "_metadata.file_path"), keys_df, key, "semi"
        )
        affected_files = {
            _uri_to_path(file)
            for (file,) in matched_df.select("file_path").distinct().collect()
        }

        unchanged, to_rewrite = [], []
        for load in self.loads(name):
            for part, is_affected in self._parts_of(name, load, affected_files).items():
                (to_rewrite if is_affected else unchanged).append(part)
        if to_rewrite:
            self._manifest.loads[name] = unchanged
            self._write_load(
                name,
                skew_aware_join(
                    self.read_loads(name, to_rewrite), keys_df, key, "anti"
                ),
            )

    def compact(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table that exceeds ``MAX_LOADS``, applying ``merge_fn`` to the rewritten rows.

        Only small loads are merged, so a row is rewritten a logarithmic number of times. Individual
        files left over from a load that was split by a delete are not compacted.
        """
        loads = [load for load in self.loads(name) if not load.endswith(".parquet")]
        if len(loads) > MAX_LOADS:
            loads.sort(
                key=lambda load: estimate_size_bytes(self.read_loads(name, [load]))
            )
            small_loads = loads[: len(loads) // 2 + 1]
            df = self.read_loads(name, small_loads)
            self._manifest.loads[name] = [
                load for load in self.loads(name) if load not in small_loads
            ]
            self._write_load(name, merge_fn(df) if merge_fn else df.hint("rebalance"))

    def commit(self) -> None:
        """Publish all pending writes. No commit is created if nothing changed."""
        if self._manifest != self._base:
            self._warehouse.publish(self._base, self._manifest)

    def _parts_of(
        self, name: str, load: str, affected_files: set[str]
    ) -> dict[str, bool]:
        """Map the load, or each of its files if partly affected, to whether it needs a rewrite."""
        load_dir = Location(self.spark, self.folder_of(load)).path
        if not any(f"{file}/".startswith(f"{load_dir}/") for file in affected_files):
            return {load: False}
        files = [
            _uri_to_path(file) for file in self.read_loads(name, [load]).inputFiles()
        ]
        # Rewrite a partitioned load in full: its partition columns are not stored in the files.
        if any(file.rpartition("/")[0] != load_dir for file in files):
            return {load: True}
        return {
            load + file.removeprefix(load_dir): file in affected_files for file in files
        }

    def _write_load(self, name: str, rows: DataFrame) -> DataFrame:
        load = f"{_MANAGED_TABLES_PREFIX}{name}/load=v{self.version + 1}-{uuid4().hex[:12]}"
        schema = self.schema(name)
        writer = rows.select(*schema.names).to(schema).write
        writer.option("maxRecordsPerFile", MAX_FILE_ROWS).parquet(self.folder_of(load))
        self._manifest.loads[name].append(load)
        return self.read_loads(name, [load])


class Warehouse:
    """The tables under one root directory. Reads by table name always use the latest commit."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._known_version = 0

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def table_names(self) -> list[str]:
        return self.snapshot().table_names()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self.root, self._latest_manifest())

    def begin(self) -> Transaction:
        return Transaction(self, self._latest_manifest())

    def attach(self, paths: Mapping[str, str | os.PathLike]) -> None:
        """Register existing Parquet data as external tables, without copying or modifying it.

        The files of an attached base table must not change, as a refresh would not detect it.
        """
        txn = self.begin()
        for name, path in paths.items():
            txn.attach(name, path)
        txn.commit()

    def publish(self, base: Manifest, updated: Manifest) -> None:
        """Commit the diff between two manifests on top of any non-conflicting concurrent commits."""
        with _commit_lock:
            latest = self._latest_manifest()
            for section in ("schemas", "loads", "marks"):
                base_entries, merged_entries = getattr(base, section), getattr(
                    latest, section
                )
                for name, value in getattr(updated, section).items():
                    if value == base_entries.get(name):
                        continue
                    if merged_entries.get(name) != base_entries.get(name):
                        raise ConflictError(f"{name!r} was changed by another job")
                    merged_entries[name] = value
            latest.version += 1
            temp_file = self.root / f"commits/_draft-{uuid4().hex}"
            self._commit_file(latest.version).publish_text(
                json.dumps(asdict(latest)), temp_file
            )
            self._renew_views(Snapshot(self.root, latest))
            self._renew_shared_views(Snapshot(self.root, latest))

    def publish_views(self, names: Iterable[str]) -> None:
        """Register the current version of each table as a temporary view in this session.

        A view references only active files and is refreshed by every commit in this session. After
        a commit from another session it raises an error until it is published again, so it never
        returns stale rows.
        """
        with _commit_lock:
            self._renew_views(self.snapshot(), names)

    def share_views(self, names: Iterable[str], database: str) -> None:
        """Register tables as views in an existing database, for all sessions sharing the catalog.

        A commit from any of those sessions refreshes the views. After any other commit they raise
        an error until they are shared again. Dropped or redefined views are not refreshed.
        """
        views = {qualify_view_name(database, name) for name in names}
        txn = self.begin()
        txn.marks[_SHARED_VIEWS] = sorted(views.union(txn.marks.get(_SHARED_VIEWS, ())))
        txn.commit()
        with _commit_lock:
            self._renew_shared_views(self.snapshot(), views)

    def unused_folders(self) -> list[str]:
        """List unreferenced loads and data files. They are safe to delete while no job is running."""
        snapshot = self.snapshot()
        referenced_paths = {
            snapshot.folder_of(load)
            for name in snapshot.table_names()
            for load in snapshot.loads(name)
        }
        parent_dirs = {path.rpartition("/")[0] for path in referenced_paths}
        stored_paths = []
        for load_dir in self.root.glob(f"{_MANAGED_TABLES_PREFIX}*/load=v*"):
            is_split = load_dir in parent_dirs
            stored_paths += (
                Location(self.spark, load_dir).glob("part-*")
                if is_split
                else [load_dir]
            )
        return [path for path in stored_paths if path not in referenced_paths]

    def _renew_views(self, snapshot: Snapshot, new_views: Iterable[str] = ()) -> None:
        """Point this warehouse's existing temporary views and ``new_views`` at the snapshot."""
        existing_views = [
            n
            for n in snapshot.table_names()
            if get_view_source(self.spark, n) == self.root.uri
        ]

        def refresh_view(name: str) -> None:
            snapshot[name].createOrReplaceTempView(f"{name}_as_committed")
            query = f"SELECT * FROM {name}_as_committed UNION ALL {self._guard(snapshot, name)}"
            create_or_replace_view(self.spark, name, query, self.root.uri)

        run_concurrently(self.spark, refresh_view, {*existing_views, *new_views})

    def _renew_shared_views(
        self, snapshot: Snapshot, new_views: Iterable[str] = ()
    ) -> None:
        """Point catalog views at the snapshot. Their SQL must list the file paths explicitly."""
        shared_views = snapshot.marks.get(_SHARED_VIEWS, ())
        existing_views = [
            view
            for view in shared_views
            if catalog_view_source(self.spark, view) == self.root.uri
        ]

        def refresh_view(view: str) -> None:
            name = view.rpartition(".")[2]
            managed_loads = [
                load
                for load in snapshot.loads(name)
                if load.startswith(_MANAGED_TABLES_PREFIX)
            ]
            paths = [
                load
                for load in snapshot.loads(name)
                if not load.startswith(_MANAGED_TABLES_PREFIX)
            ]
            if managed_loads:
                paths.append(self._any_of(managed_loads))
            selects = [
                _build_select_sql(self.spark, path, snapshot.schema(name))
                for path in paths
            ]
            query = " UNION ALL ".join([*selects, self._guard(snapshot, name)])
            define_catalog_view(self.spark, view, query, self.root.uri)

        run_concurrently(self.spark, refresh_view, {*existing_views, *new_views})

    def _guard(self, snapshot: Snapshot, name: str) -> str:
        """Build a zero-row query with the table's schema that fails if a newer commit exists."""
        current_commit, next_commit = (
            _get_commit_path(snapshot.version + offset) for offset in (0, 1)
        )
        return f"""
            SELECT inline(array(from_json(alarm, '{snapshot.schema(name).toDDL()}')))
            FROM (
                SELECT if(endswith(_metadata.file_path, '{next_commit}'),
                          raise_error('{_STALE_VIEWS_MESSAGE}'), string(NULL)) AS alarm
                FROM text.`{self._any_of([current_commit, next_commit])}`)
            WHERE alarm IS NOT NULL"""

    def _any_of(self, paths: Iterable[str]) -> str:
        # A slash inside the glob braces makes Hadoop look up each path without listing its parents.
        return f"{self.root.uri}/{{{','.join(paths)}}}"

    def _commit_file(self, version: int) -> Location:
        return self.root / _get_commit_path(version)

    def _latest_manifest(self) -> Manifest:
        # Versions are contiguous, so exponential search finds the latest without a directory listing.
        version, step = self._known_version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        if version == 0:
            return Manifest()
        return Manifest(**json.loads(self._commit_file(version).read_text()))


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _build_select_sql(spark: SparkSession, path: str, schema: StructType) -> str:
    """Build a SELECT that casts Parquet data to ``schema``, filling missing columns with null."""
    source_columns = {
        column.lower(): f"`{column}`" for column in spark.read.parquet(path).columns
    }
    select_exprs = (
        f"CAST({source_columns.get(name.lower(), 'NULL')} AS {schema[name].dataType.simpleString()}) {name}"
        for name in schema.names
    )
    return f"SELECT {', '.join(select_exprs)} FROM parquet.`{path}`"


def _uri_to_path(file_uri: str) -> str:
    return unquote(urlsplit(file_uri).path)
