"""Partitioned Parquet output tables with atomic commits.

Overwriting a Parquet partition in place loses rows if the job fails midway, cannot read the
partition being rewritten, and leaves stale rows if the new load is empty. Instead, each load is
written to a new folder, and a small commit file, created last, lists the table's data folders::

    <table>/data/load=<id>/<partition column>=<value>/*.parquet
    <table>/commits/<version>.json

This module never deletes committed loads. ``superseded_folders`` lists the folders that a
retention policy may delete; commit files must be retained.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from copy import copy
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, isnull, lit, struct, when

from brokerpulse.operators.bounded import collect_distinct_values
from brokerpulse.operators.joins import join_null_safe, union_all
from brokerpulse.operators.key_filters import build_range_filter
from brokerpulse.sources import views
from brokerpulse.sources.audit import PartitionCounter
from brokerpulse.sources.inputs import SchemaMismatchError
from brokerpulse.sources.paths import OwnedFolder, SharedPath
from brokerpulse.sources.schemas import Columns, build_cast_exprs, to_ddl
from brokerpulse.sources.writers import unsorted_writes

CommitMarkers = Mapping[str, int | str]
LoadsByPartition = dict[str, list[str]]

# Compaction merges this many loads of one generation into a single load of the next generation.
LOADS_PER_COMPACTION = 8
# Parquet page row limit. A page is the smallest unit that a key lookup reads from a sorted file.
ROWS_PER_PAGE = 2000

_COMMITS_DIR = "commits"
_COMPACTED_SUFFIX = "-merged"
_ASIDE = "_aside"
_LOAD_NUMBER_EXPR = "int(regexp_extract(load, '^v([0-9]+)'))"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_AUDIT_SCHEMA = "version int, audit array<struct<part: string, rows_deleted: bigint, rows_inserted: bigint>>"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and layout of an output table.

    ``partition_by`` is a column name or derived SQL expression of type date or integer.
    ``audited`` records the number of rows that each load deletes and inserts.
    ``key`` enables upserts, which replace the rows with a matching key within a partition.
    ``sorted_by`` sorts files by an integer column, enabling data skipping for lookups on it.
    ``rebalanced`` evens out file sizes; disable it if the rows are already evenly distributed.
    The last two may be changed on an existing table and apply to files written afterwards.
    """

    name: str
    columns: Columns
    partition_by: str
    audited: bool = False
    key: Sequence[str] = ()
    sorted_by: str | None = None
    rebalanced: bool = True

    @property
    def layout(self) -> str:
        """The settings that are immutable after table creation, serialized as JSON."""
        return json.dumps(
            [self.name, self.columns, self.partition_by, self.audited, self.key]
        )

    @property
    def partition_column(self) -> str:
        return self.partition_by if self.partition_by in self.columns else "part"

    @property
    def file_columns(self) -> Columns:
        """The data file columns, including the ``_removed`` tombstone flag for keyed tables."""
        return {**self.columns, "_removed": "boolean"} if self.key else self.columns


@dataclass
class StagedLoad:
    """A written but uncommitted load. Its ``rows`` are not yet visible to table readers."""

    rows: DataFrame
    approved: bool = False


@dataclass(frozen=True)
class _WrittenLoad:
    """A newly written load folder. ``row_counts`` is populated only for audited tables."""

    folder: OwnedFolder
    partitions: LoadsByPartition
    row_counts: Mapping[str, int]


class StoredTable:
    """An output table in ``folder``. A missing table reads as empty and is created on first load.

    An instance sees the snapshot from when it was opened, plus its own commits. If several writers
    start from the same version, one commits and the others raise ``FileExistsError`` without
    changing the table. See ``SharedPath.create_text`` for the file systems that guarantee this.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spec = spec
        self.location = SharedPath(spark, folder) / spec.name
        self._spark = spark
        self._output_folder = folder
        self._data = self.location / "data"
        initial_state = {
            "version": 0,
            "spec": asdict(spec),
            "partitions": {},
            "marks": {},
        }
        self._state = _read_latest_commit(self.location) or initial_state
        if TableSpec(**self._state["spec"]).layout != spec.layout:
            raise SchemaMismatchError(
                f"{self.location} was created with another layout"
            )

    @classmethod
    def existing(cls, spark: SparkSession, folder: str, name: str) -> "StoredTable":
        """Open a table by name, using its stored spec. It must have at least one commit."""
        commit = _read_latest_commit(SharedPath(spark, folder) / name)
        if commit is None:
            raise FileNotFoundError(f"{folder} has no table {name}")
        return cls(spark, folder, TableSpec(**commit["spec"]))

    @property
    def version(self) -> int:
        """The number of committed loads and compactions."""
        return self._state["version"]

    @property
    def marks(self) -> dict[str, int | str]:
        """Progress markers committed atomically with loads, such as the last processed batch."""
        return self._state["marks"]

    def read(
        self, partitions: Iterable | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result.

        Optionally filter to ``partitions`` and to rows that match a row of ``keys`` on all of its
        columns. For a keyed table, these columns must be part of the key. If the files are sorted
        by one of them, only pages that may contain matching values are read.
        """
        current_loads = self._state["partitions"]
        names = (
            current_loads.keys()
            if partitions is None
            else current_loads.keys() & _partition_names(partitions)
        )
        latest_df = self._latest({name: current_loads[name] for name in names}, keys)
        active_df = latest_df.filter("NOT _removed") if self.spec.key else latest_df
        return active_df.selectExpr(*self.spec.columns)

    def changed_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after snapshots of the partitions changed since ``version``.

        The folders superseded since that version must still exist.
        """
        old_table = copy(self)
        old_table._state = _read_commit(self.location, version)
        old_loads = old_table._state["partitions"]
        new_loads = self._state["partitions"]
        changed = [
            name
            for name in old_loads | new_loads
            if old_loads.get(name) != new_loads.get(name)
        ]
        return old_table.read(changed), self.read(changed)

    def append(self, rows: DataFrame, marks: CommitMarkers | None = None) -> DataFrame:
        """Append ``rows`` and return a DataFrame over the written files."""
        written_load = self._write(rows)
        self._take(written_load, set(), marks)
        return self._rows_of(written_load)

    def append_unless(
        self,
        rows: DataFrame,
        reject_condition: Column,
        marks: CommitMarkers | None = None,
    ) -> DataFrame:
        """Append ``rows`` not matching ``reject_condition`` and return the rest with all columns.

        Both sets are written in a single pass. Rejected rows go to a separate partition folder,
        which is never committed and is deleted when the application exits.
        """
        spec = self.spec
        partition_col = self.spec.partition_column
        if spec.key or spec.audited or spec.sorted_by:
            raise ValueError(f"{spec.name} has a key, an audit or sorted files")
        data_columns = {
            name: data_type
            for name, data_type in spec.columns.items()
            if name != partition_col
        }
        extra_columns = struct(
            *(name for name in rows.columns if name not in data_columns)
        )
        flagged_df = rows.select(
            *map(expr, build_cast_exprs(data_columns)),
            when(reject_condition, extra_columns).alias(_ASIDE),
            when(reject_condition, None)
            .otherwise(expr(spec.partition_by))
            .alias(partition_col),
        )
        partition_expr = when(
            isnull(_ASIDE), col(partition_col).cast("string")
        ).otherwise(_ASIDE)
        output_df = flagged_df.hint("rebalance", partition_col).withColumn(
            partition_col, partition_expr
        )
        folder = self._data.new_folder(f"load=v{self.version + 1}")
        with unsorted_writes(rows.sparkSession):
            output_df.write.partitionBy(partition_col).parquet(str(folder))
        load_id = folder.name.removeprefix("load=")
        rejected_folder = OwnedFolder(self._spark, self._folder(load_id, _ASIDE))
        rejected_folder.make_temporary()
        accepted_partitions = {
            name: [load_id] for name in self._written(folder) if name != _ASIDE
        }
        self._take(_WrittenLoad(folder, accepted_partitions, {}), set(), marks)
        rejected_df = self._spark.read.schema(
            flagged_df.drop(partition_col).schema
        ).parquet(str(rejected_folder))
        return rejected_df.select(*data_columns, f"{_ASIDE}.*").select(*rows.columns)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable = (),
        marks: CommitMarkers | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``partitions``."""
        written_load = self._write(rows)
        self._take(
            written_load,
            _partition_names(partitions) | written_load.partitions.keys(),
            marks,
        )

    @contextmanager
    def staged(
        self, rows: DataFrame, partitions: Iterable = ()
    ) -> Iterator[StagedLoad]:
        """Stage ``rows`` for validation and, if the caller approves, commit them as in ``replace``.

        If the load is not approved or the block raises, its files are deleted and the table is
        left unchanged.
        """
        written_load = self._write(rows)
        staged_load = StagedLoad(self._rows_of(written_load))
        try:
            yield staged_load
        except BaseException:
            written_load.folder.remove()
            raise
        if staged_load.approved:
            self._take(
                written_load,
                _partition_names(partitions) | written_load.partitions.keys(),
                None,
            )
        else:
            written_load.folder.remove()

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed`` that are not also in ``rows``.

        Uses merge-on-read: only changes are written, and readers use the latest load for each key.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key")
        changes_df = rows.withColumn("_removed", lit(False))
        if removed is not None and self._state["partitions"]:
            changes_df = union_all(
                changes_df, removed.withColumn("_removed", lit(True))
            )
        self._take(self._write(changes_df), set(), marks)

    def compact(self, loads_per_merge: int = LOADS_PER_COMPACTION) -> None:
        """Merge a partition's loads of one generation once there are at least ``loads_per_merge``.

        Table contents are unchanged. Rewrites per row and loads per partition both grow only
        logarithmically with the number of committed loads.
        """
        candidates = defaultdict(dict)
        for name, load_ids in self._state["partitions"].items():
            generation = load_ids[-1].count(_COMPACTED_SUFFIX)
            generation_loads = [
                load_id
                for load_id in load_ids
                if load_id.count(_COMPACTED_SUFFIX) == generation
            ]
            if len(generation_loads) >= loads_per_merge:
                candidates[generation][name] = generation_loads
        if not candidates:
            return
        partitions = dict(self._state["partitions"])
        for generation, loads_to_merge in candidates.items():
            merged_df = self._latest(loads_to_merge)
            if not self.spec.rebalanced:
                # Without a rebalance, each task that reads a small file would write another one.
                merged_df = merged_df.hint("rebalance", self.spec.partition_column)
            compacted_loads = self._write(merged_df, generation + 1).partitions
            for name, load_ids in loads_to_merge.items():
                partitions[name] = (
                    partitions[name][: -len(load_ids)] + compacted_loads[name]
                )
        self._commit(partitions=partitions)
        self.compact(loads_per_merge)

    def publish(self, database: str) -> None:
        """Publish the current snapshot as a view named after this table in ``database``.

        The view selects from ``<name>_files``, an external table over the data folders.
        The view is replaced atomically, so readers never see a partial load. If the job fails
        between a commit and this step, the view shows the previous version until republished.
        """
        view = f"{database}.{self.spec.name}"
        partition_cols = ("load", self.spec.partition_column)
        folders = {
            (load_id, None if name == _NULL_PARTITION else name): self._folder(
                load_id, name
            )
            for name, load_ids in self._state["partitions"].items()
            for load_id in load_ids
        }
        external_table = f"{view}_files"
        schema = self._scanned_columns
        views.register_partitions(
            self._spark, external_table, schema, partition_cols, self._data, folders
        )
        source = f"{external_table} WHERE {views.partition_predicate(partition_cols, list(folders))}"
        if self.spec.key:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(self._identity)} ORDER BY {_LOAD_NUMBER_EXPR} DESC)"
            source = f"(SELECT *, {rank_expr} AS _age FROM {source}) WHERE _age = 1 AND NOT _removed"
        columns = ", ".join(self.spec.columns)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}"
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct values of this table's partition expression over ``rows``."""
        return collect_distinct_values(rows, expr(self.spec.partition_by))

    def partitions_from(self, start_date: date) -> list[date]:
        """Return the partitions on or after ``start_date``. The table must be date-partitioned."""
        names = self._state["partitions"].keys() - {_NULL_PARTITION}
        return sorted(
            day for day in map(date.fromisoformat, names) if day >= start_date
        )

    def sibling(self, spec: TableSpec) -> "StoredTable":
        """Open the latest version of another table in the same output folder."""
        return StoredTable(self._spark, self._output_folder, spec)

    def audit(self) -> DataFrame:
        """Return the deleted and inserted row counts for each load and affected partition."""
        partition_col = self.spec.partition_column
        partition_expr = (
            col("part")
            .try_cast(self.spec.columns.get(partition_col, "string"))
            .alias(partition_col)
        )
        return (
            self._spark.read.json(str(self.location / _COMMITS_DIR), _AUDIT_SCHEMA)
            .select(col("version").alias("load_no"), inline("audit"))
            .select("load_no", partition_expr, "rows_deleted", "rows_inserted")
        )

    def superseded_folders(self) -> list[str]:
        """List the replaced or uncommitted data folders that this version does not reference."""
        all_folders = [
            self._folder(load_folder.partition("=")[2], name)
            for load_folder in self._data.children()
            for name in self._written(self._data / load_folder)
        ]
        return sorted(set(all_folders) - set(self._folders(self._state["partitions"])))

    def _take(
        self,
        written_load: _WrittenLoad,
        replaced: set[str],
        marks: CommitMarkers | None,
    ) -> None:
        current_loads = self._state["partitions"]
        partitions = {
            name: load_ids
            for name, load_ids in current_loads.items()
            if name not in replaced
        }
        for name, load_ids in written_load.partitions.items():
            partitions[name] = partitions.get(name, []) + load_ids
        audit = (
            self._audit(written_load.row_counts, replaced) if self.spec.audited else {}
        )
        self._commit(
            partitions=partitions, marks=self.marks | dict(marks or {}), **audit
        )

    def _commit(self, **changes: object) -> None:
        version = self.version + 1
        state = (
            self._state
            | {"version": version, "spec": asdict(self.spec), "audit": []}
            | changes
        )
        _commit_file(self.location, version).create_text(json.dumps(state))
        self._state = state
        if database := self._spark.conf.get(views.DATABASE_SETTING, None):
            self.publish(database)

    def _write(self, rows: DataFrame, generation: int = 0) -> _WrittenLoad:
        partition_col = self.spec.partition_column
        sort_col = self.spec.sorted_by
        select_exprs = build_cast_exprs(self.spec.columns)
        if self.spec.key:
            select_exprs.append(
                "_removed" if "_removed" in rows.columns else "false AS _removed"
            )
        if partition_col not in self.spec.columns:
            select_exprs.append(f"{self.spec.partition_by} AS {partition_col}")
        folder = self._data.new_folder(
            f"load=v{self.version + 1}", _COMPACTED_SUFFIX * generation
        )
        rows = rows.selectExpr(*select_exprs)
        counter = None
        options = {}
        if self.spec.rebalanced:
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", partition_col)
        if self.spec.audited:
            counter = PartitionCounter(
                rows, f"ifnull(string({partition_col}), '{_NULL_PARTITION}')"
            )
            rows = counter.rows
        if sort_col:
            rows = rows.sortWithinPartitions(partition_col, sort_col)
            options = _data_skipping_options(sort_col)
        skip_sort = not (self.spec.rebalanced or sort_col)
        with unsorted_writes(rows.sparkSession) if skip_sort else nullcontext():
            rows.write.options(**options).partitionBy(partition_col).parquet(
                str(folder)
            )
        load_id = folder.name.removeprefix("load=")
        names = self._written(folder)
        row_counts = counter.counts(names) if counter else {}
        return _WrittenLoad(folder, {name: [load_id] for name in names}, row_counts)

    def _rows_of(self, written_load: _WrittenLoad) -> DataFrame:
        return self._scan(written_load.partitions).selectExpr(*self.spec.columns)

    def _audit(self, inserted: Mapping[str, int], replaced: set[str]) -> dict:
        """Build the next commit's audit entries and the partition row counts for later audits."""
        row_counts, inserted = self._row_counts(), Counter(inserted)
        deleted = Counter({name: row_counts[name] for name in replaced})
        _log.info(
            "%s: %d rows deleted, %d inserted",
            self.spec.name,
            deleted.total(),
            inserted.total(),
        )
        audit = [
            {
                "part": name,
                "rows_deleted": deleted[name],
                "rows_inserted": inserted[name],
            }
            for name in sorted(replaced | inserted.keys())
        ]
        return {"audit": audit, "row_counts": row_counts - deleted + inserted}

    def _row_counts(self) -> Counter:
        """Return partition row counts from the last commit, or replay the audit log if absent."""
        if "row_counts" in self._state:
            return Counter(self._state["row_counts"])
        row_counts = Counter()
        for version in range(1, self.version + 1):
            for entry in _read_commit(self.location, version)["audit"]:
                row_counts[entry["part"]] += (
                    entry["rows_inserted"] - entry["rows_deleted"]
                )
        return row_counts

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([self.spec.partition_column, *self.spec.key]))

    @property
    def _scanned_columns(self) -> Columns:
        return {
            self.spec.partition_column: "string",
            **self.spec.file_columns,
            "load": "string",
        }

    def _latest(
        self, loads: LoadsByPartition, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read ``loads``, keeping only the rows from each key's latest load in a keyed table."""
        can_prune = loads and keys is not None and self.spec.sorted_by in keys.columns
        range_filter = (
            build_range_filter(keys, self.spec.sorted_by) if can_prune else lit(True)
        )

        def scan_filtered(selected_loads: LoadsByPartition) -> DataFrame:
            df = self._scan(selected_loads)
            if keys is None:
                return df
            return join_null_safe(
                df.filter(range_filter), keys.distinct(), keys.columns, "left_semi"
            )

        delta_loads = {name: load_ids[1:] for name, load_ids in loads.items()}
        if not self.spec.key or not any(delta_loads.values()):
            return scan_filtered(loads)
        latest_versions_df = (
            scan_filtered(delta_loads)
            .groupBy(*self._identity)
            .agg(expr(f"max({_LOAD_NUMBER_EXPR}) AS _newest"))
        )
        joined_df = join_null_safe(
            scan_filtered(loads), latest_versions_df, self._identity
        )
        return joined_df.filter(f"_newest IS NULL OR _newest = {_LOAD_NUMBER_EXPR}")

    def _scan(self, loads: LoadsByPartition) -> DataFrame:
        columns = self._scanned_columns
        if folders := self._folders(loads):
            reader = self._spark.read.schema(to_ddl(columns)).option(
                "basePath", str(self._data)
            )
            return reader.parquet(*folders)
        return (
            self._spark.range(1)
            .selectExpr(*build_cast_exprs(columns, "NULL"))
            .filter("false")
        )

    def _folders(self, loads: LoadsByPartition) -> list[str]:
        return [
            self._folder(load_id, name)
            for name in sorted(loads)
            for load_id in loads[name]
        ]

    def _folder(self, load_id: str, partition_name: str) -> str:
        return (
            f"{self._data}/load={load_id}/{self.spec.partition_column}={partition_name}"
        )

    @staticmethod
    def _written(load_folder: SharedPath) -> list[str]:
        return [child.partition("=")[2] for child in load_folder.children()]


def _commit_file(table_path: SharedPath, version: int) -> SharedPath:
    return table_path / _COMMITS_DIR / f"{version:010d}.json"


def _read_commit(table_path: SharedPath, version: int) -> dict:
    return json.loads(_commit_file(table_path, version).read_text())


def _read_latest_commit(table_path: SharedPath) -> dict | None:
    """Return the latest commit, or None if the table has no commits.

    Versions are contiguous, so an exponential search avoids listing a feed's thousands of commits.
    """

    def is_missing(version: int) -> bool:
        return not _commit_file(table_path, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return _read_commit(table_path, latest_version) if latest_version else None


def _data_skipping_options(column: str) -> dict[str, object]:
    """Return Parquet options for data skipping: small pages and a Bloom filter on ``column``."""
    return {
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{column}": 8,
    }


def _name(partition: object) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _partition_names(partitions: Iterable) -> set[str]:
    return {_name(partition) for partition in partitions}
