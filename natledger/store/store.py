"""Table storage on plain Spark-written folders, with atomic multi-table commits.

A load changes connections, hotspots and users, and readers must see those changes atomically. Each
write therefore goes to its own folder, and a small JSON commit file, published last, lists the
folders that make up each table::

    commits/000000000007.json
    tables/connections/write=000000000007-5f3a9c1e/event_month=2024_03/part-....parquet

Nothing is overwritten or deleted: a failed job leaves only orphaned folders, and a DataFrame stays
valid after later commits. Concurrency control is optimistic: the later of two concurrent commits
fails, unless it declares its dependencies and the other writer has not changed them.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natledger.functions.times import format_month_partition
from natledger.operators.joins import join_null_safe
from natledger.session import Result, run_concurrently
from natledger.sources.filesystem import Folder, escape_glob
from natledger.store.tables import BUCKET, MONTH, Table

RowFilter = Callable[[DataFrame], DataFrame]

ATTEMPTS = 3
# Upserts are small, so they stay in one folder until compaction repartitions them by bucket.
ANY_BUCKET = "any"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was changed; refresh the store and retry."""


@dataclass(frozen=True)
class Write:
    """A pending write that adds rows to a table and replaces the folders matching ``replaces``.

    ``last_id`` is an upper bound on the table's ids; providing it saves the next writer a scan.
    ``keeps_ids`` marks a write that only rewrites existing rows, so other writers may allocate ids
    concurrently. ``keeps_rows`` marks a write that changes only the file layout.
    """

    table: Table
    rows: DataFrame
    replaces: Callable[[str], bool] | None = None
    deleted_keys: DataFrame | None = None
    last_id: int | None = None
    keeps_ids: bool = False
    keeps_rows: bool = False
    files_per_month: int | None = None


def append(table: Table, rows: DataFrame, last_id: int | None = None) -> Write:
    """Build a write that appends ``rows`` to the table."""
    return Write(table, rows, last_id=last_id)


def upsert(
    table: Table,
    rows: DataFrame,
    deleted_keys: DataFrame | None = None,
    last_id: int | None = None,
) -> Write:
    """Build a write that upserts ``rows``, which must contain at most one row per key."""
    if not table.key:
        raise ValueError(f"{table.name} has no key to upsert by")
    return Write(table, rows, deleted_keys=deleted_keys, last_id=last_id)


def replace(table: Table, rows: DataFrame, last_id: int | None = None) -> Write:
    """Build a write that overwrites the whole table with ``rows``."""
    return Write(table, rows, replaces=lambda folder: True, last_id=last_id)


@dataclass
class _TableEntry:
    """A table's metadata in a commit file. Only ``recent`` folders can supersede rows in others.

    ``edited_at`` is the last version that replaced any of the table's rows.
    """

    definition: dict
    attached: list[str] = field(default_factory=list)
    settled: list[str] = field(default_factory=list)
    recent: list[str] = field(default_factory=list)
    last_id: int | None = None
    edited_at: int = 0

    def folders(self) -> set[str]:
        return {*self.attached, *self.settled, *self.recent}


class Store:
    """A snapshot of the tables under ``root`` at ``version``, by default the latest commit."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.version = 0
        self.marks: dict[str, int] = {}
        self._entries: dict[str, _TableEntry] = {}
        self._move_to(self._latest_version() if version is None else version)

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits made by other instances."""
        self._move_to(self._latest_version())

    def tables(self) -> list[Table]:
        return [
            Table(
                **{
                    k: tuple(v) if isinstance(v, list) else v
                    for k, v in entry.definition.items()
                }
            )
            for entry in self._entries.values()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._entries

    def read(self, table: Table) -> DataFrame:
        """Read a table, with ``event_month`` if partitioned by month. A missing table is empty."""
        return self._read(table, lambda folder: True)

    def read_buckets(
        self,
        table: Table,
        buckets: Collection[str],
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Read a superset of the rows in the given buckets, pruning the other buckets' files.

        ``row_filter`` must depend only on the ``bucket_by`` column. It is applied before row
        versions are merged, so unrelated upserts in recent commits don't add to the merge.
        """
        selected_buckets = {*buckets, ANY_BUCKET}
        attached = self._entry(table).attached
        return self._read(
            table,
            lambda folder: folder in attached
            or partition_of(folder) in selected_buckets,
            row_filter,
        )

    def holds_any(self, table: Table, condition: Column) -> bool:
        """Return whether any row matches ``condition``.

        Row versions are merged only if one of them matches, which file statistics often rule out.
        """
        attached, settled, recent = self.folders(table)
        if (
            not attached
            and self.scan(table, settled + recent).filter(condition).isEmpty()
        ):
            return False
        return not self.read(table).filter(condition).isEmpty()

    def folders(self, table: Table) -> tuple[list[str], list[str], list[str]]:
        """Return a table's attached (external), settled (base) and recent (delta) folders."""
        entry = self._entry(table)
        return list(entry.attached), list(entry.settled), list(entry.recent)

    def partitions(self, table: Table) -> set[str]:
        """Return the partitions written by the store, excluding attached files."""
        entry = self._entry(table)
        return set(map(partition_of, entry.settled + entry.recent))

    def added_since(self, table: Table, snapshot: Store) -> DataFrame:
        """Return a superset of the rows added to an unkeyed table since an earlier snapshot."""
        known_folders = snapshot._entry(table).folders()
        return self._read(table, lambda folder: folder not in known_folders)

    def appended_since(self, table: Table, version: int) -> DataFrame | None:
        """Return exactly the rows appended to an unkeyed table after ``version``.

        Rows are read from their original folders, even if those have since been superseded.
        Returns ``None`` if any such folder has been deleted, or if rows were attached instead.
        """
        snapshot, appended_folders = Store(self.spark, self.root, version), []
        for next_version in range(version + 1, self.version + 1):
            folders_before = snapshot._entry(table).folders()
            snapshot._move_to(next_version)
            if folders_before <= (folders_after := snapshot._entry(table).folders()):
                appended_folders += folders_after - folders_before
        recent = set(self._entry(table).recent)
        paths = (
            f"tables/{table.name}/{folder}"
            for folder in appended_folders
            if folder not in recent
        )
        all_exist = all(map(self._folder.exists, paths))
        return (
            self.scan(table, appended_folders).select(table.columns)
            if all_exist
            else None
        )

    def edited_at(self, table: Table) -> int:
        """Return the last version that updated or deleted rows of an unkeyed table, or 0."""
        return self._entry(table).edited_at

    def was_edited_since(self, table: Table, version: int) -> bool:
        """Return whether rows of an unkeyed table were updated or deleted after ``version``."""
        return self.edited_at(table) > version

    def recorded_last_id(self, table: Table) -> int | None:
        return self._entry(table).last_id

    def last_id(
        self, table: Table, also_used_in: Mapping[Table, str] | None = None
    ) -> int:
        """Return an upper bound on the ids in the table and in the ``also_used_in`` columns."""
        recorded_id = self.recorded_last_id(table)
        if recorded_id is not None:
            return recorded_id
        ids = self.read(table).select("id")
        for other_table, column in (also_used_in or {}).items():
            ids = ids.union(self.read(other_table).select(column))
        return ids.agg(F.max("id")).first()[0] or 0

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Write:
        """Build a write that applies ``transform`` to the given partitions, leaving the rest as is.

        Attached files may contain rows from any partition, so ``transform`` must pass unrelated
        rows through. It must not allocate new ids.
        """
        entry = self._entry(table)
        managed_folders = entry.settled + entry.recent
        selected_folders = {
            folder for folder in managed_folders if partition_of(folder) in partitions
        }
        if partitions:
            selected_folders.update(entry.attached)
        rows = transform(self._read(table, selected_folders.__contains__))
        return Write(table, rows, selected_folders.__contains__, keeps_ids=True)

    def merger(
        self, table: Table, folders: set[str], files_per_month: int | None = None
    ) -> Write:
        """Build a write that compacts ``folders``, optionally with a fixed file count per month."""
        rows = self._read(table, folders.__contains__)
        is_compacted = folders.__contains__
        return Write(
            table,
            rows,
            is_compacted,
            keeps_ids=True,
            keeps_rows=True,
            files_per_month=files_per_month,
        )

    def create(self, *tables: Table, attach: Mapping[Table, str] | None = None) -> None:
        """Create the tables that don't exist yet, leaving existing ones unchanged.

        ``attach`` maps tables to external files that hold their initial data. Those files are read
        in place and never modified.
        """
        entries = dict(self._entries)
        for table in tables:
            attached = (
                [Folder(self.spark, attach[table]).path]
                if table in (attach or {})
                else []
            )
            entries.setdefault(table.name, _TableEntry(asdict(table), attached))
        if len(entries) > len(self._entries):
            self._publish(entries, self.marks)

    def commit(
        self,
        *writes: Write,
        marks: Mapping[str, int] | None = None,
        relies_on: Collection[Table] | None = None,
    ) -> None:
        """Run the writes concurrently, then commit them atomically with the progress ``marks``.

        With ``relies_on``, the commit is rebased onto concurrent commits, provided that they
        changed none of those tables and nothing that these writes replace.
        """
        written_folders = run_concurrently(
            self.spark, *(partial(self.write_files, write) for write in writes)
        )
        get_base_entry = self._entry
        latest = copy.copy(self)
        while True:
            entries = copy.deepcopy(latest._entries)
            for write, folders in zip(writes, written_folders):
                entry = entries.setdefault(
                    write.table.name, _TableEntry(asdict(write.table))
                )
                _record_write(
                    entry,
                    write,
                    folders,
                    get_base_entry(write.table),
                    latest.version + 1,
                )
            try:
                latest._publish(entries, {**latest.marks, **(marks or {})})
                break
            except ConcurrentCommitError:
                stale_version = latest.version
                latest.refresh()
                if (
                    relies_on is None
                    or latest.version == stale_version
                    or any(
                        latest._entry(t).folders() != get_base_entry(t).folders()
                        for t in relies_on
                    )
                    or any(
                        _has_write_conflict(
                            w, get_base_entry(w.table), latest._entry(w.table)
                        )
                        for w in writes
                    )
                ):
                    raise
        self.version, self._entries, self.marks = (
            latest.version,
            latest._entries,
            latest.marks,
        )

    def retrying(self, job: Callable[[], Result]) -> Result:
        """Run a job, refreshing the store and retrying on a commit conflict."""
        for _ in range(ATTEMPTS - 1):
            try:
                return job()
            except ConcurrentCommitError:
                self.refresh()
        return job()

    def unused_folders(self) -> list[str]:
        """List folders this version doesn't reference: superseded data and failed jobs' output.

        Folders written for a later version are excluded, since their job may still be running.
        """
        unused = []
        for table in self.tables():
            entry, table_dir = self._entry(table), f"tables/{table.name}"
            used = {*entry.settled, *entry.recent}
            for write_dir in self._folder.subfolders(table_dir):
                if write_dir < _write_prefix(self.version + 1):
                    leaves = self._leaf_folders(table, write_dir)
                    unused += [
                        f"{self.root}/{table_dir}/{leaf}"
                        for leaf in leaves
                        if leaf not in used
                    ]
        return unused

    def write_files(self, write: Write) -> list[str]:
        """Stage a write's data files without committing them, and return their folders."""
        table = write.table
        rows = write.rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in table.fields
            )
        )
        if write.deleted_keys is not None:
            key_columns = dict.fromkeys(filter(None, (*table.key, table.bucket_by)))
            tombstones = write.deleted_keys.select(
                *key_columns, F.lit(True).alias("is_deleted")
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        rows = _with_month(rows, table)
        if table.month_of and (write.files_per_month or not table.in_arrival_order):
            months = sorted(
                set(map(partition_of, _get_replaced_folders(write, self._entry(table))))
            )
            rows = _sort_by_time(rows, table, write.files_per_month, months)
        elif table.partition_by and not table.in_arrival_order:
            # Rebalance so that each task doesn't write a small file to every partition.
            rows = rows.hint("rebalance", table.partition_by)
        elif table.bucket_by and _supersedes_no_rows(write, self._entry(table)):
            rows = rows.withColumn(BUCKET, table.bucket).hint("rebalance", BUCKET)
        elif table.bucket_by:
            rows = rows.withColumn(BUCKET, F.lit(ANY_BUCKET))
        write_dir = f"{_write_prefix(self.version + 1)}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/tables/{table.name}/{write_dir}"
        rows.write.save(
            path, table.format, partitionBy=table.partition, **table.write_options
        )
        return self._leaf_folders(table, write_dir)

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given store-managed folders, including superseded rows and tombstones."""
        schema = f"{table.schema}, is_deleted BOOLEAN, write STRING"
        if table.month_of:
            schema += f", {MONTH} STRING"
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        table_dir = f"{self.root}/tables/{table.name}"
        paths = [escape_glob(f"{table_dir}/{folder}") for folder in folders]
        return self.spark.read.load(paths, table.format, schema, basePath=table_dir)

    def _leaf_folders(self, table: Table, write_dir: str) -> list[str]:
        if not table.partition:
            return [write_dir]
        partitions = self._folder.subfolders(f"tables/{table.name}/{write_dir}")
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _read(
        self,
        table: Table,
        folder_filter: Callable[[str], bool],
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        entry = self._entry(table)
        attached, settled, recent = (
            list(filter(folder_filter, folders))
            for folders in (entry.attached, entry.settled, entry.recent)
        )
        rows = self.scan(table, settled if table.key else settled + recent)
        rows = rows.select(*table.columns, *([MONTH] if table.month_of else []))
        if attached:
            paths = [escape_glob(path) for path in attached]
            attached_rows = self.spark.read.load(paths, table.format, table.schema)
            rows = rows.unionByName(_with_month(attached_rows, table))
        rows = row_filter(rows) if row_filter else rows
        if not (table.key and recent):
            return rows
        changes = self.scan(table, recent)
        if row_filter:
            # Sort-merge join: few rows remain to shuffle, and a broadcast is collected per batch.
            rows = rows.hint("merge")
            changes = row_filter(changes)
        unchanged = _exclude_changed_keys(rows, changes, table)
        if len({folder.partition("/")[0] for folder in recent}) > 1:
            changes = _get_latest_per_key(changes, table)
        return unchanged.unionByName(
            changes.filter(F.isnull("is_deleted")).select(rows.columns)
        )

    def _entry(self, table: Table) -> _TableEntry:
        return self._entries.get(table.name) or _TableEntry(asdict(table))

    def _publish(self, entries: dict[str, _TableEntry], marks: dict[str, int]) -> None:
        tables = {name: asdict(entry) for name, entry in entries.items()}
        commit_json = json.dumps({"tables": tables, "marks": marks})
        if not self._folder.publish_text(
            _commit_file_path(self.version + 1), commit_json
        ):
            raise ConcurrentCommitError(
                f"{self.root} is no longer at version {self.version}"
            )
        self.version, self._entries, self.marks = self.version + 1, entries, marks

    def _move_to(self, version: int) -> None:
        if version != self.version:
            commit = json.loads(self._folder.read_text(_commit_file_path(version)))
            self._entries = {
                name: _TableEntry(**entry) for name, entry in commit["tables"].items()
            }
            self.version, self.marks = version, commit["marks"]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = self.version, 1
        while step:
            if self._folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _with_month(rows: DataFrame, table: Table) -> DataFrame:
    return (
        rows.withColumn(MONTH, format_month_partition(table.month_of))
        if table.month_of
        else rows
    )


def _sort_by_time(
    rows: DataFrame, table: Table, files_per_month: int | None, months: list[str]
) -> DataFrame:
    """Repartition into a few files per month and sort by time to enable page skipping."""
    if files_per_month is None:
        rows = rows.hint("rebalance", MONTH)
    elif files_per_month == 1:
        # Hash partitioning would send several months to the same task.
        partition_id = F.find_in_set(MONTH, F.lit(",".join(months)))
        rows = rows.repartitionById(len(months) + 1, F.coalesce(partition_id, F.lit(0)))
    else:
        # The first column splits skewed timestamps, such as those caused by clock resets.
        rows = rows.repartitionByRange(
            files_per_month, table.month_of, table.columns[0]
        )
    return rows.sortWithinPartitions(MONTH, table.month_of)


def _exclude_changed_keys(
    rows: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    # Avoid an anti-join: Spark pushes a downstream semi-join only through an outer join.
    joined = join_null_safe(
        rows, changes.select(*table.key, "write"), table.key, "left"
    )
    return joined.filter(F.isnull("write")).drop("write")


def _get_latest_per_key(changes: DataFrame, table: Table) -> DataFrame:
    # Including the month in the window's keys preserves partition pruning.
    key_window = Window.partitionBy(*table.key, *([MONTH] if table.month_of else []))
    row_number = F.row_number().over(key_window.orderBy(F.desc("write")))
    return changes.withColumn("age", row_number).filter(F.col("age") == 1)


def _get_replaced_folders(write: Write, base_entry: _TableEntry) -> set[str]:
    return (
        set(filter(write.replaces, base_entry.folders())) if write.replaces else set()
    )


def _has_write_conflict(
    write: Write, base_entry: _TableEntry, latest_entry: _TableEntry
) -> bool:
    """Return whether both writers replaced the same folders, allocated ids, or upserted."""
    id_conflict = not write.keeps_ids and base_entry.last_id not in (
        write.last_id,
        latest_entry.last_id,
    )
    upsert_conflict = (
        write.table.key
        and not write.replaces
        and set(latest_entry.recent) - base_entry.folders()
    )
    return bool(
        _get_replaced_folders(write, base_entry) - latest_entry.folders()
        or id_conflict
        or upsert_conflict
    )


def _supersedes_no_rows(write: Write, entry: _TableEntry) -> bool:
    """Return whether a write supersedes no rows in the folders that it leaves in place."""
    return bool(write.replaces) or not entry.folders() and write.deleted_keys is None


def _record_write(
    entry: _TableEntry,
    write: Write,
    folders: list[str],
    base_entry: _TableEntry,
    version: int,
) -> None:
    """Record a completed write, planned against ``base_entry``, in the next commit's ``entry``."""
    replaced = _get_replaced_folders(write, base_entry)
    is_settled = _supersedes_no_rows(write, entry)
    for folder_list in (entry.attached, entry.settled, entry.recent):
        folder_list[:] = [folder for folder in folder_list if folder not in replaced]
    (entry.settled if is_settled else entry.recent).extend(folders)
    if replaced and not write.keeps_rows:
        entry.edited_at = version
    if not write.keeps_ids and (
        write.last_id is None or write.last_id != base_entry.last_id
    ):
        entry.last_id = write.last_id


def _commit_file_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _write_prefix(version: int) -> str:
    return f"write={version:012d}"


def partition_of(folder: str) -> str:
    """Extract ``2024_03`` from ``write=.../event_month=2024_03``, or ``""`` if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
