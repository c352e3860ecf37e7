"""Timestamped snapshots of an installation's store and, optionally, its log files and config.

A snapshot is itself a store and is complete once committed. Log files are saved as one of its tables.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from natledger.functions.measures import total
from natledger.functions.times import format_month_partition
from natledger.jobs.config import LoaderConfig
from natledger.jobs.expiry import EXPIRY_MARKS
from natledger.jobs.summaries import SUMMARIZED_AT
from natledger.session import checkpoint
from natledger.sources.file_copies import read_tree_chunks, write_files
from natledger.sources.filesystem import Folder
from natledger.sources.log_files import LogTree
from natledger.store import Store, Table, append
from natledger.store.tables import LOG_LINES, MONTH

SNAPSHOT_NAME_FORMAT = "%Y%m%d_%H%M%S"
SNAPSHOT_RETENTION = timedelta(days=30)
EXPIRY_MARKER = "EXPIRED"
CONFIG_FILE = "config.json"
ROOTS_FILE = "roots.json"

SAVED_FILES = Table(
    "saved_files",
    "file_path STRING, size_bytes BIGINT, mtime TIMESTAMP_NTZ, offset BIGINT, data BINARY",
    compression="zstd",
)


class Backups:
    """Manage a directory of snapshots, each named by its creation timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def take(
        self,
        store: Store,
        now: datetime,
        raw_lines: DataFrame | None = None,
        config: LoaderConfig | None = None,
    ) -> str:
        """Snapshot all tables at one version, plus ``raw_lines`` if given, and return the name.

        If ``config`` is given, it is saved along with all files in its ``log_directories``. The
        files are read after the version is pinned, so they cover everything that version loaded.
        """
        name = now.strftime(SNAPSHOT_NAME_FORMAT)
        table_dfs = _read_tables(store)
        snapshot = _create_empty_store(self.spark, f"{self._folder.path}/{name}")
        if raw_lines is not None:
            table_dfs[LOG_LINES] = raw_lines
        if config and config.log_directories:
            tree = LogTree(self.spark, config.log_directories)
            table_dfs[SAVED_FILES] = read_tree_chunks(tree)
            self._folder.publish_text(f"{name}/{ROOTS_FILE}", json.dumps(tree.roots))
        if config:
            self._folder.publish_text(f"{name}/{CONFIG_FILE}", config.to_json())
        _copy_tables(store, snapshot, table_dfs)
        return name

    def names(self) -> list[str]:
        """Return the names of restorable snapshots, oldest first."""
        snapshot_names = (
            name for name in self._folder.subfolders() if _parse_snapshot_time(name)
        )
        unexpired = (
            name
            for name in snapshot_names
            if not self._folder.exists(f"{name}/{EXPIRY_MARKER}")
        )
        return [name for name in unexpired if self._open(name).version]

    def restore(self, name: str, root: str) -> Store:
        """Copy a snapshot's tables into a new store."""
        snapshot = self._usable(name)
        restored = _create_empty_store(self.spark, root)
        _copy_tables(snapshot, restored, _read_tables(snapshot))
        return restored

    def recover(self, name: str, target_dir: str) -> tuple[Store, LoaderConfig]:
        """Rebuild an installation as ``store``, ``logs/<root>`` and ``config.json`` in ``target_dir``.

        Absolute log paths in the config and tables are remapped to the new roots, so any loader
        resumes from the snapshot's position. The store is committed last.
        """
        snapshot = self._usable(name)
        target_folder = Folder(self.spark, target_dir)
        if not snapshot.has(SAVED_FILES):
            raise FileNotFoundError(
                f"snapshot {name} holds no log files; restore it instead"
            )
        store = _create_empty_store(self.spark, f"{target_dir}/store")
        logs = Folder(self.spark, f"{target_dir}/logs")
        config = LoaderConfig().with_json(
            self._folder.read_text(f"{name}/{CONFIG_FILE}")
        )
        roots = json.loads(self._folder.read_text(f"{name}/{ROOTS_FILE}"))
        path_mapping = {
            old_path: f"{logs.path}/{root}" for root, old_path in roots.items()
        }
        config = config.but(log_directories=tuple(path_mapping.values()))
        write_files(snapshot.read(SAVED_FILES), logs)
        for root in path_mapping.values():
            Folder(self.spark, root).create()
        target_folder.publish_text(CONFIG_FILE, config.to_json())
        table_dfs = {
            table: _remap_file_paths(df, path_mapping)
            for table, df in _read_tables(snapshot).items()
        }
        _copy_tables(snapshot, store, table_dfs)
        return store, config

    def expire(
        self, now: datetime, retention: timedelta = SNAPSHOT_RETENTION
    ) -> list[str]:
        """Mark snapshots older than ``retention`` as expired and return their paths for deletion.

        Expired snapshots, including incomplete ones, are returned on every call until deleted.
        """
        snapshot_names = filter(_parse_snapshot_time, self._folder.subfolders())
        expired = [
            name
            for name in snapshot_names
            if _parse_snapshot_time(name) < now - retention
        ]
        for name in expired:
            self._folder.publish_text(f"{name}/{EXPIRY_MARKER}", now.isoformat())
        return [f"{self._folder.path}/{name}" for name in expired]

    def _usable(self, name: str) -> Store:
        if name not in self.names():
            raise FileNotFoundError(
                f"{self._folder.path} has no usable snapshot {name}"
            )
        return self._open(name)

    def _open(self, name: str) -> Store:
        return Store(self.spark, f"{self._folder.path}/{name}")


def compare_stores(source: Store, target: Store) -> DataFrame:
    """Report, per table, the target's row and null counts and the number of unmatched rows.

    Checksums are compared first, which avoids shuffling the rows. A row-level diff runs only for
    tables whose checksums differ.
    """
    signed_dfs = {
        table: _union_with_sign(table, source.read(table), target.read(table))
        for table in source.tables()
    }
    stats_df = checkpoint(
        reduce(
            DataFrame.unionByName,
            map(_aggregate_table_stats, signed_dfs, signed_dfs.values()),
        )
    )
    mismatched_tables = {
        row.table_name for row in stats_df.filter("checksum_difference != 0").collect()
    }
    diff_counts = [
        F.when(
            F.col("table_name") == table.name, _count_unmatched_rows(table, signed_df)
        )
        for table, signed_df in signed_dfs.items()
        if table.name in mismatched_tables
    ]
    report_df = stats_df.withColumn(
        "differing_rows", F.coalesce(*diff_counts, F.lit(0).cast("long"))
    )
    return report_df.drop("checksum_difference")


def compare_months(
    table: Table, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Count unmatched rows, including duplicates, as ``differing_rows`` for each month on either side.

    As in ``compare_stores``, rows are shuffled only for months whose checksums differ.
    """
    signed_df = _union_with_sign(table, source_df, target_df).withColumn(
        MONTH, format_month_partition(table.month_of)
    )
    checksums_df = checkpoint(signed_df.groupBy(MONTH).agg(_checksum_difference(table)))
    mismatched_months = [
        row[MONTH] for row in checksums_df.filter("checksum_difference != 0").collect()
    ]
    grouped_rows = signed_df.filter(F.col(MONTH).isin(mismatched_months)).groupBy(
        MONTH, *_hashable_columns(table)
    )
    net_counts_by_month = grouped_rows.agg(F.sum("sign").alias("balance")).groupBy(
        MONTH
    )
    diff_counts_df = net_counts_by_month.agg(
        total(F.abs("balance")).alias("differing_rows")
    )
    return checksums_df.select(MONTH).join(diff_counts_df, MONTH, "left").fillna(0)


def _union_with_sign(
    table: Table, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Union both sides, adding a ``sign`` of -1 for source rows and 1 for target rows."""
    signed_source_df = source_df.select(*table.columns, F.lit(-1).alias("sign"))
    return signed_source_df.union(target_df.select(*table.columns, F.lit(1)))


def _checksum_difference(table: Table) -> Column:
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    checksum = F.xxhash64(
        *_hashable_columns(table), *map(F.isnull, table.columns)
    ).cast("decimal(20,0)")
    signed_checksum = F.when(F.col("sign") > 0, checksum).otherwise(-checksum)
    return total(signed_checksum).alias("checksum_difference")


def _aggregate_table_stats(table: Table, rows: DataFrame) -> DataFrame:
    null_flags = [F.isnull(name).cast("int") for name in table.columns]
    is_target_row = F.col("sign") > 0
    return rows.agg(
        F.lit(table.name).alias("table_name"),
        F.count_if(is_target_row).alias("row_count"),
        total(F.when(is_target_row, sum(null_flags))).alias("null_cells"),
        _checksum_difference(table),
    )


def _count_unmatched_rows(table: Table, rows: DataFrame) -> Column:
    net_counts_df = rows.groupBy(*_hashable_columns(table)).agg(
        F.sum("sign").alias("balance")
    )
    return net_counts_df.agg(total(F.abs("balance"))).scalar()


def _hashable_columns(table: Table) -> list[Column]:
    """Return a table's columns with maps as sorted entry arrays, since maps can't be hashed or grouped."""
    return [
        (
            F.array_sort(F.map_entries(f.name))
            if isinstance(f.dataType, MapType)
            else F.col(f.name)
        )
        for f in table.fields
    ]


def _create_empty_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if store.version:
        raise FileExistsError(f"there is a store at {store.root} already")
    return store


def _read_tables(store: Store) -> dict[Table, DataFrame]:
    return {
        table: store.read(table) for table in store.tables() if table != SAVED_FILES
    }


def _copy_tables(
    source: Store, target: Store, table_dfs: Mapping[Table, DataFrame]
) -> None:
    # Version numbering restarts in the target, so drop marks that refer to source versions.
    version_marks = (SUMMARIZED_AT, *EXPIRY_MARKS)
    marks = {
        name: value for name, value in source.marks.items() if name not in version_marks
    }
    writes = (
        append(table, table_dfs[table], source.recorded_last_id(table))
        for table in table_dfs
    )
    target.commit(*writes, marks=marks)


def _remap_file_paths(rows: DataFrame, path_mapping: Mapping[str, str]) -> DataFrame:
    """Rewrite log file paths from the old root directories to the new ones."""

    def remap_path(path: Column) -> Column:
        candidates = (
            F.when(
                path.startswith(f"{old_root}/"),
                F.overlay(path, F.lit(path_mapping[old_root]), 1, len(old_root)),
            )
            for old_root in sorted(path_mapping, key=len, reverse=True)
        )
        return F.coalesce(*candidates, path)

    path_columns = {"source_file", "file_path"} & set(rows.columns)
    return rows.withColumns({name: remap_path(F.col(name)) for name in path_columns})


def _parse_snapshot_time(name: str) -> datetime | None:
    try:
        return datetime.strptime(name, SNAPSHOT_NAME_FORMAT)
    except ValueError:
        return None
