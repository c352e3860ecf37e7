"""Compact the small files left by frequent commits. Rows are unchanged and loads can run concurrently."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from natledger.operators.joins import estimate_size_in_bytes
from natledger.sources.filesystem import Folder
from natledger.store import Store, Table
from natledger.store.store import partition_of
from natledger.store.tables import MONTH

MAX_RECENT_WRITES = 32
SMALL_FOLDER_BYTES = 128 * 1024 * 1024
ROWS_PER_FILE = 4_000_000
# Each file is sorted by a single task, so also cap the in-memory size of its rows.
BYTES_PER_FILE = 512 * 1024 * 1024
# A month with fewer rows than this is written as one file, regardless of row width.
SHORT_MONTH_ROWS = 100_000
# Spark's partition value for rows with a null timestamp.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact(store: Store, max_recent_writes: int = MAX_RECENT_WRITES) -> None:
    """Compact every partition with more than ``max_recent_writes`` recent writes. Usually a no-op."""
    fragmented = {
        table: _find_fragmented_folders(store, table, max_recent_writes)
        for table in store.tables()
    }
    if writes := [
        store.merger(table, folders) for table, folders in fragmented.items() if folders
    ]:
        store.commit(*writes, relies_on=())


def get_file_layout(store: Store, table: Table) -> DataFrame:
    """Return ``files`` and ``rows`` counts per month and ``write``, excluding attached data."""
    _, compacted, recent = store.folders(table)
    df = store.scan(table, compacted + recent)
    files_df = df.select(MONTH, "write", F.input_file_name().alias("file"))
    files_by_folder = files_df.groupBy(files_df.columns).count().groupBy(MONTH, "write")
    return files_by_folder.agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )


def merge_small_files(
    store: Store, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> set[str]:
    """Compact each month's small files into time-sorted files, if that reduces the file count.

    Folders whose files average at least half the target size are skipped, so each run rewrites
    roughly the data loaded since the previous one. No task processes much more than one target-size
    file, however large the month. Returns the compacted months.
    """
    if table.key or not table.month_of:
        raise ValueError(f"{table.name} is not appended to by month")

    def estimate_file_count(folders: list[Row]) -> Fraction:
        num_rows = sum(stats.rows for stats in folders)
        num_bytes = sum(stats.bytes for stats in folders)
        count_by_size = min(
            Fraction(num_bytes, BYTES_PER_FILE),
            Fraction(num_rows, 2 * SHORT_MONTH_ROWS),
        )
        return max(Fraction(num_rows, rows_per_file), count_by_size)

    candidates_by_month = defaultdict(list)
    for folder in _find_underfilled_folders(store, table, rows_per_file):
        if 2 * estimate_file_count([folder]) < folder.files:
            candidates_by_month[folder[MONTH]].append(folder)
    writes = []
    single_file_folders = set()
    merged_months = set()
    for month, folders in candidates_by_month.items():
        target_file_count = math.ceil(estimate_file_count(folders))
        if sum(stats.files for stats in folders) <= target_file_count:
            continue
        merged_months.add(month)
        folder_names = set(map(_folder_name, folders))
        if target_file_count == 1:
            single_file_folders |= folder_names
        else:
            writes.append(store.merger(table, folder_names, target_file_count))
    if single_file_folders:
        writes.append(store.merger(table, single_file_folders, 1))
    if writes:
        store.commit(*writes, relies_on=())
    return merged_months


def _find_underfilled_folders(
    store: Store, table: Table, rows_per_file: int
) -> list[Row]:
    """Return ``get_file_layout`` rows plus ``bytes`` for folders with few rows per file.

    Only months with more than one such file are included. Size is estimated from the rows, because
    compaction would change the on-disk file size.
    """
    underfilled_df = get_file_layout(store, table).filter(
        f"rows / files < {rows_per_file} / 2"
    )
    file_counts = Counter()
    for folder in (folders := underfilled_df.collect()):
        file_counts[folder[MONTH]] += folder.files
    stats_by_folder = {
        _folder_name(row): row for row in folders if file_counts[row[MONTH]] > 1
    }
    if not stats_by_folder:
        return []
    df = store.scan(table, list(stats_by_folder))
    size_expr = estimate_size_in_bytes(df.select(table.columns)).alias("bytes")
    sizes = df.groupBy(MONTH, "write").agg(size_expr).collect()
    return [
        Row(**stats_by_folder[_folder_name(row)].asDict(), bytes=row.bytes)
        for row in sizes
    ]


def _folder_name(folder: Row) -> str:
    return f"write={folder.write}/{MONTH}={folder[MONTH] or NULL_MONTH_PARTITION}"


def _find_fragmented_folders(
    store: Store, table: Table, max_recent_writes: int
) -> set[str]:
    """Return the recent folders of fragmented partitions and the older folders to merge them with."""
    attached, compacted, recent = store.folders(table)
    write_counts = Counter(map(partition_of, recent))
    recent = [
        folder
        for folder in recent
        if write_counts[partition_of(folder)] > max_recent_writes
    ]
    if not recent:
        return set()
    partitions = set(map(partition_of, recent))
    if not table.key:
        return {*recent, *_find_small_compacted_folders(store, table, partitions)}
    if attached:
        return set().union(*store.folders(table))
    if table.bucket_by:
        partitions = set(
            store.scan(table, recent).agg(F.collect_set(table.bucket)).first()[0]
        )
    return {
        *recent,
        *(folder for folder in compacted if partition_of(folder) in partitions),
    }


def _find_small_compacted_folders(
    store: Store, table: Table, partitions: set[str]
) -> set[str]:
    """Return small folders from earlier compactions, in partitions with too many compacted folders."""
    (_, compacted, _), table_path = (
        store.folders(table),
        f"{store.root}/tables/{table.name}",
    )
    folder_counts = Counter(
        filter(partitions.__contains__, map(partition_of, compacted))
    )
    candidates = (
        folder
        for folder in compacted
        if folder_counts[partition_of(folder)] > MAX_RECENT_WRITES
    )
    sizes = {
        folder: Folder(store.spark, f"{table_path}/{folder}").size()
        for folder in candidates
    }
    return {folder for folder, size in sizes.items() if size < SMALL_FOLDER_BYTES}
