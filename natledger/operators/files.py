"""Queries over a log directory tree's file listing, log lines and load manifest.

Paths in a listing are relative and start with the name of their root directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero
from natledger.functions.text import strip
from natledger.functions.times import timestamp_lit
from natledger.operators.joins import broadcast_if_small, prepare_lookup_table
from natledger.operators.parsing import ACCEPTED, BLANK, REJECT_REASONS

LOG_SUFFIX = ".log"
ARCHIVE_FOLDER = "archived"
ARCHIVE_RETENTION_DAYS = 365
LAST_LINE_WIDTH = 100
# Audit columns that are only needed to update the manifest.
AUDIT_PROGRESS_COLUMNS = ("last_line_no", "last_byte")


def is_watched(path_col: str) -> Column:
    """Return whether a file's path has the form ``root/folder/name.log``."""
    return (_path_depth(path_col) == 3) & F.col(path_col).endswith(LOG_SUFFIX)


def folder_name(path_col: str) -> Column:
    """Return the name of a file's parent folder."""
    return F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)


def get_watched_files(listing: DataFrame) -> DataFrame:
    return listing.filter(~F.col("is_dir") & is_watched("file_path"))


def get_hotspot_folders(listing: DataFrame) -> DataFrame:
    """Return the ``dir_path`` and ``name`` of every directory directly under a root."""
    return listing.filter(F.col("is_dir") & (_path_depth("file_path") == 2)).select(
        F.col("file_path").alias("dir_path"),
        F.substring_index("file_path", "/", -1).alias("name"),
    )


def find_pending_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find new files and those whose mtime differs from the manifest, with a reason and offsets.

    A file that shrank is treated as replaced and reread from the start. ``bytes_done`` is null
    when only ``lines_done`` is known.
    """
    known_files = manifest.select(
        "file_path",
        F.col("mtime").alias("known_mtime"),
        F.col("size_bytes").alias("known_size"),
        "lines_done",
        "bytes_done",
    )
    size = F.col("size_bytes")
    known_size = F.col("known_size")
    reason = (
        F.when(known_size.isNull(), "new")
        .when(size > known_size, "grown")
        .when(size < known_size, "shrunk")
        .otherwise("touched")
    )
    return (
        files.join(known_files, "file_path", "left")
        .filter("NOT mtime <=> known_mtime")
        .select(
            "file_path",
            folder_name("file_path").alias("source_dir"),
            "mtime",
            "size_bytes",
            reason.alias("reason"),
            coalesce_zero(F.when(size >= known_size, F.col("lines_done"))).alias(
                "lines_done"
            ),
            F.when(size >= known_size, F.col("bytes_done")).alias("bytes_done"),
        )
    )


def filter_unread_lines(
    lines: DataFrame, pending: DataFrame, skip_partial_lines: bool
) -> DataFrame:
    """Return the unread lines of the checkpointed ``pending`` files, with their ``file_mtime``."""
    progress = pending.select(
        F.col("file_path").alias("source_file"),
        F.col("mtime").alias("file_mtime"),
        "lines_done",
    )
    lines = lines.drop("file_mtime").join(broadcast_if_small(progress), "source_file")
    unread = lines.filter(F.col("line_no") > F.col("lines_done")).drop("lines_done")
    return unread.filter("has_newline") if skip_partial_lines else unread


def build_manifest_entries(pending: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the pending files with their line and byte offsets advanced past the audited lines."""
    read_offsets = audit.select(
        F.col("source_file").alias("file_path"), *AUDIT_PROGRESS_COLUMNS
    )
    bytes_done = F.when(F.isnull("last_line_no"), F.col("bytes_done")).otherwise(
        F.col("last_byte")
    )
    progress = {
        "lines_done": F.greatest("lines_done", "last_line_no"),
        "bytes_done": bytes_done,
    }
    return pending.join(read_offsets, "file_path", "left").withColumns(progress)


def get_latest_log_files(listing: DataFrame) -> DataFrame:
    """Return the log count and latest log file of each hotspot folder with logs at any depth."""
    return (
        _filter_log_files(listing)
        .filter(_path_depth("file_path") > 2)
        .groupBy(F.substring_index("file_path", "/", 2).alias("dir_path"))
        .agg(
            F.count("*").alias("log_count"),
            F.max(F.struct("mtime", "file_path")).alias("file"),
        )
        .select(
            "dir_path",
            "log_count",
            "file.mtime",
            F.col("file.file_path").alias("source_file"),
        )
    )


def build_folder_inventory(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each hotspot folder's log count, latest log file and that file's last line."""
    latest_files = get_latest_log_files(listing)
    last_lines = (
        lines.join(
            prepare_lookup_table(latest_files.select("source_file")),
            "source_file",
            "left_semi",
        )
        .groupBy("source_file")
        .agg(F.max_by("line_text", "line_no").alias("last_line"))
    )
    return (
        get_hotspot_folders(listing)
        .join(latest_files.join(last_lines, "source_file", "left"), "dir_path", "left")
        .select(
            "dir_path",
            coalesce_zero("log_count").alias("log_count"),
            F.substring_index("source_file", "/", -1).alias("newest_file"),
            F.col("mtime").alias("newest_mtime"),
            F.substring(strip("last_line"), 1, LAST_LINE_WIDTH).alias("last_line"),
        )
    )


def get_archived_files(
    listing: DataFrame, now: datetime, retention_days: int = ARCHIVE_RETENTION_DAYS
) -> DataFrame:
    """Return archived log files with their age in whole days and whether they have expired."""
    age_seconds = (timestamp_lit(now) - F.col("mtime")).cast("decimal(20,6)")
    age_days = F.floor(F.floor(age_seconds).cast("long") / 86400)
    return (
        _filter_log_files(listing)
        .filter(F.concat(F.lit("/"), "file_path").contains(f"/{ARCHIVE_FOLDER}/"))
        .select(
            "file_path",
            "size_bytes",
            age_days.alias("age_days"),
            (age_days > retention_days).alias("expired"),
        )
    )


def audit_files(validated: DataFrame) -> DataFrame:
    """Count each file's total, blank and accepted lines, and its rejected lines by reason."""
    verdict = F.col("verdict")
    line_end = (
        F.col("line_end")
        if "line_end" in validated.columns
        else F.lit(None).cast("long")
    )
    return validated.groupBy("source_file").agg(
        F.count("*").alias("lines_read"),
        F.count_if(verdict == BLANK).alias("blank_lines"),
        F.count_if(verdict == ACCEPTED).alias("accepted_lines"),
        *(F.count_if(verdict == reason).alias(reason) for reason in REJECT_REASONS),
        F.max("line_no").alias("last_line_no"),
        F.max(line_end).alias("last_byte"),
    )


def _filter_log_files(listing: DataFrame) -> DataFrame:
    return listing.filter(~F.col("is_dir") & F.col("file_path").endswith(LOG_SUFFIX))


def _path_depth(path_col: str) -> Column:
    """Return the number of components in a path."""
    return (
        F.octet_length(path_col) - F.octet_length(F.replace(path_col, F.lit("/"))) + 1
    )
