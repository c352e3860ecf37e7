"""Track log files by content fingerprint as log rotation renames, compresses and replaces them.

A *log* is the active file, such as ``a.log``, together with the rotated generations in the same
directory: ``a.log.1``, ``a.log.2.gz`` or ``a.log-20240315.gz``. Log files are append-only, so a
file's first bytes, its *head*, identify it under any of these names. The manifest stores a hash of
each head along with the file's read offsets. When files change, their heads are joined to the
records that no longer have an unchanged file, so the offsets carry over to the new path.

Files from different logs are never matched, even if their content is identical.

Spark estimates the size of a listing from its few root paths, and would broadcast any number of
files along with their heads. Joins over all files in a run are therefore hinted as sort-merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName
from natledger.functions.measures import coalesce_zero

# Compressed file extensions, mapped to Arrow codec names.
CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "lz4": "lz4", "zst": "zstd"}

_PACKED = rf"\.(?:{'|'.join(CODECS)})"
# A rotation suffix is either an index that increases with age, or a date with an optional hour.
_GENERATION = rf"(?:\.(\d{{1,7}})|-(\d{{8}}|\d{{10}}))?(?:{_PACKED})?\z"
_AFTER_ALL_DATES = 10**10


def is_compressed(path: ColumnOrName) -> Column:
    return F.substring_index(path, ".", -1).isin(*CODECS)


def base_log_path(path: ColumnOrName) -> Column:
    """Return the path without its rotation and compression suffixes."""
    return F.regexp_replace(path, _GENERATION, "")


def compare_with_manifest(
    listing: DataFrame, manifest: DataFrame, drain: bool
) -> DataFrame:
    """Full-join the listing to the manifest, adding the ``known`` record and ``has_changed``.

    A deleted file has a null ``mtime``. A file that previously failed to read counts as changed.
    If ``drain`` is set, so does a file with a deferred trailing line.
    """
    records = manifest.select("file_path", F.struct("*").alias("known"))
    is_unmodified = F.expr("mtime <=> known.mtime AND size_bytes <=> known.size_bytes")
    needs_drain = (
        F.expr("known.bytes_done < known.size_bytes")
        & ~is_compressed("file_path")
        & drain
    )
    has_changed = (
        ~is_unmodified | F.isnotnull("known.error") | needs_drain.eqNullSafe(True)
    )
    return listing.join(records, "file_path", "full").select(
        *("file_path", base_log_path("file_path").alias("log"), "mtime", "known"),
        has_changed.alias("has_changed"),
    )


def select_files_to_open(compared_files: DataFrame) -> DataFrame:
    """Select changed or deleted files, plus uncompressed siblings of a changed compressed file.

    Logs whose only changes are deletions are skipped, as they have nothing to load or track.
    """
    compressed = is_compressed("file_path")
    has_changed = F.col("has_changed")
    is_updated = has_changed & F.isnotnull("mtime")
    log_window = Window.partitionBy("log")
    should_open = has_changed & F.max(is_updated).over(
        log_window
    ) | ~compressed & F.max(is_updated & compressed).over(log_window)
    return (
        compared_files.withColumn("is_wanted", should_open)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def drop_compressed_duplicates(opened_files: DataFrame) -> DataFrame:
    """Return the changed files, excluding compressed copies whose original still exists.

    Rotation deletes the uncompressed original only once the copy is complete. A copy has the same
    head and either a matching name or size. It is loaded by the first run after the original is gone.
    """
    compressed = is_compressed("file_path")
    uncompressed_file = F.when(
        ~compressed & (F.length("head") > 0), F.struct("file_path", "size_bytes")
    )

    def is_original(candidate: Column) -> Column:
        name_matches = candidate["file_path"] == F.regexp_replace(
            "file_path", rf"{_PACKED}\z", ""
        )
        size_matches = candidate["size_bytes"] % 2**32 == F.col("gzip_size")
        return name_matches | size_matches & (candidate["file_path"] != F.col("log"))

    head_window = Window.partitionBy("log", "head")
    with_candidates = opened_files.withColumn(
        "alike", F.collect_list(uncompressed_file).over(head_window)
    )
    is_duplicate = (compressed & F.exists("alike", is_original)).eqNullSafe(True)
    return with_candidates.filter(F.col("has_changed") & ~is_duplicate).drop(
        "has_changed", "alike", "gzip_size"
    )


def resume_files(changes: DataFrame, displaced: DataFrame | None) -> DataFrame:
    """Return the existing files in the checkpointed ``changes``, with their resume offsets.

    ``lines_done`` and ``bytes_done`` come from the matching ``record``, which may have a different
    path. Candidates are the records in ``changes`` and the ``displaced`` records, whose file went
    missing in an earlier run. Pass ``None`` when there are no records of either kind.
    """
    files = changes.filter(F.isnotnull("mtime"))
    record = F.col("known").withField("is_displaced", F.lit(False))
    if displaced is None:
        files = files.withColumn("record", record)
    else:
        records = changes.filter(F.isnotnull("known")).select(record.alias("record"))
        records = records.union(
            displaced.select(F.struct("*", F.lit(True).alias("is_displaced")))
        )
        files = files.join(
            _match_files_to_records(_find_candidate_matches(files, records)).hint(
                "merge"
            ),
            "file_path",
            "left",
        )
    same_size = F.expr("size_bytes = record.size_bytes AND record.error IS NULL")
    is_fully_read = F.when(
        is_compressed("file_path"), is_compressed("record.file_path") & same_size
    ).otherwise(F.expr("size_bytes = nvl(record.bytes_done, 0)"))
    return files.withColumns(
        {
            "lines_done": coalesce_zero("record.lines_done"),
            "bytes_done": F.col("record.bytes_done"),
            "has_unread": F.isnull("error") & ~is_fully_read.eqNullSafe(True),
        }
    )


def has_moved() -> Column:
    """Return whether a resumed file matched a record other than its path's, or discarded that one."""
    is_own_record = F.expr("record.file_path = file_path AND NOT record.is_displaced")
    return ~F.coalesce(is_own_record, coalesce_zero("known.lines_done") == 0)


def with_scan_errors(
    resumed_files: DataFrame, scan_errors: DataFrame | None
) -> DataFrame:
    """Fill ``error`` with the scan error, if any, for files that opened successfully."""
    if scan_errors is None:
        return resumed_files
    joined = resumed_files.join(
        scan_errors.toDF("file_path", "scan_error"), "file_path", "left"
    )
    return joined.withColumn("error", F.coalesce("error", "scan_error")).drop(
        "scan_error"
    )


def find_new_failures(resumed_files: DataFrame) -> DataFrame:
    """Return the ``source_file`` and ``error`` of failures not already seen in the previous run."""
    is_known_failure = "error <=> known.error AND mtime <=> known.mtime AND size_bytes <=> known.size_bytes"
    new_failures = resumed_files.filter(
        f"error IS NOT NULL AND NOT ({is_known_failure})"
    )
    return new_failures.select(F.col("file_path").alias("source_file"), "error")


def with_fingerprints(resumed_files: DataFrame) -> DataFrame:
    """Add ``head_bytes`` and ``head_hash``, using the recorded values if a file failed to open."""
    head_hash = F.when(F.isnotnull("head"), F.xxhash64("head"))
    return resumed_files.withColumns(
        {
            "head_bytes": F.coalesce(F.length("head"), "record.head_bytes"),
            "head_hash": F.coalesce(head_hash, "record.head_hash"),
        }
    )


def mark_drained(entries: DataFrame) -> DataFrame:
    """Advance ``bytes_done`` to the end of each readable uncompressed file after a draining run.

    This applies even if the run only found the end of a line that was already stored.
    """
    end_offset = F.when(
        ~is_compressed("file_path") & F.isnull("error"), F.col("size_bytes")
    )
    return entries.withColumn("bytes_done", F.greatest("bytes_done", end_offset))


def reconcile_manifest_records(
    resumed_files: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classify the old records once every resumed file of the affected logs has a new record.

    Returns the manifest records whose content moved and whose path was not reused, those whose path
    was overwritten and whose content was not found, and the displaced records that matched a file.
    """
    matched = resumed_files.filter(F.isnotnull("record")).select("record.*")
    matched_in_manifest = matched.filter("NOT is_displaced")
    overwritten = resumed_files.filter(
        "known.lines_done > 0 AND known.head_hash IS NOT NULL"
    )
    return (
        matched_in_manifest.join(
            resumed_files.select("file_path"), "file_path", "left_anti"
        ),
        overwritten.select("known.*").join(
            matched_in_manifest, "file_path", "left_anti"
        ),
        matched.filter("is_displaced"),
    )


def _find_candidate_matches(files: DataFrame, records: DataFrame) -> DataFrame:
    """Pair each ``file_path`` with every ``record`` that it could resume from.

    A head recorded while the file was short is only a prefix of the current head. Each file is
    therefore hashed once per head length in its log's records, which keeps the join an equi-join.
    If either side has no head, a file can only match the record for its own path.
    """
    join_keys = ["log", "head_bytes", "head_hash"]
    fingerprints = records.filter(
        "record.lines_done > 0 AND record.head_bytes > 0"
    ).select(
        base_log_path("record.file_path").alias("log"),
        "record.head_bytes",
        "record.head_hash",
        "record",
    )
    is_long_enough = is_compressed("file_path") | F.expr(
        "size_bytes >= nvl(record.bytes_done, 0)"
    )
    content_matches = (
        files.join(
            fingerprints.select("log", "head_bytes").distinct().hint("merge"), "log"
        )
        .withColumn(
            "head_hash", F.xxhash64(F.substring("head", 1, F.col("head_bytes")))
        )
        .join(fingerprints.hint("merge"), join_keys)
        .filter(
            is_long_enough
            & (_rotation_rank("file_path") >= _rotation_rank("record.file_path"))
        )
        .filter("NOT record.is_displaced OR file_path != log")
    )
    path_matches = files.join(
        records.hint("merge"), F.expr("file_path = record.file_path")
    ).filter(
        "NOT record.is_displaced"
        " AND (head IS NULL OR record.head_hash IS NULL AND size_bytes >= record.size_bytes)"
    )
    return content_matches.select(
        "file_path", "record", F.lit(False).alias("is_guess")
    ).union(path_matches.select("file_path", "record", F.lit(True)))


def _match_files_to_records(candidates: DataFrame) -> DataFrame:
    """Greedily match files to records one-to-one.

    Generations with the same head are disambiguated by their order, which rotation preserves: the
    oldest record is matched to its oldest candidate file, and so on.
    """
    sortable_candidate = F.struct(
        "is_guess",
        "record.is_displaced",
        (-_rotation_rank("record.file_path")).alias("record_order"),
        (-_rotation_rank("file_path")).alias("file_order"),
        (~is_compressed("file_path")).alias("is_plain"),
        "file_path",
        "record",
    )

    def add_if_unmatched(acc: Column, candidate: Column) -> Column:
        def has_conflict(other: Column) -> Column:
            return (other["file_path"] == candidate["file_path"]) | (
                other["record"] == candidate["record"]
            )

        return F.when(F.exists(acc, has_conflict), acc).otherwise(
            F.concat(acc, F.array(candidate))
        )

    by_log = candidates.groupBy(base_log_path("file_path"))
    sorted_candidates = by_log.agg(
        F.sort_array(F.collect_list(sortable_candidate)).alias("choices")
    )
    matches = F.aggregate("choices", F.slice("choices", 1, 0), add_if_unmatched)
    return sorted_candidates.select(F.inline(matches)).select("file_path", "record")


def _rotation_rank(path: str) -> Column:
    """Return a rank that is 0 for the active file and increases with each older generation."""
    index, date_suffix = (
        F.regexp_extract(path, _GENERATION, group).try_cast("long") for group in (1, 2)
    )
    return F.coalesce(index + 1, _AFTER_ALL_DATES - date_suffix, F.lit(0))
