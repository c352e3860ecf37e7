"""Load raw log lines into connections, hotspots, users and the other output tables.

Each batch is parsed once and staged. All derived rows are committed atomically with the manifest
entries that mark its lines as read, so each line is processed exactly once even if a file is
resubmitted or a run is interrupted. Counts, sizes and maximum ids are collected as observed
metrics during writes, so they need no extra Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import total
from natledger.functions.times import timestamp_lit
from natledger.jobs.compaction import compact
from natledger.jobs.config import LoaderConfig
from natledger.jobs.registry import activate_folders, build_registration_write
from natledger.operators import rotation
from natledger.operators.documents import (
    build_cache_entries,
    build_search_documents,
    filter_unexpired,
)
from natledger.operators.events import (
    build_failure_events,
    build_file_events,
    get_file_outcomes,
)
from natledger.operators.files import (
    audit_files,
    folder_name,
    build_manifest_entries,
    find_pending_files,
    filter_unread_lines,
)
from natledger.operators.hotspots import (
    hotspots_from_logs,
    reject_unknown_hosts,
    with_hotspot_id,
)
from natledger.operators.joins import fits_broadcast, screened_by, filter_by_batch_keys
from natledger.operators.ordering import assign_increasing_ids, assign_sequential_ids
from natledger.operators.parsing import (
    PREVIEW_LINES,
    LineFormat,
    get_accepted_lines,
    validate_lines,
    preview_lines,
    get_rejected_lines,
)
from natledger.operators.users import (
    USER_KEY,
    aggregate_users_by_host,
    aggregate_users,
    upsert_devices,
    build_user_upserts,
)
from natledger.session import (
    Materializer,
    checkpoint,
    run_with_prefetch,
    materialize_with_metrics,
    run_concurrently,
    staging_area,
)
from natledger.sources.log_files import (
    LogFiles,
    LogSource,
    LogTree,
    NumberedLines,
    ScanSize,
    number_lines,
    scan_size_aggregates,
)
from natledger.store import Store, Table, Write, append, replace, upsert
from natledger.store.tables import (
    ALIASES,
    CONNECTION_CACHE,
    CONNECTIONS,
    DEVICES,
    DISPLACED_FILES,
    HOTSPOTS,
    MANIFEST,
    QUARANTINE,
    SEARCH_DOCUMENTS,
    SYSTEM_LOG,
    USERS,
)

# Above this many users, don't broadcast their stored rows; a backlog would do so for every batch.
MAX_BROADCAST_USERS = 10_000


def load_files(
    store: Store,
    paths: Sequence[str],
    config: LoaderConfig,
    now: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Load logs from file paths, directories or glob patterns. See ``load_source``."""
    return load_source(store, LogFiles(store.spark, paths), config, now, dry_run)


def sync_tree(
    store: Store,
    tree: LogTree,
    config: LoaderConfig,
    now: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Register a log tree's new folders as hotspots and load its files. See ``load_source``."""
    if not dry_run:
        store.retrying(lambda: activate_folders(store, tree.folders(), now))
    source = tree.with_generations() if config.follow_rotation else tree
    return load_source(store, source, config, now, dry_run)


def load_source(
    store: Store,
    source: LogSource,
    config: LoaderConfig,
    now: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Incrementally load the files that were created, appended to or replaced since the last run.

    A file renamed or compressed by log rotation resumes from its last read position.

    Returns each file's outcome. An unreadable file is logged as an ERROR once and retried on every
    run. A dry run writes nothing and instead previews how each file's first lines would parse.
    """
    if dry_run:
        return preview_lines(source.first_lines(PREVIEW_LINES), config.line_format)
    store.retrying(lambda: _load_pending_batches(store, source, config, now))
    return _read_file_outcomes(store, now)


def load_table(
    store: Store,
    files: DataFrame,
    lines: DataFrame,
    config: LoaderConfig,
    now: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Load logs that a shipper delivers as tables of files and numbered lines. See ``load_source``."""
    if dry_run:
        return preview_lines(
            lines.withColumn("file_mtime", timestamp_lit(now)), config.line_format
        )
    pending, file_count = materialize_with_metrics(
        find_pending_files(files, store.read(MANIFEST)), F.count("*")
    )
    if file_count:
        unread = filter_unread_lines(lines, pending, config.hold_back_unfinished)
        with staging_area(store.spark) as stage:
            validated = assign_increasing_ids(
                validate_lines(unread, config.line_format), materialize=stage
            )
            writes, audit = _build_line_writes(
                store, NumberedLines(*validated), config, now
            )
            null_columns = dict.fromkeys(
                ("head_bytes", "head_hash", "error"), F.lit(None)
            )
            entries = build_manifest_entries(pending, audit).withColumns(null_columns)
            store.commit(*writes, upsert(MANIFEST, entries))
        compact(store)
    return _read_file_outcomes(store, now)


def iter_pending_batches(
    store: Store,
    source: LogSource,
    config: LoaderConfig,
    materialize: Materializer = checkpoint,
) -> Iterator[tuple[DataFrame, ScanSize, bool]]:
    """Yield the changed files, as returned by ``resume_files``, in batches of one commit each.

    Each batch comes with its scan size and whether any file in the run has moved. Manifest records
    move between the rotated files of a log, so those files always share a batch. If there are
    multiple batches, ``materialize`` persists the files with their ``batch`` number.
    """
    should_drain = not config.hold_back_unfinished
    compared = rotation.compare_with_manifest(
        source.listing(), store.read(MANIFEST), should_drain
    )
    repartitioned = compared.repartition(
        store.spark.sparkContext.defaultParallelism, "log"
    )
    changes = rotation.drop_compressed_duplicates(
        source.with_heads(rotation.select_files_to_open(repartitioned))
    )
    changes, file_count, total_bytes, known_count = materialize_with_metrics(
        changes, F.count("mtime"), total("size_bytes"), F.count("known")
    )
    if not file_count:
        return
    if known_count or store.has(DISPLACED_FILES):
        resumed = rotation.resume_files(changes, store.read(DISPLACED_FILES))
        metrics = *scan_size_aggregates(F.col("has_unread")), F.bool_or(
            rotation.has_moved()
        )
        files, unread_count, total_bytes, any_moved = materialize_with_metrics(
            resumed, *metrics
        )
    else:
        files = rotation.resume_files(changes, None)
        unread_count = file_count
        any_moved = False
    num_batches = math.ceil(file_count / config.files_per_batch)
    scan_size = ScanSize(
        math.ceil(unread_count / num_batches), total_bytes // num_batches
    )
    batch_col = F.lit(0)
    if num_batches > 1:
        files = materialize(_assign_batches(files, config.files_per_batch))
        batch_col = F.col("batch")
    for batch_id in range(num_batches):
        yield files.filter(batch_col == batch_id), scan_size, any_moved


def quarantine_rejects(
    store: Store, lines: DataFrame, line_format: LineFormat, now: datetime
) -> DataFrame:
    """Quarantine the lines that fail validation and return the valid lines, parsed."""
    validated = validate_lines(
        lines.withColumn("file_mtime", timestamp_lit(now)), line_format
    )
    store.commit(append(QUARANTINE, get_rejected_lines(validated)))
    return get_accepted_lines(validated)


def replay_quarantine(store: Store, config: LoaderConfig, now: datetime) -> None:
    """Revalidate quarantined lines, for example with another dialect or after adding an alias.

    Lines that now pass are loaded and removed from quarantine; the rest stay with updated reasons.
    """
    file_mtimes = store.read(MANIFEST).select(
        F.col("file_path").alias("source_file"), "mtime"
    )
    lines = (
        store.read(QUARANTINE)
        .join(file_mtimes, "source_file", "left")
        .select(
            "source_file",
            "line_no",
            F.col("raw_line").alias("line_text"),
            F.coalesce("file_mtime", "mtime", timestamp_lit(now)).alias("file_mtime"),
        )
    )
    validated, last_row = assign_increasing_ids(
        validate_lines(lines, config.line_format)
    )
    validated, registry_writes = _assign_hotspots(store, validated, config, now)
    store.commit(
        *registry_writes,
        *_build_connection_writes(store, validated, last_row, config, now),
        *_build_user_device_writes(
            store, aggregate_users(get_accepted_lines(validated)), config.outputs, now
        ),
        replace(QUARANTINE, get_rejected_lines(validated)),
    )


def merge_users(store: Store, parsed: DataFrame, now: datetime) -> None:
    """Aggregate parsed lines into the users table only, registering any new hosts."""
    users_by_host = checkpoint(aggregate_users_by_host(parsed))
    registry_write = build_registration_write(
        store,
        hotspots_from_logs(users_by_host.select("hotspot_name", "first_line.*")),
        now,
    )
    user_stats = with_hotspot_id(users_by_host, registry_write.rows).drop(
        "hotspot_name", "first_line"
    )
    store.commit(
        registry_write, *_build_user_device_writes(store, user_stats, ["users"], now)
    )


def merge_devices(store: Store, connections: DataFrame) -> None:
    """Aggregate a batch of connections into the devices table only."""
    store.commit(
        *_build_user_device_writes(store, aggregate_users(connections), ["devices"])
    )


def import_connections(store: Store, connections: DataFrame) -> None:
    """Append prebuilt connection rows, such as another system's history, partitioned by month."""
    missing_columns = {"source_file", "line_no"} - set(connections.columns)
    rows = connections.withColumns({name: F.lit(None) for name in missing_columns})
    store.commit(append(CONNECTIONS, rows))


def _assign_batches(files: DataFrame, files_per_batch: int) -> DataFrame:
    """Assign each log's files to the ``batch`` of its first file, and rebalance by batch."""
    indexed = assign_sequential_ids(
        files.select("log").orderBy("log"), "place", after=-1
    )
    log_batches = indexed.groupBy("log").agg(
        F.expr(f"min(place) div {files_per_batch} AS batch")
    )
    return files.join(log_batches.hint("merge"), "log").hint("rebalance", "batch")


def _load_pending_batches(
    store: Store, source: LogSource, config: LoaderConfig, now: datetime
) -> None:
    """Load pending batches. Reads don't depend on the store, so they overlap the previous write."""

    @contextmanager
    def read_batch(
        files: DataFrame, scan_size: ScanSize, any_moved: bool
    ) -> Iterator[tuple]:
        with staging_area(store.spark) as stage:
            scanned = source.scan(
                files.filter("has_unread").drop("known", "record"), scan_size
            )
            yield files, number_lines(
                validate_lines(scanned, config.line_format), stage
            ), any_moved

    def commit_batch(batch: tuple[DataFrame, NumberedLines, bool]) -> None:
        files, lines, any_moved = batch
        if config.hold_back_unfinished:
            lines = lines._replace(rows=lines.rows.filter("has_newline"))
        files = rotation.with_scan_errors(files, lines.unreadable)
        failures = build_failure_events(rotation.find_new_failures(files), now)
        writes, audit = _build_line_writes(store, lines, config, now, failures)
        writes += _build_manifest_writes(files, audit, config, any_moved)
        store.commit(*writes, relies_on=(HOTSPOTS, MANIFEST, USERS, DEVICES))
        compact(store)

    with staging_area(store.spark) as stage:
        batches = iter_pending_batches(
            store, source, config, partial(stage, partition_by="batch")
        )
        run_with_prefetch(
            store.spark, (read_batch(*batch) for batch in batches), commit_batch
        )


def _build_manifest_writes(
    files: DataFrame, audit: DataFrame, config: LoaderConfig, any_moved: bool
) -> list[Write]:
    entries = rotation.with_fingerprints(build_manifest_entries(files, audit))
    if not config.hold_back_unfinished:
        entries = rotation.mark_drained(entries)
    if not any_moved:
        return [upsert(MANIFEST, entries)]
    vacated, displaced, rematched = rotation.reconcile_manifest_records(files)
    return [
        upsert(MANIFEST, entries, vacated),
        upsert(DISPLACED_FILES, displaced, rematched),
    ]


def _build_line_writes(
    store: Store,
    lines: NumberedLines,
    config: LoaderConfig,
    now: datetime,
    failures: DataFrame | None = None,
) -> tuple[list[Write], DataFrame]:
    """Return all non-manifest writes for a batch of validated lines, and the per-file audit."""
    validated, registry_writes = _assign_hotspots(store, lines.rows, config, now)
    output_lines = validated
    if "origin" in validated.columns:
        output_lines = validated.withColumn("source_file", F.col("origin"))
    audit, connection_writes, user_device_writes = run_concurrently(
        store.spark,
        lambda: checkpoint(audit_files(validated)),
        lambda: _build_connection_writes(
            store, output_lines, lines.last_row, config, now
        ),
        lambda: _build_user_device_writes(
            store, aggregate_users(get_accepted_lines(validated)), config.outputs, now
        ),
    )
    events = build_file_events(audit, now)
    log_write = append(
        SYSTEM_LOG, events if failures is None else events.union(failures)
    )
    quarantine_write = append(QUARANTINE, get_rejected_lines(output_lines))
    return [
        *registry_writes,
        *connection_writes,
        *user_device_writes,
        quarantine_write,
        log_write,
    ], audit


def _assign_hotspots(
    store: Store, validated: DataFrame, config: LoaderConfig, now: datetime
) -> tuple[DataFrame, list[Write]]:
    """Return the lines with ``hotspot_id`` added, and any write needed to register new hosts."""
    if config.host_from_folder:
        validated = validated.withColumn("hotspot_name", folder_name("source_file"))
    if not config.register_hosts:
        return (
            reject_unknown_hosts(validated, store.read(ALIASES), store.read(HOTSPOTS)),
            [],
        )
    registry_write = build_registration_write(
        store, hotspots_from_logs(get_accepted_lines(validated)), now
    )
    is_unchanged = registry_write.last_id == store.recorded_last_id(HOTSPOTS)
    return with_hotspot_id(validated, registry_write.rows), (
        [] if is_unchanged else [registry_write]
    )


def _build_connection_writes(
    store: Store,
    validated: DataFrame,
    last_row: int,
    config: LoaderConfig,
    now: datetime,
) -> list[Write]:
    """Build connection, document and cache writes for accepted lines, with ids from ``row_no``."""
    last_id = store.last_id(CONNECTIONS)
    connections = get_accepted_lines(validated).withColumns(
        {
            "id": F.col("row_no") + last_id,
            "raw_line": F.when(F.lit(config.keep_raw_lines), F.col("raw_line")),
            "created_at": timestamp_lit(now),
        }
    )
    writes = [append(CONNECTIONS, connections, last_id + last_row)]
    if "search_documents" in config.outputs:
        writes.append(append(SEARCH_DOCUMENTS, build_search_documents(connections)))
    if "cache" in config.outputs:
        writes.append(
            _build_cache_write(store, build_cache_entries(connections, now), now)
        )
    return writes


def _build_cache_write(store: Store, entries: DataFrame, now: datetime) -> Write:
    """Upsert entries and evict expired ones, so the cache holds at most an hour of loads."""
    if not store.holds_any(CONNECTION_CACHE, F.col("expires_at") <= timestamp_lit(now)):
        return upsert(CONNECTION_CACHE, entries)
    existing = store.read(CONNECTION_CACHE)
    grouped = filter_unexpired(existing, now).unionByName(entries).groupBy("cache_key")
    latest = F.max_by(
        F.struct(*CONNECTION_CACHE.columns), F.struct("expires_at", "connection_id")
    )
    return replace(
        CONNECTION_CACHE, grouped.agg(latest.alias("entry")).select("entry.*")
    )


def _build_user_device_writes(
    store: Store,
    user_stats: DataFrame,
    outputs: Collection[str],
    now: datetime | None = None,
) -> list[Write]:
    """Build upserts for users, devices or both, reading only the buckets of the batch's MACs."""
    if not {"users", "devices"} & set(outputs):
        return []
    metrics = F.count("*"), fits_broadcast(user_stats), F.collect_set(USERS.bucket)
    user_stats, user_count, can_broadcast, buckets = materialize_with_metrics(
        user_stats, *metrics
    )

    def read_affected_rows(table: Table, keys: Sequence[str]) -> DataFrame:
        if not can_broadcast:
            return filter_by_batch_keys(
                store.read_buckets(table, buckets), user_stats, keys
            )
        prefilter = partial(screened_by, batch=user_stats, key=table.bucket_by)
        return store.read_buckets(table, buckets, prefilter)

    writes = []
    if "users" in outputs:
        existing = read_affected_rows(USERS, USER_KEY)
        existing = (
            existing.hint("merge") if user_count > MAX_BROADCAST_USERS else existing
        )
        users, last_id = build_user_upserts(
            existing, user_stats, store.last_id(USERS), now
        )
        writes.append(upsert(USERS, users, last_id=last_id))
    if "devices" in outputs:
        writes.append(
            upsert(
                DEVICES,
                upsert_devices(read_affected_rows(DEVICES, DEVICES.key), user_stats),
            )
        )
    return writes


def _read_file_outcomes(store: Store, now: datetime) -> DataFrame:
    return get_file_outcomes(
        store.read(SYSTEM_LOG).filter(F.col("created_at") == timestamp_lit(now))
    )
