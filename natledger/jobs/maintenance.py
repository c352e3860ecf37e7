"""Retention, compaction and repair jobs. Each rewrites only the affected month partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import total
from natledger.functions.times import timestamp_lit, start_of_day
from natledger.jobs.backup import Backups, compare_months
from natledger.jobs.compaction import compact, get_file_layout, merge_small_files
from natledger.jobs.config import LoaderConfig
from natledger.jobs.expiry import build_retention_marks
from natledger.jobs.summaries import (
    SUMMARIES,
    SUMMARIZED_AT,
    build_full_summary_writes,
    build_summary_refresh_writes,
)
from natledger.operators.cleaning import (
    is_incomplete,
    is_future_dated,
    redate,
    backfill_from_raw_line,
)
from natledger.operators.documents import get_index_partitions
from natledger.operators.files import get_archived_files
from natledger.operators.parsing import LineFormat
from natledger.operators.periods import (
    month_partition_name,
    get_month_partitions,
    filter_date_range,
    expand_to_full_months,
)
from natledger.operators.retention import (
    RetentionPolicy,
    find_expired_connections,
    find_expired_summaries,
    find_overdue_connections,
    apply_connection_retention,
)
from natledger.operators.summaries import compute_daily_counts
from natledger.session import checkpoint
from natledger.store import (
    ConcurrentCommitError,
    Store,
    Table,
    Write,
    append,
    replace,
    upsert,
)
from natledger.store.tables import (
    CONNECTION_CACHE,
    CONNECTION_ROWS,
    CONNECTIONS,
    DAILY_SUMMARIES,
    DISPLACED_FILES,
    MONTH,
    MONTHLY_SUMMARIES,
    QUARANTINE,
    RETIRED_COUNTS,
    SEARCH_DOCUMENTS,
)

EXPIRED_FILES = Table(
    "expired_files", "file_path STRING, size_bytes BIGINT, age_days BIGINT"
)


def run_nightly_maintenance(
    store: Store, backups: Backups, now: datetime, config: LoaderConfig | None = None
) -> str:
    """Snapshot the current store version, enforce retention and return the snapshot name.

    If the loader's ``config`` is given, the snapshot includes it and the log files for recovery.
    Loads can run concurrently: the snapshot excludes them and retention does not roll them back.
    """
    snapshot_name = backups.take(store, now, config=config)
    enforce_retention(store, RetentionPolicy(now.date()))
    return snapshot_name


def enforce_retention(store: Store, policy: RetentionPolicy) -> None:
    """Summarise, then drop expired data, retrying if old connections are loaded in between."""

    def summarize_and_drop() -> None:
        prepare_retention(store)
        drop_expired(store, policy)

    store.retrying(summarize_and_drop)
    store.retrying(lambda: compact(store))


def compact_connections(store: Store, source: DataFrame | None = None) -> DataFrame:
    """Compact the small files in each month partition and report whether any rows changed.

    Returns, per month, the load and file counts before compaction and the file, row and byte
    counts after it. ``differing_rows`` compares the compacted months with their previous version,
    or all months with ``source`` if given. Readers and loaders can run concurrently. Adopted files
    are neither compacted nor counted.
    """
    layout_before = get_file_layout(store, CONNECTIONS).groupBy(MONTH)
    layout_before = layout_before.agg(
        F.count("*").alias("load_count"), F.sum("files").alias("files_before")
    )
    months = store.retrying(lambda: merge_small_files(store, CONNECTIONS))
    target = connections = store.read(CONNECTIONS)
    if source is None:
        uncompacted = Store(store.spark, store.root, store.version - bool(months)).read(
            CONNECTIONS
        )
        source, target = (
            df.filter(F.col(MONTH).isin(months)) for df in (uncompacted, connections)
        )
    layout_after = (
        get_file_layout(store, CONNECTIONS)
        .groupBy(MONTH)
        .agg(F.sum("files").alias("files_after"))
    )
    size_aggs = F.count("*").alias("row_count"), total("packet_size").alias(
        "total_bytes"
    )
    return (
        layout_before.join(layout_after, MONTH, "full")
        .join(connections.groupBy(MONTH).agg(*size_aggs), MONTH, "full")
        .join(compare_months(CONNECTION_ROWS, source, target), MONTH, "full")
        .fillna(0)
    )


def prepare_retention(store: Store) -> None:
    """Update the summaries before retention deletes their connections. Drops nothing.

    After the first run, only periods with new connections since the previous run are recomputed.
    """
    store.create(DAILY_SUMMARIES, MONTHLY_SUMMARIES)
    tables = list(filter(store.has, SUMMARIES))
    last_summarized = _get_last_summarized_store(store)
    if all(map(last_summarized.has, tables)):
        new_connections = store.added_since(CONNECTIONS, last_summarized)
        writes = build_summary_refresh_writes(
            store, store.read(CONNECTIONS), new_connections
        )
    else:
        writes = build_full_summary_writes(store, tables)
    store.commit(*writes, marks={SUMMARIZED_AT: store.version}, relies_on=tables)


def drop_expired(store: Store, policy: RetentionPolicy) -> None:
    """Delete expired connections, raw lines, summaries and documents from the store.

    Raises ``ConcurrentCommitError`` if this would drop a connection that ``prepare_retention``
    hasn't summarised. Daily counts of the dropped connections are saved in the same commit, so
    each connection is always counted exactly once.

    A quarantined line's age is based on its file's modification time when it was read. A loader
    can run concurrently; the tables it compacts frequently are updated in separate short commits.
    """
    [(_, last_day)] = expand_to_full_months(
        [(policy.connections_from, policy.connections_from)]
    )
    unsummarized = store.added_since(CONNECTIONS, _get_last_summarized_store(store))
    if not filter_date_range(unsummarized, last=last_day).isEmpty():
        raise ConcurrentCommitError(
            "old connections have come since the last prepare_retention"
        )
    overdue_months = get_month_partitions(
        find_overdue_connections(store.read(CONNECTIONS), policy)
    )
    writes = [
        store.rewrite(
            CONNECTIONS,
            overdue_months,
            lambda df: apply_connection_retention(df, policy),
        )
    ]
    writes += _build_summary_retention_writes(store, policy)
    if store.has(SEARCH_DOCUMENTS):
        is_retained = F.col("index_day") >= f"{policy.connections_from:%Y.%m.%d}"
        expired_days = get_index_partitions(
            store.read(SEARCH_DOCUMENTS).filter(~is_retained)
        )
        writes.append(
            store.rewrite(
                SEARCH_DOCUMENTS, expired_days, lambda df: df.filter(is_retained)
            )
        )
    store.commit(
        *writes,
        marks=build_retention_marks(store, policy.connections_from),
        relies_on=SUMMARIES,
    )
    _drop_rows(
        store,
        QUARANTINE,
        F.col("file_mtime") < timestamp_lit(start_of_day(policy.raw_lines_from)),
    )
    _drop_rows(
        store,
        DISPLACED_FILES,
        F.col("mtime") < timestamp_lit(start_of_day(policy.raw_lines_from)),
    )
    _drop_rows(
        store,
        CONNECTION_CACHE,
        F.col("expires_at") <= timestamp_lit(start_of_day(policy.today)),
    )


def list_expired_files(store: Store, listing: DataFrame, now: datetime) -> DataFrame:
    """Record which archived log files have expired, and return all archived files.

    The files belong to the log host, so deleting the expired ones is left to its operator.
    """
    archived = get_archived_files(listing, now)
    store.commit(replace(EXPIRED_FILES, archived.filter("expired")))
    return archived


def repair_year_rollover(store: Store) -> DataFrame:
    """Move connections dated a year ahead to the correct month, and return the original rows."""
    connections = store.read(CONNECTIONS)
    misdated = connections.filter(is_future_dated())
    store.commit(
        store.rewrite(CONNECTIONS, get_month_partitions(misdated), redate),
        *build_summary_refresh_writes(
            store, redate(connections), misdated.unionByName(redate(misdated))
        ),
    )
    return misdated


def backfill_from_raw_lines(store: Store, line_format: LineFormat) -> DataFrame:
    """Backfill missing connection fields from their raw lines, and return the updated rows."""
    connections = store.read(CONNECTIONS)
    candidates = connections.filter(is_incomplete())
    backfilled = checkpoint(
        backfill_from_raw_line(candidates, line_format).filter(
            F.col("filled_fields") > 0
        )
    )
    store.commit(
        store.rewrite(
            CONNECTIONS,
            get_month_partitions(backfilled),
            lambda df: backfill_from_raw_line(df, line_format),
        ),
        *build_summary_refresh_writes(
            store, backfill_from_raw_line(connections, line_format), backfilled
        ),
    )
    return backfilled


def _build_summary_retention_writes(
    store: Store, policy: RetentionPolicy
) -> list[Write]:
    """Build writes that save expired connections' counts and drop expired counts and summaries."""
    retired_counts = compute_daily_counts(
        find_expired_connections(store.read(CONNECTIONS), policy)
    )
    writes = [append(RETIRED_COUNTS, retired_counts)]
    first_month = month_partition_name(policy.summaries_from)
    if expired_months := {
        month for month in store.partitions(RETIRED_COUNTS) if month < first_month
    }:
        writes.append(
            store.rewrite(RETIRED_COUNTS, expired_months, lambda df: df.limit(0))
        )
    for table in filter(store.has, SUMMARIES):
        expired = find_expired_summaries(store.read(table), policy)
        if not expired.isEmpty():
            writes.append(upsert(table, expired.limit(0), deleted_keys=expired))
    return writes


def _get_last_summarized_store(store: Store) -> Store:
    return Store(store.spark, store.root, store.marks.get(SUMMARIZED_AT, 0))


def _drop_rows(store: Store, table: Table, is_expired: Column) -> None:
    def drop() -> None:
        df = store.read(table)
        if not df.filter(is_expired).isEmpty():
            store.commit(
                replace(table, df.filter(~is_expired.eqNullSafe(True))), relies_on=()
            )

    store.retrying(drop)
