"""Initialise a store, and register, delete and merge its hotspots."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.jobs.summaries import (
    SUMMARIES,
    with_event_time,
    build_summary_refresh_writes,
)
from natledger.operators.documents import (
    get_index_partitions,
    with_cached_hotspot,
    with_hotspot_in_record,
)
from natledger.operators.events import build_log_event
from natledger.operators.files import get_hotspot_folders
from natledger.operators.hotspots import (
    hotspots_from_folders,
    get_hotspot_ids,
    get_hotspot_names,
    hotspots_from_logs,
    match_hosts,
    reactivate_hotspots,
    hotspots_from_roster,
    find_canonical_hotspots,
    find_unregistered_hotspots,
    with_hotspot_name,
    register_hotspots,
)
from natledger.operators.joins import broadcast_if_small, prepare_lookup_table
from natledger.operators.periods import get_month_partitions
from natledger.operators.summaries import merge_summaries
from natledger.operators.users import merge_duplicate_users, recompute_devices
from natledger.session import checkpoint, materialize_with_metrics
from natledger.store import Store, Write, append, replace
from natledger.store.tables import (
    ALIASES,
    CONNECTION_CACHE,
    CONNECTIONS,
    DAILY_SUMMARIES,
    DEVICES,
    DISCOVERED_FOLDERS,
    HOTSPOTS,
    MONTHLY_SUMMARIES,
    RETIRED_COUNTS,
    SEARCH_DOCUMENTS,
    SYSTEM_LOG,
    USERS,
)

CORE_TABLES = (
    HOTSPOTS,
    USERS,
    CONNECTIONS,
    DAILY_SUMMARIES,
    MONTHLY_SUMMARIES,
    SYSTEM_LOG,
)
DERIVED_TABLES = (USERS, RETIRED_COUNTS, *SUMMARIES)


def build_registration_write(
    store: Store,
    candidates: DataFrame,
    now: datetime,
    hotspots: DataFrame | None = None,
) -> Write:
    """Build a write that adds unregistered candidates to the stored or given hotspots."""
    hotspots = store.read(HOTSPOTS) if hotspots is None else hotspots
    new_hotspots, new_count = materialize_with_metrics(
        find_unregistered_hotspots(candidates, hotspots), F.count("*")
    )
    last_id = _get_max_hotspot_id(store)
    if new_count:
        hotspots = register_hotspots(hotspots, new_hotspots, last_id, now)
    return replace(HOTSPOTS, hotspots, last_id + new_count)


def initialize(store: Store, roster: DataFrame | None, now: datetime) -> None:
    """Create missing tables and register new roster names, leaving existing data unchanged."""
    store.create(*CORE_TABLES)
    writes = [
        append(
            SYSTEM_LOG, build_log_event(store.spark, "setup", "The store is ready", now)
        )
    ]
    if roster is not None:
        writes.append(
            build_registration_write(store, hotspots_from_roster(roster, now), now)
        )
    store.commit(*writes)


def register_hosts(store: Store, parsed: DataFrame, now: datetime) -> None:
    """Register the hosts in parsed lines that match no existing hotspot name."""
    store.commit(build_registration_write(store, hotspots_from_logs(parsed), now))


def activate_folders(store: Store, listing: DataFrame, now: datetime) -> None:
    """Register or reactivate a hotspot for each newly discovered folder name.

    Names are persisted, so a hotspot deactivated later stays inactive even if its folder remains.
    """
    folder_names = get_hotspot_folders(listing).select("name")
    new_names, new_count = materialize_with_metrics(
        folder_names.subtract(store.read(DISCOVERED_FOLDERS)), F.count("*")
    )
    if new_count:
        hotspots = reactivate_hotspots(store.read(HOTSPOTS), new_names, now)
        registry_write = build_registration_write(
            store, hotspots_from_folders(new_names, now), now, hotspots
        )
        store.commit(
            registry_write, append(DISCOVERED_FOLDERS, new_names), relies_on=[HOTSPOTS]
        )


def delete_hotspots(store: Store, condition: Column) -> None:
    """Delete the hotspots matching a condition and cascade to their rows, in a single commit.

    Affected devices are recomputed from their remaining hotspots, or deleted if they have none.
    """
    hotspots, connections, users = (
        store.read(table) for table in (HOTSPOTS, CONNECTIONS, USERS)
    )
    deleted_ids = prepare_lookup_table(get_hotspot_ids(hotspots.filter(condition)))

    def select_deleted(df: DataFrame) -> DataFrame:
        return df.join(deleted_ids, "hotspot_id", "left_semi")

    def exclude_deleted(df: DataFrame) -> DataFrame:
        return df.join(deleted_ids, "hotspot_id", "left_anti")

    writes = [
        replace(
            HOTSPOTS,
            hotspots.filter(~condition.eqNullSafe(True)),
            _get_max_hotspot_id(store),
        ),
        store.rewrite(
            CONNECTIONS,
            get_month_partitions(select_deleted(connections)),
            exclude_deleted,
        ),
        *(
            replace(table, exclude_deleted(store.read(table)))
            for table in filter(store.has, DERIVED_TABLES)
        ),
        *_build_side_output_writes(store, deleted_ids, exclude_deleted),
    ]
    if store.has(DEVICES):
        devices = store.read(DEVICES)
        macs = (
            select_deleted(devices)
            .select("mac_address")
            .union(select_deleted(users).select("mac_address"))
        )
        affected_macs = prepare_lookup_table(
            macs.union(select_deleted(connections).select("src_mac")).distinct()
        )
        recomputed = recompute_devices(
            devices, affected_macs, exclude_deleted(users), exclude_deleted(connections)
        )
        writes.append(replace(DEVICES, recomputed))
    store.commit(*writes)


def merge_duplicate_hotspots(store: Store, now: datetime) -> DataFrame:
    """Merge hotspots that are duplicates by alias or letter case into the oldest id.

    All dependent rows are remapped to that id. Summaries are recomputed from connections and
    retired counts; those with neither are combined by ``merge_summaries``. Returns each hotspot's
    ``survivor_id``.
    """
    hotspots, connections, users = (
        store.read(table) for table in (HOTSPOTS, CONNECTIONS, USERS)
    )
    mapping = checkpoint(find_canonical_hotspots(hotspots, store.read(ALIASES)))
    id_changes = broadcast_if_small(
        mapping.filter("hotspot_id != survivor_id").drop("canonical_name")
    )

    def remap_ids(df: DataFrame) -> DataFrame:
        new_id = F.coalesce("survivor_id", "hotspot_id")
        remapped = df.join(id_changes, "hotspot_id", "left").withColumn(
            "hotspot_id", new_id
        )
        return remapped.select(df.columns)

    registered_ids = get_hotspot_ids(hotspots)
    merged_users = merge_duplicate_users(
        remap_ids(users.join(registered_ids, "hotspot_id", "left_semi")), now
    )
    affected_connections = connections.join(id_changes, "hotspot_id", "left_semi")
    surviving_hotspots = hotspots.join(
        id_changes, F.col("id") == F.col("hotspot_id"), "left_anti"
    )
    writes = [
        replace(HOTSPOTS, surviving_hotspots, _get_max_hotspot_id(store)),
        replace(
            USERS,
            merged_users.unionByName(
                users.join(registered_ids, "hotspot_id", "left_anti")
            ),
        ),
        store.rewrite(
            CONNECTIONS, get_month_partitions(affected_connections), remap_ids
        ),
        *_build_side_output_writes(store, id_changes, remap_ids),
    ]
    for table in filter(store.has, SUMMARIES):
        writes.append(
            replace(table, merge_summaries(remap_ids(store.read(table)), table.key))
        )
    retired_counts = store.read(RETIRED_COUNTS)
    affected_counts = with_event_time(retired_counts).join(
        id_changes, "hotspot_id", "left_semi"
    )
    if store.has(RETIRED_COUNTS):
        writes.append(
            store.rewrite(
                RETIRED_COUNTS, get_month_partitions(affected_counts), remap_ids
            )
        )
    days = affected_connections["hotspot_id", "event_time"].union(
        affected_counts["hotspot_id", "event_time"]
    )
    writes += build_summary_refresh_writes(
        store,
        remap_ids(connections),
        days.union(remap_ids(days)),
        remap_ids(retired_counts),
    )
    if store.has(DEVICES):
        writes.append(replace(DEVICES, remap_ids(store.read(DEVICES))))
    store.commit(*writes)
    return mapping


def _build_side_output_writes(
    store: Store, affected_ids: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> list[Write]:
    """Apply a ``hotspot_id`` transform to the cache and search documents, which lack that column."""
    writes = []
    if store.has(CONNECTION_CACHE):
        entries = transform(with_cached_hotspot(store.read(CONNECTION_CACHE)))
        writes.append(replace(CONNECTION_CACHE, with_hotspot_in_record(entries)))
    if store.has(SEARCH_DOCUMENTS):
        hotspots = store.read(HOTSPOTS)
        documents = store.read(SEARCH_DOCUMENTS)
        hosts = documents.select("hotspot_name").distinct()
        exact_ids = get_hotspot_names(hotspots).withColumnRenamed(
            "hotspot_id", "exact_id"
        )
        hosts = checkpoint(
            match_hosts(hosts, store.read(ALIASES), hotspots)
            .join(exact_ids, "hotspot_name", "left")
            .selectExpr(
                "hotspot_name AS host", "nvl(exact_id, hotspot_id) AS hotspot_id"
            )
            .join(affected_ids, "hotspot_id", "left_semi")
        )
        remaining_hosts = with_hotspot_name(transform(hosts), hotspots).drop(
            "hotspot_id"
        )
        name_mapping = prepare_lookup_table(
            hosts.select("host")
            .join(remaining_hosts, "host", "left")
            .toDF("host", "new")
        )

        def apply_name_mapping(df: DataFrame) -> DataFrame:
            df = df.join(name_mapping, F.expr("hotspot_name = host"), "left")
            retained = df.filter("host IS NULL OR new IS NOT NULL")
            return retained.withColumn(
                "hotspot_name", F.coalesce("new", "hotspot_name")
            )

        affected_days = get_index_partitions(
            documents.join(name_mapping, F.expr("hotspot_name = host"), "left_semi")
        )
        writes.append(
            store.rewrite(SEARCH_DOCUMENTS, affected_days, apply_name_mapping)
        )
    return writes


def _get_max_hotspot_id(store: Store) -> int:
    """Return the highest id used. Adopted history may reference deleted ids; don't reuse them."""
    return store.last_id(
        HOTSPOTS, also_used_in={USERS: "hotspot_id", CONNECTIONS: "hotspot_id"}
    )
