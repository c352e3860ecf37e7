from datetime import datetime

from pyspark.sql import functions as F

from natledger.jobs import maintenance, registry
from natledger.jobs.loading import import_connections, merge_devices
from natledger.jobs.summaries import SUMMARIES, summarize
from natledger.operators.documents import (
    build_cache_entries,
    build_search_documents,
    with_cached_hotspot,
)
from natledger.operators.hotspots import with_hotspot_name
from natledger.operators.retention import RetentionPolicy
from natledger.store import append, replace, tables, upsert
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    DEVICES,
    HOTSPOTS,
    USERS,
)
from tests.samples import (
    NOW,
    after_noon,
    make_connections_df,
    make_df,
    make_hotspots_df,
    mac,
    values,
)


def folders(spark, *paths):
    return make_df(
        spark, tables.LOG_FILES, [{"file_path": path, "is_dir": True} for path in paths]
    )


def test_reinitializing_leaves_hotspots_unchanged(spark, store):
    entries = [
        {"entry_no": 2, "name": "cafe", "location": "Pier"},
        {"entry_no": 1, "name": "cafe"},
    ]
    roster_df = make_df(spark, tables.ROSTER, entries)
    registry.initialize(store, roster_df, NOW)
    registry.initialize(store, roster_df, after_noon(0))

    assert set(store.tables()) == set(registry.CORE_TABLES)
    assert values(store.read(HOTSPOTS), "id", "location", "created_at") == [
        (1, None, NOW)
    ]
    assert values(store.read(tables.SYSTEM_LOG), "level") == ["INFO", "INFO"]


def test_known_folder_does_not_reactivate_inactive_hotspot(spark, store):
    registry.activate_folders(
        store, folders(spark, "r1/cafe", "r2/cafe", "r1/cafe/old"), NOW
    )
    store.commit(
        replace(HOTSPOTS, store.read(HOTSPOTS).withColumn("status", F.lit("inactive")))
    )
    registry.activate_folders(store, folders(spark, "r1/cafe", "r1/park"), NOW)
    statuses = values(store.read(HOTSPOTS), "name", "status")
    assert statuses == [("cafe", "inactive"), ("park", "active")]


def test_delete_hotspots_commits_once_and_skips_unaffected_partitions(spark, store):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe", "park")))
    df = make_connections_df(
        spark,
        {},
        {"hotspot_id": 2},
        {"hotspot_id": None},
        {"event_time": after_noon(-4e6)},
    )
    import_connections(store, df)
    summarize(store, DAILY_SUMMARIES)
    version = store.version
    files = set(store.read(CONNECTIONS).inputFiles())

    registry.delete_hotspots(store, F.col("name") == "park")

    assert store.version == version + 1
    assert values(store.read(CONNECTIONS), "id") == [1, 3, 4]
    assert values(store.read(DAILY_SUMMARIES), "hotspot_id") == [1, 1]
    assert files & set(store.read(CONNECTIONS).inputFiles()) == {
        f for f in files if "2024_01" in f
    }


def test_hotspot_merge_reassigns_users_devices_and_summaries(spark, store):
    common_fields = {"mac_address": mac(1), "total_connections": 2}
    users = [
        {
            "id": 1,
            "hotspot_id": 1,
            "first_seen": after_noon(5),
            "last_seen": after_noon(6),
            **common_fields,
        },
        {
            "id": 2,
            "hotspot_id": 2,
            "first_seen": after_noon(1),
            "last_seen": after_noon(2),
            **common_fields,
        },
        {
            "id": 3,
            "hotspot_id": None,
            "first_seen": after_noon(0),
            "last_seen": after_noon(9),
            **common_fields,
        },
    ]
    users[1]["device_info"] = "{}"
    store.commit(
        append(HOTSPOTS, make_hotspots_df(spark, "cafe", "CAFE")),
        append(USERS, make_df(spark, USERS, users)),
    )
    import_connections(store, make_connections_df(spark, {}, {"hotspot_id": 2}))
    merge_devices(store, store.read(CONNECTIONS))
    summarize(store, DAILY_SUMMARIES)

    registry.merge_duplicate_hotspots(store, NOW)

    merged_columns = (
        "id",
        "first_seen",
        "last_seen",
        "total_connections",
        "device_info",
    )
    assert values(store.read(USERS), *merged_columns) == [
        (1, after_noon(1), after_noon(6), 4, "{}"),
        (3, after_noon(0), after_noon(9), 2, None),
    ]
    assert values(store.read(DEVICES), "hotspot_id") == [1]
    summaries_df = store.read(DAILY_SUMMARIES)
    assert values(summaries_df, "hotspot_id", "total_connections", "unique_users") == [
        (1, 2, 1)
    ]


def write_side_outputs(store) -> None:
    connections_df = store.read(CONNECTIONS)
    documents_df = build_search_documents(
        with_hotspot_name(connections_df, store.read(HOTSPOTS))
    )
    cache_upsert = upsert(
        tables.CONNECTION_CACHE, build_cache_entries(connections_df, NOW)
    )
    store.commit(append(tables.SEARCH_DOCUMENTS, documents_df), cache_upsert)


def test_delete_hotspots_cascades_but_keeps_roaming_devices(spark, store):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe", "Cafe")))
    second_hotspot_row = {"hotspot_id": 2, "event_time": after_noon(9)}
    import_connections(
        store,
        make_connections_df(
            spark, {}, second_hotspot_row, {**second_hotspot_row, "src_mac": mac(2)}
        ),
    )
    merge_devices(store, store.read(CONNECTIONS))
    write_side_outputs(store)

    registry.delete_hotspots(store, F.col("id") == 2)

    assert values(store.read(DEVICES), *DEVICES.columns) == [
        (mac(1), 1, after_noon(0), after_noon(0), 1, 60)
    ]
    assert values(store.read(tables.SEARCH_DOCUMENTS), "hotspot_name") == ["cafe"]
    assert values(store.read(tables.CONNECTION_CACHE), "connection_id") == [1]


def test_hotspot_merge_reassigns_side_outputs_and_summaries_of_expired_connections(
    spark, store
):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe", "CAFE")))
    expired_row = {"event_time": datetime(2021, 5, 1)}
    rows = [
        expired_row,
        {**expired_row, "hotspot_id": 2},
        {**expired_row, "hotspot_id": 2, "protocol": "UDP"},
    ]
    import_connections(store, make_connections_df(spark, *rows, {"hotspot_id": 2}))
    store.create(*SUMMARIES)
    maintenance.prepare_retention(store)
    maintenance.drop_expired(store, RetentionPolicy(NOW.date()))
    write_side_outputs(store)

    registry.merge_duplicate_hotspots(store, NOW)

    for table in SUMMARIES:
        assert values(store.read(table), "hotspot_id") == [1, 1]
    earliest_summary = store.read(DAILY_SUMMARIES).orderBy("summary_date").first()
    assert earliest_summary[2:6] == (3, 1, 180, [("TCP (SYN)", 2), ("UDP", 1)])
    assert values(store.read(tables.MONTHLY_SUMMARIES), "avg_daily_connections") == [
        1,
        3,
    ]
    assert values(store.read(tables.SEARCH_DOCUMENTS), "hotspot_name") == ["cafe"]
    assert values(
        with_cached_hotspot(store.read(tables.CONNECTION_CACHE)), "hotspot_id"
    ) == [1]
