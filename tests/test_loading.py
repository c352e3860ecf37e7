"""Loader tests using synthetic log files."""

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from natledger.jobs import loading
from natledger.jobs.compaction import compact
from natledger.jobs.config import BATCH_LOAD, INCREMENTAL_LOAD, STREAM_LOAD
from natledger.operators.hotspots import with_hotspot_name
from natledger.operators.statistics import monthly_growth
from natledger.operators.users import (
    find_inconsistent_users,
    aggregate_users,
    upsert_devices,
)
from natledger.session import checkpoint
from natledger.sources.log_files import LogTree
from natledger.store import Store, append, tables
from natledger.store.tables import CONNECTIONS, HOTSPOTS, MANIFEST, QUARANTINE, USERS
from tests.compare import assert_same_rows
from tests.samples import (
    NOW,
    after_noon,
    make_connections_df,
    inject_write_failure,
    make_df,
    make_hotspots_df,
    make_log_line,
    mac,
    values,
    write_file,
)


def minutes_after_now(minutes: int) -> datetime:
    return NOW + timedelta(minutes=minutes)


def test_load_populates_all_tables(spark, store, tmp_path):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe")))
    lines = [
        make_log_line(),
        make_log_line(),
        "",
        make_log_line(host="Cafe", device=mac(2)),
        make_log_line(host="ghost", size=2**31),
    ]
    write_file(tmp_path / "logs/a.log", "\n".join(lines))

    result_df = loading.load_files(store, [tmp_path / "logs"], BATCH_LOAD, NOW)

    counts = values(result_df, "level", "lines_read", "rows_stored", "rows_rejected")
    assert counts == [("WARNING", 5, 3, 1)]
    assert values(store.read(HOTSPOTS), "id", "name") == [(1, "cafe"), (2, "Cafe")]
    assert values(
        store.read(CONNECTIONS), "line_no", "hotspot_id", "raw_line", "event_month"
    ) == [
        (1, 1, lines[0], "2024_03"),
        (2, 1, lines[1], "2024_03"),
        (4, 2, lines[3], "2024_03"),
    ]
    assert values(
        store.read(USERS), "mac_address", "total_connections", "total_bytes"
    ) == [
        (mac(1), 2, 120),
        (mac(2), 1, 60),
    ]
    assert values(store.read(QUARANTINE), "line_no", "reject_reason") == [
        (5, "int_overflow")
    ]
    growth_df = monthly_growth(
        with_hotspot_name(store.read(CONNECTIONS), store.read(HOTSPOTS)), 1
    )
    assert values(growth_df, "total_connections", "new_connections") == [(1, 1), (2, 1)]
    assert (
        values(store.read(tables.SEARCH_DOCUMENTS), "index_day") == ["2024.03.05"] * 3
    )
    assert values(
        store.read(tables.CONNECTION_CACHE), "cache_key", "connection_id"
    ) == [
        (f"connection:{mac(1)}:20240305091502", 2),
        (f"connection:{mac(2)}:20240305091502", 4),
    ]


def test_dry_run_writes_nothing(spark, store, tmp_path):
    write_file(tmp_path / "a.log", f"{make_log_line()}\n" * 12)
    preview_df = loading.load_files(
        store, [tmp_path / "a.log"], BATCH_LOAD, NOW, dry_run=True
    )
    assert values(preview_df, "line_no") == list(range(1, 11))
    assert not Path(tmp_path / "store").exists()


def test_failed_load_resumes_and_ingests_each_line_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    config = BATCH_LOAD.but(files_per_batch=2, outputs=("users",))
    for name in "abcd":
        write_file(
            tmp_path / f"logs/{name}.log",
            f"{make_log_line()}\n{make_log_line(host=name)}\n",
        )
    loading.load_files(store, [tmp_path / "logs/a.log"], config, NOW)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, USERS)
        loading.load_files(store, [tmp_path / "logs"], config, NOW)

    reopened_store = Store(spark, store.root)
    assert reopened_store.read(CONNECTIONS).count() == 2
    assert values(reopened_store.read(HOTSPOTS), "name") == ["a", "cafe"]
    loading.load_files(reopened_store, [tmp_path / "logs"], config, NOW)
    version_after_load = reopened_store.version
    loading.load_files(
        reopened_store,
        [tmp_path / "logs", tmp_path / "logs/*.log"],
        config,
        minutes_after_now(1),
    )

    assert reopened_store.version == version_after_load
    assert len(set(values(reopened_store.read(CONNECTIONS), "id"))) == 8
    assert len(set(values(reopened_store.read(USERS), "id"))) == 5
    assert find_inconsistent_users(
        reopened_store.read(USERS), reopened_store.read(CONNECTIONS)
    ).isEmpty()


def test_incremental_load_handles_appended_and_replaced_file(spark, store, tmp_path):
    log_path = tmp_path / "r/cafe/a.log"
    tree = LogTree(spark, [tmp_path / "r"])
    line1, line2, line3 = (f"{make_log_line(size=size)}\n" for size in (11, 22, 33))

    def load_and_get_sizes(content: str, minutes: int) -> list[int]:
        write_file(log_path, content, minutes_after_now(minutes))
        loading.load_source(
            store, tree, INCREMENTAL_LOAD.but(outputs=()), minutes_after_now(minutes)
        )
        return values(store.read(CONNECTIONS), "packet_size")

    assert load_and_get_sizes(line1 + line2[:-2], 1) == [11]
    assert load_and_get_sizes(line1 + line2, 2) == [11, 22]
    assert load_and_get_sizes(line1 + line2, 3) == [11, 22]
    assert load_and_get_sizes(line3, 4) == [11, 22, 33]
    [head_hash] = spark.sql("SELECT xxhash64(?)", [line3]).first()
    assert values(store.read(MANIFEST), *MANIFEST.columns) == [
        (
            "r/cafe/a.log",
            minutes_after_now(4),
            len(line3),
            1,
            len(line3),
            len(line3),
            head_hash,
            None,
        )
    ]
    longer_replacement = "".join(f"{make_log_line(size=size)}\n" for size in (44, 55))
    assert load_and_get_sizes(longer_replacement, 5) == [11, 22, 33, 44, 55]


def test_truncation_resets_offset_and_ingested_lines_are_not_reread(
    spark, store, tmp_path
):
    log_path = tmp_path / "r/_lobby/.10:00.log"
    tree = LogTree(spark, [tmp_path / "r"])
    for minutes, sizes in enumerate([(1, 2), (), (3, 4, 5)]):
        write_file(
            log_path,
            "".join(f"{make_log_line(size=size)}\n" for size in sizes),
            minutes_after_now(minutes),
        )
        loading.load_source(
            store, tree, INCREMENTAL_LOAD.but(outputs=()), minutes_after_now(minutes)
        )
    assert values(store.read(CONNECTIONS), "packet_size") == [1, 2, 3, 4, 5]

    write_file(log_path, log_path.read_text() + "new\n", minutes_after_now(2))
    [(pending_df, *_)] = loading.iter_pending_batches(store, tree, INCREMENTAL_LOAD)
    assert values(tree.scan(pending_df), "line_text") == ["new"]


def test_unreadable_file_is_logged_and_retried_and_cache_expires(store, tmp_path):
    compressed = gzip.compress(f"{make_log_line(size=2)}\n".encode())
    config = BATCH_LOAD.but(outputs=("cache",))
    write_file(tmp_path / "logs/_good.log", make_log_line(size=1, device=mac(7)))
    write_file(tmp_path / "logs/cut.log.gz", compressed[:-9])
    result_df = loading.load_files(store, [tmp_path / "logs"], config, NOW)
    assert values(result_df, "level", "rows_stored") == [("ERROR", 0), ("INFO", 1)]

    write_file(tmp_path / "logs/cut.log.gz", compressed)
    loading.load_files(store, [tmp_path / "logs"], config, minutes_after_now(60))
    assert values(store.read(CONNECTIONS), "packet_size") == [1, 2]
    assert values(store.read(tables.CONNECTION_CACHE), "packet_size") == [2]


def test_december_lines_loaded_in_january_infer_previous_year(spark, store, tmp_path):
    new_year = datetime(2024, 1, 1, 6)
    lines = [make_log_line("Dec 31 23:59:59"), make_log_line("Jan  1 08:00:00")]
    write_file(tmp_path / "a.log", "\n".join(lines), new_year)
    config = BATCH_LOAD.but(zone="Europe/Istanbul", outputs=())
    loading.load_files(store, [tmp_path / "a.log"], config, new_year)
    assert values(store.read(CONNECTIONS), "event_time") == [
        datetime(2023, 12, 31, 20, 59, 59),
        datetime(2024, 1, 1, 5),
    ]


def test_host_from_folder_overrides_logged_host(spark, store, tmp_path):
    write_file(tmp_path / "r/park/a.log", make_log_line(host="router") + "\n")
    config = INCREMENTAL_LOAD.but(host_from_folder=True, outputs=())
    loading.sync_tree(store, LogTree(spark, [tmp_path / "r"]), config, NOW)
    assert values(store.read(HOTSPOTS), "id", "name") == [(1, "park")]
    assert values(store.read(CONNECTIONS), "hotspot_id") == [1]


def test_quarantine_replay_loads_lines_matching_new_alias(spark, store, tmp_path):
    config = STREAM_LOAD.but(outputs=())
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "Cafe")))
    write_file(
        tmp_path / "a.log",
        f"{make_log_line(host='GW1')}\njunk\n{make_log_line(host='cAFE')}\n",
    )
    loading.load_files(store, [tmp_path / "a.log"], config, NOW)
    assert values(store.read(QUARANTINE), "reject_reason") == [
        "no_match",
        "unknown_hotspot",
    ]

    alias_df = make_df(
        spark, tables.ALIASES, [{"host_alias": "gw1", "hotspot_name": "CAFE"}]
    )
    store.commit(append(tables.ALIASES, alias_df))
    loading.replay_quarantine(store, config, NOW)
    assert values(store.read(QUARANTINE), "raw_line") == ["junk"]
    assert values(store.read(CONNECTIONS), "line_no", "hotspot_id") == [(1, 1), (3, 1)]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=8, max_size=30))
def test_incremental_device_upserts_match_single_batch(spark, events):
    overrides = (
        {
            "src_port": batch_id,
            "src_mac": mac(device),
            "hotspot_id": hotspot_id,
            "event_time": after_noon(offset),
        }
        for batch_id, device, hotspot_id, offset in events
    )
    connections_df = make_connections_df(spark, *overrides)
    devices_df = make_df(spark, tables.DEVICES, [])
    expected_df = upsert_devices(devices_df, aggregate_users(connections_df))
    for batch_id in range(3):
        updates_df = upsert_devices(
            devices_df, aggregate_users(connections_df.filter(f"src_port = {batch_id}"))
        )
        devices_df = checkpoint(
            devices_df.join(updates_df, "mac_address", "left_anti").unionByName(
                updates_df
            )
        )
    assert_same_rows(devices_df, expected_df)


def test_small_load_reads_and_rewrites_only_affected_buckets(store, tmp_path):
    config = BATCH_LOAD.but(outputs=("users", "devices"))
    aggregate_tables = (USERS, tables.DEVICES)
    write_file(
        tmp_path / "logs/all.log",
        "".join(f"{make_log_line(device=mac(n))}\n" for n in range(12)),
    )
    loading.load_files(store, [tmp_path / "logs"], config, NOW)
    [target_bucket] = (
        store.read(USERS)
        .filter(f"mac_address = '{mac(1)}'")
        .select(USERS.bucket)
        .first()
    )
    files = tmp_path.glob("store/tables/*/*/bucket=*/*.parquet")
    unaffected_files = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != f"bucket={target_bucket}"
    }
    # Deliberately corrupt the other buckets' files so that any attempt to read them fails.
    for file in unaffected_files:
        file.write_bytes(b"not Parquet")

    write_file(tmp_path / "logs/one.log", make_log_line(device=mac(1)))
    loading.load_files(store, [tmp_path / "logs"], config, minutes_after_now(1))
    compact(store, max_recent_writes=0)

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    active_files = {
        file.removeprefix("file://")
        for t in aggregate_tables
        for file in store.read(t).inputFiles()
    }
    assert (
        active_files > set(map(str, unaffected_files))
        and len(active_files) == len(unaffected_files) + 2 > 12
    )
    for table in aggregate_tables:
        assert values(store.read(table), "total_connections") == [1] * 11 + [2]


def test_subsequent_sync_triggers_no_extra_jobs_for_count_or_max(
    spark, store, tmp_path, monkeypatch
):
    log_path = tmp_path / "r/cafe/a.log"
    tree = LogTree(spark, [tmp_path / "r"])
    config = INCREMENTAL_LOAD.but(outputs=("users", "devices"))
    write_file(log_path, f"{make_log_line()}\n")
    loading.sync_tree(store, tree, config, NOW)
    write_file(
        log_path,
        f"{make_log_line()}\n{make_log_line(device=mac(2))}\njunk\n",
        minutes_after_now(1),
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                DataFrame, action, lambda _: pytest.fail("a job that only measures")
            )
        loading.sync_tree(store, tree, config, minutes_after_now(1))
    for table in (CONNECTIONS, USERS):
        ids = values(store.read(table), "id")
        assert len(set(ids)) == 2 and max(ids) <= store.recorded_last_id(table)


def test_config_is_parsed_from_json_and_validated():
    config = STREAM_LOAD.with_json(
        json.dumps({"log_directories": ["/logs"], "year": 2023})
    )
    assert (config.log_directories, config.year, config.dialect) == (
        ("/logs",),
        2023,
        "lenient",
    )
    for invalid_config in (
        '{"yaer": 1}',
        '{"outputs": ["mail"]}',
        '{"files_per_batch": 0}',
    ):
        with pytest.raises(ValueError):
            BATCH_LOAD.with_json(invalid_config)
