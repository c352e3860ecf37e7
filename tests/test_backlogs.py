"""Tests for per-batch cost when processing a large backlog. All log lines are synthetic."""

import re
from datetime import timedelta
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from natledger.jobs import loading
from natledger.jobs.config import BATCH_LOAD
from natledger.operators import rotation
from natledger.operators.users import aggregate_users
from natledger.sources.file_access import read_blocks
from natledger.sources.filesystem import Folder
from natledger.sources.log_files import LogFiles
from natledger.store import upsert
from natledger.store.tables import CONNECTION_CACHE, CONNECTIONS, DEVICES
from tests.samples import (
    NOW,
    make_connections_df,
    make_df,
    make_log_line,
    mac,
    values,
    write_file,
)

SINGLE_FILE_LOAD = BATCH_LOAD.but(files_per_batch=1, outputs=())


def test_device_merge_broadcasts_only_hashes_and_respects_upserts_and_deletes(
    spark, store, capsys
):
    def make_device_connections(*device_ids):
        return make_connections_df(
            spark,
            *({"src_mac": device_id and mac(device_id)} for device_id in device_ids),
        )

    loading.merge_devices(store, make_device_connections(None, 1, 2, 3, 4))
    loading.merge_devices(store, make_device_connections(None, 2, 4))
    deletes_df = store.read(DEVICES).filter(f"mac_address = '{mac(3)}'")
    store.commit(upsert(DEVICES, deletes_df.limit(0), deletes_df))

    [write] = loading._build_user_device_writes(
        store, aggregate_users(make_device_connections(None, 1, 2, 3)), ["devices"]
    )

    write.rows.explain("formatted")
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput (.*)#", capsys.readouterr().out
    )
    assert set(broadcasts) == {"[1]: [wanted_hash"}
    counts = values(write.rows, "mac_address", "total_connections")
    assert counts == [(None, 3), (mac(1), 2), (mac(2), 3), (mac(3), 1)]


def test_resume_files_joins_without_broadcast(
    spark, store, tmp_path, monkeypatch, capsys
):
    def resume_and_explain(*args):
        (resumed_df := original_resume_files(*args)).explain()
        return resumed_df

    write_file(tmp_path / "logs/a.log", f"{make_log_line()}\n")
    loading.load_files(store, [tmp_path / "logs"], SINGLE_FILE_LOAD, NOW)
    write_file(tmp_path / "logs/a.log", f"{make_log_line()}\n" * 2)
    original_resume_files = rotation.resume_files
    monkeypatch.setattr(rotation, "resume_files", resume_and_explain)

    [(files_df, *_)] = loading.iter_pending_batches(
        store, LogFiles(spark, [tmp_path / "logs"]), SINGLE_FILE_LOAD
    )

    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert values(files_df, "lines_done") == [1]


def test_batch_has_separate_manifest_and_is_prefetched(
    spark, store, tmp_path, monkeypatch
):
    manifests = []
    second_scan_started = Event()
    original_commit = store.commit

    class FailOnSecondScan(LogFiles):
        def scan(self, files, work):
            manifests.extend(
                values(files.select(F.input_file_name().alias("list")), "list")
            )
            if len(manifests) == 2:
                second_scan_started.set()
                raise OSError("the disk is gone")
            return super().scan(files, work)

    def delayed_commit(*writes, **options):
        assert second_scan_started.wait(60)
        original_commit(*writes, **options)

    for size in (1, 2, 3):
        write_file(tmp_path / f"logs/{size}.log", make_log_line(size=size))
    monkeypatch.setattr(store, "commit", delayed_commit)

    with pytest.raises(OSError, match="the disk is gone"):
        loading.load_source(
            store, FailOnSecondScan(spark, [tmp_path / "logs"]), SINGLE_FILE_LOAD, NOW
        )

    assert len(set(manifests)) == 2 and not any(
        Folder(spark, path).exists() for path in manifests
    )
    assert values(store.read(CONNECTIONS), "packet_size") == [1]


def test_small_files_share_arrow_batch_with_per_file_line_numbers(spark, tmp_path):
    for name, text in {"a": "1\n2\n", "b": "", "d": "3"}.items():
        write_file(tmp_path / name, text)
    rows = [(name, f"file:{tmp_path}/{name}", 0, 4) for name in "abcd"]
    blocks_df = spark.createDataFrame(
        rows, ["name", "path", "block_start", "block_end"]
    )
    input_batches = blocks_df.toArrow().combine_chunks().to_batches()
    single_task_stub = SimpleNamespace(
        schema=blocks_df.schema, mapInArrow=lambda read, _: read(input_batches)
    )

    [output_batch] = read_blocks(single_task_stub, ["name"])

    actual = [
        (row["name"], row["line_in_block"], row["data"])
        for row in output_batch.to_pylist()
    ]
    assert actual == [("a", 1, b"1"), ("a", 2, b"2"), ("c", None, b""), ("d", 1, b"3")]
    assert output_batch["error"].is_valid().to_pylist() == [False, False, True, False]


def test_cache_is_not_merged_until_an_entry_expires(spark, store, monkeypatch):
    def make_entry_df(key, ttl_minutes):
        row = {"cache_key": key, "expires_at": NOW + timedelta(minutes=ttl_minutes)}
        return make_df(spark, CONNECTION_CACHE, [row])

    def build_write_after(minutes):
        return loading._build_cache_write(
            store, make_entry_df("new", 90), NOW + timedelta(minutes=minutes)
        )

    for key, ttl_minutes in (("a", 10), ("a", 30), ("b", 60)):
        store.commit(upsert(CONNECTION_CACHE, make_entry_df(key, ttl_minutes)))
    with monkeypatch.context() as patch:
        patch.setattr(
            store, "read", lambda table: pytest.fail(f"{table.name} was merged")
        )
        assert not build_write_after(0).replaces
    assert not build_write_after(20).replaces
    assert values(build_write_after(30).rows, "cache_key") == ["b", "new"]
