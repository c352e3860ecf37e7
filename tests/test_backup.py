from datetime import timedelta
from random import Random

import pytest

from natledger.jobs.backup import Backups, compare_stores
from natledger.jobs.config import INCREMENTAL_LOAD, LoaderConfig
from natledger.jobs.loading import sync_tree
from natledger.operators.events import build_log_event
from natledger.sources import file_copies
from natledger.sources.log_files import LogTree
from natledger.store import Store, Table, append, replace
from natledger.store.tables import CONNECTIONS, LOG_LINES, SYSTEM_LOG
from tests.samples import (
    NOON,
    NOW,
    inject_write_failure,
    make_df,
    make_log_line,
    log_lines,
    values,
    write_file,
)

PAIRS = Table("pairs", "a STRING, b STRING")


def test_restores_point_in_time_snapshot_and_counts_differences(spark, store, tmp_path):
    pairs_df = make_df(spark, PAIRS, [{"a": "x"}, {"a": "x"}, {"a": "", "b": " "}])
    store.commit(
        append(PAIRS, pairs_df),
        append(SYSTEM_LOG, build_log_event(spark, "test", "hello", NOW)),
    )
    backups = Backups(spark, tmp_path / "backups")
    snapshot_name = backups.take(store, NOW, log_lines(spark, " raw\t"))
    store.commit(
        replace(
            PAIRS, make_df(spark, PAIRS, [{"a": "x"}, {"b": "x"}, {"a": "", "b": " "}])
        )
    )

    restored_store = backups.restore(snapshot_name, tmp_path / "restored")

    assert values(restored_store.read(LOG_LINES), "line_text") == [" raw\t"]
    report_df = compare_stores(store, restored_store)
    assert values(report_df, *report_df.columns) == [
        ("pairs", 3, 2, 2),
        ("system_log", 1, 0, 0),
    ]
    with pytest.raises(FileExistsError):
        backups.restore(snapshot_name, store.root)


def test_incomplete_and_expired_snapshots_cannot_be_restored(
    spark, store, tmp_path, monkeypatch
):
    store.create(PAIRS)
    backups = Backups(spark, tmp_path / "backups")
    expired_name, retained_name = (
        backups.take(store, NOW - timedelta(days=30, seconds=offset))
        for offset in (1, 0)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, LOG_LINES)
        backups.take(store, NOW, log_lines(spark))

    (expired_path,) = backups.expire(NOW)

    assert backups.names() == [retained_name] and backups.expire(NOW) == [expired_path]
    assert expired_path.endswith(expired_name) and Store(spark, expired_path).has(PAIRS)
    with pytest.raises(FileNotFoundError):
        backups.restore(expired_name, tmp_path / "restored")


def test_full_recovery_is_byte_identical_and_resumes_loading(
    spark, store, tmp_path, monkeypatch
):
    def read_tree(root):
        files = (path for path in root.rglob("*") if path.is_file())
        return {p.relative_to(root): (p.read_bytes(), p.stat().st_mtime) for p in files}

    monkeypatch.setattr(file_copies, "BLOCK_BYTES", 50_000)
    source_dir = tmp_path / "remote"
    lines = [f"{make_log_line(size=size)}\n" for size in (1, 2, 3)]
    config = INCREMENTAL_LOAD.but(
        log_directories=(str(source_dir),), outputs=(), zone="Europe/Istanbul"
    )
    write_file(source_dir / "cafe/a.log", lines[0])
    sync_tree(store, LogTree(spark, [source_dir]), config, NOW)
    write_file(source_dir / "cafe/a.log", lines[0] + lines[1][:30])
    # Synthetic random bytes: neither text nor valid gzip, despite the .gz extension.
    write_file(
        source_dir / "cafe/archived/_10:00 ş.gz", Random(1).randbytes(120_001), NOON
    )
    write_file(source_dir / "cafe/notes.txt", lines[0] * 20_000)
    write_file(source_dir / ".empty", "")
    (source_dir / "idle").mkdir()
    snapshot_name = Backups(spark, tmp_path / "backups").take(store, NOW, config=config)
    expected_files = read_tree(source_dir)
    write_file(source_dir / "cafe/a.log", "lost")

    store, restored_config = Backups(spark, tmp_path / "backups").recover(
        snapshot_name, tmp_path / "new"
    )

    restored_dir = tmp_path / "new/logs/remote"
    assert (
        read_tree(restored_dir) == expected_files
        and (restored_dir / "idle").is_dir()
        and [*restored_dir.parent.iterdir()] == [restored_dir]
    )
    assert (
        sum(len(data) for data, _ in read_tree(tmp_path / "backups").values()) < 300_000
    )
    assert restored_config == config.but(log_directories=(f"file:{restored_dir}",))
    assert restored_config == LoaderConfig().with_json(
        (tmp_path / "new/config.json").read_text()
    )
    write_file(restored_dir / "cafe/a.log", "".join(lines), NOW + timedelta(hours=1))
    sync_tree(
        store, LogTree(spark, restored_config.log_directories), restored_config, NOW
    )
    assert values(store.read(CONNECTIONS), "line_no", "packet_size") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    with pytest.raises(FileExistsError):
        Backups(spark, tmp_path / "backups").recover(snapshot_name, tmp_path / "new")
