"""Tests for ingestion across log rotations, using synthetic log lines and simulated corruption."""

import gzip
from datetime import timedelta
from itertools import count

import pytest

from natledger.jobs import loading
from natledger.jobs.config import BATCH_LOAD, INCREMENTAL_LOAD, STREAM_LOAD
from natledger.operators.rotation import base_log_path
from natledger.sources.log_files import LogSource, LogTree
from natledger.store import Store
from natledger.store.tables import (
    CONNECTIONS,
    DISPLACED_FILES,
    MANIFEST,
    QUARANTINE,
    SYSTEM_LOG,
)
from natledger.streaming.ingest import watch_tree
from tests.samples import NOW, make_log_line, values, write_file

SYNC_CONFIG = INCREMENTAL_LOAD.but(outputs=())


def text(*sizes: int) -> bytes:
    return "".join(f"{make_log_line(size=size)}\n" for size in sizes).encode()


class RotationHarness:
    """Manage one hotspot's log directory and the store it is loaded into."""

    def __init__(self, store: Store, root) -> None:
        self.store = store
        self.tree = LogTree(store.spark, [root])
        self.folder = root / "cafe"
        self._minutes = count()

    def write(self, name: str, content: bytes) -> None:
        payload = gzip.compress(content) if name.endswith(".gz") else content
        write_file(
            self.folder / name, payload, NOW + timedelta(minutes=next(self._minutes))
        )

    def move(self, name: str, new_name: str) -> None:
        if new_name.endswith(".gz") and not name.endswith(".gz"):
            self.write(new_name, (self.folder / name).read_bytes())
            (self.folder / name).unlink()
        else:
            (self.folder / name).rename(self.folder / new_name)

    def load(self, loader: str = "sync", **overrides) -> list[int]:
        """Reopen the store, run the loader once, and return all stored packet sizes."""
        self.store = store = Store(self.store.spark, self.store.root)
        if loader == "load":
            loading.load_files(store, [self.folder], BATCH_LOAD.but(outputs=()), NOW)
        elif loader == "sync":
            loading.sync_tree(store, self.tree, SYNC_CONFIG.but(**overrides), NOW)
        else:
            watch_tree(
                store, self.tree, STREAM_LOAD.but(outputs=()), once=True
            ).awaitTermination()
        return values(store.read(CONNECTIONS), "packet_size")

    def errors(self) -> int:
        return self.store.read(SYSTEM_LOG).filter("level = 'ERROR'").count()


@pytest.fixture
def host(store, tmp_path) -> RotationHarness:
    return RotationHarness(store, tmp_path / "r")


@pytest.mark.parametrize("loader", ["load", "sync", "watch"])
def test_renamed_and_compressed_files_are_loaded_exactly_once(host, loader):
    host.write("a.log", text(1, 2) + b"junk\n")
    assert host.load(loader) == [1, 2]
    host.write("a.log", text(1, 2) + b"junk\n" + text(3))
    host.move("a.log", "a.log.1")
    host.write("a.log", text(4))
    assert host.load(loader) == [1, 2, 3, 4]
    host.move("a.log.1", "a.log.3.gz")
    host.write("a.log.2.gz", text(4, 5))
    host.write("a.log.1", text(6))
    host.write("a.log", b"")
    assert host.load(loader) == [1, 2, 3, 4, 5, 6]

    version = host.store.version
    assert host.load(loader) == [1, 2, 3, 4, 5, 6] and host.store.version == version
    connections_df = host.store.read(CONNECTIONS)
    assert [
        line_no for _, line_no in values(connections_df, "packet_size", "line_no")
    ] == [1, 2, 4, 1, 2, 1]
    assert loader == "load" or set(values(connections_df, "source_file")) == {
        "r/cafe/a.log"
    }
    assert values(host.store.read(QUARANTINE), "line_no") == [3]


def test_distinct_files_with_identical_content_are_not_deduplicated(host):
    host.write("a.log", text(7))
    host.load()
    host.write("a.log.1", text(7, 7))
    host.write("a.log", text(7))
    host.write("b.log", text(7))
    assert host.load(files_per_batch=1) == [7] * 4
    host.move("a.log.1", "a.log.3.gz")
    host.write("a.log.2.gz", text(7, 7))
    host.write("a.log.1", text(7))
    host.write("a.log", text(7))
    assert host.load() == [7] * 7


def test_archive_is_skipped_while_original_exists_or_when_only_renamed(host):
    content = text(*range(1, 21))
    host.write("a.log-20240314", content[:-1])
    assert host.load() == list(range(1, 20))
    host.write("a.log-20240314.gz", content[:-1])
    host.write("a.log.2.gz", content[:-1])
    assert host.load() == list(range(1, 20))
    (host.folder / "a.log.2.gz").unlink()
    (host.folder / "a.log-20240314").unlink()
    host.write("b.log.1.gz", text(21))
    assert host.load() == list(range(1, 22))
    paths = values(host.store.read(MANIFEST), "file_path")
    assert paths == ["r/cafe/a.log-20240314.gz", "r/cafe/b.log.1.gz"]

    host.move("b.log.1.gz", "b.log.2.gz")
    [(files_df, pending_work, _)] = loading.iter_pending_batches(
        host.store, host.tree.with_generations(), SYNC_CONFIG
    )
    assert pending_work == (0, 0) and values(files_df, "lines_done", "has_unread") == [
        (1, False)
    ]


def test_offset_is_retained_until_rotated_file_is_readable(host):
    host.write("a.log", text(1))
    host.load()
    write_file(host.folder / "a.log.1.gz", b"not gzip")
    host.write("a.log", text(3))
    assert host.load() == host.load() == [1, 3] and host.errors() == 1
    host.write("a.log.1.gz", text(1, 2))
    assert host.load() == [1, 2, 3]
    assert host.store.read(DISPLACED_FILES).isEmpty()


def test_rotation_during_load_does_not_drop_or_duplicate_lines(host, monkeypatch):
    original_scan = LogSource.scan

    def rotate_then_scan(*args):
        monkeypatch.setattr(LogSource, "scan", original_scan)
        host.move("a.log", "a.log.1")
        host.write("a.log", text(3, 4))
        return original_scan(*args)

    host.write("a.log", text(1))
    host.load()
    host.write("a.log", text(1, 2))
    monkeypatch.setattr(LogSource, "scan", rotate_then_scan)
    assert host.load() == [1]
    assert host.load() == [1, 2, 3, 4]


def test_final_load_flushes_unterminated_line(host):
    host.write("a.log", text(1, 2)[:-1])
    assert host.load() == [1]
    assert host.load(hold_back_unfinished=False) == [1, 2]
    host.write("a.log", text(1, 2))
    assert host.load(hold_back_unfinished=False) == [1, 2]
    assert not list(loading.iter_pending_batches(host.store, host.tree, BATCH_LOAD))


def test_listing_includes_only_generations_of_watched_files(spark, host):
    generations = [
        "a.log",
        "a.log-2024031505.zst",
        "a.log.1",
        "a.log.30.gz",
        "a.log.gz",
    ]
    for name in [*generations, "a.log.bak", "a.logs.1", "a.txt.1", "old/a.log.1"]:
        write_file(host.folder / name, "")
    listing_df = host.tree.with_generations().listing()
    assert values(listing_df, "file_path") == [f"r/cafe/{name}" for name in generations]
    assert set(values(listing_df, base_log_path("file_path"))) == {"r/cafe/a.log"}
