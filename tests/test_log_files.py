"""Tests for reading log files from disk. Corrupt contents are synthetic test data."""

import gzip

import pytest

from natledger.session import clone_session
from natledger.sources import file_access, log_files
from natledger.sources.log_files import LogFiles, LogTree
from tests.samples import values, write_file


def test_log_tree_reads_only_watched_files_under_existing_roots(spark, tmp_path):
    watched_files = ["r/_lobby/d.log", "r/b/.c.log", "r/b/10:00.log", "r/b/_b.log"]
    watched_files += ["r/cafe/a b+c%20.log", "r/x=1/[a]*{b,c}.log"]
    ignored_files = [
        "r/top.log",
        "r/b/a.log.1",
        "r/b/A.LOG",
        "r/b/old/c.log",
        "r/b/d.log/e.log",
    ]
    for name in watched_files + ignored_files:
        write_file(tmp_path / name, "text\n")
    (tmp_path / "r/empty").mkdir()
    tree = LogTree(spark, [tmp_path / "r", tmp_path / "missing"])

    assert values(tree.clean_lines(), "source_file") == watched_files
    assert values(tree.all_files().listing(), "file_path") == sorted(
        watched_files + ignored_files
    )
    assert values(tree.folders(), "file_path") == [
        "r/_lobby",
        "r/b",
        "r/cafe",
        "r/empty",
        "r/x=1",
    ]


def test_log_tree_is_empty_when_no_root_exists(spark, tmp_path):
    tree = LogTree(spark, [tmp_path / "missing"])
    assert tree.clean_lines().isEmpty() and tree.folders().isEmpty()


def test_roots_with_same_basename_require_explicit_names(spark, tmp_path):
    roots = {name: tmp_path / name / "logs" for name in ("east", "west")}
    for root in roots.values():
        write_file(root / "cafe/a.log", "text\n")
    with pytest.raises(ValueError, match="distinct"):
        LogTree(spark, list(roots.values()))
    lines_df = LogTree(spark, roots).lines()
    assert values(lines_df, "source_file") == ["east/cafe/a.log", "west/cafe/a.log"]


def test_clean_lines_preserves_line_numbers(spark, tmp_path):
    write_file(
        tmp_path / "r/cafe/a.log", b" one \r\n\n\xff\n\xfftwo\rhalf\n" + "üç".encode()
    )
    lines_df = LogTree(spark, [tmp_path / "r"]).clean_lines()
    assert values(lines_df, "source_dir", "line_no", "line_text") == [
        ("cafe", 1, "one"),
        ("cafe", 4, "two\rhalf"),
        ("cafe", 5, "üç"),
    ]


def test_line_numbers_are_contiguous_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_files, "BLOCK_BYTES", 1024)
    monkeypatch.setattr(file_access, "READ_BYTES", 300)
    lines = [f"{line_no}" + "x" * 3000 * (line_no == 700) for line_no in range(1, 3001)]
    write_file(tmp_path / "big.log", "\n".join(lines))
    source = LogFiles(spark, [tmp_path / "*.log"])

    assert source.scan().select("block_no").distinct().count() > 10
    assert values(source.lines(), "line_no", "line_text", "has_newline") == [
        (line_no, text, line_no < 3000) for line_no, text in enumerate(lines, 1)
    ]


def test_missing_trailing_newline_is_detected(spark, tmp_path):
    contents = {
        "closed.log": b"closed\n",
        "open.log": b"open",
        "marked.log": b"\xef\xbb\xbfmarked\n",
        "marked-open.log": b"\xef\xbb\xbfmarked open",
        "packed.log.gz": gzip.compress(b"packed\n"),
    }
    for name, content in contents.items():
        write_file(tmp_path / name, content)
    assert dict(
        values(LogFiles(spark, [tmp_path]).lines(), "line_text", "has_newline")
    ) == {
        "closed": True,
        "open": False,
        "marked": True,
        "marked open": False,
        "packed": True,
    }


def test_globs_match_hidden_paths_and_recurse_into_directories(spark, tmp_path):
    for name in ("_a/1.log", "b/2.txt", "b/3.csv", "c/4.log/deep/5", "d/[6].csv"):
        write_file(tmp_path / name, name)
    source = LogFiles(spark, [tmp_path / "*/*.{log,txt}", tmp_path / r"d/\[6\].csv"])
    actual = values(source.lines(), "line_text")
    assert actual == ["_a/1.log", "b/2.txt", "c/4.log/deep/5", "d/[6].csv"]
    with pytest.raises(FileNotFoundError):
        LogFiles(spark, [tmp_path / "missing.log"])


def test_scan_raises_on_unreadable_file(spark, tmp_path):
    write_file(tmp_path / "cut.log.gz", gzip.compress(b"text\n" * 100)[:-12])
    with pytest.raises(OSError, match="cut.log.gz"):
        LogFiles(spark, [tmp_path]).lines()


def test_regular_files_use_native_spark_reader_on_viewfs_mount(
    spark, tmp_path, monkeypatch
):
    lines = list(map(str, range(1, 3001)))
    write_file(tmp_path / "r/cafe/a.log", "\n".join(lines))
    write_file(tmp_path / "r/cafe/_b.log", "1")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./m", tmp_path.as_uri()
    )
    scanned_paths, original_scan = [], LogTree.scan

    def scan_spy(tree, files):
        scanned_paths.extend(values(files, "file_path"))
        return original_scan(tree, files)

    monkeypatch.setattr(LogTree, "scan", scan_spy)
    small_partition_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    )
    lines_df = LogTree(small_partition_session, ["viewfs://logs/m/r"]).clean_lines()
    assert values(lines_df, "line_no", "line_text") == [(1, "1"), *enumerate(lines, 1)]
    assert scanned_paths == ["r/cafe/_b.log"]
