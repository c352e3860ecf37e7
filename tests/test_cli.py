"""End-to-end CLI tests using synthetic log files."""

import json

import pytest

from natledger.cli import main
from natledger.jobs.loading import import_connections
from tests.samples import NOON, NOW, make_connections_df, make_log_line, write_file
from tests.test_takeover import (
    CONNECTIONS_COPY_TARGET,
    REGISTRY_DUMP,
    make_copy_block,
    make_connection_line,
)


@pytest.fixture
def natledger(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_cli(*args) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        options = ["--now", NOW, "--output", output_dir, "--format", "json"]
        assert main([str(arg) for arg in (*args, *options)]) == 0
        return [
            json.loads(line)
            for file in output_dir.glob("*.json")
            for line in file.open()
        ]

    return run_cli


def test_sync_backup_restore_and_report_end_to_end(natledger, tmp_path):
    store_dir = tmp_path / "store"
    log_root = tmp_path / "remote"
    roster = "entry_no,name,location,ip_range,description\n1,cafe,Pier,,\n"
    write_file(tmp_path / "roster.csv", roster)
    write_file(
        tmp_path / "config.json", json.dumps({"log_directories": [str(log_root)]})
    )
    write_file(
        log_root / "park/a.log", f"{make_log_line()}\n{make_log_line(host='park')}\n"
    )
    write_file(log_root / "park/a.log.1", "rotated\n")

    natledger("init", store_dir, "--roster", tmp_path / "roster.csv")
    sync_results = natledger("sync", store_dir, "--config", tmp_path / "config.json")
    natledger("backup", store_dir, tmp_path / "backups", log_root, "--lines")
    natledger("restore", tmp_path / "copy", tmp_path / "backups", "20240315_180000")

    stored_counts = {row["source_file"]: row["rows_stored"] for row in sync_results}
    assert stored_counts == {"remote/park/a.log": 2, "remote/park/a.log.1": 0}
    (cafe,) = natledger("run", tmp_path / "copy", "hotspot_statistics", "hotspot=cafe")
    assert (cafe["location"], cafe["unique_users"], cafe["total_bytes"]) == (
        "Pier",
        1,
        60,
    )
    assert len(natledger("table", tmp_path / "copy", "log_lines")) == 3


def test_inventory_reads_latest_file_per_directory(natledger, tmp_path):
    write_file(tmp_path / "r/cafe/a.log", "older\n", NOON)
    write_file(tmp_path / "r/cafe/spool/b.log", "first\nlast\n")
    write_file(tmp_path / "r/cafe/empty.log", "", NOON)
    (tmp_path / "r/idle").mkdir()
    rows = natledger("inventory", tmp_path / "r")
    actual = {row["dir_path"]: (row["log_count"], row.get("last_line")) for row in rows}
    assert actual == {"r/cafe": (3, "last"), "r/idle": (0, None)}


def test_put_overwrites_reference_table_from_file(natledger, tmp_path):
    alias = {"host_alias": "gw1", "hotspot_name": "cafe"}
    write_file(tmp_path / "aliases.json", json.dumps(alias))
    natledger("init", tmp_path / "store")
    natledger("put", tmp_path / "store", "hotspot_aliases", tmp_path / "aliases.json")
    assert natledger("table", tmp_path / "store", "hotspot_aliases") == [alias]


def test_settings_are_cast_to_parameter_types(natledger, sample_tables):
    filters = ["hotspot=2", "start=", "end=2024-01-01T12:00", "limit=3"]
    rows = natledger("run", sample_tables, "filter_connections", *filters)
    assert [row["hotspot_id"] for row in rows] == [2, 2, 2]
    assert max(row["event_time"] for row in rows) < "2024-01-01T12:01"

    requests_json = json.dumps({"mine": {"day": "2024-03-14", "protocol": "udp"}})
    rows = natledger(
        "run", sample_tables, "browse_connections", f"requests={requests_json}"
    )
    assert {(row["request"], row["event_time"][:10]) for row in rows} == {
        ("mine", "2024-03-14")
    }


def test_missing_store_and_unknown_setting_report_errors(
    spark, sample_tables, tmp_path, capsys
):
    assert main(["retain", str(tmp_path)]) == 1
    assert main(["run", sample_tables, "daily_stats", "weeks=2"]) == 1
    stderr = capsys.readouterr().err
    assert "there is no store" in stderr and "unknown settings ['weeks']" in stderr


def test_maintenance_backs_up_before_retention_and_compacts_files(
    natledger, spark, store, tmp_path
):
    for event_time in (NOON, NOON, NOON.replace(year=2020)):
        import_connections(
            store, make_connections_df(spark, {"event_time": event_time})
        )

    natledger("nightly", store.root, tmp_path / "backups")
    [month_stats] = natledger("compact", store.root)

    assert (
        month_stats["files_before"],
        month_stats["files_after"],
        month_stats["row_count"],
    ) == (2, 1, 2)
    [snapshot] = (tmp_path / "backups").iterdir()
    assert len(natledger("table", snapshot, "connections")) == 3


def test_service_migrated_from_dump_recovers_from_nightly_backup(natledger, tmp_path):
    store_dir = tmp_path / "store"
    log_root = tmp_path / "remote"
    recovery_dir = tmp_path / "new"
    write_file(
        tmp_path / "dump.sql",
        REGISTRY_DUMP
        + make_copy_block(CONNECTIONS_COPY_TARGET, make_connection_line(1)),
    )
    write_file(tmp_path / "config.json", json.dumps({"outputs": []}))
    write_file(log_root / "cafe/a.log", f"{make_log_line()}\n")

    report = natledger("import-dump", store_dir, tmp_path / "dump.sql")
    assert sum(row["stored_rows"] for row in report) == 3
    natledger(
        "nightly",
        store_dir,
        tmp_path / "backups",
        log_root,
        "--config",
        tmp_path / "config.json",
    )
    natledger("recover", recovery_dir, tmp_path / "backups", "20240315_180000")
    options = (
        "--config",
        recovery_dir / "config.json",
        "--dashboard",
        recovery_dir / "views",
        "--once",
    )
    natledger("watch", recovery_dir / "store", *options)

    assert [
        row["total_connections"]
        for row in natledger("dashboard", recovery_dir / "views")
    ] == [2, 2]
