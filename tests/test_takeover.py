"""Tests for SQL dump imports, using synthetic dumps and simulated corruption."""

import gzip
from datetime import datetime
from itertools import batched

import pytest

from natledger.jobs.config import BATCH_LOAD
from natledger.jobs.loading import load_files
from natledger.jobs.takeover import DUMP_REJECTS, CorruptDumpError, import_dump
from natledger.session import clone_session
from natledger.store import Store
from natledger.store.tables import CONNECTIONS, HOTSPOTS, SYSTEM_LOG, USERS
from tests.samples import NOW, make_log_line, mac, values, write_file

DUMP_TIMESTAMP = "2024-03-15 21:00:00+03"
CONNECTIONS_COPY_TARGET = (
    'public.connections (src_mac, "timestamp", id, src_ip, dst_ip, raw_line)'
)


def make_copy_block(table: str, *rows: str) -> str:
    return "\n".join([f"COPY {table} FROM stdin;", *rows, "\\.", "", ""]).replace(
        "|", "\t"
    )


def make_connection_line(
    row_id, timestamp: str = DUMP_TIMESTAMP, raw_line: str = r"\N"
) -> str:
    return f"{mac(1)}|{timestamp}|{row_id}|10.0.0.1|9.9.9.9|{raw_line}"


REGISTRY_DUMP = (
    "--\n-- A comment\n--\nDROP TABLE public.hotspots;\n"
    + make_copy_block(
        "public.notes (body)", "COPY public.users (id) FROM stdin;", r"\\."
    )
    + make_copy_block("archive.hotspots (id, name)", "1|elsewhere")
    + make_copy_block('public."hotspots" (name, "Odd, ""name""", id)', "cafe|x|41")
    + make_copy_block(
        "users (id, hotspot_id, mac_address, first_seen, last_seen, total_connections)",
        f"9|41|{mac(1)}|{DUMP_TIMESTAMP}|{DUMP_TIMESTAMP}|5",
    )
)


def test_import_preserves_values_across_input_splits_and_supports_later_loads(
    spark, tmp_path
):
    escape_cases = {r"\N": None, "": "", r"\\N": r"\N", r" a\tb\n\r ş ": " a\tb\n\r ş "}
    escape_cases |= {r"\\t\\\t\\": "\\t\\\t\\", r"\b\f\v": "\b\f\v"}
    timestamp_cases = {
        "2024-04-01 02:00:00.000001+03": datetime(2024, 3, 31, 23, 0, 0, 1),
        "2024-03-09 23:00:00.25-03:30": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    rows = [(n, [*timestamp_cases][n % 3], [*escape_cases][n % 6]) for n in range(200)]
    dump = (
        make_copy_block(
            CONNECTIONS_COPY_TARGET, *(make_connection_line(*row) for row in rows)
        )
        + REGISTRY_DUMP
    )
    write_file(tmp_path / "nightly [1].sql", dump)
    small_split_spark = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4000"}
    )
    store = Store(small_split_spark, tmp_path / "store")

    report_df = import_dump(store, tmp_path / "nightly [1].sql", NOW)

    store = Store(spark, store.root)
    stored_rows = values(store.read(CONNECTIONS), "id", "event_time", "raw_line")
    assert stored_rows == [
        (row_id, timestamp_cases[timestamp], escape_cases[text])
        for row_id, timestamp, text in rows
    ]
    assert values(report_df, *report_df.columns) == [
        ("archive.hotspots", 1, 0, 0, "id,name"),
        ("public.connections", 200, 200, 0, ""),
        ("public.hotspots", 1, 1, 0, 'Odd, "name"'),
        ("public.notes", 2, 0, 0, "body"),
        ("public.users", 1, 1, 0, ""),
    ]
    write_file(tmp_path / "a.log", make_log_line())
    load_files(store, [tmp_path / "a.log"], BATCH_LOAD.but(outputs=("users",)), NOW)
    assert values(store.read(CONNECTIONS).filter("id >= 200"), "hotspot_id") == [41]
    assert values(store.read(USERS), "id", "total_connections") == [(9, 6)]
    with pytest.raises(FileExistsError):
        import_dump(store, tmp_path / "nightly [1].sql", NOW)


def test_corrupt_dump_is_rejected_or_salvaged_with_all_errors_recorded(store, tmp_path):
    rows = [
        make_connection_line(1),
        make_connection_line("x"),
        make_connection_line(3, "2024-02-30 00:00:00+03"),
        "a|b",
    ]
    rows += [
        make_connection_line(r"\N"),
        make_connection_line(6, raw_line=r"\101"),
        make_connection_line(7, raw_line="BYTE"),
    ]
    dump = REGISTRY_DUMP + make_copy_block(
        CONNECTIONS_COPY_TARGET, *rows, make_connection_line(8, raw_line="half a line")
    )
    corrupt_dump = dump.encode().replace(b"BYTE", b"\xff")[:-9]
    write_file(tmp_path / "dump.sql.gz", gzip.compress(corrupt_dump))

    with pytest.raises(
        CorruptDumpError, match=r"cut off; .* 7 unreadable rows.* line 24 \(bad_id"
    ):
        import_dump(store, tmp_path / "dump.sql.gz", NOW)
    assert not store.version

    import_dump(store, tmp_path / "dump.sql.gz", NOW, salvage=True)
    assert values(store.read(CONNECTIONS), "id") == [1]
    assert values(store.read(HOTSPOTS), "id", "name") == [(41, "cafe")]
    reject_reasons = (
        "bad_id bad_event_time field_count missing_id unknown_escape not_utf8 cut_off"
    )
    rejects = values(store.read(DUMP_REJECTS), "dump_line", "problem")
    assert rejects == list(enumerate(reject_reasons.split(), 24))
    assert values(store.read(SYSTEM_LOG), "level") == ["ERROR", "ERROR", "INFO"]


def test_dump_missing_required_tables_is_rejected(store, tmp_path):
    write_file(
        tmp_path / "dump.sql", "INSERT INTO public.hotspots VALUES (1, 'cafe');\n"
    )
    with pytest.raises(CorruptDumpError, match="public.hotspots is missing"):
        import_dump(store, tmp_path / "dump.sql", NOW)


def write_dump_parts(dump_dir, dump: str, lines_per_part: int) -> None:
    for part_index, lines in enumerate(
        batched(dump.splitlines(keepends=True), lines_per_part)
    ):
        write_file(dump_dir / f"piece +{part_index:03d}", "".join(lines))


def test_multipart_dump_is_read_as_one_file(spark, tmp_path):
    copy_target = (
        'public.connections (raw_line, src_mac, "timestamp", id, src_ip, dst_ip)'
    )
    # Every row starts with U+FEFF, which looks like a byte order mark (BOM) at the start of a file.
    raw_lines = [f"\ufeff{'x' * length}" for length in range(150)]
    rows = (
        f"{text}|{mac(1)}|{DUMP_TIMESTAMP}|{n}|10.0.0.1|9.9.9.9"
        for n, text in enumerate(raw_lines)
    )
    write_dump_parts(
        dump_dir := tmp_path / "nightly [1]",
        f"\ufeff{make_copy_block(copy_target, *rows)}{REGISTRY_DUMP}",
        40,
    )
    write_file(dump_dir / "piece +001 empty", "")
    small_split_spark = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "3000"}
    )
    store = Store(small_split_spark, tmp_path / "store")
    with pytest.raises(ValueError, match="must be one file"):
        import_dump(store, dump_dir, NOW)

    report_df = import_dump(store, dump_dir, NOW, in_pieces=True)

    assert values(store.read(CONNECTIONS), "id", "raw_line") == list(
        enumerate(raw_lines)
    )
    assert values(report_df, "table_name", "dump_rows", "stored_rows") == [
        ("archive.hotspots", 1, 0),
        ("public.connections", 150, 150),
        ("public.hotspots", 1, 1),
        ("public.notes", 2, 0),
        ("public.users", 1, 1),
    ]


def test_multipart_dump_errors_report_global_line_numbers(store, tmp_path):
    dump = REGISTRY_DUMP + make_copy_block(
        CONNECTIONS_COPY_TARGET,
        make_connection_line(1),
        make_connection_line("x"),
        make_connection_line(3),
    )
    write_dump_parts(tmp_path / "dump", dump[:-9], 4)
    with pytest.raises(
        CorruptDumpError, match=r"cut off; .* 2 unreadable rows.* line 24 \(bad_id"
    ):
        import_dump(store, tmp_path / "dump", NOW, in_pieces=True)


def test_multipart_dump_split_mid_line_is_rejected(store, tmp_path):
    dump = REGISTRY_DUMP + make_copy_block(
        CONNECTIONS_COPY_TARGET, make_connection_line(1, raw_line="a whole line")
    )
    write_file(tmp_path / "dump/aa", dump[:-9])
    write_file(tmp_path / "dump/ab", dump[-9:])
    with pytest.raises(
        ValueError, match="aa must be plain text that ends with a line feed"
    ):
        import_dump(store, tmp_path / "dump", NOW, salvage=True, in_pieces=True)
    assert not store.version
