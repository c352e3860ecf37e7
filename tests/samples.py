"""Builders for small test datasets. All names, addresses and log lines are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from natledger.store import Store, Table, Write
from natledger.store.tables import CONNECTION_ROWS, HOTSPOTS, LOG_LINES

NOW = datetime(2024, 3, 15, 18)
NOON = datetime(2024, 3, 5, 12)


def mac(number: int) -> str:
    return f"02:00:00:00:{number // 256:02x}:{number % 256:02x}"


def after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_log_line(
    time: str = "Mar  5 09:15:02",
    host: str = "cafe",
    out: str = "wan1,",
    device: str = mac(1),
    protocol: str = "TCP (SYN),",
    endpoints: str = "10.1.0.7:50000->203.0.113.9:443,",
    size: int | str = 60,
) -> str:
    return (
        f"{time} {host} srcnat: in:guest0 out:{out} connection-state:new src-mac {device}, "
        f"proto {protocol} {endpoints} len {size}"
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.fields))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.fields)


def write_table(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def make_connection_rows(*overrides: Mapping, first_id: int = 1) -> list[dict]:
    """Build one connection row per override mapping, using default values and sequential IDs."""
    defaults = {
        "hotspot_id": 1,
        "event_time": NOON,
        "src_mac": mac(1),
        "src_ip": "10.1.0.7",
        "src_port": 50000,
        "dst_ip": "203.0.113.9",
        "dst_port": 443,
        "protocol": "TCP (SYN)",
        "packet_size": 60,
        "connection_state": "new",
        "in_interface": "guest0",
        "out_interface": "wan1",
        "created_at": NOW,
    }
    return [
        {"id": row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, first_id)
    ]


def make_connections_df(
    spark: SparkSession, *overrides: Mapping, first_id: int = 1
) -> DataFrame:
    return make_df(
        spark, CONNECTION_ROWS, make_connection_rows(*overrides, first_id=first_id)
    )


def make_hotspots_df(
    spark: SparkSession, *names: str, status: str = "active"
) -> DataFrame:
    rows = (
        {"id": row_id, "name": name, "status": status}
        for row_id, name in enumerate(names, 1)
    )
    return make_df(spark, HOTSPOTS, rows)


def log_lines(
    spark: SparkSession, *lines: str, file: str = "root/cafe/a.log"
) -> DataFrame:
    rows = (
        {
            "source_file": file,
            "line_no": line_no,
            "line_text": line,
            "has_newline": True,
        }
        for line_no, line in enumerate(lines, 1)
    )
    return make_df(spark, LOG_LINES, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_file(path: Path, content: str | bytes, mtime: datetime = NOW) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    timestamp = mtime.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (timestamp, timestamp))


def inject_write_failure(monkeypatch, table: Table) -> None:
    """Make every write to the given table fail while other writes in the same commit succeed."""
    original_write_files = Store.write_files

    def failing_write_files(store: Store, write: Write) -> list[str]:
        if write.table == table:
            raise OSError("the disk is gone")
        return original_write_files(store, write)

    monkeypatch.setattr(Store, "write_files", failing_write_files)
