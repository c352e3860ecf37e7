"""Migrate a PostgreSQL-backed installation by importing its nightly dump."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.operators.events import build_log_event
from natledger.session import (
    Materializer,
    materialize_with_metrics,
    run_concurrently,
    staging_area,
)
from natledger.sources.sql_dump import SqlDump
from natledger.store import Store, Table, append
from natledger.store.tables import CONNECTIONS, HOTSPOTS, SYSTEM_LOG, USERS

# Maps each source table in the dump to its target table and required columns.
IMPORTED_TABLES = {
    "public.hotspots": (HOTSPOTS, ("id", "name")),
    "public.users": (USERS, ("id", "mac_address", "first_seen", "last_seen")),
    "public.connections": (
        CONNECTIONS,
        ("id", "event_time", "src_mac", "src_ip", "dst_ip"),
    ),
}
COLUMN_RENAMES = {"timestamp": "event_time"}

DUMP_REJECTS = Table(
    "dump_rejects",
    "table_name STRING, dump_line BIGINT, problem STRING, line_text STRING",
)
_REPORT_SCHEMA = (
    "table_name STRING, dump_rows BIGINT, stored_rows BIGINT, rejected_rows BIGINT, "
    "skipped_columns STRING"
)


class CorruptDumpError(ValueError):
    """Raised when a dump is missing a table, is truncated mid-block, or has unparseable rows."""


class _ParsedTable(NamedTuple):
    name: str
    table: Table
    readable: DataFrame
    rejects: DataFrame
    reject_count: int
    complaint: str | None


def import_dump(
    store: Store,
    path: str,
    now: datetime,
    salvage: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Load hotspots, users and connections from a dump in a single commit, preserving their ids.

    The target tables must be empty. ``path`` is a single file or, with ``in_pieces``, a directory
    of plain files split on line boundaries (e.g. by ``split -C``) that are read in filename order.

    A corrupt dump raises ``CorruptDumpError`` and leaves the store unchanged. With ``salvage``,
    valid rows are loaded anyway, invalid rows go to ``dump_rejects``, and each problem is logged as
    an ERROR.

    Returns a report with one row per table in the dump, including skipped tables: its total, stored
    and rejected row counts, and the columns that were not imported.
    """
    if non_empty := [
        table.name
        for table, _ in IMPORTED_TABLES.values()
        if not store.read(table).isEmpty()
    ]:
        raise FileExistsError(f"{store.root} has {' and '.join(non_empty)} already")
    with staging_area(store.spark) as stage:
        dump = SqlDump(store.spark, path, stage, in_pieces)
        dump_tables = {block.table for block in dump.blocks}
        tasks = (
            partial(_parse_dump_table, dump, name, stage)
            for name in IMPORTED_TABLES
            if name in dump_tables
        )
        parsed_tables = run_concurrently(store.spark, *tasks)
        errors = [
            f"{name} is missing" for name in IMPORTED_TABLES if name not in dump_tables
        ]
        errors += [
            f"{block.table} is cut off" for block in dump.blocks if not block.is_closed
        ]
        errors += [parsed.complaint for parsed in parsed_tables if parsed.complaint]
        if errors and not salvage:
            raise CorruptDumpError(f"{path} is damaged: {'; '.join(errors)}")
        events = [build_log_event(store.spark, "import", f"{path} was imported", now)]
        events += [
            build_log_event(store.spark, "import", error, now, "ERROR")
            for error in errors
        ]
        store.commit(
            *(append(parsed.table, parsed.readable) for parsed in parsed_tables),
            *(
                append(DUMP_REJECTS, parsed.rejects)
                for parsed in parsed_tables
                if parsed.reject_count
            ),
            append(SYSTEM_LOG, reduce(DataFrame.union, events)),
        )
    return _reconcile_row_counts(
        store, dump, {parsed.name: parsed for parsed in parsed_tables}
    )


def _parse_dump_table(dump: SqlDump, name: str, stage: Materializer) -> _ParsedTable:
    table, required_columns = IMPORTED_TABLES[name]
    blocks = (block for block in dump.blocks if block.table == name)
    block_dfs = (
        dump.rows(block, table.fields, required_columns, COLUMN_RENAMES)
        for block in blocks
    )
    is_invalid = F.isnotnull("problem")
    rows, reject_count, first_invalid_line = materialize_with_metrics(
        reduce(DataFrame.union, block_dfs),
        *(F.count_if(is_invalid), F.min(F.when(is_invalid, F.col("dump_line")))),
        materialize=stage,
    )
    rejects = rows.filter(is_invalid).withColumn("table_name", F.lit(name))
    error = None
    if reject_count:
        problem = (
            rejects.filter(F.col("dump_line") == first_invalid_line).first().problem
        )
        error = f"{name} has {reject_count} unreadable rows, first in line {first_invalid_line} ({problem})"
    return _ParsedTable(
        name, table, rows.filter(~is_invalid), rejects, reject_count, error
    )


def _reconcile_row_counts(
    store: Store, dump: SqlDump, parsed_tables: dict[str, _ParsedTable]
) -> DataFrame:
    """Check stored plus rejected row counts against the dump's, and return the import report."""
    report = []
    for name in dict.fromkeys(block.table for block in dump.blocks):
        blocks = [block for block in dump.blocks if block.table == name]
        n_rows, n_stored, n_rejected, imported_columns = (
            sum(block.row_count for block in blocks),
            0,
            0,
            [],
        )
        if parsed := parsed_tables.get(name):
            n_stored = store.read(parsed.table).count()
            n_rejected = parsed.reject_count
            imported_columns = parsed.table.columns
            if n_stored + n_rejected != n_rows:
                raise RuntimeError(
                    f"{name} has {n_rows} rows, but {n_stored + n_rejected} were stored"
                )
        skipped_columns = (
            col
            for col in blocks[0].columns
            if COLUMN_RENAMES.get(col, col) not in imported_columns
        )
        report.append((name, n_rows, n_stored, n_rejected, ",".join(skipped_columns)))
    return store.spark.createDataFrame(report, _REPORT_SCHEMA)
