"""Read tables from a directory that holds either a store or one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natledger.session import new_work_dir
from natledger.sources.filesystem import Folder, escape_glob
from natledger.store import Store, Table, append
from natledger.store.tables import LOG_LINES

# Parsing this many compressed bytes justifies a task, but Spark never creates splits this small.
PARSE_BYTES_PER_TASK = 128 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def find_parquet_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, str]:
    """Return the paths of the given tables that exist in ``data_dir`` as ``<table>.parquet``."""
    folder = Folder(spark, data_dir)
    names = {table: f"{table.name}.parquet" for table in tables}
    return {
        table: f"{folder.path}/{name}"
        for table, name in names.items()
        if folder.exists(name)
    }


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Store tables are all read from the same commit."""
    paths = find_parquet_tables(spark, data_dir, *tables)
    store = None if paths.keys() == set(tables) else Store(spark, data_dir)
    dfs = []
    for table in tables:
        if table in paths:
            dfs.append(
                spark.read.schema(table.schema).parquet(escape_glob(paths[table]))
            )
        elif store.has(table):
            dfs.append(store.read(table))
        else:
            raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return dfs


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines table, partitioned for parallel parsing.

    A small table is repartitioned if its input splits would leave most cores idle. A large table
    keeps its input partitioning to avoid a shuffle.
    """
    lines = read_table(spark, data_dir, LOG_LINES)
    path = find_parquet_tables(spark, data_dir, LOG_LINES).get(LOG_LINES)
    size_bytes = Folder(spark, path).size() if path else 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // PARSE_BYTES_PER_TASK
    )
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return (
        lines.repartition(num_partitions, "source_file", "line_no")
        if num_partitions >= 2 * num_splits
        else lines
    )


def create_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: Table
) -> Store:
    """Create a store seeded with the given tables from ``data_dir``, which is never modified.

    The store is created at ``out_dir``, or in the shared work directory by default. Parquet tables
    are attached rather than copied.
    """
    store = Store(spark, out_dir or new_work_dir(spark, "store"))
    if store.version:
        raise FileExistsError(f"there is a store at {store.root} already")
    paths = find_parquet_tables(spark, data_dir, *tables)
    store.create(*tables, attach=paths)
    tables_to_copy = [table for table in tables if table not in paths]
    if tables_to_copy:
        store.commit(
            *map(append, tables_to_copy, read_tables(spark, data_dir, *tables_to_copy))
        )
    return store
