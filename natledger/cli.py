"""The command line: ``python -m natledger COMMAND``, also usable with ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from natledger.functions.times import to_naive_utc, utc_now
from natledger.jobs import loading, maintenance, registry, summaries, takeover
from natledger.jobs.backup import Backups
from natledger.jobs.config import (
    BATCH_LOAD,
    INCREMENTAL_LOAD,
    STREAM_LOAD,
    LoaderConfig,
)
from natledger.operators import files
from natledger.operators.documents import filter_unexpired
from natledger.operators.hotspots import matches_hotspot
from natledger.operators.parsing import LENIENT, LineFormat
from natledger.operators.periods import split_by_ingestion_time
from natledger.operators.retention import RetentionPolicy
from natledger.plans import catalog
from natledger.session import build_session, checkpoint
from natledger.sources.exports import FORMAT_OPTIONS, read_export, write_export
from natledger.sources.log_files import LogTree
from natledger.sources.tables import find_parquet_tables
from natledger.store import ConcurrentCommitError, Store, replace, tables
from natledger.streaming import status, traffic
from natledger.streaming.following import start_view_refresh
from natledger.streaming.ingest import watch_tree
from natledger.streaming.polling import Pace, logging_failures
from natledger.streaming.publishing import POLL_SECONDS, Publisher, stream_table

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

OPERATOR_TABLES = {table.name: table for table in tables.REFERENCE_TABLES}
# Each view as it is fed from a stream, and from a store. The dashboard depends on which store.
LIVE_VIEWS = {
    "dashboard": (status.track_dashboard, None),
    "deliveries": (status.track_deliveries, status.DELIVERIES_VIEW),
    "daily-stats": (traffic.track_daily_stats, traffic.DAILY_STATS_VIEW),
    "window-traffic": (traffic.track_window_traffic, traffic.WINDOW_TRAFFIC_VIEW),
    "sessions": (traffic.track_sessions, traffic.SESSIONS_VIEW),
    "scans": (traffic.track_scans, traffic.SCANS_VIEW),
}


def init(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create a store, optionally around existing tables and with a roster of hotspots."""
    store = Store(spark, args.store)
    if args.adopt:
        found = find_parquet_tables(spark, args.adopt, *tables.IMPORTABLE_TABLES)
        store.create(*found, attach=found)
    roster = args.roster and spark.read.csv(
        args.roster, tables.ROSTER.schema, header=True
    )
    registry.initialize(store, roster, args.now)
    return store.read(tables.HOTSPOTS)


def import_dump(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill an empty store from a plain-text PostgreSQL dump of hotspots, users and connections."""
    return takeover.import_dump(
        Store(spark, args.store), args.path, args.now, args.salvage
    )


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load log files, folders of them or glob patterns."""
    store = Store(spark, args.store)
    config = _load_config(args, BATCH_LOAD)
    return loading.load_files(store, args.files, config, args.now, args.dry_run)


def sync(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Load what is new in a log tree whose files may still grow."""
    store = Store(spark, args.store)
    config = _load_config(args, INCREMENTAL_LOAD)
    tree = LogTree(spark, args.roots or config.log_directories)
    if args.dry_run or not args.follow:
        return loading.sync_tree(store, tree, config, args.now, args.dry_run)
    watch_tree(store, tree, config).awaitTermination()
    return None


def watch(spark: SparkSession, args: Arguments) -> None:
    """Poll a log tree, load each line that appears, and perhaps keep the dashboard current."""
    store = Store(spark, args.store)
    config = _load_config(args, STREAM_LOAD)
    tree = LogTree(spark, args.roots or config.log_directories)
    views = args.dashboard and Store(spark, args.dashboard)
    watch_tree(store, tree, config, args.once, dashboard=views).awaitTermination()


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the dashboard that was last published for a loader to this store of views."""
    return status.read_service_dashboard(_open_existing_store(spark, args.store))


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the quarantined lines that can be read now, and show those that remain."""
    store = _open_existing_store(spark, args.store)
    loading.replay_quarantine(
        store, _load_config(args, BATCH_LOAD.but(dialect=LENIENT)), args.now
    )
    return store.read(tables.QUARANTINE)


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live view current, from a loader's store or from arriving files of connections."""
    views, (track, view) = Store(spark, args.store), LIVE_VIEWS[args.view]
    if args.inbox:
        arriving = stream_table(spark, args.inbox, tables.CONNECTION_ROWS)
        publisher = Publisher(views, None if args.once else POLL_SECONDS)
        with logging_failures(arriving.sparkSession, views):
            track(arriving, publisher).awaitTermination()
    else:
        source = _open_existing_store(spark, args.source)
        pace = Pace(once=args.once)
        view = view or status.build_service_dashboard_view(source)
        start_view_refresh(
            source, views, view, pace, not args.keep_counted
        ).awaitTermination()


def summarize(spark: SparkSession, args: Arguments) -> None:
    """Fill the summary tables, or catch up with the connections stored since some time."""
    store = _open_existing_store(spark, args.store)
    if args.since:
        _, arrivals = split_by_ingestion_time(
            store.read(tables.CONNECTIONS), args.since
        )
        summaries.refresh_summaries(store, arrivals)
    else:
        summaries.summarize(store, *summaries.SUMMARIES)


def retain(spark: SparkSession, args: Arguments) -> None:
    """Summarise all connections and, only if told to, drop what is past its time."""
    store = _open_existing_store(spark, args.store)
    if args.drop:
        maintenance.enforce_retention(store, RetentionPolicy(args.now.date()))
    else:
        store.retrying(lambda: maintenance.prepare_retention(store))


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Take a dated snapshot, drop what is past its time, and withdraw old snapshots."""
    store = _open_existing_store(spark, args.store)
    backups = Backups(spark, args.backups)
    print(
        "taken:",
        maintenance.run_nightly_maintenance(
            store, backups, args.now, _get_config_to_back_up(args)
        ),
    )
    for folder in backups.expire(args.now):
        print("expired:", folder)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files of each month of connections, and check that no row has changed."""
    return maintenance.compact_connections(_open_existing_store(spark, args.store))


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mend rows dated a year ahead, missing fields, or hotspots registered twice."""
    store = _open_existing_store(spark, args.store)
    if args.flaw == "years":
        return maintenance.repair_year_rollover(store)
    if args.flaw == "fields":
        return maintenance.backfill_from_raw_lines(store, LineFormat())
    return registry.merge_duplicate_hotspots(store, args.now)


def delete_hotspot(spark: SparkSession, args: Arguments) -> None:
    """Delete a hotspot together with its connections, users and summaries."""
    registry.delete_hotspots(
        _open_existing_store(spark, args.store), matches_hotspot(args.name)
    )


def backup(spark: SparkSession, args: Arguments) -> None:
    """Take a dated snapshot, with the settings and log files if given, and withdraw old ones."""
    backups = Backups(spark, args.backups)
    lines = LogTree(spark, args.roots).all_files().lines() if args.lines else None
    store = _open_existing_store(spark, args.store)
    config = _get_config_to_back_up(args)
    print("taken:", backups.take(store, args.now, lines, config))
    for folder in backups.expire(args.now):
        print("expired:", folder)


def restore(spark: SparkSession, args: Arguments) -> None:
    """Copy a snapshot's tables into a new store."""
    Backups(spark, args.backups).restore(args.name, args.store)


def recover(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the store, the log files and the settings of a snapshot in a new folder."""
    store, config = Backups(spark, args.backups).recover(args.name, args.place)
    print("store:", store.root)
    print("roots:", *config.log_directories)


def inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each hotspot folder's number of log files, its newest one, and that one's last line."""
    tree = LogTree(spark, args.roots).all_files()
    listing = checkpoint(
        tree.listing().unionByName(tree.folders(), allowMissingColumns=True)
    )
    newest = files.get_latest_log_files(listing).selectExpr("source_file AS file_path")
    # Offsets order the lines as well as numbers would, and don't need them stored.
    lines = tree.scan(listing.join(newest, "file_path")).withColumnRenamed(
        "line_end", "line_no"
    )
    return files.build_folder_inventory(listing, lines)


def expired_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the archived log files that are past their year."""
    listing = LogTree(spark, args.roots).all_files().listing()
    archived = maintenance.list_expired_files(
        _open_existing_store(spark, args.store), listing, args.now
    )
    return archived.filter("expired")


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that the store's latest version no longer reads."""
    for folder in _open_existing_store(spark, args.store).unused_folders():
        print(folder)


def table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show or export a stored table."""
    store = _open_existing_store(spark, args.store)
    stored = {each.name: each for each in store.tables()}
    if args.name not in stored:
        raise ValueError(
            f"no table {args.name!r}; the store has {', '.join(sorted(stored))}"
        )
    rows = store.read(stored[args.name])
    return (
        filter_unexpired(rows, args.now)
        if args.name == tables.CONNECTION_CACHE.name
        else rows
    )


def put(spark: SparkSession, args: Arguments) -> None:
    """Replace a list that the operator maintains, from files in --format with its columns."""
    listed = OPERATOR_TABLES[args.list]
    rows = read_export(spark, args.path, listed.fields, args.format)
    _open_existing_store(spark, args.store).commit(replace(listed, rows))


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report or another ready-made job over a store or a folder of Parquet tables."""
    return catalog.run_job(args.job, spark, args.store, args.settings, args.now)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.command(spark, args)
        if result is not None and args.output:
            write_export(result, args.output, args.format)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except (AnalysisException, ConcurrentCommitError, OSError, ValueError) as error:
        print(f"natledger: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "natledger", description="Keep and analyse hotspot NAT logs."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(command: Command, **options) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        each = commands.add_parser(name, help=purpose, description=purpose, **options)
        each.set_defaults(command=command)
        if command not in (inventory, recover):
            each.add_argument("store", help="the store's folder")
        each.add_argument(
            "--now", type=_time, default=utc_now(), help="act as of this ISO time"
        )
        each.add_argument("--output", help="write the whole result to this new folder")
        each.add_argument("--format", choices=FORMAT_OPTIONS, default="csv")
        each.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return each

    parsers = {
        command: add(command)
        for command in (
            init,
            load,
            sync,
            watch,
            replay,
            live,
            summarize,
            retain,
            repair,
        )
        + (delete_hotspot, backup, restore, inventory, expired_logs, unused, table, put)
        + (nightly, compact, recover, import_dump, dashboard)
    }
    as_written = argparse.RawDescriptionHelpFormatter
    parsers[run] = add(run, epilog=catalog.describe_jobs(), formatter_class=as_written)

    def option(name: str, *users: Command, **details) -> None:
        for command in users:
            parsers[command].add_argument(name, **details)

    option(
        "--adopt", init, help="a folder of <table>.parquet to start from, read in place"
    )
    option(
        "--roster",
        init,
        help="CSV of entry_no, name, location, ip_range and description",
    )
    option("files", load, nargs="+")
    option("place", recover, help="the folder that gets store, logs and config.json")
    option("backups", backup, restore, recover, nightly, help="the folder of snapshots")
    option("view", live, choices=LIVE_VIEWS)
    tree_readers = (sync, watch, backup, nightly, inventory, expired_logs)
    option("roots", *tree_readers, nargs="*", help="the log tree's roots")
    configured = (load, sync, watch, replay, backup, nightly)
    option("--config", *configured, type=Path, help="JSON with loader settings")
    option(
        "--lines",
        backup,
        action="store_true",
        help="also save the roots as a table of lines",
    )
    option(
        "--salvage",
        import_dump,
        action="store_true",
        help="take what a damaged dump has left",
    )
    option(
        "--dashboard",
        watch,
        help="publish the dashboard to this store after every poll",
    )
    option(
        "--keep-counted",
        live,
        action="store_true",
        help="don't recount after rows are dropped",
    )
    option(
        "--dry-run",
        load,
        sync,
        action="store_true",
        help="only preview each file's start",
    )
    option("--follow", sync, action="store_true", help="keep making passes")
    option(
        "--once",
        watch,
        live,
        action="store_true",
        help="drain what is there, then stop",
    )
    source = parsers[live].add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="follow the connections that are loaded into this store"
    )
    source.add_argument(
        "--inbox", help="read the Parquet files that arrive in this folder"
    )
    option("--since", summarize, type=_time)
    option("--drop", retain, action="store_true")
    option("flaw", repair, choices=("years", "fields", "hotspots"))
    option("name", delete_hotspot, restore, recover, table)
    option("list", put, choices=OPERATOR_TABLES)
    option("path", put, import_dump)
    option("job", run, choices=catalog.JOBS, metavar="job")
    option(
        "settings",
        run,
        nargs="*",
        metavar="NAME=VALUE",
        help="the job's keyword arguments",
    )
    return parser


def _time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _load_config(args: Arguments, defaults: LoaderConfig) -> LoaderConfig:
    return defaults.with_json(args.config.read_text()) if args.config else defaults


def _get_config_to_back_up(args: Arguments) -> LoaderConfig | None:
    config = _load_config(args, STREAM_LOAD)
    config = config.but(log_directories=tuple(args.roots or config.log_directories))
    return config if args.config or args.roots else None


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store.version:
        raise FileNotFoundError(f"there is no store at {store.root}")
    return store
