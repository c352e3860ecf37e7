"""Materialized views refreshed incrementally from a loader's committed batches.

A view never reads log files, so it reflects exactly what is stored: it includes appended lines and
files of any name, and excludes failed loads. Each view commit records the source version it has
processed, so every batch is applied exactly once, even if the loader or the view is interrupted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from natledger.jobs.compaction import compact
from natledger.jobs.expiry import RetentionRun, get_retention_runs_since
from natledger.store import Store, Table, Write, replace
from natledger.store.tables import CONNECTIONS, MONTH
from natledger.streaming.polling import Pace, start_polling


@dataclass(frozen=True)
class MaterializedView:
    """A set of tables maintained incrementally from connections.

    ``add`` returns the writes that apply a batch of connections. ``expire`` returns the writes that
    retract rows deleted by retention; without it, the view is recomputed after each retention run.
    """

    name: str
    tables: tuple[Table, ...]
    add: Callable[[Store, DataFrame], Sequence[Write]]
    expire: Callable[[Store, RetentionRun], Sequence[Write]] | None = None


def start_view_refresh(
    source: Store,
    view_store: Store,
    view: MaterializedView,
    schedule: Pace = Pace(),
    recount: bool = True,
) -> StreamingQuery:
    """Periodically refresh a view from a store loaded by another process. See ``refresh_view``."""
    return start_polling(
        view_store, lambda: refresh_view(source, view_store, view, recount), schedule
    )


def refresh_view(
    source: Store, view_store: Store, view: MaterializedView, recount: bool = True
) -> None:
    """Apply the connections appended to ``source`` since the view was last refreshed.

    A new view is built from all stored connections. Rows deleted by retention are retracted, and
    any other change to stored rows triggers a full recompute. With ``recount=False``, the view
    keeps its existing counts in both cases.
    """
    source.refresh()
    view_store.refresh()
    progress_key = f"{view.name}:{source.root}"
    processed_version = view_store.marks.get(progress_key, 0)
    if processed_version == source.version:
        return

    def commit_step(version: int, writes: Sequence[Write]) -> None:
        view_store.commit(*writes, marks={progress_key: version}, relies_on=view.tables)

    if 0 < processed_version < source.version:
        for version, writes in _iter_refresh_steps(
            source, view_store, view, processed_version, recount
        ):
            commit_step(version, writes)
    if view_store.marks.get(progress_key) != source.version:
        commit_step(source.version, _anew(source, view_store, view))
    compact(view_store)


def _iter_refresh_steps(
    source: Store,
    view_store: Store,
    view: MaterializedView,
    processed_version: int,
    recount: bool,
) -> Iterator[tuple[int, Sequence[Write]]]:
    """Yield ``(source version, writes)`` steps for as long as changes can be applied incrementally.

    Each step depends on the previous one, so commit it before requesting the next.
    """
    retention_runs = []
    if recount and source.was_edited_since(CONNECTIONS, processed_version):
        retention_runs = (
            get_retention_runs_since(source, processed_version) if view.expire else None
        )
    if retention_runs is None:
        return
    for run in (*retention_runs, None):
        snapshot = run.before if run else source
        if snapshot.version > processed_version:
            if (
                batch := snapshot.appended_since(CONNECTIONS, processed_version)
            ) is None:
                return
            yield snapshot.version, view.add(view_store, batch)
        if run:
            processed_version = snapshot.version + 1
            yield processed_version, (
                [] if run.dropped.isEmpty() else view.expire(view_store, run)
            )


def _anew(source: Store, view_store: Store, view: MaterializedView) -> list[Write]:
    empty_store = Store(view_store.spark, view_store.root, version=0)
    writes = view.add(empty_store, source.read(CONNECTIONS).drop(MONTH))
    rows_by_table = {table: empty_store.read(table) for table in view.tables} | {
        w.table: w.rows for w in writes
    }
    return [replace(table, rows_by_table[table]) for table in view.tables]
