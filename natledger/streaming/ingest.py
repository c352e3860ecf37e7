"""The polling loader, run standalone or as a service that also refreshes the dashboard."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from natledger.functions.times import utc_now
from natledger.jobs.config import STREAM_LOAD, LoaderConfig
from natledger.jobs.loading import sync_tree
from natledger.sources.log_files import LogTree
from natledger.store import Store
from natledger.streaming.following import refresh_view
from natledger.streaming.polling import Pace, start_polling
from natledger.streaming.status import build_service_dashboard_view


def watch_tree(
    store: Store,
    tree: LogTree,
    config: LoaderConfig = STREAM_LOAD,
    once: bool = False,
    clock: Callable[[], datetime] = utc_now,
    dashboard: Store | None = None,
) -> StreamingQuery:
    """Poll a log tree for new data, or load the available data and stop if ``once`` is set.

    Each poll runs ``sync_tree``, so it tracks files as they grow and rotate. New folders are
    registered as hotspots before lines are matched. If a ``dashboard`` store is given, its
    dashboard and device states are then updated with the committed rows. A failed poll is logged
    and retried after ``retry_seconds``.

    For a final load of files that have stopped growing, disable ``hold_back_unfinished`` to store
    their last lines even without a trailing newline.
    """

    def load_and_publish() -> None:
        sync_tree(store, tree, config, clock())
        if dashboard:
            refresh_view(store, dashboard, build_service_dashboard_view(store))

    schedule = Pace(config.poll_seconds, config.retry_seconds, once, clock)
    return start_polling(store, load_and_publish, schedule)
