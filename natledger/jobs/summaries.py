"""Keep the summary tables in sync with the connections table.

Distinct counts and top-N lists are not additive, so each summary affected by new rows is recomputed
from the stored connections for its period and the retired counts of deleted ones. Recomputation
is idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions.times import event_date_of
from natledger.jobs.compaction import compact
from natledger.operators.joins import checkpoint_and_check_size, filter_by_batch_keys
from natledger.operators.periods import (
    prune_to_ranges,
    get_daily_ranges,
    expand_to_full_months,
)
from natledger.operators.sketches import device_digests
from natledger.operators.summaries import (
    daily_summaries,
    monthly_summaries,
    with_summary_keys,
)
from natledger.session import checkpoint, run_concurrently
from natledger.store import Store, Table, Write, upsert
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    DEVICE_SKETCHES,
    MONTHLY_SUMMARIES,
    RETIRED_COUNTS,
)

SUMMARIES = {
    DAILY_SUMMARIES: daily_summaries,
    MONTHLY_SUMMARIES: monthly_summaries,
    DEVICE_SKETCHES: device_digests,
}

# Store mark key for the last version whose connections were summarised by retention.
SUMMARIZED_AT = "summarized_at_version"


def summarize(store: Store, *tables: Table) -> None:
    """Populate the given summary tables from all stored connections."""
    store.commit(*build_full_summary_writes(store, tables), relies_on=tables)


def build_full_summary_writes(store: Store, tables: Iterable[Table]) -> list[Write]:
    connections = store.read(CONNECTIONS)
    retired_counts = store.read(RETIRED_COUNTS)
    return [
        upsert(table, SUMMARIES[table](connections, retired_counts)) for table in tables
    ]


def refresh_summaries(store: Store, new_connections: DataFrame) -> None:
    """Update the summaries affected by newly stored connections, including late-arriving ones."""
    store.commit(
        *build_summary_refresh_writes(store, store.read(CONNECTIONS), new_connections),
        relies_on=SUMMARIES,
    )
    compact(store)


def build_summary_refresh_writes(
    store: Store,
    connections: DataFrame,
    changed_rows: DataFrame,
    retired_counts: DataFrame | None = None,
) -> list[Write]:
    """Build writes that recompute, from ``connections``, the summaries ``changed_rows`` affect.

    ``retired_counts`` overrides the stored counts. Summaries with no remaining input are deleted.
    """
    tables = [table for table in SUMMARIES if store.has(table)]
    if not tables:
        return []
    days = changed_rows.select(
        "hotspot_id", event_date_of("event_time").alias("event_time")
    ).distinct()
    days, can_broadcast = checkpoint_and_check_size(with_summary_keys(days))
    day_ranges, retired_counts = get_daily_ranges(days), (
        store.read(RETIRED_COUNTS) if retired_counts is None else retired_counts
    )

    def recompute(table: Table) -> Write:
        keys = days.select(*table.key).distinct()
        periods = (
            expand_to_full_months(day_ranges) if _is_monthly(table) else day_ranges
        )
        inputs = prune_to_ranges(connections, periods), with_event_time(
            prune_to_ranges(retired_counts, periods, "summary_date")
        )
        filtered_inputs = (
            filter_by_batch_keys(with_summary_keys(df), keys, table.key, can_broadcast)
            for df in inputs
        )
        recomputed = checkpoint(SUMMARIES[table](*filtered_inputs))
        return upsert(
            table, recomputed, keys.join(recomputed, list(table.key), "left_anti")
        )

    return run_concurrently(
        store.spark, *(partial(recompute, table) for table in tables if day_ranges)
    )


def with_event_time(retired_counts: DataFrame) -> DataFrame:
    """Add ``summary_date`` as ``event_time`` so retired counts can be processed like connections."""
    return retired_counts.withColumn(
        "event_time", F.col("summary_date").cast("timestamp_ntz")
    )


def _is_monthly(table: Table) -> bool:
    return "summary_month" in table.key
