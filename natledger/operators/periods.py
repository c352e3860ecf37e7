"""Time range filters that support month partition pruning and row group skipping."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName
from natledger.functions.times import (
    event_date_of,
    end_of_day,
    timestamp_lit,
    format_month_partition,
    month_of,
    to_naive_utc,
    start_of_day,
)
from natledger.store.tables import MONTH

# Inclusive (start, end) bounds, as either timestamps or dates.
DateRange = tuple[date, date]

MAX_GAPS = 7


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    column: str = "event_time",
) -> DataFrame:
    """Filter to rows between ``start`` and ``end``. Both bounds are inclusive and optional."""
    is_partitioned = MONTH in df.columns
    if start is not None:
        df = df.filter(F.col(column) >= timestamp_lit(start))
        df = (
            df.filter(F.col(MONTH) >= month_partition_name(to_naive_utc(start)))
            if is_partitioned
            else df
        )
    if end is not None:
        df = df.filter(F.col(column) <= timestamp_lit(end))
        df = (
            df.filter(F.col(MONTH) <= month_partition_name(to_naive_utc(end)))
            if is_partitioned
            else df
        )
    return df


def filter_date_range(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to rows from the start of day ``first`` through the end of day ``last``."""
    return filter_time_range(
        df, first and start_of_day(first), last and end_of_day(last)
    )


def get_daily_ranges(
    df: DataFrame, time_col: ColumnOrName = "event_time"
) -> list[DateRange]:
    """Return the minimum and maximum timestamp or date for each day present in ``df``."""
    daily_bounds = df.groupBy(event_date_of(time_col).alias("day")).agg(
        F.min(time_col), F.max(time_col)
    )
    return [(start, end) for _, start, end in daily_bounds.collect()]


def expand_to_full_months(ranges: Iterable[DateRange]) -> list[DateRange]:
    months = {(start.year, start.month) for start, _ in ranges}
    return [(date(*month, 1), date(*month, monthrange(*month)[1])) for month in months]


def prune_to_ranges(
    df: DataFrame, ranges: Iterable[DateRange], column: str = "event_time"
) -> DataFrame:
    """Return a superset of the rows within ``ranges``, treating date bounds as whole days.

    Ranges may overlap. Only the largest gaps between them are excluded, to keep the filter cheap.
    """
    merged_ranges: list[DateRange] = []
    for start, end in sorted(
        (
            (start, end)
            if isinstance(start, datetime)
            else (start_of_day(start), end_of_day(end))
        )
        for start, end in ranges
    ):
        if merged_ranges and start <= merged_ranges[-1][1]:
            start, end = merged_ranges[-1][0], max(merged_ranges.pop()[1], end)
        merged_ranges.append((start, end))
    if not merged_ranges:
        return df.limit(0)
    if MONTH in df.columns:
        month_ranges = sorted(
            {
                (month_partition_name(start), month_partition_name(end))
                for start, end in merged_ranges
            }
        )
        partition_filter = F.col(MONTH).isin(
            [low for low, high in month_ranges if low == high]
        )
        for low, high in (pair for pair in month_ranges if pair[0] != pair[1]):
            partition_filter |= F.col(MONTH).between(low, high)
        df = df.filter(partition_filter)
    gaps = [
        (prev_range[1], next_range[0])
        for prev_range, next_range in pairwise(merged_ranges)
    ]
    largest_gaps = sorted(nlargest(MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]))
    data_type = df.schema[column].dataType.simpleString()
    bounds = (
        merged_ranges[0][0],
        *chain.from_iterable(largest_gaps),
        merged_ranges[-1][1],
    )
    sql_bounds = [f"CAST('{bound}' AS {data_type})" for bound in bounds]
    predicates = (
        f"{column} BETWEEN {low} AND {high}"
        for low, high in zip(sql_bounds[::2], sql_bounds[1::2])
    )
    return df.filter(" OR ".join(predicates))


def get_month_partitions(df: DataFrame, time_col: str = "event_time") -> set[str]:
    """Return the partition names of the months present in ``df``."""
    months = df.select(month_of(time_col).alias("start")).distinct()
    return {row[0] for row in months.select(format_month_partition("start")).collect()}


def month_partition_name(day: date) -> str:
    """Return the name of the month partition that contains ``day``."""
    return f"{day.year:04d}_{day.month:02d}"


def split_by_ingestion_time(
    connections: DataFrame, *cutoffs: datetime
) -> list[DataFrame]:
    """Split into batches at each ``created_at`` cutoff. Null timestamps go in the last batch."""
    created_at = F.col("created_at")
    batches, remaining_df = [], connections
    for cutoff in sorted(cutoffs):
        batches.append(remaining_df.filter(created_at < timestamp_lit(cutoff)))
        remaining_df = connections.filter(
            (created_at >= timestamp_lit(cutoff)) | created_at.isNull()
        )
    return [*batches, remaining_df]
