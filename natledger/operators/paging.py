"""Newest-first pagination of connections that stays efficient at large offsets.

The first pass reads only the filter columns and counts matches per day. That gives the page count
and the few days that each page spans. The second pass reads only those days in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.times import event_date_of, subtract_months
from natledger.operators.ordering import SortOrder, top_n_per_group
from natledger.operators.periods import prune_to_ranges, filter_date_range

# Lookback periods that a search tries in order before scanning the remaining history.
LOOKBACK_PERIODS = (timedelta(days=7), timedelta(days=90))
# Lookbacks for unfiltered latest-row queries, in whole months before the current month.
LOOKBACK_MONTHS = (0, 1, 3, 12)


@dataclass(frozen=True, eq=False)
class PageQuery:
    """A request for one page of the rows matching a condition."""

    condition: Column
    page: int = 1


def order_by_event_time_desc() -> SortOrder:
    return [F.desc("event_time"), F.desc("id")]


def page_offset(page: int, page_size: int) -> int:
    if page < 1 or page_size < 1:
        raise ValueError("pages start at 1 and hold at least one row")
    return (page - 1) * page_size


def prune_to_latest_months(df: DataFrame, limit: int, today: date) -> DataFrame:
    """Prune to recent months holding at least ``limit`` rows, falling back to all rows.

    Older month partitions are not read. ``today`` only sets where the lookback starts.
    """
    for months in LOOKBACK_MONTHS:
        recent_df = filter_date_range(df, subtract_months(today.replace(day=1), months))
        if len(recent_df.select().take(limit)) == limit:
            return recent_df
    return df


def get_pages(
    df: DataFrame, queries: Mapping[str, PageQuery], page_size: int
) -> DataFrame:
    """Return the requested page for each named query. All queries share the same two passes.

    Adds ``request`` (the query name), ``row_no`` (the position among all of the query's matches)
    and ``total_pages``.
    """
    tagged_conditions = [
        (
            query.condition,
            _build_request_tag(name, skip=page_offset(query.page, page_size)),
        )
        for name, query in queries.items()
    ]
    locations = _locate_pages(_explode_tags(df, tagged_conditions), page_size).collect()
    page_conditions = [
        (
            event_date_of("event_time").between(min(days), max(days))
            & queries[name].condition,
            _build_request_tag(
                name, skip=skip, newer=newer_count, total_pages=total_pages
            ),
        )
        for name, skip, newer_count, total_pages, days in locations
    ]
    match_nothing = [
        (F.lit(False), _build_request_tag("", skip=0, newer=0, total_pages=0))
    ]
    pruned_df = prune_to_ranges(
        df, [(day, day) for location in locations for day in location.days]
    )
    row_limit = page_size + max(
        (location.skip - location.newer for location in locations), default=0
    )
    return (
        top_n_per_group(
            _explode_tags(pruned_df, page_conditions or match_nothing),
            ["request"],
            order_by_event_time_desc(),
            row_limit,
        )
        .withColumn("row_no", F.col("row_no") + F.col("newer"))
        .filter(F.col("row_no").between(F.col("skip") + 1, F.col("skip") + page_size))
        .select("request", "row_no", "total_pages", *df.columns)
    )


def get_latest_matches(
    df: DataFrame, conditions: Mapping[str, Column], limit: int, today: date
) -> DataFrame:
    """Return the latest ``limit`` matches of each named condition, with ``request`` and ``row_no``.

    Older periods are scanned only for conditions that still have fewer than ``limit`` matches.
    ``today`` only sets the period boundaries and does not affect the result.
    """
    if limit < 1:
        raise ValueError("a search returns at least one row")
    days_by_request = _find_latest_matching_days(df, conditions, limit, today)
    bounded_conditions = [
        (
            (event_date_of("event_time") >= min(days)) & conditions[name],
            _build_request_tag(name),
        )
        for name, days in days_by_request.items()
    ]
    pruned_df = prune_to_ranges(
        df, [(day, day) for days in days_by_request.values() for day in days]
    )
    matches = _explode_tags(
        pruned_df, bounded_conditions or [(F.lit(False), _build_request_tag(""))]
    )
    latest_df = top_n_per_group(matches, ["request"], order_by_event_time_desc(), limit)
    return latest_df.select("request", "row_no", *df.columns)


def _find_latest_matching_days(
    df: DataFrame, conditions: Mapping[str, Column], limit: int, today: date
) -> dict[str, list[date]]:
    """Return the days holding the latest ``limit`` matches of each condition that has any."""
    days_by_request = defaultdict(list)
    remaining = dict.fromkeys(conditions, limit)
    end_date = None
    for start_date in (*(today - lookback for lookback in LOOKBACK_PERIODS), None):
        pending_conditions = [
            (conditions[name], _build_request_tag(name))
            for name in conditions
            if remaining[name] > 0
        ]
        if not pending_conditions:
            break
        matches = _explode_tags(
            filter_date_range(df, start_date, end_date), pending_conditions
        )
        daily_counts = (
            matches.groupBy(event_date_of("event_time"), "request").count().collect()
        )
        for day, name, count in sorted(daily_counts, reverse=True):
            if remaining[name] > 0:
                days_by_request[name].append(day)
                remaining[name] -= count
        end_date = start_date and start_date - timedelta(days=1)
    return days_by_request


def _build_request_tag(request: str, **int_fields: int) -> Column:
    fields = (
        F.lit(value).cast("long").alias(name) for name, value in int_fields.items()
    )
    return F.struct(F.lit(request).alias("request"), *fields)


def _explode_tags(
    df: DataFrame, tagged_conditions: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's tag fields as columns."""
    if len(tagged_conditions) == 1:
        # A single condition allows predicate pushdown into the scan.
        ((condition, tag),) = tagged_conditions
        return df.filter(condition).select("*", F.inline(F.array(tag)))
    matched_tags = F.array(
        *(F.when(condition, tag) for condition, tag in tagged_conditions)
    )
    # Evaluate the conditions in a separate projection to get common subexpression elimination.
    tagged_df = df.withColumn("tags", matched_tags).select(
        *df.columns, F.inline_outer("tags")
    )
    return tagged_df.filter(F.col("request").isNotNull())


def _locate_pages(matches: DataFrame, page_size: int) -> DataFrame:
    """Return each non-empty page's ``days`` and the count of matches ``newer`` than those days."""
    request_window = Window.partitionBy("request")
    cumulative_count = F.col("through")
    skip = F.col("skip")
    newer_count = cumulative_count - F.col("count")
    is_on_page = (cumulative_count > skip) & (newer_count < skip + page_size)
    return (
        matches.groupBy("request", "skip", event_date_of("event_time").alias("day"))
        .count()
        .withColumn(
            "through", F.sum("count").over(request_window.orderBy(F.desc("day")))
        )
        .groupBy("request", "skip")
        .agg(
            F.min(F.when(is_on_page, newer_count)).alias("newer"),
            F.ceil(F.max(cumulative_count) / page_size).alias("total_pages"),
            F.collect_list(F.when(is_on_page, F.col("day"))).alias("days"),
        )
        .filter(F.col("newer").isNotNull())
    )
