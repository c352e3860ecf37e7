"""Daily and monthly summaries per hotspot, retained after the source connections are deleted.

Distinct counts and top-N lists are not additive, but the daily counts they derive from are. Deleted
connections are therefore kept as ``compute_daily_counts`` output, and every summary combines these
``retired`` counts with the remaining connections. The result equals the summary of all rows,
regardless of how they were split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import active_days_bitmap, total
from natledger.functions.times import event_date_of

DAY_KEY = ["hotspot_id", "summary_date"]
MONTH_KEY = ["hotspot_id", "summary_year", "summary_month"]
TOP_LISTS = {"top_protocols": "protocol", "top_destinations": "dst_ip"}
# The ``kind`` of a daily count is the index of its column in this tuple.
COUNTED_COLUMNS = ("src_mac", *TOP_LISTS.values())
TOP_N = 5
RANKING_BUCKETS = 32


def with_summary_keys(connections: DataFrame) -> DataFrame:
    """Drop connections without a hotspot and add the summary key columns."""
    day = event_date_of("event_time")
    return connections.filter(F.col("hotspot_id").isNotNull()).withColumns(
        {
            "summary_date": day,
            "summary_year": F.year(day),
            "summary_month": F.month(day),
        }
    )


def compute_daily_counts(
    connections: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``count`` and ``bytes`` by hotspot, day, ``kind`` and ``value``."""
    kind_and_value = F.posexplode(F.array(*COUNTED_COLUMNS)).alias("kind", "value")
    return (
        _union_retired_counts(connections, [kind_and_value], retired)
        .groupBy(*DAY_KEY, "kind", "value")
        .agg(F.sum("count").alias("count"), F.sum("bytes").alias("bytes"))
    )


def get_device_count_rows(
    connections: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Return unaggregated device rows in the schema of ``compute_daily_counts``."""
    device_cols = [F.lit(0).alias("kind"), F.col("src_mac").alias("value")]
    return _union_retired_counts(connections, device_cols, retired).filter("kind = 0")


def daily_summaries(
    connections: DataFrame, retired: DataFrame | None = None, top: int = TOP_N
) -> DataFrame:
    """Compute totals and the most frequent protocols and destinations per hotspot and day.

    Devices, protocols and destinations are counted in a single pass. Each day's values are ranked
    within hash buckets to avoid skew, so that a busy hotspot is not sorted by a single task.
    """
    bucket_window = Window.partitionBy(
        *DAY_KEY, "kind", F.pmod(F.hash("value"), F.lit(RANKING_BUCKETS))
    )
    rank = F.row_number().over(
        bucket_window.orderBy(F.isnull("value"), F.desc("count"), "value")
    )
    is_device = F.col("kind") == 0

    def collect_top_list(column: str) -> Column:
        is_candidate = F.expr(
            f"kind = {COUNTED_COLUMNS.index(column)} AND rank <= {top} AND value IS NOT NULL"
        )
        return _top_entries(
            F.collect_list(F.when(is_candidate, F.struct("value", "count"))), top
        )

    by_day = (
        compute_daily_counts(connections, retired)
        .withColumn("rank", rank)
        .groupBy(*DAY_KEY)
    )
    return by_day.agg(
        total(F.when(is_device, F.col("count"))).alias("total_connections"),
        F.count(F.when(is_device, F.col("value"))).alias("unique_users"),
        total(F.when(is_device, F.col("bytes"))).alias("total_bytes"),
        *(collect_top_list(column).alias(name) for name, column in TOP_LISTS.items()),
    )


def monthly_summaries(
    connections: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Compute totals per hotspot and month, and the average connections per day with traffic."""
    day = F.col("summary_date")
    return (
        get_device_count_rows(connections, retired)
        .withColumns({"summary_year": F.year(day), "summary_month": F.month(day)})
        .groupBy(*MONTH_KEY)
        .agg(
            total("count").alias("total_connections"),
            F.count_distinct("value").alias("unique_users"),
            total("bytes").alias("total_bytes"),
            active_days_bitmap(day).alias("days"),
        )
        .withColumn(
            "avg_daily_connections", F.expr("(total_connections + days div 2) div days")
        )
        .drop("days")
    )


def combine_period_summaries(
    daily: DataFrame, monthly: DataFrame, connections: DataFrame
) -> DataFrame:
    """Union daily and monthly summaries by ``grain``; ``rows_kept`` counts retained connections."""
    join_keys = ["grain", "hotspot_id", "period_start"]
    daily_rows = daily.withColumns(
        {"grain": F.lit("day"), "period_start": F.col("summary_date")}
    )
    month_start = F.make_date("summary_year", "summary_month", F.lit(1))
    monthly_rows = monthly.withColumns(
        {"grain": F.lit("month"), "period_start": month_start}
    )
    stack_expr = "stack(2, 'day', summary_date, 'month', trunc(summary_date, 'month'))"
    retained_counts = (
        with_summary_keys(connections)
        .groupBy(*DAY_KEY)
        .count()
        .selectExpr("hotspot_id", "count", f"{stack_expr} AS (grain, period_start)")
        .groupBy(join_keys)
        .agg(F.sum("count").alias("rows_kept"))
    )
    columns = [*join_keys, "total_connections", "unique_users", "total_bytes"]
    return (
        daily_rows.select(columns)
        .union(monthly_rows.select(columns))
        .join(retained_counts, join_keys, "left")
        .fillna(0)
    )


def format_top_list(top_list: str) -> Column:
    """Format a top-N list as a single string, such as ``TCP (SYN)=7;UDP=3``."""
    entries = F.transform(
        top_list, lambda entry: F.concat_ws("=", entry["value"], entry["count"])
    )
    return F.array_join(entries, ";")


def merge_summaries(summaries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge summaries with the same key, for when no source rows remain to recompute them from.

    Totals are summed and HLL sketches are unioned. The overlap in devices and days is unknown, so
    ``unique_users`` and the day count behind the daily average take the maximum. Top-N lists are
    merged by summing the counts of their listed entries.
    """

    def merge_top_lists(name: str) -> Column:
        entries = F.flatten(F.collect_list(name))

        def sum_counts(value: Column) -> Column:
            counts = F.filter(entries, lambda entry: entry["value"] == value)["count"]
            count = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
            return F.struct(value.alias("value"), count.alias("count"))

        return _top_entries(
            F.transform(F.array_distinct(entries["value"]), sum_counts), TOP_N
        )

    active_days = F.max(F.try_divide("total_connections", "avg_daily_connections"))
    merge_exprs = {
        "total_connections": F.sum("total_connections"),
        "unique_users": F.max("unique_users"),
        "total_bytes": F.sum("total_bytes"),
        "avg_daily_connections": F.round(
            F.try_divide(F.sum("total_connections"), active_days)
        ),
        "digest": F.hll_union_agg("digest"),
        **{name: merge_top_lists(name) for name in TOP_LISTS},
    }
    measures = (
        merge_exprs[name].alias(name) for name in summaries.columns if name not in key
    )
    return summaries.groupBy(*key).agg(*measures)


def _union_retired_counts(
    connections: DataFrame, kind_and_value: Sequence[Column], retired: DataFrame | None
) -> DataFrame:
    count_col = F.lit(1).cast("long").alias("count")
    bytes_col = F.col("packet_size").alias("bytes")
    rows = with_summary_keys(connections).select(
        *DAY_KEY, *kind_and_value, count_col, bytes_col
    )
    return rows if retired is None else rows.union(retired.select(rows.columns))


def _top_entries(entries: Column, top: int) -> Column:
    """Return the first ``top`` entries, ordered by count descending and then by value."""
    sortable_entries = F.transform(
        entries, lambda entry: F.struct(-entry["count"], entry.alias("entry"))
    )
    return F.slice(F.sort_array(sortable_entries)["entry"], 1, top)
