"""Skew-resistant row numbering, ranking and comparison of consecutive rows.

A window partitioned by key sorts all of that key's rows in one task, and a single device or address
can account for a large share of a log. These functions window over short time slices of each key
instead, then combine one or two rows per slice: first within each day, then across days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero
from natledger.functions.times import event_date_of, time_bucket_index
from natledger.operators.joins import join_null_safe, checkpoint_and_check_size
from natledger.session import Materializer, checkpoint, materialize_with_metrics

SortOrder = Sequence[Column | str]

SLICE = ("slice_hour", "slice_time", "slice_ids")
SLICE_SECONDS = 3600

# A key's hourly slice counts as skewed if it has at least CROWDED_SLICE_ROWS rows and at least
# 1 / MAX_CROWDED_SLICES of all rows. Skewed slices are split further by event time and id block.
CROWDED_SLICE_ROWS = 100_000
MAX_CROWDED_SLICES = 5_000
CROWDED_SAMPLE_ROWS = 50
ID_BLOCK_BITS = 15

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def assign_sequential_ids(
    rows: DataFrame,
    name: str = "row_no",
    after: int = 0,
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Assign consecutive ids in the current row order, starting at ``after`` + 1.

    The rows are materialised first, so ids are stable across task retries. Only one count per
    partition is collected to the driver.
    """
    rows = materialize(rows.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(rows.groupBy(partition_id).count().collect())
    start_ids = [after + 1]
    for index in range(max(partition_sizes, default=0)):
        start_ids.append(start_ids[-1] + partition_sizes.get(index, 0))
    start_id = F.expr(f"array({', '.join(f'{number}L' for number in start_ids)})")[
        partition_id
    ]
    return rows.withColumn(name, start_id + F.col(name) % (1 << _ROW_BITS))


def assign_increasing_ids(
    rows: DataFrame,
    *metrics: Column,
    after: int = 0,
    materialize: Materializer = checkpoint,
) -> tuple:
    """Return materialised rows with an increasing ``row_no``, its upper bound, and metric values.

    Unlike ``assign_sequential_ids``, this leaves gaps, because every partition reserves an id range
    the size of the largest partition. In exchange, materialisation is the only Spark job.
    """
    partition_id = F.shiftright("row_no", _ROW_BITS)
    position = F.col("row_no") % (1 << _ROW_BITS) + 1
    rows, num_partitions, max_partition_size, *metric_values = materialize_with_metrics(
        rows.withColumn("row_no", F.monotonically_increasing_id()),
        *(
            coalesce_zero(F.max(partition_id + 1)),
            coalesce_zero(F.max(position)),
            *metrics,
        ),
        materialize=materialize,
    )
    numbered_df = rows.withColumn(
        "row_no", after + partition_id * max_partition_size + position
    )
    return numbered_df, after + num_partitions * max_partition_size, *metric_values


def top_n_rows(
    rows: DataFrame, sort_order: SortOrder, limit: int, skip: int = 0
) -> DataFrame:
    """Return ``limit`` rows after the first ``skip``, with their global ``row_no``.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    top_df = rows.orderBy(*sort_order).limit(skip + limit)
    row_no = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return top_df.select(row_no.alias("row_no"), "*").filter(F.col("row_no") > skip)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], sort_order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``row_no`` within the group."""

    def take_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        row_no = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*sort_order)
        )
        return df.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)

    # Up to this threshold, Spark already applies the group limit in each task before the shuffle.
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("task", F.spark_partition_id())
        rows = take_top_n(with_partition_id, *keys, "task").drop("task")
    return take_top_n(rows, *keys).withColumn("row_no", F.col("row_no").cast("long"))


def with_time_slices(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``SLICE`` columns, which split each key's rows in ``event_time`` and ``id`` order.

    A slice covers one hour, unless sampling shows that the key is skewed in that hour. Sampling
    only affects how the work is partitioned, never the results.
    """
    events = events.withColumn(
        "slice_hour", time_bucket_index("event_time", SLICE_SECONDS)
    )
    hash_expr = f"xxhash64({', '.join(keys)}, slice_hour)"
    largest_slices = (
        events.sample(min(1.0, CROWDED_SAMPLE_ROWS / CROWDED_SLICE_ROWS), seed=0)
        .rollup(F.expr(hash_expr))
        .count()
        .filter(F.col("count") >= min(CROWDED_SAMPLE_ROWS, CROWDED_SLICE_ROWS))
        .orderBy(F.desc("count"))
        .take(MAX_CROWDED_SLICES + 1)
    )
    slice_sizes = dict(largest_slices)
    sample_size = slice_sizes.pop(None, 0)
    skewed_hashes = [
        f"{slice_hash}L"
        for slice_hash, size in slice_sizes.items()
        if size * MAX_CROWDED_SLICES >= sample_size
    ]
    is_skewed = (
        F.expr(f"{hash_expr} IN ({', '.join(skewed_hashes)})")
        if skewed_hashes
        else F.lit(False)
    )
    return events.withColumns(
        {
            "slice_time": F.when(is_skewed, F.col("event_time")),
            "slice_ids": F.when(is_skewed, F.shiftright("id", ID_BLOCK_BITS)),
        }
    )


def number_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``row_no``, the row number within each key, ordered by ``event_time`` and ``id``."""
    sliced_df = with_time_slices(events, keys)
    slice_sizes = sliced_df.groupBy(*keys, *SLICE).count()
    offsets = _sum_preceding_slices(slice_sizes, keys, F.col("count")).select(
        *keys, *SLICE, "earlier"
    )
    numbered_df = sliced_df.withColumn(
        "row_no", F.row_number().over(_slice_window(keys))
    )
    return join_null_safe(numbered_df, offsets, [*keys, *SLICE]).select(
        *events.columns, (F.col("earlier") + F.col("row_no")).alias("row_no")
    )


def transitions(events: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the rows where a key's non-null ``value`` differs from the previous row's.

    Output columns are the keys, ``event_time``, the value, ``previous_time`` and
    ``previous_value``.
    """
    slice_window = _slice_window(keys)
    df = with_time_slices(
        events.select(*keys, "event_time", "id", value), keys
    ).withColumns(
        {
            "previous_value": F.lag(value).over(slice_window),
            "previous_time": F.lag("event_time").over(slice_window),
            "next_id": F.lead("id").over(slice_window),
        }
    )
    is_boundary = F.isnull("previous_time") | F.isnull("next_id")
    has_changed = F.col("previous_value") != F.col(value)
    # Fill in lag and lead values across slice boundaries, then across day boundaries. Interior
    # rows already have theirs, so each gets its own window partition to avoid skew.
    for partition_cols in ([*keys, _slice_day()], keys):
        boundary_window = Window.partitionBy(
            *partition_cols, F.when(~is_boundary, F.col("id"))
        )
        boundary_window = boundary_window.orderBy("event_time", "id")
        df = df.filter(is_boundary | has_changed).withColumns(
            {
                "previous_value": F.coalesce(
                    "previous_value", F.lag(value).over(boundary_window)
                ),
                "previous_time": F.coalesce(
                    "previous_time", F.lag("event_time").over(boundary_window)
                ),
                "next_id": F.coalesce("next_id", F.lead("id").over(boundary_window)),
            }
        )
    return df.filter(has_changed).select(
        *keys, "event_time", value, "previous_time", "previous_value"
    )


def runs(events: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Group each key's consecutive rows with the same non-null ``value`` (gaps and islands).

    Output columns are the keys, ``run_no``, the value, ``first_time``, ``last_time``, ``row_count``
    and ``next_time``, the start time of the next run.
    """
    partial_runs = checkpoint(_find_runs_within_slices(events, keys, value))
    slice_stats = partial_runs.groupBy(*SLICE, *keys).agg(
        F.min_by(value, "piece_no").alias("first_value"),
        F.max_by(value, "piece_no").alias("last_value"),
        F.count("*").alias("pieces"),
    )
    slice_stats = _aggregate_preceding_slices(
        slice_stats, keys, F.max, F.struct(*SLICE, "last_value")
    )
    previous_value = F.coalesce("that_day", "earlier_days")["last_value"]
    continues_run = (
        previous_value.eqNullSafe(F.col("first_value")).cast("int").alias("continues")
    )
    slice_stats = checkpoint(slice_stats.select(*keys, *SLICE, "pieces", continues_run))
    prior_run_counts = _sum_preceding_slices(
        slice_stats, keys, F.col("pieces") - F.col("continues")
    )
    offsets = prior_run_counts.select(
        *keys, *SLICE, F.expr("earlier - continues").alias("offset")
    )
    # Emit each partial run twice: for its own run, and to supply the previous run's next_time.
    with_offsets = join_null_safe(partial_runs, offsets, [*keys, *SLICE])
    exploded_df = with_offsets.withColumn("back", F.explode(F.lit([0, 1])))
    run_no = F.col("offset") + F.col("piece_no") - F.col("back")
    is_current_run = F.col("back") == 0
    return (
        exploded_df.groupBy(*keys, run_no.alias("run_no"))
        .agg(
            F.min(F.when(is_current_run, F.col(value))).alias(value),
            F.min(F.when(is_current_run, F.col("first_time"))).alias("first_time"),
            F.max(F.when(is_current_run, F.col("last_time"))).alias("last_time"),
            F.sum(F.when(is_current_run, F.col("row_count"))).alias("row_count"),
            F.min(F.when(~is_current_run, F.col("first_time"))).alias("next_time"),
        )
        .filter(F.col("run_no") > 0)
    )


def latest_as_of(
    events: DataFrame,
    lookups: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """As-of join each distinct key and ``asked_at`` in ``lookups`` to the key's latest event.

    The ``latest`` column holds the ``event_time``, ``id`` and ``value_cols`` of the last event at
    or before ``asked_at``, or null. Lookups are unioned with the events to avoid a range join.
    """
    lookups, can_broadcast = checkpoint_and_check_size(
        lookups.select(*keys, "asked_at").distinct()
    )
    if can_broadcast:
        events = events.join(
            F.broadcast(lookups.select(*keys)), list(keys), "left_semi"
        )
    deduplicated_events = events.groupBy(
        F.col("event_time").alias("asked_at"), *keys
    ).agg(F.max(F.struct("event_time", "id", *value_cols)).alias("event"))
    timeline = deduplicated_events.unionByName(
        lookups, allowMissingColumns=True
    ).withColumn("day", event_date_of("asked_at"))
    key_window = Window.partitionBy(*keys).orderBy("day")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_before_day = (
        timeline.groupBy(*keys, "day")
        .agg(F.max("event").alias("event"))
        .select(*keys, "day", F.max("event").over(prior_days_window).alias("before"))
    )
    intraday_window = Window.partitionBy(*keys, "day").orderBy("asked_at")
    return (
        timeline.withColumn("latest", F.max("event").over(intraday_window))
        .filter(F.isnull("event"))
        .join(latest_before_day, [*keys, "day"])
        .select(*keys, "asked_at", F.coalesce("latest", "before").alias("latest"))
    )


def _find_runs_within_slices(
    events: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    slice_window = _slice_window(keys)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_time_slices(events.select(*keys, "event_time", "id", value), keys)
        .withColumn("starts", ~F.lag(value).over(slice_window).eqNullSafe(F.col(value)))
        .withColumn("piece_no", F.count_if("starts").over(cumulative_window))
        .groupBy(*keys, *SLICE, "piece_no", value)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("row_count"),
        )
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*SLICE, *keys).orderBy("event_time", "id")


def _slice_day() -> Column:
    return F.floor(F.col("slice_hour") * SLICE_SECONDS / 86400)


def _sum_preceding_slices(
    slices: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``earlier``, the sum of ``amount`` over the key's preceding slices."""
    preceding_sum = coalesce_zero("that_day") + coalesce_zero("earlier_days")
    return _aggregate_preceding_slices(slices, keys, F.sum, amount).withColumn(
        "earlier", preceding_sum
    )


def _aggregate_preceding_slices(
    slices: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Aggregate ``value`` over the key's preceding slices.

    Adds ``that_day`` for slices of the same day and ``earlier_days`` for those of previous days.
    The only window that spans a whole key sees just one row per day.
    """
    day_keys = [*keys, "slice_day"]
    preceding_frame = (Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_day", _slice_day()).repartition(*day_keys)
    prior_days_window = (
        Window.partitionBy(*keys).orderBy("slice_day").rowsBetween(*preceding_frame)
    )
    daily_df = slices.groupBy(day_keys).agg(agg_func(value).alias("whole_day"))
    daily_df = daily_df.select(
        *day_keys,
        agg_func(F.col("whole_day")).over(prior_days_window).alias("earlier_days"),
    )
    intraday_window = (
        Window.partitionBy(day_keys).orderBy(*SLICE).rowsBetween(*preceding_frame)
    )
    slices = slices.withColumn("that_day", agg_func(value).over(intraday_window))
    return join_null_safe(slices, daily_df, day_keys)
