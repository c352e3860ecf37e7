"""Compare time-sliced window operators with plain Python reference results on skewed data."""

from itertools import groupby, pairwise
from operator import itemgetter
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from natledger.operators import ordering
from natledger.session import clone_session
from tests.samples import after_noon, make_connection_rows, make_connections_df, values

KEY = ["hotspot_id"]


@pytest.fixture(params=["hours", "crowded"])
def slicing(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(ordering, "CROWDED_SLICE_ROWS", 20)
        monkeypatch.setattr(ordering, "ID_BLOCK_BITS", 4)


@pytest.fixture(scope="module")
def changes():
    rng = Random(3)
    return [
        {
            "hotspot_id": rng.choice([1, 1, 1, 2, 3]),
            "event_time": after_noon(
                rng.choice([0, 0, 0.5, 3599, 3600, rng.randrange(300_000)])
            ),
            "src_mac": rng.choice("aaaabc"),
        }
        for _ in range(600)
    ]


def group_by_hotspot(overrides):
    rows = sorted(
        make_connection_rows(*overrides),
        key=itemgetter("hotspot_id", "event_time", "id"),
    )
    return {
        key: list(group) for key, group in groupby(rows, lambda row: row["hotspot_id"])
    }


def test_events_are_numbered_per_key(spark, changes, slicing):
    groups = group_by_hotspot(changes).values()
    expected = [
        (row["id"], row_no) for group in groups for row_no, row in enumerate(group, 1)
    ]
    numbered_df = ordering.number_events(make_connections_df(spark, *changes), KEY)
    assert values(numbered_df, "id", "row_no") == sorted(expected)


def test_transitions_are_found_across_slices(spark, changes, slicing):
    expected = [
        (
            key,
            prev_row["event_time"],
            prev_row["src_mac"],
            row["event_time"],
            row["src_mac"],
        )
        for key, group in group_by_hotspot(changes).items()
        for prev_row, row in pairwise(group)
        if prev_row["src_mac"] != row["src_mac"]
    ]
    transitions_df = ordering.transitions(
        make_connections_df(spark, *changes), KEY, "src_mac"
    )
    columns = ("previous_time", "previous_value", "event_time", "src_mac")
    assert values(transitions_df, *KEY, *columns) == sorted(expected)


def test_runs_are_merged_across_slices(spark, changes, slicing):
    expected = []
    for key, group in group_by_hotspot(changes).items():
        runs = [list(run) for _, run in groupby(group, lambda row: row["src_mac"])]
        starts = [run[0]["event_time"] for run in runs] + [None]
        expected += [
            (
                key,
                n,
                run[0]["src_mac"],
                starts[n - 1],
                run[-1]["event_time"],
                len(run),
                starts[n],
            )
            for n, run in enumerate(runs, 1)
        ]
    runs_df = ordering.runs(make_connections_df(spark, *changes), KEY, "src_mac")
    assert values(runs_df, *runs_df.columns) == expected


def test_hot_key_with_identical_timestamps_is_split_into_bounded_slices(spark):
    skewed_df = spark.range(400_000).selectExpr(
        "id", "1 AS hotspot_id", "TIMESTAMP_NTZ '2024-03-05 12:00:00' AS event_time"
    )
    slice_sizes_df = (
        ordering.with_time_slices(skewed_df, KEY).groupBy(*ordering.SLICE).count()
    )
    assert max(values(slice_sizes_df, "count")) <= 2**ordering.ID_BLOCK_BITS


@pytest.mark.parametrize(
    "operator", [ordering.number_events, ordering.runs, ordering.transitions]
)
def test_no_window_partition_buffers_all_slices_of_a_key(spark, monkeypatch, operator):
    """A key with 720 slices over 30 days must not spill at a window spill threshold of 100 rows."""
    spill_conf = {
        f"spark.sql.windowExec.buffer.{kind}.threshold": "100"
        for kind in ("in.memory", "spill")
    }
    hourly_df = (
        clone_session(spark, spill_conf)
        .range(720)
        .selectExpr(
            *("id", "1 AS hotspot_id", "'a' AS src_mac"),
            "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 1 HOUR AS event_time",
        )
    )

    def measure_spilled_bytes(build_df) -> int:
        spark.sparkContext.setJobGroup(job_group := uuid4().hex, "")
        build_df().collect()
        context = spark.sparkContext._jsc.sc()
        tracker = spark.sparkContext.statusTracker()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            context.statusStore().lastStageAttempt(s)
            for job in jobs
            for s in job.stageIds
        )
        return sum(stage.memoryBytesSpilled() for stage in stages)

    unsliced_lag = F.expr("lag(id) OVER (PARTITION BY hotspot_id ORDER BY id)")
    assert measure_spilled_bytes(lambda: hourly_df.select(unsliced_lag)) > 0
    args = [] if operator is ordering.number_events else ["src_mac"]
    assert measure_spilled_bytes(lambda: operator(hourly_df, KEY, *args)) == 0


def test_as_of_lookup_returns_latest_event_at_or_before_query_time(spark, changes):
    queries = [
        (key, after_noon(second))
        for key in (1, 3, 9)
        for second in (-1, 0, 3599.5, 90_000, 9e6)
    ]
    rows_by_key = group_by_hotspot(changes)
    expected = []
    for key, time in queries:
        candidate_ids = [
            row["id"] for row in rows_by_key.get(key, []) if row["event_time"] <= time
        ]
        expected.append((key, time, candidate_ids[-1] if candidate_ids else None))
    queries_df = spark.createDataFrame(
        queries * 2, "hotspot_id BIGINT, asked_at TIMESTAMP_NTZ"
    )
    result_df = ordering.latest_as_of(
        make_connections_df(spark, *changes), queries_df, KEY, []
    )
    assert values(result_df, *KEY, "asked_at", "latest.id") == expected


def test_rows_are_numbered_in_order_across_uneven_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).filter("id < 10 OR id > 60")
    expected = list(enumerate([*range(10), *range(61, 100)], 2**40 + 1))
    assert (
        values(ordering.assign_sequential_ids(df, after=2**40), "row_no", "id")
        == expected
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_handles_small_and_large_limits(spark, limit):
    df = spark.range(0, 4000, numPartitions=3).withColumn("group", F.col("id") >= 3990)
    top_df = ordering.top_n_per_group(df, ["group"], [F.desc("id")], limit)
    expected = [(3990 - n, n) for n in range(1, limit + 1)]
    expected += [(4000 - n, n) for n in range(1, min(limit, 10) + 1)]
    assert values(top_df, "id", "row_no") == sorted(expected)
