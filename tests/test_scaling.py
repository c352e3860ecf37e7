"""Tests for physical plan properties and code paths used only for very large inputs."""

from datetime import date, datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from natledger.jobs.loading import import_connections
from natledger.operators import joins, legal, lookup, periods
from natledger.plans import analytics, catalog, lines, lookups, reports
from natledger.session import get_shared_dir, staging_area
from natledger.sources.filesystem import Folder
from natledger.store import append
from natledger.store.tables import CONNECTIONS, HOTSPOTS, LEGAL_REQUESTS
from tests.compare import assert_matches_sql
from tests.samples import NOON, make_connections_df, make_df, make_hotspots_df, values
from tests.test_plans import REFERENCE_QUERIES


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_do_not_duplicate_regex_evaluation(spark, sample_tables, plan_of):
    assert plan_of(lines.load_to_daily_stats(spark, sample_tables)).count("srcnat") == 1


def test_date_filtered_reports_prune_partitions_and_columns(spark, store, plan_of):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2023, 1, 1)})
    )
    plan = plan_of(reports.daily_connection_stats(spark, store.root))
    assert "2024_02" in next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "GreaterThanOrEqual(event_time" in plan
    assert "raw_line" not in plan


@pytest.mark.parametrize("job", [lookups.hotspot_detail, lookups.filter_connections])
def test_hotspot_name_filter_is_pushed_down_as_id(spark, sample_tables, plan_of, job):
    assert "EqualTo(hotspot_id," in plan_of(job(spark, sample_tables))


def test_legal_request_prunes_scan_to_its_time_window(spark, store, plan_of):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2023, 1, 1)})
    )
    request = {
        "src_ip": "10.1.0.7",
        "window_start": datetime(2024, 2, 28),
        "window_end": NOON,
    }
    matches_df = legal._join_requests_to_connections(
        make_df(spark, LEGAL_REQUESTS, [request]), store.read(CONNECTIONS)
    )
    plan = plan_of(matches_df)
    assert "2024_02" in next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "LessThanOrEqual(event_time" in plan and values(matches_df, "id") == [1]


@pytest.mark.parametrize(
    ("selector", "pushed", "ids"),
    [
        ({"mac_address": "02:00:00:00:00:aB"}, "02:00:00:00:00:Ab", [2, 3]),
        ({"src_ip": "10.1.0.8", "hotspot_id": 1}, "EqualTo(src_ip,10.1.0.8)", [4]),
        ({"dst_ip": "it's"}, "EqualTo(dst_ip,it's)", [5]),
        ({"mac_address": "UNKNOWN"}, "", [6]),
    ],
)
def test_legal_request_selector_is_pushed_down(
    spark, store, plan_of, selector, pushed, ids
):
    mac_rows = ({"src_mac": f"02:00:00:00:00:{suffix}"} for suffix in ("Ab", "ab"))
    other_rows = {"src_ip": "10.1.0.8"}, {"dst_ip": "it's"}, {"src_mac": "unknown"}
    import_connections(store, make_connections_df(spark, {}, *mac_rows, *other_rows))
    request_df = make_df(
        spark, LEGAL_REQUESTS, [{**selector, "window_start": NOON, "window_end": NOON}]
    )
    matches_df = legal._join_requests_to_connections(
        request_df, store.read(CONNECTIONS)
    )
    [filters] = (
        line
        for line in plan_of(matches_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert pushed in filters and values(matches_df, "id") == ids


def test_parquet_files_have_bloom_filters_on_search_columns(spark, store, tmp_path):
    search_columns = dict.fromkeys(
        CONNECTIONS.searched_by, F.md5(F.col("id").cast("string"))
    )
    connections_df = make_connections_df(spark, {}).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(5_000)))
    )
    import_connections(store, connections_df.withColumns(search_columns).coalesce(1))
    [file] = tmp_path.rglob("*.parquet")
    for column in search_columns:
        probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', '{column}', %s)"
        probe_results = [
            duckdb.sql(probe_sql % f"md5('{row_id}')").fetchall() for row_id in (1, 0)
        ]
        assert probe_results == [[(False,)], [(True,)]]
    assert file.stat().st_size < 1_000_000


def test_recent_lookups_scan_older_partitions_only_to_reach_limit(
    spark, store, tmp_path
):
    february_row = {"event_time": datetime(2024, 2, 29)}
    unregistered_row = {"hotspot_id": 2}
    import_connections(
        store, make_connections_df(spark, {}, february_row, unregistered_row)
    )
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe")))
    input_dfs = store.read(CONNECTIONS), store.read(HOTSPOTS)
    assert values(lookups.recent_connections(spark, store.root), "id") == [1, 2, 3]
    assert lookup.get_recent_activity(*input_dfs, 2, NOON.date()).count() == 2
    # Corrupt the older partition so that any attempt to read it fails.
    (old_file,) = tmp_path.rglob("event_month=2024_02/*.parquet")
    old_file.write_bytes(b"not Parquet")
    assert values(lookups.recent_connections(spark, store.root, limit=2), "id") == [
        1,
        3,
    ]
    assert values(
        lookup.get_recent_activity(*input_dfs, 1, NOON.date()), "event_time"
    ) == [NOON]


def test_search_skips_older_partitions_once_limit_is_reached(spark, store, tmp_path):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2023, 1, 1)})
    )
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe")))
    # Corrupt the older partition so that any attempt to read it fails.
    (old_file,) = tmp_path.rglob("event_month=2023_01/*.parquet")
    old_file.write_bytes(b"not Parquet")
    assert values(
        lookups.search_connections(spark, store.root, terms="caf", limit=1), "id"
    ) == [1]


def test_daily_stats_cover_full_lookback_window(spark, store):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2023, 12, 16)})
    )
    assert reports.daily_stats(spark, store.root, days=90).count() == 2


def test_daily_summaries_scan_once(spark, sample_tables, plan_of):
    assert (
        plan_of(reports.daily_summaries(spark, sample_tables)).count("ReadSchema") == 1
    )


def test_recent_connections_avoids_shuffle(spark, sample_tables, plan_of):
    plan = plan_of(lookups.recent_connections(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_enrichment_does_not_shuffle_connections(spark, sample_tables, plan_of):
    plan = plan_of(analytics.enrich_ip_ranges(spark, sample_tables))
    assert "hashpartitioning" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name",
    ["enrich_ip_ranges", "legal_report", "refresh_daily_summaries", "browse_users"],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_tables, nothing_fits_a_broadcast, plan_of, name
):
    result_df = catalog.JOBS[name](spark, awkward_tables)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(result_df, awkward_tables, REFERENCE_QUERIES[name])


def test_sparse_join_prefilters_with_semi_join_when_too_wide_to_broadcast(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    lookup_df = spark.range(3).selectExpr("id * 400 AS id", "repeat('x', 100) AS note")
    joined_df = joins.join_sparse(spark.range(500), lookup_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        joined_df
    ) and "SortMergeJoin" in plan_of(joined_df)
    assert values(joined_df, "id") == [0, 400]


def test_range_pruning_keeps_requested_days_and_skips_large_gaps(spark):
    requested_days = [
        date(2024, month, day) for month in (1, 3) for day in (1, 3, 5, 7, 9, 31)
    ]
    days = [*requested_days, date(2024, 1, 20), date(2024, 2, 10), date(2024, 4, 1)]
    df = make_connections_df(
        spark, *({"event_time": periods.end_of_day(day)} for day in days)
    )
    assert values(
        periods.prune_to_ranges(df, [(day, day) for day in requested_days]), "id"
    ) == list(range(1, 13))


def test_staging_area_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with staging_area(spark) as stage:
        (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        staged = Folder(spark, file)
        assert (
            staged.path.startswith(Folder(spark, get_shared_dir(spark)).path)
            and staged.exists()
        )
    assert not staged.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
