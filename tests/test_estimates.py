"""Validate sketches against exact counts and evaluate models on held-out data."""

import json
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from natledger.models import abuse, anomalies, forecast, segments
from natledger.operators.sketches import find_heavy_hitter_destinations
from natledger.plans import estimates
from natledger.plans.upkeep_sql import PROTOCOL_FAMILY
from natledger.sources.tables import read_tables
from natledger.store.tables import CONNECTIONS, DEVICE_LABELS
from tests.compare import run_sql
from tests.samples import NOON, after_noon, make_connections_df, make_df, mac, values

MONTH_SQL = "date_trunc('month', event_time)::DATE"


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_approx_unique_users_is_within_tolerance_at_every_scope(spark, tables):
    query = f"""SELECT hotspot_id, {MONTH_SQL} AS month, count(DISTINCT src_mac) FROM connections
        WHERE hotspot_id IS NOT NULL GROUP BY CUBE (hotspot_id, month) HAVING count(*) > 0"""
    expected = {
        (hotspot, month): count
        for hotspot, month, count in query_exact_rows(tables, query)
    }
    actual = estimates.approx_unique_users(spark, tables).collect()
    assert len(actual) == len(expected)
    for scope, hotspot, month, estimate in actual:
        dimensions = ["hotspot"] * (hotspot is not None) + ["month"] * (
            month is not None
        )
        assert scope == ("_".join(dimensions) or "all")
        assert (
            abs(estimate - expected[hotspot, month]) <= 0.05 * expected[hotspot, month]
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    query = f"""SELECT hotspot_id, {PROTOCOL_FAMILY}, list(packet_size) FROM connections
        WHERE packet_size IS NOT NULL GROUP BY ALL"""
    sizes_by_group = {
        (hotspot, family): np.array(sizes)
        for hotspot, family, sizes in query_exact_rows(tables, query)
    }
    actual = estimates.approx_packet_size_quantiles(spark, tables).collect()
    assert len(actual) == len(sizes_by_group)
    for hotspot, family, count, min_size, max_size, *quantiles in actual:
        sizes = sizes_by_group[hotspot, family]
        assert (count, min_size, max_size) == (len(sizes), sizes.min(), sizes.max())
        for probability, size in zip((0.5, 0.95, 0.99), quantiles):
            assert size in sizes
            assert (sizes < size).mean() <= probability + 0.01 and (
                sizes <= size
            ).mean() >= probability - 0.01


def test_heavy_hitters_include_all_frequent_and_no_rare_destinations(spark, tables):
    query = f"""SELECT *, (sum(n) OVER (PARTITION BY month))::BIGINT
        FROM (SELECT {MONTH_SQL} AS month, dst_ip, count(*) AS n FROM connections GROUP BY ALL)"""
    heavy_hitters_df = estimates.approx_heavy_destinations(spark, tables)
    actual = {row[:2]: row[2:] for row in heavy_hitters_df.collect()}
    for month, dst_ip, count, total in query_exact_rows(tables, query):
        if (month, dst_ip) in actual:
            estimate, month_connections = actual.pop((month, dst_ip))
            assert month_connections == total
            assert abs(estimate - count) <= 0.001 * total <= count
        else:
            assert count < 0.002 * total
    assert not actual


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_size(spark):
    connections_df = spark.range(1_000_000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-05' AS event_time",
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id < 999 THEN 'light' ELSE hex(id) END AS dst_ip",
    )
    actual = values(
        find_heavy_hitter_destinations(connections_df),
        "dst_ip",
        "estimated_connections",
    )
    assert actual == [("heavy", pytest.approx(2000, abs=500))]


def test_abuse_classifier_meets_auc_threshold_on_test_set(
    spark, large_tables, tmp_path
):
    scored_df = estimates.abusive_device_classifier(
        spark, large_tables, out_dir=str(tmp_path)
    )
    labels = dict(
        query_exact_rows(large_tables, "SELECT mac_address, abusive FROM device_labels")
    )
    test_scores = values(
        scored_df.where("label_use = 'test'"), "mac_address", "abuse_score"
    )
    negative_scores = [score for device, score in test_scores if labels[device] == 0]
    positive_scores = [score for device, score in test_scores if labels[device] == 1]
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2

    assert auc >= 0.87
    (metrics_file,) = (tmp_path / "quality").glob("*.json")
    assert json.loads(metrics_file.read_text())["area_under_roc"] == pytest.approx(auc)
    assert scored_df.where("NOT abuse_score BETWEEN 0 AND 1").isEmpty()


def test_abuse_scores_are_independent_of_mac_values_and_test_labels(
    spark, sample_tables
):
    def train_and_score(connections_df, labels_df):
        devices_df = abuse.with_labels(
            abuse.build_device_features(connections_df), labels_df, NOON
        )
        return values(
            abuse.score(devices_df, abuse.train_classifier(devices_df)), "abuse_score"
        )

    connections_df, labels_df = read_tables(
        spark, sample_tables, CONNECTIONS, DEVICE_LABELS
    )
    flipped_label = F.expr(
        f"if(reviewed_at >= TIMESTAMP_NTZ '{NOON}', 1 - abusive, abusive)"
    )
    modified_connections_df = connections_df.withColumn("src_mac", F.reverse("src_mac"))
    modified_labels_df = labels_df.withColumns(
        {"mac_address": F.reverse("mac_address"), "abusive": flipped_label}
    )
    assert train_and_score(connections_df, labels_df) == train_and_score(
        modified_connections_df, modified_labels_df
    )


def test_held_out_labels_do_not_leak_into_single_class_training_set(spark, tmp_path):
    label_rows = [
        {"mac_address": mac(1), "abusive": 0, "reviewed_at": after_noon(-1)},
        {"mac_address": mac(2), "abusive": 1, "reviewed_at": NOON},
        {"mac_address": mac(3), "abusive": 1},
    ]
    connections_df = make_connections_df(
        spark, *({"src_mac": mac(n), "dst_port": 23 + n} for n in (1, 2, 3))
    )
    labels_df = make_df(spark, DEVICE_LABELS, label_rows)
    scored_df = abuse.classify_devices(connections_df, labels_df, NOON, str(tmp_path))
    assert values(scored_df, "label_use") == ["none", "test", "train"]
    assert values(scored_df, "abuse_score") == [0.5] * 3


def test_segments_explain_at_least_half_the_variance(spark, large_tables, tmp_path):
    centroids_dir = str(tmp_path / "centres")
    devices_pdf = (
        estimates.device_segments(spark, large_tables, out_dir=centroids_dir)
        .toArrow()
        .to_pandas()
    )
    shares = devices_pdf[list(segments.SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares - shares.groupby(devices_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )

    assert within_cluster_sse <= 0.5 * ((shares - shares.mean()) ** 2).sum().sum()
    assert (
        devices_pdf.groupby(list(segments.SHARE_COLUMNS)).segment.nunique().max() == 1
    )
    assert np.allclose(shares.drop(columns="udp_share").sum(axis=1), 1)
    segment_sizes = dict(
        values(spark.read.parquet(centroids_dir), "segment", "devices")
    )
    assert segment_sizes == devices_pdf.segment.value_counts().to_dict() and sorted(
        segment_sizes
    ) == [0, 1, 2, 3, 4]


def test_segmentation_handles_single_device(spark):
    connections_df = make_connections_df(
        spark, {}, {"dst_port": 53, "protocol": "udp"}, {"dst_port": None}
    )
    segments_df = segments.segment_devices(connections_df)
    assert values(segments_df, *segments.SHARE_COLUMNS, "segment") == [
        (0.5, 0.5, 0.0, 0.0, 0.5, 0)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_tables):
    query = """SELECT hotspot_id, isodow(event_time), count(*) FROM connections
        WHERE event_time::DATE BETWEEN '2024-02-23' AND '2024-02-29' GROUP BY ALL"""
    last_week_counts = {
        (hotspot, weekday): count
        for hotspot, weekday, count in query_exact_rows(large_tables, query)
    }
    model_sse = baseline_sse = 0
    for hotspot, day, predicted, actual in estimates.hotspot_traffic_forecast(
        spark, large_tables
    ).collect():
        assert 0 <= predicted < float("inf")
        model_sse += (predicted - actual) ** 2
        baseline_sse += (
            last_week_counts.get((hotspot, day.isoweekday()), 0) - actual
        ) ** 2
    assert 0 < model_sse <= 0.9 * baseline_sse


def test_forecast_captures_trend_and_ignores_future_data(spark):
    past_rows = [
        {"event_time": after_noon(-86400 * days_ago)}
        for days_ago in range(1, 29)
        for _ in range(30 - days_ago)
    ]
    past_rows.append({"hotspot_id": 2, "event_time": after_noon(-86400)})
    future_rows = [{}, {"hotspot_id": 3}]
    without_future, with_future = (
        values(
            forecast.forecast_traffic(
                make_connections_df(spark, *rows), NOON.date(), days=1
            ),
            *("hotspot_id", "predicted_connections", "actual_connections"),
        )
        for rows in (past_rows, past_rows + future_rows)
    )
    assert without_future == [
        (1, pytest.approx(30, abs=7), 0),
        (2, pytest.approx(1), 0),
    ]
    assert with_future == [
        (1, pytest.approx(without_future[0][1]), 1),
        (2, pytest.approx(1), 0),
    ]


def test_forecast_is_near_zero_for_recently_closed_hotspot(spark):
    rng = Random(4)
    rows = [
        {"hotspot_id": hotspot, "event_time": after_noon(-86400 * days_ago)}
        for hotspot in (1, 2, 3)
        for days_ago in range(8 if hotspot == 3 else 1, 57)
        for _ in range(round(rng.gauss(100, 10)))
    ]
    predictions_df = forecast.forecast_traffic(
        make_connections_df(spark, *rows), NOON.date()
    )
    for hotspot, predicted in values(
        predictions_df, "hotspot_id", "predicted_connections"
    ):
        assert predicted == pytest.approx(0 if hotspot == 3 else 100, abs=15)


def test_only_spike_scan_and_outage_are_flagged_as_anomalies(spark):
    rng = Random(2)
    spike_hour = 24 * 9
    scan_hour = 24 * 15
    outage_hour = 24 * 20
    rows = []
    for hour in range(24 * 28):
        baseline_count = round(rng.gauss(40, 4)) if hour % 24 < 12 else 3
        count = {spike_hour: 200, outage_hour: 0}.get(hour, baseline_count)
        ports = [22] if hour == scan_hour else [443, 443, 53]
        event_time = after_noon(hour * 3600)
        rows += [
            {"event_time": event_time, "dst_port": rng.choice(ports)}
            for _ in range(count)
        ]
    scores_df = anomalies.score_hours(
        make_connections_df(spark, *rows), after_noon(28 * 86400)
    )
    flagged = {row.hour_start: row for row in scores_df.where("is_anomaly").collect()}

    assert flagged.keys() == {
        after_noon(hour * 3600) for hour in (spike_hour, scan_hour, outage_hour)
    }
    assert (
        flagged[after_noon(outage_hour * 3600)].volume_score
        < 0
        < flagged[after_noon(spike_hour * 3600)].volume_score
    )
    assert flagged[after_noon(scan_hour * 3600)].surprising_service == "TCP/remote"


def test_every_hour_of_long_and_ongoing_outages_is_flagged(spark):
    outage_hours = {*range(24 * 14, 24 * 44), *range(24 * 58, 24 * 68)}
    event_times = [
        after_noon(hour * 3600) for hour in range(24 * 68) if hour not in outage_hours
    ]
    connections_df = make_connections_df(
        spark, *({"event_time": event_time} for event_time in event_times * 40)
    )
    scores_df = anomalies.score_hours(connections_df, after_noon(68 * 86400))
    expected = [
        (after_noon(hour * 3600), hour in outage_hours) for hour in range(24 * 68)
    ]
    assert values(scores_df, "hour_start", "is_anomaly") == expected


def test_device_features_count_all_scanned_addresses(spark):
    connections_df = make_connections_df(
        spark, *({"dst_ip": f"10.0.{n // 256}.{n % 256}"} for n in range(500))
    )
    assert values(
        abuse.build_device_features(connections_df), "peak_addresses", "peak_ports"
    ) == [(500, 1)]


def test_every_active_hour_is_scored_once(spark, tables):
    query = """SELECT hotspot_id, date_trunc('hour', event_time), count(*) FROM connections
        WHERE hotspot_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    scores_df = estimates.traffic_anomaly_scores(spark, tables)
    active_hours_df = scores_df.where("connection_count > 0")
    assert values(
        active_hours_df, "hotspot_id", "hour_start", "connection_count"
    ) == query_exact_rows(tables, query)
    assert scores_df.where("anomaly_score IS NULL OR isnan(anomaly_score)").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        estimates.abusive_device_classifier,
        estimates.device_segments,
        estimates.hotspot_traffic_forecast,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, job
):
    result = job(spark, awkward_tables).toArrow()
    assert len(result) and not any(column.null_count for column in result.columns)
    assert job(spark, empty_tables).isEmpty()
