"""Test that materialized views retract rows dropped by retention and match a full recompute."""

from datetime import date, datetime, timedelta
from functools import partial
from random import Random
from shutil import rmtree

import pytest

from natledger.jobs.expiry import get_retention_runs_since
from natledger.jobs.loading import import_connections
from natledger.jobs.maintenance import (
    drop_expired,
    enforce_retention,
    prepare_retention,
)
from natledger.operators.retention import RetentionPolicy
from natledger.session import run_concurrently
from natledger.store import Store
from natledger.store.tables import CONNECTIONS
from natledger.streaming import following, status, traffic
from tests.compare import assert_same_rows
from tests.samples import make_connections_df, inject_write_failure, mac, values

POLICY = RetentionPolicy(date(2024, 3, 1))
CUTOFF = datetime(2022, 3, 1)


def make_connection_overrides(offset_minutes: float, device: int, **overrides) -> dict:
    event_time = CUTOFF + timedelta(minutes=offset_minutes)
    return {
        "event_time": event_time,
        "created_at": event_time,
        "src_mac": mac(device),
        **overrides,
    }


def make_cutoff_history() -> list[dict]:
    """Build sessions, windows and scans before, at and across two consecutive daily cutoffs."""
    rng = Random(11)
    rows = [
        make_connection_overrides(
            rng.choice([0, 0, 1440, -50_000, 90_000]) + 10 * rng.randrange(-9, 10),
            rng.randrange(12),
            hotspot_id=rng.choice([1, 1, 2, None]),
            protocol=rng.choice(["TCP", "UDP", None]),
            packet_size=rng.choice([None, 7, 2**31 - 1]),
        )
        for _ in range(400)
    ]
    rows += [
        make_connection_overrides(offset, 20, dst_port=port)
        for offset in (-1, 0, 1440)
        for port in range(25)
    ]
    rows += [make_connection_overrides(offset, 21) for offset in range(-59, 3000, 30)]
    rows += [make_connection_overrides(-5, 22, hotspot_id=3, protocol="ICMP")]
    rows += [
        make_connection_overrides(-5, 23, hotspot_id=4, created_at=datetime(2024, 1, 1))
    ]
    rows += [make_connection_overrides(5000, 23, hotspot_id=4)]
    rng.shuffle(rows)
    return rows


def test_incremental_refresh_matches_full_recompute_after_two_retention_runs(
    spark, store, tmp_path, monkeypatch
):
    views = [
        *(
            status.build_service_dashboard_view(store),
            status.DELIVERIES_VIEW,
            traffic.DAILY_STATS_VIEW,
        ),
        *(traffic.WINDOW_TRAFFIC_VIEW, traffic.SESSIONS_VIEW, traffic.SCANS_VIEW),
    ]

    def refresh(dir_name: str, view: following.MaterializedView) -> Store:
        view_store = Store(spark, tmp_path / dir_name / view.name)
        following.refresh_view(store, view_store, view)
        return view_store

    def assert_matches_recompute(
        view: following.MaterializedView, incremental_store: Store
    ) -> None:
        recomputed_store = refresh("anew", view)
        for table in set(view.tables) - {traffic.LONGEST_SESSION}:
            expected = recomputed_store.read(table).toArrow()
            assert len(expected)
            assert_same_rows(incremental_store.read(table), expected)

    rows = make_cutoff_history()
    refresh_tasks = [partial(refresh, "followed", view) for view in views]
    import_connections(store, make_connections_df(spark, *rows[:450]))
    run_concurrently(spark, *refresh_tasks)
    enforce_retention(store, POLICY)
    import_connections(store, make_connections_df(spark, *rows[450:], first_id=451))
    enforce_retention(store, RetentionPolicy(date(2024, 3, 2)))
    with monkeypatch.context() as patch:
        patch.delattr(following, "_anew")
        incremental_stores = run_concurrently(spark, *refresh_tasks)
    run_concurrently(
        spark,
        *(
            partial(assert_matches_recompute, *pair)
            for pair in zip(views, incremental_stores)
        ),
    )


def test_late_rows_arriving_during_retention_are_retracted_exactly_once(
    spark, store, tmp_path
):
    def refresh_and_get_counts() -> list[int]:
        following.refresh_view(store, view_store, status.DELIVERIES_VIEW)
        return values(view_store.read(status.DELIVERIES), "rows_received")

    view_store = Store(spark, tmp_path / "views")
    import_connections(
        store,
        make_connections_df(
            spark,
            make_connection_overrides(-1, 1),
            make_connection_overrides(0, 1),
            make_connection_overrides(1, 1),
        ),
    )
    assert refresh_and_get_counts() == [3]
    prepare_retention(store)
    import_connections(
        Store(spark, store.root),
        make_connections_df(spark, make_connection_overrides(-2, 1), first_id=4),
    )
    drop_expired(store, POLICY)
    assert refresh_and_get_counts() == [store.read(CONNECTIONS).count()] == [3]

    enforce_retention(store, POLICY)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, status.DELIVERIES)
        refresh_and_get_counts()
    assert refresh_and_get_counts() == refresh_and_get_counts() == [2]


def test_view_is_recomputed_when_expired_partition_files_are_deleted(
    spark, store, tmp_path
):
    view_store = Store(spark, tmp_path / "views")
    import_connections(
        store,
        make_connections_df(
            spark, make_connection_overrides(-1, 1), make_connection_overrides(0, 1)
        ),
    )
    following.refresh_view(store, view_store, status.DELIVERIES_VIEW)
    enforce_retention(store, POLICY)
    [retention_run] = get_retention_runs_since(store, 1)
    assert values(retention_run.dropped, "id") == [1] and values(
        retention_run.kept, "id"
    ) == [2]

    (expired_partition,) = tmp_path.glob(
        "store/tables/connections/*/event_month=2022_02"
    )
    rmtree(expired_partition)
    assert get_retention_runs_since(store, 1) is None
    following.refresh_view(store, view_store, status.DELIVERIES_VIEW)
    assert values(view_store.read(status.DELIVERIES), "rows_received") == [1]
