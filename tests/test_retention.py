"""Test that summaries stay exact when late rows arrive for periods already purged by retention."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from natledger.jobs import registry
from natledger.jobs.backup import Backups
from natledger.jobs.loading import import_connections
from natledger.jobs.maintenance import enforce_retention
from natledger.jobs.summaries import SUMMARIES
from natledger.operators.retention import RetentionPolicy
from natledger.operators.sketches import estimate_unique_users
from natledger.store import Store, append
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    DEVICE_SKETCHES,
    HOTSPOTS,
    MONTHLY_SUMMARIES,
    RETIRED_COUNTS,
)
from tests.compare import assert_same_rows
from tests.samples import (
    NOW,
    make_connections_df,
    inject_write_failure,
    make_hotspots_df,
    mac,
    values,
)

POLICY = RetentionPolicy(NOW.date())
EXPIRED_OVERRIDES = {"event_time": datetime(2021, 5, 1)}


def assert_summaries_match(store: Store, all_connections_df) -> None:
    for table in (DAILY_SUMMARIES, MONTHLY_SUMMARIES):
        assert_same_rows(store.read(table), SUMMARIES[table](all_connections_df))


def test_late_rows_are_aggregated_exactly_once_after_write_failure(
    spark, store, monkeypatch
):
    rng = Random(5)
    days = [(2021, 5, 1), (2021, 5, 2), (2022, 3, 14), (2022, 3, 15), (2024, 3, 1)]
    rows = [
        {
            "hotspot_id": rng.choice([1, 2, None]),
            "event_time": datetime(*rng.choice(days)),
            "src_mac": mac(rng.randrange(25)),
            "dst_ip": f"198.18.0.{rng.randrange(9)}",
            "protocol": rng.choice(["UDP", "TCP", None]),
            "packet_size": rng.choice([None, 2**31 - 1]),
        }
        for _ in range(300)
    ]
    rows.append({"event_time": datetime(2020, 1, 1)})
    store.create(DEVICE_SKETCHES)
    import_connections(store, make_connections_df(spark, *rows[:220]))
    enforce_retention(store, POLICY)
    import_connections(store, make_connections_df(spark, *rows[220:], first_id=221))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, RETIRED_COUNTS)
        enforce_retention(store, POLICY)

    for _ in range(2):
        store = Store(spark, store.root)
        enforce_retention(store, POLICY)
        assert_summaries_match(store, make_connections_df(spark, *rows))
    assert min(values(store.read(CONNECTIONS), "event_time")) == datetime(2022, 3, 15)
    estimates_df = estimate_unique_users(
        store.read(DEVICE_SKETCHES).filter("summary_date < '2022'")
    )
    expired_df = make_connections_df(spark, *rows).filter(
        "event_time < '2022' AND hotspot_id IS NOT NULL"
    )
    overall_df = estimates_df.filter("scope = 'all'")
    assert values(overall_df, "unique_users") == [
        len(set(values(expired_df, "src_mac")))
    ]


def test_retired_counts_survive_restore_and_expire_with_monthly_summary(
    spark, store, tmp_path
):
    def make_2019_connections_df(*days):
        return make_connections_df(
            spark, *({"event_time": datetime(2019, *day)} for day in days)
        )

    import_connections(store, make_2019_connections_df((2, 28), (3, 1), (4, 1)))
    enforce_retention(store, POLICY)
    backup_manager = Backups(spark, tmp_path / "backups")
    store = backup_manager.restore(
        backup_manager.take(store, NOW), tmp_path / "restored"
    )
    import_connections(store, make_2019_connections_df((3, 2)))

    enforce_retention(store, POLICY)
    monthly_df = store.read(MONTHLY_SUMMARIES)
    metrics = values(monthly_df, "summary_month", "total_connections", "unique_users")
    assert metrics == [(3, 2, 1), (4, 1, 1)]
    assert values(store.read(DAILY_SUMMARIES), "summary_date") == [date(2019, 4, 1)]

    enforce_retention(store, RetentionPolicy(date(2024, 4, 1)))
    assert values(store.read(MONTHLY_SUMMARIES), "summary_month") == [4]
    assert set(values(store.read(RETIRED_COUNTS), "summary_date")) == {date(2019, 4, 1)}


def test_hotspot_merge_keeps_historical_summaries_exact_and_delete_removes_retired_counts(
    spark, store
):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe", "CAFE")))
    visits = [(1, 1), (1, 2), (2, 2), (2, 3)]
    df = make_connections_df(
        spark,
        *(
            {**EXPIRED_OVERRIDES, "hotspot_id": hotspot_id, "src_mac": mac(n)}
            for hotspot_id, n in visits
        ),
    )
    import_connections(store, df)
    enforce_retention(store, POLICY)

    registry.merge_duplicate_hotspots(store, NOW)
    assert_summaries_match(store, df.withColumn("hotspot_id", F.lit(1)))
    assert set(values(store.read(RETIRED_COUNTS), "hotspot_id")) == {1}

    registry.delete_hotspots(store, F.col("id") == 1)
    assert store.read(RETIRED_COUNTS).isEmpty()
