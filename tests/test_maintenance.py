from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from natledger.jobs import maintenance
from natledger.jobs.backup import Backups
from natledger.jobs.compaction import get_file_layout, merge_small_files
from natledger.jobs.config import BATCH_LOAD
from natledger.jobs.loading import import_connections, load_files
from natledger.jobs.summaries import SUMMARIES, refresh_summaries, summarize
from natledger.operators.documents import build_search_documents
from natledger.operators.parsing import LineFormat
from natledger.operators.retention import RetentionPolicy
from natledger.operators.sketches import estimate_unique_users
from natledger.store import Store, append
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    DEVICE_SKETCHES,
    LOG_FILES,
    MONTHLY_SUMMARIES,
    QUARANTINE,
    SEARCH_DOCUMENTS,
)
from tests.compare import assert_same_rows
from tests.samples import (
    NOW,
    after_noon,
    make_connections_df,
    inject_write_failure,
    make_df,
    make_log_line,
    mac,
    values,
    write_file,
)

POLICY = RetentionPolicy(NOW.date())


def test_incremental_refresh_matches_full_recompute(spark, store):
    import_connections(
        store,
        make_connections_df(
            spark, {}, {"hotspot_id": 2}, {"event_time": after_noon(9e4)}
        ),
    )
    summarize(store, *SUMMARIES)
    late_df = make_connections_df(
        spark, {}, {"src_mac": mac(2)}, {"event_time": after_noon(-9e6)}, first_id=4
    )
    import_connections(store, late_df)
    refresh_summaries(store, late_df)
    refresh_summaries(store, late_df)

    for table in (DAILY_SUMMARIES, MONTHLY_SUMMARIES):
        assert_same_rows(store.read(table), SUMMARIES[table](store.read(CONNECTIONS)))
    overall_df = estimate_unique_users(store.read(DEVICE_SKETCHES)).filter(
        "scope = 'all'"
    )
    assert values(overall_df, "unique_users") == [2]


def test_retention_keeps_cutoff_dates_and_is_idempotent(spark, store):
    days = [(2019, 3, 14), (2022, 3, 14), (2022, 3, 15), (2023, 3, 14), (2023, 3, 15)]
    rows = [{"event_time": datetime(*day), "raw_line": "kept"} for day in days]
    import_connections(store, make_connections_df(spark, *rows))
    documents_df = build_search_documents(
        store.read(CONNECTIONS).withColumn("hotspot_name", F.lit("cafe"))
    )
    store.commit(append(SEARCH_DOCUMENTS, documents_df))
    store.create(MONTHLY_SUMMARIES)
    for _ in range(2):
        maintenance.prepare_retention(store)
        maintenance.drop_expired(store, POLICY)
        retained_rows = values(store.read(CONNECTIONS), "id", "raw_line")
        assert retained_rows == [(3, None), (4, None), (5, "kept")]
        assert values(store.read(DAILY_SUMMARIES), "summary_date") == [
            date(*d) for d in days[1:]
        ]
        monthly_totals = values(
            store.read(MONTHLY_SUMMARIES), "summary_year", "total_connections"
        )
        assert monthly_totals == [(2019, 1), (2022, 2), (2023, 2)]
        indexed_days = values(store.read(SEARCH_DOCUMENTS), "index_day")
        assert indexed_days == ["2022.03.15", "2023.03.14", "2023.03.15"]


def test_drop_expired_fails_on_unsummarized_rows(spark, store):
    maintenance.prepare_retention(store)
    import_connections(
        store, make_connections_df(spark, {"event_time": datetime(2021, 1, 1)})
    )
    with pytest.raises(RuntimeError, match="prepare_retention"):
        maintenance.drop_expired(store, POLICY)
    assert store.read(CONNECTIONS).count() == 1


def test_load_commits_without_retry_after_concurrent_retention(
    spark, store, tmp_path, monkeypatch
):
    config = BATCH_LOAD.but(outputs=())
    original_publish = Store._publish
    write_file(
        tmp_path / "logs/old.log",
        f"{make_log_line()}\nold junk\n",
        datetime(2021, 4, 1),
    )
    load_files(store, [tmp_path / "logs"], config, NOW)

    def publish_after_retention(*args):
        monkeypatch.setattr(Store, "_publish", original_publish)
        retention_store = Store(spark, store.root)
        maintenance.prepare_retention(retention_store)
        maintenance.drop_expired(retention_store, POLICY)
        original_publish(*args)

    write_file(tmp_path / "logs/new.log", f"{make_log_line()}\nnew junk\n")
    monkeypatch.setattr(Store, "_publish", publish_after_retention)
    monkeypatch.setattr("natledger.store.store.ATTEMPTS", 1)
    load_files(store, [tmp_path / "logs"], config, NOW)

    assert values(store.read(CONNECTIONS), "event_month") == ["2024_03"]
    assert values(store.read(QUARANTINE), "raw_line") == ["new junk"]
    assert values(store.read(DAILY_SUMMARIES), "summary_date") == [date(2021, 3, 5)]


def inject_concurrent_job(monkeypatch, store, concurrent_job):
    """Run `concurrent_job` once, after the store's next writes but before they are committed."""
    original_publish = Store._publish

    def publish_after_concurrent_job(self, *args):
        if self.root == store.root:
            monkeypatch.setattr(Store, "_publish", original_publish)
            concurrent_job(Store(store.spark, store.root))
        original_publish(self, *args)

    monkeypatch.setattr(Store, "_publish", publish_after_concurrent_job)


def test_nightly_maintenance_summarizes_concurrently_loaded_expired_rows(
    spark, store, tmp_path, monkeypatch
):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2021, 1, 1)})
    )
    late_df = make_connections_df(
        spark, {"event_time": datetime(2021, 1, 2)}, first_id=3
    )
    inject_concurrent_job(
        monkeypatch, store, lambda other_store: import_connections(other_store, late_df)
    )

    backup_name = maintenance.run_nightly_maintenance(
        store, Backups(spark, tmp_path / "backups"), NOW
    )

    assert values(
        Store(spark, tmp_path / "backups" / backup_name).read(CONNECTIONS), "id"
    ) == [1, 2]
    assert values(store.read(CONNECTIONS), "id") == [1]
    expected_dates = [date(2021, 1, 1), date(2021, 1, 2), date(2024, 3, 5)]
    assert values(store.read(DAILY_SUMMARIES), "summary_date") == expected_dates


def test_compaction_handles_failure_and_concurrent_load_and_skips_compacted_partitions(
    spark, store, monkeypatch
):
    import_connections(
        store, make_connections_df(spark, {}, {"event_time": datetime(2024, 1, 1)})
    )
    import_connections(store, make_connections_df(spark, {}))
    january_files = {
        file for file in store.read(CONNECTIONS).inputFiles() if "2024_01" in file
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, CONNECTIONS)
        maintenance.compact_connections(store)
    assert values(Store(spark, store.root).read(CONNECTIONS), "id") == [1, 1, 2]
    new_batch = store.read(CONNECTIONS).filter("id = 2").withColumn("id", F.lit(7))
    new_batch = append(
        CONNECTIONS, new_batch.withColumn("event_time", F.lit("2024-02-01")), last_id=7
    )
    inject_concurrent_job(
        monkeypatch, store, lambda other_store: other_store.commit(new_batch)
    )

    report_df = maintenance.compact_connections(store)

    assert values(report_df, *report_df.columns) == [
        ("2024_01", 1, 1, 1, 1, 60, 0),
        ("2024_02", 0, 0, 1, 1, 60, 0),
        ("2024_03", 2, 2, 1, 2, 120, 0),
    ]
    assert january_files < set(store.read(CONNECTIONS).inputFiles())
    assert store.recorded_last_id(CONNECTIONS) == 7
    version = store.version
    rerun_report_df = maintenance.compact_connections(
        store, source=make_connections_df(spark, {}, {})
    )
    assert store.version == version
    assert values(rerun_report_df, "differing_rows") == [1, 1, 2]


def test_large_partition_compacts_into_full_files_that_are_not_rewritten(spark, store):
    def load_and_compact(first_id, count):
        df = make_connections_df(spark, *[{}] * count, first_id=first_id)
        import_connections(store, df.repartition(8))
        merge_small_files(store, CONNECTIONS, rows_per_file=100)
        return set(store.read(CONNECTIONS).inputFiles())

    full_files = load_and_compact(1, 300)
    assert len(full_files) == 3 and full_files < load_and_compact(301, 20)
    assert values(get_file_layout(store, CONNECTIONS), "files", "rows") == [
        (1, 20),
        (3, 300),
    ]
    assert values(store.read(CONNECTIONS), "id") == list(range(1, 321))


def test_compaction_respects_rows_per_file_limit(spark, store):
    import_connections(store, make_connections_df(spark, *[{}] * 190).repartition(8))
    merge_small_files(store, CONNECTIONS, rows_per_file=100)
    assert values(get_file_layout(store, CONNECTIONS), "files", "rows") == [(2, 190)]
    assert not merge_small_files(store, CONNECTIONS, rows_per_file=100)


def test_compaction_applies_byte_limit_except_in_small_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("natledger.jobs.compaction.BYTES_PER_FILE", 50_000)
    monkeypatch.setattr("natledger.jobs.compaction.SHORT_MONTH_ROWS", 10)
    january_row = {"event_time": datetime(2024, 1, 1), "raw_line": "x" * 20_000}
    df = make_connections_df(
        spark, *[{"raw_line": "x" * 1_000}] * 100, *[january_row] * 9
    )
    import_connections(store, df.repartition(8))
    merge_small_files(store, CONNECTIONS)
    assert values(get_file_layout(store, CONNECTIONS), "files", "rows") == [
        (1, 9),
        (3, 100),
    ]
    assert not merge_small_files(store, CONNECTIONS)


def test_each_small_partition_is_compacted_in_a_separate_task(spark, store):
    monthly_rows = [{"event_time": datetime(2023, month, 1)} for month in range(1, 11)]
    for first_id in (1, 11):
        import_connections(
            store, make_connections_df(spark, *monthly_rows, first_id=first_id)
        )
    merge_small_files(store, CONNECTIONS)
    task_ids = [
        file.rpartition("/part-")[2][:5]
        for file in store.read(CONNECTIONS).inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 10


def test_retention_summarizes_only_changed_days(spark, store):
    for days in (0, 1):
        import_connections(
            store, make_connections_df(spark, {"event_time": after_noon(86400 * days)})
        )
        files_before = set(store.read(DAILY_SUMMARIES).inputFiles())
        maintenance.prepare_retention(store)
    written_df = spark.read.parquet(
        *set(store.read(DAILY_SUMMARIES).inputFiles()) - files_before
    )
    assert values(written_df, "summary_date") == [date(2024, 3, 6)]
    assert store.read(DAILY_SUMMARIES).count() == 2


def test_year_rollover_repair_moves_rows_and_summaries_and_skips_unaffected_partitions(
    spark, store
):
    leap_day_row = {
        "event_time": datetime(2024, 2, 29, 8),
        "created_at": datetime(2024, 1, 2),
    }
    import_connections(
        store,
        make_connections_df(
            spark, {}, leap_day_row, {**leap_day_row, "created_at": None}
        ),
    )
    summarize(store, DAILY_SUMMARIES)
    march_files = {
        file for file in store.read(CONNECTIONS).inputFiles() if "2024_03" in file
    }

    maintenance.repair_year_rollover(store)

    repaired_df = store.read(CONNECTIONS)
    assert values(repaired_df, "id", "event_month") == [
        (1, "2024_03"),
        (2, "2023_02"),
        (3, "2024_02"),
    ]
    assert march_files <= set(repaired_df.inputFiles())
    assert values(store.read(DAILY_SUMMARIES), "summary_date", "total_connections") == [
        (date(2023, 2, 28), 1),
        (date(2024, 2, 29), 1),
        (date(2024, 3, 5), 1),
    ]


def test_backfill_fills_nulls_from_raw_lines_and_preserves_other_values(spark, store):
    null_fields = {"protocol": None, "packet_size": None}
    rows = [
        {**null_fields, "dst_port": 1, "raw_line": make_log_line(size=99)},
        {**null_fields, "raw_line": "junk"},
        {},
    ]
    import_connections(store, make_connections_df(spark, *rows))
    summarize(store, *SUMMARIES)

    maintenance.backfill_from_raw_lines(store, LineFormat())

    assert values(store.read(DAILY_SUMMARIES), "total_bytes") == [159]
    assert values(
        store.read(CONNECTIONS), "id", "protocol", "packet_size", "dst_port"
    ) == [
        (1, "TCP (SYN)", 99, 1),
        (2, None, None, 443),
        (3, "TCP (SYN)", 60, 443),
    ]


def test_only_archived_logs_over_a_year_old_are_listed(spark, store):
    mtime_by_path = {
        "r/archived/old.log": datetime(2023, 3, 15, 18),
        "r/archived/younger.log": datetime(2023, 3, 15, 18, 0, 1),
        "r/cafe/old.log": datetime(2020, 1, 1),
    }
    rows = [
        {"file_path": path, "is_dir": False, "mtime": mtime}
        for path, mtime in mtime_by_path.items()
    ]
    maintenance.list_expired_files(store, make_df(spark, LOG_FILES, rows), NOW)
    expired_df = store.read(maintenance.EXPIRED_FILES)
    assert values(expired_df, "file_path", "age_days") == [("r/archived/old.log", 366)]
