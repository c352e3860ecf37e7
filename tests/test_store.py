from datetime import date, datetime
from pathlib import Path

import pytest

from natledger.jobs.compaction import compact
from natledger.jobs.loading import import_connections
from natledger.store import ConcurrentCommitError, Store, Table, append, replace, upsert
from natledger.store.tables import CONNECTION_ROWS, CONNECTIONS
from tests.samples import (
    make_connection_rows,
    make_connections_df,
    inject_write_failure,
    make_df,
    values,
    write_table,
)

NOTES = Table("notes", "text STRING")
COUNTS = Table(
    "counts", "day DATE, name STRING, n BIGINT", key=("day", "name"), month_of="day"
)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def make_notes_df(spark, *texts):
    return make_df(spark, NOTES, [{"text": text} for text in texts])


def make_counts_df(spark, *rows):
    return make_df(spark, COUNTS, [dict(zip(COUNTS.columns, row)) for row in rows])


def test_multi_table_commit_is_atomic(spark, store, monkeypatch):
    writes = append(NOTES, make_notes_df(spark, "a")), upsert(
        COUNTS, make_counts_df(spark, (JANUARY, "a", 1))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, COUNTS)
        store.commit(*writes)
    assert Store(spark, store.root).read(NOTES).isEmpty()

    store.commit(*writes)
    reopened = Store(spark, store.root)
    assert values(reopened.read(NOTES), "text") == ["a"]
    assert values(reopened.read(COUNTS), "n") == [1]
    assert set(reopened.tables()) == {NOTES, COUNTS}
    assert len(reopened.unused_folders()) == 1


def test_time_travel_reads_earlier_version(spark, store):
    for text in "abcde":
        store.commit(replace(NOTES, make_notes_df(spark, text)))
    assert values(Store(spark, store.root).read(NOTES), "text") == ["e"]
    assert values(Store(spark, store.root, version=2).read(NOTES), "text") == ["b"]


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.commit(append(NOTES, make_notes_df(spark, "first")))
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.commit(append(NOTES, make_notes_df(spark, "second")))
    concurrent_writer.refresh()
    assert values(concurrent_writer.read(NOTES), "text") == ["first"]


def test_concurrent_commit_succeeds_only_without_read_or_write_conflicts(spark, store):
    store.commit(append(NOTES, make_notes_df(spark, "old")))
    notes_writer, conflicting_writer, counts_writer = (
        Store(spark, store.root) for _ in range(3)
    )
    store.commit(append(NOTES, make_notes_df(spark, "new")))
    notes_writer.commit(replace(NOTES, make_notes_df(spark, "cleaned")), relies_on=())
    with pytest.raises(ConcurrentCommitError):
        conflicting_writer.commit(
            replace(NOTES, make_notes_df(spark, "twice")), relies_on=()
        )
    with pytest.raises(ConcurrentCommitError):
        counts_writer.commit(
            upsert(COUNTS, make_counts_df(spark, (JANUARY, "notes", 1))),
            relies_on=[NOTES],
        )
    assert values(Store(spark, store.root).read(NOTES), "text") == ["cleaned", "new"]


def test_small_compaction_outputs_are_recompacted(spark, store, monkeypatch):
    monkeypatch.setattr("natledger.jobs.compaction.MAX_RECENT_WRITES", 2)
    for _ in range(4):
        store.commit(append(NOTES, make_notes_df(spark, "same")))
        compact(store, max_recent_writes=0)
    assert values(store.read(NOTES), "text") == ["same"] * 4
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 1


def test_upserts_and_deletes_apply_before_and_after_compaction(spark, store):
    initial_df = make_counts_df(
        spark, (JANUARY, "a", 1), (JANUARY, None, 2), (FEBRUARY, "a", 3)
    )
    store.commit(upsert(COUNTS, initial_df))
    store.commit(
        upsert(COUNTS, make_counts_df(spark, (JANUARY, None, 4), (JANUARY, "b", 5)))
    )
    deleted_keys_df = make_counts_df(spark, (JANUARY, "a"), (JANUARY, "b"))
    store.commit(
        upsert(COUNTS, make_counts_df(spark, (JANUARY, None, 6)), deleted_keys_df)
    )
    expected = [(JANUARY, None, 6), (FEBRUARY, "a", 3)]
    before_df = store.read(COUNTS)
    assert values(before_df, *COUNTS.columns) == expected

    compact(store, max_recent_writes=1)
    after_df = store.read(COUNTS)
    assert values(after_df, *COUNTS.columns) == expected
    unchanged_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "event_month=2024_02"
    }


def test_compaction_merges_small_appends_and_preserves_duplicates(spark, store):
    for _ in range(4):
        store.commit(append(NOTES, make_notes_df(spark, "same")))
    compact(store, max_recent_writes=2)
    assert values(store.read(NOTES), "text") == ["same"] * 4
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 2


def test_attached_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    history_path = tmp_path / "history.parquet"
    write_table(
        history_path,
        CONNECTION_ROWS,
        make_connection_rows({}, {"event_time": datetime(2024, 1, 1)}),
    )
    original_bytes = history_path.read_bytes()
    store.create(CONNECTIONS, attach={CONNECTIONS: history_path})
    import_connections(store, make_connections_df(spark, {}, first_id=7))
    assert store.last_id(CONNECTIONS) == 7

    store.commit(
        store.rewrite(CONNECTIONS, {"2024_01"}, lambda df: df.filter("id != 2"))
    )
    assert values(store.read(CONNECTIONS), "id", "event_month") == [
        (1, "2024_03"),
        (7, "2024_03"),
    ]
    assert history_path.read_bytes() == original_bytes


def test_upsert_requires_table_key(spark):
    with pytest.raises(ValueError, match="no key"):
        upsert(NOTES, make_notes_df(spark))
