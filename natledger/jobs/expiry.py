"""Expose the rows deleted by retention to a store's downstream consumers.

Retention runs nightly and deletes one day of rows from years of history. It tags its commit with
marks, so a consumer can subtract just those rows from its aggregates instead of recomputing them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.times import timestamp_lit, start_of_day
from natledger.operators.periods import filter_date_range
from natledger.store import Store
from natledger.store.tables import CONNECTIONS

# Store mark keys for the number of retention runs and the first day retained by the latest run.
EXPIRY_MARKS = RUNS, KEPT_FROM = "retention_runs", "connections_kept_from"


class RetentionRun(NamedTuple):
    """A retention run that split the connections in version ``before`` at a midnight cutoff."""

    before: Store
    cutoff: datetime
    dropped: DataFrame
    kept: DataFrame

    def covers(self, time_col: str) -> Column:
        """Return whether a timestamp or date column falls before the cutoff."""
        return F.col(time_col) < timestamp_lit(self.cutoff)


def build_retention_marks(store: Store, kept_from: date) -> dict[str, int]:
    """Build marks for a commit that only drops pre-``kept_from`` connections and old raw lines."""
    return {RUNS: store.marks.get(RUNS, 0) + 1, KEPT_FROM: kept_from.toordinal()}


def get_retention_runs_since(store: Store, version: int) -> list[RetentionRun] | None:
    """Return the retention runs that modified connections since ``version``, oldest first.

    Returns ``None`` if another operation also modified them, if a run's data files were deleted,
    or if expired rows were loaded during a run and therefore were not dropped by it.
    """
    runs = []
    while (edit_version := store.edited_at(CONNECTIONS)) > version:
        store_after = Store(store.spark, store.root, edit_version)
        store = Store(store.spark, store.root, edit_version - 1)
        if store_after.marks.get(RUNS) == store.marks.get(RUNS):
            return None
        try:
            original, retained = store.read(CONNECTIONS), store_after.read(CONNECTIONS)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        kept_from = date.fromordinal(store_after.marks[KEPT_FROM])
        last_day = kept_from - timedelta(days=1)
        dropped, late_arrivals = (
            filter_date_range(df, last=last_day) for df in (original, retained)
        )
        if not late_arrivals.isEmpty():
            return None
        runs.append(RetentionRun(store, start_of_day(kept_from), dropped, retained))
    return runs[::-1]
