"""Table storage with atomic multi-table commits."""

from natledger.store.store import (
    ConcurrentCommitError,
    Store,
    Write,
    append,
    replace,
    upsert,
)
from natledger.store.tables import Table

__all__ = [
    "ConcurrentCommitError",
    "Store",
    "Table",
    "Write",
    "append",
    "replace",
    "upsert",
]
