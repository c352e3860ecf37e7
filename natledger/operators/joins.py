"""Joins between a large table and a derived table that is usually, but not always, small.

Spark has size statistics for stored tables and broadcasts small ones automatically, so joins to the
hotspot registry need no hint. It can only estimate the size of aggregated or exploded data, so
these helpers measure it before broadcasting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.session import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Sized so that the key hash slots fit in a broadcast even if every slot is occupied.
SLOT_BITS = 22


def checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a flat DataFrame and return it with whether it is small enough to broadcast."""
    return materialize_with_metrics(rows, fits_broadcast(rows))


def estimate_size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a flat DataFrame."""
    fixed_bytes = str(8 * (len(rows.columns) + 1))
    string_bytes = (
        f"nvl(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return F.expr(f"nvl(sum({' + '.join([fixed_bytes, *string_bytes])}), 0)")


def fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate expression for whether a flat DataFrame is small enough to broadcast."""
    return estimate_size_in_bytes(rows) <= BROADCAST_LIMIT_BYTES


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and hint a broadcast join if it is small, else a sort-merge join.

    Spark can split skewed join keys only if both sides come directly from a shuffle. Without the
    checkpoint, that would not hold for an aggregate on the join key.
    """
    return _with_join_hint(*checkpoint_and_check_size(rows))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Apply the join hint of ``prepare_lookup_table`` to an already checkpointed DataFrame."""
    return _with_join_hint(rows, _is_broadcastable(rows))


def join_sparse(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join to a checkpointed lookup table that few rows match. Join key types must match.

    If the lookup table is too large to broadcast, the hash slots of its keys are broadcast as a
    prefilter instead, and only rows that hash to an occupied slot are shuffled.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys)
    slot = F.shiftrightunsigned(F.xxhash64(*keys), 64 - SLOT_BITS)
    occupied_slots = prepare_lookup_table(
        lookup_df.select(slot.alias("taken_slot")).distinct()
    )
    prefiltered = rows.join(occupied_slots, slot == F.col("taken_slot"), "left_semi")
    return prefiltered.join(lookup_df.hint("merge"), keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {name: f"other_{name}" for name in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{name} <=> {right_name}" for name, right_name in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], is_small: bool = False
) -> DataFrame:
    """Semi-join stored rows to a checkpointed batch on ``keys``; a small batch avoids a shuffle.

    Set ``is_small`` to skip the size check if the whole batch is known to fit in a broadcast.
    """
    batch_keys = batch.select(*keys)
    return join_null_safe(
        stored,
        _with_join_hint(batch_keys, is_small or _is_broadcastable(batch_keys)),
        keys,
        "left_semi",
    )


def screened_by(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter stored rows to those whose ``key`` hash occurs in a small batch.

    Only the hashes are broadcast, so collisions can cause rare false positives. The key must have
    the same type on both sides.
    """
    key_hashes = F.broadcast(batch.select(F.hash(key).alias("wanted_hash")))
    return stored.join(key_hashes, F.hash(key) == F.col("wanted_hash"), "left_semi")


def _is_broadcastable(rows: DataFrame) -> bool:
    return rows.select(fits_broadcast(rows)).first()[0]


def _with_join_hint(rows: DataFrame, is_small: bool) -> DataFrame:
    return F.broadcast(rows) if is_small else rows.hint("merge")
