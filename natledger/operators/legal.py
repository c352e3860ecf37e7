"""Queries for legal disclosure requests: who connected, when, and to which destination."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.times import month_of, seconds_between, time_bucket_index
from natledger.operators.hotspots import with_hotspot_name
from natledger.operators.joins import join_sparse
from natledger.operators.ordering import latest_as_of, number_events, runs
from natledger.operators.periods import prune_to_ranges
from natledger.session import checkpoint

ADDRESS_KEY = ["hotspot_id", "src_ip"]
SELECTOR_COLUMNS = ("mac_address", "src_ip", "dst_ip", "hotspot_id")
DISCLOSED_COLUMNS = ("src_mac", "src_ip", "src_port", "dst_ip", "dst_port", "protocol")

# Join keys in priority order. A request uses the first one whose selectors are all non-null.
LOOKUP_KEYS = (
    ("mac_address",),
    ("src_ip", "hotspot_id"),
    ("src_ip",),
    ("dst_ip", "hotspot_id"),
    ("dst_ip",),
)
# A request's window is covered by at most 17 buckets of 1, 16, 256, ... hours.
BUCKET_STEP_BITS = 4
# Above this many selectors nearly every row group contains a match, so pushdown skips little.
MAX_PUSHDOWN_SELECTORS = 100
# Large enough for the 4,096 case variants of a MAC address that is all letters.
MAX_PUSHDOWN_VALUES = 5_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``problem``: the validation error, or null if valid."""
    validation_error = (
        F.when(F.isnull("window_start") | F.isnull("window_end"), "missing_bound")
        .when(F.col("window_start") > F.col("window_end"), "reversed_window")
        .when(F.coalesce("mac_address", "src_ip", "dst_ip").isNull(), "no_selector")
    )
    return requests.distinct().withColumn("problem", validation_error)


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).filter(F.col("problem").isNotNull())


def build_disclosure_report(
    requests: DataFrame, connections: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Return the connections in each valid request's window that match all of its selectors.

    MAC addresses match case-insensitively. ``row_no`` numbers each request's rows, oldest first.
    """
    valid_requests = validate_requests(requests).filter(F.isnull("problem"))
    matches = with_hotspot_name(
        _join_requests_to_connections(valid_requests, connections), hotspots
    )
    output_cols = ["event_time", "hotspot_name", *DISCLOSED_COLUMNS]
    report_rows = checkpoint(matches.select("request_id", "id", *output_cols))
    return number_events(report_rows, ["request_id"]).select(
        "request_id", "row_no", F.col("id").alias("connection_id"), *output_cols
    )


def attribute_addresses(requests: DataFrame, connections: DataFrame) -> DataFrame:
    """Find the device that last used each request's hotspot and source IP as of ``window_end``."""
    as_of_time = F.col("window_end").alias("asked_at")
    lookups = (
        requests.select("request_id", *ADDRESS_KEY, as_of_time).dropna().distinct()
    )
    latest_connections = latest_as_of(connections, lookups, ADDRESS_KEY, ["src_mac"])
    return lookups.join(latest_connections, [*ADDRESS_KEY, "asked_at"]).select(
        "request_id",
        F.col("latest.id").alias("connection_id"),
        F.col("latest.src_mac").alias("mac_address"),
        F.col("latest.event_time").alias("seen_at"),
        seconds_between("latest.event_time", "asked_at").alias("age_seconds"),
    )


def infer_address_leases(connections: DataFrame) -> DataFrame:
    """Infer IP address leases per hotspot. A lease ends when another device uses the address."""
    leases = runs(
        connections.filter(F.col("hotspot_id").isNotNull()), ADDRESS_KEY, "src_mac"
    )
    return leases.withColumnsRenamed(
        {
            "run_no": "lease_no",
            "src_mac": "mac_address",
            "first_time": "first_seen",
            "last_time": "last_seen",
            "row_count": "connection_count",
            "next_time": "replaced_at",
        }
    )


def _join_requests_to_connections(
    valid_requests: DataFrame, connections: DataFrame
) -> DataFrame:
    """Join on selectors and a time bucket sized to the request's window.

    Joining on selectors alone would pair each request for a high-traffic address with that
    address's entire history. Each connection is exploded into one row per combination of lookup key
    and bucket size in use, and only the requested periods are scanned.
    """
    request_buckets = checkpoint(_explode_request_buckets(valid_requests))
    request_groups = request_buckets.groupBy(
        "lookup", "shift", month_of("window_start")
    )
    request_groups = request_groups.agg(
        F.min("window_start"), F.max("window_end")
    ).collect()
    connections = prune_to_ranges(
        connections, (group[-2:] for group in request_groups)
    ).filter(_build_pushdown_filter(request_buckets))
    lookup_shift_pairs = sorted({group[:2] for group in request_groups}) or [(0, 0)]
    join_key_structs = [
        F.struct(
            F.lit(lookup).alias("lookup"),
            F.lit(shift).alias("shift"),
            F.xxhash64(*LOOKUP_KEYS[lookup]).alias("selected"),
            F.shiftright("hour", shift).alias("bucket"),
        )
        for lookup, shift in lookup_shift_pairs
    ]
    keyed_connections = connections.withColumns(
        {
            "mac_address": F.lower("src_mac"),
            "hour": time_bucket_index("event_time", 3600),
        }
    ).select("*", F.inline(F.array(*join_key_structs)))
    matches = join_sparse(
        keyed_connections, request_buckets, ["lookup", "shift", "selected", "bucket"]
    )
    for name in SELECTOR_COLUMNS:
        requested_value = F.col(f"asked_{name}")
        matches = matches.filter(
            requested_value.isNull() | (requested_value == F.col(name))
        )
    return matches.filter(
        F.col("event_time").between(F.col("window_start"), F.col("window_end"))
    )


def _build_pushdown_filter(request_buckets: DataFrame) -> Column:
    """Build a predicate that keeps all matches and lets Parquet Bloom filters skip row groups.

    The predicate lists one selector per request. Only plain equality is pushed down, so each MAC
    address is expanded into all of its case variants. Falls back to an always-true predicate if
    there are too many selectors or values, or if a MAC address is malformed.
    """
    selector_col = F.when(F.isnotnull("asked_mac_address"), "src_mac")
    selector_col = selector_col.when(F.isnotnull("asked_src_ip"), "src_ip").otherwise(
        "dst_ip"
    )
    selectors = request_buckets.select(
        selector_col, F.coalesce(*(f"asked_{name}" for name in SELECTOR_COLUMNS[:3]))
    )
    selector_rows = selectors.distinct().take(MAX_PUSHDOWN_SELECTORS + 1)
    values_by_column = {}
    value_count = 0
    if len(selector_rows) > MAX_PUSHDOWN_SELECTORS:
        return F.lit(True)
    for column, value in selector_rows:
        variants = _mac_case_variants(value) if column == "src_mac" else [value]
        value_count += len(variants)
        if not variants or value_count > MAX_PUSHDOWN_VALUES:
            return F.lit(True)
        values_by_column.setdefault(column, []).extend(variants)
    predicates = (
        _build_in_predicate(column, values)
        for column, values in values_by_column.items()
    )
    return reduce(or_, predicates, F.lit(False))


def _mac_case_variants(mac: str) -> list[str]:
    """Return all case variants of a lower-case MAC address, or an empty list if it is malformed."""
    if not re.fullmatch(r"(?:[0-9a-f][:.-]?){1,12}", mac):
        return []
    return list(map("".join, product(*({char, char.upper()} for char in mac))))


def _build_in_predicate(column: str, values: list[str]) -> Column:
    # Passing Spark one SQL expression is much faster than passing thousands of literals.
    literals = (f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{column} IN ({', '.join(literals)})")


def _explode_request_buckets(valid_requests: DataFrame) -> DataFrame:
    def build_lookup_key(lookup_index: int, key_cols: tuple[str, ...]) -> Column:
        lookup_key = F.struct(
            F.lit(lookup_index).alias("lookup"), F.xxhash64(*key_cols).alias("selected")
        )
        return F.when(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key_cols)), lookup_key
        )

    start_hour = time_bucket_index("window_start", 3600)
    end_hour = time_bucket_index("window_end", 3600)
    bucket_level = F.floor(
        (F.length(F.bin(end_hour - start_hour)) - 1) / BUCKET_STEP_BITS
    )
    bucket_bounds = (
        F.call_function("shiftright", hour, F.col("shift"))
        for hour in (start_hour, end_hour)
    )
    return (
        valid_requests.withColumn("mac_address", F.lower("mac_address"))
        .withColumn(
            "by",
            F.coalesce(
                *(build_lookup_key(*lookup) for lookup in enumerate(LOOKUP_KEYS))
            ),
        )
        .withColumn("shift", (bucket_level * BUCKET_STEP_BITS).cast("int"))
        .select(
            *("request_id", "window_start", "window_end", "by.*", "shift"),
            *(F.col(name).alias(f"asked_{name}") for name in SELECTOR_COLUMNS),
            F.explode(F.sequence(*bucket_bounds)).alias("bucket"),
        )
    )
