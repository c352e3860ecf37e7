"""Lookup queries: recent activity, filtering, free-text search and pagination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero
from natledger.functions.network import protocol_family
from natledger.functions.times import (
    event_date_of,
    end_of_day,
    timestamp_lit,
    start_of_day,
)
from natledger.operators.hotspots import (
    belongs_to_hotspot,
    select_hotspot,
    with_hotspot_name,
)
from natledger.operators.joins import filter_by_batch_keys
from natledger.operators.ordering import SortOrder, assign_sequential_ids, top_n_rows
from natledger.operators.paging import (
    PageQuery,
    order_by_event_time_desc,
    get_latest_matches,
    prune_to_latest_months,
    get_pages,
    page_offset,
)
from natledger.operators.periods import filter_time_range, filter_date_range
from natledger.operators.statistics import row_count
from natledger.operators.users import USER_KEY
from natledger.session import checkpoint
from natledger.store.tables import CONNECTION_COLUMNS

SEARCHED_COLUMNS = ("src_mac", "src_ip", "dst_ip", "protocol", "hotspot_name")
PAGE_SIZE = 50
ACTIVE_USER_WINDOW = timedelta(hours=24)


@dataclass(frozen=True)
class ConnectionPageRequest:
    """Page number and optional filters for connections. ``TCP`` also matches ``tcp (SYN)``."""

    page: int = 1
    src_ip: str | None = None
    protocol: str | None = None
    day: date | None = None
    hotspot: int | str | None = None

    def condition(self) -> Column:
        """Combine the filters into one predicate. Connections must include ``hotspot_name``."""
        filters = [
            (F.col("src_ip"), self.src_ip),
            (protocol_family("protocol"), self.protocol and self.protocol.upper()),
            (event_date_of("event_time"), self.day),
            (
                F.col("hotspot_id"),
                self.hotspot if isinstance(self.hotspot, int) else None,
            ),
            (
                F.col("hotspot_name"),
                self.hotspot if isinstance(self.hotspot, str) else None,
            ),
        ]
        predicates = (column == value for column, value in filters if value is not None)
        return reduce(and_, predicates, F.lit(True))


@dataclass(frozen=True)
class UserPageRequest:
    """Page number and optional filters for users.

    ``day`` matches users whose ``first_seen`` to ``last_seen`` interval overlaps that day.
    """

    page: int = 1
    mac_address: str | None = None
    day: date | None = None
    hotspot: int | str | None = None


def order_by_last_seen_desc() -> SortOrder:
    return [F.desc("last_seen"), "mac_address", F.asc_nulls_first("hotspot_id"), "id"]


def list_hotspots(hotspots: DataFrame) -> DataFrame:
    """Return all hotspots, with ``row_no`` assigned in name order."""
    columns = [
        "id",
        "name",
        "location",
        "ip_range",
        "status",
        "created_at",
        "updated_at",
    ]
    return assign_sequential_ids(hotspots.select(columns).orderBy("name")).select(
        "row_no", *columns
    )


def get_recent_connections(
    connections: DataFrame, limit: int = 10, today: date | None = None
) -> DataFrame:
    """Return the latest connections.

    Older months are scanned only if the months around ``today`` have too few rows.
    """
    columns = ["id", "hotspot_id", "src_ip", "src_mac", "protocol", "event_time"]
    recent = prune_to_latest_months(connections, limit, today or date.today())
    return top_n_rows(recent.select(columns), order_by_event_time_desc(), limit)


def get_recent_activity(
    connections: DataFrame,
    hotspots: DataFrame,
    limit: int = 5,
    today: date | None = None,
) -> DataFrame:
    """Return the hotspot name, source IP, destination IP and time of the latest connections."""
    recent = prune_to_latest_months(
        with_hotspot_name(connections, hotspots), limit, today or date.today()
    )
    latest = top_n_rows(recent, order_by_event_time_desc(), limit)
    return latest.select("row_no", "hotspot_name", "src_ip", "dst_ip", "event_time")


def get_recent_users(users: DataFrame, limit: int = 10) -> DataFrame:
    columns = ["id", *USER_KEY, "first_seen", "last_seen", "total_connections"]
    return top_n_rows(users.select(columns), order_by_last_seen_desc(), limit)


def get_recent_user_activity(
    users: DataFrame, hotspots: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the most recently seen users with all their columns and ``hotspot_name``."""
    return top_n_rows(
        with_hotspot_name(users, hotspots), order_by_last_seen_desc(), limit
    )


def get_user_activity(
    users: DataFrame, hotspots: DataFrame, mac_address: str
) -> DataFrame:
    """Return one row per hotspot visited by a MAC address (exact match), latest first."""
    visits = with_hotspot_name(
        users.filter(F.col("mac_address") == mac_address), hotspots
    )
    row_no = F.row_number().over(
        Window.partitionBy("mac_address").orderBy(*order_by_last_seen_desc())
    )
    return visits.select(row_no.cast("long").alias("row_no"), "*")


def filter_connections(
    connections: DataFrame,
    hotspots: DataFrame,
    hotspot: int | str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest connections, optionally filtered by hotspot and inclusive time range."""
    filtered = filter_time_range(connections, start, end).filter(
        belongs_to_hotspot(hotspots, hotspot)
    )
    enriched = with_hotspot_name(
        filtered.select(*CONNECTION_COLUMNS), select_hotspot(hotspots, hotspot)
    )
    return top_n_rows(enriched, order_by_event_time_desc(), limit)


def search_connections(
    connections: DataFrame,
    hotspots: DataFrame,
    terms: Sequence[str],
    limit: int = 100,
    today: date | None = None,
) -> DataFrame:
    """Return the latest connections for each search term, by case-insensitive substring match.

    Terms support the SQL LIKE wildcards ``%`` (any text) and ``_`` (one character). History is
    scanned backwards from ``today``, including any later rows, until every term has ``limit``
    matches.
    """
    terms = [terms] if isinstance(terms, str) else list(dict.fromkeys(terms))
    if not terms or not all(terms):
        raise ValueError("a search needs a term that isn't empty")
    enriched = with_hotspot_name(connections, hotspots)
    conditions = {term: _matches_search_term(term) for term in terms}
    matches = get_latest_matches(enriched, conditions, limit, today or date.today())
    term = F.col("request").alias("term")
    return matches.select(term, "row_no", *CONNECTION_COLUMNS, "hotspot_name")


def browse_connections(
    connections: DataFrame,
    hotspots: DataFrame,
    requests: Mapping[str, ConnectionPageRequest],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of connections for each named request, newest first."""
    page_queries = {
        name: PageQuery(request.condition(), request.page)
        for name, request in requests.items()
    }
    if all(days := [request.day for request in requests.values()]):
        connections = filter_date_range(connections, min(days), max(days))
    pages = get_pages(with_hotspot_name(connections, hotspots), page_queries, page_size)
    state = F.when(F.col("connection_state") == "new", "new").otherwise("active")
    columns = [
        "id",
        "event_time",
        "hotspot_name",
        "src_ip",
        "src_mac",
        "dst_ip",
        "protocol",
    ]
    return pages.select(
        "request",
        "row_no",
        "total_pages",
        *columns,
        "dst_port",
        state.alias("state_label"),
    )


def browse_users(
    users: DataFrame,
    connections: DataFrame,
    hotspots: DataFrame,
    requests: Mapping[str, UserPageRequest],
    now: datetime,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of users for each named request, with each user's latest IP address.

    Pagination runs first, so a single scan of the connections looks up only the returned users.
    """
    pages = [
        _paginate(
            _filter_users(users, hotspots, request),
            order_by_last_seen_desc(),
            name,
            request.page,
            page_size,
        )
        for name, request in requests.items()
    ]
    paged_users = checkpoint(reduce(DataFrame.unionByName, pages))
    latest_addresses = (
        filter_by_batch_keys(
            connections.withColumnRenamed("src_mac", "mac_address"),
            paged_users,
            USER_KEY,
        )
        .groupBy(*USER_KEY)
        .agg(F.max_by("src_ip", F.struct("event_time", "id")).alias("ip_address"))
    )
    return paged_users.join(latest_addresses, USER_KEY, "left").select(
        *(
            "request",
            "row_no",
            "total_pages",
            "id",
            "mac_address",
            "ip_address",
            "hotspot_name",
        ),
        "first_seen",
        "last_seen",
        coalesce_zero("total_connections").alias("total_connections"),
        (F.col("last_seen") >= timestamp_lit(now - ACTIVE_USER_WINDOW)).alias(
            "is_active"
        ),
    )


def _matches_search_term(term: str) -> Column:
    pattern = "%" + term.lower().replace("\\", "\\\\") + "%"
    # A LIKE pattern with wildcards runs as a regular expression. Checking its longest literal
    # substring first is a cheap prefilter that avoids the regex for most rows.
    longest_literal = max(term.lower().replace("_", "%").split("%"), key=len)
    columns = map(F.lower, SEARCHED_COLUMNS)
    return reduce(
        or_,
        (column.contains(longest_literal) & column.like(pattern) for column in columns),
    )


def _filter_users(
    users: DataFrame, hotspots: DataFrame, request: UserPageRequest
) -> DataFrame:
    if request.mac_address is not None:
        users = users.filter(F.col("mac_address") == request.mac_address)
    if request.day is not None:
        users = users.filter(
            F.col("first_seen") <= timestamp_lit(end_of_day(request.day))
        )
        users = users.filter(
            F.col("last_seen") >= timestamp_lit(start_of_day(request.day))
        )
    join_type = "left" if request.hotspot is None else "inner"
    return with_hotspot_name(
        users, select_hotspot(hotspots, request.hotspot), join_type
    )


def _paginate(
    df: DataFrame, sort_order: SortOrder, request_name: str, page: int, page_size: int
) -> DataFrame:
    return top_n_rows(
        df, sort_order, page_size, page_offset(page, page_size)
    ).withColumns(
        {
            "request": F.lit(request_name),
            "total_pages": F.ceil(row_count(df) / page_size),
        }
    )
