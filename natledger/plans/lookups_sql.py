"""DuckDB SQL equivalents of the plans in ``lookups``."""

from natledger.plans.lines_sql import NOW
from natledger.plans.lookups import (
    SAVED_SEARCHES,
    WATCHED_ADDRESS,
    WATCHED_DEVICE,
    WATCHED_HOTSPOT,
)
from natledger.plans.reports_sql import HOTSPOT_STATISTICS

NAMED_CONNECTIONS = """(
    SELECT c.*, name AS hotspot_name FROM connections c JOIN hotspots h ON h.id = hotspot_id)"""
NAMED_USERS = """(
    SELECT u.*, name AS hotspot_name FROM hotspot_users u JOIN hotspots h ON h.id = hotspot_id)"""

_NEWEST = "row_number() OVER (ORDER BY event_time DESC, id DESC) AS row_no"
_LAST_SEEN = """
    row_number() OVER (ORDER BY last_seen DESC, mac_address, hotspot_id NULLS FIRST, id) AS row_no
"""


def _paginate_sql(
    request: str, row_number_expr: str, rows: str, condition: str, page: int
) -> str:
    return f"""
    SELECT '{request}' AS request, {row_number_expr}, (count(*) OVER () + 49) // 50 AS total_pages, *
    FROM {rows} WHERE {condition} QUALIFY (row_no + 49) // 50 = {page}"""


LIST_HOTSPOTS = """
SELECT row_number() OVER (ORDER BY name) AS row_no,
    id, name, location, ip_range, status, created_at, updated_at
FROM hotspots
"""

HOTSPOT_DETAIL = f"""
SELECT h.*, unique_users, total_connections, total_bytes, last_activity
FROM hotspots h LEFT JOIN ({HOTSPOT_STATISTICS}) s ON s.id = h.id
WHERE h.name = '{WATCHED_HOTSPOT}'
"""

MONITOR_STATUS = f"""
SELECT {_NEWEST}, hotspot_name, src_ip, dst_ip, event_time,
    (SELECT count(*) FROM hotspots) AS hotspot_count,
    (SELECT count(*) FROM connections) AS connection_count
FROM {NAMED_CONNECTIONS} QUALIFY row_no <= 5
"""

RECENT_CONNECTIONS = f"""
SELECT {_NEWEST}, id, hotspot_id, src_ip, src_mac, protocol, event_time
FROM connections QUALIFY row_no <= 10
"""

RECENT_USERS = f"""
SELECT {_LAST_SEEN}, id, mac_address, hotspot_id, first_seen, last_seen, total_connections
FROM hotspot_users QUALIFY row_no <= 10
"""

RECENT_USER_ACTIVITY = (
    f"SELECT {_LAST_SEEN}, * FROM {NAMED_USERS} QUALIFY row_no <= 100"
)

USER_ACTIVITY = (
    f"SELECT {_LAST_SEEN}, * FROM {NAMED_USERS} WHERE mac_address = '{WATCHED_DEVICE}'"
)

FILTER_CONNECTIONS = f"""
SELECT {_NEWEST}, * FROM {NAMED_CONNECTIONS}
WHERE hotspot_name = '{WATCHED_HOTSPOT}'
    AND event_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-01'
QUALIFY row_no <= 100
"""

SEARCH_CONNECTIONS = " UNION ALL ".join(f"""
    SELECT '{term}' AS term, {_NEWEST}, * FROM {NAMED_CONNECTIONS}
    WHERE src_mac ILIKE '%{term}%' OR src_ip ILIKE '%{term}%' OR dst_ip ILIKE '%{term}%'
        OR protocol ILIKE '%{term}%' OR hotspot_name ILIKE '%{term}%'
    QUALIFY row_no <= 100
    """ for term in SAVED_SEARCHES)

_FAMILY = "upper(split_part(protocol, ' ', 1))"
_CONNECTION_PAGES = " UNION ALL ".join(
    _paginate_sql(request, _NEWEST, NAMED_CONNECTIONS, condition, page)
    for request, condition, page in (
        ("all", "true", 3),
        ("hotspot", f"hotspot_name = '{WATCHED_HOTSPOT}' AND {_FAMILY} = 'TCP'", 2),
        ("day", f"event_time::DATE = {NOW}::DATE AND {_FAMILY} = 'UDP'", 1),
        ("address", f"src_ip = '{WATCHED_ADDRESS}'", 1),
    )
)

BROWSE_CONNECTIONS = f"""
SELECT request, row_no, total_pages, id, event_time, hotspot_name, src_ip, src_mac, dst_ip,
    protocol, dst_port, if(connection_state = 'new', 'new', 'active') AS state_label
FROM ({_CONNECTION_PAGES})
"""

_STAYED = "DATE '2024-02-01' BETWEEN first_seen::DATE AND last_seen::DATE"
_USER_PAGES = " UNION ALL ".join(
    _paginate_sql(request, _LAST_SEEN, "everyone", condition, page)
    for request, condition, page in (
        ("all", "true", 2),
        ("device", f"mac_address = '{WATCHED_DEVICE}'", 1),
        ("hotspot_day", f"hotspot_name = '{WATCHED_HOTSPOT}' AND {_STAYED}", 1),
    )
)

BROWSE_USERS = f"""
WITH everyone AS (
    SELECT u.*, name AS hotspot_name FROM hotspot_users u LEFT JOIN hotspots h ON h.id = hotspot_id)
SELECT request, row_no, total_pages, id, mac_address,
    (SELECT src_ip FROM connections c WHERE src_mac = mac_address AND c.hotspot_id = p.hotspot_id
        ORDER BY event_time DESC, c.id DESC LIMIT 1) AS ip_address,
    hotspot_name, first_seen, last_seen, coalesce(total_connections, 0) AS total_connections,
    last_seen >= {NOW} - INTERVAL 24 HOUR AS is_active
FROM ({_USER_PAGES}) p
"""
