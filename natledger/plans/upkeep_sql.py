"""DuckDB SQL equivalents of the plans in ``upkeep``."""

from natledger.operators.cleaning import OPTIONAL_FIELDS
from natledger.plans.compliance_sql import IS_DEVICE_MAC
from natledger.plans.lines_sql import NOW, accepted
from natledger.plans.lookups_sql import NAMED_CONNECTIONS, NAMED_USERS

STANDARD_MAC = f"if({IS_DEVICE_MAC}, replace(lower(src_mac), '-', ':'), NULL)"
PROTOCOL_FAMILY = "upper(string_split(protocol, ' ')[1])"

NORMALIZE_CONNECTIONS = rf"""
SELECT id, {STANDARD_MAC} AS mac_address, {PROTOCOL_FAMILY} AS protocol_family,
    upper(regexp_extract_all(protocol, '\(([^)]*)\)', 1)[1]) AS protocol_flags,
    if(src_port BETWEEN 0 AND 65535, src_port, NULL) AS src_port,
    if(dst_port BETWEEN 0 AND 65535, dst_port, NULL) AS dst_port
FROM connections
"""

FIND_RELOADED_CONNECTIONS = """
SELECT min(id) AS first_id, max(id) AS last_id, hotspot_id, event_time, src_mac,
    count(*) AS copies, min(created_at) AS first_stored, max(created_at) AS last_stored
FROM connections
GROUP BY hotspot_id, event_time, src_mac, src_ip, src_port, dst_ip, dst_port, protocol,
    packet_size, connection_state, in_interface, out_interface
HAVING count(*) > 1
"""

RECONCILE_USERS = """
WITH tallied AS (
    SELECT mac_address, hotspot_id, total_connections AS stored_connections,
        first_seen AS stored_first, last_seen AS stored_last
    FROM hotspot_users WHERE hotspot_id IS NOT NULL),
counted AS (
    SELECT src_mac AS mac_address, hotspot_id, count(*) AS actual_connections,
        min(event_time) AS actual_first, max(event_time) AS actual_last
    FROM connections WHERE hotspot_id IS NOT NULL GROUP BY ALL)
SELECT mac_address, hotspot_id,
    CASE WHEN tallied.mac_address IS NULL THEN 'missing_user'
        WHEN counted.mac_address IS NULL THEN 'no_connections'
        WHEN stored_connections IS DISTINCT FROM actual_connections THEN 'count_differs'
        WHEN stored_first <> actual_first OR stored_last <> actual_last THEN 'times_differ'
    END AS finding,
    stored_connections, stored_first, stored_last, actual_connections, actual_first, actual_last
FROM tallied FULL JOIN counted USING (mac_address, hotspot_id) WHERE finding IS NOT NULL
"""

REPAIR_YEAR_ROLLOVER = """
SELECT id, hotspot_id, c.event_time AS old_event_time, c.event_time - INTERVAL 1 YEAR AS event_time,
    strftime(c.event_time - INTERVAL 1 YEAR, '%Y_%m') AS event_month
FROM connections c WHERE c.event_time > created_at + INTERVAL 24 HOUR
"""

_KEPT_LINES = """(
    SELECT '' AS source_file, id AS line_no, raw_line AS line_text
    FROM connections WHERE raw_line IS NOT NULL)"""
_REFILLED = ", ".join(
    f"coalesce(c.{name}, l.{name}) AS {name}" for name in OPTIONAL_FIELDS
)
_MISSING = " + ".join(f"(c.{name} IS NULL)::INT" for name in OPTIONAL_FIELDS)

BACKFILL_FROM_RAW_LINES = f"""
SELECT id, {_REFILLED}, {_MISSING} AS filled_fields
FROM connections c JOIN {accepted("strict", _KEPT_LINES)} l ON line_no = id
WHERE filled_fields > 0
"""

CONSOLIDATE_HOTSPOTS = """
WITH members AS (
    SELECT id AS hotspot_id, name, lower(coalesce(hotspot_name, name)) AS canonical_name
    FROM hotspots LEFT JOIN hotspot_aliases ON host_alias = lower(name)),
survivors AS (
    SELECT min(hotspot_id) AS hotspot_id, arg_min(name, hotspot_id) AS name, canonical_name,
        count(*) AS merged_hotspots
    FROM members GROUP BY canonical_name),
traffic AS (
    SELECT canonical_name, count(*) AS n
    FROM connections JOIN members USING (hotspot_id) GROUP BY ALL),
visitors AS (
    SELECT canonical_name, count(DISTINCT mac_address) AS n, sum(total_connections) AS tallied
    FROM hotspot_users JOIN members USING (hotspot_id) GROUP BY ALL)
SELECT survivors.*, coalesce(traffic.n, 0) AS total_connections,
    coalesce(visitors.n, 0) AS user_rows, coalesce(tallied, 0)::BIGINT AS user_connections
FROM survivors LEFT JOIN traffic USING (canonical_name) LEFT JOIN visitors USING (canonical_name)
"""

_PLACED = "FROM connections WHERE hotspot_id IS NOT NULL"

CASCADE_DELETE_HOTSPOTS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS rows_before,
        count(*) FILTER (status = 'inactive') AS rows_deleted,
        rows_before - rows_deleted AS rows_after
    FROM ({subquery}) LEFT JOIN hotspots ON id = hotspot_id
    """
    for table_name, subquery in {
        "hotspots": "SELECT id AS hotspot_id FROM hotspots",
        "hotspot_users": "SELECT hotspot_id FROM hotspot_users",
        "connections": "SELECT hotspot_id FROM connections",
        "daily_summaries": f"SELECT DISTINCT hotspot_id, event_time::DATE {_PLACED}",
        "monthly_summaries": f"SELECT DISTINCT hotspot_id, last_day(event_time) {_PLACED}",
    }.items()
)

EXPORT_CONNECTIONS = f"SELECT * FROM {NAMED_CONNECTIONS}"

EXPORT_USERS = f"SELECT * FROM {NAMED_USERS}"

BACKUP_AND_RESTORE = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, strftime({NOW}, '%Y%m%d_%H%M%S') AS backup_name,
        count(*) AS row_count, coalesce(sum(nulls), 0)::BIGINT AS null_cells,
        0::BIGINT AS differing_rows
    FROM (SELECT list_sum([*COLUMNS(*)]) AS nulls
        FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {table_name}))
    """ for table_name in ("hotspots", "hotspot_users", "connections", "log_lines"))
