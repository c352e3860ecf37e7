"""DuckDB SQL equivalents of the plans in ``loading``.

``MERGED_USERS`` and ``CACHE_ENTRIES`` omit the columns whose values are implementation-specific:
the generated user IDs and the JSON record.
"""

from natledger.plans.lines_sql import (
    FIELDS,
    FOLDERS,
    NOW,
    accepted,
    judged,
    is_watched_sql,
)

_NEXT_ID = (
    "(SELECT coalesce(max(id), 0) FROM hotspots) + row_number() OVER (ORDER BY name)"
)
_IS_UNREGISTERED = "name NOT IN (SELECT name FROM hotspots)"

INITIALIZE_STORE = f"""
WITH first_entries AS (
    SELECT * FROM hotspot_roster WHERE {_IS_UNREGISTERED}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no) = 1)
SELECT id, name, location, ip_range, description, status, created_at, updated_at, false AS is_new
FROM hotspots
UNION ALL
SELECT {_NEXT_ID}, name, location, ip_range, description, 'active', {NOW}, {NOW}, true
FROM first_entries
"""

REGISTER_HOTSPOTS = f"""
WITH first_lines AS (
    SELECT hotspot_name AS name, event_time FROM {accepted("strict")}
    QUALIFY row_number() OVER (PARTITION BY hotspot_name ORDER BY source_file, line_no) = 1)
SELECT id, name, location, ip_range, status, created_at, updated_at, false AS is_new FROM hotspots
UNION ALL
SELECT {_NEXT_ID}, name, NULL, NULL, 'active', event_time, {NOW}, true
FROM first_lines WHERE {_IS_UNREGISTERED}
"""

ACTIVATE_HOTSPOTS = f"""
WITH found AS (SELECT DISTINCT name FROM {FOLDERS})
SELECT id, name, location, ip_range, status, created_at, updated_at, 'untouched' AS outcome
FROM hotspots ANTI JOIN found USING (name)
UNION ALL
SELECT id, name, location, ip_range, 'active', created_at, {NOW}, 'activated'
FROM hotspots SEMI JOIN found USING (name)
UNION ALL
SELECT {_NEXT_ID}, name, name, NULL, 'active', {NOW}, {NOW}, 'inserted'
FROM found WHERE {_IS_UNREGISTERED}
"""

DRY_RUN_PREVIEW = f"""
SELECT source_file, line_no, {FIELDS}, raw_line, verdict = 'accepted' AS would_store
FROM {judged("strict")}
WHERE line_no BETWEEN 1 AND 10 AND verdict IN ('accepted', 'bad_ip', 'int_overflow', 'too_long')
"""

_UNREAD_LINES = f"""(
    SELECT l.* FROM log_lines l
    JOIN log_files f ON f.file_path = source_file
    LEFT JOIN load_manifest m ON m.file_path = source_file
    WHERE NOT is_dir AND {is_watched_sql("source_file")} AND f.mtime IS DISTINCT FROM m.mtime
        AND has_newline
        AND (m.file_path IS NULL OR f.size_bytes < m.size_bytes OR line_no > lines_done))"""

INGEST_INCREMENTAL = f"""
SELECT source_file, line_no, {FIELDS} FROM {accepted("lenient", _UNREAD_LINES)}
"""

QUARANTINE_REJECTED_LINES = f"""
SELECT source_file, line_no, raw_line, verdict AS reject_reason
FROM {judged("strict")} WHERE verdict NOT IN ('accepted', 'blank')
"""

REPLAY_QUARANTINE_LENIENT = f"""
SELECT source_file, line_no, {FIELDS}, raw_line
FROM {accepted("lenient")} ANTI JOIN {accepted("strict")} USING (source_file, line_no)
"""

INGEST_EVENTS = f"""
WITH counts AS (
    SELECT source_file, count(*) AS lines_read,
        count(*) FILTER (verdict = 'accepted') AS rows_stored,
        count(*) FILTER (verdict NOT IN ('accepted', 'blank')) AS rows_rejected
    FROM {judged("strict")} GROUP BY ALL)
SELECT source_file, if(rows_rejected > 0, 'WARNING', 'INFO') AS level,
    printf('%s: %d lines read, %d stored, %d rejected',
        source_file, lines_read, rows_stored, rows_rejected) AS message,
    lines_read, rows_stored, rows_rejected, {NOW} AS created_at
FROM counts
"""

MERGED_USERS = f"""
WITH added AS (
    SELECT src_mac AS mac_address, hotspot_name, min(event_time) AS earliest,
        max(event_time) AS latest, count(*) AS lines, sum(packet_size)::BIGINT AS bytes
    FROM {accepted("strict")} GROUP BY ALL),
kept AS (
    SELECT u.*, name AS hotspot_name FROM hotspot_users u JOIN hotspots h ON h.id = hotspot_id)
SELECT mac_address, hotspot_name,
    least(first_seen, earliest) AS first_seen, greatest(last_seen, latest) AS last_seen,
    coalesce(total_connections + lines, lines, total_connections) AS total_connections,
    coalesce(total_bytes + bytes, bytes, total_bytes) AS total_bytes,
    device_info, if(lines IS NULL, updated_at, {NOW}) AS updated_at
FROM kept FULL JOIN added USING (mac_address, hotspot_name)
"""

MERGE_DEVICES = """
SELECT src_mac AS mac_address,
    first(hotspot_id ORDER BY event_time DESC, hotspot_id DESC) AS hotspot_id,
    min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS total_connections,
    coalesce(sum(packet_size), 0)::BIGINT AS total_bytes
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY src_mac
"""

WRITE_CONNECTIONS = """
SELECT strftime(event_time, '%Y_%m') AS event_month,
    date_trunc('month', event_time)::DATE AS range_start, last_day(event_time) + 1 AS range_end,
    count(*) AS row_count, count(raw_line) AS raw_lines,
    coalesce(sum(packet_size), 0)::BIGINT AS total_bytes,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM connections GROUP BY ALL
"""

WRITE_SEARCH_DOCUMENTS = f"""
SELECT strftime(event_time, '%Y.%m.%d') AS index_day,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, hotspot_name, src_mac, src_ip, dst_ip,
    protocol, packet_size, connection_state, in_interface, out_interface
FROM {accepted("strict")}
"""

CACHE_ENTRIES = f"""
SELECT 'connection:' || src_mac || ':' || strftime(event_time, '%Y%m%d%H%M%S') AS cache_key,
    id AS connection_id, dst_ip, packet_size, created_at + INTERVAL 1 HOUR AS expires_at
FROM connections WHERE expires_at > {NOW} AND created_at <= {NOW}
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY created_at DESC, id DESC) = 1
"""
