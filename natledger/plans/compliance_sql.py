"""DuckDB reference queries for the jobs in ``compliance``."""

from natledger.plans.lines_sql import NOW
from natledger.plans.lookups_sql import NAMED_CONNECTIONS

IS_DEVICE_MAC = """(regexp_full_match(src_mac, '([0-9a-fA-F]{2}[:-]){5}[0-9a-fA-F]{2}')
    AND regexp_matches(src_mac, '[1-9a-fA-F]'))"""

LEGAL_REPORT = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY event_time, id) AS row_no,
    id AS connection_id, event_time, hotspot_name, src_mac, c.src_ip, src_port, c.dst_ip, dst_port,
    protocol
FROM (SELECT DISTINCT * FROM legal_requests) r
JOIN {NAMED_CONNECTIONS} c ON event_time BETWEEN window_start AND window_end
WHERE coalesce(mac_address, r.src_ip, r.dst_ip) IS NOT NULL
    AND (mac_address IS NULL OR lower(mac_address) = lower(src_mac))
    AND (r.src_ip IS NULL OR r.src_ip = c.src_ip)
    AND (r.dst_ip IS NULL OR r.dst_ip = c.dst_ip)
    AND (r.hotspot_id IS NULL OR r.hotspot_id = c.hotspot_id)
"""

INVALID_LEGAL_REQUESTS = """
SELECT DISTINCT *,
    CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'missing_bound'
        WHEN window_start > window_end THEN 'reversed_window'
        WHEN coalesce(mac_address, src_ip, dst_ip) IS NULL THEN 'no_selector' END AS problem
FROM legal_requests WHERE problem IS NOT NULL
"""

ATTRIBUTE_ADDRESSES = """
SELECT request_id, id AS connection_id, src_mac AS mac_address, event_time AS seen_at,
    date_sub('second', event_time, window_end) AS age_seconds
FROM legal_requests r LEFT JOIN connections c
    ON c.hotspot_id = r.hotspot_id AND c.src_ip = r.src_ip AND event_time <= window_end
WHERE r.src_ip IS NOT NULL AND r.hotspot_id IS NOT NULL AND window_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, id DESC) = 1
"""

ADDRESS_LEASES = """
WITH marked AS (
    SELECT *, src_mac IS DISTINCT FROM
        lag(src_mac) OVER (PARTITION BY hotspot_id, src_ip ORDER BY event_time, id) AS is_change
    FROM connections WHERE hotspot_id IS NOT NULL),
numbered AS (
    SELECT *, (sum(is_change::INT) OVER (
        PARTITION BY hotspot_id, src_ip ORDER BY event_time, id))::BIGINT AS lease_no
    FROM marked),
leases AS (
    SELECT hotspot_id, src_ip, lease_no, src_mac AS mac_address, min(event_time) AS first_seen,
        max(event_time) AS last_seen, count(*) AS connection_count
    FROM numbered GROUP BY ALL)
SELECT *, lead(first_seen) OVER (PARTITION BY hotspot_id, src_ip ORDER BY lease_no) AS replaced_at
FROM leases
"""

RETENTION_COMPLIANCE = f"""
SELECT h.id AS hotspot_id, name, count(c.id) AS total_connections,
    min(event_time)::DATE AS oldest_day, max(event_time)::DATE AS newest_day,
    coalesce(newest_day - oldest_day + 1, 0) - count(DISTINCT event_time::DATE) AS missing_days,
    count(*) FILTER (NOT {IS_DEVICE_MAC}) AS unidentified_rows,
    count(*) FILTER (event_time < {NOW}::DATE - INTERVAL 2 YEAR) AS expired_rows
FROM hotspots h LEFT JOIN connections c ON c.hotspot_id = h.id GROUP BY h.id, name
"""

LOGGING_GAPS = f"""
WITH times AS (
    SELECT DISTINCT hotspot_id, event_time AS gap_start
    FROM connections WHERE hotspot_id IS NOT NULL AND event_time <= {NOW}),
pairs AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY hotspot_id ORDER BY gap_start) AS resumed
    FROM times)
SELECT hotspot_id, gap_start, coalesce(resumed, {NOW}) AS gap_end,
    date_sub('second', gap_start, gap_end) AS gap_seconds, resumed IS NULL AS is_open
FROM pairs WHERE gap_end > gap_start + INTERVAL 24 HOUR
"""

APPLY_RETENTION = f"""
SELECT strftime(event_time, '%Y_%m') AS event_month, count(*) AS rows_before,
    count(*) FILTER (event_time >= {NOW}::DATE - INTERVAL 2 YEAR) AS rows_kept,
    count(raw_line) FILTER (event_time >= {NOW}::DATE - INTERVAL 1 YEAR) AS raw_lines_kept,
    count(DISTINCT (hotspot_id, event_time::DATE)) FILTER (
        hotspot_id IS NOT NULL AND event_time >= {NOW}::DATE - INTERVAL 5 YEAR) AS summary_rows_kept
FROM connections GROUP BY ALL
"""

EXPIRE_ARCHIVED_LOGS = f"""
SELECT file_path, size_bytes,
    floor((epoch_us({NOW}) - epoch_us(mtime)) / 86400e6)::BIGINT AS age_days,
    age_days > 365 AS expired
FROM log_files
WHERE NOT is_dir AND ends_with(file_path, '.log')
    AND list_contains(string_split(file_path, '/'), 'archived')
"""
