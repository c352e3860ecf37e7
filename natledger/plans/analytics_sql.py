"""Unoptimized DuckDB reference queries for the jobs in ``analytics``."""

from natledger.plans.reports_sql import BYTES, MEASURES
from natledger.plans.upkeep_sql import PROTOCOL_FAMILY, STANDARD_MAC

_MONTH = "date_trunc('month', event_time)::DATE"
_PLACED = "(SELECT * FROM connections WHERE hotspot_id IS NOT NULL)"


def _ipv4_to_int_sql(address: str) -> str:
    octets = f"try_cast(string_split({address}, '.') AS BIGINT[])"
    return rf"""CASE
        WHEN regexp_full_match({address}, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
            AND list_max({octets}) < 256
        THEN {octets}[1] * 16777216 + {octets}[2] * 65536 + {octets}[3] * 256 + {octets}[4] END"""


def _with_cidr_bounds_sql(table: str, cidr: str) -> str:
    """Build a subquery adding each CIDR block's ``prefix_length`` and ``low``/``high`` bounds."""
    return rf"""(
    SELECT *, try_cast(regexp_extract({cidr}, '^[^/]*/(\d\d?)$', 1) AS INT) AS prefix_length,
        if(prefix_length <= 32, power(2, 32 - prefix_length)::BIGINT, NULL) AS addresses,
        ({_ipv4_to_int_sql(f"split_part({cidr}, '/', 1)")}) // addresses * addresses AS low,
        low + addresses - 1 AS high
    FROM {table})"""


def _connected_components_sql(nodes: str, links: str) -> str:
    """Build a subquery labelling each node with the minimum node in its undirected component."""
    return f"""(
    WITH RECURSIVE reached(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION
        SELECT node, b FROM reached
        JOIN (SELECT a, b FROM {links} UNION SELECT b, a FROM {links}) ON a = other)
    SELECT node, min(other) AS lowest, count(*) AS size FROM reached GROUP BY node)"""


_LOCATED = f"""(
    WITH targets AS (SELECT DISTINCT dst_ip, {_ipv4_to_int_sql("dst_ip")} AS number FROM connections),
    winners AS (
        SELECT dst_ip, range_id, prefix_length, country, isp
        FROM targets JOIN {_with_cidr_bounds_sql("ip_ranges", "cidr")} ON number BETWEEN low AND high
        QUALIFY row_number() OVER (
            PARTITION BY dst_ip ORDER BY prefix_length DESC, range_id DESC) = 1)
    SELECT * FROM connections LEFT JOIN winners USING (dst_ip))"""

ENRICH_IP_RANGES = (
    f"SELECT id, dst_ip, range_id, prefix_length, country, isp FROM {_LOCATED}"
)

TRAFFIC_BY_COUNTRY_ISP = f"""
SELECT {_MONTH} AS month_start, country, isp, {MEASURES} FROM {_LOCATED} GROUP BY ALL
"""

SOURCE_RANGE_AUDIT = f"""
WITH judged AS (
    SELECT h.id AS hotspot_id, ip_range, low IS NOT NULL AS is_block, src_ip,
        NOT coalesce(({_ipv4_to_int_sql("src_ip")}) BETWEEN low AND high, false) AS is_outside
    FROM {_with_cidr_bounds_sql("hotspots", "ip_range")} h LEFT JOIN connections c ON c.hotspot_id = h.id)
SELECT hotspot_id, ip_range, count(src_ip) AS total_connections,
    if(is_block, count(src_ip) FILTER (is_outside), NULL) AS outside_connections,
    if(is_block, count(DISTINCT src_ip) FILTER (is_outside), NULL) AS outside_addresses
FROM judged GROUP BY hotspot_id, ip_range, is_block
"""

TRAFFIC_BY_PROTOCOL_PORT = f"""
SELECT (3 - bit_count(grouping(connection_date, protocol_family, dst_port)))::INT AS depth,
    connection_date, protocol_family, dst_port, {MEASURES}
FROM (SELECT *, event_time::DATE AS connection_date, {PROTOCOL_FAMILY} AS protocol_family
    FROM connections)
GROUP BY ROLLUP (connection_date, protocol_family, dst_port) HAVING count(*) > 0
"""

USAGE_TRENDS = f"""
SELECT *, lag(month_start) OVER history AS previous_month,
    total_connections - lag(total_connections) OVER history AS connection_change,
    connection_change / lag(total_connections) OVER history AS change_ratio,
    (dense_rank() OVER (PARTITION BY month_start ORDER BY total_connections DESC))::INT
        AS month_rank
FROM (SELECT hotspot_id, {_MONTH} AS month_start, count(*) AS total_connections
    FROM {_PLACED} GROUP BY ALL)
WINDOW history AS (PARTITION BY hotspot_id ORDER BY month_start)
"""

TRAFFIC_SPIKE_ALERTS = f"""
WITH days AS (
    SELECT hotspot_id, event_time::DATE AS connection_date, count(*) AS connection_count
    FROM {_PLACED} GROUP BY ALL)
SELECT d.*, sum(e.connection_count) / 28 AS baseline_mean,
    d.connection_count / baseline_mean AS spike_ratio
FROM days d JOIN days e ON e.hotspot_id = d.hotspot_id
    AND e.connection_date BETWEEN d.connection_date - 28 AND d.connection_date - 1
WHERE d.connection_count >= 20
GROUP BY d.hotspot_id, d.connection_date, d.connection_count
HAVING d.connection_count * 28 > 5 * sum(e.connection_count)
"""

DEVICE_USAGE = f"""
SELECT src_mac AS mac_address, {_MONTH} AS month_start, count(*) AS total_connections, {BYTES},
    count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT hotspot_id) AS hotspot_count,
    count(DISTINCT dst_ip) AS destination_count
FROM connections GROUP BY ALL
"""

RETURNING_DEVICE_COHORTS = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT src_mac, min({_MONTH}) AS cohort_month FROM connections GROUP BY ALL))
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_later,
    count(DISTINCT src_mac) AS active_devices, cohort_size,
    active_devices / cohort_size AS return_rate
FROM connections JOIN cohorts USING (src_mac) GROUP BY cohort_month, months_later, cohort_size
"""

ROLLING_ACTIVE_DEVICES = f"""
WITH visits AS (SELECT DISTINCT hotspot_id, src_mac, event_time::DATE AS visited FROM {_PLACED})
SELECT hotspot_id, connection_date,
    count(DISTINCT src_mac) FILTER (visited = connection_date) AS devices_1d,
    count(DISTINCT src_mac) FILTER (visited > connection_date - 7) AS devices_7d,
    count(DISTINCT src_mac) AS devices_30d
FROM (SELECT DISTINCT hotspot_id, visited AS connection_date FROM visits)
JOIN visits USING (hotspot_id)
WHERE visited BETWEEN connection_date - 29 AND connection_date GROUP BY ALL
"""

DEVICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(event_time - INTERVAL 1800 SECOND > lag(event_time) OVER (
        PARTITION BY src_mac, hotspot_id ORDER BY event_time, id), true) AS is_start
    FROM {_PLACED}),
numbered AS (
    SELECT *, (sum(is_start::INT) OVER (
        PARTITION BY src_mac, hotspot_id ORDER BY event_time, id))::BIGINT AS session_no
    FROM marked)
SELECT src_mac AS mac_address, hotspot_id, session_no, min(event_time) AS session_start,
    max(event_time) AS session_end,
    date_sub('second', session_start, session_end) AS duration_seconds,
    count(*) AS connection_count, {BYTES}, count(DISTINCT dst_ip) AS destination_count
FROM numbered GROUP BY src_mac, hotspot_id, session_no
"""

PEAK_CONCURRENT_DEVICES = f"""
WITH moments AS (
    SELECT DISTINCT hotspot_id, event_time AS peak_at, event_time::DATE AS connection_date
    FROM {_PLACED}),
sightings AS (
    SELECT DISTINCT hotspot_id, src_mac, event_time,
        unnest([event_time, event_time + INTERVAL 1800 SECOND])::DATE AS connection_date
    FROM {_PLACED}),
online AS (
    SELECT hotspot_id, connection_date, count(DISTINCT src_mac) AS peak_devices, peak_at
    FROM moments JOIN sightings USING (hotspot_id, connection_date)
    WHERE peak_at >= event_time AND peak_at < event_time + INTERVAL 1800 SECOND GROUP BY ALL)
SELECT * FROM online QUALIFY row_number() OVER (
    PARTITION BY hotspot_id, connection_date ORDER BY peak_devices DESC, peak_at) = 1
"""

ROAMING_FLOWS = f"""
WITH steps AS (
    SELECT src_mac, hotspot_id AS to_hotspot_id,
        lag(hotspot_id) OVER (PARTITION BY src_mac ORDER BY event_time, id) AS from_hotspot_id
    FROM {_PLACED}),
flows AS (
    SELECT from_hotspot_id, to_hotspot_id, count(*) AS move_count,
        count(DISTINCT src_mac) AS device_count
    FROM steps WHERE from_hotspot_id <> to_hotspot_id GROUP BY ALL)
SELECT *, move_count / sum(move_count) OVER (PARTITION BY from_hotspot_id) AS share_of_departures
FROM flows
"""

ROAMING_ZONES = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY hotspot_id) AS visitors
    FROM (SELECT DISTINCT hotspot_id, src_mac
        FROM connections JOIN hotspots h ON h.id = hotspot_id)),
links AS (
    SELECT x.hotspot_id AS a, y.hotspot_id AS b FROM visits x JOIN visits y USING (src_mac)
    GROUP BY a, b, x.visitors, y.visitors
    HAVING 10 * count(*) >= x.visitors + y.visitors - count(*)),
zones AS {_connected_components_sql("(SELECT id AS node FROM hotspots)", "links")},
audiences AS (
    SELECT lowest, count(DISTINCT src_mac) AS zone_devices
    FROM zones LEFT JOIN visits ON hotspot_id = node GROUP BY ALL)
SELECT node AS hotspot_id, lowest AS zone_id, size AS zone_size, zone_devices
FROM zones JOIN audiences USING (lowest)
"""

LINK_ROTATING_MACS = f"""
WITH steps AS (
    SELECT b, event_time, lag(b) OVER address AS a, lag(event_time) OVER address AS earlier
    FROM (SELECT *, {STANDARD_MAC} AS b FROM {_PLACED}) WHERE b IS NOT NULL
    WINDOW address AS (PARTITION BY hotspot_id, src_ip ORDER BY event_time, id)),
links AS (SELECT DISTINCT a, b FROM steps WHERE event_time <= earlier + INTERVAL 60 SECOND)
SELECT node AS mac_address, lowest AS device_mac, size AS mac_count
FROM {_connected_components_sql("(SELECT DISTINCT b AS node FROM steps)", "links")}
"""
