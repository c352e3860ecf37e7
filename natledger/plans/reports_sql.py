"""DuckDB SQL equivalents of the plans in ``reports``."""

from natledger.plans.lines_sql import NOW

BYTES = "coalesce(sum(packet_size), 0)::BIGINT AS total_bytes"
MEASURES = (
    f"count(*) AS total_connections, count(DISTINCT src_mac) AS unique_users, {BYTES}"
)

GLOBAL_STATISTICS = f"""
SELECT (SELECT count(*) FROM hotspots) AS hotspot_count,
    (SELECT count(DISTINCT mac_address) FROM hotspot_users) AS unique_users,
    count(*) AS total_connections, {BYTES}
FROM connections
"""

PROTOCOL_DISTRIBUTION = """
SELECT protocol, count(*) AS connection_count FROM connections GROUP BY ALL
"""

HOTSPOT_STATISTICS = f"""
SELECT h.id, name, location,
    (SELECT count(DISTINCT mac_address) FROM hotspot_users u WHERE u.hotspot_id = h.id)
        AS unique_users,
    count(c.id) AS total_connections, {BYTES}, max(event_time) AS last_activity
FROM hotspots h LEFT JOIN connections c ON c.hotspot_id = h.id
WHERE status = 'active' GROUP BY h.id, name, location
"""

DAILY_CONNECTION_STATS = f"""
SELECT event_time::DATE AS connection_date, hotspot_id, count(*) AS connection_count,
    count(DISTINCT src_mac) AS unique_users, sum(packet_size)::BIGINT AS total_bytes
FROM connections WHERE event_time >= {NOW}::DATE - 30 GROUP BY ALL
"""

DAILY_STATS = f"""
SELECT connection_date, sum(connection_count)::BIGINT AS total_connections,
    sum(unique_users)::BIGINT AS total_unique_users, sum(total_bytes)::BIGINT AS total_bytes
FROM ({DAILY_CONNECTION_STATS}) GROUP BY ALL
"""

DAILY_TRAFFIC_REPORT = f"""
WITH days AS (
    SELECT * REPLACE (coalesce(total_bytes, 0) AS total_bytes)
    FROM ({DAILY_STATS}) ORDER BY connection_date DESC LIMIT 10),
scaled AS (
    SELECT *, least((length(bin(greatest(total_bytes, 1))) - 1) // 10, 5) AS step,
        round(total_bytes * 100 / power(1024, step)) / 100 AS amount
    FROM days)
SELECT * EXCLUDE (step, amount), rtrim(rtrim(printf('%.2f', amount), '0'), '.') || ' '
    || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][step + 1] AS traffic
FROM scaled
"""

PERIOD_REPORT = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{unit}', event_time)::DATE AS period_start, {MEASURES}
    FROM connections WHERE event_time::DATE BETWEEN {NOW}::DATE - INTERVAL 1 MONTH AND {NOW}::DATE
    GROUP BY period_start
    """ for grain, unit in (("daily", "day"), ("weekly", "week"), ("monthly", "month")))

LOCATION_STATISTICS = f"""
SELECT location, count(DISTINCT h.id) AS hotspot_count, {MEASURES}
FROM connections JOIN hotspots h ON h.id = hotspot_id GROUP BY ALL
"""


def _top_five_sql(column: str) -> str:
    return f"""(
    SELECT hotspot_id, summary_date,
        array_to_string(list({column} || '=' || n ORDER BY n DESC, {column})[:5], ';') AS entries
    FROM (SELECT hotspot_id, event_time::DATE AS summary_date, {column}, count(*) AS n
        FROM connections WHERE {column} IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)"""


DAILY_SUMMARIES = f"""
WITH totals AS (
    SELECT hotspot_id, event_time::DATE AS summary_date, {MEASURES}
    FROM connections WHERE hotspot_id IS NOT NULL GROUP BY ALL)
SELECT totals.*, coalesce(p.entries, '') AS top_protocols,
    coalesce(d.entries, '') AS top_destinations
FROM totals
LEFT JOIN {_top_five_sql("protocol")} p USING (hotspot_id, summary_date)
LEFT JOIN {_top_five_sql("dst_ip")} d USING (hotspot_id, summary_date)
"""

MONTHLY_SUMMARIES = f"""
SELECT hotspot_id, year(event_time)::INT AS summary_year, month(event_time)::INT AS summary_month,
    {MEASURES}, round(count(*) / count(DISTINCT event_time::DATE))::BIGINT AS avg_daily_connections
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY ALL
"""

REFRESH_DAILY_SUMMARIES = f"""
SELECT hotspot_id, event_time::DATE AS summary_date, {MEASURES},
    CASE count(*) FILTER (created_at < TIMESTAMP '2024-03-01')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS outcome
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY ALL
"""
