"""DuckDB reference queries for the jobs in ``lines``.

These queries use simple regexes for the line format, unlike the parser's optimized patterns.
"""

from natledger.plans import LOG_YEAR, REPORT_TIME

NOW = f"TIMESTAMP '{REPORT_TIME}'"
FIELDS = """event_time, hotspot_name, in_interface, out_interface, connection_state, src_mac,
    protocol, src_ip, src_port, dst_ip, dst_port, packet_size"""

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

# Line pattern for each dialect. A literal space matches one or more whitespace characters.
_TIME = r"(\w{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) "
_FORMATS = {
    "strict": (
        _TIME + r"(\S+) srcnat: in:(\S+) out:([^\s,]+),? connection-state:([^\s,]+),? "
        r"src-mac ([^\s,]+),? proto ([^,]+), ([^,]+), len (\d+)"
    ),
    "lenient": (
        _TIME + r"(\S+) srcnat: in:(\S+) out:([^,]+),? connection-state:([^\s,]+),? "
        r"src-mac ([^\s,]+),? proto ([^,]+),? ([^,]+),? len (\d+)"
    ),
}


def _to_duckdb_regex(text: str) -> str:
    """Convert a pattern to POSIX classes, as DuckDB's whitespace shorthand omits vertical tab."""
    posix_pattern = text.replace(r"\S", "[^[:space:]]").replace(r"\s", "[:space:]")
    return posix_pattern.replace(" ", "[[:space:]]+")


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def is_watched_sql(path: str) -> str:
    return f"(len(string_split({path}, '/')) = 3 AND ends_with({path}, '.log'))"


def judged(dialect: str, lines: str = "log_lines") -> str:
    """Build a subquery returning each line's key, raw text, parsed fields and validation result."""
    pattern = "^" + _to_duckdb_regex(_FORMATS[dialect])
    return rf"""(
    WITH matched AS (
        SELECT source_file, line_no, {strip_sql("line_text")} AS raw_line,
            regexp_extract(raw_line, '{pattern}', ['mon', 'dd', 'hh', 'mi', 'ss', 'host', 'inward',
                'outward', 'state', 'mac', 'proto', 'endpoints', 'size']) AS m,
            regexp_extract(m['endpoints'], '(\d+\.\d+\.\d+\.\d+):(\d+)->(\d+\.\d+\.\d+\.\d+):(\d+)',
                ['src', 'sport', 'dst', 'dport']) AS e
        FROM {lines})
    SELECT source_file, line_no, raw_line,
        CASE WHEN m.hh < '24' AND m.mi < '60' AND m.ss < '60' THEN try_cast(
            '{LOG_YEAR}-' || list_position({_MONTHS}, lower(m.mon)) || '-' || m.dd || ' '
            || m.hh || ':' || m.mi || ':' || m.ss AS TIMESTAMP) END AS event_time,
        m.host AS hotspot_name, m.inward AS in_interface, m.outward AS out_interface,
        m.state AS connection_state, m.mac AS src_mac, m.proto AS protocol,
        e.src AS src_ip, try_cast(e.sport AS INT) AS src_port,
        e.dst AS dst_ip, try_cast(e.dport AS INT) AS dst_port,
        try_cast(m.size AS INT) AS packet_size,
        CASE WHEN raw_line = '' THEN 'blank'
            WHEN m.mon = '' THEN 'no_match'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN e.src = '' THEN 'no_endpoints'
            WHEN list_max(try_cast(string_split(e.src || '.' || e.dst, '.') AS DOUBLE[])) > 255
                THEN 'bad_ip'
            WHEN src_port IS NULL OR dst_port IS NULL OR packet_size IS NULL THEN 'int_overflow'
            WHEN length(m.host) > 255 OR length(m.inward) > 100 OR length(m.outward) > 100
                OR length(m.state) > 50 OR length(m.mac) > 17 OR length(m.proto) > 10
                THEN 'too_long'
            ELSE 'accepted' END AS verdict
    FROM matched)"""


def accepted(dialect: str, lines: str = "log_lines") -> str:
    return f"(SELECT * EXCLUDE (verdict) FROM {judged(dialect, lines)} WHERE verdict = 'accepted')"


FOLDERS = """(
    SELECT file_path AS dir_path, split_part(file_path, '/', 2) AS name
    FROM log_files WHERE is_dir AND len(string_split(file_path, '/')) = 2)"""

PARSE_CONNECTIONS = (
    f"SELECT source_file, line_no, {FIELDS}, raw_line FROM {accepted('strict')}"
)

PARSE_CONNECTIONS_LENIENT = (
    f"SELECT source_file, line_no, {FIELDS} FROM {accepted('lenient')}"
)

LOAD_TO_DAILY_STATS = f"""
SELECT event_time::DATE AS connection_date, hotspot_name, count(*) AS connection_count,
    count(DISTINCT src_mac) AS unique_users, sum(packet_size)::BIGINT AS total_bytes
FROM {accepted("strict")}
WHERE event_time >= {NOW}::DATE - 30
GROUP BY ALL
"""

RESOLVE_EVENT_TIME = f"""
WITH timed AS (
    SELECT source_file, line_no, coalesce(mtime, {NOW}) + INTERVAL 24 HOUR AS latest,
        regexp_extract({strip_sql("line_text")}, '^{_to_duckdb_regex(_TIME)}',
            ['mon', 'dd', 'hh', 'mi', 'ss']) AS m
    FROM log_lines LEFT JOIN log_files ON file_path = source_file),
years AS (
    SELECT *, unnest(range(year(latest) - 8, year(latest) + 2))::INT AS log_year
    FROM timed WHERE m.hh < '24' AND m.mi < '60' AND m.ss < '60'),
candidates AS (
    SELECT *, try_cast(log_year || '-' || list_position({_MONTHS}, lower(m.mon)) || '-' || m.dd
        || ' ' || m.hh || ':' || m.mi || ':' || m.ss AS TIMESTAMP) - INTERVAL 3 HOUR AS utc
    FROM years)
SELECT source_file, line_no, max(log_year) AS log_year, max(utc) AS event_time
FROM candidates WHERE utc <= latest GROUP BY ALL
"""

RESOLVE_HOSTS = f"""
WITH hosts AS (
    SELECT hotspot_name AS host, count(*) AS line_count FROM {accepted("lenient")} GROUP BY ALL),
named AS (
    SELECT host, coalesce(hotspot_name, host) AS canonical_name, line_count
    FROM hosts LEFT JOIN hotspot_aliases ON host_alias = lower(host))
SELECT host, canonical_name,
    (SELECT min(id) FROM hotspots WHERE lower(name) = lower(canonical_name)) AS hotspot_id,
    line_count
FROM named
"""

INGEST_AUDIT = f"""
SELECT source_file, count(*) AS lines_read,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    count(*) FILTER (verdict = 'no_match') AS no_match,
    count(*) FILTER (verdict = 'bad_timestamp') AS bad_timestamp,
    count(*) FILTER (verdict = 'no_endpoints') AS no_endpoints,
    count(*) FILTER (verdict = 'bad_ip') AS bad_ip,
    count(*) FILTER (verdict = 'int_overflow') AS int_overflow,
    count(*) FILTER (verdict = 'too_long') AS too_long
FROM {judged("strict")} GROUP BY ALL
"""

PENDING_FILES = f"""
SELECT f.file_path, split_part(f.file_path, '/', 2) AS source_dir, f.mtime, f.size_bytes,
    CASE WHEN m.file_path IS NULL THEN 'new' WHEN f.size_bytes > m.size_bytes THEN 'grown'
        WHEN f.size_bytes < m.size_bytes THEN 'shrunk' ELSE 'touched' END AS reason
FROM log_files f LEFT JOIN load_manifest m ON m.file_path = f.file_path
WHERE NOT is_dir AND {is_watched_sql("f.file_path")} AND f.mtime IS DISTINCT FROM m.mtime
"""

LOG_FILE_INVENTORY = f"""
WITH newest AS (
    SELECT dir_path, count(file_path) OVER (PARTITION BY dir_path) AS log_count, file_path, mtime
    FROM {FOLDERS} LEFT JOIN log_files
        ON starts_with(file_path, dir_path || '/') AND NOT is_dir AND ends_with(file_path, '.log')
    QUALIFY row_number() OVER (PARTITION BY dir_path ORDER BY mtime DESC, file_path DESC) = 1)
SELECT dir_path, log_count, string_split(file_path, '/')[-1] AS newest_file, mtime AS newest_mtime,
    (SELECT left({strip_sql("line_text")}, 100) FROM log_lines WHERE source_file = file_path
        ORDER BY line_no DESC LIMIT 1) AS last_line
FROM newest
"""

DISCOVER_HOTSPOTS = f"""
SELECT name, count(*) AS root_count, id AS hotspot_id, id IS NULL AS is_new
FROM {FOLDERS} LEFT JOIN hotspots USING (name) GROUP BY ALL
"""
