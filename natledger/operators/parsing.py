"""Parse raw router log lines into typed connection records and validate each line.

Example log line (wrapped for readability)::

    Mar  4 07:08:09 gw14 srcnat: in:guest2 out:lte1, connection-state:new
    src-mac 06:1b:2c:3d:4e:5f, proto TCP (SYN), 10.15.0.9:40112->198.18.7.1:443, len 52

Parsing is a narrow transformation using only built-in expressions, so it also works on streams.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName
from natledger.functions.text import strip
from natledger.functions.times import (
    LEAP_YEAR,
    convert_between_zones,
    latest_occurrence,
    timestamp_lit,
    parse_syslog_timestamp,
)

STRICT, LENIENT = "strict", "lenient"

ACCEPTED, BLANK = "accepted", "blank"
PARSE_FAILURE_REASONS = ("no_match", "bad_timestamp", "no_endpoints")
VALIDATION_FAILURE_REASONS = ("bad_ip", "int_overflow", "too_long")
REJECT_REASONS = PARSE_FAILURE_REASONS + VALIDATION_FAILURE_REASONS

LINE_KEY = ("source_file", "line_no")
PARSED_FIELDS = (
    "event_time",
    "hotspot_name",
    "in_interface",
    "out_interface",
    "connection_state",
    "src_mac",
    "protocol",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "packet_size",
)

# Maximum length, in characters, that the store accepts for each string field.
MAX_FIELD_LENGTHS = {
    "hotspot_name": 255,
    "in_interface": 100,
    "out_interface": 100,
    "connection_state": 50,
    "src_mac": 17,
    "protocol": 10,
}

# Allowed clock skew: how far a router may be ahead of file modification and ingestion times.
CLOCK_TOLERANCE = timedelta(hours=24)

PREVIEW_LINES = 10

# Line regex for each dialect. The capture groups are month, day, time, host, in-interface,
# out-interface, state, MAC, protocol, endpoints and size. Fields that may contain whitespace
# overlap their delimiters by at most a few characters; otherwise a malformed line with a long run
# of spaces would cause catastrophic backtracking and stall a task for hours.
_TIMESTAMP_PATTERN = r"(\w{3})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})\s+"
_LINE_PATTERNS = {
    STRICT: (
        _TIMESTAMP_PATTERN + r"(\S+)\s+srcnat:\s+in:(\S+)\s+out:([^\s,]+),?\s+"
        r"connection-state:([^\s,]+),?\s+src-mac\s+([^\s,]+),?\s+"
        r"proto(?:\s(?=\s{5}))*+\s+([^,]+),\s([^,]+),\s+len\s+(\d+)"
    ),
    LENIENT: (
        _TIMESTAMP_PATTERN + r"(\S+)\s+srcnat:\s+in:(\S+)\s+out:([^,]+)(?:,\s+|\s)"
        r"connection-state:([^\s,]+),?\s+src-mac\s+([^\s,]+),?\s+"
        r"proto(?:\s(?=\s{5}))*+\s+([^,]+),?\s((?<=,\s)[^,]+|[^\s,]*[^,])(?:,\s+|\s)len\s+(\d+)"
    ),
}
# Only the host and in-interface can contain commas, so they go last, separated by a space.
_LINE_GROUP_REFS = ("$1", "$2", "$3", "$6", "$7", "$8", "$9", "$10", "$11", "$4 $5")
_ENDPOINTS_PATTERN = r"(?<!\d)\d+\.\d+\.\d+\.\d+:\d+->\d+\.\d+\.\d+\.\d+:\d+"
_VALID_ADDRESS_PATTERN = r"\.".join([r"0*+(?:1\d\d|2[0-4]\d|25[0-5]|\d?\d?)"] * 4)
_VALID_ENDPOINTS_PATTERN = rf"\A{_VALID_ADDRESS_PATTERN}:\d+->{_VALID_ADDRESS_PATTERN}:"


@dataclass(frozen=True)
class LineFormat:
    """Log format settings for a fleet of routers.

    The lenient dialect allows whitespace in the out-interface and makes the commas after the
    protocol and endpoints optional. Log lines include no year or time zone. If ``year`` is unset,
    each line gets the latest year consistent with its ``file_mtime`` column.
    """

    dialect: str = STRICT
    year: int | None = None
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.dialect not in _LINE_PATTERNS:
            raise ValueError(
                f"unknown dialect {self.dialect!r}; use {STRICT!r} or {LENIENT!r}"
            )


def validate_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Replace ``line_text`` with ``raw_line``, the parsed fields and a validation ``verdict``.

    The verdict is ``accepted``, ``blank`` or the first of ``REJECT_REASONS`` that applies.
    Malformed lines never raise an error, but their parsed fields are undefined.
    """
    rows = lines.withColumn("raw_line", strip("line_text"))
    rows = _with_regex_groups(
        rows, "parts", "raw_line", _LINE_PATTERNS[line_format.dialect], _LINE_GROUP_REFS
    )
    (
        month,
        day,
        time_of_day,
        out_interface,
        state,
        mac,
        protocol,
        endpoints,
        packet_size,
        host_and_interface,
    ) = _array_elements("parts", 10)
    local_time = parse_syslog_timestamp(
        line_format.year or LEAP_YEAR, month, day, time_of_day
    )
    rows = with_endpoints(rows, endpoints).withColumn("local_time", local_time)
    if not line_format.year:
        rows = _infer_year(rows, line_format.zone)
    rows = rows.withColumns(
        {
            "event_time": convert_between_zones(
                F.col("local_time"), line_format.zone, "UTC"
            ),
            "hotspot_name": F.substring_index(host_and_interface, " ", 1),
            "in_interface": F.substring_index(host_and_interface, " ", -1),
            "out_interface": out_interface,
            "connection_state": state,
            "src_mac": mac,
            "protocol": protocol,
            "packet_size": packet_size.try_cast("int"),
        }
    )
    validated_df = rows.withColumn("verdict", _pushdown_barrier(_validation_verdict()))
    return validated_df.drop("line_text", "parts", "endpoints", "local_time")


def with_endpoints(rows: DataFrame, text: ColumnOrName) -> DataFrame:
    """Extract the first ``address:port->address:port`` as ``endpoints``, plus its IPs and ports.

    If ``text`` has no match, the string columns are empty and the ports are null. A port that
    overflows a 32-bit integer is also null.
    """
    source, destination = (
        F.substring_index("endpoints", "->", side) for side in (1, -1)
    )
    extracted_df = rows.withColumn(
        "endpoints", _pushdown_barrier(F.regexp_extract(text, _ENDPOINTS_PATTERN, 0))
    )
    return extracted_df.withColumns(
        {
            "src_ip": F.substring_index(source, ":", 1),
            "src_port": F.substring_index(source, ":", -1).try_cast("int"),
            "dst_ip": F.substring_index(destination, ":", 1),
            "dst_port": F.substring_index(destination, ":", -1).try_cast("int"),
        }
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines. Duplicates are kept because they may be separate packets."""
    return validated_df.filter(F.col("verdict") == ACCEPTED).drop("verdict")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the line key, raw text, reject reason and file mtime of invalid, non-blank lines."""
    return validated_df.filter(~F.col("verdict").isin(ACCEPTED, BLANK)).select(
        *LINE_KEY, "raw_line", F.col("verdict").alias("reject_reason"), "file_mtime"
    )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return one connection record per accepted line."""
    return get_accepted_lines(validate_lines(lines, line_format))


def preview_lines(
    lines: DataFrame, line_format: LineFormat, first: int = PREVIEW_LINES
) -> DataFrame:
    """Parse the first lines of each file and flag whether each parsed line would be stored."""
    return (
        validate_lines(lines.filter(F.col("line_no").between(1, first)), line_format)
        .filter(F.col("verdict").isin(ACCEPTED, *VALIDATION_FAILURE_REASONS))
        .withColumn("would_store", F.col("verdict") == ACCEPTED)
        .select(*LINE_KEY, *PARSED_FIELDS, "raw_line", "would_store")
    )


def infer_line_timestamps(
    lines: DataFrame, file_listing: DataFrame, zone: str, now: datetime
) -> DataFrame:
    """Infer the year and UTC time of each line that starts with a timestamp, even if malformed.

    Each line gets the latest year that doesn't put it after its file's modification time in
    ``file_listing``, or after ``now`` for an unlisted file, allowing for ``CLOCK_TOLERANCE``.
    """
    rows = _with_regex_groups(
        lines, "parts", "line_text", rf"\s*{_TIMESTAMP_PATTERN}\S", ("$1", "$2", "$3")
    )
    local_time = _pushdown_barrier(
        parse_syslog_timestamp(LEAP_YEAR, *_array_elements("parts", 3))
    )
    file_mtimes = file_listing.select(F.col("file_path").alias("source_file"), "mtime")
    return (
        rows.select(*LINE_KEY, local_time.alias("local_time"))
        .filter(F.col("local_time").isNotNull())
        .join(file_mtimes, "source_file", "left")
        .withColumn("file_mtime", F.coalesce("mtime", timestamp_lit(now)))
        .transform(_infer_year, zone)
        .select(
            *LINE_KEY,
            F.year("local_time").alias("log_year"),
            convert_between_zones(F.col("local_time"), zone, "UTC").alias("event_time"),
        )
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would duplicate the expression."""
    return F.explode(F.array(value))


def _with_regex_groups(
    rows: DataFrame,
    output_col: str,
    text: ColumnOrName,
    pattern: str,
    group_refs: tuple[str, ...],
) -> DataFrame:
    """Add an array of the groups captured at the start of ``text``, or null if there is no match.

    Rewriting the text as a comma-separated list evaluates the regex once, whereas
    ``regexp_extract`` would evaluate it once per group.
    """
    delimited_groups = F.regexp_replace(
        text, rf"\A(?:{pattern})?(?s:.*)", ",".join(group_refs)
    )
    rows = rows.withColumn(
        output_col, _pushdown_barrier(F.split(delimited_groups, ",", len(group_refs)))
    )
    return rows.withColumn(
        output_col, F.when(F.col(output_col)[0] != "", F.col(output_col))
    )


def _array_elements(array_col: str, count: int) -> list[Column]:
    column = F.col(array_col)
    return [column[index] for index in range(count)]


def _infer_year(rows: DataFrame, zone: str) -> DataFrame:
    """Replace ``LEAP_YEAR`` in ``local_time`` with the latest year that ``file_mtime`` allows."""
    upper_bound = convert_between_zones(
        F.col("file_mtime") + CLOCK_TOLERANCE, "UTC", zone
    )
    inferred_time = latest_occurrence(F.col("local_time"), F.col("limit"))
    return (
        rows.withColumn("limit", upper_bound)
        .withColumn("local_time", inferred_time)
        .drop("limit")
    )


def _validation_verdict() -> Column:
    excess_length = F.greatest(
        *(F.length(name) - max_length for name, max_length in MAX_FIELD_LENGTHS.items())
    )
    return (
        F.when(F.col("raw_line") == "", BLANK)
        .when(F.isnull("parts"), "no_match")
        .when(F.isnull("event_time"), "bad_timestamp")
        .when(F.col("endpoints") == "", "no_endpoints")
        .when(~F.col("endpoints").rlike(_VALID_ENDPOINTS_PATTERN), "bad_ip")
        .when(
            F.isnull("src_port") | F.isnull("dst_port") | F.isnull("packet_size"),
            "int_overflow",
        )
        .when(excess_length > 0, "too_long")
        .otherwise(ACCEPTED)
    )
