"""Definitions of the tables the library reads and writes. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = "event_month"
BUCKET = "bucket"
# The storage layout depends on the bucket count, so changing it requires rewriting bucketed tables.
BUCKETS = 32


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``key`` lists the upsert key columns. ``month_of`` names a time column to partition by calendar
    month, and ``partition_by`` a column to partition by value. ``in_arrival_order`` means that each
    task receives rows for only a few partitions at a time, so they are written without a shuffle.

    ``bucket_by`` names the column used to hash-partition a keyed table; its value must never change
    for a given row. Columns in ``searched_by`` get Bloom filters, so that point lookups skip row
    groups that don't contain the value.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    month_of: str | None = None
    partition_by: str | None = None
    in_arrival_order: bool = False
    format: str = "parquet"
    bucket_by: str | None = None
    searched_by: tuple[str, ...] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.key and self.month_of and self.month_of not in self.key:
            raise ValueError(f"the key of {self.name} must include {self.month_of}")

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()

    @property
    def partition(self) -> str | None:
        return (
            MONTH if self.month_of else BUCKET if self.bucket_by else self.partition_by
        )

    @property
    def bucket(self) -> Column:
        """The expression that computes a row's partition value in a bucketed table."""
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(BUCKETS)).cast("string")

    @property
    def write_options(self) -> dict[str, str]:
        options = {"compression": self.compression} if self.compression else {}
        for column in self.searched_by:
            options[f"parquet.bloom.filter.enabled#{column}"] = "true"
            # The Parquet writer picks the smallest sufficient filter size, from 1 KB to 1 MB.
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
            options[f"parquet.bloom.filter.candidates.number#{column}"] = "11"
        return options


HOTSPOTS = Table(
    "hotspots",
    "id BIGINT, name STRING, location STRING, ip_range STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ, status STRING, description STRING, contact_info STRING",
)
ALIASES = Table("hotspot_aliases", "host_alias STRING, hotspot_name STRING")
ROSTER = Table(
    "hotspot_roster",
    "entry_no BIGINT, name STRING, location STRING, ip_range STRING, description STRING",
)
DISCOVERED_FOLDERS = Table("discovered_folders", "name STRING")

# The connection schema used to exchange data with external systems.
CONNECTION_ROWS = Table(
    "connections",
    "id BIGINT, hotspot_id BIGINT, event_time TIMESTAMP_NTZ, src_mac STRING, src_ip STRING, "
    "src_port INT, dst_ip STRING, dst_port INT, protocol STRING, packet_size INT, "
    "connection_state STRING, in_interface STRING, out_interface STRING, raw_line STRING, "
    "created_at TIMESTAMP_NTZ",
    month_of="event_time",
    in_arrival_order=True,
    searched_by=("src_mac", "src_ip", "dst_ip"),
)
CONNECTION_COLUMNS = tuple(
    column.split()[0] for column in CONNECTION_ROWS.schema.split(",")
)
# Stored connections add lineage columns (source file and line), which are null for imported history.
CONNECTIONS = replace(
    CONNECTION_ROWS,
    schema=f"{CONNECTION_ROWS.schema}, source_file STRING, line_no BIGINT",
)

USERS = Table(
    "hotspot_users",
    "id BIGINT, mac_address STRING, hotspot_id BIGINT, first_seen TIMESTAMP_NTZ, "
    "last_seen TIMESTAMP_NTZ, total_connections BIGINT, total_bytes BIGINT, device_info STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    key=("id",),
    bucket_by="mac_address",
    searched_by=("mac_address",),
)
DEVICES = Table(
    "devices",
    "mac_address STRING, hotspot_id BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
    "total_connections BIGINT, total_bytes BIGINT",
    key=("mac_address",),
    bucket_by="mac_address",
)

DAILY_SUMMARIES = Table(
    "daily_summaries",
    "hotspot_id BIGINT, summary_date DATE, total_connections BIGINT, unique_users BIGINT, "
    "total_bytes BIGINT, top_protocols ARRAY<STRUCT<value: STRING, count: BIGINT>>, "
    "top_destinations ARRAY<STRUCT<value: STRING, count: BIGINT>>",
    key=("hotspot_id", "summary_date"),
)
MONTHLY_SUMMARIES = Table(
    "monthly_summaries",
    "hotspot_id BIGINT, summary_year INT, summary_month INT, total_connections BIGINT, "
    "unique_users BIGINT, total_bytes BIGINT, avg_daily_connections BIGINT",
    key=("hotspot_id", "summary_year", "summary_month"),
)
DEVICE_SKETCHES = Table(
    "device_digests",
    "hotspot_id BIGINT, summary_date DATE, digest BINARY",
    key=("hotspot_id", "summary_date"),
)

# Daily counts per device, protocol and destination for expired connections, kept for summaries.
# They don't reveal which device contacted which destination, or when.
RETIRED_COUNTS = Table(
    "retired_counts",
    "hotspot_id BIGINT, summary_date DATE, kind INT, value STRING, count BIGINT, bytes BIGINT",
    month_of="summary_date",
)

SEARCH_DOCUMENTS = Table(
    "search_documents",
    "index_day STRING, timestamp STRING, hotspot_name STRING, src_mac STRING, src_ip STRING, "
    "dst_ip STRING, protocol STRING, packet_size INT, connection_state STRING, "
    "in_interface STRING, out_interface STRING",
    partition_by="index_day",
    format="json",
)
CONNECTION_CACHE = Table(
    "connection_cache",
    "cache_key STRING, connection_id BIGINT, dst_ip STRING, packet_size INT, "
    "expires_at TIMESTAMP_NTZ, record STRING",
    key=("cache_key",),
)

LOG_LINES = Table(
    "log_lines",
    "source_file STRING, line_no BIGINT, line_text STRING, has_newline BOOLEAN",
)
LOG_FILES = Table(
    "log_files",
    "file_path STRING, is_dir BOOLEAN, size_bytes BIGINT, mtime TIMESTAMP_NTZ",
)
# Each file's load offset, a hash of its leading bytes, and its last read error.
# For compressed files, ``bytes_done`` and the head columns refer to the decompressed content.
MANIFEST = Table(
    "load_manifest",
    "file_path STRING, mtime TIMESTAMP_NTZ, size_bytes BIGINT, lines_done BIGINT, "
    "bytes_done BIGINT, head_bytes INT, head_hash BIGINT, error STRING",
    key=("file_path",),
)
# Manifest records of files that went missing when another file took their path. They may reappear.
DISPLACED_FILES = replace(
    MANIFEST, name="displaced_files", key=("file_path", "mtime", "head_hash")
)
QUARANTINE = Table(
    "quarantine",
    "source_file STRING, line_no BIGINT, raw_line STRING, reject_reason STRING, "
    "file_mtime TIMESTAMP_NTZ",
)
SYSTEM_LOG = Table(
    "system_log",
    "level STRING, message STRING, source STRING, details MAP<STRING, STRING>, "
    "created_at TIMESTAMP_NTZ",
)

IP_RANGES = Table(
    "ip_ranges", "range_id BIGINT, cidr STRING, country STRING, isp STRING"
)
LEGAL_REQUESTS = Table(
    "legal_requests",
    "request_id BIGINT, received_at TIMESTAMP_NTZ, window_start TIMESTAMP_NTZ, "
    "window_end TIMESTAMP_NTZ, mac_address STRING, src_ip STRING, dst_ip STRING, hotspot_id BIGINT",
)
DEVICE_LABELS = Table(
    "device_labels", "mac_address STRING, abusive INT, reviewed_at TIMESTAMP_NTZ"
)

# Manually maintained tables, and tables that a new store can import from another system.
REFERENCE_TABLES = (ALIASES, IP_RANGES, LEGAL_REQUESTS, DEVICE_LABELS)
IMPORTABLE_TABLES = (HOTSPOTS, CONNECTIONS, USERS, MANIFEST, *REFERENCE_TABLES)
