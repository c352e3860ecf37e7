"""Lossless round-trip export of DataFrames as CSV, JSON or Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from natledger.functions.times import ISO_MICROSECONDS
from natledger.sources.filesystem import escape_glob

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": ISO_MICROSECONDS,
    "timestampFormat": f"{ISO_MICROSECONDS}XXX",
}
FORMAT_OPTIONS = {
    # RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}

# Multiline CSV files aren't splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000


def write_export(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write ``df`` to ``path``, which must not exist. For CSV, serialize nested columns as JSON."""
    options = _get_format_options(file_format)
    if file_format == "csv":
        df = df.withColumns(
            {
                f.name: F.to_json(f.name, _TIMESTAMP_OPTIONS)
                for f in _get_nested_fields(df.schema)
            }
        )
        options["maxRecordsPerFile"] = str(ROWS_PER_FILE)
    df.write.save(path, file_format, **options)


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export using the schema of the original DataFrame."""
    options = {**_get_format_options(file_format), "mode": "FAILFAST"}
    path = escape_glob(path)
    if file_format != "csv":
        return spark.read.load(path, file_format, schema, **options)
    nested_fields = _get_nested_fields(schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in nested_fields else f for f in schema]
    )
    # Spark reads an unquoted empty field as nullValue. With the default, "" would be null too.
    df = spark.read.load(
        path, "csv", csv_schema, multiLine=True, nullValue=uuid.uuid4().hex, **options
    )
    return df.withColumns(
        {
            f.name: F.from_json(f.name, f.dataType, _TIMESTAMP_OPTIONS)
            for f in nested_fields
        }
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"can't export as {file_format!r}; use one of {sorted(FORMAT_OPTIONS)}"
        )
    return dict(FORMAT_OPTIONS[file_format])


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
