"""Column expressions for cleaning and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\x0b\f\r"
REPLACEMENT_CHARACTER = "\ufffd"

# Binary size units, in steps of 1024.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    text = as_column(text)
    # btrim scans the whole string; checking the first and last bytes lets most lines skip it.
    first_byte, last_byte = (
        F.substring(text.cast("binary"), pos, 1) for pos in (1, -1)
    )
    is_trimmed = (first_byte > F.lit(b" ")) & (last_byte > F.lit(b" "))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(ASCII_WHITESPACE)))


def drop_invalid_utf8(line: ColumnOrName) -> Column:
    """Remove invalid UTF-8 bytes from a line.

    Spark can only convert invalid bytes to replacement characters. Existing replacement characters
    are preserved by temporarily swapping them for line feeds, which never occur within a line.
    """
    line = as_column(line)
    replacement = F.lit(REPLACEMENT_CHARACTER)
    line_feed = F.lit("\n")
    cleaned = F.replace(
        F.make_valid_utf8(F.replace(line, replacement, line_feed)), replacement
    )
    return F.when(F.is_valid_utf8(line), line).otherwise(
        F.replace(cleaned, line_feed, replacement)
    )


def readable_bytes(size: ColumnOrName) -> Column:
    """Format a byte count as a human-readable size such as ``1.13 KB``, treating null as 0."""
    size = F.coalesce(size, F.lit(0))
    exponent = sum((size >= 1024**i).cast("int") for i in range(1, len(BYTE_UNITS)))
    unit_size = F.pow(F.lit(1024), exponent).cast("long")
    # Use integer arithmetic so that half-up rounding is exact.
    hundredths = F.call_function(
        "div", size.cast("decimal(19,0)") * 200 + unit_size, unit_size * 2
    )
    amount = (
        (hundredths.cast("decimal(19,0)") / 100).cast("decimal(19,2)").cast("string")
    )
    unit = F.get(F.lit(list(BYTE_UNITS)), exponent)
    return F.concat_ws(" ", F.regexp_replace(amount, r"\.00$|0$", ""), unit)
