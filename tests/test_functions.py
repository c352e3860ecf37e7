from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from natledger.functions import network
from natledger.functions.text import drop_invalid_utf8, readable_bytes
from natledger.functions.times import timestamp_lit, subtract_months, format_timestamp

CASES = [
    (
        readable_bytes,
        {
            None: "0 B",
            0: "0 B",
            100: "100 B",
            1023: "1023 B",
            1024: "1 KB",
            1152: "1.13 KB",
        }
        | {1536: "1.5 KB", 2**20 - 1: "1024 KB", 2**40: "1 TB", 2**62: "4096 PB"},
    ),
    (
        network.ipv4_number,
        {
            "0.0.1.002": 258,
            "255.255.255.255": 2**32 - 1,
            "1.2.3": None,
            "1.2.3.256": None,
        }
        | {"1.2.3.4\n": None, "0001.2.3.4": None, "::1": None},
    ),
    (
        network.block_prefix,
        {"10.1.2.3/16": 2561, "9.9.9.9/0": 0, "0.0.0.7/32": 7, "1.0.0.0/33": None}
        | {" 1.0.0.0/8": None, "1.0.0.0/008": None, "1.0.0.0": None},
    ),
    (
        network.standard_mac,
        {
            "0A-1b:2C-3d:4E-5f": "0a:1b:2c:3d:4e:5f",
            "00-00:00-00:00-00": None,
            "unknown": None,
        },
    ),
    (
        network.protocol_flags,
        {"tcp (syn)": "SYN", "X ()": "", "UDP": None, "a)b(c": None},
    ),
    (network.valid_port, {0: 0, 65535: 65535, 65536: None, -1: None}),
]


@pytest.mark.parametrize(
    ("function", "cases"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function(spark, function, cases):
    input_df = spark.createDataFrame([(value,) for value in cases], ["value"])
    assert dict(input_df.select("value", function("value")).collect()) == cases


def test_drop_invalid_utf8_preserves_valid_characters(spark):
    # Synthetic input with deliberately invalid UTF-8 bytes.
    malformed_text = F.lit(b"\xffa\xc3" + "ş�".encode() + b"\xe2\x82").cast("string")
    assert spark.range(1).select(drop_invalid_utf8(malformed_text)).first()[0] == "aş�"


def test_format_timestamp_preserves_time_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    assert (
        spark.range(1).select(format_timestamp(timestamp_lit(dst_gap_time))).first()[0]
        == "2024-03-10 02:30:00"
    )


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert subtract_months(date(2024, 2, 29), 24) == date(2022, 2, 28)
