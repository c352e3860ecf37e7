"""Tests for log line parsing. The malformed lines are synthetic."""

import time
from datetime import datetime
from random import Random

import pytest

from natledger.operators.parsing import (
    LENIENT,
    PARSED_FIELDS,
    STRICT,
    LineFormat,
    infer_line_timestamps,
    validate_lines,
    parse_lines,
    preview_lines,
)
from natledger.plans import lines_sql
from natledger.sources.tables import read_table
from natledger.store.tables import LOG_FILES, LOG_LINES
from tests.compare import assert_matches_sql
from tests.samples import (
    NOW,
    make_df,
    make_log_line,
    log_lines,
    mac,
    values,
    write_table,
)

# Each case is (line, expected strict verdict, expected lenient verdict).
PARSE_CASES = [
    (f" \t{make_log_line()} \r", "accepted", "accepted"),
    (make_log_line(time="mAr 05 09:15:02"), "accepted", "accepted"),
    (make_log_line(time="Feb 29 23:59:59"), "accepted", "accepted"),
    (make_log_line(out="wan1", size="60 and more"), "accepted", "accepted"),
    (
        make_log_line(device="unknown", endpoints="0.0.0.0255:70000->1.2.3.4:0,"),
        "accepted",
        "accepted",
    ),
    (make_log_line(out="wan 1,"), "no_match", "accepted"),
    (make_log_line(protocol="TCP (SYN)"), "no_match", "accepted"),
    (make_log_line(endpoints="1.1.1.1:1->2.2.2.2:2"), "no_match", "accepted"),
    (make_log_line().replace("srcnat", "forward"), "no_match", "no_match"),
    ("<134>" + make_log_line(), "no_match", "no_match"),
    (make_log_line(protocol="TCP (ACK,FIN),"), "no_match", "no_match"),
    (make_log_line(size="٦٠"), "no_match", "no_match"),
    (" ", "no_match", "no_match"),
    (
        make_log_line(time="Feb 30 09:15:02", endpoints="x,"),
        "bad_timestamp",
        "bad_timestamp",
    ),
    (make_log_line(time="Mar 5 24:00:00"), "bad_timestamp", "bad_timestamp"),
    (make_log_line(time="Mar 5 09:15:60"), "bad_timestamp", "bad_timestamp"),
    (make_log_line(endpoints="10.1.0.7->203.0.113.9,"), "no_endpoints", "no_endpoints"),
    (
        make_log_line(endpoints="1.1.1.1:1->2.2.2.256:2,", size=2**31),
        "bad_ip",
        "bad_ip",
    ),
    (
        make_log_line(endpoints="1000.1.1.1:1->2.2.2.2:2 3.3.3.3:3->4.4.4.4:4,"),
        "bad_ip",
        "bad_ip",
    ),
    (make_log_line(size=2**31, host="h" * 256), "int_overflow", "int_overflow"),
    (make_log_line(protocol="TCP (SYN ACK),"), "too_long", "too_long"),
    (make_log_line(host="ş" * 255), "accepted", "accepted"),
    (" \t\x0b\f\r", "blank", "blank"),
]


def test_parses_line_into_fields(spark):
    parsed_df = parse_lines(
        log_lines(spark, f"  {make_log_line()}\r"), LineFormat(STRICT, 2024)
    )
    assert values(parsed_df, *PARSED_FIELDS, "raw_line") == [
        (
            datetime(2024, 3, 5, 9, 15, 2),
            "cafe",
            "guest0",
            "wan1",
            "new",
            mac(1),
            "TCP (SYN)",
        )
        + ("10.1.0.7", 50000, "203.0.113.9", 443, 60, make_log_line())
    ]


@pytest.mark.parametrize(("dialect", "column"), [(STRICT, 1), (LENIENT, 2)])
def test_validation_reports_first_failing_check(spark, dialect, column):
    lines_df = log_lines(spark, *(case[0] for case in PARSE_CASES))
    validated_df = validate_lines(lines_df, LineFormat(dialect, 2024))
    expected = [(line_no, case[column]) for line_no, case in enumerate(PARSE_CASES, 1)]
    assert values(validated_df, "line_no", "verdict") == expected


@pytest.mark.parametrize("dialect", [STRICT, LENIENT])
def test_optimized_regexes_match_reference_sql_on_fuzzed_lines(
    spark, tmp_path, dialect
):
    rng = Random(7)
    noise_tokens = [
        " ",
        " ",
        "\t",
        " " * 7,
        ",",
        ", ",
        "x",
        " len 3",
        "1.1.1.1:1->2.2.2.2:2",
    ]

    def fuzz(*parts: str) -> str:
        sampled_parts = (part for part in parts if rng.random() < 0.93)
        return "".join(
            part + rng.choice(noise_tokens) * (rng.random() < 0.25)
            for part in sampled_parts
        )

    texts = (
        f"Mar 5 09:15:02 h srcnat: in:i out:{fuzz('o', ',', ' ')}"
        "connection-state:s src-mac m proto"
        + fuzz(" ", "UDP", ",", " ", "3.3.3.3:3->4.4.4.4:4", ",", " ", "len", " ", "5")
        for _ in range(20_000)
    )
    rows = [
        {"source_file": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    write_table(tmp_path / "log_lines.parquet", LOG_LINES, rows)
    validated_df = validate_lines(
        read_table(spark, tmp_path, LOG_LINES), LineFormat(dialect, 2024)
    )

    verdicts_sql = f"SELECT line_no, verdict FROM {lines_sql.judged(dialect)}"
    assert_matches_sql(
        validated_df.select("line_no", "verdict"), tmp_path, verdicts_sql
    )
    accepted = (
        validated_df.filter("verdict = 'accepted'")
        .select("line_no", *PARSED_FIELDS)
        .toArrow()
    )
    fields_sql = (
        f"SELECT line_no, {lines_sql.FIELDS} FROM {lines_sql.accepted(dialect)}"
    )
    assert_matches_sql(accepted, tmp_path, fields_sql)
    assert 1000 < len(accepted) < 19_000


@pytest.mark.parametrize("dialect", [STRICT, LENIENT])
def test_long_space_and_digit_runs_do_not_cause_catastrophic_backtracking(
    spark, dialect
):
    spaces = " " * 50_000
    prefix = make_log_line().partition("proto")[0]
    texts = [
        f"{prefix}proto{spaces}x",
        f"{prefix}proto a{spaces}b{spaces},{spaces}c",
        make_log_line(out=f"o{spaces}x,x"),
    ]
    texts.append(make_log_line(endpoints="1" * 50_000 + ","))
    start_time = time.monotonic()
    assert parse_lines(log_lines(spark, *texts), LineFormat(dialect, 2024)).count() == 0
    assert time.monotonic() - start_time < 30


def test_rejects_unknown_dialect():
    with pytest.raises(ValueError, match="dialect"):
        LineFormat("loose")


def test_invalid_lines_count_toward_preview_limit(spark):
    lines_df = log_lines(
        spark, "", "junk", make_log_line(size=2**31), make_log_line(), make_log_line()
    )
    preview_df = preview_lines(lines_df, LineFormat(STRICT, 2024), first=4)
    assert values(preview_df, "line_no", "packet_size", "would_store") == [
        (3, None, False),
        (4, 60, True),
    ]


@pytest.mark.parametrize(
    ("logged", "mtime", "zone", "expected"),
    [
        (
            "Dec 31 23:00:00",
            datetime(2024, 1, 2),
            "+03:00",
            (2023, datetime(2023, 12, 31, 20)),
        ),
        (
            "Jan  1 02:00:00",
            datetime(2023, 12, 31),
            "+03:00",
            (2024, datetime(2023, 12, 31, 23)),
        ),
        ("Mar  2 00:00:00", datetime(2024, 3, 1), "UTC", (2024, datetime(2024, 3, 2))),
        (
            "Mar  2 00:00:01",
            datetime(2024, 3, 1),
            "UTC",
            (2023, datetime(2023, 3, 2, 0, 0, 1)),
        ),
        (
            "Feb 29 12:00:00",
            datetime(2024, 1, 1),
            "UTC",
            (2020, datetime(2020, 2, 29, 12)),
        ),
        (
            "Feb 29 12:00:00",
            datetime(2103, 6, 1),
            "UTC",
            (2096, datetime(2096, 2, 29, 12)),
        ),
        (
            "Jul  1 12:00:00",
            datetime(2024, 1, 1),
            "Europe/Oslo",
            (2023, datetime(2023, 7, 1, 10)),
        ),
    ],
)
def test_infers_latest_year_consistent_with_file_mtime(
    spark, logged, mtime, zone, expected
):
    files_df = make_df(spark, LOG_FILES, [{"file_path": "f", "mtime": mtime}])
    result_df = infer_line_timestamps(
        log_lines(spark, f"{logged} anything", logged, file="f"), files_df, zone, NOW
    )
    assert values(result_df, "log_year", "event_time") == [expected]
