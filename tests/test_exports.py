import csv
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from natledger.sources.exports import read_export, write_export
from natledger.store import Table
from tests.compare import assert_same_rows
from tests.samples import make_df

MIXED_TYPES = Table(
    "mixed", "text STRING, time TIMESTAMP_NTZ, top ARRAY<STRUCT<value: STRING>>, id INT"
)

# Cover every sequence of up to three tokens that text formats treat specially.
SPECIAL_TOKENS = [*'",\\\n\r\t #\0﻿', "ş", "\\N"]
TEXTS = [
    None,
    *(
        "".join(tokens)
        for length in range(4)
        for tokens in product(SPECIAL_TOKENS, repeat=length)
    ),
]


@pytest.fixture
def rows(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = (
        {
            "text": text,
            "time": timestamp,
            "top": [{"value": text}] if text else None,
            "id": row_id,
        }
        for row_id, text in enumerate(TEXTS)
    )
    return make_df(spark, MIXED_TYPES, records)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trip_preserves_rows(spark, rows, tmp_path, file_format):
    write_export(rows, str(tmp_path / "out"), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path / "out"), rows.schema, file_format), rows
    )


def test_csv_export_is_readable_by_standard_parser(rows, tmp_path):
    write_export(rows, str(tmp_path / "out"))
    actual = {}
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual.update({int(row["id"]): row["text"] for row in csv.DictReader(file)})
    assert actual == {row_id: text or "" for row_id, text in enumerate(TEXTS)}


def test_export_rejects_existing_path_and_unsupported_format(rows, tmp_path):
    with pytest.raises(AnalysisException):
        write_export(rows, str(tmp_path))
    with pytest.raises(ValueError, match="xml"):
        write_export(rows, str(tmp_path / "out"), "xml")
