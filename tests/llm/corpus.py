"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ta ru ne so ki".split(),
    "bb": "sch üt berg ach ung pf ei zw".split(),
    "cc": "да не то ры ша мо ль ви".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n\n"]
# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "spare",
    "Spare_",
    "doc_order",
    "doc_hash",
    "row",
    "line",
    "set_id",
    "label",
    "a.b",
]


def prose(seed, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(random_words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words deleted or replaced by one or two new words."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + 1] = [
            f"w{rng.randrange(300)}" for _ in range(rng.randrange(3))
        ]
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows and add ``COLLIDING_COLUMNS``."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return with_colliding_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def collect_and_check(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows, asserting that ``COLLIDING_COLUMNS`` are present and unchanged."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = table.to_pylist()
    names = table.column_names
    assert set(COLLIDING_COLUMNS) <= set(names) and len(
        set(map(str.lower, names))
    ) == len(names)
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow", plan)
