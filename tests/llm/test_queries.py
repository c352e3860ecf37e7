"""Tests for the corpus jobs, run against the sample tables."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from natledger.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.test_quality import reference_statistics
from tests.llm.test_secret_scan import reference_regex_scan
from tests.llm.test_substring_dedup import brute_force as repeats_by_brute_force


def read_rows_by_id(data_dir: str, table_name: str) -> dict[int, dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table.to_pylist()))


@pytest.mark.parametrize(
    "name",
    ["line_dedup", "ngram_jaccard_join", "embedding_neighbours", "lexical_search"],
)
def test_job_matches_reference_sql(result_of, small_tables, name):
    result_df = result_of(vars(queries), name, small_tables)
    assert_matches_sql(result_df, small_tables, getattr(queries_sql, name.upper()))


def test_language_id_accuracy_on_held_out_documents(spark, sample_tables):
    docs, predictions = read_rows_by_id(
        sample_tables, "documents"
    ), queries.language_id(spark, sample_tables)
    predictions = predictions.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(docs) and sum(is_correct) >= 0.97 * len(is_correct)


def test_html_extraction_returns_exact_article_text(spark, sample_tables):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        key: extract_article(page["html"])
        for key, page in read_rows_by_id(sample_tables, "pages").items()
    }
    actual = queries.html_extraction(spark, sample_tables).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_secret_digests_match_regex_reference_and_clean_texts_have_no_spans(
    spark, sample_tables
):
    docs = read_rows_by_id(sample_tables, "documents")
    for row in queries.secret_scan(spark, sample_tables).collect():
        text = docs.pop(row.doc_id)["text"]
        serialised_spans = ",".join(
            "%s:%d:%d" % span for span in reference_regex_scan(text)
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            map(serialised_spans.count, ("assign", "access", "hex"))
        )
        assert bool(row.spans) == bool(serialised_spans)
    assert not docs


def test_quality_predictions_match_unseen_labels(spark, sample_tables):
    docs = read_rows_by_id(sample_tables, "documents")
    labels = read_rows_by_id(sample_tables, "labels")
    actual = queries.quality_rules(spark, sample_tables).collect()
    assert all(
        list(row[1:6]) == reference_statistics(docs[row.doc_id]["text"])
        for row in actual
    )
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in eval_rows
    ) >= 0.97 * len(eval_rows)


def test_source_mixing_matches_domain_weights(spark, sample_tables):
    mix_pdf = queries.source_mixing(spark, sample_tables).toPandas()
    token_shares = mix_pdf.rate * mix_pdf.n_tokens / (mix_pdf.rate @ mix_pdf.n_tokens)
    domain_shares = {
        domain: token_shares @ mix_pdf[f"p_{domain}"]
        for domain in queries.DOMAIN_WEIGHTS
    }
    assert domain_shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.002)
    clean_tokens = mix_pdf.n_tokens * mix_pdf.p_clean
    assert (
        mix_pdf.rate.max() <= 1
        and mix_pdf.rate @ clean_tokens >= 0.85 * clean_tokens.sum()
    )


def test_substring_dedup_digests_match_brute_force(spark, sample_tables):
    docs = sorted(
        (doc_id, doc["text"])
        for doc_id, doc in read_rows_by_id(sample_tables, "documents").items()
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, repeats_by_brute_force(docs, 100)
        )
    ]
    actual = sorted(map(tuple, queries.substring_dedup(spark, sample_tables).collect()))
    assert actual == [(*counts, digest.hexdigest()) for *counts, digest in expected]
    assert 50 < sum(row[2] > 0 for row in actual) < len(actual) / 2


def test_tokenisation_round_trips_every_document(spark, small_tables):
    actual = queries.sentence_pieces(spark, small_tables).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        read_rows_by_id(small_tables, "documents")
    )
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 0 for row in actual)
