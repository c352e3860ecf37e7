"""Compare catalog jobs with their DuckDB reference queries on sample, edge-case and empty tables."""

import json

import pytest

from natledger.plans import (
    analytics_sql,
    catalog,
    compliance_sql,
    estimates,
    lines_sql,
    loading,
    loading_sql,
    lookups_sql,
    reports_sql,
    upkeep_sql,
)
from tests.compare import assert_matches_sql, to_row_multiset, run_sql

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (lines_sql, loading_sql, reports_sql, lookups_sql)
    + (compliance_sql, upkeep_sql, analytics_sql)
    for name in catalog.JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(result_of, tables, empty_tables, name):
    result = result_of(catalog.JOBS, name, tables)
    assert_matches_sql(result, tables, REFERENCE_QUERIES[name])
    assert len(result) or tables == empty_tables


def test_only_approximate_or_partially_specified_jobs_lack_reference_query():
    approximate_jobs = {
        name
        for name, job in catalog.JOBS.items()
        if job.__module__ == estimates.__name__
    }
    partially_specified_jobs = {"merge_users", "recent_connection_cache"}
    assert (
        catalog.JOBS.keys() - REFERENCE_QUERIES.keys()
        == approximate_jobs | partially_specified_jobs
    )


def test_merge_users_preserves_existing_ids_and_assigns_unique_new_ids(spark, tables):
    merged_users = loading.merge_users(spark, tables).toArrow()
    assert_matches_sql(merged_users.drop("id"), tables, loading_sql.MERGED_USERS)
    key_columns = ["id", "mac_address", "hotspot_name"]
    existing_users = run_sql(tables, f"FROM {lookups_sql.NAMED_USERS}").select(
        key_columns
    )
    assert to_row_multiset(existing_users) <= to_row_multiset(
        merged_users.select(key_columns)
    )
    assert len(merged_users["id"].unique()) == len(merged_users)


def test_cache_stores_latest_record_as_json(spark, tables):
    cache = loading.recent_connection_cache(spark, tables).toArrow()
    assert_matches_sql(cache.drop("record"), tables, loading_sql.CACHE_ENTRIES)
    for entry in cache.to_pylist():
        record = json.loads(entry["record"])
        assert (record["id"], record["dst_ip"]) == (
            entry["connection_id"],
            entry["dst_ip"],
        )
