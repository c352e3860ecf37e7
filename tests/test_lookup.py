from datetime import date

import pytest

from natledger.operators import lookup, statistics, trends
from natledger.operators.lookup import ConnectionPageRequest
from tests.samples import after_noon, make_connections_df, make_hotspots_df, values


def test_each_filter_is_optional_and_bounds_are_inclusive(spark):
    df = make_connections_df(
        spark,
        *({"event_time": after_noon(n), "hotspot_id": 1 + n % 2} for n in range(4))
    )

    def get_filtered_ids(**filters):
        return values(
            lookup.filter_connections(df, make_hotspots_df(spark, "a", "b"), **filters),
            "id",
        )

    assert get_filtered_ids() == [1, 2, 3, 4]
    assert get_filtered_ids(start=after_noon(1), end=after_noon(2)) == [2, 3]
    assert get_filtered_ids(hotspot=2, end=after_noon(2)) == [2]
    assert get_filtered_ids(hotspot="a", limit=1) == [3]
    assert get_filtered_ids(hotspot=0) == []


def test_search_supports_like_wildcards_and_matches_other_characters_literally(spark):
    df = make_connections_df(
        spark, {"protocol": "a\\b"}, {"protocol": "A.B"}, {"protocol": None}
    )
    terms = ["a\\b", "a.b", "a_b", "A%b", "/32", "CAF"]
    matches_df = lookup.search_connections(
        df, make_hotspots_df(spark, "cafe"), terms, limit=2
    )
    assert values(matches_df, "term", "id") == sorted(
        [("a\\b", 1), ("a.b", 2), ("a_b", 1), ("a_b", 2), ("A%b", 1), ("A%b", 2)]
        + [("CAF", 2), ("CAF", 3)]
    )


@pytest.mark.parametrize(
    "today", [date(2020, 1, 1), date(2024, 3, 5), date(2030, 1, 1)]
)
def test_search_extends_lookback_until_each_term_reaches_limit(spark, today):
    ages = {"UDP": [-200, 0, 1, 2, 400], "GRE": [7, 8, 90, 91], "ICMP": [8, 900]}
    events = [(protocol, age) for protocol in ages for age in ages[protocol]]
    df = make_connections_df(
        spark,
        *({"protocol": p, "event_time": after_noon(-86400 * n)} for p, n in events)
    )
    matches_df = lookup.search_connections(
        df, make_hotspots_df(spark, "cafe"), [*ages, "none"], 3, today
    )
    expected_ids = {"GRE": [6, 7, 8], "ICMP": [10, 11], "UDP": [1, 2, 3]}
    assert values(matches_df, "term", "row_no", "id") == [
        (term, *hit) for term, ids in expected_ids.items() for hit in enumerate(ids, 1)
    ]


@pytest.mark.parametrize("terms", ["", [], ["tcp", ""]])
def test_search_rejects_empty_terms(spark, terms):
    with pytest.raises(ValueError, match="term"):
        lookup.search_connections(
            make_connections_df(spark), make_hotspots_df(spark), terms
        )


def test_pagination_returns_each_match_once_across_day_boundaries(spark):
    times = [after_noon(86400 * (n * n // 150)) for n in range(100)]
    df = make_connections_df(spark, *({"event_time": time} for time in times))
    hotspots_df = make_hotspots_df(spark, "cafe")
    requests = {str(page): ConnectionPageRequest(page) for page in range(1, 18)}
    pages_df = lookup.browse_connections(df, hotspots_df, requests, page_size=7)
    assert values(pages_df, "row_no", "id", "request", "total_pages") == [
        (n, 101 - n, str((n + 6) // 7), 15) for n in range(1, 101)
    ]
    with pytest.raises(ValueError, match="start at 1"):
        lookup.browse_connections(df, hotspots_df, {"before": ConnectionPageRequest(0)})


def test_page_request_applies_all_filters(spark):
    non_matching_rows = [{"protocol": "UDP"}, {"src_ip": "10.1.0.8"}, {"hotspot_id": 2}]
    non_matching_rows.append({"event_time": after_noon(5e4)})
    request = ConnectionPageRequest(1, "10.1.0.7", "tcp", date(2024, 3, 5), hotspot=1)
    df = make_connections_df(spark, {}, *non_matching_rows)
    hotspots_df = make_hotspots_df(spark, "cafe", "park")
    assert values(
        lookup.browse_connections(df, hotspots_df, {"it": request}), "id"
    ) == [1]


def test_weeks_start_on_monday(spark):
    df = make_connections_df(
        spark,
        {"event_time": after_noon(-2 * 86400)},
        {"event_time": after_noon(-86400)},
        {},
    )
    assert values(
        trends.usage_trends(df, "weekly"), "week_start", "connection_change"
    ) == [
        (date(2024, 2, 26), None),
        (date(2024, 3, 4), 1),
    ]
    with pytest.raises(ValueError, match="grain"):
        statistics.period_report(df, date.min, date.max, ["hourly"])
