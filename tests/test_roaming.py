from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from natledger.operators.graph import connected_components
from natledger.operators.roaming import (
    BLOCK_HOTSPOTS,
    _replicate_to_block_pairs,
    find_similar_hotspots,
)
from tests.samples import values


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = Random(1).sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((1100, leaf) for leaf in star),
        (-2, -1),
        (-1, -2),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "x BIGINT, y BIGINT")
    )
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, (-2, -1))
        for node in nodes
    ]
    assert values(components_df, "node", "component", "size") == sorted(expected)


@pytest.mark.parametrize("overlap", [Fraction(1, 10), Fraction(2, 5)])
def test_prefix_filtering_matches_brute_force_jaccard(spark, monkeypatch, overlap):
    monkeypatch.setattr("natledger.operators.roaming.BLOCK_HOTSPOTS", 4)
    rng = Random(5)
    device_sets = {
        hotspot: {"everywhere"}
        | {f"wide {rng.randrange(6)}" for _ in range(rng.randrange(6))}
        | {
            f"local {hotspot // 6} {rng.randrange(40)}"
            for _ in range(rng.randrange(50))
        }
        for hotspot in range(60)
    }
    expected = {
        (a, b)
        for a, b in combinations(device_sets, 2)
        if len(device_sets[a] & device_sets[b])
        >= overlap * len(device_sets[a] | device_sets[b])
    }
    rows = [
        (hotspot, device)
        for hotspot, devices in device_sets.items()
        for device in devices
    ]
    visits_df = spark.createDataFrame(rows, "hotspot_id BIGINT, src_mac STRING")
    actual = [
        tuple(sorted(pair))
        for pair in find_similar_hotspots(visits_df, overlap).collect()
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_mac_shared_by_thousands_of_hotspots_is_split_into_bounded_block_pairs(spark):
    shared_mac_df = spark.range(3_000).selectExpr(
        "id AS hotspot_id", "'everywhere' AS src_mac"
    )
    # Each hotspot has nine devices seen nowhere else, except the first two, which share the same nine.
    local_macs_df = spark.range(27_000).selectExpr(
        "id DIV 9", "string(if(id < 18, id % 9, id))"
    )
    similar_df = find_similar_hotspots(
        shared_mac_df.union(local_macs_df), Fraction(1, 10)
    )
    assert [sorted(pair) for pair in similar_df.collect()] == [[0, 1]]
    replicated_df = _replicate_to_block_pairs(
        shared_mac_df.withColumn("reach", F.lit(3_000))
    )
    assert (
        max(values(replicated_df.groupBy("block", "other_block").count(), "count"))
        < 2 * BLOCK_HOTSPOTS
    )
