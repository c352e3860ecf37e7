import math

import numpy as np
import pytest

from natledger.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_colliding_columns


def vectors(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def test_full_recall_despite_int8_quantization_collisions(spark, monkeypatch):
    monkeypatch.setattr("natledger.llm.neighbours.TILE_ROWS", 16)
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(600, 24))
    embeddings[:150] = embeddings[0] + rng.normal(size=(150, 24)) * 1e-3
    embeddings[400:] = embeddings[400]
    corpus_df = vectors(spark, list(enumerate(embeddings.tolist())))
    actual = sorted(
        find_nearest_neighbours(
            corpus_df.filter("vec_id % 7 = 0"), corpus_df, 5, 60
        ).collect()
    )

    unit_vectors, expected = (
        embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True),
        [],
    )
    for query_id in range(0, 600, 7):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0],
    ]
    rows = [(1, [1e300, 0.0]), *[(2, [3e-300, 4e-300])] * 2, (None, [1.0, 0.0])]
    corpus_df = vectors(spark, rows + list(enumerate(invalid_embeddings, 3)))
    actual = sorted(find_nearest_neighbours(corpus_df, corpus_df).collect())
    assert [row[:3] for row in actual] == [(1, 1, 2), (1, 2, 2), (2, 1, 1)]
    assert [row.score for row in actual] == pytest.approx([0.6] * 3)
    empty_df = vectors(spark, [])
    assert find_nearest_neighbours(corpus_df, empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
