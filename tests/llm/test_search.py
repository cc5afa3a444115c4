"""Test pruned top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import ArrayType

from tests.compare import assert_same_rows
from tests.llm.samples import run_sql
from tickloom.llm import queries
from tickloom.llm.queries_sql import NEAREST_NEIGHBOURS_SQL
from tickloom.llm.search import BlockIndex, quantize, order_by_similarity, top_k
from tickloom.schemas import FLOAT, LONG, STRING, schema
from tickloom.session import create_small_dataframe

EMBEDDINGS = schema(
    vec_id=LONG, embedding=ArrayType(FLOAT), impacts=STRING, score=STRING
)


def make_quantized_vectors(spark, rows: list[tuple]):
    return quantize(
        create_small_dataframe(
            spark, [dict(zip(EMBEDDINGS.names, row)) for row in rows], EMBEDDINGS
        )
    )


def test_nearest_neighbours_match_reference_sql(spark, data_dir):
    expected = run_sql(NEAREST_NEIGHBOURS_SQL, data_dir, "embeddings")
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)


def test_top_k_handles_ties_and_edge_case_vectors_across_tiles(spark):
    rng = random.Random(0)
    valid_vectors = {
        n: [rng.choice([-0.5, -0.001, 0.0, 0.25]) for _ in range(3)]
        for n in range(-20, 130)
    }
    valid_vectors |= {200: [], 201: [0.5] * 5, 202: [0.0] * 3}
    invalid_rows = [
        (300, None),
        (301, [None, 1.0]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [9.0] * 3),
    ]
    vectors_df = make_quantized_vectors(
        spark, [*valid_vectors.items(), *invalid_rows, (0, valid_vectors[0])]
    )
    impacts = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = []
    for query_id, weights in impacts.items():
        ranked = sorted(
            (-sum(map(int.__mul__, weights, other)), vec_id)
            for vec_id, other in impacts.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        top_k(vectors_df, vectors_df, block_size=4, tile_rows=40), expected
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = make_quantized_vectors(spark, [(0, [1.0]), (1, [-1.0])])
    empty_df = make_quantized_vectors(spark, [])
    assert_same_rows(top_k(pair_df, pair_df), [(0, 1, 1, -65_536), (1, 1, 0, -65_536)])
    assert top_k(pair_df, empty_df).isEmpty()
    assert top_k(empty_df, pair_df).isEmpty()


def test_raises_on_int64_score_overflow(spark):
    overflow_df = make_quantized_vectors(spark, [(0, [1e9]), (1, [1e9])])
    with pytest.raises(PythonException, match="smaller scale"):
        top_k(overflow_df, overflow_df).collect()


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    impacts = np.repeat(rng.integers(-50, 50, (64, 16)), 32, axis=0) + rng.integers(
        -3, 4, (2_048, 16)
    )
    query_ids = np.arange(0, 2_048, 50)
    ids, _, blocks_scored = BlockIndex.of(np.arange(2_048), impacts, 16).search(
        query_ids, impacts[query_ids], 5
    )
    scores = impacts[query_ids] @ impacts.T
    scores[np.arange(len(query_ids)), query_ids] = -(2**40)
    np.testing.assert_array_equal(ids, np.argsort(-scores, kind="stable")[:, :5])
    assert blocks_scored < 0.1 * len(query_ids) * 128


def test_reordering_enables_pruning_when_vectors_are_not_clustered_by_id():
    rng = np.random.default_rng(0)
    impacts = rng.integers(-50, 50, (32, 32))[
        rng.integers(0, 32, 4_096)
    ] + rng.integers(-3, 4, (4_096, 32))
    query_ids = np.arange(0, 4_096, 50)
    by_id, by_similarity = (
        BlockIndex.of(order, impacts[order], 16).search(
            query_ids, impacts[query_ids], 5
        )
        for order in (np.arange(4_096), order_by_similarity(impacts, 16))
    )
    np.testing.assert_array_equal(by_similarity[:2], by_id[:2])
    assert by_id[2] > 0.9 * len(query_ids) * 256
    assert by_similarity[2] < 0.1 * len(query_ids) * 256


@pytest.mark.parametrize("count", [0, 1, 2, 3, 1_000])
def test_reordering_preserves_all_identical_vectors(count):
    assert order_by_similarity(np.ones((count, 3), np.int64), 1).tolist() == list(
        range(count)
    )
