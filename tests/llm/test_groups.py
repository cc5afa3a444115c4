"""Test the shared utilities: word hashing, skew-resistant group operations and connected components."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tests.compare import assert_same_rows
from tests.llm.samples import make_doc, make_docs_df, split_words
from tickloom.llm import groups
from tickloom.llm.components import connected_components, local_connected_components
from tickloom.llm.text import Words


@given(st.lists(st.text("ab\x00é \n ", max_size=40), min_size=2, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [split_words(text) for text in texts[1:]]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_hot_key_rows_get_full_group_aggregate(spark):
    df = spark.range(300).select("id", least("id", lit(2)).alias("key"))
    totals_df = groups.with_group_aggregates(df, "key", "id", total=(F.sum, "id"))
    assert_same_rows(
        totals_df,
        [(min(n, 2), n, n if n < 2 else sum(range(2, 300))) for n in range(300)],
    )


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_span_blocks_and_support_null_keys(spark):
    df = spark.range(200).select("id", when(col("id") % 2 == 0, "even").alias("key"))
    with groups.workspace(spark) as store:
        totals_df = groups.with_running_total(
            df, "before", col("id"), ["key"], ["id"], store
        )
        assert len(totals_df.inputFiles()) > 1
        assert_same_rows(
            totals_df.select("id", "before"),
            [(n, sum(range(n % 2, n, 2))) for n in range(200)],
        )


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", limit)
    docs = make_docs_df(
        spark, [make_doc(1, "a"), make_doc(2, "b"), make_doc(None, "c")]
    )
    ids = spark.range(2).toDF("doc_id")
    assert_same_rows(
        groups.filter_by_ids(docs, ids, keep=False).select("text"), [("b",), ("c",)]
    )


def test_contraction_finds_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((leaf, 150) for leaf in range(100, 200)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = (
        [(n, 0) for n in chain]
        + [(n, 100) for n in range(100, 200)]
        + [(301, 301), (302, 301)]
    )
    labels = local_connected_components(303, *np.array(edges).T)
    assert [(node, labels[node]) for node, _ in expected] == expected
    with groups.workspace(spark) as store:
        edges_df = spark.createDataFrame(edges, "node long, other long")
        assert_same_rows(connected_components(edges_df, store, task_links=25), expected)
