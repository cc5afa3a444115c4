"""Test MinHash signatures against exact weighted Jaccard similarity, and duplicate classes against an all-pairs reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_doc,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_table_rows,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.components import connected_components
from tickloom.llm.darts import WeightedSets, dart_minhash_signatures
from tickloom.llm.groups import workspace
from tickloom.llm.linking import SimilarityLinker
from tickloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)


def reference_shingles(text: str | None) -> dict[tuple, float]:
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_classes(rows: list[dict]) -> list[tuple[int | None, int | None]]:
    rows_with_id = [row for row in rows if row["doc_id"] is not None]
    shingle_sets = [reference_shingles(row["text"]) for row in rows_with_id]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter()
    totals = [sum(shingles.values()) for shingles in shingle_sets]
    for shingle, postings in inverted_index.items():
        for a, b in combinations(postings, 2):
            overlaps[a, b] += min(shingle_sets[a][shingle], shingle_sets[b][shingle])
    classes = {row["doc_id"]: row["doc_id"] for row in rows}
    for (a, b), overlap in overlaps.items():
        low, high = sorted(classes[rows_with_id[i]["doc_id"]] for i in (a, b))
        if low != high and overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return [(row["doc_id"], classes[row["doc_id"]]) for row in rows]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def near_duplicate_texts() -> list[str]:
    """Generate variants above and below the similarity threshold, a chain of overlapping texts, and templated pairs."""
    base = random_text(10, 150)
    long_words = random_text(11, 400).split()
    template = random_text(12, 80)
    variants = [
        base,
        *(apply_random_edits(base, 1 + seed % 6, seed) for seed in range(150)),
    ]
    chain = [" ".join(long_words[start : start + 100]) for start in range(0, 300, 10)]
    templated = [
        f"{template} {random_text(100 + min(seed, 79 - seed), 20)} end{seed}"
        for seed in range(70)
    ]
    return random.Random(0).sample(variants + chain + templated, 251)


@pytest.mark.parametrize("elements", [3, 40, 3_000])
def test_signatures_estimate_weighted_jaccard_similarity(elements):
    rng, errors = np.random.default_rng(elements), []
    for _ in range(60):
        weights = rng.uniform(0.4, 3, (2, elements))
        element_ids = rng.integers(0, 2**63, elements).astype(np.uint64)
        a, b = dart_minhash_signatures(
            WeightedSets(
                np.repeat([0, 1], elements), np.tile(element_ids, 2), weights.ravel()
            ),
            128,
        )
        errors.append(
            np.mean(a == b) - weights.min(axis=0).sum() / weights.max(axis=0).sum()
        )
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < 0.055


def test_signature_is_independent_of_other_rows_in_batch():
    texts = pa.array(["", "one", random_text(1, 3_000), random_text(2, 30)])
    assert SimilarityConfig().sketch(texts) == pa.concat_arrays(
        [SimilarityConfig().sketch(texts[i : i + 1]) for i in range(4)]
    )


def test_dataset_classes_match_all_pairs_reference(spark, data_dir):
    expected = [
        (doc_id, label, doc_id == label)
        for doc_id, label in reference_classes(read_table_rows(data_dir))
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_finds_all_duplicates_with_large_buckets_and_edge_cases(spark):
    boundary_docs = [
        make_doc(50, random_text(20, 54)),
        make_doc(51, random_text(20, 44)),
        make_doc(52, random_text(21, 54)),
        make_doc(53, random_text(21, 43)),
    ]
    rows = (
        edge_case_docs()
        + boundary_docs
        + [make_doc(100 + i, text) for i, text in enumerate(near_duplicate_texts())]
    )
    expected = reference_classes(rows)
    assert {(51, 50), (53, 53), (3, 1), (6, -5), (None, None)} <= set(expected)
    classes_df = with_duplicate_classes(make_docs_df(spark, rows), chunk_members=8)
    assert_same_rows(classes_df.select("doc_id", "class_id"), expected)


def test_chunked_group_components_match_all_pairs_reference(spark):
    rows = [make_doc(*row) for row in enumerate(near_duplicate_texts())]
    config = SimilarityConfig()
    sketches = config.sketch(pa.array(near_duplicate_texts()))
    members = {
        "node": range(len(rows)),
        "elements": sketches.field("elements"),
        "weight": sketches.field("weight"),
    }
    payloads_df = make_docs_df(spark, rows).selectExpr(
        "doc_id AS node", "text AS payload"
    )
    with workspace(spark) as store:
        linker = SimilarityLinker(
            payloads_df, config.shingles, config.threshold, store, chunk_members=8
        )
        edges_df = linker.links(
            spark.createDataFrame(pa.table(members)).selectExpr("*", "0L AS group")
        )
        duplicates_df = connected_components(edges_df, store).where("node <> component")
        assert_same_rows(
            duplicates_df,
            [(node, label) for node, label in reference_classes(rows) if node != label],
        )


def test_deduplication_keeps_smallest_id_per_class_unchanged(spark):
    rows = edge_case_docs()[:-1]
    expected = [
        row
        for row, (doc_id, label) in zip(rows, reference_classes(rows))
        if doc_id == label
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, rows))
    assert Counter(deduplicated_df.collect()) == Counter(
        make_docs_df(spark, expected).collect()
    )
