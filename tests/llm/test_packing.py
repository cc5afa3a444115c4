"""Test token chunks against the reference tokenizer, and packed sequences against their bounds."""

import math
import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import make_docs_df, edge_case_docs, random_text, read_table_rows
from tests.plain import group_by
from tickloom.llm import queries
from tickloom.llm.encoder import CachingEncoder
from tickloom.llm.packing import assemble_sequences, pack_pieces
from tickloom.llm.tokens import CHUNKS_SCHEMA, tokenize_into_chunks
from tickloom.session import create_small_dataframe

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
PLAIN = Tokenizer.from_file(str(TOKENIZER))
ENCODER = CachingEncoder(TOKENIZER.read_text(encoding="utf-8"))
FRAGMENTS = [
    *" \n\t\r\x00\x1f\x85\xa0 　aé×я7.,?'世🙂",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_pieces(row: dict, max_length: int = 2_048) -> list[tuple]:
    ids = PLAIN.encode(row["text"] or "", add_special_tokens=False).ids + [0]
    spans = pairwise(
        [0, *range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)]
    )
    return [
        (
            row["doc_id"],
            i,
            start,
            end - start,
            np.array(ids[start:end], "<u4").tobytes(),
        )
        for i, (start, end) in enumerate(spans)
    ]


def validate_and_count_sequences(packed_rows: list[dict], max_length: int) -> int:
    """Check that sequences have no gaps and match each partition's reported count and lower bound, then count them."""
    sequences = group_by(
        sorted(packed_rows, key=lambda row: row["offset"]),
        lambda row: row["sequence_id"],
    )
    for chunks in sequences.values():
        *starts, end = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == starts
        assert end <= max_length
    for chunks in group_by(packed_rows, lambda row: row["partition"]).values():
        ((reported_count, lower_bound),) = {
            (chunk["sequences"], chunk["lower_bound"]) for chunk in chunks
        }
        assert (
            lower_bound
            <= reported_count
            == len({chunk["sequence_id"] for chunk in chunks})
        )
    return len(sequences)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [
        encoding.ids for encoding in PLAIN.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_undersized_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr("tickloom.llm.encoder.MEMORY_WORDS", 8)
    monkeypatch.setattr("tickloom.llm.encoder.MEMORY_IDS", 100)
    encoder = CachingEncoder(TOKENIZER.with_name(name).read_text(encoding="utf-8"))
    assert encoder.cuts_words == (name == queries.TOKENIZER_FILE)
    for text in (random_text(seed % 7, 30, vocabulary=5) for seed in range(30)):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_dataset_chunks_match_reference_and_pack_near_optimally(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir).toArrow()
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for row in read_table_rows(data_dir)
        for chunk in reference_pieces(row)
    ]
    assert_same_rows(packed.select(range(5)), expected)
    assert validate_and_count_sequences(packed.to_pylist(), 2_048) <= 1.005 * math.ceil(
        sum(chunk[3] for chunk in expected) / 2_048
    )


def test_assembled_sequences_preserve_all_edge_case_chunks(spark):
    packed_df = pack_pieces(
        tokenize_into_chunks(
            make_docs_df(spark, edge_case_docs()), str(TOKENIZER), 128
        ),
        128,
    )
    actual = []
    for row in collect_rows(assemble_sequences(packed_df)):
        spans = pairwise([*row["offsets"], row["length"]])
        actual += [
            (doc_id, row["ids"][4 * start : 4 * end])
            for doc_id, (start, end) in zip(row["doc_ids"], spans)
        ]
    expected = [
        (chunk[0], chunk[-1])
        for row in edge_case_docs()
        for chunk in reference_pieces(row, 128)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_exchanges_reduce_sequence_count_and_skip_optimal_partitions(spark):
    rng = random.Random(0)
    rows = [
        {"doc_id": n, "piece": 0, "length": rng.randint(20, 45)} for n in range(1_500)
    ]
    chunks_df = create_small_dataframe(spark, rows, CHUNKS_SCHEMA).selectExpr(
        "*", "'extra' AS key", "'extra' AS rank", "'extra' AS offset"
    )
    before, after = (
        collect_rows(pack_pieces(chunks_df, 100, 22, exchanges).orderBy("doc_id"))
        for exchanges in (0, 3)
    )
    assert validate_and_count_sequences(after, 100) < validate_and_count_sequences(
        before, 100
    )
    assert all(
        new == old
        for old, new in zip(before, after)
        if old["sequences"] == old["lower_bound"]
    )
    assert [(row["doc_id"], row["key"], row["rank"]) for row in after] == [
        (n, "extra", "extra") for n in range(1_500)
    ]


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces have no length between 1 and 10"):
        pack_pieces(
            create_small_dataframe(
                spark, [{"length": 11}, {"length": None}, {"length": 10}], CHUNKS_SCHEMA
            ),
            10,
        )
