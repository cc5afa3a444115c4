"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import make_binary_array, counts_to_offsets, expand_runs
from tickloom.llm.encoder import CachingEncoder
from tickloom.llm.text import iter_text_slices, sanitize_text
from tickloom.schemas import BINARY, INT, LONG, schema

CHUNKS_SCHEMA = schema(doc_id=LONG, piece=INT, start=LONG, length=LONG, ids=BINARY)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return one `CHUNKS_SCHEMA` row per chunk.

    Only documents longer than `max_tokens` are split; the first chunk holds the remainder and the others are full.
    `start` is the chunk's token offset in the document, and `ids` holds little-endian uint32 values.
    A null or empty text produces only `end_id`. Each row is chunked independently, regardless of `doc_id`, and
    other columns are dropped. The tokenizer is broadcast, so executors do not need access to its file.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = tokenizer_bc.value["encoder"].encode(
                    batch["text"][text_slice]
                )
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][text_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_partition, CHUNKS_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    num_full_chunks, remainder = np.divmod(token_counts - 1, max_tokens)
    doc_idx, chunk_idx = expand_runs(num_full_chunks + 1)
    end = remainder[doc_idx] + 1 + chunk_idx * max_tokens
    start = np.maximum(end - max_tokens, 0)
    packed_ids = make_binary_array(ids, counts_to_offsets(end - start))
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            chunk_idx.astype(np.int32),
            start,
            end - start,
            packed_ids,
        ],
        CHUNKS_SCHEMA.names,
    )
