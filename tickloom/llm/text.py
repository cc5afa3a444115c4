"""Word splitting and hashing, as Spark expressions and as operations on Arrow buffers inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    unhex,
)

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_offsets,
    splitmix64,
    expand_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Target size of the slices a task processes at a time. Each text counts as at least `MIN_TEXT_BYTES`.
SLICE_BYTES = 1 << 19
MIN_TEXT_BYTES = 1 << 11

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text or payload, used as a grouping key to avoid shuffling the content."""
    return unhex(sha2(content, 256))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, small enough for a task's temporary arrays to fit in the CPU cache."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), MIN_TEXT_BYTES)
    for start, end in pairwise(
        run_offsets(counts_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    ):
        yield slice(start, end)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as a scalar Arrow UDF. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply, result_type)(sanitize_text())


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `texts_to_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, with words indexed consecutively across the batch.

    `data` holds the concatenated texts, each followed by a newline, and text t starts at `bounds[t]`. Word i is
    `data[starts[i]:ends[i]]`, and text t contains the words from `first[t]` up to `first[t + 1]` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE) -> Self:
        """Split the texts into words: runs of bytes for which the `is_word_byte` lookup table is true."""
        data, bounds = texts_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the position within that text of every sliding window of `width` words."""
        return expand_runs(np.maximum(self.counts - width + 1, 0))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range of `data`, reading 8-byte blocks. Ranges must be non-empty."""
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    lengths = ends - starts
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    range_idx, block_idx = expand_runs((lengths - 1) // 8)
    block_starts = starts[range_idx] + 8 * (block_idx + 1)
    block_hashes = splitmix64(
        blocks[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[range_idx] - block_starts, 8)]
    )
    np.add.at(hashes, range_idx, splitmix64(block_hashes, block_idx))
    return hashes


def hash_word_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the window of `width` words beginning at each index in `starts`."""
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset:].take(starts)
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
    return hashes
