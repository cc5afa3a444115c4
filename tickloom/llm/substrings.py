"""Removing passages that an earlier document already has, found through difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. Wherever two
texts match, both reach a cover position within one period of the match's start. So short anchors are hashed at
cover positions only, 3 in 7 by default. Anchors that several documents share are then extended to both sides,
into the windows that contain them, and only those windows are compared.

Neither step forms pairs: occurrences with equal hashes only need the smallest and largest `doc_id` among them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.stats import has_multiple_values
from tickloom.llm.arrays import (
    make_binary_array,
    coverage_mask,
    flatten_lists,
    make_list_array,
    counts_to_offsets,
    run_offsets,
    make_struct_array,
    segment_sums,
)
from tickloom.llm.text import (
    Words,
    iter_text_slices,
    bytes_to_texts,
    sanitize_text,
    hash_word_windows,
)
from tickloom.schemas import BINARY, INT, LONG, STRING, schema
from tickloom.session import get_shuffle_partitions

# A task sorts this many occurrences before it sends them, and receives about this many per bucket.
BUFFER_OCCURRENCES = 1 << 20
BUCKET_OCCURRENCES = 1 << 20
BYTES_PER_WORD = 5
# Up to this period the smallest cover is searched for.
SEARCHED_PERIOD = 21

PACKED_OCCURRENCES_SCHEMA = schema(
    bucket=INT,
    fingerprint=BINARY,
    doc_id=BINARY,
    version=BINARY,
    position=BINARY,
    is_settled=BINARY,
)
MATCHES_SCHEMA = schema(doc_id=LONG, version=INT, position=INT)
RESULT_SCHEMA = schema(
    clean_text=STRING,
    n_words=LONG,
    n_removed=LONG,
    removed_spans=ArrayType(schema(start=LONG, end=LONG)),
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Residues whose differences give every residue modulo `period`: the fewest possible, or about 2√period."""
    if period > SEARCHED_PERIOD:
        root = math.isqrt(period - 1) + 1
        return tuple(
            sorted({*range(root), *(step * root % period for step in range(root + 1))})
        )
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Add `clean_text`, `n_words`, `n_removed` and `removed_spans` (half-open ranges of words, from 0).

    A word goes if it lies in a run of `window` words that a document with a smaller `doc_id` also has, judged on
    the input. White space plays no part in matching, and stays as it is around removed spans. Repeats within one
    `doc_id` stay, so repeated rows get the same result. A row without `doc_id` neither loses nor takes words.

    Anchors have `window - period + 1` words. A longer `period` hashes fewer of them, but more match by chance;
    the result is the same. Windows count as equal if their bucket and a 64-bit hash agree, which is wrong for
    about one in 10^13, whatever the size of the corpus.
    """
    others = docs.drop(*RESULT_SCHEMA.names)
    return _remove_duplicate_spans(others, window, period).select(
        *_restore_columns(others, col("text")), *RESULT_SCHEMA.names
    )


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """`docs` with the clean texts of `remove_repeated_passages`, without the documents that lose every word.

    Untouched texts stay as they are, null ones included. For the others, `length_column` gets the new number
    of characters, if `docs` has that column.
    """
    removed = col("n_removed")
    clean_text = col("clean_text")
    rest = _remove_duplicate_spans(docs, window, period).where(
        (removed == 0) | (removed < col("n_words"))
    )
    if length_column in docs.columns:
        length = when(removed > 0, F.length(clean_text)).otherwise(
            col("others")[length_column]
        )
        rest = rest.withColumn("others", col("others").withField(length_column, length))
    return rest.select(*_restore_columns(docs, clean_text))


def _remove_duplicate_spans(
    docs: DataFrame, window: int, period: int | None
) -> DataFrame:
    """The `RESULT` of each row, beside its `text`, whether that `is_null`, and its `others` columns."""
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    version = F.hash("text")
    per_id = docs.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("bytes"),
        has_multiple_values(version).alias("reused"),
    )
    text_bytes, has_reused_ids = per_id.agg(F.sum("bytes"), F.max("reused")).first()
    texts = docs.select(
        col("doc_id").cast("long"),
        # A constant costs next to nothing in a compressed shuffle.
        (version if has_reused_ids else lit(0)).alias("version"),
        sanitize_text().alias("text"),
        isnull("text").alias("is_null"),
        struct("*").dropFields("text").alias("others"),
    )
    cover = difference_cover(period)
    anchor_count = (text_bytes or 1) / BYTES_PER_WORD * len(cover) / period
    buckets = max(
        math.ceil(anchor_count / BUCKET_OCCURRENCES),
        get_shuffle_partitions(docs.sparkSession),
    )
    search = _DuplicateSearch(window, period, cover, buckets)

    anchors = (
        texts.select("doc_id", "version", "text")
        .dropna()
        .mapInArrow(search.anchors, PACKED_OCCURRENCES_SCHEMA)
    )
    # Both joins pass all columns to Python, so that they read one and the same shuffle of the texts.
    windows = _with_match_positions(texts, anchors, _is_shared).mapInArrow(
        search.extensions, PACKED_OCCURRENCES_SCHEMA
    )
    layout = schema(texts.select("text", "is_null", "others").schema, RESULT_SCHEMA)
    return _with_match_positions(texts, windows, _is_in_later_doc).mapInArrow(
        search.cut, layout
    )


def _restore_columns(docs: DataFrame, text: Column) -> list[Column]:
    text = when(~col("is_null"), text)
    return [
        (text if name == "text" else col("others")[name]).alias(name)
        for name in docs.columns
    ]


class _Occurrences(NamedTuple):
    """Hashed runs of words. `version` tells apart texts that share a `doc_id`."""

    bucket: np.ndarray
    fingerprint: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    position: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three passes over the texts."""

    window: int
    period: int
    cover: tuple[int, ...]
    buckets: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the anchors. A false match only costs an extension, so 32 bits beside the bucket are enough."""
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)

        def find(docs: pa.RecordBatch) -> _Occurrences:
            words = Words.of(docs["text"])
            owner, position = words.windows(width)
            chosen = (
                in_cover[position % self.period] & (words.counts >= self.window)[owner]
            )
            owner, position = owner[chosen], position[chosen]
            hashes = hash_word_windows(
                words.hashes(), words.first[owner] + position, width
            )
            return self._occurrences(
                docs, owner, position, hashes >> np.uint64(32), hashes.astype(np.uint32)
            )

        return self._parcels(map(find, _slice_batches(batches)))

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash every window that contains a shared anchor."""

        def extend(docs: pa.RecordBatch) -> _Occurrences:
            words = Words.of(docs["text"])
            anchors = _get_matched_word_indices(docs, words)
            owner, position = words.windows(self.window)
            starts = words.first[owner] + position
            chosen = coverage_mask(
                np.maximum(anchors - self.period + 1, 0), anchors + 1, len(words.starts)
            )[starts]
            word_hashes = words.hashes()
            route, fingerprint = (
                hash_word_windows(word_hashes, starts[chosen], self.window, seed)
                for seed in (1, 2)
            )
            return self._occurrences(
                docs, owner[chosen], position[chosen], route, fingerprint
            )

        return self._parcels(
            map(
                extend,
                _slice_batches(
                    batch.filter(batch["marks"].is_valid()) for batch in batches
                ),
            )
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the marked windows into spans and take them out of the texts."""
        for docs in _slice_batches(batches):
            words = Words.of(docs["text"])
            marked = _get_matched_word_indices(docs, words)
            is_removed = coverage_mask(marked, marked + self.window, len(words.starts))
            owner = np.repeat(np.arange(len(docs)), words.counts)
            edges = run_offsets(is_removed, owner)
            starts, ends = (
                side[is_removed[edges[:-1]]] for side in (edges[:-1], edges[1:])
            )
            stays = ~coverage_mask(
                words.starts[starts], words.ends[ends - 1], len(words.data)
            )
            stays[words.bounds[1:] - 1] = False
            origin = words.first[owner[starts]]
            results = [
                bytes_to_texts(
                    words.data[stays], counts_to_offsets(stays)[words.bounds]
                ),
                words.counts,
                segment_sums(is_removed, words.first),
                make_list_array(
                    make_struct_array(start=starts - origin, end=ends - origin),
                    np.searchsorted(starts, words.first),
                ),
            ]
            kept = docs.select(["text", "is_null", "others"])
            yield pa.record_batch(
                [*kept.columns, *results], [*kept.column_names, *RESULT_SCHEMA.names]
            )

    def _occurrences(
        self,
        docs: pa.RecordBatch,
        owner: np.ndarray,
        position: np.ndarray,
        route: np.ndarray,
        fingerprint: np.ndarray,
    ) -> _Occurrences:
        bucket = (route % np.uint64(self.buckets)).astype(np.int32)
        doc_id, version = (
            docs[name].to_numpy()[owner] for name in ("doc_id", "version")
        )
        return _Occurrences(
            bucket, fingerprint, doc_id, version, position.astype(np.int32)
        )

    def _parcels(self, parts: Iterable[_Occurrences]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for part in parts:
            buffer.append(part)
            size += len(part.bucket)
            if size >= BUFFER_OCCURRENCES:
                yield self._pack(_Occurrences.joined(buffer))
                buffer, size = [], 0
        if size:
            yield self._pack(_Occurrences.joined(buffer))

    def _pack(self, found: _Occurrences) -> pa.RecordBatch:
        """One row of packed columns per bucket.

        An occurrence between the first and the last document of its hash in this buffer is both shared and later.
        It is settled here and may pass through any bucket, so even a passage that every document has crowds none.
        """
        first, last = _get_doc_id_range(found.doc_id, found.fingerprint, found.bucket)
        is_settled = (first < found.doc_id) & (found.doc_id < last)
        detour = (found.doc_id % self.buckets + found.bucket) % self.buckets
        bucket = np.where(is_settled, detour, found.bucket).astype(np.int32)
        order = pc.sort_indices(bucket).to_numpy()
        edges = run_offsets(bucket[order])
        packed = [
            make_binary_array(column[order], edges)
            for column in (*found[1:], is_settled)
        ]
        return pa.record_batch(
            [bucket[order[edges[:-1]]], *packed], PACKED_OCCURRENCES_SCHEMA.names
        )


def _is_shared(doc_id: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (doc_id > first) | (doc_id < last)


def _is_in_later_doc(
    doc_id: np.ndarray, first: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return doc_id > first


def _with_match_positions(
    texts: DataFrame, parcels: DataFrame, rule: Callable[..., np.ndarray]
) -> DataFrame:
    """Add `marks`: the positions of a text's occurrences that meet `rule`, or null if there are none."""

    def mark(bucket: pa.Table) -> pa.Table:
        packed = {
            name: b"".join(bucket[name].to_pylist())
            for name in PACKED_OCCURRENCES_SCHEMA.names[1:]
        }
        doc_id = np.frombuffer(packed["doc_id"], np.int64)
        is_marked = np.frombuffer(packed["is_settled"], bool).copy()
        fingerprint = np.frombuffer(
            packed["fingerprint"], f"u{len(packed['fingerprint']) // len(doc_id)}"
        )
        is_open = ~is_marked
        is_marked[is_open] = rule(
            doc_id[is_open], *_get_doc_id_range(doc_id[is_open], fingerprint[is_open])
        )
        version, position = (
            np.frombuffer(packed[name], np.int32) for name in ("version", "position")
        )
        return pa.table(
            [doc_id[is_marked], version[is_marked], position[is_marked]],
            MATCHES_SCHEMA.names,
        )

    dealt = parcels.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    )
    marks = (
        dealt.groupBy("bucket")
        .applyInArrow(mark, MATCHES_SCHEMA)
        .groupBy("doc_id", "version")
    )
    return texts.join(
        marks.agg(collect_list("position").alias("marks")),
        ["doc_id", "version"],
        "left",
    )


def _get_doc_id_range(
    doc_id: np.ndarray, fingerprint: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """For each occurrence, the smallest and largest `doc_id` in its run of equal keys, by sorted fingerprint."""
    order = np.argsort(fingerprint)
    edges = run_offsets(*(key[order] for key in (fingerprint, *keys)))
    extremes = np.empty((2, len(order)), np.int64)
    ordered = doc_id[order]
    for extreme, choose in zip(extremes, (np.minimum, np.maximum)):
        extreme[order] = np.repeat(choose.reduceat(ordered, edges[:-1]), np.diff(edges))
    return extremes


def _get_matched_word_indices(docs: pa.RecordBatch, words: Words) -> np.ndarray:
    positions, counts = flatten_lists(docs["marks"])
    return np.repeat(words.first[:-1], counts) + positions


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    )
