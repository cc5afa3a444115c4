"""Produce the same token ids as a `tokenizers` tokenizer, several times faster, by caching common words."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders

from tickloom.llm.arrays import factorize, flatten_lists, counts_to_offsets, expand_runs
from tickloom.llm.text import texts_to_bytes, hash_byte_ranges, bytes_to_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level BPE never merges a letter or digit with one of these characters after it.
DELIMITERS = " \n.,;:!?"
IS_DELIMITER = np.isin(np.arange(256), list(DELIMITERS.encode()))
IS_ALPHANUMERIC = np.array([byte < 0x80 and chr(byte).isalnum() for byte in range(256)])
# A space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+$"
# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at U+0100.
IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
BYTE_SYMBOLS = np.where(
    IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~IS_PRINTABLE)
).astype("<u2")

# Per-worker cache capacity in words and in token ids (64 MB each).
MEMORY_WORDS = 1 << 22
MEMORY_IDS = 1 << 24
INPUTS_PER_CALL = 1_024
WORDS_PER_INPUT = 32


class CachingEncoder:
    """A wrapper around a `tokenizers` tokenizer that caches the token ids of previously seen words.

    Texts are split into words only where that cannot change the ids. Tokenizers other than byte-level BPE get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = _is_plain_byte_level_bpe(json.loads(self.tokenizer.to_str()))
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._memory: _TokenCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        self._memory = self._memory or _TokenCache()
        data, text_offsets = texts_to_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        hashes = hash_byte_ranges(data, word_offsets[:-1], word_offsets[1:])
        spans, misses = self._memory.look_up(hashes)
        codes, unique_indices = factorize(hashes[misses])
        unique_misses = misses[unique_indices]
        spans[misses] = self._learn(
            hashes[unique_misses],
            bytes_to_texts(data, word_offsets).take(unique_misses),
        )[codes]
        word_idx, position = expand_runs(spans[:, 1])
        return (
            self._memory.ids[spans[word_idx, 0] + position],
            counts_to_offsets(spans[:, 1])[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_alnum_end = IS_ALPHANUMERIC.take(data)
            # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
            is_alnum_end[1:] |= (
                (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            )
            is_boundary[1:-1] = is_alnum_end[:-1] & IS_DELIMITER.take(data[1:])
            # U+0100 to U+07FF contains no whitespace, so a space after such a character also starts a word.
            is_boundary[2:-1] |= (
                (data[:-2] > 0xC3) & (data[:-2] < 0xE0) & (data[2:] == ord(" "))
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Encode new words, add them to the cache and return their spans."""
        is_plain = (
            pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.cuts_words
        )
        spans = np.empty((len(words), 2), np.int32)
        spans[is_plain] = self._memory.add(
            hashes[is_plain], *self._merge(words.filter(is_plain))
        )
        non_plain_encoded = _encode(self.tokenizer, words.filter(~is_plain).to_pylist())
        spans[~is_plain] = self._memory.add(hashes[~is_plain], *non_plain_encoded)
        return spans

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode plain words with the BPE model alone: they need no pre-tokenization and never merge with each other."""
        data, word_offsets = texts_to_bytes(words)
        symbols = BYTE_SYMBOLS[data].tobytes().decode("utf-16-le")
        inputs = [
            symbols[start:end]
            for start, end in pairwise([*word_offsets[:-1:WORDS_PER_INPUT], len(data)])
        ]
        ids, _ = _encode(Tokenizer(self.tokenizer.model), inputs)
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
        )


class _TokenCache:
    """A direct-mapped cache from a word's hash to its span (start, count) in `ids`. It is cleared when full."""

    def __init__(self) -> None:
        self.hashes = np.zeros(MEMORY_WORDS, np.uint64)
        self.spans = np.zeros((MEMORY_WORDS, 2), np.int32)
        self.ids = np.zeros(MEMORY_IDS, TOKEN_ID_DTYPE)
        self.used = 0

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a span for each hash, and the indices of the cache misses, whose spans are invalid."""
        if self.used >= MEMORY_IDS:
            self.hashes[:], self.used = 0, 0
        slots = self._slots(hashes)
        return self.spans.take(slots, axis=0), np.flatnonzero(
            self.hashes[slots] != hashes
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache words, given their concatenated `ids` and per-word token `counts`, and return their spans."""
        offsets = self.used + counts_to_offsets(counts)
        slots = self._slots(hashes)
        if offsets[-1] > len(self.ids):
            self.ids = np.pad(self.ids, (0, offsets[-1] - len(self.ids)))
        self.ids[self.used : offsets[-1]], self.used = ids, offsets[-1]
        spans = np.column_stack([offsets[:-1], counts])
        self.hashes[slots], self.spans[slots] = hashes, spans
        return spans

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.hashes) - 1)


def _encode(tokenizer: Tokenizer, inputs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all inputs and the token count of each input."""
    batches = (
        inputs[start : start + INPUTS_PER_CALL]
        for start in range(0, len(inputs), INPUTS_PER_CALL)
    )
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return flatten_lists(pa.array(ids, pa.list_(pa.uint32())))


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where no tokenization step crosses the word boundaries `CachingEncoder` uses."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (pre_tokenizer.get("type"), model["type"]) != (
        "ByteLevel",
        "BPE",
    ) or not pre_tokenizer["use_regex"]:
        return False
    unsupported = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += map(
        model.get,
        ["dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"],
    )
    for token in definition["added_tokens"]:
        unsupported += [
            {*DELIMITERS} & {*token["content"]},
            token["lstrip"],
            token["rstrip"],
            token["content"].isalpha(),
        ]
    tokens_before_space = (
        left
        for left, right in model["merges"]
        if ord(right[0]) == BYTE_SYMBOLS[ord(" ")]
    )
    has_all_bytes = all(chr(symbol) in model["vocab"] for symbol in BYTE_SYMBOLS)
    return (
        has_all_bytes
        and not any(unsupported)
        and all(decoders.ByteLevel().decode([s]).isspace() for s in tokens_before_space)
    )
