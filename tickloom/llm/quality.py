"""Line-level quality filtering: rules remove individual lines, and documents that lose too much text are rejected.

Each document is processed independently, so no shuffle is needed.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import (
    coverage_mask,
    factorize,
    make_list_array,
    counts_to_offsets,
    splitmix64,
    make_struct_array,
    segment_sums,
)
from tickloom.llm.groups import with_struct_fields
from tickloom.llm.text import (
    IS_NON_WHITESPACE,
    Words,
    texts_to_bytes,
    map_texts,
    hash_word_windows,
)

MENU_ITEM_PATTERN = r"((\S+\s+){1,4}[|>»›•·]\s+)"
MENU_WORDS = (
    "home|menu|search|about( us)?|contact( us)?|log ?(in|out)|sign ?(in|up|out)|register|my account|cart|sitemap|faq"
    "|(next|previous)( page| post| article)?|back( to top)?|skip to( main)? content|(read|learn|show|load) more"
    r"|share( this)?|print|reply|page \d+( of \d+)?"
)
BOILERPLATE_PHRASES = (
    "all rights reserved|privacy policy|cookie (policy|settings)|(uses?|use of|accept( all)?) cookies"
    "|terms (of use|of service|and conditions)|(enable|requires) javascript|javascript is (disabled|required)"
    "|subscribe to our newsletter|follow us on|click here to|powered by wordpress"
)

# Lines that match any of these RE2 patterns are removed. The first matching rule is reported as the reason.
LINE_RULES = {
    "navigation": rf"^\s*{MENU_ITEM_PATTERN}{{2}}|{MENU_ITEM_PATTERN}{{4}}|(?i:^[^\pL\pN]*({MENU_WORDS})[^\pL\pN]*$)",
    "boilerplate": rf"(?i)lorem ipsum|^\s*(©|copyright (©|\(c\)|\d{{4}}))|^\s*(\S+\s+){{0,12}}({BOILERPLATE_PHRASES})"
    r"\S*(\s+\S+){0,24}\s*$",
    "punctuation_noise": r"([#*$%&|<>!?=~^]{2,}\s+\S*){3}|^[^\pL\pN]*$",
    "no_end_punctuation": r"""[^.!?:;…"'”’»)\]。！？」।؟\s\v][\s\v]*$""",
}
REPEATED_LINE_REASON = "repeated"

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_WORD_CHAR_START = IS_NON_WHITESPACE & (np.arange(256) & 0xC0 != 0x80)

CLEANED_SCHEMA = "struct<clean_text: string, removed_lines: array<struct<line: long, reason: string>>, lost_share: double>"
STATISTICS_SCHEMA = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


def clean_lines(
    docs: DataFrame, max_lost_share: float = 0.5, rules: Mapping[str, str] = LINE_RULES
) -> DataFrame:
    """Add `clean_text`, `removed_lines` (0-based line number and reason), `lost_share` and the `kept` flag.

    A line is removed if it matches one of `rules` or duplicates an earlier line; blank lines are preserved.
    `lost_share` is the fraction of non-whitespace characters removed, and `kept` is true if it is at most
    `max_lost_share`. A null, empty or blank text has a `lost_share` of 1.
    """
    cleaned = with_struct_fields(
        docs, map_texts(partial(_clean_texts, rules=dict(rules)), CLEANED_SCHEMA)
    )
    return cleaned.withColumn("kept", col("lost_share") <= max_lost_share)


def with_text_statistics(docs: DataFrame, repeat_window: int = 3) -> DataFrame:
    """Add document-level text statistics, which are all 0 for a null or empty text.

    The columns are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by an n-gram of
    `repeat_window` words that occurs more than once in the text).
    """
    return with_struct_fields(
        docs,
        map_texts(
            partial(_compute_statistics, repeat_window=repeat_window), STATISTICS_SCHEMA
        ),
    )


class _Lines:
    """The flattened lines of a batch of texts. Text t spans lines `first[t]` to `first[t + 1]`, end exclusive."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        self.content = line_lists.flatten()
        self.first = counts_to_offsets(line_lists.value_lengths().to_numpy())
        self.owner = pc.list_parent_indices(line_lists).to_numpy()
        data, offsets = texts_to_bytes(self.content)
        self.characters = np.diff(
            offsets
            - np.searchsorted(np.flatnonzero(~IS_WORD_CHAR_START.take(data)), offsets)
        )
        line_keys = (
            self.owner * len(self.content)
            + self.content.dictionary_encode().indices.to_numpy()
        )
        self.is_repeat = self.characters > 0
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False


def _clean_texts(texts: pa.Array, rules: dict[str, str]) -> pa.Array:
    lines = _Lines(texts)
    matches = [
        pc.match_substring_regex(lines.content, pattern).to_numpy(zero_copy_only=False)
        for pattern in rules.values()
    ]
    violations = np.array([*matches, lines.is_repeat]) & (lines.characters > 0)
    is_removed = violations.any(axis=0)
    removed_indices = np.flatnonzero(is_removed)
    reasons = pa.array([*rules, REPEATED_LINE_REASON]).take(
        violations[:, removed_indices].argmax(axis=0)
    )
    total_chars = segment_sums(lines.characters, lines.first)
    removed_chars = segment_sums(lines.characters * is_removed, lines.first)
    return make_struct_array(
        clean_text=pc.binary_join(
            make_list_array(
                lines.content.filter(~is_removed),
                counts_to_offsets(~is_removed)[lines.first],
            ),
            "\n",
        ),
        removed_lines=make_list_array(
            make_struct_array(
                line=removed_indices - lines.first[lines.owner[removed_indices]],
                reason=reasons,
            ),
            counts_to_offsets(is_removed)[lines.first],
        ),
        lost_share=np.divide(
            removed_chars,
            total_chars,
            out=np.ones(len(total_chars)),
            where=total_chars > 0,
        ),
    )


def _compute_statistics(texts: pa.Array, repeat_window: int) -> pa.Array:
    words, lines = Words.of(texts), _Lines(texts)
    text_index, position = words.windows(repeat_window)
    starts = words.first[text_index] + position
    ngram_codes, _ = factorize(
        splitmix64(hash_word_windows(words.hashes(), starts, repeat_window), text_index)
    )
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    return make_struct_array(
        n_words=words.counts,
        word_chars=segment_sums(lines.characters, lines.first),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(IS_SYMBOL.take(words.data)), words.bounds)
        ),
        n_dup_lines=segment_sums(lines.is_repeat, lines.first),
        n_repeat_words=segment_sums(
            coverage_mask(
                repeat_starts, repeat_starts + repeat_window, len(words.starts)
            ),
            words.first,
        ),
    )
