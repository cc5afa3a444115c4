"""Test text statistics against a plain Python reference, and line filters on synthetic web pages."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_doc,
    make_docs_df,
    edge_case_docs,
    read_table_rows,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.quality import clean_lines, with_text_statistics

COUNTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
PAGE = [
    ("Home | About us | Contact.", "navigation"),
    ("« Back to top!", "navigation"),
    ("The river rose for three days, and the town moved uphill.\r", None),
    ("", None),
    ("And then she asked: “Is a > b or b > c in this long sentence?”", None),
    ("This site uses cookies to improve your experience.", "boilerplate"),
    ("© 2024 Example Press.", "boilerplate"),
    ("BUY!! NOW!! CHEAP!! YES!!", "punctuation_noise"),
    ("-----", "punctuation_noise"),
    ("Latest headlines", "no_end_punctuation"),
    ("The river rose for three days, and the town moved uphill.\r", "repeated"),
    ("", None),
    ("川が三日間増水した。", None),
]


def plain_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_dataset_statistics_match_reference_and_filter_matches_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = [
        (*row, row[1] < 50 or 2 * row[5] > row[1])
        for row in map(plain_counts, read_table_rows(data_dir))
    ]
    assert_same_rows(result.select([*COUNTS, "base_failed"]), expected)
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    eval_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == quality_labels[row["doc_id"]] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_doc(1, None)],
        [*edge_case_docs(), make_doc(8, "a a a a\n\n \n \na a a a\n<b>")],
    ],
    ids=len,
)
def test_statistics_and_cleaning_handle_edge_cases(spark, rows):
    result = clean_lines(with_text_statistics(make_docs_df(spark, rows)))
    assert_same_rows(
        result.select(*COUNTS, "kept", "key"),
        [(*plain_counts(row), False, "extra") for row in rows],
    )


def test_removes_failing_lines_and_records_reasons(spark):
    (row,) = collect_rows(
        clean_lines(
            make_docs_df(spark, [make_doc(0, "\n".join(line for line, _ in PAGE))])
        )
    )
    assert row["removed_lines"] == [
        {"line": i, "reason": reason} for i, (_, reason) in enumerate(PAGE) if reason
    ]
    assert row["clean_text"] == "\n".join(line for line, reason in PAGE if not reason)


def test_removed_fraction_threshold_is_inclusive(spark):
    cleaned_df = clean_lines(
        make_docs_df(spark, [make_doc(0, "äb c.\nwxyz"), make_doc(1, "ab.\nvwxyz")])
    )
    assert_same_rows(
        cleaned_df.select("clean_text", "lost_share", "kept"),
        [("äb c.", 0.5, True), ("ab.", 0.625, False)],
    )
