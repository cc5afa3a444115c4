"""Tests for anchor-based substring deduplication, compared with a brute-force lookup of every window."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_doc,
    make_docs_df,
    edge_case_docs,
    random_text,
    run_sql,
    split_words,
)
from tickloom.llm import queries, substrings
from tickloom.llm.queries_sql import SUBSTRING_DEDUP_SQL
from tickloom.llm.substrings import (
    difference_cover,
    drop_repeated_passages,
    remove_repeated_passages,
)


def assert_removes_earlier_windows(
    result: list[dict], rows: list[dict], window: int
) -> None:
    def get_ngrams(row: dict) -> list[tuple]:
        words = [] if row["doc_id"] is None else split_words(row["text"])
        return list(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for row in rows:
        for ngram in get_ngrams(row):
            min_doc_ids[ngram] = min(
                row["doc_id"], min_doc_ids.get(ngram, row["doc_id"])
            )
    input_counts, output_counts = (
        Counter((row["doc_id"], row["text"]) for row in docs) for docs in (rows, result)
    )
    assert output_counts == input_counts
    for row in result:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(row))
            if min_doc_ids[ngram] < row["doc_id"]
        ]
        removed, words = {
            start + offset for start in starts for offset in range(window)
        }, split_words(row["text"])
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            n
            for span in row["removed_spans"]
            for n in range(span["start"], span["end"])
        ] == sorted(removed)
        assert split_words(row["clean_text"]) == [
            word for position, word in enumerate(words) if position not in removed
        ]


def test_difference_cover_is_complete_and_small():
    assert difference_cover(7) == (0, 1, 3)
    for period in range(1, 120):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.usefixtures("many_tasks")
def test_substring_dedup_matches_sql_and_reuses_exchange(spark, data_dir):
    result = queries.substring_dedup(spark, data_dir)
    assert_same_rows(result, run_sql(SUBSTRING_DEDUP_SQL, data_dir, "documents"))
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_finds_window_length_match_at_every_offset_pair(spark):
    rows = edge_case_docs()
    for case in range(2 * 49):
        passage = random_text(1_000 + case, 13 if case < 49 else 12)
        rows += [
            make_doc(100 + 2 * case + n, f"p{n} " * offset + passage)
            for n, offset in enumerate(divmod(case % 49, 7))
        ]
    result = collect_rows(remove_repeated_passages(make_docs_df(spark, rows)))
    assert_removes_earlier_windows(result, rows, 13)
    assert (
        sum(row["n_removed"] for row in result if 100 <= (row["doc_id"] or 0) < 1_000)
        == 49 * 13
    )
    assert (
        {row["marks"] for row in result}
        == {row["odd.name"] for row in result}
        == {"extra"}
    )


@pytest.mark.parametrize(("window", "period"), [(6, None), (6, 6), (1, None), (50, 31)])
def test_matches_reference_with_small_buffers_many_buckets_and_frequent_passage(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(substrings, "BUFFER_OCCURRENCES", 50)
    monkeypatch.setattr(substrings, "BUCKET_OCCURRENCES", 1_000)
    rows = [
        make_doc(
            n * 37 % 300,
            f"{random_text(n, n % 40, vocabulary=2)} {random_text(0, 55) * (n % 3)}",
        )
        for n in range(300)
    ]
    result = remove_repeated_passages(make_docs_df(spark, rows), window, period)
    assert_removes_earlier_windows(collect_rows(result), rows, window)


def test_drop_repeated_passages_preserves_whitespace_and_schema_and_drops_emptied_docs(
    spark,
):
    passage = random_text(0, 20)
    tabbed = random_text(0, 20).replace(" ", "\t")
    rows = [
        make_doc(1, passage),
        make_doc(2, f"Before é.\n{passage}\n\nAfter."),
        make_doc(3, tabbed),
        make_doc(4, None),
    ]
    docs_df = make_docs_df(spark, rows)
    deduped_df = drop_repeated_passages(docs_df, length_column="n_chars")
    assert (
        sorted(deduped_df.collect())
        == make_docs_df(
            spark, [rows[0], make_doc(2, "Before é.\n\n\nAfter."), rows[3]]
        ).collect()
    )
    assert deduped_df.dtypes == docs_df.dtypes
