"""End-to-end tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS,
    LABELS,
    make_docs_df,
    edge_case_docs,
    read_table_rows,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_classes
from tests.llm.test_packing import validate_and_count_sequences, reference_pieces
from tests.samples import write_rows


def stage_outputs(spark, data_dir: str) -> list:
    file_uri, *_ = corpus_pipeline.run(spark, data_dir).inputFiles()
    return [
        pq.read_table(Path(urlparse(file_uri).path).parents[1] / name)
        for name, _ in corpus_pipeline.STAGES
    ]


def source_word_counts(rows: list[dict], source: str) -> list[int]:
    return [len(split_words(row["text"])) for row in rows if row["source"] == source]


def assert_packs_every_copy(packed: list[dict], mixed: list[dict]) -> None:
    actual = Counter(
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for row in packed
    )
    assert actual == Counter(chunk for row in mixed for chunk in reference_pieces(row))
    validate_and_count_sequences(packed, 2_048)


def test_each_stage_output_matches_reference(spark, data_dir):
    tables = stage_outputs(spark, data_dir)
    assert [table.column_names for table in tables[:-1]] == [DOCUMENTS.names] * 4
    non_toxic, near_deduped, substring_deduped, mixed, packed = (
        table.to_pylist() for table in tables
    )

    non_toxic_ids = {row["doc_id"] for row in non_toxic}
    is_correct = [
        (row["doc_id"] in non_toxic_ids) != row["toxic"]
        for row in read_table_rows(data_dir, "labels")
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
    assert sorted(row["doc_id"] for row in near_deduped) == sorted(
        {label for _, label in reference_classes(non_toxic)}
    )

    seen, expected = set(), {}
    for row in sorted(near_deduped, key=lambda row: row["doc_id"]):
        words = split_words(row["text"])
        ngrams = list(zip(*(words[offset:] for offset in range(13))))
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(13)
        }
        expected[row["doc_id"]] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    assert {row["doc_id"]: split_words(row["text"]) for row in substring_deduped} == {
        doc_id: words for doc_id, words in expected.items() if words
    }
    assert all(row["n_chars"] == len(row["text"]) for row in substring_deduped)

    assert {row["text"] for row in mixed} <= {row["text"] for row in substring_deduped}
    for source, target in reference_targets(substring_deduped).items():
        sampled_sizes, input_sizes = (
            source_word_counts(rows, source) for rows in (mixed, substring_deduped)
        )
        assert abs(sum(sampled_sizes) - target) <= max(input_sizes) / 2
    assert_packs_every_copy(packed, mixed)


@pytest.mark.parametrize("rows", [[], edge_case_docs()], ids=["empty", "odd"])
def test_all_stages_handle_edge_cases_and_extra_columns(spark, folder, rows):
    docs = make_docs_df(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    write_rows(
        f"{folder}/labels.parquet",
        [{"doc_id": row["doc_id"], "toxic": 0} for row in rows],
        LABELS,
    )
    *tables, packed = stage_outputs(spark, folder)
    assert [table.column_names for table in tables] == [docs.columns] * 4
    assert len(tables[0]) == len(rows)
    assert Counter(tables[2]["doc_id"].to_pylist()) == Counter(
        [-5, 1, 5, 5, None, 7, 2**40] if rows else []
    )
    assert_packs_every_copy(packed.to_pylist(), tables[-1].to_pylist())


@pytest.mark.parametrize("own_size", [None, "4096"])
def test_run_respects_and_restores_session_batch_size(
    spark, data_dir, monkeypatch, request, own_size
):
    def failing_model(*_):
        raise RuntimeError(f"batches of {spark.conf.get(conf_key)} bytes")

    conf_key = corpus_pipeline.ARROW_BATCH_BYTES_KEY
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    if own_size:
        spark.conf.set(conf_key, own_size)
    monkeypatch.setattr(corpus_pipeline.queries, "toxicity_model", failing_model)
    with pytest.raises(
        RuntimeError,
        match=f"batches of {own_size or corpus_pipeline.ARROW_BATCH_BYTES} bytes",
    ):
        corpus_pipeline.run(spark, data_dir)
    assert spark.conf.get(conf_key, None) == own_size
