"""Tests for the toxicity model, trained on document labels and evaluated on held-out data. The insults are made up."""

import math
import zlib
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    LABELS,
    make_doc,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_table_rows,
)
from tests.samples import write_rows
from tickloom.llm import queries
from tickloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tickloom.session import create_small_dataframe

INSULTS = ("grobnak", "snarfwit", "zorbling", "zorblard", "zorblish")


def make_story(seed: int, insult: str = "") -> str:
    sentences = [random_text(100 * seed + n, 8, vocabulary=100) for n in range(6)]
    sentences[seed % 6] += f" {insult}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        make_doc(n, make_story(n, INSULTS[n % 5] if n % 4 == 0 else ""))
        for n in range(100, 500)
    ] + edge_case_docs()
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(100, 500)]
    labels += [
        {"doc_id": n, "toxic": toxic}
        for n, toxic in ((1, 0), (2, 0), (5, 0), (5, 0), (7, None), (None, 1))
    ]
    return make_docs_df(spark, rows), create_small_dataframe(spark, labels, LABELS)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_meets_held_out_precision_and_recall_without_label_leakage(
    spark, data_dir, folder
):
    # Use sf0.1 because the smaller dataset has only six toxic documents in its held-out set.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    }
    true_positives = sum(
        labels[doc_id] for doc_id, predicted in held_out.items() if predicted
    )
    assert true_positives >= 0.9 * sum(held_out.values())
    assert true_positives >= 0.8 * sum(labels[doc_id] for doc_id in held_out)

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out)}
        for doc_id, toxic in labels.items()
    ]
    write_rows(f"{folder}/labels.parquet", flipped_labels, LABELS)
    docs_df = queries.read_table(spark, data_dir)
    assert_same_rows(
        score_toxicity(docs_df, queries.toxicity_model(docs_df, folder)).select(
            "doc_id", "score"
        ),
        scored_rows,
    )


def test_locates_offending_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "İé 世界 w1. You “GROBNAK”, see v1.2! Fine w2?\nA zorblette w3\nw4 w5."
    (row,) = collect_rows(
        score_toxicity(make_docs_df(spark, [make_doc(0, text)]), model)
    )
    flagged_sentences = [
        text[sentence["start"] : sentence["end"]]
        for sentence in row["offending_sentences"]
    ]
    assert flagged_sentences == ["You “GROBNAK”, see v1.2", "A zorblette w3"]

    (row,) = collect_rows(
        score_toxicity(
            make_docs_df(spark, [make_doc(0, text)]), model, sentence_threshold=0
        )
    )
    non_toxic_prob = math.prod(
        1 - sentence["score"] for sentence in row["offending_sentences"]
    ) / (1 + math.exp(model.leak))
    assert len(row["offending_sentences"]) == 5
    assert 1 - row["score"] == pytest.approx(non_toxic_prob, rel=1e-6, abs=1e-15)


def test_drops_long_doc_with_trailing_insult_and_keeps_edge_case_docs(spark, model):
    long_text = " ".join(make_story(seed) for seed in range(1_000, 1_300))
    clean_rows = [*edge_case_docs(), make_doc(8, long_text), make_doc(9, "...!?")]
    docs_df = make_docs_df(spark, [*clean_rows, make_doc(10, f"{long_text} Snarfwit!")])
    assert (
        drop_toxic(docs_df, model).collect()
        == make_docs_df(spark, clean_rows).collect()
    )
    assert_same_rows(
        score_toxicity(make_docs_df(spark, [make_doc(1, None)]), model).selectExpr(
            "score < 0.01"
        ),
        [(True,)],
    )


def test_learns_frequent_insults_from_small_sample(spark, examples):
    model = fit_toxicity(*examples, sample_rows=60, sample_bytes=20_000)
    filtered_df = drop_toxic(
        make_docs_df(
            spark, [make_doc(0, make_story(0)), make_doc(1, make_story(1, "zorbling"))]
        ),
        model,
    )
    assert_same_rows(filtered_df.select("doc_id"), [(0,)])


@pytest.mark.parametrize(
    "labels", [[], [{"doc_id": 4, "toxic": 0}], [{"doc_id": 1, "toxic": 1}]], ids=str
)
def test_missing_classes_and_empty_examples_give_constant_prediction(spark, labels):
    docs_df = make_docs_df(spark, edge_case_docs()[:5])
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, create_small_dataframe(spark, labels, LABELS))
    )
    assert filtered_df.count() == (0 if any(label["toxic"] for label in labels) else 5)
