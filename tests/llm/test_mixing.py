"""Test per-source targets, full epochs and quality-weighted sampling."""

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_doc,
    make_docs_df,
    edge_case_docs,
    read_table_rows,
    split_words,
)
from tests.plain import group_by
from tickloom.llm import queries
from tickloom.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix


def reference_targets(rows: list[dict]) -> dict[str | None, float]:
    by_source = group_by(rows, lambda row: row["source"])
    sizes = {
        source: sum(len(split_words(row["text"])) for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped
            if weights[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * scale)
                for source in sources
            }
        capped |= newly_capped


def assert_meets_targets(
    mix_plan: list[dict], rows: list[dict], largest_draw: int = 1
) -> None:
    assert len(mix_plan) == len(rows)
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in mix_plan if row["source"] == source]
        copies = [row["copies"] for row in source_rows]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert max(copies) <= min(3, min(copies) + 1)
        deviation = sum(row["size"] * row["copies"] for row in source_rows) - target
        assert (
            abs(deviation) <= largest_draw * max(row["size"] for row in source_rows) / 2
        )


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    mix_plan = collect_rows(queries.source_mix(spark, data_dir))
    rows = read_table_rows(data_dir)
    assert_meets_targets(mix_plan, rows)
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in rows}
    assert {row["doc_id"]: row["size"] for row in mix_plan} == sizes
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix_plan)


@pytest.mark.usefixtures("many_tasks")
def test_mixing_edge_cases_is_independent_of_row_order(spark):
    rows = edge_case_docs() + [
        make_doc(100 + n, "word " * 2_000, "news") for n in range(100)
    ]
    mix_plan = collect_rows(plan_mix(make_docs_df(spark, rows), queries.MIX_CONFIG))
    assert_meets_targets(mix_plan, rows, largest_draw=2)

    docs = make_docs_df(spark, rows[::-1]).repartition(5)
    mixed_df = mix_sources(docs, queries.MIX_CONFIG)
    assert mixed_df.schema == docs.schema
    assert_same_rows(
        mixed_df.select("doc_id", "text"),
        [row for row in mix_plan for _ in range(row["copies"])],
    )


def test_sampling_is_weighted_by_quality(spark):
    rows = [make_doc(n, "good" if n % 2 else "poor") for n in range(8_000)] + [
        make_doc(-1, "left out", "other")
    ]
    quality = when(col("text") == "good", 1.0).otherwise(0.25)
    mixed_df = mix_sources(
        make_docs_df(spark, rows),
        MixConfig(named_weights({"web": 1}), budget_share=0.1, quality=quality),
    )
    counts = dict(mixed_df.groupBy("text").count().collect())
    assert sum(counts.values()) == counts["good"] + counts["poor"] == 800
    # An exponential sampling key with rate q exceeds the cutoff with probability exp(-q * cutoff).
    assert (1 - counts["poor"] / 4_000) ** 4 == pytest.approx(
        1 - counts["good"] / 4_000, abs=0.04
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(make_docs_df(spark, rows), queries.MIX_CONFIG).isEmpty()
