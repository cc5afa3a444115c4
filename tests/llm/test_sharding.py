"""Tests for shard assignment, compared with sequential bin packing of all groups."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_doc,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_table_rows,
)
from tests.llm.test_bins import reference_best_fit
from tests.plain import group_by
from tests.samples import snapshot_data_files
from tickloom.llm import queries
from tickloom.llm.sharding import assign_shards, find_min_capacity, write_shards


def group_by_shard(rows: list[dict]) -> list[list[dict]]:
    shards = group_by(rows, lambda row: row["shard"])
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [shards[shard_id] for shard_id in range(len(shards))]


def test_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_table_rows(data_dir)
    }
    result = queries.balanced_shards(spark, data_dir).toArrow()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    shard_sizes = [
        sum(row["size"] for row in shard)
        for shard in group_by_shard(result.to_pylist())
    ]
    assert len(shard_sizes) == 24
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
    assert len(
        {(texts[row["doc_id"]], row["shard"]) for row in result.to_pylist()}
    ) == len(set(texts.values()))


@pytest.mark.usefixtures("many_tasks")
def test_fixed_capacity_matches_best_fit_and_writes_files_sorted_by_slot(spark, folder):
    def group_sizes(rows: list[dict]) -> list[int]:
        text_counts = Counter((row["text"] or "").encode() for row in rows)
        return sorted(
            ((len(text) + 8) * count for text, count in text_counts.items()),
            reverse=True,
        )

    rows = edge_case_docs() + [
        make_doc(100 + n, random_text(n % 250, n % 50)) for n in range(300)
    ]
    rows += [make_doc(1_000 + n, f"{n:04d}") for n in range(2_500)]
    sharded_df = assign_shards(make_docs_df(spark, rows), capacity=4_000)
    assert list(
        map(group_sizes, group_by_shard(collect_rows(sharded_df)))
    ) == reference_best_fit(group_sizes(rows), 4_000)

    write_shards(sharded_df.select("doc_id", "shard", "slot"), f"{folder}/shards")
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in snapshot_data_files(folder)
    ]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_oversized_group_gets_own_shard_and_other_shards_stay_balanced(spark):
    rows = [
        make_doc(n, random_text(n, 10), None if n < 200 else f"site{n // 2}")
        for n in range(500)
    ]
    oversized_shard, *other_shards = group_by_shard(
        collect_rows(
            assign_shards(make_docs_df(spark, rows), shards=5, group=col("source"))
        )
    )
    shard_sizes = [sum(row["size"] for row in shard) for shard in other_shards]
    assert [row["source"] for row in oversized_shard] == [None] * 200
    assert len(shard_sizes) == 4
    assert max(shard_sizes) < 1.1 * min(shard_sizes)


def test_handles_few_or_no_groups_and_rejects_conflicting_options(spark):
    assert find_min_capacity([(10, 3)], shards=24) == 1
    assert assign_shards(make_docs_df(spark, []), shards=24).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_docs_df(spark, []), capacity=10, shards=2)


@pytest.mark.usefixtures("many_tasks")
def test_distinct_rows_are_shuffled_only_for_assignment_join(spark):
    sharded_df = assign_shards(
        make_docs_df(spark, [make_doc(n, random_text(n % 5, 10)) for n in range(20)]),
        shards=3,
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_duplicate_rows_across_partitions_get_consecutive_slots(spark):
    docs_df = make_docs_df(
        spark,
        [
            make_doc(0, "the same") if n % 3 else make_doc(n + 1, random_text(n, 10))
            for n in range(600)
        ],
    )
    sharded_rows = collect_rows(assign_shards(docs_df.repartition(4), shards=2))
    slots = sorted(row["slot"] for row in sharded_rows if row["doc_id"] == 0)
    assert sum(map(len, group_by_shard(sharded_rows))) == 600
    assert slots == list(range(slots[0], slots[0] + 400))
    assert (
        {row["copies"] for row in sharded_rows}
        == {row["odd.name"] for row in sharded_rows}
        == {"extra"}
    )
