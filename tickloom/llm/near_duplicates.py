"""Near-duplicate detection using LSH banding of DartMinHash signatures, with exact verification on shingles.

1. Exact duplicates are mapped to the document with the smallest id.
2. Texts that share an LSH band and have sufficiently similar signatures form candidate clusters.
3. Only the texts in those clusters are loaded and compared exactly.
4. Duplicate classes are the connected components of the verified pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, coalesce, col, explode, lit, xxhash64

from tickloom.llm.arrays import flatten_lists, make_list_array, make_struct_array
from tickloom.llm.components import connected_components
from tickloom.llm.darts import (
    WeightedSets,
    log_tf_weights,
    incremental_log_tf_weights,
    dart_minhash_signatures,
    shingle_counts,
)
from tickloom.llm.groups import (
    join_results,
    filter_by_ids,
    with_group_aggregates,
    workspace,
)
from tickloom.llm.linking import CHUNK_MEMBERS, SimilarityLinker
from tickloom.llm.text import content_digest, map_texts, sanitize_text
from tickloom.sources.folders import materialize

SKETCH_SCHEMA = "struct<elements: long, weight: double, signature: array<int>>"
# Number of standard deviations by which the signature match rate may fall below the similarity threshold.
MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingles' weighted Jaccard similarity is at least `threshold`.

    Shingles are n-grams of `shingle_words` lowercased words, weighted by 1 + ln(count in the text). With the default
    bands, the false negative rate is 1 in 20,000 for a pair at the threshold, and 1 in 10^9 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    @property
    def signature_size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_size

    @property
    def signature_threshold(self) -> float:
        """The minimum Jaccard similarity of two signatures, as sets of darts, for their texts to be compared."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / self.signature_size)
        min_match_rate = max(0.0, self.threshold - MARGIN * std_dev)
        return min_match_rate / (2 - min_match_rate)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the shingle count, total shingle weight and signature of each text."""
        counts = shingle_counts(texts, self.shingle_words)
        sets = log_tf_weights(counts)
        size = self.signature_size
        return make_struct_array(
            elements=np.bincount(counts.owner, counts.weight).astype(np.int64),
            weight=np.bincount(sets.owner, sets.weight),
            signature=make_list_array(
                dart_minhash_signatures(sets, size).ravel(),
                np.arange(len(texts) + 1) * size,
            ),
        )

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Build the weighted shingle sets used for exact verification."""
        return incremental_log_tf_weights(shingle_counts(texts, self.shingle_words))


def with_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_members: int = CHUNK_MEMBERS,
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` among transitively similar texts. Unique documents get their own id.

    A text shorter than a shingle only matches texts with the same words. All texts with no words, including nulls,
    form one class. Rows that share a `doc_id` share a class. A row with a null `doc_id` gets a null class and is
    never matched. `chunk_members` controls the amount of work per task and does not affect the result.
    """
    duplicates = _find_duplicates(docs, config, chunk_members).withColumnRenamed(
        "doc_id", "key"
    )
    joined = join_results(docs, col("doc_id").cast("long"), duplicates)
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each class of `with_duplicate_classes`, and rows with a null id."""
    return filter_by_ids(
        docs, _find_duplicates(docs, config, CHUNK_MEMBERS), keep=False
    )


def _find_duplicates(
    docs: DataFrame, config: SimilarityConfig, chunk_members: int
) -> DataFrame:
    """Return the `doc_id` and `class_id` of every document that does not have the smallest id in its class."""
    texts = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    sketched = texts.select(
        col("doc_id").alias("node"),
        content_digest(sanitize_text()).alias("digest"),
        map_texts(config.sketch, SKETCH_SCHEMA).alias("sketch"),
    )
    with workspace(docs.sparkSession) as checkpoint:
        sketches = checkpoint(sketched.select("node", "digest", "sketch.*"))
        exact_matches = checkpoint(
            with_group_aggregates(
                sketches.select("node", "digest"),
                "digest",
                "node",
                other=(F.min, "node"),
            )
        )
        canonical = exact_matches.where(col("node") == col("other")).select(
            "node", "digest"
        )
        bands = sketches.select("node", "digest", _band_hashes(config).alias("bands"))
        canonical_bands = bands.join(
            canonical, canonical.columns, "left_semi"
        ).dropDuplicates(canonical.columns)
        candidates = checkpoint(_candidate_groups(canonical_bands, config))
        candidate_sketches = checkpoint(
            filter_by_ids(
                sketches, candidates, keep=True, column="node"
            ).dropDuplicates(canonical.columns)
        )

        signatures = candidate_sketches.select(
            "node", col("signature").alias("payload")
        )
        signature_linker = SimilarityLinker(
            signatures,
            _signatures_to_sets,
            config.signature_threshold,
            checkpoint,
            chunk_members,
        )
        clusters = connected_components(signature_linker.links(candidates), checkpoint)

        candidate_texts = filter_by_ids(
            texts, clusters.withColumnRenamed("node", "doc_id"), keep=True
        )
        payloads = checkpoint(
            candidate_texts.select(
                col("doc_id").alias("node"), sanitize_text().alias("payload")
            ).distinct()
        )
        shingle_linker = SimilarityLinker(
            payloads, config.shingles, config.threshold, checkpoint, chunk_members
        )
        members = clusters.withColumnRenamed("component", "group").join(
            candidate_sketches.drop("signature"), "node"
        )
        classes = connected_components(
            shingle_linker.links(members).union(exact_matches.select("node", "other")),
            checkpoint,
        )
        return materialize(
            classes.where(col("node") != col("component")).toDF("doc_id", "class_id"),
            "duplicates",
        )


def _band_hashes(config: SimilarityConfig) -> Column:
    starts = range(1, config.signature_size + 1, config.band_size)
    return array(
        *(
            xxhash64(lit(start), F.slice("signature", start, config.band_size))
            for start in starts
        )
    )


def _candidate_groups(bands: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket with multiple members, merging identical buckets into one group."""
    buckets = bands.select("node", explode("bands").alias("bucket"))
    bucket_stats = with_group_aggregates(
        buckets,
        "bucket",
        "node",
        size=(F.sum, lit(1)),
        group=(bit_xor, xxhash64("node")),
    )
    signature_size = lit(config.signature_size)
    groups = bucket_stats.where(col("size") > 1).select("group", "node").distinct()
    return groups.withColumns(
        {"elements": signature_size, "weight": signature_size.cast("double")}
    )


def _signatures_to_sets(signatures: pa.Array) -> WeightedSets:
    hashes, sizes = flatten_lists(signatures)
    return WeightedSets(
        np.repeat(np.arange(len(sizes)), sizes), hashes, np.ones(len(hashes))
    )
