"""Predefined queries that run the corpus operators on a dataset directory. Each takes `(spark, data_dir)`.

They run on full tables with production settings, and return digests instead of large texts, token ids and payloads.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from tickloom.llm import search, warc
from tickloom.llm.license_rules import RULES
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import MixConfig, cycled_weights, plan_mix
from tickloom.llm.near_duplicates import with_duplicate_classes
from tickloom.llm.packing import pack_pieces
from tickloom.llm.quality import clean_lines, with_text_statistics
from tickloom.llm.sharding import assign_shards
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.text import sanitize_text, split_words
from tickloom.llm.tokens import tokenize_into_chunks
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickloom.sources.dataset import get_table_path
from tickloom.sources.folders import materialize, new_work_dir

MIX_CONFIG = MixConfig(cycled_weights((1, 2, 3)))
NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_STRIDE = 50
NUM_FOLDS = 5
# Basic phrases for three common licenses. These are reported even when a longer match suppresses them.
BASE_PHRASES = ("mit license", "apache license", "general public license")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for documents in the held-out fold, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the dataset's labels, excluding the held-out fold."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 of their ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_chunks(docs, path).withColumn("ids_crc32", crc32("ids"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back each page's record metadata."""
    archive_dir = new_work_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(warc.list_archives(spark, archive_dir)).select(
        try_element_at("headers", lit(warc.PAGE_HEADER.lower()))
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        materialize(records, "warc-index"), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            coalesce(name, f"original.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3, ..."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_plan = plan_mix(read_table(spark, data_dir), MIX_CONFIG)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score, plus the positions and labels of `BASE_PHRASES` matches."""
    base_rule_ids = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first"]).alias("first_word"),
        array_max(base_matches["first"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_matches["label"], "licenses")), ","
        ).alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether deduplication keeps the document."""
    classified = with_duplicate_classes(read_table(spark, data_dir))
    return classified.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `NUM_SHARDS` shards of nearly equal byte size, keeping identical texts in the same shard."""
    docs = read_table(spark, data_dir).withColumn("text_crc32", crc32(sanitize_text()))
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards=NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    digest = sha2(array_join(split_words(col("clean_text")), " "), 256).alias(
        "kept_sha256"
    )
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's placement in 2,048-token sequences, with its partition's sequence count and lower bound."""
    return pack_pieces(tokenize_with_checksums(read_table(spark, data_dir)).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every fiftieth vector."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences, and whether its label was held out of training."""
    docs = read_table(spark, data_dir)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "offending_sentences",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the length, repetition and line-cleaning filters."""
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return clean_lines(with_text_statistics(read_table(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "lost_share",
    )
