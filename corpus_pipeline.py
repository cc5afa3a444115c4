"""Pipeline from raw documents to packed training sequences: toxicity filtering, deduplication, mixing and packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns. Empty input produces empty output; nulls, duplicate rows and ties are handled as
documented by the operators in `tickloom.llm`. The stages lower the Arrow batch size unless the session sets one.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import queries
from tickloom.llm.mixing import mix_sources
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_pieces
from tickloom.llm.substrings import drop_repeated_passages
from tickloom.llm.toxicity import drop_toxic
from tickloom.sources.folders import new_work_dir, write_and_read

# Each task holds several off-heap copies of a batch, in the JVM and in its Python worker. Text batches reach Spark's
# default limit of 64 MB, even though the operators only process half a megabyte at a time.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `ARROW_BATCH_BYTES` unless the session sets a limit. Larger texts are not split."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each class of exact and near duplicates. Texts with no words form one class."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and update `n_chars`. Drop documents that lose every word."""
    configure_arrow_batch_size(spark)
    return drop_repeated_passages(docs, length_column="n_chars")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return mix_sources(docs, queries.MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return one row per chunk of each copy, with token `ids`, `sequence_id` and `offset`."""
    configure_arrow_batch_size(spark)
    return pack_pieces(queries.tokenize_with_checksums(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output as Parquet to the session's shared directory.

    The session's original Arrow batch size is restored afterwards, even if a stage fails.
    """
    work_dir = new_work_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    original_batch_size = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    try:
        for name, stage in STAGES:
            docs = write_and_read(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    finally:
        if original_batch_size is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return docs
