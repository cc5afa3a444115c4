"""Mix sources to target weights: full epochs first, then a quality-weighted sample without replacement.

Sampling uses the Efraimidis-Spirakis algorithm: each document gets an exponentially distributed key divided by
its quality, and each source's documents are selected in key order until its budget is exhausted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.groups import (
    Materializer,
    join_results,
    row_key,
    salted_join,
    temp_column_name,
    with_running_total,
    workspace,
)
from tickloom.llm.text import sanitize_text, split_words
from tickloom.sources.folders import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFn = Callable[[DataFrame, Materializer], DataFrame]

NOISE_PATTERN = r"[#*$%&|<>]+|[!?]{2,}"
MIN_QUALITY = 0.01


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that looks up weights by source name; the key None matches the null source."""

    def assign_weights(sources: DataFrame, _: Materializer) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": float(default)})

    return assign_weights


def cycled_weights(cycle: Sequence[float]) -> WeightFn:
    """Return a function that assigns the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame, store: Materializer) -> DataFrame:
        ranked = with_running_total(
            sources, "rank", lit(1), [], [asc_nulls_last("source")], store
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("rank") % len(cycle)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget_share` of the total size across sources by the weights from `weigh`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed. `size` defaults
    to the word count, and `quality` to the fraction of words without symbol noise. A quality that is null, NaN or
    below `MIN_QUALITY` is treated as `MIN_QUALITY`.
    """

    weigh: WeightFn
    budget_share: float = 1.0
    max_epochs: int = 3
    size: Column | None = None
    quality: Column | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    Documents are never split, so a source misses its target by at most half a document. Null is treated as a
    regular source. Duplicate rows all count towards the size and are sampled together. Sampling keys depend only
    on the row and the seed, so results are deterministic, and ties are broken by `doc_id`.
    """
    return join_results(docs, _doc_key(), _build_plan(docs, config))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated by the number of `copies` that `plan_mix` assigns."""
    copies_col = temp_column_name()
    planned = join_results(
        docs,
        _doc_key(),
        _build_plan(docs, config).select("key", col("copies").alias(copies_col)),
    )
    return planned.withColumn(
        copies_col, explode(array_repeat(lit(True), copies_col))
    ).drop(copies_col)


def _doc_key() -> Column:
    return row_key("doc_id", "source", isnull("source"), "text")


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    target = col("target")
    source_size = col("source_size")
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    is_sampled = col("before") + col("total") / 2 < target - epochs * source_size
    copies = (epochs + is_sampled.cast("int")).cast("int").alias("copies")
    with workspace(docs.sparkSession) as store:
        candidates = store(_sampling_candidates(docs, config))
        sources = store(
            candidates.groupBy("origin")
            .agg(F.sum("total").alias("source_size"))
            .select("*", "origin.source")
        )
        targets = _with_targets(
            store(config.weigh(sources, store)), config.budget_share, config.max_epochs
        )
        running_totals = store(
            with_running_total(
                candidates, "before", col("total"), ["origin"], ["draw", "key"], store
            )
        )
        planned = salted_join(running_totals, targets, "origin", spread_by="key")
        return materialize(
            planned.select("key", "size", "source_size", "target", copies), "mix"
        )


def _sampling_candidates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, with its source wrapped in an `origin` struct as a null-safe join key."""
    word_count = F.size(split_words(sanitize_text()))
    default_quality = 1 - try_divide(
        regexp_count(sanitize_text(), lit(NOISE_PATTERN)), word_count
    )
    doc_stats = docs.select(
        _doc_key().alias("key"),
        struct(col("source").cast("string").alias("source")).alias("origin"),
        greatest(word_count if config.size is None else config.size, lit(0))
        .cast("long")
        .alias("size"),
        (default_quality if config.quality is None else config.quality)
        .cast("double")
        .alias("quality"),
    )
    return doc_stats.groupBy("key", "origin").agg(
        F.max("size").alias("size"),
        F.sum("size").alias("total"),
        _exponential_key(col("key"), F.max("quality"), config.seed).alias("draw"),
    )


def _exponential_key(key: Column, quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52
    return -log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling.

    Raises the size per unit of weight until no further source reaches its cap. Each iteration runs one aggregation.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "origin", "source_size", least(weight * level, cap).alias("target")
            )
        level = next_level
