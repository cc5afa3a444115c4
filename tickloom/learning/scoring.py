"""Batch inference and loss computation for classifiers."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, explode, expr, lit, sequence

from tickloom.defaults import CLASS_WEIGHTS, FEATURES, LABELS
from tickloom.functions.features import feature_array
from tickloom.functions.scores import (
    LOGITS,
    PROBABILITIES,
    class_weight,
    cross_entropy,
    predict_class,
    softmax,
)
from tickloom.functions.stats import weighted_mean
from tickloom.learning.batches import feature_matrix, non_feature_columns
from tickloom.learning.network import Network, logits
from tickloom.schemas import DOUBLE_ARRAY, schema

# Forward pass: (model parameters, feature matrix) -> three logits per row.
ForwardFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def score(
    df: DataFrame, model: np.ndarray, forward_fn: ForwardFn = logits
) -> DataFrame:
    """Replace the 40 feature columns with the model's logits and `prediction`. Features are cleaned first."""
    scored_df, (logit_cols,) = with_logits(df, [model], forward_fn)
    logits_df = scored_df.select(
        *non_feature_columns(df),
        *[col.alias(name) for name, col in zip(LOGITS, logit_cols)],
    )
    return logits_df.withColumn("prediction", predict_class())


def with_probabilities(scored_df: DataFrame) -> DataFrame:
    """Add one probability column per class to the output of `score`."""
    return scored_df.withColumns(dict(zip(PROBABILITIES, softmax())))


def with_logits(
    df: DataFrame, models: Sequence[np.ndarray], forward_fn: ForwardFn = logits
) -> tuple[DataFrame, list[list[Column]]]:
    """Run several models in one pass. Return the scored rows without their features, and each model's logit columns.

    Spark cannot push filters down through `mapInArrow`, so filter `df` first.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_matrix(batch["_features"])
            outputs = np.hstack([forward_fn(model, features) for model in models])
            list_offsets = (
                np.arange(len(outputs) + 1, dtype=np.int32) * outputs.shape[1]
            )
            passthrough_batch = batch.drop_columns("_features")
            yield passthrough_batch.append_column(
                "_logits", pa.ListArray.from_arrays(list_offsets, outputs.ravel())
            )

    passthrough_df = df.select(*non_feature_columns(df))
    input_df = df.select(*passthrough_df.columns, feature_array().alias("_features"))
    scored_df = input_df.mapInArrow(
        score_partition, schema(passthrough_df.schema, _logits=DOUBLE_ARRAY)
    )
    model_offsets = range(0, len(models) * len(LABELS), len(LABELS))
    return scored_df, [
        [expr(f"_logits[{offset + label}]") for label in LABELS]
        for offset in model_offsets
    ]


def score_variants(df: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Score each row with several networks, returning one row per network with its `variant` index.

    `first_prediction` is variant 0's prediction for the same input row. Features are read and converted only once.
    """
    scored_df, logit_cols = with_logits(df, networks)
    variants_df = scored_df.withColumn(
        "first_prediction", predict_class(logit_cols[0])
    ).withColumn("variant", explode(sequence(lit(0), lit(len(networks) - 1))))
    variant_cols = {
        name: expr(f"_logits[variant * {len(LABELS)} + {label}]")
        for label, name in zip(LABELS, LOGITS)
    }
    return (
        variants_df.withColumns(variant_cols)
        .withColumn("prediction", predict_class())
        .drop("_logits")
    )


def with_losses(df: DataFrame, networks: dict[str, Network]) -> DataFrame:
    """Replace the features of labelled rows with one cross-entropy column per network, named after its key."""
    scored_df, logit_cols = with_logits(df, list(networks.values()))
    return scored_df.withColumns(
        dict(zip(networks, map(cross_entropy, logit_cols)))
    ).drop("_logits")


def mean_losses(
    df: DataFrame,
    networks: Sequence[Network],
    keys: Sequence[str] = (),
    class_weights: Sequence[float] = CLASS_WEIGHTS,
) -> DataFrame:
    """Return, per group, the `row_count` and a `losses` array with each network's class-weighted mean loss.

    Every network's losses are summed in the same row order, so identical networks give exactly equal results.
    """
    networks_by_col = {
        f"loss_{index}": network for index, network in enumerate(networks)
    }
    losses_df = with_losses(df.select(*keys, "target", *FEATURES), networks_by_col)
    weighted_df = losses_df.withColumn("weight", class_weight(weights=class_weights))
    losses = array(*[weighted_mean(name, "weight") for name in networks_by_col])
    return weighted_df.groupBy(*keys).agg(
        count("*").alias("row_count"), losses.alias("losses")
    )
