"""Sensitivity analysis of a saved network: feature ablation and fixed-point quantization.

Each change is expressed as a modified copy of the network, so all variants are scored in a single pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit, posexplode

from tickloom.defaults import FEATURE_SCALES, FEATURES, LAGS
from tickloom.functions.features import assemble_features
from tickloom.learning.network import Network, named_tensors, trainable_tensors
from tickloom.learning.scoring import score_variants
from tickloom.operators.metrics import accuracy, weighted_loss

# Feature groups that are ablated together: none (the baseline), all lags of an indicator, or all indicators of a lag.
INPUT_GROUPS = {
    "nothing": [],
    **{name: [f"{name}_lag_{lag}" for lag in range(LAGS)] for name in FEATURE_SCALES},
    **{
        f"lag_{lag}": [f"{name}_lag_{lag}" for name in FEATURE_SCALES]
        for lag in range(LAGS)
    },
}


def input_importance(df: DataFrame, network: Network) -> DataFrame:
    """Return metrics on labelled rows for each `withheld` feature group, with its features fixed at their means."""
    means = np.zeros(len(FEATURES))
    for index, mean in (
        df.select(posexplode(assemble_features())).groupBy("pos").avg("col").collect()
    ):
        means[index] = mean
    variants = [
        with_constant_inputs(network, names, means) for names in INPUT_GROUPS.values()
    ]
    return _compare_variants(df, variants, "withheld", list(INPUT_GROUPS))


def fixed_point_agreement(
    df: DataFrame, network: Network, fraction_bits: Sequence[int]
) -> DataFrame:
    """Return metrics with the exported parameters quantized to each of `fraction_bits`; null means full precision."""
    variants = [
        network,
        *(quantize_to_fixed_point(network, bits) for bits in fraction_bits),
    ]
    return _compare_variants(df, variants, "fraction_bits", [None, *fraction_bits])


def with_constant_inputs(
    network: Network, feature_names: Sequence[str], values: np.ndarray
) -> Network:
    """Return a copy of the network that behaves as if the given features were fixed at their entries in `values`."""
    variant = network.astype(np.float64)
    feature_indices = [FEATURES.index(name) for name in feature_names]
    tensors = named_tensors(variant)
    tensors["layer1.bias"] += (
        tensors["layer1.weight"][:, feature_indices] @ values[feature_indices]
    )
    tensors["layer1.weight"][:, feature_indices] = 0
    return variant


def quantize_to_fixed_point(network: Network, fraction_bits: int) -> Network:
    """Return a copy with the trainable parameters rounded to the nearest multiple of `2 ** -fraction_bits`."""
    quantized = network.astype(np.float64)
    for tensor in trainable_tensors(quantized).values():
        tensor[:] = np.ldexp(np.rint(np.ldexp(tensor, fraction_bits)), -fraction_bits)
    return quantized


def _compare_variants(
    df: DataFrame, variants: Sequence[Network], label_col: str, labels: list
) -> DataFrame:
    """Return `row_count`, `changed_rows` (predictions that differ from variant 0), accuracy and loss per variant."""
    return (
        score_variants(df.select(*FEATURES, "target"), variants)
        .groupBy(get(lit(labels), "variant").alias(label_col))
        .agg(
            count("*").alias("row_count"),
            count_if(col("prediction") != col("first_prediction")).alias(
                "changed_rows"
            ),
            accuracy().alias("accuracy"),
            weighted_loss().alias("weighted_loss"),
        )
    )
