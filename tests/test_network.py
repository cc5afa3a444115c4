"""Tests for the network's forward and backward passes on a single batch, without Spark."""

import numpy as np
import pytest

from tests import plain
from tests.samples import make_checkpoint_rows
from tickloom.learning import network

CHECKPOINT_ROWS = make_checkpoint_rows(epoch=1, seed=0)
NETWORK = np.concatenate([row["weights"] for row in CHECKPOINT_ROWS]).astype(float)
FEATURES = np.random.default_rng(1).normal(size=(700, 40))
TARGETS = np.arange(len(FEATURES)) % 3


def test_trainable_parameter_count():
    assert (
        sum(tensor.size for tensor in network.trainable_tensors(NETWORK).values())
        == 5_507
    )


def test_logits_match_reference_and_are_independent_of_batch():
    logits = network.logits(NETWORK, FEATURES)
    np.testing.assert_allclose(
        logits, plain.network_logits(CHECKPOINT_ROWS, FEATURES), atol=1e-12
    )
    np.testing.assert_array_equal(
        network.logits(NETWORK, FEATURES[613:616]), logits[613:616]
    )


def batch_loss(parameters: np.ndarray, use_batch_stats: bool) -> float:
    tensors = network.named_tensors(parameters)
    x = FEATURES
    for k in (1, 2, 3):
        hidden = x @ tensors[f"layer{k}.weight"].T + tensors[f"layer{k}.bias"]
        running_stats = tensors[f"bn{k}.running_mean"], tensors[f"bn{k}.running_var"]
        mean, variance = (
            (hidden.mean(axis=0), hidden.var(axis=0))
            if use_batch_stats
            else running_stats
        )
        x = np.maximum(
            0,
            (hidden - mean) / np.sqrt(variance + 1e-5) * tensors[f"bn{k}.weight"]
            + tensors[f"bn{k}.bias"],
        )
    return plain.weighted_loss(
        plain.softmax(x @ tensors["layer4.weight"].T + tensors["layer4.bias"]), TARGETS
    )


@pytest.mark.parametrize("frozen", [False, True])
def test_gradient_matches_finite_differences(frozen):
    gradient = network.compute_gradient(
        NETWORK.copy(), FEATURES, TARGETS, np.take([1.0, 5.0, 5.0], TARGETS), frozen
    )
    for name, indices in network.trainable_tensors(
        np.arange(network.NUM_PARAMETERS)
    ).items():
        perturbation = np.zeros(network.NUM_PARAMETERS)
        perturbation[indices] = np.random.default_rng(2).normal(
            scale=1e-8, size=indices.shape
        )
        loss_delta = batch_loss(NETWORK + perturbation, not frozen) - batch_loss(
            NETWORK - perturbation, not frozen
        )
        assert gradient @ perturbation == pytest.approx(
            loss_delta / 2, rel=1e-3, abs=1e-15
        ), name
