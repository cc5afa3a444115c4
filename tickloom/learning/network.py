"""The wait/buy/sell classifier: a 40-64-32-16-3 MLP with batch normalisation and ReLU after each hidden layer.

MLlib's multilayer perceptron supports neither of those, nor class weights, so the forward and backward passes
are implemented in NumPy. A network is a flat vector of 5,731 parameters, small enough to ship with every task.
"""

import math
from itertools import accumulate, pairwise

import numpy as np

from tickloom.defaults import FEATURES, LABELS

LAYER_SIZES = (len(FEATURES), 64, 32, 16, len(LABELS))
OUTPUT_LAYER = len(LAYER_SIZES) - 1
HIDDEN_LAYERS = range(1, OUTPUT_LAYER)
NORM_TENSORS = ("weight", "bias", "running_mean", "running_var")
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
MATMUL_BLOCK_ROWS = 512

Network = np.ndarray


def _tensor_shapes() -> dict[str, tuple[int, ...]]:
    shapes = {}
    for layer, (fan_in, fan_out) in enumerate(pairwise(LAYER_SIZES), start=1):
        shapes |= {
            f"layer{layer}.weight": (fan_out, fan_in),
            f"layer{layer}.bias": (fan_out,),
        }
        if layer in HIDDEN_LAYERS:
            shapes |= {f"bn{layer}.{name}": (fan_out,) for name in NORM_TENSORS}
    return shapes


TENSOR_SHAPES = _tensor_shapes()
NUM_PARAMETERS = sum(map(math.prod, TENSOR_SHAPES.values()))
TENSOR_SLICES = [
    slice(*bounds)
    for bounds in pairwise(
        accumulate(map(math.prod, TENSOR_SHAPES.values()), initial=0)
    )
]


def named_tensors(network: Network) -> dict[str, np.ndarray]:
    """Return the tensors of a network, or a stack of networks, as writable views keyed by name."""
    stack_shape = network.shape[:-1]
    return {
        name: network[..., tensor_slice].reshape(stack_shape + shape)
        for (name, shape), tensor_slice in zip(TENSOR_SHAPES.items(), TENSOR_SLICES)
    }


def trainable_tensors(network: Network) -> dict[str, np.ndarray]:
    """Return the `named_tensors` updated by gradient descent, which excludes the running statistics."""
    return {
        name: tensor
        for name, tensor in named_tensors(network).items()
        if ".running_" not in name
    }


def init_network(class_priors: np.ndarray, seed: int) -> Network:
    """Randomly initialise a network so that its predicted probabilities start close to `class_priors`."""
    rng = np.random.default_rng(seed)
    network = np.zeros(NUM_PARAMETERS)
    params = named_tensors(network)
    for layer in HIDDEN_LAYERS:
        weight = params[f"layer{layer}.weight"]
        weight[:] = rng.uniform(-1, 1, weight.shape) / math.sqrt(weight.shape[1])
        params[f"bn{layer}.weight"][:] = params[f"bn{layer}.running_var"][:] = 1
    output_weight = params[f"layer{OUTPUT_LAYER}.weight"]
    output_weight[:] = rng.uniform(-0.05, 0.05, output_weight.shape)
    params[f"layer{OUTPUT_LAYER}.bias"][:] = np.log(np.maximum(class_priors, 1e-6))
    return network


def logits(network: Network, features: np.ndarray) -> np.ndarray:
    """Return the three logits for each row, computed in float64 with the running batch norm statistics.

    Rows are multiplied in padded fixed-size blocks, so identical rows give bitwise identical results in any batch.
    """
    params = named_tensors(network.astype(np.float64))
    x = np.pad(features, ((0, -len(features) % MATMUL_BLOCK_ROWS), (0, 0))).reshape(
        -1, MATMUL_BLOCK_ROWS, LAYER_SIZES[0]
    )
    for layer in HIDDEN_LAYERS:
        gamma, beta, running_mean, running_var = (
            params[f"bn{layer}.{name}"] for name in NORM_TENSORS
        )
        scale = gamma / np.sqrt(running_var + NORM_EPSILON)
        x = x @ (params[f"layer{layer}.weight"].T * scale)
        x += (params[f"layer{layer}.bias"] - running_mean) * scale + beta
        np.maximum(x, 0, out=x)
    outputs = (
        x @ params[f"layer{OUTPUT_LAYER}.weight"].T
        + params[f"layer{OUTPUT_LAYER}.bias"]
    )
    return outputs.reshape(-1, LAYER_SIZES[-1])[: len(features)]


def compute_gradient(
    network: Network,
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    freeze_statistics: bool = False,
) -> Network:
    """Compute the gradient of a batch's weighted mean cross-entropy by backpropagation.

    Batch norm uses the batch statistics and updates the running statistics of `network` in place;
    with `freeze_statistics`, it uses the running statistics and leaves them unchanged.
    A stack of networks, each with its own row of `weights`, returns a stack of gradients.
    """
    params = named_tensors(network)
    flat_grad = np.zeros_like(network)
    batch_size = len(targets)
    grads = named_tensors(flat_grad)
    inputs = {1: features}
    bn_cache = {}
    for layer in HIDDEN_LAYERS:
        gamma, beta, running_mean, running_var = (
            params[f"bn{layer}.{name}"][..., None, :] for name in NORM_TENSORS
        )
        hidden = _affine(params, layer, inputs[layer])
        mean = running_mean if freeze_statistics else _column_sums(hidden) / batch_size
        hidden -= mean
        variance = (
            running_var
            if freeze_statistics
            else _column_sums(hidden * hidden) / batch_size
        )
        running_mean += NORM_MOMENTUM * (mean - running_mean)
        running_var += NORM_MOMENTUM * (variance - running_var)
        std = np.sqrt(variance + NORM_EPSILON)
        hidden /= std
        bn_cache[layer] = hidden, gamma / std
        inputs[layer + 1] = np.maximum(hidden * gamma + beta, 0)

    outputs = _affine(params, OUTPUT_LAYER, inputs[OUTPUT_LAYER])
    delta = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    delta /= delta.sum(axis=-1, keepdims=True)
    delta[..., np.arange(batch_size), targets] -= 1
    delta *= (weights / weights.sum(axis=-1, keepdims=True))[..., None]

    for layer in range(OUTPUT_LAYER, 0, -1):
        if layer in HIDDEN_LAYERS:
            normalised, scale = bn_cache[layer]
            delta = delta @ params[f"layer{layer + 1}.weight"]
            delta *= inputs[layer + 1] > 0
            grad_gamma = _column_sums(delta * normalised)
            grad_beta = _column_sums(delta)
            grads[f"bn{layer}.weight"][:], grads[f"bn{layer}.bias"][:] = (
                grad_gamma[..., 0, :],
                grad_beta[..., 0, :],
            )
            if not freeze_statistics:
                delta -= (grad_beta + normalised * grad_gamma) / batch_size
            delta *= scale
        grads[f"layer{layer}.weight"][:] = delta.mT @ inputs[layer]
        grads[f"layer{layer}.bias"][:] = delta.sum(axis=-2)
    return flat_grad


def _affine(
    params: dict[str, np.ndarray], layer: int, inputs: np.ndarray
) -> np.ndarray:
    return (
        inputs @ params[f"layer{layer}.weight"].mT
        + params[f"layer{layer}.bias"][..., None, :]
    )


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.add.reduce(values, axis=-2, keepdims=True)
