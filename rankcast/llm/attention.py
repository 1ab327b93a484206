"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag's instances x are encoded as h = relu(x E + e). Their attention weights are the softmax over the
bag of (tanh(h V) * sigmoid(h U)) w, and the bag's logit is (the attention-weighted sum of h) c + b.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from rankcast.llm.arrays import sizes_to_offsets

Weights = dict[str, np.ndarray]
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    num_features: int, hidden_dim: int, attention_dim: int, seed: int
) -> Weights:
    """Initialize random weights with a zeroed classifier, so that every bag initially scores 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {
        "encoder": (num_features, hidden_dim),
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
        "attention": (attention_dim,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return random_weights | {
        "encoder_bias": np.full(hidden_dim, 0.1),
        "classifier": np.zeros(hidden_dim),
        "bias": np.zeros(1),
    }


@dataclass(frozen=True)
class ForwardResult:
    """Forward-pass activations. `pooled` and `scores` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardResult:
    """Run the forward pass on contiguous, non-empty bags of the given sizes."""
    bag_starts = sizes_to_offsets(bag_sizes)[:-1]
    encoded = np.maximum(instances @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_starts), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    return ForwardResult(
        encoded,
        content,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights["classifier"] + weights["bias"]),
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level log loss with respect to each weight."""
    activations = forward(weights, instances, bag_sizes)
    grad_bag_logit = (activations.scores - labels) / len(labels)
    grad_instance_logit = np.repeat(grad_bag_logit, bag_sizes) * activations.attention
    grad_attention_logit = grad_instance_logit * (
        (activations.encoded - np.repeat(activations.pooled, bag_sizes, axis=0))
        @ weights["classifier"]
    )
    grad_gated = np.outer(grad_attention_logit, weights["attention"])
    grad_content = grad_gated * activations.gate * (1 - activations.content**2)
    grad_gate = (
        grad_gated * activations.content * activations.gate * (1 - activations.gate)
    )
    grad_encoded = (
        np.outer(grad_instance_logit, weights["classifier"])
        + grad_content @ weights["content"].T
    )
    grad_encoded = (grad_encoded + grad_gate @ weights["gate"].T) * (
        activations.encoded > 0
    )
    return {
        "encoder": instances.T @ grad_encoded,
        "content": activations.encoded.T @ grad_content,
        "gate": activations.encoded.T @ grad_gate,
        "attention": (activations.content * activations.gate).T @ grad_attention_logit,
        "encoder_bias": grad_encoded.sum(axis=0),
        "classifier": activations.pooled.T @ grad_bag_logit,
        "bias": grad_bag_logit.sum(keepdims=True),
    }


def run_adam_steps(
    weights: Weights,
    batches: Iterable[Batch],
    learning_rate: float,
    weight_decay: float,
) -> Weights:
    """Run one Adam step per (instances, bag sizes, labels) batch and return the updated weights."""
    weights = {name: values.copy() for name, values in weights.items()}
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        for name, gradient in compute_gradients(weights, *batch).items():
            gradient += weight_decay * weights[name]
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                learning_rate
                / (1 - 0.9**step)
                * exp_avg[name]
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-6)
            )
    return weights
