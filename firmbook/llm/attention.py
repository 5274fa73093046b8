"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A *bag* is a contiguous group of instances (feature rows) with a single label. Each instance is
encoded, gated attention weights the encodings within each bag, and the weighted mean is classified.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from firmbook.llm.arrays import sizes_to_offsets, members

_ENCODING_DIM = 32
_ATTENTION_DIM = 16

_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class _ForwardPass(NamedTuple):
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Gated attention model parameters. The same structure also holds their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, num_features: int, rng: np.random.Generator) -> Self:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / math.sqrt(shape[0])

        return cls(
            encoder=init_weights(num_features, _ENCODING_DIM),
            encoder_bias=np.zeros(_ENCODING_DIM),
            content=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            gate=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            attention=init_weights(_ATTENTION_DIM),
            classifier=np.zeros(_ENCODING_DIM),
            bias=np.zeros(1),
        )

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Compute instance ``weights`` and bag ``scores`` for contiguous, non-empty bags."""
        offsets = sizes_to_offsets(bag_sizes)[:-1]
        encodings = np.tanh(features @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        logits = (contents * gates) @ self.attention
        weights = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
        )
        weights /= np.repeat(np.add.reduceat(weights, offsets), bag_sizes)
        pooled = np.add.reduceat(weights[:, None] * encodings, offsets)
        scores = _sigmoid(pooled @ self.classifier + self.bias)
        return _ForwardPass(encodings, contents, gates, weights, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        encodings, contents, gates, weights, pooled, scores = self.forward(
            features, bag_sizes
        )
        bag_idx = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_idx] * weights
        d_logits = weighted_errors * ((encodings - pooled[bag_idx]) @ self.classifier)
        d_product = np.outer(d_logits, self.attention)
        d_content = d_product * gates * (1 - contents**2)
        d_gate = d_product * contents * gates * (1 - gates)
        d_encoding = (1 - encodings**2) * (
            np.outer(weighted_errors, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=features.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            attention=d_logits @ (contents * gates),
            classifier=errors @ pooled,
            bias=errors.sum(keepdims=True),
        )


def fit(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
) -> GatedAttention:
    """Train on random mini-batches of bags using Adam with decoupled weight decay (AdamW).

    If no bag is labelled 0 there is no negative class, so the returned model scores every bag 1.
    """
    rng = np.random.default_rng(seed)
    model = GatedAttention.random(features.shape[1], rng)
    if labels.all():
        return model._replace(bias=np.array([np.inf]))

    offsets = sizes_to_offsets(bag_sizes)
    feature_mean = features.mean(axis=0, dtype=np.float64)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_bags = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        bag_idx, instance_idx = members(bag_sizes[batch_bags])
        centred_features = (
            features[offsets[batch_bags][bag_idx] + instance_idx] - feature_mean
        )
        grads = model.gradients(
            centred_features, bag_sizes[batch_bags], labels[batch_bags]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / num_steps)
        for param, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-3)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_mean @ model.encoder
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
