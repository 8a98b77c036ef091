"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Bags are labelled but their instances are not. Each instance is encoded, a gated network assigns attention weights
within each bag, and the weighted mean is classified. Instances are the rows of a matrix, and ``offsets`` marks where
each bag starts. Bags must be non-empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loadwright.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class TrainingSettings:
    """Network dimensions and hyperparameters for Adam with decoupled weight decay (AdamW)."""

    hidden: int = 32
    attention: int = 16
    steps: int = 800
    bags_per_step: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 0.5
    seed: int = 0


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention network, with the ``mean`` and ``scale`` used to standardize its inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "GatedAttention":
        """Minimize log loss on the binary bag ``labels``. With no labels, the model predicts 0.5 for every bag."""
        rng = np.random.default_rng(settings.seed)
        num_features = instances.shape[1]
        weights = _init_weights(num_features, settings, rng)
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        model = cls(
            instances.mean(axis=0, dtype=float),
            instances.std(axis=0).astype(float) + 0.05,
            weights,
        )
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        bag_sizes = np.diff(offsets)
        for step in range(1, settings.steps + 1):
            bag_ids = rng.integers(len(labels), size=settings.bags_per_step)
            batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            gradients = model.gradients(
                batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
            )
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for param, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                param -= learning_rate * (
                    update + settings.weight_decay * param * (param.ndim == 2)
                )
        return model

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Compute each instance's attention weight and each bag's positive-class probability."""
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = segment_ids(np.diff(offsets))
        encoded = np.tanh(
            self._standardized(instances) @ weights.encoder + weights.encoder_bias
        )
        content = np.tanh(encoded @ weights.content)
        gate = _sigmoid(encoded @ weights.gate)
        scores = (content * gate) @ weights.attention
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention = exp_scores / np.add.reduceat(exp_scores, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = _sigmoid(pooled @ weights.output + weights.output_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean log loss with respect to the weights."""
        weights = self.weights
        bag_ids = segment_ids(np.diff(offsets))
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, offsets
        )
        d_logit = (probability - labels) / len(labels)
        d_instance = d_logit[bag_ids] * attention
        d_scores = d_instance * ((encoded - pooled[bag_ids]) @ weights.output)
        d_gated = np.outer(d_scores, weights.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_instance, weights.output)
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return Weights(
            encoder=self._standardized(instances).T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_scores @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _standardized(self, instances: np.ndarray) -> np.ndarray:
        return (instances - self.mean) / self.scale


def _init_weights(
    num_features: int, settings: TrainingSettings, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    hidden = settings.hidden
    attention = settings.attention
    attention_params = (
        sample_normal(hidden, attention),
        sample_normal(hidden, attention),
        sample_normal(attention),
    )
    return Weights(
        sample_normal(num_features, hidden),
        np.zeros(hidden),
        *attention_params,
        np.zeros(hidden),
        np.zeros(1)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
