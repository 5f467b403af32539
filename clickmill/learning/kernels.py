"""NumPy kernels that each task runs on its local mini-batches during embedding training.

An *objective* takes the weights (a list of arrays), a batch (one example per row) and a random generator. It
returns the batch's mean loss, or the terms that sum to it, and the gradient with respect to each weight array.
"""

import numpy as np

Weights = list[np.ndarray]

_MIN_STDDEV = 1e-6

# Keeps the logarithms of variances and of decoded probabilities finite.
_LOG_EPSILON = 1e-8


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with the recommended decay rates."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = [array.copy() for array in weights]
        self._learning_rate = learning_rate
        self._moments = [
            (np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._learning_rate
            * np.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        for array, (first_moment, second_moment), gradient in zip(
            self.weights, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            array -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def affine(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Apply an affine layer, stored as a weight matrix whose last row is the bias."""
    return inputs @ layer[:-1] + layer[-1]


def project(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Like ``affine``, but with a fixed summation order, so equal rows give bit-identical outputs in any batch."""
    return sum(
        (np.outer(column, row) for column, row in zip(inputs.T, layer)), layer[-1]
    )


def _layer_gradient(inputs: np.ndarray, output_grad: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ output_grad, output_grad.sum(axis=0)]) / len(inputs)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def classification_objective(
    weights: Weights, batch: np.ndarray, _random
) -> tuple[float, Weights]:
    """Compute the cross-entropy of a logistic head on an affine encoder. Each example is its features, then a label."""
    encoder, head = weights
    features, labels = batch[:, :-1], batch[:, -1:]
    embeddings = affine(encoder, features)
    logits = affine(head, embeddings)
    logit_grad = _sigmoid(logits) - labels
    loss = np.mean(np.logaddexp(0, logits) - labels * logits)
    return loss, [
        _layer_gradient(features, logit_grad @ head[:-1].T),
        _layer_gradient(embeddings, logit_grad),
    ]


def pair_objective(
    weights: Weights,
    batch: np.ndarray,
    _random,
    *,
    same_margin: float,
    mixed_margin: float,
    guard: float,
) -> tuple[float, Weights]:
    """Compute the cosine margin loss of an affine encoder.

    Each example is the features of two rows, followed by a flag that is 1 if they belong to the same class.
    """
    (encoder,) = weights
    pair_features = np.hsplit(batch[:, :-1], 2)
    is_same_class = batch[:, -1:] == 1
    embeddings = [affine(encoder, features) for features in pair_features]
    norms = [
        np.linalg.norm(embedding, axis=1, keepdims=True) for embedding in embeddings
    ]
    norm_product = norms[0] * norms[1] + guard
    cosine = np.sum(embeddings[0] * embeddings[1], axis=1, keepdims=True) / norm_product
    hinge_loss = np.maximum(
        np.where(is_same_class, same_margin - cosine, cosine - mixed_margin), 0
    )
    cosine_grad = np.where(is_same_class, -1.0, 1.0) * (hinge_loss > 0)
    gradient = sum(
        _layer_gradient(
            features,
            cosine_grad
            * (other_embedding / norm_product - cosine * embedding / (norm**2 + guard)),
        )
        for features, embedding, other_embedding, norm in zip(
            pair_features, embeddings, reversed(embeddings), norms
        )
    )
    return hinge_loss.mean(), [gradient]


def _elu(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    derivative = np.exp(np.minimum(values, 0))
    return np.maximum(values, 0) + derivative - 1, derivative


def _tanh(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    outputs = np.tanh(values)
    return outputs, 1 - outputs**2


_ENCODER_ACTIVATIONS = (_elu, _tanh)
_DECODER_ACTIVATIONS = (_tanh, _elu)
_LAYERS_PER_NETWORK = 3


def _forward(
    layers: Weights, activations, inputs: np.ndarray, random=None, keep: float = 1.0
):
    """Return a network's output and a cache for ``_backward`` of each layer's input and its activation derivative."""
    cache = [(inputs, 1.0)]
    for layer, activation in zip(layers, activations):
        values, derivative = activation(affine(layer, cache[-1][0]))
        dropout_mask = (random.random(values.shape) < keep) / keep if keep < 1 else 1.0
        cache.append((values * dropout_mask, derivative * dropout_mask))
    return affine(layers[-1], cache[-1][0]), cache


def _backward(
    layers: Weights, cache, upstream_grad: np.ndarray
) -> tuple[Weights, np.ndarray]:
    gradients = []
    for layer, (inputs, derivative) in zip(reversed(layers), reversed(cache)):
        gradients.insert(0, _layer_gradient(inputs, upstream_grad))
        upstream_grad = upstream_grad @ layer[:-1].T * derivative
    return gradients, upstream_grad


def posterior_mean(weights: Weights, batch: np.ndarray) -> np.ndarray:
    """Return the mean of each row's latent distribution under a variational autoencoder."""
    return np.hsplit(
        _forward(weights[:_LAYERS_PER_NETWORK], _ENCODER_ACTIVATIONS, batch)[0], 2
    )[0]


def gaussian_loss(
    decoded: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise loss and its gradient under a unit-variance Gaussian with mean ``decoded``."""
    return (decoded - batch) ** 2 / 2, decoded - batch


def bernoulli_loss(
    decoded: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise cross-entropy of the clipped decoded probabilities, and its gradient.

    The loss can be negative for targets outside [0, 1].
    """
    probs = np.clip(unclipped := _sigmoid(decoded), _LOG_EPSILON, 1 - _LOG_EPSILON)
    return -batch * np.log(probs) - (1 - batch) * np.log1p(-probs), (probs - batch) * (
        probs == unclipped
    )


def variational_objective(
    weights: Weights,
    batch: np.ndarray,
    random,
    *,
    keep: float,
    likelihood=gaussian_loss,
) -> tuple[np.ndarray, Weights]:
    """Compute the negative evidence lower bound (Kingma and Welling, 2014) as its reconstruction and KL terms."""
    encoder = weights[:_LAYERS_PER_NETWORK]
    decoder = weights[_LAYERS_PER_NETWORK:]
    encoded, encoder_cache = _forward(
        encoder, _ENCODER_ACTIVATIONS, batch, random, keep
    )
    mean, raw_stddev = np.hsplit(encoded, 2)
    stddev = np.logaddexp(0, raw_stddev) + _MIN_STDDEV
    noise = random.standard_normal(mean.shape)
    decoded, decoder_cache = _forward(
        decoder, _DECODER_ACTIVATIONS, mean + stddev * noise, random, keep
    )

    reconstruction_losses, decoded_grad = likelihood(decoded, batch)
    variance = stddev**2 + _LOG_EPSILON
    kl_divergence = (mean**2 + stddev**2 - np.log(variance) - 1) / 2
    decoder_gradients, latent_grad = _backward(decoder, decoder_cache, decoded_grad)
    raw_stddev_grad = (latent_grad * noise + stddev - stddev / variance) * _sigmoid(
        raw_stddev
    )
    encoder_gradients, _ = _backward(
        encoder, encoder_cache, np.hstack([latent_grad + mean, raw_stddev_grad])
    )
    return (
        np.array([reconstruction_losses.sum(), kl_divergence.sum()]) / len(batch),
        encoder_gradients + decoder_gradients,
    )
