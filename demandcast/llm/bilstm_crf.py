"""A small character-level bidirectional LSTM with a linear-chain CRF output layer, following Huang et al.,
"Bidirectional LSTM-CRF models for sequence tagging" (2015).

Arrays have shape (position, feature, window), so each time step is vectorized over a batch of windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

EMBEDDING_DIM = 8
HIDDEN_DIM = 12
LEARNING_RATE = 0.03


class Network(NamedTuple):
    """Model weights.

    ``gates`` and ``readout`` each stack the forward and backward weights. ``transitions[a, b]`` is the transition
    score from tag a to tag b.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, vocab_size: int, num_tags: int, rng: np.random.Generator
    ) -> "Network":
        gates = rng.normal(0, 0.15, (2, 4 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1))
        gates[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] = 0.5
        embedding = rng.normal(0, 0.7, (EMBEDDING_DIM, vocab_size))
        readout = rng.normal(0, 0.2, (2, num_tags, HIDDEN_DIM))
        return cls(
            *(
                param.astype(np.float32)
                for param in (embedding, gates, readout, np.zeros((num_tags, num_tags)))
            )
        )


def _iter_lstm_steps(
    gates: np.ndarray, embedded: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the LSTM in one direction, yielding the gate activations, cell state, tanh(cell) and hidden state.

    The yielded buffers are overwritten by the next time step.
    """
    inputs = np.ones((gates.shape[1], embedded.shape[2]), gates.dtype)
    hidden = inputs[:HIDDEN_DIM]
    hidden[:] = 0
    cell = np.zeros_like(hidden)
    tanh_cell = np.zeros_like(hidden)
    activations = np.empty((4 * HIDDEN_DIM, embedded.shape[2]), gates.dtype)
    sigmoids, (in_gate, forget_gate, out_gate, candidate) = activations[
        : 3 * HIDDEN_DIM
    ], np.split(activations, 4)
    for char_embedding in embedded:
        inputs[HIDDEN_DIM:-1] = char_embedding
        # A single tanh call covers all four gates, since sigmoid(2x) = (1 + tanh(x)) / 2.
        np.tanh(np.matmul(gates, inputs, out=activations), out=activations)
        sigmoids *= 0.5
        sigmoids += 0.5
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=tanh_cell)
        np.multiply(out_gate, np.tanh(cell, out=tanh_cell), out=hidden)
        yield activations, cell, tanh_cell, hidden


def _embed(network: Network, char_ids: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(network.embedding.T)
        .take(char_ids, axis=0)
        .transpose(0, 2, 1)
    )


def compute_emissions(network: Network, char_ids: np.ndarray) -> np.ndarray:
    """Compute the emission score of every tag at every position of ``char_ids[position, window]``."""
    embedded = _embed(network, char_ids)
    emissions = np.zeros(
        (len(char_ids), len(network.transitions), char_ids.shape[1]), embedded.dtype
    )
    for gates, readout, direction in zip(network.gates, network.readout, (1, -1)):
        for emission, (*_, hidden) in zip(
            emissions[::direction], _iter_lstm_steps(gates, embedded[::direction])
        ):
            emission += readout @ hidden
    return emissions


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's highest-scoring path as ``tags[position, window]``, breaking ties by lowest tag id."""
    best_scores = emissions.copy()
    for position in range(1, len(best_scores)):
        # Keep scores relative to the first tag's to avoid losing precision on long sequences.
        prev_scores = best_scores[position - 1] - best_scores[position - 1, 0]
        best_scores[position] += (prev_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for position in range(len(best_scores) - 2, -1, -1):
        tags[position] = (
            best_scores[position] + transitions.take(tags[position + 1], axis=1)
        ).argmax(axis=0)
    return tags


def crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its gradients w.r.t. the emissions and transitions."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales
    for position in range(len(exp_emissions) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    transition_counts = _sum_outer_products(one_hot[:-1], one_hot[1:])
    loss = (
        np.log(scales).sum()
        - (one_hot * emissions).sum()
        - (transition_counts * transitions).sum()
    )
    d_transitions = (
        exp_transitions
        * _sum_outer_products(forward[:-1], (exp_emissions * backward)[1:])
        - transition_counts
    )
    return loss, (forward * backward - one_hot).astype(emissions.dtype), d_transitions


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over all positions and windows."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)


def _backpropagate(
    gates: np.ndarray, embedded: np.ndarray, cache: np.ndarray, d_hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate ``d_hidden`` through one LSTM direction, returning gradients w.r.t. its gate weights and inputs."""
    in_gate, forget_gate, out_gate, candidate, cell, tanh_cell, hidden = np.split(
        cache, 7, axis=1
    )
    prev_cell, prev_hidden = (
        np.concatenate([np.zeros_like(state[:1]), state[:-1]])
        for state in (cell, hidden)
    )
    derivs = [2 * gate * (1 - gate) for gate in (in_gate, forget_gate, out_gate)] + [
        1 - candidate**2
    ]
    d_preact = np.hstack(
        [
            deriv * factor
            for deriv, factor in zip(derivs, (candidate, prev_cell, tanh_cell, in_gate))
        ]
    )
    output_deriv = out_gate * (1 - tanh_cell**2)
    recurrent_weights = np.ascontiguousarray(gates[:, :HIDDEN_DIM].T)
    d_hidden_next = d_cell = 0
    for position in range(len(cache) - 1, -1, -1):
        d_output = d_hidden[position] + d_hidden_next
        d_cell = d_cell + d_output * output_deriv[position]
        d_preact[position] *= np.concatenate([d_cell, d_cell, d_output, d_cell])
        d_hidden_next = recurrent_weights @ d_preact[position]
        d_cell = d_cell * forget_gate[position]
    inputs = np.concatenate(
        [prev_hidden, embedded, np.ones_like(embedded[:, :1])], axis=1
    )
    return (
        _sum_outer_products(d_preact, inputs),
        np.ascontiguousarray(gates[:, HIDDEN_DIM:-1].T) @ d_preact,
    )


def loss_and_gradient(
    network: Network, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    embedded = _embed(network, char_ids)
    caches = [
        np.stack(
            [
                np.concatenate(step)
                for step in _iter_lstm_steps(gates, embedded[::direction])
            ]
        )[::direction]
        for gates, direction in zip(network.gates, (1, -1))
    ]
    emissions = sum(
        readout @ cache[:, -HIDDEN_DIM:]
        for readout, cache in zip(network.readout, caches)
    )
    loss, d_emissions, d_transitions = crf_loss(emissions, network.transitions, tags)
    d_gates, d_embedded = [], 0
    for gates, readout, cache, direction in zip(
        network.gates, network.readout, caches, (1, -1)
    ):
        d_gate, d_input = _backpropagate(
            gates,
            embedded[::direction],
            cache[::direction],
            (readout.T @ d_emissions)[::direction],
        )
        d_gates.append(d_gate)
        d_embedded = d_embedded + d_input[::direction]
    vocab_size = network.embedding.shape[1]
    d_embedding = [
        np.bincount(char_ids.ravel(), grad.ravel(), vocab_size)
        for grad in d_embedded.transpose(1, 0, 2)
    ]
    d_readout = [
        _sum_outer_products(d_emissions, cache[:, -HIDDEN_DIM:]) for cache in caches
    ]
    return loss, Network(
        np.stack(d_embedding), np.stack(d_gates), np.stack(d_readout), d_transitions
    )


def train(
    char_ids: np.ndarray,
    tags: np.ndarray,
    vocab_size: int,
    num_tags: int,
    num_steps: int,
    batch_size: int = 32,
) -> Network:
    """Train with Adam on random mini-batches of windows, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    network = Network.random(vocab_size, num_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(char_ids.shape[1], size=batch_size)
        _, grads = loss_and_gradient(
            network, char_ids[:, batch_indices], tags[:, batch_indices]
        )
        # Clip by global norm so that one batch with large gradients cannot destabilize training.
        clip_factor = min(
            1,
            5 * batch_size / (np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-12),
        )
        lr = (
            LEARNING_RATE
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
