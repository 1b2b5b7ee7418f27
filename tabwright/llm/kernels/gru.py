"""A byte-level bidirectional GRU that predicts a class distribution at every position.

Input symbols have shape (position, window), so each time step processes a batch of windows. The weights are:

* ``embedding[direction, gate, symbol, unit]`` and ``recurrent[direction, gate, unit, unit]``, with the gates in
  the order update, reset, candidate. The embedding also serves as the bias.
* ``output[direction, class, unit]`` and ``bias[class, 1]``.

``PADDING`` has a zero embedding, so the hidden state stays zero until the first non-padding byte.
"""

from collections.abc import Iterator

import numpy as np

PADDING = 256
Weights = dict[str, np.ndarray]
_DIRECTIONS = (slice(None), slice(None, None, -1))


def initial_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights, with update gates biased towards zero so that the hidden state persists."""
    embedding = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    embedding[:, 0] -= 0.5
    embedding[:, :, PADDING] = 0
    weights = {
        "embedding": embedding,
        "recurrent": rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 0.3, (2, num_classes, hidden_size)),
        "bias": np.zeros((num_classes, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return ``probabilities[class, position, window]``, with zeros at padded positions."""
    states = [
        np.stack([step[0] for step in _steps(weights, direction, symbols)])[
            _DIRECTIONS[direction]
        ]
        for direction in (0, 1)
    ]
    return _classify(weights, states, symbols)


def loss_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
    tapes = [list(_steps(weights, direction, symbols)) for direction in (0, 1)]
    states = [
        np.stack([step[0] for step in tape])[order]
        for tape, order in zip(tapes, _DIRECTIONS)
    ]
    valid_mask = symbols != PADDING
    logit_grads = _classify(weights, states, symbols)
    logit_grads[labels, :, np.arange(len(labels))] -= valid_mask.T
    logit_grads = logit_grads.reshape(len(logit_grads), -1) / max(
        1, int(valid_mask.sum())
    )

    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"][:, 0] = logit_grads.sum(axis=1)
    for direction, order in enumerate(_DIRECTIONS):
        gradients["output"][direction] = logit_grads @ states[direction].reshape(
            symbols.size, -1
        )
        state_grads = (logit_grads.T @ weights["output"][direction]).reshape(
            states[direction].shape
        )
        gate_grads, gradients["recurrent"][direction] = _backpropagate_through_time(
            weights["recurrent"][direction], tapes[direction], state_grads[order]
        )
        for gate, unit in np.ndindex(3, state_grads.shape[-1]):
            symbol_grads = np.bincount(
                symbols[order].ravel(), gate_grads[:, gate, :, unit].ravel(), PADDING
            )
            gradients["embedding"][direction, gate, :PADDING, unit] = symbol_grads[
                :PADDING
            ]
    return gradients


def train(
    weights: Weights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run ``num_steps`` Adam steps on (symbols, labels) batches, decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in zip(range(1, num_steps + 1), batches):
        gradients = loss_gradients(weights, *batch)
        clip_divisor = max(
            1.0, sum(float((values**2).sum()) for values in gradients.values()) ** 0.5
        )
        for name, gradient in gradients.items():
            first_moments[name] = (
                0.9 * first_moments[name] + 0.1 * gradient / clip_divisor
            )
            second_moments[name] = (
                0.99 * second_moments[name] + 0.01 * (gradient / clip_divisor) ** 2
            )
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (1 - (step - 1) / num_steps) * update
    return weights


def _steps(
    weights: Weights, direction: int, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run one direction, yielding each step's hidden state, three gates and the candidate's recurrent term."""
    embedding = weights["embedding"][direction]
    recurrent = weights["recurrent"][direction]
    state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step_symbols in symbols[_DIRECTIONS[direction]]:
        gates = embedding.take(step_symbols, axis=1)
        hidden_proj = state @ recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and can be computed without division.
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state + update * (candidate - state)
        yield state, gates, hidden_proj[2]


def _classify(
    weights: Weights, states: list[np.ndarray], symbols: np.ndarray
) -> np.ndarray:
    forward, backward = (
        output @ state.transpose(0, 2, 1)
        for output, state in zip(weights["output"], states)
    )
    scores = forward + backward + weights["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (symbols != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores.transpose(1, 0, 2)


def _backpropagate_through_time(
    recurrent: np.ndarray, tape: list, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the gate pre-activations and the recurrent weights for one direction."""
    gate_grads = np.empty((len(tape), 3, *state_grads.shape[1:]), recurrent.dtype)
    recurrent_grad = np.zeros_like(recurrent)
    carry_grad = 0
    transposed = recurrent.transpose(0, 2, 1).copy()
    for step in reversed(range(len(tape))):
        state, (update, reset, candidate), candidate_proj = tape[step]
        prev_state = tape[step - 1][0] if step else np.zeros_like(state)
        state_grad = state_grads[step] + carry_grad
        gate_grads[step, 0] = (
            state_grad * (candidate - prev_state) * 2 * update * (1 - update)
        )
        gate_grads[step, 2] = state_grad * update * (1 - candidate**2)
        gate_grads[step, 1] = (
            gate_grads[step, 2] * candidate_proj * 2 * reset * (1 - reset)
        )
        hidden_proj_grads = gate_grads[step].copy()
        hidden_proj_grads[2] *= reset
        recurrent_grad += prev_state.T @ hidden_proj_grads
        carry_grad = state_grad * (1 - update) + (hidden_proj_grads @ transposed).sum(
            axis=0
        )
    return gate_grads, recurrent_grad
