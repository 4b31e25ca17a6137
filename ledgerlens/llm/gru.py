"""A small bidirectional GRU for byte-level sequence labelling.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014),
but uses hard sigmoid gates, which are much cheaper than logistic ones. Sequences are the columns
of a ``(steps, batch)`` array of byte values, padded with ``PADDING``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Bidirectional GRU weights. The first axis is the direction for all but the bias."""

    inputs: np.ndarray  # (direction, gate, byte value, unit), including the gate biases
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> "Network":
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _UPDATE] += np.linspace(0.15, 0.85, hidden_size)
        inputs[:, _RESET] += 0.5
        # Force the update gate to zero on padding so the hidden state is left unchanged.
        inputs[:, _UPDATE, PADDING] = -1e4
        recurrent = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        output = rng.normal(0, 0.3, (2, n_labels, hidden_size))
        bias = np.zeros((n_labels, 1))
        return cls(
            *(weight.astype(np.float32) for weight in (inputs, recurrent, output, bias))
        )

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return label probabilities at each position, with shape ``(steps, labels, batch)``."""
        steps, batch_size = sequences.shape
        logits = np.tile(self.bias, (steps, 1, batch_size))
        for direction, order in enumerate(_DIRECTIONS):
            activations = self._walk(direction, sequences[order])
            for step_logits, (state, _, _) in zip(
                logits[order], activations, strict=True
            ):
                step_logits += self.output[direction] @ state.T
        return _softmax(logits)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate the mean cross-entropy loss through time, ignoring padded positions."""
        activations, states, logits = [], [], self.bias
        for direction, order in enumerate(_DIRECTIONS):
            activations.append(
                [*map(np.stack, zip(*self._walk(direction, sequences[order])))]
            )
            states.append(activations[-1][0][order])
            logits = logits + self.output[direction] @ states[-1].transpose(0, 2, 1)
        grad_logits = _softmax(logits)
        grad_logits -= labels[:, None, :] == np.arange(len(self.bias))[:, None]
        mask = sequences != PADDING
        grad_logits *= (mask / max(mask.sum(), 1))[:, None, :]

        grads = Network(*(np.zeros_like(weight) for weight in self))
        grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            grads.output[direction] = (grad_logits @ states[direction]).sum(axis=0)
            grad_output = grad_logits[order].transpose(0, 2, 1) @ self.output[direction]
            grads.inputs[direction], grads.recurrent[direction] = self._walk_back(
                direction, sequences[order], grad_output, *activations[direction]
            )
        return grads

    def _walk(
        self, direction: int, sequences: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new hidden state, gates and candidate's recurrent term for each time step."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((sequences.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for tokens in sequences:
            gates = inputs.take(tokens, axis=1)
            hidden_proj = state @ recurrent
            update_reset = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            update_reset += hidden_proj[:_CANDIDATE]
            update_reset.clip(0, 1, out=update_reset)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[_UPDATE]
            state = np.add(delta, state, out=delta)
            yield state, gates, hidden_proj[_CANDIDATE]

    def _walk_back(self, direction, sequences, grad_output, states, gates, hidden_proj):
        """Compute the gradients of one direction's input and recurrent weights."""
        update, reset, candidate = gates.swapaxes(0, 1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        # Partial derivatives of each state with respect to the gates' input and recurrent terms.
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - prev_states) * ((update > 0) & (update < 1))
        d_reset = d_candidate * hidden_proj * ((reset > 0) & (reset < 1))
        d_input = np.stack([d_update, d_reset, d_candidate])
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset])

        recurrent_t = np.ascontiguousarray(self.recurrent[direction].transpose(0, 2, 1))
        grad_state = grad_output.copy()
        for step in range(len(sequences) - 1, 0, -1):
            grad_via_gates = (grad_state[step] * d_recurrent[:, step]) @ recurrent_t
            grad_state[step - 1] += grad_state[step] * (
                1 - update[step]
            ) + grad_via_gates.sum(axis=0)

        hidden_size = states.shape[-1]
        unique_tokens = np.unique(sequences)
        one_hot = (unique_tokens[:, None] == sequences.ravel()).astype(states.dtype)
        grad_inputs = np.zeros_like(self.inputs[direction])
        grad_inputs[:, unique_tokens] = one_hot @ (d_input * grad_state).reshape(
            3, -1, hidden_size
        )
        return grad_inputs, prev_states.reshape(-1, hidden_size).T @ (
            d_recurrent * grad_state
        ).reshape(3, -1, hidden_size)


def train(
    network: Network, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Update the weights in place with Adam, one step per learning rate and labelled batch."""
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        grads = network.gradients(*batch)
        clip_divisor = max(1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads))))
        for weight, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
