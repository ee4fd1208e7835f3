"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for each byte of a segment.

Arrays have shape (position, segment, unit), so each time step is a few operations vectorized over many segments.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Separator token between texts. It zeroes both gates and the candidate state, which resets the hidden state to zero.
BOUNDARY_TOKEN = 256
_BOUNDARY_INPUTS = (-1e4, -1e4, 0)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class BidirectionalGRU(NamedTuple):
    """Model weights. Each direction has an update gate, a reset gate and a candidate state, in that order."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialize a network with small random weights."""
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes,),
        )
        scales = 0.1, hidden_size**-0.5, hidden_size**-0.5, 0.0
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for scale, shape in zip(scales, shapes)
            )
        )

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position, segment) for bytes of shape (position, segment)."""
        return self._classify(
            [
                self._run(direction, segments[order])[order]
                for direction, order in enumerate(_DIRECTIONS)
            ]
        )

    def gradients(self, segments: np.ndarray, targets: np.ndarray) -> BidirectionalGRU:
        """Compute the gradients of ``-sum(targets * log(probabilities))`` by backpropagation through time."""
        tapes = [], []
        states = [
            self._run(direction, segments[order], tapes[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = (self._classify(states) * targets.sum(axis=0) - targets).reshape(
            len(self.bias), -1
        )
        grads = BidirectionalGRU(*map(np.zeros_like, self))
        grads.bias[:] = grad_logits.sum(axis=1)
        for direction, order in enumerate(_DIRECTIONS):
            grads.outputs[direction] = grad_logits @ states[direction].reshape(
                segments.size, -1
            )
            grad_outputs = (grad_logits.T @ self.outputs[direction]).reshape(
                states[direction].shape
            )[order]
            grad_inputs, grads.recurrent[direction] = self._unroll(
                direction, tapes[direction], grad_outputs
            )
            for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
                grad_unit = grad_inputs[gate, ..., unit].ravel()
                grads.inputs[direction, gate, :, unit] = np.bincount(
                    segments[order].ravel(), grad_unit, BOUNDARY_TOKEN
                )[:BOUNDARY_TOKEN]
        return grads

    def _run(
        self, direction: int, segments: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return one direction's hidden state after each byte. ``tape`` records the activations for ``_unroll``."""
        inputs = np.pad(self.inputs[direction], ((0, 0), (0, 1), (0, 0)))
        recurrent = self.recurrent[direction]
        inputs[:, BOUNDARY_TOKEN].T[:] = _BOUNDARY_INPUTS
        states = np.empty((*segments.shape, inputs.shape[-1]), inputs.dtype)
        state = np.zeros_like(states[0])
        for position, tokens in enumerate(segments):
            input_proj = inputs.take(tokens, axis=1, mode="clip")
            hidden_proj = state @ recurrent
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if tape is not None:
                tape.append((state, update, reset, candidate, hidden_proj[2]))
            state = np.add(
                candidate, update * (state - candidate), out=states[position]
            )
        return states

    def _unroll(
        self, direction: int, tape: list, grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for each position's gate inputs and the recurrent weights."""
        recurrent_t = np.ascontiguousarray(self.recurrent[direction].transpose(0, 2, 1))
        grad_inputs = np.empty((3, *grad_outputs.shape), recurrent_t.dtype)
        grad_recurrent = np.zeros_like(recurrent_t)
        grad_next = 0
        for position, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            grad_state = grad_outputs[position] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_gates = np.array(
                (
                    grad_update,
                    grad_candidate * hidden_proj * reset * (1 - reset),
                    grad_candidate,
                )
            )
            grad_inputs[:, position] = grad_gates
            grad_gates[2] *= reset
            grad_recurrent += prev_state.T @ grad_gates
            grad_next = grad_state * update + (grad_gates @ recurrent_t).sum(axis=0)
        return grad_inputs, grad_recurrent

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        num_positions, num_segments, hidden_size = states[0].shape
        logits = sum(
            weights @ hidden.reshape(-1, hidden_size).T
            for weights, hidden in zip(self.outputs, states)
        )
        logits += self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return (exp_logits / exp_logits.sum(axis=0)).reshape(
            -1, num_positions, num_segments
        )


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> BidirectionalGRU:
    """Train on batches of segments and targets using Adam, gradient clipping and linear learning rate decay."""
    network, first_moments, second_moments = (
        BidirectionalGRU(*map(init_fn, network))
        for init_fn in (np.copy, np.zeros_like, np.zeros_like)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        grads = network.gradients(*batch)
        clip_divisor = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
