"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated into one matrix without padding. Timestep ``t`` processes the ``t``-th element from the
start and from the end of every sequence that is long enough. The two directions are stacked along the first axis.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reelmill.llm.training import sigmoid

_DIRECTIONS = np.arange(2)[:, None]


@dataclass(frozen=True)
class BiLstm:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, embed_size: int = 32, hidden_size: int = 16
    ) -> BiLstm:
        rng = np.random.default_rng(0)
        shapes = {
            "embed": (input_size, embed_size),
            "gates": (2, embed_size + hidden_size, 4 * hidden_size),
            "out": (embed_size + 2 * hidden_size, 1),
        }
        weights = {
            name: rng.normal(size=shape) / np.sqrt(shape[-2])
            for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. The forget bias is initialized to 1 to retain cell state.
        weights["gate_bias"] = np.tile(
            np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)
        )
        return cls(
            weights | {"embed_bias": np.zeros(embed_size), "out_bias": np.zeros(1)}
        )

    def trained(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
        lr: float = 0.02,
    ) -> BiLstm:
        """Return a copy trained on (inputs, labels) pairs using Adam, linear learning rate decay and weight decay."""
        rng = np.random.default_rng(0)
        model = BiLstm({name: value.copy() for name, value in self.weights.items()})
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1 if examples else 0):
            inputs, labels = zip(
                *[examples[i] for i in rng.integers(len(examples), size=batch_size)]
            )
            lengths = np.array([len(seq_labels) for seq_labels in labels])
            for name, grad in model.gradients(
                np.concatenate(inputs), lengths, np.concatenate(labels)
            ).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                model.weights[name] -= (
                    lr * (1 - step / (steps + 1)) * (update + 0.1 * model.weights[name])
                )
        return model

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``, which holds concatenated sequences of the given ``lengths``."""
        return (
            self._summaries(inputs, lengths) @ self.weights["out"]
            + self.weights["out_bias"]
        ).ravel()

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for every weight by backpropagation through time."""
        tape = []
        embed_size = len(self.weights["embed_bias"])
        encoded = self._summaries(inputs, lengths, tape)
        d_logits = (
            sigmoid(encoded @ self.weights["out"] + self.weights["out_bias"])
            - labels[:, None]
        ) / len(labels)
        d_embeddings, d_states = np.split(
            d_logits @ self.weights["out"].T, [embed_size], axis=1
        )
        d_states = np.stack(np.split(d_states, 2, axis=1))
        d_lstm_inputs = np.zeros((2, *d_embeddings.shape))
        d_hidden, d_cell = np.zeros((2, 2, len(lengths), d_states.shape[-1]))
        grads = {
            "out": encoded.T @ d_logits,
            "out_bias": d_logits.sum(0),
            "gates": 0.0,
            "gate_bias": 0.0,
        }
        for (
            rows,
            concat,
            (in_gate, forget_gate, out_gate, candidate),
            prev_cell,
            tanh_cell,
        ) in reversed(tape):
            active = np.s_[:, : rows.shape[1]]
            d_state = d_hidden[active] + d_states[_DIRECTIONS, rows]
            d_cell_total = d_cell[active] + d_state * out_gate * (1 - tanh_cell**2)
            gate_grads = [
                d_cell_total * candidate * in_gate * (1 - in_gate),
                d_cell_total * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * out_gate * (1 - out_gate),
                d_cell_total * in_gate * (1 - candidate**2),
            ]
            d_gates = np.concatenate(gate_grads, axis=2)
            grads["gates"] += concat.mT @ d_gates
            grads["gate_bias"] += d_gates.sum(1, keepdims=True)
            d_concat = d_gates @ self.weights["gates"].mT
            d_lstm_inputs[_DIRECTIONS, rows], d_hidden[active] = (
                d_concat[..., :embed_size],
                d_concat[..., embed_size:],
            )
            d_cell[active] = d_cell_total * forget_gate
        d_embeddings = (d_embeddings + d_lstm_inputs.sum(0)) * (
            encoded[:, :embed_size] > 0
        )
        return grads | {
            "embed": inputs.T @ d_embeddings,
            "embed_bias": d_embeddings.sum(0),
        }

    def _summaries(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return each element's embedding concatenated with its forward and backward hidden states."""
        embeddings = np.maximum(
            inputs @ self.weights["embed"] + self.weights["embed_bias"], 0
        )
        dim = self.weights["gates"].shape[-1] // 4
        states = np.zeros((2, len(embeddings), dim))
        hidden = cell = np.zeros((2, len(lengths), dim))
        for rows in _iter_timestep_indices(lengths):
            active = np.s_[:, : rows.shape[1]]
            concat = np.concatenate([embeddings[rows], hidden[active]], axis=2)
            prev_cell = cell[active]
            preact = concat @ self.weights["gates"] + self.weights["gate_bias"]
            in_gate, forget_gate, out_gate = (
                sigmoid(preact[..., : 3 * dim])
                .reshape(2, -1, 3, dim)
                .transpose(2, 0, 1, 3)
            )
            candidate = np.tanh(preact[..., 3 * dim :])
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[_DIRECTIONS, rows] = hidden = out_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        rows,
                        concat,
                        (in_gate, forget_gate, out_gate, candidate),
                        prev_cell,
                        tanh_cell,
                    )
                )
        return np.concatenate([embeddings, *states], axis=1)


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    endpoints = np.stack([ends - lengths, ends - 1])
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :num_active] + [[step], [-step]]
