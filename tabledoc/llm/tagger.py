"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Tags use BIO encoding: 0 is O, and entity type ``k`` has B tag ``2k + 1`` and I tag ``2k + 2``. Arrays are time-major
with the batch on the last axis, so each time step is a single matrix product. Gates use hard sigmoid and values
use softsign, which are much cheaper in NumPy than sigmoid and tanh.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabledoc.llm.optimizer import Adam
from tabledoc.llm.ragged import offsets_of, row_indices, concat_ranges, run_offsets
from tabledoc.llm.words import code_points

EMBEDDING, HIDDEN = 7, 8
# Texts are split into overlapping windows. Only the middle is scored; the margins provide context on either side.
WINDOW_MIDDLE, WINDOW_MARGIN = 320, 32

# ASCII characters use their code point as their ID. Two extra IDs represent non-ASCII characters and padding.
_OTHER, _PADDING = 128, 129
_WINDOW_BATCH_SIZE = 2_048
_TRAINING_MARGIN = 1.0


class Span(NamedTuple):
    """A labelled character range from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _LstmStep(NamedTuple):
    """Inputs and activations of both directions at one time step. Gate order: input, forget, output, candidate."""

    read: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights. The first axis of ``lstm`` and ``output`` is the direction (forward, backward)."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text by decoding the best CRF path jointly across all of its windows."""
        chars, offsets = code_points(texts)
        positions, scores = self._undecided(
            np.minimum(chars, _OTHER).astype(np.uint8), offsets
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        segment_offsets = run_offsets(positions + text_idx - np.arange(len(positions)))
        tags = viterbi(scores, segment_offsets, self.transitions)

        kind_idx = (tags - 1) // 2
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = (tags[1:] % 2 == 0) & (kind_idx[1:] == kind_idx[:-1])
        continues_span[segment_offsets] = False
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, last in zip(
            np.flatnonzero((tags > 0) & ~continues_span[:-1]),
            np.flatnonzero((tags > 0) & ~continues_span[1:]),
        ):
            start = int(positions[first] - offsets[text_idx[first]])
            spans[text_idx[first]].append(
                Span(self.kinds[kind_idx[first]], start, start + int(last - first) + 1)
            )
        return spans

    def emissions(
        self, char_ids: np.ndarray, step_cache: list[_LstmStep] | None = None
    ) -> np.ndarray:
        """Return each tag's score at each character, appending activations to ``step_cache`` for training if given."""
        hidden = np.empty(
            (len(char_ids), 2 * HIDDEN, char_ids.shape[1]), self.lstm.dtype
        )
        for t, step in enumerate(self._steps(char_ids)):
            hidden[t, :HIDDEN], hidden[-1 - t, HIDDEN:] = step.hidden
            if step_cache is not None:
                step_cache.append(step)
        return np.hstack(self.output) @ hidden

    def gradients(
        self, char_ids: np.ndarray, tags: np.ndarray, margin: float = 0
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the tags' summed negative log-likelihood using backpropagation through time.

        ``margin`` is added to every incorrect tag's score (softmax-margin loss) to encourage confident predictions.
        """
        step_cache: list[_LstmStep] = []
        scores = self.emissions(char_ids, step_cache) + margin * (
            tags[:, None] != np.arange(len(self.transitions))[:, None]
        )
        d_scores, d_transitions = _crf_gradients(scores, tags, self.transitions)
        d_scores = np.stack([d_scores, d_scores[::-1]], 1).astype(self.lstm.dtype)
        inputs, gates, prev_cell, cell_activation, hidden = map(
            np.array, zip(*step_cache)
        )
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)

        # Derivative of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
        gate_derivs = np.stack(
            [
                candidate,
                prev_cell,
                cell_activation,
                input_gate * (1 - abs(candidate)) ** 2,
            ],
            2,
        )
        gate_derivs[:, :, :3] *= (0 < gates[:, :, :3]) & (gates[:, :, :3] < 1)
        cell_derivs = output_gate * (1 - abs(cell_activation)) ** 2
        d_hidden = self.output.swapaxes(1, 2) @ d_scores
        d_gates = np.empty_like(gates)
        d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = np.zeros_like(hidden[0])
        for t in reversed(range(len(inputs))):
            d_state = d_hidden[t] + d_inputs[t + 1, :, EMBEDDING:-1]
            d_cell += d_state * cell_derivs[t]
            d_gates[t] = gate_derivs[t] * d_cell[:, None]
            d_gates[t, :, 2] = gate_derivs[t, :, 2] * d_state
            d_inputs[t] = self.lstm.swapaxes(1, 2) @ d_gates[t].reshape(
                2, 4 * HIDDEN, -1
            )
            d_cell *= forget_gate[t]

        d_embedded = (d_inputs[:-1, 0] + d_inputs[-2::-1, 1]).swapaxes(0, 1)[:EMBEDDING]
        return {
            "embedding": np.array(
                [
                    np.bincount(char_ids.ravel(), row.ravel(), _PADDING + 1)
                    for row in d_embedded
                ]
            ).T,
            "lstm": (
                d_gates.reshape(len(inputs), 2, 4 * HIDDEN, -1) @ inputs.swapaxes(2, 3)
            ).sum(0),
            "output": (d_scores @ hidden.swapaxes(2, 3)).sum(0),
            "transitions": d_transitions,
        }

    def _steps(self, char_ids: np.ndarray) -> Iterator[_LstmStep]:
        hidden = cell = np.zeros((2, HIDDEN, char_ids.shape[1]), self.lstm.dtype)
        embedded = self.embedding.take(char_ids, axis=0)
        for t in range(len(char_ids)):
            inputs = np.empty(
                (2, EMBEDDING + HIDDEN + 1, char_ids.shape[1]), cell.dtype
            )
            inputs[0, :EMBEDDING], inputs[1, :EMBEDDING] = (
                embedded[t].T,
                embedded[-1 - t].T,
            )
            inputs[:, EMBEDDING:-1], inputs[:, -1] = hidden, 1
            gates = (self.lstm @ inputs).reshape(2, 4, HIDDEN, -1)
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            gates[:, 3] /= 1 + abs(gates[:, 3])
            prev_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            cell_activation = cell / (1 + abs(cell))
            hidden = gates[:, 2] * cell_activation
            yield _LstmStep(inputs, gates, prev_cell, cell_activation, hidden)

    def _undecided(
        self, char_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score every window and return the positions and emission scores of characters that may be in a span.

        The best path only leaves tag 0 for a segment that outscores it. An upper bound on each character's gain over
        tag 0 prunes positions where that is impossible, without changing the decoded result.
        """
        windows, middle_starts, lengths = _build_windows(char_ids, offsets)
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_incoming = relative_transitions[:, 1:].max(0)[:, None]
        max_exit = relative_transitions[1:, 0].max()
        gain_bounds = [
            np.array(
                [
                    (scores[1:] + max_incoming).max(0) - scores[0]
                    for scores in self._middle_emissions(batch)
                ]
            ).T
            for batch in _iter_window_batches(windows)
        ]
        cumulative_gain = np.r_[
            0, np.concatenate(gain_bounds)[np.arange(WINDOW_MIDDLE) < lengths[:, None]]
        ].cumsum(dtype=float)
        max_segment_gain = np.maximum.accumulate(cumulative_gain[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(cumulative_gain[:-1])
        positions = np.flatnonzero(max_segment_gain + max_exit >= 0)

        # Rescore the few candidate windows to avoid holding every window's scores in memory.
        window_idx = np.searchsorted(middle_starts, positions, "right") - 1
        candidate_idx, batch_idx = np.unique(window_idx, return_inverse=True)
        scores = np.dstack(
            [
                np.array(list(self._middle_emissions(batch)))
                for batch in _iter_window_batches(windows[candidate_idx])
            ]
        )
        return positions, scores[positions - middle_starts[window_idx], :, batch_idx]

    def _middle_emissions(self, char_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows' emission scores for each time step, excluding the margins."""
        output_weights = np.hstack(self.output)
        backward_states = [
            hidden.copy()
            for hidden in self._middle_states(self.lstm[1], char_ids[::-1])
        ]
        for hidden in self._middle_states(self.lstm[0], char_ids):
            yield output_weights @ np.concatenate([hidden, backward_states.pop()])

    def _middle_states(
        self, weights: np.ndarray, char_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one direction's hidden states, excluding the margins. Each step overwrites the yielded array.

        ``_steps`` allocates new arrays because training needs every step. Inference does the same computation in place
        to stay in the CPU cache, and skips the trailing margin, which cannot affect the yielded states.
        """
        inputs = np.ones((EMBEDDING + HIDDEN + 1, char_ids.shape[1]), weights.dtype)
        gates = np.empty((4 * HIDDEN, char_ids.shape[1]), weights.dtype)
        hidden = inputs[EMBEDDING:-1]
        sigmoid_gates = gates[: 3 * HIDDEN]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        hidden[:], cell = 0, np.zeros_like(hidden)
        for t in range(WINDOW_MARGIN + WINDOW_MIDDLE):
            inputs[:EMBEDDING] = self.embedding.take(char_ids[t], axis=0).T
            np.matmul(weights, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            input_gate *= _softsign(candidate, out=hidden)
            cell *= forget_gate
            cell += input_gate
            np.multiply(output_gate, _softsign(cell, out=hidden), out=hidden)
            if t >= WINDOW_MARGIN:
                yield hidden


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    steps: int = 1_200,
    batch: int = 32,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short texts and their spans, which must not overlap. Training is deterministic."""
    rng = np.random.default_rng(seed)
    num_tags = 2 * len(kinds) + 1
    weights = {
        "embedding": rng.normal(0, 0.7, (_PADDING + 1, EMBEDDING)),
        "lstm": rng.normal(0, 0.1, (2, 4 * HIDDEN, EMBEDDING + HIDDEN + 1)),
        "output": rng.normal(0, 0.2, (2, num_tags, HIDDEN)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    # Letters share one initial embedding and digits another. Biases start the gates in their unsaturated range.
    for in_char_class in (str.isalpha, str.isdigit):
        member_ids = [
            char_id for char_id in range(_OTHER) if in_char_class(chr(char_id))
        ] + [_OTHER] * in_char_class("a")
        weights["embedding"][member_ids] = weights["embedding"][member_ids[0]]
    weights["lstm"][:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0], HIDDEN)
    weights = {name: values.astype(np.float32) for name, values in weights.items()}

    tagger = Tagger(tuple(kinds), **weights)
    optimizer = Adam(weights, rate=0.03, steps=steps)
    char_ids, tags = _encode(examples, tagger.kinds)
    for _ in range(steps):
        sample_idx = rng.integers(len(examples), size=batch)
        gradients = tagger.gradients(
            char_ids[:, sample_idx], tags[:, sample_idx], _TRAINING_MARGIN
        )
        norm = (
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients.values()))
            + 1e-6
        )
        optimizer.step({name: gradient / norm for name, gradient in gradients.items()})
    return tagger


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for each non-empty row of ragged scores, using tag 0 as the start and end state."""
    length_order = np.argsort(-np.diff(offsets))
    starts = offsets[length_order]
    lengths = np.diff(offsets)[length_order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for t, num_active in enumerate(active_counts):
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers[starts[:num_active] + t] = path_scores.argmax(1)
        best_scores[:num_active] = path_scores.max(1) + scores[starts[:num_active] + t]
    tags = np.empty(len(scores), np.int64)
    current_tags = (best_scores + transitions[:, 0]).argmax(1)
    for t, num_active in reversed(list(enumerate(active_counts))):
        tags[starts[:num_active] + t] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[
            starts[:num_active] + t, current_tags[:num_active]
        ]
    return tags


def _build_windows(
    char_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's windows as rows, plus the start offset and unpadded length of each window's middle."""
    window_counts = -(-np.diff(offsets) // WINDOW_MIDDLE)
    text_idx = row_indices(offsets_of(window_counts))
    pad_width = WINDOW_MIDDLE + WINDOW_MARGIN
    middle_starts = offsets[text_idx] + WINDOW_MIDDLE * concat_ranges(0, window_counts)
    padded = np.insert(char_ids, np.repeat(offsets, pad_width), _PADDING)
    windows = sliding_window_view(padded, pad_width + WINDOW_MARGIN)[
        middle_starts + (text_idx + 1) * pad_width - WINDOW_MARGIN
    ]
    return (
        windows,
        middle_starts,
        np.minimum(offsets[text_idx + 1] - middle_starts, WINDOW_MIDDLE),
    )


def _iter_window_batches(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of bounded size, with one window per column."""
    return (
        batch.T
        for batch in np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
    )


def _softsign(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write ``values / (1 + abs(values))`` to ``out``, which must not alias ``values``."""
    np.abs(values, out=out)
    out += 1
    return np.divide(values, out, out=out)


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients (expected minus observed counts) using forward-backward."""
    exp_scores = np.exp(scores.astype(float) - scores.max(1, keepdims=True))
    exp_transitions = np.exp(transitions.astype(float))
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    boundary = np.zeros_like(observed[:1])
    boundary[:, 0] = 1
    exp_scores = np.concatenate([boundary, exp_scores, boundary])
    observed = np.concatenate([boundary, observed, boundary])
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for t in range(1, len(exp_scores)):
        incoming = exp_transitions.T @ forward[t - 1]
        exp_scores[t] /= (incoming * exp_scores[t]).sum(0)
        forward[t] = incoming * exp_scores[t]
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], ([0, 2], [0, 2])
    )
    observed_transitions = np.tensordot(observed[:-1], observed[1:], ([0, 2], [0, 2]))
    return (forward * backward - observed)[
        1:-1
    ], expected_transitions - observed_transitions


def _encode(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode examples as character IDs and BIO tags, one per column, padded on both sides to equal length."""
    length = max(len(text) for text, _ in examples) + 2
    char_ids = np.full((length, len(examples)), _PADDING, np.uint8)
    tags = np.zeros((length, len(examples)), np.uint8)
    for column, (text, spans) in enumerate(examples):
        left_pad = (length - len(text)) // 2
        char_ids[left_pad : left_pad + len(text), column] = np.minimum(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), _OTHER
        )
        for kind, start, end in spans:
            tags[left_pad + start : left_pad + end, column] = 2 * kinds.index(kind) + 2
            tags[left_pad + start, column] -= 1
    return char_ids, tags
