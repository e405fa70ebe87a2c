"""Character-level BiLSTM-CRF sequence tagger, implemented in NumPy.

Arrays have shape (position, feature, window), so one time step over a batch of windows is a single
matrix multiplication. Tags use BIO encoding: 0 is O, and 2k + 1 and 2k + 2 are B and I for kind k.
B can only follow O, and I can only follow B or I of the same kind. Invalid transitions are given
IMPOSSIBLE_SCORE in the CRF transition matrix, `moves`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from quayside.llm.words import offsets, ranges

Span = tuple[int, int, str]
Weights = dict[str, np.ndarray]

# Characters are encoded by ASCII code. All non-ASCII characters share one code.
NOT_ASCII = 128
BYTE_TO_CODE = bytes(min(byte, NOT_ASCII) for byte in range(256))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
PADDING_CODE = ord("\n")

WINDOW, MARGIN = 512, 40
WINDOW_BATCH_SIZE = 1040
CACHE_LINE_BYTES = 64
IMPOSSIBLE_SCORE = -10_000


@dataclass(frozen=True)
class TrainingConfig:
    embedding: int = 8
    hidden: int = 16
    n_steps: int = 500
    batch_windows: int = 48
    window: int = 112
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        config: TrainingConfig = TrainingConfig(),
    ):
        """Maximise the likelihood of the labelled spans using Adam on randomly sampled windows."""
        kinds = tuple(sorted({kind for _, spans in examples for *_, kind in spans}))
        codes, tags = _encode_examples(examples, kinds, config.window)
        rng = np.random.default_rng(config.seed)
        weights = _initial_weights(2 * len(kinds) + 1, config, rng)
        first_moments, second_moments = (
            {name: 0 * w for name, w in weights.items()} for _ in range(2)
        )
        for step in range(1, config.n_steps + 1):
            starts = rng.integers(
                len(codes) - config.window + 1, size=config.batch_windows
            )
            indices = starts + np.arange(config.window)[:, None]
            _, gradients = loss_and_gradients(weights, codes[indices], tags[indices])
            grad_norm = (
                sum(float(np.square(g).sum()) for g in gradients.values()) ** 0.5
            )
            learning_rate = config.rate * min(1, 2 * (1 - (step - 1) / config.n_steps))
            for name, gradient in gradients.items():
                gradient = gradient / max(1, grad_norm / 10)
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.02 * (gradient**2 - second_moments[name])
                rms = np.sqrt(second_moments[name] / (1 - 0.98**step)) + 1e-6
                weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / rms
                )
        return cls(kinds, weights)

    def find(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each UTF-8 text, as code point offsets.

        Windows overlap by 2 * MARGIN. Spans that lie entirely in a window's margin are dropped,
        and overlapping predictions are merged per text.
        """
        encoded = [text.translate(BYTE_TO_CODE, CONTINUATION_BYTES) for text in texts]
        padding = bytes([PADDING_CODE]) * WINDOW
        stride = WINDOW - 2 * MARGIN
        codes = np.frombuffer(padding.join([b"", *encoded, b""]), np.uint8)
        lengths = np.array([len(text) for text in encoded], np.int64)
        n_windows = -(-lengths // stride)
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        window_offsets = ranges(0 * n_windows, n_windows) * stride - MARGIN
        starts = offsets(lengths + WINDOW)[text_ids] + WINDOW + window_offsets

        predictions = [[] for _ in texts]
        for i in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch_starts = starts[i : i + WINDOW_BATCH_SIZE]
            windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[
                batch_starts
            ]
            tags = decode(
                compute_emissions(self.weights, windows.T), self.weights["moves"]
            )
            for window, start, end, kind in _tags_to_spans(tags):
                text_id = text_ids[i + window]
                offset = int(window_offsets[i + window])
                span = max(start + offset, 0), min(end + offset, len(encoded[text_id]))
                if end > MARGIN and start < WINDOW - MARGIN and span[0] < span[1]:
                    predictions[text_id].append((*span, self.kinds[kind]))
        return [_merge_overlapping_spans(spans) for spans in predictions]


def compute_emissions(
    weights: Weights, codes: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute per-position tag scores, saving activations for backprop in `cache` if given."""
    (length, n_windows), (n_tags, n_hidden) = codes.shape, weights["tags"].shape[1:]
    dtype = weights["gates"].dtype
    embedding = weights["characters"]
    codes = np.ascontiguousarray(codes, np.intp)
    emissions = _allocate_aligned((length, n_tags, n_windows), dtype)
    for direction, positions in enumerate([range(length), reversed(range(length))]):
        # The sigmoid is computed as (1 + tanh) / 2. The sigmoid gates and hidden state are stored
        # doubled, and the weights applied to the hidden state are halved to compensate.
        w_gates = weights["gates"][direction].copy()
        w_tags = weights["tags"][direction] / 2
        w_gates[:, :n_hidden] /= 2
        sizes = w_gates.shape[1], 4 * n_hidden, n_hidden, n_hidden, n_tags
        inputs, gates, cell, cell_tanh, logits = (
            _allocate_aligned((n, n_windows), dtype) for n in sizes
        )
        inputs[:-1], inputs[-1], cell[:] = 0, 1, 0
        hidden = inputs[:n_hidden]
        char_embedding = inputs[n_hidden:-1]
        sigmoid_gates, (in_gate, forget_gate, out_gate, candidate) = gates[
            : 3 * n_hidden
        ], np.split(gates, 4)
        bias = np.tile(weights["bias"][:, None], n_windows)
        for t in positions:
            embedding.take(codes[t], axis=1, out=char_embedding, mode="clip")
            np.tanh(np.matmul(w_gates, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            if cache is not None:
                step_inputs = (
                    np.concatenate([hidden / 2, inputs[n_hidden:]]),
                    cell.copy(),
                )
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=cell_tanh)
            cell *= 0.5
            np.multiply(out_gate, np.tanh(cell, out=cell_tanh), out=hidden)
            np.matmul(w_tags, hidden, out=logits)
            np.add(logits, emissions[t] if direction else bias, out=emissions[t])
            if cache is not None:
                cache.append(
                    (
                        *step_inputs,
                        np.concatenate([sigmoid_gates / 2, candidate]),
                        cell_tanh.copy(),
                    )
                )
    return emissions


def decode(emissions: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags, with shape (window, position), using Viterbi decoding."""
    tags = np.zeros((emissions.shape[2], len(emissions)), np.int8)
    windows_with_spans = np.flatnonzero(_best_gain(emissions, moves) > 0)
    if len(windows_with_spans):
        path_scores = emissions[:, :, windows_with_spans]
        for t in range(1, len(path_scores)):
            path_scores[t] += (path_scores[t - 1][:, None] + moves[:, :, None]).max(
                axis=0
            )
        to_next_tag = 0
        for t in reversed(range(len(path_scores))):
            tags[windows_with_spans, t] = best_tags = (
                path_scores[t] + to_next_tag
            ).argmax(axis=0)
            to_next_tag = moves[:, best_tags]
    return tags


def loss_and_gradients(
    weights: Weights, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood per window and its gradient for each weight."""
    cache = []
    length = len(codes)
    n_hidden = weights["tags"].shape[2]
    loss, d_emissions, d_moves = _crf_loss_and_gradients(
        compute_emissions(weights, codes, cache), weights["moves"], tags
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients |= {"moves": d_moves, "bias": d_emissions.sum(axis=(0, 2))}
    for direction, order in enumerate([slice(None), slice(None, None, -1)]):
        steps = cache[direction * length :][:length]
        inputs, prev_cells, gates, cell_tanh = (
            np.stack(values) for values in zip(*steps)
        )
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=1)
        w_gates = weights["gates"][direction]
        d_logits = d_emissions[order]
        d_outputs = weights["tags"][direction].T @ d_logits
        dh_dc = out_gate * (1 - cell_tanh**2)
        d_gates = np.stack(
            [
                2 * in_gate * (1 - in_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cells,
                2 * out_gate * (1 - out_gate) * cell_tanh,
                in_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        d_cell = d_hidden_next = 0
        for t in reversed(range(length)):
            d_hidden = d_outputs[t] + d_hidden_next
            d_cell = d_cell + d_hidden * dh_dc[t]
            d_gates[t] *= (d_cell, d_cell, d_hidden, d_cell)
            d_hidden_next = w_gates[:, :n_hidden].T @ d_gates[t].reshape(
                4 * n_hidden, -1
            )
            d_cell = d_cell * forget_gate[t]
        d_gates = d_gates.reshape(gates.shape)
        gradients["gates"][direction] = (d_gates @ inputs.mT).sum(axis=0)
        gradients["tags"][direction] = (d_logits @ (out_gate * cell_tanh).mT).sum(
            axis=0
        )
        d_embeddings = (w_gates[:, n_hidden:-1].T @ d_gates).swapaxes(0, 1)
        for row, values in zip(gradients["characters"], d_embeddings):
            row += np.bincount(codes[order].ravel(), values.ravel(), len(row))
    return loss, gradients


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised array aligned to a cache line, for faster SIMD operations."""
    buffer = np.empty(math.prod(shape) + CACHE_LINE_BYTES, dtype)
    start = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + math.prod(shape)].reshape(shape)


def _best_gain(emissions: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Return each window's best path score minus its all-O score, using only valid transitions."""
    moves = moves - moves[0, 0]
    o_to_b = moves[0, 1::2, None]
    any_to_o = moves[:, :1]
    b_to_i = moves.diagonal(1)[1::2, None]
    i_to_i = moves.diagonal()[2::2, None]
    best = emissions[0] - emissions[0, 0]
    for emission in emissions[1:]:
        gain = emission - emission[0]
        gain[1::2] += best[0] + o_to_b
        gain[2::2] += np.maximum(best[1::2] + b_to_i, best[2::2] + i_to_i)
        gain[0] = (best + any_to_o).max(axis=0)
        best = gain
    return best.max(axis=0)


def _crf_loss_and_gradients(emissions: np.ndarray, moves: np.ndarray, tags: np.ndarray):
    """Compute the CRF loss and its emission and transition gradients by scaled forward-backward."""
    length, n_tags, n_windows = emissions.shape
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted, dtype=float)
    exp_moves = np.exp(moves, dtype=float)
    alpha = exp_emissions.copy()
    beta = np.ones_like(exp_emissions)
    scales = np.empty((length, n_windows))
    for t in range(length):
        if t:
            alpha[t] *= exp_moves.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    weighted_beta = exp_emissions / scales[:, None]
    for t in range(length - 1, 0, -1):
        weighted_beta[t] *= beta[t]
        beta[t - 1] = exp_moves @ weighted_beta[t]

    one_hot_tags = tags[:, None] == np.arange(n_tags)[:, None]
    n_transitions = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    )
    n_transitions = n_transitions.reshape(moves.shape)
    loss = (
        np.log(scales).sum()
        - shifted[one_hot_tags].sum()
        - (n_transitions * moves).sum()
    )
    d_emissions = (alpha * beta - one_hot_tags) / n_windows
    d_moves = (
        exp_moves * (alpha[:-1] @ weighted_beta[1:].mT).sum(axis=0) - n_transitions
    ) / n_windows
    return (
        loss / n_windows,
        d_emissions.astype(emissions.dtype),
        d_moves.astype(emissions.dtype),
    )


def _initial_weights(
    n_tags: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    """Initialise weights, with one starting embedding per character class to aid generalisation."""
    n_hidden = config.hidden
    n_inputs = config.hidden + config.embedding + 1
    char_classes = np.arange(NOT_ASCII + 1)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[: ord(" ")], char_classes[NOT_ASCII] = ord(" "), ord("a")
    weights = {
        "characters": rng.normal(0, 1, (config.embedding, len(char_classes)))[
            :, char_classes
        ],
        "gates": rng.normal(0, 0.5 / n_inputs**0.5, (2, 4 * n_hidden, n_inputs)),
        "tags": rng.normal(0, 0.1, (2, n_tags, n_hidden)),
        "bias": np.where(np.arange(n_tags), -2, 0),
        "moves": np.full((n_tags, n_tags), IMPOSSIBLE_SCORE),
    }
    weights["gates"][:, n_hidden : 2 * n_hidden, -1] = np.linspace(0, 1.5, n_hidden)
    weights["moves"][:, 0] = weights["moves"][0, 1::2] = 0
    for inside_tag in range(2, n_tags, 2):
        weights["moves"][inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return {
        name: np.ascontiguousarray(values, np.float32)
        for name, values in weights.items()
    }


def _encode_examples(examples, kinds: tuple[str, ...], window_size: int):
    """Encode examples as concatenated character codes and BIO tags, separated by padding.

    If two spans are adjacent, the last character of the first is tagged O.
    """
    codes = [bytes([PADDING_CODE]) * window_size]
    tags = [np.zeros(window_size, np.intp)]
    for i, (text, spans) in enumerate(examples):
        padding = bytes([PADDING_CODE]) * (2 if i % 16 else MARGIN)
        codes.append(
            text.encode().translate(BYTE_TO_CODE, CONTINUATION_BYTES) + padding
        )
        tags.append(np.zeros(len(codes[-1]), np.intp))
        for start, end, kind in _merge_overlapping_spans(spans):
            tags[-1][start - 1] = 0
            tags[-1][start:end] = 2 * kinds.index(kind) + 1
            tags[-1][start + 1 : end] += 1
    return np.frombuffer(b"".join(codes), np.uint8), np.concatenate(tags)


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Convert BIO tags to (window, start, end, kind) tuples."""
    windows, positions = np.nonzero(tags)
    kinds, is_inside = np.divmod(tags[windows, positions] - 1, 2)
    continues_span = is_inside.astype(bool)
    continues_span[:1] = False
    continues_span[1:] &= (
        (np.diff(windows) == 0) & (np.diff(positions) == 1) & (np.diff(kinds) == 0)
    )
    start_idx = np.flatnonzero(~continues_span)
    ends = positions[start_idx] + np.diff(start_idx, append=len(positions))
    return zip(
        *(
            c.tolist()
            for c in (windows[start_idx], positions[start_idx], ends, kinds[start_idx])
        )
    )


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the longer span."""
    merged = []
    for start, end, kind in sorted(spans):
        if merged and start < merged[-1][1]:
            prev_start, prev_end, prev_kind = merged.pop()
            kind = kind if end - start > prev_end - prev_start else prev_kind
            start, end = prev_start, max(end, prev_end)
        merged.append((start, end, kind))
    return merged
