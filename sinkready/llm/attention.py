"""A single-layer causal self-attention network over subword ids, with backpropagation, in NumPy.

The model is small enough to train on and score a whole corpus on CPUs:

- With a single head, the key projection is absorbed into the query projection and the value
  projection into the feed-forward layer, so embeddings serve as keys and values. Position is encoded
  as a relative position bias.
- The network predicts the *class* of the next subword, and the subword's probability within its class
  comes from corpus counts (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Frequent
  subwords get their own class. The product is a distribution over the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sinkready.llm.batches import lengths_to_bounds

_WINDOWS_PER_BATCH = 128
_CACHE_LINE_BYTES = 64
_MAX_EXP_SUM = 1e15
_TINY = np.finfo(np.float32).tiny

# Dense matrix products are split into this many blocks, each small enough for BLAS to skip its packing step.
_NUM_BLOCKS = 16


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Windows hold ``window`` subwords and advance by ``stride``. Only the last ``stride`` of each are predicted.
    """

    window: int = 24
    stride: int = 16
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embedded_subwords: int = 2048

    def __post_init__(self):
        if not 0 < self.stride < self.window or self.classes < 4:
            raise ValueError(
                "windows must overlap, and there must be at least 4 classes"
            )

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight tensor. The last row of ``feed_forward`` is its bias."""
        return {
            "embedding": (self.classes + self.embedded_subwords, self.width),
            "query": (self.width, self.width),
            "feed_forward": (2 * self.width + 1, self.hidden),
            "output": (self.hidden, self.classes),
            "output_bias": (1, self.classes),
            "distance": (self.window,),
        }

    def parts(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into named tensor views."""
        shapes = self.shapes()
        segments = np.split(flat_weights, np.cumsum([*map(math.prod, shapes.values())]))
        return {
            name: segment.reshape(shapes[name])
            for name, segment in zip(shapes, segments)
        }


class Network:
    """The model's weights and subword-to-class mapping.

    ``counts`` holds the subword frequencies in the training text. The last subword is the end-of-text token.
    """

    def __init__(
        self,
        arch: Architecture,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        seed: int,
    ):
        self.shape, self.end = arch, len(counts) - 1
        smoothed_counts = counts + 0.5 * min(1, counts.sum() / len(counts) / 50) + 1e-6
        self.class_of = _assign_frequency_classes(
            smoothed_counts, is_word_start, arch.classes
        )
        class_counts = np.bincount(self.class_of, smoothed_counts, arch.classes)
        self.log_share = np.log(smoothed_counts / class_counts[self.class_of])
        self.row_of = self.class_of.copy()
        frequent_ids = np.argsort(-smoothed_counts, kind="stable")[
            : arch.embedded_subwords
        ]
        self.row_of[frequent_ids] = arch.classes + np.arange(len(frequent_ids))

        self.weights = np.zeros(sum(map(math.prod, arch.shapes().values())), np.float32)
        params = arch.parts(self.weights)
        rng = np.random.default_rng(seed)
        for name, scale in (
            ("embedding", 0.3),
            ("query", 0.05),
            ("feed_forward", 0.3),
            ("output", 0.05),
        ):
            params[name][:] = rng.normal(0, scale, params[name].shape)
        params["distance"][:] = -0.7 * np.abs(np.arange(arch.window) - 1)
        params["feed_forward"][-1], params["output_bias"][:] = 0, np.log(
            class_counts / class_counts.mean()
        )

    def windows(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows of ``window + 1`` ids, whose last ``stride`` ids are the targets.

        Return the windows, the number of non-padding targets in each, and each text's window bounds.
        Every id is a target in exactly one window. Texts are padded on both sides with end-of-text tokens.
        """
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(bounds)
        row_counts = -(-lengths // stride)
        row_bounds = lengths_to_bounds(row_counts)
        left_pad = window + 1 - stride
        starts = row_bounds * stride + left_pad * np.arange(len(bounds))
        padded = np.full(starts[-1] + window + 1, self.end, ids.dtype)
        for start, text_ids in zip(
            (starts + left_pad).tolist(), np.split(ids, bounds[1:-1])
        ):
            padded[start : start + len(text_ids)] = text_ids
        offsets = (
            np.arange(row_bounds[-1]) - np.repeat(row_bounds[:-1], row_counts)
        ) * stride
        n_valid = np.minimum(np.repeat(lengths, row_counts) - offsets, stride)
        return (
            sliding_window_view(padded, window + 1)[
                np.repeat(starts[:-1], row_counts) + offsets
            ],
            n_valid,
            row_bounds,
        )

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text."""
        windows, n_valid, row_bounds = self.windows(ids, bounds)
        log_probs = np.concatenate(
            [batch.log_probabilities() for batch in Batch(self).over(windows, n_valid)]
        )[: len(windows)]
        return np.add.reduceat(log_probs, row_bounds[:-1])


class Batch:
    """The network's activations for a fixed number of windows.

    The layers are so small that memory traffic costs more than computation. Every step therefore
    writes into a preallocated, aligned buffer that stays in the CPU cache.
    """

    def __init__(self, network: Network):
        self.network = network
        self.shape = network.shape
        arch = network.shape
        self.flat_gradient = _aligned_zeros(
            network.weights.shape, network.weights.dtype
        )
        self.w, self.g = arch.parts(network.weights), arch.parts(self.flat_gradient)
        dtype = network.weights.dtype
        n_positions = _WINDOWS_PER_BATCH * arch.stride

        distances = (
            np.arange(arch.window - arch.stride, arch.window)[:, None]
            - np.arange(arch.window)
        ).ravel()
        self.distances = np.maximum(distances, 0)
        self.mask = np.where(distances < 0, -np.inf, 0).astype(dtype)
        self.cells = np.arange(self.w["embedding"].size).reshape(-1, arch.width)
        self.first_logits = np.arange(n_positions) * arch.classes
        self.place_ones = np.ones(n_positions, dtype)
        self.window_ones = np.ones(arch.window, dtype)
        self.width_to_window = np.ones((arch.width, arch.window), dtype)

        def allocate_buffers(count: int, n_rows: int, n_cols: int) -> list[np.ndarray]:
            return [
                _aligned_zeros((_WINDOWS_PER_BATCH, n_rows, n_cols), dtype)
                for _ in range(count)
            ]

        self.keys, self.spare_keys = allocate_buffers(2, arch.window, arch.width)
        (self.keys_across,) = allocate_buffers(1, arch.width, arch.window)
        self.own, self.queries, self.attended, self.spare_own = allocate_buffers(
            4, arch.stride, arch.width
        )
        self.attention, self.scores, self.spare_scores = allocate_buffers(
            3, arch.stride, arch.window
        )
        self.hidden, self.spare_hidden = allocate_buffers(2, arch.stride, arch.hidden)
        (self.odds,) = allocate_buffers(1, arch.stride, arch.classes)
        self.slab_bias, self.slab_zeros = _aligned_zeros(
            (2, n_positions // _NUM_BLOCKS, arch.hidden), dtype
        )

    def over(self, windows: np.ndarray, n_valid: np.ndarray) -> Iterator[Batch]:
        """Run the forward pass on each mini-batch and yield ``self``. The last is padded with empty windows."""
        n_padding = -len(windows) % _WINDOWS_PER_BATCH
        windows = np.pad(windows, ((0, n_padding), (0, 0)))
        valid_mask = (
            np.arange(self.shape.stride) < np.pad(n_valid, (0, n_padding))[:, None]
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            self.is_real = valid_mask[batch_slice]
            self._attend(windows[batch_slice, :-1].astype(np.intp))
            self._predict(
                windows[batch_slice, -self.shape.stride :].astype(np.intp).ravel()
            )
            yield self

    def _attend(self, context_ids: np.ndarray) -> None:
        w = self.w
        self.rows = self.network.row_of.take(context_ids)
        w["embedding"].take(self.rows, axis=0, out=self.keys, mode="clip")
        self.own[:] = self.keys[:, -self.shape.stride :]
        self.keys_across[:] = self.keys.mT
        _dense(self.own, w["query"], self.queries)

        def compute_scores() -> np.ndarray:
            scores = np.matmul(
                self.queries, self.keys_across, out=self.attention
            ).reshape(_WINDOWS_PER_BATCH, -1)
            scores += w["distance"].take(self.distances) + self.mask
            return self.attention

        # Leave the attention weights unnormalised: the narrower attention output is cheaper to scale.
        self.attention_scale = 1 / _exponentiate(compute_scores, self.window_ones)
        _scale(
            np.matmul(self.attention, self.keys, out=self.attended),
            self.attention_scale,
        )

    def _predict(self, next_ids: np.ndarray) -> None:
        w, width = self.w, self.shape.width
        _dense(self.own, w["feed_forward"][:width], self.hidden)
        self.hidden += _dense(
            self.attended, w["feed_forward"][width:-1], self.spare_hidden
        )
        self.slab_bias[:] = w["feed_forward"][-1]
        hidden = _split_into_blocks(self.hidden)
        hidden += self.slab_bias
        np.maximum(hidden, self.slab_zeros, out=hidden)

        # Class probability is odds * prior / total, which avoids a pass over the logits to add the bias.
        self.priors = np.exp(w["output_bias"][0])
        self.totals = _exponentiate(
            lambda: _dense(self.hidden, w["output"], self.odds), self.priors
        )
        target_classes = self.network.class_of.take(next_ids)
        self.next_ids, self.targets = next_ids, self.first_logits + target_classes
        self.target_totals = self.totals / self.priors.take(target_classes)

    def log_probabilities(self) -> np.ndarray:
        """Return the total log-probability of each window's non-padding targets."""
        log_probs = self.network.log_share.take(self.next_ids)
        log_probs += np.log(
            np.maximum(self.odds.take(self.targets) / self.target_totals, _TINY)
        )
        return np.vecdot(log_probs.reshape(self.is_real.shape), self.is_real)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over non-padding targets.

        The result has the layout of the flat weight vector. The backward pass overwrites the activation buffers.
        """
        self._attention_gradient(self._prediction_gradient())
        return self.flat_gradient

    def _prediction_gradient(self) -> np.ndarray:
        """Backpropagate through both dense layers and return the gradient of the hidden pre-activations."""
        w, g, width = self.w, self.g, self.shape.width
        # The logit gradient is errors * priors * scale. The factors are applied to narrower matrices.
        errors = self.odds
        scale = self.is_real.ravel() / (
            self.totals * int(np.count_nonzero(self.is_real))
        )
        errors.put(self.targets, errors.take(self.targets) - self.target_totals)
        relu_mask = self.hidden > 0
        g["output_bias"][:] = scale @ errors.reshape(len(scale), -1) * self.priors
        g["output"][:] = (
            _dense_weight_gradient(_scale(self.hidden, scale), errors) * self.priors
        )

        grad_hidden = _scale(
            _dense(errors, (w["output"] * self.priors).T, self.hidden), scale
        )
        self.spare_hidden[:] = relu_mask.view(np.uint8)
        grad_hidden *= self.spare_hidden
        g["feed_forward"][:width] = _dense_weight_gradient(self.own, grad_hidden)
        g["feed_forward"][width:-1] = _dense_weight_gradient(self.attended, grad_hidden)
        g["feed_forward"][-1] = self.place_ones @ grad_hidden.reshape(len(scale), -1)
        return grad_hidden

    def _attention_gradient(self, grad_hidden: np.ndarray) -> None:
        """Compute the gradients of the position bias, the query projection and the embeddings."""
        w, g, width = self.w, self.g, self.shape.width
        grad_attended = _scale(
            _dense(grad_hidden, w["feed_forward"][width:-1].T, self.spare_own),
            self.attention_scale,
        )
        grad_scores = np.matmul(grad_attended, self.keys_across, out=self.scores)
        self.attended *= grad_attended
        grad_scores -= _dense(self.attended, self.width_to_window, self.spare_scores)
        grad_scores *= self.attention
        grad_pair_bias = self.place_ones[:_WINDOWS_PER_BATCH] @ grad_scores.reshape(
            _WINDOWS_PER_BATCH, -1
        )
        g["distance"][:] = np.bincount(self.distances, grad_pair_bias)

        grad_queries = np.matmul(grad_scores, self.keys, out=self.attended)
        g["query"][:] = _dense_weight_gradient(self.own, grad_queries)
        grad_keys = np.matmul(self.attention.mT, grad_attended, out=self.keys)
        grad_keys += np.matmul(grad_scores.mT, self.queries, out=self.spare_keys)
        grad_inputs = _dense(grad_hidden, w["feed_forward"][:width].T, self.own)
        grad_inputs += _dense(grad_queries, w["query"].T, self.spare_own)
        grad_keys[:, -self.shape.stride :] += grad_inputs
        g["embedding"].fill(0)
        np.add.at(
            g["embedding"].ravel(),
            self.cells.take(self.rows, axis=0).ravel(),
            grad_keys.ravel(),
        )


class Trainer:
    """Adam optimiser that updates a network's weights in place."""

    def __init__(self, network: Network, rate: float, seed: int):
        self.network = network
        self._rate = rate
        self._random = np.random.default_rng(seed)
        self._mean, self._square = (
            _aligned_zeros(network.weights.shape, network.weights.dtype)
            for _ in range(2)
        )
        self._steps = 0

    def learn(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Train for one epoch on the shuffled windows of the given texts."""
        windows, n_valid, _ = self.network.windows(ids, bounds)
        order = self._random.permutation(len(windows))
        for batch in Batch(self.network).over(windows[order], n_valid[order]):
            self._step(batch.gradient())

    def _step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update. Moments are stored as decayed sums and normalised through the step size."""
        # The tiny offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        gradient += 1e-15
        self._steps += 1
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        update = np.sqrt(self._square, out=gradient)
        update += 1e-6
        np.divide(self._mean, update, out=update)
        update *= step_size
        self.network.weights -= update


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def _split_into_blocks(values: np.ndarray) -> np.ndarray:
    return values.reshape(_NUM_BLOCKS, -1, values.shape[-1])


def _dense(inputs: np.ndarray, weights: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.matmul(
        _split_into_blocks(inputs),
        np.ascontiguousarray(weights),
        out=_split_into_blocks(out),
    )
    return out


def _dense_weight_gradient(inputs: np.ndarray, grad_outputs: np.ndarray) -> np.ndarray:
    """Compute a dense layer's weight gradient from its inputs and output gradient."""
    return (_split_into_blocks(inputs).mT @ _split_into_blocks(grad_outputs)).sum(0)


def _scale(values: np.ndarray, row_factors: np.ndarray) -> np.ndarray:
    rows = values.reshape(len(row_factors), -1)
    rows *= row_factors[:, None]
    return values


def _exponentiate(
    compute_logits: Callable[[], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Exponentiate the output of ``compute_logits`` in place and return weighted sums along its last axis.

    If a sum is close to overflow or underflow, recompute the logits and subtract each row's maximum first.
    """
    logits = compute_logits().reshape(-1, len(weights))
    with np.errstate(over="ignore", invalid="ignore"):
        exp_sums = np.exp(logits, out=logits) @ weights
    if 1 / _MAX_EXP_SUM < exp_sums.min() and exp_sums.max() < _MAX_EXP_SUM:
        return exp_sums
    logits = compute_logits().reshape(-1, len(weights))
    logits -= logits.max(axis=1, keepdims=True)
    return np.exp(logits, out=logits) @ weights


def _assign_frequency_classes(
    counts: np.ndarray, is_word_start: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bin subwords by descending frequency into classes of roughly equal total count.

    Half of the classes are for word-initial subwords and half for the rest.
    """
    assignments = np.zeros(len(counts), np.intp)
    for mask, class_ids in zip(
        (is_word_start, ~is_word_start), np.array_split(np.arange(n_classes), 2)
    ):
        unassigned = np.flatnonzero(mask)[np.argsort(-counts[mask], kind="stable")]
        if len(unassigned) < len(class_ids):
            raise ValueError("the vocabulary has too few subwords for so many classes")
        for i, class_id in enumerate(class_ids):
            classes_left = len(class_ids) - i
            cum_counts = np.cumsum(counts[unassigned])
            size = min(
                np.searchsorted(cum_counts, cum_counts[-1] / classes_left) + 1,
                len(unassigned) - classes_left + 1,
            )
            assignments[unassigned[:size]], unassigned = class_id, unassigned[size:]
    return assignments
