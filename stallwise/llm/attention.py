"""A small causal self-attention model over subword ids, with backpropagation, in numpy.

The model has one block: every position attends to itself and to earlier positions in its window,
with a recency bias (Press, Smith and Lewis, "Train short, test long", 2022), and the attention
output is added to its embedding as a residual. A full-vocabulary softmax would cost a hundred
times as much as the rest of the model, so the block predicts the next subword's class (Goodman,
"Classes for fast maximum entropy training", 2001). The subword's probability within its class is
estimated from corpus unigram and bigram counts.

Each text is split into overlapping windows. The overlap is only context, so each subword is
predicted exactly once. Arrays have their long axis last wherever numpy reduces or broadcasts over
them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stallwise.llm.batches import lengths_to_offsets

# Windows per step, sized so that one step's arrays fit in the CPU cache.
BATCH_WINDOWS = 96

# The bigram table has one entry per pair of embeddings and is broadcast; this caps it at 64 MB.
MAX_EMBEDDINGS = 4096

# Attention weights decay by this factor for each position of distance from the query.
_RECENCY_BIAS = 0.6

# Decay rate of RMSprop's moving average of squared gradients.
_DECAY_RATE = 0.99

# Converts logits to base 2, since np.exp2 is faster than np.exp.
_BITS_PER_NAT = 1 / math.log(2)

# Columns per chunk in the output layer, sized so that BLAS multiplies them without copying.
_CHUNK_SIZE = 768


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions.

    The ``own_embeddings`` most frequent subwords get a dedicated embedding; the rest share one per
    class.
    """

    width: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 64
    own_embeddings: int = 2048

    def __post_init__(self) -> None:
        if self.width < 2 or self.width % 2:
            raise ValueError("the width must be even and positive")
        if self.classes < 1 or not 0 <= self.overlap < self.window:
            raise ValueError("a model needs a class, and a window beyond its overlap")
        if not 0 <= self.own_embeddings < MAX_EMBEDDINGS - self.classes:
            raise ValueError(
                f"classes and own embeddings must be fewer than {MAX_EMBEDDINGS}"
            )

    @property
    def stride(self) -> int:
        return self.window - self.overlap


class _WeightViews(NamedTuple):
    """Views into the flat weight vector. The last column of ``output`` is its bias."""

    embeddings: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    """Forward pass activations.

    ``inputs`` has axes (window, position, feature). The rest have one column per target id.
    """

    inputs: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray


_ones = cache(np.ones)


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return _ones(len(matrix), matrix.dtype) @ matrix


def _tanh_derivative(outputs: np.ndarray) -> np.ndarray:
    """Compute the derivative of tanh from its outputs, overwriting them in place."""
    outputs *= outputs
    return np.subtract(1, outputs, out=outputs)


class AttentionModel:
    """Non-trainable model state. Weights are passed as one flat vector, which is easy to average.

    ``counts`` holds each subword's corpus frequency, and ``alpha_order`` lists the subwords in
    alphabetical order. Classes are equal-frequency bins over that order, so they group subwords by
    prefix.
    """

    def __init__(
        self, counts: np.ndarray, alpha_order: np.ndarray, shape: ModelShape
    ) -> None:
        self.shape, self.padding = shape, len(counts)
        # Witten-Bell smoothing: reserve mass for unseen subwords at the observed rate of new ones.
        probs = counts + max(np.count_nonzero(counts), 1) / len(counts)
        probs /= probs.sum()
        cdf_midpoints = np.empty(len(counts))
        cdf_midpoints[alpha_order] = (
            np.cumsum(probs[alpha_order]) - probs[alpha_order] / 2
        )
        classes = np.unique(
            (cdf_midpoints * shape.classes).astype(int), return_inverse=True
        )[1]
        class_probs = np.bincount(classes, probs)

        # Each of these lookup tables has an extra entry for the padding id.
        self._classes = np.append(classes, 0)
        self._log_in_class = np.append(np.log(probs / class_probs[classes]), 0)
        self._rows = np.append(classes, len(class_probs))
        frequent_ids = np.argsort(-counts, kind="stable")[: shape.own_embeddings]
        self._rows[frequent_ids] = len(class_probs) + 1 + np.arange(len(frequent_ids))
        self._log_priors = np.log(class_probs).astype(np.float32)

        n_rows = int(self._rows.max()) + 1
        square = (shape.width, shape.width)
        self._layout = [
            (n_rows, shape.width),
            square,
            square,
            (len(class_probs), shape.width + 1),
        ]
        # Bigrams are keyed by embedding row, so the model shape alone bounds their number.
        self.pair_kinds = n_rows * n_rows

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return random weights with a zeroed output layer, giving the unigram distribution."""
        size = sum(map(math.prod, self._layout))
        weights = np.random.default_rng(seed).normal(0, self.shape.width**-0.5, size)
        params = self._parts(weights)
        params.output[:] = 0
        return weights.astype(np.float32)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sliding windows of the texts and the index of each text's first window.

        Texts must be non-empty. Each row holds a window's inputs plus one more id; its last
        ``stride`` ids are the targets.
        """
        pad = self.shape.overlap + 1
        stride = self.shape.stride
        counts = -(-np.diff(offsets) // stride)
        starts = lengths_to_offsets(pad + counts * stride)
        row_offsets = lengths_to_offsets(counts)
        padded = np.full(starts[-1], self.padding, np.int32)
        for dest, start, end in zip(
            starts.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded[dest + pad : dest + pad + end - start] = ids[start:end]
        idx = np.arange(row_offsets[-1]) * stride + np.repeat(
            np.arange(len(counts)) * pad, counts
        )
        return sliding_window_view(padded, pad + stride)[idx], row_offsets[:-1]

    def count_pairs(self, windows: np.ndarray, pair_counts: np.ndarray) -> None:
        """Accumulate (previous id, target) bigrams into ``pair_counts``, of size ``pair_kinds``."""
        for start in range(0, len(windows), BATCH_WINDOWS):
            np.add.at(
                pair_counts, self._pairs(windows[start : start + BATCH_WINDOWS]), 1
            )

    def log_lifts(self, pair_counts: np.ndarray) -> np.ndarray:
        """Return the log ratio of bigram to unigram within-class probability for each bigram.

        Uses Witten-Bell smoothing: the unigram distribution is weighted by the number of distinct
        class members seen after the first subword, so probabilities still sum to 1 and none is 0.
        """
        n_rows = self._layout[0][0]
        classes = np.zeros(n_rows, np.intp)
        classes[self._rows] = self._classes
        one_hot = np.eye(len(self._log_priors), dtype=np.float32)[classes]
        unigram_probs = np.bincount(
            self._rows[:-1], np.exp(self._log_in_class[:-1]), n_rows
        )

        lifts = pair_counts.reshape(n_rows, n_rows).astype(np.float32)
        lifts[:, self._rows[self.padding]] = 0
        n_total = lifts @ one_hot
        n_distinct = np.maximum(np.sign(lifts) @ one_hot, 1)
        np.divide(lifts, unigram_probs, out=lifts, where=unigram_probs > 0)
        lifts += n_distinct[:, classes]
        lifts /= (n_total + n_distinct)[:, classes]
        return np.log(lifts, out=lifts).ravel()

    def log_probabilities(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        log_lifts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the total natural log probability of each window's target ids."""
        params = self._parts(weights)
        sums = np.empty(len(windows))
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = windows[start : start + BATCH_WINDOWS]
            targets = self._targets(batch)
            hidden = self._forward(params, batch).hidden
            chunks = self._class_odds(params, hidden, targets)
            probs = [
                exp_logits.take(idx) / _column_sums(exp_logits)
                for _, exp_logits, idx in chunks
            ]
            log_probs = np.log(np.concatenate(probs)) + self._log_in_class.take(targets)
            if log_lifts is not None:
                log_probs += log_lifts.take(self._pairs(batch))
            log_probs *= targets != self.padding
            sums[start : start + BATCH_WINDOWS] = log_probs.reshape(len(batch), -1).sum(
                axis=1
            )
        return sums

    def gradient(self, weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """Return the gradient of one batch's loss, the negated sum of :meth:`log_probabilities`.

        ``d_x`` is the derivative of the loss with respect to the activation ``x``.
        """
        gradient = np.zeros_like(weights)
        params = self._parts(weights)
        grads = self._parts(gradient)
        inputs, residual, queries, attention, context, hidden = self._forward(
            params, batch
        )

        # Leave d_logits scaled by the softmax denominators and normalize the smaller arrays.
        targets = self._targets(batch)
        d_residual = np.empty_like(residual)
        scale = (targets != self.padding).astype(residual.dtype)
        for chunk, d_logits, idx in self._class_odds(params, hidden, targets):
            sums = _column_sums(d_logits)
            np.subtract.at(d_logits.ravel(), idx, sums)
            scale[chunk] /= sums
            grads.output[:] += d_logits @ (hidden[:, chunk] * scale[chunk]).T
            np.matmul(params.output[:, :-1].T, d_logits, out=d_residual[:, chunk])
        d_residual *= scale
        d_residual *= _tanh_derivative(hidden[:-1])

        np.matmul(d_residual, context.T, out=grads.value)
        d_context = np.matmul(params.value.T, d_residual, out=hidden[:-1])
        d_scores = self._times(inputs, d_context)
        d_context *= context
        d_scores -= _column_sums(d_context)
        d_scores *= attention
        # Free these so that the next allocations reuse memory that is still in the CPU cache.
        del d_logits, hidden, context, d_context

        d_inputs = self._by_window(attention) @ self._as_rows(d_residual, params.value)
        d_inputs += self._by_window(d_scores) @ self._as_rows(queries, self._identity)
        d_queries = self._times(inputs.transpose(0, 2, 1), d_scores)
        d_queries *= _tanh_derivative(queries)
        np.matmul(d_queries, residual.T, out=grads.query)
        d_residual += params.query.T @ d_queries
        d_inputs[:, self.shape.overlap :] += self._as_rows(d_residual, self._identity)

        # Scatter-add has a per-element cost, so pack two features into one complex number.
        packed = np.result_type(weights, 1j)
        idx = self._twin_places.take(self._rows.take(batch[:, :-1]), axis=0).ravel()
        np.add.at(
            grads.embeddings.view(packed).ravel(), idx, d_inputs.view(packed).ravel()
        )
        return gradient

    def train(
        self, weights: np.ndarray, window_sets: Iterable[np.ndarray], rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of RMSprop and return the updated weights and the number of windows."""
        weights, squared_grads, steps, n_windows = (
            weights.copy(),
            np.zeros_like(weights),
            0,
            0,
        )
        rng = np.random.default_rng(0)
        # Clipping to this bound prevents exp overflow, so the softmaxes need no max subtraction.
        max_weight = 36 / (self.shape.width + 1)
        for windows in window_sets:
            order = rng.permutation(len(windows))
            n_windows = n_windows + len(windows)
            for start in range(0, len(order), BATCH_WINDOWS):
                gradient = self.gradient(
                    weights, windows[order[start : start + BATCH_WINDOWS]]
                )
                steps += 1
                squared_grads *= _DECAY_RATE
                squared_grads += np.square(gradient)
                squared_grads += 1e-4
                gradient *= rate * math.sqrt(
                    (1 - _DECAY_RATE**steps) / (1 - _DECAY_RATE)
                )
                gradient /= np.sqrt(squared_grads)
                weights -= gradient
                weights.clip(-max_weight, max_weight, out=weights)
        return weights, n_windows

    def _parts(self, weights: np.ndarray) -> _WeightViews:
        views, start = [], 0
        for shape in self._layout:
            views.append(
                weights[start : (start := start + math.prod(shape))].reshape(shape)
            )
        return _WeightViews(*views)

    def _targets(self, batch: np.ndarray) -> np.ndarray:
        return batch[:, self.shape.overlap + 1 :].astype(np.intp).ravel()

    def _pairs(self, batch: np.ndarray) -> np.ndarray:
        """Return the bigram table index of each (previous id, target) pair."""
        rows = self._rows.take(batch[:, self.shape.overlap :])
        return (rows[:, :-1] * self._layout[0][0] + rows[:, 1:]).ravel()

    def _class_odds(
        self, params: _WeightViews, hidden: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (column slice, exponentiated logits, flat target class indices) for each chunk."""
        output = params.output * _BITS_PER_NAT
        output[:, -1] += self._log_priors * _BITS_PER_NAT
        for start in range(0, len(targets), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            logits = output @ hidden[:, chunk]
            labels = self._classes.take(targets[chunk])
            yield chunk, np.exp2(logits, out=logits), labels * len(labels) + np.arange(
                len(labels)
            )

    @cached_property
    def _twin_places(self) -> np.ndarray:
        n_rows, width = self._layout[0]
        return np.arange(n_rows * width // 2).reshape(n_rows, -1)

    @cached_property
    def _identity(self) -> np.ndarray:
        """Identity matrix for transposing via matmul, which is faster than copying."""
        return np.eye(self.shape.width, dtype=np.float32)

    @cached_property
    def _mask(self) -> np.ndarray:
        """Causal mask indexed by (key, target): 0 for future positions, else the recency weight."""
        positions = np.arange(self.shape.window)
        distance = positions[self.shape.overlap :] - positions[:, None]
        mask = np.where(
            distance >= 0, np.maximum(_RECENCY_BIAS ** np.abs(distance), 1e-6), 0
        )
        return np.tile(mask.astype(np.float32), BATCH_WINDOWS)

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        return columns.reshape(len(columns), -1, self.shape.stride).transpose(1, 0, 2)

    def _as_rows(self, columns: np.ndarray, projection: np.ndarray) -> np.ndarray:
        return (columns.T @ projection).reshape(-1, self.shape.stride, self.shape.width)

    def _times(self, matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Multiply each window's matrix by that window's columns in one batched matmul."""
        products = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
        np.matmul(matrices, self._by_window(columns), out=self._by_window(products))
        return products

    def _forward(self, params: _WeightViews, batch: np.ndarray) -> _Activations:
        inputs = params.embeddings.take(self._rows.take(batch[:, :-1]), axis=0)
        residual = (
            self._identity
            @ inputs[:, self.shape.overlap :].reshape(-1, self.shape.width).T
        )
        # No key projection: with a single head, it would be absorbed into the query projection.
        queries = params.query @ residual
        np.tanh(queries, out=queries)
        attention = self._times(inputs, queries * _BITS_PER_NAT)
        np.exp2(attention, out=attention)
        attention *= self._mask[:, : residual.shape[1]]
        attention *= 1 / _column_sums(attention)
        context = self._times(inputs.transpose(0, 2, 1), attention)

        hidden = np.empty((len(residual) + 1, residual.shape[1]), residual.dtype)
        block_output = np.matmul(params.value, context, out=hidden[:-1])
        block_output += residual
        np.tanh(block_output, out=block_output)
        hidden[-1] = 1
        return _Activations(inputs, residual, queries, attention, context, hidden)
