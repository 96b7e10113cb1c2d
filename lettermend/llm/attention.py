"""A small causal self-attention language model in NumPy that runs within a single task.

Token embeddings pass through one multi-query attention layer with learned relative position biases,
then a hidden layer and a two-level hierarchical softmax: first the token's frequency class, then
the token within it (Goodman, 2001). This gives an exact distribution in about O(sqrt(vocab size))
per token. Key and value projections are folded into the query and hidden matrices.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, starmap

import numpy as np

from lettermend.llm.support.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from lettermend.llm.support.learning import Adam

# Clip logits to this magnitude so that softmax is stable without subtracting the maximum.
_LOGIT_LIMIT = 25.0
_WARM_UP_STEPS = 10
_BLOCK_ROWS = 768
# Number of windows per attention block, chosen to fit in a core's CPU cache.
_BLOCK_WINDOWS = 128


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each window predicts its last ``stride`` tokens; the rest is context."""

    window: int = 32
    stride: int = 24
    width: int = 16
    heads: int = 1
    hidden: int = 32
    windows_per_batch: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must lie between 1 and window")


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from subword IDs to model tokens, which are numbered by descending frequency.

    There are two special tokens: ``boundary`` marks the start and end of a text, and ``unseen``
    represents all out-of-vocabulary IDs, which share its probability uniformly.
    """

    token_of: np.ndarray
    counts: np.ndarray
    class_offsets: np.ndarray
    boundary: int
    unseen: int

    @classmethod
    def of(cls, id_counts: np.ndarray, texts: int) -> "Vocabulary":
        """Build a vocabulary from the corpus count of each ID and the number of texts."""
        seen_ids = np.flatnonzero(id_counts)
        counts = np.append(id_counts[seen_ids], [texts + 1, (id_counts == 1).sum() + 1])
        order = np.argsort(-counts, kind="stable")
        rank = np.argsort(order).astype(np.int32)
        id_to_token = np.full(len(id_counts), rank[-1])
        id_to_token[seen_ids] = rank[:-2]
        cum_mass = np.sqrt(counts[order]).cumsum()
        class_offsets = cum_mass.searchsorted(
            np.linspace(0, cum_mass[-1], math.isqrt(len(cum_mass)) // 2 + 2), "right"
        )
        return cls(
            id_to_token,
            counts[order],
            np.unique(class_offsets),
            int(rank[-2]),
            int(rank[-1]),
        )


class TokenWindows:
    """Sliding windows over texts. Each token and end-of-text marker is a target exactly once."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, boundary: int, sizes: ModelConfig
    ):
        lengths = np.diff(offsets)
        left_padding = sizes.window - sizes.stride + 1
        windows_per_text = lengths // sizes.stride + 1
        starts = sizes_to_offsets(left_padding + windows_per_text * sizes.stride)
        stream = np.full(starts[-1], boundary, np.int32)
        stream[concat_ranges(starts[:-1] + left_padding, lengths)] = tokens
        window_offsets = concat_ranges(0, windows_per_text) * sizes.stride
        self.text = offsets_to_segment_ids(sizes_to_offsets(windows_per_text))
        self._views = np.lib.stride_tricks.sliding_window_view(stream, sizes.window + 1)
        self._start, self._left = (
            starts[self.text] + window_offsets,
            lengths[self.text] + 1 - window_offsets,
        )
        self._sizes = sizes

    def batches(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the given windows as batches of inputs, targets and a non-padding target mask."""
        stride = self._sizes.stride
        batch_size = self._sizes.windows_per_batch
        # Merge a small remainder into the last batch to avoid a noisy gradient step.
        for indices in np.split(
            order, range(batch_size, len(order) - batch_size // 2, batch_size)
        ):
            tokens = self._views[self._start[indices]]
            yield tokens[:, :-1], tokens[:, -stride:], np.arange(stride) < self._left[
                indices, None
            ]


@dataclass(frozen=True)
class Network:
    """The language model. Weights are stored in one flat vector so replicas are easy to average."""

    sizes: ModelConfig
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def untrained(cls, sizes: ModelConfig, vocabulary: Vocabulary) -> "Network":
        """Initialize a network to predict the corpus unigram distribution."""
        num_params = sum(map(math.prod, _shapes(sizes, vocabulary).values()))
        network = cls(
            sizes, vocabulary, np.random.default_rng(0).standard_normal(num_params, "f")
        )
        params = network.parts(network.weights)
        params["embedding"] *= 0.5
        params["query"] *= 0.02
        params["hidden"] *= len(params["hidden"]) ** -0.5
        params["hidden_bias"][:] = 0.1
        params["class"] *= 0.02
        params["token"] *= 0.02
        # The first head initially attends to the previous token; each later head has a wider span.
        slopes = 2.0 / 16.0 ** np.arange(sizes.heads)
        params["distance"][:] = -np.outer(
            slopes, np.abs(np.arange(sizes.window) - 1)
        ).clip(max=6)
        class_counts = np.add.reduceat(vocabulary.counts, vocabulary.class_offsets[:-1])
        within_class_probs = (
            vocabulary.counts
            / class_counts[offsets_to_segment_ids(vocabulary.class_offsets)]
        )
        params["class"][:, -1] = np.log(class_counts / class_counts.sum())
        params["token"][:, -1] = np.log(within_class_probs)
        return network

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into reshaped views, keyed by parameter name."""
        shapes = _shapes(self.sizes, self.vocabulary)
        chunks = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: chunk.reshape(shapes[name]) for name, chunk in zip(shapes, chunks)
        }

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text marker."""
        windows = self._windows(ids, offsets)
        layers = Layers(self)
        oov_token = self.vocabulary.unseen
        num_oov_ids = max(1, np.count_nonzero(self.vocabulary.token_of == oov_token))
        window_log_probs = []
        for inputs, targets, target_mask in windows.batches(
            np.arange(len(windows.text))
        ):
            log_probs = layers.run(inputs, targets, target_mask) - math.log(
                num_oov_ids
            ) * (targets == oov_token)
            window_log_probs.append((log_probs * target_mask).sum(axis=1))
        return np.bincount(windows.text, np.concatenate(window_log_probs)) / math.log(
            10
        )

    def trained(
        self, texts: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> "Network":
        """Return a copy trained for one epoch on ``texts``, given as ``(ids, offsets)`` pairs."""
        network = replace(self, weights=self.weights.copy())
        layers = Layers(network)
        optimizer = Adam(network.weights)
        rng = np.random.default_rng(0)
        batches = (
            batch
            for windows in starmap(self._windows, texts)
            for batch in windows.batches(rng.permutation(len(windows.text)))
        )
        flat_grad = np.empty_like(network.weights)
        grads = network.parts(flat_grad)
        for step, batch in enumerate(batches, start=1):
            flat_grad.fill(0)
            layers.run(*batch, grads)
            optimizer.step(flat_grad, learning_rate * min(1, step / _WARM_UP_STEPS))
        return network

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> TokenWindows:
        return TokenWindows(
            self.vocabulary.token_of[ids], offsets, self.vocabulary.boundary, self.sizes
        )


def _shapes(sizes: ModelConfig, vocabulary: Vocabulary) -> dict[str, tuple[int, ...]]:
    """Return the shape of each parameter.

    The last hidden unit is constant, so the last column of both output matrices acts as a bias.
    """
    return {
        "embedding": (len(vocabulary.counts), sizes.width),
        "query": (sizes.width, sizes.heads * sizes.width),
        "distance": (sizes.heads, sizes.window),
        "hidden": ((1 + sizes.heads) * sizes.width, sizes.hidden),
        "hidden_bias": (sizes.hidden,),
        "class": (len(vocabulary.class_offsets) - 1, sizes.hidden),
        "token": (len(vocabulary.counts), sizes.hidden),
    }


class Layers:
    """Forward and backward passes over a batch of windows.

    Large buffers are reused across batches. If they were freed, the allocator would return their
    memory to the OS, and every batch would pay the cost of reallocating it.
    """

    def __init__(self, network: Network):
        sizes = self._sizes = network.sizes
        self._weight = network.parts(network.weights)
        self._dtype = network.weights.dtype
        self._class_offsets = network.vocabulary.class_offsets
        self._class_of = offsets_to_segment_ids(self._class_offsets).astype(np.uint16)
        positions = np.arange(sizes.window)
        distance = positions[-sizes.stride :, None, None] - positions
        self._visible = distance >= 0
        self._bias_cell = np.arange(sizes.heads)[
            :, None
        ] * sizes.window + distance.clip(min=0)
        # Viewing embeddings as complex numbers halves the number of scatter-add operations.
        self._cell_type = (
            self._dtype if sizes.width % 2 else np.result_type(self._dtype, 1j)
        )
        embedding_view = self._weight["embedding"].view(self._cell_type)
        self._embedding_cells = np.arange(embedding_view.size).reshape(
            embedding_view.shape
        )
        self._arrays: dict[str, np.ndarray] = {}

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        target_mask: np.ndarray,
        grads: dict[str, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each target.

        If ``grads`` is given, accumulate into it the gradients of the loss summed over the targets
        selected by ``target_mask``.
        """
        params, width = self._weight, self._sizes.width
        hidden, activations = self._forward(inputs, keep=grads is not None)
        log_probs, d_hidden = self._predict(
            hidden.reshape(targets.size, -1),
            targets.ravel(),
            target_mask.ravel(),
            grads,
        )
        if grads is None:
            return log_probs.reshape(targets.shape)

        for block in _iter_window_blocks(len(inputs)):
            d_hidden_block = d_hidden.reshape(hidden.shape)[block]
            d_hidden_block *= hidden[block] > 0
            d_hidden_block[..., -1] = 0
            d_embedded = self._backward(
                d_hidden_block, [array[block] for array in activations]
            )
            np.add.at(
                grads["embedding"].ravel().view(self._cell_type),
                self._embedding_cells.take(inputs[block], axis=0).ravel(),
                d_embedded.ravel().view(self._cell_type),
            )

        embedded, _, d_queries, d_logits, context = activations
        current = embedded[:, -self._sizes.stride :].reshape(-1, width)
        grads["hidden_bias"] += np.ones(targets.size, self._dtype) @ d_hidden
        grads["hidden"][:width] += _sum_outer_products(current, d_hidden)
        grads["hidden"][width:] += _sum_outer_products(
            context.reshape(targets.size, -1), d_hidden
        )
        grads["query"] += _sum_outer_products(
            current, d_queries.reshape(targets.size, -1)
        )
        np.add.at(
            grads["distance"].ravel(), self._bias_cell.ravel(), d_logits.sum(0).ravel()
        )
        return log_probs.reshape(targets.shape)

    def _forward(
        self, inputs: np.ndarray, keep: bool
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each window's hidden states and, if ``keep``, activations for ``_backward``."""
        params, sizes = self._weight, self._sizes
        window = sizes.window
        width = sizes.width
        stride = sizes.stride
        mask = (
            _clipped_exp(params["distance"].take(self._bias_cell)) * self._visible
        ).reshape(-1, window)
        bias = np.tile(params["hidden_bias"], (stride, 1))

        # Compute context-independent projections once per unique token.
        unique_tokens, codes = _factorize_tokens(
            inputs[:, -stride:], len(self._class_of)
        )
        unique_embeddings = params["embedding"].take(unique_tokens, axis=0)
        query_table = unique_embeddings @ params["query"]
        hidden_table = unique_embeddings @ params["hidden"][:width]

        num_buffered = len(inputs) if keep else _BLOCK_WINDOWS
        activations = [
            self._array("embedded", num_buffered, window, width),
            self._array("keys", num_buffered, width, window),
            self._array("queries", num_buffered, len(mask), width),
            self._array("attention", num_buffered, len(mask), window),
            self._array("context", num_buffered, len(mask), width),
        ]
        hidden = self._array("hidden", len(inputs), stride, sizes.hidden)
        for block in _iter_window_blocks(len(inputs)):
            hidden_block = hidden[block]
            buffer_slice = block if keep else slice(len(hidden_block))
            embedded, keys, queries, attention, context = (
                array[buffer_slice] for array in activations
            )
            keys[:] = _gather_rows(params["embedding"], inputs[block], embedded).mT
            _gather_rows(query_table, codes[block], queries)
            _clipped_exp(np.matmul(queries, keys, out=attention))
            attention *= mask
            attention /= _row_sums(attention)
            np.matmul(attention, embedded, out=context)

            _gather_rows(hidden_table, codes[block], hidden_block)
            hidden_block += _blocked_matmul(context, params["hidden"][width:]).reshape(
                hidden_block.shape
            )
            hidden_block += bias
            hidden_block.clip(0, np.inf, out=hidden_block)
            hidden_block[..., -1] = 1
        return hidden, activations

    def _backward(
        self, d_hidden: np.ndarray, activations: list[np.ndarray]
    ) -> np.ndarray:
        """Return the gradient with respect to the embeddings for a block of windows.

        Overwrites the saved queries and attention weights with the query and logit gradients.
        """
        params = self._weight
        width = self._sizes.width
        stride = self._sizes.stride
        embedded, keys, queries, attention, context = activations
        d_context = _blocked_matmul(d_hidden, params["hidden"][width:].T).reshape(
            context.shape
        )
        d_embedded = attention.mT @ d_context
        d_attention = d_context @ keys
        d_attention -= _row_sums(d_context * context)
        d_logits = np.multiply(attention, d_attention, out=attention)
        d_embedded += d_logits.mT @ queries
        d_queries = np.matmul(d_logits, embedded, out=queries)

        d_current = _blocked_matmul(d_hidden, params["hidden"][:width].T)
        d_current += _blocked_matmul(d_queries, params["query"].T)
        d_embedded[:, -stride:] += d_current.reshape(-1, stride, width)
        return d_embedded

    def _predict(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        target_mask: np.ndarray,
        grads: dict[str, np.ndarray] | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply the hierarchical softmax, sorting rows by class so each class needs one matmul."""
        order = np.argsort(self._class_of.take(targets), kind="stable")
        hidden = _gather_rows(hidden, order, self._array("sorted", *hidden.shape))
        targets = targets.take(order)
        target_mask = target_mask.take(order).astype(self._dtype)
        classes = self._class_of.take(targets)
        class_offsets = self._class_offsets
        row_offsets = classes.searchsorted(
            np.arange(len(class_offsets), dtype=np.uint16)
        )
        softmax = partial(self._choose, hidden, target_mask, grads)
        class_probs, d_hidden = softmax(
            "class", np.array([0, len(row_offsets) - 1]), row_offsets[[0, -1]], classes
        )
        within_class_probs, d_hidden_token = softmax(
            "token", class_offsets, row_offsets, targets
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = np.log(class_probs.astype(np.float64) * within_class_probs).take(
            inverse_order
        )
        if grads is None:
            return log_probs, None
        d_hidden += d_hidden_token
        return log_probs, _gather_rows(d_hidden, inverse_order, d_hidden_token)

    def _choose(
        self,
        hidden: np.ndarray,
        target_mask: np.ndarray,
        grads: dict[str, np.ndarray] | None,
        layer: str,
        label_offsets: np.ndarray,
        row_offsets: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each row's target probability and, if training, the gradient for ``hidden``.

        Each row segment takes a softmax over its own label segment. All segments share one score
        buffer, so only the multiplications need a call per segment.
        """
        weights = self._weight[layer]
        label_counts = np.diff(label_offsets)
        row_counts = np.diff(row_offsets)
        starts = sizes_to_offsets(label_counts * row_counts)
        all_scores = self._array("odds", starts[-1])
        normalizers = np.empty_like(target_mask)
        segments = [
            (labels, rows, all_scores[span].reshape(-1, rows.stop - rows.start))
            for labels, rows, span in zip(
                *map(_iter_segment_slices, (label_offsets, row_offsets, starts))
            )
            if rows.start < rows.stop
        ]
        for labels, rows, scores in segments:
            np.matmul(weights[labels], hidden[rows].T, out=scores)
        _clipped_exp(all_scores)
        ones = np.ones(label_counts.max(), self._dtype)
        for _, rows, scores in segments:
            np.matmul(ones[: len(scores)], scores, out=normalizers[rows])
        base_indices = starts[:-1] - label_offsets[:-1] * row_counts - row_offsets[:-1]
        target_indices = (
            base_indices.repeat(row_counts)
            + targets * row_counts.repeat(row_counts)
            + np.arange(len(targets))
        )
        target_scores = all_scores.take(target_indices)
        if grads is None:
            return target_scores / normalizers, None

        scale = target_mask / normalizers
        d_hidden = self._array(layer, *hidden.shape)
        for _, rows, scores in segments:
            scores *= scale[rows]
        all_scores[target_indices] = target_scores * scale - target_mask
        for labels, rows, scores in segments:
            grads[layer][labels] += scores @ hidden[rows]
            np.matmul(scores.T, weights[labels], out=d_hidden[rows])
        return target_scores / normalizers, d_hidden

    def _array(self, name: str, *shape: int) -> np.ndarray:
        """Return an uninitialized view of the named reusable buffer, growing it if needed."""
        size = math.prod(shape)
        if len(self._arrays.get(name, ())) < size:
            self._arrays[name] = np.empty(size, self._dtype)
        return self._arrays[name][:size].reshape(shape)


def _factorize_tokens(
    tokens: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique tokens and the inverse indices into them, without sorting."""
    tokens = tokens.astype(np.intp)
    token_to_code = np.zeros(vocab_size, np.intp)
    token_to_code[tokens] = 1
    unique_tokens = np.flatnonzero(token_to_code)
    token_to_code[unique_tokens] = np.arange(len(unique_tokens))
    return unique_tokens, token_to_code.take(tokens)


def _iter_window_blocks(num_windows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_WINDOWS)
        for start in range(0, num_windows, _BLOCK_WINDOWS)
    )


def _iter_segment_slices(offsets: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(offsets.tolist()))


def _gather_rows(table: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather table rows into ``out``. Clip mode avoids the extra copy in NumPy's default mode."""
    table.take(indices.ravel(), axis=0, out=out.reshape(indices.size, -1), mode="clip")
    return out


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _split_row_blocks(rows: np.ndarray) -> np.ndarray:
    """Reshape a tall matrix into small row blocks that BLAS can multiply without repacking."""
    return rows.reshape(-1, math.gcd(len(rows), _BLOCK_ROWS), rows.shape[1])


def _blocked_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    rows = values.reshape(-1, len(matrix))
    return (_split_row_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(left).transpose(0, 2, 1) @ _split_row_blocks(right)).sum(
        axis=0
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis, keeping that dimension.

    A matmul is the fastest option for short rows. Using two columns makes BLAS add left to right.
    """
    sums = _blocked_matmul(values, np.ones((values.shape[-1], 2), values.dtype))
    return sums[:, 0].reshape(*values.shape[:-1], 1)
