"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

Each word is embedded as the sum of its word-hash and prefix-hash embeddings, so rare forms share parameters with
their stem. Filters of several widths are convolved over the text, and k-max pooling (k=2) lets the logistic output
distinguish an isolated match from repeated ones. Only pooled positions receive gradients, so random initialization
would rarely find a few informative words in a long text. One embedding dimension is therefore initialized with each
feature's score as an indicator of the positive class.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayfill.llm import arrays

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
EMBEDDING_DIM = 8
POOL_TOP_K = 2
PREFIX_BYTES = (4, 5, 6, 7)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TAP_MASK = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_IS_WORD_BYTE = arrays.build_byte_lookup(
    byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum()
)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Prior odds that a feature is a positive-class marker, and a marker's rate in negative texts relative to the base rate.
_MARKER_ODDS, _MARKER_LEAK = 1e-4, 0.02
_MAX_FEATURES = np.iinfo(np.uint16).max
_HASH_TABLE_BITS = 20
_TRAIN_BATCH_SIZE = 32
_PREDICT_BATCH_WORDS = 1 << 13
_MIN_STEPS = 300


class Model(NamedTuple):
    """Model parameters.

    ``slots`` maps the top bits of a hash to a row of ``hashes`` and ``embeddings``. Row 0 is reserved for
    out-of-vocabulary features.
    """

    slots: np.ndarray
    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes (one row per feature type, one column per lowercased word) and each text's offsets."""
    data, text_offsets = arrays.get_text_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    starts, lengths, offsets = arrays.find_words(_IS_WORD_BYTE[data], text_offsets)
    leading_bytes = arrays.pack_leading_bytes(data, starts, lengths)
    prefixes = [
        arrays.mix64((leading_bytes << np.uint64(64 - 8 * size)) + np.uint64(size))
        for size in PREFIX_BYTES
    ]
    return np.stack([arrays.hash_words(data, starts, lengths), *prefixes]), offsets


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability for each text."""
    features, offsets = hash_word_features(texts)
    rows, offsets = _pad_sequences(_lookup_feature_rows(model, features), offsets)
    pooled = np.full((len(texts), POOL_TOP_K, model.filters.shape[2]), -np.inf)
    for start in range(0, offsets[-1], _PREDICT_BATCH_WORDS):
        embedded = _embed(
            model, rows[:, start : start + _PREDICT_BATCH_WORDS + _MAX_FILTER_WIDTH]
        ).astype(np.float64)
        activations = _convolve(model, embedded)[:_PREDICT_BATCH_WORDS]
        batch_offsets = np.clip(offsets - start, 0, len(activations))
        for i in np.flatnonzero(np.diff(batch_offsets)):
            pooled[i] = _k_max_pool(
                np.vstack(
                    [pooled[i], activations[batch_offsets[i] : batch_offsets[i + 1]]]
                )
            )[1]
    return _sigmoid(
        np.tensordot(np.maximum(pooled + model.filter_bias, 0), model.weights)
        + model.bias
    )


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 2, seed: int = 0) -> Model:
    """Train the network with Adam on log loss. With fewer than two classes, return a constant predictor."""
    rng = np.random.default_rng(seed)
    indices = _deduplicate_by_minhash(texts, labels)
    labels = labels[indices]
    model = _initialize_model(
        *_score_features(texts, indices[labels == 1], indices[labels == 0]), rng
    )
    if len(set(labels.tolist())) < 2:
        return model._replace(
            weights=0 * model.weights, bias=np.float32([5 if labels.any() else -5])
        )

    encoded = encode(model, texts, indices)
    optimizer = _Adam(model)
    for _ in range(max(epochs * len(labels) // _TRAIN_BATCH_SIZE, _MIN_STEPS)):
        batch = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
        optimizer.step(
            compute_gradients(model, [encoded[index] for index in batch], labels[batch])
        )
    return model


def encode(
    model: Model, texts: pa.Array, indices: np.ndarray | None = None
) -> list[np.ndarray]:
    """Encode each text as a padded array of embedding row ids, optionally selecting texts by ``indices``."""
    encoded = []
    for _, features, offsets in _feature_batches(texts, indices):
        rows, offsets = _pad_sequences(_lookup_feature_rows(model, features), offsets)
        encoded += np.split(rows, offsets[1:-1], axis=1)
    return encoded


def compute_gradients(
    model: Model, encoded: list[np.ndarray], labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the gradient of the mean log loss on encoded texts with respect to each trainable parameter."""
    rows = np.hstack(encoded)
    offsets = arrays.counts_to_offsets(np.array([text.shape[1] for text in encoded]))
    embedded = _embed(model, rows)
    activations = _convolve(model, embedded)
    top_k = [
        _k_max_pool(text_activations)
        for text_activations in np.split(activations, offsets[1:-1])
    ]
    top_positions, top_values = (np.stack(part) for part in zip(*top_k))
    pooled = np.maximum(top_values + model.filter_bias, 0)
    grad_logits = (
        _sigmoid(np.tensordot(pooled, model.weights) + model.bias) - labels
    ) / len(labels)
    grad_top_k = grad_logits[:, None, None] * model.weights * (pooled > 0)
    window_positions = np.add.outer(
        np.arange(_MAX_FILTER_WIDTH), top_positions + offsets[:-1, None, None]
    )
    grad_windows = np.einsum("bkf,tdf->tbkfd", grad_top_k, model.filters).astype(
        model.embeddings.dtype
    )
    grad_embeddings = np.zeros_like(model.embeddings)
    np.add.at(
        grad_embeddings,
        np.pad(rows, ((0, 0), (0, _MAX_FILTER_WIDTH - 1)))[:, window_positions],
        grad_windows[None],
    )
    grad_embeddings[0] = 0
    return {
        "embeddings": grad_embeddings,
        "filters": np.einsum("bkf,tbkfd->tdf", grad_top_k, embedded[window_positions])
        * _TAP_MASK,
        "filter_bias": grad_top_k.sum(axis=(0, 1)),
        "weights": np.tensordot(grad_logits, pooled, 1),
        "bias": grad_logits.sum(keepdims=True),
    }


class _Adam:
    """Adam optimizer for the dense parameters. Embeddings use plain SGD to avoid overfitting to rare words."""

    RATE, EMBEDDING_RATE = 0.01, 0.1

    def __init__(self, model: Model) -> None:
        self.model = model
        self.steps = 0
        self.moments = {}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        self.model.embeddings[...] -= self.EMBEDDING_RATE * gradients.pop("embeddings")
        for name, grad in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            self.moments[name] = mean, mean_sq = (
                0.9 * mean + 0.1 * grad,
                0.999 * mean_sq + 0.001 * grad**2,
            )
            denominator = np.sqrt(mean_sq / (1 - 0.999**self.steps)) + 1e-3
            getattr(self.model, name)[...] -= (
                self.RATE * mean / (1 - 0.9**self.steps) / denominator
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)


def _lookup_feature_rows(model: Model, features: np.ndarray) -> np.ndarray:
    rows = model.slots[(features >> np.uint64(64 - _HASH_TABLE_BITS)).view(np.int64)]
    return rows * (model.hashes[rows] == features)


def _pad_sequences(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with out-of-vocabulary ids so that no filter spans two texts and no sequence is empty."""
    return np.insert(
        rows, np.repeat(offsets[:-1], _MAX_FILTER_WIDTH), 0, axis=1
    ), offsets + _MAX_FILTER_WIDTH * np.arange(len(offsets))


def _embed(model: Model, rows: np.ndarray) -> np.ndarray:
    embedded = np.zeros(
        (rows.shape[1] + _MAX_FILTER_WIDTH - 1, EMBEDDING_DIM), model.embeddings.dtype
    )
    for feature_ids in rows:
        embedded[: len(feature_ids)] += model.embeddings.take(feature_ids, axis=0)
    return embedded


def _convolve(model: Model, embedded: np.ndarray) -> np.ndarray:
    output_length = len(embedded) - _MAX_FILTER_WIDTH + 1
    return sum(
        embedded[tap : tap + output_length] @ model.filters[tap]
        for tap in range(_MAX_FILTER_WIDTH)
    )


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of each filter's top k activations, largest first. Mutates ``activations``."""
    filters = np.arange(activations.shape[1])
    positions = []
    values = []
    for _ in range(POOL_TOP_K):
        positions.append(activations.argmax(axis=0))
        values.append(activations[positions[-1], filters])
        activations[positions[-1], filters] = -np.inf
    return np.array(positions), np.array(values)


def _feature_batches(
    texts: pa.Array, indices: np.ndarray | None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    indices = np.arange(len(texts)) if indices is None else indices
    for rows in arrays.slice_by_size(
        pc.binary_length(texts).to_numpy()[indices] + 1, 1 << 19
    ):
        yield rows, *hash_word_features(texts.take(indices[rows]))


def _deduplicate_by_minhash(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return one text index per label and MinHash signature, since near-duplicates would overweight rare words."""
    signatures = np.zeros(len(texts), np.uint64)
    for rows, features, offsets in _feature_batches(texts, None):
        for index, words in enumerate(np.split(features[0], offsets[1:-1]), rows.start):
            shingles = arrays.mix64(
                arrays.mix64(arrays.mix64(words[:-2]) + words[1:-1]) + words[2:]
            )
            signatures[index] = (
                shingles.min()
                if len(words) > 20
                else arrays.mix64(np.cumsum(words)).sum()
            )
    return np.sort(
        np.unique(signatures ^ labels.astype(np.uint64), return_index=True)[1]
    )


def _score_features(
    texts: pa.Array, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that recur in positive texts and the probability that each is a positive-class marker.

    Markers are assumed to occur almost exclusively in positive texts, while other features follow the base rate.
    """
    positive_features = np.concatenate(
        [np.empty(0, np.uint64), *_distinct_word_features(texts, positives)]
    )
    hashes, positive_counts = np.unique(positive_features, return_counts=True)
    hashes = hashes[positive_counts > 1]
    positive_counts = positive_counts[positive_counts > 1]
    negative_counts = np.zeros_like(positive_counts)
    total = len(positive_features)
    for features in _distinct_word_features(texts, negatives):
        features.sort()
        negative_counts += np.searchsorted(features, hashes, "right") - np.searchsorted(
            features, hashes
        )
        total += len(features)
    base_rate = (len(positive_features) + 1) / (total + 2)
    marker_rate = 1 - _MARKER_LEAK * (1 - base_rate)
    log_ratio = positive_counts * np.log(
        marker_rate / base_rate
    ) + negative_counts * np.log(_MARKER_LEAK)
    return hashes, _sigmoid(np.log(_MARKER_ODDS) + log_ratio)


def _distinct_word_features(
    texts: pa.Array, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of feature hashes, deduplicating words within each text."""
    for _, features, offsets in _feature_batches(texts, indices):
        text_indices = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
        )
        yield features[
            :, np.unique(features[0] + text_indices, return_index=True)[1]
        ].ravel()


def _initialize_model(
    hashes: np.ndarray, scores: np.ndarray, rng: np.random.Generator
) -> Model:
    """Initialize a model with embeddings for the highest-scoring features.

    The first embedding dimension holds the feature score and feeds the first filter. The other filters are
    randomly initialized.
    """
    order = np.argsort(scores, kind="stable")[-_MAX_FEATURES:]
    hashes = np.insert(hashes[order], 0, 0)
    scores = np.insert(scores[order], 0, 0)
    slots = np.zeros(1 << _HASH_TABLE_BITS, np.uint16)
    np.maximum.at(
        slots,
        hashes >> np.uint64(64 - _HASH_TABLE_BITS),
        np.arange(len(hashes)).astype(np.uint16),
    )
    embeddings = rng.normal(0, 0.01, (len(hashes), EMBEDDING_DIM))
    embeddings[:, 0] = scores
    embeddings[0] = 0
    filters = (
        rng.normal(0, 0.3, (_MAX_FILTER_WIDTH, EMBEDDING_DIM, _TAP_MASK.shape[2]))
        * _TAP_MASK
    )
    weights = rng.normal(0, 0.3, (POOL_TOP_K, _TAP_MASK.shape[2]))
    filters[0, 0, 0], weights[:, 0] = 3, 2 / POOL_TOP_K
    params = (
        embeddings,
        filters,
        np.zeros(_TAP_MASK.shape[2]),
        weights,
        np.array([-3]),
    )
    return Model(slots, hashes, *(param.astype(np.float32) for param in params))
