"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through a
byte embedding, a 1D convolution and global max pooling. A dense layer maps the pooled features to
the chunk's logit, and the sigmoid of the mean chunk logit is the text's probability.

The network has about 4,000 weights and is trained on a bounded sample. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit.llm.arrays import sizes_to_bounds, segment_sums, ragged_indices
from eventknit.llm.examples import sample_examples, sigmoid
from eventknit.llm.texts import TextBlock, map_texts

MIN_SCORE = 0.7

CHUNK_BYTES = 128
# Chunks overlap by more than the filter width, so every convolution window fits within a chunk.
STRIDE = 120
FILTER_WIDTH = 5
EMBEDDING_SIZE = 8
N_FILTERS = 32
N_HIDDEN = 24
# Token id used to pad texts shorter than one chunk.
PADDING_ID = 256

CHUNK_BATCH_SIZE = 48
TEXTS_PER_STEP = 48
CHUNKS_PER_TEXT = 3
LEARNING_RATE = 0.02

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality. Never null; null text is scored as empty."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        chunk_counts = _count_chunks(texts)
        text_indices, chunk_indices = ragged_indices(chunk_counts)
        logits = np.empty(len(text_indices))
        for start in range(0, len(text_indices), CHUNK_BATCH_SIZE):
            batch = slice(start, start + CHUNK_BATCH_SIZE)
            logits[batch] = _forward(
                self.weights,
                _extract_chunks(texts, text_indices[batch], chunk_indices[batch]),
            )[-1]
        return sigmoid(
            segment_sums(logits, sizes_to_bounds(chunk_counts)) / chunk_counts
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8_000,
    max_example_bytes: int = 24 * 2**20,
    steps: int = 700,
    seed: int = 0,
) -> QualityModel:
    """Train the network on `labels`, where 1 means high quality and 0 means low quality.

    Training uses at most `max_examples` complete texts, up to `max_example_bytes` in total. See
    `sample_examples` for sampling and the handling of null and duplicate rows. With no negative
    examples the model scores every text 1, and with only negative examples it scores every text 0.
    """
    examples = sample_examples(
        docs, labels, [label_col], max_examples, max_example_bytes
    )
    sample = examples.select(
        "draw", "text", F.col("targets")[0].alias("target")
    ).toArrow()
    sample = sample.sort_by("draw")
    return fit_network(
        TextBlock.of(sample["text"]), sample["target"].to_numpy() >= 0.5, steps, seed
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (0/1) per row, including duplicates and null ids."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, unchanged."""
    return docs.filter(model.score("text") >= min_score)


def fit_network(
    texts: TextBlock, is_positive: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Minimise the cross-entropy loss with Adam.

    Each step estimates a text's mean logit from chunks sampled across the whole text. Positive and
    negative examples are sampled 2:1, so rare kinds of low-quality text are seen often enough.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            {**weights, "bias": np.array([np.inf if is_positive.all() else -np.inf])}
        )

    sample_weights = np.where(
        is_positive, 2 / is_positive.sum(), 1 / (~is_positive).sum()
    )
    chunk_counts = _count_chunks(texts)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    batches = rng.choice(
        len(texts), (steps, TEXTS_PER_STEP), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, start=1):
        text_indices = np.repeat(batch, CHUNKS_PER_TEXT)
        chunks = _extract_chunks(
            texts, text_indices, rng.integers(chunk_counts[text_indices])
        )
        lr = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in compute_gradients(
            weights, chunks, is_positive[batch]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return QualityModel(weights)


def init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return {
        "embedding": sample_normal(0.3, PADDING_ID + 1, EMBEDDING_SIZE),
        "filters": sample_normal(0.2, FILTER_WIDTH, EMBEDDING_SIZE, N_FILTERS),
        "dense": sample_normal(0.2, N_FILTERS + 2, N_HIDDEN),
        "output": sample_normal(0.2, N_HIDDEN),
        "bias": sample_normal(0, 1),
    }


def compute_gradients(
    weights: Weights, chunks: np.ndarray, is_positive: np.ndarray
) -> Weights:
    """Compute mean cross-entropy gradients. Every text must have the same number of `chunks`."""
    activations, features, hidden, logits = _forward(weights, chunks)
    errors = sigmoid(logits.reshape(len(is_positive), -1).mean(axis=1)) - is_positive
    grad_logits = np.repeat(errors, len(chunks) // len(is_positive)) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["dense"][:N_FILTERS].T

    # Max pooling passes gradient only to each filter's argmax window. Sum by byte, tap and filter.
    max_positions = (activations == features[:, :N_FILTERS]).argmax(axis=0)
    grad_taps = np.zeros((PADDING_ID + 1, FILTER_WIDTH, N_FILTERS), grad_pooled.dtype)
    for tap in range(FILTER_WIDTH):
        token_ids = np.take_along_axis(chunks, max_positions + tap, axis=1)
        flat_indices = (token_ids * FILTER_WIDTH + tap) * N_FILTERS + np.arange(
            N_FILTERS
        )
        np.add.at(grad_taps.reshape(-1), flat_indices.ravel(), grad_pooled.ravel())
    return {
        "embedding": np.tensordot(grad_taps, weights["filters"], axes=([1, 2], [0, 2])),
        "filters": np.tensordot(weights["embedding"], grad_taps, axes=(0, 0)).swapaxes(
            0, 1
        ),
        "dense": features.T @ grad_hidden,
        "output": hidden.T @ grad_logits,
        "bias": grad_logits.sum(keepdims=True),
    }


def _forward(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each layer's output: filter activations by position, features, hidden and logits."""
    embedded = np.take(weights["embedding"], chunks, axis=0).reshape(len(chunks), -1)
    window_size = FILTER_WIDTH * EMBEDDING_SIZE
    windows = sliding_window_view(embedded, window_size, axis=1)[
        :, ::EMBEDDING_SIZE
    ].swapaxes(0, 1)
    activations = windows.reshape(-1, window_size) @ weights["filters"].reshape(
        window_size, N_FILTERS
    )
    activations = activations.reshape(-1, len(chunks), N_FILTERS)
    # Short and repetitive chunks both activate few filters. The padding ratio distinguishes them.
    extra_features = np.column_stack(
        [(chunks == PADDING_ID).mean(axis=1), np.ones(len(chunks))]
    )
    features = np.hstack(
        [activations.max(axis=0), extra_features.astype(activations.dtype)]
    )
    hidden = np.maximum(features @ weights["dense"], 0)
    return activations, features, hidden, hidden @ weights["output"] + weights["bias"]


def _count_chunks(texts: TextBlock) -> np.ndarray:
    return 1 + (np.maximum(texts.sizes - CHUNK_BYTES, 0) + STRIDE - 1) // STRIDE


def _extract_chunks(
    texts: TextBlock, text_indices: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Return the token ids of the given chunks. A text's last chunk is aligned to its end."""
    text_starts = texts.bounds[text_indices]
    text_ends = texts.bounds[text_indices + 1]
    starts = np.maximum(
        np.minimum(text_starts + chunk_indices * STRIDE, text_ends - CHUNK_BYTES),
        text_starts,
    )
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < text_ends[:, None]
    chunks = np.full(positions.shape, PADDING_ID)
    chunks[in_bounds] = texts.data[positions[in_bounds]]
    return chunks
