"""A toxicity classifier: mean-pooled subword embeddings, followed by a linear layer and softmax.

A word's subwords are the word itself and its character n-grams, so a misspelling not seen in training still shares
most of its embeddings with the intended word. Subwords are hashed into a fixed number of buckets, which bounds the
model size. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    list_values,
    lengths_to_offsets,
    run_indices,
    splitmix64,
    wrap_texts,
    text_bytes,
    text_chunks,
)
from skyledger.llm.corpus import set_default_arrow_batch_size, sanitised_text
from skyledger.llm.training import AdamOptimizer, Examples, sample_examples

_NGRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 22
_MAX_EMBEDDINGS = 200_000
_CHARACTERS_PER_BATCH = 2**16


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 * 2**20,
    dimensions: int = 8,
    steps: int = 100,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on the documents labelled in `labels` (`doc_id`, `toxic`).

    Training uses at most `max_rows` untruncated texts and `max_bytes` bytes, selected by `sample_examples`. If there
    are no labelled texts, the model classifies everything as non-toxic.
    """
    return ToxicityModel.fit(
        sample_examples(docs, labels, "toxic", max_rows, max_bytes), dimensions, steps
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that each text is toxic. Texts without words score 0."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return toxicity(sanitised_text())


@dataclass(frozen=True)
class ToxicityModel:
    """A binary classifier over hashed subwords, where class 1 is toxic.

    `embeddings[i]` is the embedding for `buckets[i]`. All other buckets map to the zero vector.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, dimensions: int, steps: int) -> ToxicityModel:
        """Minimise the cross-entropy loss with full-batch gradient descent.

        Only a few words determine a text's label, and the model could overfit on thousands of others. Each embedding's
        learning rate therefore scales with its subword's association with a label, and uninformative ones stay zero.
        """
        chunks = list(text_chunks(examples.texts))
        log_ratios = _bucket_log_ratios(examples, chunks)
        buckets = np.flatnonzero(
            log_ratios > np.partition(log_ratios, -_MAX_EMBEDDINGS)[-_MAX_EMBEDDINGS]
        )
        weights = np.random.default_rng(0).normal(size=(dimensions, 2))
        model = cls(
            buckets,
            np.zeros((len(buckets), dimensions)),
            weights,
            np.array([1.0, -1.0]),
        )
        rows_by_bucket = model._rows_by_bucket()
        chunk_features = [
            _SubwordMatrices.of(examples.texts[chunk], rows_by_bucket)
            for chunk in chunks
        ]
        learning_rates = 0.3 * log_ratios[buckets, None] ** 2
        optimisers = [
            AdamOptimizer(model.embeddings, learning_rates),
            AdamOptimizer(weights, 0.05),
            AdamOptimizer(model.biases, 0.05),
        ]

        for _ in range(steps):
            subword_logits = model.embeddings @ weights
            subword_grads = np.zeros_like(subword_logits)
            bias_grads = np.zeros(2)
            for chunk, features in zip(chunks, chunk_features):
                logit_grads = (
                    _softmax(features.means(subword_logits) + model.biases)
                    - np.eye(2)[examples.labels[chunk]]
                )
                logit_grads *= examples.weights[chunk, None]
                subword_grads += features.spread(logit_grads, len(buckets))
                bias_grads += logit_grads.sum(axis=0)
            gradients = [
                subword_grads @ weights.T,
                model.embeddings.T @ subword_grads,
                bias_grads,
            ]
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        Logits are linear in the embeddings, so they are computed once per embedding and then averaged per text.
        """
        rows_by_bucket = self._rows_by_bucket()
        subword_logits = self.embeddings @ self.weights
        scores = np.zeros(len(texts))
        for chunk in text_chunks(texts):
            features = _SubwordMatrices.of(texts[chunk], rows_by_bucket)
            scores[chunk] = _softmax(features.means(subword_logits) + self.biases)[
                :, 1
            ] * (features.sizes > 0)
        return scores

    def _rows_by_bucket(self) -> np.ndarray:
        rows = np.full(2**_BUCKET_BITS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _bucket_log_ratios(examples: Examples, chunks: list[slice]) -> np.ndarray:
    """Return each bucket's absolute log rate ratio between the labels, minus three standard errors, clipped at zero."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    for chunk in chunks:
        words, text_indices, word_indices, _ = _count_words(examples.texts[chunk])
        labels = examples.labels[chunk][text_indices]
        doc_frequencies = [
            np.bincount(word_indices, labels == label).astype(np.float32)
            for label in (0, 1)
        ]
        for parent_words, buckets in _iter_subword_buckets(words):
            for label in (0, 1):
                np.add.at(counts[label], buckets, doc_frequencies[label][parent_words])
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts += 2 * totals / totals.sum()
    log_ratios = np.log(counts[1] / counts[0] * (totals[0] / totals[1]))
    return np.maximum(np.abs(log_ratios) - 3 * np.sqrt((1 / counts).sum(axis=0)), 0)


@dataclass(frozen=True)
class _SubwordMatrices:
    """Subword features for a batch of texts, as two sparse matrices: texts to distinct words, and words to subwords."""

    sizes: np.ndarray
    use_texts: np.ndarray
    use_words: np.ndarray
    use_shares: np.ndarray
    subword_words: np.ndarray
    subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rows_by_bucket: np.ndarray) -> _SubwordMatrices:
        """Build the matrices, indexing subwords by embedding row. Subwords with no embedding only add to `sizes`."""
        words, text_indices, word_indices, counts = _count_words(texts)
        subwords_per_word = np.zeros(len(words))
        parent_words = []
        subwords = []
        for batch_parent_words, buckets in _iter_subword_buckets(words):
            np.add.at(subwords_per_word, batch_parent_words, 1.0)
            rows = rows_by_bucket[buckets]
            parent_words.append(batch_parent_words[rows >= 0])
            subwords.append(rows[rows >= 0])
        sizes = np.bincount(
            text_indices, counts * subwords_per_word[word_indices], len(texts)
        )

        parent_words = np.concatenate(parent_words)
        has_embedding = np.bincount(parent_words, minlength=len(words)) > 0
        index_map = np.cumsum(has_embedding) - 1
        mask = has_embedding[word_indices]
        text_word_entries = (
            text_indices[mask],
            index_map[word_indices[mask]],
            counts[mask] / sizes[text_indices[mask]],
        )
        return cls(
            sizes, *text_word_entries, index_map[parent_words], np.concatenate(subwords)
        )

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector for each text."""
        by_word = (
            np.bincount(self.subword_words, column[self.subwords])
            for column in vectors.T
        )
        terms = (column[self.use_words] * self.use_shares for column in by_word)
        return np.column_stack(
            [np.bincount(self.use_texts, column, len(self.sizes)) for column in terms]
        )

    def spread(self, gradients: np.ndarray, num_subwords: int) -> np.ndarray:
        """Backpropagate each text's gradient to its subwords by applying the transpose of `means`."""
        by_word = (
            np.bincount(self.use_words, column[self.use_texts] * self.use_shares)
            for column in gradients.T
        )
        terms = (column[self.subword_words] for column in by_word)
        return np.column_stack(
            [np.bincount(self.subwords, column, num_subwords) for column in terms]
        )


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and a sparse document-term matrix as text indices, word indices and counts.

    Words are lowercased and stripped of leading and trailing punctuation.
    """
    words, offsets = list_values(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    words = pc.ascii_trim(words, string.punctuation).dictionary_encode()
    vocab_size = len(words.dictionary)
    flat_indices, counts = np.unique(
        run_indices(offsets) * vocab_size + words.indices.to_numpy(), return_counts=True
    )
    return words.dictionary, *np.divmod(flat_indices, vocab_size), counts


def _iter_subword_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of every subword, in bounded batches. Padding marks word boundaries."""
    padded = wrap_texts(words, " ", " ")
    joined = text_bytes(padded)[0].tobytes().decode() + " " * _NGRAM_LENGTHS.stop
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)

    word_hashes = np.zeros(len(words), np.uint64)
    for start in range(0, offsets[-1], _CHARACTERS_PER_BATCH):
        positions = np.arange(start, min(start + _CHARACTERS_PER_BATCH, offsets[-1]))
        word_indices = np.searchsorted(offsets, positions, side="right") - 1
        remaining_chars = offsets[word_indices + 1] - positions
        np.add.at(
            word_hashes,
            word_indices,
            splitmix64(
                (remaining_chars << 32 | code_points[positions]).view(np.uint64)
            ),
        )
        hashes = np.zeros(len(positions), np.uint64)
        for length in range(1, _NGRAM_LENGTHS.stop):
            hashes = splitmix64(
                hashes + code_points[start + length - 1 :][: len(positions)]
            )
            if length in _NGRAM_LENGTHS:
                yield word_indices[remaining_chars >= length], to_buckets(
                    hashes[remaining_chars >= length]
                )
    non_empty_words = np.flatnonzero(np.diff(offsets) > 2)
    yield non_empty_words, to_buckets(word_hashes[non_empty_words])
