"""Classify text quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line is scored from its own surface features and those of the previous and next lines, and the transition weights
encourage adjacent lines to share a label. Document quality is the expected fraction of its length in good lines,
computed from the forward-backward marginals. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    CHUNK_BYTES,
    list_array,
    list_values,
    lengths_to_offsets,
    split_lowercase_words,
    run_indices,
    run_sums,
    slices_within_budget,
    text_bytes,
)
from skyledger.llm.chain import chain_marginals, state_marginals
from skyledger.llm.corpus import set_default_arrow_batch_size, sanitised_text
from skyledger.llm.training import AdamOptimizer, Examples, sample_examples

# The fraction of a line in each character class is a feature. Lower-case and non-ASCII letters make up the rest.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\_=~",
    "#$%&*+@^`",
    "<>[]{}",
)
_WEIGHT_PENALTY = 1e-3
# All lines of a training document share a label, so only this penalty lets the model flag an isolated bad line.
_TRANSITION_PENALTY = 2e-2


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16 * 2**20,
    steps: int = 200,
) -> QualityModel:
    """Fit the CRF on the documents listed in `labels` (`doc_id`, `quality`). Lines inherit their document's label.

    `sample_examples` selects whole texts for training, capped at `max_rows` and `max_bytes`. With no labelled
    texts, the model gives every line a probability of 0.5.
    """
    return QualityModel.fit(
        sample_examples(docs, labels, "quality", max_rows, max_bytes), steps
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `line_quality`, each line's probability of being good, and `quality`, their length-weighted mean.

    Null or empty text is treated as one blank line. Blank lines have zero weight, and an all-blank text has quality 0.
    """

    @F.arrow_udf("struct<quality: double, line_quality: array<float>>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[rows]) for rows in _chunk_texts(texts)]
        )

    set_default_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn("quality", predict(sanitised_text()))
    return scored.withColumns(
        {name: F.col("quality")[name] for name in ("quality", "line_quality")}
    )


@dataclass(frozen=True)
class QualityModel:
    """CRF in which state 1 means good. `weights` has one column each for the previous, current and next line."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, steps: int) -> QualityModel:
        """Maximise the regularised likelihood of the label sequences, normalising each document by its line count."""
        chunks = [
            _Lines.of(examples.texts[rows]) for rows in _chunk_texts(examples.texts)
        ] or [_Lines.of(pa.array([""]))]
        features = np.vstack([block for chunk in chunks for block in chunk.features()])
        has_variance = features.std(axis=0) > 1e-6
        centres = features.mean(axis=0) * has_variance
        scales = np.where(has_variance, features.std(axis=0) + 0.02, 1)
        model = cls(centres, scales, np.zeros((len(centres), 3)), np.zeros((2, 2)))
        if not len(examples.texts):
            return model

        features = (features - centres) / scales
        line_counts = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        offsets = lengths_to_offsets(line_counts)
        labels = np.repeat(examples.labels, line_counts)
        sample_weights = np.repeat(examples.weights / line_counts, line_counts)
        observed_pairs = np.diag(
            np.bincount(examples.labels, examples.weights * (1 - 1 / line_counts), 2)
        )
        weight_opt = AdamOptimizer(model.weights, 0.1)
        transition_opt = AdamOptimizer(model.transitions, 0.05)
        for _ in range(steps):
            good_probs, pair_probs = chain_marginals(
                _log_odds(features @ model.weights, offsets), model.transitions, offsets
            )
            errors = sample_weights * (good_probs - labels)
            context_errors = np.column_stack(
                [_lead(errors, offsets), errors, _lag(errors, offsets)]
            )
            weight_opt.step(
                features.T @ context_errors + _WEIGHT_PENALTY * model.weights
            )
            transition_opt.step(
                pair_probs @ sample_weights
                - observed_pairs
                + _TRANSITION_PENALTY * model.transitions
            )
        return model

    def judge(self, texts: pa.Array) -> pa.StructArray:
        lines = _Lines.of(texts)
        context_scores = (
            (block - self.centres) / self.scales @ self.weights
            for block in lines.features()
        )
        good_probs = state_marginals(
            _log_odds(np.vstack(list(context_scores)), lines.offsets),
            self.transitions,
            lines.offsets,
        )
        quality = run_sums(good_probs * lines.lengths, lines.offsets) / np.maximum(
            run_sums(lines.lengths, lines.offsets), 1
        )
        line_quality = list_array(good_probs.astype(np.float32), lines.offsets)
        return pa.StructArray.from_arrays(
            [quality, line_quality], ["quality", "line_quality"]
        )


def _log_odds(context_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each line's log-odds by summing the contributions of the previous, current and next line."""
    as_previous, as_current, as_next = context_scores.T
    return _lag(as_previous, offsets) + as_current + _lead(as_next, offsets)


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts that keep working memory small. Each line costs about as much as 32 text bytes."""
    line_counts = pc.count_substring(texts, "\n").to_numpy().astype(np.int64) + 1
    return slices_within_budget(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 32 * line_counts),
        CHUNK_BYTES,
    )


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def _lead(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, -1)
    shifted[offsets[1:] - 1] = 0
    return shifted


@dataclass(frozen=True)
class _Lines:
    """Trimmed lines from a batch of texts, with each line's character length and occurrence count within its text."""

    texts: pa.Array
    offsets: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        lines, offsets = list_values(pc.split_pattern(texts, "\n"))
        lines = pc.utf8_trim_whitespace(lines)
        return cls(
            lines,
            offsets,
            pc.utf8_length(lines).to_numpy(),
            _count_occurrences_in_run(lines, offsets),
        )

    def features(self) -> Iterator[np.ndarray]:
        """Return one feature vector per line, in blocks that stay small regardless of a text's line count."""
        return map(self._features_of, _chunk_texts(self.texts))

    def _features_of(self, rows: slice) -> np.ndarray:
        lines = self.texts[rows]
        lengths = self.lengths[rows]
        doc_indices = (
            np.searchsorted(
                self.offsets, np.arange(rows.start, rows.stop), side="right"
            )
            - 1
        )
        words, word_offsets = split_lowercase_words(lines)
        word_counts = np.diff(word_offsets)
        distinct_word_counts = run_sums(
            1 / _count_occurrences_in_run(words, word_offsets), word_offsets
        )
        features = [
            np.ones(len(lines)),
            lengths == 0,
            np.log1p(lengths),
            np.log1p(lengths / np.maximum(word_counts, 1)),
            (word_counts - distinct_word_counts) / np.maximum(word_counts, 1),
            np.log(self.copies[rows]) * (lengths > 0),
            1 / np.diff(self.offsets)[doc_indices],
            pc.utf8_is_lower(pc.utf8_slice_codeunits(lines, 0, 1)),
            pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array(list('.!?"。！？'))),
            *_count_character_classes(lines) / np.maximum(lengths, 1),
        ]
        return np.column_stack(
            [np.asarray(feature, np.float32) for feature in features]
        )


def _count_occurrences_in_run(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the number of times each value occurs within its own run."""
    group_keys = (
        run_indices(offsets) * len(values)
        + values.dictionary_encode().indices.to_numpy()
    )
    _, inverse, counts = np.unique(group_keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _count_character_classes(lines: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = text_bytes(lines)
    class_ids = byte_to_class[data]
    positions_by_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(len(_CHARACTER_CLASSES))
    )
    return np.array(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_by_class
        ]
    )
