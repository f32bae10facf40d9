"""Language model scoring with byte-level context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions, each identified by the preceding bits. Every decision has a
context tree over the preceding bytes, whose nodes hold Krichevsky-Trofimov (KT) estimates. A node's weighted
probability is the mean of its KT estimate and the product of its children's weighted probabilities, which gives a
mixture over all prunings of the tree. This depends only on counts, so it is computed from corpus-wide n-gram counts
in any order.

N-grams are grouped by their two most recent context bytes. Each group holds complete subtrees and is weighted in one
task. Group size is bounded by the alphabet, regardless of frequency skew. The top two levels have at most 65,535 nodes.

An n-gram is packed into an integer with its oldest byte least significant. A node id replaces the predicted byte
with a 1 bit followed by the bits decided so far. Shifting a node id right by one byte gives its parent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    list_array,
    split_lowercase_words,
    wrap_texts,
    text_bytes,
)
from skyledger.llm.item_totals import LOOKUP_BYTES, count_items, sum_item_values
from skyledger.sources.folders import materialize

_END_MARKER = "\n"
_SUBTREE_DEPTH = 2
_SUM_COLUMNS = ("zeros", "ones", "log_weighted")


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    lookup_bytes: int = LOOKUP_BYTES,
) -> DataFrame:
    """Train on rows where `is_training` is true, then score every document using up to `depth` bytes of context.

    Each text is encoded as its words, with A-Z lowercased and single spaces between them, followed by an end marker.
    Null or empty text is encoded as the marker alone. With no training rows, each byte costs eight bits. Duplicates
    of a document all count in training but share one result row: `key`, `doc_id`, `n_bytes` (encoded length), `score`
    (log10 probability) and `bits_per_byte`. `lookup_bytes` limits the broadcast size and does not affect scores.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError("depth must be from 2 to 6 bytes")
    extract_ngrams = partial(_ngrams, depth=depth)
    counts = materialize(count_items(docs, is_training, extract_ngrams, "bigint"))
    recent_bytes = F.shiftright("item", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        256**_SUBTREE_DEPTH - 1
    )
    subtrees = counts.withColumn("recent", recent_bytes).groupBy("recent")

    def compute_root_weights(ngrams: pa.Table) -> pa.Table:
        roots = _subtree_levels(ngrams, depth)[-1]
        return pa.table(
            {
                "parent": roots.nodes >> 8,
                **{name: getattr(roots, name) for name in _SUM_COLUMNS},
            }
        )

    roots = subtrees.applyInArrow(
        compute_root_weights,
        "parent bigint, zeros double, ones double, log_weighted double",
    )
    sums = roots.groupBy("parent").sum(*_SUM_COLUMNS).toArrow()
    root_children = _TreeLevel.of(*(column.to_numpy() for column in sums.columns))
    top_levels = [root_children, root_children.parents()]

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        scores = _log10_probabilities(
            ngrams["item"].to_numpy(), _subtree_levels(ngrams, depth) + top_levels
        )
        return ngrams.select(["item", "frequency"]).append_column(
            "score", pa.array(scores)
        )

    model = materialize(
        subtrees.applyInArrow(
            score_ngrams, "item bigint, frequency bigint, score double"
        )
    )
    return sum_item_values(docs, extract_ngrams, model, lookup_bytes).select(
        "key",
        "key.doc_id",
        F.col("n_items").alias("n_bytes"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_items")).alias("bits_per_byte"),
    )


def _ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each encoded byte with the `depth` preceding bytes. Texts are left-padded with end markers."""
    padded = wrap_texts(
        pc.binary_join(list_array(*split_lowercase_words(texts)), " "),
        _END_MARKER * depth,
        _END_MARKER,
    )
    data, offsets = text_bytes(padded)
    windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, depth + 1)] = False
    return pa.array(
        windows[in_bounds] & (256 ** (depth + 1) - 1)
    ), offsets - depth * np.arange(len(offsets))


def _bit_decisions(ngrams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and observed bit for each of the eight binary decisions of every n-gram."""
    byte, context = np.divmod(ngrams[:, None], 256**depth)
    remaining_bits = np.arange(8, 0, -1)
    return ((byte + 256) >> remaining_bits) * 256**depth + context, (
        byte >> (remaining_bits - 1)
    ) & 1


@dataclass(frozen=True)
class _TreeLevel:
    """The context tree nodes at one depth, sorted by node id."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    # Posterior probability that the context ends at this node, given that it reaches the node.
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> _TreeLevel:
        """Build a level by aggregating the inputs per node. If `log_children` is None, the nodes are leaves."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children))
        return cls(nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def parents(self) -> _TreeLevel:
        return self.of(self.nodes >> 8, self.zeros, self.ones, self.log_weighted)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]


def _subtree_levels(ngrams: pa.Table, depth: int) -> list[_TreeLevel]:
    """Build the tree levels from the leaves up to the subtree roots."""
    nodes, bits = _bit_decisions(ngrams["item"].to_numpy(), depth)
    counts = ngrams["trained"].to_numpy()[:, None]
    levels = [
        _TreeLevel.of(
            nodes.ravel(), (counts * (1 - bits)).ravel(), (counts * bits).ravel(), None
        )
    ]
    for _ in range(depth - _SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _log10_probabilities(ngrams: np.ndarray, levels: list[_TreeLevel]) -> np.ndarray:
    """Mix each bit's KT estimates from leaf to root, then sum the log10 probabilities of each byte's bits."""
    nodes, bits = _bit_decisions(ngrams, len(levels) - 1)
    mixture = 0.0
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        weight = level.own_share[indices]
        mixture = (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * mixture
        )
        nodes = nodes >> 8
    return np.log10(mixture).sum(axis=1)
