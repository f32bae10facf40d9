import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from skyledger.llm.context_tree import score_texts
from skyledger.llm.word_baseline import score_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    split_ascii_words,
    documents,
    generate_text,
    collect_sorted_tuples,
)

ROWS = [
    (1, "the cat sat"),
    (1, "the cat sat"),
    (2, "The  hat\n"),
    (3, None),
    (4, "that cat é"),
    (None, "zz"),
    (5, ""),
]


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the encoded text."""
    encoded = b"\n" * depth + " ".join(split_ascii_words(text)).encode() + b"\n"
    for offset in range(depth, len(encoded)):
        bits = f"{encoded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], encoded[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


@cache
def weighted_probability(events: tuple[tuple[bytes, int], ...]) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability, updating the KT estimator bit by bit."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(weighted_probability(tuple(child)) for child in children.values())
    ) / 2


def brute_force_score(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    """Return the text's log10 probability, scoring each bit as its tree's probability ratio with and without it."""
    trees = defaultdict(tuple)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in iter_bit_contexts(train_text, depth)
    ):
        trees[prefix] += ((context, bit),)
    return sum(
        math.log10(
            weighted_probability((*trees[prefix], (context, bit)))
            / weighted_probability(trees[prefix])
        )
        for prefix, context, bit in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth, lookup_bytes", [(2, 2**20), (4, 200), (6, 0)])
def test_scores_match_reference_ctw(strained_spark, depth, lookup_bytes):
    train_texts = [text for doc_id, text in ROWS if doc_id in (1, 2, 3)]
    scored_df = score_texts(
        documents(strained_spark, ROWS), F.col("doc_id") <= 3, depth, lookup_bytes
    )
    expected = {
        doc_id: brute_force_score(text, train_texts, depth) for doc_id, text in ROWS
    }
    actual = collect_sorted_tuples(scored_df, "doc_id", "score")
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 400_000))]
    actual = collect_sorted_tuples(
        score_texts(documents(spark, rows), F.lit(None)), "n_bytes", "bits_per_byte"
    )
    encoded_texts = [
        " ".join(split_ascii_words(text)).encode() + b"\n" for _, text in set(rows)
    ]
    assert sorted(n_bytes for n_bytes, _ in actual) == sorted(map(len, encoded_texts))
    assert [bits_per_byte for _, bits_per_byte in actual] == pytest.approx(
        [8] * len(actual)
    )


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)] + [
        (30, generate_text(30, 300)),
        (31, generate_text(30, 300)[::-1]),
    ]
    bits_per_byte = dict(
        collect_sorted_tuples(
            score_texts(documents(spark, rows), F.col("doc_id") < 30),
            "doc_id",
            "bits_per_byte",
        )
    )
    assert bits_per_byte[30] < 2 < 6 < bits_per_byte[31]


@pytest.mark.parametrize("lookup_bytes", [0, 500, 2**20])
def test_word_baseline_matches_reference_counts(strained_spark, lookup_bytes):
    train_counts = Counter(
        word
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if (doc_id or 0) > 104
        for word in [*split_ascii_words(text), 0]
    )
    total = train_counts.total()
    expected = []
    for _, text in set(EDGE_CASE_DOCUMENTS):
        frequencies = [train_counts[word] for word in [*split_ascii_words(text), 0]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (len(frequencies), sum(map(bool, frequencies)), total, round(score, 8))
        )
    scored_df = score_words(
        documents(strained_spark, EDGE_CASE_DOCUMENTS),
        F.col("doc_id") > 104,
        lookup_bytes,
    )
    actual = collect_sorted_tuples(
        scored_df, "n_tokens", "n_known", "train_tokens", F.round("base_score", 8)
    )
    assert sorted(actual) == sorted(expected)
