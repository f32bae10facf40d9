"""Tests for the toxicity and quality classifiers. The insults and low-quality lines are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import chain, quality
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.chain import chain_marginals
from skyledger.llm.quality import score_quality, train_quality
from skyledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from skyledger.llm.training import sample_examples
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)


def generate_toxic_text(seed: int, *insults: str) -> str:
    words = [*generate_text(seed, 60).split(), *insults]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def sentences(seed: int, count: int) -> list[str]:
    return [
        generate_text(100 * seed + i, 10 + (seed + i) % 20).capitalize() + "."
        for i in range(count)
    ]


def menus(seed: int, count: int) -> list[str]:
    return [line.replace(" ", " | ") for line in sentences(seed, count)]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = [(), (), ("nincompoop", "blockhead"), ("blockhead",), (), ("nincompoop",)]
    rows = [
        (doc_id, generate_toxic_text(doc_id, *insults[doc_id % 6]))
        for doc_id in range(300)
    ]
    labels = [(doc_id, None, int(bool(insults[doc_id % 6]))) for doc_id in range(300)]
    return train_toxicity(documents(spark, rows), table(spark, "labels", labels))


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (
            doc_id,
            "\n".join((sentences if doc_id % 3 else menus)(doc_id, 1 + doc_id % 7)),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0), None) for doc_id in range(200)]
    return train_quality(documents(spark, rows), table(spark, "labels", labels))


def test_unseen_misspellings_are_classified_as_toxic(toxicity_model):
    misspelled = [
        generate_toxic_text(1000, "Nincompooop!", "bl0ckhead"),
        generate_toxic_text(1001, "blockheaded", "nincompop"),
    ]
    assert toxicity_model.probabilities(pa.array(misspelled)).min() > 0.5
    assert (
        toxicity_model.probabilities(
            pa.array([generate_toxic_text(seed) for seed in range(1000, 1100)])
        ).max()
        < 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    clean_text = generate_text(1, 400_000)
    rows = [
        (1, clean_text),
        (2, clean_text + " blockhead" * 20_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    filtered = drop_toxic(documents(spark, rows), toxicity_model)
    assert collect_sorted_tuples(filtered, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in rows if doc_id != 2
    )


def test_low_quality_line_scores_lowest_and_is_weighted_by_length(spark, quality_model):
    lines = [*sentences(1000, 3), *menus(1001, 1), *sentences(1002, 3)]
    (scored,) = score_quality(
        documents(spark, [(1, "\n".join(lines))]), quality_model
    ).collect()
    assert np.argmin(scored.line_quality) == 3
    assert (
        scored.line_quality[3]
        < 0.5
        < min(scored.line_quality[0], scored.line_quality[-1])
    )
    assert scored.line_quality[2] < scored.line_quality[1]
    assert scored.quality == pytest.approx(
        np.average(scored.line_quality, weights=list(map(len, lines)))
    )


def test_scores_document_with_many_lines(quality_model):
    (scored,) = quality_model.judge(
        pa.array(["\n".join(sentences(1, 50_000) + menus(1, 50_000))])
    ).to_pylist()
    assert (
        np.mean(scored["line_quality"][:50_000])
        > 0.9
        > 0.1
        > np.mean(scored["line_quality"][50_000:])
    )


def test_chunking_preserves_adjacent_and_duplicate_line_context(
    quality_model, monkeypatch
):
    texts = pa.array(
        ["\n".join([*sentences(1, 4), "", *menus(2, 3)] * 5), "", "One line."]
    )
    expected = quality_model.judge(texts).field("line_quality").flatten().to_pylist()
    monkeypatch.setattr(quality, "CHUNK_BYTES", 300)
    monkeypatch.setattr(chain, "_STEPS_AT_ONCE", 3)
    assert quality_model.judge(texts).field(
        "line_quality"
    ).flatten().to_pylist() == pytest.approx(expected)


def test_edge_case_rows_get_toxicity_and_quality_scores(
    spark, toxicity_model, quality_model
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, partitions=20).withColumns(
        {"toxicity": F.lit("old"), "quality": F.lit("")}
    )
    scored = score_quality(score_toxicity(docs, toxicity_model), quality_model)
    rows = collect_sorted_tuples(scored, "text", "toxicity", "quality")
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, *scores in rows:
        assert (
            all(0 < score <= 1 for score in scores)
            if text and text.strip()
            else scores == [0, 0]
        )
    assert_extra_columns_preserved(scored)


@pytest.mark.parametrize(
    "labels, good",
    [([], None), ([(108, 1, 0)], True), ([(101, 0, 0), (108, 0, 0)], False)],
)
def test_training_with_single_class_or_no_labels(spark, labels, good):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    labels_df = table(spark, "labels", labels)
    texts = pa.array([generate_text(108, 40)])
    assert train_toxicity(docs, labels_df).probabilities(texts) < 0.5
    score = train_quality(docs, labels_df).judge(texts)[0]["quality"].as_py()
    assert score == 0.5 if good is None else (score > 0.5) == good


def test_sample_is_bounded_deterministic_and_reweighted_to_class_priors(spark):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(400)]
    labels = table(
        spark, "labels", [(doc_id, 1, int(doc_id < 40)) for doc_id in range(400)]
    )
    sample = sample_examples(
        documents(spark, rows + rows[:100]), labels, "toxic", 60, 10**6
    )
    assert np.bincount(sample.labels).tolist() == [30, 30]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([0.9, 0.1])
    assert (
        sample_examples(
            documents(spark, rows[::-1], 1), labels, "toxic", 60, 10**6
        ).texts
        == sample.texts
    )
    byte_limited_texts = sample_examples(
        documents(spark, rows), labels, "toxic", 60, 2000
    ).texts.to_pylist()
    assert 1500 < len("".join(byte_limited_texts).encode()) <= 2000


def test_sample_excludes_conflicting_and_invalid_labels(spark):
    labels = table(
        spark,
        "labels",
        [
            (104, 1, 0),
            (104, 1, 1),
            (105, 1, 7),
            (None, 1, 1),
            (102, 1, 0),
            (102, 1, None),
        ],
    )
    assert sample_examples(
        documents(spark, EDGE_CASE_DOCUMENTS), labels, "toxic", 10, 1000
    ).texts.to_pylist() == [""]


@pytest.mark.parametrize("steps_at_once", [1, 4, 100])
def test_marginals_match_brute_force_enumeration(monkeypatch, steps_at_once):
    monkeypatch.setattr(chain, "_STEPS_AT_ONCE", steps_at_once)
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([1, 2, 9, 1, 5]))
    log_odds = rng.normal(size=offsets[-1]) * 2
    transitions = rng.normal(size=(2, 2))
    expected_unary = np.zeros(offsets[-1])
    expected_pairwise = np.zeros((2, 2, offsets[-1]))
    for start, stop in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product([0, 1], repeat=stop - start)))
        weights = np.exp(
            paths @ log_odds[start:stop]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_unary[start:stop] += probability * path
            expected_pairwise[
                path[:-1], path[1:], np.arange(start + 1, stop)
            ] += probability
    actual_unary, actual_pairwise = chain_marginals(log_odds, transitions, offsets)
    assert np.allclose(actual_unary, expected_unary) and np.allclose(
        actual_pairwise, expected_pairwise
    )
