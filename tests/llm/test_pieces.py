import math
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import splitmix64
from skyledger.llm.corpus import resolve_tokenizer_path
from skyledger.llm.pieces import Vocabulary, decode_pieces, encode_pieces
from skyledger.llm.queries import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


def enumerate_segmentations(escaped_text: str, processor) -> list[tuple[int, ...]]:
    """Return all segmentations of the text, using byte fallback for out-of-vocabulary characters."""
    if not escaped_text:
        return [()]
    ids = [
        processor.piece_to_id(escaped_text[:length])
        for length in range(1, len(escaped_text) + 1)
    ]
    prefixes = [
        (length, (piece_id,))
        for length, piece_id in enumerate(ids, 1)
        if piece_id != processor.unk_id()
    ]
    if ids[0] == processor.unk_id():
        prefixes.append(
            (
                1,
                tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in escaped_text[0].encode()
                ),
            )
        )
    return [
        prefix + suffix
        for length, prefix in prefixes
        for suffix in enumerate_segmentations(escaped_text[length:], processor)
    ]


@pytest.mark.parametrize("alpha", [0, 0.1, 0.5])
@pytest.mark.parametrize("text", ["unrelated", "été  là\n𝔘x"])
def test_samples_segmentations_in_proportion_to_likelihood(
    vocabulary, library, text, alpha
):
    n_samples = 40_000
    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations("▁" + text.replace(" ", "▁"), library)
    }
    samples = vocabulary.sample(
        pa.array([text] * n_samples),
        splitmix64(np.arange(n_samples, dtype=np.uint64)),
        alpha,
    )
    path_counts = Counter(map(tuple, samples.to_pylist()))
    assert path_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) <= 5 * math.sqrt(expected) + 3


def test_large_alpha_returns_most_likely_segmentation(vocabulary, library):
    best_path = max(
        enumerate_segmentations("▁unrelatedness", library),
        key=lambda ids: vocabulary.log_probabilities[list(ids)].sum(),
    )
    assert vocabulary.sample(
        pa.array(["unrelatedness"]), np.zeros(1, np.uint64), 500
    ).to_pylist() == [list(best_path)]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model with byte fallback, serialized as a protocol buffer."""

    def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_length_delimited(
            1,
            encode_length_delimited(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_on = b"\x98\x02\x01"
    pieces = [
        serialize_piece("<unk>", 0, unknown_type),
        *(serialize_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        serialize_piece(piece, score, normal_type) for piece, score in scores.items()
    ]
    return b"".join(pieces) + encode_length_delimited(2, byte_fallback_on)


def test_unigram_sampling_uses_model_scores(tmp_path):
    scores = {
        "▁": -2.1,
        "a": -2.6,
        "b": -3.2,
        "n": -2.9,
        "an": -3.1,
        "na": -4.3,
        "▁b": -3.7,
        "▁ban": -7.4,
        "ana": -4.9,
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    processor = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    vocabulary = Vocabulary.load(tmp_path / "unigram.model")
    text = "banana é"
    n_samples = 40_000
    paths = processor.nbest_encode_as_ids(text, 500)
    weights = {
        tuple(ids): math.exp(0.5 * sum(processor.get_score(ids))) for ids in paths
    }

    samples = vocabulary.sample(
        pa.array([text] * n_samples),
        splitmix64(np.arange(n_samples, dtype=np.uint64)),
        0.5,
    )
    path_counts = Counter(map(tuple, samples.to_pylist()))
    expected_probs = {
        path: weight / sum(weights.values()) for path, weight in weights.items()
    }
    assert {
        path: count / n_samples for path, count in path_counts.items()
    } == pytest.approx(expected_probs, abs=0.01)
    assert vocabulary.sample(
        pa.array([text]), np.zeros(1, np.uint64), 500
    ).to_pylist() == [processor.encode(text)]


@pytest.mark.parametrize("lattice_bytes", [3, 50, 400])
@pytest.mark.parametrize("alpha", [0, 0.5, 500])
def test_sampling_is_independent_of_lattice_size(vocabulary, alpha, lattice_bytes):
    runs = ["a" * 700, " " * 500, "но" * 200, "─" * 200, "𝔘𝔘"]
    texts = pa.array([*runs, *runs, "", generate_text(1, 40), "7".join(runs)])
    seeds = splitmix64(np.arange(len(texts), dtype=np.uint64))
    assert vocabulary.sample(texts, seeds, alpha, lattice_bytes) == vocabulary.sample(
        texts, seeds, alpha
    )


def test_long_run_memory_scales_with_bytes_not_lattice_edges(vocabulary):
    def measure_peak_bytes(length: int) -> int:
        tracemalloc.start()
        try:
            vocabulary.sample(
                pa.array([" " * length]),
                np.zeros(1, np.uint64),
                0.5,
                lattice_bytes=1000,
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(25_000) - measure_peak_bytes(5_000) < 20_000 * 32


def test_encode_decode_round_trip_is_lossless(spark, model_file, library):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 450_000))]
    encoded_df = encode_pieces(
        documents(spark, rows), model_file, alpha=0.1, verify=True
    ).cache()
    assert collect_sorted_tuples(
        decode_pieces(encoded_df.drop("text"), model_file), "doc_id", "text"
    ) == sort_rows(rows)
    for text, ids, lossless in collect_sorted_tuples(
        encoded_df, "text", "piece_ids", "lossless"
    ):
        assert lossless
        assert ids is None if text is None else library.decode(ids) == text
    assert_extra_columns_preserved(encoded_df)
    encoded_df.unpersist()


def test_sampling_is_deterministic_per_key_and_seed(spark, model_file):
    rows = [
        (doc_id, generate_text(0, 60)) for doc_id in range(20)
    ] + EDGE_CASE_DOCUMENTS

    def sample_piece_ids(rows, partitions, seed):
        return collect_sorted_tuples(
            encode_pieces(documents(spark, rows, partitions), model_file, 0.1, seed),
            "doc_id",
            "piece_ids",
        )

    baseline = sample_piece_ids(rows, 1, seed=0)
    assert (
        sample_piece_ids(rows[::-1], 7, seed=0)
        == baseline
        != sample_piece_ids(rows, 1, seed=1)
    )
    assert len({tuple(ids) for doc_id, ids in baseline if doc_id in range(20)}) == 20


def test_decode_skips_non_text_ids_and_replaces_invalid_utf8(
    spark, model_file, library
):
    word_id = library.piece_to_id("▁rain")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, [library.bos_id(), word_id, None, -5, 10**6, word_id]),
        (2, [lead_byte_id]),
        (3, []),
        (4, None),
    ]
    decoded_df = decode_pieces(
        table(spark, "doc_id int, piece_ids array<int>", rows), model_file
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (1, "rain rain"),
        (2, "\ufffd"),
        (3, ""),
        (4, None),
    ]


def test_encode_overwrites_existing_output_columns(spark, model_file):
    docs_df = documents(spark, [(1, "")]).withColumns(
        {"piece_ids": F.lit("old"), "lossless": F.lit("old")}
    )
    assert collect_sorted_tuples(
        encode_pieces(docs_df, model_file, verify=True), "piece_ids", "lossless"
    ) == [([], True)]
