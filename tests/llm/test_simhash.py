import itertools
import random

import numpy as np
import pytest
import xxhash

from skyledger.llm.golay import NO_KEY, fuzzy_keys, nearby_codewords
from skyledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    split_ascii_words,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def brute_force_fingerprint(text: str | None) -> int:
    words = split_ascii_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(200, 320):
        words = generate_text(doc_id % 6, 250).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(250)] = "Changed"
        rows.append((doc_id, " ".join(words)))
    return rows + [(doc_id, generate_text(0, 250)) for doc_id in range(400, 460)]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints))
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_golay_code_is_perfect():
    indices = nearby_codewords(np.arange(0, 2**23, 8) ^ np.arange(2**20) % 8)
    assert set((indices != NO_KEY).sum(axis=1)) == {1, 6}
    assert len(np.unique(indices[:, 0])) == 4096


def test_fingerprints_within_hamming_distance_four_share_a_key():
    bit_positions = np.array(
        list(itertools.combinations_with_replacement(range(64), 4))
    )
    for error_masks in np.array_split(
        np.bitwise_or.reduce(1 << bit_positions, axis=1), 20
    ):
        fingerprints = np.random.default_rng(len(error_masks)).integers(
            -(2**63), 2**63, len(error_masks)
        )
        keys = np.sort(
            np.hstack(
                [fuzzy_keys(fingerprints), fuzzy_keys(fingerprints ^ error_masks)]
            )
        )
        assert (
            ((keys[:, 1:] == keys[:, :-1]) & (keys[:, 1:] != NO_KEY)).any(axis=1).all()
        )


def test_random_fingerprints_have_few_key_collisions():
    keys = fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    _, bucket_sizes = np.unique(keys[keys != NO_KEY], return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 20_000**2 / 10_000


@pytest.mark.parametrize(
    "block_size", [1, 16, 8192], ids=["halfway", "pairs of blocks", "whole buckets"]
)
def test_dense_cluster_and_chain_components_match_brute_force(
    strained_spark, block_size
):
    rng = random.Random(7)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    chain = itertools.accumulate(
        range(300),
        lambda value, _: flip_random_bits(value, rng.choice([4] * 9 + [5])),
        initial=-7,
    )
    fingerprints = {
        *chain,
        *[flip_random_bits(2**40, rng.randint(1, 6)) for _ in range(500)],
    }
    fingerprints_df = table(
        strained_spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_sorted_tuples(
        build_fingerprint_edges(fingerprints_df, block_size=block_size), "a", "b"
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_components_match_brute_force(request, session, rows, expected):
    components_df = find_near_duplicates(
        documents(request.getfixturevalue(session), rows)
    )
    assert collect_sorted_tuples(
        components_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_dedup_keeps_one_row_per_component(spark, rows, expected):
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _, component_id in set(expected) if doc_id == component_id
    )
    assert_extra_columns_preserved(deduped_df)


def test_fingerprint_includes_end_of_long_text(spark):
    text = generate_text(1, 280_000) + " tail" * 300_000
    components_df = find_near_duplicates(
        documents(spark, [(1, text), (2, "tail tail tail tail")])
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
    ]
