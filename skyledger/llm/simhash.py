"""Near-duplicate detection with SimHash, using Golay-code keys to bucket similar fingerprints.

Fingerprints are deduplicated before the search. Distinct fingerprints are grouped by their fuzzy keys, and each task
verifies the Hamming distance of its candidate pairs. It returns a spanning forest of the matches, so a large cluster
of near duplicates produces one edge per member rather than one per pair.

A skewed key is split into blocks, and each pair of blocks is compared independently. If a key would need too many
blocks, its members use a meet-in-the-middle search instead, keyed on every value within half the maximum distance.
In both cases, the work per fingerprint is bounded regardless of how many near duplicates it has.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.functions.columns import integer_array
from skyledger.llm.arrays import (
    list_array,
    list_values,
    lengths_to_offsets,
    positions_in_runs,
    split_lowercase_words,
    run_indices,
    wrap_texts,
    text_bytes,
    text_chunks,
)
from skyledger.llm.corpus import (
    document_key,
    pack_rows,
    set_default_arrow_batch_size,
    unpack_rows,
    sanitised_text,
)
from skyledger.llm.golay import MAX_DISTANCE, NO_KEY, fuzzy_keys
from skyledger.operators.components import connected_components, merge_roots
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**18
_EDGES_PER_BATCH = 2**20
_BLOCK_SIZE = 8192
_PROBES_PER_BLOCK = 64
_MAX_BLOCKS = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return each input row's `doc_id`, bigint `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints match if they differ in at most `max_distance` bits, and groups are the connected components of the
    matches. Texts without words have fingerprint zero and are matched like any other. A row with a null id belongs
    to its group but never supplies the group's id. Other columns are ignored. `block_size` limits the work per task
    and does not affect the result.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, block_size)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, choosing a row with the smallest id."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, _BLOCK_SIZE)
    canonical_keys = materialize(
        groups.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    # Cast the key to its stored type so the join needs no cast and reuses the aggregation's shuffle of the texts.
    key = F.col("key").cast(canonical_keys.schema["key"].dataType).alias("key")
    deduplicated = (
        pack_rows(docs)
        .select(key, "row")
        .groupBy("key")
        .agg(F.first("row").alias("row"))
    )
    return unpack_rows(deduplicated.join(canonical_keys, "key", "left_semi"))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts, and a text
    with fewer than `shingle_words` words is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in text_chunks(texts)
                ]
            )
        )

    return simhash(text)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `fingerprint` values, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links only up to a distance of {MAX_DISTANCE}"
        )

    @F.arrow_udf("array<bigint>")
    def get_bucket_keys(values: pa.Array) -> pa.Array:
        keys = fuzzy_keys(values.to_numpy())
        return list_array(
            keys[keys != NO_KEY], lengths_to_offsets((keys != NO_KEY).sum(axis=1))
        )

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(
            "fingerprint", F.explode(get_bucket_keys("fingerprint")).alias("bucket")
        )

    # Sample the fingerprints to detect skewed buckets. The estimate only affects how the work is partitioned.
    stride = max(block_size // _PROBES_PER_BLOCK, 1)
    sample = explode_buckets(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), stride) == 0)
    )
    block_counts = sample.groupBy("bucket").agg(
        F.ceil(F.count("*") * stride / block_size).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter(F.col("blocks") > 2))

    num_blocks = F.coalesce("blocks", F.lit(2))
    block_a = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    block_b = (block_a + F.col("step")) % num_blocks
    bucketed = explode_buckets(fingerprints).join(skewed_buckets, "bucket", "left")
    assignments = (
        bucketed.filter(num_blocks <= _MAX_BLOCKS)
        .withColumn("step", F.explode(F.sequence(F.lit(1), num_blocks - 1)))
        .select(
            "bucket",
            (
                F.least(block_a, block_b) * num_blocks + F.greatest(block_a, block_b)
            ).alias("pair"),
            "fingerprint",
        )
    )
    if not skewed_buckets.filter(num_blocks > _MAX_BLOCKS).isEmpty():
        oversized_bucket_members = (
            bucketed.filter(num_blocks > _MAX_BLOCKS).select("fingerprint").distinct()
        )
        assignments = assignments.unionByName(
            _explode_hamming_neighbours(oversized_bucket_members, max_distance)
        )
    # Rows within a task rarely share a grouping key, so map-side aggregation would only add overhead.
    grouped = assignments.repartition("bucket", "pair").groupBy("bucket", "pair")
    candidates = (
        grouped.agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .filter("size(members) > 1")
    )
    return candidates.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def _explode_hamming_neighbours(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Bucket each fingerprint under every value within half of `max_distance`. A bucket has at most 2,081 members."""
    flip_counts = range(math.ceil(max_distance / 2) + 1)
    masks = [
        np.sum(1 << np.array(bits, np.int64))
        for count in flip_counts
        for bits in combinations(range(64), count)
    ]
    # Repartition explicitly: AQE does not account for the explode below when it coalesces small partitions.
    repartitioned = fingerprints.repartition(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    exploded = repartitioned.withColumn("flip", F.explode(integer_array(masks)))
    return exploded.selectExpr(
        "fingerprint ^ flip AS bucket", "-1L AS pair", "fingerprint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the smallest key in its group as `first`."""
    set_default_arrow_batch_size(docs.sparkSession)
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint(sanitised_text(), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, block_size)
    )
    labelled = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    group_lookup = join_lookup(
        labelled.drop("first"), canonical_keys, ["component"], ["fingerprint"]
    ).drop("component")
    return join_lookup(doc_fingerprints, group_lookup, ["fingerprint"], ["key"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_lowercase_words(texts)
    data, bounds = text_bytes(wrap_texts(words, "", " "))
    word_buffer = data.tobytes()
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = run_indices(lengths_to_offsets(shingle_counts))
    first_words = offsets[text_indices] + positions_in_runs(
        lengths_to_offsets(shingle_counts)
    )
    starts = bounds[first_words]
    ends = (
        bounds[np.minimum(first_words + shingle_words, offsets[text_indices + 1])] - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(word_buffer[start:end], _HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        rows, run_starts = np.unique(text_indices[batch], return_index=True)
        for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
            for bit in range(8):
                bit_counts[rows, 8 * byte + bit] += np.add.reduceat(
                    (values >> bit) & 1, run_starts, dtype=np.int32
                )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        members, offsets = list_values(
            buckets.take(pc.sort_indices(pc.list_value_length(buckets)))
        )
        members = members.to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(
            members.view(np.uint64), offsets, max_distance
        ):
            roots = merge_roots(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _find_close_pairs(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of members within `max_distance`, in bounded batches. Buckets must be sorted by size.

    Each member is compared with the one `gap` positions ahead. This may cross a bucket boundary, which is harmless.
    """
    sizes = np.diff(offsets)
    buffer = []
    num_buffered = 0
    for gap in range(1, sizes[-1]):
        start = offsets[np.searchsorted(sizes, gap, side="right")]
        matches = start + np.flatnonzero(
            np.bitwise_count(members[start:-gap] ^ members[start + gap :])
            <= max_distance
        )
        buffer.append(np.stack([matches, matches + gap]))
        num_buffered += len(matches)
        if num_buffered >= _EDGES_PER_BATCH or gap == sizes[-1] - 1:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
