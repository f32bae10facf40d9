"""Array helpers for code that runs inside Spark tasks.

A ragged array is stored as flat `values` and `offsets`: run `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run independently of the others. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def slices_within_budget(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive runs totalling at most `max_values` values. An oversized run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts to keep intermediate arrays small, regardless of Spark's batch size."""
    return slices_within_budget(text_bytes(texts)[1], max_bytes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and each text's offsets into them."""
    words, offsets = list_values(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    if len(empty_indices):
        return words.filter(pc.not_equal(words, "")), offsets - np.searchsorted(
            empty_indices, offsets
        )
    return words, offsets


def segment_bounds(
    data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
) -> np.ndarray:
    """Return offsets that split texts between adjacent bytes `a`, `b` where `can_split[a, b]`. No segment is empty."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned counters to deterministic pseudorandom 64-bit integers using SplitMix64."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
