"""Fuzzy join keys for 64-bit fingerprints: any two within Hamming distance 4 share at least one key.

The binary Golay code is perfect: each 23-bit word is within distance 3 of exactly one of its 4,096 codewords, and
within distance 4 of either that codeword alone or six codewords. Two words within distance 2 share one of those
codewords, namely the nearest codeword to a word halfway between them.

A fingerprint is split into two 23-bit segments and an 18-bit remainder. By the pigeonhole principle, if at most four
bits differ, then either

- the remainder is identical and one segment differs in at most two bits, or
- one segment is identical, or
- both segments differ in at most two bits each.

Each case has its own keys of 23 to 30 bits. A fingerprint has 41 keys on average and at most 50.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
NO_KEY = -1

_WORD_BITS = 23
_CHECK_BITS = 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (
            ((words >> bit) & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, in ascending Hamming weight."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = [[] for _ in range(2**_CHECK_BITS)]
    for error, syndrome in zip(errors, _syndromes(np.array(errors))):
        table[syndrome].append(error)
    return np.array([row + [NO_KEY] * (6 - len(row)) for row in table], np.int32)


_ERROR_PATTERNS = _errors_by_syndrome()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within distance 4 of each 23-bit word, padded to six with `NO_KEY`."""
    errors = _ERROR_PATTERNS[_syndromes(words)]
    return np.where(errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return the join keys of each signed 64-bit fingerprint, padded to 50 with `NO_KEY`."""
    first, second = (
        (fingerprints >> shift) & (2**_WORD_BITS - 1) for shift in (0, _WORD_BITS)
    )
    remainder = (fingerprints[:, None] >> 2 * _WORD_BITS) & (2**18 - 1)
    first_codewords = nearby_codewords(first)
    second_codewords = nearby_codewords(second)
    key_groups = [
        _pairs(remainder, first_codewords),
        _pairs(remainder, second_codewords),
        first[:, None],
        second[:, None],
        _pairs(first_codewords, second_codewords),
    ]
    return np.hstack(
        [
            np.where(keys == NO_KEY, NO_KEY, keys + (tag << 32))
            for tag, keys in enumerate(key_groups)
        ]
    )


def _pairs(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Pack the row-wise Cartesian product of prefixes and codeword indices into keys."""
    high = np.repeat(prefixes, indices.shape[1], axis=1)
    low = np.tile(indices, prefixes.shape[1])
    return np.where((high == NO_KEY) | (low == NO_KEY), NO_KEY, (high << 12) + low)
