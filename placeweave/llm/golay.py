"""Fuzzy keys for 64-bit fingerprints from the perfect (23, 12) Golay code (Berkovich and El-Qawasmeh, 2000).

A segment's *indices* are the codewords that it or any of its one-bit neighbours decodes to: either one or six out of
4,096. Two segments within Hamming distance 2 share a neighbour, and therefore an index.

A fingerprint is split into two halves of three blocks each. Hash table ``(half, block)`` drops that block from both
halves, then keys on the exact remaining bits of this half and the indices of the remaining bits of the other half.

Consider two fingerprints within Hamming distance 3. If one half has exactly one differing bit, drop its block: the
other half has at most two. Otherwise one half has none, and dropping a block with a differing bit leaves at most two
in the other. In both cases the fingerprints share a key. A key constrains about 33 bits, so buckets of unrelated
fingerprints stay small up to roughly 10^10 documents.
"""

from itertools import combinations

import numpy as np

MAX_HAMMING_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each block within a 32-bit half.
_BLOCKS = ((0, 11), (11, 11), (22, 10))


class GolayKeys:
    """Generate fuzzy keys using Golay decoding tables, which take a few milliseconds to build."""

    def __init__(self):
        self._checks = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
        for bit in reversed(range(_CHECK_BITS, _LENGTH)):
            self._checks ^= ((self._checks >> bit) & 1) * (
                _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
            )
        bit_masks = [1 << bit for bit in range(_LENGTH)]
        errors = np.array(
            [
                sum(bits)
                for weight in range(4)
                for bits in combinations(bit_masks, weight)
            ]
        )
        error_by_syndrome = errors[np.argsort(self._syndromes(errors))]
        flip_masks = np.array([0, *bit_masks])
        corrections = (
            flip_masks
            ^ error_by_syndrome[
                np.arange(1 << _CHECK_BITS)[:, None] ^ self._syndromes(flip_masks)
            ]
        )
        self._corrections = np.array(
            [np.resize(np.unique(row), 6) for row in corrections >> _CHECK_BITS]
        )

    def indices(self, segments: np.ndarray) -> np.ndarray:
        """Return six codeword indices per 23-bit segment, either all distinct or all identical."""
        return (segments >> _CHECK_BITS)[:, None] ^ self._corrections[
            self._syndromes(segments)
        ]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of keys (about 32 per fingerprint) and their source fingerprints."""
        halves = fingerprints & 0xFFFFFFFF, fingerprints >> 32 & 0xFFFFFFFF
        tables = [
            (*order, *block) for order in (halves, halves[::-1]) for block in _BLOCKS
        ]
        keys, source_fingerprints = [], []
        for table_id, (exact_half, fuzzy_half, first_bit, width) in enumerate(tables):
            indices = self.indices(_remove_bits(fuzzy_half, first_bit, width))
            row, column = np.nonzero((indices != indices[:, :1]) | (np.arange(6) == 0))
            prefix = table_id << _LENGTH | _remove_bits(exact_half, first_bit, width)
            keys.append(prefix[row] << _INDEX_BITS | indices[row, column])
            source_fingerprints.append(fingerprints[row])
        return np.concatenate(keys), np.concatenate(source_fingerprints)

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> _CHECK_BITS] ^ (words % (1 << _CHECK_BITS))


def _remove_bits(half: np.ndarray, first_bit: int, width: int) -> np.ndarray:
    return (half >> (first_bit + width) << first_bit) | (half % (1 << first_bit))
