"""Word shingles and their one-permutation MinHash signatures.

Each shingle is hashed once instead of hundreds of times: the top bits select a bin, and each bin keeps its minimum.
An empty bin copies the first non-empty bin in its own random probe sequence, as in Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import numpy as np
import xxhash

NUM_BINS = 256
PARITY_WORDS = 32

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-4

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text on ASCII whitespace, lower-casing ASCII letters only."""
    return text.lower().split()


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return all shingles of ``width`` words. Shorter text yields one shingle, and text without words yields none."""
    words = split_words(text)
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the shingles in :func:`shingle_set`."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_words(text)), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(1, len(word_hashes) - width + 1)
    hashes = word_hashes[:num_shingles]
    for start in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * _HASH_MULTIPLIERS[
            0
        ] + word_hashes[start : start + num_shingles]
    hashes = np.sort((hashes ^ (hashes >> np.uint64(27))) * _HASH_MULTIPLIERS[1])
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def parities(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap where each hash flips one bit. Hamming distance lower-bounds the size of two sets' symmetric difference."""
    flip_counts = np.bincount(
        (hashes >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS),
        minlength=64 * PARITY_WORDS,
    )
    return np.packbits(flip_counts % 2).view(np.int64)


class OnePermutationHasher:
    """Computes MinHash signatures and splits them into the longest LSH bands that detect pairs at the Jaccard ``threshold``."""

    def __init__(self, threshold: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        valid_band_sizes = (
            rows
            for rows in range(1, NUM_BINS + 1)
            if (1 - threshold**rows) ** (NUM_BINS // rows) <= _MAX_FALSE_NEGATIVE_RATE
        )
        self.rows = max(valid_band_sizes, default=1)
        self.bands = NUM_BINS // self.rows
        # Row i is the probe sequence for bin i, starting with the bin itself.
        self.probes = np.argsort(
            rng.random((NUM_BINS, NUM_BINS)) - np.eye(NUM_BINS), axis=1
        )
        self._attempt_at = np.ascontiguousarray(
            np.argsort(self.probes, axis=1).T.astype(np.uint8)
        )
        self._bins = np.arange(NUM_BINS)
        self._bin_starts = self._bins.astype(np.uint64) * np.uint64(2**64 // NUM_BINS)
        self._band_weights = rng.integers(
            0, 2**64, (self.bands, self.rows), np.uint64
        ) | np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the densified signature of a sorted, non-empty array of hashes."""
        min_indices = hashes.searchsorted(self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(hashes))
        source_bins = self.probes[self._bins, self._attempt_at[is_filled].min(axis=0)]
        return hashes[min_indices[source_bins]]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket id per band, or an empty array if there are no hashes."""
        if not len(hashes):
            return np.empty(0, np.int64)
        banded = self.signature(hashes)[: self.bands * self.rows].reshape(
            self.bands, self.rows
        )
        return (banded * self._band_weights).sum(axis=1).view(np.int64)
