"""An immutable counting quotient filter with bulk construction and lossless merging.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). A fingerprint's high
bits (the quotient) are not stored: one bit marks the quotient as occupied, and another marks the end of
its run of sorted remainders. Only duplicate fingerprints have a counter. The filter does not support inserts,
so runs are packed without empty slots.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FILTER_SCHEMA = """bits long, quotient_bits long, slots long, occupieds binary, run_ends binary, remainders binary,
    counted binary, counters binary"""


class QuotientFilter(NamedTuple):
    """A multiset of ``bits``-bit fingerprints, serialized so that it can be stored as a table row."""

    bits: int
    quotient_bits: int
    slots: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes


def build(fingerprints: np.ndarray, bits: int) -> QuotientFilter:
    """Build a filter from unsigned fingerprints, sized to about one quotient per distinct fingerprint."""
    return _pack_filter(*np.unique(fingerprints, return_counts=True), bits)


def merge(filters: Sequence[QuotientFilter]) -> QuotientFilter:
    """Merge filters of any size, summing their counts. Entries are already sorted, so this only merges sorted runs."""
    fingerprints, counts = map(np.concatenate, zip(*map(entries, filters)))
    order = np.argsort(fingerprints, kind="stable")
    distinct, starts = np.unique(fingerprints[order], return_index=True)
    return _pack_filter(
        distinct, np.add.reduceat(counts[order], starts), filters[0].bits
    )


def entries(stored: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprints in ascending order, along with their counts."""
    remainder_bits = stored.bits - stored.quotient_bits
    run_ends = _unpack_flags(stored.run_ends, stored.slots)
    quotients = np.flatnonzero(
        _unpack_flags(stored.occupieds, 2**stored.quotient_bits)
    )[np.cumsum(run_ends) - run_ends]
    width = _bits_to_bytes(remainder_bits)
    remainders = np.zeros((stored.slots, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(stored.remainders, np.uint8).reshape(
        stored.slots, width
    )
    counts = np.ones(stored.slots, np.int64)
    counts[_unpack_flags(stored.counted, stored.slots)] = np.frombuffer(
        stored.counters, "<i8"
    )
    return (
        quotients.astype(np.uint64) << np.uint64(remainder_bits)
        | remainders.view("<u8").ravel(),
        counts,
    )


def _pack_filter(
    fingerprints: np.ndarray, counts: np.ndarray, bits: int
) -> QuotientFilter:
    quotient_bits = min(bits, len(fingerprints).bit_length())
    remainder_bits = bits - quotient_bits
    quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
    remainders = (fingerprints & np.uint64(2**remainder_bits - 1)).astype("<u8")
    occupieds = np.zeros(2**quotient_bits, bool)
    occupieds[quotients] = True
    return QuotientFilter(
        bits=bits,
        quotient_bits=quotient_bits,
        slots=len(fingerprints),
        occupieds=np.packbits(occupieds).tobytes(),
        run_ends=np.packbits(np.diff(quotients, append=-1) != 0).tobytes(),
        remainders=remainders.view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(remainder_bits)]
        .tobytes(),
        counted=np.packbits(counts > 1).tobytes(),
        counters=counts[counts > 1].astype("<i8").tobytes(),
    )


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8


def _unpack_flags(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)
