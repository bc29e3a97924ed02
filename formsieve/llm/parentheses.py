"""Balanced-parentheses encoding of an ordered forest, with a range min-max tree over blocks of excess values.

Based on Navarro and Sadakane, "Fully Functional Static and Dynamic Succinct Trees" (2014). A depth-first traversal
writes "(" when it enters a node and ")" when it leaves it. The excess at a position is the number of
parentheses that are open after it, so a subtree ends where the excess first falls below that at its start.
All operations are vectorized over an array of positions.
"""

import numpy as np

BLOCK_BITS = 64

_QUERIES_PER_SCAN = 2**15
_INT64_MAX = np.iinfo(np.int64).max


class BitVector:
    """A bit vector packed into one word per block, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(BLOCK_BITS - len(bits) % BLOCK_BITS, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx, bit_offsets = np.divmod(positions, BLOCK_BITS)
        low_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class Parentheses:
    """A forest encoded by ``bits``, where true represents "(". Nodes are numbered in preorder from 0."""

    def __init__(self, bits: np.ndarray):
        self._opening = BitVector(bits)
        self._leaf_pairs = BitVector(bits & ~np.append(bits[1:], False))
        blocks = np.arange(len(self._opening.words))
        base_excess = self._excess_before(blocks * BLOCK_BITS)
        deltas = self._excess_within(blocks)

        # Heap layout: node 1 covers all blocks, node n has children 2n and 2n + 1, and the blocks are the leaves.
        self._first_leaf = size = 1 << len(blocks).bit_length()
        self._least = np.full(2 * size, _INT64_MAX)
        self._most = np.full(2 * size, -_INT64_MAX)
        self._least[size + blocks], self._most[size + blocks] = (
            base_excess + deltas.min(axis=1),
            base_excess + deltas.max(axis=1),
        )
        while size := size // 2:
            self._least[size : 2 * size] = (
                self._least[2 * size : 4 * size].reshape(-1, 2).min(axis=1)
            )
            self._most[size : 2 * size] = (
                self._most[2 * size : 4 * size].reshape(-1, 2).max(axis=1)
            )

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of nodes that open before each position."""
        return self._opening.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of leaves, encoded as "()", that open before each position."""
        return self._leaf_pairs.rank(positions)

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of the ")" that matches each "("."""
        excess, (blocks, offsets) = self._excess_before(open_positions), np.divmod(
            open_positions, BLOCK_BITS
        )
        close_positions = self._scan(blocks, excess, offsets)
        missing = close_positions < 0
        close_positions[missing] = self._scan(
            self._next_block(blocks[missing], excess[missing]),
            excess[missing],
            np.zeros_like(offsets[missing]),
        )
        return close_positions

    def _excess_before(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self._opening.rank(positions) - positions

    def _excess_within(self, blocks: np.ndarray) -> np.ndarray:
        """Return the excess at every position of each block, relative to the excess before the block."""
        bits = np.unpackbits(
            self._opening.words[blocks].view(np.uint8), bitorder="little"
        ).view(np.int8)
        return np.cumsum(2 * bits.reshape(-1, BLOCK_BITS) - 1, axis=1, dtype=np.int8)

    def _scan(
        self, blocks: np.ndarray, excess: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the first position with the given excess at or after the offset in each block, or -1 if none."""
        positions = np.empty(len(blocks), np.int64)
        deltas = excess - self._excess_before(blocks * BLOCK_BITS)
        for chunk in (
            slice(start, start + _QUERIES_PER_SCAN)
            for start in range(0, len(blocks), _QUERIES_PER_SCAN)
        ):
            hits = (self._excess_within(blocks[chunk]) == deltas[chunk, None]) & (
                np.arange(BLOCK_BITS) >= offsets[chunk, None]
            )
            positions[chunk] = np.where(
                hits.any(axis=1), blocks[chunk] * BLOCK_BITS + hits.argmax(axis=1), -1
            )
        return positions

    def _next_block(self, blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Find the next block with the given excess: ascend until a right sibling's range contains it, then descend."""

        def contains_excess(nodes: np.ndarray) -> np.ndarray:
            return (self._least[nodes] <= excess) & (excess <= self._most[nodes])

        nodes = self._first_leaf + blocks
        while (should_ascend := (nodes % 2 == 1) | ~contains_excess(nodes | 1)).any():
            nodes[should_ascend] //= 2
        nodes += 1
        while (is_internal := nodes < self._first_leaf).any():
            nodes[is_internal] *= 2
            nodes += ~contains_excess(nodes)
        return nodes - self._first_leaf
