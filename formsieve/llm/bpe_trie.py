"""Batch byte-pair encoding that uses a trie to share work between words with a common prefix.

The encoding of a prefix is the encoding of a shorter prefix plus one token. A trie node therefore needs only one
state, its last token, which is derived from its ancestors' states. A depth-first traversal computes each state
once for all words that share the prefix, and recovers a word's tokens by backtracking along its path.
"""

import math
from collections.abc import Iterable, Iterator, Sequence


def trie_branches(words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Insert distinct words into a trie, yielding each word with the depth at which it branches from existing nodes.

    Words are inserted in sorted order, so branches are visited depth-first and only the current path is
    stored. A word's last byte is a separate leaf because it carries the end-of-word suffix.
    """
    path = b""
    for word in sorted(words):
        depth = min(len(path), len(word) - 1)
        differing_bits = (
            int.from_bytes(path[:depth]) ^ int.from_bytes(word[:depth])
        ).bit_length()
        yield word, depth - (differing_bits + 7) // 8
        path = word[:-1]


class TrieEncoder:
    """A BPE encoder built from a vocabulary's ranked ``merges`` (left, right, merged) and single-byte tokens."""

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        inner_bytes: list[int],
        final_bytes: list[int],
    ):
        vocab_size = 1 + max(
            [*inner_bytes, *final_bytes, *(merged for _, _, merged in merges)]
        )
        self.inner_bytes = inner_bytes
        self.final_bytes = final_bytes
        self.lengths = [0] * vocab_size
        self.ranks = [-1] * vocab_size
        self.right_parts = [-1] * vocab_size
        self.merges_by_right: dict[int, dict[int, int]] = {}
        for token in (*inner_bytes, *final_bytes):
            self.lengths[token] = 1
        for rank, (left, right, merged) in enumerate(merges):
            if self.lengths[merged] or not (self.lengths[left] and self.lengths[right]):
                raise ValueError(
                    f"merge {rank} repeats a token or uses one that no earlier merge has made"
                )
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
            self.ranks[merged], self.right_parts[merged] = rank, right
            self.merges_by_right.setdefault(right, {})[left] = merged

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each word with its token ids. ``words`` must be distinct and non-empty."""
        lengths = self.lengths
        get_last_token = self._last_token
        inner_bytes = self.inner_bytes
        states: list[int] = []
        for word, prefix_length in trie_branches(words):
            del states[prefix_length:]
            for byte in word[prefix_length:-1]:
                states.append(get_last_token(states, inner_bytes[byte]))
            tokens = [get_last_token(states, self.final_bytes[word[-1]])]
            remaining = len(word) - lengths[tokens[0]]
            while remaining:
                tokens.append(token := states[remaining - 1])
                remaining -= lengths[token]
            tokens.reverse()
            yield word, tokens

    def _last_token(self, states: list[int], token: int) -> int:
        """Return the last token after appending the single-byte ``token`` to the path ``states``.

        As merges are applied in rank order, the prefix ends in successively longer tokens: the right spine of
        its last token's merge tree. ``token`` merges with the earliest of these that has not been consumed by
        the time their merge applies. The process then repeats with the remaining prefix.
        """
        ranks = self.ranks
        right_parts = self.right_parts
        remaining = len(states)
        while remaining and (merges := self.merges_by_right.get(token)):
            left = states[remaining - 1]
            consumed_rank = math.inf
            best_left = None
            while left >= 0:
                if left in merges and ranks[merges[left]] < consumed_rank:
                    best_left = left
                left, consumed_rank = right_parts[left], ranks[left]
            if best_left is None:
                break
            token = merges[best_left]
            remaining = remaining - self.lengths[best_left]
        return token
