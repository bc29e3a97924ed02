"""Patience diff: align two sequences using the items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise


def find_common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the index ranges of ``target`` that match a contiguous block of ``source``.

    A single alignment preserves the order of both sequences, so the unmatched part of ``target`` is realigned
    repeatedly to find moved or duplicated blocks.
    """
    unmatched = list(target)
    while matches := patience_matches(source, unmatched):
        for _, run in groupby(
            enumerate(matches),
            lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
        ):
            (_, (source_start, start)), *rest = run
            shift = source_start - start
            stop = start + 1 + len(rest)
            # Extend the block: adjacent items that were aligned to another block may also match this one.
            while (
                min(start, start + shift) > 0
                and target[start - 1] == source[start - 1 + shift]
            ):
                start -= 1
            while (
                stop < min(len(target), len(source) - shift)
                and target[stop] == source[stop + shift]
            ):
                stop += 1
            unmatched[start:stop] = [None] * (stop - start)
            yield range(start, stop)


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of matching items, increasing in both sequences."""
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        pairs = _find_anchors(left[left_start:left_stop], right[right_start:right_stop])
        anchors = [
            (left_start + i, right_start + j)
            for i, j in _longest_increasing_subsequence(pairs)
        ]
        matches += anchors
        if anchors:
            for before, after in pairwise(
                [(left_start - 1, right_start - 1), *anchors, (left_stop, right_stop)]
            ):
                if after[0] - before[0] > 1 and after[1] - before[1] > 1:
                    gaps.append((before[0] + 1, after[0], before[1] + 1, after[1]))
    return sorted(matches)


def _find_anchors(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of items unique in both sequences, falling back to each common item's first occurrence."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    common = left_counts.keys() & right_counts.keys()
    anchor_items = [
        item for item in common if left_counts[item] == right_counts[item] == 1
    ] or common
    first_left, first_right = (
        {item: i for i, item in reversed(list(enumerate(side)))}
        for side in (left, right)
    )
    return sorted((first_left[item], first_right[item]) for item in anchor_items)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of sorted ``pairs`` with increasing second values, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
