"""Estimate the number of guesses needed for a password from its minimum-cost segmentation.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are base-10 logarithms of
guess counts, so they are additive across segments, and a single pass over the value finds the minimum.
Segments are streamed, so even a long value needs only a few stored numbers per character.
"""

import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from math import inf, log10
from typing import NamedTuple

from formsieve.llm.periodic import Run, find_periodic_runs

# Common passwords and placeholders, most likely first.
COMMON_PASSWORDS = """password admin changeme secret test example your here token key api none null true false todo
    default root user login letmein welcome master dragon monkey football baseball iloveyou sunshine princess shadow
    superman trustno hunter summer winter spring autumn hello guest demo sample dummy placeholder redacted hidden
    insert enter replace change value string required pass access private""".split()

# Unshifted and shifted US keyboard rows, and common leetspeak substitutions.
_KEYBOARD_ROWS = ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"]
_SHIFTED_KEYBOARD_ROWS = [
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
]
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_LEET_TABLE = str.maketrans("4@3!10$57", "aaeiiosst")

_NEIGHBOUR_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEYBOARD_LAYOUTS = [
    {
        key: (row, col)
        for rows in pair
        for row, keys in enumerate(rows)
        for col, key in enumerate(keys)
        if key != " "
    }
    for pair in (
        (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS),
        ([_ALPHABET], [_ALPHABET.upper()]),
    )
]

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), guesses)
    for pattern, guesses in [
        (_YEAR, 200),
        (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", 200 * 365),
        (rf"{_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})", 200 * 365),
        (rf"{_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})", 200 * 365),
    ]
]

MIN_WORD, _MIN_WALK, _MIN_REPEAT = 3, 3, 2

PATTERNS = ["word", "date", "keyboard_walk", "repeat", "brute_force"]

# Each segment after the first adds the cost of guessing its pattern type.
SEGMENT_BOUNDARY_COST = log10(4)


class Segment(NamedTuple):
    """A matched span of a value. ``end`` is exclusive."""

    start: int
    end: int
    pattern: str
    cost: float


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing the character's class. Word separators are tried first."""
    return log10(
        2
        if character in " -_."
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


def get_spelling_variants(value: str) -> list[str]:
    """Return the distinct lowercase variants of ``value``, with and without leetspeak decoding."""
    lowered = (
        value.lower()
        if value.isascii()
        else "".join(character.lower()[0] for character in value)
    )
    return list(dict.fromkeys([lowered, lowered.translate(_LEET_TABLE)]))


class GuessEstimator:
    """Estimate guess costs for an attacker who tries common passwords, then dictionary words in rank order."""

    def __init__(self, dictionary: Mapping[str, int] | None = None):
        self.ranks = {
            word: len(COMMON_PASSWORDS) + rank
            for word, rank in (dictionary or {}).items()
        }
        self.ranks |= {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}
        self._lengths = defaultdict(set)
        for word in self.ranks:
            self._lengths[word[:MIN_WORD]].add(len(word))

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of guessing ``value`` and the corresponding segmentation.

        A brute-force span can start anywhere, and a repeat anywhere after the first period of its run, so only the
        lowest-cost start so far is tracked. All other segments update the cost at their end position when the scan
        reaches their start.
        """
        cost_table = _PrefixCostTable(len(value))
        segments = self._fixed_pieces(value)
        runs = sorted(find_periodic_runs(value), key=_first_repeat_end, reverse=True)
        segment, repeat_starts, span_start, span_cost = next(segments, None), {}, 0, 0.0
        for position, character in enumerate(value):
            while segment and segment.start == position:
                cost_table.offer(*segment)
                segment = next(segments, None)
            end = position + 1
            while runs and _first_repeat_end(runs[-1]) == end:
                repeat_starts[runs[-1]] = runs[-1].start + runs[-1].period
                runs.pop()
            repeat_starts = {
                run: min(
                    start,
                    end - max(run.period, _MIN_REPEAT),
                    key=cost_table.costs.__getitem__,
                )
                for run, start in repeat_starts.items()
                if end <= run.stop
            }
            for run, start in repeat_starts.items():
                cost_table.offer(start, end, "repeat", log10(run.stop - run.start))
            if cost_table.costs[position] < cost_table.costs[span_start] + span_cost:
                span_start, span_cost = position, 0.0
            span_cost += brute_force_cost(character)
            cost_table.offer(span_start, end, "brute_force", span_cost)
        return max(cost_table.costs[-1], 0.0), cost_table.pieces()

    def _fixed_pieces(self, value: str) -> Iterator[Segment]:
        """Return all word, keyboard walk and date matches in ``value``, ordered by start position."""
        words = (
            self._words(value, variant) for variant in get_spelling_variants(value)
        )
        walks = (_match_keyboard_walks(value, layout) for layout in _KEYBOARD_LAYOUTS)
        dates = (_match_dates(value, *date_spec) for date_spec in _DATE_PATTERNS)
        return heapq.merge(*words, *walks, *dates, key=lambda segment: segment.start)

    def _words(self, value: str, variant: str) -> Iterator[Segment]:
        for start in range(len(value) - MIN_WORD + 1):
            for length in self._lengths.get(variant[start : start + MIN_WORD], ()):
                if (
                    start + length <= len(value)
                    and (word := variant[start : start + length]) in self.ranks
                ):
                    original = value[start : start + length]
                    num_changes = (
                        1
                        if original == word.upper() != word
                        else sum(map(str.__ne__, original, word))
                    )
                    yield Segment(
                        start,
                        start + length,
                        "word",
                        log10(self.ranks[word]) + num_changes * log10(2),
                    )


class _PrefixCostTable:
    """Dynamic programming table of each prefix's lowest cost so far and the last segment of that segmentation."""

    def __init__(self, length: int):
        self.costs = array("d", [-SEGMENT_BOUNDARY_COST]) + array("d", [inf]) * length
        self._starts = array("I", [0]) * (length + 1)
        self._patterns = bytearray(length + 1)

    def offer(self, start: int, end: int, pattern: str, cost: float) -> None:
        if (total := self.costs[start] + cost + SEGMENT_BOUNDARY_COST) < self.costs[
            end
        ]:
            self.costs[end], self._starts[end], self._patterns[end] = (
                total,
                start,
                PATTERNS.index(pattern),
            )

    def pieces(self) -> list[Segment]:
        segments, end = [], len(self.costs) - 1
        while end:
            start = self._starts[end]
            cost = self.costs[end] - self.costs[start] - SEGMENT_BOUNDARY_COST
            segments.append(Segment(start, end, PATTERNS[self._patterns[end]], cost))
            end = start
        return segments[::-1]


def _first_repeat_end(run: Run) -> int:
    """Return the end position of the first repeat in ``run``. A repeat only requires guessing the run length."""
    return run.start + run.period + max(run.period, _MIN_REPEAT)


def _match_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    return (
        Segment(*match.span(1), "date", log10(guesses))
        for match in pattern.finditer(value)
    )


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield runs of adjacent keys, with the cost of guessing the first key, the length and each turn."""
    steps = (
        a and b and (b[0] - a[0], b[1] - a[1])
        for a, b in pairwise(map(layout.get, value))
    )
    start = 0
    for is_walk, run in groupby(steps, _NEIGHBOUR_STEPS.__contains__):
        run_lengths = array(
            "I", (sum(1 for _ in direction_run) for _, direction_run in groupby(run))
        )
        num_keys = sum(run_lengths) + 1
        if is_walk and num_keys >= _MIN_WALK:
            cost = log10(len(layout) * num_keys) + (len(run_lengths) - 1) * log10(
                len(_NEIGHBOUR_STEPS)
            )
            yield Segment(start, start + num_keys, "keyboard_walk", cost)
        start += num_keys - 1
