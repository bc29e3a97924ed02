"""Detect periodic runs (tandem repeats) of any period in a sequence."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Run(NamedTuple):
    """A maximal span that repeats every ``period`` items and is at least two periods long."""

    start: int
    stop: int
    period: int


def find_runs_with_period(
    items: Sequence, period: int, known_runs: Sequence[Run] = ()
) -> Iterator[Run]:
    """Yield the runs with the given period from left to right, skipping ``known_runs``, which must be sorted by start.

    The first period of every run contains an index that is a multiple of ``period``, so only those indices are
    probed. Scanning all periods therefore takes O(n log n) probes.
    """
    pos = 0
    for known_run in [*known_runs, Run(len(items) - period, 0, period)]:
        while pos < known_run.start:
            if items[pos] == items[pos + period]:
                start = pos - _match_length(items, pos, period, pos, backward=True)
                stop = (
                    pos
                    + period
                    + _match_length(items, pos, period, len(items) - pos - period)
                )
                if stop - start >= 2 * period:
                    yield Run(start, stop, period)
                pos = stop // period * period - period
            pos += period
        pos = max(pos, known_run.stop // period * period)


def find_periodic_runs(items: Sequence) -> list[Run]:
    """Return all runs, each with its minimal period."""
    runs, active = [], []
    for period in range(1, len(items) // 2 + 1):
        active = [run for run in active if run.stop - run.start >= 2 * period]
        new_runs = list(
            find_runs_with_period(
                items, period, sorted(run for run in active if period % run.period == 0)
            )
        )
        runs += new_runs
        active += new_runs
    return runs


def _match_length(
    items: Sequence, pos: int, period: int, max_length: int, backward: bool = False
) -> int:
    """Count the consecutive items from ``pos`` (before it if ``backward``) that equal the item one period later."""
    matched, step = 0, 1
    while step and matched < max_length:
        step = min(step, max_length - matched)
        start = pos - matched - step if backward else pos + matched
        if items[start : start + step] == items[start + period : start + period + step]:
            matched, step = matched + step, 2 * step
        else:
            step //= 2
    return matched
