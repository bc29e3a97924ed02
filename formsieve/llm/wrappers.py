"""Wrapper induction: infer union-free regular expressions that describe the pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites"
(2001). A page is represented as an expression over its tokens, with adjacent repeats collapsed into ``(...)+``.
Aligning two expressions resolves their mismatches: differing text becomes a slot, as do the names of otherwise
matching elements, and tags missing from one side become ``(...)?``. A wrapper therefore grows only with new
structure. The result is itself an expression, so partial wrappers can be merged in the same way as pages.

All traversals are iterative, so pages may be nested to any depth.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import xxhash

from formsieve.llm.html_tokens import TEXT, Node
from formsieve.llm.periodic import find_runs_with_period

GROUP = "()"

# Text is treated as part of the template once it is identical on this many distinct pages.
MIN_SUPPORTING_PAGES = 3

# Elements that are distinguished by their first child.
_GENERIC_TAGS = frozenset("div li ol section table td tr ul".split())
_SERIALIZED_FIELDS = "tag label key shape optional repeated count chars link_chars constant witnesses".split()


class Term:
    """An element, sibling group or text node in an expression, with statistics aggregated over its matches.

    ``constant`` is the checksum of text that is identical in every match, or None for a slot. ``witnesses``
    holds the checksums of a few pages containing that text. Terms are aligned on ``key``, falling back to
    ``shape``, which ignores class names and ids.
    """

    def __init__(self, tag: str, label: str, children: list["Term"]):
        self.tag = tag
        self.label = label
        self.children = children
        self.key = label
        self.shape = label if tag == TEXT else tag
        self.optional = self.repeated = False
        self.count, self.chars, self.link_chars = 1, 0, 0
        self.constant = None
        self.witnesses = []
        self.merged_into = None
        for child in children:
            self.chars += child.chars
            self.link_chars += child.link_chars
        if tag == GROUP:
            self.key = _digest(tag, *(child.label for child in children))
            self.shape = _digest(tag, *(child.tag for child in children))
        elif children and tag in _GENERIC_TAGS:
            self.shape = _digest(tag, children[0].shape)
            self.key = _digest(tag, children[0].key) if label == tag else label

    def general(self) -> "Term":
        """Follow ``merged_into`` links to the most general term that this one has been aligned with."""
        term = self
        while term.merged_into is not None:
            term = term.merged_into
        return term

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in preorder."""
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def size(self) -> int:
        return sum(1 for _ in self.walk())

    def __str__(self) -> str:
        rendered = []
        for term in reversed(list(self.walk())):
            body = "".join(rendered.pop() for _ in term.children)
            if term.tag == TEXT:
                body = "#slot" if term.constant is None else "#fixed"
            elif term.tag != GROUP:
                body = f"<{term.label}>{body}</{term.tag}>"
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            rendered.append(f"({body}){quantifier}" if quantifier else body)
        return rendered[0]


def build_page_expression(page: Node) -> Term:
    """Build a page's expression and set ``term`` on each node. The root's ``witnesses`` holds the page checksum."""
    page_checksums = [_content_checksum(page)]
    for node in reversed(list(page.walk())):
        children = [child.term for child in node.children]
        term = node.term = Term(
            node.tag,
            node.label,
            _collapse_repeats(children) if len(children) > 1 else children,
        )
        if node.text or node is page:
            term.chars, term.link_chars = node.chars, node.link_chars
            term.constant, term.witnesses = (
                zlib.crc32(node.text.encode()),
                page_checksums,
            )
    return page.term


def generalise(wrapper: Term, expression: Term) -> Term:
    """Generalise ``wrapper`` in place to also match ``expression`` (a page or another wrapper) and return it."""
    stack = [(wrapper, expression)]
    while stack:
        target, source = stack.pop()
        if target.children or source.children:
            pairs = align(target.children, source.children)
            stack += ((target.children[i], source.children[j]) for i, j in pairs)
            target.children = _interleave(target.children, source.children, pairs)
        _merge_term_stats(target, source)
    return wrapper


def match(wrapper: Term, expression: Term) -> None:
    """Link the terms of ``expression`` to their matches in ``wrapper`` without modifying the wrapper."""
    stack = [(wrapper, expression)]
    while stack:
        target, source = stack.pop()
        source.merged_into = target
        pairs = align(target.children, source.children)
        stack += ((target.children[i], source.children[j]) for i, j in pairs)


def align(left: Sequence[Term], right: Sequence[Term]) -> list[tuple[int, int]]:
    """Return index pairs aligned by longest common subsequence, first on ``key``, then on ``shape`` within each gap."""
    pairs = longest_common_subsequence(
        [term.key for term in left], [term.key for term in right]
    )
    if len(pairs) in (len(left), len(right)):
        return pairs
    for (left_prev, right_prev), (left_next, right_next) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        gaps = left[left_prev + 1 : left_next], right[right_prev + 1 : right_next]
        shape_pairs = longest_common_subsequence(
            *([term.shape for term in gap] for gap in gaps)
        )
        pairs += ((left_prev + 1 + i, right_prev + 1 + j) for i, j in shape_pairs)
    return sorted(pairs)


def longest_common_subsequence(
    left: Sequence[str], right: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using Allison and Dix's bit-string algorithm."""
    if left == right:
        return [(pos, pos) for pos in range(len(left))]
    match_masks, rows = defaultdict(int), [0]
    for pos, key in enumerate(left):
        match_masks[key] |= 1 << pos
    for key in right:
        bits = match_masks[key] | rows[-1]
        rows.append(bits & ((bits - (rows[-1] << 1 | 1)) ^ bits))
    pairs, i = [], len(left)
    for j in reversed(range(len(right))):
        current_row = rows[j + 1] & ((1 << i) - 1)
        prev_row = rows[j] & ((1 << i) - 1)
        if current_row.bit_count() > prev_row.bit_count():
            i = current_row.bit_length() - 1
            pairs.append((i, j))
    return pairs[::-1]


def to_bytes(term: Term) -> bytes:
    """Serialise an expression to compressed JSON for storage in a table."""
    rows = [
        [
            len(subterm.children),
            *(getattr(subterm, name) for name in _SERIALIZED_FIELDS),
        ]
        for subterm in term.walk()
    ]
    return zlib.compress(json.dumps(rows).encode())


def from_bytes(stored: bytes) -> Term:
    """Deserialise an expression written by :func:`to_bytes`."""
    stack = []
    for n_children, *values in reversed(json.loads(zlib.decompress(stored))):
        term = Term("", "", [stack.pop() for _ in range(n_children)])
        vars(term).update(zip(_SERIALIZED_FIELDS, values))
        stack.append(term)
    return stack[0]


def _digest(*parts: str) -> str:
    return xxhash.xxh3_64_hexdigest(" ".join(parts).encode())


def _content_checksum(page: Node) -> int:
    """Compute a checksum of the page text, excluding marked boilerplate so that copies of an article match."""
    checksum = 0
    for node in page.walk(furniture=False):
        checksum = zlib.crc32(node.text.encode(), checksum)
    return checksum


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of adjacent repeats into one repeated term, shortest period first."""
    period, keys = 1, [term.key for term in terms]
    while 2 * period <= len(terms):
        collapsed, cursor = [], 0
        for run in find_runs_with_period(keys, period):
            start = max(run.start, cursor)
            if (n_repeats := (run.stop - start) // period) > 1:
                collapsed += [
                    *terms[cursor:start],
                    _build_repeated_term(
                        terms[start : start + n_repeats * period], period
                    ),
                ]
                cursor = start + n_repeats * period
        if collapsed:
            terms = collapsed + terms[cursor:]
            keys = [term.key for term in terms]
        period += 1
    return terms


def _build_repeated_term(run: list[Term], period: int) -> Term:
    if period > 1:
        run = [
            Term(GROUP, GROUP, run[start : start + period])
            for start in range(0, len(run), period)
        ]
    for other in run[1:]:
        generalise(run[0], other)
    run[0].repeated = True
    return run[0]


def _interleave(
    left: list[Term], right: list[Term], pairs: list[tuple[int, int]]
) -> list[Term]:
    """Interleave ``left`` with the unmatched terms of ``right``, marking unmatched terms on either side optional."""
    if len(pairs) == len(left) == len(right):
        return left
    merged = []
    for (left_prev, right_prev), (left_next, right_next) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        for unmatched in [
            *left[left_prev + 1 : left_next],
            *right[right_prev + 1 : right_next],
        ]:
            unmatched.optional = True
            merged.append(unmatched)
        merged += left[left_next : left_next + 1]
    return merged


def _merge_term_stats(target: Term, source: Term) -> None:
    source.merged_into = target
    if target.key != source.key:
        target.key, target.label = target.shape, (
            target.label if target.label == source.label else f"{target.tag}.*"
        )
    if target.constant != source.constant:
        target.constant, target.witnesses = None, []
    elif target.constant is not None:
        target.witnesses = sorted({*target.witnesses, *source.witnesses})[
            :MIN_SUPPORTING_PAGES
        ]
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.count += source.count
    target.chars += source.chars
    target.link_chars += source.link_chars
