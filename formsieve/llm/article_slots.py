"""Extract article text from the slots of a site's induced wrapper.

The wrapper provides statistics that a single page cannot: which texts are constant, which elements have high link
density, which are lists of comment-like records, and which element has the most body text across the site. The
article spans from the headline through that element to its last sibling section.

Text inside the article is dropped only when two boilerplate signals agree: high link density on both the page and
the site; template text that is in its own container or follows all body text; or a heading such as "Comments" that
is template text or precedes comment-like records. A recurring heading or a keyword in a label is never enough.
"""

from collections.abc import Iterator
from itertools import pairwise

from formsieve.llm.html_tokens import HEADING_TAGS, TEXT, Node
from formsieve.llm.page_roles import is_boilerplate_heading
from formsieve.llm.wrappers import (
    GROUP,
    MIN_SUPPORTING_PAGES,
    Term,
    build_page_expression,
    match,
)

# The nodes from the page root down to a target element.
Path = list[Node]

_SENTENCE_TAGS = HEADING_TAGS | {
    TEXT,
    *"blockquote caption dd dt figcaption li p pre td th tr".split(),
}
_LIST_TAGS = frozenset("dl ol table tr ul".split())
_PROSE_TAGS = (_SENTENCE_TAGS | _LIST_TAGS | {GROUP, "figure"}) - {"td"}
_CONTAINER_TAGS = frozenset("article div section".split())

# The link density above which a container is a menu, and the maximum length of a comment-like record's byline.
_MENU_LINK_DENSITY = 0.6
_SIGNATURE_CHARS = 40

# A body candidate's score doubles if it is the headline's parent, and again if it is inside content markup.
# Any boilerplate signal reduces the score heavily.
_HINT_WEIGHT, _DOUBT_WEIGHT = 2, 0.05


def extract_article_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks, pruning ``page`` in place. With no wrapper, use the page's own structure."""
    expression = build_page_expression(page)
    if wrapper is not None:
        match(wrapper, expression)
    return _MatchedPage(page).article()


def get_page_layout(page: Node) -> list[Node]:
    """Return the headline's ancestors, which identify the layout regardless of the page's optional elements."""
    nodes = list(page.walk(furniture=False))
    headings = [node for node in nodes[1:] if node.tag in ("h1", "h2") or node.is_title]
    headline = max(
        headings, key=lambda node: (node.tag == "h1", node.is_title), default=page
    )
    return [
        node
        for node in _find_path(headline, nodes)[:-1]
        if node.tag not in ("header", "hgroup")
    ]


class _MatchedPage:
    """A page with boilerplate and menus pruned, whose nodes reference their matching wrapper terms."""

    def __init__(self, root: Node):
        root.term = root.term.general()
        self.pages, self.varying = root.term.count, set()
        self._running_text: dict[Term, int] = {}
        self._prune(root)
        self.nodes = list(root.walk())
        self.headline = self._find_headline()
        self.body = self._find_body()
        self.spared = {*self.headline, *self.body}
        # If the body text never varies, the other pages are duplicates of this one and no template can be inferred.
        self.varying.update(
            self.spared if self.body[-1] in self.varying else self.nodes
        )

    def article(self) -> list[str]:
        blocks = list(self._blocks(self._trim_to_article()))
        while blocks and blocks[-1][1]:
            blocks.pop()
        return [text for text, _ in blocks]

    def _prune(self, root: Node) -> None:
        """Remove boilerplate, menus and nodes left empty, and record nodes with non-template text in ``varying``."""
        content_nodes = set()
        for node in reversed(list(root.walk(furniture=False))):
            term = node.term = node.term.general()
            children = [
                child
                for child in node.children
                if not child.furniture and (child.text or child.children)
            ]
            has_text = (
                node.tag not in _PROSE_TAGS
                and self._running(term) > _SIGNATURE_CHARS * term.count
            )
            is_headline = node.tag == "h1" and (node.is_title or node.in_content)
            if (
                is_headline
                or has_text
                and not _has_high_link_density(term)
                or not content_nodes.isdisjoint(children)
            ):
                content_nodes.add(node)
            elif (
                node is not root
                and node.tag not in _SENTENCE_TAGS
                and all(map(_has_high_link_density, (node, term)))
            ):
                children = []
            node.adopt(children)
            # Text in a named div can be template text even if the div is missing from most pages.
            pages = 0 if node.label.startswith("div.") else self.pages
            self.varying.update(
                child
                for child in children
                if child.text and not _is_template_text(child.term, pages)
            )
            if not self.varying.isdisjoint(children):
                self.varying.add(node)

    def _running(self, term: Term) -> int:
        """Count the non-template, non-link characters in paragraphs directly under ``term``, across the site."""
        if term not in self._running_text:
            stack, chars = [term], 0
            while stack:
                current = stack.pop()
                if current.tag == TEXT and not _is_template_text(current, self.pages):
                    chars += current.chars - current.link_chars
                stack += filter(_is_prose, current.children)
            self._running_text[term] = chars
        return self._running_text[term]

    def _find_headline(self) -> Path:
        """Find the headline: a non-template ``h1``, else a node matching the title, else an ``h2`` on every page."""

        def get_signals(node: Node) -> tuple[bool, ...]:
            on_all_pages = node.tag == "h2" and not node.term.optional
            return (
                node.tag == "h1",
                node.is_title and len(node.children) == 1,
                on_all_pages,
            )

        headings = [
            node
            for node in self.nodes[1:]
            if any(get_signals(node)) and node in self.varying
        ]
        best = max(
            headings,
            key=lambda node: (*get_signals(node), node.in_content),
            default=None,
        )
        return _find_path(best, self.nodes) if best else []

    def _find_body(self) -> Path:
        """Find the element with the most body text per occurrence, within the ``h1``'s ``article`` or ``main``."""
        headline = self.headline
        headline_nodes = set(self.headline)
        penalized = set()
        scopes = [
            node
            for node in headline
            if node.tag in ("article", "main") and headline[-1].tag == "h1"
        ]
        candidates = list(scopes[-1].walk()) if scopes else self.nodes
        for node in candidates:
            if (
                node in penalized
                or node not in headline_nodes
                and _is_suspected_boilerplate(node)
            ):
                penalized.update([node, *node.children])

        def score(node: Node) -> float:
            hints = node.in_content + (node in headline[-2:-1])
            avg_chars = self._running(node.term) / node.term.count
            return (
                avg_chars * _HINT_WEIGHT**hints * _DOUBT_WEIGHT ** (node in penalized)
            )

        body = _find_path(
            max(
                (node for node in candidates if node.tag not in _PROSE_TAGS), key=score
            ),
            self.nodes,
        )
        # If the body is inside an <article> or a repeated section, expand it to that ancestor.
        headline_nodes.difference_update(headline[-2:])
        for depth, node in enumerate(body):
            if (
                node.tag == "article"
                or node.tag in _CONTAINER_TAGS
                and node.term.repeated
                and node not in headline_nodes
            ):
                return body[: depth + 1]
        return body

    def _trim_to_article(self) -> Node:
        """Return the common ancestor of the headline and body, with content before and after the article removed."""
        body = self.body[-1]
        headline_nodes = set(self.headline)
        common_depth = sum(node in headline_nodes for node in self.body) or len(
            self.body
        ) - (body.tag != "article")
        if body in headline_nodes and body.term.repeated and body.tag != "article":
            common_depth -= 1
        path = self.body[max(common_depth, 1) - 1 :]
        for node, next_node in pairwise(
            path if body.tag == "article" else [*path, None]
        ):
            indices = list(self._belonging(node, next_node, headline_nodes))
            node.children = (
                node.children[indices[0] : indices[-1] + 1] if indices else []
            )
        return path[0]

    def _belonging(
        self, node: Node, next_node: Node | None, headline_nodes: set[Node]
    ) -> Iterator[int]:
        """Yield the indices of children known to be in the article. The body is ``node`` or within ``next_node``."""
        body = self.body[-1]
        is_past_headline = headline_nodes.isdisjoint(node.children)
        # Next to an <article>, or directly under the page root, a container with a heading is likely a sidebar.
        allow_sections = (
            not next_node
            or bool(headline_nodes)
            and body.tag != "article"
            and node is not self.nodes[0]
        )
        allow_containers = not next_node and node is not self.nodes[0]
        allow_same_key = (
            next_node is body
            and body.tag != "article"
            and ("." in body.label or body.term.repeated)
        )
        for index, child in enumerate(node.children):
            is_past_headline |= child in headline_nodes
            is_prose = _is_prose(child.term) and not (next_node and child.tag == "tr")
            is_text = (
                is_prose or allow_containers and not child.suspect
            ) and not _contains_records(child)
            if child in self.varying and (
                child in self.spared
                or (is_prose and is_text and not next_node)
                or (allow_same_key and child.term.key == body.term.key)
                or (
                    allow_sections
                    and is_past_headline
                    and (is_text or _is_section(child))
                )
            ):
                yield index

    def _blocks(self, article: Node) -> Iterator[tuple[str, bool]]:
        """Yield ``(text, is_label)`` pairs. A label is template text that is kept only if article content follows."""
        stack = [(article, False)]
        while stack:
            node, is_label = stack.pop()
            if node.text:
                yield node.text, is_label
            for child in reversed(self._without_announced(node.children)):
                is_template = child not in self.varying and child.tag != "h1"
                if (
                    not is_template
                    or node.tag in _LIST_TAGS
                    or node.tag in _SENTENCE_TAGS
                    and node not in self.spared
                ):
                    stack.append((child, is_label))
                elif is_label or not _is_notice(child):
                    stack.append((child, True))

    def _without_announced(self, siblings: list[Node]) -> list[Node]:
        """Drop nodes marked by a boilerplate heading or a "comment" label, if a second signal confirms it."""
        retained = []
        in_boilerplate = False
        seen_text = False
        for node, next_sibling in pairwise([*siblings, None]):
            heading = node.heading
            can_drop = node not in self.spared
            if (
                can_drop
                and heading
                and is_boilerplate_heading(heading.children[0].text)
            ):
                heading_only = heading.chars == node.chars
                starts_block = seen_text and heading.chars == node.children[0].chars
                block = next_sibling if heading_only else node
                if (heading_only or starts_block) and (
                    heading not in self.varying or not block or _contains_records(block)
                ):
                    in_boilerplate = heading_only
                    continue
            in_boilerplate = (
                can_drop
                and (in_boilerplate or "comment" in node.label.lower())
                and _contains_records(node)
            )
            if not in_boilerplate:
                retained.append(node)
                seen_text |= node in self.varying and not (
                    heading and heading.chars == node.chars
                )
        return retained


def _find_path(target: Node, nodes: list[Node]) -> Path:
    parents = {child: node for node in nodes for child in node.children}
    path = [target]
    while path[-1] in parents:
        path.append(parents[path[-1]])
    return path[::-1]


def _is_template_text(text: Term, page_count: int = 0) -> bool:
    """Return whether this text is constant across enough distinct pages and on most of ``page_count`` pages."""
    return (
        text.constant is not None
        and len(text.witnesses) >= MIN_SUPPORTING_PAGES
        and 2 * text.count > page_count
    )


def _has_high_link_density(part: Node | Term) -> bool:
    return part.link_chars > _MENU_LINK_DENSITY * part.chars


def _is_prose(term: Term) -> bool:
    return (
        term.tag in _PROSE_TAGS
        or term.repeated
        and all(child.tag == TEXT for child in term.children)
    )


def _is_section(node: Node) -> bool:
    """Return whether a container is tagged as a section, or starts with a heading or a question."""
    first_text = next(descendant.text for descendant in node.walk() if descendant.text)
    return (
        node.tag in ("section", "details")
        or node.heading is not None
        or first_text.endswith("?")
    )


def _is_notice(node: Node) -> bool:
    """Return whether a template-only node is a container or named element that holds more than a heading."""
    is_standalone = node.tag not in _PROSE_TAGS or "." in node.label
    return is_standalone and not (node.heading and node.heading.chars == node.chars)


def _is_suspected_boilerplate(node: Node) -> bool:
    """Return whether an element has a boilerplate-like name or a template heading, or is a comment-like record."""
    heading = node.heading if node.tag in _CONTAINER_TAGS else None
    has_template_heading = heading is not None and all(
        _is_template_text(text.term) for text in heading.children
    )
    return node.suspect or has_template_heading or _is_comment_like_record(node.term)


def _contains_records(node: Node) -> bool:
    """Return whether ``node`` or any of its children or grandchildren is a comment-like record."""
    candidates = [
        node,
        *node.children,
        *(grandchild for child in node.children for grandchild in child.children),
    ]
    return any(
        map(_is_comment_like_record, {candidate.term for candidate in candidates})
    )


def _is_comment_like_record(term: Term) -> bool:
    """Return whether ``term`` repeats as a short byline followed by more content, like a user comment."""
    if not term.repeated or term.tag not in _CONTAINER_TAGS and term.tag != "li":
        return False
    first, *rest = [child for child in term.children if not child.optional] or [None]
    if not rest or first.repeated or (term.label, first.tag) == ("li", TEXT):
        return False
    # Comments may put the author's name in a minor heading, but they are not <section> elements.
    if first.tag in (HEADING_TAGS if term.tag == "section" else ("h1", "h2", "h3")):
        return False
    return first.chars <= _SIGNATURE_CHARS * first.count
