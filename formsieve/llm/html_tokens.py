"""Parse HTML into a tree of block elements and text blocks.

Inline markup is flattened to text, and scripts, styles and comments are removed. Missing end tags are inferred
and unmatched ones are ignored, so any string can be parsed.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

from formsieve.llm.page_roles import (
    ElementRole,
    is_boilerplate_heading,
    classify_element,
    split_identifier,
)

TEXT, LINK = "#text", "#link"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML tags, grouped by their effect on text flow.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select video".split())
_SECTION_TAGS = frozenset("article body main section".split())
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe|template|svg"
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | ({_SKIPPED_TAGS_PATTERN})(?:\s[^>]*+)?(?<!/)>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*+>([^<]*)", re.IGNORECASE)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

_DEFAULT_ROLES = {tag: classify_element(tag, "") for tag in _BLOCK_TAGS}


class Node:
    """A block element containing text, or a text block with the tag ``TEXT``.

    ``label`` is the token used to align pages. ``furniture`` is true if the markup explicitly marks the element as
    boilerplate, such as a menu or advert, and ``suspect`` is true if it suggests so. ``is_title`` is true if the
    element starts with most of the page title. ``heading`` is the node itself if it is a heading, otherwise its
    leading heading. ``chars`` and ``link_chars`` are character counts for the whole subtree. ``term`` is the node's
    position in a wrapper, once assigned.
    """

    furniture = suspect = is_title = in_content = False
    term = _heading = None

    def __init__(self, tag: str, label: str, text: str = "", link_chars: int = 0):
        self.tag = tag
        self.label = label
        self.text = text
        self.chars = len(text)
        self.link_chars = link_chars
        self.children: list[Node] = []

    @property
    def heading(self) -> "Node | None":
        return self if self.tag in HEADING_TAGS else self._heading

    def adopt(self, children: list["Node"]) -> None:
        """Replace this node's children with the given fully built nodes."""
        self.children, self._heading = children, (
            children[0].heading if children else None
        )

    def walk(self, furniture: bool = True) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate if ``furniture`` is false."""
        stack = [self]
        while stack:
            node = stack.pop()
            if furniture or not node.furniture:
                yield node
                stack += reversed(node.children)


def parse_page(markup: str) -> Node:
    """Parse a page into a tree, decoding entities and trimming and collapsing whitespace in each text block."""
    title = _TITLE_PATTERN.search(markup)
    builder = _TreeBuilder(" ".join(_unescape_html(title[1]).split()) if title else "")
    parts = _MARKUP_PATTERN.split(markup)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self, title: str):
        self.title = title
        self.root = Node("body", "body")
        self.stack = [("body", self.root)]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # Open inline elements whose content is suppressed, and the depth of their enclosing block.
        self.muted, self.muted_depth = Counter(), 0
        self.elements: list[tuple[Node, ElementRole | None]] = [(self.root, None)]

    def add_text(self, text: str) -> None:
        if self.muted or not self.pieces and text.isspace():
            return
        text = _unescape_html(text)
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._ends(self.stack[-1][0], tag):
                self._pop()
            if tag in ("article", "main", "h1"):
                self.muted.clear()
            self._push(tag, attributes)
        elif tag in _BREAK_TAGS:
            if not self.muted:
                self._end_block()
        elif self._mutes(tag, attributes):
            self.muted_depth = self.muted_depth if self.muted else len(self.stack)
            self.muted[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            if self.open_tags[tag]:
                while self._pop() != tag:
                    pass
        elif tag in self.muted:
            self.muted[tag] -= 1
            if not self.muted[tag]:
                del self.muted[tag]
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Node:
        """Finalize the tree, drop empty elements, and clear the boilerplate flag on article content."""
        self._end_block()
        page_chars = sum(
            child.chars for node, _ in self.elements for child in node.children
        )
        headline_containers = set()
        article_containers = set()
        for node, role in reversed(self.elements):
            node.adopt([child for child in node.children if child.chars])
            for child in node.children:
                node.chars += child.chars
                node.link_chars += child.link_chars
            if node.tag == "h1" or not headline_containers.isdisjoint(node.children):
                headline_containers.add(node)
                if node.tag in ("article", "main") or not article_containers.isdisjoint(
                    node.children
                ):
                    article_containers.add(node)
                has_most_text = (
                    node.tag not in ("header", "nav") and 2 * node.chars > page_chars
                )
                is_article_header = node.tag == "header" and any(
                    child.is_title for child in node.children
                )
                node.furniture &= not (
                    node in article_containers or has_most_text or is_article_header
                )
            if node.furniture and role.anchor and node.heading and node.chars:
                heading = node.heading.children[0].text
                node.furniture = not role.anchor <= split_identifier(
                    heading
                ) or is_boilerplate_heading(heading)
        return self.root

    def _ends(self, innermost: str, tag: str) -> bool:
        """Return whether opening ``tag`` implicitly closes the ``innermost`` open element.

        A new table cell closes all elements still open in the previous cell.
        """
        if (
            tag in ("td", "th", "tr")
            and self.open_tags["tr"]
            and innermost not in ("tr", "table")
        ):
            return True
        return tag in _IMPLICITLY_CLOSED_BY.get(innermost, ())

    def _mutes(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is a control, hidden, an advert, or boilerplate outside a sentence."""
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and _SELF_CLOSING_PATTERN.search(attributes)
        ):
            return False
        if tag in _CONTROL_TAGS or tag in self.muted:
            return True
        if not any(keyword in attributes for keyword in ("class", "hidden", "style")):
            return False
        role = classify_element(tag, attributes)
        is_standalone = self.stack[-1][0] in _SECTION_TAGS and not self.pieces
        return role.hidden or role.advert or role.furniture and is_standalone

    def _push(self, tag: str, attributes: str) -> None:
        parent = self.stack[-1][1]
        role = classify_element(tag, attributes) if attributes else _DEFAULT_ROLES[tag]
        node = Node(tag, role.label)
        node.in_content, node.suspect = parent.in_content or role.content, role.suspect
        node.furniture = role.furniture or role.header and not node.in_content
        parent.children.append(node)
        self.elements.append((node, role))
        self.stack.append((tag, node))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self.stack.pop()
        self.open_tags[tag] -= 1
        self.in_link = False
        if len(self.stack) < self.muted_depth:
            self.muted.clear()
        return tag

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                parent = self.stack[-1][1]
                parent.is_title |= (
                    not parent.children
                    and len(self.title) < 2 * len(text)
                    and text in self.title
                )
                # A headline that links to its own page should not count as a navigation link.
                is_headline = (
                    parent.tag in HEADING_TAGS
                    and parent.is_title
                    or parent.tag == "h1"
                    and parent.in_content
                )
                link_chars = 0 if is_headline else min(self.link_chars, len(text))
                parent.children.append(
                    Node(
                        TEXT,
                        LINK if 2 * link_chars > len(text) else TEXT,
                        text,
                        link_chars,
                    )
                )
            self.pieces, self.link_chars = [], 0


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )
