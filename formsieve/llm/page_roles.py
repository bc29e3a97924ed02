"""Classify the role of an HTML element on a page from its tag and attributes."""

import re
from typing import NamedTuple

# Keywords in class, id and role attributes that indicate an element's purpose, and filler words that carry no signal.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog discussion disqus foot footer form gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup recommended related replies reply respond responses search
    share sharing side sidebar signup social subscribe toolbar topbar trending widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_FILLER_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block blog body bottom box button buttons col column container cta feed first global header
    heading holder icons inline inner item items js left link links list media mobile outer page panel posts primary
    reader right second secondary section site slot sticky stories thread title tools top unit user wp wrap
    wrapper""".split()
)

# Headings that introduce reader comments or links to other pages.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""\W* (?: (?:(?:\d+|all|no|your|user|reader\S*)\s)? (?:comments?|replies|responses)
              | leave\sa\s(?:comment|reply) | join\sthe\s(?:conversation|discussion)
              | what\s(?:our\s)?(?:readers|customers|others)\s(?:say|are\ssaying|think)
              | (?:latest|more|popular|recent|related|similar)\s(?:articles|news|posts|stories)
              | most\s(?:popular|read|viewed) | you\s(?:may|might)\salso\slike | read\s(?:more|next)
              | share(?:\sthis(?:\s\w+)?)? | advertisement | newsletter | related | trending ) [\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Name parts that do not indicate an element's role: auto-generated tokens, and modifiers like "has-ads" or "tag-social".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![^\s_-])(?:[A-Za-z]*+\d++[A-Za-z][^\s_-]*|(?:category|has|no|tag|with)[_-]\S*)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+$")


class ElementRole(NamedTuple):
    """The classification of an element, derived from its tag and attributes.

    Attributes:
        label: the tag combined with the first class or the id.
        furniture: whether it is boilerplate: hidden, or marked as such by its tag or a full name like ``cookie-notice``.
        suspect: whether any word of a name is a boilerplate keyword. May be a false positive, as in ``side-effects``.
        anchor: the words of the id, if the id is the only boilerplate signal. The id may just be a slug of the heading.
    """

    label: str
    hidden: bool
    advert: bool
    furniture: bool
    suspect: bool
    content: bool
    header: bool
    anchor: frozenset[str]


def classify_element(tag: str, attributes: str) -> ElementRole:
    attr_values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids, roles = (
        attr_values.get(key, "").split() for key in ("class", "id", "role")
    )
    semantic_names = [*roles, *attr_values.get("itemprop", "").split()]
    tokenized_names = [split_identifier(name) for name in [*classes, *semantic_names]]
    id_words = split_identifier(" ".join(ids))
    words = id_words.union([tag], *tokenized_names)

    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", "")) is not None
    )
    is_hidden = (
        has_hidden_style
        or "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
    )
    is_advert = any(name & _ADVERT_WORDS for name in tokenized_names)
    is_boilerplate = (
        is_hidden
        or is_advert
        or tag in _BOILERPLATE_WORDS
        or any(map(_is_boilerplate_name, tokenized_names))
    )
    anchor = (
        id_words
        if _is_boilerplate_name(id_words) and not is_boilerplate
        else frozenset()
    )
    name = _NUMERIC_SUFFIX_PATTERN.sub("", [*classes, *ids, *semantic_names, ""][0])
    return ElementRole(
        label=f"{tag}.{name}" if name else tag,
        hidden=is_hidden,
        advert=is_advert,
        furniture=is_boilerplate or bool(anchor),
        suspect=bool(words & _BOILERPLATE_WORDS),
        content=bool(words & _CONTENT_WORDS),
        header=tag == "header"
        or any(
            "header" in name and name <= _FILLER_WORDS
            for name in [*tokenized_names, id_words]
        ),
        anchor=anchor,
    )


def split_identifier(name: str) -> frozenset[str]:
    """Split a name such as ``topMenu`` or ``c-share__bar`` into lowercase words, dropping single letters."""
    return frozenset(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", name))
        if len(word) > 1
    )


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading is boilerplate, such as "Leave a reply" or "Most read"."""
    return _BOILERPLATE_HEADING_PATTERN.fullmatch(heading) is not None


def _is_boilerplate_name(words: frozenset[str]) -> bool:
    significant_words = words - _FILLER_WORDS
    return bool(significant_words) and significant_words <= _BOILERPLATE_WORDS
