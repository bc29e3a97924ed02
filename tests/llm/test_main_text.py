"""Tests for wrapper inference and main text extraction on sites with known articles. All pages are synthetic."""

import html
import random
import re
from functools import cache, reduce
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from formsieve.llm import main_text, wrappers
from formsieve.llm.article_slots import extract_article_blocks
from formsieve.llm.html_tokens import parse_page
from formsieve.llm.jobs import extract_page_texts
from formsieve.llm.main_text import extract_main_text, infer_wrappers
from formsieve.sources.scratch import stash
from tests.compare import read_stored_rows, collect_tuples
from tests.llm.corpus import make_sentence, table

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Our site</h1><nav>{menu}</nav></header><div class="cookie-notice">{noise}</div><main>
        <article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div><footer>{noise}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{noise}</p></aside>
        <form><label>Mail</label><input><button>Go</button></form><footer>{noise}</footer>""",
    "named": """<form class="page"><div id="topMenu">{menu}</div><div class="content">
        <h1 class="post-title">{title}</h1><div class="post-body has-ads">{body}</div><div class="share">{noise}</div>
        <div class="comment-list">{comments}</div></div><div class="sidebar">{noise}</div></form>""",
    "unnamed": """<div class="k1">{menu}</div><div class="k2">We store small files on your device for good reasons.
        </div><div class="k3"><div class="k4"><h1>{title}</h1>{body}<div class="k5">Tell your friends about us</div>
        </div><div class="k6"><h3>What readers say</h3>{comments}</div></div><div class="k7">{noise}</div>""",
    "bare": """<div>{menu}</div><div>{noise}</div><div><h1>{title}</h1><div>{body}</div></div>
        <div><h3>What readers say</h3>{comments}</div><div>All rights are ours.</div>""",
    "table": """<table><tr><td colspan=3>Our site</td></tr><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</tr>
        <tr><td>All rights are ours.</td></tr></table>""",
    "flat": "<div>{menu}</div><div>{noise}</div><h1>{title}</h1>{body}<div class=z>{noise}</div><p>All rights ours.",
    "sections": """<div class="a">{menu}</div><div class="b"><div class="c"><h1>{title}</h1></div>{sections}</div>
        <div class="e">{comments}</div>""",
    "subtitled": """<div class="a"><h1>Our site</h1>{menu}</div><div class="b"><h2>{title}</h2>{body}</div>
        <div class="e">{comments}</div><div class="f">{noise}</div>""",
    "plain title": """<div class="a">{menu}</div><div class="b"><div class="c">{title}</div><div class="d">{body}
        <ul>{menu}</ul></div></div><div class="e">{noise}</div>""",
    "own header": """<header><h1>Our site</h1>{noise}</header><div class="b"><header><h1>{title}</h1></header>
        {body}</div><ol class="e">{comments}</ol>""",
    "nested comments": """<div class="a">{menu}</div><article><h1>{title}</h1>{body}
        <div class="e"><h3>What readers say</h3>{comments}</div><ul class="g">{menu}</ul></article>""",
}


def make_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    blocks, parts = [make_sentence(rng, 5)], []
    for position in range(rng.randint(1, 9)):
        texts = [make_sentence(rng, rng.randint(12, 60)) for _ in range(2)]
        paragraph = (
            f"<p>\n{texts[0]}  <a href='/x'>R&amp;D</a>,\t<em>{texts[1]}</em> ",
            [" R&D, ".join(texts)],
        )
        alternatives = [
            (
                f"<h2>{texts[0][:20]}x</h2><p>{texts[1]}</p>",
                [texts[0][:20] + "x", texts[1]],
            ),
            (f"<ul><li>{texts[0]}<li>{texts[1]}</ul>", texts),
            (
                f"<blockquote>{texts[0]}</blockquote><script>document.write('<p>no</p>')</script>",
                texts[:1],
            ),
        ]
        markup, texts = (
            rng.choice([paragraph] * 4 + alternatives) if position else paragraph
        )
        parts.append(markup)
        blocks += texts
    page = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(parts),
        sections="".join(f"<div class='d'>{part}</div>" for part in parts),
        menu="".join(
            f"<li><a href='/{n}'>{make_sentence(rng, 2)}</a>"
            for n in range(rng.randint(3, 7))
        ),
        noise=make_sentence(rng, 12),
        comments="".join(
            f"<div class='r'><div class='w'>{make_sentence(rng, 2)}</div><p>{make_sentence(rng, 70)}</p></div>"
            for _ in range(rng.randrange(8))
        ),
    )
    return (
        f"<html><head><title>{blocks[0]} | Our site</title></head><body>{page}</body></html>",
        "\n".join(blocks),
    )


def infer_and_round_trip_wrapper(*pages: str) -> wrappers.Term:
    wrapper = reduce(
        wrappers.generalise,
        (wrappers.build_page_expression(parse_page(page)) for page in pages),
    )
    return wrappers.from_bytes(wrappers.to_bytes(wrapper))


def extract_article_text(page: str, wrapper: wrappers.Term | None) -> str:
    return "\n".join(extract_article_blocks(parse_page(page), wrapper))


@given(st.text("abc", max_size=14), st.text("abcd", max_size=14))
def test_lcs_length_matches_recursive_reference(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return max(
            lcs_length(a[1:], b),
            lcs_length(a, b[1:]),
            lcs_length(a[1:], b[1:]) + (a[0] == b[0]),
        )

    pairs = wrappers.longest_common_subsequence(left, right)
    assert len(pairs) == lcs_length(left, right) and all(
        left[i] == right[j] for i, j in pairs
    )
    assert all(
        before[0] < after[0] and before[1] < after[1]
        for before, after in pairwise(pairs)
    )


def test_groups_of_any_length_become_repeats_and_differing_names_become_slots():
    record = "".join(f"<div class='{'field' * 20}{i}x'>{i}</div>" for i in range(40))
    assert [
        (term.tag, term.repeated, term.count)
        for term in infer_and_round_trip_wrapper(record * 3).children
    ] == [("()", True, 3)]
    assert (
        str(
            infer_and_round_trip_wrapper("<div id=one>a</div>", "<div id=other>a</div>")
        )
        == "<body><div.*>#fixed</div></body>"
    )


def test_mismatches_become_slots_optionals_and_repeats():
    assert str(
        infer_and_round_trip_wrapper(
            "<h2>Books</h2><p>Ann</p><ul><li>a</ul>",
            "<h2>Books</h2><ul><li>b<li>c</ul>",
        )
    ) == ("<body><h2>#fixed</h2>(<p>#fixed</p>)?<ul>(<li>#slot</li>)+</ul></body>")
    assert str(
        infer_and_round_trip_wrapper("<dl><dt>a<dd>b<dt>a<dd>c<dd>d</dl>", "")
    ) == ("<body>(<dl>(<dt>#fixed</dt>(<dd>#slot</dd>)+)+</dl>)?</body>")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_single_site(layout):
    rng = random.Random(layout)
    pages, articles = zip(*(make_page(rng, layout) for _ in range(60)))
    wrapper = infer_and_round_trip_wrapper(*pages)
    assert [
        "\n".join(extract_article_blocks(parse_page(page), wrapper)) for page in pages
    ] == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_from_semantic_markup_without_wrapper(layout):
    for seed in range(30):
        page, article = make_page(random.Random(seed), layout)
        assert "\n".join(extract_article_blocks(parse_page(page), None)) == article


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<section><h4>One</h4><p>a</p></section><section><h4>Two</h4><p>b</p></section>",
            ["One", "a", "Two", "b"],
        ),
        (
            "<h2 id='related-work'>Related work</h2><h2 id='comments-title'>Comments</h2>",
            ["Related work"],
        ),
        (
            "<p>a <button/> b <i aria-hidden='true'/> c <a class=ad href=/x/>no</a></p>",
            ["a b c"],
        ),
        ("<p>a <button>no<br>no</button> b</p>", ["a b"]),
        (
            "<a class='ad' href='/x'><h3>no</h3><p>no</p></a><button><div>no</div><div>no</div></button>",
            [],
        ),
        (
            "\n<span class='share'>no</span> <a class='comments-link' href='#c'>no</a>",
            [],
        ),
        ("<pre><span class='comment'># a</span></pre>", ["# a"]),
        ("<!--><p>a</p><!---><p>b</p><!-- no --!><p>c</p>", ["a", "b", "c"]),
        pytest.param(
            "<p>a" + "<label>no<b>no</b>" * 60_000, ["a"], id="unclosed labels"
        ),
    ],
)
def test_extracts_only_article_blocks(markup, blocks):
    closing = "The last paragraph of the article is long enough to be its running text."
    page = f"<label>unclosed<article><header><h1><a href='/self'>Title</a></h1></header>{markup}<p>{closing}</article>"
    assert extract_article_blocks(parse_page(page), None) == ["Title", *blocks, closing]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page, article = make_page(random.Random(0), "semantic")
    assert (
        "\n".join(
            extract_article_blocks(
                parse_page(page), infer_and_round_trip_wrapper(*[page] * 5)
            )
        )
        == article
    )


def test_wrapper_size_stays_bounded_without_losing_text():
    pages = [
        f"<div class='n{i}x'><h1>title {i}x</h1><p>text{i}</p></div>"
        for i in range(400)
    ]
    wrapper = infer_and_round_trip_wrapper(*pages)
    assert wrapper.size() == 6
    assert extract_article_blocks(parse_page(pages[-1]), wrapper) == [
        "title 399x",
        "text399",
    ]


# Article content that resembles boilerplate. Placeholders: ~ is a sentence, ^ is two words and # is a number.
BOILERPLATE_LIKE_CONTENT = {
    "recipe": "<section><h2>Ingredients</h2><ul><li>^<li>^</ul></section><section><h2>Method</h2><p>~<p>~</section>",
    "recipe card": "<div class=card><div><h3>Ingredients</h3><p>^</div><div><h3>Method</h3><p>~ ~ ~ ~<p>~</div></div>",
    "steps": "<div class=step><h4>^</h4><p>~</p></div>" * 4,
    "captioned steps": f"<div class=m><h2>Method</h2>{'<div class=step><div class=n>#</div><p>~</p></div>' * 3}</div>",
    "questions": f"<ul>{'<li><div class=q>^?</div><p>~</p></li>' * 3}</ul>",
    "question boxes": "<div class=qa><div class=q>^?</div><p>~</p></div>" * 3,
    "ids": "<section id=side-effects><h2>Side effects</h2><p>~</section><section id=social-impact><p>~</section>",
    "classes": "<div class=side-effects><h2>Risks</h2><p>~</p></div><div class=binary-search><h2>^</h2><p>~</p></div>",
    "paper": "<h2>Abstract</h2><p>~</p><h2 id=search>Search</h2><p>~<div id=discussion><h2>Discussion</h2>~</div>",
    "boxed heading": "<div class=t><h2>Background</h2></div><p>~</p>",
    "code": "<div class=highlight><pre>^</pre></div><div class=tip><p>^</p></div>",
    "price": "<div class=cost>Price: # euros</div><p>~</p>",
    "facts": "<p class=a>~<dl><dt>Serves<dd>#</dl><table><tr><th>Weight<td>#<tr><th>Colour<td>red</table>",
}
PAGE_TEMPLATES = {
    "article": "<nav>^</nav><main><article>{}</article></main><div class=k>All rights are ours.</div>",
    "div": "<div class=a><a href=/>^</a></div><div class=b>{}</div><footer>^</footer>",
}


def filled(rng: random.Random, template: str) -> str:
    generators = {
        "~": lambda: make_sentence(rng, 25),
        "^": lambda: make_sentence(rng, 2),
        "#": lambda: str(rng.randrange(10**6)),
    }
    return re.sub("[~^#]", lambda match: generators[match[0]](), template)


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("part", BOILERPLATE_LIKE_CONTENT)
def test_preserves_full_article_for_any_host_size(part, frame):
    rng = random.Random(part)
    articles = [
        filled(rng, f"<h1>^</h1><p>~</p>{BOILERPLATE_LIKE_CONTENT[part]}")
        for _ in range(200)
    ]
    pages = [filled(rng, PAGE_TEMPLATES[frame]).format(article) for article in articles]
    expected = [
        "\n".join(filter(None, re.split("<[^>]*>", article))) for article in articles
    ]
    for size in (1, 2, 3, 50, 200):
        wrapper = infer_and_round_trip_wrapper(*pages[:size])
        assert [
            extract_article_text(page, wrapper) for page in pages[:size]
        ] == expected[:size]


@pytest.mark.parametrize(
    "part",
    [
        "<div class=t>[<div><h3>Share this</h3></div>]<p>~<p>~</div>",
        "<p>~</p>[<h4>Advertisement</h4>]<div class=step><h2>^</h2><p>~</p></div>",
        f"<p>~</p>[<h3># comments</h3>{'<div class=r><div>^</div><p>~</p></div>' * 2}]",
        f"<p>~</p>[<div class=acme-comments>{'<div class=r><div>^</div><p>~</p></div>' * 2}</div>]",
        "<p>~</p>[<div class=k>Our pages use small files.</div>]<p>~</p>[<p class=z>All rights are ours.</p>]",
    ],
)
def test_removes_only_bracketed_boilerplate(part):
    rng = random.Random(part)
    articles = [filled(rng, f"<article><h1>^</h1>{part}</article>") for _ in range(3)]
    pages = [re.sub(r"[][]", "", article) for article in articles]
    expected = [
        "\n".join(filter(None, re.split(r"\[.*?]|<[^>]*>", article)))
        for article in articles
    ]
    assert [
        extract_article_text(page, infer_and_round_trip_wrapper(*pages))
        for page in pages
    ] == expected


@pytest.mark.parametrize("layout", ["semantic", "unnamed", "sections"])
def test_extraction_is_independent_of_nesting_depth(layout):
    rng = random.Random(layout)
    pages, articles = zip(*(make_page(rng, layout) for _ in range(8)))
    for depth in (5, 500, 3000):
        nested = [page.replace("<body>", "<body>" + "<div>" * depth) for page in pages]
        wrapper = infer_and_round_trip_wrapper(*nested)
        assert [extract_article_text(page, wrapper) for page in nested] == list(
            articles
        )


def make_page_with_inline_boilerplate(
    rng: random.Random, css_class: str, notice: str, boxes: int = 0
) -> tuple[str, str]:
    """Return a page with unmarked boilerplate inside its article element, and the expected article text."""
    title, *texts = (make_sentence(rng, count) for count in (5, 40, 40))
    menu = "".join(
        f"<div class='m{i}x'><a href='/'>more</a></div>" for i in range(boxes)
    )
    page = f"""<div class='{css_class}'>{menu}<article><h1>{title}</h1><p>{texts[0]}<p>{texts[1]}</p>
        <div class='k'>{notice}</div><div class='e'><h3>What readers say</h3><p>{make_sentence(rng, 9)}</div></article>"""
    return page, "\n".join([title, *texts])


def test_removes_boilerplate_regardless_of_host_size_and_template_count(spark):
    rng = random.Random(7)
    notices = [make_sentence(rng, 8) for _ in range(150)]
    sites = {
        "templates": [
            make_page_with_inline_boilerplate(rng, f"n{n}x", notice)
            for n, notice in enumerate(notices)
            for _ in range(3)
        ],
        "names": [
            make_page_with_inline_boilerplate(rng, f"n{n}x", notices[0])
            for n in range(200)
        ],
        "some-names": [
            make_page_with_inline_boilerplate(rng, f"n{n}x", notices[0])
            for n in range(50)
        ],
        "few-names": [
            make_page_with_inline_boilerplate(rng, f"n{n}x", notices[0])
            for n in range(3)
        ],
        "large": [
            make_page_with_inline_boilerplate(rng, "outer", notices[0], boxes=600)
            for _ in range(3)
        ],
        "small": [
            make_page_with_inline_boilerplate(rng, "outer", notices[0])
            for _ in range(3)
        ],
    }
    page, article = make_page_with_inline_boilerplate(rng, "single", notices[0])
    sites["names"].append(
        (re.sub("<h1>.*</h1>", r"<header>\g<0></header>", page), article)
    )
    cases = list(
        enumerate(
            (f"https://{site}.example/", *case)
            for site, site_cases in sites.items()
            for case in site_cases
        )
    )
    rows = [(page_id, url, page) for page_id, (url, page, _) in cases]
    expected = [(page_id, url, text) for page_id, (url, _, text) in cases]
    assert (
        collect_tuples(
            extract_main_text(table(spark, PAGES_SCHEMA, rows, partitions=5))
        )
        == expected
    )

    wrappers_df = stash(
        infer_wrappers(table(spark, PAGES_SCHEMA, rows[::-1], partitions=1))
    )
    assert (
        collect_tuples(
            extract_main_text(
                table(spark, PAGES_SCHEMA, rows[::7]), wrappers=wrappers_df
            )
        )
        == expected[::7]
    )
    host_wrappers = [
        (host, wrappers.from_bytes(serialized))
        for host, serialized in collect_tuples(wrappers_df.drop("layout").distinct())
    ]
    assert sum(wrapper.count for _, wrapper in host_wrappers) == len(rows)
    assert all(
        wrapper.size() < 20
        for host, wrapper in host_wrappers
        if not host.startswith("large")
    )


MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<h1>",
    "<article>",
    "<nav>",
    "<td>",
    "<li>",
    "<a href=x>",
    "<!--",
    "<",
]
MARKUP += ["<main>", "<tr>", "<header>", "<title>x</title>", "x", "y z"]


@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1, max_size=5))
def test_arbitrary_markup_does_not_raise(pages):
    wrapper = infer_and_round_trip_wrapper(*pages)
    assert all(
        block
        for page in pages
        for block in extract_article_blocks(parse_page(page), wrapper)
    )


@pytest.mark.parametrize(
    "limit", [main_text._BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_handles_sites_across_partitions_and_edge_case_pages(spark, monkeypatch, limit):
    monkeypatch.setattr(main_text, "_BROADCAST_BYTES", limit)
    rng = random.Random(5)
    cases = [
        (f"https://site{host}.example/{i}", *make_page(rng, layout))
        for host, layout in enumerate(LAYOUTS)
        for i in range(30)
    ]
    cases += [
        (
            None,
            "<p>no&nbsp;address &#x1F600; 1 < 2 <b title='a>b'>here</b>",
            "no address \U0001f600 1 < 2 here",
        ),
        ("https://site0.example/null", None, ""),
        ("https://site0.example/empty", "", ""),
        ("https://menus.example", "<nav>only a menu</nav><script>unclosed", ""),
        ("https://deep.example", "<div>" * 5000 + "<nav>no</nav>deep", "deep"),
        (
            "https://long.example",
            "<article>" + "<p>again</p>" * 30_000,
            "\n".join(["again"] * 30_000),
        ),
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)] + [
        (None, *cases[0][:2])
    ] * 2
    expected = [
        (page_id, url, text) for page_id, (url, _, text) in enumerate(cases)
    ] + [(None, *cases[0][::2])] * 2
    pages = table(spark, PAGES_SCHEMA, rows, partitions=5)
    assert collect_tuples(extract_main_text(pages)) == expected
    serialized_by_host = dict(collect_tuples(infer_wrappers(pages), "host", "wrapper"))
    assert wrappers.from_bytes(serialized_by_host["site1.example"]).count == 30
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page in read_stored_rows(larger_sample_dir, "pages.parquet"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(extract_page_texts(spark, larger_sample_dir)) == expected
