"""Main-text extraction from web pages, using wrappers (page templates) inferred from all pages of a host.

``pages`` has the columns ``url`` and ``html``. A host has one wrapper per layout, defined as the DOM path from the
root to the headline. Each task aligns its pages into partial wrappers, which are then merged in two stages.
The first stage is salted to avoid skew, so even a very large host is spread across tasks.

Layouts that differ only in class names and ids form a family, whose wrappers are merged again. A layout with too
few pages to infer a template, as on sites that generate element names per page, falls back to its family's wrapper.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.hashing import hash_bucket
from formsieve.llm.article_slots import extract_article_blocks, get_page_layout
from formsieve.llm.batches import derive_columns, slices, limit_arrow_batch_size
from formsieve.llm.columns import extract_host, null_to_empty
from formsieve.llm.html_tokens import Node, parse_page
from formsieve.llm.wrappers import (
    MIN_SUPPORTING_PAGES,
    Term,
    build_page_expression,
    from_bytes,
    generalise,
    to_bytes,
)
from formsieve.sources.scratch import stash

_WRAPPER_KEY = ["host", "family", "layout"]
_WRAPPER_SCHEMA = (
    "host string, family binary, layout binary, witnesses long, wrapper binary"
)
_NUM_SALTS = 256

# Maximum number of deserialised wrappers per task, and the broadcast threshold in bytes for the wrapper table.
_OPEN_WRAPPERS, _BROADCAST_BYTES = 256, 16 * 2**20


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[Column | str] = ("page_id", "url"),
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text`` of each page, with one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are excluded. Pass
    precomputed ``wrappers`` from :func:`infer_wrappers` to reuse those of an earlier crawl.

    Returns exactly one row per input row, including duplicates. Null or empty HTML, or a page without an article,
    produces empty text. Malformed HTML is repaired, and there is no limit on page size or depth. A page with no
    host or no similar pages is extracted using only its own structure. If article candidates tie, the first is
    chosen. Other columns are ignored regardless of name.
    """
    wrappers = stash(infer_wrappers(pages)) if wrappers is None else wrappers
    (size_bytes,) = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()
    hosted = pages.select(
        F.struct(*keep).alias("kept"),
        extract_host("url").alias("host"),
        null_to_empty("html"),
    )
    extract = (
        _extract_by_broadcast
        if (size_bytes or 0) <= _BROADCAST_BYTES
        else _extract_by_join
    )
    return extract(hosted, wrappers.select("host", "layout", "wrapper")).select(
        "kept.*", "text"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` and ``layout``. Deserialise it with :func:`formsieve.llm.wrappers.from_bytes`."""
    hosted = pages.select(extract_host("url").alias("host"), "html").dropna()
    with limit_arrow_batch_size(pages.sparkSession):
        layout_wrappers = stash(
            _merge_wrappers(hosted.mapInArrow(_align_pages, _WRAPPER_SCHEMA))
        )
    rare_layouts = layout_wrappers.filter(
        F.col("witnesses") < MIN_SUPPORTING_PAGES
    ).select(*_WRAPPER_KEY)
    family_layouts = layout_wrappers.join(
        rare_layouts.select("host", "family").distinct(), ["host", "family"], "semi"
    )
    family_wrappers = _merge_wrappers(
        family_layouts.withColumn("layout", F.col("family"))
    ).drop("layout")
    supported_wrappers = layout_wrappers.filter(
        F.col("witnesses") >= MIN_SUPPORTING_PAGES
    )
    return supported_wrappers.unionByName(
        rare_layouts.join(family_wrappers, ["host", "family"])
    ).select("host", "layout", "wrapper")


def _layout_keys(page: Node) -> tuple[bytes, bytes]:
    """Return the family hash and layout hash of a page."""
    path = get_page_layout(page)
    tags = " ".join(node.tag for node in path)
    labels = " ".join(node.label for node in path)
    return xxhash.xxh3_128_digest(tags.encode()), xxhash.xxh3_128_digest(
        labels.encode()
    )


def _merge_wrappers(wrappers: DataFrame) -> DataFrame:
    for partition_keys in (
        [*_WRAPPER_KEY, hash_bucket(["wrapper"], _NUM_SALTS)],
        _WRAPPER_KEY,
    ):
        wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            *_WRAPPER_KEY, "wrapper"
        )
        wrappers = wrappers.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return wrappers


def _align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = (
        (host, parse_page(html)) for html, host in _iter_rows(batches, ["html", "host"])
    )
    return _align_by_key(
        ((host, *_layout_keys(page)), build_page_expression(page))
        for host, page in pages
    )


def _align_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _align_by_key(
        (tuple(key), from_bytes(wrapper_bytes))
        for wrapper_bytes, *key in _iter_rows(batches, ["wrapper", *_WRAPPER_KEY])
    )


def _iter_rows(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple]:
    for chunk in slices(batches, columns[0]):
        yield from zip(*(chunk.column(name).to_pylist() for name in columns))


def _align_by_key(
    expressions: Iterable[tuple[tuple, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge expressions into wrappers by key. A key yields exactly one wrapper if its expressions are contiguous."""
    wrappers = {}
    for key, expression in expressions:
        if key not in wrappers and len(wrappers) == _OPEN_WRAPPERS:
            yield _as_batch(wrappers)
            wrappers.clear()
        wrappers[key] = (
            generalise(wrappers[key], expression) if key in wrappers else expression
        )
    if wrappers:
        yield _as_batch(wrappers)


def _as_batch(wrappers: dict[tuple, Term]) -> pa.RecordBatch:
    rows = (
        (*key, len(wrapper.witnesses), to_bytes(wrapper))
        for key, wrapper in wrappers.items()
    )
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), [*_WRAPPER_KEY, "witnesses", "wrapper"]
    )


def _extract_by_broadcast(hosted: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract articles using broadcast wrappers, so each page is parsed only once for both its layout and its text."""
    wrappers_by_key = {
        (host, bytes(layout)): bytes(wrapper_bytes)
        for host, layout, wrapper_bytes in wrappers.collect()
    }
    broadcast_wrappers = hosted.sparkSession.sparkContext.broadcast(wrappers_by_key)

    def extract_batch(html_batch: pa.Array, host_batch: pa.Array) -> list[list[str]]:
        pages = zip(map(parse_page, html_batch.to_pylist()), host_batch.to_pylist())
        return _extract_articles(
            (page, broadcast_wrappers.value.get((host, _layout_keys(page)[1])))
            for page, host in pages
        )

    return derive_columns(hosted, ["html", "host"], extract_batch, "text string")


def _extract_by_join(hosted: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract articles using a sort-merge join, which scales to any number of wrappers but parses each page twice."""

    def add_layout_keys(html_batch: pa.Array) -> list:
        return [
            html_batch,
            [_layout_keys(parse_page(html))[1] for html in html_batch.to_pylist()],
        ]

    def extract_batch(html_batch: pa.Array, wrapper_batch: pa.Array) -> list[list[str]]:
        return _extract_articles(
            zip(
                map(parse_page, html_batch.to_pylist()),
                (wrapper.as_py() for wrapper in wrapper_batch),
            )
        )

    with_layouts = derive_columns(
        hosted, ["html"], add_layout_keys, "html string, layout binary"
    )
    with_wrappers = with_layouts.join(
        wrappers.hint("merge"), ["host", "layout"], "left"
    ).select("kept", "html", "wrapper")
    return derive_columns(
        with_wrappers, ["html", "wrapper"], extract_batch, "text string"
    )


def _extract_articles(pages: Iterable[tuple[Node, bytes | None]]) -> list[list[str]]:
    load_wrapper = lru_cache(_OPEN_WRAPPERS)(from_bytes)
    return [
        [
            "\n".join(
                extract_article_blocks(
                    page, wrapper_bytes and load_wrapper(wrapper_bytes)
                )
            )
            for page, wrapper_bytes in pages
        ]
    ]
