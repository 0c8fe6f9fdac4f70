"""Extract the article from each web page by removing its site's template.

The first pass hashes every element subtree and counts the pages per host that contain it.
The second pass removes the recurring subtrees. Boilerplate that the template misses, because it differs on every
page (ads, comments) or the host has few pages, is then detected from its markup.

Only hashes are counted, using partial aggregation, so the job tolerates any skew in pages per host.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from earshot.llm.batches import iter_values
from earshot.llm.corpus import decodable, null_to_empty, unwrap_rows, wrap_rows
from earshot.llm.markup import PROSE_TAGS, BOILERPLATE_TAGS, Element, ParsedPage
from earshot.operators.joins import lookup
from earshot.runtime import materialize, release

HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
MENU_LINK_SHARE = 0.8
TEXT_CONTAINER_TAGS = ("div", "section", "td")


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count (``pages``) and fraction (``share``) of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def reached(self) -> Column:
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("host_pages")
        )


# Articles quote and copy each other, so paragraphs and anything inside an article element need a much higher threshold.
CONTAINER_RECURRENCE = RecurrenceThreshold(pages=3, share=0.1)
PROSE_RECURRENCE = RecurrenceThreshold(pages=5, share=0.7)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or '' if it has none."""
    return lower(regexp_extract(null_to_empty(url), HOST, 1))


def site_templates(
    pages: DataFrame,
    container_threshold: RecurrenceThreshold = CONTAINER_RECURRENCE,
    prose_threshold: RecurrenceThreshold = PROSE_RECURRENCE,
) -> DataFrame:
    """Return ``host, frequent, pervasive``: the subtree hashes meeting the container and prose thresholds respectively.

    Pages are deduplicated by article first, so a duplicated article does not become part of the template.
    Each list's length is bounded by the host's mean subtree count per page divided by the smaller ``share``.
    """

    @arrow_udf("struct<article: bigint, subtrees: array<bigint>>")
    def hash_subtrees(htmls: pa.Array) -> pa.Array:
        page_hashes = [
            (
                xxh3_64_intdigest(extract_main_text(page).encode()) >> 1,
                sorted({element.subtree for element in page.elements}),
            )
            for page in map(ParsedPage, iter_values(htmls))
        ]
        return pa.array(
            page_hashes,
            pa.struct({"article": pa.int64(), "subtrees": pa.list_(pa.int64())}),
        )

    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host != ''"
    )
    distinct_pages = materialize(
        pages_with_host.select("host", hash_subtrees(decodable("html")).alias("page"))
        .groupBy("host", "page.article")
        .agg(F.min("page.subtrees").alias("subtrees"))
    )
    host_counts = materialize(
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    subtree_counts = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min(container_threshold.pages, prose_threshold.pages))
    )
    templates = materialize(
        lookup(subtree_counts, host_counts, ["host"], key_source=distinct_pages)
        .filter(container_threshold.reached() | prose_threshold.reached())
        .groupBy("host")
        .agg(
            collect_list(when(container_threshold.reached(), col("subtree"))).alias(
                "frequent"
            ),
            collect_list(when(prose_threshold.reached(), col("subtree"))).alias(
                "pervasive"
            ),
        )
    )
    release(distinct_pages, host_counts)
    return templates


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text``, as blocks separated by blank lines, to a DataFrame with ``url`` and ``html``.

    ``templates`` defaults to the ``site_templates`` of these pages; saved templates can be reused for a later crawl.
    A page with null or empty HTML, or no article, gets ''. A page without a host has no template and is cleaned
    using its markup alone. Pages are parsed in full regardless of length or depth, and duplicate rows are preserved.
    """

    @arrow_udf("string")
    def remove_template(
        htmls: pa.Array, frequent: pa.Array, pervasive: pa.Array
    ) -> pa.Array:
        rows = zip(iter_values(htmls), iter_values(frequent), iter_values(pervasive))
        texts = (
            extract_main_text(ParsedPage(html), set(containers or ()), set(prose or ()))
            for html, containers, prose in rows
        )
        return pa.array(texts, pa.string())

    templates = site_templates(pages) if templates is None else templates
    joined = lookup(
        wrap_rows(pages, host=extract_host("url")), templates, ["host"], "left"
    )
    return unwrap_rows(
        joined, text=remove_template(decodable("row.html"), "frequent", "pervasive")
    )


def extract_main_text(
    page: ParsedPage, frequent: Collection[int] = (), pervasive: Collection[int] = ()
) -> str:
    """Return a page's article text after removing template subtrees and boilerplate identified by markup."""
    remaining = _RemainingBlocks(page)

    def is_outer_container(element: Element) -> bool:
        return element.tag not in PROSE_TAGS and not element.in_story

    def is_minor_container(element: Element) -> bool:
        return (
            is_outer_container(element)
            and not remaining.is_mostly_in(element)
            and not element.has_article
        )

    remaining.delete(
        [
            e
            for e in page.elements
            if e.subtree in pervasive or e.subtree in frequent and is_minor_container(e)
        ]
    )
    remaining.delete(
        [e for e in page.elements if e.surrounds and not remaining.is_framed_by(e)]
    )
    remaining.delete(
        [
            e
            for e in page.elements
            if (is_outer_container(e) or e.tag == "article") and remaining.is_menu(e)
        ]
    )
    block_indices = sorted(
        {
            i
            for e in remaining.article()
            for i in range(e.start, e.stop)
            if remaining.kept[i]
        }
    )
    return "\n\n".join(page.blocks[i] for i in block_indices)


class _RemainingBlocks:
    """Tracks a page's undeleted blocks, with prefix sums for constant-time character counts per element."""

    def __init__(self, page: ParsedPage):
        self.page = page
        self.kept = [True] * len(page.blocks)
        self._total()

    def delete(self, elements: list[Element]) -> None:
        if elements:
            depth_deltas = [0] * (len(self.kept) + 1)
            for element in elements:
                depth_deltas[element.start] += 1
                depth_deltas[element.stop] -= 1
            self.kept = [
                is_kept and not depth
                for is_kept, depth in zip(self.kept, accumulate(depth_deltas))
            ]
            self._total()

    def prose(self, element: Element) -> int:
        """Count the element's remaining characters outside links."""
        return _sum_within(self._chars, element) - _sum_within(self._links, element)

    def is_mostly_in(self, element: Element) -> bool:
        return 2 * self.prose(element) > self.prose(self.page.root)

    def is_story(self, element: Element) -> bool:
        return (
            element.has_headline
            and element.stop - element.start > 1
            and self.is_mostly_in(element)
        )

    def is_framed_by(self, element: Element) -> bool:
        """Return whether an element marked as boilerplate actually wraps the main content, as a form can."""
        return (
            element.has_article
            or element.tag not in BOILERPLATE_TAGS
            and self.is_story(element)
        )

    def is_menu(self, element: Element) -> bool:
        is_link_dense = _sum_within(
            self._links, element
        ) > MENU_LINK_SHARE * _sum_within(self._chars, element)
        return is_link_dense and not element.has_headline

    def article(self) -> list[Element]:
        """Return the ``article`` elements with a headline, or else the smallest container with most of the prose.

        Containers with a headline are preferred. Except for the longest, an article that starts with a link
        is skipped as a teaser for another page.
        """
        non_empty = [
            element
            for element in self.page.elements
            if _sum_within(self._chars, element)
        ]
        if articles := [
            e
            for e in non_empty
            if e.tag == "article" and e.has_headline and not e.parent.in_story
        ]:
            return [
                max(articles, key=self.prose),
                *(e for e in articles if not self.page.link_chars[e.start]),
            ]
        containers = [element for element in non_empty if self.is_mostly_in(element)]
        candidates = chain(
            filter(self.is_story, containers),
            (element for element in containers if element.landmarks - {"h1"}),
            (
                element
                for element in containers
                if element.tag in TEXT_CONTAINER_TAGS
                and element.stop - element.start > 1
            ),
        )
        selected = next(candidates, self.page.root)
        if selected.tag not in TEXT_CONTAINER_TAGS:
            return [selected]
        siblings = (
            element
            for element in non_empty
            if element.parent is selected.parent and element is not selected
        )
        return [
            (
                selected.parent
                if any(sibling.continues(selected) for sibling in siblings)
                else selected
            )
        ]

    def _total(self) -> None:
        self._chars = [
            0,
            *accumulate(
                len(block) * is_kept
                for block, is_kept in zip(self.page.blocks, self.kept)
            ),
        ]
        self._links = [
            0,
            *accumulate(
                chars * is_kept
                for chars, is_kept in zip(self.page.link_chars, self.kept)
            ),
        ]


def _sum_within(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.start]
