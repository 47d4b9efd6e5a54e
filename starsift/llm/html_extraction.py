"""Extract the main text from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Articles have a
high text-to-tag ratio over several consecutive lines, so the per-line ratios are smoothed with a
Gaussian kernel and thresholded into two clusters. The dense lines locate the article, whose
headings and short paragraphs are then kept as well.

A line is a block of text, not a source line, so minified pages need no special handling.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import lengths_to_offsets
from starsift.llm.frames import with_struct_fields
from starsift.llm.html_lines import (
    ADVERT_CAPTION,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    COMMENT_SIGNATURE,
    THREAD_CAPTION,
    Element,
    Page,
)
from starsift.llm.text import to_valid_utf8

SIGMA = 1.0
# Weight multiplier for text that is explicitly marked up as article or main content.
DECLARED_WEIGHT = 4
# A longer element that starts with an ad caption contains more than just the ad.
MAX_ADVERT_LINES = 3


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, without boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines. ``sigma`` is the Gaussian's standard deviation in lines. No shuffle is needed.

    Null or empty pages, and pages without an article, give an empty string. Malformed HTML is
    parsed on a best-effort basis, and pages are never truncated. If two articles have equal weight,
    the first is used. Rows are processed independently, including duplicates, and empty input gives
    empty output. Other columns pass through, except an existing ``text``, which is replaced.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), sigma) for html in html_batch), pa.string()
        )

    return with_struct_fields(
        pages, F.struct(extract(to_valid_utf8("html")).alias("text"))
    )


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single page."""
    page = Page(html)
    is_content = _non_boilerplate_mask(page)
    low_link_density = np.array(
        [2 * line.n_plain >= len(line.text) for line in page.lines], bool
    )
    weights = [
        line.n_plain * (DECLARED_WEIGHT if line.block.article else 1)
        for line in page.lines
    ]
    weights = np.array(weights, np.int64) * (is_content & low_link_density)
    if not weights.any():
        return ""
    # Use a log scale so that one huge paragraph cannot push ordinary ones into the lower cluster.
    ratios = np.log1p(weights / [max(line.n_tags, 1) for line in page.lines])
    smoothed = smooth(ratios, sigma)
    is_dense = np.minimum(ratios, smoothed) >= cluster_threshold(smoothed)

    container = _find_article_container(page, weights * is_dense)
    start = container.start
    while (
        start
        and container.tag != "article"
        and page.lines[start - 1].block.tag in HEADING_TAGS
    ):
        start -= 1
    dense_offsets = lengths_to_offsets(is_dense)
    article_lines = []
    for i in range(start, container.end):
        tag = page.lines[i].block.tag
        in_dense_span = (
            dense_offsets[start] < dense_offsets[i + 1]
            and dense_offsets[i] < dense_offsets[container.end]
        )
        in_article = in_dense_span or container.tag == "article"
        # A paragraph may consist of a single link, but a list of links is navigation.
        is_eligible = (
            (in_article or tag in PROSE_TAGS)
            if low_link_density[i]
            else in_article and tag in ("p", *HEADING_TAGS)
        )
        if is_content[i] and is_eligible:
            article_lines.append(page.lines[i].text)
    return "\n\n".join(article_lines)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the optimal two-cluster threshold, with one centroid fixed at 0 (pure markup)."""
    sums = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    best_split = np.argmax(sums**2 / sizes)
    return sums[best_split] / sizes[best_split] / 2


def _non_boilerplate_mask(page: Page) -> np.ndarray:
    """Return a mask of the lines outside boilerplate such as menus and ads.

    An article's title is always kept with the article. An element that contains the title and most
    of the text is treated as a wrapper, even if it is named like boilerplate.
    """
    is_title = np.array([line.block.tag == "h1" for line in page.lines], bool)
    title_offsets = lengths_to_offsets(is_title)
    text_offsets = lengths_to_offsets(
        [
            line.n_plain * (line.block.tag in PROSE_TAGS - HEADING_TAGS)
            for line in page.lines
        ]
    )
    main_ancestors = _find_ancestors(
        element for element in page.elements if element.tag == "main"
    )
    sidebar_layouts = set(_find_sidebar_layouts(page, text_offsets))
    boilerplate = set()
    inferred = {*_infer_boilerplate(page), *_find_signed_comments(page)}
    for element in page.elements:
        has_title = (
            title_offsets[element.end] > title_offsets[element.start]
            or element in main_ancestors
        )
        has_most_text = (
            2 * (text_offsets[element.end] - text_offsets[element.start])
            > text_offsets[-1]
        )
        is_wrapper = element in sidebar_layouts or (
            has_title and has_most_text and element.tag != "header"
        )
        if element.outer in boilerplate or (
            (element.furniture or element in inferred) and not is_wrapper
        ):
            boilerplate.add(element)

    def is_content(block: Element) -> bool:
        titled_article = block.article if block.tag == "h1" else None
        return (titled_article or block) not in boilerplate

    return np.array([is_content(line.block) for line in page.lines], bool)


def _find_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return all block-level ancestors of the given elements."""
    ancestors = set()
    for element in elements:
        while (element := element.outer) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _find_sidebar_layouts(page: Page, text_offsets: np.ndarray) -> Iterator[Element]:
    """Yield containers with a class like ``sidebar-left`` that wrap a sidebar but are not one.

    They contain both the sidebar and most of the page's text. ``text_offsets`` is the cumulative
    text length before each line.
    """
    sidebar_lengths = {}
    for element in reversed(page.elements):
        text_length = text_offsets[element.end] - text_offsets[element.start]
        has_sidebar_class = (
            element.tag in CONTAINER_TAGS and "sidebar" in element.classes.lower()
        )
        if (
            has_sidebar_class
            and element in sidebar_lengths
            and 2 * (text_length - sidebar_lengths[element]) > text_offsets[-1]
        ):
            yield element
        elif has_sidebar_class or element.tag == "aside":
            sidebar_lengths[element] = text_length
        if element in sidebar_lengths:
            sidebar_lengths[element.outer] = (
                sidebar_lengths.get(element.outer, 0) + sidebar_lengths[element]
            )


def _find_signed_comments(page: Page) -> Iterator[Element]:
    """Yield elements whose first or last line matches a comment signature.

    Requires at least two such siblings with the same tag, after the page's first paragraph.
    """
    first_paragraph = next(
        (i for i, line in enumerate(page.lines) if line.block.tag == "p"),
        len(page.lines),
    )
    threads = defaultdict(list)
    for element in page.elements:
        if (
            element.tag in ("article", "div", "li")
            and first_paragraph < element.start < element.end - 1
        ):
            boundary_lines = page.lines[element.start], page.lines[element.end - 1]
            is_quote = any(
                "blockquote" in (line.block.tag, line.block.outer.tag)
                for line in boundary_lines
            )
            if not is_quote and any(
                COMMENT_SIGNATURE.fullmatch(line.text) for line in boundary_lines
            ):
                threads[element.outer, element.tag].append(element)
    for thread in threads.values():
        if len(thread) > 1:
            yield from thread


def _infer_boilerplate(page: Page) -> Iterator[Element]:
    """Yield ads and comments detected by caption or position rather than by attributes.

    Comments follow some text and have their own containers, unlike an article section about
    comments. Per the HTML standard, an article nested in another article's text is a comment on it.
    """
    paragraph_offsets = lengths_to_offsets(
        [line.block.tag == "p" for line in page.lines]
    ).tolist()
    prose_sections = {
        element.outer for element in page.elements if element.tag in ("p", "pre")
    }
    for element in page.elements[1:]:
        n_lines = element.end - element.start
        parent_article = element.parent.article
        if not n_lines:
            continue
        first_line = page.lines[element.start]
        n_prior_paragraphs = paragraph_offsets[element.start]
        if element.tag == "article":
            is_boilerplate = (
                parent_article
                and parent_article.tag == "article"
                and n_prior_paragraphs > paragraph_offsets[parent_article.start]
            )
        elif first_line.block is element:
            is_short = (
                element.tag in ("div", "p", "section") and n_lines <= MAX_ADVERT_LINES
            )
            is_boilerplate = is_short and ADVERT_CAPTION.fullmatch(first_line.text)
        else:
            has_heading = (
                first_line.block.tag in HEADING_TAGS
                and first_line.block.outer is element
            )
            is_list = (
                has_heading
                and n_prior_paragraphs
                and n_lines > 1
                and element not in prose_sections
            )
            is_boilerplate = is_list and THREAD_CAPTION.fullmatch(first_line.text)
        if is_boilerplate:
            yield element


def _find_article_container(page: Page, dense_weights: np.ndarray) -> Element:
    """Find the article's container by descending from the root toward the most dense text."""
    weight_offsets = lengths_to_offsets(dense_weights).tolist()
    children = defaultdict(list)

    def get_weight(element: Element) -> int:
        return weight_offsets[element.end] - weight_offsets[element.start]

    def is_continuation(candidate: Element, sibling: Element) -> bool:
        first_line_tags = {
            page.lines[element.start].block.tag for element in (candidate, sibling)
        }
        same_markup = (sibling.tag, sibling.classes) == (
            candidate.tag,
            candidate.classes,
        )
        return same_markup and bool(
            candidate.classes or candidate.tag == "section" or len(first_line_tags) == 1
        )

    for element in filter(get_weight, page.elements):
        children[element.outer].append(element)
    container = page.elements[0]
    while container.tag != "article" and children[container]:
        candidate = max(children[container], key=get_weight)
        siblings = [child for child in children[container] if child is not candidate]
        has_own_text = get_weight(container) > sum(
            get_weight(child) for child in children[container] if child.tag != "p"
        )
        is_fragment = has_own_text or any(
            is_continuation(candidate, sibling) for sibling in siblings
        )
        is_dominant = (
            candidate.tag in CONTAINER_TAGS
            and candidate.end - candidate.start > 1
            and 2 * get_weight(candidate) > get_weight(container)
        )
        if candidate.article is not candidate and (is_fragment or not is_dominant):
            break
        container = candidate
    return container
