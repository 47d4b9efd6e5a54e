"""Parse HTML into lines of text with tag counts, using the standard library's parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in splitting a page into lines.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
GROUPING_TAGS = frozenset(
    "address details dl fieldset figure hgroup hr ol summary tfoot thead ul".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | GROUPING_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in classes, ids and roles that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Modifier classes describe an element's contents, topic or UI state rather than its role.
MODIFIER_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|(?<!\S)\w+-(?:open|closed|enabled|disabled)\b"
)
# Common captions above ads and comment threads.
ADVERT_CAPTION = re.compile(r"(?i)advert(?:isement)?s?|sponsored(?: content| links)?")
THREAD_CAPTION = re.compile(
    r"(?i)(?:readers?'? )?comments(?: \(\d+\))?:?|\d+ (?:comments?|repl(?:y|ies)|responses?)"
)
# Typical first or last line of a comment: an author, a relative timestamp or a reply link.
COMMENT_SIGNATURE = re.compile(
    r"(?i).{1,40} (?:says|said|wrote|writes):|reply"
    r"|.{0,40}\b\d+ (?:minute|hour|day|week|month|year)s? ago"
)
NAME_WORD = re.compile(r"(?<!\d)(?:[A-Z]?[a-z]+|[A-Z]+)(?![a-z]|\d+[a-z])")
# The parser raises on references with thousands of digits. Eight already exceed the Unicode range.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element spanning the lines from ``start`` to ``end`` (exclusive).

    ``block`` and ``article`` are the nearest enclosing elements of those kinds, including itself.
    ``furniture`` is true if its markup identifies it as boilerplate, such as a menu, ad or comment.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    furniture: bool = False
    unread: bool = False
    linked: bool = False
    start: int = 0
    end: int = 0

    @property
    def outer(self) -> "Element | None":
        """The block around this element, whatever inline or custom elements lie between."""
        return self.parent and self.parent.block


class Line(NamedTuple):
    """A block's text, its non-link character count, and the tag count since the previous line."""

    text: str
    n_plain: int
    n_tags: int
    block: Element


class Page(HTMLParser):
    """A parsed page: its ``lines``, and its block ``elements`` in document order, root first.

    Missing end tags are inferred and unmatched ones ignored. Parsing takes linear time at any
    nesting depth.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        root = self._current = Element("")
        root.block = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._open_tags = Counter()
        self._pieces = []
        self._n_linked = 0
        self._n_tags = 0
        self._after_break = False
        self.feed(LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        # close() would emit a truncated tag or comment as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._close_through(root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._current.block.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_through(self._current.block)
        elif tag == "br" and not self._current.unread:
            # Treat a single <br> as whitespace, and two in a row as a paragraph break.
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        self._n_tags += 1
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            self._close_through(element)

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._current.linked:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._current
        element = self._current = Element(tag, attrs.get("class") or "", parent)
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        has_boilerplate_name = (
            not in_code
            and tag not in ("html", "body", "main")
            and _has_boilerplate_name(tag, attrs)
        )
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = (
            element if is_article and tag in BLOCK_TAGS else parent.article
        )
        element.furniture = has_boilerplate_name or tag in BOILERPLATE_TAGS
        element.unread = parent.unread or tag in SKIPPED_TAGS or _is_hidden(attrs)
        element.linked = "href" in attrs if tag == "a" else parent.linked
        element.start = len(self.lines)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
        else:
            element.unread |= has_boilerplate_name

    def _close_through(self, target: Element) -> None:
        element = None
        while element is not target:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1
            self._current = element.parent

    def _end_line(self) -> None:
        if self._current.unread:
            return
        if text := " ".join("".join(self._pieces).split()):
            n_plain = max(len(text) - self._n_linked, 0)
            self.lines.append(Line(text, n_plain, self._n_tags, self._current.block))
            self._n_tags = 0
        self._pieces, self._n_linked, self._after_break = [], 0, False


def _has_boilerplate_name(tag: str, attrs: dict[str, str | None]) -> bool:
    if not attrs:
        return False
    label = attrs.get("aria-label")
    if label and (ADVERT_CAPTION.fullmatch(label) or THREAD_CAPTION.fullmatch(label)):
        return True
    # Ignore heading ids, which are generated from the heading text.
    attrs_to_check = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    attr_text = MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in attrs_to_check)
    )
    return not BOILERPLATE_NAMES.isdisjoint(
        map(str.lower, NAME_WORD.findall(attr_text))
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style = (attrs.get("style") or "").replace(" ", "").lower()
    return "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
