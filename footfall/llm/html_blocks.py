"""Parse an HTML page into text blocks and their enclosing elements. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_WRAPPER_TAGS = {"div", "section", "td"}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}

# Keywords in class names, ids and ARIA roles that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination paywall popup promo recommended related replies reply respond search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
_ARTICLE_WORDS = set("article articlebody content entry main post story".split())
_STATE_WORDS = set("category has is no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Markup that browsers tolerate but that breaks the standard library parser.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing the page's blocks ``first:end``. Elements with equal ``shape`` share a DOM path."""

    tag: str
    parent: "Element | None"
    shape: int
    first: int
    furniture: bool = False
    article: bool = False
    unread: bool = False
    end: int = 0

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    text: str
    link_density: float
    element: Element


@dataclass
class Page:
    """Text blocks and block-level elements in document order. The first element is the document root."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(
        default_factory=lambda: [Element("html", None, 0, 0)]
    )


def parse_page(html: str) -> Page:
    """Parse the visible text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("�", _MARKED_SECTION.sub("<! [", html)))
    parser.close()
    return parser.page


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` for ``names``, ignoring state classes such as ``has-sidebar``."""
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    words = {
        word
        for name in tokenized_names
        if _STATE_WORDS.isdisjoint(name)
        for word in name
    }
    return not _BOILERPLATE_WORDS.isdisjoint(words), not _ARTICLE_WORDS.isdisjoint(
        words
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = self.page.elements[:]
        self._holder = self._open[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        is_inline = (
            tag in _INLINE_TAGS
            or tag in _SKIPPED_TAGS
            or (self._open[-1].unread and not self._holder.unread)
        )
        if tag == "a":
            self.handle_endtag(tag)
        while not is_inline and (
            self._holder.tag == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(self._holder.tag, ())
        ):
            self.handle_endtag(self._holder.tag)
        if not is_inline and not self._open[-1].unread:
            self._end_block()
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs), is_inline)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            # Closing an inline element never closes a block that was opened inside it.
            if self._open_tags[tag]:
                self._open_tags[tag] -= 1
                while (
                    self._open[-1].tag in _INLINE_TAGS and self._open.pop().tag != tag
                ):
                    continue
            return
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title" and not self.page.blocks:
            self.page.title = " ".join(data.split())
        elif not self._open[-1].unread:
            self._parts.append(data)
            if self._open_tags["a"] > 0:
                self._link_chars += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, attrs: dict[str, str | None], is_inline: bool) -> None:
        if tag == "a" and "href" not in attrs:
            return
        classes = attrs.get("class") or ""
        is_boilerplate, is_article = _classify_names(
            " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
            )
        )
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        # A paragraph's shape ignores its class, and each cell of a layout table gets a unique shape.
        shape = hash(
            (
                self._holder.shape,
                tag,
                {"p": "", "td": len(self.page.elements)}.get(tag, classes),
            )
        )
        element = Element(tag, self._holder, shape, len(self.page.blocks))
        element.unread = bool(
            self._open[-1].unread
            or hidden
            or tag in _SKIPPED_TAGS
            or (is_inline and is_boilerplate)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if not is_inline:
            if tag not in ("html", "body"):
                element.furniture = is_boilerplate or tag in _BOILERPLATE_TAGS
                element.article = tag in ("article", "main") or (
                    is_article and tag in _WRAPPER_TAGS
                )
            self.page.elements.append(element)
            self._holder = element

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] = max(self._open_tags[element.tag] - 1, 0)
        if element is self._holder:
            if not element.unread:
                self._end_block()
            element.end, self._holder = len(self.page.blocks), element.parent

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self.page.blocks.append(
                Block(
                    text, self._link_chars / (len(text) - len(words) + 1), self._holder
                )
            )
        self._parts, self._link_chars = [], 0
