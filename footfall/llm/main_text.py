"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass labels each block independently by its length, stop-word density and link density: prose is
good, lists of links and keywords are bad, and short blocks stay undecided. The second pass gives each
undecided block the label of its nearest decided neighbours.

Markup provides additional signals. Explicit boilerplate, such as menus and comments, is removed first, and
the element containing most of the prose is classified more leniently than the rest of the page.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.html_blocks import Block, Element, Page, parse_page
from footfall.llm.tasks import map_rows

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his i in is it not of on or she that the their
    they this to was we were which will with you
    als auch auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war
    wird zu
    au aux avec ce dans de du elle en est et il la le les ne nous par pas pour que qui sont sur un
    une vous
    al como con del el las lo los más no para pero por se su sus una
    y
    """.split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROOT_TAGS = {"html", "body"}
_TEXT_STRUCTURE_TAGS = {
    "blockquote",
    "dd",
    "dl",
    "figure",
    "li",
    "ol",
    "table",
    "tbody",
    "thead",
    "tr",
    "ul",
}


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()  # Good if the nearest decided block on either side is good.
    SHORT = auto()  # Good if the nearest decided blocks on both sides are good.


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; densities are fractions of a block's words or characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    low_link_density: float = 0.3
    high_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Classify a block without context (the first pass)."""
        if block.link_density > self.low_link_density:
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return Label.GOOD
        return Label.LIKELY if density >= self.low_stop_density else Label.BAD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return one ``(page_id, url, text, n_chars)`` row per input row, without a shuffle.

    ``text`` is the retained blocks in document order, joined by single spaces. It is empty for null or empty HTML
    and for boilerplate-only pages. Malformed markup is parsed on a best-effort basis. Null ids, null URLs and
    duplicate rows pass through, and other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    texts = map_rows(
        rows,
        lambda page_id, url, html: [
            (page_id, url, " ".join(extract_main_blocks(html or "", rules)))
        ],
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block in the page that is classified as good."""
    page = parse_page(html)
    boilerplate = _find_boilerplate(page)
    labels = {
        i: rules.label(block)
        for i, block in enumerate(page.blocks)
        if block.element not in boilerplate
    }
    labels = _adjust_labels_by_position(page, labels, rules)
    blocks = [page.blocks[index] for index in labels]
    keep_mask = propagate_labels(
        list(labels.values()), [block.element.tag in _HEADINGS for block in blocks]
    )
    return [block.text for block, good in zip(blocks, keep_mask) if good]


def propagate_labels(labels: Sequence[Label], is_heading: Sequence[bool]) -> list[bool]:
    """Return whether each block is good (the second pass). Page edges count as bad; headings depend on what follows."""

    def forward_fill(ordered: Sequence[Label]) -> list[bool]:
        decided = {Label.GOOD: True, Label.BAD: False}
        return list(
            accumulate(
                ordered, lambda good, label: decided.get(label, good), initial=False
            )
        )[1:]

    contexts = zip(
        labels, is_heading, forward_fill(labels), forward_fill(labels[::-1])[::-1]
    )
    return [
        (
            next_good or (prev_good and not heading)
            if label is Label.LIKELY
            else prev_good and next_good
        )
        for label, heading, prev_good, next_good in contexts
    ]


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants, excluding page wrappers and the article title."""
    cum_chars = [
        0,
        *accumulate(
            len(block.text) * (1 - block.link_density) for block in page.blocks
        ),
    ]
    cum_titles = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    main = next((element for element in page.elements if element.tag == "main"), None)
    main_ancestors = set()
    boilerplate = set()
    in_article = set()
    while main:
        main_ancestors.add(main)
        main = main.parent
    for element in page.elements[1:]:
        parent = element.parent
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )
        has_title = cum_titles[element.end] > cum_titles[element.first]
        wraps_page = element in main_ancestors or (
            has_most_text and has_title and element.tag not in ("header", "nav")
        )
        if parent not in boilerplate and (parent in in_article or element.article):
            in_article.add(element)
        is_title = element.tag == "h1" and parent in in_article
        if not is_title and (
            parent in boilerplate or element.furniture and not wraps_page
        ):
            boilerplate.add(element)
    return boilerplate


def _adjust_labels_by_position(
    page: Page, labels: dict[int, Label], rules: BlockRules
) -> dict[int, Label]:
    """Promote first-pass labels one level inside the article body and demote them one level outside it."""
    headline = _find_headline(page, labels)
    article, body, body_indices = _find_article_and_body(page, labels, headline)
    min_prose_index = body.first if body.holds(headline) else 0
    # Exclude containers that follow the body's last direct block, such as unmarked comment sections.
    body_range = range(body.first, max(body_indices, default=-1) + 1)
    prose_shapes = {
        page.blocks[index].element.shape
        for index in body_indices
        if labels[index] is Label.GOOD
    }
    mostly_paragraphs = (
        sum(
            _non_link_length(page.blocks[i])
            * (1 if page.blocks[i].element.tag == "p" else -1)
            for i in body_indices
        )
        > 0
    )
    # Being inside a root element is not evidence of main content, unless the page has no prose at all.
    trust_body = body.tag not in _ROOT_TAGS or not prose_shapes

    def adjust_label(index: int, label: Label) -> Label:
        block = page.blocks[index]
        tag = block.element.tag
        has_prose_shape = (
            block.element.shape in prose_shapes and index >= min_prose_index
        )
        has_few_links = block.link_density <= rules.low_link_density
        if tag == "h1" and article and article.holds(index):
            return Label.GOOD
        if tag == "h1" and (has_few_links or (trust_body and index in body_range)):
            return Label.LIKELY
        outside_article = (
            article
            and not article.holds(index)
            and (article.tag == "article" or not has_prose_shape)
        )
        if outside_article or block.link_density > rules.high_link_density:
            return Label.SHORT if label is Label.SHORT else Label.BAD
        if tag == "div" and mostly_paragraphs:
            return Label.BAD if label is Label.BAD else Label.SHORT
        if index not in body_range and not has_prose_shape:
            is_body_sibling = (
                article is not None and block.element.parent is body.parent
            )
            return (
                Label.BAD
                if label is Label.BAD
                else Label.LIKELY if is_body_sibling else Label.SHORT
            )
        if label is Label.GOOD or (
            label is Label.LIKELY and (article or has_prose_shape)
        ):
            return Label.GOOD
        return (
            Label.LIKELY
            if has_prose_shape or (has_few_links and (trust_body or tag in _HEADINGS))
            else label
        )

    labels = {index: adjust_label(index, label) for index, label in labels.items()}
    if not prose_shapes:
        likely = [index for index in body_indices if labels[index] is Label.LIKELY]
        labels |= dict.fromkeys(
            sorted(likely, key=lambda i: _non_link_length(page.blocks[i]))[-1:],
            Label.GOOD,
        )
    return labels


def _find_article_and_body(
    page: Page, labels: dict[int, Label], headline: int
) -> tuple[Element | None, Element, list[int]]:
    """Return the marked article (if any), its body (the element with the most direct prose) and the body's blocks.

    An ``article`` element is its own body. Elements near the page's headline are preferred.
    """
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    container: dict[Element | None, Element] = {None: page.elements[0]}
    for element in page.elements:
        outer = enclosing_article[element.parent]
        overrides_outer = outer is None or (
            element.tag == "article" and outer.tag != "article"
        )
        enclosing_article[element] = (
            element if element.article and overrides_outer else outer
        )
        container[element] = (
            container[element.parent]
            if element.tag in _TEXT_STRUCTURE_TAGS
            else element
        )

    candidates: dict[tuple[Element | None, Element], list[int]] = defaultdict(list)
    for index in labels:
        element = page.blocks[index].element
        article = enclosing_article[element]
        body = element if element.article else container[element.parent]
        if _non_link_length(page.blocks[index]):
            candidates[
                article, article if article and article.tag == "article" else body
            ].append(index)

    weights = {Label.GOOD: 1.0, Label.LIKELY: 0.7, Label.SHORT: 0.3, Label.BAD: 0.3}
    lead_indices = [index for index in labels if index >= headline][:3]

    def score_candidate(candidate: tuple[Element | None, Element]) -> float:
        article, body = candidate
        score = sum(
            weights[labels[index]] * _non_link_length(page.blocks[index])
            for index in candidates[candidate]
            if index != headline
        )
        if article:
            score *= 10 if any(map(article.holds, lead_indices)) else 3
        return score * (
            6
            if body.tag not in _ROOT_TAGS and any(map(body.holds, lead_indices))
            else 1
        )

    best = max(candidates, key=score_candidate, default=(None, page.elements[0]))
    return *best, candidates[best]


def _find_headline(page: Page, labels: dict[int, Label]) -> int:
    """Return the index of the longest heading found in the page title, else the first ``h1``, else the block count."""
    headings = [
        index for index in labels if page.blocks[index].element.tag in _HEADINGS
    ]
    first_h1 = next(
        (index for index in headings if page.blocks[index].element.tag == "h1"),
        len(page.blocks),
    )
    in_title = [index for index in headings if page.blocks[index].text in page.title]
    return max(
        in_title, key=lambda index: len(page.blocks[index].text), default=first_h1
    )


def _non_link_length(block: Block) -> float:
    """Return the number of characters outside links."""
    return len(block.text) * (1 - block.link_density)
