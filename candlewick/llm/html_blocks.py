"""Segment an HTML page into a flat list of text blocks and compute shallow features for each.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010): the word count and
link density of a block and its two neighbours. Additional features describe the block's position in the DOM.
"""

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: void (no content), inline, skipped (no readable text), prose and headings.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Tags and class, id or role tokens that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads alert aside banner complementary consent contentinfo copyright dialog disclaimer discussion feedback foot "
    "gdpr header legal login masthead modal nav notice pager pagination popup promo recommended related replies reply "
    "respond responses search share sharing side signup social subscribe toolbar topbar widget".split()
)
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|navig|newslet|sidebar|sponsor"
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<(?:[a-zA-Z/!?]|$)")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_WRAPPER_SHARE = 0.6
_STORY_SHARE, _STORY_WORDS = 0.3, 80


class BlockFeatures(NamedTuple):
    """Classifier features for a text block.

    The `*_share` fields are integer percentages of the page's non-link, non-boilerplate words. In field names,
    "furniture" means boilerplate and "story" means the main content region.
    """

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    heading_level: float
    is_prose: float
    in_furniture: float
    in_article: float
    page_has_article: float
    in_story: float
    boxes_in_story: float
    container_share: float
    link_density_beside: float
    style_share: float


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_hidden: bool = False
    is_named: bool = False
    has_children: bool = False
    style: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    words: int = 0
    link_words: int = 0
    plain_words: int = 0
    furniture: "_Element | None" = None
    in_article: bool = False
    boxes_in_story: int = -1


def _annotate_element(element: _Element, attributes: dict[str, str]) -> _Element:
    """Set an element's flags from its tag and attributes. `style` is a hash of its tag and class path from the root."""
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = (
        []
        if element.tag in ("html", "body")
        else _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", attribute_text))
    )
    names = {element.tag, *map(str.lower, tokens)}
    element.is_furniture = element.tag in _BOILERPLATE_TAGS or not names.isdisjoint(
        _BOILERPLATE_NAMES
    )
    element.is_furniture |= any(map(_BOILERPLATE_STEM.search, names))
    element.is_header, element.is_named = "header" in names, bool(
        attributes.get("class")
    )
    element.style = zlib.crc32(
        f"/{element.tag}.{attributes.get('class', '')}".encode(), element.parent.style
    )
    element.parent.has_children = True
    element.is_article = not element.is_furniture and not names.isdisjoint(
        _ARTICLE_NAMES
    )
    element.holds_main, element.holds_headline = (
        element.tag == "main",
        element.tag == "h1",
    )
    return element


class _Block(NamedTuple):
    text: str
    words: int
    link_words: int
    element: _Element


class _Segmenter(HTMLParser):
    """HTML parser that collects text blocks and their enclosing elements in pre-order. Tolerates malformed markup."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces, self._linked = [], []
        self._in_link = self._after_break = False

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_words = min(len(" ".join(self._linked).split()), len(words))
            self.blocks.append(
                _Block(" ".join(words), len(words), link_words, self._current)
            )
        self._pieces, self._linked = [], []

    def _close(self) -> str:
        element = self._current
        if not element.is_hidden:
            self.end_block()
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        elif tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            while self._current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._current.tag, ()
            ):
                self._close()
            if not self._current.is_hidden:
                self.end_block()
            self._push(
                _annotate_element(
                    _Element(tag, self._current, is_hidden or self._current.is_hidden),
                    attributes,
                )
            )
        elif is_hidden or self._current.is_hidden:
            self._push(_Element(tag, self._current, is_hidden=True))
        elif tag == "a":
            self._in_link = "href" in attributes

    def _push(self, element: _Element) -> None:
        self.elements.append(element)
        self._open[element.tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "nav", "td")
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._linked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class can raise on this input."""
        return self.parse_bogus_comment(start, report)

    def read(self, html: str) -> None:
        """Parse a full page, discarding any truncated tag or comment at the end of the input."""
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        while self._current.parent:
            self._close()
        self.end_block()


def _annotate_regions(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate word counts up the tree, then propagate boilerplate and article flags to descendants."""
    for block in blocks:
        block.element.words += block.words
        block.element.link_words += block.link_words
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.link_words += element.link_words
        element.parent.holds_main |= (
            element.holds_main or element.tag == "article" and element.holds_headline
        )
        element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        # An element that wraps the article is not boilerplate, even with a name such as "content-sidebar".
        is_wrapper = (
            element.holds_headline
            and element.words > _WRAPPER_SHARE * elements[0].words
        )
        is_boilerplate = element.is_furniture and not (
            element.holds_main or is_wrapper and not element.is_header
        )
        element.in_article = element.parent.in_article or element.is_article
        element.furniture = element.parent.furniture or (
            element if is_boilerplate else None
        )
        if (
            element.tag == "h1"
            and element.furniture
            and element.furniture.is_header
            and element.furniture.in_article
        ):
            element.furniture = None


def _find_content_root(elements: list[_Element], headlines: list[_Element]) -> _Element:
    """Find the smallest element containing a headline and enough body text.

    Without headlines, use the smallest container with over half of the page's non-link, non-boilerplate words.
    If the selected element is inside an article, return that article instead.
    """
    page_words = elements[0].plain_words

    def find_container(headline: _Element) -> _Element:
        element = headline
        min_words = min(
            max(_STORY_SHARE * (page_words - headline.plain_words), 1), _STORY_WORDS
        )
        while element.parent and element.plain_words - headline.plain_words < (
            1 if element.tag == "article" else min_words
        ):
            element = element.parent
        return element

    fallbacks = [
        element
        for element in reversed(elements)
        if element.has_children and 2 * element.plain_words > page_words
    ]
    content_root = article = min(
        [*map(find_container, headlines)] or fallbacks or elements[:1],
        key=lambda element: element.plain_words,
    )
    while article.in_article and not article.is_article:
        article = article.parent
    return article if article.is_article else content_root


def _annotate_main_content(elements: list[_Element], blocks: list[_Block]) -> None:
    """Set `boxes_in_story` on each main content element to its nesting depth in minor divs.

    A div is minor if the elements sharing its `style` total less than a third of the content root's `plain_words`.
    """
    plain_blocks = [
        block
        for block in blocks
        if not block.element.furniture and block.words > block.link_words
    ]
    for block in plain_blocks:
        block.element.plain_words += block.words - block.link_words
    words_by_style = Counter()
    for element in reversed(elements[1:]):
        element.parent.plain_words += element.plain_words
        words_by_style[element.style] += element.plain_words

    content_root = _find_content_root(
        elements, [block.element for block in plain_blocks if block.element.tag == "h1"]
    )
    content_root.boxes_in_story = 0
    for element in elements[1:]:
        if element.parent.boxes_in_story >= 0:
            is_minor_div = (
                element.tag == "div"
                and 3 * words_by_style[element.style] < content_root.plain_words
            )
            element.boxes_in_story = element.parent.boxes_in_story + is_minor_div
        elif (
            element.style == content_root.style
            and element.is_named
            and element.tag != "article"
        ):
            element.boxes_in_story = 0


def text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return (text, features) for each block in page order, with character references decoded and whitespace collapsed.

    A block ends at a block-level tag or two consecutive `<br>` tags. Scripts, controls and hidden elements are skipped.
    """
    parser = _Segmenter()
    parser.read(html)
    _annotate_regions(parser.elements, parser.blocks)
    _annotate_main_content(parser.elements, parser.blocks)
    has_article = any(
        block.element.in_article and not block.element.furniture
        for block in parser.blocks
    )
    words_by_style = Counter()
    for block in parser.blocks:
        words_by_style[block.element.style] += (
            0 if block.element.furniture else block.words - block.link_words
        )
    block_stats = [
        (0, 0),
        *((block.words, block.link_words / block.words) for block in parser.blocks),
        (0, 0),
    ]

    def to_page_percent(n_words: int) -> int:
        return math.ceil(100 * n_words / max(parser.elements[0].plain_words, 1))

    def compute_features(block_idx: int, element: _Element) -> BlockFeatures:
        is_heading = element.tag in _HEADING_TAGS
        is_prose = element.tag in _PROSE_TAGS
        container = element.parent if is_heading or is_prose else element
        return BlockFeatures(
            *block_stats[block_idx + 1],
            *block_stats[block_idx],
            *block_stats[block_idx + 2],
            int(element.tag[1]) if is_heading else 0,
            is_prose,
            element.furniture is not None,
            element.in_article,
            has_article,
            element.boxes_in_story >= 0,
            max(element.boxes_in_story, 0),
            to_page_percent(container.plain_words),
            (container.link_words - parser.blocks[block_idx].link_words)
            / container.words,
            to_page_percent(words_by_style[element.style]),
        )

    return [
        (block.text, compute_features(block_idx, block.element))
        for block_idx, block in enumerate(parser.blocks)
    ]
