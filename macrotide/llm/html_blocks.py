"""Split an HTML page into text blocks and locate the element that contains the main article."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is not extracted as visible text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)

# Elements that delimit a text block.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Class/id/role keywords that indicate the main article.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# Headings that introduce a comments, related articles or advertising section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|responses|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|related (?:articles|posts|stories)|advertisement)[\W\d]*",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum fraction of the page's body text an element must contain to be an article candidate.
_MIN_ARTICLE_RATIO = 0.3


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks in the range ``[first, end)``."""

    tag: str
    names: str
    unseen: bool
    first: int
    end: int = 0

    @property
    def words(self) -> set[str]:
        """Lowercase tokens from the class, id, role and itemprop attributes."""
        return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(self.names)}


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with the tag of its parent element."""

    text: str
    link_chars: int
    tag: str
    is_furniture: bool = False

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def running_text(self) -> int:
        """Number of body text characters, excluding links, headings and boilerplate."""
        return (
            0
            if self.is_heading or self.is_furniture
            else len(self.text) - self.link_chars
        )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("body", "", unseen=False, first=0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_innermost()
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        hidden = self._open[-1].unseen or tag in _INVISIBLE_TAGS
        if not hidden:
            self._end_block()
        hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        self._open.append(Element(tag, names.strip(), hidden, len(self.blocks)))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        if not self._open[-1].unseen:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        # An unclosed link ends with its enclosing paragraph, list item, cell or boilerplate tag.
        self._in_link &= (
            element.tag not in _IMPLICITLY_CLOSED_BY
            and element.tag not in _BOILERPLATE_TAGS
        )
        element.end = len(self.blocks)
        if element.end > element.first:
            self.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(text, self._link_chars, self._open[-1].tag))
        self._parts, self._link_chars, self._after_break = [], 0, False


class Page:
    """An HTML page parsed into text blocks in document order. Tolerates malformed markup."""

    def __init__(self, html: str) -> None:
        parser = _BlockParser()
        # HTML treats marked sections as comments, but some Python versions reject unknown ones.
        parser.feed(html.replace("<![", "<! ["))
        parser.close()
        self.blocks = parser.blocks
        self._elements = parser.elements
        self._measure()
        self._mark_furniture()
        self._measure()

    def article(self) -> range | None:
        """Return the block range of the main article, if the markup or title identifies one."""
        min_chars = max(1, _MIN_ARTICLE_RATIO * self._text_before[-1])
        by_tag = [
            element for element in self._elements if element.tag in ("article", "main")
        ]
        by_size = [
            element for element in self._elements if self._text_in(element) >= min_chars
        ]
        by_keyword = [
            element for element in by_size if element.words & _ARTICLE_KEYWORDS
        ]
        # Elements are stored in closing order, so the first match of each kind is the innermost.
        candidates = (
            [
                element
                for element in by_tag
                if self._has_title(element) and self._text_in(element)
            ],
            [
                element
                for element in by_tag
                if 2 * self._text_in(element) > self._text_before[-1]
            ],
            [element for element in by_size if self._has_title(element)],
            sorted(by_keyword, key=self._text_in, reverse=True),
        )
        return next(
            (self._with_sequels(matches[0]) for matches in candidates if matches), None
        )

    def _with_sequels(self, head: Element) -> range:
        """Extend the article over directly following sections or divs with the same ``names``."""
        end = head.end
        if head.tag == "section" or (head.tag == "div" and head.names):
            for element in self._elements:
                if (element.first, element.tag, element.names) == (
                    end,
                    head.tag,
                    head.names,
                ):
                    end = element.end
        return range(head.first, end)

    def _measure(self) -> None:
        self._text_before, self._titles_before = [0], [0]
        for block in self.blocks:
            is_title = block.tag == "h1" and not block.is_furniture
            self._text_before.append(self._text_before[-1] + block.running_text)
            self._titles_before.append(self._titles_before[-1] + is_title)

    def _text_in(self, element: Element) -> int:
        return self._text_before[element.end] - self._text_before[element.first]

    def _has_title(self, element: Element) -> bool:
        return self._titles_before[element.end] > self._titles_before[element.first]

    def _mark_furniture(self) -> None:
        boilerplate_start = article_start = len(self.blocks)
        for element in reversed(self._elements):
            if element.first >= boilerplate_start:
                continue
            signals = (element.words & _BOILERPLATE_KEYWORDS) | (
                {element.tag} & _BOILERPLATE_TAGS
            )
            first_block = self.blocks[element.first]
            if first_block.tag in _HEADING_TAGS - {
                "h1"
            } and _BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text):
                signals.add(first_block.text)
            # A form or a "with-sidebar" layout may wrap the entire article.
            is_wrapper = (
                self._has_title(element)
                and 2 * self._text_in(element) > self._text_before[-1]
            )
            if signals and not is_wrapper:
                is_article_header = (
                    signals == {"header"} and element.first >= article_start
                )
                for block in self.blocks[element.first : element.end]:
                    block.is_furniture = not (is_article_header and block.is_heading)
                boilerplate_start = element.first
            elif element.tag in ("article", "main"):
                article_start = min(article_start, element.first)
