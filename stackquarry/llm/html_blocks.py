"""Parse an HTML page into visible text blocks, annotated with content and boilerplate signals from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Standard HTML elements: block-level ones, void ones (no end tag), and those that render no body text.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)
# Tags, ARIA roles and class/id tokens that indicate boilerplate or article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "hentry", "post", "story"}
# Class/id prefixes that describe an element's topic or features rather than its role, and generic layout tokens.
_TOPIC_PREFIXES = {
    "author",
    "category",
    "format",
    "has",
    "no",
    "tag",
    "topic",
    "with",
    "without",
}
_LAYOUT_WORDS = set(
    "area articles bar block bottom box container content inline left links list main page panel posts reader right "
    "section site stories top user wrap wrapper".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is its nearest block-level ancestor, and ``n_plain`` is its non-link text length.

    The ``has_furniture_*`` flags mark boilerplate signals on the element or an ancestor: a boilerplate tag, a
    boilerplate name (such as a class or id), or an anchor id that only hints at boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    classes: str = ""
    is_hidden: bool = False
    has_furniture_tag: bool = False
    has_furniture_name: bool = False
    has_furniture_hint: bool = False
    is_main: bool = False
    is_article: bool = False
    is_article_part: bool = False
    has_landmark: bool = False
    n_plain: int = 0

    @property
    def is_furniture(self) -> bool:
        return self.has_furniture_tag or self.has_furniture_name


@dataclass(slots=True)
class TextBlock:
    """A run of whitespace-normalised text, with its link density and enclosing block element."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's text blocks and elements in document order. Missing end tags are inferred as in browsers."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections and overlong numeric character references, which browsers tolerate.
    html = re.sub(
        r"&#\d{1000,};?", "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!-[")
    )
    # Append a comment to terminate any truncated tag or comment; otherwise the parser repeatedly rescans for its end.
    parser.feed(html + "<!-- -->")
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.n_plain += element.n_plain
        element.parent.has_landmark |= element.has_landmark
    # An element with a landmark and most of the text is a page wrapper, even if it is a form or named "has-sidebar".
    for element in parser.elements[1:]:
        is_wrapper = (
            element.has_landmark and 2 * element.n_plain > parser.elements[0].n_plain
        )
        element.has_furniture_tag = (
            element.parent.has_furniture_tag
            or element.has_furniture_tag
            and not is_wrapper
        )
        element.has_furniture_name = (
            element.parent.has_furniture_name
            or element.has_furniture_name
            and not is_wrapper
        )
        element.has_furniture_hint |= element.parent.has_furniture_hint
    return parser.blocks, parser.elements


def _classify_element(
    element: Element, attributes: dict[str, str], is_in_content: bool
) -> None:
    """Set an element's content and boilerplate flags from its tag and its class, id, role and itemprop tokens."""
    element.is_main = "main" in (element.tag, attributes.get("role"))
    element.is_article, is_header = element.tag == "article", element.tag == "header"
    for attribute in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for name in attributes[attribute].split():
            words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
            if not words or words[0] in _TOPIC_PREFIXES:
                continue
            is_header |= "header" in words
            element.is_article |= words[-1] in _ARTICLE_WORDS and element.tag in (
                "div",
                "section",
                "main",
            )
            element.is_article_part |= not _ARTICLE_WORDS.isdisjoint(words)
            if not _BOILERPLATE_WORDS.isdisjoint(words):
                # A heading or section id is usually a slug of its title, which may contain any word.
                is_anchor = attribute == "id" and (
                    element.tag in HEADING_TAGS or element.tag == "section"
                )
                is_title_slug = is_anchor and bool(
                    set(words) - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _ARTICLE_WORDS
                )
                element.has_furniture_hint |= is_title_slug
                element.has_furniture_name |= not is_title_slug
    # An article's header holds its title; any other header is site boilerplate.
    is_site_header = is_header and not element.is_article_part and not is_in_content
    element.has_furniture_tag = element.tag in _BOILERPLATE_TAGS or is_site_header


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks, self.elements = [], [Element("html")]
        self._open = list(self.elements)
        self._n_open = Counter()
        self._has_article = False
        self._pieces, self._n_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _HIDDEN_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._box().tag, ()):
                self._close(self._box().tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        effective_tag = tag if tag != "a" or "href" in attributes else "span"
        element = Element(
            effective_tag, parent, self._box(), attributes.get("class", "")
        )
        _classify_element(
            element,
            attributes,
            parent.is_article or self._n_open["article"] + self._n_open["main"] > 0,
        )
        element.is_hidden = (
            parent.is_hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        element.has_landmark = (
            tag in ("h1", "main") or tag == "article" and not self._has_article
        )
        self._has_article |= tag == "article"
        self.elements.append(element)
        self._open.append(element)
        self._n_open[element.tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_hidden:
            self.end_block()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._n_open["a"] else 0

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, min(self._n_linked / len(text), 1), self._box())
            )
            self._box().n_plain += max(len(text) - self._n_linked, 0)
        self._pieces, self._n_linked = [], 0

    def _box(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.box

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].is_hidden:
                self.end_block()
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.tag == tag:
                return
