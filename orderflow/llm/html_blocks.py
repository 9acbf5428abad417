"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from orderflow.llm.html_cues import AD_KEYWORDS, markup_cues

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Inline elements that are dropped if their markup contains an ad keyword.
_AD_CONTAINER_TAGS = frozenset("a ins small span".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Input that makes HTMLParser raise: numeric character references with thousands of digits, and
# marked sections, which browsers treat as comments.
_UNPARSABLE = re.compile(r"(?<=&#)0{8,}(?=[0-9])|(?<=&#[1-9][0-9]{7})[0-9]+|(?<=<!)\[")


@dataclass(slots=True)
class Element:
    """A block-level element with its parent index, tag, class, id, role and `markup_cues`.

    The other fields summarize its subtree and ancestors. `prose` is its text length excluding
    headings and links; `has_main` means it is or contains a `main`, or an `article` with a title.
    """

    parent: int
    tag: str
    classes: str = ""
    name: str = ""
    role: str = ""
    cues: frozenset[str] = frozenset()
    first_block: int = 0
    n_blocks: int = 0
    prose: int = 0
    child_tags: set[str] = field(default_factory=set)
    has_title: bool = False
    has_main: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """A run of text directly inside an element. `unlinked` is the same text without link text."""

    element: int
    text: str
    unlinked: str


@dataclass
class Page:
    """A parsed page: elements in document order, root first, and text blocks in reading order."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing block whitespace."""
    parser = _PageParser()
    parser.feed(_UNPARSABLE.sub("", html) if "&#" in html or "<![" in html else html)
    # Feed a space to flush trailing text. Unterminated tags and comments are dropped, as in
    # browsers; calling close() would reparse them from each "<", in quadratic time.
    parser.feed(" ")
    parser.end_block()
    _aggregate_element_stats(parser.page)
    return parser.page


def _aggregate_element_stats(page: Page) -> None:
    elements = page.elements
    for block in page.blocks:
        element = elements[block.element]
        element.n_blocks += 1
        element.prose += 0 if element.tag in HEADINGS else len(block.unlinked)
    for element in elements[1:]:
        element.has_title = element.tag == "h1"
        element.has_main = "main" in (element.tag, element.role)
        is_article = element.has_main or element.tag == "article"
        element.in_article = is_article or elements[element.parent].in_article
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        element.has_main |= element.tag == "article" and element.has_title
        parent.child_tags.add(element.tag)
        parent.n_blocks += element.n_blocks
        parent.prose += element.prose
        parent.has_title |= element.has_title
        parent.has_main |= element.has_main


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        # Stack of open tags: (tag name, index of the element that owns the text, is hidden).
        self._open = [("", 0, False)]
        self._n_open = Counter()
        self._text: list[str] = []
        self._unlinked: list[str] = []
        self._after_break = False
        # Links cannot nest, so closing one also ends any earlier unclosed link.
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            # A single <br> is whitespace; two in a row are a paragraph break.
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        _, element_idx, is_hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        cues = markup_cues(tag, attributes)
        is_block = tag in _BLOCK_TAGS or "-" in tag and bool(cues)
        is_inline_ad = tag in _AD_CONTAINER_TAGS and not AD_KEYWORDS.isdisjoint(cues)
        is_hidden = (
            is_hidden
            or is_inline_ad
            or tag in _SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if is_block and not is_hidden:
            self.end_block()
            attr_values = (attributes.get(name, "") for name in ("class", "id", "role"))
            self.page.elements.append(
                Element(element_idx, tag, *attr_values, cues, len(self.page.blocks))
            )
            element_idx = len(self.page.elements) - 1
        elif tag == "a":
            in_heading = self.page.elements[element_idx].tag in HEADINGS
            self._in_link = "href" in attributes and not (
                in_heading and attributes["href"][:1] == "#"
            )
        self._open.append((tag, element_idx, is_hidden))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if not self._n_open.get(tag):
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            self._in_link = self._in_link and closed_tag != "a"

    def handle_data(self, data):
        _, _, is_hidden = self._open[-1]
        if not is_hidden:
            self._after_break = self._after_break and data.isspace()
            self._text.append(data)
            if not self._in_link:
                self._unlinked.append(data)

    def end_block(self):
        if not self._text:
            return
        if text := _collapse_whitespace(self._text):
            unlinked = (
                text
                if len(self._text) == len(self._unlinked)
                else _collapse_whitespace(self._unlinked)
            )
            self.page.blocks.append(Block(self._open[-1][1], text, unlinked))
        self._text, self._unlinked = [], []

    def _end_implied(self, tag):
        """Close open elements whose end tags are implied by the start of `tag`."""
        if not self._open[-1][2] or self._open[-1][0] == "p":
            self.handle_endtag("p")
        for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if implied_tag in (
                self._open[-1][0],
                self.page.elements[self._open[-1][1]].tag,
            ):
                self.handle_endtag(implied_tag)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())
