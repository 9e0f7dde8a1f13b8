"""Parse HTML into lines (text blocks with their tag counts) using a streaming parser.

No DOM tree is built. The parser keeps only a stack of open elements, and tolerates missing and
unmatched end tags as a browser would.
"""

import itertools
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that have no end tag, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Layout containers, and the elements that form text blocks inside them.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Elements that are implicitly closed by a sibling's start tag.
_AUTO_CLOSED_SIBLINGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Boilerplate tags that often wrap a whole page or are left unclosed, so a nested article still counts as content.
_WRAPPER_TAGS = frozenset("form header menu nav".split())
# False positives: "has-sidebar" describes the surrounding layout, and a "post-header" is part of the post.
_MISLEADING_NAME_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]|(?:article|entry|post)[-_]+header"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Input that makes HTMLParser raise: marked sections, and character references with thousands of digits.
_MARKED_SECTION_PATTERN = re.compile(r"<!\[")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Container(NamedTuple):
    """A layout container's ID, parent ID and CSS class, if any. The body has ID 0."""

    number: int = 0
    parent: int = 0
    kind: str = ""


class Line(NamedTuple):
    """A text block, with the tag count since the previous block and its location in the page.

    ``article`` is the ID of the enclosing article or main element, and ``furniture`` is the ID of the
    innermost enclosing boilerplate element. Each is 0 if there is no such element.
    """

    text: str
    tags: int
    link_chars: int
    tag: str
    box: Container
    article: int
    furniture: int


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    block: str = ""
    box: Container = Container()
    article: int = 0
    furniture: int = 0
    unseen: bool = False
    link: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return a page's lines in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\ufffd", _MARKED_SECTION_PATTERN.sub("<! [", html)
        )
    )
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces = []
        self._tags = 0
        self._link_chars = 0
        self._after_break = False
        self._numbers = itertools.count(1)
        self._wrappers = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
            if self._open[-1].block == "p":
                self._close("p")
            if self._open[-1].block in _AUTO_CLOSED_SIBLINGS.get(tag, ()):
                self._close(self._open[-1].block)
        elif tag == "br":
            # A single <br> is whitespace. Many pages use two in a row to start a paragraph.
            if self._after_break:
                self.end_line()
            self._pieces.append(" ")
            self._after_break = True
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
            self._tags += 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._open[-1].link else 0

    def end_line(self) -> None:
        """Flush the current block, emitting a line if it contains any text."""
        if text := " ".join("".join(self._pieces).split()):
            elem = self._open[-1]
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    elem.block,
                    elem.box,
                    elem.article,
                    elem.furniture,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, block_tag, container, article_id, boilerplate_id, hidden, in_link = (
            self._open[-1]
        )
        hidden = hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                block_tag,
                container,
                article_id,
                boilerplate_id,
                hidden,
                in_link or tag == "a" and "href" in attributes,
            )

        element_id = next(self._numbers)
        label = _get_boilerplate_label(tag, attributes)
        if tag in _CONTAINER_TAGS and tag not in ("html", "body"):
            container = Container(
                element_id,
                container.number,
                tag if tag == "section" else attributes.get("class") or "",
            )
        if tag == "main" or attributes.get("role") == "main":
            article_id, boilerplate_id = element_id, 0
        elif tag == "article":
            # A nested article is a user comment on the outer article.
            is_comment = self._open_tags[tag] or label == "comment"
            article_id = element_id
            boilerplate_id = (
                element_id
                if is_comment
                else 0 if boilerplate_id in self._wrappers else boilerplate_id
            )
        elif label and not (label == "header" and self._open_tags["article"]):
            if label in _WRAPPER_TAGS and (
                not boilerplate_id or boilerplate_id in self._wrappers
            ):
                self._wrappers.add(element_id)
            boilerplate_id = element_id
        return _Element(
            tag, tag, container, article_id, boilerplate_id, hidden, in_link
        )


def _get_boilerplate_label(tag: str, attributes: dict[str, str | None]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body"):
        return ""
    # Ignore a heading's id, which is usually generated from its text.
    keys = ("class", "role") if tag[0] == "h" else ("class", "role", "id")
    names = (
        name
        for key in keys
        for name in (attributes.get(key) or "").split()
        if not _MISLEADING_NAME_PATTERN.search(name)
    )
    return min(
        _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(" ".join(names)))
        ),
        default="",
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
