"""Extract lines of text from a web page using the standard library's streaming HTML parser.

Each line is one block of text. No DOM tree is built; a line only references its enclosing elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tags grouped by their role in text extraction: void elements, headings, page regions, block elements that
# end a line, elements whose content is skipped, and boilerplate containers.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGION_TAGS = frozenset("body main article section div td center form".split())
BLOCK_TAGS = (HEADING_TAGS | REGION_TAGS).union(
    "html header footer nav aside p pre blockquote address figure figcaption hgroup details summary dialog fieldset "
    "legend menu ul ol li dl dt dd table caption thead tbody tfoot tr th hr".split()
)
SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())

# Words in a class, id or role that indicate menus, headers, footers, sidebars, notices, ads and comments.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "header masthead banner topbar footer contentinfo copyright "
    "sidebar aside complementary widget related recommended trending share sharing social "
    "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
    "comment comments reply replies respond".split()
)

# Generic words for position, size or content type. Combining them with a boilerplate word still indicates boilerplate.
LAYOUT_WORDS = frozenset(
    "site page main global primary secondary top bottom left right side inner outer inline sticky mobile js "
    "wrap wrapper container box block bar area section panel slot unit layout column col row list item items "
    "link links button buttons icons tools form body content text meta thread post posts article articles entry "
    "stories user reader readers".split()
)

# Prose blocks. A single link is not enough to classify one of these as a menu.
PROSE_TAGS = frozenset("p pre blockquote figcaption".split())

# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Fraction of link text above which a line is classified as part of a menu.
LINK_DENSITY_THRESHOLD = 0.7

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``block``, ``region``, ``article`` and ``furniture`` (boilerplate) are the nearest such ancestors, including itself.
    ``wrapper`` marks boilerplate that turns out to contain the main content, such as a form around the whole page.
    ``doubted`` marks an element inside one whose name merely contains a boilerplate word, such as ``related-work``.
    """

    __slots__ = (
        "tag parent first end names unread doubted in_link in_code in_article block region article furniture wrapper"
    ).split()

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        first: int,
    ):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.names = attributes.get("class") or ""
        self.wrapper = False
        if parent is None:
            self.unread = self.doubted = self.in_link = self.in_code = (
                self.in_article
            ) = False
            self.block = self.region = self
            self.article = self.furniture = None
            return
        self.unread = parent.unread or tag in SKIPPED_TAGS
        self.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.doubted = parent.doubted and tag not in ("article", "main")
        self.in_code = parent.in_code or tag in ("pre", "code")
        self.in_article = parent.in_article or tag in ("article", "main")
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.region = self if tag in REGION_TAGS else parent.region
        self.article = self if tag == "article" else parent.article
        self.furniture = self if tag in BOILERPLATE_TAGS else parent.furniture
        if attributes and tag not in ("html", "body", "main"):
            self.unread |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            names = (
                []
                if tag in HEADING_TAGS or self.in_code
                else _get_boilerplate_names(attributes)
            )
            if any(words - BOILERPLATE_WORDS <= LAYOUT_WORDS for words in names):
                self.furniture = self
            self.doubted |= bool(names) and tag != "article"

    @property
    def kind(self) -> tuple:
        """Grouping key shared by similar siblings, such as the parts of one text or the items of one list."""
        return self.parent, self.tag, self.names

    @property
    def is_single_line(self) -> bool:
        return self.end - self.first == 1


@dataclass(frozen=True)
class Line:
    """A text block with its link statistics, tag count since the previous line, and whether it repeats the title."""

    text: str
    links: int
    link_chars: int
    tags: int
    element: Element
    echoes_title: bool

    @property
    def is_title(self) -> bool:
        return self.echoes_title or self.element.tag == "h1"

    @property
    def is_heading(self) -> bool:
        return self.echoes_title or self.element.tag in HEADING_TAGS

    @property
    def is_furniture(self) -> bool:
        """Whether the line is boilerplate. An article's header counts as boilerplate, except for its headings."""
        ancestor = self.element.furniture
        in_header = ancestor is not None and "header" in ancestor.tag + ancestor.names
        if in_header and self.element.tag in HEADING_TAGS and ancestor.in_article:
            ancestor = ancestor.parent.furniture
        return ancestor is not None and not ancestor.wrapper

    @property
    def is_menu(self) -> bool:
        is_linked_title = self.element.in_article and self.element.tag == "h1"
        is_linked_prose = self.links <= 1 and self.element.tag in PROSE_TAGS
        return self.link_chars > LINK_DENSITY_THRESHOLD * len(self.text) and not (
            is_linked_title or is_linked_prose
        )


def parse_lines(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and regions in document order. The first region is the whole page."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments. The trailing space terminates a
    # final character reference; any tag or comment still unterminated is dropped, as in a browser.
    parser.feed(sanitize_overlong_references(page).replace("<![", "<!") + " ")
    parser.finish()
    return parser.lines, parser.regions


def sanitize_overlong_references(page: str) -> str:
    """Replace overlong numeric character references, which are invalid and can exceed Python's integer digit limit."""
    return _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", page)


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading is only a boilerplate label, such as "3 comments" or "Related posts"."""
    words = _tokenize_name(heading)
    return bool(words & BOILERPLATE_WORDS) and words - BOILERPLATE_WORDS <= LAYOUT_WORDS


def _get_boilerplate_names(attributes: dict[str, str | None]) -> list[set[str]]:
    """Return the tokens of each class, id or role that contains a boilerplate word."""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return [
        words
        for words in map(_tokenize_name, _DESCRIPTIVE_NAME.sub("", names).split())
        if words & BOILERPLATE_WORDS
    ]


def _tokenize_name(name: str) -> set[str]:
    return {word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)} - {
        ""
    }


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions = [Element("body", {}, None, 0)]
        self._top = self.regions[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._after_break = False
        self._title = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._top.unread:
            pass
        elif tag in BLOCK_TAGS:
            self._end_line()
            self._leave("p")
            while self._top.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._leave(self._top.tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        self._tags += 1
        self._links += tag == "a"
        if tag not in VOID_TAGS:
            self._enter(Element(tag, dict(attrs), self._top, len(self.lines)))

    def handle_endtag(self, tag: str) -> None:
        self._leave(tag)
        self._tags += tag not in VOID_TAGS

    def handle_data(self, data: str) -> None:
        current = self._top
        if current.tag == "title" and not self._title:
            self._title = " ".join(data.split())
        if current.unread or current.furniture is not current.block.furniture:
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if current.in_link:
            self._link_chars += len(" ".join(data.split()))

    def finish(self) -> None:
        while self._top.parent:
            self._leave(self._top.tag)
        self._end_line()
        self._top.end = len(self.lines)

        offsets = list(accumulate((len(line.text) for line in self.lines), initial=0))
        for line in self.lines:
            if line.element.tag == "h1":
                self._unwrap(
                    line.element.furniture,
                    lambda el: 2 * (offsets[el.end] - offsets[el.first]) > offsets[-1],
                )

    def _enter(self, element: Element) -> None:
        self._top = element
        self._open[element.tag] += 1
        if element.tag in REGION_TAGS:
            self.regions.append(element)
        if element.tag == "main" or (element.tag == "h1" and element.article):
            self._unwrap((element.article or element).furniture, lambda _: True)

    @staticmethod
    def _unwrap(
        ancestor: Element | None, has_main_content: Callable[[Element], bool]
    ) -> None:
        while (
            ancestor
            and not ancestor.wrapper
            and ancestor.tag in REGION_TAGS
            and has_main_content(ancestor)
        ):
            ancestor.wrapper, ancestor = True, ancestor.parent.furniture

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            closed = self._top
            if closed.block is closed and not closed.parent.unread:
                self._end_line()
            closed.end, self._top = len(self.lines), closed.parent
            self._open[closed.tag] -= 1

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            matches_title = 2 * len(text) > len(self._title) and text in self._title
            self.lines.append(
                Line(
                    text,
                    self._links,
                    self._link_chars,
                    self._tags,
                    self._top.block,
                    matches_title,
                )
            )
            self._tags = 0
        self._parts.clear()
        self._links = self._link_chars = 0
