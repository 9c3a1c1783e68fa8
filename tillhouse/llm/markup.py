"""Fault-tolerant HTML parsing into a sequence of text blocks and their surrounding tags.

*Boilerplate* is anything the markup identifies as non-article content, such as menus, adverts and
comments. Its text is dropped but its tags are kept. Inside an article only its outermost tags are
kept, so that a large widget does not split the surrounding text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block tags start a new text block, void tags have no content, and raw tags hold unparsed text.
BLOCK_TAGS = _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TAGS = _name_set("iframe noembed noframes noscript script style textarea title")
PROSE_TAGS = _name_set("blockquote h1 h2 h3 h4 h5 h6 p pre")

# Tags, and keywords in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer label menu nav object select svg template video"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination paywall popup promo recommended related replies "
    "reply respond responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar trending widget"
)
# Keywords indicating that a class such as "has-sidebar" only describes the layout or topic.
MODIFIER_WORDS = _name_set("category has no tag with without")
# Keywords that identify the article container. ARTICLE_WORDS is the stronger signal.
ARTICLE_WORDS = _name_set("article articlebody entry post story")
MAIN_WORDS = _name_set("content main")

# A page with no title and fewer characters than this is assumed to have no article.
MIN_ARTICLE_LENGTH = 200

# Start tag -> (open elements it implicitly closes, list or table containers that limit its scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th", "tr"), ("table",)),
}
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTER = re.compile(r"\w")
# Truncate to eight digits: that already exceeds Unicode, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Element categories. _FURNITURE is boilerplate. _FRAME is a header or form: also boilerplate, but
# it may contain the article or its title.
_CONTENT, _FRAME, _FURNITURE = range(3)


class Block(NamedTuple):
    """A text block, with the tags since the previous block (``gap``) and inside it (``inline``)."""

    text: str
    gap: list[str]
    inline: list[str]


class Page(NamedTuple):
    """All non-boilerplate blocks. ``marked`` is the index range marked up as the article."""

    blocks: list[Block]
    marked: range


def parse_page(html: str) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    A form, or a class such as ``content-sidebar-wrap``, may wrap the whole article. If no article
    is found, the page is reparsed with such ancestors of a title treated as layout wrappers.
    """
    parser = _PageParser(layout=set())
    page = _read(html, parser)
    if (
        parser.has_title
        or _text_length(page) >= MIN_ARTICLE_LENGTH
        or not parser.around_titles
    ):
        return page
    reparsed = _read(html, _PageParser(layout=parser.around_titles))
    return (
        reparsed
        if _text_length(reparsed) - _text_length(page) >= MIN_ARTICLE_LENGTH
        else page
    )


def _text_length(page: Page) -> int:
    return sum(len(block.text) for block in page.blocks)


def _read(html: str, parser: _PageParser) -> Page:
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position, (closing_slash, name, attributes) = match.end(), match.groups("")
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name in RAW_TAGS and not (
            _is_self_closing(attributes) or parser.depth_of("svg")
        ):
            position = _RAW_END_PATTERNS[name].search(html, position).start()
        elif name:
            parser.open(name, attributes)
    parser.add_text(html[position:])
    return parser.finish()


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


@dataclass(slots=True)
class _Element:
    name: str
    block_depth: int  # Stack index of the nearest block element, which may be this one.
    standing: int = _CONTENT
    mark: int = 0
    within_mark: bool = False
    first_block: int = 0
    number: int = 0
    ended: bool = False  # The end tag was misnested inside a block that is still open.


class _PageParser:
    """Builds a :class:`Page` from tag and text events.

    Elements are numbered in opening order. Those in ``layout`` are treated as layout wrappers and
    are not classified as boilerplate based on their class.
    """

    def __init__(self, layout: set[int]) -> None:
        self.around_titles: set[int] = set()
        self._layout, self._opened = layout, 0
        self._stack = [_Element("", 0)]
        self._depths_of = defaultdict(list)
        self._blocks: list[Block] = []
        self._marks: list[tuple[int, range]] = []
        self._chars_before, self._titles_before = [0], [0]
        self._parts: list[str] = []
        self._tags: list[str] = []
        self._text_from = self._text_to = 0
        self._unlinked = self._after_break = False

    @property
    def has_title(self) -> bool:
        return self._titles_before[-1] > 0

    def depth_of(self, name: str) -> int:
        """Return the stack index of the innermost open ``name`` element, or 0 if there is none."""
        return depths[-1] if (depths := self._depths_of[name]) else 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].standing != _CONTENT:
            return
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        if text and not text.isspace():
            if not self._parts:
                self._text_from = len(self._tags)
            self._text_to, self._after_break = len(self._tags), False
            self._unlinked |= not self._depths_of["a"] and bool(_LETTER.search(text))
        elif not self._parts:
            return
        self._parts.append(text)

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS or (name == "br" and self._after_break):
            self._end_block()
            self._end_unclosed(name)
        elif name == "br":
            self.add_text(" ")
            self._after_break = True
        self._add_tag(name)
        if name in VOID_TAGS or (_is_self_closing(attributes) and name != "a"):
            return

        parent, depth = self._stack[-1], len(self._stack)
        self._opened += 1
        category, confidence = _classify_element(
            name, attributes, self._opened in self._layout
        )
        resumes_content = confidence > 1 or (name == "h1" and parent.within_mark)
        if not (name == "main" or (parent.standing == _FRAME and resumes_content)):
            category = max(category, parent.standing)
        block_depth = depth if name in BLOCK_TAGS else parent.block_depth
        in_article = parent.within_mark or confidence > 1
        if name == "h1":
            ancestors = (element.number for element in reversed(self._stack))
            self.around_titles |= set(
                takewhile(lambda n: n not in self.around_titles, ancestors)
            )
        position = len(self._blocks), self._opened
        self._stack.append(
            _Element(name, block_depth, category, confidence, in_article, *position)
        )
        self._depths_of[name].append(depth)

    def close(self, name: str) -> None:
        is_block = name in BLOCK_TAGS
        depths = self._depths_of[name]
        if is_block:
            self._end_block()
        if depths and (is_block or depths[-1] > self._stack[-1].block_depth):
            self._pop_to(depths[-1])
        elif depths:
            self._stack[depths[-1]].ended = True
        self._add_tag(f"/{name}")

    def finish(self) -> Page:
        self._end_block()
        self._pop_to(1)
        candidates = []
        for confidence, span in self._marks:
            has_title = self._titles_before[span.stop] > self._titles_before[span.start]
            n_chars = self._chars_before[span.stop] - self._chars_before[span.start]
            # Teasers are often tagged as articles too, but they are short and lack the title.
            if has_title or 4 * n_chars >= self._chars_before[-1]:
                candidates.append(((confidence, has_title, n_chars), span))
        best = max(candidates, key=lambda c: c[0], default=(None, range(0)))[1]
        # The article may continue in containers before or after the best candidate.
        spans = [
            best,
            *(s for _, s in candidates if s.stop <= best.start or s.start >= best.stop),
        ]
        return Page(
            self._blocks, range(min(s.start for s in spans), max(s.stop for s in spans))
        )

    def _add_tag(self, tag: str) -> None:
        parent = self._stack[-1]
        if not (parent.standing == _FURNITURE and parent.within_mark):
            self._tags.append(tag)

    def _block_element(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _end_unclosed(self, name: str) -> None:
        """Close any paragraph, list item or cell that the start tag ``name`` implicitly ends."""
        while name in BLOCK_TAGS and self._block_element().name == "p":
            self._pop_to(self._stack[-1].block_depth)
        siblings, containers = _IMPLIED_END_TAGS.get(name, ((), ()))
        for sibling in siblings:
            if self.depth_of(sibling) > max(map(self.depth_of, containers)):
                self._pop_to(self.depth_of(sibling))

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].ended:
            element = self._stack.pop()
            self._depths_of[element.name].pop()
            span = range(element.first_block, len(self._blocks))
            n_titles = self._titles_before[-1] - self._titles_before[span.start]
            if element.mark and len(span) > n_titles:
                self._marks.append((element.mark, span))

    def _end_block(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        name = self._block_element().name
        is_menu_entry = (
            not self._unlinked and name not in PROSE_TAGS and _LETTER.search(text)
        )
        if not is_menu_entry:
            gap = self._tags[: self._text_from]
            inline = self._tags[self._text_from : self._text_to]
            self._blocks.append(Block(text, gap, inline))
            self._chars_before.append(self._chars_before[-1] + len(text))
            self._titles_before.append(self._titles_before[-1] + (name == "h1"))
            self._tags = self._tags[self._text_to :]
        self._parts, self._unlinked = [], False


def _classify_element(name: str, attributes: str, is_layout: bool) -> tuple[int, int]:
    """Return an element's category and the confidence (0 to 3) that it contains the article."""
    words: set[str] = set()
    if name not in ("html", "body", "main") and _RELEVANT_ATTRIBUTES.search(attributes):
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
        if is_hidden or _INVISIBLE.search(values.get("style", "").lower()):
            return _FURNITURE, 0
        for key in ("class", "id", "role", "itemprop"):
            # Skip the id of a heading or paragraph, which is usually derived from its text.
            for token in (
                ()
                if key == "id" and name in PROSE_TAGS
                else values.get(key, "").split()
            ):
                parts = [part.lower() for part in _NAME_PARTS.findall(token)]
                words.update(parts if MODIFIER_WORDS.isdisjoint(parts) else ())
    if name in BOILERPLATE_TAGS or (words & BOILERPLATE_WORDS and not is_layout):
        return _FURNITURE, 0
    if name in PROSE_TAGS or name not in BLOCK_TAGS:
        return _CONTENT, 0
    if name == "header" or ((name == "form" or "header" in words) and not is_layout):
        return _FRAME, 0
    signals = (
        name == "main" or words & MAIN_WORDS,
        words & ARTICLE_WORDS,
        name == "article",
    )
    return _CONTENT, max(
        (level for level, present in enumerate(signals, 1) if present), default=0
    )
