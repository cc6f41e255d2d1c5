"""Parse an HTML page into a flat list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their effect on text extraction: raw text (content is not markup), hidden, void (no content),
# and inline (continues the current block). Every other tag is a block boundary.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_HIDDEN_TAGS = frozenset(
    "template select svg button object canvas audio video datalist rt".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark nobr picture q rt "
    "ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# End tags are optional for these elements. Maps each start tag to the open siblings it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Tags and class/id/role keywords that commonly identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog header".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle adslot advert adverts advertisement advertising banner promo promotion sponsor sponsored
    nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar topbar toc skip
    header masthead footer foot contentinfo copyright legal colophon disclaimer
    sidebar side aside rail widget widgets complementary related recommended popular trending teaser teasers tags
    cookie cookies consent gdpr notice alert popup modal overlay dialog paywall
    form search login signup subscribe newsletter share sharing social
    comment comments reply replies respond responses discussion disqus""".split()
)
_ARTICLE_TAG_SCORES = {"article": 2, "main": 1}
_ARTICLE_KEYWORD_SCORES = {
    "article": 2,
    "post": 2,
    "entry": 2,
    "story": 2,
    "main": 1,
    "content": 1,
}
# A class such as "has-sidebar" or "tag-social" describes the page or its topic, not the element.
_DESCRIPTIVE_CLASS_RE = re.compile(
    r"(?<!\S)(?:tag|category)[-_]\S*|(?<![a-z])(?:has|with|no|and)[-_]\S*"
)

_MARKUP_RE = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>{_RAW_TEXT_TAGS})(?=[\s>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A block of visible text and its markup context.

    ``article`` is 2 inside an element marked as an article, 1 inside a main content area, and 0 otherwise.
    ``furniture`` holds the boilerplate tags and keywords found on the enclosing elements.
    ``heading`` is the enclosing heading's level and ``cell`` is the outermost table cell's id; each is 0 if absent.
    """

    text: str
    words: int
    link_density: float
    heading: int
    furniture: frozenset[str]
    article: int
    cell: int

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


class _ElementContext(NamedTuple):
    name: str = ""
    block_name: str = ""
    unseen: bool = False
    in_link: bool = False
    heading: int = 0
    furniture: frozenset[str] = frozenset()
    in_form: bool = False
    article: int = 0
    cell: int = 0


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    position = 0
    html = _OVERLONG_CHARREF_RE.sub("�", html or "")
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._link_words = self._elements = 0
        self._block_context: _ElementContext | None = None

    def add_text(self, text: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        self._parts.append(text := unescape(text))
        if context.in_link:
            self._link_words += len(text.split())
        if text.strip() and (
            self._block_context is None or self._block_context.furniture
        ):
            self._block_context = context

    def end_block(self) -> None:
        if context := self._block_context:
            words = "".join(self._parts).split()
            boilerplate = (
                context.furniture | {"form"} if context.in_form else context.furniture
            )
            metadata = (context.heading, boilerplate, context.article, context.cell)
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self._link_words / len(words), 1.0),
                    *metadata,
                )
            )
        self._parts, self._link_words, self._block_context = [], 0, None

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.add_text(" ")
        elif name == "a":
            self.close(name)
        elif name not in _INLINE_TAGS:
            self._close_implied({"p"} | _IMPLIED_END_TAGS.get(name, set()))
            if not self._open[-1].unseen:
                self.end_block()
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._elements += 1
            self._open.append(
                _child_context(self._open[-1], name, attributes, self._elements)
            )
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        while self._open_names[name]:
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1
            if closed_tag == name:
                break
        if name not in _INLINE_TAGS and not self._open[-1].unseen:
            self.end_block()

    def _close_implied(self, tag_names: set[str]) -> None:
        while self._open[-1].block_name in tag_names:
            self.close(self._open[-1].block_name)


def _child_context(
    parent: _ElementContext, name: str, attribute_text: str, element_id: int
) -> _ElementContext:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attribute_text)
    }
    if name in ("html", "body"):
        attributes = {}
    elif name in _HEADING_LEVELS:
        attributes.pop("id", None)  # A heading's id usually just repeats its text.
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    boilerplate, article_score = _classify_element(name, labels)
    if parent.article or article_score == 2:
        boilerplate -= {"header"}
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    )
    return _ElementContext(
        name=name,
        block_name=(
            parent.block_name
            if name in _INLINE_TAGS and name not in _HIDDEN_TAGS
            else name
        ),
        unseen=parent.unseen or name in _HIDDEN_TAGS or is_hidden,
        in_link=parent.in_link or (name == "a" and "href" in attributes),
        heading=_HEADING_LEVELS.get(name, parent.heading),
        furniture=(boilerplate if name == "main" else parent.furniture | boilerplate)
        - {"form"},
        # Some sites wrap the whole page in a form, so a higher article score resets the inherited flag.
        in_form=(parent.in_form and article_score <= parent.article)
        or "form" in boilerplate,
        article=max(parent.article, article_score),
        cell=parent.cell or (element_id if name == "td" else 0),
    )


@lru_cache(maxsize=4096)
def _classify_element(name: str, labels: str) -> tuple[frozenset[str], int]:
    """Return an element's boilerplate markers and its article confidence score."""
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_RE.findall(_DESCRIPTIVE_CLASS_RE.sub("", labels))
    }
    score = max(
        [
            _ARTICLE_TAG_SCORES.get(name, 0),
            *(_ARTICLE_KEYWORD_SCORES.get(token, 0) for token in tokens),
        ]
    )
    return _BOILERPLATE_KEYWORDS & tokens | _BOILERPLATE_TAGS & {name}, score
