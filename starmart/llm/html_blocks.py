"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which break the text flow. All other elements belong to the enclosing block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Elements whose content is not page text, and void elements, which have no content.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id or role keywords that mark an element as boilerplate. Only the ad keywords apply to inline
# elements, since a span with class "comment" is usually syntax-highlighted code.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies
    share sidebar social subscribe widget""".split()
)
# Boilerplate keywords that also appear on elements wrapping the whole page.
_ARTICLE_WRAPPER_KEYWORDS = frozenset({"form", "sidebar", "widget"})
# Class names such as "has-sidebar" and "tag-cookies", which describe the page or its topic rather than the element.
_MODIFIER_NAME_PATTERN = re.compile(r"\S*\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class TagPath:
    """A sequence of block tags with their first class names. Elements with the same path share one instance."""

    tag: str = ""
    parent: TagPath | None = None
    article: TagPath | None = None


@dataclass(eq=False)
class Block:
    """A block of text, with character references decoded and whitespace collapsed to single spaces."""

    path: TagPath
    text: str
    link_length: int


@dataclass
class Page:
    """A parsed page: its blocks in document order and all tag paths, with parents before children."""

    blocks: list[Block] = field(default_factory=list)
    paths: list[TagPath] = field(default_factory=lambda: [TagPath()])


def parse_page(html: str) -> Page:
    """Parse HTML leniently, skipping hidden content and elements that the markup identifies as boilerplate."""
    parser = _PageParser()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    return parser.page


@dataclass
class _Element:
    tag: str
    path: TagPath
    unseen: bool = False
    furniture: frozenset[str] = frozenset()


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        self._open = [_Element("", self.page.paths[0])]
        self._open_tags = Counter()
        self._known_paths = {}
        self._parts = []
        self._link_length = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append(self._element(tag, attributes))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].unseen or self._open[-1].furniture):
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        is_ignored = parent.unseen or is_hidden or tag in _IGNORED_TAGS
        markers = parent.furniture | _find_boilerplate_markers(tag, attributes)
        if tag not in _BLOCK_TAGS:
            return _Element(tag, parent.path, is_ignored, markers)
        if tag in ("body", "main") or attributes.get("role") == "main":
            markers = frozenset()
        elif tag == "article":
            markers -= _ARTICLE_WRAPPER_KEYWORDS
        elif parent.path.article or self._open_tags["main"]:
            markers -= {"header"}
        path = self._path(
            parent.path, tag, attributes.get("class") or attributes.get("id", "")
        )
        return _Element(tag, path, is_ignored, markers)

    def _path(self, parent: TagPath, tag: str, names: str) -> TagPath:
        path_key = (parent, tag, names.partition(" ")[0].rstrip("0123456789"))
        if path_key not in self._known_paths:
            path = self._known_paths[path_key] = TagPath(tag, parent)
            path.article = path if tag == "article" else parent.article
            self.page.paths.append(path)
        return self._known_paths[path_key]

    def _end_implied(self, tag: str) -> None:
        while not self._open[-1].unseen or self._open[-1].tag in _BLOCK_TAGS:
            block_tag = self._open[-1].path.tag
            if (
                block_tag != "p"
                and block_tag not in HEADING_TAGS
                and block_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self._pop()

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link &= tag != "a"
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(self._open[-1].path, text, min(self._link_length, len(text)))
            )
        self._parts, self._link_length = [], 0


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate keywords in an element's attributes and tag, including custom tags like ``site-footer``."""
    is_structural = tag in _BLOCK_TAGS or "-" in tag
    # Ignore the id of headings and inline elements, as it is an anchor derived from their text.
    keys = (
        ("class", "id", "role")
        if is_structural and tag not in HEADING_TAGS
        else ("class", "role")
    )
    names = [
        name for key in keys if key in attributes for name in attributes[key].split()
    ]
    words = [
        word.lower()
        for name in names
        if not _MODIFIER_NAME_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    ]
    return (_BOILERPLATE_KEYWORDS if is_structural else _AD_KEYWORDS).intersection(
        tag.split("-") + words
    )
