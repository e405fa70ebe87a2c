"""Extract text blocks and their containing elements from an HTML page."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

PLAIN, ARTICLE, FURNITURE = 0, 1, 2

# HTML tag categories.
HIDDEN_TAGS = set(
    "script style title noscript template svg iframe select textarea button".split()
)
BOILERPLATE_TAGS = set("nav aside footer header form dialog menu".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set("body div section article main td".split())
TEXT_BLOCK_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address figure figcaption".split()
)
LIST_BLOCK_TAGS = set(
    "ul ol li dl dt dd table caption tr th details summary fieldset".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | LIST_BLOCK_TAGS | {"br", "hr"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = set("li dt dd td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|sponsor[a-z]*|promo|banner|cookies?|consent|notice|comments?"
    r"|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|social|related"
    r"|newsletter|subscribe|popup|modal|pagination|contentinfo|complementary)(?![a-z])"
    r"|(?<![\w-])(site-)?header(?![a-z])"
)
MODIFIER_NAME = re.compile(r"(?<![a-z])(has|with|no|category|tag)-\S+")

# Matches a tag (closing slash, name, attributes), comment or declaration. Unterminated markup
# matches to the end of the page, so malformed HTML is still scanned only once.
MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
DIGITS = re.compile(r"\d+")
RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in ("script", "style")
}


@dataclass(slots=True)
class Container:
    """An element containing the blocks in [`first`, `end`), including nested blocks.

    `slot` is a hash of its path from the root, which is stable across pages that share a template.
    `place` also distinguishes unnamed siblings, such as the cells of a layout table.
    """

    slot: int = 0
    place: int = 0
    first: int = 0
    end: int | None = None
    parent: Container | None = None
    n_unnamed: int = 0

    def child(self, tag: str, name: str, first_block: int) -> Container:
        is_numbered = tag in ("div", "td") and not name
        self.n_unnamed += is_numbered
        path_segment = f"{tag} {name}".encode()
        position_hash = zlib.crc32(
            b"%s %d" % (path_segment, is_numbered * self.n_unnamed), self.place
        )
        return Container(
            zlib.crc32(path_segment, self.slot), position_hash, first_block, parent=self
        )

    def holder(self) -> Container:
        """Return the nearest multi-block container, or the root. Smaller ones are paragraphs."""
        container = self
        while container.parent and container.end - container.first < 2:
            container = container.parent
        return container


@dataclass(slots=True)
class Block:
    text: str
    container: Container
    zone: int
    is_headline: bool
    link_share: float


@dataclass(slots=True)
class _Element:
    tag: str
    container: Container
    zone: int = PLAIN
    is_seen: bool = True
    heads_article: bool = False


def extract_blocks(html: str | None) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    html = html or ""
    pos = 0
    builder = _BlockBuilder()
    while markup := MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos, (is_closing, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not is_closing:
            builder.start_tag(tag, attributes)
        if is_closing or attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            builder.end_tag(tag)
        elif tag in RAW_TEXT_END:
            end_match = RAW_TEXT_END[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    builder.add_text(html[pos:])
    return builder.finished()


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and several thousand would hit Python's integer
    parsing limit.
    """
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


class _BlockBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", Container())]
        self._open = defaultdict(int)
        self._pieces: list[str] = []
        self._n_linked = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
            if tag in SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag:
                self._close(tag)
        if tag not in VOID_TAGS:
            matches = (
                ATTRIBUTE.findall(attributes)
                if RELEVANT_ATTRIBUTE.search(attributes)
                else ()
            )
            attrs = {name.lower(): value.strip("'\"") for name, value in matches}
            self._stack.append(self._element(tag, attrs))
            self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_seen:
            self._pieces.append(_decode_entities(text))
            self._n_linked += len(self._pieces[-1]) if self._open["a"] else 0

    def finished(self) -> list[Block]:
        self.end_block()
        for element in self._stack:
            element.container.end = len(self.blocks)
        return self.blocks

    def end_block(self) -> None:
        if not self._pieces:
            return
        raw = "".join(self._pieces)
        if text := " ".join(raw.split()):
            element = self._stack[-1]
            is_headline = self._open["h1"] > 0
            zone = ARTICLE if is_headline and element.heads_article else element.zone
            link_density = self._n_linked / len(raw)
            self.blocks.append(
                Block(text, element.container, zone, is_headline, link_density)
            )
        self._pieces, self._n_linked = [], 0

    def _element(self, tag: str, attrs: dict) -> _Element:
        parent = self._stack[-1]
        container = parent.container
        zone = parent.zone
        is_visible = parent.is_seen
        is_boilerplate = tag in BOILERPLATE_TAGS
        if attrs and tag not in ("html", "body", "main"):
            names = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            ).lower()
            is_boilerplate |= bool(
                BOILERPLATE_NAME.search(MODIFIER_NAME.sub("", names))
            )
            style = (attrs.get("style") or "").replace(" ", "")
            is_visible &= "hidden" not in attrs and "display:none" not in style
        if tag not in BLOCK_TAGS:
            is_visible &= tag not in HIDDEN_TAGS and not is_boilerplate
            return _Element(tag, container, zone, is_visible, parent.heads_article)

        if tag in CONTAINER_TAGS or attrs.get("class"):
            name = DIGITS.sub("", attrs.get("id", "")) + attrs.get("class", "")
            name = "" if tag in ("body", "article") else name
            container = container.child(tag, name, len(self.blocks))
        if is_boilerplate:
            return _Element(
                tag,
                container,
                FURNITURE,
                is_visible,
                tag == "header" and zone == ARTICLE,
            )
        if (tag == "main" or attrs.get("role") == "main") and zone == FURNITURE:
            zone = PLAIN
        elif tag == "article" and zone == PLAIN:
            zone = ARTICLE
        return _Element(tag, container, zone, is_visible, parent.heads_article)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.container is not self._stack[-1].container:
                element.container.end = len(self.blocks)
