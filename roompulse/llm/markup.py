"""Parse an HTML page into a sequence of tags and text blocks, each block classified by zone."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Element names, ARIA roles and common class names, grouped by the kind of content they indicate.
_INLINE = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_UNREAD = set(
    "button canvas iframe noscript script select style svg template textarea title".split()
)
_FURNITURE = set(
    """alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav
    navigation search""".split()
)
_ASIDE_NAMES = set("comment comments replies reply related".split())
_FRAME_NAMES = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies
    footer header menu nav navbar navigation newsletter notice popup promo share sidebar social
    sponsor sponsored subscribe""".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are implicitly closed by the next start tag of the same name.
_SELF_ENDING = {"a", "dd", "dt", "li", "td", "th"}
# The attributes that can change an element's zone.
_TELLING = {"class", "hidden", "id", "role", "style"}

# A plain tag is lowercase, has quoted values, no character references and no raw text content.
_RAW_TEXT = "iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp"
_PLAIN_ATTRIBUTE = re.compile(' ([a-z][a-z-]*)="([^"&<>]*)"')
_PLAIN_START = re.compile(
    f"<(?!{_RAW_TEXT})([a-z][a-z0-9]*)((?:{_PLAIN_ATTRIBUTE.pattern})*)>"
)
_PLAIN_END = re.compile("</([a-z][a-z0-9]*)>")


class Zone(IntEnum):
    """Page region inferred from the markup. `OPEN` and higher may contain the main text."""

    UNREAD = 0
    FURNITURE = 1
    FRAME = 2  # likely boilerplate, but these elements sometimes wrap the whole page
    OPEN = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    tags: str  # the tags since the previous block
    text: str
    zone: Zone
    linked: bool  # whether most of the text is in links


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Zone]] = [("", Zone.OPEN)]
        self._depth: Counter[str] = Counter()
        self._tags: list[str] = []
        self._pieces: list[tuple[str, Zone, bool]] = []

    def _zone(self, tag: str, attributes: dict[str, str | None]) -> Zone:
        parent_tag, parent_zone = self._open[-1]
        role, names = attributes.get("role"), set()
        if not _TELLING.isdisjoint(attributes) and tag not in ("html", "body"):
            hidden = re.search(r"display\s*:\s*none", attributes.get("style") or "")
            if hidden or "hidden" in attributes:
                return Zone.UNREAD
            class_and_id = " ".join(
                attributes.get(name) or "" for name in ("class", "id")
            )
            names = set(re.split(r"[\W\d_]+", class_and_id.lower()))
        if tag in _UNREAD or parent_zone <= Zone.FURNITURE:
            return Zone.UNREAD if tag in _UNREAD else parent_zone
        if tag in _FURNITURE or role in _FURNITURE or names & _ASIDE_NAMES:
            return Zone.FURNITURE
        if "article" in (tag, role):
            return Zone.ARTICLE
        if "main" in (tag, role):
            return max(parent_zone, Zone.MAIN)
        if tag in ("form", "header") or names & _FRAME_NAMES:
            return Zone.FRAME
        if (
            tag in _HEADINGS
            and parent_tag == "header"
            and self._open[-2][1] > Zone.OPEN
        ):
            return self._open[-2][1]
        return parent_zone

    def _close(self, tag: str) -> None:
        while self._depth[tag]:
            closed_tag, _ = self._open.pop()
            self._depth[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._pieces:
            return
        zone = max(
            [Zone.UNREAD]
            + [zone for text, zone, _ in self._pieces if not text.isspace()]
        )
        if zone > Zone.UNREAD:
            fragments, link_chars = [], 0
            for text, fragment_zone, is_link in self._pieces:
                if fragment_zone >= zone:
                    fragments.append(text)
                    link_chars += is_link * len(text)
            text = "".join(fragments).strip()
            # The ASCII space is the only printable whitespace character.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            self.blocks.append(
                Block(" ".join(self._tags), text, zone, 2 * link_chars > len(text))
            )
            self._tags = []
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE and tag not in _UNREAD:
            self.end_block()
            if tag not in _VOID:
                self._close("p")
        if tag in _SELF_ENDING and self._open[-1][0] == tag:
            self._close(tag)
        self._tags.append(f"<{tag}>")
        if tag not in _VOID:
            self._open.append((tag, self._zone(tag, dict(attrs))))
            self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE and tag not in _UNREAD:
            self.end_block()
        self._tags.append(f"</{tag}>")
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data and self._open[-1][1] > Zone.UNREAD:
            self._pieces.append((data, self._open[-1][1], self._depth["a"] > 0))

    def parse_starttag(self, i: int) -> int:
        """Use a fast path for plain tags (most tags), skipping the base class's lenient parsing."""
        if match := _PLAIN_START.match(self.rawdata, i):
            self.handle_starttag(
                match[1], _PLAIN_ATTRIBUTE.findall(match[2]) if match[2] else []
            )
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if not self.cdata_elem and (match := _PLAIN_END.match(self.rawdata, i)):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Advance without tracking line and column numbers, which are unused."""
        return j

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class rejects unknown sections."""
        return self.parse_bogus_comment(i)


def read_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    # Python limits the digits in an int conversion. References this long are out of range anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "�", html))
    parser.close()
    parser.end_block()
    return parser.blocks
