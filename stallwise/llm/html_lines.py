"""Parses HTML into text lines with tag counts, using the standard library's event-based parser.

A line is the text a browser would render as one block. No DOM tree is built: each element stores
only its parent and the range of lines it spans. Missing end tags are inferred.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is never part of the page's readable content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Block elements that hold prose, and containers that only group other blocks.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup html "
    "legend main menu nav search section summary".split()
)

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python won't parse integers with thousands of digits; eight already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Block | None
    first: int
    end: int = 0

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.tag, self.attributes.get("class")


@dataclass(slots=True)
class Line:
    """A line of text with its link character count and the tag count since the previous line.

    A headline is an ``h1``, or any heading that matches at least a third of the page title.
    """

    text: str
    link_chars: int
    tags: int
    block: Block
    is_headline: bool


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("", {}, None, 0)]
        # Stack of open elements: (tag, own or enclosing block, whether its text is skipped).
        self._open: list[tuple[str, Block, bool]] = [("", self.blocks[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0
        self._after_break = False
        self._title = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _VOID_TAGS:
            return self._break(tag)
        attributes = dict(attrs)
        hides_content = tag in _SKIPPED_TAGS or bool(attrs) and _is_hidden(attributes)
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_implied(("p", *_IMPLIED_END_TAGS.get(tag, ())))
        _, block, is_skipped = self._open[-1]
        if is_block and not is_skipped:
            self._end_line()
            block = Block(tag, attributes, block, len(self.lines))
            self.blocks.append(block)
        # Inline formatting tags are often unclosed or misnested, and don't need to be tracked.
        if is_block or hides_content or tag == "a" or self._open_tags[tag]:
            self._open.append((tag, block, is_skipped or hides_content))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and not self._open[-1][2]:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
            self._after_break = self._after_break and data.isspace()
        elif self._open[-1][0] == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat a malformed ``<![`` as a comment, as browsers do. The base class would raise."""
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            return self.parse_bogus_comment(start)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. Reparsing it takes quadratic time.
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        while self._open:
            self._pop()

    def _break(self, tag: str) -> None:
        """Treat a single ``br`` as whitespace; end the line on a repeated ``br`` or an ``hr``."""
        if self._open[-1][2]:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        while True:
            tag, block, is_skipped = self._open[-1]
            if block.tag not in tags or is_skipped and tag != block.tag:
                return
            self._pop()

    def _pop(self) -> str:
        tag, block, _ = self._open[-1]
        if len(self._open) == 1 or self._open[-2][1] is not block:
            self._end_line()
            block.end = len(self.lines)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            block = self._open[-1][1]
            matches_title = 3 * len(text) >= len(self._title) and text in self._title
            is_headline = (
                block.tag == "h1" or block.tag in HEADING_TAGS and matches_title
            )
            self.lines.append(Line(text, link_chars, self._tags, block, is_headline))
            self._tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return the page's non-blank lines and its blocks, both in document order."""
    parser = _LineParser()
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.lines, parser.blocks
