"""Split HTML into leaf text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from townscope.llm.html_marks import KINDS, classify_element

# Elements that start a new text block. No other element splits a block.
BLOCK_TAGS = """
    div p h1 h2 h3 h4 h5 h6 li td th pre blockquote figcaption dd dt caption address article aside
    body center details dialog dl fieldset figure footer form header hgroup hr html legend main menu
    nav ol section summary table tbody tfoot thead tr ul
""".split()
_TAG_IDS = {name: tag_id for tag_id, name in enumerate(BLOCK_TAGS)}

_CONTROL_TAGS = {"button", "select"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {"li", "dd", "dt", "td", "th", "tr"}
# Matches comments, elements whose content is never rendered as text, tags, and declarations.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|svg(?![^>]*/>))(?=[\s>])
     .*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_QUOTED = re.compile("|".join(f"{quote}[^{quote}]*{quote}" for quote in "'\""))
_HIDDEN_ATTRIBUTE = re.compile(r"\shidden(?![^\s=/])", re.IGNORECASE)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# A character reference with thousands of digits would exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class MarkedElement:
    """An element with markers from `classify_element`.

    Also tracks its nesting level among marked elements, and its character and `h1` counts.
    """

    marks: dict[int, int]
    level: int
    chars: int = 0
    headlines: int = 0


# A tag path, reduced to the nearest marked ancestor of each kind.
Path = tuple[MarkedElement | None, ...]


class Block(NamedTuple):
    """A leaf text block, with its path and the ID of its innermost block tag."""

    text: str
    path: Path
    tag: int
    depth: int
    link_chars: int


class _Element(NamedTuple):
    name: str
    path: Path
    level: int
    tag: int
    shown: bool
    part: MarkedElement | None


def _is_hidden(tag: str, attributes: str) -> bool:
    """Return whether an element is hidden or is a form control, so its text should be skipped."""
    if not attributes or tag in ("html", "body"):
        return tag in _CONTROL_TAGS
    hidden = _DISPLAY_NONE.search(attributes) or _HIDDEN_ATTRIBUTE.search(
        _QUOTED.sub("", attributes)
    )
    return bool(hidden) or tag in _CONTROL_TAGS


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", (None,) * len(KINDS), 0, 0, True, None)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        # (depth, element) of the innermost element that contains all of the buffered text.
        self._holder: tuple[int, _Element] | None = None
        self._link_chars = self._chars = self._headlines = 0

    def add(self, text: str) -> None:
        if text and self._stack[-1].shown:
            self._pieces.append(unescape(text))
            self._link_chars += len(text) if self._open["a"] else 0
            if not text.isspace():
                self._chars += len(text)
                if not self._holder or len(self._stack) < self._holder[0]:
                    self._holder = len(self._stack), self._stack[-1]

    def flush(self) -> None:
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            depth, element = self._holder
            self.blocks.append(
                Block(text, element.path, element.tag, depth, self._link_chars)
            )
        self._pieces, self._holder, self._link_chars = [], None, 0

    def close(self, tag: str | None) -> None:
        """Close the innermost `tag` element and its descendants, or all elements if it is None."""
        closed_tag = ""
        while (
            len(self._stack) > 1
            and (tag is None or self._open[tag])
            and closed_tag != tag
        ):
            closed_tag, *_, marked_element = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _TAG_IDS:
                self.flush()
            if marked_element:
                marked_element.chars += self._chars
                marked_element.headlines += self._headlines

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_IDS:
            self.flush()
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == _TAG_IDS[tag]:
            self.close(tag)
        if tag == "br":
            self.add(" ")
        if tag in _VOID_TAGS:
            return
        _, path, level, parent_tag_id, visible, _ = self._stack[-1]
        marked_element = None
        if markers := classify_element(tag, attributes):
            marked_element = MarkedElement(
                markers, level := level + 1, -self._chars, -self._headlines
            )
            path = tuple(
                marked_element if kind in markers else ancestor
                for kind, ancestor in enumerate(path)
            )
        visible = visible and not _is_hidden(tag, attributes)
        block_tag_id = _TAG_IDS.get(tag, parent_tag_id)
        self._stack.append(
            _Element(tag, path, level, block_tag_id, visible, marked_element)
        )
        self._open[tag] += 1
        self._headlines += tag == "h1"


def split_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    leading_text, *rest = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.add(leading_text)
    for closing, tag, attributes, text in zip(
        rest[1::5], rest[2::5], rest[3::5], rest[4::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        parser.add(text)
    parser.close(None)
    parser.flush()
    return parser.blocks
