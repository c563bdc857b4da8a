"""Parse HTML into a tree of block elements with visible text nodes as leaves.

Like a browser, the parser tolerates missing end tags, unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML elements that start a new text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table td th tr ul""".split()
)
# Void elements have no content. Ignored elements have content that is not rendered as body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_FORM_CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, set(HEADING_TAGS))

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass
class Node:
    """A block element or text node. ``parent`` is the parent's index in the page's node list."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first node is the root, with parent -1."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment up to the next ">", regardless of its keyword.
    builder.feed(html.replace("<![", "<!_"))
    builder.close()
    return builder.nodes


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _OpenElement(NamedTuple):
    """An unclosed element, with the index of the block node that its text belongs to."""

    tag: str
    block: int
    in_link: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, "body")]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._stack[-1]
        self.nodes[parent.block].controls += tag in _FORM_CONTROL_TAGS
        if tag in ("br", "hr") and not parent.unseen:
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_implied_by(tag)
            parent = self._stack[-1]

        attributes = {name: value or "" for name, value in attrs}
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        block_idx = parent.block
        if tag in BLOCK_TAGS and not is_hidden:
            self._end_run()
            block_idx = len(self.nodes)
            names = " ".join(
                attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
            )
            self.nodes.append(
                Node(parent.block, self.nodes[parent.block].depth + 1, tag, names)
            )
        self._stack.append(
            _OpenElement(
                tag, block_idx, parent.in_link or "href" in attributes, is_hidden
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._stack[-1].block != self._stack[-2].block:
                self._end_run()
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def close(self) -> None:
        super().close()
        self._end_run()

    def _end_implied_by(self, tag: str) -> None:
        while True:
            parent = self._stack[-1]
            enclosing_tag = (
                parent.tag if parent.unseen else self.nodes[parent.block].tag
            )
            if enclosing_tag != "p" and enclosing_tag not in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                return
            self.handle_endtag(enclosing_tag)

    def _end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block_idx = self._stack[-1].block
            depth = self.nodes[block_idx].depth + 1
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(block_idx, depth, TEXT, text=text, link_chars=link_chars)
            )
        self._pieces, self._link_chars = [], 0
