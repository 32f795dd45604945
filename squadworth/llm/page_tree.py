"""Parse HTML into a tree of block elements and text runs in linear time.

Like a browser, the parser closes unclosed elements and ignores unmatched end tags. Inline elements are merged into
their text run, which records only its link counts.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from typing import NamedTuple

# Standard HTML elements, grouped by layout and parsing behavior.
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details div dl dt fieldset figcaption figure footer form "
    "header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
NO_CONTENT_TAGS = BREAK_TAGS | frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, ("p", *HEADING_TAGS)),
}

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncates character references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if ``tag`` is empty, a text run with its link and link character counts."""

    parent: Node | None
    tag: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    links: int = 0
    link_characters: int = 0


@dataclass(slots=True)
class NodeCounts:
    """Totals for a subtree. ``characters`` excludes spaces; ``tags`` counts blocks, links and additional ``runs``."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    runs: int = 0

    @property
    def plain_characters(self) -> int:
        """The number of characters outside links."""
        return self.characters - self.link_characters

    def add(self, child: NodeCounts) -> None:
        """Add a child's counts in place."""
        self.characters += child.characters
        self.link_characters += child.link_characters
        self.tags += child.tags
        self.link_tags += child.link_tags
        self.runs += child.runs


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state inherited by the text inside it."""

    tag: str
    block: Node
    is_linked: bool = False
    is_hidden: bool = False


def parse_page(page: str) -> list[Node]:
    """Return the body and all visible nodes in document order, with text unescaped and whitespace normalized."""
    parser = _PageParser()
    pos = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := MARKUP_PATTERN.search(page, pos):
        parser.add_text(page[pos : markup.start()])
        pos, tag, attributes = (
            markup.end(),
            (markup["tag"] or "").lower(),
            markup["attributes"],
        )
        if tag in NO_CONTENT_TAGS:
            parser.separate(tag)
        elif markup["end"]:
            parser.end(tag)
        elif not tag or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            continue
        elif tag in RAW_TEXT_END_PATTERNS:
            pos = RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
        else:
            parser.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in ATTRIBUTE_PATTERN.findall(attributes)
                },
            )
    parser.add_text(page[pos:])
    parser.end_run()
    return parser.nodes


def count_contents(
    nodes: list[Node], as_links: Set[Node] = frozenset()
) -> dict[Node, NodeCounts]:
    """Compute subtree counts for every node, treating all content of the nodes in ``as_links`` as links."""
    counts = {node: NodeCounts() for node in nodes}
    for node in reversed(nodes):
        node_counts = counts[node]
        num_chars = len(node.text) - node.text.count(" ")
        node_counts.add(
            NodeCounts(
                num_chars,
                node.link_characters,
                1 + node.links,
                node.links,
                runs=int(num_chars > 0),
            )
        )
        if node in as_links:
            node_counts.link_characters, node_counts.link_tags = (
                node_counts.characters,
                node_counts.tags,
            )
        if node.parent:
            parent_counts = counts[node.parent]
            # Count an element and its trailing text run as a single tag.
            parent_counts.tags -= bool(node.text and not parent_counts.tags)
            parent_counts.add(node_counts)
    return counts


def path_to_body(node: Node | None) -> Iterator[Node]:
    """Yield a node and its ancestors, innermost first."""
    while node:
        yield node
        node = node.parent


def with_descendants(roots: Set[Node], nodes: list[Node]) -> set[Node]:
    """Return ``roots`` and all their descendants."""
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


class _PageParser:
    def __init__(self):
        self.nodes = [Node(None, "body")]
        self._open = [_OpenElement("body", self.nodes[0])]
        self._depths = defaultdict(list)
        self._pieces = []
        self._links = 0
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            text = html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            if self._open[-1].is_linked:
                self._link_characters += sum(map(len, text.split()))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self.end(tag)
        while (
            tag in BLOCK_TAGS
            and not self._open[-1].is_hidden
            and self._block().tag in IMPLIED_END_TAGS.get(tag, ("p",))
        ):
            self.end(self._block().tag)
        _, block, is_linked, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in NON_PROSE_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not is_hidden:
            self.end_run()
            self.nodes.append(block := Node(block, tag, attributes))
        is_link = tag == "a" and "href" in attributes and not is_hidden
        self._links += is_link
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block, is_linked or is_link, is_hidden))

    def end(self, tag: str) -> None:
        if not self._depths[tag]:
            self.separate(tag)
            return
        depth = self._depths[tag][-1]
        if self._open[depth - 1].block is not self._block():
            self.end_run()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def separate(self, tag: str) -> None:
        if (tag in BREAK_TAGS or tag == "p") and not self._open[-1].is_hidden:
            self.end_run()

    def end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(
                Node(
                    self._block(),
                    text=text,
                    links=self._links,
                    link_characters=self._link_characters,
                )
            )
        self._pieces, self._links, self._link_characters = [], 0, 0

    def _block(self) -> Node:
        return self._open[-1].block


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
