"""A small tolerant HTML reader: the tree of block elements and the text blocks in it."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr
    """.split())
#: What an opening tag closes if it is still open inside the nearest element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
SCOPES = frozenset("article aside body button div footer header main nav section table td".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Depths at which each tag is open, so that deep pages take no longer per element.
Depths = dict[str, list[int]]


@dataclass
class Node:
    """A block element; ``parent`` is its place in the list of nodes, -1 for the root."""

    tag: str
    names: tuple[str, ...]
    parent: int


@dataclass
class Block:
    """A run of text in ``node``; ``linked`` is the share of it inside links."""

    node: int
    text: str
    linked: float


def parse(html: str) -> tuple[list[Node], list[Block]]:
    """Nodes of a page, parents first, and its text blocks in page order.

    Missing end tags are filled in, stray ones skipped, references decoded. White
    space inside a block becomes one space; blocks without text are left out.
    """
    nodes, blocks, stack = [Node("html", (), -1)], [], [0]
    depths: Depths = defaultdict(list)
    line: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append(Block(stack[-1], text, min(1.0, linked / len(text))))
        line.clear()

    for found in _MARKUP.finditer(html):
        if found.start() < at:
            continue
        line.append(html[at:found.start()])
        linked += in_link * (found.start() - at)
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag == "a":
            in_link = not closing
        if not tag or tag in INLINE:
            line.append(" " * (tag == "br"))
            continue
        end_block()
        linked, in_link = 0, False
        if closing:
            if depth := _nearest(depths, (tag,)):
                _leave(nodes, stack, depths, depth)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and tag not in ("html", "head"):
            _open(nodes, stack, depths, tag, found[3])
    line.append(html[at:])
    end_block()
    return nodes, blocks


def _open(nodes: list[Node], stack: list[int], depths: Depths, tag: str, attributes: str) -> None:
    closed, within = CLOSES.get(tag, ({"p"}, SCOPES))
    if (depth := _nearest(depths, closed)) > _nearest(depths, within):
        _leave(nodes, stack, depths, depth)
    names = " ".join(_NAMED.findall(attributes)) if attributes else ""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    nodes.append(Node(tag, tuple(dict.fromkeys(words)), stack[-1]))
    depths[tag].append(len(stack))
    stack.append(len(nodes) - 1)


def _nearest(depths: Depths, tags: Iterable[str]) -> int:
    """Depth of the innermost open element with one of the tags, 0 if there is none."""
    return max((depths[tag][-1] for tag in tags if depths.get(tag)), default=0)


def _leave(nodes: list[Node], stack: list[int], depths: Depths, depth: int) -> None:
    """Close the element at ``depth`` and all inside it."""
    for node in stack[depth:]:
        depths[nodes[node].tag].pop()
    del stack[depth:]
