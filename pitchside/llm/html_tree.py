"""Web pages as trees of blocks.

Only elements that begin a block of their own are nodes; inline markup is part
of the text around it.  Missing end tags are supplied as browsers do.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

# Elements that break the text around them into blocks.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset({"hr"})
HEADINGS = frozenset({"h1", "h2", "h3"})
# An open element on the left ends where one of those on the right begins.
_ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
             "th": {"td", "th", "tr", "tbody", "thead", "tfoot"}, "tr": {"tr", "tbody", "thead", "tfoot"}, "tbody": {"tbody", "thead", "tfoot"},
             "thead": {"tbody", "tfoot"}, "head": {"body"}}
# Nodes below this depth belong to their ancestor there.
DEEPEST = 60

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|title|iframe|noscript|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<control>button|select|svg|object|canvas|audio|video|datalist)\b[^>]*>.*?</(?P=control)\s*>
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*+)>
  | <[!?/][^>]*>
""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Node:
    """An element (``text`` is None) or a block of text, with the characters below it and those of them in links."""

    __slots__ = ("label", "children", "text", "chars", "links")

    def __init__(self, label: str, text: str | None = None, links: int = 0):
        self.label, self.children, self.text = label, [], text
        self.chars, self.links = len(text or ""), links


@lru_cache(1 << 14)
def label(tag: str, attributes: str) -> str:
    """The tag with its class, id and role names; numbers in names differ from page to page and are left out."""
    names = {re.sub(r"[\d.>]+", "", name) for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()}
    return ".".join([tag, *sorted(names - {""})])


def parse(html: str | None) -> Node:
    """The tree of a page; a page that is null or holds no text has no text nodes."""
    root = Node("")
    open_tags, open_nodes = [""], [root]
    words, links, in_link, at = [], 0, False, 0
    html = html or ""

    def end_text() -> None:
        nonlocal links
        text = " ".join("".join(words).split())
        if text:
            open_nodes[-1].children.append(Node("#text", text, min(links, len(text))))
        words.clear()
        links = 0

    def close() -> None:
        open_tags.pop()
        node = open_nodes.pop()
        if node is not open_nodes[-1]:
            node.chars, node.links = sum(c.chars for c in node.children), sum(c.links for c in node.children)
            # Containers without a name are told apart by what they hold.
            if node.label in ("div", "section", "ul", "table") and 2 * node.links > node.chars:
                node.label += ".#links"

    def add(text: str) -> None:
        nonlocal links
        text = unescape(text) if "&" in text else text
        words.append(text)
        if in_link:
            links += len(text.strip())

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                words.append(" ")
            continue
        end_text()
        if token["end"]:
            if tag in open_tags and tag not in ("body", "html"):
                while open_tags[-1] != tag:
                    close()
                close()
            continue
        while tag in _ENDED_BY.get(open_tags[-1], ()):
            close()
        in_link = False
        node = open_nodes[-1]
        if len(open_nodes) < DEEPEST:
            node = Node(label(tag, token["attributes"]))
            open_nodes[-1].children.append(node)
        open_tags.append(tag)
        open_nodes.append(node)
        if tag in EMPTY:
            close()
    add(html[at:])
    end_text()
    while len(open_nodes) > 1:
        close()
    return root
