"""A forgiving reader of HTML: tags, text and a tree of elements, as browsers would nest them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>(?P<inner>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text><?[^<]*)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Inline elements that still set their content apart by white space.
SPACED = frozenset("br td th option img".split())
#: An open element of the second kind ends where one of the first kind begins, up to the given limits.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass(eq=False, slots=True)
class Element:
    """An element with its attributes and its children: elements and strings in page order."""

    name: str
    parent: "Element | None" = None
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)


def parse(html: str) -> Element:
    """The tree of a page.  Comments, scripts, styles and other raw elements are left out, character
    references are decoded, and missing or stray end tags are put up with."""
    root = node = Element("html")
    for token in _TOKEN.finditer(html):
        if token["text"]:
            node.children.append(unescape(token["text"]))
        if not token["name"]:
            continue
        name = token["name"].lower()
        if token["end"]:
            at = node
            while at is not root and at.name != name and not (at.name in BLOCKS and name not in BLOCKS):
                at = at.parent
            if at.name == name and at is not root:
                node = at.parent
            continue
        closed, limits = _ENDS.get(name, ({"p"} if name in BLOCKS else (), BLOCKS - {"p"}))
        at = node
        while closed and at is not root and at.name not in limits and at.name not in closed:
            at = at.parent
        if at.name in closed:
            node = at.parent
        found = token["attributes"]
        attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(found)} if found.strip(" /") else {}
        child = Element(name, node, attributes)
        node.children.append(child)
        if name not in VOID and not found.endswith("/"):
            node = child
    return root


def lines(html: str) -> list[str]:
    """All visible text of a page, a line for each block, read in one pass without a tree."""
    run = []
    for token in _TOKEN.finditer(html):
        if token.lastgroup == "text":
            run.append(token["text"])
        elif token.lastgroup == "attributes":
            name = token["name"].lower()
            if name in BLOCKS:
                run.append("\0")
            elif name in SPACED:
                run.append(" ")
    found = (" ".join(unescape(line).split()) for line in "".join(run).split("\0"))
    return [line for line in found if line]


def blocks(root: Element, left_out=lambda element: False):
    """(block element, text, linked characters) for each run of text in page order.

    White space is collapsed; elements for which ``left_out`` holds are skipped.  Nesting of any
    depth is walked without recursion.
    """
    run, linked, owner = [], 0, root

    def flush():
        text = " ".join("".join(run).split())
        run.clear()
        return text

    stack = [(root, iter(root.children), False)]
    while stack:
        element, children, link = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if element.name in BLOCKS:
                if text := flush():
                    yield owner, text, min(linked, len(text))
                linked = 0
                owner = next((e for e, _, _ in reversed(stack) if e.name in BLOCKS), root)
        elif isinstance(child, str):
            run.append(child)
            linked += len(child) * link
        elif not left_out(child):
            if child.name in BLOCKS:
                if text := flush():
                    yield owner, text, min(linked, len(text))
                linked, owner = 0, child
            elif child.name in SPACED:
                run.append(" ")
            stack.append((child, iter(child.children), link or child.name == "a"))
