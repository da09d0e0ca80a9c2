"""Element trees of web pages, as far as text extraction needs them."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable
from html.parser import HTMLParser

import numpy as np

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
#: An opening tag of the key ends open elements of the values, up to the container around them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
NO_PARAGRAPH = INLINE | {"br", "img", "input", "button", "select", "textarea", "label", "script", "style", "iframe", "svg"}
#: Elements whose text is never part of an article.
ASIDE = set("head title script style noscript template nav aside footer form button select textarea iframe svg canvas object "
            "dialog menu".split())
#: Elements below this depth are not built; their texts and borders go to the element above them.
DEEPEST = 100
#: Stands between texts that are no longer in elements of their own.
BORDER = "\0"
CONTAINERS = set("html body div section article main aside nav header footer table ul ol dl td th li form blockquote".split())


class Node:
    """An element: its tag, the words of its class, id and role, and its children (elements and texts) in order."""

    __slots__ = ("tag", "names", "hidden", "children", "holds_story")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]] = ()):
        given = dict(attributes)
        self.tag, self.children, self.holds_story = tag, [], tag in ("html", "body", "main")
        self.names = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role")))).lower()
        style = (given.get("style") or "").replace(" ", "").lower()
        self.hidden = "hidden" in given or "display:none" in style

    @property
    def label(self) -> str:
        """What must agree for two elements to match; numbers in names do not count."""
        return f"{self.tag} {re.sub(r'[0-9]+', '', self.names)}".strip()

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        #: Place of the outermost open element below ``DEEPEST`` whose text does not count.
        self.silent = sys.maxsize

    def _end(self, place: int) -> None:
        """Ends the open elements from ``place`` on."""
        if any(node.tag not in INLINE for node in self.open[max(place, DEEPEST):]):
            self.open[DEEPEST - 1].children.append(BORDER)
        del self.open[place:]
        if place <= self.silent:
            self.silent = sys.maxsize

    def _close(self, tags: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                self._end(place)
                return
            if self.open[place].tag in CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in NO_PARAGRAPH:
            self._close({"p"})
        if tag in ENDS:
            self._close(ENDS[tag])
        node = Node(tag, attrs)
        if len(self.open) < DEEPEST:
            self.open[-1].children.append(node)
        elif tag not in INLINE:
            self.open[DEEPEST - 1].children.append(BORDER)
        if tag not in VOID:
            if len(self.open) >= DEEPEST and (tag in ASIDE or node.hidden):
                self.silent = min(self.silent, len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self._end(place)
                return
            if self.open[place].tag in CONTAINERS and tag in INLINE | {"p"}:
                return

    def handle_data(self, data: str) -> None:
        if self.silent == sys.maxsize:
            self.open[:DEEPEST][-1].children.append(data)


def _mark_story(root: Node) -> None:
    """Marks each main element, the article with most text, and all elements around them."""
    best: tuple[int, list[Node]] = (0, [])

    def walk(node: Node, around: list[Node]) -> int:
        nonlocal best
        way = [*around, node]
        if node.tag == "main":
            for outer in way:
                outer.holds_story = True
        size = sum(len(c.strip()) if isinstance(c, str) else walk(c, way) for c in node.children)
        if node.tag == "article" and size > best[0]:
            best = size, way
        return size

    walk(root, [])
    for node in best[1]:
        node.holds_story = True


def parse(html: str | None) -> Node:
    """The tree of a page; broken markup is repaired as browsers mostly do. A null page is an empty tree."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    _mark_story(builder.root)
    return builder.root


def _kinds(root: Node, known: dict[tuple, int], kinds: dict[int, int]) -> int:
    """Numbers the element and all below it in ``kinds``; those that match everything alike share a number."""
    kind = (root.label, *(_kinds(c, known, kinds) for c in root.elements()))
    kinds[id(root)] = known.setdefault(kind, len(known))
    return kinds[id(root)]


def _next_row(row: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """From the best sizes for some left children and the first 0, 1, ... right ones, those for one left child more."""
    longer = row.copy()
    np.maximum(longer[1:], row[:-1] + gains, out=longer[1:])
    return np.maximum.accumulate(longer)


class _Matching:
    """Simple tree matching of two trees. What two elements have in common depends on their kinds alone, so it is found once for
    each two kinds, and long lists of like items cost little."""

    def __init__(self, one: Node, other: Node):
        self.kinds: dict[int, int] = {}
        self.sizes: dict[tuple[int, int], int] = {}
        known: dict[tuple, int] = {}
        for root in (one, other):
            _kinds(root, known, self.kinds)

    def size(self, one: Node, other: Node) -> int:
        key = self.kinds[id(one)], self.kinds[id(other)]
        if key not in self.sizes:
            self.sizes[key] = 0 if one.label != other.label else 1 + self._best(one.elements(), other.elements())
        return self.sizes[key]

    def _gains(self, left: list[Node], right: list[Node]) -> Callable[[int], np.ndarray]:
        """The sizes of the matches of one left child with each right one."""
        firsts = {self.kinds[id(b)]: b for b in right}
        places = {kind: place for place, kind in enumerate(firsts)}
        at = np.array([places[self.kinds[id(b)]] for b in right], np.int64)
        rows: dict[int, np.ndarray] = {}

        def gains(i: int) -> np.ndarray:
            kind = self.kinds[id(left[i])]
            if kind not in rows:
                rows[kind] = np.array([self.size(left[i], b) for b in firsts.values()], np.int64)
            return rows[kind][at]

        return gains

    def _best(self, left: list[Node], right: list[Node]) -> int:
        if not left or not right:
            return 0
        gains, row = self._gains(left, right), np.zeros(len(right) + 1, np.int64)
        for i in range(len(left)):
            row = _next_row(row, gains(i))
        return int(row[-1])

    def pairs(self, one: Node, other: Node) -> list[tuple[Node, Node]]:
        """The matched pairs of two elements with equal labels, in page order.

        Of the rows of best sizes only some are kept, and those between two of them are found again on the way back.
        """
        left, right = one.elements(), other.elements()
        if not left or not right:
            return [(one, other)]
        gains, step = self._gains(left, right), math.isqrt(len(left)) + 1
        row, kept = np.zeros(len(right) + 1, np.int64), []
        for i in range(len(left)):
            if i % step == 0:
                kept.append(row)
            row = _next_row(row, gains(i))
        j, found = len(right), []
        for block in range(len(kept) - 1, -1, -1):
            first, rows = block * step, [kept[block]]
            for i in range(first, min(first + step, len(left))):
                rows.append(_next_row(rows[-1], gains(i)))
            i = len(rows) - 1
            while i and j:
                gain = gains(first + i - 1)[j - 1]
                if gain and rows[i][j] == rows[i - 1][j - 1] + gain:
                    found.append((left[first + i - 1], right[j - 1]))
                    i, j = i - 1, j - 1
                elif rows[i][j] == rows[i - 1][j]:
                    i -= 1
                else:
                    j -= 1
        return [(one, other), *(pair for a, b in reversed(found) for pair in self.pairs(a, b))]


def match(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest number of element pairs with equal labels that keeps order and
    depth, and those pairs. Texts do not count."""
    matching = _Matching(one, other)
    size = matching.size(one, other)
    return size, matching.pairs(one, other) if size else []
