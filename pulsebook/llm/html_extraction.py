"""Main text of web pages by wrapper induction.

Pages of one host come from one template. A few distinct pages of each host are aligned by simple tree matching: elements whose
text never changes belong to the template, elements whose text varies are its slots. The slot that holds
most of the varying text is where the host keeps its articles. The wrapper is the path of labels that leads there, and the
constant texts inside it; it is then applied to all pages of the host.

Menus, footers, adverts, forms, comments and the like vary too. Their elements and names tell them apart, and they count
neither as slots nor as text. A page on which the path leads nowhere finds its slot by itself.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.llm.page_trees import ASIDE, BORDER, INLINE, Node, match, parse
from pulsebook.session import written

#: Distinct pages that a host's wrapper is learnt from, at most.
PAGES_A_HOST = 8
#: Pages a wrapper needs before an unchanging text inside the slot counts as template.
PAGES_FOR_CONSTANTS = 5
ASIDE_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
                  "breadcrumb breadcrumbs cookie cookies consent notice notices alert popup modal overlay share sharing social "
                  "related recommended comment comments disqus reply replies footer contentinfo complementary subscribe newsletter "
                  "login search widget toolbar pagination pager".split())
#: What names like these are often joined with, as in sidebar-left or comments-area.
PLACE_NAMES = set("left right top bottom inner outer main site page post area box block list item items section wrapper wrap container "
                  "bar slot unit links buttons primary secondary mobile desktop js".split())
#: Elements of running text, which names never rule out.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split()) | INLINE
STORY = {"article", "main"}
WAYS = {"html", "body", "div", "section", "table", "tbody", "tr", "td", "center", *STORY}


def names_aside(names: str) -> bool:
    """Whether one of an element's names says that it is no part of an article: such a word, alone or with a place."""
    for name in names.split():
        words = set(filter(None, re.split(r"[^a-z]+", name)))
        if not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLACE_NAMES:
            return True
    return False


def is_aside(node: Node, in_story: bool) -> bool:
    """Whether an element is no part of the article. A header counts as its part only inside the story.

    Names never rule out what holds the story or running text, and another article only if one of them says just that, as for a comment.
    """
    if node.tag in ASIDE or node.hidden:
        return True
    if node.holds_story or in_story and node.tag in TEXTUAL:
        return False
    if node.tag == "article":
        return not ASIDE_NAMES.isdisjoint(node.names.split())
    return names_aside(node.names) or not in_story and (node.tag == "header" or "header" in re.split(r"[^a-z]+", node.names))


def blocks(node: Node, in_story: bool = False) -> list[str]:
    """The texts of an element between block borders, white space made one space."""
    parts: list[str] = []

    def walk(at: Node, inside: bool) -> None:
        for child in at.children:
            if isinstance(child, str):
                parts.append(child)
            elif not is_aside(child, inside):
                inline = child.tag in INLINE
                parts.append("" if inline else BORDER)
                walk(child, inside or child.tag in STORY)
                parts.append("" if inline else BORDER)
            elif child.tag not in INLINE:
                parts.append(BORDER)

    walk(node, in_story or node.tag in STORY)
    return [text for part in "".join(parts).split(BORDER) if (text := " ".join(part.split()))]


def _size(node: Node, in_story: bool) -> int:
    return sum(map(len, blocks(node, in_story)))


def find_slot(root: Node, weight: dict[int, int] | None = None) -> list[str]:
    """Labels on the way from the page to its article: down to the story element, or as long as one child holds nearly
    all of the text. ``weight`` has each element's varying text; without it all text counts."""
    way, at = [], root
    while at.tag not in STORY:
        children = [c for c in at.elements() if c.tag in WAYS and not is_aside(c, False)]
        sizes = [weight.get(id(c), 0) if weight is not None else _size(c, False) for c in children]
        if not children or max(sizes) < 0.9 * sum(map(len, blocks(at))) and not any(_has_story(c) for c in children):
            break
        best = max(range(len(children)), key=lambda i: (_has_story(children[i]), sizes[i], -i))
        at = children[best]
        way.append(at.label)
    return way


def _has_story(node: Node) -> bool:
    return node.tag in STORY or any(_has_story(c) for c in node.elements() if not is_aside(c, False))


def induce(pages: list[str]) -> dict:
    """The wrapper of a host from some distinct pages: the way to the slot and constant texts inside it."""
    trees = [parse(page) for page in pages]
    first, texts = trees[0], {}
    for other in trees[1:]:
        for one, two in match(first, other)[1]:
            texts.setdefault(id(one), []).append(blocks(two))
    varying = {}

    def weigh(node: Node) -> int:
        own = blocks(node)
        seen = texts.get(id(node), [])
        varying[id(node)] = sum(map(len, own)) if not seen or any(t != own for t in seen) else 0
        for child in node.elements():
            weigh(child)
        return varying[id(node)]

    weigh(first)
    way = find_slot(first, varying if len(trees) > 1 else None)
    constant: list[str] = []
    if len(trees) >= PAGES_FOR_CONSTANTS:
        inside = [set(blocks(follow(tree, way) or tree, True)) for tree in trees]
        shared = set.intersection(*inside)
        if all(2 * sum(map(len, shared)) < sum(map(len, own)) for own in inside):
            constant = sorted(shared)
    return {"way": way, "constant": constant}


def follow(root: Node, way: list[str]) -> Node | None:
    """The element at the end of the way; where several children have the label, the one with most text."""
    at = root
    for label in way:
        fitting = [c for c in at.elements() if c.label == label]
        if not fitting:
            return None
        at = fitting[0] if len(fitting) == 1 else max(fitting, key=lambda c: _size(c, False))
    return at


def extract(html: str | None, wrapper: dict | None) -> str:
    """The article of a page, its blocks joined by one space."""
    root = parse(html)
    slot = follow(root, wrapper["way"]) if wrapper else None
    if slot is None or not (found := blocks(slot, True)):
        found = blocks(follow(root, find_slot(root)) or root)
    drop = Counter(wrapper["constant"] if wrapper else ())
    return " ".join(text for text in found if text not in drop)


@keeps_columns
def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page; empty if it has none or its html is null.

    Pages without a host in their url share one wrapper. Repeated pages are extracted alike. Columns named text are replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url_col}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    html = F.col(f"`{html_col}`")
    named = pages.select(host.alias("host"), html.alias("html"), F.xxhash64(html).alias("hash")).where("html <> ''")
    # The smallest hash in each of eight parts. Written, so that Spark knows how few they are and need not shuffle
    # the pages to join them.
    picked = written(named.groupBy("host", F.pmod("hash", F.lit(PAGES_A_HOST)).alias("part")).agg(F.min("hash").alias("hash"))
                     .select("host", "hash"), "wrapper-pages")
    sample = named.join(picked, ["host", "hash"]).groupBy("host", "hash").agg(F.min("html").alias("html"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        distinct = group.sort_values("hash").html.tolist()
        return pd.DataFrame({"host": group.host[:1], "wrapper": [json.dumps(induce(distinct))]})

    wrappers = written(sample.groupBy("host").applyInPandas(learn, "host string, wrapper string"), "wrappers")

    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str | None, dict | None] = {None: None}
        for htmls, texts in batches:
            for text in set(texts) - known.keys():
                known[text] = json.loads(text)
            yield pd.Series([extract(h, known[w]) for h, w in zip(htmls, texts, strict=True)], dtype=object)

    return (pages.withColumn("_host", host).join(wrappers.select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper")), "_host", "left")
            .withColumn("text", F.pandas_udf(read, "string")(html, "_wrapper")).drop("_host", "_wrapper"))
