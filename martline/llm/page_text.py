"""Main text of web pages by wrapper induction.

Pages of one host share a template. The element trees of all its pages are laid
over each other by simple tree matching. Where most pages agree, an element is
template; the elements in which their text varies are the slots that hold
content. The text of every page is then read from its host's slots.

Each task lays the pages it reads over one template a host, and these partial
templates are laid over each other in turn. A template keeps only whether a text
varies, and nothing inside a slot, so it does not grow with the number of pages.

Menus, adverts and the like vary from page to page as well. They are told by
their element or class name and never become slots, unless they hold the article
or its title: some layouts wrap the whole page in such an element.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache, reduce
from hashlib import blake2b
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import SPACES, saved, text_of

#: Templates that a task holds before it hands them on.
HELD_TEMPLATES = 1_000

#: Elements that make up the tree; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without text of the article.
FURNITURE = frozenset("aside dialog fieldset footer form menu nav".split())
HIDDEN = frozenset("button annotation annotation-xml iframe noscript object option script select style svg template textarea title".split())
#: Words in a class, id or role that mark such elements.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer form "
    "header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that end where another of these begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements nested deeper than this are read as part of those around them.
DEPTH = 150
#: Children from which a row of the matching table is worked out as an array; the results are the same.
LONG_ROW = 60

SPACE = re.compile(SPACES)
NUMBERS = re.compile(r"[0-9]+")
#: Elements whose id names what they say, not their place in the layout.
NAMED_BY_CONTENT = frozenset("article h1 h2 h3 h4 h5 h6 li p section tr".split())


def _layout_marks(tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
    """The classes, ids and roles that pages of one layout share.

    Numbers are left out, and so are ids made from a number or a title.
    """
    marks = []
    for key, value in attrs:
        if key in ("class", "role") and value:
            marks += [NUMBERS.sub("", w) for w in value.lower().split()]
        elif key == "id" and value and tag not in NAMED_BY_CONTENT and not NUMBERS.search(value):
            marks += [w for w in value.lower().split() if len(re.split("[-_]", w)) < 3]
    return marks


class Node:
    """A block element: its label, its children and texts in page order.

    In a template, ``texts`` has digests of up to two different texts, ``pages``
    is the number of pages with the element, and a ``slot`` has no children.
    """

    __slots__ = ("label", "tag", "furniture", "parts", "pages", "texts", "slot")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]], inside_article: bool):
        self.tag, self.parts = tag, []
        self.label = ".".join([tag, *_layout_marks(tag, attrs)])
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        self.furniture = tag in FURNITURE or bool(words & MARKS and not (inside_article and tag in HEADINGS)) or (tag == "header" and not inside_article)
        self.pages, self.texts, self.slot = 1, set(), False

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class Tree(HTMLParser):
    """Parses a page, however broken, into a tree of block elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("body", [], False)
        self.open, self.hidden, self.text = [self.root], None, []
        self.feed(html)
        self.close()
        self._end_text()
        self.article = _free_article(self.root)

    def _end_text(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip(" ")
        self.text = []
        if text:
            self.open[-1].parts.append(text)

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these kinds, unless one of ``within`` is inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden or tag in HIDDEN:
            self.hidden = self.hidden or tag
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS and tag != "body":
            self._end_text()
            self._close({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], frozenset({"ul", "ol", "dl", "table"}))
            if tag != "hr" and len(self.open) < DEPTH:
                node = Node(tag, attrs, any(n.tag in ("article", "main") for n in self.open))
                self.open[-1].parts.append(node)
                self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
        elif tag in BLOCKS:
            self._end_text()
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def _free_article(root: Node) -> Node | None:
    """Elements around the article, or around its title, are no furniture.

    The article is the ``article`` or ``main`` element with most text, among those
    not marked themselves, and is returned. Without one, it is where most of the
    page's text is.
    """
    sizes, articles = {}, []

    def measure(node: Node, around: tuple[Node, ...]) -> int:
        around = (*around, node)
        sizes[node] = sum(len(p) if isinstance(p, str) else measure(p, around) for p in node.parts)
        if node.tag in ("article", "main") and not node.furniture and sizes[node]:
            articles.append((sizes[node], around))
        if node.tag == "h1" and sizes[node]:
            for outer in around:
                outer.furniture = outer.furniture and "header" not in re.split(r"[^a-z]+", outer.label)
        return sizes[node]

    total = measure(root, ())
    if articles:
        around = max(articles, key=lambda found: found[0])[1]
        for outer in around:
            outer.furniture = False
        return around[-1]
    for node, size in sizes.items():
        node.furniture = node.furniture and 2 * size <= total
    return None


def _numbered(nodes: list[Node], known: dict[tuple, int]) -> list[int]:
    """A number for each element; trees with equal labels throughout share one."""
    return [known.setdefault((n.label, *_numbered(n.children, known)), len(known)) for n in nodes]


def matching(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two child lists: matched nodes, and which children pair up.

    Order is kept, and only elements with equal labels match. Equal trees are
    compared once, however often they occur.
    """
    known: dict[tuple, int] = {}
    ours, theirs = _numbered(a, known), _numbered(b, known)
    trees = list(known)

    @cache
    def gain(x: int, y: int) -> int:
        """Nodes that match if these two trees are paired."""
        (label, *inside), (other, *others) = trees[x], trees[y]
        return 1 + sum(gain(inside[i], others[j]) for i, j in paired(inside, others)) if label == other else 0

    def paired(a: list[int], b: list[int]) -> list[tuple[int, int]]:
        # Equal elements without children that both lists start with are always a best pair,
        # and so are equal trees that both end with.
        start, i, j = 0, len(a), len(b)
        while start < min(i, j) and a[start] == b[start] and len(trees[a[start]]) == 1:
            start += 1
        while min(i, j) > start and a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
        between = _best_pairs(a[start:i], b[start:j], gain) if min(i, j) > start else []
        return [
            *((k, k) for k in range(start)),
            *((k + start, m + start) for k, m in between),
            *zip(range(i, len(a)), range(j, len(b))),
        ]

    pairs = paired(ours, theirs)
    return sum(gain(ours[i], theirs[j]) for i, j in pairs), pairs


def _best_pairs(a: list[int], b: list[int], gain: Callable[[int, int], int]) -> list[tuple[int, int]]:
    """The pairs of two lists, in order, that gain most.

    Row ``i`` of the table has the most that the first ``i`` of ``a`` gain with the
    first ones of ``b``. Only some rows are kept; those between are worked out again
    on the way back, so long lists need little memory.
    """
    kinds, places = np.unique(b, return_inverse=True) if len(b) > LONG_ROW else ([], [])

    def after(row: Sequence[int], x: int) -> Sequence[int]:
        if len(b) > LONG_ROW:
            gains = np.array([gain(x, y) for y in kinds.tolist()], dtype=np.int32)[places]
            return np.maximum.accumulate(np.concatenate([row[:1], np.maximum(row[1:], row[:-1] + gains)]))
        best = [0]
        for k, y in enumerate(b):
            best.append(max(best[k], row[k + 1], row[k] + gain(x, y)))
        return best

    step = 50 + isqrt(len(a))
    kept = [np.zeros(len(b) + 1, dtype=np.int32) if len(b) > LONG_ROW else [0] * (len(b) + 1)]
    for first in range(0, len(a) - step, step):
        kept.append(reduce(after, a[first:first + step], kept[-1]))
    pairs, i, j = [], len(a), len(b)
    while i and j:
        first = (i - 1) // step * step
        rows = [kept[first // step]]
        for x in a[first:i]:
            rows.append(after(rows[-1], x))
        while i > first and j:
            here, above = rows[i - first], rows[i - first - 1]
            gained = gain(a[i - 1], b[j - 1])
            if gained and here[j] == above[j - 1] + gained:
                i, j = i - 1, j - 1
                pairs.append((i, j))
            elif here[j] == above[j]:
                i -= 1
            else:
                j -= 1
    return pairs[::-1]


def _template(node: Node) -> Node:
    """The page's element as a template of this page alone, without furniture."""
    text = "\n".join(p for p in node.parts if isinstance(p, str))
    node.texts = {blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest() if text else ""}
    node.parts = [_template(c) for c in node.children if not c.furniture]
    return node


def _overlay(template: Node, other: Node) -> None:
    """Lay ``other`` over ``template``: matched elements gather texts, others are added."""
    template.pages += other.pages
    template.texts = set(sorted(template.texts | other.texts)[-2:])
    template.slot = template.slot or other.slot
    if not template.slot:
        ours, theirs = template.parts, other.parts
        matched = {j: i for i, j in matching(ours, theirs)[1]}
        for j, node in enumerate(theirs):
            if j in matched:
                _overlay(ours[matched[j]], node)
        template.parts = ours + [node for j, node in enumerate(theirs) if j not in matched]
        # Texts that differ once always will, so what is inside is not needed any more.
        template.slot = len(template.texts) > 1 or any(len(c.texts) > 1 and not c.parts for c in template.parts)
    if template.slot:
        template.parts = []
    # A slot stands for all elements of its label beside it.
    slots = {c.label: c for c in template.parts if c.slot}
    if slots:
        template.parts = [c for c in template.parts if slots.get(c.label, c) is c]


def _packed(node: Node) -> list:
    return [node.label, node.pages, sorted(node.texts), node.slot, [_packed(c) for c in node.parts]]


def _unpacked(values: list) -> Node:
    node = Node("", [], False)
    node.label, node.pages, texts, node.slot, parts = values
    node.texts, node.parts = set(texts), [_unpacked(p) for p in parts]
    return node


def _slots(template: Node) -> list[str]:
    """The paths of the elements in which the pages' texts vary.

    An element is a slot if its own text, or that of a block right inside it,
    is not the same on most pages. Nothing inside a slot is looked at further.
    """
    slots = set()

    def varies(node: Node) -> bool:
        return any(node.texts) and (len(node.texts) > 1 or 2 * node.pages <= template.pages)

    def walk(node: Node, path: str) -> None:
        if node.slot or varies(node) or any(varies(c) and not c.parts for c in node.parts):
            slots.add(path)
        else:
            for child in node.parts:
                walk(child, f"{path}/{child.label}")

    walk(template, template.label)
    return sorted(slots)


def _laid_over(templates: Iterable[Node]) -> Node:
    first, *others = templates
    for other in others:
        _overlay(first, other)
    return first


def induce(pages: list[str]) -> list[str]:
    """The paths of the elements in which the texts of these pages vary."""
    return _slots(_laid_over(_template(Tree(html).root) for html in pages))


def content(html: str, slots: Iterable[str]) -> str:
    """The text inside the slots, a line for each block.

    Headings inside the article element belong to it even if all pages share
    them. A page without text in the slots is read as a whole, without furniture;
    if it has an article element, only that and the title are.
    """
    tree = Tree(html)

    def read(whole: bool) -> list[tuple[str, bool]]:
        found = []

        def walk(node: Node, path: str, slot: bool, article: bool) -> None:
            slot, article = slot or path in slots, article or node is tree.article
            also = whole if article or not tree.article else whole and node.tag == "h1"
            also = also or article and node.tag in HEADINGS
            for part in node.parts:
                if isinstance(part, str):
                    if slot or also:
                        found.append((part, slot))
                elif not part.furniture:
                    walk(part, f"{path}/{part.label}", slot, article)

        walk(tree.root, tree.root.label, False, False)
        return found

    found = read(whole=False)
    if not any(slot for _, slot in found):
        found = read(whole=True)
    return "\n".join(text for text, _ in found)


def _wrappers(pages: DataFrame) -> DataFrame:
    """``(host, slots)``, from all pages of each host."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Node] = {}

        def packed() -> pd.DataFrame:
            rows = [(host, json.dumps(_packed(template))) for host, template in held.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["host", "template"])

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                page = _template(Tree(html).root)
                if host in held:
                    _overlay(held[host], page)
                else:
                    held[host] = page
                if len(held) >= HELD_TEMPLATES:
                    yield packed()
        yield packed()

    def of_host(rows: pd.DataFrame) -> pd.DataFrame:
        template = _laid_over(_unpacked(json.loads(t)) for t in sorted(rows["template"]))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "slots": [json.dumps(_slots(template))]})

    # Pages without any text say nothing about the template.
    partials = pages.where("html != ''").select("host", "html").mapInPandas(partial, "host string, template string")
    return saved(partials.groupBy("host").applyInPandas(of_host, "host string, slots string"), "wrappers")


@lru_cache(maxsize=1_000)
def _slot_set(slots: str) -> frozenset[str]:
    return frozenset(json.loads(slots))


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    Character references are decoded, white space inside a block is one space
    and blocks are lines. Null or empty pages have an empty text. Pages without
    a host are treated as one host. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_of(pages[url_col]), r"^[^/?#]*//([^/?#]*)", 1))
    html = text_of(pages[html_col])
    rows = pages.select(
        pages[id_col].alias("page_id"), pages[url_col].alias("url"), host.alias("host"), html.alias("html")
    )

    @F.pandas_udf("string")
    def text(html: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series([content(h, _slot_set(s)) for h, s in zip(html, slots)], dtype=object)

    return rows.join(_wrappers(rows), "host", "left").select(
        "page_id", "url", text("html", F.coalesce("slots", F.lit("[]"))).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))
