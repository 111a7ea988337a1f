"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page's element tree is aligned with
one reference page of its host by simple tree matching. Text that stays the same
at a place is template, and the element that holds nearly all text that varies is
the host's content slot. A page's main text is what stands in that slot. If the
page marks its article, the mark sets where the text begins and ends. Elements
whose tag, role or class says that they are no article (menus, adverts, comments
and the like) are left out first.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches, staged

LEAST_PAGES = 5
TEMPLATE_SHARE = 0.5
SLOT_SHARE = 0.7
CACHED_REFERENCES = 100

# Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head nav footer aside form button select option dialog menu iframe object svg math canvas audio video map".split()
)
# Whole names in class, id or role that mark an element as something else than the article.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar main-nav site-nav main-menu main-navigation "
    "site-navigation sidebar complementary aside widget widgets related recommended trending "
    "footer site-footer page-footer contentinfo copyright legal disclaimer "
    "comment comments respond replies disqus "
    "cookie cookies consent gdpr notice notification alert popup modal overlay "
    "share sharing social newsletter subscribe subscription signup login search form".split()
)
# Names of page headers; inside an article they are its own header.
HEADER_NAMES = frozenset("header masthead banner site-header page-header".split())
# First parts of longer names that mean the same as alone, such as cookie-notice.
DROPPED_PREFIXES = tuple(
    f"{name}-" for name in "ad ads advert advertisement sponsored cookie cookies gdpr newsletter breadcrumb disqus comment share related".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends an open one of the same group.
SIBLING_TAGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
ARTICLE_TAGS = ("article", "main")
# Elements that can hold a whole article.
SLOT_TAGS = frozenset(("#page", "html", "body", "section", "div", "td", *ARTICLE_TAGS))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


class Element:
    """An element with its child elements and text blocks, in page order."""

    __slots__ = ("children", "dropped", "tag")

    def __init__(self, tag: str, dropped: bool = False) -> None:
        self.tag, self.dropped, self.children = tag, dropped, []


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = {name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    if tag in ARTICLE_TAGS:
        return any(name in ("comment", "comments") or name.startswith("comment-") for name in names)
    if _HIDDEN.search(attributes):
        return True
    return any(
        name in DROPPED_NAMES or name in HEADER_NAMES and not in_article or name.startswith(DROPPED_PREFIXES) for name in names
    )


def parse_page(page: str | None) -> Element:
    """Tree of a page without dropped elements; white space in a block is one space.

    Missing end tags are supplied as browsers do for paragraphs and list items;
    stray end tags are ignored. An element that holds the marked article is not
    dropped: if articles are marked in dropped elements alone, they count if
    they hold more text than the rest of the page.
    """
    root = _parse(page, False)
    if _slots(root, "article") or not _ARTICLE.search(page or ""):
        return root
    freed = _parse(page, True)
    sizes = [sum(len(t) for slot in article_slots(tree) or [tree] for t in text_blocks(slot)) for tree in (root, freed)]
    return freed if sizes[1] > sizes[0] else root


def _parse(page: str | None, free_articles: bool) -> Element:
    """Tree of a page; ``free_articles`` takes marked articles out of the dropped elements around them."""
    root = Element("#page")
    stack, text, at = [root], [], 0
    page = page or ""

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            next(e for e in reversed(stack) if not e.dropped).children.append(block)
        text.clear()

    def add_text(piece: str) -> None:
        if piece and not stack[-1].dropped:
            text.append(html.unescape(piece) if "&" in piece else piece)

    def close(tags: str | tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                if stack[depth].tag not in INLINE_TAGS:
                    end_block()
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    for token in _TOKEN.finditer(page):
        add_text(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        if token[2] or token[5]:
            if tag not in INLINE_TAGS or any(e.tag == tag for e in stack):
                close((tag,))
            continue
        if tag in SIBLING_TAGS:
            close(tuple(SIBLING_TAGS[tag].split()), frozenset(("ul", "ol", "dl", "table", *ARTICLE_TAGS)))
        elif tag in ENDS_PARAGRAPH:
            close(("p",), frozenset(("td", "li", *ARTICLE_TAGS)))
        attributes = token[4] or token[7] or ""
        freed = free_articles and tag in ARTICLE_TAGS
        dropped = stack[-1].dropped and not freed or _is_dropped(tag, attributes, any(e.tag in ARTICLE_TAGS for e in stack))
        if tag in INLINE_TAGS and not dropped:
            continue
        if tag not in INLINE_TAGS:
            end_block()
        if tag not in VOID_TAGS and not attributes.endswith("/"):
            element = Element(tag, dropped)
            if not dropped:
                next(e for e in reversed(stack) if not e.dropped).children.append(element)
            stack.append(element)
    add_text(page[at:])
    while len(stack) > 1:
        end_block()
        stack.pop()
    end_block()
    return root


def _slots(element: Element, tag: str) -> list[Element]:
    """Outermost elements of a tag, in page order."""
    found, waiting = [], [element]
    while waiting:
        one = waiting.pop()
        if one.tag == tag:
            found.append(one)
        else:
            waiting.extend(child for child in reversed(one.children) if isinstance(child, Element))
    return found


def article_slots(root: Element) -> list[Element]:
    """Elements that a page marks as its article; none if it marks none."""
    return next((found for tag in ARTICLE_TAGS if (found := _slots(root, tag))), [])


def text_blocks(element: Element) -> Iterator[str]:
    """Text blocks below an element in page order."""
    waiting = element.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            yield child
        else:
            waiting.extend(reversed(child.children))


def _finished(step: Generator) -> object:
    """The result of a function that yields its own further calls; they wait in a list, however deep they go."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


class Node:
    """An element or text block in the outline of a page.

    ``number`` is its place in page order; the ``size`` nodes from there on are
    the node and all below it. Equal ``shape`` means equal tags below, equal
    ``reading`` equal tags and texts.
    """

    __slots__ = ("children", "item", "number", "reading", "shape", "size", "tag")

    def __init__(self, item: Element | str, number: int) -> None:
        self.item, self.number, self.children = item, number, []
        self.tag = "#text" if isinstance(item, str) else item.tag


def outline(root: Element) -> list[Node]:
    """All nodes of a tree in page order."""
    nodes, waiting = [], [(None, root)]
    while waiting:
        above, item = waiting.pop()
        node = Node(item, len(nodes))
        nodes.append(node)
        if above:
            above.children.append(node)
        if isinstance(item, Element):
            waiting.extend((node, child) for child in reversed(item.children))
    for node in reversed(nodes):
        below = node.children
        node.size = 1 + sum(child.size for child in below)
        node.shape = hash((node.tag, *[child.shape for child in below]))
        node.reading = hash((node.tag, *[child.reading for child in below])) if node.tag != "#text" else hash(node.item)
    return nodes


def _paired_ends(a: list[Node], b: list[Node]) -> tuple[list[tuple[Node, Node]], list[Node], list[Node]]:
    """Pairs of like nodes at both ends of two lists, and what is left between them.

    Some best alignment holds these pairs, as nothing matches a node better than its like.
    """
    pairs, start, a_end, b_end = [], 0, len(a), len(b)
    for look in (attrgetter("reading", "shape"), attrgetter("shape")):
        while start < a_end and start < b_end and look(a[start]) == look(b[start]):
            pairs.append((a[start], b[start]))
            start += 1
        while start < a_end and start < b_end and look(a[a_end - 1]) == look(b[b_end - 1]):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a[a_end], b[b_end]))
    return pairs, a[start:a_end], b[start:b_end]


def aligned_nodes(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: pairs of nodes at the same place of two trees.

    Two elements match if their tags do; their children are then aligned in
    order so that as many nodes as possible match below them.
    """
    known = {}

    def score(a: Node, b: Node) -> Generator:
        if a.tag != b.tag:
            return 0
        if a.shape == b.shape:
            return a.size
        key = a.shape, b.shape
        if key not in known:
            pairs, a_rest, b_rest = _paired_ends(a.children, b.children)
            rest = (yield align(a_rest, b_rest))[0] if a_rest and b_rest else 0
            known[key] = 1 + sum(one.size for one, _ in pairs) + rest
        return known[key]

    def align(a: list[Node], b: list[Node]) -> Generator:
        """The best score of two lists and, packed in bits for each node of ``a``, where it is reached without the
        node and where without the other list's."""
        shapes = {other.shape: other for other in b}
        numbers = {shape: number for number, shape in enumerate(shapes)}
        places, gains, steps = np.array([numbers[other.shape] for other in b]), {}, []
        best = np.zeros(len(b) + 1, np.int64)
        for one in a:
            if one.shape not in gains:
                found = []
                for other in shapes.values():
                    found.append((yield score(one, other)))
                gains[one.shape] = np.array(found)
            above, best = best, np.zeros_like(best)
            np.maximum.accumulate(np.maximum(above[1:], above[:-1] + gains[one.shape][places]), out=best[1:])
            steps.append((np.packbits(best == above), np.packbits(best[1:] == best[:-1])))
        return int(best[-1]), steps

    def is_set(bits: np.ndarray, place: int) -> bool:
        return bool(bits[place >> 3] >> (7 - (place & 7)) & 1)

    found, waiting = [], [(page, reference)]
    while waiting:
        pair = waiting.pop()
        found.append(pair)
        pairs, a, b = _paired_ends(pair[0].children, pair[1].children)
        waiting.extend(pairs)
        if not a or not b:
            continue
        steps, i, j = _finished(align(a, b))[1], len(a), len(b)
        while i and j:
            without_a, without_b = steps[i - 1]
            if is_set(without_a, j):
                i -= 1
            elif is_set(without_b, j - 1):
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((a[i], b[j]))
    return found


def aligned_texts(page: Element, reference: Element) -> list[tuple[int, int]]:
    """Pairs of text blocks, numbered in page order, at the same place of two trees."""
    trees = [outline(tree) for tree in (page, reference)]
    numbers = [{node.number: n for n, node in enumerate(node for node in tree if node.tag == "#text")} for tree in trees]
    pairs = aligned_nodes(trees[0][0], trees[1][0])
    return sorted((numbers[0][a.number], numbers[1][b.number]) for a, b in pairs if a.tag == "#text")


def _reference(known: dict[str, Node], host: str, page: str) -> Node:
    """Outline of a host's reference page; the latest ones are kept."""
    if host not in known:
        if len(known) >= CACHED_REFERENCES:
            known.clear()
        known[host] = outline(parse_page(page))[0]
    return known[host]


def _varying_text(nodes: list[Node], pairs: list[tuple[Node, Node]]) -> Iterator[tuple[int, int, int, int]]:
    """Per matched element that can hold an article: its number in the reference and the characters
    of all text, of text unlike the reference's and of such headlines in it."""
    same = {a.number for a, b in pairs if a.tag == "#text" and a.item == b.item}
    sums = [(0, 0, 0)] * len(nodes)
    for node in reversed(nodes):
        if node.tag == "#text":
            size = len(node.item)
            sums[node.number] = size, 0 if node.number in same else size, 0
        else:
            size, varying, headline = (sum(column) for column in zip((0, 0, 0), *[sums[c.number] for c in node.children], strict=True))
            sums[node.number] = size, varying, varying if node.tag == "h1" else headline
    for a, b in pairs:
        if a.tag in SLOT_TAGS:
            yield b.number, *sums[a.number]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, its ``reference`` page, the reference's ``template`` blocks and its content ``slot``.

    ``pages`` has ``host``, ``page_id`` and ``html``. The reference is the page
    with the smallest page_id; blocks and slot are numbers in its outline. A
    block is template if it reads the same on at least ``TEMPLATE_SHARE`` of the
    host's pages and on ``LEAST_PAGES`` of them. The slot is the innermost
    element with at least ``SLOT_SHARE`` of the text, and of the headlines, that
    vary between the host's pages; if none vary, of all text. All pages are
    aligned; only sums per node of a reference are shuffled.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = {}
        for batch in batches:
            found = defaultdict(lambda: [0, 0, 0, 0])
            for host, page, reference in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "reference")), strict=True):
                nodes = outline(parse_page(page))
                pairs = aligned_nodes(nodes[0], _reference(references, host, reference))
                for a, b in pairs:
                    if a.tag == "#text" and a.item == b.item:
                        found[host, b.number, True][0] += 1
                for number, *sizes in _varying_text(nodes, pairs):
                    sums = found[host, number, False]
                    sums[:] = [n + more for n, more in zip(sums, (1, *sizes), strict=True)]
            columns = zip(*((*key, *sums) for key, sums in found.items()), strict=True) if found else [[]] * 7
            kinds = (pa.string(), pa.int32(), pa.bool_(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["host", "node", "is_text", "n", "size", "varying", "headline"],
            )

    stored = pages.where("html <> '' AND host IS NOT NULL")
    references = staged(stored.groupBy("host").agg(F.min_by("html", "page_id").alias("reference")), "references")
    found = stored.join(references, "host").select("host", "html", "reference").mapInArrow(
        align, "host string, node int, is_text boolean, n long, size long, varying long, headline long"
    )
    sums = [F.sum(c).alias(c) for c in ("n", "size", "varying", "headline")]
    found = staged(found.groupBy("host", "node", "is_text").agg(*sums), "alignments")
    whole = found.where("node = 0").select("host", *[F.col(c).alias(f"all_{c}") for c in ("n", "size", "varying", "headline")])
    is_template = F.col("is_text") & (F.col("n") >= LEAST_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("all_n"))
    is_around = ~F.col("is_text") & (F.col("headline") >= SLOT_SHARE * F.col("all_headline")) & F.when(
        F.col("all_varying") > 0, F.col("varying") >= SLOT_SHARE * F.col("all_varying")
    ).otherwise(F.col("size") >= SLOT_SHARE * F.col("all_size"))
    wrappers = found.join(whole, "host").groupBy("host").agg(
        F.collect_list(F.when(is_template, F.col("node"))).alias("template"),
        F.max(F.when(is_around, F.col("node"))).alias("slot"),
    )
    return staged(references.join(wrappers, "host"), "wrappers")


def main_text(page: str | None, reference: Node | None = None, template: frozenset[int] = frozenset(), slot: int | None = None) -> str:
    """Text in a page's content slot, without the host's template; blocks are joined by one space.

    Marked articles are taken whole, those outside the slot only if they hold
    too much text for a by-matter. A page without the slot is taken whole.
    """
    tree = parse_page(page)
    nodes = outline(tree)
    pairs = aligned_nodes(nodes[0], reference) if reference else []

    def texts(elements: list[Node]) -> list[Node]:
        return [n for e in elements for n in nodes[e.number : e.number + e.size] if n.tag == "#text"]

    def length(elements: list[Node]) -> int:
        return sum(len(n.item) for n in texts(elements))

    slots = [a for a, b in pairs if b.number == slot]
    marks = {id(element) for element in article_slots(tree)}
    marked = [n for n in nodes if id(n.item) in marks]
    if marked:
        within = [m for m in marked if any(m.number < s.number + s.size and s.number < m.number + m.size for s in slots)]
        return " ".join(n.item for n in texts(within if length(within) >= SLOT_SHARE * length(marked) else marked))
    constant = {a.number for a, b in pairs if b.number in template and a.item == b.item}
    return " ".join(n.item for n in texts(slots if length(slots) else nodes[:1]) if n.number not in constant)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page.

    Blocks are joined by one space. A null or empty html gives an empty text.
    Rows that repeat a page_id, or have none, each get a row; pages without a
    host in their url are judged by their own elements alone. Other columns are
    not read.
    """
    bound_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = {}
        for batch in batches:
            found = []
            columns = ("host", "html", "reference", "template", "slot")
            for host, page, reference, template, slot in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                model = _reference(references, host, reference) if reference else None
                found.append(main_text(page, model, frozenset(template or ()), slot))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"]
            )

    return pages.join(induce_wrappers(pages), "host", "left").mapInArrow(read, "page_id long, url string, text string")
