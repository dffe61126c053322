"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. The block trees of a host's pages are
aligned by simple tree matching; a text that stands at the same place on nearly
all of them is template, and what varies is content. Parts that vary too but are
never the article (menus, adverts, forms, comments) go by their markup.
"""

from __future__ import annotations

import html as html_text
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import materialise
from reviewlens.operators.joins import spread

TREES = "host string, page_id long, url string, shape string, tree string, texts array<string>"
PLACED = "host string, page_id long, url string, texts array<string>, places array<long>"
SLICE = 256  # pages turned into Python objects at once
KNOWN_PAIRS = 50_000  # matches that a task remembers
MIN_PAGES = 3  # different pages needed before a repeated text counts as template; two may be versions of one article
MAX_DEPTH = 200  # elements nested deeper don't get a level of their own; their text stays
LONG_TEXT = 200  # characters that an advert or a short remark hardly has in one piece
CONSTANT = 0.9  # share of a host's pages that have the same text at one place

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
# Elements, roles and words in class or id that mark parts beside the article.
ASIDE_TAGS = frozenset("nav footer aside form head button dialog menu header".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner menu navbar nav navigation breadcrumb breadcrumbs "
    "sidebar footer cookie cookies notice notices consent popup modal newsletter subscribe share sharing social comment "
    "comments respond related".split())
# Words that say nothing of what a part holds: "site-footer" is a footer, but "related-work" no list of related pages.
PLAIN_WORDS = frozenset(
    "site main page top bottom left right header body inner outer box bar list item items link links button buttons icon icons "
    "area section block container wrapper wrap widget panel row post posts article articles story stories content primary "
    "secondary global mobile desktop fixed sticky signup form text label title count thread".split())
ARTICLE = frozenset(("article", "main"))
NEVER_ARTICLE = ASIDE_TAGS - {"form", "header"}  # forms and headers may wrap a whole page
OPEN_ENDED = frozenset("p li option dt dd tr td th".split())  # these end where the next one begins

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-zA-Z][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z0-9]+")
NO_BRACKETS = str.maketrans("()", "__")
PART = re.compile(r"([^() ]+)\(|#|\)")


class Node:
    """An element with child elements and texts; ``beside`` if it isn't part of an article.

    A text ``goes_on`` if only inline markup parts it from the next one.
    """

    __slots__ = ("beside", "children", "goes_on", "label", "shape", "tag", "text")

    def __init__(self, tag: str, label: str, beside: bool, text: str = ""):
        self.tag, self.label, self.beside, self.text = tag, label, beside, text
        self.children: list[Node] = []
        self.goes_on = False
        self.shape = "#"


def _beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS and not (tag == "header" and in_article):
        return True
    if tag in ARTICLE or tag == "body" or not attributes:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        for name_part in "".join(values).lower().split():
            if name.lower() == "role":
                found = name_part in ASIDE_ROLES
            else:
                words = {w for w in WORD.findall(name_part) if not w.isdigit()}
                found = words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS
            if found:
                return True
    return False


def _open_inline(stack: list[Node], tag: str) -> int:
    """Where the inline element that ``</tag>`` ends lies on the stack; 0 if none is open in the current block."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            return depth
        if stack[depth].tag not in INLINE and stack[depth].tag not in OPEN_ENDED:
            break
    return 0


def _melt(node: Node) -> list[Node]:
    """The node's children without those beside the article and inline ones; texts that only inline ones part become one."""
    out: list[Node] = []
    for child in node.children:
        if child.beside:
            continue
        for part in _melt(child) if child.tag in INLINE else [child]:
            if part.tag == "#text" and out and out[-1].goes_on:
                out[-1].text += part.text
                out[-1].goes_on = part.goes_on
            else:
                out.append(part)
    return out


def _tidy(node: Node) -> None:
    node.children = _melt(node)
    for child in node.children:
        if child.tag == "#text":
            child.text = " ".join(child.text.split())
        else:
            _tidy(child)
    node.children = [c for c in node.children if c.tag != "#text" or c.text]


def _keep_wrappers(root: Node) -> None:
    """Clear the mark of elements that hold the article itself, whatever their names say.

    Each text counts for the innermost marked, article or main element around it,
    by its squared length, as long paragraphs tell an article from menus and short
    remarks. The heaviest element is the article, so what lies around it is no aside.
    """
    weights: dict[tuple[Node, ...], int] = {}

    def weigh(node: Node, around: tuple[Node, ...]) -> None:
        if node.tag in NEVER_ARTICLE:
            return
        if node.beside or node.tag in ARTICLE:
            around = (*around, node)
        for child in node.children:
            if child.tag == "#text":
                weights[around] = weights.get(around, 0) + len(child.text.strip()) ** 2
            else:
                weigh(child, around)

    weigh(root, ())
    # A short text beside a short article is no article, whatever their lengths.
    named = {k: w for k, w in weights.items() if w and any(n.tag in ARTICLE for n in k)}
    if named and max(weights.values()) < LONG_TEXT ** 2:
        weights = named
    for node in max(weights.items(), key=lambda k: k[1], default=((), 0))[0]:
        node.beside = False


def parse(html: str) -> Node:
    """The tree of block elements that may be the article; inline markup melts into the text around it."""
    root = Node("#root", "#root", False)
    stack, words, at = [root], [], 0

    def flush(goes_on: bool = False) -> None:
        text, before = html_text.unescape("".join(words)), stack[-1].children
        words.clear()
        # After an inline element, an empty text keeps those on both sides of a block boundary apart.
        if text or (before and before[-1].tag in INLINE):
            before.append(Node("#text", "#", False, text))
            before[-1].goes_on = goes_on

    for token in TOKEN.finditer(html):
        if token.start() > at:
            words.append(html[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2), token.group(3), token.group(4)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            elif closing:
                if depth := _open_inline(stack, tag):
                    flush(True)
                    del stack[depth:]
            # Inside an inline element beside the article, others are kept too, so that each end tag finds its own.
            elif tag not in VOID and (_beside(tag, attributes, True) or any(n.tag in INLINE for n in stack)):
                flush(True)
                node = Node(tag, tag, _beside(tag, attributes, True))
                stack[-1].children.append(node)
                if not attributes.endswith("/") and len(stack) < MAX_DEPTH:
                    stack.append(node)
            continue
        flush()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            block = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag not in INLINE)
            if stack[block].tag == tag and tag in OPEN_ENDED:
                del stack[block:]
            elif stack[-1].tag == "p":
                stack.pop()
            node = Node(tag, tag.translate(NO_BRACKETS), _beside(tag, attributes, any(n.tag in ARTICLE for n in stack)))
            stack[-1].children.append(node)
            if not attributes.endswith("/") and len(stack) < MAX_DEPTH:
                stack.append(node)
    words.append(html[at:])
    flush()
    _keep_wrappers(root)
    _tidy(root)
    return root


def shape(node: Node) -> str:
    """The node's structure; neighbours of one shape count as one, however many there are."""
    if node.tag != "#text":
        parts = []
        for inner in map(shape, node.children):
            if not parts or parts[-1] != inner:
                parts.append(inner)
        node.shape = f"{node.label}({' '.join(parts)})"
    return node.shape


def runs(node: Node) -> list[list[Node]]:
    """Children in runs of one shape."""
    out: list[list[Node]] = []
    for child in node.children:
        if out and out[-1][0].shape == child.shape:
            out[-1].append(child)
        else:
            out.append([child])
    return out


class Matcher:
    """Simple tree matching, remembering the result for each pair of shapes."""

    def __init__(self):
        self._known: dict[tuple[str, str], tuple[int, list[tuple[int, int]]]] = {}

    def match(self, a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
        """Nodes in the largest order-keeping match of two trees, and the child runs it pairs."""
        if a.label != b.label:
            return 0, []
        key = (a.shape, b.shape)
        if key not in self._known:
            left, right = runs(a), runs(b)
            if a.shape == b.shape:
                self._known[key] = (1 + sum(self.match(x[0], x[0])[0] for x in left), [(i, i) for i in range(len(left))])
                return self._known[key]
            weight = [[self.match(x[0], y[0])[0] for y in right] for x in left]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, row in enumerate(weight, 1):
                for j, w in enumerate(row, 1):
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + w)
            pairs, i, j = [], len(left), len(right)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((i, j))
            self._known[key] = (1 + best[-1][-1], pairs[::-1])
        return self._known[key]

    def places(self, reference: Node, page: Node, path: tuple = ()) -> Iterator[tuple[tuple, Node]]:
        """Each text of ``page`` that matches ``reference``, with its place there."""
        pairs = self.match(reference, page)[1]
        left, right = runs(reference), runs(page)
        for i, j in pairs:
            for node in right[j]:
                if node.tag == "#text":
                    yield (*path, i), node
                else:
                    yield from self.places(left[i][0], node, (*path, i))


def write_tree(node: Node, texts: list[str]) -> str:
    """The tree as a string, in the form of a shape but with every node; its texts are added to ``texts``."""
    if node.tag == "#text":
        texts.append(node.text)
        return "#"
    return f"{node.label}({' '.join([write_tree(c, texts) for c in node.children])})"


def read_tree(tree: str, texts: list[str]) -> Node:
    """The tree that :func:`write_tree` or :func:`shape` wrote; texts beyond those given are empty."""
    top = Node("", "", False)
    stack, following = [top], iter(texts)
    for part in PART.finditer(tree):
        if part[0] == ")":
            stack.pop()
        elif part[0] == "#":
            stack[-1].children.append(Node("#text", "#", False, next(following, "")))
        else:
            stack[-1].children.append(Node(part[1], part[1], False))
            stack.append(stack[-1].children[-1])
    shape(top.children[0])
    return top.children[0]


def text_nodes(node: Node) -> Iterator[Node]:
    """Texts in page order."""
    if node.tag == "#text":
        yield node
    for child in node.children:
        yield from text_nodes(child)


class Aligner:
    """Finds where the texts of pages stand in the structure that is commonest on their host."""

    def __init__(self):
        self._matcher, self._references = Matcher(), {}

    def places(self, reference: str, tree: str, texts: list[str]) -> list[int | None]:
        """For each text a number for the text and its place in ``reference``; None if it has no place there."""
        if len(self._matcher._known) > KNOWN_PAIRS or len(self._references) > KNOWN_PAIRS:
            self.__init__()
        if reference not in self._references:
            self._references[reference] = read_tree(reference, [])
        page = read_tree(tree, texts)
        at = {id(node): place for place, node in self._matcher.places(self._references[reference], page)}
        number = lambda n: int.from_bytes(blake2b(f"{at[id(n)]} {n.text}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)
        return [number(n) if id(n) in at else None for n in text_nodes(page)]


def extract(pages: list[str]) -> list[str]:
    """The main text of each of one host's pages, which fit into memory; :func:`extract_pages` takes whole tables."""
    trees, contents = [parse(p) for p in pages], [[] for _ in pages]
    written = [write_tree(t, c) for t, c in zip(trees, contents)]
    shapes = Counter(shape(t) for t, c in zip(trees, contents) if c)
    different = len({tuple(c) for c in contents if c})
    if different < MIN_PAGES:
        return ["\n\n".join(c) for c in contents]
    reference, aligner = max((n, s) for s, n in shapes.items())[1], Aligner()
    placed = [aligner.places(reference, t, c) for t, c in zip(written, contents)]
    # Copies of one article would make its own text look constant, so they count once.
    seen = Counter(place for place, _ in {(p, tuple(c)) for c, places in zip(contents, placed) for p in places if p is not None})
    return ["\n\n".join(t for t, p in zip(c, places) if seen[p] < CONSTANT * different) for c, places in zip(contents, placed)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE).to_pylist()


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("host", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("shape", pa.string()),
                        ("tree", pa.string()), ("texts", pa.list_(pa.string()))])
    for rows in _slices(batches):
        for row in rows:
            tree, row["texts"] = parse(row.pop("html")), []
            row["tree"], row["shape"] = write_tree(tree, row["texts"]), shape(tree)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _place_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = Aligner()
    schema = pa.schema([("host", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("texts", pa.list_(pa.string())),
                        ("places", pa.list_(pa.int64()))])
    for rows in _slices(batches):
        for row in rows:
            reference, tree = row.pop("reference"), row.pop("tree")
            row["places"] = aligner.places(reference, tree, row["texts"]) if reference else []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of ``pages`` (page_id, url, html).

    Blocks are joined by a blank line; the text is empty if there is none. Null
    html counts as empty; pages without a url form a host of their own; repeated
    rows each give a row. Other columns are ignored. A host's template is learned
    from all its pages, so a text doesn't depend on how the pages are partitioned.
    """
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(host.alias("host"), F.col("page_id").cast("long").alias("page_id"), url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    trees = materialise(spread(rows).mapInArrow(_parse_pages, TREES), "page-trees")
    filled = trees.where("size(texts) > 0")
    common = filled.groupBy("host", "shape").count().groupBy("host").agg(F.max(F.struct("count", "shape"))["shape"].alias("reference"))
    # Copies of one article would make its own text look constant, so they count once.
    different = filled.select("host", F.xxhash64("texts").alias("content")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    hosts = materialise(common.join(different.where(F.col("pages") >= MIN_PAGES), "host"), "page-hosts")
    placed = trees.join(hosts.select("host", "reference"), "host", "left").select(
        "host", "page_id", "url", "tree", "texts", "reference").mapInArrow(_place_texts, PLACED)
    seen = placed.select("host", F.xxhash64("texts").alias("content"), F.explode("places").alias("place")).where("place IS NOT NULL").distinct()
    constant = seen.groupBy("host", "place").count().join(hosts.select("host", "pages"), "host").where(F.col("count") >= CONSTANT * F.col("pages"))
    # At most as many places as a page has texts, by and large.
    templates = materialise(constant.groupBy("host").agg(F.collect_list("place").alias("template")), "page-templates")
    varies = lambda text, at: ~F.coalesce(F.array_contains("template", F.get("places", at)), F.lit(False))
    return placed.join(templates, "host", "left").select("page_id", "url", F.array_join(F.filter("texts", varies), "\n\n").alias("text"))
