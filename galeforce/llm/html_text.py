"""Main text of web pages, through wrappers inferred for each host.

A wrapper is a regular expression without alternatives over a page's tags and
texts. It starts as the first sample page of a host, with repeated parts folded
into groups. Each further page is aligned with it: texts that differ become
slots, parts that only one side has become optional groups. The texts that stay as
they are may belong to the host's template. They do if they stand at the same place
on at least half of its different articles, counted over all pages.

Every page is matched with its host's wrapper. Its main text runs from the first to
the last text that isn't of the template, with everything between, so that a heading
that all articles share stays. What tags and classes mark as a menu, an advert, a
comment and the like never counts, and an ``article`` or ``main`` element is all there
is where a page has one.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, stored, text_slices, whole_groups
from galeforce.llm.url_rules import host_of

SLICE_BYTES = 8 << 20
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*"
    r"(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: the next of its kind ends them.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold no other parts of a page.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre address summary option".split())
#: Elements that never hold the main text.
ASIDE = frozenset("head title nav header footer aside menu button select dialog".split())
#: Words in a class, id or role that mark any element, and those that mark only larger parts of a page.
ASIDE_WORDS = re.compile(
    r"(?i)(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|breadcrumbs?|comment(?!ar)\w*|disqus|cookie\w*|newsletter\w*)(?:$|[\s_-])")
ASIDE_PARTS = re.compile(
    r"(?i)(?:^|[\s_-])(banner|nav\w*|menu\w*|footer\w*|sidebar\w*|widget\w*|replies|consent|notices?|subscribe|related|share"
    r"|sharing|social|popup|modal|complementary|contentinfo)(?:$|[\s_-])")
COMMENT = re.compile(r"(?i)(?:^|[\s_-])(comment(?!ar)\w*|reply|replies)(?:$|[\s_-])")
NAMED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
ARTICLE = frozenset(("article", "main"))
#: Different articles that must agree before a text counts as part of the host's template.
TEMPLATE_PAGES = 4
#: Stands for the page itself where its texts are counted.
WHOLE_PAGE = 0


class Element(NamedTuple):
    """An open element: its place in the page's list of elements, and what its tag says."""

    parent: int
    name: str
    path: int  # of the names and marks of all elements around it
    aside: str  # "", "never" for parts without main text, "unless" for those that may be around all of it


class Piece(NamedTuple):
    """A tag or a text of a page, or a part of a wrapper; ``path`` names the open elements."""

    kind: str  # "tag", "text", "slot", "many" or "maybe"
    value: object
    path: int
    element: int = 0

    @property
    def shape(self) -> tuple:
        """What must be equal for two pieces to align."""
        if self.kind in ("text", "slot"):
            return ("text", self.path)
        return (self.kind, self.value if self.kind == "tag" else tuple(x.shape for x in self.value))


def aside_of(name: str, marks: str, in_article: bool) -> str:
    if name in ASIDE:
        return "" if name == "header" and in_article else "never"  # of an article: its title
    if name in ("html", "body", "main"):
        return ""
    if name == "article":
        return "never" if COMMENT.search(marks) else ""
    if name == "form" or ASIDE_WORDS.search(marks) or name not in BLOCKS and ASIDE_PARTS.search(marks):
        return "unless"
    return ""


class Page:
    """A page's elements and, in order, its tags and texts, without comments, scripts and styles."""

    def __init__(self, page: str) -> None:
        self.elements = [Element(-1, "", 0, "")]
        self.pieces: list[Piece] = []
        opened, places, articles = [0], {}, 0  # open elements, where each name is open, open articles
        at = 0

        def close(down_to: int) -> int:
            closed = 0
            while len(opened) > down_to:
                name = self.elements[opened.pop()].name
                places[name].pop()
                closed += name in ARTICLE
            return closed

        for token in TOKEN.finditer(page):
            if token.start() > at:
                self.add("text", page[at:token.start()], opened[-1])
            at = token.end()
            name = (token["name"] or "").lower()
            if not name:
                continue
            self.add("tag", ("/" if token["close"] else "") + name, opened[-1])
            if name in EMPTY or name in INLINE:
                continue
            if token["close"]:
                if places.get(name):
                    articles -= close(places[name][-1])
                continue
            if name in SELF_ENDING and self.elements[opened[-1]].name == name:
                close(len(opened) - 1)
            marks = " ".join(x.strip("\"'") for x in NAMED.findall(token["attributes"])) if token["attributes"] else ""
            parent = opened[-1]
            path = zlib.crc32(f"{name} {re.sub('[0-9]+', '', marks)}".encode("utf-8", "surrogatepass"), self.elements[parent].path)
            places.setdefault(name, []).append(len(opened))
            opened.append(len(self.elements))
            self.elements.append(Element(parent, name, path, aside_of(name, marks, articles > 0)))
            articles += name in ARTICLE
        if at < len(page):
            self.add("text", page[at:], opened[-1])
        self.judge()

    def add(self, kind: str, value: str, element: int) -> None:
        self.pieces.append(Piece(kind, value, self.elements[element].path, element))

    def gathered(self, sizes: list[int]) -> list[int]:
        """Sums of ``sizes`` over each element and all inside it."""
        totals = list(sizes)
        for i in range(len(totals) - 1, 0, -1):
            totals[self.elements[i].parent] += totals[i]
        return totals

    def judge(self) -> None:
        """Find the elements that can hold main text, and those of them in an article."""
        own = [0] * len(self.elements)
        for x in self.pieces:
            if x.kind == "text":
                own[x.element] += len(x.value)
        text = self.gathered(own)
        heads = self.gathered([int(e.name in ARTICLE and not e.aside or e.name == "h1") for e in self.elements])
        self.open, self.in_article = [True], [False]
        for i, e in enumerate(self.elements[1:], 1):
            # a form or a marked part around the article itself is no aside
            around = heads[i] or e.name == "form" and 2 * text[i] > text[0]
            self.open.append(self.open[e.parent] and (not e.aside or e.aside == "unless" and bool(around)))
            self.in_article.append(self.in_article[e.parent] or e.name in ARTICLE)
        if any(x.kind == "text" and self.open[x.element] and self.in_article[x.element] and x.value.strip() for x in self.pieces):
            self.open = [a and b for a, b in zip(self.open, self.in_article)]
        else:
            self.in_article = [False] * len(self.elements)

    def texts(self) -> Iterator[Piece]:
        """The texts that can be main text."""
        return (x for x in self.pieces if x.kind == "text" and self.open[x.element] and x.value.strip())

    def keys(self) -> list[int]:
        """A hash of each of these texts with its path, white space aside."""
        return [text_key(x) for x in self.texts()]


def hashed(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def text_key(x: Piece) -> int:
    return hashed(f"{x.path} {' '.join(x.value.split())}")


def merged(old: Piece, new: Piece) -> Piece:
    """What accepts both of two pieces of one shape: where their texts differ, there is a slot."""
    if old.kind in ("many", "maybe"):
        return old._replace(value=tuple(merged(a, b) for a, b in zip(old.value, new.value)))
    return old._replace(kind="slot", value=None) if old.kind == "text" and old.value != new.value else old


def folded(pieces: list[Piece], widest: int = 12) -> list[Piece]:
    """Fold parts that repeat one after the other into repeated groups, short parts first."""
    for width in range(1, widest + 1):
        shapes = [x.shape for x in pieces]
        out, i = [], 0
        while i < len(pieces):
            end = i + width
            while shapes[i:i + width] == shapes[end:end + width] and end + width <= len(pieces):
                end += width
            if end > i + width:
                part = pieces[i:i + width]
                for at in range(i + width, end, width):
                    part = [merged(a, b) for a, b in zip(part, pieces[at:at + width])]
                out.append(part[0] if width == 1 and part[0].kind == "many" else Piece("many", tuple(part), part[0].path))
                i = end
            else:
                out.append(pieces[i])
                i += 1
        pieces = out
    return pieces


def aligned(wrapper: list[Piece], page: list[Piece]) -> list[Piece]:
    """Widen a wrapper so that it also accepts a page."""
    inner = [x.value[0] if x.kind == "maybe" and len(x.value) == 1 else x for x in wrapper]
    out: list[Piece] = []
    matcher = SequenceMatcher(None, [x.shape for x in inner], [x.shape for x in page], autojunk=False)
    for what, a, b, c, d in matcher.get_opcodes():
        if what == "equal":
            for old, piece, new in zip(wrapper[a:b], inner[a:b], page[c:d]):
                both = merged(piece, new)
                out.append(both if old is piece else old._replace(value=(both,)))
            continue
        for part in (wrapper[a:b], page[c:d]):
            out += [x if x.kind == "maybe" else Piece("maybe", (x,), x.path) for x in part]
    return out


def leaves(wrapper: Iterable[Piece]) -> Iterator[Piece]:
    """The texts and slots of a wrapper, those in groups too."""
    for x in wrapper:
        if x.kind in ("many", "maybe"):
            yield from leaves(x.value)
        elif x.kind != "tag":
            yield x


def fixed_texts(wrapper: list[Piece]) -> set[int]:
    """Keys of the texts that a wrapper holds as they are, at places without a slot."""
    texts = list(leaves(wrapper))
    varying = {x.path for x in texts if x.kind == "slot"}
    return {text_key(x) for x in texts if x.path not in varying}


def infer_wrapper(pages: list[str]) -> list[Piece]:
    """The wrapper that accepts all of a host's sample pages."""
    wrapper: list[Piece] = []
    for page in dict.fromkeys(pages):
        read = Page(page)
        pieces = folded([x for x in read.pieces if read.open[x.element] and (x.kind == "tag" or x.value.strip())])
        wrapper = aligned(wrapper, pieces) if wrapper else pieces
    return wrapper


def main_text(page: str, template: frozenset[int]) -> str:
    """The texts from the first to the last one outside the template, blocks joined by a space."""
    read = Page(page)
    own = [i for i, x in enumerate(read.pieces) if x.kind == "text" and read.open[x.element] and x.value.strip()
           and not (template and text_key(x) in template)]
    out = []
    for x in read.pieces[own[0]:own[-1] + 1] if own else ():
        if x.kind == "tag":
            out.append("" if x.value.lstrip("/") in INLINE else " ")
        elif read.open[x.element]:
            out.append(html.unescape(x.value))
    return " ".join("".join(out).split())


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the keys of its ``template`` texts: those on at least half of its different articles.

    Pages with the same longest text hold the same article and count once.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, SLICE_BYTES, "html"):
            read = [Page(page) for page in texts.to_pylist()]
            longest = [hashed(max((" ".join(x.value.split()) for x in page.texts()), key=len, default="")) for page in read]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(longest, pa.int64()),
                                              pa.array([[WHOLE_PAGE, *page.keys()] for page in read], pa.list_(pa.int64()))],
                                             names=["host", "article", "keys"])

    found = map_arrow(pages.where("host is not null").select("host", "html"), keys,
                      "host string, article long, keys array<long>")
    different = found.select("host", "article", F.explode("keys").alias("key")).distinct()
    counts = stored(different.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= TEMPLATE_PAGES), "text-counts")
    totals = counts.where(F.col("key") == WHOLE_PAGE).select("host", F.col("n").alias("articles"))
    return counts.where(F.col("key") != WHOLE_PAGE).join(totals, "host").where("2 * n >= articles").select("host", "key")


def host_wrappers(pages: DataFrame, sample: int = 6) -> DataFrame:
    """``host`` and the ``key`` of each text that its wrapper holds as it is, from ``sample`` pages of each host."""
    chosen = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    ids = pages.select("host", "page_id").withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= sample)
    ids = stored(ids.drop("n"), "sample-pages")  # of known size, so that Spark need not shuffle all pages
    rows = pages.select("page_id", "html").where("page_id is not null").join(ids, "page_id")

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            samples: dict[str, list[str]] = {}
            for host, page in zip(table.column("host").to_pylist(), table.column("html").to_pylist()):
                samples.setdefault(host, []).append(page or "")
            found = [(host, key) for host, own in samples.items() for key in sorted(fixed_texts(infer_wrapper(own)))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())],
                                             names=["host", "key"])

    rows = rows.select(F.xxhash64("host").alias("group"), "host", "page_id", "html")
    return map_arrow(rows.repartition("group").sortWithinPartitions("group", "page_id"), infer,
                     "host string, key long")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. A NULL or empty page
    has an empty text. Pages without a host share one wrapper. Rows that repeat a
    page_id are extracted each.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, SLICE_BYTES, "html"):
            found = [main_text(page, frozenset(own or ())) for page, own in zip(texts.to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string()),
                                              pa.array([len(x) for x in found], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host"))
    template = host_templates(pages).join(host_wrappers(pages), ["host", "key"], "left_semi")
    template = stored(template.groupBy("host").agg(F.collect_list("key").alias("template")), "templates")
    rows = pages.join(template, "host", "left").select("page_id", "url", "html", "template")
    return map_arrow(rows, extract, "page_id long, url string, text string, n_chars long")
