"""Extract articles from web pages with wrappers: union-free regular expressions inferred for each host."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import saved

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<!?(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[?!][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements, and words in their class, id or role, whose text is not part of an article.
ASIDE = frozenset("nav header footer aside form button head menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|"
    r"side|widget|comments?|respond|disqus|reply|replies|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|social|share|sharing|related|recommended|login|search|complementary|navigation|contentinfo)(?:$|[\s_-])",
    re.I)
#: Elements that make up running text.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot tr td th".split())
SLOT = "#text"
_MAIN = re.compile(r"(?:^|(?<=/))(?:article|main)(?:\.[^/]*)?(?=/|$)")
_ARTICLE = re.compile(r"(?:^|/)article(?:[./]|$)")


def parse(html: str) -> list[tuple[str, str]]:
    """The blocks of a page in order: (path of open elements, text), with scripts and comments left out.

    A missing end tag is supplied where an element around it ends; a paragraph also ends where a block starts.
    """
    blocks, stack, text = [], [], []

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(("/".join(stack), words))

    at = 0
    for m in _TOKEN.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or html.startswith("<!", m.start()):
            continue
        if name in INLINE:
            if name in ("br", "img"):
                text.append(" ")
            continue
        flush()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].partition(".")[0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        while stack and stack[-1].partition(".")[0] in ("p", name) and name not in ("div", "section", "ul", "ol", "blockquote"):
            stack.pop()
        if name not in VOID and not m[4].rstrip().endswith("/"):
            names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(m[4]))
            stack.append(name + "." + re.sub(r"[/.]", "-", " ".join(names.split())) if names.strip() else name)
    text.append(html[at:])
    flush()
    return blocks


@lru_cache(maxsize=4096)
def is_aside(path: str) -> bool:
    """Whether an element on ``path`` holds no article text."""
    for element in path.split("/"):
        name, _, names = element.partition(".")
        if name in ASIDE or names and name not in ("html", "body", "article", "main") and ASIDE_NAMES.search(names):
            return True
    return False


@lru_cache(maxsize=4096)
def container(path: str) -> str:
    """The element around a run of text: ``path`` without the paragraphs, lists and tables at its end, digits as #."""
    elements = path.split("/")
    while elements and elements[-1].partition(".")[0] in FLOW and not is_aside(elements[-1]):
        elements.pop()
    return re.sub(r"\d+", "#", "/".join(elements))


# A wrapper is a list of parts [path, digest of a fixed text or SLOT, repeated, optional, pages that have it].
Wrapper = list[list]


def fold(blocks: list[tuple[str, str]]) -> Wrapper:
    """The parts of one page: what comes several times on one path is a repeated group."""
    groups: dict[str, list[str]] = {}
    for path, text in blocks:
        groups.setdefault(path, []).append(text)
    return [[path, blake2b("\n\n".join(texts).encode(), digest_size=8).hexdigest(), len(texts) > 1, False, 1]
            for path, texts in groups.items()]


def align(left: Wrapper, right: Wrapper) -> list[tuple[int | None, int | None]]:
    """Pair the parts of two streams by path, in order, longest common runs first."""
    pairs, i, j = [], 0, 0
    for a, b, n in SequenceMatcher(None, [x[0] for x in left], [x[0] for x in right], autojunk=False).get_matching_blocks():
        pairs += [(k, None) for k in range(i, a)] + [(None, k) for k in range(j, b)] + [(a + k, b + k) for k in range(n)]
        i, j = a + n, b + n
    return pairs


def generalise(wrapper: Wrapper, page: Wrapper) -> Wrapper:
    """Make ``wrapper`` match ``page`` (or another wrapper) too.

    Differing texts become a slot, a part that one side lacks becomes optional, and a part that repeats on
    either side becomes repeated.
    """
    merged = []
    for i, j in align(wrapper, page):
        if i is None or j is None:
            path, text, repeated, _, pages = wrapper[i] if j is None else page[j]
            merged.append([path, text, repeated, True, pages])
        else:
            a, b = wrapper[i], page[j]
            merged.append([a[0], a[1] if a[1] == b[1] else SLOT, a[2] or b[2], a[3] or b[3], a[4] + b[4]])
    return merged


def shared_texts(wrapper: Wrapper, least_pages: int = 6) -> dict[str, str]:
    """Path and digest of the texts that are the same on all pages that have the part."""
    slots = {part[0] for part in wrapper if part[1] == SLOT}
    return {part[0]: part[1] for part in wrapper if part[0] not in slots and part[4] >= least_pages}


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrapper of the pages of one host and structure, for each of them in a batch."""
    for batch in batches:
        found: dict[tuple[str, str], Wrapper] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = fold([(container(path), text) for path, text in parse(html.as_py()) if not is_aside(path)])
            key = host, "\n".join(part[0] for part in page)
            found[key] = generalise(found[key], page) if key in found else page
        hosts, shapes = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(shapes, pa.string()), pa.array(map(json.dumps, found.values()), pa.string())],
            names=["host", "shape", "wrapper"])


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all rows of a host: first for each shape, then for one shape after the other."""
    by_shape = [reduce(generalise, map(json.loads, own)) for _, own in rows.groupby("shape")["wrapper"]]
    return pd.DataFrame({"host": rows["host"][:1], "shape": rows["shape"].min(), "wrapper": json.dumps(reduce(generalise, by_shape))})


def article(html: str, shared: dict[str, str]) -> str:
    """The article of a page, without the ``shared`` texts of its host.

    An ``article`` or ``main`` element that holds a quarter of the page's own text holds the article; otherwise all text
    that is not aside belongs to it.  Texts within an ``article`` element stay even if shared, and so does everything
    where shared texts outweigh the others, as on copies of one page.
    """
    blocks = [(path, text, container(path)) for path, text in parse(html) if not is_aside(path)]
    same = {part[0] for part in fold([(around, text) for _, text, around in blocks]) if shared.get(part[0]) == part[1]} if shared else ()
    own = [b for b in blocks if b[2] not in same or _ARTICLE.search(b[0])]
    if 2 * sum(len(b[1]) for b in own) < sum(len(b[1]) for b in blocks):
        own = blocks
    size: Counter[str] = Counter()
    for path, text, _ in own:
        size.update({path[:m.end()]: len(text) for m in _MAIN.finditer(path)})
    least = sum(len(b[1]) for b in own) / 4
    root = max((p for p in size if size[p] >= least), key=lambda p: (size[p], len(p)), default=None)
    return "\n\n".join(text for path, text, _ in own if root is None or (path + "/").startswith(root + "/"))


@lru_cache(maxsize=4096)
def _shared(wrapper: str) -> dict[str, str]:
    return shared_texts(json.loads(wrapper))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_articles(pages: DataFrame, buckets: int = 64) -> DataFrame:
    """Extract the main text of every page: page_id, url and text, one row for each row of ``pages``.

    A text holds the article's blocks in page order, joined by an empty line, with white space inside a block
    as single blanks.  Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and markup
    are left out.  Pages without a host share one wrapper.  Null and empty pages give an empty text, null ids and
    urls are returned as such, repeated rows are treated alike, further columns are not read, and no rows give none.

    All pages of a host shape its wrapper.  Tasks merge pages of equal structure first; the distinct structures of a
    host are then aligned in ``buckets`` by hash, and the results with each other, in an order that doesn't depend on
    how the table is split.  Every page is read with its host's wrapper.  Wrappers are small, so Spark broadcasts
    them where their written size allows and otherwise splits large hosts.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    wrapper = "host string, shape string, wrapper string"
    outlines = rows.select("host", "html").mapInArrow(_outlines, wrapper)
    parts = outlines.groupBy("host", F.pmod(F.xxhash64("shape"), F.lit(buckets))).applyInPandas(_merged, wrapper)
    wrappers = saved(parts.groupBy("host").applyInPandas(_merged, wrapper).drop("shape"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article(h.as_py(), _shared(w or "[]")) for h, w in zip(batch.column("html"), batch.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             names=["page_id", "url", "text"])

    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        read, "page_id bigint, url string, text string")
