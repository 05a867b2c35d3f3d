"""Main text of web pages by two passes over their blocks.

The first pass decides what it can from where a block stands, its length, its share of linked
characters and its share of stop words. Blocks it leaves open, mostly short ones, then take the label
of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their they this to was were which will with you
aber als auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nach nicht noch sich sie sind so über und von war wie wird zu zum zur
au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous ont ou par pas plus pour qu que qui sa se ses son sur un une vous
al como con del el ella entre era esta este fue ha las lo los más me no para pero por se ser sin sobre su sus también una uno y ya
""".split())

#: A quote only opens a value right after an equals sign. What is never closed reaches to the end of the
#: page, as in browsers, so no part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe|object)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside form menu button select dialog".split())
MAIN = frozenset("article main".split())
#: Words of class and id attributes that mark parts around the article.
ASIDE = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|cookies?|consent|disqus|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""", re.I)

#: Class and id names of reader comments, which are never article text, however long they are.
COMMENTS = re.compile(r"""\b(?:class|id)\s*=\s*["']?(?:[^"'>]*?\s)?(?!(?:no|has|with|without|hide)[-_])(?:[a-z0-9]+[-_])*(?:comments?|disqus)(?:[-_](?:area|body|box|container|content|item|list|section|text|thread|wrap\w*|\d+))?(?=["'\s/>]|$)""", re.I)

LONG = 120  # characters from which a block is judged by its stop words
LINKED = 0.33  # share of linked characters from which a block is a list of links
STOPPED = 0.1  # share of stop words from which a long block is prose


class Block(NamedTuple):
    text: str
    linked: float
    outside: bool
    part: int  # number of the article element it is in, 0 if none


def blocks(page: str) -> list[Block]:
    """Texts between block-level tags, in page order, with character references decoded."""
    found: list[Block] = []
    text: list[str] = []
    links: list[str] = []
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = []  # open elements: name, outside the article, article, elements around with a word of ASIDE
    named: list[tuple[int, ...]] = []  # of each block, the last of these
    around: dict[int, tuple[int, ...]] = {0: ()}  # the same of each article
    parts, at, in_link, breaks = 0, 0, False, 0

    def close() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            linked = " ".join(html.unescape("".join(links)).split())
            found.append(Block(whole, len(linked) / len(whole), bool(stack) and stack[-1][1], stack[-1][2] if stack else 0))
            named.append(stack[-1][3] if stack else ())
        text.clear()
        links.clear()

    def add(piece: str) -> None:
        nonlocal breaks
        text.append(piece)
        if in_link:
            links.append(piece)
        if not piece.isspace():
            breaks = 0

    for tag in TOKEN.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "a":
            in_link = not tag[2] and "href" in tag[4].lower()
        if name == "br":
            text.append(" ")
            breaks += 1
            if breaks == 2:
                close()
            continue
        if name in INLINE:
            continue
        close()
        if tag[2]:
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in EMPTY and not tag[4].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
            _, outside, part, words = stack[-1] if stack else ("", False, 0, ())
            if name in MAIN:
                parts += 1
                part = parts
                around[part] = words
            elif name not in ("html", "body") and ASIDE.search(tag[4]):
                words += (tag.start(),)
            outside = outside or name in OUTSIDE or name not in ("html", "body") and COMMENTS.search(tag[4]) is not None or name in ("header", "figcaption") and not part
            stack.append((name, outside, part, words))
    if at < len(page):
        add(page[at:])
    close()
    return without_named(found, named, around) if any(named) else found


def without_named(found: list[Block], named: list[tuple[int, ...]], around: dict[int, tuple[int, ...]]) -> list[Block]:
    """Put the elements with a word of ASIDE outside, except those that hold the article with the most
    prose, or most of its prose. On a page without such an article, the whole page stands for it."""
    prose = [len(b.text) if not b.outside and decided(b) else 0 for b in found]
    sums = Counter[int]()
    for b, n in zip(found, prose):
        sums[b.part] += n
    main = max((part for part in sums if part and sums[part]), key=lambda part: sums[part], default=0)
    held = Counter[int]()
    for b, n, words in zip(found, prose, named):
        if b.part == main:
            held.update(dict.fromkeys(words, n))
    free = {*around[main], *(word for word, n in held.items() if 2 * n > sums[main])}
    return [b._replace(outside=b.outside or not free.issuperset(words)) for b, words in zip(found, named)]


def decided(block: Block) -> bool | None:
    """Whether a block is main text, or None if that is open."""
    if block.outside:
        return False
    if block.linked > LINKED:
        return None if block.part else False
    if len(block.text) < LONG:
        return None
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    return True if words and sum(w in STOP_WORDS for w in words) >= STOPPED * len(words) else None


def main_text(page: str) -> str:
    """Main blocks of a page, one a line. An open block takes the label of the nearest decided one in
    its own article element, the earlier of two that are equally near; without any it is main text if
    it stands in an article or if nothing on the page is decided to be."""
    found = blocks(page)
    labels = [decided(b) for b in found]
    nearest: list[tuple[int, bool] | None] = [None] * len(found)
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            if labels[i] is not None:
                if not (found[i].part and found[i].outside):  # an advert inside an article says nothing about its neighbours
                    last[found[i].part] = i, labels[i]
            elif (near := last.get(found[i].part)) and (nearest[i] is None or abs(near[0] - i) < abs(nearest[i][0] - i)):
                nearest[i] = near
    none = True not in labels
    return "\n".join(b.text for b, label, near in zip(found, labels, nearest)
                     if label or label is None and (near[1] if near else bool(b.part) or none))


def extract_text(pages: DataFrame, source: str = "html", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``text``, the main text of each page; null and empty pages have an empty one."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(page or "") for page in batch.column(source).to_pylist()], pa.string())]

    return add_columns(pages, compute, "text string", source, drop)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, drop=("html",)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
