"""Main text of web pages, by deducing each site's template.

Pages of one host share a template: its elements and fixed texts occur the same
number of times on the same pages.  Tokens with equal occurrence vectors form a
class; classes that cover most pages of the host, and whose parents are in the
template too, make up the template.  What remains of a page are the slots between
template tokens, and fixed headings right above such a slot.  A slot is main text unless
an element around it marks it as a menu, header, footer, sidebar, notice, advert, form or
comment; where a page has slots in an article element, only those count.

A wrapper around the whole page may be a form, or named for the sidebar next to the text.
So an article is judged by the marks inside it, texts count if they have as few marks as
the page's least marked headings and paragraphs, and of several articles those in the
fewest marked elements count.

An occurrence vector is compared through a hash combined over the pages, so a host
with very many pages is counted by partial aggregates and never gathered.  Pages of a
host with the same slots are copies and count once, or their text would look fixed.

Defined results: null and empty pages have an empty text.  Pages of hosts with fewer
than three different pages have no fixed texts to remove.  A null url is a host of its own.
Repeated rows are extracted each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.operators.skew import hot_threshold, lookup_join
from kgrank.session import scratch_path, shuffle_partitions

#: A class counts when it has this many pages at least, and half of the host's.
LEAST_PAGES = 3

# What a page leaves open runs to its end, so no start is tried twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that flow within a line and so don't end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements without a closing tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never main text.
ASIDE = set("nav footer aside button menu dialog head".split())
#: Elements that hold prose, which tell how marked a page's main text is.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Headings of a part of a text.
PART_HEADINGS = set("h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark an element as no main text.
ROLES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|side-?bar|"
                   r"footer|cookies?|consent|notice|alert|newsletter|subscribe|popup|modal|share|"
                   r"social|related|comments?|replies|disqus|respond|login|search)(?:$|[\s_-])", re.I)
#: Words that mark the head of a site; in an article they name its own.
HEADS = re.compile(r"(?:^|[\s_-])(?:banner|header|masthead)(?:$|[\s_-])", re.I)
#: Comments, whose articles are no main text either; "with-comments" only says that a page has some.
COMMENTS = re.compile(r"(?:^|\s)(?!(?:has|with|no|without)[_-])(?:\S*[_-])?(?:comments?|replies|disqus|respond)"
                      r"(?:$|[\s_-])", re.I)
#: Elements that the start of a like one closes.
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
              "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
              "p pre section table ul".split())


class Block(NamedTuple):
    """A block of text: its element and that element's place, as a hash of the path to it."""

    element: str
    path: bytes
    text: str
    #: Marked elements around the block's article; None outside articles.
    article: int | None
    #: Marked elements around the block, within its article if it has one.
    marks: int


class _Open(NamedTuple):
    name: str
    path: bytes
    article: int | None
    marks: int
    never: bool  # never main text
    block: int  # where in the stack the nearest element that ends a line is


def _below(path: bytes, name: str) -> bytes:
    return blake2b(path + name.encode("utf-8", "surrogatepass"), digest_size=8).digest()


def blocks(page: str | None) -> Iterator[Block]:
    """Each block of text that may be main text, in page order.  Time and memory grow with the page's length."""
    page = page or ""
    stack = [_Open("", b"", None, 0, False, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    where, at = stack[0], 0

    def close(depth: int) -> None:
        opened.subtract(x.name for x in stack[depth:])
        del stack[depth:]

    def finished() -> Iterator[Block]:
        text = "" if where.never else _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield Block(where.name, where.path, text, where.article, where.marks - (where.article or 0))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            if not parts:
                where = stack[stack[-1].block]
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from finished()
        if token[2]:
            if opened[name] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
        elif name not in EMPTY and not token[4].endswith("/"):
            ends = _CLOSED_BY.get(name, set()) | ({"p"} if name in _ENDS_P else set())
            while stack[stack[-1].block].name in ends:
                close(stack[-1].block)
            around = stack[-1]
            marks = " ".join(x.strip("\"'") for x in _MARKS.findall(token[4])) if token[4] else ""
            article = name in ("article", "main")
            if article or name in ("html", "body"):
                marks = ""  # they name the page, not its place in the template
            outside = around.article is None
            never = around.never or name in ASIDE or (name == "header" and outside) or bool(COMMENTS.search(marks))
            marked = around.marks + bool(name == "form" or ROLES.search(marks) or (outside and HEADS.search(marks)))
            line = name not in INLINE
            stack.append(_Open(name, _below(around.path, f"/{name}.{_DIGITS.sub('0', marks)}") if line else around.path,
                               marked if article else around.article, marked, never, len(stack) if line else around.block))
            opened[name] += 1
    if at < len(page):
        if not parts:
            where = stack[stack[-1].block]
        parts.append(page[at:])
    yield from finished()


def unmarked(page: str | None) -> list[Block]:
    """The blocks with as few marks as the least marked prose, in articles and outside them."""
    found = list(blocks(page))
    least = {inside: min((b.marks for b in found if b.element in PROSE and (b.article is not None) == inside), default=0)
             for inside in (True, False)}
    return [b for b in found if b.marks <= least[b.article is not None]]


def _key(path: bytes, text: str | None = None) -> int:
    """A token of the template: an element by its path, or a text in it."""
    return int.from_bytes(_below(path, "" if text is None else f"\n{text}"), "big", signed=True)


#: The page as a whole, an element that every page has once.
_PAGE = _key(b"")


def main_text(page: str | None, fixed: set[int]) -> str:
    """The page's slots that are main text; ``fixed`` holds the keys of the template's texts."""
    found, above_slot = [], False
    for block in reversed(unmarked(page)):
        above_slot = _key(block.path, block.text) not in fixed or (above_slot and block.element in PART_HEADINGS)
        if above_slot:
            found.append(block)
    least = min((b.article for b in found if b.article is not None), default=None)
    return " ".join(b.text for b in reversed(found) if b.article == least)


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements and texts outside boilerplate, with how often the page has each."""
    for batch in batches:
        host, page, token, parent, times = [], [], [], [], []
        for h, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen, whole = Counter({(_PAGE, None): 1}), blake2b(digest_size=8)
            for block in unmarked(source):
                above, own = _key(block.path), _key(block.path, block.text)
                seen[above, None] += 1
                seen[own, above] += 1
                whole.update(own.to_bytes(8, "big", signed=True))
            host += [h] * len(seen)
            page += [int.from_bytes(whole.digest(), "big", signed=True)] * len(seen)
            token += [name for name, _ in seen]
            parent += [above for _, above in seen]
            times += seen.values()
        yield pa.RecordBatch.from_arrays(
            [pa.array(host, pa.string()), *(pa.array(x, pa.int64()) for x in (page, token, parent, times))],
            ["host", "page", "token", "parent", "times"])


def templates(pages: DataFrame) -> DataFrame:
    """``(host, all_pages, fixed)``: each host's rows and the keys of its fixed texts, if any, from ``(host, html)``."""
    spark = pages.sparkSession
    path = scratch_path(spark, "page-tokens")
    tokens = pages.mapInArrow(_token_rows, "host string, page long, token long, parent long, times long")
    tokens.distinct().groupBy("host", "token", "parent").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector")) \
        .filter(F.col("pages") >= LEAST_PAGES).write.parquet(path)
    stored = spark.read.parquet(path)
    different = stored.filter(F.col("token") == _PAGE).select("host", F.col("pages").alias("different"))
    classes = stored.groupBy("host", "vector", "pages").agg(F.count(F.lit(1)).alias("tokens")).join(different, "host") \
        .filter("2 * pages >= different").select("host", "vector", "pages", "tokens")
    # A text alone in its class may be there by chance; an element may not.
    valid = stored.join(classes, ["host", "vector", "pages"]).filter("tokens > 1 or parent is null")
    elements = valid.filter("parent is null").select("host", F.col("token").alias("parent"))
    # At most twice as many texts as a page has on average are on half of the pages.
    texts = valid.join(elements, ["host", "parent"]).groupBy("host").agg(F.collect_set("token").alias("fixed"))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    sizes.join(texts, "host", "left").write.parquet(f"{path}-templates")
    return spark.read.parquet(f"{path}-templates")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page, set(fixed or ())) for page, fixed in
                 zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages (page_id, url, html)``."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    sited = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    fixed = templates(sited.select("host", "html"))
    # A host with very many pages gets its template by broadcast, so its pages stay where they are.
    total = fixed.agg(F.sum("all_pages")).first()[0] or 0
    large = fixed.filter(F.col("all_pages") >= hot_threshold(total, shuffle_partitions(pages.sparkSession)))
    return lookup_join(sited, fixed, "host", large.select("host")).select("page_id", "url", "html", "fixed") \
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
