"""Main text of web pages: known page furniture by markup, the rest by repetition on its host.

Text inside a page's article is its main text, and nothing beside the article is.  Menus, headers, footers, side
bars, notices, adverts, forms, scripts and comments are dropped by their tags,
classes and roles.  The text of pages without an article is judged by its host:
all such text of a host forms one suffix array, and runs of at least ``RUN``
words that occur on two or more distinct pages are boilerplate.  What they cover
is removed, and unique runs stay.  Pages are distinct if their words differ, so
copies of a page under other addresses do not make its text boilerplate.

The suffix array is cut at ``RUN`` words, where suffixes that agree already stand
together.  So it is kept as groups of equal heads, which spreads a large host over
many tasks.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.session import stored

RUN = 8
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
# Elements whose content is never text of the page.
RAW = frozenset("script style noscript template title textarea select button iframe svg math object".split())
# Those that hold no tags, so that without an end tag they reach to the end of the page.
UNPARSED = frozenset("script style title textarea iframe".split())
# Elements and names in class, id or role that mark page furniture.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
LABELS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice popup modal menu navbar navigation breadcrumb breadcrumbs "
    "sidebar complementary contentinfo footer comment comments replies share social related newsletter subscribe login search".split()
)
# Parts of names like "no-sidebar" or "ad-free", which do not name what they hold.
NEGATIONS = frozenset("no non not has have with without free hide hidden".split())
# Furniture that, next to an article, can hold articles of its own.
ASIDES = frozenset("aside nav footer comment comments replies related".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose end tag can be left out: what holds them, and which of them a start tag ends in the same parent.
CELLS, PARTS = ("td", "th"), ("thead", "tbody", "tfoot")
PARENTS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), **dict.fromkeys(CELLS, ("tr", *PARTS, "table")), "tr": (*PARTS, "table"), **dict.fromkeys(PARTS, ("table",))}
ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), **dict.fromkeys(CELLS, CELLS), "tr": (*CELLS, "tr"), **dict.fromkeys(PARTS, (*CELLS, "tr", *PARTS))}
CHILDREN = {parent: [tag for tag in PARENTS if parent in PARENTS[tag]] for parents in PARENTS.values() for parent in parents}
# A last slash that belongs to a value without quotes, so that it does not close the tag.
VALUE_SLASH = re.compile(r"=\s*[^\s\"']*/\Z")
LABEL = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def is_empty(attributes: str) -> bool:
    return attributes.endswith("/") and not VALUE_SLASH.search(attributes)


def page_tags(page: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments have no name, and raw elements end where their content does."""
    tags, lower, at, raw = [], page.lower(), 0, set(RAW)
    while mark := MARKUP.search(page, at):
        at, tag = mark.end(), (mark[2] or "").lower()
        if tag in raw and not mark[1] and not (tag in ("svg", "math") and is_empty(mark[3])):
            end = lower.find(f"</{tag}", at)
            if end >= 0:
                at = end
            elif tag in UNPARSED:
                at = len(page)
            else:
                raw.discard(tag)
        tags.append((mark.start(), at, tag, bool(mark[1]), mark[3] or ""))
    return tags


def element_ends(tags: list[tuple[int, int, str, bool, str]], size: int) -> dict[int, tuple[int, int]]:
    """For the start tag of each element that ends in a page of ``size`` characters the first tag and character after it."""
    ends: dict[int, tuple[int, int]] = {}
    opened: dict[str, list[int]] = defaultdict(list)

    def end(tag: str, after: tuple[int, int], inner: tuple[int, int]) -> None:
        start = opened[tag].pop()
        ends[start] = after
        for child in CHILDREN.get(tag, ()):
            while opened[child] and opened[child][-1] > start:
                end(child, inner, inner)

    for k, (start, stop, tag, closes, attributes) in enumerate(tags):
        here = (k, start)
        if opened["p"] and tag in BLOCKS and not (closes and tag == "p"):
            end("p", here, here)
        if closes:
            if opened[tag]:
                end(tag, (k + 1, stop), here)
        elif not is_empty(attributes):
            for other in ENDED.get(tag, ()):
                if opened[other] and opened[other][-1] > max((opened[p][-1] for p in PARENTS[other] if opened[p]), default=-1):
                    end(other, here, here)
            opened[tag].append(k)
    if opened["p"]:
        end("p", (len(tags), size), (len(tags), size))
    return ends


def label_names(attributes: str) -> set[str]:
    """The names in class, id and role, and their parts: "comment-list" is also "comment" and "list"."""
    names = " ".join("".join(m) for m in LABEL.findall(attributes)).lower().split() if "=" in attributes else []
    parts = [re.split(r"[-_]+", name) for name in names]
    return {*names, *(part for own in parts if NEGATIONS.isdisjoint(own) for part in own)}


def is_furniture(tag: str, attributes: str, in_main: bool, holds_main: bool, after_article: bool) -> bool:
    """Whether an element is page furniture.  What holds an article is not, except comments and the like that follow one or are in it."""
    if tag in ("body", "html", "article", "main"):
        return False
    names = label_names(attributes)
    if holds_main:
        return after_article and not ASIDES.isdisjoint({tag, *names})
    return tag in FURNITURE or (tag == "header" and not in_main) or not LABELS.isdisjoint(names)


def text_blocks(page: str) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, without furniture, and whether each is in its article."""
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    tags, at, main, k = page_tags(page), 0, 0, 0
    ends = element_ends(tags, len(page))
    mains = [n for n, (_, _, tag, closes, _) in enumerate(tags) if tag in ("article", "main") and not closes]
    article = next((n for n in mains if tags[n][2] == "article"), len(tags))

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, main > 0))
        parts.clear()

    while k < len(tags):
        start, end, tag, closes, attributes = tags[k]
        parts.append(html.unescape(page[at:start]))
        at = end
        if tag == "br":
            parts.append(" ")
        elif not closes and k in ends and is_furniture(tag, attributes, main > 0, bisect_right(mains, k) < bisect_left(mains, ends[k][0]), article < k):
            close()
            k, at = ends[k]
            continue
        elif tag in BLOCKS:
            close()
            if tag in ("article", "main"):
                main = max(0, main + (-1 if closes else 1))
        k += 1
    parts.append(html.unescape(page[at:]))
    close()
    return blocks


def main_blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of the page's article, or all of them if it has none; and whether it has none."""
    blocks = text_blocks(page)
    article = [text for text, main in blocks if main]
    return article or [text for text, _ in blocks], not article


def run_heads(pages: pa.Array) -> pa.Array:
    """For each page without an article a hash of all its text, and of the run of words from each place of it."""
    out = []
    for page in pages.to_pylist():
        blocks, is_open = main_blocks(page or "")
        hashes = words.word_hashes(pa.array(["\n".join(blocks)], pa.string()))[0] if is_open else np.zeros(0, np.uint64)
        content = int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
        out.append({"content": content, "heads": words.gram_hashes(hashes, RUN).view(np.int64)})
    return pa.array(out, pa.struct([("content", pa.int64()), ("heads", pa.list_(pa.int64()))]))


def main_text(pages: pa.Array, repeated: pa.Array) -> pa.Array:
    """The article and the unique runs of each page, given where repeated runs start in pages without one."""
    out = []
    for page, starts in zip(pages.to_pylist(), repeated.to_pylist(), strict=True):
        covered = {k + i for k in starts or () for i in range(RUN)}
        kept, at = [], 0
        for text in main_blocks(page or "")[0]:
            if covered:
                # Words are counted as they are hashed, between ASCII white space.
                own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
                text = " ".join(w for k, w in enumerate(own, at) if k not in covered)
                at += len(own)
            kept.append(text)
        out.append("\n".join(t for t in kept if t))
    return pa.array(out, pa.string())


for _function, _columns in ((run_heads, ("pages",)), (main_text, ("pages", "repeated"))):
    _function.__annotations__ = {**dict.fromkeys(_columns, pa.Array), "return": pa.Array}


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks are
    joined by newlines, white space inside them is one space, and character
    references are decoded.  NULL and pages without text give an empty text.  Pages
    without a URL are one host.  Pages with the same words are not distinct pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    page = F.xxhash64("page_id", "url", "html")
    runs = pages.select(host.alias("host"), page.alias("page"), F.arrow_udf(run_heads, "struct<content:bigint,heads:array<bigint>>")("html").alias("runs"))
    heads = stored(runs.select("host", "page", "runs.content", F.posexplode("runs.heads").alias("place", "head")), "page-runs")
    shared = heads.groupBy("host", "head").agg(F.min("content").alias("low"), F.max("content").alias("high")).where(F.col("low") != F.col("high"))
    repeated = heads.join(shared.select("host", "head"), ["host", "head"]).groupBy("page").agg(F.collect_set("place").alias("repeated"))
    found = pages.select("page_id", "url", "html", page.alias("page")).join(stored(repeated, "page-boilerplate"), "page", "left")
    text = found.select("page_id", "url", F.arrow_udf(main_text, "string")("html", "repeated").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
