"""Main text of web pages, by deducing each host's template from its own pages.

Every page is read into text blocks, each with the path of elements around it.  Paths and
texts are the page's tokens, inside articles too.  Tokens that occur equally often on
every page of a host share an occurrence vector and form an equivalence class; classes on
at least half of the host's different pages are valid.  They nest by their paths into the
host's template: its fixed texts are page furniture, and what varies between them are the slots.

Every page's text comes from the host's main slot.  An article element is a hint for it;
without one it is the innermost element that holds most of the varying text.  Parts of the
slot that by name are menus, adverts, forms, comments and the like are left out, but a name
on an element around the slot says nothing about the slot.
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

from linewright.session import ship_package
from linewright.llm.batches import text_parts
from linewright.llm.storage import stored

# A quote opens a value only after "=".  What the end of the page cuts off is markup too, so
# no part of a page is looked through twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Every other element starts a block of its own.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr", "br",
}
_CLOSES_P = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "div", "ul", "ol", "table", "section", "article", "blockquote", "pre",
             "footer", "header", "nav", "aside", "form", "main"}
# These end where the next one of their kind begins.
_ITEMS = {"li", "dt", "dd", "tr", "td", "th"}
_MAIN = {"article", "main"}
# These have one place in a page, whatever their names, which often differ by page.
_UNNAMED = {"html", "body", *_MAIN}
_FURNITURE = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
# Parts of longer names that say nothing of the content: "related-posts", but not "related-work".
_NEUTRAL_NAMES = {
    "area", "articles", "bar", "block", "bottom", "box", "btn", "button", "buttons", "container", "content", "form", "global",
    "icons", "inner", "left", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right", "section", "site",
    "slot", "stories", "thread", "top", "unit", "wrap", "wrapper",
}
#: Elements inside each other, at most; deeper ones are taken as neighbours.
_DEEPEST = 200


class Block(NamedTuple):
    """A text with its path, the article's path around it or an empty string, and the
    lengths of those parts of the path that end in an element named as furniture."""

    path: str
    main: str
    marks: tuple[int, ...]
    text: str


class Element(NamedTuple):
    """A path; ``chars`` and ``content`` cover its text outside of furniture further inside."""

    path: str
    article: bool
    marks: int
    chars: int
    content: int


def _names_furniture(name: str) -> bool:
    parts = {part for part in re.split(r"[_\d-]+", name.lower()) if part}
    return bool(parts & _FURNITURE_NAMES) and parts <= _FURNITURE_NAMES | _NEUTRAL_NAMES


class _Open:
    def __init__(self, tag: str, attributes: str, parent: _Open | None) -> None:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        # Names with digits tell pages apart, not places in the template.
        kept = [] if tag in _UNNAMED else [n for n in names.split() if not re.search(r"[\d/]", n)]
        self.tag, self.path = tag, f"{parent.path if parent else ''}/{'.'.join([tag, *kept])}"
        self.main = (parent.main if parent else "") or (self.path if tag in _MAIN else "")
        self.furniture = bool((parent and parent.furniture) or tag in _FURNITURE or (tag == "header" and not self.main))
        named = tag == "form" or (tag not in ("html", "body") and any(map(_names_furniture, names.split())))
        self.marks = (parent.marks if parent else ()) + ((len(self.path),) if named else ())


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page, in order, without those in menus, footers and the like by tag."""
    stack, blocks, text, start = [_Open("page", "", None)], [], [], 0

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words and not stack[-1].furniture:
            blocks.append(Block(stack[-1].path, stack[-1].main, stack[-1].marks, words))
        text.clear()

    for mark in [*_MARKUP.finditer(page), None]:
        text.append(page[start : mark.start() if mark else len(page)])
        if mark is None:
            break
        start, closing, tag = mark.end(), mark[2], (mark[3] or "").lower()
        if not tag or tag in _VOID or mark[4].endswith("/"):
            text.append(" " if tag == "br" else "")
            if tag == "hr":
                end_block()
            continue
        if tag not in _INLINE:
            end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                del stack[depth:]
            continue
        if tag in _CLOSES_P:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p"), None)
            if depth:
                del stack[depth:]
        if tag in _ITEMS and stack[-1].tag == tag:
            del stack[-1]
        if tag not in _INLINE and len(stack) < _DEEPEST:
            stack.append(_Open(tag, mark[4], stack[-1]))
    end_block()
    return blocks


def _token(path: str, text: str = "") -> int:
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _sum(tokens: list[int]) -> int:
    return sum(tokens) % (1 << 63)


def _within(path: str, root: str) -> bool:
    return path == root or path.startswith(f"{root}/")


def _is_furniture(block: Block, slot: str) -> bool:
    """Whether an element that does not contain the slot names the block as furniture."""
    return bool(block.marks) and not _within(slot, block.path[: block.marks[-1]])


def page_elements(blocks: list[Block]) -> list[Element]:
    """The elements around the blocks of a page."""
    # Blocks at one place are added up first, then once for each element around them.
    places: dict[tuple, list[int]] = {}
    for path, main, marks, text in blocks:
        held = places.setdefault((path, main, marks), [0, 0])
        held[0] += len(text)
        held[1] += _token(path, text)
    found: dict[str, Element] = {}
    for (path, main, marks), (chars, content) in places.items():
        end = len(path)
        while end > 0 and not (marks and marks[-1] > end):
            one = path[:end]
            old = found.get(one, Element(one, False, 0, 0, 0))
            found[one] = Element(one, one == main, len(marks), old.chars + chars, _sum([old.content, content]))
            end = path.rfind("/", 0, end)
    return list(found.values())


def main_slot(elements: list[Element]) -> tuple[str, bool]:
    """The path of the element that holds the main text, and whether it is an article.

    Elements named as furniture, or inside such, count only if less than a tenth as much
    text is outside of them.
    """
    most = max((e.chars for e in elements), default=0)
    articles = [e for e in elements if e.article and (not e.marks or e.chars * 10 >= most)]
    if articles:
        return max(articles, key=lambda e: (e.chars, e.path)).path, True
    level = min((e.marks for e in elements if e.chars * 10 >= most), default=0)
    inside = [e for e in elements if e.marks == level]
    top = max((e.chars for e in inside), default=0)
    return max((e.path for e in inside if e.chars * 10 >= top * 7), key=lambda p: (len(p), p), default=""), False


def _heading_level(path: str) -> int:
    """1 to 6 for a heading, 7 for anything else."""
    found = re.match(r"h([1-6])(?:[.]|\Z)", path.rsplit("/", 1)[-1])
    return int(found[1]) if found else 7


def _belongs_to_page(blocks: list[Block], varies: list[bool], i: int) -> bool:
    """Whether a text that many pages of the host share is part of this page's own text.

    It is if it stands among texts of its kind that vary, as a line of a list, or if it is a
    heading over text that varies.
    """
    path, level = blocks[i].path, _heading_level(blocks[i].path)
    if level == 7:
        return any(v and b.path == path for b, v in zip(blocks, varies))
    around = path.rsplit("/", 1)[0]
    for b, v in zip(blocks[i + 1 :], varies[i + 1 :]):
        if not _within(b.path, around) or _heading_level(b.path) <= level:
            return False
        if v:
            return True
    return False


def page_text(page: str, fixed: set[int], slot: str) -> str:
    """The text of a page in its host's main ``slot``, without the ``fixed`` texts.

    An article inside the slot is preferred to the rest of it.  A page without the slot
    gives its own article, or else all its text.
    """
    blocks = page_blocks(page)
    inside = [b for b in blocks if _within(b.path, slot)]
    own, is_article = main_slot(page_elements(inside or blocks))
    if is_article:
        slot, inside = own, [b for b in blocks if _within(b.path, own)]
    elif not inside:
        slot, inside = own, blocks
    inside = [b for b in inside if not _is_furniture(b, slot)]
    varies = [_token(b.path, b.text) not in fixed for b in inside]
    return "\n".join(b.text for i, b in enumerate(inside) if varies[i] or _belongs_to_page(inside, varies, i))


def _read(pages: DataFrame) -> DataFrame:
    """``host, content, tokens`` of each page; pages with the same texts have the same content."""
    names = ["path", "token", "times", "chars", "article", "marks", "content"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    token = pa.struct(list(zip(names, types)))

    def read(page: str) -> tuple[int, list[dict]]:
        blocks = page_blocks(page)
        elements = page_elements(blocks)
        slot, _ = main_slot(elements)
        texts = Counter(_token(b.path, b.text) for b in blocks)
        rows = [(e.path, _token(e.path), 1, e.chars, e.article, e.marks, e.content) for e in elements]
        rows += [(None, t, times, None, None, None, None) for t, times in texts.items()]
        content = _sum([_token(b.path, b.text) for b in blocks if not _is_furniture(b, slot)])
        return content, [dict(zip(names, r)) for r in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "html"):
                found = [read(h.as_py() or "") for h in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("host"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(token))],
                    ["host", "content", "tokens"],
                )

    return pages.select("host", "html").mapInArrow(
        run,
        "host string, content long, tokens array<struct<path string, token long, times long, chars long, "
        "article boolean, marks long, content long>>",
    )


def host_templates(read: DataFrame, least_pages: int = 3) -> DataFrame:
    """``host, fixed, slot``: the tokens of each host's fixed texts and the path of its main slot.

    Pages with the same content count once, so copies of a page do not make its text part
    of the template.  A host with fewer than ``least_pages`` different pages has no fixed texts.
    """
    vectors = (
        read.select("host", F.col("content").alias("page"), F.explode("tokens").alias("t"))
        .groupBy("host", "t.path", "t.token")
        .agg(
            F.count("*").alias("pages"), F.sum("t.chars").alias("chars"), F.max("t.article").alias("article"),
            F.min("t.marks").alias("marks"), (F.min("t.content") < F.max("t.content")).alias("varies"),
            F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"),
        )
    )
    of_host = read.groupBy("host").agg(F.count("*").alias("host_pages"))
    # A valid class holds a token for every element or text that the template repeats.
    element = F.struct("path", "article", "marks", "chars", F.lit(0).alias("content"))
    classes = (
        vectors.join(of_host, "host")
        .filter(F.col("pages") * 2 >= F.col("host_pages"))
        .groupBy("host", "pages", "vector")
        .agg(
            F.collect_list(F.when(F.col("path").isNull() & (F.col("pages") >= least_pages), F.col("token"))).alias("fixed"),
            F.collect_list(F.when(F.col("varies") | (F.col("pages") < least_pages), element)).alias("elements"),
        )
    )
    slot = F.udf(lambda elements: main_slot([Element(*e) for e in elements if e.path])[0], "string")
    return (
        classes.groupBy("host")
        .agg(F.flatten(F.collect_list("fixed")).alias("fixed"), F.flatten(F.collect_list("elements")).alias("elements"))
        .select("host", "fixed", slot("elements").alias("slot"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``page_id, url, html``.

    Returns one row per input row: ``page_id, url, text, n_chars``.  Blocks are in page
    order, one per line; white space inside a block is one space; character references
    are decoded.  ``n_chars`` counts code points.

    The text is that of the host's main slot without the fixed texts of the host's template.
    Fixed headings over text that varies stay, and so do fixed texts among varying ones of their kind.  A null or empty page has an empty text.  Pages without a URL or
    host form one host.  Repeated rows are returned as they come; other columns are ignored.
    Pages are read twice, so that only tokens are stored in between.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    read = stored(_read(pages).dropDuplicates(["host", "content"]), "pages")
    templates = stored(host_templates(read), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "html"):
                rows = zip(*(part.column(c) for c in ("html", "fixed", "slot")))
                texts = [page_text(h.as_py() or "", set(f.as_py() or ()), s.as_py() or "") for h, f, s in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    return (
        pages.join(templates, "host", "left")
        .select("page_id", "url", "html", "fixed", "slot")
        .mapInArrow(run, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
