"""Main text of web pages, by the template that pages of a host share.

Every structural element of a page is a token: its path of tags, classes and
ids.  Tokens of a host that occur equally often on the same pages have the same
occurrence vector and form a class.  A class is valid if its elements, or the
elements around them, nest in one another; valid classes make up the template.
The places left between template elements are slots.  A slot is furniture if its
element says so (menus, adverts, comments ...) or if it lies outside the article
and its text hardly changes from page to page; the text of the remaining slots is
the page's main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

#: Elements whose content is never text of the page.
_RAW = "script|style|template|noscript|svg|textarea|select|iframe|object|canvas|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_NOT_TRACKED = frozenset("p hr br img input meta link source wbr area base col embed track param".split())
#: Elements, and whole classes, ids and roles, that mark furniture.
FURNITURE_TAGS = frozenset("nav footer aside form head menu dialog button".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead cookie cookies consent notice notices alert popup modal newsletter subscribe signup "
    "login search share social related recommended comment comments reply replies disqus toolbar widget contentinfo "
    "complementary ad-container ad-slot ad-banner site-footer page-footer site-nav main-nav nav-menu main-menu nav-links "
    "cookie-notice cookie-banner cookie-consent comment-list comment-form comments-area comments-section share-buttons "
    "social-share social-links related-posts related-articles newsletter-signup search-form login-form widget-area".split()
)
#: Of these, the ones that are furniture however much text they hold.
_NEVER_TEXT = FURNITURE_TAGS - {"form"} | {"header"}
MAIN_TAGS = frozenset(("article", "main"))
_PAGE = re.compile(r"(?:html|body)\b")
#: A slot with this share of distinct texts or less, over at least so many different pages, is furniture.
FIXED_SHARE, FIXED_PAGES = 0.1, 20


def _sign(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name with class and id, and whether it is marked as furniture."""
    marks, names = [], []
    if "=" in attributes:
        for kind, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            marks.append(("#" if kind.lower() == "id" else ".") + re.sub(r"\d+", "0", value))
            names += [re.sub(r"[\d_-]+", "-", name).strip("-") for name in value.split()]
    return tag + "".join(sorted(marks)), tag in FURNITURE_TAGS or not FURNITURE_WORDS.isdisjoint(names)


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    around: int
    marked: bool
    article: bool
    #: Characters of text inside, without those in marked elements further in.
    size: int = 0


def _unmark_wrappers(elements: list[_Element]) -> None:
    """Take the mark of furniture from elements that hold the article or most of the page's text."""
    if not any(x.marked for x in elements):
        return
    marks, menu, held = [0] * len(elements), [False] * len(elements), [x.size for x in elements]
    for i, x in enumerate(elements[1:], 1):
        marks[i] = marks[x.around] + x.marked
        menu[i] = menu[x.around] or x.tag in _NEVER_TEXT
    whole = sum(x.size for x, out in zip(elements, menu) if not out)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].around] += held[i]

    def chain(i: int) -> Iterator[int]:
        while i:
            yield i
            i = elements[i].around

    # Comments and teasers can be articles too: the article has the fewest marks around it, then the most text.
    articles = [i for i, x in enumerate(elements) if x.tag == "article" and held[i]]
    article = min(articles, key=lambda i: (marks[i], -held[i]), default=0)
    around = set(chain(article))
    for main in (i for i, x in enumerate(elements) if x.tag == "main" and held[i]):
        for i in chain(main):
            elements[i].marked = False
    for i in range(len(elements) - 1, 0, -1):  # from the inside out
        x = elements[i]
        if x.marked and x.tag not in _NEVER_TEXT and 2 * x.size > whole:
            x.marked = article > 0 and i not in around and marks[i] > marks[article]
        elements[x.around].size += 0 if x.marked else x.size
    if elements[article].size > elements[0].size:  # else the text is elsewhere
        for i in around:
            elements[i].marked = False


def walk(page: str) -> Iterator[tuple[str, bool, bool, bool, str]]:
    """Pieces of a page's text in order: path, in furniture, in the article, starts a block, raw text.

    Elements left open end with the element around them.  A page cut short ends them all.
    """
    elements = [_Element("", "", 0, False, False)]
    pieces: list[tuple[int, bool, str]] = []
    stack = [0]
    new_block, at = True, 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            text = page[at : match.start()]
            pieces.append((stack[-1], new_block, text))
            elements[stack[-1]].size += len(text.strip())
            new_block = False
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in BLOCKS:
            new_block = True
        elif tag == "br" or tag in ("td", "th"):
            pieces.append((stack[-1], new_block, " "))
            new_block = False
        if not tag or tag in _NOT_TRACKED or tag not in BLOCKS and not match[4].strip() and tag not in FURNITURE_TAGS | MAIN_TAGS:
            continue
        if match[2]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    del stack[i:]
                    break
        elif not match[4].endswith("/"):
            name, marked = _sign(tag, match[4])
            outer = elements[stack[-1]]
            marked = (marked or tag == "header" and not outer.article) and tag not in ("html", "body")
            elements.append(_Element(tag, f"{outer.path}>{name}", stack[-1], marked, outer.article or tag in MAIN_TAGS))
            stack.append(len(elements) - 1)
    if at < len(page):
        pieces.append((stack[-1], new_block, page[at:]))
        elements[stack[-1]].size += len(page[at:].strip())

    _unmark_wrappers(elements)
    furniture = [False] * len(elements)
    for i, x in enumerate(elements[1:], 1):
        furniture[i] = furniture[x.around] or x.marked
    for i, starts, text in pieces:
        yield elements[i].path, furniture[i], elements[i].article, starts, text


def main_text(page: str, fixed: frozenset[str] | set[str] = frozenset()) -> str:
    """The article's blocks, one per line; ``fixed`` has the slots known as furniture of the host.

    A fixed slot stays if an element around it, other than the body, has changing text of its own:
    it is then a heading or label of that text.
    """
    pieces = [x for x in walk(page) if x[3] or not x[1]]
    if fixed:
        changing = {path for path, furniture, _, _, text in pieces if not furniture and path not in fixed and text.strip()}
        around = tuple(f"{path}>" for path in changing if path and not _PAGE.match(path.rsplit(">", 1)[1]))
        fixed = {path for path in fixed if not path.startswith(around)}
    has_article = any(article and not furniture and text.strip() for _, furniture, article, _, text in pieces)
    blocks: list[list[str]] = [[]]
    for path, furniture, article, new_block, text in pieces:
        if new_block:
            blocks.append([])
        if not furniture and (article or not has_article) and path not in fixed:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks if block)
    return "\n".join(line for line in lines if line)


def _host():
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def slots(pages: DataFrame) -> DataFrame:
    """One row per page and element path with text outside the article.

    Has the host, the path, its pieces of text, a hash of them, and a hash of the whole page's text,
    by which copies of a page are known.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, host, page in zip(batch["page_id"], batch["host"], batch["html"]):
                found: dict[str, list] = {}
                whole = xxhash.xxh3_64()
                for path, furniture, article, _, text in walk(page.as_py() or ""):
                    if furniture or text.isspace():
                        continue
                    whole.update(text.strip())
                    if not article:
                        seen = found.setdefault(path, [0, xxhash.xxh3_64()])
                        seen[0] += 1
                        seen[1].update(text.strip())
                copy = whole.intdigest() >> 1
                rows += [(page_id.as_py(), host.as_py(), path, n, h.intdigest() >> 1, copy) for path, (n, h) in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "host", "path", "n", "text", "whole"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    rows = pages.select(F.col("page_id").cast("long"), _host().alias("host"), "html")
    return rows.mapInArrow(tokens, "page_id long, host string, path string, n long, text long, whole long")


def templates(pages: DataFrame) -> DataFrame:
    """Per host, the slots whose text is furniture: ``host``, ``fixed``.

    The occurrence vector of a path is kept as the exclusive or of a hash of each page and count,
    so equal vectors meet in one class without a vector being held anywhere.  Classes of paths that
    few pages have, or whose text changes, are no furniture; copies of a page count as one.  Hosts
    without any are left out.
    """
    paths = slots(pages).groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"),
        F.approx_count_distinct("whole").alias("pages"),
        F.approx_count_distinct("text").alias("texts"),
    )
    classes = paths.groupBy("host", "vector").agg(
        F.first("pages").alias("pages"), F.array_sort(F.collect_list(F.struct("path", "texts"))).alias("members")
    )
    # A class is valid if its elements lie within the one that stands first.
    outer = F.regexp_replace(F.col("members")[0]["path"], r">[^>]*$", "")
    valid = F.forall("members", lambda m: F.startswith(m["path"], outer))
    unchanging = F.filter("members", lambda m: m["texts"] <= FIXED_SHARE * F.col("pages"))
    return (
        classes.where(valid & (F.col("pages") >= FIXED_PAGES))
        .select("host", F.explode(F.transform(unchanging, lambda m: m["path"])).alias("path"))
        .groupBy("host")
        .agg(F.collect_list("path").alias("fixed"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of the whole page.

    White space inside a block becomes one space, blocks are joined by line breaks, and character
    references are decoded.  A null page, or one without main text, gives an empty text.  All other
    columns stay, but for one that is called ``text``.
    """
    spark = pages.sparkSession
    stored = new_workspace(spark, "templates")
    templates(pages).write.parquet(stored)
    known = spark.read.parquet(stored)
    kept = F.struct(*(c for c in pages.columns if c not in ("html", "text"))).alias("row")
    joined = pages.select(kept, "html", _host().alias("host")).join(known, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "", set(f.as_py() or ())) for p, f in zip(batch["html"], batch["fixed"])]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    schema = pages.select(kept, F.lit("").alias("text")).schema
    return joined.select("row", "html", "fixed").mapInArrow(extract, schema).select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_input(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
