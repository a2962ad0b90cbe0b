"""Main text of web pages, found by deducing the template that a host's pages share."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restate.llm.tables import written
from restate.operators.joins import join_small

# Comments, declarations, a tag that the page's end cuts off, and tags; a stray quote doesn't hide a tag's end.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<[/!?a-zA-Z][^>]*\Z|
                       <(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*(?=>)|[^>]*)>""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is no text for readers, elements that hold others, and those that end a block.
UNREAD = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button"}
# Elements whose content is no markup: only their own closing tag ends them.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "iframe")}
HOLDERS = {"body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl",
           "menu", "table", "figure", "details", "dialog", "fieldset"}
BLOCKS = HOLDERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "address", "hr",
                    "tr", "td", "th", "caption", "figcaption", "summary", "legend", "hgroup"}
# Elements, and words in an element's class, id or role, that mark what surrounds an article.
SURROUNDING = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
SURROUNDING_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "recommended", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# These words and this element mean a page's header, but the headline inside an article.
PAGE_HEADERS = {"header", "masthead", "topbar"}


def blocks_of_page(page: str) -> list[tuple[str, str, int, bool]]:
    """The page's text blocks in order: the path of elements around each, its text, how many of its
    characters are link text, and whether its path marks it as surroundings of an article.

    A marked element with the headline or ``main`` inside and most of the page's unlinked text is no
    surroundings but holds the article, such as a form around a whole page.
    """
    found: list[tuple[str, tuple[int, ...], str, int]] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # the last are the marked elements around
    with_headline: set[int] = set()
    parts: list[str] = []
    linked = at = 0
    in_link, unread = False, ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((*(stack[-1][1:] if stack else ("", ())), text, linked))
        parts.clear()
        linked = 0

    while token := TOKEN.search(page, at):
        if not unread and token.start() > at:
            parts.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if unread == "head" and tag in BLOCKS and not closing:
            unread = ""  # its closing tag may be left out
        if tag in ("h1", "main") and stack:
            with_headline.update(stack[-1][2])
        if tag in RAW_ENDS and not closing and not token[3].endswith("/"):
            end = RAW_ENDS[tag].search(page, at)
            at = end.start() if end else len(page)
        elif unread:
            unread = "" if closing and tag == unread else unread
        elif tag in UNREAD:
            unread = "" if closing or token[3].endswith("/") else tag
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append("\n")
        elif tag in BLOCKS:
            end_block()
            if tag in HOLDERS and closing:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag in HOLDERS:
                words = re.findall("[a-z]+", " ".join("".join(m) for m in NAMES.findall(token[3])).lower())
                path, marked = stack[-1][1:] if stack else ("", ())
                on_top = not {"article", "main"} & {s[0] for s in stack}
                if tag in SURROUNDING or tag not in ("body", "main") and (
                        SURROUNDING_WORDS & set(words) or on_top and PAGE_HEADERS & {tag, *words}):
                    marked = (*marked, token.start())
                stack.append((tag, f"{path}/{'.'.join([tag, *words])}", marked))
    if not unread:
        parts.append(page[at:])
    end_block()
    held: Counter[int] = Counter()
    for _, marked, text, linked in found:
        held.update(dict.fromkeys(marked, max(0, len(text) - linked)))
    total = sum(max(0, len(text) - linked) for _, _, text, linked in found)
    wrappers = {mark for mark in with_headline if 2 * held[mark] > total}
    return [(path, text, linked, not wrappers.issuperset(marked)) for path, marked, text, linked in found]


def page_slots(pages: DataFrame) -> DataFrame:
    """For each page and element path with text: how many blocks, a checksum, and the sizes of text and links.

    Text counts for the element directly around it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, source in zip(*(c.to_pylist() for c in batch.columns)):
                slots: dict[str, list] = {}
                for path, text, linked, around in blocks_of_page(source):
                    slot = slots.setdefault(path, [0, 0, 0, 0, True])
                    slot[0] += 1
                    slot[1] = zlib.crc32(text.encode("utf-8", "replace"), slot[1])
                    slot[2] += len(text)
                    slot[3] += min(linked, len(text))
                    slot[4] &= around
                rows += [(host, page, path, *slot) for path, slot in slots.items()]
            columns = list(zip(*rows)) or [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (
                pa.string(), batch.schema.field(0).type, pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
                ["host", "page", "path", "times", "content", "chars", "linked", "around"])

    kind = pages.schema["page"].dataType.simpleString()
    return pages.mapInArrow(run, f"host string, page {kind}, path string, times int, content long, "
                                 "chars long, linked long, around boolean")


def host_templates(pages: DataFrame, least_share: float = 0.5, least_pages: int = 3) -> DataFrame:
    """``host, main``: the path of the element that holds the main text of a host's pages.

    Element paths that occur equally often on every page of a host form a class: they have the same
    occurrence vector. Classes seen on ``least_share`` of the host's pages make the template, and
    nest by their paths. Of its slots, those with the same text on every page are part of the
    template too if there are ``least_pages``; those around articles, and lists of links, are left out.
    The main text is what lies in the slot that holds most of what remains, or in the outermost
    remaining slot around it: a headline may lie beside the text's own element.

    A vector is known by a sum of hashes of page and count, so a host of any size is summed up before
    the shuffle.
    """
    slots = page_slots(pages)
    vectors = slots.groupBy("host", "path").agg(
        F.sum(F.pmod(F.xxhash64("page", "times"), F.lit(1 << 40))).cast("string").alias("vector"),
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"),
        F.bool_or("around").alias("around"), (F.min("content") == F.max("content")).alias("same"))
    host = Window.partitionBy("host")
    classes = vectors.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.sum("chars").alias("class_chars"),
        F.collect_list(F.struct("path", "chars", "linked", "around", "same")).alias("members"))
    template = (classes.withColumn("share", F.col("pages") / F.max("pages").over(host))
                .where(F.col("share") >= least_share)
                .select("host", "pages", F.explode("members").alias("slot")).select("host", "pages", "slot.*"))
    main = (template.where(~F.col("around") & (2 * F.col("linked") <= F.col("chars")))
            .withColumn("varies", F.max((~F.col("same")).cast("int")).over(host) == 1)
            .where(~(F.col("same") & F.col("varies") & (F.col("pages") >= least_pages))))
    # Headline and sections of an article lie in slots of their own: go up to what holds them all.
    holder = F.when(F.col("path").rlike("/article"), F.regexp_extract("path", r"^(.*?/article[^/]*)", 1)).when(
        F.col("path").rlike("/main"), F.regexp_extract("path", r"^(.*?/main[^/]*)", 1)).otherwise(
        F.regexp_replace("path", r"(/(section|ul|ol|dl|table|figure)[^/]*)+$", ""))
    largest = main.groupBy("host").agg(F.max_by("path", F.struct("chars", "path")).alias("largest"), F.collect_set("path").alias("paths"))
    # Of the paths that lead to one element, the first in order is the outermost.
    around = F.filter("paths", lambda path: F.startswith(F.concat("largest", F.lit("/")), F.concat(path, F.lit("/"))))
    return largest.withColumn("path", F.array_min(around)).select("host", holder.alias("main"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the article of every page, without what surrounds it.

    Returns id, url, ``text`` and ``n_chars`` for each row. Character references are decoded, white
    space inside a block becomes one space, and blocks are joined in page order by an empty line.
    Blocks under the host's main element count, but for menus, notices and the like inside it. A page
    without that element gives all blocks that aren't marked as surroundings.

    Null and empty pages give an empty text. A null or odd url belongs to a host of its own kind.
    Repeated rows are handled each; other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("page"),
        F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.coalesce(html_col, F.lit("")).alias("source"), F.col(url_col).alias("url"))
    joined = join_small(rows, written(host_templates(rows.select("page", "host", "source")), "templates"), "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source, main) for source, main in zip(
                batch.column("source").to_pylist(), batch.column("main").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page", "url", "text"])

    kind = rows.schema["page"].dataType.simpleString()
    return (joined.select("page", "url", "source", "main").mapInArrow(run, f"page {kind}, url string, text string")
            .select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text",
                    F.length("text").cast("long").alias("n_chars")))


def main_text(source: str, main: str | None) -> str:
    blocks = [(path, text) for path, text, _, around in blocks_of_page(source) if not around]
    inside = [text for path, text in blocks if main is not None and (path == main or path.startswith(f"{main}/"))]
    return "\n\n".join(inside or [text for _, text in blocks])
