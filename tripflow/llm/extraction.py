"""Main text of web pages by a site style tree.

The element trees of a host's pages are merged: elements with the same path of tags, classes and
ids are one node. A node's importance is the entropy of its contents, or of its presentation (the children
that it has) if that is higher. What looks and reads the same on nearly every page of a site is
unimportant. Its repeated contents are removed from each page, in articles too if they form a group of their own; a page's own content at the same
place stays. After that, elements that say of themselves that they are navigation, forms and the like are removed.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.reputation import url_host
from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

MIN_PAGES = 10
MIN_IMPORTANCE = 0.2
#: A content is repeated if it is on two pages and on this share of the pages that have its node.
REPEATED = 0.01

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
#: Elements that are never part of a text, and words in a class, id or role that say the same.
NEVER = {"nav", "footer", "aside", "form", "head", "button", "select", "svg", "template", "menu", "dialog", "canvas",
         "object", "audio", "video"} | RAW
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
          "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "reply", "share", "sharing", "sidebar",
          "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "contentinfo", "complementary", "search",
          "ad-banner", "ad-container", "ad-slot", "comment-list", "comments-area", "cookie-banner", "cookie-consent",
          "cookie-notice", "main-menu", "main-navigation", "nav-menu", "page-footer", "related-posts", "share-buttons",
          "site-footer", "site-header", "site-navigation", "social-links", "widget-area"}
#: Those that say it as a part of a longer name too, unless the name only tells whether the page has one ("no-sidebar").
BESIDE_PARTS = {"advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "disqus",
                "nav", "navbar", "navigation", "newsletter", "sidebar"}
WHETHER = {"has", "no", "not", "with", "without"}
#: What a site repeats within its articles is removed as a whole group only, never a single heading or paragraph.
GROUPS = {"div", "section", "ul", "ol", "dl", "details", "table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Pages of a host are spread over this many groups when they meet the host's repeated contents.
SPREAD = 16
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
NODES = pa.list_(pa.struct([("path", pa.string()), ("content", pa.int64()), ("children", pa.int64())]))


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    above: Element | None
    dropped: bool
    article: bool
    size: int = 0
    parts: list[str] = field(default_factory=list)
    children: list[str] = field(default_factory=list)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _words(attributes: str) -> list[str]:
    named = [(name.lower(), a or b or c) for name, a, b, c in NAMED.findall(attributes)]
    return [word for _, value in sorted(named) for word in value.lower().split()]


@lru_cache(1 << 14)
def _is_beside(word: str) -> bool:
    parts = re.split("[-_]+", word)
    return word in BESIDE or any(part in BESIDE_PARTS and before not in WHETHER for before, part in zip(["", *parts], parts))


def read_page(page: str, repeated: frozenset[tuple[str, int]] = frozenset()) -> tuple[str, dict[str, tuple[int, int]]]:
    """The main text of a page, and a hash of the content and of the children at each path.

    Nodes whose path and hash of the content are in ``repeated`` are left out of the text. If the page has an article or main element, only text within one counts. The largest of these is kept, whatever
    the elements around it say of themselves.
    """
    open_elements = [Element("", "", None, False, False)]
    elements: list[Element] = []
    pieces: list[tuple[Element, str | None]] = []
    nodes: dict[str, list] = {}

    def end_block() -> None:
        if pieces and pieces[-1][1] is not None:
            pieces.append((open_elements[-1], None))

    def close(depth: int) -> None:
        while len(open_elements) > depth:
            if open_elements[-1].tag in BLOCKS:
                end_block()
            done = open_elements.pop()
            content = "".join(done.parts)
            done.size = len(content)
            node = nodes.setdefault(done.path, [[], []])
            node[0].append(content)
            node[1].append(" ".join(done.children))
            open_elements[-1].parts.append(content)

    def add(text: str) -> None:
        if text:
            open_elements[-1].parts.append(text)
            pieces.append((open_elements[-1], text))

    at, last = 0, page.rfind(">")
    while at <= last and (token := TOKEN.search(page, at)):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].tag == tag), None)
            if depth:
                close(depth)
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                add(" ")
            continue
        if tag in BLOCKS:
            ended = {"p"} | ENDS_ITSELF.get(tag, set())
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k].tag in ended:
                    close(k)
                    break
                if open_elements[k].tag in BLOCKS:
                    break
            end_block()
        above, words = open_elements[-1], _words(attributes)
        path = f"{above.path}/{'.'.join([tag, *words])}"
        above.children.append(tag)
        dropped = (tag in NEVER or (tag == "header" and not above.article) or HIDDEN.search(attributes) is not None
                   or (tag not in ("html", "body") and any(map(_is_beside, words))))
        article = above.article or tag in ("article", "main") or ("main" in words and not dropped)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            open_elements.append(Element(tag, path, above, dropped, article))
            elements.append(open_elements[-1])
    add(page[at:])
    close(1)
    end_block()
    around = max((x for x in elements if x.article and not x.above.article), key=lambda x: x.size, default=None)
    while around:
        around.dropped, around = False, around.above
    hashes = {path: (_hash("\n".join(contents)), _hash("|".join(children))) for path, (contents, children) in nodes.items()}
    for element in elements:
        removable = not element.article or (element.tag in GROUPS and not (element.children and HEADINGS.issuperset(element.children)))
        element.dropped |= element.above.dropped or (removable and (element.path, hashes[element.path][0]) in repeated)
    blocks: list[tuple[bool, str]] = []
    line: list[str] = []
    for element, piece in pieces:
        if piece is not None:
            if not element.dropped:
                line.append(html.unescape(piece))
        elif line:
            blocks.append((element.article, " ".join("".join(line).split())))
            line.clear()
    blocks = [(article, text) for article, text in blocks if text]
    within = any(article for article, _ in blocks)
    text = "\n".join(text for article, text in blocks if article or not within)
    return text, hashes


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_page(page or "") for page in batch.column("html").to_pylist()]
        nodes = [[{"path": path, "content": content, "children": children}
                  for path, (content, children) in sorted(found.items())] for _, found in read]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([_hash(text) for text, _ in read], pa.int64()), pa.array(nodes, NODES)],
            names=["host", "text", "nodes"])


def node_values(pages: DataFrame) -> DataFrame:
    """On how many ``pages`` of a ``host`` the node at a ``path`` has a ``value``: of its content (``kind`` 0) or its children (1).

    Pages of a host with the same text count once, so a page captured many times weighs no more than any other.
    """
    distinct = (pages.select("host", "html").mapInArrow(
        _style_nodes, "host string, text long, nodes array<struct<path: string, content: long, children: long>>")
        .groupBy("host", "text").agg(F.min("nodes").alias("nodes")))
    return (distinct.select("host", F.inline("nodes"))
            .select("host", "path", F.posexplode(F.array("content", "children")).alias("kind", "value"))
            .groupBy("host", "path", "kind", "value").agg(F.count("*").alias("pages")))


def style_tree(values: DataFrame) -> DataFrame:
    """The merged nodes of every host, from ``node_values``: ``host``, ``path``, ``pages`` and ``importance`` from 0 to 1."""
    total = F.sum("pages")
    entropy = F.log(total) - F.sum(F.col("pages") * F.log("pages")) / total
    kinds = values.groupBy("host", "path", "kind").agg(total.alias("pages"), entropy.alias("entropy"))
    scaled = F.when(F.col("pages") > 1, F.col("entropy") / F.log("pages")).otherwise(1.0)
    return kinds.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max(scaled).alias("importance"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [read_page(page or "", frozenset((x["path"], x["value"]) for x in repeated or ()))[0]
                 for page, repeated in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The main text of every page: blocks in page order, one to a line.

    Repeated contents (at most 1 / ``REPEATED`` for each node) of nodes seen on at least ``min_pages`` different pages of a host with less than ``min_importance``
    are removed. Reads ``page_id``, ``url``
    and ``html``; other columns are ignored. Repeated rows are extracted alike. A missing html or a page without
    text gives an empty text. Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    values = materialize(node_values(pages), f"{new_run_dir(pages.sparkSession, 'extraction')}/values")
    nodes = style_tree(values).where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
    repeated = (values.where("kind = 0 and pages > 1").withColumnRenamed("pages", "seen").join(nodes, ["host", "path"])
                .where(F.col("seen") >= REPEATED * F.col("pages"))
                .groupBy("host").agg(F.collect_list(F.struct("path", "value")).alias("repeated")))
    spread = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD))
    everywhere = repeated.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return pages.withColumn("spread", spread).join(everywhere, ["host", "spread"], "left").select("page_id", "url", "html", "repeated").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the pages table."""
    return extract_text(read_table(spark, data_dir, "pages"))
