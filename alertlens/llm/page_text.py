"""Extract the main text of web pages with a style tree for each site.

Each page is parsed into text blocks with their style paths: the tags and
classes that lead to them. Marks of furniture (menus, forms, adverts and so on)
lower the weight of a block, unless what they mark holds the article. The pages of
a host are then merged into one tree of style paths. A branch is important if it
looks or reads differently from page to page, which is measured by entropy, and
multiplied by its weight; unimportant branches are removed from each page. Blocks
whose weight alone makes them unimportant are left out while parsing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.session import materialize

#: Branches below this importance are removed, if so many different pages of the site have them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.2, 4
#: Weight of text that a mark may be wrong about: furniture that holds most of a page's text, or named parts of an article.
MARKED_WEIGHT = 0.5
#: Sites are told apart by so many hash slots at first; a site's pages are dealt into so many parts.
SLOTS, PARTS = 1 << 16, 64

_SILENT = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "audio", "video", "map"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "input", "fieldset"}
#: Furniture that some sites wrap around a whole page.
_WRAPPERS = {"aside", "form", "fieldset", "header"}
_ARTICLE = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "br", "wbr", "ruby", "rt", "rp", "label", "input",
}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
_ANCHORS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
_ADVERTS = r"ads?|advert\w*|sponsor\w*|promo\w*"
_READERS = r"comments?|respond|disqus\w*|newsletter|subscribe|signup|share|sharing|social"
#: A class or id names furniture if it ends in such a word, but for words of place and form: "site-footer" and
#: "share-buttons" do, while "has-sidebar", "content-sidebar-wrap" and "search-algorithms" don't.
_NAMES = (
    r"(?:^|\s)(?:(?!(?:has|no|not|with|without)[_-])[^\s_-]+[_-]+)*(?:{})(?:[_-]+(?:\d\w*|top|bottom|left|right|main|primary|secondary|area|bar|box|block"
    r"|banner|buttons?|container|content|form|icons?|inner|items?|links?|list|media|menu|panel|posts?|articles|slot|stories|title|unit|widget|wrapper))*(?=$|\s)"
)
_ADVERT_MARKS = re.compile(_NAMES.format(_ADVERTS), re.IGNORECASE)
_READER_MARKS = re.compile(_NAMES.format(_READERS), re.IGNORECASE)
_MARKS = re.compile(
    _NAMES.format(
        r"banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer|masthead|cookies?|consent|notices?|popup|modal|login|search|related|widget\w*"
    ),
    re.IGNORECASE,
)
_BLOCKS = "page_id long, url string, host string, blocks array<struct<path: string, look: string, text: string, weight: double>>"


class _Page(HTMLParser):
    """Text blocks of a page in order: ``(elements around it, look, text)``, with an element's tag, style, kind and number."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, str, int]] = []
        self.elements = 0
        self.has_article = False
        self.blocks: list[tuple[list[tuple[str, str, str, int]], str, str]] = []
        self.text: list[str] = []
        self.tags: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and all(kind != "silent" for _, _, kind, _ in self.open):
            self.blocks.append((self.open[:], " ".join(self.tags), text))
        self.text, self.tags = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE and tag not in _FURNITURE:
            self.tags.append(tag)
            self.text.append(" " * (tag == "br"))
            return
        self.end_block()
        closes = _CLOSES.get(tag, set())
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == "p" or self.open[at][0] in closes:
                del self.open[at:]
                break
            if self.open[at][0] in {"div", "table", "ul", "ol", "dl", "article", "section", "select"}:
                break
        if tag in _VOID:
            return
        given = dict(attrs)
        marks = f"{given.get('class') or ''} {given.get('id') or ''}"
        # Ids of headings and sections are places to link to, made from their titles.
        names = given.get("class") or "" if tag in _ANCHORS or "section" in (given.get("class") or "").split() else marks
        inside = any(kind == "article" for _, _, kind, _ in self.open)
        role = (given.get("role") or "").lower()
        kind = ""
        if tag in _SILENT:
            kind = "silent"
        elif tag in _FURNITURE - _WRAPPERS:
            kind = "furniture"
        elif tag in _WRAPPERS and not (tag == "header" and inside) or "hidden" in given or role in _ROLES:
            kind = "wrapper"
        elif tag in _ARTICLE or role in {"main", "article"}:
            kind, self.has_article = "article", True
        elif tag not in {"html", "body"}:
            kind = "furniture" if _ADVERT_MARKS.search(names) else "wrapper" if _READER_MARKS.search(names) else ""
            if not kind and _MARKS.search(names):
                kind = "part" if inside else "wrapper"
        self.elements += 1
        self.open.append((tag, tag + re.sub(r"\d+", "0", "." + ".".join(marks.split())).rstrip("."), kind, self.elements))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE and tag not in _FURNITURE:
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def page_blocks(html: str | None) -> list[dict[str, str | float]]:
    """Blocks that may be content, with their weights.

    Marked furniture has no weight, unless it holds the article or most of the
    page's text; adverts and menus can outweigh a short article, so they need to
    hold it if there is one. A part of an article that is named like a menu or a
    notice weighs half, so it stays unless the site repeats it. Other text weighs 1,
    inside and outside of articles.
    """
    page = _Page(html or "")
    sizes = [len(text) - text.count(" ") for _, _, text in page.blocks]
    held, articles = Counter(), Counter()  # by element; 0 is the page
    for (around, _, _), size in zip(page.blocks, sizes):
        first = next((at for at, x in enumerate(around) if x[2] == "article"), None)
        held.update({0: size} | {x[3]: size for x in around})
        if first is not None:
            articles.update({0: size} | {x[3]: size for x in around[:first]})

    def weight(kind: str, number: int) -> float:
        if kind == "part":
            return MARKED_WEIGHT
        if kind not in {"furniture", "wrapper"} or 2 * articles[number] > articles[0]:
            return 1.0
        return MARKED_WEIGHT if 2 * held[number] > held[0] and (kind == "wrapper" or not page.has_article) else 0.0

    weights = [min((weight(kind, number) for _, _, kind, number in around), default=1.0) for around, _, _ in page.blocks]
    return [
        {"path": "/".join(style for _, style, _, _ in around), "look": look, "text": text, "weight": x}
        for (around, look, text), x in zip(page.blocks, weights)
        if x >= LEAST_IMPORTANCE
    ]


def main_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by two line breaks. Pages without main text,
    null and empty ones included, give an empty text. A page without a usable url
    belongs to one nameless site. Rows that repeat an id are extracted one by one.
    Other columns aren't read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    parsed = materialize(rows.mapInArrow(_parsed, _BLOCKS), "page-blocks")
    branches = materialize(unimportant_branches(parsed), "page-branches")

    # Only pages of sites that may lose a branch are sent anywhere, in parts.
    slot = F.pmod(F.xxhash64("host"), F.lit(SLOTS)).alias("slot")
    marked = parsed.withColumn("slot", slot).join(F.broadcast(branches.select(slot, F.lit(True).alias("changes")).distinct()), "slot", "left")
    text = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n").alias("text")
    whole = marked.where("changes is null").select("page_id", "url", text("blocks"))
    part = F.pmod(F.xxhash64("blocks.text"), F.lit(PARTS)).alias("part")
    everywhere = branches.select("host", "removed", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    cut = marked.where("changes").withColumn("part", part).join(everywhere, ["host", "part"], "left")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", F.xxhash64("host", b["path"])), F.lit(False)))
    return whole.union(cut.select("page_id", "url", text(left)))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """For each ``host`` the branches ``removed``, which look and read the same on most of its pages.

    With ``m`` pages that have a branch, a text found on ``k`` of them has the
    entropy log(k) / log(m): 0 if it is one page's own, 1 if every page has it. The
    branch's content is as important as its texts are free of that, on average.
    Its presentation is as important as the entropy of the ways it is marked up.
    Copies of a page count once. A site without any important branch only has
    versions of one page, which can't tell its furniture from its content, so it
    keeps all. The importance is multiplied by the branch's mean weight.
    """
    page = F.xxhash64("blocks.text").alias("page")
    branch = lambda b: F.xxhash64("host", b["path"])
    weighed = lambda b: F.struct(branch(b).alias("branch"), b["weight"].alias("weight"))
    seen_on = (
        pages.select("host", page, F.explode(F.array_distinct(F.transform("blocks", weighed))).alias("node")).select("host", "page", "node.*")
        .groupBy("host", "branch").agg(F.approx_count_distinct("page", 0.01).alias("m"), F.avg("weight").alias("weight"))
    )
    node = lambda b: F.struct(branch(b).alias("branch"), F.xxhash64(b["look"]).alias("look"), F.xxhash64(b["text"]).alias("text"))
    k_log_k = lambda k: F.sum(F.col(k) * F.log(k))
    looks = (
        pages.select(page, F.explode(F.transform("blocks", node)).alias("node")).select("node.*", "page").distinct()
        .groupBy("branch", "look", "text").agg(F.count("*").alias("k"))
        .groupBy("branch", "look").agg(k_log_k("k").alias("shared"), F.sum("k").alias("n"))
    )
    nodes = looks.groupBy("branch").agg(F.sum("shared").alias("shared"), F.sum("n").alias("all"), k_log_k("n").alias("same_look"))
    content = 1 - F.col("shared") / F.col("all") / F.log("m")
    presentation = (F.log("all") - F.col("same_look") / F.col("all")) / F.log("m")
    return (
        seen_on.where(F.col("m") >= LEAST_PAGES).join(nodes, "branch")
        .select("host", "branch", (F.greatest(content, presentation) * F.col("weight")).alias("importance"))
        .groupBy("host").agg(F.max("importance").alias("best"), F.collect_list(F.when(F.col("importance") < LEAST_IMPORTANCE, F.col("branch"))).alias("removed"))
        .where((F.col("best") >= LEAST_IMPORTANCE) & (F.size("removed") > 0)).select("host", "removed")
    )


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("look", pa.string()), ("text", pa.string()), ("weight", pa.float64())]))
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            blocks = pa.array([page_blocks(html.as_py()) for html in part["html"]], kind)
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["host"], blocks], ["page_id", "url", "host", "blocks"])
