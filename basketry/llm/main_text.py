"""Extract the main text of web pages by the template their host uses.

Pages of one host come from a template. Its parts occur on the same pages, so
containers (sections, lists, tables and the like) and blocks of text fall into
classes by their occurrence vectors: on which pages each is found at its place.
The words of a block come and go together and are one token. A vector is never
gathered; a sum of page hashes stands for it, which a hot host's pages add up in
parts. The classes nest by their places. A container whose whole text is of its
own class never changes: it belongs to the template, as menus and legal notes do,
and its text is left out. The slots that remain are read, from the host's article
element if it has one. Paragraphs are no containers, so a closing line that all
articles share stays.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from basketry.llm.columns import put_back, set_aside
from basketry.llm.lineage import cut_lineage
from basketry.llm.url_rules import url_host

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|[\"'][^>]*(?:>|\Z)|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is program text, never shown as such.
_RAW = {"script", "style", "template", "noscript", "iframe", "svg", "object", "annotation", "annotation-xml"}
#: Elements that hold navigation, forms and other matter around an article.
_AROUND = {"head", "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Words in class, id and role names that suggest the same.
_AROUND_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "header", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that do not interrupt a line of text.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup",
    "msup", "mtext", "munder", "semantics",
}
#: Elements that are lines of the text around them, not containers with a place in the template.
_FLOW = {
    "blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p",
    "pre", "tbody", "td", "tfoot", "th", "thead", "tr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag of these ends an open element of the same kind.
_SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements whose names say nothing about what they hold.
_NEVER_AROUND = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Places that are an article or hold the whole page, whatever their text.
_NEVER_FIXED = r"(?:^|/)(?:html|body|main|article)(?:\.[^/]*)?:\d+/$"
_ARTICLE = r"(?:^|/)(?:article|main)(?:\.[^/]*)?$"
#: Ends the path of an element whose names suggest surroundings.
_SUSPECT = "!"
#: A container is part of the template from so many pages on.
_LEAST_PAGES = 3


def _is_around(tag: str, inside_article: bool) -> bool:
    return tag in _AROUND or (tag == "header" and not inside_article)


def _is_suspect(tag: str, names: set[str], inside_article: bool) -> bool:
    marks = names & _AROUND_NAMES
    return tag not in _NEVER_AROUND and bool(marks - {"header"} if inside_article else marks)


def text_blocks(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Elements and shown text of a page outside navigation and the like.

    Yields (path, place, None) for every block element that opens and (path,
    place, text) for every block of text, with character references decoded and
    white space made single. The place names the containers around it, each with
    its number among its like. Paths of elements whose names suggest surroundings
    end in "!". A page that breaks off inside a tag loses that tag.
    """
    stack: list[_Open] = []
    text: list[str] = []
    at, top = 0, _Open("", "", "", False)

    def flush():
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        around = stack[-1] if stack else top
        if block and not around.hidden:
            yield around.path, around.place, block

    while m := _TOKEN.search(html, at):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag == "br" or tag in _INLINE:
            continue
        if tag in _RAW:  # nothing in it is markup but its own end
            if not m["end"] and not m["rest"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        yield from flush()
        if m["end"]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if open_at is not None:
                del stack[open_at:]
            continue
        if tag in _VOID:
            continue
        if tag == "body":  # ends a head left open
            while stack and stack[-1].tag != "html":
                stack.pop()
        elif tag in _SELF_ENDING and stack and stack[-1].tag == tag:
            stack.pop()
        names = set()
        if "=" in m["rest"]:
            names = {w for v in _NAMES.findall(m["rest"]) for w in _WORDS.findall(v.lower())}
        above = stack[-1] if stack else top
        inside = any(e.tag in ("article", "main") for e in stack)
        name = ".".join([tag, *sorted(names)[:2]])
        label = name + _SUSPECT * _is_suspect(tag, names, inside)
        opened = _Open(
            tag,
            f"{above.path}/{label}" if above.path else label,
            above.place if tag in _FLOW else above.inner_place(name),
            above.hidden or _is_around(tag, inside),
        )
        stack.append(opened)
        if not opened.hidden:
            yield opened.path, opened.place, None
    text.append(html[at:])
    yield from flush()


class _Open:
    """An element that is open while a page is read."""

    def __init__(self, tag: str, path: str, place: str, hidden: bool):
        self.tag, self.path, self.place, self.hidden = tag, path, place, hidden
        self._inner: Counter[str] = Counter()

    def inner_place(self, name: str) -> str:
        self._inner[name] += 1
        return f"{self.place}{name}:{self._inner[name]}/"


def text_id(*parts: str | int) -> int:
    """Stands for a text, or a text at its place."""
    digest = hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def page_elements(blocks: list[tuple[str, str, str | None]]) -> dict[str, list[int]]:
    """For every element path how often it opens and the characters below it."""
    found: dict[str, list[int]] = {}
    for path, _, block in blocks:
        if block is None:
            found.setdefault(path, [0, 0])[0] += 1
            continue
        while path:
            found[path][1] += len(block)
            path = path.rpartition("/")[0]
    return found


def _own_slot(own: dict[str, list[int]]) -> tuple[str, list[str]]:
    """Slot and carriers of a single page."""
    most = max((chars for _, chars in own.values()), default=0)
    slot = max(
        own,
        key=lambda p: (bool(re.search(_ARTICLE, p)), _SUSPECT not in p, own[p][1], p.count("/"), p),
        default="",
    )
    return slot, [p for p, (_, chars) in own.items() if _SUSPECT in p and 2 * chars > most]


def main_text(
    html: str, slot: str | None, carriers: list[str] | None = None, fixed: list[str] | None = None
) -> str:
    """Text blocks below the slot, one a line, without those of the template.

    Elements whose names suggest surroundings are left out unless they hold the
    slot or one of the ``carriers``. ``fixed`` are the places of the template's
    containers. A page without the host's slot is read by its own best element.
    """
    blocks = list(text_blocks(html))
    if slot is None or all(p != slot for p, _, b in blocks if b is None):
        slot, carriers = _own_slot(page_elements(blocks))
    holders = [f"{p}/" for p in [slot, *(carriers or [])]]
    slots = {place for p, place, b in blocks if b is None and p == slot}
    left_out = tuple(f for f in fixed or [] if not any(s != f and s.startswith(f) for s in slots))

    def shown(path: str) -> bool:
        ends = [m.end() for m in re.finditer(f"{_SUSPECT}(?=/|$)", path)]
        return all(any(h.startswith(f"{path[:e]}/") for h in holders) for e in ends)

    return "\n".join(
        b
        for p, place, b in blocks
        if b and (not slot or f"{p}/".startswith(f"{slot}/")) and shown(p) and not place.startswith(left_out)
    )


def _page_parts(html: str) -> list[dict]:
    """Elements by path, and containers and texts by place, with their characters."""
    blocks = list(text_blocks(html))
    page = text_id("\n".join(b for p, _, b in blocks if b and _SUSPECT not in p))
    parts = [(p, None, None, c) for p, (_, c) in page_elements(blocks).items()]
    containers, times = Counter(), Counter()
    for _, place, block in blocks:
        if block is None:
            containers[place] += 0
            continue
        times[place, block] += 1
        parts.append((None, place, text_id(block, times[place, block]), len(block)))
        for end in re.finditer("/", place):
            containers[place[: end.end()]] += len(block)
    parts += [(None, place, None, c) for place, c in containers.items() if place]
    return [{"page": page, "path": p, "place": at, "text": t, "chars": c} for p, at, t, c in parts]


def deduce_slots(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Host, the element that holds its articles (``slot``), ``carriers`` and ``fixed``.

    An element counts if it is on at least half of the pages that have the
    host's most common element. Of these, ``article`` and ``main`` elements
    go first, then those with most text below them; the innermost wins.
    ``carriers`` are elements that hold most of the host's text although their
    names suggest surroundings. ``fixed`` are the places of the template's
    containers: on at least half of the host's pages and three of them, with the
    same text on all, while the pages differ elsewhere. Articles are never fixed.
    """
    part = pa.struct(
        [("page", pa.int64()), ("path", pa.string()), ("place", pa.string()), ("text", pa.int64()), ("chars", pa.int64())]
    )

    @arrow_udf("array<struct<page:long,path:string,place:string,text:long,chars:long>>")
    def parts(column: pa.Array) -> pa.Array:
        return pa.array([_page_parts(h.as_py() or "") for h in column], pa.list_(part))

    seen = cut_lineage(
        pages.select(
            url_host(F.col(url_col)).alias("host"), parts(F.col(html_col).cast("string")).alias("parts")
        )
        .select("host", F.inline("parts"))
        .groupBy("host", "path", "place", "text")
        .agg(
            # halves of a hash, so that sums stay exact and cannot overflow soon
            F.sum(F.shiftright(F.xxhash64("page"), 24)).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            (F.min("page") < F.max("page")).alias("differ"),
        )
        .where(F.col("path").isNotNull() | (F.col("differ") & (F.col("pages") >= _LEAST_PAGES)))
    )
    elements = seen.where("path IS NOT NULL")
    best = F.struct(
        F.rlike("path", F.lit(_ARTICLE)).alias("article"),
        (~F.contains("path", F.lit(_SUSPECT))).alias("plain"),
        "chars",
        F.size(F.split("path", "/")).alias("depth"),
        "path",
    )
    most = elements.withColumn("best", best).groupBy("host").agg(
        F.max("pages").alias("host_pages"),
        F.max("chars").alias("host_chars"),
        F.max(F.struct("best.article", "best.plain", "pages", "best")).alias("article"),
        F.max(F.struct("pages", "best")).alias("other"),
    )
    common_article = F.col("article.article") & (2 * F.col("article.pages") >= F.col("host_pages"))
    slots = most.select(
        "host",
        "host_chars",
        "host_pages",
        F.when(common_article, F.col("article.best.path"))
        .otherwise(F.col("other.best.path"))
        .alias("slot"),
    )
    carriers = (
        elements.where(F.contains("path", F.lit(_SUSPECT)))
        .join(slots, "host")
        .where("2 * chars > host_chars")
        .groupBy("host")
        .agg(F.collect_set("path").alias("carriers"))
    )
    common = (
        seen.where("place IS NOT NULL")
        .join(slots.select("host", "host_pages"), "host")
        .where("2 * pages >= host_pages")
    )
    containers = common.where(
        F.col("text").isNull() & (F.col("chars") > 0) & ~F.rlike("place", F.lit(_NEVER_FIXED))
    ).select("host", "vector", F.col("place").alias("container"), F.col("chars").alias("all_chars"))
    fixed = (
        common.where("text IS NOT NULL")
        .join(containers, ["host", "vector"])
        .where(F.startswith("place", "container"))
        .groupBy("host", "container", "all_chars")
        .agg(F.sum("chars").alias("own_chars"))
        .where("own_chars = all_chars")
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("container")).alias("fixed"))
    )
    return (
        slots.join(carriers, "host", "left")
        .join(fixed, "host", "left")
        .select("host", "slot", "carriers", "fixed")
    )


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", most_broadcast: int = 200_000
) -> DataFrame:
    """Adds ``main_text`` to every page; it is empty if nothing is found.

    Null and empty pages give an empty text. Slots of up to
    ``most_broadcast`` hosts are sent to every executor; more are joined by
    host. A column of that name in ``pages`` is replaced.
    """
    pages, own = set_aside(pages)
    url_col, html_col = own.get(url_col, url_col), own.get(html_col, html_col)
    slots = cut_lineage(deduce_slots(pages, url_col, html_col).toDF("_host", "_slot", "_carriers", "_fixed"))
    if slots.count() <= most_broadcast:
        slots = F.broadcast(slots)

    @arrow_udf("string")
    def extract(htmls: pa.Array, slots: pa.Array, carriers: pa.Array, fixed: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (htmls, slots, carriers, fixed)))
        return pa.array([main_text(h or "", *template) for h, *template in rows], pa.string())

    joined = pages.join(slots, url_host(F.col(url_col)) == F.col("_host"), "left")
    found = extract(F.col(html_col).cast("string"), F.col("_slot"), F.col("_carriers"), F.col("_fixed"))
    return put_back(joined.withColumn("main_text", found).drop("_host", "_slot", "_carriers", "_fixed"), own)
