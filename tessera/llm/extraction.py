"""Main text of web pages, by the template that a host's pages share.

Each element, told apart by its path, and each text in its element is a token.
Its occurrence vector says how often it is on every page of the host; tokens
with equal vectors form a class. Classes on enough of the pages make up the
template, nested by their paths. The main text is in one region of it. A text
inside the region belongs to the template if it is in the class of a block
around it, so the block says the same wherever it stands, as a menu or a notice
does; the other texts fill the slots. Vectors are compared by sums of hashes
over pages, so a host with a third of all pages is counted in parallel like any
other.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.session import scratch_path

# Comments, elements without markup inside, tags, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>=]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "body", "center", "div", "main", "section", "table", "tbody", "td", "tr"}
ARTICLES = {"article", "main"}
PAGE = {"html", "body"} | ARTICLES  # never beside the main text, whatever their class
# An element that a new one of the same kind ends, and what keeps it open.
ENDED_BY_NEXT = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}, "option": {"select"},
}

# Elements and words in class, id or role that mark what is not part of an article.
ASIDE_ELEMENTS = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "object", "select", "svg"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
HEADER = "header"  # a page's own, not an article's
FORM = "form"  # some sites put the whole page into one

PAGE_TOKENS = "host string, content bigint, tokens array<struct<token:string,vector:bigint,chars:bigint,marks:int>>"
TEMPLATE = "region string, fixed array<string>"
# A token belongs to a template if it is on this many different pages of a host, and on half of them.
LEAST_PAGES = 4
# A region inside an element marked as beside the main text needs this many times the text of one that is not.
MARKED = 30


class Element:
    """An open element: its path, whether it lies in an article, whether it is never main text, and how many
    elements from the root to it are marked as beside the main text. Marks on what holds the region do not count.
    """

    __slots__ = ("name", "path", "parent", "article", "aside", "marks")

    def __init__(self, name: str, names: str, parent: Element | None) -> None:
        words = re.findall("[a-z]+", names.lower())
        self.name = name
        self.parent = parent
        self.path = f"{parent.path}/{name}{'.' if words else ''}{'.'.join(words)}" if parent else ""
        self.article = bool(parent) and (parent.article or name in ARTICLES)
        self.aside = bool(parent) and (parent.aside or name in ASIDE_ELEMENTS)
        header = not self.article and (name == HEADER or HEADER in words)
        marked = name not in PAGE and (header or name == FORM or not ASIDE_WORDS.isdisjoint(words))
        self.marks = (parent.marks if parent else 0) + marked


def _end(stack: list[Element], names: set[str], within: set[str]) -> None:
    """Closes the nearest open element of ``names``, if none of ``within`` lies between."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].name in names:
            del stack[k:]
            return
        if stack[k].name in within:
            return


def walk(html: str) -> Iterator[tuple[Element, str | None]]:
    """Each element as it opens, with no text, and each decoded text in its element. Block borders are "\\n" alone."""
    stack = [Element("", "", None)]
    for token in _TOKEN.finditer(html):
        if token["text"] is not None:
            text = " ".join(("|" + unescape(token["text"]) + "|").split())[1:-1]
            if text:
                yield stack[-1], text
            continue
        if token["name"] is None:
            continue
        name = token["name"].lower()
        block = name not in INLINE
        if block:
            yield stack[-1], "\n"
        elif name == "br":
            yield stack[-1], " "
        if token["close"]:
            _end(stack, {name}, set())
        elif name not in VOID:
            if name in ENDED_BY_NEXT:
                _end(stack, {name}, ENDED_BY_NEXT[name])
            elif block:
                _end(stack, {"p"}, CONTAINERS | {"li", "blockquote"})
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"]))
            stack.append(Element(name, names, stack[-1]))
            yield stack[-1], None


def _fixed(element: Element, text: str) -> str:
    """Token of a text."""
    return f"{element.path}={zlib.crc32(text.encode('utf-8', 'replace')):08x}"


def page_tokens(events: list[tuple[Element, str | None]]) -> dict[str, list[int]]:
    """``[count, chars, marks]`` of each token of a page: how often it is there, the characters of possible main
    text in it, and the marks on its path. Text below a further mark does not count for an element.
    """
    tokens: dict[str, list[int]] = {"": [1, 0, 0]}
    for element, text in events:
        if text is None:
            tokens.setdefault(element.path, [0, 0, element.marks])[0] += 1
        elif text.strip() and not element.aside:
            token = tokens.setdefault(_fixed(element, text), [0, 0, element.marks])
            token[0] += 1
            token[1] += len(text)
            holder: Element | None = element
            while holder and holder.marks == element.marks:
                tokens[holder.path][1] += len(text)
                holder = holder.parent
    return tokens


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page with markup, and a digest of what it says."""
    kinds = pa.struct([("token", pa.string()), ("vector", pa.int64()), ("chars", pa.int64()), ("marks", pa.int32())])
    for batch in batches:
        hosts, contents, offsets, rows = [], [], [0], []
        for host, html in zip(batch.column(0), batch.column(1)):
            events = list(walk(html.as_py()))
            if all(text is not None for _, text in events):
                continue
            said = "\n".join(element.path if text is None else text for element, text in events)
            content = xxh3_64_intdigest(said.encode("utf-8", "replace")) >> 1
            for token, (n, chars, marks) in page_tokens(events).items():
                rows.append((token, zlib.crc32(n.to_bytes(8, "little"), content & 0xFFFFFFFF), chars, marks))
            hosts.append(host.as_py())
            contents.append(content)
            offsets.append(len(rows))
        fields = [pa.array([r[i] for r in rows], kind.type) for i, kind in enumerate(kinds)]
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kinds)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), tokens], ["host", "content", "tokens"]
        )


def host(url: Column) -> Column:
    """The host of a url, lower-cased; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))


def _name(path: str) -> str:
    return re.split(r"[/.]", path[path.rfind("/") + 1 :])[0]


def region(elements: dict[str, tuple[int, int]]) -> str:
    """The path of the region with the main text, from the characters and marks of elements by path.

    That is the article with most text, or else the innermost container with most of it; the root if there is none.
    """
    scores = {path: chars / MARKED**marks for path, (chars, marks) in elements.items() if path and chars}
    articles = [p for p in scores if _name(p) in ARTICLES]
    if articles:
        return max(articles, key=lambda p: (scores[p], -len(p), p))
    total = max(scores.values(), default=0)
    large = [p for p in scores if _name(p) in CONTAINERS and 10 * scores[p] > 8 * total]
    return max(large, key=lambda p: (len(p), p), default="")


def _inside(path: str, main: str) -> bool:
    return path == main or path.startswith(f"{main}/")


def template(tokens: list[dict]) -> tuple[str, list[str]]:
    """The region with the main text, and the texts that belong to the template, from the tokens of a host's classes.

    Outside the region those are all texts. Inside, a text belongs to the template if a block with a name of its
    own is in the text's class, and such texts are most of what that block says. If that were most of the region,
    the pages would be copies of each other, and it is kept.
    """
    elements = {t["token"]: t for t in tokens if "=" not in t["token"]}
    main = region({path: (t["chars"], t["marks"]) for path, t in elements.items()})
    outside, inside, said = [], [], defaultdict(int)
    for t in tokens:
        path, is_text, _ = t["token"].partition("=")
        if not is_text:
            continue
        if not _inside(path, main):
            outside.append(t["token"])
            continue
        blocks = []
        while len(path) > len(main):
            if "." in path[path.rfind("/") :] and _name(path) not in INLINE and path in elements:
                blocks.append(path)
            path = path.rpartition("/")[0]
        same = [k for k, b in enumerate(blocks) if (elements[b]["vector"], elements[b]["pages"]) == (t["vector"], t["pages"])]
        if same:
            inside.append((t, blocks[same[0] :]))
            for block in blocks[same[0] :]:
                said[block] += t["chars"]
    fixed = [t for t, blocks in inside if any(10 * said[b] >= 8 * elements[b]["chars"] for b in blocks)]
    own = [t for t in fixed if t["marks"] == elements[main]["marks"]]
    if 2 * sum(t["chars"] for t in own) > elements[main]["chars"]:
        fixed = []
    return main, outside + [t["token"] for t in fixed]


def _templates(hosts: pa.Array) -> pa.Array:
    found = [template(tokens.as_py()) for tokens in hosts]
    return pa.StructArray.from_arrays(
        [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.string()))], ["region", "fixed"]
    )


def templates(pages: DataFrame) -> DataFrame:
    """``(host, region, fixed)`` of :func:`template` for hosts with enough different pages, from ``pages(host, html)``.

    Pages that say the same count once, and those without markup do not count.
    """
    different = pages.select("host", "html").mapInArrow(_tokens, PAGE_TOKENS).groupBy("host", "content").agg(F.first("tokens").alias("tokens"))
    counted = different.select("host", F.inline("tokens")).groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum("vector").alias("vector"), F.sum("chars").alias("chars"), F.max("marks").alias("marks")
    )
    path = scratch_path(pages.sparkSession, "page-tokens")
    counted.where(F.col("pages") >= LEAST_PAGES).write.parquet(path)
    tokens = pages.sparkSession.read.parquet(path)
    sizes = tokens.where("token = ''").select("host", F.col("pages").alias("all"))
    # At most twice as many tokens as a page has are on half of the pages.
    common = tokens.join(sizes, "host").where(2 * F.col("pages") >= F.col("all"))
    hosts = common.groupBy("host").agg(F.collect_list(F.struct("token", "pages", "vector", "chars", "marks")).alias("tokens"))
    return hosts.select("host", F.arrow_udf(_templates, TEMPLATE)("tokens").alias("t")).select("host", "t.*")


def _within(events: list[tuple[Element, str | None]], main: str, fixed: set[str]) -> str:
    """The text in the region ``main``, without what is marked as beside it there and without fixed texts."""
    parts: list[str] = []
    marks = 0
    for element, text in events:
        if text is None:
            marks = element.marks if element.path == main else marks
        elif text == "\n":
            parts.append(text)
        elif not element.aside and element.marks <= marks and _inside(element.path, main) and _fixed(element, text) not in fixed:
            parts.append(text)
    return "\n".join(b for b in (" ".join(block.split()) for block in "".join(parts).split("\n")) if b)


def main_text(html: str, main: str | None, fixed: set[str]) -> str:
    """The text of a page in the region ``main``, or in a region of its own if it has no text there."""
    events = list(walk(html))
    text = _within(events, main, fixed) if main is not None else ""
    if text:
        return text
    own = {path: (chars, marks) for path, (_, chars, marks) in page_tokens(events).items() if "=" not in path}
    return _within(events, region(own), fixed)


def _extract(htmls: pa.Array, regions: pa.Array, fixed: pa.Array) -> pa.Array:
    rows = zip(htmls, regions, fixed)
    return pa.array([main_text(h.as_py(), r.as_py(), set(f.as_py() or ())) for h, r, f in rows], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``, from the whole html.

    Blocks are joined by line feeds; white space inside one, line breaks included, is one space. The text is
    empty for a null html or a page without main text. Pages with a null url, or one without a host, share a
    template. Repeated rows stay; other columns are ignored. The templates are stored first, so Spark sees
    their size before it decides how to join them.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host(F.col("url")).alias("host"))
    path = scratch_path(pages.sparkSession, "page-templates")
    templates(pages).write.parquet(path)
    joined = pages.join(pages.sparkSession.read.parquet(path), "host", "left")
    return joined.select("page_id", "url", F.arrow_udf(_extract, "string")("html", "region", "fixed").alias("text"))
