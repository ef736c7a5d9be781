"""Main text of web pages, by deducing the template that the pages of a host share.

1. Every page is read as containers (``div``, ``article``, ``nav``...) named by their path, and
   blocks of text. A container's occurrence vector says how often it occurs on each page of its
   host. Containers with equal vectors form an equivalence class.
2. A class is valid if its containers occur at most once a page, on a fair share of the pages.
   Valid classes, nested by their paths, are the host's template; everything else fills its slots.
   Text counts as the article's however many pages repeat it: headings recur, and so do whole articles.
3. The slot that holds most of the host's text is the article's, with all others of its ``article``
   or ``main`` element. Without such an element title, lead and body may have a slot each, and the
   innermost element around all slots whose text changes from page to page is the article's. Boxes that
   every page repeats lie outside it. The article's text is returned in page order without menus, forms,
   adverts and comments inside it, which their tags or whole class names tell.

Vectors are never collected: equal vectors have equal checksums, which are summed up by Spark.
The template of a host is small, so a host with a third of all pages needs no special care.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import batches, table
from kestrel.session import scratch_location

# A quote opens a value only after an equals sign; elsewhere it is an ordinary character.
_QUOTED = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_TAGS = r"""<!--.*?(?:-->|\Z)
    |<(?P<hidden>script|style|title|noscript|template|textarea|select|svg|iframe|object)\b(?P<own>REST)>
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>REST)>
    |<[!?][^>]*>"""
_MARKUP, _UNQUOTED = (re.compile(_TAGS.replace("REST", rest), re.I | re.S | re.X) for rest in (_QUOTED, "[^>]*+"))
# Where elements end whose content is no text of the page. HTML elements end a drawing left open.
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style title noscript template textarea select iframe object".split()}
_ENDS["svg"] = re.compile(r"</svg\s*>|(?=</?(?:article|blockquote|body|br|dd|div|dl|dt|em|h[1-6]|hr|img|li|main|ol|p|pre|section|span|strong|table|ul)\b)", re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTAINERS = frozenset("html body main article section div nav aside header footer form ul ol dl table dialog menu details figure".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next of their kind, or the next block, ends.
_ENDED_BY_NEXT = frozenset("p li dt dd tr td th".split())
_ASIDE_TAGS = frozenset("nav aside footer form dialog menu button label".split())
# Class names, ids and roles of what is never part of an article, also inside it, as whole names.
_NEVER = re.compile(
    r"(?:ads?|advert\w*|sponsor(?:ed)?|promo|banner)(?:[_-](?:box|slot|unit|wrapper|container|banner|top|bottom|inline|\d+))?"
    r"|(?:reader|user|post)?[_-]?comments?(?:[_-](?:list|section|area|box|body|thread|form|\d+))?|commentlist|disqus(?:_thread)?|repl(?:y|ies)|respond"
    r"|(?:social|share|sharing)(?:[_-](?:bar|box|buttons|links|icons))?|newsletter(?:[_-]\w+)?|(?:main|site|top)?[_-]?(?:nav|navbar|navigation|menu)"
    r"|sidebar|breadcrumbs?|pagination|cookie\w*(?:[_-]\w+)?|gdpr|consent(?:[_-]\w+)?|popup|modal|contentinfo|complementary|search",
    re.I,
)
# Names that mean the same outside an article, but may belong to one inside it.
_AROUND = re.compile(r"(?:(?:site|page|main|global)[_-]?)?(?:header|footer|masthead)|(?:left|right)[_-]?(?:bar|column)|side|notices?|alert|related|recommended|widgets?|toolbar|copyright|subscribe|login|signup", re.I)


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    path: str  # of its innermost container
    aside: bool  # inside a part that its tag or name sets apart from the article


def _is_aside(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    if tag in _ASIDE_TAGS or any(_NEVER.fullmatch(n) for n in names):
        return True
    return not in_article and (tag == "header" or any(_AROUND.fullmatch(n) for n in names))


def read_blocks(page: str) -> tuple[list[str], list[Block]]:
    """Paths of all containers opened on a page, and its blocks of text. Character references are
    decoded and white space is single. Unclosed and stray tags are tolerated."""
    # Open elements: tag, path, aside. Those other than containers are listed only if they are set apart.
    opened: list[tuple[str, str, bool]] = [("", "", False)]
    paths, blocks, held, done = [], [], [], 0
    endless = set()  # hidden elements with no further end tag
    markup, last_end = _MARKUP, page.rfind(">")

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(text, opened[-1][1], opened[-1][2]))

    while True:
        start = page.find("<", done)
        if start < 0 or start > last_end and not page.startswith("<!--", start):
            break
        held.append(page[done:start])
        mark = markup.match(page, start)
        if mark is None and markup is _MARKUP and page[start + 1:start + 2].strip(" /=<>0123456789"):
            # A value that never ends: from here on, tags end at their first ">".
            mark = _UNQUOTED.match(page, start)
            markup = _UNQUOTED if mark else markup
        if mark is None:
            held.append("<")
            done = start + 1
            continue
        done = mark.end()
        if mark["hidden"]:
            hidden = mark["hidden"].lower()
            code = hidden in ("script", "style")
            if hidden not in endless and (code or not (mark["own"] or "").endswith("/")):
                end = _ENDS[hidden].search(page, done)
                if end:
                    done = end.end()
                elif code:
                    done = len(page)
                else:
                    # Left open: what follows is the page's own text.
                    endless.add(hidden)
            continue
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        inline, names = tag in _INLINE, []
        if not mark["close"] and "=" in mark["rest"]:
            names = sorted({n for found in _NAMES.findall(mark["rest"]) for part in found for n in part.split()})
        if mark["close"]:
            listed = any(tag == o[0] for o in opened)
            if not inline or listed:
                flush()
            if listed:
                while opened.pop()[0] != tag:
                    pass
            continue
        aside = _is_aside(tag, names, any(o[0] in ("article", "main") for o in opened))
        if not inline or aside:
            flush()
        if not inline and opened[-1][0] in _ENDED_BY_NEXT and (opened[-1][0] == "p" or tag in _ENDED_BY_NEXT - {"p"}):
            opened.pop()
        if tag in _VOID or mark["rest"].endswith("/") or not (aside or tag in _CONTAINERS):
            continue
        path = opened[-1][1]
        if tag in _CONTAINERS:
            path += f"/{tag}" + (f"[{re.sub(r'[0-9]+', '#', ' '.join(names)).replace('/', '|')}]" if names else "")
            paths.append(path)
        opened.append((tag, path, opened[-1][2] or aside))
    held.append(page[done:])
    flush()
    return paths, blocks


def occurrences(pages: DataFrame) -> DataFrame:
    """``(host, token, n_pages, most, vector, chars, fixed)`` for containers, by path: on how many pages, how
    often at most on one, the checksum of the occurrence vector, the article text directly inside, and
    whether that text is the same on all pages."""
    out = pa.schema([("host", pa.string()), ("token", pa.string()), ("most", pa.int32()), ("vector", pa.int64()), ("chars", pa.int64()), ("text", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in parts:
                for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    paths, blocks = read_blocks(page)
                    place = xxhash.xxh3_64_intdigest(page.encode())
                    times, chars, texts = defaultdict(int), defaultdict(int), defaultdict(xxhash.xxh3_64)
                    for token in paths:
                        times[token] += 1
                    for block in blocks:
                        if not block.aside:
                            chars[block.path] += len(block.text)
                            texts[block.path].update(block.text.encode("utf-8", "replace"))
                    for token, n in times.items():
                        vector = xxhash.xxh3_64_intdigest(str(n).encode(), place) - (1 << 63)
                        yield host, token, n, vector, chars[token], texts[token].intdigest() - (1 << 63)

        yield from batches(rows(), out)

    found = pages.mapInArrow(count, "host string, token string, most int, vector bigint, chars bigint, text bigint")
    return found.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("n_pages"), F.max("most").alias("most"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"),
        (F.min("text") == F.max("text")).alias("fixed"),
    )


def article_slot(tokens: list[tuple[str, int, int, int, int, bool]]) -> str:
    """The path of the element that holds the host's articles, empty if they have none of their own."""
    pages = max((n for _, n, *_ in tokens), default=0)
    classes = defaultdict(list)
    for token, n, most, vector, *_ in tokens:
        classes[vector, n].append((token, most))
    template = {
        token for (_, n), members in classes.items() for token, _ in members
        if n >= 0.1 * pages and all(most == 1 for _, most in members)
    }
    slots, changing = defaultdict(int), set()
    for token, _, _, _, chars, fixed in tokens:
        if chars:
            while token and token not in template:
                token = token.rpartition("/")[0]
            slots[token] += chars
            if not fixed:
                changing.add(token)
    best = max(slots, key=lambda s: (slots[s], s), default="")
    # An article may be split over several slots; its own element holds them together.
    steps = best.split("/")
    for depth, step in enumerate(steps):
        if re.match(r"(article|main)\b", step):
            return "/".join(steps[:depth + 1])
    # Without one, it is the innermost element around all text that changes from page to page. Text that
    # never changes stays inside it, as recurring headings do, and is template outside it.
    return os.path.commonpath(changing) if changing and "" not in changing else ""


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, slot)``: one row per host of ``pages (host, html)``."""
    tokens = occurrences(pages)
    out = pa.schema([("host", pa.string()), ("slot", pa.string())])

    def deduce(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(host, article_slot([tuple(t.values()) for t in own])) for host, own in zip(*(c.to_pylist() for c in part.columns))]
            yield table(out, zip(*rows)) if rows else table(out, [[]] * 2)

    grouped = tokens.groupBy("host").agg(F.collect_list(F.struct("token", "n_pages", "most", "vector", "chars", "fixed")).alias("tokens"))
    return grouped.mapInArrow(deduce, "host string, slot string")


def main_text(page: str, slot: str) -> str:
    """Text of the blocks in ``slot`` that belong to the article. A page without that slot, or with
    nothing in it, gives all its text outside menus and the like."""
    _, blocks = read_blocks(page)
    own = [b for b in blocks if not b.aside]
    inside = [b for b in own if (b.path + "/").startswith(slot + "/")] if slot else own
    return " ".join(b.text for b in inside or own)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    A null or empty page has an empty text. Pages without a url share one template."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    # Written and read back, so that Spark knows its size when it plans the join.
    place = os.path.join(scratch_location(pages.sparkSession, "page-templates"), "templates")
    deduce_templates(pages.select("host", "html")).write.parquet(place)
    templates = pages.sparkSession.read.parquet(place)
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(page, slot or "") for page, slot in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield table(out, [part.column(0), part.column(1), texts, [len(t) for t in texts]])

    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "slot")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def run_extract_text(spark, base_dir: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
