"""Main text of web pages by wrapper inference.

Pages of one host come from few templates. Each page is read as a stream of text
blocks named by the elements around them. The streams of a host are aligned one
after another into a union-free regular expression, its wrapper: blocks that only
some streams have become optional, runs become repeated groups, and texts that
differ become slots. Texts that are the same on many pages belong to the template.

The wrapper decides which parts of a page are the article; the text then comes
from every page by itself.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .tables import written
from .text import text_of

#: Elements whose content is never text. Of a head only the title has text, and </head> may be left out.
SILENT = frozenset("script style noscript template svg iframe object canvas select textarea title".split())

_NAME = re.compile(r"<(?:(/?)([a-zA-Z][\w:-]*)|[!?])")

#: Where a tag may end, or a quoted value begins. A quote elsewhere, as in title=it's, is an ordinary character.
_STOP = re.compile(r""">|=\s*["']""")

#: Elements that end the text block before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())

#: Blocks that end when one of the same kind begins.
SINGLE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements that hold no article text, by name, and words that say so in a class, id or role.
ASIDE = frozenset("aside button dialog footer form header menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

#: Words for elements whose own articles are not the page's.
OTHERS = frozenset("comment comments disqus related".split())

#: Elements and roles that hold the article where a page has them.
MAIN = ("article", "main")

#: Pages on which a text must be the same to count as part of the template.
TEMPLATE_PAGES = 10

#: Groups in which the streams of one host are aligned before the last alignment.
PARTS = 16

_ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
HEADING = re.compile(r"(?:^|/)h[1-6]$")


def _label(tag: str, attributes: str) -> str:
    """Name of an element: its tag, with a mark for what its attributes say it is.

    A name such as cookie-notice marks an element, but no-sidebar does not: all its words must say so.
    """
    names = [set(_WORD.findall(name)) for _, *values in _ATTRIBUTES.findall(attributes) for name in "".join(values).lower().split()]
    marks = set().union(*(words for words in names if words <= ASIDE_WORDS))
    if tag not in ("html", "body", *MAIN, "h1") and marks or tag in MAIN and marks & {"comment", "comments"}:
        return tag + ("--" if marks & OTHERS else "-")
    return "main" if tag == "div" and any("main" in words and not words & ASIDE_WORDS for words in names) else tag


def _tag_end(page: str, at: int) -> int:
    """The place of the > that ends a tag, or -1."""
    while stop := _STOP.search(page, at):
        if stop[0] == ">":
            return stop.start()
        closed = page.find(stop[0][-1], stop.end())
        at = stop.end() if closed < 0 else closed + 1
    return -1


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content) of every text ("text"), start tag ("") and end tag ("/"), in one pass.

    Comments, declarations and elements without text are left out. Once a quoted
    value hides the end of a tag up to the end of the page, quotes no longer count.
    """
    at, quotes = 0, True
    while (start := page.find("<", at)) >= 0:
        if start > at:
            yield "text", "", page[at:start]
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            continue
        tag = _NAME.match(page, start)
        if not tag:
            yield "text", "", "<"
            at = start + 1
            continue
        end = _tag_end(page, tag.end()) if quotes else page.find(">", start)
        if end < 0 and quotes:
            quotes, end = False, page.find(">", start)
        if end < 0:
            at = start
            break
        at, name, attributes = end + 1, (tag[2] or "").lower(), page[tag.end():end]
        if name in SILENT and not tag[1]:
            if name != "svg" or not attributes.endswith("/"):
                closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
        elif name:
            yield tag[1], name, attributes
    if at < len(page):
        yield "text", "", page[at:]


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of every text block in page order, with character references decoded and white space made single.

    A path names the kinds of elements around a block, each once, from the outside.
    """
    stack: list[tuple[str, str]] = []
    open_tags: Counter[str] = Counter()
    path, text = "", []

    def close() -> None:
        open_tags[stack.pop()[0]] -= 1

    for kind, tag, content in tokens(page):
        if kind == "text":
            text.append(html.unescape(content))
            continue
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            continue
        if words := " ".join("".join(text).split()):
            yield path, words
        text = []
        if kind == "/":
            if open_tags[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
        else:
            if stack and stack[-1][0] in SINGLE.get(tag, ()) or stack and stack[-1][0] == "p":
                close()
            if tag != "hr":
                outer, label = stack[-1][1] if stack else "", _label(tag, content)
                stack.append((tag, outer if f"/{label}/" in f"/{outer}/" else f"{outer}/{label}".strip("/")))
                open_tags[tag] += 1
        path = stack[-1][1] if stack else ""
    if words := " ".join("".join(text).split()):
        yield path, words


@dataclass
class Part:
    """One part of a wrapper: a path, whether it repeats or may lack, and the texts that all its pages have there.

    ``text`` has the number of pages by the hash of a text, or is None for a slot, where no text is common.
    """

    path: str
    pages: int
    repeated: bool = False
    optional: bool = False
    text: dict[str, int] | None = None


def wrapper_of(page: str) -> list[Part]:
    """The wrapper of a single page: all blocks of one path are a repeated group."""
    parts: dict[str, Part] = {}
    for path, text in blocks(page):
        if path in parts:
            parts[path].repeated = True
        else:
            parts[path] = Part(path, 1, text={})
        parts[path].text[xxhash.xxh3_64_hexdigest(text)] = 1
    return list(parts.values())


def _common(a: Part, b: Part) -> dict[str, int] | None:
    """The texts that two parts share, with the pages of both."""
    return {text: n + b.text[text] for text, n in (a.text or {}).items() if text in (b.text or {})} or None


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The wrapper that matches what either of two wrappers does."""
    out: list[Part] = []
    for kind, i, j, k, m in SequenceMatcher(None, [x.path for x in a], [x.path for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [Part(x.path, x.pages + y.pages, x.repeated or y.repeated, x.optional or y.optional,
                         _common(x, y)) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [Part(x.path, x.pages, x.repeated, True, x.text) for x in a[i:j] + b[k:m]]
    # Parts of one path are a repeated group, so a wrapper stays as short as its template.
    folded: dict[str, Part] = {}
    for part in out:
        if part.path in folded:
            first = folded[part.path]
            first.pages, first.repeated, first.text = first.pages + part.pages, True, _common(first, part)
        else:
            folded[part.path] = part
    return list(folded.values())


def article_paths(wrapper: list[Part]) -> set[str]:
    """Paths of the wrapper that hold the article.

    These are the blocks inside article or main elements, or without such elements
    every block. Menus, headers and the like never count, except for headings in an
    article's own header. An article within
    an element that only its attributes mark counts too where there is no other.
    """
    def inside(path):
        return any(x in MAIN for x in path.split("/"))

    def aside(path):
        names = path.split("/")
        heading = names[-1] in ("h1", "h2", "h3", "h4", "h5", "h6")
        in_article = next((i for i, x in enumerate(names) if x in MAIN), len(names))
        return any(x.endswith("-") or x in ASIDE and not (x == "header" and heading and i > in_article)
                   for i, x in enumerate(names))

    def within_marks(path):
        names = path.split("/")
        first = next(i for i, x in enumerate(names) if x in MAIN)
        return "/".join([x for x in names[:first] if not x.endswith("-") or x.endswith("--")] + names[first:])

    open_parts = [p for p in wrapper if not aside(p.path)]
    main = [p for p in open_parts if inside(p.path)]
    if not main:
        open_parts += [p for p in wrapper if inside(p.path) and not aside(within_marks(p.path))]
    return {p.path for p in main or open_parts}


def template_texts(wrapper: list[Part]) -> set[str]:
    """Path and hash of every text that belongs to the template, where no element names the article.

    There, a text in no slot is the template's if enough pages have it in one place; headings
    never are. Within article and main elements everything is the page's own.
    """
    if any(set(MAIN) & set(p.path.split("/")) for p in wrapper):
        return set()
    return {f"{p.path} {text}" for p in wrapper if not HEADING.search(p.path) for text, n in (p.text or {}).items() if n >= TEMPLATE_PAGES}


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


_ROW = "host string, part int, wrapper string"
_dump = lambda wrapper: json.dumps([[p.path, p.pages, p.repeated, p.optional, p.text] for p in wrapper])
_load = lambda text: [Part(*fields) for fields in json.loads(text)]


def _align_all(wrappers: Iterator[list[Part]]) -> list[Part]:
    merged: list[Part] = []
    for i, wrapper in enumerate(wrappers):
        merged = align(merged, wrapper) if i else wrapper
    return merged


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from pages (url, html); a wrapper is the JSON list of its parts.

    Pages are aligned where they are read, then in parts of a host, then per host,
    so no task sees all pages of a host.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, frame in enumerate(frames):
            yield pd.DataFrame([(host, xxhash.xxh32_intdigest(f"{n} {texts.iloc[0]}") % PARTS, _dump(_align_all(map(wrapper_of, texts))))
                                for host, texts in frame.groupby("host")["html"]], columns=["host", "part", "wrapper"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that the result does not depend on the order of arrival.
        return frame.iloc[:1].assign(wrapper=_dump(_align_all(map(_load, sorted(frame["wrapper"])))))

    found = pages.select(_host(F.col("url")).alias("host"), text_of("html").alias("html")).mapInPandas(read, _ROW)
    for keys in (["host", "part"], ["host"]):
        found = found.groupBy(*keys).applyInPandas(merge, _ROW)
    return found.select("host", "wrapper")


def extract(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """The main text of every row of pages (page_id, url, html): page_id, url, text.

    Blocks are joined by line breaks. A null, empty or text-free page gives an empty
    text. Where no element names the article, texts that many pages of a host have in one
    place are left out. Pages without a host share one wrapper. A page that has nothing where its
    host's articles are, or whose host has no wrapper, is judged by itself.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    articles = F.pandas_udf(lambda x: x.map(lambda w: sorted(article_paths(_load(w)))), "array<string>")
    template = F.pandas_udf(lambda x: x.map(lambda w: sorted(template_texts(_load(w)))), "array<string>")

    @F.pandas_udf("string")
    def text(page: pd.Series, paths: pd.Series, fixed: pd.Series) -> pd.Series:
        def one(page, paths, fixed):
            texts = [words for path, words in blocks(page) if paths is not None and path in paths
                     and f"{path} {xxhash.xxh3_64_hexdigest(words)}" not in fixed]
            if not texts:
                own = article_paths(wrapper_of(page))
                texts = [words for path, words in blocks(page) if path in own]
            return "\n".join(texts)
        return pd.Series(map(one, page, paths, fixed))

    # Written, so that Spark knows whether it can send the paths to the pages instead of moving the pages.
    known = written(wrappers.select(F.col("host").alias("known"), articles("wrapper").alias("paths"), template("wrapper").alias("fixed")),
                    run_dir(pages.sparkSession, "wrappers"))
    rows = pages.select("page_id", "url", text_of("html").alias("html"), _host(F.col("url")).alias("host"))
    return rows.join(known, F.col("host") == F.col("known"), "left").select("page_id", "url", text("html", "paths", "fixed").alias("text"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
