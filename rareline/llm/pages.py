"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of styles: a node is a path of
container elements with their classes, and holds what its pages show there.
A node matters little when its kind serves navigation or adverts, when its
text is mostly links, or when its pages repeat the same content, which is a low
entropy. Branches of low importance are cut from every page of the host, and so
is a single block, inside an article too, that most pages show at the same node.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

#: Elements whose content is never text of the page.
_SILENT = "script style template noscript iframe svg math canvas object textarea select title".split()
#: Elements that only format the text around them.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in classes, ids and roles, that mark what surrounds an article.
_ASIDE_TAGS = set("nav footer aside form menu dialog button".split())
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_MAIN_TAGS = {"article", "main"}
#: Marked elements that may still wrap a whole page, and words that make a header an article's own.
_WRAPPER_TAGS = set("div form section table tbody tr td ul li article main center fieldset".split())
_OWN_HEADER = set("article entry page post story".split())
#: A start of one of these ends an open element of the second kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that the start of any block ends; what may stand in a head is silent or empty.
_ENDED = set("head p h1 h2 h3 h4 h5 h6".split())

_START = re.compile(
    rf"<(?:(!--)|({'|'.join(_SILENT)})\b|(/?)([a-z][^\s/>]{{0,63}})|[!?/])", re.IGNORECASE
)
_QUOTES_AND_ENDS = re.compile("[>\"']")
#: Elements inside each other that a path names; further ones stand with the last.
_DEEPEST = 100
_HEADLINE = re.compile(r"(?:^|/)h[12][^/]*$")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Share of different content below which a node counts as boilerplate, and the
#: pages a host must show before that can be told.
_LEAST_IMPORTANCE = 0.2
_LEAST_PAGES = 8
#: Share of a host's pages above which a block that they all show is boilerplate.
_MOST_REPEATED = 0.5
#: Text in articles, or outside, is left out if the other has so many times its unlinked text.
_OUTWEIGHED = 4

_SHOWN = "host string, path string, content long, n long, linked long, pages long"


def _style(tag: str, attributes: str) -> str:
    marks = [w for found in _MARKS.findall(attributes) for w in "".join(found).lower().split()] if attributes else []
    return ".".join([tag, *marks])


def _aside(style: str, inside_main: bool) -> bool:
    tag, *marks = style.split(".")
    if tag in ("html", "body"):
        return False
    named = [set(re.split(r"[^a-z]+", mark)) for mark in marks]
    words = {w for name in named for w in name if w != "header" or not (inside_main or name & _OWN_HEADER)}
    return tag in _ASIDE_TAGS or (tag == "header" and not inside_main) or bool(words & _ASIDE_WORDS)


def _tag_ends(html: str) -> Callable[[int], int]:
    """A function that tells where a tag's attributes end if they start at some
    offset: behind the next ``>`` outside quotes, or 0 if there is none.

    Worked out for the whole page from its end, so that tags and quotes which
    nothing closes are not searched again and again."""
    places = [m.start() for m in _QUOTES_AND_ENDS.finditer(html)]
    ends = [0] * (len(places) + 1)
    later = {'"': len(places), "'": len(places)}
    for i in range(len(places) - 1, -1, -1):
        mark = html[places[i]]
        if mark == ">":
            ends[i] = places[i] + 1
        else:
            # Goes on behind the closing quote.
            ends[i] = ends[min(later[mark] + 1, len(places))]
            later[mark] = i
    return lambda at: ends[bisect_left(places, at)]


def _tokens(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Tags, comments and silent elements in order: start, end, whether a tag
    closes, its name (empty for the others) and attributes. A ``<`` that starts
    nothing complete is text. Every part of the page is read once."""
    end_of, last, at = _tag_ends(html), html.rfind(">"), 0
    while found := _START.search(html, at):
        start, at = found.start(), found.end()
        comment, silent, closing, tag = found.groups()
        if comment:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
        elif at > last:
            at = start + 1
            continue
        elif silent:
            end = re.compile(rf"</{silent}\s*>", re.IGNORECASE).search(html, html.index(">", at) + 1)
            at = end.end() if end else len(html)
        elif tag and (end := end_of(at)):
            yield start, end, bool(closing), tag.lower(), html[at : end - 1]
            at = end
            continue
        elif tag and not closing:
            at = start + 1
            continue
        else:
            at = html.index(">", start) + 1
        yield start, at, False, "", ""


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """The text blocks of a page in order: (path of styles, text, characters in
    links). White space inside a block is one space."""
    path: list[tuple[str, str]] = []
    text: list[str] = []
    opened: Counter = Counter()
    linked, link_from, at = 0, None, 0

    def flush() -> Iterator[tuple[str, str, int]]:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            yield "/".join(style for _, style in path[:_DEEPEST]), joined, linked
        text.clear()
        linked = 0

    for start, end, closing, tag, attributes in _tokens(html):
        if start > at:
            piece = html[at:start]
            text.append(piece)
            linked += len(piece) if link_from is not None else 0
        at = end
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                link_from = None if closing else at
            elif tag in ("br", "img"):
                text.append(" ")
            continue
        yield from flush()
        if closing:
            while opened[tag]:
                last = path.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if tag in _EMPTY and path and path[-1][0] == "head":
            continue
        while path and (path[-1][0] in _CLOSES.get(tag, ()) or path[-1][0] in _ENDED):
            opened[path.pop()[0]] -= 1
        if tag not in _EMPTY:
            path.append((tag, _style(tag, attributes)))
            opened[tag] += 1
    text.append(html[at:])
    yield from flush()


@lru_cache(maxsize=1 << 16)
def _placed(path: str, wrappers: frozenset[str] = frozenset()) -> tuple[str, str]:
    """Standing of a node, and the outermost node that makes it part of the
    surroundings; the marks of ``wrappers`` do not count."""
    main, end = False, -1
    for style in path.split("/"):
        end += len(style) + 1
        if _aside(style, main) and path[:end] not in wrappers:
            return "aside", path[:end]
        main |= style.split(".")[0] in _MAIN_TAGS
    return "main" if main else "open", ""


def standing(path: str) -> str:
    """What a node is by its styles alone: part of the surroundings ("aside"),
    of an article ("main") or open."""
    return _placed(path)[0]


def _wraps(node: str, held: int, free: int, titled: bool) -> bool:
    """Whether a marked node with most of a page's text wraps the page: nothing
    stands beside it, or its name only contains a mark and it has the title or
    far more text than the rest."""
    tag, *marks = node.rsplit("/", 1)[-1].split(".")
    return tag in _WRAPPER_TAGS and (not free or (not _ASIDE_WORDS & set(marks) and (titled or held > 4 * free)))


def standings(found: list[tuple[str, str, int]]) -> list[str]:
    """Standing of each block of a page. A node that wraps the page is no part
    of the surroundings, whatever its marks."""
    sizes = [max(0, len(text) - linked) for _, text, linked in found]
    wrappers: frozenset[str] = frozenset()
    while True:
        placed = [_placed(path, wrappers) for path, _, _ in found]
        held: Counter = Counter()
        for (_, node), size in zip(placed, sizes, strict=True):
            held[node] += size
        free = held.pop("", 0)
        node, most = max(held.items(), key=lambda x: x[1], default=("", 0))
        inside = (path[len(node) :] for path, _, _ in found if path.startswith(f"{node}/"))
        titled = 2 * most > sum(sizes) and any(re.search(r"/(?:article|main|h1)\b", x) for x in inside)
        if 2 * most <= sum(sizes) or not _wraps(node, most, free, titled):
            return [kind for kind, _ in placed]
        wrappers |= {node}


def _content(text: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(text) >> 1


def _shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What every node of a host shows, pages of a batch taken together; a null
    path counts the pages."""
    for batch in batches:
        seen: Counter = Counter()
        links: Counter = Counter()
        pages: Counter = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            own = {(host, None, 0)}
            for path, text, linked in blocks(html or ""):
                key = (host, path, _content(text))
                own.add(key)
                seen[key] += 1
                links[key] += 2 * linked > len(text)
            pages.update(own)
        columns = list(zip(*pages, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(columns[0], pa.string()),
                pa.array(columns[1], pa.string()),
                pa.array(columns[2], pa.int64()),
                pa.array([seen[k] for k in pages], pa.int64()),
                pa.array([links[k] for k in pages], pa.int64()),
                pa.array(list(pages.values()), pa.int64()),
            ],
            ["host", "path", "content", "n", "linked", "pages"],
        )


def _contents(pages: DataFrame) -> DataFrame:
    shown = pages.mapInArrow(_shown, _SHOWN).groupBy("host", "path", "content")
    return shown.agg(*(F.sum(name).alias(name) for name in ("n", "linked", "pages")))


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged nodes of every host: (host, path, shown, importance).

    ``pages`` has host and html. Importance runs from 0 to 1: the entropy of
    what the pages show at the node, as a share of the most it could be, times
    the share of blocks that are not mostly links."""
    return _nodes(_contents(pages))


def _nodes(shown: DataFrame) -> DataFrame:
    nodes = shown.where("path is not null").groupBy("host", "path").agg(
        F.sum("n").alias("shown"), F.sum("linked").alias("linked"), F.sum(F.col("n") * F.log("n")).alias("repeated")
    )
    entropy = F.when(F.col("shown") > 1, 1 - F.col("repeated") / (F.col("shown") * F.log("shown"))).otherwise(1.0)
    return nodes.select("host", "path", "shown", (entropy * (1 - F.col("linked") / F.col("shown"))).alias("importance"))


def _repeated(shown: DataFrame) -> DataFrame:
    """Blocks that most pages of a host show at the same node: (host, path, content)."""
    hosts = shown.where("path is null").select("host", F.col("pages").alias("all"))
    often = shown.where(F.col("path").isNotNull() & (F.col("pages") >= _LEAST_PAGES)).join(hosts, "host")
    return often.where(F.col("pages") > _MOST_REPEATED * F.col("all")).select("host", "path", "content")


def main_text(html: str, cut: set[str]) -> str:
    """The main text of a page. ``cut`` has the host's paths of low importance
    and, as path, line feed and content hash, its repeated blocks. Paths are not
    cut inside an article, where few different values can be a table. A page
    with nothing but repeated blocks is a copy and keeps its article.

    Text in articles and text outside them both stay unless one far outweighs
    the other, as an article does its page's notes, or a story in plain
    elements its teasers. Headlines above an article stay with it."""
    found = list(blocks(html))
    placed = [(kind, *block) for block, kind in zip(found, standings(found), strict=True) if kind != "aside"]
    kept = [
        (kind, path, text, linked)
        for kind, path, text, linked in placed
        if not cut or ((kind == "main" or path not in cut) and f"{path}\n{_content(text)}" not in cut)
    ]
    kept = kept or [x for x in placed if x[0] == "main"]
    held = {"main": 0, "open": 0}
    for kind, _, text, linked in kept:
        held[kind] += max(0, len(text) - linked)
    less, more = sorted(held, key=held.__getitem__)
    if _OUTWEIGHED * held[less] < held[more]:
        first = next((i for i, x in enumerate(kept) if x[0] == "main"), 0) if more == "main" else 0
        kept = [x for i, x in enumerate(kept) if x[0] == more or (i < first and _HEADLINE.search(x[1]))]
    return "\n\n".join(text for _, _, text, _ in kept)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, cut: pd.Series) -> pd.Series:
    return pd.Series([main_text(h or "", set() if c is None else set(c)) for h, c in zip(html, cut, strict=True)], dtype=object)


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, which replaces an input column
    of that name: blocks in page order, joined by an empty line.

    Pages without host are one site. Text stays unless its styles mark it as
    surroundings, the pages of the host repeat it, or the text inside (or
    outside) article and main elements far outweighs it. A null page has an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.withColumn("__host", host)
    shown = materialize(_contents(hosted.select(F.col("__host").alias("host"), F.col(html_column).alias("html"))), "shown")
    low = _nodes(shown).where((F.col("importance") < _LEAST_IMPORTANCE) & (F.col("shown") >= _LEAST_PAGES))
    low = low.select("host", "path").union(_repeated(shown).select("host", F.concat_ws("\n", "path", "content")))
    low = low.groupBy(F.col("host").alias("__host")).agg(F.collect_list("path").alias("__cut"))
    # As a table of known size, it is broadcast if small; else Spark splits hosts with many pages.
    low = materialize(low, "cut-nodes")
    found = hosted.join(low, "__host", "left").withColumn("text", _main_text(F.col(html_column), F.col("__cut")))
    return found.drop("__host", "__cut")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = load_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
