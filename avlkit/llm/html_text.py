"""The main text of web pages, with the help of what each site's pages have in common.

The pages of a site are merged into one style tree. Its branches are the elements on the
way to a block of text, told apart by tag and class. Two things make a branch important:

* Content: the entropy of the text directly in it, over all pages of the site. A menu or
  notice that always says the same has none.
* Layout: the entropy of the order in which its parts hold the page's text. An article has
  other paragraphs on each page; a footer is always built alike.

The importance of a branch is the mean over all that lies below it, by amount of text, with
layout counting for less than content. So a footer goes as a whole, also if one small part of
it changes. Whatever the markup calls it, a branch of low importance is cut from each page.

Branches that the markup itself declares as navigation, adverts or comments go in any case,
and where a site's marked articles hold most of its text, nothing beside them stays. A form,
a class or an id is a weaker sign, as layout wrappers are forms or have such names too: it
drops nothing that holds the page's article, heading or most of its text. The header of an
article is its heading; any other header is the site's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from avlkit.llm.tables import stored

# A branch with more than this share of its pages' text is never boilerplate: on a small site, two pages may tell one story.
MAIN_SHARE = 0.5
# Branches of lower importance are cut; the highest possible is 1.
MIN_IMPORTANCE = 0.1
# Weight of a branch's own layout against its text, and how it fades with each level further down.
LAYOUT_WEIGHT, LAYOUT_FADES = 0.1, 0.9
# Elements nested deeper count to the branch at this depth, as browsers stop nesting there too.
MAX_DEPTH = 512
# Numbers that stand among a site's branches for all that its pages mark as articles, and for the page itself.
ARTICLES, PAGE = 0, 1
# Stands among the parts of a branch for text directly in it.
TEXT = 0

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"
    r"""<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*|[^>]*)(?:>|$)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|$)""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NOT_TEXT = {"head", "nav", "footer", "aside", "button", "select", "template", "svg", "canvas", "object", "audio", "video", "menu", "dialog"}
_NOT_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|"
    r"side-?bar|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|respond|share|sharing|social|related|widget|pagination|pager|search|login|"
    r"contentinfo|complementary|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Class names that tell what an element has or lacks, not what it is.
_SAYS_WITH = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|overflow)[_-]\S*", re.IGNORECASE)
# An opening tag ends the open element of these kinds, as browsers read it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "td", "th", "blockquote"}


@dataclass(slots=True)
class Element:
    tag: str
    path: tuple[int, ...]  # the branches around, from the page to its own
    declared: bool  # not text by its tag, role or attributes, or within such an element
    named: tuple[int, ...]  # the numbers of the elements around, itself included, that are not text by name
    dropped: bool
    article: bool


@dataclass(slots=True)
class TextBlock:
    path: tuple[int, ...]
    text: str
    article: bool


def main_text(html: str, cut: set[int]) -> str:
    """The text of a page without the branches to cut. A marked article stands alone, unless cut holds ARTICLES."""
    found = [block for block in text_blocks(html) if cut.isdisjoint(block.path)]
    marked = [block for block in found if block.article and ARTICLES not in cut]
    return "\n".join(block.text for block in marked or found)


def text_blocks(html: str) -> list[TextBlock]:
    """The blocks of text of a page in order, without those that the markup declares to be something else."""
    found, spared = _parse(html, set())
    return _parse(html, spared)[0] if spared else found


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 16)
def _branch(above: int, tag: str, classes: str) -> int:
    return _number(f"{above} {tag} {classes}")


def _is_named_not_text(names: str) -> bool:
    return _NOT_TEXT_NAMES.search(names) is not None and _NOT_TEXT_NAMES.search(_SAYS_WITH.sub("", names)) is not None


def _parse(html: str, spared: set[int]) -> tuple[list[TextBlock], set[int]]:
    """The blocks of text, and the elements to spare although their names say that they are not text.

    Elements with such names are numbered in page order; those in spared are kept.
    """
    stack = [Element("", (PAGE,), False, (), False, False)]
    found: list[TextBlock] = []
    parts: list[str] = []
    sizes: list[int] = []
    whole, holders = 0, set()

    def add(text: str) -> None:
        nonlocal whole
        top = stack[-1]
        if not top.declared:
            size = len(text.strip())
            whole += size
            for number in top.named:
                sizes[number] += size
        if not top.dropped:
            parts.append(text)

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                owner = next(e for e in reversed(stack) if e.tag not in _INLINE)
                found.append(TextBlock(owner.path, text, owner.article))

    def leave(depth: int) -> None:
        if any(e.tag not in _INLINE for e in stack[depth:]):
            end_block()
        del stack[depth:]

    at = 0
    while at < len(html):
        mark = _MARKUP.search(html, at)
        add(html[at : mark.start() if mark else len(html)])
        if not mark:
            break
        at = mark.end()
        if mark["cdata"] is not None:
            add(mark["cdata"].replace("&", "&amp;"))
        if not mark["tag"]:
            continue
        tag = mark["tag"].lower()
        if mark["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                leave(depth)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
            at = html.find(">", end.end() - 1) + 1 or len(html) if end else len(html)
            continue
        if tag not in _INLINE:
            ends = _ENDS.get(tag, set())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends or stack[depth].tag == "p":
                    leave(depth)
                elif stack[depth].tag in _SCOPES:
                    break
            if not stack[-1].dropped:
                end_block()
        if tag in _VOID:
            if tag == "br" and not stack[-1].dropped:
                parts.append(" ")
            continue
        names = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(mark["attributes"])}
        above = stack[-1]
        article = above.article or tag in ("article", "main") or names.get("role") in ("main", "article")
        by_name = tag not in ("html", "body", "article", "main")
        declared = above.declared or tag in _NOT_TEXT or tag == "header" and not above.article or "hidden" in names or names.get("aria-hidden") == "true" or (
            by_name and _NOT_TEXT_NAMES.search(names.get("role", "")) is not None
        )
        named = above.named
        if by_name and not declared and (tag == "form" or _is_named_not_text(f"{names.get('class', '')} {names.get('id', '')}")):
            named += (len(sizes),)
            sizes.append(0)
        if not declared and (tag in ("article", "main", "h1") or names.get("role") in ("main", "article")):
            holders.update(named)
        dropped = declared or not spared.issuperset(named)
        path = above.path
        if tag not in _INLINE and len(path) < MAX_DEPTH:
            path += (_branch(path[-1], tag, " ".join(sorted(names.get("class", "").split()))),)
        stack.append(Element(tag, path, declared, named, dropped, article))
    end_block()
    return found, holders | {number for number, size in enumerate(sizes) if 2 * size > whole}


def _site() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("site")


def _page_tree(html: str) -> list[tuple[list[int], bool, int, int, float]]:
    """A page's part in the style tree of its site: (path, layout, value, page, share).

    Each branch has a row for its layout, and one for its own text if it has any. The value
    is equal on pages where these are equal, page on pages with equal text; share is the
    part of the page's text that the row is about.
    """
    blocks = text_blocks(html)
    parts: dict[int, list[int]] = {}
    sizes: dict[int, int] = {}
    paths: dict[int, tuple[int, ...]] = {}
    texts: dict[int, list[str]] = {}
    for block in blocks:
        for depth, (branch, part) in enumerate(pairwise((*block.path, TEXT)), 1):
            if branch not in paths:
                paths[branch], parts[branch], sizes[branch] = block.path[:depth], [], 0
            parts[branch].append(part)
            sizes[branch] += len(block.text)
        texts.setdefault(block.path[-1], []).append(block.text)
    whole = sum(len(block.text) for block in blocks)
    page = _number("\n".join(block.text for block in blocks))
    rows = [(list(paths[b]), True, _number(str(parts[b])), page, sizes[b] / whole) for b in paths]
    rows += [(list(paths[b]), False, _number("\n".join(own)), page, sum(map(len, own)) / whole) for b, own in texts.items()]
    marked = sum(len(block.text) for block in blocks if block.article)
    return rows + [([ARTICLES], True, page, page, marked / whole)] if marked else rows


def branch_importance(pages: DataFrame) -> DataFrame:
    """The style trees of all sites: (site, branch, importance, share).

    Importance lies between 0 and 1; share is the part of its pages' text that a branch
    holds. Equal pages of a site count once, so copies of an article do not make it
    boilerplate. What a single page has is important.
    """

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(site, *row) for site, html in zip(batch["site"], batch["html"], strict=True) for row in _page_tree(html)]
            yield pd.DataFrame(rows, columns=["site", "path", "layout", "value", "page", "share"])

    source = pages.where("html is not null").select(_site(), "html")
    found = source.mapInPandas(trees, "site string, path array<long>, layout boolean, value long, page long, share double").distinct()
    values = found.groupBy("site", "path", "layout", "value").agg(F.count("*").alias("n"), F.sum("share").alias("size"))
    nodes = values.groupBy("site", "path", "layout").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"), F.sum("size").alias("size")
    )
    entropy = (F.log("pages") - F.col("repeats") / F.col("pages")) / F.log("pages")
    nodes = nodes.withColumn("own", F.when(F.col("pages") > 1, F.greatest(entropy, F.lit(0.0))).otherwise(1.0))
    below = nodes.select("*", F.posexplode("path").alias("at", "branch")).withColumn("levels", F.size("path") - 1 - F.col("at"))
    weight = F.col("size") * F.when(F.col("layout"), LAYOUT_WEIGHT * F.pow(F.lit(LAYOUT_FADES), "levels")).otherwise(1.0)
    return below.groupBy("site", "branch").agg(
        (F.sum(weight * F.col("own")) / F.sum(weight)).alias("importance"),
        F.max(F.when(F.col("layout") & (F.col("levels") == 0), F.col("size") / F.col("pages"))).alias("share"),
    )


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """The branches to cut from the pages of each site that has any: (site, branches).

    ARTICLES is among them where a site's marked articles are not the bulk of its text, as
    where only teasers are marked.
    """
    low = (F.col("branch") == ARTICLES) | (F.col("importance") < MIN_IMPORTANCE)
    cut = branch_importance(pages).where(low & (F.col("share") <= MAIN_SHARE))
    return cut.groupBy("site").agg(F.collect_set("branch").alias("branches"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds text and n_chars, the main text of each page, in place of columns of these names.

    Blocks follow in page order, one on each line; white space within a block is one space.
    A null or empty page has an empty text. Pages without a readable URL form a site of
    their own. Repeated rows are each extracted.
    """
    pages = pages.drop("text", "n_chars")
    cut = stored(unimportant_branches(pages), "style-trees").select(F.col("site").alias("_site"), F.col("branches").alias("_branches"))
    schema = StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])
    joined = pages.join(cut, _site() == F.col("_site"), "left").drop("_site")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, branches in zip(batch["html"], batch["_branches"], strict=True):
                gone = set() if branches is None else set(branches)
                texts.append(main_text(html or "", gone))
            yield batch.drop(columns="_branches").assign(text=texts, n_chars=[len(t) for t in texts])

    return joined.mapInPandas(extract, schema)
