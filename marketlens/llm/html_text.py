"""Main text of web pages, with the site's own template removed.

Pages of one host repeat the same menus, boxes and notices.  The subtree of
every box is hashed, Spark counts on how many pages of the host each hash
occurs, and subtrees that recur on most pages are deleted.  Elements whose tag
or class names them as page furniture go in any case, and so do boxes of links
outside the article, since a page alone shows what they are.  The words of a
text may recur as well, in quotations, table cells or list items, so
paragraphs and items never go by themselves, and inside an article only boxes
go that recur and also look like furniture.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import spare_name, text_or_empty
from marketlens.llm.url_filter import url_host

#: Elements that never hold main text.
FURNITURE_TAGS = frozenset("""
    aside button canvas dialog footer form head header iframe menu nav noscript object select svg template textarea title
""".split())
#: Words in class, id or role that mark such elements.
FURNITURE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promoted promotion related replies reply search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget
""".split())
#: Elements whose start and end break the text into blocks.
BLOCK_TAGS = frozenset("""
    address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li
    main ol p pre section summary table tbody td tfoot th thead tr ul
""".split()) | FURNITURE_TAGS
#: Elements inside an article that may be boxes of the site, and words in class, id or role that hint at one.
BOX_TAGS = frozenset("center details div dl fieldset ol section table ul".split())
BOX_WORDS = frozenset("""
    author box boxes byline follow links module more newest panel popular print recommended tags teaser teasers tools trending
""".split())
#: Links from which on a box with most of its text in links is a menu.
MENU_LINKS = 3
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group closes, and what bounds the search for them.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold the whole page or article.
PAGE_TAGS = frozenset("article main body html".split())

#: Elements that the search for an element to close does not leave.
SCOPE_TAGS = ("table", "ul", "ol", "dl", "div", "article", "section")
#: Elements whose content is no markup, with their ends.
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style")}

_TAG_NAME = r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
_TAG = re.compile(_TAG_NAME + r"""(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.I)
#: For pages with an open quotation mark: a tag ends at the next bracket.
_BROKEN_TAG = re.compile(_TAG_NAME + "(?P<attributes>[^>]*)>", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    tag: str
    parent: Element | None = None
    furniture: bool = False
    in_article: bool = False
    named_box: bool = False
    lost: bool = False
    hash: int = 0
    parts: list[str] = field(default_factory=list)
    #: Characters of text, those of them in links, and links.
    chars: int = 0
    linked: int = 0
    links: int = 0

    def menu(self) -> bool:
        return self.tag in BOX_TAGS and self.links >= MENU_LINKS and 2 * self.linked > self.chars

    def removable(self) -> bool:
        """Whether recurrence on other pages makes this element template."""
        return self.tag in BOX_TAGS and (not self.in_article or self.named_box or self.menu())


def has_name(attributes: str, words: frozenset[str]) -> bool:
    """Whether class, id or role contain one of ``words``."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    return bool(names) and not words.isdisjoint(re.split(r"[^a-z]+", names))


def is_furniture(tag: str, attributes: str) -> bool:
    return tag in FURNITURE_TAGS or tag not in PAGE_TAGS and has_name(attributes, FURNITURE_WORDS)


def tokens(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Texts and tags in order, each read once, however broken the markup is.

    An unclosed comment, script or style hides the rest of the page.
    """
    at, last, tag = 0, html.rfind(">"), _TAG
    while at < len(html):
        opens = html.find("<", at)
        if not 0 <= opens < last:
            yield html[at:].partition("<!--")[0], None
            return
        if opens > at:
            yield html[at:opens], None
        if html.startswith("<!--", opens):
            at = html.find("-->", opens + 4) + 3
            if at < 3:
                return
            continue
        found = tag.match(html, opens)
        if found is None and tag is _TAG and (found := _BROKEN_TAG.match(html, opens)):
            tag = _BROKEN_TAG
        if found is None:
            markup = html[opens + 1] in "!?/"
            if not markup:
                yield "<", None
            at = html.find(">", opens) + 1 if markup else opens + 1
            continue
        at = found.end()
        if not found["end"] and (raw := RAW_ENDS.get(found["tag"].lower())):
            if not (ends := raw.search(html, at)):
                return
            at = ends.end()
            continue
        yield "", found


def parse(html: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """Text blocks with the element that holds each, and all elements with their subtree hashes."""
    open_elements, places = [Element("")], defaultdict(list)  # the places of each tag among the open elements
    blocks, elements, text = [], [], []

    def flush() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            blocks.append((open_elements[-1], words))
            open_elements[-1].parts.append(words)

    def close(place: int) -> None:
        while len(open_elements) > place:
            here = open_elements[-1]
            if here.tag in BLOCK_TAGS:
                flush()
            here.hash = xxhash.xxh64_intdigest("\x00".join((here.tag, *here.parts))) - (1 << 63)
            if here.parts:
                here.parent.parts.append(f"{here.hash}")
            here.parts = []
            if here.tag == "a":
                here.linked, here.links = here.chars, here.links + 1
            here.parent.chars += here.chars
            here.parent.linked += here.linked
            here.parent.links += here.links
            places[here.tag].pop()
            open_elements.pop()

    innermost = lambda tags: max((places[t][-1] for t in tags if places[t]), default=0)
    for chars, token in tokens(html):
        if token is None:
            text.append(unescape(chars))
            open_elements[-1].chars += len(chars.strip())
            continue
        tag = token["tag"].lower()
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br":
            text.append(" ")
        if tag in VOID_TAGS:
            continue
        if token["end"]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if (ends := CLOSED_BY_NEXT.get(tag)) and innermost(ends) > innermost(SCOPE_TAGS):
            close(innermost(ends))
        here = open_elements[-1]
        in_article = here.in_article or here.tag in ("article", "main")
        places[tag].append(len(open_elements))
        elements.append(Element(tag, here, here.furniture or is_furniture(tag, token["attributes"]), in_article,
                                in_article and tag in BOX_TAGS and has_name(token["attributes"], BOX_WORDS)))
        open_elements.append(elements[-1])
    flush()
    close(1)
    return blocks, elements


def template_candidates(html: str) -> list[int]:
    """Hashes of the subtrees that may turn out to be template."""
    return list({e.hash for e in parse(html)[1] if not e.furniture and e.removable()})


def main_text(html: str, template: set[int]) -> str:
    """The page's blocks outside furniture, menus and ``template`` subtrees, one a line.

    A page with an article or main element has its text there; otherwise
    everything that is left counts.
    """
    blocks, elements = parse(html)
    for e in elements:  # parents come first
        e.lost = (e.parent.lost or e.furniture or e.menu() and not e.in_article or e.removable() and e.hash in template)
    marked = any(e.tag in ("article", "main") and not e.furniture for e in elements)
    return "\n".join(text for e, text in blocks
                     if not e.lost and (not marked or e.in_article or e.tag in ("article", "main")))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _candidates(pages: pd.Series) -> pd.Series:
    return pages.map(template_candidates)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, set() if t is None else set(t)) for page, t in zip(pages, templates)], dtype=object)


def own_text(html: str = "html") -> Column:
    """The main text of each page judged by itself, with what it may share with its host's other pages."""
    return _main_text(text_or_empty(html), F.lit(None).cast("array<long>"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = 3,
                      min_share: float = 0.5) -> DataFrame:
    """``pages`` with their main ``text``; an input column of that name is replaced.

    The subtree of a box is template if it occurs on at least ``min_pages``
    pages and ``min_share`` of the pages of its host; inside an article, only
    if it is also named as a box or mostly links.  Null and empty pages have an
    empty text; unclosed and stray tags are tolerated, and pages
    of any length take time in proportion; pages without a host
    form one site; repeated rows count as pages of their own; an empty table
    stays empty.

    Only hashes are counted and joined.  What a page loses depends on its url
    and html, so a hash of both leads the template subtrees back to it.
    """
    pages = pages.drop(*(["text"] if "text" not in (url, html) else []))
    key, template = spare_name("page_hash", pages), spare_name("template", pages)
    page_hash = F.xxhash64(F.coalesce(F.col(f"`{url}`"), F.lit("")), text_or_empty(html))
    found = pages.select(page_hash.alias("page"), url_host(F.col(f"`{url}`")).alias("host"),
                         _candidates(text_or_empty(html)).alias("hashes")).checkpoint()
    subtrees = found.select("page", "host", F.explode("hashes").alias("hash"))
    sizes = found.groupBy(F.col("host").alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    counts = subtrees.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    recurring = (counts.join(sizes, counts["host"] == sizes["site"]).where(F.col("n") >= min_share * F.col("pages"))
                 .select("host", "hash"))
    lost = (subtrees.join(recurring, ["host", "hash"], "left_semi")
            .groupBy(F.col("page").alias(key)).agg(F.collect_set("hash").alias(template)))
    return (pages.withColumn(key, page_hash).join(lost, key, "left")
            .withColumn("text", _main_text(text_or_empty(html), F.col(template))).drop(key, template))
