"""Main text of web pages by deducing the template of their site.

Pages of a host come from one template.  Its tokens are the element openings in
their place, and the texts at a place, that occur equally often in every page of
the host; a text counts only inside elements that do so too, so the template
nests.  What lies between its tokens are the slots.

The article is the element marked as such, on pages with marks, and else the
stretch from the first slot to the last.  Elements with the tag or the name of
page furniture are left out of it, and where a longer name only hints at
furniture, the template decides: fixed text goes, slots stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.session import materialize

LEAST_PAGES = 3  # fewer differing pages say too little about what is fixed
TOKENS_AT_ONCE = 200_000  # tokens that a task holds before it hands them on

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text
ASIDE_TAGS = frozenset("nav footer aside script style noscript template button select textarea iframe svg "
                       "object canvas head title menu dialog".split())
# Words in class, id or role that say the same, and words that may stand beside them in such a name
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies discussion disqus footer header masthead menu nav "
                        "navbar navigation newsletter notice notification popup promo promotion related reply replies "
                        "respond share sharing sidebar social sponsor sponsored subscribe toolbar".split())
PLAIN_WORDS = frozenset("area articles bar block body bottom box button buttons container form global icons inner item items "
                        "left links list main page posts primary right secondary section signup site stories top widget "
                        "wrap wrapper".split())
MARKS = frozenset({"article", "main"})


class Element(NamedTuple):
    """An element by the number of the one around it, its place without numbers, and what it says of itself."""

    tag: str
    parent: int
    place: int
    aside: bool  # by its tag: nothing inside is main text
    named: bool  # by its name, or a form: an article inside refutes it
    hinted: bool  # a longer name with such a word in it
    marked: bool
    inside: bool  # it is marked or lies in a marked element


class Page(NamedTuple):
    """A page's elements, outer ones first, and its text blocks in order with the element each lies in."""

    elements: list[Element]
    blocks: list[tuple[str, int]]

    def tokens(self) -> Iterator[tuple[int, int | None]]:
        """Every element opening and text as a number; a text comes with that of its element."""
        yield from ((element.place, None) for element in self.elements)
        yield from ((_token(text, self.elements[at].place), self.elements[at].place) for text, at in self.blocks)


def _token(text: str, place: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), place) >> 1  # fits a signed 64-bit column


@lru_cache(1 << 14)
def _name_says(names: str, inside: bool) -> tuple[bool, bool]:
    """Whether a name is that of an aside, and whether one only has a word of it ("related-work", "no-sidebar")."""
    named = hinted = False
    for name in names.split():
        words = {word for word in re.split("[^a-z]+", name) if word}
        said = words & ASIDE_WORDS - ({"header"} if inside else set())  # an article's header holds its heading
        named |= bool(said) and words <= ASIDE_WORDS | PLAIN_WORDS
        hinted |= bool(said)
    return named, hinted


class PageReader(HTMLParser):
    """Collects elements and text blocks; inline elements do not part a block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Element("", 0, 0, False, False, False, False, False)], [])
        self.open, self.times, self.text = [0], Counter(), []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.page.blocks.append((text, self.open[-1]))

    def leave(self) -> None:
        self.times[self.page.elements[self.open.pop()].tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        elements = self.page.elements
        if tag not in INLINE:
            self.flush()
            # these end without a tag of their own
            while (top := elements[self.open[-1]]).tag == "p" or top.tag == tag == "li" or top.tag in INLINE and not top.named:
                self.leave()
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        around = elements[self.open[-1]]
        named, hinted = _name_says(names, around.inside) if names and tag not in ("html", "body", "main") else (False, False)
        if named and tag in INLINE:
            self.flush()
        marked = tag in MARKS or bool(names) and tag not in INLINE and not MARKS.isdisjoint(names.split())
        place = tag if tag in ("html", "body") else tag + "." + re.sub("[0-9]+", "", names)
        elements.append(Element(tag, self.open[-1], _token(place, around.place), tag in ASIDE_TAGS or tag == "header" and not around.inside,
                                named or tag == "form", hinted, marked, marked or around.inside))
        self.open.append(len(elements) - 1)
        self.times[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.times[tag]:
            return
        elements = self.page.elements
        while (top := elements[self.open[-1]]).tag != tag:
            if tag in INLINE and top.tag not in INLINE:
                return  # it was left open further out
            self.leave()
        if top.named or top.aside:
            self.flush()
        self.leave()

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def read_page(html: str | None) -> Page:
    """Parse one page as a browser would: open ends are closed, broken markup is text."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.page


class Common:
    """The tokens that some pages of a site have equally often, and prints of its different pages, as many as matter."""

    def __init__(self) -> None:
        self.tokens: dict[tuple[int, int | None], int] | None = None
        self.prints: set[int] = set()

    def add(self, page: Page) -> None:
        if not page.blocks:
            return
        times = Counter(page.tokens())
        self.tokens = times if self.tokens is None else {t: n for t, n in self.tokens.items() if times[t] == n}
        if len(self.prints) < LEAST_PAGES:
            self.prints.add(_token("\0".join(text for text, _ in page.blocks), 0))


def deduce_template(pages: Iterable[Page]) -> frozenset[int]:
    """The tokens that all pages have equally often, nested.

    Fewer than ``LEAST_PAGES`` different pages have no template.
    """
    common = Common()
    for page in pages:
        common.add(page)
    if len(common.prints) < LEAST_PAGES:
        return frozenset()
    places = {token for token, around in common.tokens if around is None}
    return frozenset(token for token, around in common.tokens if around is None or around in places)


def article_place(page: Page, template: frozenset[int]) -> int | None:
    """The place of the page's marked article, if it has one.

    Teasers and reader comments can be articles too.  The page's own has its main
    heading, or else belongs to the template, lies outside asides, or has the most
    text.  One inside an aside must have more text than the page has outside.
    """
    elements = page.elements
    if not any(element.marked for element in elements):
        return None
    size, loose, heading = [0] * len(elements), [0] * len(elements), [element.tag == "h1" for element in elements]
    for text, at in page.blocks:
        size[at] += len(text)
        loose[at] += len(text)
    for at in range(len(elements) - 1, 0, -1):  # inner elements first
        element = elements[at]
        if not (element.aside or element.named):
            size[element.parent] += size[at]
            heading[element.parent] |= heading[at]
            loose[element.parent] += 0 if element.marked else loose[at]
    barred, hidden = [False] * len(elements), [False] * len(elements)
    best = None
    for at, element in enumerate(elements):
        barred[at] = barred[element.parent] or element.aside
        hidden[at] = hidden[element.parent] or element.named
        if element.marked and not barred[at] and size[at]:
            rank = (heading[at], element.place in template, not hidden[at], size[at])
            best = max(best, (rank, -at)) if best else (rank, -at)
    if best is None or hidden[-best[1]] and loose[0] > best[0][3]:
        return None
    return elements[-best[1]].place


def main_text(page: Page, template: frozenset[int]) -> str:
    """The blocks of a page's article, in order, joined by spaces."""
    elements, article = page.elements, article_place(page, template)
    heading = {0}
    for at in range(len(elements) - 1, 0, -1):
        if elements[at].tag == "h1" or at in heading:
            heading.add(elements[at].parent)
    shown, hinted = [article is None] * len(elements), [False] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        if element.place == article and not shown[element.parent]:
            shown[at] = True
            continue
        wraps = element.tag == "form" and at in heading  # some sites put the whole page in a form
        shown[at] = shown[element.parent] and not element.aside and (wraps or not element.named)
        hinted[at] = hinted[element.parent] or element.hinted
    found = [(text, _token(text, elements[at].place) in template, hinted[at]) for text, at in page.blocks if shown[at]]
    if article is None:  # fixed texts before and after all slots are the site's
        slots = [k for k, (_, fixed, _) in enumerate(found) if not fixed]
        found = found[slots[0] : slots[-1] + 1] if slots else []
    return " ".join(text for text, fixed, hint in found if not (fixed and hint))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` of ``host, html``: what ``deduce_template`` finds in all pages of each host.

    Every task keeps what its pages of a host have in common, so little is left to
    compare between tasks, however many pages a host has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Common] = {}

        def flush() -> pa.RecordBatch:
            found = [(host, common) for host, common in held.items() if common.prints]
            held.clear()
            tokens = [[{"token": t, "around": around, "times": n} for (t, around), n in c.tokens.items()] for _, c in found]
            kind = pa.list_(pa.struct([("token", pa.int64()), ("around", pa.int64()), ("times", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([host for host, _ in found], pa.string()), pa.array([list(c.prints) for _, c in found], pa.list_(pa.int64())),
                 pa.array(tokens, kind)], ["host", "prints", "tokens"])

        size = 0
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                common = held.setdefault(host, Common())
                size -= len(common.tokens or ())
                common.add(read_page(html.as_py()))
                size += len(common.tokens or ())
                if size > TOKENS_AT_ONCE:
                    yield flush()
                    size = 0
        yield flush()

    parts = pages.select("host", "html").mapInArrow(
        compare, "host string, prints array<long>, tokens array<struct<token: long, around: long, times: long>>")
    parts = materialize(parts, "common")
    different = parts.select("host", F.explode("prints").alias("print")).groupBy("host").agg(F.count_distinct("print").alias("pages"))
    sites = parts.groupBy("host").agg(F.count("*").alias("parts")).join(different.where(F.col("pages") >= LEAST_PAGES), "host")
    tokens = parts.select("host", F.inline("tokens")).groupBy("host", "token", "around").agg(
        F.count("*").alias("parts"), F.min("times").alias("least"), F.max("times").alias("most"))
    fixed = tokens.where("least = most").join(sites, ["host", "parts"]).groupBy("host").agg(
        F.collect_list(F.struct("token", "around")).alias("fixed"),
        F.collect_list(F.when(F.col("around").isNull(), F.col("token"))).alias("places"))
    nested = F.filter("fixed", lambda x: x["around"].isNull() | F.array_contains("places", x["around"]))
    return fixed.select("host", F.transform(nested, lambda x: x["token"]).alias("template"))


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: ``id`` and ``url`` (under their own names), ``text``, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
    are left out.  Character references are decoded and white space in a block
    becomes one space.  A null or empty page, or one without main text, gives "".
    Repeated rows give repeated results.
    """
    named = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = named.withColumn("host", host)
    templates = materialize(host_templates(named.where("html != ''")), "templates")  # written, its size is known to the join
    dealt = named.join(templates, "host", "left").select("id", "url", "html", "host", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for k, (page, site) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                if site not in known:
                    known = {} if len(known) > 1000 else known
                    known[site] = frozenset(batch.column(4)[k].as_py() or ())
                texts.append(main_text(read_page(page.as_py()), known[site]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

    kind = pages.schema[id].dataType.simpleString()
    found = dealt.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text", "n_chars")
