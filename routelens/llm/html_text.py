"""Extract the main text of web pages by rules on their text blocks.

A first pass judges each block by itself, from its stop words, its length, its
links and the elements around it.  Blocks too short or too plain to judge then
take the label of the nearest judged neighbour.  Class names tell menus, notices
and comments from the article, unless the article itself lies inside them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which who will with you
    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einen einer er es für hat ich im in
    ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour qu
    que qui sa se ses son sont sur un une vous
    al como con de del el en entre era es esta este fue ha la las lo los más no para pero por que se sin sobre son su
    sus también un una y ya
    """.split()
)
# Elements that start a new block.
BLOCKS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table
    tbody td tfoot th thead tr ul
    """.split()
)
# Elements that end an open paragraph, and those that shield one outside them.
ENDS_PARAGRAPH = BLOCKS - set("body button caption html legend option select tbody td tfoot th thead tr".split())
SHIELDS = ("button", "caption", "table", "td", "th")
# Elements that end an open one of the listed kinds whose end tag was left out, and what shields one outside it.
ENDS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dt": (("dd", "dt"), ("dl",)),
    "dd": (("dd", "dt"), ("dl",)),
    "option": (("option",), ("select",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr",), ("table",)),
}
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text a reader never sees as text.
UNSEEN = frozenset("applet canvas head iframe noscript object script style svg template textarea title".split())
# Elements that a page's head may hold; any other one ends it, as its end tag can be left out.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that hold no part of an article.
ASIDE = frozenset("aside button dialog fieldset footer form menu nav select".split())
# Words of class names, ids and roles that mark such parts.
ASIDE_NAMES = frozenset(
    """
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disclaimer disqus footer form login menu modal nav navbar navigation newsletter
    notice pager pagination popup promo promotion related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget
    """.split()
)
# The same for page headers; within an article they hold its title.
HEADER_NAMES = frozenset("header masthead topbar".split())

# Names of elements that hold an article, whatever else they are called.
MAIN_NAMES = frozenset("article content entry hentry main post single story".split())

SHORT_CHARS = 70
STOP_SHARE = 0.3
LINK_SHARE = 0.5
KNOWN_SHARE = 0.1  # a page whose long blocks have fewer stop words is in none of the languages above


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    linked: int  # characters inside links
    aside: bool  # inside an element that by its kind holds no article text
    region: int  # 2: inside an article element, 1: inside the page's main element, 0: elsewhere
    mark: int  # place of the innermost mark around it
    listed: bool  # an item of a list


@dataclass
class Mark:
    """A form, or an element whose names are those of a side part; the first mark stands for the whole page."""

    around: int  # place of the mark around it
    may_hold_main: bool


@dataclass(frozen=True)
class _Element:
    """An open element, with what it takes over from those around it."""

    tag: str = ""
    aside: bool = False
    region: int = 0
    mark: int = 0
    unseen: bool = False


def _names(attributes: dict[str, str]) -> set[str]:
    """The words in an element's class, id and role, apart from those that tell its topics or what else a page has."""
    return {
        word
        for key in ("class", "id", "role")
        for name in attributes.get(key, "").split()
        if not name.startswith(("category-", "tag-"))
        for word in re.split(r"[^a-z]+", re.split(r"(?:^|-)(?:has|no|with|without)-", name)[0])
    }


class _Blocks(HTMLParser):
    """Collects the blocks of a page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.marks = [Mark(0, True)]
        self.open: list[_Element] = []
        self.places: dict[str, list[int]] = {}  # of the open elements of each kind
        self.open_blocks: list[int] = []
        self.parts: list[str] = []
        self.linked = 0

    def _end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = self._around()
            listed = bool(self.places.get("li")) and self._last("li") > self._last("article", "main")
            self.blocks.append(Block(text, self.linked, around.aside, around.region, around.mark, listed))
        self.parts, self.linked = [], 0

    def _around(self) -> _Element:
        return self.open[-1] if self.open else _Element()

    def _last(self, *tags: str) -> int:
        """The place of the innermost open element of these kinds, or -1."""
        last = -1
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > last:
                last = places[-1]
        return last

    def _close(self, place: int):
        """Close the element at a place and all inside it."""
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in BLOCKS:
                self.open_blocks.pop()

    def _end_left_open(self, tag: str):
        """Close what a start tag ends without an end tag."""
        kinds, shields = ENDS.get(tag, ((), ()))
        if kinds and (place := self._last(*kinds)) > self._last(*shields):
            self._close(place)
        if self.places.get("p") and tag in ENDS_PARAGRAPH and (place := self._last("p")) > self._last(*SHIELDS):
            self._close(place)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end_block()
            self._end_left_open(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        around = self._around()
        aside, region, mark = around.aside, around.region, around.mark
        values = {k: (v or "").lower() for k, v in attrs}
        names = _names(values) if values else frozenset()
        main = tag == "main" or values.get("role") == "main"
        if tag not in ("html", "body", "main"):
            aside = aside or tag in ASIDE and tag != "form" or "hidden" in values or not region and tag == "header"
            side = not names.isdisjoint(ASIDE_NAMES) or not region and not names.isdisjoint(HEADER_NAMES)
            if side or tag == "form":
                whole = {name for key in ("class", "id") for name in values.get(key, "").split()}
                own = tag in ("article", "form") or main or not whole.isdisjoint(MAIN_NAMES)
                self.marks.append(Mark(mark, own and region < 2))
                mark = len(self.marks) - 1
        if tag == "article":
            region = 2
        elif main:
            region = max(region, 1)
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.open.append(_Element(tag, aside, region, mark, around.unseen or tag in UNSEEN))

    def _end_head(self):
        if self._around().tag == "head":
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        place = self._last(tag)
        # a stray end tag does not reach beyond its block, nor that of a list item beyond its list
        beyond = self._last(*ENDS[tag][1]) if tag in ENDS else -1
        if tag == "p":
            beyond = self._last(*SHIELDS)
        elif tag not in BLOCKS and self.open_blocks:
            beyond = self.open_blocks[-1]
        if place > beyond:
            self._close(place)

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if self._around().unseen:
            return
        self.parts.append(data)
        if self.places.get("a"):
            self.linked += len(data.strip())


def _parsed(html: str) -> _Blocks:
    parser = _Blocks()
    parser.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html))
    parser.close()
    parser._end_block()
    return parser


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page, white space made single blanks; a tag cut off at the end is dropped."""
    return _parsed(html).blocks


def _stop_words(text: str) -> tuple[int, int]:
    """The number of stop words and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _linked(block: Block) -> bool:
    return block.linked > LINK_SHARE * len(block.text)


def _judged(blocks: list[Block]) -> list[bool | None]:
    """Whether each block reads like main text, by length, links and stop words; None when that cannot be told.

    Languages whose stop words are not known are judged by length and links.
    """
    long = [not _linked(b) and len(b.text) >= SHORT_CHARS for b in blocks]
    counts = [_stop_words(b.text) if is_long else (0, 0) for b, is_long in zip(blocks, long)]
    known = sum(c[0] for c in counts) >= KNOWN_SHARE * sum(c[1] for c in counts)

    def prose(block: Block, stops: int, words: int) -> bool:
        if not known or stops >= STOP_SHARE * words:
            return True
        letters = [c for c in block.text if c.isalpha()]
        return 2 * sum(c > "\u024f" for c in letters) > len(letters)  # Latin letters end there

    return [
        prose(b, *c) if is_long else False if _linked(b) else None for b, is_long, c in zip(blocks, long, counts)
    ]


def _marks_around_main(marks: list[Mark], blocks: list[Block], judged: list[bool | None]) -> set[int]:
    """The marks that enclose the article, and so do not tell it from side parts.

    From the whole page inwards, a mark is entered where nothing outside it reads
    like main text, or where it holds an article or main element with more text
    than there is outside, and no other article element has any.
    """
    prose, region, articles = ([0] * len(marks) for _ in range(3))
    for block, good in zip(blocks, judged):
        if not block.aside:
            prose[block.mark] += len(block.text) * (good is True)
            region[block.mark] += len(block.text) * (block.region > 0)
            articles[block.mark] += block.region == 2
    outside, article_outside = prose[:], articles[:]
    best: dict[int, int] = {}
    for i in range(len(marks) - 1, 0, -1):  # a mark comes behind those around it
        around = marks[i].around
        if marks[i].may_hold_main or region[i]:
            other = best.get(around)
            if other is None or (region[i], prose[i]) >= (region[other], prose[other]):
                best[around] = i
            prose[around] += prose[i]
            region[around] += region[i]
            articles[around] += articles[i]
    entered, at, seen = {0}, 0, outside[0]
    while at in best and not article_outside[at]:
        inner = best[at]
        if seen and region[inner] <= seen or not prose[inner] and not region[inner]:
            break
        entered.add(inner)
        at, seen = inner, seen + outside[inner]
    return entered


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; an empty string for a page without one."""
    page = _parsed(html or "")
    judged = _judged(page.blocks)
    entered = _marks_around_main(page.marks, page.blocks, judged)
    free = [(b, good) for b, good in zip(page.blocks, judged) if not b.aside and b.mark in entered]
    # the innermost kind of region that holds text is where the article is
    region = max((b.region for b, _ in free), default=0)
    inside = [(b, good) for b, good in free if b.region == region]
    # in an article element, only lists of links are something else, and they say nothing about their neighbours
    inside = [(b, good) for b, good in inside if not (region and b.listed and _linked(b))]
    labels = [None if region and not good else good for _, good in inside]
    ahead: list[tuple[int, bool] | None] = []
    near = None
    for i in reversed(range(len(inside))):
        near = (i, labels[i]) if labels[i] is not None else near
        ahead.append(near)
    kept, near = [], None
    for i, after in enumerate(reversed(ahead)):
        near = (i, labels[i]) if labels[i] is not None else near
        sides = [(abs(i - at), not good) for at, good in filter(None, (near, after))]
        # the nearer side decides, main text between equals; where nothing could be judged, everything stays
        if not sides or not min(sides)[1]:
            kept.append(inside[i][0].text)
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """The main text of an HTML column; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract.asNondeterministic()(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of `pages` (page_id, url, html): page_id, url, text and n_chars, its code points."""
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
