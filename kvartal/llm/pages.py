"""The main text of web pages.

The page becomes a tree of its block elements. Each block of text earns points for its length and its
commas and passes them to the elements around it, halved at each level; an element's points are
discounted by the share of its text that stands in links. The best element is the main container; an
article around it takes its place, with its lists of links. Without one, the text may be spread over rows and columns, so what
stands beside the main container at any level is kept as well, unless it is mostly links. Menus,
headers, footers, sidebars, notices, adverts, forms and comments are known by their tags, roles and
class names, and never count.

Null and empty pages give an empty text. Broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NOISE = frozenset("""aside audio button canvas datalist dialog footer form head iframe menu nav noscript object option script select style
svg template textarea title video""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of class names and ids that tell the same.
NOISE_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related
reply replies respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
KEPT_NAMES = frozenset("has no with without".split())
#: A new element of the first kind ends open ones of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset(("ul", "ol", "dl", "table", "menu", "select"))


class Element:
    __slots__ = ("links", "noise", "own", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Element | None, noise: bool) -> None:
        self.tag, self.parent, self.noise = tag, parent, noise
        self.own, self.points, self.size, self.links = [], 0.0, 0, 0  # own: the texts that stand in no element inside this one

    def around(self):
        """This element and all around it, from the inside."""
        at = self
        while at:
            yield at
            at = at.parent

    def link_share(self) -> float:
        return self.links / max(self.size, 1)


class Page(HTMLParser):
    """Blocks of text in page order, each with its element."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None, False)
        self.elements = [self.root]
        self.parts: list[str] = []
        self.in_link, self.linked = 0, 0
        self.blocks: list[tuple[Element, str]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.at.noise:
            self.blocks.append((self.at, text))
            self.at.own.append(text)
            self.at.size += len(text)
            self.at.links += min(self.linked, len(text))
        self.parts, self.linked = [], 0

    def leave(self, tags: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` with all in it, unless one of ``until`` holds it."""
        for element in self.at.around():
            if element.tag in tags and element.parent:
                self.end_block()
                self.at = element.parent
                return
            if element.tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.parts.append(" ")
            if tag == "hr":
                self.end_block()
            return
        if tag == "a":
            self.in_link = 1
        noise = tag in NOISE or bool(attrs) and tag not in ("html", "body", "article", "main") and self.is_noise(tag, dict(attrs))
        if tag == "header" and not noise:
            noise = not self.in_article()
        if tag in BLOCKS:
            self.leave({"p", *HEADINGS} if tag in HEADINGS else {"p"}, BLOCKS - {"p"} - HEADINGS)
            if tag in ENDS:
                self.leave(ENDS[tag], LISTS)
                if tag == "tr":
                    self.leave({"tr"}, LISTS)
            self.in_link = 0
        elif not noise and not self.at.noise:
            return  # marks up words inside a block
        self.end_block()
        self.at = Element(tag, self.at, noise or self.at.noise)
        self.elements.append(self.at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in BLOCKS or self.at.noise:
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.at.noise:
            self.parts.append(data)
            self.linked += len(data) * self.in_link

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections of any kind end at the next ">", as browsers have it; the parser stops at unknown ones."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def in_article(self) -> bool:
        return any(e.tag in ("article", "main") for e in self.at.around())

    def is_noise(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in ROLES:
            return True
        if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style") or ""):
            return True
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if not names.strip():
            return False
        if self.in_article():  # here a word in a name may be the subject, so only a block's whole name tells
            return tag in BLOCKS and not NOISE_NAMES.isdisjoint(names.lower().split())
        for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split():
            words = set(re.split(r"[^a-z]+", name))
            if words & NOISE_NAMES and not words & KEPT_NAMES:
                return True
        return False


def main_text(html: str) -> str:
    """The blocks of the page's main text, joined by line ends."""
    page = Page(html)
    for element in reversed(page.elements):  # inner ones come first
        if element.parent:
            element.parent.size += element.size
            element.parent.links += element.links
    for element in reversed(page.elements):
        points = sum(1 + text.count(",") + len(text) / 100 for text in element.own) * (1 - element.link_share())
        if element.parent:
            element.parent.points += points + element.points / 2
        else:
            element.points += points
    best = max(reversed(page.elements), key=lambda e: e.points * (1 - e.link_share()))
    article = next((e for tag in ("article", "main") for e in best.around() if e.tag == tag), None)
    main = next((e for e in best.around() if e.tag == "main"), None)
    if main and sum(e.parent is (article and article.parent) for e in page.elements if e.tag == "article" and e.size and not e.noise) > 1:
        article = main  # an article in several parts
    kept = article or best

    main = {id(e) for e in ([article] if article else best.around())}

    def belongs(element: Element) -> bool:
        branch = None
        for above in element.around():
            if id(above) in main:
                return above is kept or branch is None or branch.tag in HEADINGS or branch.link_share() <= 0.8
            if not article and above.tag in ("ul", "ol", "div", "section") and above.link_share() > 0.8:
                return False  # a list of links
            branch = above
        return False

    return "\n".join(text for element, text in page.blocks if belongs(element))


def extracted(html: str = "html") -> Column:
    """The main text of each page."""
    @arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())

    return F.coalesce(texts(F.col(html)), F.lit(""))
