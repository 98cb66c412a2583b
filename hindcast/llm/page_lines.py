"""The visible lines of an HTML page, and which of them belong to its frame by their markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end the line before them and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option optgroup p pre search section "
    "summary table tbody td tfoot th thead title tr ul".split()
)
# Elements that are never part of an article.
FRAME = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script search select style "
    "svg template textarea title video".split()
)
FRAME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of menus, notices, adverts, comments and the like.
FRAME_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising advertorial banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices notification outbrain overlay pager pagination popup privacy promo promoted promotion related replies "
    "respond share sharing sidebar sitemap skip social sponsor sponsored subscribe subscription taboola toolbar widget".split()
)
# Names of the element that holds the article where no tag says so.
MAIN_NAMES = frozenset("article article-body article-content content entry-content main main-content maincontent post-body post-content story-body".split())
# Elements whose names say something about the whole page.
WHOLE = frozenset("html body main article".split())
# A start tag of one of these ends an open element of the same group.
CLOSES = {
    **{tag: ("p",) for tag in BLOCKS - {"html", "body", "option", "optgroup", "title", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}},
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "tr": ("p", "td", "th", "tr"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
}
# An open element is not ended from within one of these.
WALLS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

# Comments (to the end where they are not closed), tags, declarations.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z) | <[!?/][^>]*(?:>|\Z)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# What stands in these elements is no markup, up to their end tag.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
OUTSIDE, MAIN, ARTICLE = range(3)


@dataclass
class Line:
    """Text of one block, and whether it stands in an article, else in a main element."""

    text: str
    zone: int


def is_frame(tag: str, attributes: dict, in_article: bool) -> bool:
    """Whether an element belongs to the frame of a page, as its tag, role and names tell."""
    if tag in FRAME or (tag == "article" and in_article):  # articles in an article are its comments
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or HIDDEN.search(attributes.get("style") or ""):
        return True
    if tag in WHOLE:
        return False
    if (attributes.get("role") or "").lower() in FRAME_ROLES:
        return True
    if not in_article and tag == "header":
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [w.lower() for w in NAME.findall(name)]
        if words and words[0] not in ("has", "with", "no", "without") and not FRAME_NAMES.isdisjoint(words):
            return True
    return False


class LineReader:
    """Collects the lines of one page outside its frame; tags may be missing or crossed."""

    def __init__(self):
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.stack: list[tuple[str, bool, int]] = []
        self.open: Counter = Counter()
        self.framed, self.zone = False, OUTSIDE

    def read(self, html: str) -> list[Line]:
        at = 0
        while (start := html.find("<", at)) >= 0:
            found = MARKUP.match(html, start)
            if not found:  # a plain "less than"
                self.text(html[at : start + 1])
                at = start + 1
                continue
            self.text(html[at:start])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag and found["end"]:
                self.end_tag(tag)
            elif tag:
                self.start_tag(tag, found["rest"])
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self.text(html[at:])
        self.end_line()
        return self.lines

    def text(self, raw: str) -> None:
        if raw and not self.framed:
            self.parts.append(unescape(raw) if "&" in raw else raw)

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts.clear()
            if text:
                self.lines.append(Line(text, self.zone))

    def pop(self) -> str:
        tag, self.framed, self.zone = self.stack.pop()
        self.open[tag] -= 1
        return tag

    def start_tag(self, tag: str, rest: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            for other in CLOSES.get(tag, ()):
                if self.open[other]:
                    self.end_from_within(other)
        if tag == "br":
            self.text(" ")
        if tag in VOID:
            return
        self.stack.append((tag, self.framed, self.zone))
        self.open[tag] += 1
        if not self.framed:
            attributes = {}
            for name, *values in ATTRIBUTE.findall(rest) if rest else ():
                attributes.setdefault(name.lower(), unescape("".join(values)))
            self.framed = is_frame(tag, attributes, self.zone == ARTICLE)
            if tag == "article" or attributes.get("itemprop") == "articleBody":
                self.zone = ARTICLE
            elif self.zone == OUTSIDE and tag not in ("html", "body"):
                names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
                if tag == "main" or attributes.get("role") == "main" or not MAIN_NAMES.isdisjoint(names):
                    self.zone = MAIN

    def end_from_within(self, tag: str) -> None:
        """End the last open ``tag`` unless a container has been opened in it."""
        depth = len(self.stack) - 1
        while self.stack[depth][0] != tag:
            if self.stack[depth][0] in WALLS:
                return
            depth -= 1
        while len(self.stack) > depth:
            self.pop()

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.open[tag]:
            while self.pop() != tag:
                pass


def page_lines(html: str | None) -> list[Line]:
    """Lines of the article; of the main element if no article is marked; else of the whole page."""
    lines = LineReader().read(html or "")
    zone = max((line.zone for line in lines), default=OUTSIDE)
    return [line for line in lines if line.zone == zone]
