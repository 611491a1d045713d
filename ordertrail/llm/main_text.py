"""Main text of web pages by tree scoring.

Every paragraph gives points, for its length and its commas, to the elements
around it: all of them to the nearest, half to the next, then a third, and so
on.  An element's points are discounted by the share of its text that stands
in links.  The element with the most points lies in the article, which then
reaches as far as the enclosing article or main element.  On a page without
one it reaches to the headline and the sections beside that element.

Menus, sidebars, comments and the like are known by their tags and names.  But
themes also give such names to elements around the whole page, so it is first
decided in which of the marked areas the article stands, and what lies around
that area counts as a plain wrapper.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never part of an article's text.
_DROPPED = frozenset("script style noscript template nav footer aside form button select textarea iframe object "
                     "svg canvas audio video dialog menu head title".split())
_RAW = frozenset("script style textarea title noscript template iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br".split())
# Elements that end an open paragraph or list item when they start.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
# Words in class, id or role that mark what surrounds an article.
_AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|cookies?|consent|gdpr|notice|"
                     r"comments?|disqus|replies|respond|menu|nav\w*|breadcrumbs?|share|sharing|social|related|"
                     r"recommended|newsletter|subscribe|popup|modal|footer|masthead|site-?header|page-?header|"
                     r"pagination|pager|widget|toolbar|complementary|contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
_COMMENT = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
# Where markup starts: a comment, a declaration, or a tag with its name.
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_TAG_STOP = re.compile("[>\"']")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_NO_HEADING = "h7"


# Ancestors that a paragraph gives points to.
_REACH = 6


class _Element:
    __slots__ = ("area", "branch", "heading", "inside", "linked", "parent", "points", "tag", "text")

    def __init__(self, tag: str, parent: _Element | None, area: _Area) -> None:
        self.tag, self.parent, self.area = tag, parent, area
        self.points, self.text, self.linked = 0.0, 0, 0
        self.heading = _NO_HEADING  # the highest one in it
        self.inside = tag in ("article", "main") or bool(parent and parent.inside)
        self.branch: _Element | None = None


class _Area:
    """What lies in an element marked as surroundings, but in no marked element within it."""

    __slots__ = ("article", "comments", "parent", "text", "wrapper")

    def __init__(self, parent: _Area | None, wrapper: bool, comments: bool = False) -> None:
        self.parent, self.comments = parent, comments
        self.wrapper = wrapper  # it may turn out to hold the article
        self.article = False  # it has an element or a headline as articles have
        self.text = 0

    def strength(self) -> int:
        return self.text * (3 if self.article else 1)


def _tag_end(page: str, at: int, last: dict[str, int]) -> int:
    """Where the tag that is open at ``at`` ends, or -1; a quote without a partner is a plain character."""
    while at <= last[">"]:
        stop = _TAG_STOP.search(page, at)
        if stop[0] == ">":
            return stop.end()
        at = page.index(stop[0], stop.end()) + 1 if stop.start() < last[stop[0]] else stop.end()
    return -1


def _blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements, parents first, and its text blocks in order: enclosing element, text, characters in links."""
    here = root = _Element("", None, _Area(None, True))
    elements = [root]
    found: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    open_tags: Counter[str] = Counter()
    last = {c: page.rfind(c) for c in ">\"'"}
    links = linked = at = start = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((here, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    while at < len(page):
        mark = _MARKUP.search(page, at)
        end = -1
        if mark:
            end = page.find("-->", mark.end()) if mark[1] else _tag_end(page, mark.end(), last)
            if mark[1]:
                end = end + 3 if end >= 0 else len(page)
            elif end < 0:  # no tag after all
                at = mark.end()
                continue
        text = page[start:mark.start() if mark else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not mark:
            start = len(page)
            break
        at = start = end
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if mark[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if mark[2]:  # an end tag closes its element and all that is open in it
            if open_tags[tag]:
                while here.tag != tag:
                    open_tags[here.tag] -= 1
                    here = here.parent
                open_tags[tag] -= 1
                here = here.parent
            continue
        if tag in _VOID:
            continue
        if tag in _RAW:
            ended = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = start = ended.end() if ended else len(page)
            continue
        for closed in (*_CLOSES.get(tag, ()), "p"):
            if here.tag == closed:
                open_tags[closed] -= 1
                here = here.parent
        attributes = page[mark.end():end - 1]
        if attributes.endswith("/") and tag in ("svg", "path"):
            continue
        names = " ".join("".join(x) for x in _NAMES.findall(attributes))
        area = here.area
        comments = bool(_COMMENT.search(names))
        if tag in _DROPPED or tag == "header" and not here.inside:
            area = _Area(area, tag == "form" and area.wrapper, comments)
        elif tag not in ("html", "body", "article", "main") and _AROUND.search(names) or tag == "article" and comments:
            area = _Area(area, area.wrapper, comments)
        here = _Element(tag, here, area)
        if tag in ("article", "main", "h1"):
            area.article = True
        elements.append(here)
        open_tags[tag] += 1
    if start < len(page):
        parts.append(page[start:])
    close()
    return elements, _outside_surroundings(found, root.area)


def _outside_surroundings(blocks: list[tuple[_Element, str, int]], page: _Area) -> list[tuple[_Element, str, int]]:
    """The blocks of the area that holds the article, and of those around it."""
    areas = {}
    for element, text, linked in blocks:
        element.area.text += len(text) - linked
        areas[id(element.area)] = element.area
    fit = [a for a in areas.values() if a.wrapper and (a.article or a.text >= 500 and not a.comments)]
    chosen = max(fit, key=_Area.strength, default=page)
    if chosen.strength() <= 3 * page.strength():
        chosen = page
    open_areas = set()
    while chosen:
        open_areas.add(id(chosen))
        chosen = chosen.parent
    return [block for block in blocks if id(block[0].area) in open_areas]


def _whole_article(best: _Element, headline: str) -> list[_Element]:
    """The elements from ``best`` up to the one that holds the whole article.

    That one is the outermost article element around ``best``, or else the
    outermost main element.  Without either it is the first one that holds a
    heading of the level ``headline`` and more text than ``best``.
    """
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for tag in ("article", "main"):
        ends = [i for i, e in enumerate(path) if e.tag == tag]
        if ends:
            return path[:ends[-1] + 1]
    end = next((i for i, e in enumerate(path) if e.heading <= headline and e.text > best.text), len(path) - 1)
    return path[:end + 1]


def article_text(page: str | None) -> str:
    """The article's blocks, in page order, joined by an empty line; "" if there are none.

    All blocks of the article's element stay, but for those marked as
    surroundings.  Where no article or main element sets its limits, lists of
    links without a heading are left out too.  A headline above the article's
    element is kept with all that follows it.
    """
    elements, blocks = _blocks(page or "")
    for element, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        element.text += len(text)
        element.linked += linked
        if element.tag in _HEADINGS:
            element.heading = element.tag
        node = element.parent if element.tag == "p" else element
        for share in range(1, _REACH + 1):
            if node:
                node.points += points / share
                node = node.parent
    for element in reversed(elements):
        if element.parent:
            element.parent.text += element.text
            element.parent.linked += element.linked
            element.parent.heading = min(element.parent.heading, element.heading)
    candidates = {id(e): e for e in elements if e.points}
    if not candidates:
        return ""
    score = lambda e: e.points * (1 - e.linked / max(e.text, 1)) * (2 if e.tag in ("article", "main") else 1)
    best = max(candidates.values(), key=score)
    headline = elements[0].heading
    path = _whole_article(best, headline)
    whole = path[-1]
    # Articles are at times split: siblings with a comparable score belong to them.
    kept = {id(e) for e in path} | {k for k, e in candidates.items()
                                    if e.parent is whole.parent and score(e) >= max(10, 0.2 * score(best))}
    open_ended = set() if whole.tag in ("article", "main") else {id(e) for e in path[1:]}

    # Each element's branch: what lies between it and the kept element around it.
    for e in elements:
        e.branch = e if id(e) in kept or not e.parent or id(e.parent) in kept else e.parent.branch

    def belongs(element: _Element, text: str, linked: int) -> bool:
        beside = element.tag == "p" and element.parent is whole.parent and len(text) > 80 and linked < len(text) / 4
        branch = element.branch
        node = branch if id(branch) in kept else branch.parent
        if node and id(node) in open_ended and branch.heading == _NO_HEADING and branch.linked > 0.8 * branch.text:
            return False
        return beside or node is not None

    chosen = [belongs(*block) for block in blocks]
    first = chosen.index(True)
    if whole.heading > headline:
        # Outside of a main element it is the site's name if the article has headings of its own.
        above = [i for i, (element, _, _) in enumerate(blocks[:first])
                 if element.tag == headline and (element.inside or whole.heading == _NO_HEADING)]
        first = above[-1] if above else first
        chosen[first:chosen.index(True)] = [True] * (chosen.index(True) - first)
    return "\n\n".join(text for (_, text, _), stays in zip(blocks, chosen, strict=True) if stays)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the ``html_column`` of every page by ``text``, its article.

    A NULL or empty page, and one without text, gives an empty text.  Pages
    are judged one by one, so rows never move between tasks.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield found.map(article_text, na_action=None)

    kept = [c for c in pages.columns if c not in (html_column, "text")]
    return pages.select(*kept, extract(F.coalesce(F.col(html_column), F.lit(""))).alias("text"))
