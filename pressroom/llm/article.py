"""Main text of web pages by scoring the element tree.

Every block of text passes points for its length and commas to the elements around it, discounted by
how much of it is links.  The best element and its siblings are the article, however short they are, but for
siblings that are mostly links.  So are the siblings of elements around it, as long as these come in rows of
like elements, as sections do.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.llm.markup import Element, blocks, parse

#: Elements that never hold article text.
_FURNITURE = frozenset("nav header footer aside form menu dialog search button select input head object svg math canvas audio video".split())
#: Words in class, id or role that mark the same in elements without a meaning of their own.
_MARKS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that change nothing about a mark beside them, as in site-footer or comments-area.
_NEUTRAL = frozenset("area block bottom box container content inner left list main outer page post right section site top wrap wrapper".split())
#: Marks of what readers write, which is often longer than the article.
_TALK = frozenset("comment comments disqus replies respond".split())
#: Share of a page's own text from which an element holds the article, whatever its marks say.
_MOST = 0.75
#: Share of links in its text from which a sibling of the article is a menu.
_LINKED = 0.25
_WORD = re.compile(r"[a-z]+")
_ARTICLE = frozenset(("article", "main"))


def _left_out(element: Element) -> bool:
    if element.name in _FURNITURE:
        return True
    get = element.attributes.get
    return element.name not in ("html", "body", *_ARTICLE) and (get("hidden") is not None or get("aria-hidden") == "true")


def _marks(element: Element) -> set[str]:
    """The marks that make up a whole name in class, id or role; has-sidebar and elementor-widget hold none."""
    found: set[str] = set()
    if not element.attributes or element.name in ("html", "body", *_ARTICLE):
        return found
    get = element.attributes.get
    for name in f"{get('class', '')} {get('id', '')} {get('role', '')}".lower().split():
        words = set(_WORD.findall(name)) - _NEUTRAL
        if words <= _MARKS:
            found |= words
    return found


def _article_blocks(root: Element) -> list[tuple[Element, str, int]]:
    """Blocks of text outside furniture and marked elements, unless those hold most of the text.

    Reader comments go even then, if any text is left beside them.
    """
    found, sizes, total = list(blocks(root, _left_out)), {}, 0
    above: dict[Element | None, tuple] = {None: ()}  # the marked elements around each element
    for owner, text, linked in found:
        path, at = [], owner
        while at not in above:
            path.append(at)
            at = at.parent
        for element in reversed(path):
            above[element] = (*above[element.parent], element) if _marks(element) else above[element.parent]
        total += len(text) - linked
        for element in above[owner]:
            sizes[element] = sizes.get(element, 0) + len(text) - linked
    drop = {element for element, size in sizes.items() if size <= _MOST * total or (size < total and _marks(element) & _TALK)}
    return list(blocks(root, lambda e: e in drop or _left_out(e))) if drop else found


def _plain_siblings(best: Element, found: list[tuple[Element, str, int]]) -> set[Element]:
    """Elements beside ``best``, and beside what holds it, that belong to the same article."""
    sizes: dict[Element, list[int]] = {}
    around = set()
    at = best
    while at is not None:
        around.add(at)
        at = at.parent
    for owner, text, linked in found:
        at = owner
        while at is not None and at not in around and at.parent not in around:
            at = at.parent
        if at is not None and at not in around:
            size = sizes.setdefault(at, [0, 0])
            size[0] += len(text)
            size[1] += linked
    keep: set[Element] = set()
    at = best
    while at.parent is not None:
        beside = [s for s in at.parent.children if s in sizes]
        alike = any(s.name == at.name and s.attributes.get("class") == at.attributes.get("class") for s in beside)
        if keep and beside and not alike:
            break
        keep |= {s for s in beside if sizes[s][1] < _LINKED * sizes[s][0]}
        at = at.parent
    return keep


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by blank lines; empty if the page has no text."""
    found = _article_blocks(parse(html))
    scores: dict[Element, float] = {}
    for owner, text, linked in found:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        # A paragraph counts for what holds it, bare text in a container for the container.
        at, share = (owner.parent or owner) if owner.name not in ("div", "section", "body", "td", *_ARTICLE) else owner, 1.0
        while at is not None:
            scores[at] = scores.get(at, 25.0 * (at.name in _ARTICLE)) + points * share
            at, share = at.parent, share / 2 if share == 1 else share / 1.5
    if not scores:
        return ""
    best = max(scores, key=scores.get)
    above = best
    while above is not None:  # an article's parts belong together, however its text is boxed
        if above.name in _ARTICLE:
            best = above
        above = above.parent
    keep = {best}
    if best.name in _ARTICLE:
        keep |= {s for s in best.parent.children if isinstance(s, Element) and s.name == best.name and s in scores} if best.parent else set()
    else:
        keep |= _plain_siblings(best, found)
    inside: dict[Element | None, bool] = {None: False}

    def kept(element: Element | None) -> bool:
        path = []
        while element not in inside and element not in keep:
            path.append(element)
            element = element.parent
        answer = element in keep or inside[element]
        inside.update(dict.fromkeys(path, answer))
        return answer

    return "\n\n".join(text for owner, text, _ in found if kept(owner))


def extract(html: Column) -> Column:
    """Main text of a column of pages; null pages and pages without text give an empty string."""

    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) if p else "" for p in pages], dtype="object")

    return F.pandas_udf(run, "string")(html)
