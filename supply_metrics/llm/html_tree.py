"""A page's text blocks and their place among its block elements.

Only what tells the article from its surroundings is kept: containers, text blocks and
whether a block is all links. Menus, adverts, forms and the like are left out as read,
unless they turn out to hold the page's only marked content.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|["'][^>]*(?:>|\Z)|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
#: Elements further in don't lie in each other, as in browsers.
DEEPEST = 50
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre address figcaption caption summary".split())
CONTAINERS = set("body main article section div nav header footer aside form ul ol dl table thead tbody tfoot tr "
                 "figure blockquote details fieldset dialog menu center hr".split())
#: An element of the key ends when one of the value's elements that it lies in opens anew.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
HOLDS = set("ul ol dl table".split())

FURNITURE_TAGS = set("nav footer aside form dialog menu button".split())
#: Names in class, id or role that mark page furniture. A compound name does if all its words do.
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion "
    "menu nav navbar navigation breadcrumb breadcrumbs toolbar pagination pager masthead footer sidebar complementary contentinfo "
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search "
    "share sharing social related recommended widget copyright".split())
COMMENT_WORDS = set("comment comments disqus respond reply replies".split())
CONTENT_WORDS = set("article content post entry story main".split())
#: Words that say nothing on their own, as in ``post-body`` and ``comment-list``.
NEUTRAL_WORDS = set("area body item list section text".split())


class Block(NamedTuple):
    text: str
    #: The elements that it lies in, each with a number of its own. One marked as content is an ``article``.
    path: tuple[tuple[str, int], ...]
    #: Whether it lies in an element marked as main content.
    content: bool
    all_links: bool


class Element(NamedTuple):
    tag: str
    furniture: bool
    content: bool
    #: Furniture by its name only, which may still hold the article; or such an article.
    doubtful: bool = False
    number: int = 0
    name: str = ""


@lru_cache(4096)
def name_marks(names: str) -> frozenset[str]:
    """What the names in a class, id or role mark: ``furniture``, ``comments``, ``content``, ``header``."""
    marks = set()
    for name in names.split():
        words = {w.lower() for w in WORD.findall(name)}
        telling = words - NEUTRAL_WORDS
        if words and words <= FURNITURE_WORDS:
            marks.add("furniture")
        elif telling and telling <= COMMENT_WORDS:
            marks.add("comments")
        elif telling and telling <= CONTENT_WORDS:
            marks.add("content")
        elif words == {"header"}:
            marks.add("header")
    return frozenset(marks)


def opened(tag: str, attributes: str, parent: Element) -> Element:
    """Whether an element is page furniture, and whether it is marked as main content."""
    marks: set[str] = set()
    hidden = False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        if "hidden" in name.lower():
            hidden |= "false" not in values
        else:
            marks |= name_marks("".join(values))
    if tag in ("body", "html"):
        return Element(tag, False, False)
    marked = tag in ("article", "main") or "content" in marks
    inside = parent.content or parent.doubtful and not parent.furniture
    sure = hidden or "comments" in marks and "content" not in marks or not marked and (
        tag in FURNITURE_TAGS - {"form"} or not inside and (tag == "header" or "header" in marks))
    if sure or parent.furniture and not parent.doubtful:
        return Element(tag, True, False)
    if parent.doubtful:
        # Marked content in doubtful furniture is read; page_blocks() decides on it.
        furniture = not marked and (parent.furniture or tag == "form" or "furniture" in marks)
        return Element(tag, furniture, False, True)
    furniture = not marked and (tag == "form" or "furniture" in marks)
    return Element(tag, furniture, parent.content or marked, furniture)


def page_blocks(html: str) -> list[Block]:
    """The text blocks outside page furniture, in page order; character references are decoded.

    Marked content inside an element that only its name makes furniture, say an article in
    ``<div class="sidebar">``, belongs to it if the page marks other content, else to the page.
    """
    out: list[Block] = []
    doubtful: set[int] = set()
    stack = [Element("html", False, False)]
    parts: list[str] = []
    links, linked, plain, at = 0, False, False, 0

    def end_block() -> None:
        nonlocal linked, plain
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                top = stack[-1]
                if top.doubtful:
                    doubtful.add(len(out))
                out.append(Block(text, tuple((e.name, e.number) for e in stack[1:]), top.content, linked and not plain))
            parts.clear()
        linked = plain = False

    def add(text: str) -> None:
        nonlocal linked, plain
        if text and not stack[-1].furniture:
            parts.append(text)
            if not text.isspace():
                linked, plain = linked or links > 0, plain or not links

    for m in TOKEN.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            add(" ")
        elif tag in TEXT_BLOCKS or tag in CONTAINERS or tag == "button":
            end_block()
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1].tag == "p" or stack[-1].tag in TEXT_BLOCKS and tag[0] == "h" and tag[1:].isdigit() and stack[-1].tag[0] == "h":
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in HOLDS:
                    break
                if stack[i].tag in ENDS.get(tag, ()):
                    del stack[i:]
                    break
            if tag != "hr":
                if len(stack) > DEEPEST:
                    stack.pop()
                element = opened(tag, m[4], stack[-1])
                begins = element.content and not stack[-1].content and tag != "main"
                stack.append(element._replace(number=m.start(), name="article" if begins else tag))
    add(html[at:])
    end_block()
    if doubtful and any(b.content for b in out):
        return [b for i, b in enumerate(out) if i not in doubtful]
    return out
