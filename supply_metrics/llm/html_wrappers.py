"""Main text of web pages, with page templates inferred for each host.

The pages of a host are aligned one after another. Where they differ, the common
expression is generalised: differing text becomes a slot, a part that some pages lack
becomes optional, and neighbours of one form become a repeated group. The result has no
alternatives ("union-free"). Text that stays the same at its place on several pages that
differ elsewhere belongs to the template; what fills the slots is the page's own. The
article is the part that holds most of a page's own text, with all that stands in it.
Hosts with too few pages for a template are read by their elements' tags and class names.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from supply_metrics.llm.html_tree import Block, page_blocks
from supply_metrics.llm.storing import stored, table

#: Differing pages on which a text must be the same to count as the template's.
TEMPLATE_PAGES = 3
#: Hosts whose wrappers a task holds before it passes them on.
HELD_HOSTS = 5000
#: Elements that can be the article, and the share of a page's own text that leads into one
#: with marked content, or into any.
SECTIONS = {"body", "main", "article", "section", "div"}
MOST_IF_MARKED, MOST = 0.5, 0.8


class Part:
    """A part of a wrapper: an element with its parts, or text, whose slot has no ``text``.

    ``pages`` has hashes of the pages on which a text was seen, no more than are needed to
    tell that it recurs. Copies of a page have one hash.
    """

    __slots__ = ("name", "parts", "text", "many", "maybe", "pages")

    def __init__(self, name: str, parts: list[Part] | None = None, text: str | None = None, many: bool = False, maybe: bool = False,
                 pages: Iterable[str] = ()):
        self.name, self.parts, self.text, self.many, self.maybe, self.pages = name, parts or [], text, many, maybe, tuple(pages)

    def to_list(self) -> list:
        return [self.name, self.text, int(self.many), int(self.maybe), [p.to_list() for p in self.parts], self.pages]

    @classmethod
    def from_list(cls, x: list) -> Part:
        return cls(x[0], [cls.from_list(p) for p in x[4]], x[1], bool(x[2]), bool(x[3]), x[5])

    def __str__(self) -> str:
        inner = "#text" if self.name == "#" and not self.text else self.text or f"<{self.name}>{''.join(map(str, self.parts))}</{self.name}>"
        return f"({inner})" + "+" * self.many + "?" * self.maybe if self.many or self.maybe else inner

    def fixed(self, place: str = "") -> Iterator[tuple[str, str]]:
        """The place, as a path of tags, and the hash of each text that recurs unchanged."""
        if self.text and len(self.pages) >= TEMPLATE_PAGES:
            yield place, self.text
        for p in self.parts:
            yield from p.fixed(place if p.name == "#" else f"{place}/{p.name}")


def merged(a: Part, b: Part) -> Part:
    """What both ``a`` and ``b``, parts of one name, are instances of."""
    text = a.text if a.text == b.text else None
    pages = a.pages if a.pages == b.pages else sorted({*a.pages, *b.pages})[:TEMPLATE_PAGES]
    return Part(a.name, aligned(a.parts, b.parts), text, a.many or b.many, a.maybe or b.maybe, pages if text or a.name == "page" else ())


def alike(a: Part, b: Part) -> bool:
    """Whether neighbours repeat one form. Plain containers serve many purposes, so their parts count too."""
    return a.name == b.name and (a.name not in ("div", "section") or [p.name for p in a.parts] == [p.name for p in b.parts])


def repeats_folded(parts: Iterable[Part]) -> list[Part]:
    """Neighbours of one form become one repeated part."""
    out: list[Part] = []
    for p in parts:
        if out and alike(out[-1], p):
            out[-1] = merged(out[-1], p)
            out[-1].many = True
        else:
            out.append(p)
    return out


def shared_names(a: list[str], b: list[str]) -> Callable[[int, int], int]:
    """A function of i and j: how many names ``a[i:]`` and ``b[j:]`` share in order.

    The counts for one i are a row of bits, from the end of ``b`` on, clear where a name adds to
    the count. Of all rows only some are kept; those between are made again when the first is asked for.
    """
    places: dict[str, int] = {}
    for k, name in enumerate(reversed(b)):
        places[name] = places.get(name, 0) | 1 << k
    every, step = (1 << len(b)) - 1, isqrt(len(a)) + 1

    def rows(start: int, stop: int, row: int) -> Iterator[int]:
        for i in range(stop - 1, start - 1, -1):
            met = row & places.get(a[i], 0)
            row = (row + met | row - met) & every
            yield row

    kept = {len(a): every} | {i: row for i, row in zip(range(len(a) - 1, -1, -1), rows(0, len(a), every)) if i % step == 0}

    @lru_cache(2)
    def between(start: int) -> list[int]:
        stop = min(start + step, len(a))
        return [kept[stop], *rows(start, stop, kept[stop])][::-1]

    def shared(i: int, j: int) -> int:
        left = len(b) - j
        return left - (between(i - i % step)[i % step] & (1 << left) - 1).bit_count()

    return shared


def aligned(a: list[Part], b: list[Part]) -> list[Part]:
    """Parts of both lists in order: as many as possible matched and merged, others optional."""
    names = [p.name for p in a], [p.name for p in b]
    if names[0] == names[1]:
        return [merged(x, y) for x, y in zip(a, b)]
    shared = shared_names(*names)
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].name == b[j].name:
            out.append(merged(a[i], b[j]))
            i, j = i + 1, j + 1
        else:
            first = j == len(b) or i < len(a) and shared(i + 1, j) >= shared(i, j + 1)
            p = a[i] if first else b[j]
            i, j = i + first, j + (not first)
            out.append(Part(p.name, p.parts, p.text, p.many, True, p.pages))
    return repeats_folded(out)


def page_wrapper(blocks: list[Block]) -> Part:
    """The wrapper of a single page: all of its text is fixed, by hash."""
    texts = [xxh64_hexdigest(b.text) for b in blocks]
    pages = (xxh64_hexdigest("".join(texts)),)
    root = Part("page", pages=pages)
    open_parts, path = [root], ()
    for b, text in zip(blocks, texts):
        same = next((i for i, (x, y) in enumerate(zip(path, b.path)) if x != y), min(len(path), len(b.path)))
        del open_parts[same + 1:]
        for tag, _ in b.path[same:]:
            open_parts[-1].parts.append(part := Part(tag))
            open_parts.append(part)
        open_parts[-1].parts.append(Part("#", text=text, pages=pages))
        path = b.path

    def folded(p: Part) -> Part:
        p.parts = repeats_folded(map(folded, p.parts))
        return p

    return folded(root)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON), ``differing``: how many differing pages it has, counted up to ``TEMPLATE_PAGES``.

    Each task folds the pages that it reads into one wrapper a host, and these are folded
    again by host, so that no task holds the pages of a host together.
    """
    def fold(rows: Iterable[tuple[str, Part]]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array([json.dumps(w.to_list()) for w in held.values()], pa.string()),
                 pa.array([len(w.pages) for w in held.values()], pa.int64())], ["host", "wrapper", "differing"])
            held.clear()
            return batch

        for host, wrapper in rows:
            held[host] = merged(held[host], wrapper) if host in held else wrapper
            if len(held) >= HELD_HOSTS:
                yield passed_on()
        yield passed_on()

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold((host, page_wrapper(page_blocks(html))) for b in batches for host, html in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))

    def of_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold((host, Part.from_list(json.loads(w))) for b in batches for host, w in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))

    schema = "host string, wrapper string, differing long"
    parts = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(of_pages, schema)
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(of_wrappers, schema)


def article(blocks: list[Block], own: list[bool]) -> list[Block]:
    """The blocks of the innermost section that holds most of the page's own text, but no further in than an article."""
    inside, depth = [i for i, b in enumerate(blocks) if own[i] and not b.all_links], 0
    place: tuple[tuple[str, int], ...] = ()
    while not place or place[-1][0] != "article":
        sizes: Counter[tuple[str, int]] = Counter()
        for i in inside:
            if len(blocks[i].path) > depth:
                sizes[blocks[i].path[depth]] += len(blocks[i].text)
        part, size = max(sizes.items(), key=lambda x: x[1], default=(("", 0), 0))
        within = [i for i in inside if len(blocks[i].path) > depth and blocks[i].path[depth] == part]
        share = MOST_IF_MARKED if any(blocks[i].content for i in within) else MOST
        if part[0] not in SECTIONS or size < share * sum(len(blocks[i].text) for i in inside):
            break
        place, depth, inside = (*place, part), depth + 1, within
    if not place or place[-1][0] == "body":
        # No section stands out: those without any text of the page's own are the template's.
        with_own = {b.path[depth] for i, b in enumerate(blocks) if own[i] and len(b.path) > depth}
        return [b for i, b in enumerate(blocks) if own[i] or len(b.path) > depth + 1 and b.path[depth] in with_own]
    first = next((i for i, b in enumerate(blocks) if b.path[:depth] == place), 0)
    return [b for i, b in enumerate(blocks) if b.path[:depth] == place or own[i] and i < first and b.path and b.path[-1][0] == "h1"]


def main_text(blocks: list[Block], template: frozenset[tuple[str, str]] | None = None) -> str:
    """The blocks of the article, joined by empty lines.

    ``template`` holds the fixed texts of the host's wrapper with their places: all other blocks
    are the page's own. They lead to the article, whose fixed texts, such as recurring headings,
    stay; so does the page's own main heading before it. Without a wrapper, the blocks marked as main content are the article, or
    all blocks of a page that marks none. Blocks that are all links count only in marked content.
    """
    if template is None:
        marked = any(b.content for b in blocks)
        own = [b for b in blocks if b.content or not marked]
    else:
        own = article(blocks, [("".join(f"/{tag}" for tag, _ in b.path), xxh64_hexdigest(b.text)) not in template for b in blocks])
    return "\n\n".join(b.text for b in own if b.content or not b.all_links)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars``: the main text of each row of ``pages``.

    White space inside a block becomes one space; blocks are joined by an empty line. A page
    without main text, empty or NULL, has an empty text. A page without URL is read without
    a template. Repeated rows are each read.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", F.col("html").cast("string"), F.when(host != "", host).alias("host"))
    wrappers = stored(infer_wrappers(rows), "page-wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, frozenset[tuple[str, str]]] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column(2), batch.column(3).to_pylist()):
                if wrapper and wrapper not in templates:
                    if len(templates) >= HELD_HOSTS:
                        templates.clear()
                    templates[wrapper] = frozenset(Part.from_list(json.loads(wrapper)).fixed())
                texts.append(main_text(page_blocks(html.as_py() or ""), templates.get(wrapper)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    known = wrappers.where(F.col("differing") >= TEMPLATE_PAGES).select("host", "wrapper")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return rows.join(known, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(read, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What does each web page say, without its menus, adverts and other furniture?"""
    return extract_text(table(spark, folder, "pages"))
