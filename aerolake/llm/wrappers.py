"""The main text of web pages, found by comparing pages of the same site.

Pages of a site come from few templates.  Their blocks are aligned one page after
another into a wrapper, a regular expression without alternatives: blocks that
some pages lack become optional, neighbours of one kind a repeated group, and
text that differs a slot.  A wrapper is small however many pages it stands for,
so tasks build one per site from their own pages and merge these in rounds.

Every text of the wrapper is then judged once for all pages: by the kind and
names of the blocks around it, by its share of links, and by whether it is the same
on every page.  Each page is read along its site's wrapper.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerolake.llm.markup import read_blocks
from aerolake.llm.storage import stored

# Kinds of blocks that never hold main text.
ASIDE = frozenset("""head nav footer aside form noscript button select option dialog menu template svg canvas object audio video
    fieldset label""".split())
# The same told by a word of a block's class, id or role.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner menu nav
    navbar navigation breadcrumb breadcrumbs toolbar pagination pager footer contentinfo sidebar complementary cookie cookies
    consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search share sharing social
    related recommended recommendations widget""".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond replies reply discussion".split())
HEADER_WORDS = frozenset("header masthead topbar".split())
MAIN_WORDS = frozenset("article main post entry story content".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Blocks repeated together, parts kept of a level, partial wrappers merged at a time, sites a task holds at once.
GROUP, WIDTH, MERGED, SITES = 6, 300, 32, 2000
#: Pages that show a text to be part of the template, and the share of links that makes it a menu.
SAME_PAGES, LINK_SHARE = 5, 0.5
DROPPED, OTHER, MAIN = range(3)


class Part:
    """A piece of a wrapper: text (``#``), a block with parts, or a repeated group of neighbours (``+``)."""

    __slots__ = ("name", "many", "pages", "text", "size", "linked", "parts")

    def __init__(self, name: str, many: bool = False, pages: int = 1, text: int | None = None, size: int = 0,
                 linked: int = 0, parts: list[Part] | None = None):
        self.name, self.many, self.pages, self.text = name, many, pages, text
        self.size, self.linked, self.parts = size, linked, parts or []

    def add(self, other: Part, same_page: bool) -> None:
        """Take in a part of the same name, from another page or repeated on the same one."""
        self.many |= other.many
        self.pages = max(self.pages, other.pages) if same_page else self.pages + other.pages
        if self.name == "#":
            self.text = self.text if self.text == other.text else None
            self.size, self.linked = self.size + other.size, self.linked + other.linked
        else:
            self.parts = aligned(self.parts, other.parts, same_page)

    def plain(self) -> list:
        return [self.name, int(self.many), self.pages, self.text, self.size, self.linked, [p.plain() for p in self.parts]]

    @classmethod
    def read(cls, plain: list) -> Part:
        return cls(plain[0], bool(plain[1]), *plain[2:6], parts=[cls.read(p) for p in plain[6]])

    def pattern(self, pages: int) -> str:
        """The part as a regular expression over blocks, for people to read."""
        inner = " ".join(p.pattern(self.pages) for p in self.parts)
        own = f"({inner})" if self.name.startswith("+") else self.name.replace(" ", ".") + (f"({inner})" if inner else "")
        return own + ("+" if self.many else "") + ("?" if self.pages < pages else "")


def folded(parts: list[Part], same_page: bool = True) -> list[Part]:
    """Make one repeated part of neighbours with the same name, and of sequences of neighbours that recur."""

    def put(part: Part, parts: list[Part]) -> None:
        if parts and parts[-1].name == part.name:
            parts[-1].add(part, same_page)
            parts[-1].many = True
        else:
            parts.append(part)

    out: list[Part] = []
    for part in parts:
        put(part, out)
    for width in range(2, GROUP + 1):
        if len({p.name for p in out}) == len(out) and not any(p.name[0] == "+" for p in out):
            break
        done: list[Part] = []
        i = 0
        while i < len(out):
            names = [p.name for p in out[i:i + width]]
            group = "+" + "|".join(names)
            if len(names) == width and (names == [p.name for p in out[i + width:i + 2 * width]]
                                        or done and done[-1].name == group
                                        or i + width < len(out) and out[i + width].name == group):
                found = Part(group, True, max(p.pages for p in out[i:i + width]), parts=out[i:i + width])
                i += width
            else:
                found = out[i]
                i += 1
            put(found, done)
        out = done
    if len(out) > WIDTH:
        usual = set(sorted(range(len(out)), key=lambda i: -out[i].pages)[:WIDTH])
        out = [p for i, p in enumerate(out) if i in usual]
    return out


def aligned(left: list[Part], right: list[Part], same_page: bool = False) -> list[Part]:
    """One list of parts that fits both: on a mismatch, the side with fewer parts to skip catches up."""
    places: list[dict[str, list[int]]] = [{}, {}]
    for side, found in zip((left, right), places):
        for i in range(len(side) - 1, -1, -1):
            found.setdefault(side[i].name, []).append(i)

    def ahead(found: dict[str, list[int]], name: str, at: int) -> int:
        stack = found.get(name, [])
        while stack and stack[-1] < at:
            stack.pop()
        return stack[-1] - at if stack else len(left) + len(right)

    out, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i].name == right[j].name:
            left[i].add(right[j], same_page)
            out.append(left[i])
            i, j = i + 1, j + 1
            continue
        skip_right, skip_left = ahead(places[1], left[i].name, j), ahead(places[0], right[j].name, i)
        if skip_left <= skip_right:
            out.append(left[i])
            i += 1
        else:
            out.append(right[j])
            j += 1
    return folded(out + left[i:] + right[j:], same_page)


def page_parts(blocks: list) -> list[Part]:
    """A single page's blocks as the wrapper of that page."""
    return folded([Part("#", text=xxh64_intdigest(b[1]), size=len(b[1]), linked=b[2]) if b[0] == "#"
                   else Part(b[0], parts=page_parts(b[1])) for b in blocks])


def _is_main(part: Part) -> bool:
    tag, *words = part.name.split(" ")
    return tag in ("article", "main") and not COMMENT_WORDS.intersection(words)


def _holds_main(part: Part) -> bool:
    return _is_main(part) or any(map(_holds_main, part.parts))


def judged(parts: list[Part], region: int = OTHER, header: bool = False) -> list:
    """What to do with every text of a wrapper: ``[name, region, header, inner]``, where text has its verdict for ``inner``.

    ``DROPPED`` text is never used; ``OTHER`` text only on pages without ``MAIN`` text.
    In a header within the main text only headings count.
    """
    out = []
    for part in parts:
        if part.name[0] == "+":
            out += judged(part.parts, region, header)
            continue
        tag, *words = part.name.split(" ")
        if tag == "#":
            menu = part.linked > LINK_SHARE * part.size
            template = part.text is not None and part.pages >= SAME_PAGES
            out.append(["#", region, header, DROPPED if header or region == OTHER and (menu or template) else region])
            continue
        named = not COMMENT_WORDS.isdisjoint(words) or tag != "article" and not ASIDE_WORDS.isdisjoint(words)
        top = tag == "header" or not HEADER_WORDS.isdisjoint(words)
        holder = tag in ("html", "body", "main") or _holds_main(part) and not _is_main(part)
        inside = MAIN if _is_main(part) or region == MAIN or not MAIN_WORDS.isdisjoint(words) and not holder else region
        if tag in ASIDE or not holder and (named or top and region != MAIN):
            out.append([part.name, region, header, DROPPED])
        else:
            own = (header or top and not holder) and tag not in HEADINGS
            out.append([part.name, inside, own, judged(part.parts, inside, own)])
    return out


def main_text(blocks: list, wrapper: list) -> str:
    """Read a page along its site's judged wrapper: a line per block of main text."""
    found: dict[int, list[str]] = {OTHER: [], MAIN: []}

    def read(blocks: list, expected: list, region: int, header: bool) -> None:
        at = 0
        for block in blocks:
            # Forward first; a repeated group leads back to its beginning.
            order = (*range(at, len(expected)), *range(at))
            own = next((i for i in order if expected[i][0] == block[0]), None)
            if own is None:
                entry = judged(page_parts([block]), region, header)[0]
            else:
                at, entry = own, expected[own]
            if entry[3] == DROPPED:
                continue
            if block[0] == "#":
                found[entry[3]].append(block[1])
            else:
                read(block[1], entry[3], entry[1], entry[2])

    read(blocks, wrapper, OTHER, False)
    return "\n".join(found[MAIN] or found[OTHER])


def _merged(rows: Iterable[tuple[str, int, str]]) -> Iterator[tuple[str, int, str]]:
    """Merge the wrappers of successive rows with the same site and place."""
    last, parts = None, []
    for site, place, wrapper in rows:
        own = [Part.read(p) for p in json.loads(wrapper)]
        if (site, place) == last:
            parts = aligned(parts, own)
        else:
            if last:
                yield *last, json.dumps([p.plain() for p in parts])
            last, parts = (site, place), own
    if last:
        yield *last, json.dumps([p.plain() for p in parts])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


WRAPPERS = pa.schema([("site", pa.string()), ("place", pa.int64()), ("wrapper", pa.string())])


def infer_wrappers(pages: DataFrame, site: str = "site", html: str = "html") -> DataFrame:
    """One wrapper per site from all its pages: columns ``site`` and ``wrapper`` (JSON).

    A site's pages never meet in one task: every task sends one wrapper per site, and
    these are merged ``MERGED`` at a time until a single one is left.
    """

    def infer(batches):
        place = TaskContext.get().partitionId()
        sites: dict[str, list[Part]] = {}

        def rows():
            for batch in batches:
                for name, page in zip(batch.column(0), batch.column(1)):
                    parts = page_parts(read_blocks(page.as_py() or ""))
                    name = name.as_py()
                    sites[name] = aligned(sites[name], parts) if name in sites else parts
                    if len(sites) > SITES:
                        yield from sent()
            yield from sent()

        def sent():
            for name, parts in sites.items():
                yield name, place, json.dumps([p.plain() for p in parts])
            sites.clear()

        yield from _batches(rows(), WRAPPERS)

    def merge(batches):
        rows = ((r["site"], r["place"], r["wrapper"]) for b in batches for r in b.to_pylist())
        yield from _batches(_merged(rows), WRAPPERS)

    schema = "site string, place long, wrapper string"
    found = stored(pages.select(F.coalesce(site, F.lit("")), html).mapInArrow(infer, schema), "wrappers")
    most = found.agg(F.max("place")).first()[0] or 0
    while True:
        found = found.withColumn("place", F.floor(F.col("place") / MERGED)).repartition("site", "place").sortWithinPartitions(
            "site", "place").mapInArrow(merge, schema)
        most //= MERGED
        if not most:
            return found.select("site", "wrapper")
        found = stored(found, "wrappers")


@lru_cache(maxsize=1000)
def _read_wrapper(wrapper: str | None) -> list:
    return json.loads(wrapper) if wrapper else []


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Replace pages by their main text: the article without what surrounds it on the page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  Blocks are joined by line feeds in page order,
    with single spaces inside.  A page without such text, or that is null or empty, gives
    an empty text.  Pages whose ``url`` names no host count as one site.  Repeated
    pages and ids have no effect; an input column named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html, text)]
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    named = pages.select(F.struct(*rest).alias("rest"), F.col(html).alias("html"), host.alias("site"))

    def judge(batches):
        for batch in batches:
            verdicts = [json.dumps(judged([Part.read(p) for p in json.loads(w.as_py())])) for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(verdicts, pa.string())], ["of", "wrapper"])

    # Small enough tables of wrappers are sent to all tasks by Spark itself, which knows their size once they are stored.
    wrappers = stored(infer_wrappers(named).mapInArrow(judge, "of string, wrapper string"), "verdicts")

    def read(batches):
        for batch in batches:
            texts = [main_text(read_blocks(page.as_py() or ""), _read_wrapper(wrapper.as_py()))
                     for page, wrapper in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["rest", text])

    schema = named.select("rest", F.lit("").alias(text)).schema
    found = named.join(wrappers, F.col("site") == F.col("of"), "left").select("rest", "html", "wrapper").mapInArrow(read, schema)
    return found.select("rest.*", text)
