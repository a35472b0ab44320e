"""Main text of web pages through a wrapper inferred for each host.

The pages of a host share a template.  Its wrapper is a regular expression
without alternatives: a sequence of elements and texts in which parts may be
optional or repeat.  The first page is the first wrapper, and every further one
is aligned with it from left to right, level by level.  Where they differ, the
mismatch is resolved: other text at the same place makes a slot; an element
that was met before closes a repeated group; one that only one side has becomes
optional.  Wrappers are aligned with each other in the same way, so tasks work
on their own pages and only short wrappers are sent on.

The wrapper tells where the article of a host lies: in an element that says so, or else
where most of the text outside links is.  Each page is then read along it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.html_tree import HEADINGS, Node, parse
from pitchside.llm.stored import stored
from pitchside.sources.tables import read_table

# Parts of one level beyond which names are left out, as they may be random.
WIDEST = 100
# Hosts whose wrappers a task holds before it sends them on.
HELD_HOSTS = 500
# Longer texts are never part of a template.
LONGEST_LITERAL = 200
# Pages that a text must be the same on to count as part of the template.
LEAST_PAGES = 3
# Groups that the wrappers of one host are first merged in.
SPREAD = 32

# Names of elements, classes, ids and roles that hold no main text, as single words.
ASIDE = frozenset("""ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies dialog disclaimer footer form gdpr head login masthead menu modal nav navbar navigation newsletter notice notices
notification pager pagination popup promo promotion promoted related replies respond search share sharing sidebar signup skip social sponsor
sponsored subscribe toolbar widget widgets""".split())

WRAPPERS = "host string, wrapper string"
TEXTS = "page_id long, url string, text string, n_chars long"


@lru_cache(1 << 14)
def _names(label: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", label))


@lru_cache(1 << 14)
def short(label: str) -> str:
    """A label with only those names that tell what is no main text."""
    tag, _, names = label.partition(".")
    return ".".join([tag, *sorted(_names(names) & ASIDE), *(["#links"] if label.endswith("#links") else [])])


class Part:
    """An element or text of a wrapper.

    ``times`` counts its occurrences and ``seen`` those of its parent that have
    it, so it is optional if ``seen`` is less than the parent's ``times``.  A
    part that is ``joined`` repeats together with the one before it.  Below a
    ``wide`` part, elements go by short labels.
    """

    __slots__ = ("label", "times", "seen", "chars", "links", "literal", "repeats", "joined", "wide", "parts")

    def __init__(self, label, times=1, seen=1, chars=0, links=0, literal=None, repeats=False, joined=False, wide=False, parts=()):
        self.label, self.times, self.seen, self.chars, self.links = label, times, seen, chars, links
        self.literal, self.repeats, self.joined, self.wide, self.parts = literal, repeats, joined, wide, list(parts)

    def as_list(self) -> list:
        return [*(getattr(self, name) for name in self.__slots__[:-1]), [p.as_list() for p in self.parts]]

    @classmethod
    def from_list(cls, values: list) -> Part:
        return cls(*values[:-1], [cls.from_list(p) for p in values[-1]])

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


def _find(parts: list[Part], label: str, at: int) -> int | None:
    """The place of a label, looking ahead first and then back to where a repeated group may begin."""
    ahead = (i for i in range(at, len(parts)) if parts[i].label == label)
    back = (i for i in range(at - 1, -1, -1) if parts[i].label == label)
    return next(ahead, next(back, None))


def _align(parent: Part, part: Part, at: int, same_parent: bool) -> int:
    """Fit one part into the sequence below ``parent``, matched up to ``at``; returns how far it is matched then."""
    parts = parent.parts
    if parent.wide:
        part.label = short(part.label)
    place = _find(parts, part.label, at)
    if place is None:
        part.joined = part.joined or (at < len(parts) and parts[at].joined)
        parts.insert(at, part)
        if len(parts) > WIDEST and not parent.wide:
            _widen(parent)
            return len(parent.parts)
        return at + 1
    if place < at:
        parts[place].repeats = True
        for between in parts[place + 1:at]:
            between.joined = True
    merge(parts[place], part, same_parent)
    return place + 1


def _widen(parent: Part) -> None:
    """Align the parts below ``parent`` anew by their short labels."""
    parent.wide, parts, parent.parts, at = True, parent.parts, [], 0
    for part in parts:
        at = _align(parent, part, at, False)


def merge(into: Part, part: Part, same_parent: bool = False) -> None:
    """Align a part with another one of the same label, and all below them."""
    into.times += part.times
    into.seen += 0 if same_parent else part.seen
    into.chars += part.chars
    into.links += part.links
    into.repeats |= part.repeats
    into.joined |= part.joined
    if into.literal != part.literal:
        into.literal = None
    if part.wide and not into.wide:
        _widen(into)
    at = 0
    for below in part.parts:
        at = _align(into, below, at, False)


def first_wrapper(node: Node) -> Part:
    """A page as a wrapper of its own, in which repeated neighbours are one part."""
    literal = node.text if node.text and len(node.text) <= LONGEST_LITERAL else None
    wrapper, at = Part(node.label, chars=node.chars, links=node.links, literal=literal), 0
    for child in node.children:
        at = _align(wrapper, first_wrapper(child), at, True)
    return wrapper


def expression(part: Part, parent_times: int | None = None) -> str:
    """The wrapper as a regular expression over tags, with ``*`` for a slot."""
    if part.label == "#text":
        inner = "*" if part.literal is None else part.literal
    else:
        groups: list[list[Part]] = []
        for below in part.parts:
            if groups and below.joined:
                groups[-1].append(below)
            else:
                groups.append([below])
        inner = ""
        for group in groups:
            text = "".join(expression(p, part.times) for p in group)
            inner += text if not any(p.repeats for p in group) else f"({text})+"
        if part.label:
            inner = f"<{part.label}>{inner}</{part.tag}>"
    return f"({inner})?" if parent_times is not None and part.seen < parent_times else inner


def _says_article(part: Part) -> bool:
    return part.tag == "article" or "articlebody" in _names(part.label)


def _holds_article(part: Part) -> bool:
    """Whether an article, the main element or a heading of the page lies below, outside of comments and the like."""
    return any((p.tag in ("main", "h1") or _says_article(p) or _holds_article(p)) and not _names(p.label) & ASIDE for p in part.parts)


def _is_aside(part: Part, in_article: bool) -> bool:
    if part.tag in ("html", "body", "main", "#text"):
        return False
    if part.tag == "article":
        # Its names also tell what is around it, such as a sidebar; only a whole name counts.
        return bool(ASIDE & set(part.label.split(".")))
    names = _names(part.label)
    if part.tag in ASIDE:
        return True
    if "header" in names:
        # An article's own header holds its title.
        return not (in_article and any(p.tag in HEADINGS for p in part.parts)) and not _holds_article_body(part)
    return bool(names & ASIDE) and not _holds_article(part)


def _holds_article_body(part: Part) -> bool:
    return any(p.tag == "main" or _says_article(p) or _holds_article_body(p) for p in part.parts)


def reading_rules(wrapper: Part) -> dict[str, list]:
    """Where the main text lies: ``places`` to look at, the first with text counts, and paths to ``skip`` there."""
    articles, mains, skip, loose, wide = [], [], [], [], []

    def visit(part: Part, path: str, in_article: bool) -> None:
        if part.wide:
            wide.append(path)
        for below in part.parts:
            place = f"{path}>{below.label}"
            if _is_aside(below, in_article):
                skip.append(place)
                continue
            if _says_article(below) and not in_article:
                articles.append(place)
            elif below.tag == "main" or "main" in below.label.split("."):
                mains.append(place)
            visit(below, place, in_article or _says_article(below))

    visit(wrapper, "", False)
    skipped = set(skip)

    def weight(part: Part, path: str) -> int:
        """Characters outside links and asides."""
        if part.label == "#text":
            return part.chars - part.links
        return sum(weight(below, place) for below in part.parts if (place := f"{path}>{below.label}") not in skipped)

    region, path = wrapper, ""
    while True:
        below = max(region.parts, key=lambda p: -1 if f"{path}>{p.label}" in skipped else weight(p, f"{path}>{p.label}"), default=None)
        whole = weight(region, path)
        if below is None or below.tag in ("#text", "p", "li", "pre", "blockquote", "td") or 5 * weight(below, f"{path}>{below.label}") < 4 * whole:
            break
        region, path = below, f"{path}>{below.label}"

    def thin_out(part: Part, path: str) -> None:
        """Without an element that names the article, menus and fixed texts are told by their links and their sameness."""
        for below in part.parts:
            place = f"{path}>{below.label}"
            fixed = below.label == "#text" and below.literal is not None and below.times == below.seen >= LEAST_PAGES and part.tag not in HEADINGS
            if fixed and part.times == below.times == wrapper.times or below.label.endswith(".#links"):
                loose.append(place)
            thin_out(below, place)

    thin_out(region, path)
    return {"places": [articles, mains, [path]], "skip": skip, "loose": loose, "wide": wide}


@lru_cache(256)
def _compiled(rules: str) -> tuple[list[frozenset[str]], frozenset[str], frozenset[str], frozenset[str]]:
    loaded = json.loads(rules)
    return [frozenset(p) for p in loaded["places"]], *(frozenset(loaded[name]) for name in ("skip", "loose", "wide"))


def main_text(page: Node, rules: str) -> str:
    """The blocks of a page that its host's rules take for main text, one a line."""
    places, skip, loose, wide = _compiled(rules)
    for number, chosen in enumerate(places):
        found: list[str] = []
        left_out = skip | loose if number == len(places) - 1 else skip

        def read(node: Node, path: str, inside: bool) -> None:
            for child in node.children:
                place = f"{path}>{short(child.label) if path in wide else child.label}"
                if place in left_out:
                    continue
                if child.text is not None:
                    if inside:
                        found.append(child.text)
                else:
                    read(child, place, inside or place in chosen)

        read(page, "", "" in chosen)
        if found:
            return "\n".join(found)
    return ""


def _load(text: str) -> Part:
    return Part.from_list(json.loads(text))


def _dump(wrappers: dict[str, Part]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(wrappers, pa.string()), pa.array([json.dumps(w.as_list()) for w in wrappers.values()], pa.string())],
                           names=["host", "wrapper"])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pages of a task host by host."""
    wrappers: dict[str, Part] = {}
    for batch in batches:
        for piece in words.slices(batch, "html"):
            for host, html in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
                page = first_wrapper(parse(html))
                if host in wrappers:
                    merge(wrappers[host], page)
                else:
                    wrappers[host] = page
            if len(wrappers) > HELD_HOSTS:
                yield _dump(wrappers)
                wrappers = {}
    yield _dump(wrappers)


def _merge_group(table: pa.Table) -> pa.Table:
    """Align the wrappers of one host; in their order as text, so that the result doesn't depend on when tasks end."""
    texts = sorted(table.column("wrapper").to_pylist())
    whole = _load(texts[0])
    for text in texts[1:]:
        merge(whole, _load(text))
    return pa.Table.from_batches([_dump({table.column("host")[0].as_py(): whole})])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper (host, wrapper) for each host of ``pages`` (host, html), as text that ``expression`` can show after loading."""
    parts = pages.select("host", "html").mapInArrow(_infer, WRAPPERS)
    spread = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD))).groupBy("host", "part").applyInArrow(_merge_group, WRAPPERS)
    return spread.groupBy("host").applyInArrow(_merge_group, WRAPPERS)


def _rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rules = [json.dumps(reading_rules(_load(text))) for text in batch.column("wrapper").to_pylist()]
        yield pa.record_batch([batch.column("host"), pa.array(rules, pa.string())], names=["host", "rules"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch, "html"):
            texts = [main_text(parse(html), rules) for html, rules in zip(piece.column("html").to_pylist(), piece.column("rules").to_pylist())]
            yield pa.record_batch([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text and its length n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out.  Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line feeds.  A page without
    main text or with null html gives ''; pages without a readable host in their
    url share one wrapper.  Repeated rows come out as often as they went in, an
    empty table gives an empty result, and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    rules = stored(infer_wrappers(pages).mapInArrow(_rules, "host string, rules string"), "reading-rules")
    return pages.join(rules, "host").select("page_id", "url", "html", "rules").mapInArrow(_extract, TEXTS)


def run_html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all crawled pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
