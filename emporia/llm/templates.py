"""Main text of web pages, found through the template that pages of a host share."""

from __future__ import annotations

import html
import re
from base64 import b64encode
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import settled

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr param source track".split())
#: Elements that a sibling of the same kind ends.
LEAVES = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold the article, and words in the names of such elements.
OUTSIDE = frozenset("nav footer aside form head dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer cookie cookies notice consent newsletter subscribe popup modal share sharing social related recommended comment comments "
    "commentlist respond replies reply disqus login signup search pagination pager complementary contentinfo alert".split()
)
#: Words that say no more about an element than which part of something it is.
PARTS = frozenset("area bar block body bottom box btn button buttons container content form icons inner item items left link links list main more outer panel post posts right row section site text title top widget wrap wrapper".split())
#: Elements whose text is quoted or set apart by the author, whatever their class says.
QUOTED = frozenset("blockquote pre figure".split())
#: Elements whose text may be the same on all pages and still belong to each article, as "Ingredients" does.
ENTRIES = frozenset("h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption".split())
WHOLE = frozenset(["html", "body"])
ARTICLE, ARTICLE_WORDS = frozenset(["article", "main"]), frozenset(["articlebody", "main"])
#: Elements whose text is never returned.
MENUS = re.compile(r"(?:^|/)(?:nav|footer|head|menu)(?:[./]|$)")
#: On fewer pages, equal paragraphs are no sign of a template.
LEAST_PAGES = 10
#: From this share of the text on, an element is a wrapper and not a part beside the article.
NEARLY_ALL = 0.9


class Block(NamedTuple):
    """One block of text with the path of the elements around it."""

    path: str
    text: str
    linked: int


def _element(tag: str, attributes: str) -> str:
    """An element's name for its path: its tag and the words of its class, id and role, numbers left out.

    A name that joins a word for things beside the article to one of its own, as
    ``social-history`` does, stays one word.  Those of the whole page tell about
    its layout and not what it holds, so they go by their tag alone.
    """
    if tag in WHOLE or not attributes:
        return tag
    names: set[str] = set()
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        own = [w for w in words if w not in PARTS and w not in OUTSIDE_WORDS]
        names.update(["-".join(words)] if own and not OUTSIDE_WORDS.isdisjoint(words) else words)
    return ".".join([tag, *sorted(names)])


def _outside(element: str, within_article: bool) -> bool:
    """Whether an element lies beside the article by its name; within one, a word among others is no sign of that."""
    tag, *words = element.split(".")
    if within_article:
        return tag in OUTSIDE or tag not in QUOTED and not OUTSIDE_WORDS.isdisjoint(words)
    words = [w for name in words for w in name.split("-")]
    return tag in OUTSIDE or not OUTSIDE_WORDS.isdisjoint(words) or tag == "header" or "header" in words


def blocks(page: str) -> tuple[list[Block], dict[str, int]]:
    """The blocks of a page in order, and how often each path of elements is opened."""
    found: list[Block] = []
    opened: dict[str, int] = defaultdict(int)
    open_: list[str] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block("/".join(open_), text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    for match in MARKUP.finditer(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not match[2] if tag == "a" else in_link
            if tag == "br":
                add(" ")
            continue
        close()
        in_link = False
        tags = [x.partition(".")[0] for x in open_]
        if match[2]:
            if tag in tags:
                del open_[len(tags) - 1 - tags[::-1].index(tag) :]
            continue
        if tags and tags[-1] in LEAVES and (tags[-1] == tag or tags[-1] == "p"):
            open_.pop()
        if tag not in VOID:
            open_.append(_element(tag, match[4]))
            opened["/".join(open_)] += 1
    add(page[at:])
    close()
    return found, opened


class Use(NamedTuple):
    """What the pages of a host hold below one path: its occurrence vector as a hash, pages, text and linked text."""

    path: str
    vector: int
    pages: int
    chars: int
    linked: int


def _template(uses: Iterable[Use]) -> dict[str, Use]:
    """The elements of the host's template by path.

    Elements that occur equally often on the same pages form a class.  A class
    belongs to the template if it has several elements and nests: the parents
    of its elements are in the template too.
    """
    classes: dict[tuple[int, int], list[Use]] = defaultdict(list)
    for use in uses:
        classes[use.vector, use.pages].append(use)
    template: dict[str, Use] = {}
    candidates = sorted((u for same in classes.values() if len(same) > 1 for u in same), key=lambda u: u.path.count("/"))
    for use in candidates:
        parent = use.path.rpartition("/")[0]
        if not parent or parent in template:
            template[use.path] = use
    return template


def _clear(path: str, unlinked: dict[str, int], share: float) -> bool:
    """Whether no element of ``path`` lies outside the article by its name.

    An element with more than ``share`` of all text that is no link is a wrapper, whatever its name.
    """
    whole = max(unlinked.values(), default=0)
    while path:
        parent, _, element = path.rpartition("/")
        if _outside(element, False) and unlinked.get(path, 0) <= share * whole:
            return False
        path = parent
    return True


def slots(uses: Iterable[Use]) -> list[str]:
    """Paths of the template that hold the main text.

    Among the template's elements an article is the main slot; without one it is the innermost element that
    still holds most of the text outside menus and the like.  Elements inside
    a slot that hold nearly all of its text are slots too, whatever their name.
    """
    uses = list(uses)
    template = _template(uses)
    unlinked = {u.path: u.chars - u.linked for u in uses}
    named = [p for p in template if _is_article(p)]
    found = [p for p in named if _clear(p, unlinked, 1)] or [p for p in named if not _outside(p.rpartition("/")[2], True) and _clear(p, unlinked, 0.5)]
    if not found:
        plain = {p: max(u.chars - 2 * u.linked, 0) for p, u in template.items() if _clear(p, unlinked, NEARLY_ALL)}
        most = max(plain.values(), default=0)
        found = [max((p for p in plain if 10 * plain[p] >= 7 * most), key=lambda p: (p.count("/"), p))] if most else []
    wrappers = {p for s in found for p in unlinked if p.startswith(s + "/") and _outside(p.rpartition("/")[2], True) and unlinked[p] > NEARLY_ALL * unlinked[s]}
    return sorted(wrappers.union(found))


def _text_token(block: Block) -> str:
    """The name of a block's text at its path; no path of elements starts like it."""
    return "#" + b64encode(xxhash.xxh3_64_digest(f"{block.path}\n{block.text}")).decode()[:11]


def _entry(path: str) -> bool:
    return any(x.partition(".")[0] in ENTRIES for x in path.rsplit("/", 2)[-2:])


def fixed_texts(uses: Iterable[Use], texts: Iterable[Use]) -> list[str]:
    """Tokens of the texts that belong to the template: they occur as often as elements of it, on the same pages."""
    vectors = {(u.vector, u.pages) for u in _template(uses).values()}
    return sorted(t.path for t in texts if (t.vector, t.pages) in vectors)


def _is_article(path: str) -> bool:
    tag, *words = path.rpartition("/")[2].split(".")
    return tag in ARTICLE or not ARTICLE_WORDS.isdisjoint(words)


def uses_of(page: str, page_key: int, with_texts: bool = False) -> list[Use]:
    """The share of one page in the figures of its host; ``with_texts`` adds the texts that may stand in a main slot."""
    found, opened = blocks(page)
    chars: dict[str, int] = defaultdict(int)
    linked: dict[str, int] = defaultdict(int)
    for block in found:
        path = block.path
        while path:
            chars[path] += len(block.text)
            linked[path] += min(block.linked, len(block.text))
            path = path.rpartition("/")[0]
    vectors = {n: xxhash.xxh3_64_intdigest(f"{page_key} {n}") >> 24 for n in {1, *opened.values()}}
    uses = [Use(p, vectors[n], 1, chars[p], linked[p]) for p, n in opened.items()]
    if with_texts:
        tokens = Counter(_text_token(b) for b in found if not MENUS.search(b.path) and not _entry(b.path))
        uses += [Use(t, vectors.get(n) or xxhash.xxh3_64_intdigest(f"{page_key} {n}") >> 24, 1, 0, 0) for t, n in tokens.items()]
    return uses


def main_text(page: str, main: list[str], fixed: Collection[str] = ()) -> str:
    """The blocks inside the host's main slots, or, if this page has none of them, inside its own.

    Texts of the template (``fixed``) are left out, unless they are nearly all
    there is beside headings and lists: then the host repeats an article, and the page keeps it.
    """

    def inside(path: str, slot: str) -> bool:
        return path == slot or path.startswith(slot + "/")

    found, opened = blocks(page)
    mine = [s for s in main if s in opened]
    if not mine:
        uses = uses_of(page, 0)
        mine = slots(uses)
        if not mine:
            unlinked = {u.path: u.chars - u.linked for u in uses}
            return "\n".join(b.text for b in found if _clear(b.path, unlinked, NEARLY_ALL))
    mine.sort(key=len, reverse=True)  # the innermost first
    kept = []
    for block in found:
        slot = next((s for s in mine if inside(block.path, s)), None)
        if slot is not None and not any(_outside(x, True) for x in block.path[len(slot) :].split("/") if x):
            kept.append(block)
    varying = [b for b in kept if _text_token(b) not in fixed] if fixed else kept
    size, left = (sum(len(b.text) for b in found if not _entry(b.path)) for found in (kept, varying))
    if left < (1 - NEARLY_ALL) * size:
        varying = kept
    return "\n".join(b.text for b in varying)


def main_texts(pages: DataFrame, least_share: float = 0.02) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (``html``).

    Per host, Spark sums for every element path a hash of each page and the
    number of its occurrences there, so paths with equal sums have the same
    occurrence vector over all pages of the host.  These classes nest into the
    host's template, whose main slot is then read from each page.  Paths on
    less than ``least_share`` of a host's pages are no template.  Texts are
    counted in the same way: those with the occurrence vector of the template,
    such as a notice on every page, belong to it and are left out.  That takes
    ten pages with the text.  Headings and entries of lists and tables are
    never left out for being the same: articles of one kind share them.

    White space in a block becomes one space and character references are
    decoded; blocks are joined by a line break.  The text is empty if a page
    has none; a null ``html`` is an empty page.  Pages without a URL count as
    one host.  Repeated rows come back as often as they came.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    page = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), page.alias("html"), host.alias("host"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for key, name, text in zip(batch.column("key").to_pylist(), batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                for use in uses_of(text, key, True):
                    total = sums[name, use.path]
                    for i, value in enumerate(use[1:]):
                        total[i] += value
                sums[name, ""][1] += 1
            rows = [(*k, *v) for k, v in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names) if rows else empty

    names = ["host", "path", *Use._fields[1:]]
    empty = pa.RecordBatch.from_arrays([pa.array([], pa.string())] * 2 + [pa.array([], pa.int64())] * 4, names)
    keyed = pages.select("host", "html", F.xxhash64("page_id", "url", "html").alias("key"))
    parts = keyed.mapInArrow(measure, "host string, path string, vector long, pages long, chars long, linked long")
    # Sums of 40-bit hashes stay within 64 bits for 16 million pages of a host; beyond that the modulus keeps them equal.
    modulus = F.lit(1 << 62).cast("decimal(38,0)")
    vector = (F.sum(F.col("vector").cast("decimal(38,0)")) % modulus).cast("long").alias("vector")
    summed = parts.groupBy("host", "path").agg(vector, *(F.sum(c).alias(c) for c in ("pages", "chars", "linked")))
    uses = settled(summed.where(~F.col("path").startswith("#") | (F.col("pages") >= LEAST_PAGES)))
    sizes = uses.where("path = ''").select("host", F.col("pages").alias("host_pages"))
    common = uses.where("path <> ''").join(sizes, "host").where(F.col("pages") >= F.col("host_pages") * least_share)
    grouped = common.groupBy("host").agg(F.collect_list(F.struct(*Use._fields)).alias("uses"))

    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main, fixed = [], []
            for uses in batch.column("uses").to_pylist():
                tokens = [Use(**u) for u in uses]
                elements = [u for u in tokens if not u.path.startswith("#")]
                main.append(slots(elements))
                fixed.append(fixed_texts(elements, (u for u in tokens if u.path.startswith("#"))))
            lists = [pa.array(x, pa.list_(pa.string())) for x in (main, fixed)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *lists], ["host", "main", "fixed"])

    templates = settled(grouped.mapInArrow(deduce, "host string, main array<string>, fixed array<string>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("html", "main", "fixed"))
            found = [main_text(x, main or [], frozenset(fixed or ())) for x, main, fixed in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    read = pages.join(templates, "host", "left").select("page_id", "url", "html", "main", "fixed")
    return read.mapInArrow(extract, "page_id long, url string, text string")
