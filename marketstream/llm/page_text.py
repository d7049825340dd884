"""The main text of web pages: what a page says itself, without what its site puts around it.

The pages of a host are put behind each other as one stream of words and markup, and a
suffix array over it finds long runs that stand on several pages: menus, notices and
other boilerplate, whatever their markup is called.  Covered text is removed and unique runs stay.
Text that the page marks as its article isn't boilerplate for being repeated, as articles are
copied too; text inside elements named for other things, such as ``nav`` or a class
``comments``, is none of the article even where it is unique.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.llm.text import spans_hash

#: Hosts with more words and tags than this outside their articles are worked on in several parts of their pages,
#: which tell each other their runs.
PART_TOKENS = 1_000_000

# Elements whose content is no text of the page, and those that are part of a line of text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select", "object", "math"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SPACES = {"br", "td", "th"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the same kind, unless one of the second lies between.
CLOSED_BY = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "table", "td", "nav", "header", "footer", "aside", "form"}

# Elements, roles and words in class names or ids that stand for parts around an article.
OTHER_ELEMENTS = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
OTHER_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu submenu breadcrumb breadcrumbs"
    " footer sidebar cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login comment comments disqus"
    " share sharing social related recommended recommendations widget search toolbar pagination pager skip".split()
)
#: Words that stand for the head of a page, or for the title of an article if they are inside it.
HEAD_NAMES = {"header", "masthead", "topbar"}

# A tag that isn't closed ends where the next begins.
_TAG = re.compile(r"""<(?:!--|[!?][^>]*>?|(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>?)""")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Hashes of runs in a part of a host's pages; those of one ``share`` are compared together.
RUNS = "host string, part long, share long, runs array<long>"

Batches = Iterator[pa.RecordBatch]


class Block:
    """A paragraph, heading or other block of text, and where it stands.

    ``inside``: in the page's article; ``other``: in an element named for something else;
    ``place``: a hash of the elements around it.
    """

    __slots__ = ("text", "inside", "other", "place")

    def __init__(self, text: str, inside: bool, other: bool, place: int):
        self.text, self.inside, self.other, self.place = text, inside, other, place


def extract_main_text(pages: DataFrame, length: int = 8) -> DataFrame:
    """The main text of each page of rows ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url`` and ``text``: the blocks of the page's own text, joined by line breaks, with
    character references decoded and white space inside a block made one space.  Removed are parts
    named for something else, and outside the article also blocks inside a run of ``length`` words and tags
    that another page of the host has.  On pages that mark no article, the host's element with most text
    counts as such.

    A null or empty page has an empty text.  Pages without a host are one host's, and pages of equal content are one page
    to the comparison.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("version"))
    outlines = pages.where("html <> ''").mapInArrow(_outlines, "host string, version long, marked boolean, tokens array<int>, begins array<int>, number array<int>, places array<int>, other array<boolean>")
    outlines = saved(outlines.dropDuplicates(["host", "version"]), "page-outlines")

    parts = outlines.groupBy("host").agg(F.ceil(F.sum(F.size("tokens")) / PART_TOKENS).alias("parts"))
    dealt = outlines.join(sized(saved(parts, "host-parts")), "host").withColumn("part", F.pmod("version", F.greatest("parts", F.lit(1))))
    runs = _together(dealt.where("parts > 1").select("host", "part", "parts", "tokens"), "part").mapInArrow(_runs(length), RUNS)
    shared = _together(runs, "share").mapInArrow(_in_several_parts, RUNS).select("host", "part", "runs")
    dealt = dealt.select("host", "part", "version", "marked", "tokens", "begins", "number", "places", "other")
    repeated = _together(dealt.unionByName(shared, allowMissingColumns=True), "part").mapInArrow(
        _repeated(length), "host string, version long, marked boolean, number int, place int"
    )

    sizes = F.transform("begins", lambda b, i: F.coalesce(F.get("begins", i + 1), F.size("tokens")) - b)
    each = outlines.where("not marked").select("host", F.inline(F.arrays_zip(F.col("places").alias("place"), "other", sizes.alias("size")))).where("not other")
    main = each.groupBy("host", "place").agg(F.sum("size").alias("size")).groupBy("host").agg(F.max_by("place", F.struct("size", "place")).alias("main"))
    main = saved(main, "main-places")
    covered = repeated.join(sized(main), "host", "left").where("marked or place <> main")
    covered = saved(covered.groupBy("host", "version").agg(F.collect_list("number").alias("covered")), "repeated-blocks")
    return pages.join(sized(covered, F.size("covered") + 2), ["host", "version"], "left").select("page_id", "url", "html", "covered").mapInArrow(
        _texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    )


def _together(rows: DataFrame, part: str) -> DataFrame:
    """The rows of each part of a host behind each other in one partition."""
    return rows.repartition("host", part).sortWithinPartitions("host", part)


def blocks(page: str) -> list[Block]:
    """The blocks of text of an HTML page, in order.  Elements may be left open."""
    found: list[Block] = []
    pieces: list[str] = []
    # Open elements: name, whether inside an article, whether inside something else, hash of the containers so far,
    # and whether inside a part of a line that isn't the article's.
    stack, opened = [("", False, False, 0, False)], Counter()
    at, end = 0, len(page)

    def finish() -> None:
        if pieces and (text := " ".join("".join(pieces).split())):
            found.append(Block(text, *stack[-1][1:4]))
        pieces.clear()

    def close(name: str) -> None:
        while True:
            top = stack.pop()[0]
            opened[top] -= 1
            if top == name:
                return

    while at < end:
        tag = _TAG.search(page, at)
        said = page[at : tag.start() if tag else end]
        if said and not stack[-1][4]:
            pieces.append(html.unescape(said) if "&" in said else said)
        if not tag:
            break
        at = tag.end()
        if tag[0] == "<!--":
            behind = page.find("-->", at - 2)
            at = behind + 3 if behind >= 0 else end
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SPACES:
            pieces.append(" ")
        elif name not in INLINE and name not in RAW:
            finish()
        if tag[1]:
            if opened[name] > 0:
                close(name)
        elif name in RAW:
            behind = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = behind.end() if behind else end
        elif name not in VOID:
            names = [(attribute.lower(), "".join(values)) for attribute, *values in _NAMES.findall(tag[3])]
            if name in INLINE:
                # Only those with a meaning here are followed, and others of their name, whose ends would be taken for theirs.
                other = _is_other(name, names, stack[-1][1])
                if other or opened[name]:
                    stack.append((name, *stack[-1][1:4], stack[-1][4] or other))
                    opened[name] += 1
                continue
            for kind, outer in ("p", CONTAINERS), (name, CLOSED_BY.get(name, ())):
                if opened[kind] and (kind == "p" or outer) and _is_innermost(kind, stack, outer):
                    close(kind)
            _, inside, other, place, silent = stack[-1]
            if name in CONTAINERS:
                place = crc32(f"{name} {dict(names).get('class', '')}".encode(), place)
            inside = inside or name in ("article", "main") or ("role", "main") in names
            stack.append((name, inside, other or _is_other(name, names, inside), place, silent))
            opened[name] += 1
    finish()
    return found


def _is_innermost(name: str, stack: list[tuple], outer: set[str]) -> bool:
    """Whether an element ``name`` is open with none of the ``outer`` ones inside it."""
    return next(element == name for element, *_ in reversed(stack) if element == name or element in outer or not element)


def _is_other(name: str, names: list[tuple[str, str]], inside: bool) -> bool:
    """Whether an element is named for something that is no part of an article."""
    if name in ("html", "body"):
        return False
    if name in OTHER_ELEMENTS or (name == "header" and not inside):
        return True
    for attribute, value in names:
        if attribute == "hidden" or (attribute == "role" and value.lower() in OTHER_ROLES):
            return True
        for label in value.split() if attribute in ("class", "id") else ():
            words = [w.lower() for w in _WORDS.findall(label)] or [""]
            if words[0] in ("has", "with", "no", "without"):
                continue
            ends = {words[0], words[-1]}
            if ends & OTHER_NAMES or (not inside and ends & HEAD_NAMES):
                return True
    return False


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 64).columns))


def _outlines(batches: Batches) -> Batches:
    """What stands around each page's article, or all of a page that marks none, as numbers for words and places."""
    for batch in batches:
        out = []
        for _, _, page, host, version in _rows([batch]):
            found = blocks(page)
            tokens, begins = [], []
            around = [(k, b) for k, b in enumerate(found) if not b.inside]
            for _, block in around:
                begins.append(len(tokens))
                tokens += [block.place, *(crc32(word.encode("utf-8", "replace")) for word in block.text.split())]
            signed = lambda numbers: np.array(numbers, np.uint32).view(np.int32)
            marked = len(around) < len(found)
            out.append((host, version, marked, signed(tokens), begins, [k for k, _ in around], signed([b.place for _, b in around]), [b.other for _, b in around]))
        if out:
            numbers = pa.list_(pa.int32())
            kinds = [pa.string(), pa.int64(), pa.bool_(), numbers, numbers, numbers, numbers, pa.list_(pa.bool_())]
            names = ["host", "version", "marked", "tokens", "begins", "number", "places", "other"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def suffix_ranks(tokens: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix among all, by its first ``length`` tokens, from ever longer beginnings."""
    rank, width = np.unique(tokens, return_inverse=True)[1], 1
    while width < length:
        step = min(width, length - width)
        behind = np.append(rank[step:], np.full(min(step, len(rank)), -1))
        rank = np.unique(rank * (len(rank) + 1) + behind + 1, return_inverse=True)[1]
        width += step
    return rank


def _run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` tokens, in order."""
    starts = np.arange(max(len(tokens) - length + 1, 0))
    return spans_hash(tokens.astype(np.uint64), starts, starts + length).view(np.int64)


def _run_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["host", "part", "share", "runs"])


def _runs(length: int) -> Callable[[Batches], Batches]:
    """The different runs of each part of a host's pages, dealt by their hashes into as many shares as the host has parts."""

    def find(batches: Batches) -> Batches:
        for (host, part, parts), rows in groupby(_rows(batches), key=lambda r: r[:3]):
            runs = np.unique(np.concatenate([_run_hashes(np.array(r[3], np.int64), length) for r in rows]))
            share = runs % parts
            order = np.argsort(share, kind="stable")
            shares, first = np.unique(share[order], return_index=True)
            if len(runs):
                yield _run_batch([(host, part, k, own) for k, own in zip(shares.tolist(), np.split(runs[order], first[1:]))])

    return find


def _in_several_parts(batches: Batches) -> Batches:
    """Only the runs that several parts of their host have."""
    for _, rows in groupby(_rows(batches), key=lambda r: (r[0], r[2])):
        rows = [(*r[:3], np.array(r[3], np.int64)) for r in rows]
        runs, parts = np.unique(np.concatenate([r[3] for r in rows]), return_counts=True)
        yield _run_batch([(*r[:3], r[3][np.isin(r[3], runs[parts > 1])]) for r in rows])


def _repeated(length: int) -> Callable[[Batches], Batches]:
    """The blocks outside articles that lie in runs which several pages of their host have.

    Rows without a page hold hashes of runs that other parts of the host have too.
    """

    def compare(batches: Batches) -> Batches:
        for (host, _), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            rows = list(rows)
            elsewhere = [np.array(r[-1], np.int64) for r in rows if r[2] is None]
            rows = [r[2:-1] for r in rows if r[2] is not None]
            # A number of its own behind each page keeps runs from going on into the next.
            tokens = np.concatenate([np.append(np.array(r[2], np.int64), (1 << 32) + k) for k, r in enumerate(rows)])
            size = np.array([len(r[2]) + 1 for r in rows])
            page = np.repeat(np.arange(len(rows)), size)
            rank = suffix_ranks(tokens, length)
            suffixes = np.argsort(rank, kind="stable")
            begins = np.flatnonzero(np.diff(rank[suffixes], prepend=-1))
            several = np.minimum.reduceat(page[suffixes], begins) < np.maximum.reduceat(page[suffixes], begins)
            repeated = several[rank]
            if elsewhere:
                runs = _run_hashes(tokens, length)
                repeated[: len(runs)] |= np.isin(runs, np.concatenate(elsewhere))
            change = np.zeros(len(tokens) + length + 1, np.int64)
            starts = np.flatnonzero(repeated)
            change[starts] += 1
            change[starts + length] -= 1
            alone = np.concatenate([[0], np.cumsum(np.cumsum(change)[: len(tokens)] == 0)])  # uncovered tokens so far
            found = []
            for (version, marked, own, first, number, places, other), offset in zip(rows, np.cumsum(size) - size):
                for begin, end, k, place, named in zip(first, [*first[1:], len(own)], number, places, other):
                    if not named and alone[offset + begin + 1] == alone[offset + end]:
                        found.append((host, version, marked, k, place))
            if found:
                kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["host", "version", "marked", "number", "place"])

    return compare


def _texts(batches: Batches) -> Batches:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            texts = []
            for page, covered in zip(rows.column("html").to_pylist(), rows.column("covered").to_pylist()):
                covered = set(covered or ())
                texts.append("\n".join(b.text for k, b in enumerate(blocks(page or "")) if not b.other and (b.inside or k not in covered)))
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
