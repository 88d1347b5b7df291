"""Extract the main text of web pages by the template that pages of one host share.

Pages of a host are compared in groups. Tags that occur equally often on every page of a
group form a class: a template prints them together. A class is valid if its tags keep one
order and never straddle the tags of another class; valid classes nest into the template of
the group. What lies between its tags are slots, and the main text fills some of them.

A class, id or role names what a part of a page is for. Parts that stand apart from the
article, such as menus, adverts or reader comments, are left out wherever they lie.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import prepare

#: A host's pages are compared in groups of this many pages, or fewer if they are long.
GROUP_PAGES, GROUP_CHARACTERS = 50, 8 << 20
#: Hosts with more than this part of all pages are spread over tasks; so there are fewer of them.
LARGE_HOSTS = 10_000
#: Pages of a group that a class must occur on.
SUPPORT = 3

_TAG = re.compile(r"""(?s)<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)|<[!?/][^>]*>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not break a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that end where the next one of their kind starts.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Elements whose content is no markup.
RAW = frozenset("script style title textarea noscript iframe template".split())
#: Elements that are never part of an article.
APART = frozenset("nav footer aside form button select dialog menu head svg audio video object".split()) | RAW
#: Names of classes, ids and roles that set a part of a page apart from the article.
APART_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer footer login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split())
#: Names of parts in which readers write.
READER_NAMES = frozenset("comment comments disqus discussion replies reply respond".split())


def _mark(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role: ``div ad top``."""
    if "=" not in attributes:
        return tag
    words = [w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)]
    return " ".join([tag, *words])


def parse(html: str) -> list[tuple[str, str]]:
    """A page as (mark, text) pairs in order: text has no mark, an end tag's starts with ``/``.

    End tags carry the mark of the element that they end, and those that end none are
    dropped. ``br`` and tags between blocks also leave a space in the text.
    """
    out: list[tuple[str, str]] = []
    opened: list[str] = []
    at = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            out.append(("", unescape(html[at:tag.start()])))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            out.append(("", " "))
        if tag[1]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i].split(" ", 1)[0] == name), None)
            if depth is not None:
                out.append(("/" + opened[depth], ""))
                del opened[depth:]
            continue
        if name in VOID:
            continue
        mark = _mark(name, tag[3])
        if name in RAW:
            end = re.compile(f"(?i)</{name}[^>]*>").search(html, at)
            out += [(mark, ""), ("/" + mark, "")]
            at = end.end() if end else len(html)
            continue
        if name in UNCLOSED:
            depth = len(opened) - 1
            while depth >= 0 and opened[depth].split(" ", 1)[0] in INLINE:
                depth -= 1
            if depth >= 0 and opened[depth].split(" ", 1)[0] == name:
                out.append(("/" + opened[depth], ""))
                del opened[depth:]
        opened.append(mark)
        out.append((mark, ""))
    if at < len(html):
        out.append(("", unescape(html[at:])))
    return out


def template(pages: list[list[str]]) -> frozenset[str]:
    """The marks of the template that pages, given as lists of marks, have in common."""
    vectors: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, marks in enumerate(pages):
        for mark, n in Counter(marks).items():
            vectors[mark].append((i, n))
    classes = defaultdict(list)
    for mark, vector in vectors.items():
        if len(vector) >= min(SUPPORT, len(pages)):
            classes[tuple(vector)].append(mark)
    # Classes on the most pages come first, of these the ones that occur least often.
    ordered = sorted(classes.items(), key=lambda c: (-len(c[0]), sum(n for _, n in c[0]), c[1]))
    chosen: set[str] = set()
    for vector, marks in ordered:
        if _fits(pages, vector, set(marks), chosen):
            chosen.update(marks)
    return frozenset(chosen)


def _fits(pages: list[list[str]], vector: tuple[tuple[int, int], ...], own: set[str], outer: set[str]) -> bool:
    """Whether a class repeats one order of its marks, always inside the same slot of ``outer``.

    The first class has no outer one, so its order alone decides.
    """
    order, slot = None, None
    for i, n in vector:
        found, last = [], ""
        for mark in pages[i]:
            if mark in own:
                if len(found) % len(own) == 0:
                    if slot is not None and slot != last:
                        return False
                    slot = last
                elif last != slot:
                    return False
                found.append(mark)
            elif mark in outer:
                last = mark
        order = order or found[:len(own)]
        if found != order * n:
            return False
    return True


def _apart(mark: str, in_article: bool) -> str:
    """Why an element stands apart: ``always``, ``unless`` an article starts in it, or not at all."""
    tag, *names = mark.split(" ")
    if tag in APART or not READER_NAMES.isdisjoint(names):
        return "always"
    if tag in ("html", "body", "main", "article"):
        return ""
    if tag == "header" or "header" in names:
        return "" if in_article else "unless"
    return "" if APART_NAMES.isdisjoint(names) else "unless"


def _texts(page: list[tuple[str, str]], shared: frozenset[str]) -> list[tuple[str, bool, bool, str]]:
    """Text outside of parts that stand apart, as (slot, in an article, in a link, text).

    A slot is named by the template's mark before it. Markup within a slot may be broken:
    an article that starts ends any part that was left open, except those that never hold one.
    """
    out, opened, slot = [], [], ""
    closed, article, link = 0, 0, 0
    for mark, text in page:
        if not mark:
            if not closed:
                out.append((slot, article > 0, link > 0, text))
            continue
        if mark in shared:
            slot = mark
        if mark[0] != "/":
            tag = mark.split(" ", 1)[0]
            why = _apart(mark, article > 0)
            if tag in ("article", "main") and not why:
                opened = [(m, "" if w == "unless" else w) for m, w in opened]
            opened.append((mark, why))
        else:
            at = len(opened) - 1
            while opened[at][0] != mark[1:]:
                at -= 1
            del opened[at:]
        closed = sum(w != "" for _, w in opened)
        article = sum(m.split(" ", 1)[0] in ("article", "main") for m, _ in opened)
        link = sum(m.split(" ", 1)[0] == "a" for m, _ in opened)
    return out


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of each of some pages that may share a template.

    Slots that mostly lie in an ``article`` or ``main`` element hold the article, also on pages
    where broken markup ends that element early. On pages without such an element every slot
    counts but those that hold links for the most part, or the same text on every page.
    """
    pages = [parse(h) for h in htmls]
    shared = template([[m for m, _ in page if m] for page in pages])
    found = [_texts(page, shared) for page in pages]
    size, inside, linked, variants = Counter(), Counter(), Counter(), defaultdict(set)
    for texts in found:
        filled = defaultdict(list)
        for slot, article, link, text in texts:
            n = len(text.strip())
            size[slot] += n
            inside[slot] += n * article
            linked[slot] += n * link
            filled[slot].append(text)
        for slot, parts in filled.items():
            variants[slot].add(" ".join("".join(parts).split()))
    articles = {s for s in size if 2 * inside[s] > size[s]}
    data = {s for s in size if 2 * linked[s] <= size[s] and (len(pages) < SUPPORT or len(variants[s]) > 1)}
    out = []
    for texts in found:
        in_article = any(article and text.strip() for _, article, _, text in texts)
        kept = (text if (article or slot in articles if in_article else slot in data) else " "
                for slot, article, _, text in texts)
        out.append(" ".join("".join(kept).split()))
    return out


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
            to: str = "main_text") -> DataFrame:
    """Add the main text of each page; an existing column ``to`` is replaced.

    Character references are decoded, and white space becomes one space, between blocks too.
    A null html counts as empty, and an empty page has an empty text. Pages without a host
    are compared with each other. Repeated rows all stay.

    Pages come to a task ordered by host and are compared a group at a time, so neither a
    large host nor long pages fill it. A broken page spoils the template of its group only. The
    largest hosts are spread over tasks.
    """
    prepare(pages.sparkSession)
    columns = [c for c in pages.columns if c != to]
    plain = pages.select(columns).toDF(*[f"c{i}" for i in range(len(columns))])
    page_id, url, html = (f"c{columns.index(c)}" for c in (id_col, url_col, html_col))
    host = F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))).alias("host")
    most = max(pages.count() // LARGE_HOSTS, 10 * GROUP_PAGES)
    large = plain.groupBy(host).count().where(F.col("count") > most)
    spots = F.coalesce(F.ceil(F.col("count") / most), F.lit(1))
    dealt = (plain.select("*", host, F.xxhash64(page_id, html).alias("dice")).join(F.broadcast(large), "host", "left")
             .withColumn("spot", F.pmod("dice", spots)).drop("count")
             .repartition("host", "spot").sortWithinPartitions("host", "spot", "dice"))
    schema = plain.withColumn("text", F.lit("")).schema

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, html):
            found = main_texts([text or "" for text in group[html].to_pylist()])
            yield from group.select(schema.names[:-1]).append_column("text", pa.array(found, pa.string())).to_batches()

    return dealt.mapInArrow(texts, schema).toDF(*columns, to)


def _groups(batches: Iterator[pa.RecordBatch], html: str) -> Iterator[pa.Table]:
    """Ordered pages in groups of one host; the last group of a batch may go on in the next."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        frame = table.select(["host", "spot"]).to_pandas().assign(size=pc.utf8_length(table[html]).fill_null(0))
        of_host = frame.groupby(["host", "spot"])
        limits = [of_host.cumcount() // GROUP_PAGES, of_host["size"].cumsum() // GROUP_CHARACTERS]
        ends = frame.groupby(["host", "spot", *limits], sort=False).size().cumsum().tolist()
        groups = [table.slice(start, end - start) for start, end in zip([0, *ends], ends)]
        yield from groups[:-1]
        rest = groups[-1].to_batches() if groups else []
    if rest:
        yield pa.Table.from_batches(rest)
