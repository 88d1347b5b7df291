"""Group documents whose word shingles overlap strongly (an exact similarity join).

Candidates come from prefixes. Each set lists its shingles rarest first; two similar sets
share several shingles within the first part of their lists. So only that part is
compared, and a set that shares too few of its prefix with any other set is settled. So is
a set of which too little, taken whole, occurs in others: it only holds a common passage.
What remains falls into small families of sets that are of like size and share rare shingles.

Within a family the join uses relations between sets. An index lists the positions of the
sets that hold a shingle, ordered by set size, so blocks of sets too small or too large
are skipped. The overlaps of one set with all others are not counted anew: they derive
from those of a highly similar set that was just answered, by the few shingles in which
the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import NO_ID, keyed, original_id, rolling, store, word_ids
from salesmart.operators.graph import components

#: Slots of the table that tells common shingles from rare ones (256 kB once broadcast).
SLOTS = 1 << 18
#: Shingles that one task holds at a time (about 300 MB of its Python process).
TASK_SHINGLES = 2_000_000
#: Sets of a split family that every one of its tasks sees.
PIVOTS = 32


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct identifiers of all runs of ``words`` words, ASCII case ignored.

    A shorter text is one shingle; a text without words has none.
    """
    ids = word_ids(text.lower())
    if len(ids) >= words:
        return np.unique(rolling(ids, words))
    return rolling(ids, len(ids)) ^ np.uint64(len(ids)) if len(ids) else ids


def _common(docs: DataFrame, words: int) -> np.ndarray:
    """For each slot of shingle identifiers, how far above the mean its use is.

    Counts cover all documents. The result has a fixed size; it orders shingles, and any
    order gives the same links.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            ids = [shingles(text, words) for text in batch["text"]]
            total += np.bincount((np.concatenate(ids) % np.uint64(SLOTS)).astype(np.int64),
                                 minlength=SLOTS)
        if total.any():
            yield pd.DataFrame({"part": range(64), "counts": [x.tobytes() for x in np.split(total, 64)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in part["counts"])
        return pd.DataFrame({"part": part["part"][:1], "counts": [total.tobytes()]})

    rows = (docs.select("text").mapInPandas(count, "part int, counts binary")
            .groupBy("part").applyInPandas(add, "part int, counts binary").collect())
    if not rows:
        return np.zeros(SLOTS, np.uint8)
    total = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)])
    return np.clip(4 * np.log2(np.maximum(total / max(total.mean(), 1), 1)), 0, 255).astype(np.uint8)


def _shared_least(n: int) -> int:
    """Prefix shingles that sets of ``n`` shingles share at least with a similar set of that size."""
    return (n + 19) // 20


def _set_rows(common: np.ndarray, words: int, percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, tag, text in zip(batch["doc"], batch["tag"], batch["text"]):
                ids = shingles(text, words)
                n = len(ids)
                order = np.lexsort((ids, common[(ids % np.uint64(SLOTS)).astype(np.int64)]))
                prefix = n - -(-n * percent // 100) + _shared_least(n)
                out.append((doc, tag, n, _shared_least(-(-n * percent // 100)),
                            xxhash.xxh3_128_digest(ids.tobytes()),
                            ids[order[:prefix]].view(np.int64)))
            yield pd.DataFrame(out, columns=["doc", "tag", "n", "need", "digest", "prefix"])
    return rows


def _meet(tokens: np.ndarray, codes: np.ndarray, link: bool) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Find the sets that share shingles, and what others need to know of these.

    Returns (code, value) pairs: with ``link``, the least code that a shared shingle leads
    to, else how many shared shingles a set has. The other results are the places of one
    entry for each shingle, and the code to pass on with it. When counting, that is 0 once
    all holders of the shingle are counted.
    """
    order = np.argsort(tokens, kind="stable")
    ordered = tokens[order]
    start = np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])))
    size = np.diff(np.append(start, len(ordered)))
    shared = np.repeat(size > 1, size)
    held = codes[order]
    least = np.minimum.reduceat(held, start) if len(start) else held
    if link:
        pairs = pd.DataFrame({"code": held[shared], "value": np.repeat(least, size)[shared]}).drop_duplicates()
        return pairs, order[start], least
    code, count = np.unique(held[shared & (held != 0)], return_counts=True)
    return pd.DataFrame({"code": code, "value": count}), order[start], np.where(size > 1, 0, held[start])


def _shared(sets: DataFrame, n_tokens: int, link: bool, words: int = 0) -> DataFrame:
    """(code, value) pairs of ``_meet`` over all sets, given as (code, tokens) or (code, text).

    Each task first settles the shingles that its own sets share and passes on one entry for
    each shingle. So a shingle that very many sets hold reaches the next task once from each
    task, not once from each set. Entries travel as packed arrays, a few bytes each.
    """
    buckets = n_tokens // TASK_SHINGLES + 8

    def deal(tokens: list[np.ndarray], codes: list[int]) -> pd.DataFrame:
        token = np.concatenate(tokens).astype(np.int64, copy=False)
        found, at, passed = _meet(token, np.repeat(np.array(codes, np.int64), [len(x) for x in tokens]), link)
        back = np.argsort(at)  # entries of one set stay together, which compresses well
        token, passed = token[at[back]], passed[back]
        bucket = token.view(np.uint64) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(1, buckets, dtype=np.uint64))
        rows = pd.DataFrame({"bucket": np.arange(buckets, dtype=np.int32),
                             "tokens": [x.tobytes() for x in np.split(token[order], cuts)],
                             "codes": [x.tobytes() for x in np.split(passed[order], cuts)],
                             "found": [x.to_numpy(np.int64).tobytes() for x in
                                       (found.iloc[i::buckets] for i in range(buckets))]})
        return rows[(rows["tokens"] != b"") | (rows["found"] != b"")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, codes, held = [], [], 0
        for batch in batches:
            for code, value in zip(batch["code"], batch.iloc[:, 1]):
                tokens.append(shingles(value, words).view(np.int64) if words else value)
                codes.append(code)
                held += len(tokens[-1])
                if held >= TASK_SHINGLES:
                    yield deal(tokens, codes)
                    tokens, codes, held = [], [], 0
        if tokens:
            yield deal(tokens, codes)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        token, code, found = (np.frombuffer(b"".join(rows[x]), np.int64) for x in ("tokens", "codes", "found"))
        return pd.concat([pd.DataFrame(found.reshape(-1, 2), columns=["code", "value"]), _meet(token, code, link)[0]])

    packed = sets.mapInPandas(pack, "bucket int, tokens binary, codes binary, found binary")
    return packed.groupBy("bucket").applyInPandas(join, "code long, value long")


def _family_keys(percent: int):
    """Column: keys of which similar sets share at least one, from ``prefix`` and ``n``.

    A key is a rare shingle together with a band of set sizes. The sizes of similar sets lie
    in one band or in neighbouring ones, so each set takes the keys of its own and of the next.
    Without the bands, passages that short and long texts share would chain most sets together.
    """
    width = max(math.log(100 / percent), 0.01) * 1.0001  # a little wider, so that rounding loses no link
    rare = F.slice("prefix", F.lit(1), (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    band = F.floor(F.log("n") / width)
    return F.concat(F.transform(rare, lambda x: F.xxhash64(x, band)), F.transform(rare, lambda x: F.xxhash64(x, band + 1)))


def _total(sets: DataFrame, size: str) -> int:
    return sets.agg(F.sum(size)).first()[0] or 0


def similar_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets by connected similarity: equal labels, one chain of similar pairs.

    ``sets`` must be ordered by size. Every pair whose sizes allow it is decided exactly.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(token, np.cumsum(sizes)[:-1])
    keys = np.sort(token * m + np.repeat(np.arange(m), sizes))
    held_by = keys % m

    def overlaps(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``tokens`` each set in positions [low, high) holds."""
        start, end = np.searchsorted(keys, tokens * m + low), np.searchsorted(keys, tokens * m + high)
        length = end - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(held_by[at] - low, minlength=high - low)

    label, waiting = np.arange(m), np.ones(m, bool)
    low_of = np.searchsorted(sizes, -(-sizes * percent // 100))
    high_of = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    x, counts, low, high = -1, None, 0, 0
    for _ in range(m):
        y = x
        if x >= 0:
            near = np.where(waiting[low:high], counts, -1)
            y = low + int(near.argmax())
            y = y if waiting[y] and counts[y - low] * 2 > sizes[y] else -1
        if y < 0:
            y = int(waiting.argmax())
            counts = overlaps(own[y], low_of[y], high_of[y])
        else:
            a, b = max(low, low_of[y]), min(high, high_of[y])
            more = np.setdiff1d(own[y], own[x], assume_unique=True)
            less = np.setdiff1d(own[x], own[y], assume_unique=True)
            counts = np.concatenate((
                overlaps(own[y], low_of[y], a) if low_of[y] < a else [],
                counts[a - low:b - low] + overlaps(more, a, b) - overlaps(less, a, b),
                overlaps(own[y], b, high_of[y]) if b < high_of[y] else [])).astype(np.int64)
        x, low, high = y, low_of[y], high_of[y]
        waiting[x] = False
        linked = counts * (100 + percent) >= percent * (sizes[low:high] + sizes[x])
        merged = np.unique(label[low:high][linked])
        if len(merged) > 1:
            label[np.isin(label, merged)] = merged[0]
    return label


def _family_links(words: int, percent: int):
    def links(families: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([link(x) for _, x in families.groupby(["family", "block"])])

    def link(family: pd.DataFrame) -> pd.DataFrame:
        family = family.drop_duplicates(["doc", "tag"])
        sets = [shingles(text, words) for text in family["text"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        label = similar_labels([sets[i] for i in order], percent)
        doc = family["doc"].to_numpy()[order]
        return pd.DataFrame({"a": doc, "b": pd.Series(doc).groupby(label).transform("min")})
    return links


def near_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 5, percent: int = 75) -> DataFrame:
    """Find groups of documents linked by a Jaccard similarity of ``percent`` % or more.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable through links. No link is lost, also within groups of any size.

    A text without words has no shingles and links with nothing. Rows that share an id
    count as one document with several texts. Rows without an id link with nothing and
    have a null component. Other columns are ignored.
    """
    docs = keyed(df, id_col, text_col)
    sets = store(docs.mapInPandas(
        _set_rows(_common(docs, words), words, percent),
        "doc long, tag int, n long, need long, digest binary, prefix array<long>"), "sets")
    named = sets.where((F.col("n") > 0) & (F.col("doc") != NO_ID))
    # Codes (never 0) only choose what to compare. Two sets with one code are compared once more, not lost.
    firsts = store(named.groupBy("digest").agg(F.min(F.struct("doc", "tag", "n", "need")).alias("first"))
                   .select("digest", "first.*", F.xxhash64("digest").bitwiseOR(F.lit(1)).alias("code")), "distinct-sets")
    prefixes = named.select("doc", "tag", "prefix")

    def enough(shared: DataFrame, least) -> DataFrame:
        counts = shared.groupBy("code").agg(F.sum("value").alias("count"))
        return firsts.join(counts, "code").where(F.col("count") >= least).drop("count", "digest")

    some = store(enough(_shared(prefixes.join(firsts, ["doc", "tag"]).select("code", "prefix"),
                                _total(sets, F.size("prefix")), link=False), F.col("need")), "prefix-shared")
    some = store(enough(_shared(docs.join(some, ["doc", "tag"]).select("code", "text"),
                                _total(some, "n"), link=False, words=words),
                        F.ceil(F.col("n") * percent / 100)), "mostly-shared")
    families = components(_shared(prefixes.join(some, ["doc", "tag"]).select("code", _family_keys(percent).alias("keys")),
                                  _total(some, "n"), link=True), "code", "value")
    members = store(_blocks(some.join(families, some["code"] == families["node"])
                            .select("doc", "tag", "n", F.col("component_id").alias("family"))), "families")
    links = _compare(docs, members, words, percent)
    equal = (named.select("digest", F.col("doc").alias("a")).join(firsts.select("digest", F.col("doc").alias("b")), "digest")
             .where("a != b").select("a", "b"))
    labels = components(links.unionByName(equal), "a", "b")
    split = members.where("blocks > 1")
    if split.take(1):
        rest = _unsettled(split, labels)
        more = _compare(docs, rest, words, percent)
        labels = components(labels.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
                            .unionByName(more), "a", "b")
    return (sets.join(labels, sets["doc"] == labels["node"], "left")
            .select(original_id().alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", original_id()).alias("component_id")))


def _blocks(members: DataFrame) -> DataFrame:
    """Split families too large for one task; each block also gets the family's pivots.

    A family that fits has one block. Returns (doc, tag, family, block, blocks).
    """
    size = members.groupBy("family").agg(
        F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("rows"))
    placed = members.join(size, "family").withColumn("dice", F.pmod(F.xxhash64("doc"), F.lit(1 << 30)))
    pivot = (F.col("blocks") > 1) & (F.col("dice") < F.lit(float(PIVOTS << 30)) / F.col("rows"))
    own = F.array(F.pmod("dice", F.col("blocks")).cast("int"))
    return placed.select("doc", "tag", "n", "family", "blocks", F.explode(
        F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("block"))


def _unsettled(split: DataFrame, labels: DataFrame) -> DataFrame:
    """Tasks that compare what the pivots did not join to a family's largest group.

    Two sets that no task has compared lie in different blocks. If they are in different
    groups, one of them is outside the largest group; those sets meet every block.
    """
    held = split.join(labels, split["doc"] == labels["node"]).drop("node")
    largest = (held.groupBy("family", "component_id").count().groupBy("family")
               .agg(F.max(F.struct("count", "component_id"))["component_id"].alias("main")))
    rest = held.join(largest, "family").where("component_id != main").select("doc", "tag", "n", "family", "blocks")
    rest = rest.distinct()
    chunks = rest.groupBy("family").agg(F.ceil(F.count("*") / 1000).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("chunks")).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = (rest.join(chunks, "family").withColumn("chunk", chunk).select(
        "doc", "tag", "n", "family", "chunk", "chunks", every("blocks").alias("block")))
    others = split.join(chunks, "family").select(
        "doc", "tag", "n", "family", every("chunks").alias("chunk"), "chunks", "block")
    return queries.unionByName(others).select(
        "doc", "tag", "n", "family", (F.col("block") * F.col("chunks") + F.col("chunk")).alias("block"))


def _compare(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Link the similar sets within each block of a family."""
    texts = docs.join(members.select("doc", "tag", "family", "block"), ["doc", "tag"])
    calls = _total(members, "n") * 4 // TASK_SHINGLES + 1  # one task call handles many small families
    return store(texts.groupBy(F.pmod(F.xxhash64("family", "block"), F.lit(calls))).applyInPandas(
        _family_links(words, percent), "a long, b long"), "links")
