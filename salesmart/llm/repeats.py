"""Find every stretch of text that occurs more than once in a corpus.

A window is a run of ``length`` consecutive elements (bytes or words). The task is to
know, for each window of each document, whether it also starts elsewhere. Sending every
window over the network would move many times the corpus, so windows are put into
buckets that only a few suffixes represent:

1. Each window is assigned the lowest-hashed gram (half a window long) that it holds.
   Equal windows hold the same gram at the same place, so they fall into one bucket.
   Consecutive windows mostly share their gram; such a run of windows is one row.
2. Buckets with a single row hold no repeat and go.
3. The rest are compared by hash: rows whose whole stretch is equal need no further look.
   Only where stretches differ, which is at the ends of repeated passages, are the
   identifiers of the single windows compared.

All windows of one row hold the same gram and so overlap; what they cover is one span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import lowest_positions, rolling, store

#: Stretches compared at once in one task; a gram with more is split by window identifier.
BUCKET_ROWS = 10_000
#: Turns in which stretches are matched, to bound the shuffle files that exist at a time.
TURNS = 4


def _runs(ids: np.ndarray, length: int):
    """Windows of a text, and the runs of them that share their lowest gram."""
    gram = (length + 1) // 2
    grams, windows = rolling(ids, gram), rolling(ids, length)
    at = lowest_positions(grams, length - gram + 1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    return windows, grams[at[first]], first, last


def _stretch_rows(elements: Callable[[bytes], np.ndarray], length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, tag, text in zip(batch["doc"], batch["tag"], batch["text"]):
                ids = elements(text)
                if len(ids) < length:
                    continue
                windows, gram, first, last = _runs(ids, length)
                stretch = rolling(np.stack([windows[first], windows[last]], 1).ravel(), 2)[::2]
                stretch = stretch ^ (last - first).astype(np.uint64)
                n = len(first)
                parts.append((gram.view(np.int64), stretch.view(np.int64), np.full(n, doc),
                              np.full(n, tag, np.int32), first.astype(np.int32),
                              (last - first + 1).astype(np.int32)))
            if parts:
                yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(
                    ("gram", "stretch", "doc", "tag", "start", "windows"), zip(*parts))})
    return rows


def _window_rows(elements: Callable[[bytes], np.ndarray], length: int):
    """The window identifiers of the stretches that must be compared in detail."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                windows = rolling(elements(row.text), length)
                for start, count, gram, stretch, parts in zip(
                        row.starts, row.counts, row.grams, row.stretches, row.parts):
                    ids = windows[start:start + count]
                    part = ids % np.uint64(parts)
                    for k in (range(parts) if parts > 1 else (0,)):
                        offsets = np.flatnonzero(part == k).astype(np.int32)
                        if len(offsets):
                            out.append((gram, k, stretch, row.doc, offsets.tobytes(),
                                        ids[offsets].tobytes()))
            yield pd.DataFrame(out, columns=["gram", "part", "stretch", "doc", "offsets", "ids"])
    return rows


def _compare(earlier_only: bool):
    """Of each stretch in a bucket, the first and last window that others hold too."""
    def found(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.drop_duplicates(["gram", "part", "stretch"])
        ids = np.frombuffer(b"".join(bucket["ids"]), np.uint64)
        offsets = np.frombuffer(b"".join(bucket["offsets"]), np.int32)
        row = np.repeat(np.arange(len(bucket)), bucket["ids"].str.len() // 8)
        doc = bucket["doc"].to_numpy()[row]
        order = np.lexsort((doc, ids))
        new = np.r_[True, ids[order][1:] != ids[order][:-1]]
        group = np.cumsum(new) - 1
        if earlier_only:
            hit = doc[order] > doc[order][new][group]
        else:
            hit = np.bincount(group)[group] > 1
        hits = pd.DataFrame({"row": row[order][hit], "offset": offsets[order][hit]})
        hits = hits.groupby("row")["offset"].agg(["min", "max"])
        held = bucket.iloc[hits.index]
        return pd.DataFrame({"gram": held["gram"].to_numpy(), "stretch": held["stretch"].to_numpy(),
                             "low": hits["min"].to_numpy(), "high": hits["max"].to_numpy()})
    return found


def repeated_spans(docs: DataFrame, elements: Callable[[bytes], np.ndarray], length: int,
                   earlier_only: bool = False) -> DataFrame:
    """Spans covered by windows that also start elsewhere in the corpus.

    ``docs`` has the columns of ``common.keyed``; ``elements`` turns a text into one
    identifier per byte or word. With ``earlier_only`` a window counts only if a document
    with a smaller id holds it. Returns (doc, tag, spans): each span is
    ``start * 2**32 + end``, in elements; spans of a text may overlap and are unordered.
    Texts without a repeat have no row.
    """
    stretches = store(docs.mapInPandas(
        _stretch_rows(elements, length),
        "gram long, stretch long, doc long, tag int, start int, windows int"), "stretches")
    shared = []
    for turn in range(TURNS):
        some = stretches.where(F.pmod("gram", F.lit(TURNS)) == turn)
        twice = some.groupBy("gram").count().where("count > 1")
        shared.append(store(some.join(twice, "gram", "left_semi"), "shared-stretches"))
    stretches = reduce(DataFrame.unionByName, shared)

    kinds = stretches.groupBy("gram", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "tag", "start", "windows")).alias("first"))
    kinds = store(kinds, "stretch-kinds")
    mixed = (kinds.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
             .select("gram", "n", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("parts")))
    wanted = (kinds.join(mixed, "gram").groupBy("first.doc", "first.tag").agg(
        *(F.collect_list(c).alias(name) for c, name in (
            ("first.start", "starts"), ("first.windows", "counts"), ("gram", "grams"),
            ("stretch", "stretches"), ("parts", "parts")))))
    windows = docs.join(wanted, ["doc", "tag"]).mapInPandas(
        _window_rows(elements, length),
        "gram long, part int, stretch long, doc long, offsets binary, ids binary")
    # One task call handles many small buckets; equal windows always share gram and part.
    calls = mixed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BUCKET_ROWS + 1
    ends = (windows.groupBy(F.pmod(F.xxhash64("gram", "part"), F.lit(calls))).applyInPandas(
        _compare(earlier_only), "gram long, stretch long, low int, high int")
        .groupBy("gram", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    ends = store(ends, "stretch-ends")

    whole = F.col("first.doc") < F.col("doc") if earlier_only else F.col("times") > 1
    kinds = kinds.select("gram", "stretch", "times", "first").join(ends, ["gram", "stretch"], "left")
    if not earlier_only:
        kinds = kinds.where("times > 1 OR low IS NOT NULL")
    low = F.when(whole, F.lit(0)).otherwise(F.col("low"))
    high = F.when(whole, F.col("windows") - 1).otherwise(F.col("high"))
    span = (F.shiftleft((F.col("start") + low).cast("long"), 32)
            + F.col("start") + high + F.lit(length))
    return (stretches.join(kinds, ["gram", "stretch"]).withColumn("span", span)
            .where("span IS NOT NULL").groupBy("doc", "tag")
            .agg(F.collect_list("span").alias("spans")))


def covered(spans: np.ndarray | None, n: int) -> np.ndarray:
    """Mark the elements that the spans cover."""
    if spans is None or not len(spans):
        return np.zeros(n, bool)
    spans = np.asarray(spans, np.int64)
    edges = (np.bincount(spans >> 32, minlength=n + 1)
             - np.bincount(spans & 0xFFFFFFFF, minlength=n + 1))
    return np.cumsum(edges)[:n] > 0
