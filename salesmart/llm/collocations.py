"""Find phrases whose words occur together far more often than chance would have it.

Phrases are counted by sorting suffix pointers, which start at each word and reach as deep as
the longest phrase. Leading word pairs are counted first, over all texts. A suffix with a rare
leading pair is abandoned, and any other ends before its first rare pair. The suffixes left
are routed to tasks by their leading words. There a multikey quicksort splits them word by
word: the size of each equal partition is the count of a phrase, and partitions that are too
small are abandoned before the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import combined, numbered, prepare, store

#: Text that a task reads at a time; equal suffixes in it travel as one row.
CHUNK_BYTES = 8 << 20
#: Suffixes sorted by one task call; a million take about half a gigabyte.
TASK_SUFFIXES = 300_000
#: The most bits of the table that tells frequent pairs (32 MB). If it fills up, more suffixes
#: are sorted in vain; counts stay exact.
MOST_BITS = 1 << 28
_PARTS = 64

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(_CAPITALS + _BREAKS, _CAPITALS.lower() + b"." * len(_BREAKS))


class _Words:
    """The words of some texts in one language, a full stop between pieces."""

    def __init__(self, language: str, texts: list[bytes]):
        self.language = language
        self.words = b".".join(texts).translate(_CLEAN).replace(b".", b" . ").split()
        self.ids = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.real = self.ids != np.uint64(xxhash.xxh64_intdigest(b"."))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """An identifier for each pair of neighbours, and whether one piece holds both."""
        seed = np.uint64(xxhash.xxh64_intdigest(self.language))
        return combined(self.ids[:-1] ^ seed, self.ids[1:]), self.real[:-1] & self.real[1:]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[_Words]:
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"]):
            waiting.setdefault(language, []).append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from (_Words(*item) for item in waiting.items())
                waiting, size = {}, 0
    yield from (_Words(*item) for item in waiting.items())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words, of pairs (by identifier), and of all words (the empty word)."""
    for chunk in _chunks(batches):
        _, first, n = np.unique(chunk.ids[chunk.real], return_index=True, return_counts=True)
        at = np.flatnonzero(chunk.real)[first]
        yield pd.DataFrame({"language": chunk.language, "word": [chunk.words[i].decode() for i in at] + [""],
                            "pair": 0, "n": np.append(n, chunk.real.sum())})
        ids, whole = chunk.pairs()
        ids, n = np.unique(ids[whole], return_counts=True)
        yield pd.DataFrame({"language": None, "word": None, "pair": ids.view(np.int64), "n": n})


def _table(pairs: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits in which the slot of each pair is set."""
    def fill(part: pd.DataFrame) -> pd.DataFrame:
        slots = np.zeros(bits // _PARTS, bool)
        slots[(part["slot"] // _PARTS).to_numpy()] = True
        return pd.DataFrame({"part": part["slot"][:1] % _PARTS, "table": [np.packbits(slots).tobytes()]})

    slot = F.pmod("pair", F.lit(bits)).alias("slot")
    rows = (pairs.select(slot).groupBy(F.col("slot") % _PARTS)
            .applyInPandas(fill, "part long, table binary").collect())
    out = np.zeros((_PARTS, bits // _PARTS // 8), np.uint8)
    for row in rows:
        out[row.part] = np.frombuffer(row.table, np.uint8)
    return out


def _suffixes(table, busy: np.ndarray, longest: int, tasks: int):
    def look_up(ids: np.ndarray) -> np.ndarray:
        bits = table.value
        slot = ids % np.uint64(bits.size * 8)
        part, at = slot % np.uint64(_PARTS), slot // np.uint64(_PARTS)
        return bits[part, at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1 == 1

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            ids, whole = chunk.pairs()
            frequent = np.append(whole & look_up(ids), np.zeros(longest, bool))
            start = np.flatnonzero(frequent)
            depth, suffix = np.ones(len(start), np.int64), ids[start]
            going = np.ones(len(start), bool)
            third = np.zeros(len(start), np.uint64)
            for k in range(longest - 1):
                going &= frequent[start + k]
                depth += going
                if k:
                    word = np.where(going, chunk.ids[np.minimum(start + k + 1, len(chunk.ids) - 1)], np.uint64(0))
                    suffix = combined(suffix, word)
                    third = word if k == 1 else third
            if not len(start):
                continue
            _, first, n = np.unique(suffix, return_index=True, return_counts=True)
            pair = ids[start[first]]
            split = np.isin(pair.view(np.int64), busy)
            route = np.where(split, combined(pair, third[first]), pair) % np.uint64(tasks)
            yield pd.DataFrame({
                "route": route.astype(np.int64), "split": split, "language": chunk.language, "n": n,
                "suffix": [b" ".join(chunk.words[i:i + d]).decode()
                           for i, d in zip(start[first].tolist(), depth[first].tolist())]})
    return rows


def _sort(least: int):
    def phrases(suffixes: pd.DataFrame) -> pd.DataFrame:
        """Multikey quicksort, all partitions of one depth at a time."""
        words = suffixes["suffix"].str.split(" ")
        size, n = words.str.len().to_numpy(), suffixes["n"].to_numpy()
        split = suffixes["split"].to_numpy()
        part = numbered(suffixes["language"])[0]
        rows, out = np.arange(len(suffixes)), []
        words = words.to_numpy()
        for depth in range(1, size.max(initial=0) + 1):
            reach = size[rows] >= depth
            rows, part = rows[reach], part[reach]
            word = numbered(words[i][depth - 1] for i in rows)[0]
            _, first, part = np.unique(part * (len(rows) + 1) + word, return_index=True, return_inverse=True)
            total = np.bincount(part, n[rows], len(first)).astype(np.int64)
            # A pair that is split over tasks has only a part of its count in each.
            enough = (total >= least) | (split[rows[first]] & (depth <= 2))
            if depth > 1:
                out += [(suffixes["language"].iat[i], " ".join(words[i][:depth]), depth, t)
                        for i, t in zip(rows[first[enough]], total[enough])]
            rows, part = rows[enough[part]], part[enough[part]]
        return pd.DataFrame(out, columns=["language", "phrase", "words", "n"])
    return phrases


def phrase_counts(df: DataFrame, text_col: str = "text", language_col: str = "lang",
                  longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases of up to ``longest`` words that occur ``least`` times or more.

    Returns the frequent ones as (language, phrase, words, n), and (language, total) with the
    number of all words. A-Z count as lower case. Phrases end at ``.,;:!?`` and at line ends.
    A null text is empty, and a null language is ``und``. Other columns are ignored.
    """
    spark = df.sparkSession
    prepare(spark)
    texts = df.select(F.coalesce(F.col(language_col), F.lit("und")).alias("language"),
                      F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = store(texts.mapInPandas(_count, "language string, word string, pair long, n long")
                   .groupBy("language", "word", "pair").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | (F.col("word") == "")), "word-counts")
    pairs = counts.where("word IS NULL")
    found, total = pairs.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most 10,000 pairs are this frequent.
    busy = pairs.where(F.col("n") > max(TASK_SUFFIXES, total // 10_000)).select("pair").collect()
    bits = min(max(1 << (16 * found).bit_length(), 1 << 16), MOST_BITS)
    suffixes = texts.mapInPandas(
        _suffixes(spark.sparkContext.broadcast(_table(pairs, bits)), np.array([r.pair for r in busy], np.int64),
                  longest, total // TASK_SUFFIXES + 1),
        "route long, split boolean, language string, n long, suffix string")
    phrases = (suffixes.groupBy("route").applyInPandas(_sort(least), "language string, phrase string, words int, n long")
               .groupBy("language", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    single = counts.where("word != ''").select("language", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    return (store(phrases.unionByName(single), "phrases"),
            counts.where("word = ''").select("language", F.col("n").alias("total")))


def collocations(df: DataFrame, text_col: str = "text", language_col: str = "lang", longest: int = 5,
                 least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    A phrase is cut in two where that explains it best: its count ``a`` times the number of
    words ``n``, over the counts ``l`` and ``r`` of the two parts, times 1000 and rounded down,
    is its ``score``. Ties go to the earlier cut. Phrases that only occur inside a longer one
    are left out. Arithmetic is exact. Returns (language, rank, phrase, a, l, r, n, score); a
    table without frequent phrases gives no rows.
    """
    counts, totals = phrase_counts(df, text_col, language_col, longest, least)
    phrases = counts.where("words > 1")
    word = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(word, start, n), " ")
    inner = (phrases.where("words > 2")
             .select("language", F.col("n").alias("outer"),
                     F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"))
             .groupBy("language", "phrase").agg(F.max("outer").alias("outer")))
    own = (phrases.join(inner, ["language", "phrase"], "left").where("outer IS NULL OR outer < n")
           .select("language", "phrase", "words", F.col("n").alias("a")))
    cuts = (own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("words"))}))
    side = lambda name, count: counts.select("language", F.col("phrase").alias(name), F.col("n").alias(count))
    wide = lambda name: F.col(name).cast("decimal(16,0)")
    score = F.expr("(cast(1000 as decimal(4,0)) * (_a * _n)) div (_l * _r)")
    scored = (cuts.join(side("left", "l"), ["language", "left"]).join(side("right", "r"), ["language", "right"])
              .join(totals.withColumnRenamed("total", "n"), "language")
              .withColumns({"_a": wide("a"), "_n": wide("n"), "_l": wide("l"), "_r": wide("r")})
              .withColumn("score", score)
              .groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("language", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("language", "rank", "phrase", "a", "l", "r", "n", "score"))
