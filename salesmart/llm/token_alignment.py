"""Align the tokens that two tokenizers make of the same texts.

Documents are dealt out by their full text, so each distinct text is encoded and aligned once,
however many copies it has. Byte offsets at which a token of both sides ends cut a text into
groups; within a group every token of one side is linked to every token of the other. How
many documents link a pair of ids weighs each distinct text by its number of copies, and the
measures are joined back to all documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import numbered, prepare, store

#: Text that a task aligns at a time.
CHUNK_CHARACTERS = 3 << 20
#: Tasks among which copies of a very common text are dealt.
SPOTS = 64
#: Pairs of ids whose counts are sent to the tasks at a time (16 bytes each). Their number is
#: bounded by the two vocabularies, not by the texts; more pairs take more passes.
TABLE_PAIRS = 4_000_000
#: How byte-level vocabularies of this kind cut a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: A single space between other characters, and a space at either end or next to white space.
_SPACE, _OTHER_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r" (?:(?<=\s )|(?<=^ )|(?=\s)|\Z)")


def words_of(text: str) -> list[str]:
    """A text cut at single spaces between other characters."""
    return _SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


@dataclass(frozen=True)
class Tokens:
    """A tokenizer: how to load its encoder, and the bytes of each id.

    ``word_by_word`` says that a single space between other characters always starts a token,
    whatever surrounds it.
    """

    load: Callable[[], Callable[[list[str]], list[list[int]]]]
    table: tuple[bytes, ...]
    word_by_word: bool = False

    def __getstate__(self):
        return {name: self.__dict__[name] for name in self.__dataclass_fields__}

    @cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        return self.load()

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(b) for b in self.table], np.int64)

    def names(self, end: str) -> list[bytes]:
        """Each id as a decimal number, followed by ``end``."""
        return [f"{i}{end}".encode() for i in range(len(self.table))]


def byte_level_tokens(path: str, pattern: str = WORD_PATTERN) -> Tokens:
    """The byte-level BPE vocabulary of a ``tokenizer.json`` file, applied to a space and the text.

    Merges rank as their ids do. Special tokens are left out, so their strings are plain text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["id"] for t in model.get("added_tokens", ())}
    # Printable bytes stand for themselves, the others for characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if i not in special}
    table = dict(zip(ranks.values(), ranks))
    return Tokens(partial(_byte_level_encoder, ranks, pattern), tuple(table.get(i, b"") for i in range(max(table) + 1)), pattern == WORD_PATTERN)


def _byte_level_encoder(ranks: dict[bytes, int], pattern: str):
    import tiktoken
    encoding = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + text) for text in texts]


def piece_tokens(path: str) -> Tokens:
    """The vocabulary of a SentencePiece model file, which itself puts a space before a text."""
    import sentencepiece
    with open(path, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)

    def data(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    table = tuple(map(data, range(model.vocab_size())))
    return Tokens(partial(_piece_encoder, proto), table, not any(b" " in t.lstrip(b" ") for t in table))


def _piece_encoder(proto: bytes):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    return lambda texts: model.encode(texts, num_threads=1)


def _faithful(ids: np.ndarray, n: np.ndarray, tokens: Tokens, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text, ``n`` of them, have its very bytes."""
    data = list(map(tokens.table.__getitem__, ids.tolist()))
    end = np.cumsum(n)
    if (b"".join(data) == b"".join(texts)
            and (np.append(0, np.cumsum(tokens.sizes[ids]))[end] == np.cumsum([len(t) for t in texts])).all()):
        return np.ones(len(texts), bool)
    return np.array([b"".join(data[j - i:j]) == text for i, j, text in zip(n.tolist(), end.tolist(), texts)])


class Aligner:
    """Aligns texts; holds what two tokenizers need for it."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.names = np.array(a.names(",") + a.names("|") + b.names(",") + b.names(";"), object)
        self.by_word = a.word_by_word and b.word_by_word

    def _parts(self, texts: list[str]):
        """Align parts of texts: whether it worked, counts, groups as text, and links by part."""
        raw, sides, good = [b" " + text.encode() for text in texts], [], np.ones(len(texts), bool)
        for tokens in (self.a, self.b):
            found = tokens.encode(texts)
            n = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, n.sum())
            good &= _faithful(ids, n, tokens, raw)
            sides.append((ids, n))
        (left, n_a), (right, n_b) = ((ids[np.repeat(good, n)], n * good) for ids, n in sides)
        end_a, end_b = np.cumsum(self.a.sizes[left]), np.cumsum(self.b.sizes[right])
        # The last tokens of each group: both sides end there.
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        after_a, after_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        part_of = np.repeat(np.arange(len(texts)), n_a)[last_a]

        # A group's ids of one side come first, then those of the other.
        place = np.empty(len(left) + len(right), np.int64)
        place[np.arange(len(left)) + np.append(0, after_b)[group_a]] = left + last_a * len(self.a.table)
        place[np.arange(len(right)) + after_a[group_b]] = (
            right + last_b * len(self.b.table) + 2 * len(self.a.table))
        names, ends = self.names[place].tolist(), np.cumsum(n_a + n_b).tolist()
        groups = np.array([b"".join(names[i:j]) for i, j in zip([0, *ends], ends)] + [None], object)[:-1]
        counts = np.stack([n_a, n_b, np.bincount(part_of, minlength=len(texts))])
        return good, counts, groups, _links(left, group_a, right, group_b, part_of)

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: its counts, the hash of its groups, and its links.

        Links are distinct pairs of ids as ``a << 32 | b`` in order, and how often each occurs.
        Where no token of either side crosses a single space, equal words are aligned once.
        """
        words = [words_of(text) if self.by_word else [text] for text in texts]
        size = np.array([len(w) for w in words])
        word, known = numbered(chain.from_iterable(words))
        good, counts, groups, (part, pair, times) = self._parts(known)
        start = np.cumsum(size) - size
        good = np.logical_and.reduceat(good[word], start) & np.array([text != "" for text in texts])
        counts = np.add.reduceat(counts[:, word], start, axis=1) * good
        hashes = [hashlib.sha256(b"".join(groups[word[i:i + n]].tolist())[:-1]).hexdigest() if ok else ""
                  for i, n, ok in zip(start.tolist(), size.tolist(), good.tolist())]

        text_of = np.repeat(np.arange(len(texts)), size)
        word, text_of = word[good[text_of]], text_of[good[text_of]]
        held = np.bincount(part, minlength=len(known))
        width, at = held[word], _ranges((np.cumsum(held) - held)[word], held[word])
        text, pair, times = _summed(np.repeat(text_of, width), pair[at], times[at])
        at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        total = np.append(0, np.cumsum(times))
        return pd.DataFrame({
            "n_a": counts[0], "n_b": counts[1], "n_groups": counts[2],
            "n_links": total[at[1:]] - total[at[:-1]], "groups_sha256": hashes,
            "pairs": [_pack(pair[i:j]) for i, j in zip(at, at[1:])],
            "times": [_pack(times[i:j]) for i, j in zip(at, at[1:])]})


def _ranges(start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``width`` of them."""
    return np.repeat(start - np.cumsum(width) + width, width) + np.arange(width.sum())


def _once(side: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id once per group: the groups, the ids, and how often each occurs."""
    key, n = np.unique(group << 32 | side, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, n


def _links(left, group_a, right, group_b, part_of) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs by part, with the number of times they are linked.

    Ids that repeat within a group are multiplied, not listed, so long runs stay small.
    """
    ga, ia, ca = _once(left, group_a)
    gb, ib, cb = _once(right, group_b)
    held = np.bincount(gb, minlength=len(part_of))
    one = np.repeat(np.arange(len(ga)), held[ga])
    other = _ranges((np.cumsum(held) - held)[ga], held[ga])
    return part_of[ga[one]], ia[one] << 32 | ib[other], ca[one] * cb[other]


def _summed(text: np.ndarray, pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once per text, in order."""
    b = pair & 0xFFFFFFFF
    key = (text * ((pair >> 32).max(initial=0) + 1) + (pair >> 32)) * (b.max(initial=0) + 1) + b
    order = np.argsort(key)
    text, pair, n = text[order], pair[order], n[order]
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return text[first], pair[first], np.add.reduceat(n, first) if len(first) else n


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed differences."""
    return zstandard.compress(np.diff(values, prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))


def _aligned(a, b):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(a.value, b.value)
        for part in _chunks(batches):
            found = aligner.align(part["text"].tolist())
            yield found.assign(digest=part["digest"].to_numpy(), copies=part["copies"].to_numpy())
    return rows


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``CHUNK_CHARACTERS``."""
    waiting, size = [], 0
    for batch in batches:
        for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK_CHARACTERS):
            waiting.append(part)
            size += part["text"].str.len().sum()
            if size >= CHUNK_CHARACTERS:
                yield pd.concat(waiting)
                waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting)


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of a task hold each pair."""
    for batch in batches:
        pairs = [_unpack(p) for p in batch["pairs"]]
        pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
        n = np.bincount(at, np.repeat(batch["copies"].to_numpy(), [len(p) for p in pairs]), len(pair))
        yield pd.DataFrame({"pair": pair, "n": n.astype(np.int64)})


def _weighed(table):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, count, best = table.value
        for batch in batches:
            out = []
            for digest, pairs, times in zip(batch["digest"], batch["pairs"], batch["times"]):
                pair, n = _unpack(pairs), _unpack(times)
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                n = n * (known[at] == pair)
                out.append((digest, int(n @ best[at]), int(n @ count[at])))
            yield pd.DataFrame(out, columns=["digest", "n_best", "count_sum"])
    return rows


def _weigh(aligned: DataFrame) -> DataFrame:
    """For each text, how many links are their id's most common one, and the sum of counts."""
    sc = aligned.sparkSession.sparkContext
    counts = store(aligned.select("pairs", "copies").where("n_links > 0").mapInPandas(_pair_counts, "pair long, n long")
                   .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("a", "pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    passes = counts.count() // TABLE_PAIRS + 1
    weighed = []
    for i in range(passes):
        part = counts.where(F.pmod(F.xxhash64("a"), F.lit(passes)) == i).select("pair", "n", "best").toPandas()
        part = part.sort_values("pair")
        if len(part):
            table = sc.broadcast((part["pair"].to_numpy(), part["n"].to_numpy(), part["best"].to_numpy().astype(np.int64)))
            weighed.append(aligned.where("n_links > 0").select("digest", "pairs", "times")
                           .mapInPandas(_weighed(table), "digest binary, n_best long, count_sum long"))
    if not weighed:
        return aligned.select("digest", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    return (reduce(DataFrame.unionAll, weighed).groupBy("digest")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokens(df: DataFrame, a: Tokens, b: Tokens, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure how the tokens of two tokenizers match in each document.

    Returns one row per input row: the id, the tokens of each side ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links to the partner that its ``a`` id has in the most
    documents, ties included), ``count_sum`` (over all links, how many documents hold that pair)
    and ``groups_sha256``. Texts that are null or empty, or that a tokenizer changes, have no
    tokens: zeros and an empty hash. Other columns are ignored.
    """
    spark = df.sparkSession
    prepare(spark)
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = docs.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", digest)
    share = spark.sparkContext.broadcast
    aligned = store(texts.mapInPandas(
        _aligned(share(a), share(b)),
        "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs binary, times binary"), "aligned-texts")
    measures = (aligned.drop("pairs", "times").join(_weigh(aligned), "digest", "left")
                .fillna(0, ["n_best", "count_sum"]))

    # Copies of a very common text are spread over tasks; at most 1,000 texts are that common.
    total = aligned.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    common = F.broadcast(aligned.where(F.col("copies") * 1000 > total).select("digest", F.lit(True).alias("common")))
    spread = lambda spot: F.when(F.col("common"), spot)
    keys = (docs.select("id", digest).join(common, "digest", "left")
            .withColumn("spot", F.coalesce(spread(F.pmod(F.xxhash64("id"), F.lit(SPOTS)).cast("int")), F.lit(0))))
    measures = measures.join(common, "digest", "left").withColumn("spot", F.explode(F.coalesce(
        spread(F.sequence(F.lit(0), F.lit(SPOTS - 1))), F.array(F.lit(0))))).drop("common")
    return keys.join(measures, ["digest", "spot"]).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
