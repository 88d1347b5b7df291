"""Encode texts into the ids of a SentencePiece vocabulary, and decode them.

An Aho-Corasick automaton over all pieces reads a text once. At each position it reports
the pieces that end there, longest first, by following its output links; each relaxes the
best score of the text up to that position (Viterbi). Characters without a piece fall back
to their bytes.

No piece crosses a word's start, so words are solved on their own and their ids kept for
the next time the word comes up.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import prepare

#: Stands for a space at the start of a piece.
SPACE = "\u2581"
#: Words whose ids a task remembers at a time.
REMEMBERED = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores by id; ``raw`` has the id of each byte, ``unknown`` of anything else."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    usable: tuple[bool, ...]
    raw: tuple[int, ...]
    unknown: int

    @staticmethod
    def load(model_path: str) -> Vocabulary:
        """Read a SentencePiece model file. Its normaliser is not applied.

        A unigram model brings log-probabilities. A BPE model only ranks its pieces (scores
        0, -1, -2, ...); they get the log-probabilities of Zipf's law for their rank.
        """
        import sentencepiece  # on the driver only; tasks need just the pieces

        m = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(m.vocab_size())
        usable = tuple(not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)) for i in ids)
        scores = np.array([m.get_score(i) for i in ids])
        own = scores[list(usable)]
        if (own == np.round(own)).all():
            scores = -np.log((1 - scores) * np.log(len(own) + 1))
        return Vocabulary(tuple(map(m.id_to_piece, ids)), tuple(scores.tolist()), usable,
                          tuple(m.piece_to_id(f"<0x{b:02X}>") for b in range(256)), m.unk_id())

    def __getstate__(self):
        return {name: self.__dict__[name] for name in self.__dataclass_fields__}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if self.usable[i]:
                automaton.add_word(piece, (len(piece), self.scores[i], i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _lost(self) -> float:
        """Score of a character without a piece."""
        return min(self.scores) - 10

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(p for p, u in zip(self.pieces, self.usable) if u and len(p) == 1)

    @cached_property
    def _parts(self) -> re.Pattern:
        """Cuts a text where no piece can cross."""
        own = [p for p, u in zip(self.pieces, self.usable) if u]
        if any(SPACE in p.lstrip(SPACE) for p in own):
            return re.compile(r"(?s).+")
        if any("\n" in p for p in own):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    @cached_property
    def _bytes(self) -> list[bytes]:
        """What each id decodes to."""
        out = [p.replace(SPACE, " ").encode() if u else b"" for p, u in zip(self.pieces, self.usable)]
        for b, i in enumerate(self.raw):
            if i != self.unknown:
                out[i] = bytes([b])
        return out

    def best_pieces(self, text: str) -> list[int]:
        """The segmentation with the highest sum of scores; ties go to the longer last piece."""
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            lost = [(i, (1, self._lost, -1)) for i, c in enumerate(text) if c not in self._characters]
            matches = sorted([*matches, *lost], key=lambda match: match[0])
        best, came = [0.0] + [-np.inf] * len(text), [(0, -1)] * (len(text) + 1)
        for end, (length, score, piece) in matches:
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], came[end + 1] = score, (length, piece)
        ids, end = [], len(text)
        while end:
            length, piece = came[end]
            ids += self._fallback(text[end - length:end])[::-1] if piece < 0 else [piece]
            end -= length
        return ids[::-1]

    def _fallback(self, text: str) -> list[int]:
        return [self.raw[b] for b in text.encode()]

    def encoder(self) -> Callable[[str], np.ndarray]:
        known: dict[str, list[int]] = {}

        def part(text: str) -> list[int]:
            ids = known.get(text)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[text] = self.best_pieces(text)
            return ids

        def encode(text: str) -> np.ndarray:
            ids: list[int] = []
            # A space mark that the text itself holds is kept as bytes.
            for i, piece in enumerate((" " + text).split(SPACE) if text else ()):
                ids += self._fallback(SPACE) if i else ()
                ids += chain.from_iterable(map(part, self._parts.findall(piece.replace(" ", SPACE))))
            return np.array(ids, np.int32)
        return encode

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", to: str = "tokens") -> DataFrame:
    """Add the ids of each text as an array. Null and empty texts have none."""
    prepare(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder_of(shared.value))

    return df.withColumn(to, ids(F.coalesce(F.col(text_col), F.lit(""))))


def _encoder_of(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """One encoder per vocabulary and worker, so remembered words last over batches."""
    if "_encoder" not in vocabulary.__dict__:
        vocabulary.__dict__["_encoder"] = vocabulary.encoder()
    return vocabulary.__dict__["_encoder"]


def decode(df: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the text of each array of ids. A null array gives a null text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else shared.value.decode(x))

    return df.withColumn(to, text(tokens_col))
