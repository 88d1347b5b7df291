"""Remove passages that an earlier document already holds.

Blocks of a fixed number of words anchor the search: every rolling block of a text is
hashed, one block of each run of windows is indexed, and where two documents share a
block, the match is extended to the longest exact repeat. See ``repeats``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from salesmart.llm.common import keyed, original_id, word_ids
from salesmart.llm.repeats import covered, repeated_spans

_WORD = re.compile(rb"\S+")


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without each run of marked words; all blanks around a run stay."""
    places = [word.span() for word in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2):
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join((*kept, text[at:]))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"]):
            gone = covered(spans, n := len(text.split()))
            rows.append((doc, n, int(gone.sum()), _without(text, gone) if gone.any() else text))
        yield pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept"])


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words: int = 13) -> DataFrame:
    """Cut every word covered by ``words`` consecutive words found in an earlier document.

    Earlier means a smaller id. Passages are judged on the input, not on what is left.
    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept``: the
    text without the cut passages. Blanks and line breaks before and after a passage stay.

    A null or empty text has no words. Rows without an id count as later than all others,
    but not than each other. Rows that share an id are not earlier than each other either,
    so repeated rows keep their text. Other columns are ignored.
    """
    docs = keyed(df, id_col, text_col)
    spans = repeated_spans(docs, word_ids, words, earlier_only=True)
    out = docs.join(spans, ["doc", "tag"], "left").mapInPandas(
        _cut, "doc long, n_words long, n_removed long, kept binary")
    return out.select(original_id().alias(id_col), "n_words", "n_removed",
                      out["kept"].cast("string").alias("kept"))
