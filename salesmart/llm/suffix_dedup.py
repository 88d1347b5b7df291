"""Remove byte strings that occur more than once in a corpus.

Strings of the wanted length fall into buckets by the lowest-hashed gram that they hold;
within a bucket, equal strings are found by their hashes. See ``repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from salesmart.llm.common import keyed, original_id
from salesmart.llm.repeats import covered, repeated_spans

_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def byte_ids(text: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(text, np.uint8)]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"]):
            gone = covered(spans, len(text))
            n = int(gone.sum())
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if n else text
            rows.append((doc, len(text), n, runs, kept))
        yield pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    "Elsewhere" is any other start in any row, the same one included; strings never cross
    rows and are judged on the input. Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes,
    which may cut a character in two).

    A null or empty text gives zeros and empty bytes. Rows without an id are treated like
    others and returned with a null id. Repeated rows are copies of each other, so their
    long strings go from all of them. Other columns are ignored.
    """
    docs = keyed(df, id_col, text_col)
    spans = repeated_spans(docs, byte_ids, length)
    out = docs.join(spans, ["doc", "tag"], "left").mapInPandas(
        _cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(original_id().alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
