"""What the text operators share: row keys, intermediate tables, rolling identifiers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize

#: Internal id of rows without an id; they sort after every other row.
NO_ID = 2**63 - 1
#: Characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)


def prepare(spark: SparkSession) -> None:
    """Session settings for jobs that write intermediate tables.

    Shuffle files go as soon as the job that made them has written its table, and Arrow
    batches of long texts stay small.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as (doc, tag, text): id, 31 bits of the text's hash, and UTF-8 bytes.

    The tag tells rows apart that share an id but not a text. A null text counts as
    empty; a null id becomes ``NO_ID``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64(text), 33).cast("int").alias("tag"),
        text.cast("binary").alias("text"))


def original_id(name: str = "doc"):
    """The id as the caller knows it, null for rows that had none."""
    return F.when(F.col(name) != NO_ID, F.col(name))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back."""
    prepare(df.sparkSession)
    return materialize(df, f"llm-{purpose}")


def word_ids(text: bytes) -> np.ndarray:
    """A 64-bit identifier for each word of a text."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def numbered(values: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """The number of each string, equal ones alike, and the distinct strings in that order.

    Unlike in ``pandas.factorize``, strings with zero characters differ in what follows these.
    """
    known: dict[str, int] = {}
    codes = np.array([known.setdefault(value, len(known)) for value in values], np.int64)
    return codes, list(known)


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of pairs, made from those of their elements."""
    x = left * _FACTOR + right
    return x ^ (x >> _SHIFT)


def rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all runs of ``length`` consecutive elements.

    Identifiers of runs of 1, 2, 4, ... elements are each made from two of the previous
    length, so the cost grows with the logarithm of the run's length.
    """
    n = len(ids)
    if n < length:
        return np.empty(0, np.uint64)
    out, done, size, runs = None, 0, 1, ids
    while True:
        if length & size:
            out = runs if out is None else combined(out[:n - done - size + 1], runs[done:])
            done += size
        size *= 2
        if size > length:
            return out
        runs = combined(runs[:-(size // 2)], runs[size // 2:])


def lowest_positions(ids: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` elements, the position of its lowest one, ties to the first."""
    low = (ids & _HIGH) | np.arange(len(ids), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    return (low & _LOW).astype(np.int64)


def words(text):
    """Column: the words of a text column, an empty array for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, "[ \\t-\\r]+"))


def let(value, use):
    """Column: ``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]
