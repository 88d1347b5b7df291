"""Keep or reject documents by a table of thresholds, in one projection without Python.

Every rule names a measure and the range it must lie in. The measures are counts and
ratios of a text: length, symbols, stop words and lines. The table compiles into a single
Spark expression, so judging a document needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import let, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is it for as with on be by this are or from was not "
    "der die das und den dem ist nicht mit von zu für auf ein eine im sich auch "
    "le la les de des et un une du est que qui dans pour sur pas par "
    "el los las en y con no su para como del se").split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value = F.col(self.measure)
        low = value < self.low if self.low is not None else F.lit(False)
        high = value > self.high if self.high is not None else F.lit(False)
        return low | high


#: Texts too short to judge, or largely made of repeated passages.
BASE_RULES = (Rule("n_words", low=20), Rule("repeat_percent", high=30))

#: What running prose keeps to.
PROSE_RULES = (
    Rule("word_length", low=2, high=12),
    Rule("symbols_per_word", high=0.3),
    Rule("duplicate_line_share", high=0.5),
    Rule("stop_word_share", low=0.04),
)


def _repeated_words(found: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words found twice or more (a power of two)."""
    def doubled(ids: Column, step: int) -> Column:
        return let(ids, lambda a: F.zip_with(
            a, F.slice(a, step + 1, F.size(a)), lambda x, y: F.xxhash64(x, y)))

    ids, step = F.transform(found, lambda w: F.xxhash64(w)), 1
    while step < window:
        ids, step = doubled(ids, step), 2 * step
    runs = F.slice(ids, 1, F.greatest(F.size(found) - (window - 1), F.lit(0)))

    def count(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.array_sort(F.transform(F.filter(
            F.transform(p, lambda x, i: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        covered = let(starts, lambda s: F.aggregate(F.transform(
            s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda a, b: a + b))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered)

    return let(runs, count)


def text_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that rules refer to.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in 8-word runs found twice or more). A null text counts as empty; ratios of
    texts without words are 0. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    counts = let(words(F.col(text_col)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).alias("stop_words"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return (df.withColumns({"_words": counts, "_lines": line_counts, "n_symbols": symbols.cast("long")})
            .withColumns({
                "n_words": F.col("_words.n_words"), "word_chars": F.col("_words.word_chars"),
                "n_dup_lines": F.col("_lines.n_dup_lines"),
                "n_repeat_words": F.col("_words.n_repeat_words"),
                "word_length": share(F.col("_words.word_chars"), F.col("_words.n_words")),
                "symbols_per_word": share(F.col("n_symbols"), F.col("_words.n_words")),
                "duplicate_line_share": share(F.col("_lines.n_dup_lines"), F.col("_lines.lines")),
                "stop_word_share": share(F.col("_words.stop_words"), F.col("_words.n_words")),
                "repeat_percent": share(100 * F.col("_words.n_repeat_words"), F.col("_words.n_words")),
            }).drop("_words", "_lines"))


def judge(measured: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that hold the measures of both tables."""
    any_failed = lambda table: F.greatest(F.lit(False), F.lit(False), *(r.failed() for r in table))
    return (measured.withColumn("base_failed", any_failed(base))
            .withColumn("kept", ~F.col("base_failed") & ~any_failed(rules)))
