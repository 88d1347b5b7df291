"""Allow or block URLs by a list of host and path rules.

The rules become one file: their 64-bit hashes in sorted order, then the full strings.
Spark ships the file to each executor's disk, where tasks map it into memory, so a list of
many millions costs no heap. A batch of URLs is probed at once by binary search, and each
hit is confirmed against the stored string, since hashes can collide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RuleFile:
    """Sorted digests of rules with their strings and verdicts, mapped from a file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = (int(x) for x in data[:16].view(np.uint64))
        at = 16
        self.lengths = data[at:(at := at + 8 * n_lengths)].view(np.uint64).tolist()
        self.keys = data[at:(at := at + 8 * n)].view(np.uint64)
        self.ends = data[at:(at := at + 8 * (n + 1))].view(np.uint64)
        self.block = data[at:(at := at + n)]
        self.strings = data[at:]

    @staticmethod
    def write(rules: Iterable[tuple[str, str, str]], path: str) -> None:
        """``rules`` are (host, path, ``allow`` or ``block``); a repeated rule keeps its last verdict."""
        table = {(host.lower() + start).encode(): (len(start), verdict) for host, start, verdict in rules}
        rows = sorted((xxhash.xxh64_intdigest(rule), rule, v == "block") for rule, (_, v) in table.items())
        lengths = sorted({n for n, _ in table.values()})
        ends = np.cumsum([0, *(len(r[1]) for r in rows)])
        with open(path, "wb") as out:
            for part in ([len(rows), len(lengths)], lengths, [r[0] for r in rows], ends):
                out.write(np.array(part, np.uint64).tobytes())
            out.write(bytes(r[2] for r in rows) + b"".join(r[1] for r in rows))

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """Position of each string in the list, -1 where it is no rule."""
        found = np.full(len(wanted), -1)
        if not len(self.keys) or not wanted:
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.keys, digests)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests):
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == digests[i]:
                if self.rule(k) == wanted[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def rule(self, k: int) -> bytes:
        return self.strings[int(self.ends[k]):int(self.ends[k + 1])].tobytes()


def _candidates(host: str, path: str, lengths: list[int]) -> list[bytes]:
    """Every rule that would fit a URL, the longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    fits = [(h + path[:n]).encode() for h in hosts for n in lengths if n <= len(path)]
    return sorted(fits, key=len, reverse=True)


def filter_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a URL.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path;
    the longest rule wins. ``rule`` is null and the verdict ``default`` if none fits. The
    host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in
    lower case; the path follows, up to ``?`` or ``#``. A null URL or one without ``://``
    has an empty host and path. Columns of the four names are replaced.
    """
    name = _ship(df.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        table = RuleFile(SparkFiles.get(name))
        fits = [_candidates(h, p, table.lengths) for h, p in zip(hosts, paths)]
        row = np.repeat(np.arange(len(fits)), [len(x) for x in fits])
        hit = table.find([x for fit in fits for x in fit])
        best = pd.Series(hit[hit >= 0], index=row[hit >= 0])
        best = best[~best.index.duplicated()]
        out = pd.DataFrame({"rule": None, "verdict": default}, index=range(len(fits)), dtype=object)
        out.loc[best.index, "rule"] = [table.rule(k).decode() for k in best]
        out.loc[best.index, "verdict"] = ["block" if table.block[k] else "allow" for k in best]
        return out

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda k: F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", k)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = df.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})
    found = split.withColumn("_found", judge("host", "path"))
    return found.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")


def _ship(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the rule file on the driver and have Spark copy it to every executor."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    RuleFile.write(rules, path)
    spark.sparkContext.addFile(path)
    return name
