"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits the vectors by planes halfway between two random ones, down to small
leaves. A query walks all trees through one shared priority queue, always taking the branch
whose plane it is closest to having crossed, and so visits the most promising leaves first.
The vectors of the visited leaves are then ranked by their exact distance.

The planes are learned from a sample; every vector is put into a leaf of each tree. Leaves that outgrow a task are compared in slices.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import prepare, store

#: Vectors that the planes are learned from, at most.
SAMPLE = 50_000
TREES = 8
#: Sampled vectors in a leaf, at most.
LEAF = 1024
#: Share of all leaves that a query visits. Vectors without clear clusters need a tenth for
#: nine in ten true neighbours; clustered ones need far less.
VISITED = 0.1
#: Vectors of one leaf that a task compares at a time.
SLICE = 20_000


@dataclass(frozen=True)
class Forest:
    """Planes by node; children are nodes, or leaves as ``-1 - leaf``. ``roots`` starts each tree."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: tuple[int, ...]

    @staticmethod
    def grow(x: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        planes, offsets, children, leaves = [], [], [], 0

        def split(rows: np.ndarray) -> int:
            nonlocal leaves
            if len(rows) > leaf:
                a, b = x[rng.choice(rows, 2, replace=False)]
                side = x[rows] @ (a - b)
                middle = np.median(side)
                if (side > middle).any():
                    node = len(planes)
                    planes.append(a - b), offsets.append(middle), children.append([0, 0])
                    children[node] = [split(rows[side <= middle]), split(rows[side > middle])]
                    return node
            leaves += 1
            return -leaves

        roots = tuple(split(np.arange(len(x))) for _ in range(trees))
        return Forest(np.array(planes).reshape(len(planes), x.shape[1]), np.array(offsets),
                      np.array(children, np.int64).reshape(-1, 2), roots)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.repeat(np.array([self.roots]), len(x), 0)
        while (inner := out >= 0).any():
            row, tree = np.nonzero(inner)
            node = out[row, tree]
            right = np.einsum("ij,ij->i", x[row], self.planes[node]) > self.offsets[node]
            out[row, tree] = self.children[node, right.astype(int)]
        return -1 - out

    def search(self, x: np.ndarray, visits: int) -> list[int]:
        """The leaves to look into for a query, the most promising first."""
        queue, found = [(0.0, root) for root in self.roots], []
        while queue and len(found) < visits:
            missed, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            beyond = float(x @ self.planes[node] - self.offsets[node]) / (np.linalg.norm(self.planes[node]) or 1.0)
            near, far = self.children[node, ::-1] if beyond > 0 else self.children[node]
            heapq.heappush(queue, (missed, int(near)))
            heapq.heappush(queue, (missed + beyond * beyond, int(far)))
        return found


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(df: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest vectors found for each row where the column ``is_query`` holds.

    Returns (query_id, rank, <id>, score): the Euclidean distance in double precision,
    nearest first, ties to the smaller id. A query is not its own neighbour.

    Vectors that are null, zero, of another length than most, or hold null or non-finite
    numbers take no part, nor do rows without an id. Of equal vectors only the ``k + 1``
    smallest ids can be among the answers, so a very common vector costs no more than a
    rare one. Repeated rows count once.
    """
    prepare(df.sparkSession)
    v = F.col(vector_col).cast("array<double>")
    fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = (df.where(fit & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), v.alias("v"), is_query.alias("asks")))
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    answer = f"query_id long, rank int, {id_col} long, score double"
    if width is None:
        return df.sparkSession.createDataFrame([], answer)
    rows = rows.where(F.size("v") == width["n"])
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    grown = Forest.grow(_stack(sample["v"]))
    forest = df.sparkSession.sparkContext.broadcast(grown)
    visits = TREES + math.ceil(visited * (len(grown.planes) + TREES))
    slices = math.ceil(width["count"] / SAMPLE * LEAF / SLICE)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.value.leaves(_stack(batch["v"]))
                yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "leaf": leaves.tolist()})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = [forest.value.search(x, visits) for x in _stack(batch["v"])]
                yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "leaf": leaves})

    def rank(key, members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(queries):
            ids, x = members["id"].to_numpy(), _stack(members["v"])
            for query, q in zip(queries["id"], _stack(queries["v"])):
                score = np.sqrt(((x - q) ** 2).sum(1))
                best = np.lexsort((ids, score))
                best = best[ids[best] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "id", "score"])

    shape = "id long, v array<double>, leaf array<int>"
    equal = Window.partitionBy("v").orderBy("id")
    members = rows.select("id", "v").distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1)
    members = members.select("id", "v").mapInPandas(place, shape).select(
        "id", "v", F.explode("leaf").alias("leaf"), F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"))
    queries = rows.where("asks").select("id", "v").distinct().mapInPandas(ask, shape).select(
        "id", "v", F.explode("leaf").alias("leaf")).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    found = store(members.groupBy("leaf", "slice").cogroup(queries.groupBy("leaf", "slice")).applyInPandas(
        rank, "query_id long, id long, score double"), "neighbours").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
