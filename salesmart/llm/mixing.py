"""Mix sources to target weights by giving out equal blocks of words.

Every source gets a target from its weight, at most a few times its own size. The mix is
cut into blocks of equally many words, which go to the sources one by one by the highest
quotient of target and odd numbers 1, 3, 5, ... (the Sainte-Laguë method), so quotas are
whole numbers close to the exact shares. Each source's blocks go to its shards the same
way. Within a shard documents stand in a seeded order, and the quota takes blocks from the
front, starting over when the shard is used up.

Only the sources and shards pass through windows; documents are summed per shard, and a
large source has more shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import store, words

#: Words in a block.
BLOCK = 64
#: Words in a shard, about.
SHARD = 2_000_000


def capped_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    All sizes together are shared by weight. A target stops at ``cap`` times its source's
    size, and what is left goes to the others by weight: the sources that stop are those
    with the smallest ratio of size to weight. A weight of 0 gives a target of 0.
    """
    ratio = F.try_divide(cap * F.col("source_size"), F.col("weight"))
    order = Window.orderBy(F.col("ratio").asc_nulls_last(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("ratio").asc_nulls_last(), "source").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(order), F.lit(0)),
        F.sum("weight").over(rest))
    # The first source that stays under its cap sets the words per weight for all after it.
    free = sources.withColumn("ratio", ratio).withColumn("level", level)
    level = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "source", "level"))).over(everything)
    return (free.withColumn("level", level["level"])
            .withColumn("target", F.coalesce(F.least(
                cap * F.col("source_size"), F.col("level") * F.col("weight")),
                F.when(F.col("weight") > 0, cap * F.col("source_size")).otherwise(0.0)).cast("double"))
            .drop("ratio", "level"))


def apportion(rows: DataFrame, weight: str, seats: Column, within: list[str], key: str) -> DataFrame:
    """Add ``quota``: ``seats`` whole blocks given to the rows of each group by Sainte-Laguë.

    Columns ``within`` and ``key`` name a row and are never null. A row certainly gets the blocks far below its exact share, so only those near the
    share compete; their number grows with the rows, not with the blocks.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(group)), F.lit(0.0))
    rows = rows.withColumn("_share", share).withColumn("_n", F.count("*").over(group)).withColumn("_seats", seats)
    slack = F.ceil(F.col("_share") * F.col("_n")) + 1
    rows = rows.withColumn("_sure", F.greatest(F.floor(F.col("_share") * F.col("_seats")) - slack, F.lit(0)))
    rows = rows.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    bids = rows.where("_share > 0").select(*within, key, "_share", "_open", F.explode(
        F.sequence(F.col("_sure"), F.col("_sure") + 2 * slack + 2)).alias("_k"))
    quotient = F.col("_share") / (2 * F.col("_k") + 1)
    won = (bids.withColumn("_rank", F.row_number().over(group.orderBy(quotient.desc(), key, "_k")))
           .where("_rank <= _open").groupBy(*within, key).agg(F.count("*").alias("_won")))
    return (rows.join(won, [*within, key], "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_share", "_n", "_seats", "_sure", "_open", "_won"))


def mix(df: DataFrame, weights: Column, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", cap: int = 3, seed: int = 11) -> DataFrame:
    """Choose how many words of each document a mix of all sources takes.

    ``weights`` is a column over ``source`` and ``position`` (1 for the first source by code
    point, null last). The mix has as many words as the input. Returns one row per input
    row: the id, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source)
    and ``taken``; a document taken twice counts twice, and none more than ``cap`` times.

    A null text has size 0 and is never taken. Null sources form one source. Repeated rows
    are taken like any others. The choice depends on ids and the seed only.
    """
    docs = store(df.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("position", F.row_number().over(by_name)).withColumn("weight", weights)
    sources = capped_targets(sources, cap)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long")
    sources = apportion(sources, "target", blocks, [], "position").withColumn(
        "shards", F.ceil(F.col("source_size") / SHARD).cast("int"))
    sources = store(sources, "sources")

    dice = F.xxhash64(F.lit(seed), F.col("id"))
    held = (docs.join(sources, docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
            .withColumn("dice", dice)
            .withColumn("shard", F.pmod("dice", F.greatest("shards", F.lit(1)))))
    shards = held.groupBy("position", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"))
    shards = apportion(shards, "shard_size", F.col("blocks"), ["position"], "shard").select(
        "position", "shard", "shard_size",
        F.least(F.col("quota") * BLOCK, cap * F.col("shard_size")).alias("words"))
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("position", "shard").orderBy("dice", "size")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.coalesce(F.floor(F.try_divide(F.col("words"), F.col("shard_size"))), F.lit(0))
    part = F.col("words") - rounds * F.col("shard_size") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.least(part, F.col("size")), F.lit(0))
    return (held.withColumn("before", before).join(shards, ["position", "shard"])
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    taken.cast("long").alias("taken")))
