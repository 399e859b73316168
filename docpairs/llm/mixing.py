"""Mixing sources to target weights, with DataFrame operations only.

Each source's documents are dealt into blocks of about equal size, so that a
mixture is a matter of whole blocks: how many of each source, and which output
shard gets them. The first follows from the targets. The second is drawn as in
a full shuffle, without shuffling: a tree splits the shards in halves, and at
each node every source's quota is divided by a multivariate hypergeometric
draw, until each shard has its exact quota of every source. The shards then
take consecutive, disjoint runs of each source's permuted blocks and order
their documents locally.

All draws are hashes of the seed and of the rows' content, with a number among
fully equal rows. So reruns agree, however the input is split and ordered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpairs.session import stored

BLOCK_SIZE = 16_384  # least size of a block, in the unit of document sizes
BLOCK_DOCS = 1_024  # expected documents of a block, for sources of tiny documents
MAX_BLOCKS = 1 << 22  # blocks grow with the corpus so that their number stays bounded
SHARD_BLOCKS = 64  # expected blocks of an output shard
SPREAD_EVERY = 8  # levels of the tree between two repartitions of its nodes
NEAR_TARGET = 0.001  # share of its target that a source may miss while documents that fit are left
TURN = "struct<round: int, key: bigint, block: bigint>"  # a block's place in the order of its source


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycled_weights(docs: DataFrame, cycle: Sequence[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the sources in code point order, null last, take the weights in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.select("source", F.array(*map(F.lit, cycle))[(rank - 1) % len(cycle)].cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (one row per source with ``source, source_size``) with ``target``.

    The mixture takes ``share`` of the total size, split by weight. No target
    exceeds ``max_repeats`` times its source; what is cut off there is shared
    again by weight among the others. That ends at one level ``target / weight``
    for all sources below their limit. With the sources in ascending order of
    limit, it is the highest level that is left when the first few are full.
    Sources without a positive weight get nothing.
    """
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    known = sizes.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left")
    known = known.drop("_s").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    everything = Window.partitionBy()
    tried = (
        known.withColumn("wanted", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("weighted", F.col("weight") > 0)
        .withColumn("cap", F.when(F.col("weighted"), cap).otherwise(F.lit(0.0)))
        .withColumn("limit", F.when(F.col("weighted"), cap / F.col("weight")))
    )
    by_limit = Window.orderBy(F.asc_nulls_first("limit"), F.asc_nulls_last("source"))
    left = F.col("wanted") - F.sum("cap").over(by_limit) + F.col("cap")
    among = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tried = tried.withColumn("level", F.when(F.col("weighted"), left / among))
    level = F.max("level").over(everything)
    return tried.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * level, F.lit(0.0)))).select(
        *sizes.columns, "target"
    )


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """How many of ``good`` items are among ``draws`` of ``total``, by inverting the distribution at ``u``.

    Walks the counts within nine standard deviations of the mean; each weight
    follows from the one before, so no factorials are needed.
    """
    total, good, draws = (c.cast("double") for c in (total, good, draws))
    mean = draws * good / F.greatest(total, F.lit(1.0))
    spread = 9 * F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1.0))) + 1)
    low = F.greatest(F.lit(0.0), draws + good - total, F.floor(mean - spread))
    high = F.least(good, draws, F.ceil(mean + spread))
    counts = F.sequence(low.cast("bigint"), high.cast("bigint"))

    def following(weight: Column, x: Column) -> Column:
        return weight * (good - x) * (draws - x) / ((x + 1) * (total - good - draws + x + 1))

    mass = F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
        lambda a, x: F.struct(following(a["w"], x).alias("w"), (a["sum"] + a["w"]).alias("sum")),
        lambda a: a["sum"],
    )
    return F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("w"), (u * mass).alias("left"), low.cast("bigint").alias("pick")),
        lambda a, x: F.struct(
            following(a["w"], x).alias("w"),
            (a["left"] - a["w"]).alias("left"),
            F.when(a["left"] >= 0, x).otherwise(a["pick"]).alias("pick"),
        ),
        lambda a: a["pick"],
    )


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard, source_no, quota``: how many blocks of each source every shard takes.

    ``quotas`` has ``source_no, quota``. The quotas of a source add up exactly,
    and all shards take the same number of blocks, give or take one.
    """
    nodes = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source_no", F.col("quota").cast("bigint").alias("quota")))).alias("quotas"),
        F.coalesce(F.sum("quota"), F.lit(0)).cast("bigint").alias("all"),
    ).select("all", F.lit(0).alias("first"), F.lit(shards).alias("last"), "quotas")

    def blocks_before(shard: Column) -> Column:
        return F.floor(F.col("all") * shard / F.lit(shards)).cast("bigint")

    def draw(state: Column, source: Column) -> Column:
        """One source's part of the left half, given what the sources before it took."""
        u = _uniform(F.lit(seed), F.col("first"), F.col("last"), source["source_no"])
        part = _hypergeometric(state["total"], source["quota"], state["draws"], u)
        return F.transform(
            F.array(part),
            lambda n: F.struct(
                (state["total"] - source["quota"]).alias("total"),
                (state["draws"] - n).alias("draws"),
                F.concat(state["taken"], F.array(n)).alias("taken"),
            ),
        )[0]

    for level in range((shards - 1).bit_length()):
        start = F.struct(
            (blocks_before(F.col("last")) - blocks_before(F.col("first"))).alias("total"),
            (blocks_before(F.col("middle")) - blocks_before(F.col("first"))).alias("draws"),
            F.array().cast("array<bigint>").alias("taken"),
        )
        nodes = nodes.withColumn("middle", F.floor((F.col("first") + F.col("last")) / 2).cast("int")).withColumn(
            "taken", F.aggregate("quotas", start, draw, lambda state: state["taken"])
        )

        def half(first: str, last: str, quota) -> Column:
            quotas = F.zip_with(
                "quotas",
                "taken",
                lambda q, t: F.struct(q["source_no"].alias("source_no"), quota(q["quota"], t).alias("quota")),
            )
            return F.struct(F.col(first).alias("first"), F.col(last).alias("last"), quotas.alias("quotas"))

        halves = F.array(half("first", "middle", lambda q, t: t), half("middle", "last", lambda q, t: q - t))
        nodes = nodes.select("all", F.explode(F.filter(halves, lambda h: h["first"] < h["last"])).alias("n"))
        nodes = nodes.select("all", "n.*")
        if level % SPREAD_EVERY == SPREAD_EVERY - 1:
            nodes = nodes.repartition("first")
    return nodes.select(F.col("first").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    size: Column | None = None,
    source_col: str = "source",
) -> DataFrame:
    """``row, size, source_size, target, places``: which rows the mixture takes, and where.

    ``docs`` are the documents, one row each; ``row`` is the whole row as a
    struct, so no column name can clash. ``size`` defaults to the words of
    ``text``. ``weights`` has ``source, weight``. ``places`` lists a shard and a
    position in it for every time that the mixture takes the document: never
    more than ``max_repeats`` times, and not at all when it is empty.

    Whole blocks are taken until a source reaches its target. The block at the
    edge is taken in part, document by document in permuted order while they
    fit. The room that is left then goes to the documents of the next blocks that
    fit into it, until the source is within ``NEAR_TARGET`` of its target or has no
    fitting document left. Null sources are one source, null sizes are 0, repeated
    rows are documents of their own.
    """
    size = word_count(F.col("text")) if size is None else F.coalesce(size, F.lit(0)).cast("bigint")
    rows = stored(
        docs.select(
            F.struct("*").alias("row"),
            F.col(source_col).alias("source"),
            size.alias("size"),
            F.monotonically_increasing_id().alias("item"),
            F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest"),
        ),
        "mixture-documents",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    block_size = F.greatest(F.lit(BLOCK_SIZE), F.sum("source_size").over(Window.partitionBy()) / F.lit(MAX_BLOCKS))
    sources = stored(
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn(
            "n_blocks",
            F.ceil(F.greatest(F.lit(1.0), F.col("source_size") / block_size, F.col("source_docs") / F.lit(BLOCK_DOCS))),
        ),
        "mixture-sources",
    )
    dealt = rows.select("item", "source", "size", "digest").join(
        sources.select(F.col("source").alias("_s"), "source_no", "n_blocks"), F.col("source").eqNullSafe(F.col("_s"))
    )
    copy = F.row_number().over(Window.partitionBy("digest").orderBy("item"))
    dealt = stored(
        dealt.withColumn("key", F.xxhash64("digest", copy)).select(
            "item", "key", "size", "source_no", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("n_blocks")).alias("block")
        ),
        "mixture-blocks",
    )

    # Every pass takes each block once, in an order of its own, until the target is reached.
    turn = F.struct("round", F.xxhash64(F.lit(seed), "round", "block").alias("key"), "block")
    in_order = Window.partitionBy("source_no").orderBy("turn")
    candidates = F.sort_array(
        F.collect_list(F.struct(F.xxhash64(F.lit(seed), "key", "turn.round").alias("order"), "key", "item", "size"))
    )
    fitting = F.aggregate(
        candidates,
        F.struct(F.first("room").alias("room"), F.array().cast("array<struct<item: bigint, key: bigint>>").alias("items")),
        lambda a, d: F.when(
            d["size"] <= a["room"],
            F.struct(
                (a["room"] - d["size"]).alias("room"),
                F.concat(a["items"], F.array(F.struct(d["item"].alias("item"), d["key"].alias("key")))).alias("items"),
            ),
        ).otherwise(a),
    )
    # What the edge leaves open is filled from the blocks after it. Documents passed over are larger than that room.
    taken, edges = [], []
    unfilled = sources.select("source_no", F.col("target").alias("open"), F.lit(None).cast(TURN).alias("after"))
    enough = sources.select("source_no", (F.col("target") * NEAR_TARGET).alias("enough"))
    while not taken or not unfilled.isEmpty():
        fits = dealt.join(unfilled, "source_no").where((F.col("size") > 0) & (F.col("size") <= F.col("open")))
        draws = stored(
            fits.groupBy("source_no", "block", "open", "after")
            .agg(F.sum("size").alias("words"))
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
            .withColumn("turn", turn)
            .where(F.col("after").isNull() | (F.col("turn") > F.col("after")))
            .withColumn("room", F.col("open") - F.sum("words").over(in_order) + F.col("words"))
            .where(F.col("room") > 0)
            .select("source_no", "block", "turn", "open", "room", (F.col("words") <= F.col("room")).alias("whole")),
            "mixture-draws",
        )
        edge = stored(
            dealt.join(draws.where(~F.col("whole")), ["source_no", "block"])
            .where((F.col("size") > 0) & (F.col("size") <= F.col("open")))
            .groupBy("source_no", "turn")
            .agg(fitting.alias("filled"))
            .select("source_no", "turn", "filled.*"),
            "mixture-edges",
        )
        taken.append(draws)
        edges.append(edge)
        unfilled = (
            edge.join(enough, "source_no")
            .where(F.col("room") > F.col("enough"))
            .select("source_no", F.col("room").alias("open"), F.col("turn").alias("after"))
        )
    draws = reduce(DataFrame.unionByName, taken).withColumn("draw", (F.row_number().over(in_order) - 1).cast("bigint"))
    draws = stored(draws, "mixture-order")
    n_draws = draws.count()
    quotas = draws.groupBy("source_no").agg(F.count(F.lit(1)).alias("quota"))
    shards = shard_quotas(quotas, max(1, math.ceil(n_draws / SHARD_BLOCKS)), seed)
    runs = shards.withColumn(
        "start",
        F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("quota"),
    ).where(F.col("quota") > 0)
    shard_of = runs.select(
        "source_no", "shard", F.explode(F.sequence("start", F.col("start") + F.col("quota") - 1)).alias("draw")
    )
    placed = draws.join(shard_of, ["source_no", "draw"]).select("source_no", "block", "turn", "shard", "open", "whole")

    whole = (
        dealt.join(placed.where("whole"), ["source_no", "block"])
        .where((F.col("size") > 0) & (F.col("size") <= F.col("open")))
        .select("item", "key", "turn.round", "shard")
    )
    partly = (
        reduce(DataFrame.unionByName, edges)
        .join(placed.where(~F.col("whole")).select("source_no", "turn", "shard"), ["source_no", "turn"])
        .select(F.explode("items").alias("i"), "turn.round", "shard")
        .select("i.item", "i.key", "round", "shard")
    )
    places = (
        whole.unionByName(partly)
        .withColumn("position", F.xxhash64(F.lit(seed), "shard", "key", "round"))
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "position"))).alias("places"))
    )
    return (
        rows.join(places, "item", "left")
        .join(
            sources.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s"))
        )
        .select("row", "size", "source_size", "target", F.coalesce("places", F.array()).alias("places"))
    )


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mixed documents with the columns of ``docs``: one partition sequence per shard, shuffled within.

    Takes the options of ``plan_mixture``. A document that the mixture takes
    twice is there twice, one that it does not take is not there.
    """
    planned = plan_mixture(docs, weights, **options).select("row", F.explode("places").alias("place"))
    return planned.repartition("place.shard").sortWithinPartitions("place.shard", "place.position").select("row.*")
