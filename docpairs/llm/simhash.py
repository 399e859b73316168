"""Near duplicates by SimHash fingerprints, searched with BK-trees.

A fingerprint's bit is set when most shingles of the document have it set in
their hash, so similar documents differ in few bits. A BK-tree finds all
fingerprints within a radius: a child hangs at its distance from the parent, and
by the triangle inequality only children within the radius around the distance
of the query need a visit.

No tree holds the whole corpus. Fingerprints at most ``radius`` bits apart agree
in at least one of ``radius + 1`` bands of bits, so each band value has a small
tree of its own, built by the task that holds that value. A value with too many
fingerprints is divided again by bands of its remaining bits, which loses no
pair either. Equal fingerprints are one entry from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpairs.operators.components import connected_components
from docpairs.session import stored

SEED = 42
TREE_SIZE = 2_048  # fingerprints of a tree; larger band values are divided again
TASK_ROWS = 20_000  # expected fingerprints of the trees that one task builds together
_BLOCK = 1 << 15  # shingles whose bits are counted at a time
_BITS = 64


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit fingerprint of the lower-cased words' shingles; 0 without words.

    Words stand between ASCII white space, only A-Z are lower-cased. Repeated
    shingles count again; a text of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    counts = np.zeros(_BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for begin in range(0, len(shingles), _BLOCK):
        part = shingles[begin : begin + _BLOCK]
        hashes = np.fromiter((digest(s, SEED) for s in part), dtype="<u8", count=len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(shingles), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (bigint with the 64 bits) for every row; null texts count as empty."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64))

    return docs.select(
        F.col(id_col).alias("id"), compute(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint")
    )


class BKTree:
    """A BK-tree over distinct 64-bit numbers that gives up what it has found.

    Every node counts what is left below it, so subtrees that are used up are
    not visited again.
    """

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.left = [1] * len(values)
        self.present = [True] * len(values)
        for new in range(1, len(values)):
            node = 0
            while True:
                self.left[node] += 1
                distance = (values[node] ^ values[new]).bit_count()
                child = self.children[node].setdefault(distance, new)
                if child == new:
                    self.parent[new] = node
                    break
                node = child

    def take(self, node: int) -> None:
        self.present[node] = False
        while node != -1:
            self.left[node] -= 1
            node = self.parent[node]

    def take_near(self, value: int, radius: int) -> list[int]:
        """Removes and returns all nodes within ``radius`` bits of ``value``."""
        found, stack = [], [0]
        while stack:
            node = stack.pop()
            if not self.left[node]:
                continue
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius and self.present[node]:
                found.append(node)
            children = self.children[node]
            stack.extend(children[d] for d in range(max(1, distance - radius), distance + radius + 1) if d in children)
        for node in found:
            self.take(node)
        return found


def linked_roots(values: list[int], radius: int) -> list[int]:
    """For each of the distinct ``values`` one value that stands for all it is linked with, directly or by steps."""
    tree, roots = BKTree(values), list(values)
    for first in range(len(values)):
        if tree.present[first]:
            tree.take(first)
            queue = [first]
            while queue:
                near = tree.take_near(values[queue.pop()], radius)
                for node in near:
                    roots[node] = values[first]
                queue.extend(near)
    return roots


def _bands(mask: int, n: int) -> list[int]:
    """Splits the bits that ``mask`` leaves free into ``n`` bands; each comes with the bits of ``mask``."""
    free = [b for b in range(_BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _trees(distinct: DataFrame, radius: int) -> DataFrame:
    """``mask, value, fingerprint``: the members of every tree that has more than one."""
    trees, masks, rows = None, [0], distinct.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while rows is not None:
        finer = {m: _bands(m, radius + 1) for m in masks}
        table = F.create_map(
            *(x for m, bands in finer.items() for x in (F.lit(_signed(m)).cast("bigint"), F.array(*(F.lit(_signed(b)).cast("bigint") for b in bands))))
        )
        split = rows.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = split.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
        sized = stored(split.join(sizes, ["mask", "value"]), "simhash-bands")
        small = sized.where(F.col("size") <= TREE_SIZE).drop("size")
        trees = small if trees is None else trees.unionByName(small)
        rows = sized.where(F.col("size") > TREE_SIZE).select("fingerprint", "mask")
        masks = sorted({b for bands in finer.values() for b in bands})
        if rows.isEmpty():
            rows = None
    return trees


def near_duplicates(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``prints`` (``id, fingerprint``).

    Fingerprints at most ``radius`` bits apart are linked, and the component is
    the smallest id that links reach, the row's own included. Documents without
    words share fingerprint 0 and are linked like any others. Null ids do not
    name a component unless it has no other id; repeated rows get equal results.
    """
    prints = stored(prints.select("id", "fingerprint"), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "simhash-distinct")
    trees = _trees(distinct, radius)
    tasks = max(1, -(-trees.count() // TASK_ROWS))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches of trees, one tree a row; one link from each member to the tree's root for it."""
        for batch in batches:
            pairs = []
            for members in batch["members"]:
                values = np.sort(members.astype(np.int64)).view(np.uint64).tolist()
                pairs.extend((v, root) for v, root in zip(values, linked_roots(values, radius)) if v != root)
            ends = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"doc_a": ends[:, 0], "doc_b": ends[:, 1]})

    links = (
        trees.repartition(tasks, "mask", "value")
        .groupBy("mask", "value")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInPandas(link, "doc_a bigint, doc_b bigint")
    )
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    names = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return prints.join(named.join(names, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every component: the one with the smallest id, a null id being the largest.

    Only near duplicates are dropped. Other documents stay, also when they share
    an id or have none.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")), "keyed-documents")
    name = F.col("row")[id_col]
    keyed = rows.select(
        F.struct(name.isNull().alias("unnamed"), name.alias("id"), "item").alias("id"), F.col("row")[text_col].alias("text")
    )
    prints = fingerprints(keyed, shingle, "id", "text")
    kept = near_duplicates(prints, radius).where(F.col("id") == F.col("component_id")).select("id.item")
    return rows.join(kept, "item", "left_semi").select("row.*")
