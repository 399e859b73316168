"""Exact duplicates by progressive refinement.

A text can only have a copy if another text has its length, then if one also
has its first characters. Each step reads more of fewer texts: all lengths,
then the beginnings where the length repeats, then whole texts where the
beginning repeats too. What repeats is passed on as a bitmap of fixed size. A
full bitmap lets more texts through than needed, never fewer, so the result is
exact at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpairs.session import stored

BITMAP_BITS = 1 << 26  # 8 MB, broadcast
PREFIX_CHARS = 256


def _repeated(rows: DataFrame, key: Column) -> DataFrame:
    """``bucket, bits``: a bitmap of the hashed keys that more than one row has."""
    repeated = rows.groupBy(F.xxhash64(key).alias("key")).count().where(F.col("count") > 1)
    bit = F.pmod("key", F.lit(BITMAP_BITS))
    return repeated.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )


def _only_repeated(rows: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """``rows`` with ``again``: whether the bitmap has the row's key."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bucket", F.bitmap_bucket_number(bit))
        .join(F.broadcast(bitmap), "bucket", "left")
        .withColumn("again", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
        .drop("bucket", "bits")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[Column] = ()
) -> DataFrame:
    """``id_col, keep_id, group_size, kept`` for every row of ``docs``, then the named columns ``carry``.

    These may be made from ``id`` and ``text``, which is never null.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts the row with the largest id stays, a null id being the smallest. Rows
    that repeat an id and its text are one group, all marked as kept:
    ``drop_duplicates`` leaves one of them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length = F.octet_length("text")
    by_length = _only_repeated(texts, length, _repeated(texts, length))
    beginning = F.when(F.col("again"), F.concat_ws(":", length, F.substring("text", 1, PREFIX_CHARS)))
    starts = by_length.select("id", "text", beginning.alias("beginning"))
    survivors = _repeated(starts.where(F.col("beginning").isNotNull()), F.col("beginning"))
    by_beginning = _only_repeated(starts, F.col("beginning"), survivors)
    digest = F.when(F.col("again") & F.col("beginning").isNotNull(), F.unhex(F.sha2("text", 256)))
    read = stored(by_beginning.select("id", digest.alias("digest"), *carry), "text-digests")
    # Texts that cannot have a copy stay out of the join: without a digest they would all meet in one task.
    candidates = read.where(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    columns = ["id", "keep_id", "group_size", *read.columns[2:]]
    single = read.where(F.col("digest").isNull()).withColumns({"keep_id": F.col("id"), "group_size": F.lit(1)})
    result = candidates.join(groups, "digest").select(*columns).unionByName(single.select(*columns))
    return result.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("group_size").cast("bigint").alias("group_size"),
        F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"),
        *read.columns[2:],
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every text: the one with the largest id.

    Only equal texts are dropped. Different texts stay, also when they share an
    id or have none.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")), "keyed-texts")
    keyed = rows.select(F.struct(F.col("row")[id_col].alias("id"), "item").alias("id"), F.col("row")[text_col].alias("text"))
    kept = duplicate_groups(keyed, "id", "text").where("kept").select("id.item")
    return rows.join(kept, "item", "left_semi").select("row.*")
