"""URL rules as a sort-merge join of addresses with the ranges that rules cover.

With its labels reversed, a host sorts right behind its parent domains:
``org.example.`` before ``org.example.www.``. A rule for a host and all its
subdomains is then one interval of keys, and intervals either nest or are
apart. Rules and URLs are swept together in key order, with the rules around
the current key on a stack.

Key ranges are chosen from a sample of the URLs, so that each task sweeps about
as many rows as any other, whatever host they belong to; URLs of one host
may be in several ranges. A rule goes to every range that it reaches into.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 100_000  # expected URLs of one range
SAMPLES_PER_RANGE = 20
MAX_SAMPLE = 200_000  # keys sent to the driver; where they support too few ranges, each is divided by salt
DEFAULT_VERDICT = "allow"

Rule = tuple[str, str, str]  # verdict, host, path prefix


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def sweep(keys: Sequence[str], paths: Sequence[str], rules: Sequence[tuple[str, str, str]]) -> list[int]:
    """For every URL the index of its longest rule, or -1.

    ``keys`` are reversed hosts in ascending order; ``rules`` have such a key, a
    path and the text that their length is taken from, also in ascending order.
    """
    found, stack, upcoming = [], [], 0
    for key, path in zip(keys, paths):
        while upcoming < len(rules) and rules[upcoming][0] <= key:
            while stack and not rules[upcoming][0].startswith(rules[stack[-1]][0]):
                stack.pop()
            stack.append(upcoming)
            upcoming += 1
        while stack and not key.startswith(rules[stack[-1]][0]):
            stack.pop()
        fits = [r for r in stack if path.startswith(rules[r][1])]
        found.append(max(fits, key=lambda r: (len(rules[r][2]), r), default=-1))
    return found


def match_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``verdict, host, path``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's; the longest (host and
    path together) wins, then the one with the more specific host, then the path
    last in order. ``rule`` is its host and path, null without any; the verdict
    is then ``DEFAULT_VERDICT``. Null URLs and URLs without ``://`` have an
    empty host and path, which no rule fits. Rules with a null part or an empty
    host are ignored, of rules for the same host and path the last verdict in
    order counts. Repeated pages give repeated rows.
    """
    salt = F.hex(F.xxhash64(id_col, url_col))
    urls = pages.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), salt.alias("salt")
    ).withColumn("key", _reversed_host(F.col("host")))
    # A salt behind the key divides the rows of one host among ranges.
    full_key = F.concat_ws("\x01", "key", "salt")
    n_rows = urls.count()
    n_ranges = max(1, min(-(-n_rows // RANGE_ROWS), MAX_SAMPLE // SAMPLES_PER_RANGE))
    wanted = n_ranges * SAMPLES_PER_RANGE
    share = min(1.0, wanted / max(1, n_rows))
    drawn = F.shiftrightunsigned(F.xxhash64("salt", F.lit(1)), 11) / F.lit(float(1 << 53)) < share
    sample = sorted(r[0] for r in urls.where(drawn).select(full_key).collect()) if n_ranges > 1 else []
    bounds = [sample[i * len(sample) // n_ranges] for i in range(1, n_ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, k) for k in keys], dtype="int32")

    # A range with too many rows is shared out; every part meets all rules of the range.
    parts = -(-n_rows // (n_ranges * RANGE_ROWS)) or 1
    placed = urls.withColumn("range", range_of(full_key)).withColumn("part", F.pmod(F.xxhash64("salt"), F.lit(parts)))
    named = (
        rules.where(F.col("verdict").isNotNull() & F.col("path").isNotNull() & (F.col("host") != ""))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _reversed_host(F.col("host")))
    )
    # All keys that start with the rule's lie between the key itself and the key with the last character behind it.
    reach = F.sequence(range_of(F.col("key")), range_of(F.concat("key", F.lit("\U0010ffff"))))
    # Ranges without URLs need no rules.
    spread = named.withColumn("range", F.explode(reach)).join(placed.select("range", F.col("part").alias("part")).distinct(), "range")

    def join(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
        urls = urls.sort_values("key", kind="stable")
        rules = rules.sort_values(["key", "path"]).reset_index(drop=True)
        texts = (rules["host"] + rules["path"]).tolist()
        best = np.array(sweep(urls["key"].tolist(), urls["path"].tolist(), list(zip(rules["key"], rules["path"], texts))), dtype=int)
        pick = lambda values, other: [values[i] if i >= 0 else other for i in best]
        return pd.DataFrame(
            {
                "id": urls["id"],
                "host": urls["host"],
                "path": urls["path"],
                "rule": pick(texts, None),
                "verdict": pick(rules["verdict"].tolist(), DEFAULT_VERDICT),
            }
        )

    matched = (
        placed.select(F.col("id").cast("string").alias("id"), "host", "path", "key", "range", "part")
        .groupBy("range", "part")
        .cogroup(spread.groupBy("range", "part"))
        .applyInPandas(join, "id string, host string, path string, rule string, verdict string")
    )
    kind = pages.schema[id_col].dataType
    return matched.select(F.col("id").cast(kind).alias(id_col), "host", "path", "rule", "verdict")
