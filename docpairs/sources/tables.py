"""Durable outputs: tables, completion markers and parameter-keyed stage stores.

A store is complete when its ``_SUCCESS`` marker exists; Spark's committer
writes it last, after every data file. Results are first written to a fresh
staging folder next to their final place and then renamed into it, so a
final path either does not exist or holds a complete result. A job stopped
mid-write leaves only an unused staging folder, which is never read; nothing
is deleted, including partial outputs of earlier runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completion marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{MARKER}")


def complete_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers n of all complete folders ``root/<prefix>n``, in order."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix) and is_complete(spark, f"{root}/{n}"))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path = _fs(spark, src)
    _, dst_path = _fs(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise RuntimeError(f"could not publish {src} as {dst}")


def stage_path(final: str) -> str:
    parent, _, name = final.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, final: str, write: Callable[[str], None]) -> bool:
    """Run ``write(staging)`` and rename the staging folder to ``final``.

    Returns False, writing nothing, when ``final`` is already complete. Raises
    when ``final`` exists without a marker, which only a foreign writer can
    leave behind.
    """
    if is_complete(spark, final):
        return False
    if path_exists(spark, final):
        raise RuntimeError(f"{final} exists but is incomplete; move it aside to rebuild it")
    staging = stage_path(final)
    write(staging)
    if not is_complete(spark, staging):
        raise RuntimeError(f"writing {staging} produced no completion marker")
    _rename(spark, staging, final)
    return True


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the completion marker of ``path`` (creating the folder if needed)."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    fs.mkdirs(hpath.getParent())
    fs.create(hpath, True).close()


def publish_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    cells: Sequence[tuple],
    path_of: Callable[[tuple], str],
    write: Callable[[DataFrame, str], None],
) -> list[tuple]:
    """Publish one folder per cell from a single partitioned write.

    ``df`` holds the rows of all ``cells`` (values of ``cell_cols``); ``write``
    writes a frame partitioned by ``cell_cols`` to a folder. Each cell's
    partition folder gets a completion marker and is renamed to
    ``path_of(cell)``; a cell without rows gets an empty, complete folder.
    Cells already complete are skipped and left untouched. Returns the cells
    published.
    """
    spark = df.sparkSession
    todo = [c for c in cells if not is_complete(spark, path_of(c))]
    if not todo:
        return []
    for cell in todo:
        if path_exists(spark, path_of(cell)):
            _rename(spark, path_of(cell), stage_path(path_of(cell)))  # partial cells are redone from scratch
    wanted = F.lit(False)
    for cell in todo:
        match = F.lit(True)
        for col, value in zip(cell_cols, cell):
            match = match & (F.col(col) == F.lit(value))
        wanted = wanted | match
    staging = stage_path(path_of(todo[0]))
    write(df.where(wanted), staging)
    for cell in todo:
        part = staging + "".join(f"/{col}={_partition_value(spark, value)}" for col, value in zip(cell_cols, cell))
        mark_complete(spark, part)
        _rename(spark, part, path_of(cell))
    return todo


def _partition_value(spark: SparkSession, value) -> str:
    """``value`` as Spark names its partition folder."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return spark.sparkContext._jvm.java.lang.Double.toString(value)
    return str(value)


def write_table(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (rows sorted by ``key`` within files) and read it back."""
    spark = df.sparkSession
    out = df.sortWithinPartitions(key) if key else df
    publish(spark, path, lambda staging: out.write.parquet(staging))
    return spark.read.parquet(path)


def params_path(root: str, name: str, params: Mapping[str, object]) -> str:
    """``root/name/k1=v1/k2=v2...``, keys sorted, so every parameter is part of the path."""
    parts = "/".join(f"{k}={params[k]}" for k in sorted(params))
    return f"{root.rstrip('/')}/{name}/{parts}" if parts else f"{root.rstrip('/')}/{name}"


def _versions(path: str):
    yield path
    n = 1
    while True:
        yield f"{path}.retry{n}"
        n += 1


def complete_version(spark: SparkSession, path: str) -> str | None:
    """``path`` or its first complete ``.retryN`` sibling, or None when none is complete."""
    for candidate in _versions(path):
        if not path_exists(spark, candidate):
            return None
        if is_complete(spark, candidate):
            return candidate
    return None


def materialize_stage(
    spark: SparkSession,
    root: str,
    name: str,
    params: Mapping[str, object],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Build a stage once under a parameter-keyed path and reload it on later calls.

    A store without its completion marker counts as absent: since nothing is
    ever deleted, the rebuilt stage goes to the next free ``.retryN`` sibling
    of the path. Changed parameters give a different path, so stale rows are
    never returned.
    """
    path = params_path(root, name, params)
    found = complete_version(spark, path)
    if found is None:
        target = next(p for p in _versions(path) if not path_exists(spark, p))
        df = build()
        publish(spark, target, lambda staging: df.write.parquet(staging))
        found = target
    return spark.read.parquet(found)


def load_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete store; fail clearly, naming the path, when it or its marker is missing."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete results at {path} (missing folder or {MARKER} marker)")
    return spark.read.parquet(path)
