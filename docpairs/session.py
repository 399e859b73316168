"""Session-level helpers: shared storage folders and lineage cuts.

Jobs that run many stages cut their lineage with reliable checkpoints so that
a lost executor only recomputes from the last checkpoint. The checkpoint folder
is whatever the cluster configures (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``); the library never invents one.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_open = threading.local()  # the WorkingTables that are open in each thread


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session "
            "or call SparkContext.setCheckpointDir"
        )
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/docpairs/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage.

    Without a configured folder the frame is persisted instead, which keeps the
    result reusable but recomputes from the source after an executor loss.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        return df.persist()
    # Writing a reliable checkpoint runs the plan a second time unless it is
    # cached, so cache it for the duration of the write.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


class WorkingTables:
    """The tables that ``stored`` writes while this is open, so that they can be deleted once nothing reads them.

    ::

        with WorkingTables() as tables:
            result = many_steps(df)
        result.write.parquet(target)
        tables.delete()

    Tables written inside a nested ``WorkingTables`` belong to the inner one.
    """

    def __init__(self):
        self._tables: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> WorkingTables:
        _open.stack = [*getattr(_open, "stack", []), self]
        return self

    def __exit__(self, *_) -> None:
        _open.stack = _open.stack[:-1]

    def read_by(self, df: DataFrame) -> bool:
        """Whether ``df`` still reads one of the tables."""
        files = df.inputFiles() if self._tables else []
        return any(path.rpartition("/")[2] in file for _, path in self._tables for file in files)

    def delete(self) -> None:
        for spark, path in self._tables:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._tables = []


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    The plan runs exactly once, later uses read only the columns that they
    need, and a lost executor recomputes nothing before this point. The table stays
    until the ``WorkingTables`` around the call, if there are any, delete it.
    """
    path = scratch_path(df.sparkSession, name)
    for tables in getattr(_open, "stack", [])[-1:]:
        tables._tables.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows``.

    Beyond the bound the frame is returned unchanged and Spark picks a shuffled
    join (or converts it at runtime through adaptive execution).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, column: str):
    """First value of ``column`` of a one-row aggregate."""
    row = df.select(column).first()
    return None if row is None else row[0]
