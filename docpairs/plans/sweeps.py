"""Sample stages and threshold sweeps with durable, resumable results.

Stages (all parameter-keyed stores under the session's checkpoint folder):

    samples  -> cleaned samples -> per-sample TF-IDF weights (+ fit times)

A sweep runs the similarity join over samples x thresholds x heuristic. Each
cell is published atomically: its pairs (Parquet), its pair CSV file and its
run record. A cell whose stores are complete is skipped and its files are not
touched, so a stopped sweep restarted with the same parameters redoes only the
missing cells and ends with the rows of an uninterrupted run. Partial output of
a stopped run sits in staging folders that are never read.

Pairs of one sample are scored once at the lowest threshold still missing and
labelled with every threshold they reach; the scoring time is recorded as the
cell's ``cosine_time`` and the file writing as its ``find_time``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docpairs.operators import corpus as K
from docpairs.operators import posting_join as PJ
from docpairs.operators import similarity as S
from docpairs.operators import vectors as V
from docpairs.operators.cleaning import clean_documents
from docpairs.plans.corpus_vectors import MIN_WORDS, input_fingerprint, read_inputs
from docpairs.session import cut_lineage, require_checkpoint_dir, stored
from docpairs.sources import pair_files as PF
from docpairs.sources.feed import current_corpus
from docpairs.sources.tables import complete_version, is_complete, materialize_stage, params_path, publish, publish_cells

THRESHOLDS = (0.3, 0.5, 0.7, 0.9)
EXECUTOR_LABELS = (4, 7, 9, 12)
SLICE_COUNTS = (4, 7, 10)
SAMPLE_K = 1000
SAMPLE_SEED = 0

RUN_SCHEMA = T.StructType(
    [
        T.StructField("strategy", T.StringType()),
        T.StructField("sample_name", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("heuristic", T.BooleanType()),
        T.StructField("pairs_count", T.LongType()),
        T.StructField("tfidf_time", T.DoubleType()),
        T.StructField("cosine_time", T.DoubleType()),
        T.StructField("find_time", T.DoubleType()),
        T.StructField("exec_time", T.DoubleType()),
        T.StructField("total_time", T.DoubleType()),
        T.StructField("n_slices", T.IntegerType()),
        T.StructField("n_executors", T.IntegerType()),
    ]
)


def stage_root(spark: SparkSession, folder: str) -> str:
    """Where the stages of ``folder`` are stored; tables that change get new stages."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/docpairs/stages/{input_fingerprint(spark, folder)}"


@dataclass
class SampleStages:
    samples: DataFrame
    cleaned: DataFrame
    weights: DataFrame
    fit_times: DataFrame


def prepare_samples(spark: SparkSession, folder: str, k: int = SAMPLE_K, seed: int = SAMPLE_SEED) -> DataFrame:
    """The stored samples ``sample_name, doc_id, n_chars`` (built once per parameters)."""
    def build() -> DataFrame:
        docs = K.eligible_documents(current_corpus(read_inputs(spark, folder).feed), MIN_WORDS)
        return K.named_samples(docs, k, seed)

    return materialize_stage(spark, stage_root(spark, folder), "samples", {"k": k, "seed": seed}, build)


def clean_samples(spark: SparkSession, folder: str, k: int = SAMPLE_K, seed: int = SAMPLE_SEED) -> DataFrame:
    """Stored ``sample_name, doc_id, tokens, clean_text``; each document is cleaned once."""
    def build() -> DataFrame:
        inputs = read_inputs(spark, folder)
        samples = prepare_samples(spark, folder, k, seed)
        members = samples.select("doc_id").distinct()
        docs = current_corpus(inputs.feed).join(members, "doc_id", "left_semi")
        cleaned = clean_documents(docs, inputs.stop_words, inputs.lemma_forms)
        return samples.select("sample_name", "doc_id").join(cleaned, "doc_id").select(
            "sample_name", "doc_id", "tokens", "clean_text"
        )

    return materialize_stage(spark, stage_root(spark, folder), "cleaned", {"k": k, "seed": seed}, build)


def vectorize_samples_stages(
    spark: SparkSession, folder: str, k: int = SAMPLE_K, seed: int = SAMPLE_SEED
) -> SampleStages:
    """Per-sample TF-IDF fits, each stored with its fit time."""
    root = stage_root(spark, folder)
    cleaned = clean_samples(spark, folder, k, seed)
    samples = prepare_samples(spark, folder, k, seed)
    for name in K.SAMPLE_NAMES:
        params = {"k": k, "seed": seed, "sample": name}

        def build(name=name) -> DataFrame:
            return V.tfidf(cleaned.where(F.col("sample_name") == name), groups=["sample_name"])

        weights_missing = complete_version(spark, params_path(root, "weights", params)) is None
        if weights_missing or complete_version(spark, params_path(root, "fit_times", params)) is None:
            start = time.time()
            if weights_missing:
                materialize_stage(spark, root, "weights", params, build)
            else:  # a run stopped between the two stores: time the fit again
                build().write.format("noop").mode("overwrite").save()
            elapsed = time.time() - start
            record = spark.createDataFrame([(name, elapsed)], "sample_name string, tfidf_time double")
            materialize_stage(spark, root, "fit_times", params, lambda record=record: record)
    paths = {
        stage: [complete_version(spark, params_path(root, stage, {"k": k, "seed": seed, "sample": n})) for n in K.SAMPLE_NAMES]
        for stage in ("weights", "fit_times")
    }
    weights = spark.read.parquet(*paths["weights"])
    fit_times = spark.read.parquet(*paths["fit_times"])
    return SampleStages(samples, cleaned, weights.select("sample_name", "doc_id", "term", "weight"), fit_times)


def vectorize_samples(spark: SparkSession, folder: str, k: int = SAMPLE_K, seed: int = SAMPLE_SEED) -> DataFrame:
    """Stored per-sample weights ``sample_name, doc_id, term, weight``."""
    return vectorize_samples_stages(spark, folder, k, seed).weights


def materialize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The weights stage (k = 1000, seed 0): built on the first call, reloaded afterwards."""
    return vectorize_samples(spark, folder, SAMPLE_K, SAMPLE_SEED)


def _cell_path(root: str, kind: str, sample: str, threshold: float, heuristic: bool, extra: str = "") -> str:
    return f"{root}/{kind}/sample_name={sample}/threshold={threshold!r}/heuristic={str(heuristic).lower()}{extra}"


def sweep_root(
    spark: SparkSession,
    folder: str,
    strategy: str,
    k: int,
    seed: int,
    store: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
) -> str:
    """Where a sweep keeps its results; a sweep over other thresholds has a store of its own."""
    params = {"k": k, "seed": seed, "thresholds": "_".join(repr(t) for t in sorted(map(float, thresholds)))}
    return params_path(store or stage_root(spark, folder), f"sweep_{strategy}", params)


def brute_force_sweep_store(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[float] = THRESHOLDS,
    k: int = SAMPLE_K,
    seed: int = SAMPLE_SEED,
    after_cell: Callable[[str, float, bool], None] | None = None,
    store: str | None = None,
) -> str:
    """Score every pair of each sample (or finish doing so); return the sweep's store root.

    ``store`` overrides the folder under which the sweep keeps its results
    (by default inside the session's checkpoint folder); the parameters are
    always part of the path. ``after_cell`` is called after each cell is
    published, which lets callers observe progress.
    """
    stages = vectorize_samples_stages(spark, folder, k, seed)
    root = sweep_root(spark, folder, "sequential", k, seed, store, thresholds)
    fit = {r["sample_name"]: r["tfidf_time"] for r in stages.fit_times.collect()}
    ts = sorted(float(t) for t in thresholds)
    for sample in K.SAMPLE_NAMES:
        sample_w = stages.weights.where(F.col("sample_name") == sample).drop("sample_name")
        for heuristic in (False, True):
            missing = [t for t in ts if not _cell_done(spark, root, sample, t, heuristic)]
            if not missing:
                continue
            start = time.time()
            scored = cut_lineage(S.similarity_join(sample_w, missing[0], heuristic=heuristic, strategy="tiles"))
            cosine_time = time.time() - start
            _publish_cells(spark, root, sample, heuristic, missing, scored, fit.get(sample, 0.0), cosine_time)
            if after_cell is not None:
                for t in missing:
                    after_cell(sample, t, heuristic)
    _mark_complete(spark, root)
    return root


def _cell_done(spark: SparkSession, root: str, sample: str, t: float, heuristic: bool) -> bool:
    return all(
        is_complete(spark, p)
        for p in (
            _cell_path(root, "pairs", sample, t, heuristic),
            _cell_path(root, "runs", sample, t, heuristic),
            PF.pair_file_path(f"{root}/seq_result", sample, t, heuristic),
        )
    )


def _label(pairs: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Pairs with one row per listed threshold they reach."""
    return pairs.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))).where(
        F.round(F.col("similarity"), 9) >= F.col("threshold")
    )


def _publish_cells(spark, root, sample, heuristic, thresholds, scored, tfidf_time, cosine_time) -> None:
    """Pairs, pair files and run records of the given thresholds of one sample, one job each."""
    start = time.time()
    cells = [(t,) for t in thresholds]
    labelled = _label(scored, thresholds)
    publish_cells(
        labelled.select("threshold", "doc_a", "doc_b", "similarity"),
        ["threshold"],
        cells,
        lambda c: _cell_path(root, "pairs", sample, c[0], heuristic),
        lambda df, staging: df.write.partitionBy("threshold").parquet(staging),
    )
    stored = load_store_partitioned(spark, f"{root}/pairs").where(
        (F.col("sample_name") == sample) & (F.col("heuristic") == F.lit(heuristic))
    )
    PF.write_pair_cells(
        stored.where(F.col("threshold").isin(*thresholds)),
        ["threshold"],
        cells,
        lambda c: PF.pair_file_path(f"{root}/seq_result", sample, c[0], heuristic),
    )
    counts = {r["threshold"]: r["n"] for r in stored.groupBy("threshold").agg(F.count(F.lit(1)).alias("n")).collect()}
    find_time = time.time() - start
    records = spark.createDataFrame(
        [
            (
                "sequential", sample, float(t), bool(heuristic), int(counts.get(t, 0)), float(tfidf_time),
                float(cosine_time), float(find_time), None, float(tfidf_time + cosine_time + find_time), None, None,
            )
            for t in thresholds
        ],
        RUN_SCHEMA,
    ).withColumn("_t", F.col("threshold"))
    publish_cells(
        records,
        ["_t"],
        cells,
        lambda c: _cell_path(root, "runs", sample, c[0], heuristic),
        lambda df, staging: df.write.partitionBy("_t").parquet(staging),
    )


def _mark_complete(spark: SparkSession, root: str) -> None:
    if is_complete(spark, root):
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, False).close()


def load_results(spark: SparkSession, root: str) -> DataFrame:
    """Pair rows of a complete sweep store; fails naming the path when missing."""
    if not is_complete(spark, root):
        raise FileNotFoundError(f"no complete sweep results at {root} (missing folder or _SUCCESS marker)")
    pairs = load_store_partitioned(spark, f"{root}/pairs")
    return pairs.select("sample_name", "threshold", "heuristic", "doc_a", "doc_b", "similarity")


def load_store_partitioned(spark: SparkSession, path: str) -> DataFrame:
    schema = "doc_a string, doc_b string, similarity double, sample_name string, threshold double, heuristic boolean"
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    runs = spark.read.schema(RUN_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/runs")
    return runs


def brute_force_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact pairs of every sample, threshold and heuristic setting, from the stored sweep."""
    return load_results(spark, brute_force_sweep_store(spark, folder))


def load_sweep_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the stored exact sweep of ``folder``; fails naming the path when it was never written."""
    return load_results(spark, sweep_root(spark, folder, "sequential", SAMPLE_K, SAMPLE_SEED))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs found and timings per grid cell of the exact sweep, zero counts included."""
    root = brute_force_sweep_store(spark, folder)
    grid = _grid(spark, THRESHOLDS, (False, True))
    counts = (
        load_results(spark, root)
        .groupBy("sample_name", "threshold", "heuristic")
        .agg(F.count(F.lit(1)).alias("pairs_count"))
    )
    runs = load_runs(spark, root).select(
        "sample_name", "threshold", "heuristic", "tfidf_time", "cosine_time", "find_time", "total_time"
    )
    return (
        grid.join(counts, ["sample_name", "threshold", "heuristic"], "left")
        .join(runs, ["sample_name", "threshold", "heuristic"], "left")
        .select(
            "sample_name",
            "threshold",
            "heuristic",
            F.coalesce(F.col("pairs_count"), F.lit(0)).cast("long").alias("pairs_count"),
            "tfidf_time",
            "cosine_time",
            "find_time",
            "total_time",
        )
    )


def _grid(spark: SparkSession, thresholds: Sequence[float], heuristics: Sequence[bool]) -> DataFrame:
    rows = [(s, float(t), bool(h)) for s in K.SAMPLE_NAMES for t in thresholds for h in heuristics]
    return spark.createDataFrame(rows, "sample_name string, threshold double, heuristic boolean")


def first_pair(spark: SparkSession, folder: str) -> DataFrame:
    """One exact pair per sample and threshold with both cleaned texts, or ``found = false``."""
    root = brute_force_sweep_store(spark, folder)
    stages = vectorize_samples_stages(spark, folder)
    pairs = load_results(spark, root).where(~F.col("heuristic"))
    mass = V.order_by_mass(V.document_mass(stages.weights, stages.cleaned, ["sample_name"]), ["sample_name"])
    ra = mass.select("sample_name", F.col("doc_id").alias("doc_a"), F.col("mass_rank").alias("_ra"))
    rb = mass.select("sample_name", F.col("doc_id").alias("doc_b"), F.col("mass_rank").alias("_rb"))
    best = (
        pairs.join(ra, ["sample_name", "doc_a"])
        .join(rb, ["sample_name", "doc_b"])
        .groupBy("sample_name", "threshold")
        .agg(
            F.min(
                F.struct(
                    F.least("_ra", "_rb").alias("lo"),
                    F.greatest("_ra", "_rb").alias("hi"),
                    "doc_a",
                    "doc_b",
                    "similarity",
                )
            ).alias("_best")
        )
    )
    texts = stages.cleaned.select("sample_name", "doc_id", "clean_text")
    ta = texts.select("sample_name", F.col("doc_id").alias("doc_a"), F.col("clean_text").alias("text_a"))
    tb = texts.select("sample_name", F.col("doc_id").alias("doc_b"), F.col("clean_text").alias("text_b"))
    grid = _grid(spark, THRESHOLDS, (False,)).drop("heuristic")
    shown = grid.join(best, ["sample_name", "threshold"], "left").select(
        "sample_name",
        "threshold",
        F.col("_best").isNotNull().alias("found"),
        F.col("_best.doc_a").alias("doc_a"),
        F.col("_best.doc_b").alias("doc_b"),
        F.col("_best.similarity").alias("similarity"),
    )
    return shown.join(ta, ["sample_name", "doc_a"], "left").join(tb, ["sample_name", "doc_b"], "left").select(
        "sample_name", "threshold", "found", "doc_a", "doc_b", "similarity", "text_a", "text_b"
    )


def write_pairs(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    """Write the longest sample's pairs at ``t`` as a pair file and read them back."""
    stages = vectorize_samples_stages(spark, folder)
    weights = stages.weights.where(F.col("sample_name") == K.LONGEST).drop("sample_name")
    pairs = S.similarity_join(weights, t)
    root = f"{require_checkpoint_dir(spark).rstrip('/')}/docpairs/pair_files/{input_fingerprint(spark, folder)}"
    path = PF.pair_file_path(root, K.LONGEST, t)
    PF.write_pairs(pairs, path)
    return PF.read_pairs(spark, path)


def prefix_filter_sweep_store(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[float] = THRESHOLDS,
    executor_labels: Sequence[int] = EXECUTOR_LABELS,
    slice_counts: Sequence[int] = SLICE_COUNTS,
    k: int = SAMPLE_K,
    seed: int = SAMPLE_SEED,
) -> str:
    """Run the prefix-filtered join for every partition setting; return the store root.

    All samples are indexed once. For each (executors, slices) setting they are
    then joined once, at the lowest threshold, in ``executors * slices`` shuffle partitions; the time of
    that join is the ``exec_time`` of all the setting's cells. The setting applies
    to a session of its own and leaves the caller's as it is.
    Each setting's pairs are stored, a pair file is written per sample,
    threshold, heuristic and executor label (the first setting of a label
    writes it), and one run record per cell.
    """
    stages = vectorize_samples_stages(spark, folder, k, seed)
    fit = {r["sample_name"]: r["tfidf_time"] for r in stages.fit_times.collect()}
    root = sweep_root(spark, folder, "mapreduce", k, seed, thresholds=thresholds)
    ts = sorted(float(t) for t in thresholds)
    groups = ["sample_name"]
    mass = stages.weights.groupBy("sample_name", "doc_id").agg(F.sum("weight").alias("mass"))
    tables = None
    cells = [(s_, t, h) for s_ in K.SAMPLE_NAMES for t in ts for h in (False, True)]
    for n_exec in executor_labels:
        for n_slices in slice_counts:
            setting = f"/setting=e{n_exec}s{n_slices}"
            if is_complete(spark, f"{root}/settings{setting}"):
                continue
            session = spark.newSession()
            session.conf.set("spark.sql.shuffle.partitions", str(int(n_exec) * int(n_slices)))
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            if tables is None:
                index = PJ.posting_index(stages.weights, ts[0], groups)
                tables = [stored(index.members, "class_members"), index.packed]
            moved = PJ.PostingIndex(*[session.read.schema(d.schema).parquet(*d.inputFiles()) for d in tables])
            start = time.time()
            found = stored(PJ.document_pairs(PJ.join_index(moved, ts[0], groups), ts[0], groups), "sweep_pairs")
            exec_time = time.time() - start
            scored = spark.read.schema(found.schema).parquet(*found.inputFiles())
            kept = S.mass_filter(scored, mass, groups)
            both = _label(scored, ts).withColumn("heuristic", F.lit(False)).unionByName(
                _label(kept, ts).withColumn("heuristic", F.lit(True))
            )
            pairs_path = f"{root}/pairs{setting}"
            publish(spark, pairs_path, lambda staging, df=both: df.write.parquet(staging))
            pairs = spark.read.parquet(pairs_path)
            PF.write_pair_cells(
                pairs,
                ["sample_name", "threshold", "heuristic"],
                cells,
                lambda c, n_exec=n_exec: PF.pair_file_path(
                    f"{root}/mr_result", c[0], c[1], c[2], name=f"{n_exec}_workers"
                ),
            )
            counts = {
                (r["sample_name"], r["threshold"], r["heuristic"]): r["n"]
                for r in pairs.groupBy("sample_name", "threshold", "heuristic")
                .agg(F.count(F.lit(1)).alias("n"))
                .collect()
            }
            rows = []
            for sample, t, heuristic in cells:
                tf = float(fit.get(sample, 0.0))
                rows.append(
                    (
                        "mapreduce", sample, t, heuristic, int(counts.get((sample, t, heuristic), 0)), tf,
                        None, None, float(exec_time), tf + float(exec_time), int(n_slices), int(n_exec),
                    )
                )
            record = spark.createDataFrame(rows, RUN_SCHEMA)
            publish(spark, f"{root}/settings{setting}", lambda staging, df=record: df.write.parquet(staging))
    _mark_complete(spark, root)
    return root


def prefix_filter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the prefix-filter sweep; identical for every partition setting.

    Returns the rows of the first setting after checking that every other
    setting stored the same rows. Similarities are compared rounded to 9
    decimals: the summation order, and so the last bits of a sum, follows the
    partitioning.
    """
    root = prefix_filter_sweep_store(spark, folder)
    cols = ["sample_name", "threshold", "heuristic", "doc_a", "doc_b", "similarity"]
    first = f"e{EXECUTOR_LABELS[0]}s{SLICE_COUNTS[0]}"
    base = spark.read.parquet(f"{root}/pairs/setting={first}").select(*cols)
    key = [*cols[:-1], F.round("similarity", 9).alias("similarity")]
    for n_exec in EXECUTOR_LABELS:
        for n_slices in SLICE_COUNTS:
            other = spark.read.parquet(f"{root}/pairs/setting=e{n_exec}s{n_slices}").select(*cols)
            a, b = other.select(*key), base.select(*key)
            if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
                raise RuntimeError(f"partition setting e{n_exec}s{n_slices} changed the pairs")
    return base
