"""Holdout evaluation: split, neighbour graph, predictions, scores.

A run cleans the ratings, writes the seeded split to its work folder (the
"test rows written" artefact, and a lineage cut), builds the neighbour graph
from training rows only, writes the graph, and predicts every test row from
it. Every later step reads the written tables, so a lost executor recomputes
from them, not from the raw input.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemweave.config import LshConfig, min_cosine
from itemweave.operators import cleaning, lsh, predict, similarity, splits, vectors
from itemweave.session import brief_shuffles, run_folder
from itemweave.sources import files, tables

SPLIT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("is_test", T.BooleanType()),
])

EDGE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("cosine_sim", T.DoubleType()),
])


def clean_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ratings of ``data_dir``: one current, valid rating per (user, movie)."""
    return cleaning.clean_ratings(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


@dataclass
class Split:
    """A written holdout split: training and test rows read back from the work folder."""

    folder: str
    all_rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.all_rows.where(~F.col("is_test")).select("user_id", "movie_id", "rating")

    @property
    def test(self) -> DataFrame:
        return self.all_rows.where(F.col("is_test")).select("user_id", "movie_id", "rating")


def write_split(spark: SparkSession, clean: DataFrame, folder: str, test_fraction: float = 0.1,
                seed: int = 42) -> Split:
    """Flag each cleaned rating as test or training, write it partitioned by the flag, read it back."""
    path = f"{folder}/split"
    with brief_shuffles(spark):
        splits.with_test_flag(clean, test_fraction, seed).write.mode("overwrite").partitionBy("is_test").parquet(path)
    return Split(folder, spark.read.schema(SPLIT_SCHEMA).parquet(path))


def new_split(spark: SparkSession, data_dir: str, job: str, test_fraction: float = 0.1,
              seed: int = 42) -> Split:
    return write_split(spark, clean_input(spark, data_dir), run_folder(spark, job), test_fraction, seed)


def write_edges(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """Write a neighbour graph and read it back (movie_id, rank, neighbor_id, cosine_sim)."""
    with brief_shuffles(spark):
        edges.select(*[F.col(f.name).cast(f.dataType) for f in EDGE_SCHEMA.fields]).write.mode(
            "overwrite").parquet(path)
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def exact_graph(train: DataFrame, threshold: float, top_k: int | None) -> DataFrame:
    """Exact pairs, both directions, ranked and capped at ``top_k`` per movie."""
    return similarity.neighbor_graph(train, threshold, top_k)


def write_directions(spark: SparkSession, train: DataFrame, cfg: LshConfig, folder: str) -> DataFrame:
    """Fit and write the LSH directions over the training users; returns them read back."""
    path = f"{folder}/directions"
    index = vectors.user_dense_index(train)
    with brief_shuffles(spark):
        lsh.lsh_directions(index, cfg.num_hash_tables, cfg.seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lsh_graph(spark: SparkSession, train: DataFrame, cfg: LshConfig, folder: str) -> DataFrame:
    """LSH pairs (written directions, training rows), both directions, capped at ``cfg.top_k``."""
    write_directions(spark, train, cfg, folder)
    buckets = lsh.lsh_item_buckets(train, cfg.bucket_length, cfg.num_hash_tables, cfg.seed)
    with brief_shuffles(spark):
        buckets.write.mode("overwrite").parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    pairs = lsh.lsh_item_pairs(train, buckets, cfg.threshold)
    return similarity.top_k_edges(similarity.symmetric_edges(pairs), cfg.top_k)


def build_graph(spark: SparkSession, split: Split, cfg: LshConfig, method: str) -> DataFrame:
    """The training neighbour graph, written to the run folder and read back."""
    if method == "exact":
        edges = exact_graph(split.train, cfg.threshold, cfg.top_k)
    elif method == "lsh":
        edges = lsh_graph(spark, split.train, cfg, split.folder)
    else:
        raise ValueError(f"unknown similarity method {method!r}")
    return write_edges(spark, edges, f"{split.folder}/edges")


def targets_graph(graph: DataFrame, test: DataFrame) -> DataFrame:
    """The graph pruned to movies that have test rows; same rows before or after the cap."""
    return similarity.restrict_to_movies(graph, test.select("movie_id").distinct())


def score(split: Split, graph: DataFrame, default_rating: float | None = 3.0, capped: bool = True) -> DataFrame:
    """Predict every test row from the graph and training history.

    ``capped`` says whether the graph holds a bounded number of neighbours per movie.
    """
    find = predict.target_evidence if capped else predict.history_evidence
    evidence = find(split.test, targets_graph(graph, split.test), split.train)
    return predict.score_targets(split.test, evidence, default_rating)


def holdout_scores(spark: SparkSession, data_dir: str, job: str, cfg: LshConfig, method: str,
                   default_rating: float | None = 3.0) -> tuple[Split, DataFrame, DataFrame]:
    split = new_split(spark, data_dir, job, seed=cfg.seed)
    graph = build_graph(spark, split, cfg, method)
    return split, graph, score(split, graph, default_rating, cfg.top_k is not None)


def run_holdout_job(spark: SparkSession, data_dir: str, cfg: LshConfig, method: str = "lsh",
                    job: str = "holdout", log_partitioning: bool = True,
                    results_dir: str | None = None, repartitions: str = "spark_choice",
                    predictions: str = "predictions") -> DataFrame:
    """The deploy job: predictions CSV, one run-log row, and the predictions read back.

    Both go to ``results_dir`` (default: the run's own folder). Runs that share one add
    to its run log, and overwrite its predictions unless they name folders of their own.

    The elapsed time covers graph building, prediction and scoring; the
    predictions are computed once (by the CSV write) and scored from the file.
    """
    split = new_split(spark, data_dir, job, seed=cfg.seed)
    results = results_dir or split.folder
    written, record = _logged_run(spark, split, tables.table_path(data_dir, "movie_ratings"), cfg, method, results, predictions)
    schema = files.RUN_LOG if log_partitioning else files.RUN_LOG_LOCAL
    _append_record(spark, record | {"repartitions": repartitions}, f"{results}/run_log", schema)
    return written


def _append_record(spark: SparkSession, record: dict, path: str, schema: T.StructType) -> None:
    row = spark.createDataFrame([tuple(record[f.name] for f in schema.fields)], schema)
    files.append_run_log(spark, row, path, schema)


def _logged_run(spark: SparkSession, split: Split, input_path: str, cfg: LshConfig, method: str,
                results: str, predictions: str = "predictions") -> tuple[DataFrame, dict]:
    """Build the graph, write the predictions to ``results``; returns them read back, and the run's log record."""
    start = time.time()
    graph = build_graph(spark, split, cfg, method)
    rows = Observation()
    scored = score(split, graph, cfg.default_rating, cfg.top_k is not None).observe(
        rows, F.count("*").alias("test_rows"), F.count_if("is_fallback").alias("fallback_rows"))
    path = files.write_predictions(scored, f"{results}/{predictions}", input_path)
    written = files.read_predictions(spark, path)
    metrics = predict.error_metrics(written).first()
    elapsed = time.time() - start
    return written, {
        **rows.get,
        "input_file": input_path,
        "elapsed_s": float(elapsed),
        "rmse": metrics["rmse"],
        "mae": metrics["mae"],
        "bucket_length": float(cfg.bucket_length),
        "num_hash_tables": int(cfg.num_hash_tables),
        "threshold": float(cfg.threshold),
        "run_stamp": time.strftime("%Y%m%d_%H%M%S", time.gmtime(start)),
    }


# Threshold at which every shipped job defaults: a distance, cosine > 0.28.
DEFAULT = LshConfig()


def holdout_lsh(spark: SparkSession, data_dir: str, cfg: LshConfig = DEFAULT,
                results_dir: str | None = None) -> DataFrame:
    """Deploy job: LSH graph (2.0, 1 table, 1.2), top 100, 3.0 fallback; CSV and run-log row written."""
    return run_holdout_job(spark, data_dir, cfg, "lsh", job="holdout_lsh", results_dir=results_dir)


PARTITION_SETTINGS = (1, 2, 4, 8, 16, None)


def compare_partitions(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                       settings=PARTITION_SETTINGS, cfg: LshConfig = DEFAULT) -> DataFrame:
    """Run the deploy job once per number of partitions (None: Spark's choice), to compare accuracy and time.

    All runs score the same written split. They share ``results_dir``: each overwrites
    the predictions there and adds a row to ``partition_log``. Returns this call's rows.
    """
    split = new_split(spark, data_dir, "compare_partitions", seed=cfg.seed)
    results = results_dir or split.folder
    call_id = uuid.uuid4().hex
    for n in settings:
        name = "spark_choice" if n is None else str(n)
        spread = Split(f"{split.folder}/{name}", splits.repartition_ratings(split.all_rows, n))
        _, record = _logged_run(spark, spread, tables.table_path(data_dir, "movie_ratings"), cfg, "lsh", results)
        _append_record(spark, record | {"repartitions": name, "call_id": call_id}, f"{results}/partition_log", files.PARTITION_LOG)
    log = files.read_run_log(spark, f"{results}/partition_log", schema=files.PARTITION_LOG)
    return log.where(F.col("call_id") == call_id).select("repartitions", "test_rows", "fallback_rows", "rmse", "mae", "elapsed_s")


def holdout_uncapped(spark: SparkSession, data_dir: str, cfg: LshConfig = DEFAULT.with_(top_k=None),
                     results_dir: str | None = None) -> DataFrame:
    """Local deploy variant: LSH graph without the neighbour cap; run-log row has no partitioning field."""
    return run_holdout_job(spark, data_dir, cfg, "lsh", job="holdout_uncapped", log_partitioning=False,
                           results_dir=results_dir)


PROTOTYPE = LshConfig(bucket_length=1.5, num_hash_tables=3, threshold=1.0, top_k=None, seed=42)


def prototype_eval(spark: SparkSession, data_dir: str, cfg: LshConfig = PROTOTYPE) -> DataFrame:
    """Prototype run: LSH (1.5, 3 tables, 1.0), no cap, scoring only covered test rows.

    The rmse and mae of the returned rows are written next to them.
    """
    split, _, scored = holdout_scores(spark, data_dir, "prototype_eval", cfg, "lsh", default_rating=None)
    path = f"{split.folder}/covered_predictions"
    scored.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    predict.error_metrics(rows).write.mode("overwrite").parquet(f"{split.folder}/metrics")
    return rows


def holdout_exact(spark: SparkSession, data_dir: str, threshold: float = 1.2, top_k: int | None = 100) -> DataFrame:
    """Holdout job with exact similarities; rmse and mae over all test rows are written alongside."""
    cfg = DEFAULT.with_(threshold=threshold, top_k=top_k)
    split, _, scored = holdout_scores(spark, data_dir, "holdout_exact", cfg, "exact")
    path = f"{split.folder}/predictions"
    scored.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    predict.error_metrics(rows).write.mode("overwrite").parquet(f"{split.folder}/metrics")
    return rows.select("user_id", "movie_id", "pred_rating", "actual_rating")


def _exact_parts(spark: SparkSession, data_dir: str, job: str, threshold: float = 1.2, top_k: int = 100):
    split = new_split(spark, data_dir, job)
    graph = build_graph(spark, split, DEFAULT.with_(threshold=threshold, top_k=top_k), "exact")
    return split, graph


def evidence_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Per test row, the target's kept neighbours the user rated in training, with cos and rating."""
    split, graph = _exact_parts(spark, data_dir, "target_neighbor_evidence", threshold)
    return predict.target_evidence(split.test, targets_graph(graph, split.test), split.train)


def weighted_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Weighted-mean prediction, evidence count and weight per (user, target) with evidence."""
    return predict.weighted_predictions(evidence_table(spark, data_dir, threshold))


def score_all_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Every test row with its prediction or the 3.0 fallback, and whether it fell back."""
    split, graph = _exact_parts(spark, data_dir, "score_all_targets", threshold)
    return score(split, graph)


def score_covered_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Test rows that have a real prediction, as the prototype scored them."""
    split, graph = _exact_parts(spark, data_dir, "score_covered_targets", threshold)
    return score(split, graph, default_rating=None)


def coverage_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Test rows per fallback cause (unseen user, unseen movie, no neighbours, no rated neighbour) or covered."""
    split, graph = _exact_parts(spark, data_dir, "prediction_coverage", threshold)
    return predict.prediction_coverage(score(split, graph), split.train, graph)


def metrics_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Scored rows, covered rows, rmse and mae over all test rows."""
    split, graph = _exact_parts(spark, data_dir, "holdout_metrics", threshold)
    return predict.error_metrics(score(split, graph))


def restricted_graph_table(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """The capped training graph pruned to movies that have test rows."""
    split, graph = _exact_parts(spark, data_dir, "restrict_graph_to_targets", threshold)
    return targets_graph(graph, split.test)


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = 1.4) -> DataFrame:
    """Model against constant 3.0 on covered test rows; :func:`check_quality_gate` raises when the model does not win."""
    split, graph = _exact_parts(spark, data_dir, "cf_beats_constant", threshold)
    scored = score(split, graph)
    path = f"{split.folder}/scored"
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    err = F.col("pred_rating") - F.col("actual_rating")
    const = F.lit(3.0) - F.col("actual_rating")
    cov = ~F.col("is_fallback")
    return scored.agg(
        F.count_if(cov).alias("covered"),
        F.sqrt(F.avg(F.when(cov, err * err))).alias("rmse_model"),
        F.avg(F.when(cov, F.abs(err))).alias("mae_model"),
        F.sqrt(F.avg(F.when(cov, const * const))).alias("rmse_constant"),
        F.avg(F.when(cov, F.abs(const))).alias("mae_constant"),
        F.sqrt(F.avg(err * err)).alias("rmse_all"),
    )


def check_quality_gate(gate: DataFrame) -> None:
    """Raise when no test row is covered or the model does not beat the constant on covered rows."""
    row = gate.first()
    if not row["covered"] or row["rmse_model"] >= row["rmse_constant"]:
        raise AssertionError(f"item-item predictions do not beat the constant: {row.asDict()}")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(1.2, 1.3, 1.35, 1.4),
                    top_k: int = 100) -> DataFrame:
    """Error and coverage per distance threshold on one split, from one set of cosines and one scoring pass.

    Neighbour lists are ordered by cosine, so a stricter threshold's top-k
    list is the loosest threshold's top-k list cut at its cosine bound. One
    ranked graph therefore serves every threshold, and each threshold's
    weighted mean is a conditional sum over the same evidence rows.
    """
    split = new_split(spark, data_dir, "threshold_sweep")
    loosest = max(thresholds)
    path = f"{split.folder}/cosines"
    similarity.close_pairs(similarity.all_pair_cosines(split.train, least=min_cosine(loosest)), loosest).select(
        "movie_i", "movie_j", "cosine_sim").write.mode("overwrite").parquet(path)
    cosines = spark.read.parquet(path)
    graph = write_edges(spark, similarity.top_k_edges(similarity.symmetric_edges(cosines), top_k),
                        f"{split.folder}/edges")
    evidence = predict.target_evidence(split.test, targets_graph(graph, split.test), split.train)
    ts = [float(t) for t in thresholds]
    bound = {t: F.lit(min_cosine(t)) for t in ts}
    ev = evidence.select(
        "user_id", F.col("target_id").alias("movie_id"), "cosine_sim", "neighbor_rating",
        F.lit(None).cast("double").alias("actual"))
    tg = split.test.select("user_id", "movie_id", F.lit(None).cast("double").alias("cosine_sim"),
                           F.lit(None).cast("double").alias("neighbor_rating"), F.col("rating").alias("actual"))
    cos, r = F.col("cosine_sim"), F.col("neighbor_rating")
    per_row = ev.unionByName(tg).groupBy("user_id", "movie_id").agg(
        F.max("actual").alias("actual"),
        *[F.sum(F.when(cos > bound[t], cos * r)).alias(f"num{i}") for i, t in enumerate(ts)],
        *[F.sum(F.when(cos > bound[t], cos)).alias(f"den{i}") for i, t in enumerate(ts)],
    ).where(F.col("actual").isNotNull())
    metrics = []
    for i, _ in enumerate(ts):
        ok = F.col(f"den{i}") > 0
        err = F.when(ok, F.col(f"num{i}") / F.col(f"den{i}")).otherwise(F.lit(3.0)) - F.col("actual")
        metrics += [F.count_if(ok).alias(f"covered{i}"), F.sqrt(F.avg(err * err)).alias(f"rmse{i}"),
                    F.avg(F.abs(err)).alias(f"mae{i}")]
    stacked = ", ".join(f"{t!r}D, covered{i}, rmse{i}, mae{i}" for i, t in enumerate(ts))
    per_threshold = per_row.agg(*metrics).selectExpr(
        f"stack({len(ts)}, {stacked}) as (threshold, covered, rmse, mae)")
    counts = similarity.pair_counts_by_threshold(cosines, ts).select("threshold", "pairs")
    return per_threshold.join(counts, "threshold").select(
        F.col("threshold").cast("double"), "pairs", F.col("covered").cast("long"), "rmse", "mae")


def predictions_roundtrip(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Scored test rows written as the headed predictions CSV (twice, overwriting) and read back."""
    split, graph = _exact_parts(spark, data_dir, "predictions_csv_roundtrip", threshold)
    scored = score(split, graph)
    stage = f"{split.folder}/scored"
    scored.write.mode("overwrite").parquet(stage)
    scored = spark.read.parquet(stage)
    input_path = tables.table_path(data_dir, "movie_ratings")
    files.write_predictions(scored, f"{split.folder}/out", input_path)
    path = files.write_predictions(scored, f"{split.folder}/out", input_path)
    return files.read_predictions(spark, path)


def recommendations(spark: SparkSession, data_dir: str, threshold: float = 1.2, top_k: int = 100,
                    n: int = 10) -> DataFrame:
    """Each user's n best unrated movies, scored from the capped graph over all cleaned ratings."""
    folder = run_folder(spark, "recommend_top_n")
    history_path = f"{folder}/history"
    with brief_shuffles(spark):
        clean_input(spark, data_dir).write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    graph = write_edges(spark, similarity.neighbor_graph(history, threshold, top_k), f"{folder}/edges")
    return predict.recommend_top_n(history, graph, n)
