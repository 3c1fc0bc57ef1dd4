"""Reports over the run log: typed fields, partitioning modes, per-size summaries and box-plot numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.functions.text import (
    dataset_label,
    dataset_name,
    dataset_position,
    parse_run_stamp,
    partitioning_mode,
)

RUN_COLUMNS = ["input_file", "elapsed_s", "rmse", "mae", "bucket_length", "num_hash_tables", "threshold",
               "repartitions", "run_stamp"]


def typed_runs(runs: DataFrame) -> DataFrame:
    """Run rows with dataset label, base name, run time and partitioning mode, newest first."""
    return runs.select(
        "input_file",
        dataset_label(F.col("input_file")).alias("dataset"),
        dataset_name(F.col("input_file")).alias("dataset_name"),
        parse_run_stamp(F.col("run_stamp")).alias("run_at"),
        "elapsed_s", "rmse", "mae", "bucket_length", "num_hash_tables", "threshold", "repartitions",
        partitioning_mode(F.col("repartitions")).alias("partitioning"),
    ).orderBy(F.col("run_at").desc_nulls_last())


def runs_by_partitioning(runs: DataFrame, mode: str) -> DataFrame:
    """'spark_choice' runs, or every other run ('manual', null settings included)."""
    auto = F.coalesce(F.col("repartitions") == "spark_choice", F.lit(False))
    if mode == "spark_choice":
        chosen = runs.where(auto)
    elif mode == "manual":
        chosen = runs.where(~auto)
    else:
        raise ValueError("mode must be 'spark_choice' or 'manual'")
    return chosen.select(F.lit(mode).alias("mode"), *RUN_COLUMNS)


def _dataset_order(df: DataFrame, *first) -> DataFrame:
    pos = dataset_position(F.col("dataset"))
    return df.orderBy(*first, pos.asc_nulls_last(), F.col("dataset").asc())


def run_summary(runs: DataFrame) -> DataFrame:
    """Per data set size: runs and the median, min and max of seconds, rmse and mae."""
    labelled = runs.withColumn("dataset", dataset_label(F.col("input_file"))).where(F.col("dataset").isNotNull())
    stats = []
    for src, name in [("elapsed_s", "seconds"), ("rmse", "rmse"), ("mae", "mae")]:
        stats += [
            F.percentile(src, 0.5).alias(f"{name}_median"),
            F.min(src).alias(f"{name}_min"),
            F.max(src).alias(f"{name}_max"),
        ]
    return _dataset_order(labelled.groupBy("dataset").agg(F.count(F.lit(1)).alias("runs"), *stats))


def runs_in_dataset_order(runs: DataFrame) -> DataFrame:
    """Runs with a data set label, ordered 100k, 1M, 10M, 20M, 25M, then others, newest first within."""
    labelled = runs.withColumn("dataset", dataset_label(F.col("input_file"))).where(F.col("dataset").isNotNull())
    return labelled.select(
        "dataset", dataset_position(F.col("dataset")).alias("dataset_pos"), "input_file", "run_stamp", "rmse"
    ).orderBy(F.col("dataset_pos").asc_nulls_last(), F.col("dataset").asc(), F.col("run_stamp").desc())


def names_and_labels(runs: DataFrame) -> DataFrame:
    """Distinct (input_file, run_stamp) with base name, size label and parsed run time."""
    return runs.select("input_file", "run_stamp").distinct().select(
        "input_file", "run_stamp",
        dataset_name(F.col("input_file")).alias("dataset_name"),
        dataset_label(F.col("input_file")).alias("dataset"),
        parse_run_stamp(F.col("run_stamp")).alias("run_at"),
    )


def rmse_box_stats(runs: DataFrame) -> DataFrame:
    """Per (partitioning, data set): runs, quartiles, 1.5-IQR whiskers and outlier count of rmse."""
    keyed = runs.select(
        F.when(F.col("repartitions") == "spark_choice", "spark_choice").otherwise("manual").alias("partitioning"),
        dataset_label(F.col("input_file")).alias("dataset"),
        "rmse",
    ).where(F.col("dataset").isNotNull())
    quart = keyed.groupBy("partitioning", "dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile("rmse", 0.25).alias("q1"),
        F.percentile("rmse", 0.5).alias("median"),
        F.percentile("rmse", 0.75).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    whiskers = keyed.join(quart, ["partitioning", "dataset"]).groupBy("partitioning", "dataset").agg(
        F.min(F.when(F.col("rmse") >= lo_fence, F.col("rmse"))).alias("whisker_low"),
        F.max(F.when(F.col("rmse") <= hi_fence, F.col("rmse"))).alias("whisker_high"),
    )
    counted = keyed.join(whiskers, ["partitioning", "dataset"]).groupBy("partitioning", "dataset").agg(
        F.count_if((F.col("rmse") < F.col("whisker_low")) | (F.col("rmse") > F.col("whisker_high")))
        .alias("outliers")
    )
    out = quart.join(whiskers, ["partitioning", "dataset"]).join(counted, ["partitioning", "dataset"])
    return _dataset_order(
        out.select("partitioning", "dataset", "runs", "q1", "median", "q3", "whisker_low", "whisker_high",
                   "outliers"),
        F.col("partitioning"),
    )
