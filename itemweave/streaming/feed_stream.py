"""Structured Streaming over delivered export files.

Delivered files land in a folder as Parquet files of (file_name, line_no,
line) rows, one export file per ``file_name=...`` partition. Two streams read
that folder:

* **ingest**: parses each micro-batch, quarantines rejected and unaccepted
  lines, and adds the accepted ones to a table that holds the latest rating per
  (user, movie). A batch writes a folder of its own with no more rows than it
  received, and existing files stay as they are. Readers take the latest rating
  over all folders, whatever the file order or batch sizes. Once several folders
  of a similar size have gathered, they are merged into one, so a row is written
  again only a few times over the life of a table.
* **file stats**: per micro-batch, line counts per file by fate; reading sums
  the slices per file.

Quarantine and file stats go to ``.../batch_id=<n>`` in overwrite mode. With
the query's checkpoint, a restart replays an unfinished batch to the same place
and never re-reads a finished file, so no file is lost or applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.functions.latest import latest_key
from itemweave.operators import cleaning
from itemweave.sources import export_lines
from itemweave.sources.folder_lists import FolderList
from itemweave.sources.tables import RATING_LINES

KEYED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
KEYED_TABLE = "user_id long, movie_id long, rating double, rated_at timestamp"

# So many folders of a level are merged into one of the next level.
MERGE_AT = 8


def _source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RATING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def _latest_ratings(rows: DataFrame) -> DataFrame:
    return cleaning.latest_per_key(
        rows, ["user_id", "movie_id"], ["rating", "rated_at"], latest_key(F.col("rated_at"), F.col("rating"))
    ).select(*KEYED_COLUMNS)


def add_keyed_ratings(changes: DataFrame, table_path: str, name: str) -> None:
    """Add ratings to the keyed table as a folder ``name`` of its own.

    A folder that the table already has is left alone, so a repeated batch costs nothing.
    """
    table = FolderList(changes.sparkSession, table_path)
    known = f"level-0-{name}."  # what follows is new in every attempt, so none writes over another
    if not any(folder.startswith(known) for folder in table.names()):
        folder = known + uuid.uuid4().hex
        _latest_ratings(changes).write.parquet(f"{table.path}/{folder}")
        table.change(lambda names: [*names, folder])


def merge_keyed_folders(spark: SparkSession, table_path: str, merge_at: int = MERGE_AT) -> int:
    """Merge folders of the keyed table until no level has ``merge_at``; returns how many merges that took.

    It may run while batches are added. A table of n batches has fewer than ``merge_at``
    folders for each of its log(n) levels.
    """
    table, merges = FolderList(spark, table_path), 0
    while True:
        levels: dict[int, list[str]] = {}
        for name in table.names():
            levels.setdefault(int(name.split("-")[1]), []).append(name)
        full = [level for level, names in sorted(levels.items()) if len(names) >= merge_at]
        if not full:
            return merges
        old, merged = levels[full[0]], f"level-{full[0] + 1}-{uuid.uuid4().hex}"
        rows = spark.read.schema(KEYED_TABLE).parquet(*(f"{table.path}/{name}" for name in old))
        _latest_ratings(rows).write.parquet(f"{table.path}/{merged}")
        # If another merge took some of them meanwhile, this one's folder is not needed.
        table.change(lambda names: [merged, *(name for name in names if name not in old)] if set(old) <= set(names) else names)
        merges += 1


def ingest_batch(batch: DataFrame, batch_id: int, movies: DataFrame, table_path: str, quarantine_path: str) -> None:
    """One micro-batch of the ingest: accepted lines added to the keyed table, the rest quarantined."""
    parsed = export_lines.parse_lines(batch)
    in_catalog = cleaning.catalog_ids(movies)
    flagged = parsed.join(in_catalog, "movie_id", "left").persist()
    in_range = (F.col("rating") >= 0.5) & (F.col("rating") <= 5.0)
    in_time = F.col("rated_ts") <= export_lines.MAX_SECONDS
    accepted = (F.col("status") == "parsed") & F.col("in_catalog").isNotNull() & in_range & in_time
    reason = (
        F.when(F.col("status") == "rejected", F.col("reason"))
        .when(F.col("in_catalog").isNull(), "movie_unknown")
        .when(~in_range, "rating_out_of_range")
        .otherwise("time_out_of_range")
    )
    flagged.where((F.col("status") != "skipped") & ~F.coalesce(accepted, F.lit(False))).select(
        "file_name", "line_no", reason.alias("reason"), "line"
    ).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    rows = flagged.where(accepted).withColumn("rated_at", F.timestamp_seconds("rated_ts"))
    add_keyed_ratings(rows, table_path, f"batch-{batch_id}")
    flagged.unpersist()


def ingest_rating_stream(spark: SparkSession, source_dir: str, movies: DataFrame, table_path: str,
                         quarantine_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         merge_at: int = MERGE_AT) -> None:
    """Process every file delivered so far into the keyed table; call again after new files arrive.

    A table belongs to one checkpoint, whose batch numbers name its folders.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, movies, table_path, quarantine_path)

    _run(_source(spark, source_dir, max_files_per_trigger), handler, checkpoint)
    merge_keyed_folders(spark, table_path, merge_at)


def read_keyed_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed ratings table: one row per (user, movie), its latest rating."""
    folders = FolderList(spark, table_path).paths()
    if not folders:
        return spark.createDataFrame([], KEYED_TABLE)
    return _latest_ratings(spark.read.schema(KEYED_TABLE).parquet(*folders))


def stats_batch(batch: DataFrame, batch_id: int, stats_path: str) -> None:
    """One micro-batch of the monitor: per-file line counts by fate."""
    export_lines.file_stats(export_lines.parse_lines(batch)).write.mode("overwrite").parquet(
        f"{stats_path}/batch_id={batch_id}")


def feed_file_stats_stream(spark: SparkSession, source_dir: str, stats_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Count every delivered file's lines by fate; call again after new files arrive."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        stats_batch(batch, batch_id, stats_path)

    _run(_source(spark, source_dir, max_files_per_trigger), handler, checkpoint)


def read_file_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Per file: delivery_day and its line, skipped, parsed, rejected and late counts over all batches."""
    slices = spark.read.parquet(stats_path)
    return slices.groupBy("file_name").agg(
        F.max("delivery_day").alias("delivery_day"),
        *[F.sum(c).cast("long").alias(c) for c in ["line_count", "skipped", "parsed", "rejected", "late"]],
    )
