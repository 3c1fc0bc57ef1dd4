"""Column functions over run-log text: data set labels, file names and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data set sizes in the order the reports show them.
DATASET_ORDER = ["100k", "1M", "10M", "20M", "25M"]

# Run stamps are written as yyyyMMdd_HHmmss in UTC.
RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def dataset_label(path: Column) -> Column:
    """First run of digits followed by 'M' or 'k' (case-sensitive); null when there is none."""
    label = F.regexp_extract(path, r"(\d+[Mk])", 1)
    return F.when(label != "", label)


def dataset_name(path: Column) -> Column:
    """Base name after the last '/', without its last '.'-extension."""
    base = F.substring_index(path, "/", -1)
    return F.when(
        F.instr(base, ".") > 0,
        F.regexp_replace(base, r"\.[^.]*$", ""),
    ).otherwise(base)


def parse_run_stamp(stamp: Column) -> Column:
    """A yyyyMMdd_HHmmss stamp read as a UTC timestamp, null when it does not parse."""
    return F.try_to_timestamp(
        F.concat(stamp, F.lit("+0000")), F.lit(RUN_STAMP_FORMAT + "Z")
    )


def format_run_stamp(ts: Column) -> Column:
    """A timestamp written as yyyyMMdd_HHmmss in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), RUN_STAMP_FORMAT)


def dataset_position(label: Column) -> Column:
    """1-based position of a label in the fixed data set order, null for other labels."""
    pos = F.array_position(F.array(*[F.lit(x) for x in DATASET_ORDER]), label)
    return F.when(pos > 0, pos.cast("int"))


def partitioning_mode(repartitions: Column) -> Column:
    """'spark_choice' when the setting is that text, 'manual' for any other value, null for null."""
    return F.when(repartitions == "spark_choice", "spark_choice").when(
        repartitions.isNotNull(), "manual"
    )
