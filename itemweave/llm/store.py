"""Tables of a data folder, and intermediate tables in the shared work folder.

Intermediate results are written as Parquet under the folder that the cluster
names in ``spark.checkpoint.dir`` and read back. A lost executor then costs a
re-read of those files, never a recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Scratch:
    """A fresh shared folder for the intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._made: set[str] = set()

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as table ``name`` and return it as read back."""
        path = f"{self.folder}/{name}"
        frame.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this object wrote and no later step reads."""
        if name not in self._made:
            raise ValueError(f"{name} was not written by this run")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.discard(name)


def free_name(frame: DataFrame, stem: str) -> str:
    """A name for a helper column that ``frame`` does not have yet, in any case."""
    taken = {name.lower() for name in frame.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def in_share(key: str, wanted: int, total: Column) -> Column:
    """Whether a key is in a hashed share of ``total`` keys that holds about four times the ``wanted`` number.

    Cuts a table down before its first ``wanted`` rows by hash are picked, so that
    picking them takes no more work for a larger table.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(key), 11) * F.lit(2.0**-53)
    return uniform * total < 4 * wanted + 100
