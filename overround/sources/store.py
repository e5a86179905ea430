"""Stored tables: ordinary Parquet tables in one folder, partitioned by season where they have one.

A write replaces either a whole table or just the seasons that its rows fall in,
and leaves the files of all other seasons as they are.  Writes are safe to repeat:
rows are put in by key, so a load that broke off is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overround.session import checkpoint_root, shuffles_removed

# Raise this when a change to the library gives stored tables other values.
CONTENT_VERSION = 3


class Store:
    """The tables of one folder, which lasts from session to session.  One load at a time may write to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        checkpoint_root(spark)

    def __contains__(self, name: str) -> bool:
        return self._exists(f"{name}/_SUCCESS")

    def _exists(self, name: str) -> bool:
        fs, path = file_system(self.spark, f"{self.folder}/{name}")
        return fs.exists(path)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self._exists(f"columns/{name}"):
            reader = reader.schema(self.spark.read.parquet(f"{self.folder}/columns/{name}").schema)
        return reader.parquet(f"{self.folder}/{name}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a whole table and return it as written.  ``rows`` must not come from the table itself."""
        if "season" in rows.columns:
            # With no rows there will be no file that tells the columns.
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.folder}/columns/{name}")
        self._write(name, rows, "static")
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table without seasons."""
        if name in self:
            rows.write.mode("append").parquet(f"{self.folder}/{name}")
        else:
            self.replace(name, rows)

    def merge(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Put in rows, each in place of those with its key, and return them.

        The table has a column ``season``, and a key always stays in its season.
        Only the seasons of ``rows`` are written; no rows leave the table as it is.
        """
        if name not in self:
            return self.replace(name, rows)
        rows = written(rows)
        # A handful of season labels, bounded by the calendar.
        seasons = [r.season for r in rows.select("season").distinct().collect()]
        if seasons:
            others = self.read(name).where(F.col("season").isin(seasons)).join(rows.select(*key), key, "left_anti")
            # Replaced files go only when the new ones are complete, so they may be read until then.
            self._write(name, others.unionByName(rows), "dynamic")
        return rows

    def replace_seasons(self, name: str, rows: DataFrame) -> None:
        """Put rows in the place of all that the table has of their seasons; they may come from the table itself."""
        self._write(name, rows, "dynamic")

    def _write(self, name: str, rows: DataFrame, replaced: str) -> None:
        # Each task writes its rows of a season to a file: gathering seasons first would move the whole table again.
        with shuffles_removed(self.spark):
            writer = rows.select("*").write.mode("overwrite").option("partitionOverwriteMode", replaced)
            (writer.partitionBy("season") if "season" in rows.columns else writer).parquet(f"{self.folder}/{name}")


def written(rows: DataFrame) -> DataFrame:
    """Rows computed once, for several uses.

    They go to Parquet files in the shared folder, which take a fraction of a
    checkpoint's space and of which each use reads only its columns.
    """
    return _write_rows(rows, f"{checkpoint_root(rows.sparkSession)}/rows/{uuid.uuid4().hex}")


@contextmanager
def written_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """``written`` rows whose files are removed when the block ends."""
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/rows/{uuid.uuid4().hex}"
    try:
        yield _write_rows(rows, folder)
    finally:
        fs, path = file_system(spark, folder)
        fs.delete(path, True)


def _write_rows(rows: DataFrame, folder: str) -> DataFrame:
    with shuffles_removed(rows.sparkSession):
        rows.select("*").write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def file_stamp(spark: SparkSession, path: str) -> str:
    """The size and time of a file, which change with its content; empty for a folder or a missing path."""
    fs, p = file_system(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    status = fs.getFileStatus(p)
    return f"{status.getLen()}|{status.getModificationTime()}"
