"""Exact duplicates, found with a lasting index of text digests.

The index is a Parquet table of one row per text seen so far, bucketed and
sorted by digest.  A new batch is reduced to its distinct digests, which meet
the index in a sort-merge anti-join that moves only the batch; what is new is
appended.  Only built-in column functions run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overround.llm.storage import new_folder

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, group_size BIGINT"


class DigestIndex:
    """The digests of all texts added so far, in the folder ``path``.

    The folder outlives the session: opening it again with the same number of
    ``buckets`` continues the index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        # The catalogue needs a plain name, and each folder one of its own.
        self.table = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:32]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a batch (doc_id, digest) that the index lacks.

        The row with the largest doc_id stands for its text.  Adding a batch
        again changes nothing.
        """
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.table).select("digest")
        new = groups.hint("merge").join(known, "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """All entries, read without the buckets, so that joins may split a frequent digest."""
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)


def text_digests(documents: DataFrame) -> DataFrame:
    """The SHA-256 digest of every whole text; null counts as empty."""
    return documents.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def exact_duplicates(documents: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Group equal texts: one row per document with the doc_id that stays.

    Texts are compared as they are.  Of equal texts in a batch the largest
    doc_id stays; a text that ``index`` held before keeps its earlier document,
    and ``group_size`` is then the size of the group that it came with.
    Without an index, a new one is started in the shared folder.

    Null texts equal empty ones.  Rows that repeat a ``doc_id`` get a row each.
    An empty table gives no rows.  Other columns of the input are ignored.
    """
    spark = documents.sparkSession
    index = index or DigestIndex(spark, new_folder(spark, "digests"))
    digests = text_digests(documents)
    index.add(digests)
    return digests.join(index.entries(), "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_distinct(documents: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """One row of ``documents``, all columns, for each different text.

    It is a row with the largest doc_id.  Ids may repeat: a row goes only if its own
    text stays elsewhere, and of rows that repeat both id and text one stays.  Null
    texts equal empty ones.  An empty table gives no rows.
    """
    known = exact_duplicates(documents, index).select(F.col("doc_id").alias("known_id"), F.unhex("text_sha256").alias("known_text"), "kept")
    rows = documents.select(F.struct("*").alias("row"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("row_text"))
    same = (F.col("row.doc_id") == F.col("known_id")) & (F.col("row_text") == F.col("known_text"))
    left = rows.join(known.where("NOT kept"), same, "left_anti")
    repeated = known.where("kept").groupBy("known_id", "known_text").count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        # Only repeated rows are shuffled with their texts.
        again = left.join(repeated, same, "left_semi").groupBy("row.doc_id", "row_text").agg(F.first("row").alias("row"))
        left = left.join(repeated, same, "left_anti").select("row").unionByName(again.select("row"))
    return left.select("row.*")
