"""From raw documents to token ids, in stages that each read what the one before wrote.

``STAGES`` lists the stages by name.  A stage takes the session, the documents
that are left and the data folder, and returns the documents that go on, with
the same columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overround.llm.exact_dedup import keep_distinct
from overround.llm.jobs import piece_model, read
from overround.llm.mixing import take_mix
from overround.llm.quality_rules import keep_good_lines
from overround.llm.sentencepiece_codec import encode_texts
from overround.llm.simhash import keep_one_of_each
from overround.llm.storage import new_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, width=3, radius=2)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return take_mix(docs, weights=(3, 1, 2), share=1.5, max_repeats=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, piece_model(None), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written to the shared checkpoint folder, so a lost
    executor costs no more than the stage at hand.
    """
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            folder = new_folder(spark, "corpus")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
    return docs
