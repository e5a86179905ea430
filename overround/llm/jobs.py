"""The corpus jobs: each reads the tables of a data folder and returns a DataFrame.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
and for some jobs ``labels.parquet`` (doc_id, quality, toxic) or
``benchmark.parquet`` (item_id, text).  Jobs that use a tokenizer take its file;
by default it lies in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overround.llm import byte_bpe
from overround.llm.exact_dedup import exact_duplicates
from overround.llm.importance_sampling import resample
from overround.llm.kneser_ney import score_held_out
from overround.llm.line_dedup import line_report
from overround.llm.mixing import mix_sources
from overround.llm.quality_rules import quality_rules
from overround.llm.sentencepiece_codec import encode_texts
from overround.llm.simhash import near_duplicates
from overround.llm.source_divergence import source_divergence
from overround.llm.token_counts import count_tokens
from overround.llm.toxicity import classify, train_chain


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def piece_model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and verdict for each category, low quality first and toxicity after it."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return classify(documents, train_chain(documents, labels, ("low_quality", "toxic")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"), width=3, radius=2)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line up to one word."""
    return line_report(read(spark, data_dir, "documents"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of equal texts and the document of it that stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), piece_model(model_file), limit=4096)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_texts(read(spark, data_dir, "documents"), piece_model(model_file))


def byte_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_bpe.encode_texts(read(spark, data_dir, "documents"), tokenizer_file)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a trigram model of six sevenths of them."""
    return score_held_out(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 3, 1, 2 takes from every document."""
    return mix_sources(read(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how far the wording of its sources differs, and the terms that mark each source."""
    return source_divergence(read(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a twentieth of them drawn by it."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
