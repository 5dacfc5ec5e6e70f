"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns token ids in place of the text. Every
stage's result is written to the shared work folder and read again, so a stage
starts from files, not from the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm import bpe, toxicity
from groundtime.llm.decontamination import benchmark_overlaps
from groundtime.llm.near_duplicates import near_duplicate_classes
from groundtime.llm.queries import tokenizer_model
from groundtime.llm.substrings import remove_repeats
from groundtime.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.with_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class, and rows without a doc_id."""
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 and more words that an earlier document holds."""
    cut = remove_repeats(docs, joined=False)
    replaced = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.withColumns(replaced).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(materialize(leaks, "benchmark-leaks"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    decoded = bpe.encode(docs, tokenizer_model(), decoded=True)
    same = F.coalesce("text", F.lit("")) == F.col("decoded_text")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
