"""Corpus jobs as functions of a session and a folder of tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id,
url, html), each stored as <folder>/<name>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm import bpe, licences, toxicity
from groundtime.llm.decontamination import benchmark_overlaps
from groundtime.llm.html_text import with_main_text
from groundtime.llm.language_model import language_model_scores
from groundtime.llm.lexical_search import rank_documents
from groundtime.llm.near_duplicates import near_duplicate_classes
from groundtime.llm.sharding import assign_shards
from groundtime.llm.substrings import remove_repeats
from groundtime.llm.warc import merged_index, read_archives, write_archives
from groundtime.session import fresh_dir

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_model(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per document and item."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every capture in URL order."""
    archives = fresh_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"]
    return merged_index(read_archives(spark, archives)).select(columns)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    model = tokenizer_model()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), model, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, in shards of nearly equal bytes."""
    placed = assign_shards(_table(spark, folder, "documents"), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    text = F.col("main_text")
    return pages.select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near-duplicates of each document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels.

    A document is held out if the CRC-32 of its doc_id, as text, is divisible
    by five.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out")
    documents = _table(spark, folder, "documents").select("doc_id", "text", held_out)
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents, labels.join(documents.where("not held_out").select("doc_id"), "doc_id", "left_semi"))
    scored = toxicity.with_toxicity(documents, model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that state a licence, with its family."""
    documents = _table(spark, folder, "documents")
    return licences.licence_notices(documents, licences.train(documents))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text under a language model of nine tenths of the documents.

    A document is held out if the CRC-32 of its doc_id, as text, is divisible by
    ten.
    """
    learned = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = language_model_scores(_table(spark, folder, "documents"), learned)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *columns)
