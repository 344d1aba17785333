"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.decontamination import find_benchmark_hits
from dugout.llm.line_templates import drop_template_lines
from dugout.llm.minhash import similar_documents
from dugout.llm.packing import pack_documents
from dugout.llm.pages import extract_main_text
from dugout.llm.passages import remove_repeated_passages
from dugout.llm.quality import score_quality
from dugout.llm.ranking import rank_documents
from dugout.llm.simhash import near_duplicates
from dugout.llm.token_files import read_corpus, write_token_files
from dugout.session import scratch_path

SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words inside benchmark windows and a digest of the items they come from."""
    hits = find_benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in training sequences, with a checksum of their ids."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, 1, "crc32(ids) as ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, scores and the verdict for every document."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    files = write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 2).checkpoint()
    return read_corpus(spark, path, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as passages of earlier ones, with a digest of the kept text."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without boilerplate lines."""
    return drop_template_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate class of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of 80 % similarity or more, by pairs of words, and the one to keep of each class."""
    return similar_documents(_table(spark, folder, "documents"), shingle=2, percent=80)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)
