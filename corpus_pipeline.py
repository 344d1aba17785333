"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.decontamination import drop_contaminated
from dugout.llm.documents import with_key
from dugout.llm.line_templates import drop_template_lines
from dugout.llm.packing import pack_documents
from dugout.llm.quality import score_quality
from dugout.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from dugout.llm.simhash import keep_one_of_each
from dugout.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, also those without a doc_id."""
    keyed = with_key(docs)
    scores = score_quality(keyed.select(F.col("key").alias("doc_id"), "row.text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keyed.join(scores.where("kept").select(F.col("doc_id").alias("key")), "key", "left_semi").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without recurring boilerplate lines; n_chars follows the text."""
    cut = drop_template_lines(docs, counts=False)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in cut.columns else cut


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, 1)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_first_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
