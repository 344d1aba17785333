"""Dropping boilerplate lines by a fixed-depth template tree.

A line's place in the tree is its number of words and its first LEAD words, with
words that hold digits generalised. In a leaf, each further position either
holds one word throughout or is a variable field. Lines are of one template if
they are equal, if only their numbers differ, or if their leaf's further
positions are mostly fixed and they fit them. Lines of a template that recurs
over enough unrelated documents are dropped everywhere but in the first one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.session import scratch_path

LEAD = 4
MIN_DOCUMENTS = 8
"""A template must occur in so many unrelated documents."""
FIXED_SHARE = 0.9
"""A position is fixed if one word holds at least this share of the leaf's lines."""
MIN_FIXED = 0.6
"""A template of unequal lines has at least this share of fixed positions, also among those after the first LEAD."""
DRAWS = 16
"""Lines drawn from each text to compare it with others."""
SAME_SHARE = 0.75
"""Texts are copies if they agree in this share of the draws."""


def _words(line: Column) -> Column:
    """The line's words; those with a digit become <*>."""
    general = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", "<*>")
    return F.array_remove(F.split(general, r"[\x20\x09-\x0D]+"), "")


def _draw_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the draws: numbers that each name one line of the text, long lines more often than short ones.

    Two texts agree in a draw with a chance of the share of text that they have in common.
    """
    for rows, data, offsets in W.text_blocks(batches):
        text, starts, ends = W.runs(data != 0x0A, offsets)
        hashes, first = W.span_hashes(data, starts, ends), np.flatnonzero(np.diff(text, prepend=-1))
        draws = np.zeros((len(rows), DRAWS))
        for i in range(DRAWS if len(text) else 0):
            chance = ((W.mix(hashes + np.uint64(i + 1)) >> np.uint64(11)) + 0.5) / (1 << 53)
            draws[text[first], i] = np.minimum.reduceat(-np.log(chance) / (ends - starts), first)
        draws = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * DRAWS, draws.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays([*rows.columns, draws], [*rows.schema.names, "draws"])


def _copies(texts: DataFrame) -> DataFrame:
    """(source, family) of the texts that are copies or near copies of one with a smaller source."""
    path = scratch_path(texts.sparkSession, "line-draws")
    texts.select("source", "draws").distinct().write.parquet(path)
    known = texts.sparkSession.read.parquet(path)
    drawn = known.select("source", F.posexplode("draws").alias("place", "draw"))
    shared = drawn.groupBy("place", "draw").agg(F.min("source").alias("family"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = drawn.join(shared, ["place", "draw"]).where("family < source").select("source", "family").distinct()
    same = F.size(F.filter(F.zip_with("draws", "other_draws", lambda a, b: a == b), lambda x: x))
    others = known.select(F.col("source").alias("family"), F.col("draws").alias("other_draws"))
    return pairs.join(known, "source").join(others, "family").where(same >= SAME_SHARE * DRAWS).groupBy("source").agg(F.min("family").alias("family"))


def _fixed_words(members: DataFrame) -> DataFrame:
    """(leaf, fixed) of the leaves whose lines mostly agree after their first LEAD words; fixed: (place, word)."""
    longer = members.where(F.size("words") > LEAD)
    sizes = longer.groupBy("leaf").agg(F.count("*").alias("n_lines"), F.first(F.size("words")).alias("n_words"))
    further = F.size(F.filter("fixed", lambda f: f["place"] >= LEAD))
    return (
        longer.select("leaf", F.posexplode("words").alias("place", "word"))
        .groupBy("leaf", "place", "word").agg(F.count("*").alias("n")).join(sizes, "leaf")
        .where((F.col("n") >= FIXED_SHARE * F.col("n_lines")) & (F.col("word") != "<*>"))
        .groupBy("leaf", "n_words").agg(F.collect_list(F.struct("place", "word")).alias("fixed"))
        .where((F.size("fixed") >= MIN_FIXED * F.col("n_words")) & (further >= MIN_FIXED * (F.col("n_words") - LEAD)))
        .select("leaf", "fixed")
    )


def find_template_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, line, first_doc) of every line that fits a recurring template, once for each.

    text_key is the hash of the text, line its number from 0, first_doc the
    smallest doc_id with the template.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = texts.mapInArrow(_draw_lines, f"doc_id {id_type}, text_key long, text string, draws array<long>").withColumn("source", F.xxhash64("draws"))
    lines = (
        texts.select("doc_id", "text_key", "source", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("doc_id", "text_key", "source", "line", F.xxhash64(F.trim("content")).alias("exact"), _words(F.col("content")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("leaf", F.xxhash64(F.size("words"), F.slice("words", 1, LEAD)))
    )
    recurring = lines.select("leaf", "source").distinct().groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    path = scratch_path(spark, "template-lines")
    lines.join(recurring.select("leaf"), "leaf").write.parquet(path)
    members = spark.read.parquet(path)
    plain = F.size(F.filter("words", lambda w: w != "<*>"))
    fits = F.forall("fixed", lambda f: F.get("words", f["place"]) == f["word"])
    templates = F.array(F.col("exact"), F.when(plain >= MIN_FIXED * F.size("words"), F.xxhash64("words")), F.when(fits, F.col("leaf")))
    fitting = members.join(_fixed_words(members), "leaf", "left").select("doc_id", "text_key", "source", "line", F.explode(F.array_compact(templates)).alias("template"))
    # Copies of one document count once, whichever lines they share with others.
    kept = (
        fitting.groupBy("template", "source").agg(F.min("doc_id").alias("first_doc"))
        .join(_copies(texts), "source", "left")
        .groupBy("template", F.coalesce("family", "source").alias("family")).agg(F.min("first_doc").alias("first_doc"))
        .groupBy("template").agg(F.count("*").alias("n"), F.min("first_doc").alias("first_doc"))
        .where(F.col("n") >= MIN_DOCUMENTS)
    )
    return fitting.join(kept, "template").select("doc_id", "text_key", "line", "first_doc")


def drop_template_lines(documents: DataFrame, counts: bool = True) -> DataFrame:
    """The documents with boilerplate lines cut from text, and with `counts` two more columns: n_lines and n_dropped.

    documents: doc_id, text and any others, which are kept as they are. Null
    texts stay null and have no lines; a document without a doc_id keeps all
    its lines, as does one that would have no word left. Columns that are already
    named n_lines or n_dropped give way to the counts.
    """
    dropped = (
        find_template_lines(documents).where("doc_id > first_doc")
        .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped_lines"))
    )
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped_lines", i)), "\n")
    added = ["n_lines", "n_dropped"] if counts else []
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return (
        keyed.join(dropped, ["doc_id", "text_key"], "left")
        .withColumn("dropped_lines", F.when(kept.rlike(r"[^\x20\x09-\x0D]"), F.col("dropped_lines")))
        .withColumn("n_lines", F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(lines)).cast("long"))
        .withColumn("n_dropped", F.when(F.col("dropped_lines").isNull(), F.lit(0)).otherwise(F.size("dropped_lines")).cast("long"))
        .withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept))
        .select(*columns, *added)
    )
