"""Benchmark decontamination with DataFrame functions only.

The distinct windows of the benchmark are broadcast, keyed by their longest
word. Every word of every document is looked up among those words; where one is
found, the words around it are compared with the windows it belongs to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.documents import with_key

WINDOW_WORDS = 10
KEYS_AT_ONCE = 20_000
"""Window keys looked up at once, with about ten windows each; a larger benchmark takes several passes over the documents."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_AND_GAP = r"(?s)[0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; null: none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _NO_WORD), "")


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(key, place, length, phrase, item_ids) of each distinct window of the items.

    key is the window's longest word, place its first position in the window.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    window = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    longest = F.array_max(F.transform("window", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    return (
        items.select("item_id", F.explode(window).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("key", longest)
        .select("key", F.array_position("window", F.col("key")).cast("int").alias("place"), F.size("window").alias("length"),
                F.array_join("window", " ").alias("phrase"), "item_ids")
    )


def find_benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids and hits for every document.

    documents: doc_id, text; benchmark: item_id, text; other columns are
    ignored. A window is `size` consecutive words of an item, or all words of a
    shorter one. hits lists (start, end) word positions, from 1 and past the
    end, of every window occurrence; n_hit counts the words inside any of them;
    item_ids are the sorted items with an occurring window. Texts without words
    hit nothing. A null item_id still marks words but is not listed. Rows with
    equal doc_id are judged one by one.
    """
    windows = _windows(benchmark, size).checkpoint()
    keys = [r["key"] for r in windows.select("key").distinct().orderBy("key").collect()]
    # One row number per document keeps equal rows apart. It depends only on the row's place in its input split.
    base = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    # The words around a key at position i, from i - size + 1 on; the first entry keeps documents without a key.
    around = lambda i: F.struct(i.alias("at"), F.greatest(i - size + 1, F.lit(1)).alias("first"), F.slice("words", F.greatest(i - size + 1, F.lit(1)), 2 * size - 1).alias("near"))
    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("first"), F.array().cast("array<string>").alias("near"))

    def hits(part: list[str]) -> DataFrame:
        positions = F.filter(F.transform("words", lambda w, i: F.when(w.isin(part), i + 1)), lambda i: i.isNotNull())
        scanned = base.select("doc_id", "row", F.size("words").alias("n_words"), F.explode(F.concat(F.array(nothing), F.transform(positions, around))).alias("key_word"))
        scanned = scanned.select("doc_id", "row", "n_words", "key_word.*").withColumn("key", F.get("near", F.col("at") - F.col("first")))
        found = scanned.join(F.broadcast(windows.where(F.col("key").isin(part))), "key", "left")
        start = F.col("at") - F.col("place") + 1
        inside = F.col("phrase").isNotNull() & (start >= F.col("first"))
        same = inside & (F.array_join(F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length")), " ") == F.col("phrase"))
        return found.where((F.col("at") == 0) | same).select(
            "doc_id", "row", "n_words", "item_ids", F.when(F.col("at") > 0, F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("hit")
        )

    passes = [keys[i : i + KEYS_AT_ONCE] for i in range(0, len(keys), KEYS_AT_ONCE)] or [[]]
    marked = reduce(DataFrame.unionByName, map(hits, passes))
    grouped = marked.groupBy("doc_id", "row").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
    )
    step = lambda seen, hit: F.struct(
        (seen["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], seen["upto"]), F.lit(0))).alias("n"),
        F.greatest(seen["upto"], hit["end"]).alias("upto"),
    )
    none_yet = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    n_hit = F.aggregate("hits", none_yet, step, lambda seen: seen["n"].cast("long"))
    return grouped.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "hits")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark."""
    keyed = with_key(documents)
    hits = find_benchmark_hits(keyed.select(F.col("key").alias("doc_id"), "row.text"), benchmark, size)
    return keyed.join(hits.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def cut_hits(text: Column, hits: Column) -> Column:
    """The text without the words inside hits and the characters between them and the next word."""
    pieces = F.regexp_extract_all(text, F.lit(_WORD_AND_GAP), F.lit(0))
    outside = F.filter(pieces, lambda _, i: ~F.exists(hits, lambda h: (h["start"] <= i + 1) & (i + 1 < h["end"])))
    return F.concat(F.regexp_extract(text, r"(?s)^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0), F.array_join(outside, ""))
