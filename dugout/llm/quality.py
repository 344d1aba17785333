"""Quality rules: how much more a text looks like trusted documents than like the raw corpus.

Every text becomes a bag of hashed one- and two-token n-grams (tokens are runs
of letters and digits, or of symbols, in lower case). Two multinomials over the
hash buckets are counted: one over trusted documents, one over the whole
corpus. A text's score is its mean log-likelihood ratio of the two. A second
score adds up only the strong evidence against the text, so a few telling
n-grams of a long text are not averaged away. One threshold for each score, set
on labelled documents that the counts did not see, decides for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.llm.encoding import release_encoders
from dugout.session import scratch_path

BUCKETS = 1 << 18
LABELLED_ROWS = 200_000
"""At most so many labelled documents (the first by a hash of doc_id) fit the model."""
PSEUDO_COUNT = 4.0
"""Added to the seen and the expected trusted count of a bucket, so rare n-grams weigh little."""
STRONG = 1.0
"""A log-likelihood ratio below minus this much is strong evidence against a text."""
LOSS_WEIGHT = 50
"""A threshold may lose one percent of the good documents only to catch this many percent of the bad."""
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_KIND = np.ones(256, np.uint8)
_KIND[[c for c in range(128) if not chr(c).isalnum()]] = 2
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_SCORE_SCHEMA = "doc_id long, quality int, toxic int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_grams long, llr double, strong_llr double"


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every one- and two-token n-gram."""
    lower = W.LOWER[data]
    text, starts, ends = W.runs(~W.ASCII_SPACE[data], offsets, _KIND[data])
    tokens = W.span_hashes(lower, starts, ends)
    pairs = W.window_starts(text, 2)
    two = W.mix(tokens[pairs] * np.uint64(3) + tokens[pairs + 1]) if len(pairs) else tokens[:0]
    return np.concatenate((text, text[pairs])), (np.concatenate((tokens, two)) % np.uint64(BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_encoders()
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, data, offsets in W.text_blocks(batches):
        text, bucket = _ngrams(data, offsets)
        raw += np.bincount(bucket, minlength=BUCKETS)
        is_trusted = np.asarray(rows.column("trusted").to_numpy(zero_copy_only=False), bool)
        trusted += np.bincount(bucket[is_trusted[text]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(trusted[seen])], ["bucket", "n_raw", "n_trusted"])


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its hash occur twice or more in its text, and is it a later occurrence."""
    if not len(text):
        return np.zeros(0, bool), np.zeros(0, bool)
    _, first, inverse, counts = np.unique(W.mix(hashes + text.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(text))


def text_features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines and repeated words."""
    n = len(offsets) - 1
    per_text = lambda text, keep=None: np.bincount(text if keep is None else text[keep], minlength=n).astype(np.int64)
    inside = ~W.ASCII_SPACE[data]
    text, starts, ends = W.runs(inside, offsets)
    upto = lambda flags: np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    chars, symbols = upto(inside & ((data & 0xC0) != 0x80)), upto(_SYMBOL[data])
    line_text, line_starts, line_ends = W.runs(data != 0x0A, offsets)
    with_word = upto(inside)[line_ends] > upto(inside)[line_starts]
    line_text, line_hashes = line_text[with_word], W.span_hashes(data, line_starts, line_ends)[with_word]
    _, later = _repeats(line_text, line_hashes)
    hashes, windows = W.span_hashes(data, starts, ends), W.window_starts(text, 5)
    twice, _ = _repeats(text[windows], W.span_hashes(hashes, windows, windows + 5))
    return {
        "n_words": per_text(text),
        "word_chars": chars[offsets[1:]] - chars[offsets[:-1]],
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_text(line_text, later),
        "n_repeat_words": per_text(text, W.covered(len(text), windows[twice], 5)),
    }


def _trusted_ratio(counts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio per bucket; the table has at most BUCKETS rows."""
    table = counts.toPandas()
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[table["bucket"]], trusted[table["bucket"]] = table["n_raw"], table["n_trusted"]
    expected = raw * (trusted.sum() / max(raw.sum(), 1.0))
    return np.log((trusted + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def _threshold(scores: DataFrame, score: str, bad: Column) -> float:
    """The score under which labelled documents are mostly bad.

    From a histogram of the labelled documents' scores, the bound with the
    highest share of bad documents caught minus LOSS_WEIGHT times the share of
    good ones lost. Without both kinds of labels, nothing is rejected.
    """
    step = 1e-3
    bins = (
        scores.where("quality is not null and n_grams > 0")
        .groupBy(F.floor(F.greatest(F.least(F.col(score), F.lit(10.0)), F.lit(-10.0)) / step).alias("bin"))
        .agg(F.sum((~_is_bad()).cast("long")).alias("good"), F.sum(bad.cast("long")).alias("bad"))
        .orderBy("bin").toPandas()
    )
    edge, good, bad_ = (bins[c].to_numpy(float) for c in ("bin", "good", "bad"))
    if not good.sum() or not bad_.sum():
        return float("-inf")
    gain = np.cumsum(bad_) / bad_.sum() - LOSS_WEIGHT * np.cumsum(good) / good.sum()
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return float("-inf")
    following = edge[best + 1] if best + 1 < len(edge) else edge[best] + 1
    return float(step * (edge[best] + 1 + following) / 2)


def _is_bad() -> Column:
    return (F.col("quality") == 0) | (F.col("toxic") == 1)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text counts, n_grams, both scores, base_failed and kept for every document.

    documents: doc_id, text; labels: doc_id, quality (1 good), toxic (1 toxic).
    Labels with nulls or of unknown documents are not used; a document labelled
    twice keeps its lowest quality and highest toxic mark. A null or empty text
    has no words and fails the base rules, as do texts of under MIN_WORDS words
    and texts of which over MAX_REPEAT_PERCENT percent of the words lie in
    repeated five-word windows. Other columns are ignored.
    """
    spark = documents.sparkSession
    sample = (
        labels.select("doc_id", "quality", "toxic").dropna()
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    )
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    fits = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(2)) == 0
    counts = (
        marked.select("text", F.coalesce(~_is_bad() & fits, F.lit(False)).alias("trusted"))
        .mapInArrow(_count_buckets, "bucket long, n_raw long, n_trusted long")
        .groupBy("bucket").agg(F.sum("n_raw").alias("n_raw"), F.sum("n_trusted").alias("n_trusted"))
    )
    ratio = spark.sparkContext.broadcast(_trusted_ratio(counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_blocks(batches):
            text, bucket = _ngrams(data, offsets)
            n_grams = np.bincount(text, minlength=len(rows)).astype(np.int64)
            ratios = ratio.value[bucket]
            total = np.bincount(text, ratios, minlength=len(rows))
            strong = np.bincount(text, np.minimum(ratios + STRONG, 0), minlength=len(rows))
            own = [rows.column(c) for c in ("doc_id", "quality", "toxic")]
            more = {**text_features(data, offsets), "n_grams": n_grams, "llr": total / np.maximum(n_grams, 1), "strong_llr": strong / np.sqrt(np.maximum(n_grams, 1))}
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, more.values())], ["doc_id", "quality", "toxic", *more])

    path = scratch_path(spark, "quality")
    held_out = lambda c: F.when(~fits, F.col(c)).alias(c)
    marked.select("doc_id", "text", held_out("quality"), held_out("toxic")).mapInArrow(score, _SCORE_SCHEMA).write.parquet(path)
    scores = spark.read.parquet(path)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = (F.col("llr") >= _threshold(scores, "llr", _is_bad())) & (
        F.col("strong_llr") >= _threshold(scores, "strong_llr", F.col("toxic") == 1)
    )
    return scores.drop("quality", "toxic").withColumn("base_failed", failed).withColumn("kept", ~failed & enough)
