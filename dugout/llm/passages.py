"""Removing passages that repeat across documents, located by phrase automata.

1. Of every window of WINDOW words, the phrase of CORE words with the smallest
   hash is its core. Equal windows have equal cores, so only cores found in two
   or more documents can belong to a repeated window.
2. The documents that hold such cores are streamed through Aho-Corasick
   automata over word numbers, one automaton per block of documents, compiled
   from the cores of that block. They locate every occurrence of each core.
3. Windows around located cores are compared exactly. Neighbouring windows with
   one core travel together as a span; only spans that differ between documents
   are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.session import scratch_path

WINDOW = 50
CORE = 25


def _window_cores(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each window, start of its core, hash of the phrase at each word)."""
    phrase = np.full(len(text), ~np.uint64(0))
    starts = W.window_starts(text, CORE)
    phrase[starts] = W.span_hashes(hashes, starts, starts + CORE)
    windows = W.window_starts(text, WINDOW)
    cores = np.zeros(len(windows), np.int64)
    if len(windows):
        choices = sliding_window_view(phrase, WINDOW - CORE + 1)
        for at in range(0, len(windows), 1 << 16):
            part = windows[at : at + (1 << 16)]
            cores[at : at + (1 << 16)] = part + choices[part].argmin(axis=1)
    return windows, cores, phrase


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text, starts, ends = W.runs(~W.ASCII_SPACE[data], offsets)
    return text, W.span_hashes(data, starts, ends)


def _list_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in W.text_blocks(batches):
        text, hashes = _hashed_words(data, offsets)
        _, cores, phrase = _window_cores(text, hashes)
        cores = np.unique(cores)
        yield pa.RecordBatch.from_arrays([pa.array(phrase[cores].view(np.int64)), rows.column("doc_id").take(pa.array(text[cores]))], ["core", "doc_id"])


def _locate(numbers: np.ndarray, text: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Word positions at which any of the phrases (given by one position each) occurs."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    sequence = numbers.tolist()
    for at in phrases.tolist():
        automaton.add_word(tuple(sequence[at : at + CORE]), 1)
    automaton.make_automaton()
    found: list[int] = []
    edges = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1], [True]))).tolist()
    for begin, end in zip(edges, edges[1:]):
        found += [begin + last - CORE + 1 for last, _ in automaton.iter(tuple(sequence[begin:end]))]
    return np.array(found, np.int64)


def _list_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each located core and the windows that have it."""
    for rows, data, offsets in W.text_blocks(batches):
        text, hashes = _hashed_words(data, offsets)
        windows, cores, phrase = _window_cores(text, hashes)
        recurring = np.unique(rows.column("cores").flatten().to_numpy()).view(np.uint64)
        phrases = np.unique(cores)
        phrases = phrases[np.isin(phrase[phrases], recurring)]
        if not len(phrases):
            continue
        located = np.zeros(len(text), bool)
        located[_locate(np.unique(hashes, return_inverse=True)[1], text, phrases)] = True
        keep = located[cores]
        windows, cores = windows[keep], cores[keep]
        first = np.flatnonzero(np.concatenate(([True], (cores[1:] != cores[:-1]) | (windows[1:] != windows[:-1] + 1))))
        last = np.append(first[1:], len(cores)) - 1
        low, high, core = windows[first], windows[last], cores[first]
        span = W.mix(W.span_hashes(hashes, low, high + WINDOW) + (core - low).astype(np.uint64))
        keys = pa.ListArray.from_arrays(pa.array(np.append(first, len(cores)).astype(np.int32)), pa.array(W.span_hashes(hashes, windows, windows + WINDOW).view(np.int64)))
        begin = np.searchsorted(text, text[core])
        owner = pa.array(text[core])
        yield pa.RecordBatch.from_arrays(
            [pa.array(phrase[core].view(np.int64)), pa.array(span.view(np.int64)), rows.column("doc_id").take(owner), rows.column("text_key").take(owner),
             pa.array((low - begin).astype(np.int32)), keys],
            ["core", "span", "doc_id", "text_key", "low", "windows"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in W.text_blocks(batches):
        text, starts, ends = W.runs(~W.ASCII_SPACE[data], offsets)
        n_words = np.bincount(text, minlength=len(rows))
        begin = np.cumsum(n_words) - n_words
        repeated = rows.column("repeated")
        owner = np.repeat(np.arange(len(rows)), np.nan_to_num(repeated.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        ranges = repeated.flatten()
        low, high = (begin[owner] + ranges.field(i).to_numpy() for i in (0, 1))
        steps = np.zeros(len(text) + 1, np.int64)
        np.add.at(steps, low, 1)
        np.add.at(steps, high, -1)
        gone = np.cumsum(steps[:-1]) > 0
        raw, kept = data.tobytes(), [[] for _ in range(len(rows))]
        for i, a, b in zip(text[~gone].tolist(), starts[~gone].tolist(), ends[~gone].tolist()):
            kept[i].append(raw[a:b])
        n_removed = np.bincount(text[gone], minlength=len(rows))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(n_words.astype(np.int64)), pa.array(n_removed.astype(np.int64)), pa.array([b" ".join(k).decode() for k in kept])],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (kept words joined by one space) for every document.

    A word goes if it lies in WINDOW consecutive words that also occur in a
    document with a smaller doc_id. documents: doc_id, text; other columns are
    ignored. Null and empty texts have no words. A document without a doc_id
    is returned whole and takes no part in the search. Rows with equal doc_id
    don't remove anything from each other.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    known = keyed.where("doc_id is not null")

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    cores = stored(known.select("doc_id", "text").mapInArrow(_list_cores, "core long, doc_id long"), "cores")
    recurring = cores.groupBy("core").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("core")
    by_document = cores.join(recurring, "core").groupBy("doc_id").agg(F.collect_list("core").alias("cores"))
    spans = stored(
        known.join(by_document, "doc_id").mapInArrow(_list_spans, "core long, span long, doc_id long, text_key long, low int, windows array<long>"), "spans"
    )
    own = spans.groupBy("core", "span").agg(F.min("doc_id").alias("first"), F.first("windows").alias("windows"))
    differing = own.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    single = stored(own.join(differing, "core").select("core", "span", "first", F.posexplode("windows").alias("place", "window")), "windows")
    earliest = single.groupBy("core", "window").agg(F.min("first").alias("earliest"))
    elsewhere = single.join(earliest, ["core", "window"]).where("earliest < first").groupBy("core", "span").agg(F.collect_list("place").alias("places"))
    firsts = spans.groupBy("core", "span").agg(F.min("doc_id").alias("first")).join(elsewhere, ["core", "span"], "left")
    whole = F.array(F.struct(F.col("low").alias("begin"), (F.col("low") + F.size("windows") - 1 + WINDOW).alias("end")))
    some = F.transform("places", lambda p: F.struct((F.col("low") + p).alias("begin"), (F.col("low") + p + WINDOW).alias("end")))
    repeated = (
        spans.join(firsts, ["core", "span"]).where("doc_id > first or places is not null")
        .select("doc_id", "text_key", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(some)).alias("range"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("range").alias("repeated"))
    )
    return keyed.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeated").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )
