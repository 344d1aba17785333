"""SimHash near-duplicates: every pair of fingerprints within a few bits, by a Gray-order index.

Fingerprints that differ in at most three bits agree on at least two of five
bit blocks, so each distinct fingerprint goes to the ten buckets that name two
blocks and their bits. Inside the buckets of a task, fingerprints are sorted by
Gray rank and a tree is laid over them: a node holds the bits on which all its
members agree. A fingerprint descends only into nodes whose agreed bits it
misses by no more than the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.llm.documents import with_key
from dugout.llm.encoding import release_encoders
from dugout.operators.components import connected_components
from dugout.session import scratch_path

HASH_SEED = 42
FAN_OUT = 8
"""Children of a tree node."""
QUERIES_AT_ONCE = 1 << 14
SHINGLES_AT_ONCE = 1 << 16
"""Shingles whose bits are unpacked at a time, which bounds the memory that long texts take."""


def fingerprint_texts(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its word shingles, repeats included."""
    n = len(offsets) - 1
    data = W.LOWER[data]
    inside = ~W.ASCII_SPACE[data]
    text, starts, ends = W.runs(inside, offsets)
    # One space after every word, so that a shingle is one slice.
    keep = inside.copy()
    last = ends[ends < len(data)]
    spaced = last[~inside[last]]
    keep[spaced] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    joined = np.where(inside, data, np.uint8(0x20))[keep].tobytes()
    n_words = np.bincount(text, minlength=n)
    first = np.concatenate(([0], np.cumsum(n_words)[:-1])) if n else n_words
    short = np.flatnonzero((n_words > 0) & (n_words < shingle))
    full = W.window_starts(text, shingle)
    head = np.concatenate((full, first[short]))
    tail = np.concatenate((full + shingle - 1, first[short] + n_words[short] - 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(place[starts[head]].tolist(), place[ends[tail]].tolist())), np.uint64, len(head)
    )
    order = np.argsort(text[head], kind="stable")
    owner, hashes = text[head][order], hashes[order]
    ones = np.zeros((n, 64), np.int64)
    for at in range(0, len(owner), SHINGLES_AT_ONCE):
        mine = owner[at : at + SHINGLES_AT_ONCE]
        begin = np.flatnonzero(np.concatenate(([True], mine[1:] != mine[:-1])))
        bits = np.unpackbits(hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[mine[begin]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > np.bincount(owner, minlength=n)[:, None], axis=1, bitorder="little")
    return majority.view(np.uint64).ravel()


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document; no words: zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for rows, data, offsets in W.text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(fingerprint_texts(data, offsets, shingle).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


class _Links:
    """Joins positions into groups named by their smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def link_sorted(bucket: np.ndarray, code: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by (bucket, Gray rank): the smallest row reachable inside the bucket.

    Rows link at `distance` or fewer differing bits.
    """
    n = len(code)
    links = _Links(n)
    # Leaves are the rows. A node joins up to FAN_OUT neighbours of one bucket.
    levels = [(np.arange(n), np.arange(n) + 1, code, np.full(n, ~np.uint64(0)), bucket)]
    while True:
        begin, end, pattern, mask, owner = levels[-1]
        new_bucket = np.concatenate(([True], owner[1:] != owner[:-1]))
        first = np.flatnonzero(new_bucket)
        if len(first) == len(owner):
            break
        rank = np.arange(len(owner)) - first[np.cumsum(new_bucket) - 1]
        heads = np.flatnonzero(rank % FAN_OUT == 0)
        tails = np.append(heads[1:], len(owner)) - 1
        ones, zeros = np.bitwise_and.reduceat(pattern, heads), np.bitwise_or.reduceat(pattern, heads)
        agreed = np.bitwise_and.reduceat(mask, heads) & ~(ones ^ zeros)
        levels.append((begin[heads], end[tails], ones, agreed, owner[heads]))
        levels[-2] = (*levels[-2], heads)
    roots = levels[-1]
    sizes = roots[1] - roots[0]
    asking = np.flatnonzero(np.repeat(sizes > 1, sizes))
    root_of = np.repeat(np.arange(len(sizes)), sizes)
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        query = asking[at : at + QUERIES_AT_ONCE]
        node = root_of[query]
        for k in range(len(levels) - 1, -1, -1):
            begin, end, pattern, mask = levels[k][:4]
            near = (end[node] > query + 1) & (np.bitwise_count((code[query] ^ pattern[node]) & mask[node]) <= distance)
            query, node = query[near], node[near]
            if k:
                heads = np.append(levels[k - 1][5], len(levels[k - 1][0]))
                count = heads[node + 1] - heads[node]
                query = np.repeat(query, count)
                node = np.arange(len(query)) - np.repeat(np.cumsum(count) - count - heads[node], count)
        links.join(query, node)
    return links.root


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(shift, width) of distance + 2 blocks over the 64 bits."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bucket_rows(distance: int):
    """Each fingerprint once for every pair of blocks, with a bucket number made of their bits."""
    pairs = list(combinations(_blocks(distance), 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("fingerprint").to_numpy().view(np.uint64)
            rank = (gray_rank(code) ^ np.uint64(1 << 63)).view(np.int64)
            for i, ((s, v), (t, w)) in enumerate(pairs):
                part = lambda shift, width: (code >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                bucket = ((part(s, v) << np.uint64(w)) | part(t, w)) * np.uint64(len(pairs)) + np.uint64(i)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(rank), batch.column("fingerprint")], ["bucket", "rank", "fingerprint"])

    return run


def _link_buckets(distance: int):
    def link(rows: pa.Table) -> pa.RecordBatch:
        bucket, code = (rows.column(c).to_numpy() for c in ("bucket", "fingerprint"))
        root = link_sorted(bucket, code.view(np.uint64), distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(code[root[linked]]), pa.array(code[linked])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 1 << 18:
                continue
            rows = pa.Table.from_batches(held)
            bucket = rows.column("bucket").to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield link(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        if held and sum(map(len, held)):
            yield link(pa.Table.from_batches(held))

    return run


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges (src, dst) that join all fingerprints within `distance` bits, directly or in steps."""
    return (
        distinct.select("fingerprint").mapInArrow(_bucket_rows(distance), "bucket long, rank long, fingerprint long")
        .repartition("bucket").sortWithinPartitions("bucket", "rank")
        .mapInArrow(_link_buckets(distance), "src long, dst long").distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    documents: doc_id, text; other columns are ignored. The fingerprint is 16
    lowercase hex digits. Documents whose fingerprints differ in at most
    `distance` bits are linked; component_id is the smallest doc_id that links
    lead to, the document's own included. A null or empty text has fingerprint
    zero and is linked like any other. A null doc_id gets the component of its
    fingerprint, and never names one unless all ids there are null.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    joined = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("vertex", "fingerprint")
    named = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller doc_id.

    A document without a doc_id stays if no near-duplicate has one; of several such documents one stays.
    """
    keyed = with_key(documents)
    classes = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle, distance)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    with_id, without = (keyed.where(c).join(kept, "key", "left_semi") for c in ("row.doc_id is not null", "row.doc_id is null"))
    return with_id.unionByName(without.dropDuplicates(["key"])).select("row.*")
