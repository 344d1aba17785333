"""MinHash near-duplicates with tensored banding, confirmed on the full shingle sets.

A table key of classic banding takes several minhashes of its own. Here two small
collections of keys, SIDE each, are made from minhashes, and every pair of a left
and a right key names a table: SIDE**2 tables of 2 * ROWS minhashes cost only
2 * SIDE * ROWS minhashes. Two sets of similarity s meet in no table with a chance
of at most 2 * (1 - s**ROWS)**SIDE, which is about 6 in a million at 0.8.

Sets that meet, directly or in steps, form a family. All pairs inside a family
are then compared on their full sets, in cells of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.llm.documents import document_key
from dugout.operators.components import connected_components
from dugout.session import scratch_path

SIDE = 24
MOST_ROWS = 8
CELL_SHINGLES = 1 << 21
"""Families with more shingles than this are compared in several cells."""
CELL_SETS = 1 << 12

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 62, 2 * SIDE * MOST_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes, and the offsets of the texts in them.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    n = len(offsets) - 1
    data = W.LOWER[data]
    text, starts, ends = W.runs(~W.ASCII_SPACE[data], offsets)
    word = W.span_hashes(data, starts, ends)
    n_words = np.bincount(text, minlength=n)
    first = np.cumsum(n_words) - n_words
    full = W.window_starts(text, shingle)
    short = np.flatnonzero((n_words > 0) & (n_words < shingle))
    begin = np.concatenate((full, first[short]))
    end = np.concatenate((full + shingle, first[short] + n_words[short]))
    order = np.argsort(text[begin], kind="stable")
    owner, hashes = text[begin][order], W.span_hashes(word, begin, end)[order]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(n + 1))


def rows_of(percent: int) -> int:
    """The most minhashes a half key can have so that sets of this similarity still meet."""
    return max([r for r in range(1, MOST_ROWS + 1) if (1 - (percent / 100) ** r) ** SIDE < 4e-6], default=1)


def half_keys(shingles: np.ndarray, offsets: np.ndarray, rows: int) -> np.ndarray:
    """The 2 * SIDE half keys of each non-empty set, made of `rows` minhashes each."""
    keys = np.zeros((len(offsets) - 1, 2 * SIDE), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS[: 2 * SIDE * rows]):
        hashed = shingles * multiplier
        hashed ^= hashed >> np.uint64(32)
        k = i // rows
        keys[:, k] = W.mix(keys[:, k] + np.minimum.reduceat(hashed, offsets[:-1]) + np.uint64(k))
    return keys


def _long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _signatures(documents: DataFrame, shingle: int, n_rows: int) -> DataFrame:
    """key, n_shingles, set_id and the left and right half keys of every document; the last three are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_blocks(batches):
            shingles, bounds = shingle_sets(data, offsets, shingle)
            size = np.diff(bounds)
            some = np.flatnonzero(size)
            inner = np.append(bounds[some], len(shingles))
            place = np.full(len(size), len(some))
            place[some] = np.arange(len(some))
            take = pa.array(place, mask=size == 0)
            keys = half_keys(shingles, inner, n_rows) if len(some) else np.zeros((0, 2 * SIDE), np.uint64)
            every = np.arange(len(some) + 1) * SIDE
            columns = [
                pa.array(W.span_hashes(shingles, inner[:-1], inner[1:]).view(np.int64)),
                *(_long_lists(np.ascontiguousarray(half).ravel(), every) for half in (keys[:, :SIDE], keys[:, SIDE:])),
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("key"), pa.array(size), *(c.take(take) for c in columns)],
                ["doc_id", "key", "n_shingles", "set_id", "left", "right"],
            )

    return documents.select("doc_id", "key", "text").mapInArrow(
        run, "doc_id long, key long, n_shingles long, set_id long, left array<long>, right array<long>"
    )


def candidate_families(sets: DataFrame) -> DataFrame:
    """(vertex, component): the sets that meet others in some table, directly or in steps.

    sets: set_id, left, right. A left key held by one set only cannot lead to a
    meeting, so tables are formed for the other left keys alone.
    """
    left = sets.select("set_id", F.explode("left").alias("half"))
    shared = left.groupBy("half").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b").select("half")
    tables = (
        left.join(shared, "half", "left_semi").join(sets.select("set_id", "right"), "set_id")
        .select("set_id", "half", F.explode("right").alias("other")).select("set_id", F.xxhash64("half", "other").alias("table_key"))
    )
    first = tables.groupBy("table_key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first <> last")
    met = tables.join(first, "table_key").where("set_id <> first").select(F.col("first").alias("src"), F.col("set_id").alias("dst"))
    return connected_components(met)


def link_sets(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest set reachable by links of at least `percent` Jaccard similarity."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(shingles, kind="stable")
    holder, ranked = owner[order], shingles[order]
    begins = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    lengths = np.diff(np.append(begins, len(ranked)))
    which = np.empty(len(shingles), np.int64)
    which[order] = np.repeat(np.arange(len(begins)), lengths)
    root = np.arange(n)

    def join_like(i: int) -> None:
        mine = which[offsets[i] : offsets[i + 1]]
        length = lengths[mine]
        at = np.repeat(begins[mine] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        common = np.bincount(holder[at], minlength=n)
        roots = np.unique(root[100 * common >= percent * (size + size[i] - common)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]

    # Links are symmetric: members of a component that holds most sets need not ask the others.
    main = -1
    for i in range(n):
        if root[i] != main:
            join_like(i)
            if 2 * np.count_nonzero(root == root[i]) > n:
                main = root[i]
    return root


def _link_cells(percent: int):
    def link(cell: pa.Table) -> pa.RecordBatch:
        lists = cell.column("shingles").combine_chunks()
        ids = cell.column("set_id").to_numpy()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        root = link_sets(lists.flatten().to_numpy().view(np.uint64), offsets.astype(np.int64), percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[root[linked]]), pa.array(ids[linked])], ["src", "dst"])

    def run(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in cells:
            names = np.stack([batch.column(c).to_numpy() for c in ("family", "cell")])
            edges = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if held and (held[-1].column("family")[-1], held[-1].column("cell")[-1]) != (batch.column("family")[a], batch.column("cell")[a]):
                    yield link(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield link(pa.Table.from_batches(held))

    return run


def _confirmed_links(documents: DataFrame, sets: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (src, dst) that join the sets of each family at `percent` similarity or more, directly or in steps."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in W.text_blocks(batches):
            shingles, bounds = shingle_sets(data, offsets, shingle)
            names = W.span_hashes(shingles, bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), _long_lists(shingles, bounds)], ["set_id", "shingles"])

    members = families.select(F.col("vertex").alias("set_id"), F.col("component").alias("family")).join(sets.select("set_id", "key", "n_shingles"), "set_id")
    share = F.greatest(F.sum("n_shingles") / CELL_SHINGLES, F.count("*") / CELL_SETS)
    small = members.groupBy("family").agg((share <= 1).alias("small"))
    # Similar sets have similar sizes: the steps of a pair differ by one at most, so each set joins two groups.
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-6))
    grouped = members.join(small, "family").withColumn("step", F.explode(F.when(F.col("small"), F.array(F.lit(-2).cast("long"))).otherwise(F.array(step, step - 1))))
    # The sets of a group are dealt to parts of half a cell, and each two parts share a cell.
    parts = grouped.groupBy("family", "step").agg(F.greatest(F.ceil(2 * share), F.lit(2)).alias("parts"))
    cells = grouped.join(parts, ["family", "step"]).withColumn("part", F.when(F.col("small"), 0).otherwise(F.pmod("set_id", "parts"))).selectExpr(
        "set_id", "family", "step", "explode(if(small, array(1L), filter(sequence(0L, parts - 1), p -> p <> part))) as other", "part"
    ).select("set_id", "family", F.xxhash64("step", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    texts = documents.join(members.select("key").distinct(), "key", "left_semi").select("text")
    full = texts.mapInArrow(full_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    return (
        cells.join(full, "set_id").repartition("family", "cell").sortWithinPartitions("family", "cell", "set_id")
        .select("family", "cell", "set_id", "shingles").mapInArrow(_link_cells(percent), "src long, dst long")
    )


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    documents: doc_id, text; other columns are ignored. Documents link when the
    Jaccard similarity of their sets of word shingles is at least `percent`;
    component_id is the smallest doc_id that links lead to, the document's own
    included, and `kept` marks the document that bears it. A null or empty text
    has an empty set and links with nothing. A null doc_id gets the component of
    its text, which is null if no document there has an id; it is never kept.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("key"), "text")
    path = scratch_path(spark, "minhashes")
    _signatures(keyed, shingle, rows_of(percent)).write.parquet(path)
    marked = spark.read.parquet(path)
    sets = marked.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    families = candidate_families(sets).checkpoint()
    links = connected_components(_confirmed_links(keyed, sets, families, shingle, percent)).withColumnRenamed("vertex", "set_id")
    joined = links.join(sets.select("set_id", "doc_id"), "set_id")
    names = joined.groupBy("component").agg(F.min("doc_id").alias("joined_id"))
    alone = marked.groupBy("set_id").agg(F.min("doc_id").alias("copy_id"))
    classes = alone.where("set_id is not null").join(links.join(names, "component"), "set_id", "left").select("set_id", F.coalesce("joined_id", "copy_id").alias("component_id"))
    out = marked.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
