"""Packing documents into training sequences by the sum-of-squares rule.

Each piece goes into the open sequence that makes the sum over all gaps of
(number of open sequences with that gap) squared smallest. This keeps many
different gaps open, so later pieces find one that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.encoding import WORDS, binary_column, encoded_blocks
from dugout.session import scratch_path

GROUP_PIECES = 20_000
"""Pieces are packed in random groups of about this size; each group leaves about one sequence part empty."""


def encode_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document, cut only where longer than capacity.

    ids holds little-endian 32-bit token ids, the last one end_id. A null text
    counts as empty and gives the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in encoded_blocks(batches, tokenizer_file, WORDS, end_id):
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            owner = np.repeat(np.arange(len(rows)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(total[owner] - start, capacity)
            bounds = np.append(offsets[owner] + start, offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(owner)), *map(pa.array, (piece.astype(np.int32), start, length)), binary_column(ids, bounds)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; the pieces are placed from the longest to the shortest."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_by_gap: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:]) + size
        if len(gaps):
            # Change of the sum of squares, halved; a sequence that gets full leaves the sum.
            change = count[gaps - size] - count[gaps] + 1.0
            if gaps[0] == size:
                change[0] = 0.5 - count[size]
            gap = int(gaps[np.argmin(change)])
            chosen = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, made = capacity, made, made + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_by_gap.setdefault(gap - size, []).append(chosen)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """The pieces with sequence_id and offset (their place in the sequence, gapless from 0).

    pieces: a stored table with doc_id, piece, length (1 to capacity) and any
    other columns, which are kept. Equal rows are separate pieces.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + rows["pack_group"], offset=offset).drop(columns="pack_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(seed)), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(run, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, payload: str = "ids") -> DataFrame:
    """Every document's pieces with their place in training sequences.

    payload is a column of the result made from the piece's ids, as SQL: the
    ids themselves, or a digest where only that is needed. Ids are joined to the
    places afterwards, so that no group of pieces holds them all at once.
    """
    path = scratch_path(documents.sparkSession, "pieces")
    pieces = encode_pieces(documents, tokenizer_file, capacity, end_id).selectExpr("doc_id", "piece", "start", "length", payload)
    if payload != "ids":
        pieces.write.parquet(path)
        return pack(documents.sparkSession.read.parquet(path), capacity)
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    placed = pack(stored.drop("ids"), capacity)
    return placed.join(stored.select("row", "ids"), "row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
