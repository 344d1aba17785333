"""Compressed token files: range coding by an asymmetric numeral system (rANS).

A file holds documents in ascending doc_id order:

    magic, then six length-prefixed zlib sections: doc_ids, which of them are
    null, token counts, symbols, their frequencies, and the block index (first
    byte after the sections, number of tokens, CRC-32 of the block);
    then the blocks.

All blocks of a file share its frequency table. A block codes up to
BLOCK_TOKENS tokens over LANES interleaved states and depends on no other
block, so the index lets readers start at any block and check it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.encoding import SPACED_WORDS, binary_column, encoded_blocks

MAGIC = b"RANSTOK1"
LANES = 1024
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
"""A task starts a new file after about this many tokens."""
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and frequencies of at least 1 that sum to 2**SCALE_BITS."""
    symbols, counts = np.unique(tokens, return_counts=True)
    free = (1 << SCALE_BITS) - len(symbols)
    frequencies = 1 + counts * free // counts.sum()
    frequencies[np.argmax(counts)] += (1 << SCALE_BITS) - frequencies.sum()
    return symbols, frequencies.astype(np.uint64)


def encode_block(index: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Code one block; index holds each token's place in the symbol table."""
    below = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    state, out = np.full(LANES, _LOW), []
    for at in range((len(index) - 1) // LANES * LANES, -1, -LANES):
        now = index[at : at + LANES]
        f, x = frequencies[now], state[: len(now)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        q = x // f
        state[: len(now)] = (q << np.uint64(SCALE_BITS)) + (x - q * f) + below[now]
    return state.astype("<u8").tobytes() + b"".join(x.tobytes() for x in reversed(out))


def decode_block(block: bytes, n: int, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The symbol places of a block of n tokens; slots maps each of 2**SCALE_BITS slots to its symbol."""
    below = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    state = np.frombuffer(block, "<u8", LANES).copy()
    words = np.frombuffer(block, "<u4", offset=8 * LANES).astype(np.uint64)
    out, read = np.zeros(n, slots.dtype), 0
    for at in range(0, n, LANES):
        x = state[: min(LANES, n - at)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        now = slots[slot]
        x = frequencies[now] * (x >> np.uint64(SCALE_BITS)) + slot - below[now]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << np.uint64(32)) | words[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
        out[at : at + LANES] = now
    return out


def encode_file(doc_ids: np.ndarray, is_null: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> bytes:
    symbols, frequencies = frequency_table(tokens)
    index, blocks, at = [], [], 0
    for first in range(0, len(tokens), BLOCK_TOKENS):
        part = tokens[first : first + BLOCK_TOKENS]
        blocks.append(encode_block(np.searchsorted(symbols, part), frequencies))
        index.append((at, len(part), zlib.crc32(blocks[-1])))
        at += len(blocks[-1])
    columns = ((doc_ids, "<i8"), (is_null, "<u1"), (counts, "<u8"), (symbols, "<u4"), (frequencies, "<u4"), (np.array(index), "<u8"))
    sections = [zlib.compress(np.ascontiguousarray(x).astype(t).tobytes(), 6) for x, t in columns]
    return MAGIC + b"".join(struct.pack("<Q", len(s)) + s for s in sections) + b"".join(blocks)


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, which are null, token counts, tokens); raises ValueError on a damaged block."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at, sections = len(MAGIC), []
    for kind in ("<i8", "<u1", "<u8", "<u4", "<u4", "<u8"):
        (size,) = struct.unpack_from("<Q", content, at)
        sections.append(np.frombuffer(zlib.decompress(content[at + 8 : at + 8 + size]), kind))
        at += 8 + size
    doc_ids, is_null, counts, symbols, frequencies, index = sections
    index = index.reshape(-1, 3).astype(np.int64)
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    ends = [*index[1:, 0], len(content) - at]
    tokens = []
    for (begin, n, check), end in zip(index, ends):
        block = content[at + begin : at + end]
        if zlib.crc32(block) != check:
            raise ValueError(f"block at byte {begin} is damaged")
        tokens.append(symbols[decode_block(block, int(n), frequencies.astype(np.uint64), slots)])
    return doc_ids, is_null.astype(bool), counts.astype(np.int64), np.concatenate(tokens)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts into files under a new folder; returns (file, n_documents, n_tokens).

    File names sort as their doc_ids do, nulls first; equal doc_ids are ordered
    by text. A null text counts as empty: its only token is end_id. A task that
    runs again writes the same files, each moved into place when complete.
    The folder must be one that all executors reach through pyarrow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = _store(folder)
        store.create_dir(path)
        held, n_held, n_files = [], 0, 0

        def write() -> pa.RecordBatch:
            nonlocal n_files
            name = f"tokens-{task.partitionId():07d}-{n_files:05d}.rans"
            columns = [np.concatenate(x) for x in zip(*held)]
            waiting = f"{path}/_waiting-{name}-{task.taskAttemptId()}"
            with store.open_output_stream(waiting) as out:
                out.write(encode_file(*columns))
            store.move(waiting, f"{path}/{name}")
            n_files += 1
            return pa.RecordBatch.from_pylist([{"file": name, "n_documents": len(columns[0]), "n_tokens": len(columns[3])}])

        for rows, ids, offsets in encoded_blocks(batches, tokenizer_file, SPACED_WORDS, end_id):
            doc_id = rows.column("doc_id")
            held.append((doc_id.fill_null(0).to_numpy(), doc_id.is_null().to_numpy(zero_copy_only=False), np.diff(offsets), ids))
            n_held += len(ids)
            if n_held >= FILE_TOKENS:
                yield write()
                held, n_held = [], 0
        if held:
            yield write()

    # Without documents no task makes the folder, and it must be there to be read.
    spark = documents.sparkSession
    new = spark._jvm.org.apache.hadoop.fs.Path(folder)
    new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(new)
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "file string, n_documents long, n_tokens long")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, doc_id, file_start, n_tokens, ids) of every document in the folder's files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                doc_ids, is_null, counts, tokens = decode_file(content.as_buffer().to_pybytes())
                offsets = np.concatenate(([0], np.cumsum(counts)))
                for first in range(0, len(counts), 4096):
                    part = slice(first, first + 4096)
                    bounds = offsets[first : first + 4097]
                    ids = binary_column(tokens[bounds[0] : bounds[-1]], bounds - bounds[0])
                    columns = [pa.array(doc_ids[part], mask=is_null[part]), pa.array(offsets[:-1][part]), pa.array(counts[part]), ids]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids)), *columns], ["file", "doc_id", "file_start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.rans").load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content").mapInArrow(
        run, "file string, doc_id long, file_start long, n_tokens long, ids binary"
    )


def read_corpus(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids): start counts the ids of all documents before it.

    files is the table that write_token_files returned. It has one short row per
    task and per FILE_TOKENS tokens, so it is broadcast; the ids stay in place.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return read_token_files(spark, folder).join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")
