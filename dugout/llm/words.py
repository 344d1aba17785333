"""Words and word hashes of Arrow text columns, computed for many texts at once with numpy.

A word is named by a 64-bit hash of its UTF-8 bytes. Two different words of a
corpus with V distinct words share a hash with a chance of about V**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
"""Texts are handled in groups of about this size, so memory stays bounded."""

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the column's bytes and text offsets; a null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def runs(inside: np.ndarray, offsets: np.ndarray, kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of each longest run of true bytes inside one text (and of one kind)."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    if kind is not None:
        edge[1:-1] |= kind[1:] != kind[:-1]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each slice values[start:end]; equal slices get equal hashes anywhere."""
    base = _BASE if not seed else (_BASE * (2 * seed + 1)) % (1 << 64)
    inverse = _BASE_INVERSE if not seed else pow(base, -1, 1 << 64)
    weighted = (values.astype(np.uint64) + np.uint64(1)) * _powers(base, len(values))[:-1]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)))
    spans = (sums[ends] - sums[starts]) * _powers(inverse, len(values))[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def window_starts(text: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which `size` words of one text begin; text holds each word's text number."""
    if len(text) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :])


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of n positions lie in any [start, start + size)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:n]) > 0
