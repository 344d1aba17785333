"""Token ids of texts, encoding each distinct piece of text once per worker.

Splitting before every space or between words never changes what the tokenizers
used here return, because their own patterns always split there. Texts repeat
most of their words, so encoding pieces and putting their ids together takes a
fraction of the time of encoding whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dugout.llm import words as W

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = f"[^{_SPACES}]+"
"""For tokenizers that drop white space and never join words."""
SPACED_WORDS = f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]"
"""For byte-level tokenizers, which keep one space with the word after it."""
KNOWN_PIECES = 3 << 19
"""A worker forgets its pieces when it knows more than this, which bounds its memory."""


class PieceEncoder:
    """Encodes texts by their pieces and remembers each piece's ids."""

    def __init__(self, tokenizer_file: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.split = re.compile(pieces).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate((self.ids, flat))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by end_id, and the offset of each text in them."""
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.split(text)
            counts[i] = len(own)
            pieces += own
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        new = list(set(pieces).difference(self.known))
        if new:
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        begin, length = self.bounds[which], np.diff(self.bounds)[which]
        upto = np.concatenate(([0], np.cumsum(length)))
        ends = upto[np.cumsum(counts)]  # without end ids
        found = self.ids[np.repeat(begin - upto[:-1], length) + np.arange(upto[-1])]
        return np.insert(found, ends, end_id), np.concatenate(([0], ends + np.arange(1, len(texts) + 1)))


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str, pieces: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file, pieces)


def release_encoders() -> None:
    """Free the pieces that this worker remembers from encoding texts earlier, some hundred MB."""
    piece_encoder.cache_clear()


def encoded_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, pieces: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their ids and id offsets; a null text has only the end id."""
    encoder = piece_encoder(tokenizer_file, pieces)
    for rows, data, offsets in W.text_blocks(batches):
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield rows, *encoder.encode(texts, end_id)


def binary_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of the ids as binary values of little-endian 32-bit integers."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
    ).cast(pa.binary())
