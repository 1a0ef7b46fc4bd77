"""Vectorised scans over the bytes of whole text columns.

Arrow keeps a string column as one byte buffer plus row offsets.  The helpers
here find and hash words in that buffer with numpy, so no Python code runs per
word.  Offsets are bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class TextChunk:
    """Some consecutive rows of a batch and the bytes of their texts."""
    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut batches into runs of rows with about ``chunk_bytes`` of text each.
    A row is never cut; null texts count as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts):
            continue
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield TextChunk(batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                            offsets[start:stop + 1] - offsets[start])
            start = stop


def column_chunks(texts: pa.Array) -> Iterator[TextChunk]:
    """The same for a single column, as a function over columns gets it."""
    return text_chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))


def byte_table(keep) -> np.ndarray:
    """For each byte its lower-case form, or 0 where ``keep`` says it is no
    part of a word."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) if keep(b) else 0 for b in range(256)], np.uint8)


LOWER = byte_table(lambda b: True)

#: Letters, digits and everything outside ASCII make up words.
WORD_BYTES = byte_table(lambda b: b >= 128 or chr(b).isalnum())

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * CHUNK_BYTES:  # a rare huge text: don't hold on to its tables
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a chunk: hashes, byte spans, and the first word of each row
    (one more entry than rows)."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_spans(chunk: TextChunk, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are ``inside`` of words, never
    over the end of a row, and the first run of each row."""
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    lengths = np.diff(chunk.offsets)
    heads, tails = chunk.offsets[:-1][lengths > 0], chunk.offsets[1:][lengths > 0] - 1
    begins[heads], finishes[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, chunk.offsets)


def scan_words(chunk: TextChunk, table: np.ndarray = WORD_BYTES) -> Words:
    low = table[chunk.data]
    starts, ends, first = word_spans(chunk, low != 0)
    power, inverse = _power_tables(len(low) + 1)
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(low * power[:len(low)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, first)


def byte_triples(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each text's end together with the two bytes before it, as
    24-bit codes, and where each row's codes end."""
    ends = chunk.offsets[1:] + np.arange(1, len(chunk) + 1)
    rows = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    data = np.zeros(len(chunk.data) + len(chunk), np.int32)
    data[np.arange(len(rows)) + rows] = LOWER[chunk.data]
    codes = data.copy()
    codes[1:] |= data[:-1] << 8
    codes[2:] |= data[:-2] << 16
    starts = np.concatenate([[0], ends[:-1]])
    codes[starts] &= 0xFF
    second = starts[ends - starts > 1] + 1
    codes[second] &= 0xFFFF
    return codes, ends
