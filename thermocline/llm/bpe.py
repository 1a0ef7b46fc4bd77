"""Byte-level BPE ids of whole documents, and the texts back from them.

Most documents are encoded where they lie.  A long one is dealt out: it is cut
between the words that the vocabulary's pattern splits off, and a run that the
pattern leaves whole (a text without blanks, encoded data) is cut into halves and
halves again.  The pieces are encoded in parallel, and the halves are joined like
the branches of a tree.  Merges near a cut may turn out differently than in the
whole run, so the ids around each join are encoded anew in a growing window, until
its first and last ids are those that the two sides had there.  As every pair of
neighbours in the joined ids is then one that the merge rules leave alone, they are
the ids of the whole run.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.tokens import SPLIT, Encoder, encoder

LONG_TEXT_BYTES = 1 << 16
PIECE_BYTES = 1 << 14
FIRST_WINDOW = 4
BATCH_ROWS = 1000


@lru_cache(maxsize=2)
def token_bytes(folder: str | None = None, name: str = "byte_bpe_50k") -> np.ndarray:
    """The bytes of each id; ``folder`` defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", "rb") as lines:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    with open(f"{path}.json") as vocabulary:
        tokens |= {t["id"]: t["content"].encode() for t in json.load(vocabulary)["added_tokens"]}
    found = np.empty(max(tokens) + 1, object)
    found[list(tokens)] = list(tokens.values())
    return found


class Codec:
    """Encodes runs from the ids of their halves."""

    def __init__(self, encoder: Encoder, pieces: np.ndarray):
        self.encoder, self.pieces = encoder, pieces

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return b"".join(self.pieces[ids].tolist())

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.encode(text), "<u4")

    def _starts_character(self, token: int) -> bool:
        return self.pieces[token][0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of a run from those of its two parts."""
        width = FIRST_WINDOW
        while True:
            start, stop = max(0, len(left) - width), min(width, len(right))
            # a window holds whole characters
            while start and not self._starts_character(left[start]):
                start -= 1
            while stop < len(right) and not self._starts_character(right[stop]):
                stop += 1
            window = self.encode((self.bytes_of(left[start:]) + self.bytes_of(right[:stop])).decode())
            if (start == 0 or window[0] == left[start]) and (stop == len(right) or window[-1] == right[stop - 1]):
                return np.concatenate([left[:start], window, right[stop:]])
            width *= 2

    def joined(self, parts: list[np.ndarray]) -> np.ndarray:
        """Ids of a run from those of its parts, joined two by two."""
        while len(parts) > 1:
            parts = [self.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def codec(folder: str | None = None, name: str = "byte_bpe_50k") -> Codec:
    """One per worker process; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return Codec(encoder(folder, name), token_bytes(folder, name))


def cut_text(text: str, special: list[str], piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, str]]:
    """(run, piece) in order.  Pieces of one run must be joined; different runs are
    split by the pattern anyway, so their ids simply follow each other."""
    run, marks = 0, "|".join(map(regex.escape, special))
    for part in regex.split(f"({marks})", text) if special else [text]:
        for pieces in [[part]] if part in special else _runs(part, piece_bytes):
            yield from ((run, piece) for piece in pieces)
            run += 1


def _runs(text: str, piece_bytes: int) -> Iterator[list[str]]:
    waiting, size = [], 0
    for word in regex.findall(SPLIT, text):
        length = len(word.encode())
        if size + length > piece_bytes:
            yield from _closed(waiting)
            waiting, size = [], 0
        if length > piece_bytes:
            yield list(_halves(word, piece_bytes))
        else:
            waiting.append(word)
            size += length
    yield from _closed(waiting)


def _closed(words: list[str]) -> Iterator[list[str]]:
    """The words as one piece, and each white space behind them as its own, as the
    pattern would split it in another way at the end of a piece."""
    last = next((k for k in range(len(words), 0, -1) if not words[k - 1].isspace()), 0)
    if last:
        yield ["".join(words[:last])]
    yield from ([space] for space in words[last:])


def _halves(word: str, piece_bytes: int) -> Iterator[str]:
    if len(word) < 2 or len(word.encode()) <= piece_bytes:
        yield word
    else:
        yield from _halves(word[:len(word) // 2], piece_bytes)
        yield from _halves(word[len(word) // 2:], piece_bytes)


def encode_documents(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_50k", read_back: bool = False,
                     long_text_bytes: int = LONG_TEXT_BYTES, piece_bytes: int = PIECE_BYTES,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every row: the ids that the ``tokenizers`` library gives for the
    vocabulary ``folder/name.json`` without adding special tokens, as unsigned
    little-endian 32-bit integers.  Null texts count as empty and have no ids;
    repeated rows and null ids are kept.  A document's ids must fit into a row.

    With ``read_back`` there is also the text that the ids decode to, ``decoded``;
    the worker that encodes a document then decodes it too."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    is_long = F.octet_length("text") > long_text_bytes
    id_type = docs.sparkSession.createDataFrame([], docs.select(id_column).schema).toArrow().schema.field(0).type

    def with_ids(columns: list[pa.Array], names: list[str], ids: list[bytes], whole: bool) -> pa.RecordBatch:
        columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
        if whole and read_back:
            columns, names = [*columns, decode_column(columns[-1], folder, name)], [*names, "decoded"]
        return pa.RecordBatch.from_arrays(columns, names)

    def encode_rows(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = encoder(folder, name).encode
            for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, b.num_rows, BATCH_ROWS)):
                yield with_ids(batch.columns[:-1], batch.schema.names[:-1], list(map(encode, batch["text"].to_pylist())), whole)
        return run

    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = encoder(folder, name).special
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                runs, pieces = zip(*cut_text(text.as_py(), special, piece_bytes))
                at = pa.array([k] * len(runs), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(at), batch["id"].take(at), pa.array(range(len(runs)), pa.int64()), pa.array(runs, pa.int64()),
                     pa.array(pieces, pa.string())], ["row", "id", "place", "run", "text"])

    def join_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = codec(folder, name).joined
        pieces = (piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, id_), document in groupby(pieces, key=lambda piece: piece[:2]):
            runs = [join([np.frombuffer(ids, "<u4") for *_, ids in run]) for _, run in groupby(document, key=lambda piece: piece[3])]
            yield with_ids([pa.array([id_], id_type)], ["id"], [b"".join(r.tobytes() for r in runs)], whole=True)

    found = f"id {kind}, ids binary" + ", decoded string" * read_back
    short = rows.where(~is_long).mapInArrow(encode_rows(whole=True), found)
    place = f"row long, id {kind}, place long, run long"
    pieces = (rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
              .mapInArrow(cut_rows, f"{place}, text string").repartition("row", "place")
              .mapInArrow(encode_rows(whole=False), f"{place}, ids binary"))
    long = pieces.repartition("row").sortWithinPartitions("row", "place").mapInArrow(join_rows, found)
    return short.union(long).withColumnRenamed("id", id_column)


def decode_column(ids: pa.Array, folder: str | None, name: str) -> pa.Array:
    pieces = token_bytes(folder, name)
    return pa.array((b"".join(pieces[np.frombuffer(x.as_buffer(), "<u4")].tolist()).decode("utf-8", "replace") if x.is_valid else None
                     for x in ids), pa.string())


def decoded_text(ids: Column, folder: str | None = None, name: str = "byte_bpe_50k") -> Column:
    """The text of each row of ids; bytes that are no character, as a cut through
    the ids of one may leave, become U+FFFD.  Null ids give null."""
    return F.arrow_udf(lambda column: decode_column(column, folder, name), "string")(ids)
