"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are shares of character
kinds, word and line repetition and lengths, of the line itself and of its
neighbours; a learnt bonus keeps neighbouring lines alike.  Forward-backward
passes give each line's probability of being good, and their mean, weighted by
the lines' lengths, is the document's score.

With two labels, a forward message is a single log-odds number.  The passes go
through the lines of all texts of a batch at once, the longest texts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.textscan import TextChunk, column_chunks, scan_words

#: Character kinds whose shares of a line's bytes are features.
KINDS = (
    lambda b: 65 <= b <= 90,
    lambda b: 48 <= b <= 57,
    lambda b: b == 32,
    lambda b: b >= 128,
    lambda b: chr(b) in ".,;:'\"()-",
    lambda b: chr(b) in "!?",
    lambda b: 32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-!?",
    lambda b: b < 32,
)
#: Features of a line: those shares and eight more; then the neighbours' means.
FEATURES = 2 * (len(KINDS) + 8)
KIND_TABLES = np.array([[k(b) for b in range(256)] for k in KINDS], np.uint8)


@dataclass
class Lines:
    """Features of all lines of a chunk, the lines' lengths in bytes, and the
    first line of each row (one more entry than rows)."""
    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def scan_lines(chunk: TextChunk) -> Lines:
    """Lines end at line feeds; an empty text has one empty line."""
    breaks = np.flatnonzero(chunk.data == 10) + 1
    starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks]), kind="stable")
    # a break at the very end of a text opens an empty last line before the next text
    first = np.arange(len(chunk) + 1)
    if len(breaks):
        row = np.searchsorted(chunk.offsets[1:], breaks - 1, "right")
        first = first + np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(chunk)))])
    lengths = np.diff(np.append(starts, len(chunk.data)))
    words = scan_words(chunk)
    line_of = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(starts))
    word_bytes = np.bincount(line_of, words.ends - words.starts, len(starts))
    shares = [_sums(table[chunk.data], starts, lengths) / np.maximum(lengths, 1) for table in KIND_TABLES]

    row_of = np.repeat(np.arange(len(chunk)), np.diff(first))
    content = np.zeros(len(starts), np.uint64)
    np.add.at(content, line_of, words.hashes)
    seen = content ^ (row_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, times = np.unique(seen, return_inverse=True, return_counts=True)
    repeated = (times[which] > 1) & (n_words > 0)
    # a word that comes again within its text
    _, which, times = np.unique(words.hashes ^ (row_of[line_of].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)),
                                return_inverse=True, return_counts=True)
    rare = np.bincount(line_of, 1 / times[which], len(starts)) / np.maximum(n_words, 1) if len(which) else np.zeros(len(starts))
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    stutter = np.bincount(line_of, again, len(starts)) / np.maximum(n_words, 1)
    own = np.column_stack([*shares, word_bytes / np.maximum(n_words, 1) / 10, np.log1p(n_words) / 5, np.log1p(lengths) / 8,
                           repeated, rare, stutter, n_words == 0, np.log1p(np.diff(first))[row_of] / 5])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = own[first[:-1]]
    after[first[1:] - 1] = own[first[1:] - 1]
    return Lines(np.hstack([own, (before + after) / 2]), lengths, first)


def _sums(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts + lengths] - total[starts]


def _message(odds: np.ndarray, stay: float) -> np.ndarray:
    """Log-odds that a neighbour with these log-odds passes on."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def chain_odds(own: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each line from itself and all lines before it, and from
    itself and all lines behind it."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    forward, backward = own.copy(), own.copy()
    heads, tails = first[:-1][order], first[1:][order] - 1
    for step, n in enumerate(active[1:], 1):
        forward[heads[:n] + step] += _message(forward[heads[:n] + step - 1], stay)
        backward[tails[:n] - step] += _message(backward[tails[:n] - step + 1], stay)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LineModel:
    """Weights of a chain over standardised line features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float

    def score(self, lines: Lines) -> np.ndarray:
        own = (lines.features - self.mean) / self.scale @ self.weights + self.bias
        forward, backward = chain_odds(own, lines.first, self.stay)
        good = _sigmoid(forward + backward - own)
        weight = lines.lengths + 1.0
        return np.add.reduceat(good * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 150,
            penalty: float = 1.0, most_stay: float = 2.0) -> LineModel:
        """Maximum likelihood with all lines of a text labelled like the text.
        Each text counts alike.  ``most_stay`` bounds the bonus of equal
        neighbours, which such labels would drive up without end."""
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        lengths = np.diff(first)
        y, weight = np.repeat(labels, lengths), np.repeat(1 / lengths, lengths)
        theta, stay = np.zeros(x.shape[1]), 0.5
        for _ in range(12):  # independent lines first, by Newton steps
            p = _sigmoid(x @ theta)
            slope = x.T @ (weight * (y - p)) - penalty * theta
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(theta))
            theta = theta + np.linalg.solve(bend, slope)
        inner = np.ones(len(x), bool)
        inner[first[1:] - 1] = False
        inner = np.flatnonzero(inner)
        moment, size = np.zeros(len(theta) + 1), np.zeros(len(theta) + 1)
        for step in range(1, rounds + 1):
            own = x @ theta
            forward, backward = chain_odds(own, first, stay)
            miss = weight * (y - _sigmoid(forward + backward - own))
            a, b = forward[inner], backward[inner + 1]
            same = _sigmoid(stay + np.logaddexp(a + b, 0) - np.logaddexp(a, b))
            slope = np.append(x.T @ miss - penalty * theta, (weight[inner] * (1 - same)).sum()) / len(labels)
            moment, size = 0.9 * moment + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
            move = 0.03 * (moment / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
            theta, stay = theta + move[:-1], float(np.clip(stay + move[-1], 0, most_stay))
        return cls(mean, scale, theta[:-1], float(theta[-1]), stay)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000, most_lines: int = 256,
                id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> LineModel | None:
    """Fit on at most ``sample`` labelled documents of either label, chosen by a
    hash of their ids, and for longer ones on ``most_lines`` consecutive lines
    of theirs.  Returns None if a label has no document."""
    chosen = None
    for label in (0, 1):
        part = (labels.where((F.col(label_column) == label) & F.col(id_column).isNotNull())
                .select(id_column, F.col(label_column).alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(sample))
        chosen = part if chosen is None else chosen.union(part)

    def lines(batches):
        for batch in batches:
            texts = batch.column(1)
            for at, chunk in _numbered(column_chunks(texts)):
                found = scan_lines(chunk)
                for k, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                    a += max(0, b - a - most_lines) * 7 // 13
                    part = found.features[a:min(b, a + most_lines)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at + k, 1), pa.array([part.astype(np.float32).tobytes()])], ["label", "lines"])

    # at most two samples of ids, so the documents stay where they are
    rows = (docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
            .select(F.col("label").cast("int").alias("label"), text_column).mapInArrow(lines, "label int, lines binary").toArrow())
    found = rows["label"].to_numpy()
    if len(set(found.tolist())) < 2:
        return None
    parts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["lines"].to_pylist()]
    return LineModel.fit(np.concatenate(parts).astype(np.float64), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), found)


def _numbered(chunks):
    at = 0
    for chunk in chunks:
        yield at, chunk
        at += len(chunk)


def quality_score(text: Column, model: LineModel | None) -> Column:
    """Score from 0 to 1 of each whole text; nulls score like empty texts.
    Without a model every text scores 0.5."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(scan_lines(chunk)) if model else np.full(len(chunk), 0.5) for chunk in column_chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())
    return score(text)
