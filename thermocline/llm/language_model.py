"""Scoring documents with language models learnt from the corpus itself.

Two models score every text:

* The base model is add-one smoothed over whole words.  Its vocabulary grows
  with the corpus, so only a head of frequent words of bounded size goes to all
  workers; every other word meets its count in a join.
* The main model predicts each word, and the end of the text, from the two words
  before it.  The counts of all n-grams of one to three words are quantised on a
  logarithmic scale and kept in Bloom filters: an n-gram of level q is inserted q
  times, once with each level up to q, and is read back by probing one level after
  the other until one is missing.  No n-gram counts for more than the shorter ones
  in it, which undoes most of what a filter finds by mistake.

The n-grams have no bound, so their filters are dealt out in shards by hash and sized
by their counts.  Texts are dealt out in blocks: each asks every shard once for the
distinct n-grams of its texts, so the most frequent n-gram takes no more room in a
shard than one row per block, and gets the levels back in the same order.

Words that the corpus doesn't hold are spelled out, each byte predicted from the two
before it.  There are at most 2^24 such byte n-grams, so one filter of their counts
goes to all workers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.tables import written
from thermocline.llm.textscan import LOWER, TextChunk, byte_triples, mix, scan_words, text_chunks
from thermocline.session import spread

LEVEL_BASE = math.sqrt(2)
BITS_PER_ENTRY, PROBES = 12, 8
HEAD_WORDS, HEAD_WORD_BYTES = 1 << 17, 64
FLUSH_WORDS = 1 << 19
SMOOTHING = 20.0
ORDERS = 3
#: Bytes of text in a block, and bytes of text whose n-grams of one order fill a shard.
BLOCK_BYTES, SHARD_BYTES = 4 << 20, 16 << 20
BLOCKS_PER_TASK = 16
END = np.uint64(0x2545F4914F6CDD1D)
#: Everything but ASCII white space makes up words here.
NOT_BLANK = np.where(np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]), 0, np.maximum(LOWER, 1)).astype(np.uint8)


class LogCountFilter:
    """Bloom filter of (n-gram, level) pairs, ``size`` bits long."""

    def __init__(self, bits: np.ndarray, size: int):
        self.bits, self.size = bits, size

    @staticmethod
    def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where to probe first, as a share of 2^64, and the step from probe to probe."""
        h = mix(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0xC2B2AE3D27D4EB4F % (1 << 64)))
        return h, mix(h) | np.uint64(1)

    @staticmethod
    def _place(share: np.ndarray, size: int) -> np.ndarray:
        return ((share >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, most_bits: int | None = None, bits_per_entry: int = BITS_PER_ENTRY) -> LogCountFilter:
        levels = 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        size = max(1024, bits_per_entry * int(levels.sum()))
        size = min(most_bits or size, size, (1 << 32) - 1)
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            share, step = cls._hashes(keys[levels >= level], level)
            for _ in range(PROBES):
                bits[cls._place(share, size)] = True
                share += step
        return cls(np.packbits(bits), size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key's count, 0 for keys without one."""
        levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            level += 1
            share, step = self._hashes(keys[left], level)
            for _ in range(PROBES):
                at = self._place(share, self.size)
                found = (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
                left, step = left[found], step[found]
                share = share[found] + step
            levels[left] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each key: 0, or the middle of its level."""
        levels = self.levels(keys)
        return np.where(levels, LEVEL_BASE ** (levels - 0.5), 0.0)


class ByteModel:
    """log10 P(byte | two bytes before), read from a filter context by context.
    A text stands between zero bytes; the one behind it counts as its end."""

    def __init__(self, filter_: LogCountFilter):
        self.filter = filter_
        self.table = np.zeros((1 << 16, 256), np.float32)
        self.known = np.zeros(1 << 16, bool)
        single = filter_.counts(_key(1, np.arange(256)))
        self.single = (single + 1) / (single + 1).sum()
        pairs = filter_.counts(_key(2, np.arange(1 << 16))).reshape(256, 256)
        self.pair = _smoothed(pairs, self.single[None, :])

    def _learn(self, contexts: np.ndarray) -> None:
        for at in range(0, len(contexts), 4096):
            part = contexts[at:at + 4096]
            counts = self.filter.counts(_key(3, part[:, None] << 8 | np.arange(256)).ravel()).reshape(-1, 256)
            self.table[part] = np.log10(_smoothed(counts, self.pair[part & 255]))
            self.known[part] = True

    def spelling(self, chunk: TextChunk) -> np.ndarray:
        """Sums of log10 P over the chunk's bytes up to each one.  Every row has
        one place more than bytes, for its end."""
        codes, _ = byte_triples(chunk)
        contexts = codes >> 8
        fresh = np.zeros(1 << 16, bool)
        fresh[contexts] = True
        if len(new := np.flatnonzero(fresh & ~self.known)):
            self._learn(new)
        return np.concatenate([[0.0], np.cumsum(self.table.ravel()[codes], dtype=np.float64)])


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return (counts + SMOOTHING * shorter) / (counts.sum(axis=-1, keepdims=True) + SMOOTHING)


def _key(order: int, code: np.ndarray) -> np.ndarray:
    return np.asarray(code, np.int64) | order << 24


def lower_words(chunk: TextChunk) -> Iterator[list[bytes]]:
    """Words of each row: what stands between ASCII white space, A-Z folded."""
    data = LOWER[chunk.data].tobytes()
    return (data[a:b].split() for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of three-byte codes, and of texts (both keys null)."""
    def rows(words, codes, numbers):
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(codes, pa.int32()), pa.array(numbers, pa.int64())],
                                          ["word", "code", "n"])

    words: Counter[bytes] = Counter()
    codes, texts = np.zeros(1 << 24, np.int64), 0
    for chunk in text_chunks(batches):
        np.add.at(codes, byte_triples(chunk)[0], 1)
        texts += len(chunk)
        for found in lower_words(chunk):
            words.update(found)
        if len(words) >= FLUSH_WORDS:
            yield rows(list(words), [None] * len(words), list(words.values()))
            words.clear()
    yield rows(list(words), [None] * len(words), list(words.values()))
    used = np.flatnonzero(codes)
    yield rows([None] * len(used), used, codes[used])
    yield rows([None], [None], [texts])


def _filter_of(codes: np.ndarray, counts: np.ndarray, most_bits: int) -> LogCountFilter:
    keys, numbers = [_key(3, codes)], [counts]
    for order, mask in ((2, 0xFFFF), (1, 0xFF)):
        total = np.bincount(codes & mask, counts, mask + 1)
        keys.append(_key(order, np.flatnonzero(total)))
        numbers.append(total[total > 0])
    return LogCountFilter.of(np.concatenate(keys), np.concatenate(numbers), most_bits)


class WordGrams:
    """Tokens of a chunk, words and one end per text, with the hashes of the n-grams
    that end at each of them; ``place`` counts a text's tokens from 0."""

    def __init__(self, chunk: TextChunk):
        self.words = scan_words(chunk, NOT_BLANK)
        sizes = np.diff(self.words.first) + 1
        self.starts = np.cumsum(sizes) - sizes
        self.rows = np.repeat(np.arange(len(chunk)), sizes)
        self.place = np.arange(len(self.rows)) - self.starts[self.rows]
        self.word_at = np.arange(len(self.words.hashes)) + self.words.rows()
        tokens = np.full(len(self.rows), END)
        tokens[self.word_at] = self.words.hashes
        self.keys = [tokens]
        for _ in range(1, ORDERS):
            longer = tokens.copy()
            longer[1:] = mix(self.keys[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])
            self.keys.append(longer)

    def whole(self, order: int) -> np.ndarray:
        """Which tokens have enough others of their text before them."""
        return self.place >= order - 1


def _distinct(keys: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes (63 bits, ascending) and how often each is to be learnt."""
    marked = np.sort(keys & ~np.uint64(1) | learnt.astype(np.uint64))
    bare = marked >> np.uint64(1)
    starts = np.flatnonzero(np.diff(bare, prepend=~bare[:1]))
    return bare[starts], np.add.reduceat(marked & np.uint64(1), starts) if len(starts) else starts


def _packed(values: np.ndarray) -> bytes:
    """Small numbers, compressed byte by byte of equal rank."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _requests(shard_bits: int):
    """The distinct n-grams of a block and their counts, one row per shard.  The first
    bits of a hash are the shard, and the next 32 tell its n-grams apart; they clash
    less often than the filter errs."""
    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        found = [[] for _ in range(ORDERS)]
        for chunk in text_chunks(block.to_batches()):
            grams = WordGrams(chunk)
            learnt = ~chunk.rows["held_out"].to_numpy(zero_copy_only=False)[grams.rows]
            for order in range(1, ORDERS + 1):
                whole = grams.whole(order)
                found[order - 1].append((grams.keys[order - 1][whole], learnt[whole]))
        rows = []
        for order, parts in enumerate(found):
            keys, counts = _distinct(*map(np.concatenate, zip(*parts)))
            shards = (keys >> np.uint64(63 - shard_bits)).astype(np.int64)
            bounds = np.searchsorted(shards, np.arange((1 << shard_bits) + 1))
            prints = (keys >> np.uint64(31 - shard_bits)).astype(np.uint32)
            rows += [(key[0].as_py(), (order << shard_bits) + k, int(b - a), _packed(np.diff(prints[a:b], prepend=np.uint32(0))), _packed(counts[a:b]))
                     for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
        return pa.table(list(map(pa.array, zip(*rows))), ["block", "shard", "n", "prints", "counts"])
    return run


def _answers(bits_per_entry: int):
    """Builds the filter of one shard and reads the levels that each block asks for.
    Along go the shard's numbers of n-grams seen once and of all their occurrences."""
    def run(shard: pa.Table) -> pa.Table:
        sizes = shard["n"].to_pylist()
        prints = [np.cumsum(_unpacked(p, n), dtype=np.uint32) for p, n in zip(shard["prints"].to_pylist(), sizes)]
        counts = np.concatenate(list(map(_unpacked, shard["counts"].to_pylist(), sizes)))
        keys, at = np.unique(np.concatenate(prints), return_inverse=True)
        totals = np.bincount(at, counts, len(keys)).astype(np.int64)
        learnt = totals > 0
        levels = LogCountFilter.of(keys[learnt], totals[learnt], bits_per_entry=bits_per_entry).levels(keys).astype(np.uint8)[at]
        parts = np.split(levels, np.cumsum(sizes)[:-1])
        return pa.table([shard["block"], shard["shard"], shard["n"], pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts], pa.binary()),
                         pa.array([int((totals == 1).sum())] * len(parts)), pa.array([int(totals.sum())] * len(parts))],
                        ["block", "shard", "n", "levels", "once", "total"])
    return run


class WordModel:
    """log10 P(token | two tokens before) in the texts of one block.

    After a context, n-grams seen once stand for new ones (Good and Turing), and one
    seen c times is trusted by c / (c + 1); the rest goes to the shorter context."""

    def __init__(self, answers: pa.Table, shard_bits: int):
        answers = answers.sort_by("shard")
        sizes, levels, once, total = (answers[name].to_pylist() for name in ("n", "levels", "once", "total"))
        self.levels, self.trust = [], []
        for order in range(ORDERS):
            part = slice(order << shard_bits, (order + 1) << shard_bits)
            self.levels.append(np.frombuffer(b"".join(pa.decompress(p, n, "zstd", asbytes=True) for p, n in zip(levels[part], sizes[part])), np.uint8))
            context = LEVEL_BASE ** (np.arange(256) - 0.5)
            self.trust.append((1 - (sum(once[part]) + 1) / (sum(total[part]) + 2)) * context / (context + 1))

    def read(self, grams: list[WordGrams]) -> list[list[np.ndarray]]:
        """Levels of the n-grams that end at each token of the block's chunks, by order,
        none above those within it."""
        cuts = np.cumsum([len(g.place) for g in grams])[:-1]
        found = []
        for order in range(ORDERS):
            whole = np.concatenate([g.whole(order + 1) for g in grams])
            keys = np.concatenate([g.keys[order] for g in grams])[whole] >> np.uint64(1)
            ranked = np.argsort(keys)
            keys = keys[ranked]
            ranks = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
            asked, levels = np.empty(len(keys), np.uint8), np.zeros(len(whole), np.uint8)
            asked[ranked] = self.levels[order][ranks]
            levels[whole] = asked
            if found:
                levels[1:] = np.minimum(levels[1:], np.minimum(found[-1][:-1], found[-1][1:]))
            found.append(levels)
        return list(zip(*(np.split(levels, cuts) for levels in found)))

    def scores(self, grams: WordGrams, levels: list[np.ndarray], single: np.ndarray) -> np.ndarray:
        """``single`` has each token's log10 probability without a context."""
        score = single.copy()
        for order in range(1, ORDERS):
            context = np.concatenate([[0], levels[order - 1][:-1]])
            at = np.flatnonzero(grams.whole(order + 1) & (context > 0))
            score[at] += np.log10(1 - self.trust[order])[context[at]]
            at = at[levels[order][at] > 0]
            share = np.log10(self.trust[order])[context[at]] + (levels[order][at].astype(int) - context[at]) * math.log10(LEVEL_BASE)
            score[at] = np.logaddexp(score[at] * math.log(10), share * math.log(10)) / math.log(10)
        return score


def _frequent(words: DataFrame) -> DataFrame:
    """The most frequent words: all from the lowest count on with which they are
    HEAD_WORDS at most."""
    short = words.where(F.octet_length("word") <= HEAD_WORD_BYTES)
    level = F.floor(F.log2("n") * 8)
    least, number = math.inf, 0
    for step, n in sorted(short.groupBy(level.alias("level")).count().collect(), reverse=True):  # some hundred rows
        number += n
        if number > HEAD_WORDS:
            break
        least = step
    return short.where(level >= least)


def word_level(n: Column) -> Column:
    """The level that :class:`LogCountFilter` gives to a count."""
    return 1 + F.floor(F.log(n) / math.log(LEVEL_BASE) + 1e-9)


@dataclass
class Corpus:
    """What both models know of the training rows: the filter, the head's words
    with their counts, the numbers of tokens, distinct tokens and texts, how many
    words have each level, and how many were seen once."""
    filter: LogCountFilter
    head: dict[bytes, int]
    tokens: int
    distinct: int
    texts: int
    levels: dict[int, int]
    once: int

    def base(self, count: int) -> float:
        return math.log10((count + 1) / (self.tokens + self.distinct + 1))

    def shares(self) -> tuple[float, float, float]:
        """Probabilities that a token is a known word, is a new one, or ends a text.
        New words are as likely as words seen once are (Good and Turing)."""
        new = self.once / 2 + 1
        known = self.tokens - self.texts - self.once / 2
        total = known + new + self.texts + 1
        return known / total, new / total, (self.texts + 1) / total

    def likelihood(self) -> float:
        """Probability of a known word divided by its quantised count."""
        return self.shares()[0] / max(1.0, sum(n * LEVEL_BASE ** (level - 0.5) for level, n in self.levels.items()))

    @cached_property
    def head_scores(self) -> dict[bytes, float]:
        """Log scores of the head's words under the base model."""
        return {w: self.base(n) for w, n in self.head.items()}

    @cached_property
    def spelling(self) -> ByteModel:
        return ByteModel(self.filter)

    def singles(self, chunk: TextChunk, grams: WordGrams, levels: np.ndarray) -> np.ndarray:
        """log10 P of each token without a context, from the levels of known words."""
        known, new, end = self.shares()
        found, at = np.full(len(levels), math.log10(end)), grams.word_at
        seen = (levels[at] > 0) & (known > 0)
        if seen.any():
            found[at[seen]] = math.log10(self.likelihood()) + (levels[at[seen]] - 0.5) * math.log10(LEVEL_BASE)
        if not seen.all():
            rows, spelling = grams.words.rows(), self.spelling.spelling(chunk)
            # a word is spelled with the blank or end behind it
            letters = spelling[(grams.words.ends + rows + 1)[~seen]] - spelling[(grams.words.starts + rows)[~seen]]
            found[at[~seen]] = letters + math.log10(new)
        return found


def _scores(corpus, shard_bits: int):
    def run(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        known, model = corpus.value.head_scores, WordModel(answers, shard_bits)
        parts, row = [], key[0].as_py() << 32
        chunks = list(text_chunks(block.to_batches()))
        block_grams = list(map(WordGrams, chunks))
        for chunk, grams, levels in zip(chunks, block_grams, model.read(block_grams)):
            sums, tails = [], []
            for words in lower_words(chunk):
                sums.append(sum(map(known.get, words, repeat(0.0))))
                tails.append([w for w in words if w not in known])
            scores = model.scores(grams, levels, corpus.value.singles(chunk, grams, levels[0]))
            parts.append(pa.table(
                [chunk.rows["id"], chunk.rows["held_out"], pa.array(np.arange(row, row + len(chunk))), pa.array(np.diff(grams.words.first) + 1),
                 pa.array(sums, pa.float64()), pa.array(np.add.reduceat(scores, grams.starts)), pa.array(tails, pa.list_(pa.binary()))],
                ["id", "held_out", "row", "n_tokens", "base", "score", "tail"]))
            row += len(chunk)
        return pa.concat_tables(parts)
    return run


def score_documents(docs: DataFrame, held_out: Column, most_filter_bits: int = 1 << 29,
                    id_column: str = "doc_id", text_column: str = "text", bits_per_entry: int = BITS_PER_ENTRY) -> DataFrame:
    """One row per row of ``docs``: (id, held_out, n_tokens, n_known,
    train_tokens, base_score, score).

    Both models learn from the rows for which ``held_out`` isn't true.
    ``base_score`` is the sum over all tokens, words and one end of text, of
    log10((c + 1) / (N + V + 1)) with the token's count, all tokens and distinct
    tokens of the training rows; ``n_known`` counts tokens with c > 0.
    ``score`` is the log10 probability of the text's tokens under the main
    model, whose filters of word n-grams have ``bits_per_entry``; those of byte
    n-grams have ``most_filter_bits`` in all.  Null texts count as empty, repeated rows and null ids are kept, and
    without training rows every token is unknown.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counts = written(source.where("not held_out").select("text").mapInArrow(_counts, "word binary, code int, n long")
                     .groupBy("word", "code").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("word is not null").select("word", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    texts = sum(n for n, in counts.where("word is null and code is null").select("n").collect())
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    triples = counts.where("code is not null").select("code", "n").toArrow()  # 2^24 rows at most
    head = {bytes(w): n for w, n in _frequent(words).collect()}
    levels = {level: (n, once) for level, n, once in words.groupBy(word_level(F.col("n")).alias("level")).agg(
        F.count("n"), F.count(F.when(F.col("n") == 1, 1))).collect()}  # some dozen rows
    filter_ = _filter_of(triples["code"].to_numpy(), triples["n"].to_numpy(), most_filter_bits)
    corpus = Corpus(filter_, head, tokens, distinct, texts, {level: n for level, (n, _) in levels.items()}, sum(once for _, once in levels.values()))

    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count(F.lit(1))).first()[0]
    blocks, shard_bits = 1 + size // BLOCK_BYTES, (size // SHARD_BYTES).bit_length()
    dealt = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    dealt = spread(dealt, blocks // BLOCKS_PER_TASK, "block")
    requests = spread(dealt.groupBy("block").applyInArrow(_requests(shard_bits), "block long, shard long, n long, prints binary, counts binary"),
                      ORDERS << shard_bits, "shard")
    answers = requests.groupBy("shard").applyInArrow(_answers(bits_per_entry), "block long, shard long, n long, levels binary, once long, total long")
    scored = written(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(spark.sparkContext.broadcast(corpus), shard_bits),
        f"id {kind}, held_out boolean, row long, n_tokens long, base double, score double, tail array<binary>"), "scores")
    base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(tokens + distinct + 1)))
    tails = (scored.select("row", F.explode("tail").alias("word")).join(words, "word", "left")
             .groupBy("row").agg(F.sum(base).alias("tail_base"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    return scored.drop("tail").join(tails, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - int(texts == 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("tail_base", F.lit(0.0)) + corpus.base(texts)).alias("base_score"),
        "score")
