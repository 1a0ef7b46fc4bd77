"""Near-duplicate documents: Jaccard join on word n-grams with Bayesian pruning.

Two documents are linked when the sets of their n-word shingles have a Jaccard
similarity of at least the threshold.  Steps:

1. Documents with the same words in the same order form one class; only one of
   them goes on.
2. Each class gets MinHash values, kept as bands of four.  Classes that share a
   band are candidates.  With 20 bands, a pair right at a similarity of 0.8
   shares none with a probability below 0.00003.
3. Candidates of a bucket are compared value by value.  A pair is dropped as
   soon as the posterior probability that it reaches the threshold falls below
   the tolerance; a pair is looked at only in the first band that it shares.
4. The rest is verified on the exact shingle sets.

Large buckets are cut into blocks, and each pair of blocks is a task's group of
bounded size.  Groups return counts and a spanning forest of their links, never
all pairs, so the output stays in proportion to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.components import connected_components
from thermocline.llm.tables import whole_groups, written
from thermocline.llm.textscan import TextChunk, Words, mix, scan_words, text_chunks

BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
BLOCK = 1024
PAIRS_AT_ONCE = 1 << 18


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the first shingle of each row.  A
    text of fewer words has one shingle of all its words; one without words has none."""
    count = len(words.hashes)
    row_end = np.repeat(words.first[1:], np.diff(words.first))
    at = np.arange(count)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += np.where(at + k < row_end, padded[k:k + count], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % (1 << 64))
    is_first = np.zeros(count + 1, bool)
    is_first[words.first[:-1]] = True
    kept = (at + n <= row_end) | is_first[:count]
    return mix(total[kept]), np.concatenate([[0], np.cumsum(kept)])[words.first]


@lru_cache
def _factors() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 32, (2, VALUES), np.uint32) | np.uint32(1)


def minhash_bands(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BANDS integers, each of four 16-bit MinHash values, per
    non-empty row."""
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(filled), VALUES), np.uint16)
    if len(filled):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(_factors().T):
            least = np.minimum.reduceat(low * a + b, first[filled])
            out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out.view(np.int64)


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = scan_words(chunk)
            hashes, first = shingles(words, n)
            filled = np.flatnonzero(np.diff(first))
            bands = minhash_bands(hashes, first)
            # the order of words, not only the set of shingles, names a class
            order = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
            marks = mix(words.hashes + order.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
            keys = [np.add.reduceat(m, words.first[filled]) if len(filled) else m[:0]
                    for m in (marks, mix(marks + np.uint64(1)))]
            ids = chunk.rows.column(0).take(pa.array(filled))
            yield pa.RecordBatch.from_arrays([
                ids, *[pa.array(k.view(np.int64)) for k in keys],
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
            ], ["id", "key1", "key2", "bands"])
    return run


@lru_cache
def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For 0, STEP, 2 STEP ... compared values, the fewest matches with which a
    pair still reaches the threshold with a probability of at least
    ``tolerance``, given a flat prior."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = [0]
    for n in range(STEP, VALUES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        chance = weight[:, grid >= threshold].sum(axis=1) / weight.sum(axis=1)
        needed.append(int(np.argmax(chance >= tolerance)))
    return np.array(needed)


def surviving_pairs(bands: np.ndarray, band: np.ndarray, group_end: np.ndarray, block: np.ndarray,
                    crossing: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group that share ``band`` first and outlast
    the comparison.  In ``crossing`` groups only rows of different blocks meet."""
    values = bands.view(np.uint16)
    partners = group_end - np.arange(len(bands)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(bands):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(at, stop), partners[at:stop])
        j = i + 1 + np.arange(len(i)) - (total[i] - total[at])
        keep = ~crossing[i] | (block[i] != block[j])
        i, j = i[keep], j[keep]
        same = bands[i] == bands[j]
        keep = same.argmax(axis=1) == band[i]
        i, j = i[keep], j[keep]
        matches = np.zeros(len(i), np.int64)
        for step, least in enumerate(needed[1:]):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[i, part] == values[j, part]).sum(axis=1)
            keep = matches >= least
            i, j, matches = i[keep], j[keep], matches[keep]
        yield i, j
        at = stop


def _candidates(needed: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group, ids, band, block, crossing = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
            bands = batch.column(5).flatten().to_numpy().reshape(-1, BANDS)
            group_end = np.searchsorted(group, group, "right")
            found = [np.concatenate(x) for x in zip(*surviving_pairs(bands, band, group_end, block, crossing, needed))]
            if not found or not len(found[0]):
                continue
            i, j = found
            rows = np.unique(np.concatenate([i, j]))
            order = np.argsort(i, kind="stable")
            cuts = np.searchsorted(i[order], np.append(rows, len(group)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[rows]), pa.array(ids[rows]), pa.ListArray.from_arrays(cuts.astype(np.int32), ids[j[order]])],
                ["group", "id", "partners"])
    return run


def _verified(n: int, threshold: float):
    def links(group: int, rows: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        sets: dict[int, np.ndarray] = {}
        for chunk in text_chunks(iter([rows])):
            hashes, first = shingles(scan_words(chunk), n)
            for k, key in enumerate(chunk.rows.column(1).to_pylist()):
                sets[key] = np.unique(hashes[first[k]:first[k + 1]])
        root = {key: key for key in sets}
        count = dict.fromkeys(sets, 0)

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for a, partners in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
            for b in partners:
                x, y = sets[a], sets[b]
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    continue
                both = len(x) + len(y) - len(np.union1d(x, y))
                if both >= threshold * (len(x) + len(y) - both):
                    count[a] += 1
                    count[b] += 1
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
        return ((key, find(key), c) for key, c in count.items() if c)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
            found = [x for a, b in zip(cuts[:-1], cuts[1:]) for x in links(int(group[a]), batch.slice(a, b - a))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["id", "root", "links"])
    return run


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5,
                           tolerance: float = 0.001, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, class_id, n_links, copy_of).

    ``class_id`` is the smallest id reachable over links and copies, ``copy_of``
    the smallest id with the same words in the same order, and ``n_links`` the
    number of different texts (copies count once) linked to this one.  Words are
    runs of letters, digits and non-ASCII characters, A-Z folded.  Null and
    empty texts and texts without a word have no links: such a row is a class of
    its own.  A null id gives null classes.  Rows repeated under one id count as
    one document.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(source.where("id is not null").mapInArrow(
        _signatures(words), "id long, key1 long, key2 long, bands array<long>"), "signatures")
    copies = written(signed.groupBy("key1", "key2").agg(F.min("id").alias("copy_of")), "copies")
    single = signed.join(copies.withColumnRenamed("copy_of", "id"), ["key1", "key2", "id"], "left_semi").select("id", "bands")

    keys = single.select("id", F.posexplode("bands").alias("band", "value"))
    shared = keys.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = (keys.join(shared, ["band", "value"])
              .withColumn("n", F.ceil(F.col("n") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int")))
    grouped = (blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
               .select(F.xxhash64("band", "value", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                       "id", "band", "block", (F.col("block") != F.col("other")).alias("crossing")))
    # a block meets itself in the group (block, block), other blocks in crossing groups
    with_bands = grouped.join(single, "id").select("group", "id", "band", "block", "crossing", "bands")
    pairs = (with_bands.repartition("group").sortWithinPartitions("group")
             .mapInArrow(_candidates(least_matches(threshold, tolerance)), "group long, id long, partners array<long>"))
    # texts meet their candidates in the same kind of join at every size
    verified = written(written(pairs, "candidates").hint("merge").join(source, "id").select("group", "id", "partners", "text")
                       .repartition("group").sortWithinPartitions("group")
                       .mapInArrow(_verified(words, threshold), "id long, root long, links long"), "verified")
    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("n_links"))
    named = (copies.join(links.withColumnRenamed("id", "copy_of"), "copy_of", "left")
             .join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left")
             .select("key1", "key2", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    by_id = signed.select("id", "key1", "key2").join(named, ["key1", "key2"]).drop("key1", "key2")
    wordless = docs.select(F.col(id_column).cast("long").alias("id")).join(signed, "id", "left_anti").select(
        "id", F.col("id").alias("copy_of"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return by_id.unionByName(wordless).select(F.col("id").alias(id_column), "class_id", "n_links", "copy_of")
