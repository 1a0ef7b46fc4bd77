"""The trie of all conversations: every opening that some of them share.

Conversations are sorted by their turns, so that those with a common opening are
neighbours.  How many turns each shares with the next one is an edge between the
two.  Joining neighbours by their edges, the deepest first, builds the trie from
below: each union makes a node where conversations part, and the turns between two
such nodes are nodes with one child.

Every task does this for its stretch of the order.  Nodes of its first and of its
last conversation may go on in the neighbouring stretches, so the stretch is
contracted to these two, each with what hangs on its nodes, and the contracted
stretches are joined in the same way until one is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.tables import written

#: Characters of paths that one task joins at a time; a turn takes ``TURN`` of them.
STRETCH_CHARS, TURN = 32 << 20, 32
FEWEST = 8
NOTHING = hashlib.sha256().hexdigest()

HANGING = "array<struct<depth:int,convs:long,least:long,children:long,leaves:long,saved:long,ends:string>>"
CONTRACTED = f"struct<path:string,sizes:array<long>,hanging:{HANGING}>"
NODE = ("struct<key:string,parent_key:string,conv_id:long,depth:long,parent_conv_id:long,n_convs:long,n_children:long,"
        "n_leaves:long,saved_tokens:long,ends_sha256:string>")


@dataclass(slots=True)
class Known:
    """What is known of a node: conversations below it, the smallest of them, and of
    its finished children the number, leaves and savings; ``ends`` is the digest of
    the conversations that end with it."""
    convs: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, other: Known) -> None:
        self.convs += other.convs
        self.least = other.least if self.least is None else self.least if other.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


@dataclass(slots=True)
class Opening:
    """A conversation's path (a code of each turn), the size of each turn, and what
    is known of the nodes along it, by depth."""
    path: str
    sizes: list[int]
    hanging: dict[int, Known]

    def keys(self) -> list[str]:
        """A name for each of its nodes."""
        digest, names = hashlib.md5(), []
        for at in range(0, len(self.path) + 1, TURN):
            names.append(digest.hexdigest())
            digest.update(self.path[at:at + TURN].encode())
        return names


@dataclass(slots=True)
class Branch:
    """A part of the forest: neighbours that share their first ``depth`` turns.
    ``finished``: rows of the children of its top node; ``edge``: which end of the
    stretch it reaches, whose nodes must stay open."""
    opening: Opening
    depth: int
    hanging: dict[int, Known]
    edge: Opening | None
    finished: list[dict] = field(default_factory=list)
    names: list[str] | None = None

    def name(self) -> str:
        if self.names is None:
            self.names = self.opening.keys()
        return self.names[self.depth]


def shared_turns(a: str, b: str) -> int:
    at, stop = 0, min(len(a), len(b))
    while at < stop and a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def join_stretch(openings: list[Opening], whole: bool, named: bool) -> tuple[list[dict], list[Opening]]:
    """Finished nodes of a sorted stretch and what it is contracted to, which is
    nothing if it is the ``whole`` order.  ``named`` nodes can be found by others
    that were finished earlier."""
    nodes: list[dict] = []
    ends = [] if whole else [Opening(o.path, o.sizes, {}) for o in (openings[0], openings[-1])[:len(openings)]]
    branches = [Branch(o, len(o.sizes), o.hanging, None) for o in openings]
    if ends:
        branches[0].edge, branches[-1].edge = ends[0], ends[-1]
    union = list(range(len(branches)))

    def find(k: int) -> int:
        while union[k] != k:
            union[k] = k = union[union[k]]
        return k

    def climb(branch: Branch, depth: int) -> None:
        while branch.depth > depth:
            known = branch.hanging.pop(branch.depth, None) or Known()
            if branch.edge:
                branch.edge.hanging[branch.depth] = known
                for child in branch.finished:
                    child["parent_key"] = branch.name()
                branch.finished = []
            else:
                size = branch.opening.sizes[branch.depth - 1] if branch.depth else 0
                saved, leaves = known.saved + (known.convs - 1) * size, known.leaves or 1
                node = {"key": branch.name() if named else None, "parent_key": None, "conv_id": known.least, "depth": branch.depth,
                        "parent_conv_id": None, "n_convs": known.convs, "n_children": known.children, "n_leaves": leaves,
                        "saved_tokens": saved, "ends_sha256": known.ends or NOTHING}
                for child in branch.finished:
                    child["parent_conv_id"] = known.least
                nodes.append(node)
                branch.finished = [node]
                branch.hanging.setdefault(branch.depth - 1, Known()).add(Known(known.convs, known.least, 1, leaves, saved))
            branch.depth -= 1

    edges = [shared_turns(a.path, b.path) for a, b in zip(openings, openings[1:])]
    for k in sorted(range(len(edges)), key=lambda k: -edges[k]):
        left, right = find(k), find(k + 1)
        a, b = branches[left], branches[right]
        climb(a, edges[k])
        climb(b, edges[k])
        if len(a.hanging) + len(a.finished) < len(b.hanging) + len(b.finished):
            left, right, a, b = right, left, b, a
        for depth, known in b.hanging.items():
            a.hanging.setdefault(depth, Known()).add(known)
        a.finished += b.finished
        # a branch that reaches both ends goes on in the first
        a.edge = next((e for e in ends if e is a.edge or e is b.edge), None)
        union[right], branches[right] = left, None
    climb(branches[find(0)], -1)
    return nodes, ends


def _rows(nodes: list[dict], contracted: list[Opening]) -> Iterator[pa.RecordBatch]:
    def parts(opening: Opening) -> dict:
        return {"path": opening.path, "sizes": opening.sizes, "hanging": [
            {"depth": d, "convs": k.convs, "least": k.least, "children": k.children, "leaves": k.leaves, "saved": k.saved, "ends": k.ends}
            for d, k in opening.hanging.items() if k != Known()]}

    for at in range(0, len(nodes), 10_000):
        some = nodes[at:at + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(some, NODE_TYPE), pa.nulls(len(some), CONTRACTED_TYPE)], ["node", "rest"])
    if contracted:
        yield pa.RecordBatch.from_arrays([pa.nulls(len(contracted), NODE_TYPE), pa.array(map(parts, contracted), CONTRACTED_TYPE)], ["node", "rest"])


def _struct(names: str, **types: pa.DataType) -> pa.DataType:
    return pa.struct([(name, types.get(name, pa.int64())) for name in names.split()])


NODE_TYPE = _struct("key parent_key conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256",
                    key=pa.string(), parent_key=pa.string(), ends_sha256=pa.string())
CONTRACTED_TYPE = _struct("path sizes hanging", path=pa.string(), sizes=pa.list_(pa.int64()), hanging=pa.list_(
    _struct("depth convs least children leaves saved ends", depth=pa.int32(), ends=pa.string())))


def _stretches(openings: Iterable[Opening], chars: int) -> Iterator[list[Opening]]:
    some, size = [], 0
    for opening in openings:
        if size > chars and len(some) >= FEWEST:
            yield some
            some, size = [], 0
        some.append(opening)
        size += len(opening.path) + TURN
    if some:
        yield some


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for neighbours with the same path in a batch, with all their ids."""
    types = {"path": pa.string(), "sizes": pa.list_(pa.int64()), "least": pa.int64(), "convs": pa.int64(), "ids": pa.string()}
    for batch in batches:
        rows = []
        for path, same in groupby(zip(*(batch[c].to_pylist() for c in ("path", "sizes", "conv_id"))), key=lambda row: row[0]):
            _, sizes, ids = zip(*same)
            rows.append((path, sizes[0], ids[0], len(ids), ",".join(map(str, ids))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[Opening]:
    """Each path once, with the number and the digest of its conversations."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for path, copies in groupby(rows, key=lambda row: row[0]):
        digest, convs, least, sizes = hashlib.sha256(), 0, None, []
        for _, sizes, first, number, ids in copies:
            digest.update(("," * (convs > 0) + ids).encode())
            least, convs = first if least is None else least, convs + number
        yield Opening(path, sizes, {len(sizes): Known(convs, least, ends=digest.hexdigest())})


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[Opening]:
    for batch in batches:
        for row in batch["rest"].to_pylist():
            yield Opening(row["path"], row["sizes"], {
                h["depth"]: Known(h["convs"], h["least"], h["children"], h["leaves"], h["saved"], h["ends"]) for h in row["hanging"]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None,
                stretch_chars: int = STRETCH_CHARS) -> DataFrame:
    """One row per node, a distinct sequence of first turns, from the root of depth
    0: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256).

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns go by their
    number, missing ones first, and equal numbers by their content; null roles and
    texts count as empty, and repeated rows are turns of their own.  Rows without
    conv_id belong to no conversation.  ``conversations`` (conv_id) may name
    conversations without turns, which end at the root.  ``size`` is what a turn
    costs to process, by default the bytes of its text.

    A node is named by its smallest conversation.  ``n_leaves`` and
    ``saved_tokens`` cover its whole subtree: nodes without children, and the cost
    of turns that are stored once instead of once per conversation.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, in ascending order, of
    the conversations that end there.  Without conversations there are no nodes.

    The codes of one conversation's turns, 50 bytes each, must fit into a row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    cost = F.octet_length(text) if size is None else size
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("code"), cost.cast("long").alias("size")).alias("turn"))
    sequences = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        sequences = sequences.join(named, "conv_id", "full")
    listed = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    paths = written(sequences.select("conv_id", F.array_join(F.transform(listed, lambda t: t.code), "").alias("path"),
                                     F.transform(listed, lambda t: t.size).alias("sizes")), "paths")
    # copies are drawn together where they lie before those of one path meet
    copies = written(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _copies, "path string, sizes array<long>, least long, convs long, ids string"), "copies")

    def level(read, whole: bool, named: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for stretch in [list(read(batches))] if whole else _stretches(read(batches), stretch_chars):
                if stretch:
                    yield from _rows(*join_stretch(stretch, whole, named))
        return run

    schema = f"node {NODE}, rest {CONTRACTED}"
    done = written(copies.repartitionByRange("path").sortWithinPartitions("path", "least").mapInArrow(level(_distinct, False, False), schema), "trie")
    finished = [done]
    while True:
        rest = done.where("rest is not null").select("rest")
        number, chars = rest.agg(F.count(F.lit(1)), F.sum(F.length("rest.path") + TURN)).first()
        if not number:
            break
        parts = min(math.ceil(chars / stretch_chars), number // FEWEST)
        ordered = rest.repartitionByRange(max(1, parts), "rest.path").sortWithinPartitions("rest.path")
        done = written(ordered.mapInArrow(level(_contracted, parts <= 1, True), schema), "trie")
        finished.append(done)

    nodes = [t.where("node is not null").select("node.*") for t in finished]
    result = nodes[0]
    for more in nodes[1:]:
        result = result.union(more)
    parents = result.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return result.where("parent_key is null").select(columns).union(
        result.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent")).select(columns))
