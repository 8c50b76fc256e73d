"""The prefix tree of conversations: which beginnings they share, and how many tokens a shared cache of them saves.

Conversations are sorted by the digests of their turns, so that the tree can be read off from neighbours. A shard is a
batch of sorted conversations. Its tree is a sequence of balanced parentheses, one pair for each node; the depth at each
parenthesis is kept with the minima of blocks of it, which find where a node closes. A subtree is then a range, and sums
over it are differences of running totals.

Only nodes on the first and the last conversation of a shard can go on in other shards. Such a spine is handed on with
what hangs from it, and the spines of all shards are merged in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import cut_lineage, prepare_workers

#: Bytes of a turn's digest.
TURN = 16
#: Spines that one task merges; more of them are merged in several rounds.
SPINES = 10_000

_SUMS = ("convs", "leaves", "saved", "children")
_EMPTY = hashlib.sha256(b"").hexdigest()
_MOST = np.iinfo(np.int64).max
_ARROW = {"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}
#: A shard's rows are of three kinds: finished nodes, spines with what hangs from each node, and conversations that end
#: on a spine. Columns of the other kinds are null.
_NODE = {
    "id": "binary", "parent_id": "binary", "conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint",
    "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "saved_tokens": "bigint", "ends_sha256": "string",
}
_SPINE = {"path": "binary"} | dict.fromkeys(("words", "least", *_SUMS), "array<bigint>")
_ENDED = {"ended_id": "binary", "first_conv": "bigint", "ended": "string"}
_SHARD = _NODE | _SPINE | _ENDED


class Excess:
    """Depths along balanced parentheses, with the minima of blocks of two, four, eight and more of them."""

    def __init__(self, depths: np.ndarray):
        self.size = 1 << max(0, len(depths) - 1).bit_length()
        self.least = np.full(2 * self.size, -1, np.int64)
        self.least[self.size : self.size + len(depths)] = depths
        at = self.size
        while at > 1:
            self.least[at // 2 : at] = self.least[at : 2 * at].reshape(-1, 2).min(axis=1)
            at //= 2

    def first_at_most(self, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each start the first place from there on whose depth is ``most`` or less."""
        block = start + self.size
        block //= block & -block
        while (higher := np.flatnonzero(self.least[block] > most)).size:
            following = block[higher] + 1
            block[higher] = following // (following & -following)
        while (wide := np.flatnonzero(block < self.size)).size:
            left = 2 * block[wide]
            block[wide] = left + (self.least[left] > most[wide])
        return block - self.size


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Tree:
    """The prefix tree of sorted paths. Nodes are numbered in the order in which their parentheses open."""

    def __init__(self, paths: Sequence[bytes]):
        lengths = np.array([len(p) // TURN for p in paths])
        shared = np.array([-1, *map(shared_turns, paths, paths[1:])])
        opened = lengths - shared
        runs = np.column_stack([np.append(0, lengths[:-1] - shared[1:]), opened]).ravel()
        parens = np.repeat(np.append(np.tile([-1, 1], len(paths)), -1), np.append(runs, lengths[-1] + 1))
        depths = np.cumsum(parens)
        opens = np.flatnonzero(parens == 1)
        closes = Excess(depths).first_at_most(opens, depths[opens] - 1)
        self.depth = depths[opens] - 1
        self.end = np.arange(len(opens)) + (closes - opens + 1) // 2
        self.childless = parens[opens + 1] == -1
        self.shared, self.parent = shared, np.arange(-1, len(opens) - 1)
        #: The node on which each path ends.
        self.on: list[int] = []
        stack: list[int] = []
        for first, new, common in zip((np.cumsum(opened) - opened).tolist(), opened.tolist(), shared.tolist()):
            del stack[common + 1 :]
            if new and stack:
                self.parent[first] = stack[-1]
            stack.extend(range(first, first + new))
            self.on.append(stack[-1])

    def nodes_on(self, i: int) -> np.ndarray:
        """All nodes on path ``i``, from the root."""
        nodes, node = [], self.on[i]
        while node >= 0:
            nodes.append(node)
            node = self.parent[node]
        return np.array(nodes[::-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values in each node's subtree."""
        total = np.append(0, np.cumsum(values))
        return total[self.end] - total[:-1]

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Least value in each node's subtree."""
        out, by_depth = values.copy(), np.argsort(self.depth, kind="stable")
        for nodes in reversed(np.split(by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1)[1:]):
            np.minimum.at(out, self.parent[nodes], out[nodes])
        return out


def _ids(path: bytes) -> list[bytes]:
    """A digest for every node on a path, from the root."""
    digest, ids = hashlib.sha256(), []
    for i in range(0, len(path) + 1, TURN):
        ids.append(digest.digest()[:TURN])
        digest.update(path[i : i + TURN])
    return ids


def _rows(columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], _ARROW[kind]) if c in columns else pa.nulls(n, _ARROW[kind]) for c, kind in _SHARD.items()], list(_SHARD)
    )


def _merged(shard: pa.Table | pa.RecordBatch, whole: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of sorted conversations or spines, and the spines that other shards may share.

    Conversations have a ``conv_id``; spines have what hangs from their nodes. If the shard is the ``whole`` tree, all
    nodes are finished.
    """
    paths, words = shard["path"].to_pylist(), shard["words"].to_pylist()
    tree = Tree(paths)
    n, spines = len(tree.depth), "least" in shard.schema.names
    own_words = np.array([w for i, c in enumerate(tree.shared.tolist()) for w in words[i][c + 1 :]], np.int64)
    hung, least = {c: np.zeros(n, np.int64) for c in _SUMS}, np.full(n, _MOST)
    if spines:
        at = np.concatenate([tree.nodes_on(i) for i in range(len(paths))])
        for c in _SUMS:
            np.add.at(hung[c], at, np.concatenate(shard[c].to_pylist()).astype(np.int64))
        np.minimum.at(least, at, np.concatenate(shard["least"].to_pylist()).astype(np.int64))
    else:
        convs = np.array(shard["conv_id"].to_pylist(), np.int64)
        np.add.at(hung["convs"], tree.on, 1)
        np.minimum.at(least, tree.on, convs)

    first_path, last_path = tree.nodes_on(0), tree.nodes_on(len(paths) - 1)
    spine = np.zeros(n, bool)
    if not whole:
        spine[first_path] = spine[last_path] = True
    least = tree.minima(least)
    totals = {"convs": tree.sums(hung["convs"])}
    totals["leaves"] = tree.sums(hung["leaves"] + (tree.childless & (hung["children"] == 0)))
    totals["saved"] = tree.sums(hung["saved"] + (totals["convs"] - 1) * own_words)
    totals["children"] = np.ones(n, np.int64)
    children = hung["children"] + np.bincount(tree.parent[1:], minlength=n)

    ids: dict[int, bytes] = {}
    for i in range(len(paths)) if spines else {0, len(paths) - 1}:
        ids |= zip(tree.nodes_on(i).tolist(), _ids(paths[i]))
    ends = [_EMPTY] * n
    if not spines:
        first_of = np.flatnonzero(np.append(True, np.diff(tree.on) != 0)).tolist()
        went_on = []
        for a, b in zip(first_of, [*first_of[1:], len(paths)]):
            text, node = ",".join(map(str, convs[a:b].tolist())), tree.on[a]
            if spine[node]:
                went_on.append((ids[node], convs[a], text))
            else:
                ends[node] = hashlib.sha256(text.encode()).hexdigest()
        if went_on:
            yield _rows(dict(zip(_ENDED, map(list, zip(*went_on)))))

    done = np.flatnonzero(~spine)
    above = tree.parent[done]
    open_above = (above >= 0) & spine[above]
    if len(done):
        yield _rows({
            "id": [ids.get(v) for v in done.tolist()] if spines else [None] * len(done),
            "parent_id": [ids[p] if o else None for p, o in zip(above.tolist(), open_above.tolist())],
            "conv_id": least[done], "depth": tree.depth[done],
            "parent_conv_id": pa.array(least[above], mask=open_above | (above < 0)),
            "n_convs": totals["convs"][done], "n_children": children[done], "n_leaves": totals["leaves"][done],
            "saved_tokens": totals["saved"][done], "ends_sha256": [None if spines else ends[v] for v in done.tolist()],
        })
    if not whole:
        hanging = done[open_above]
        for c in _SUMS:
            np.add.at(hung[c], tree.parent[hanging], totals[c][hanging])
        out, both = [(len(paths) - 1, last_path, 0)], shared_turns(paths[0], paths[-1]) + 1
        if both < len(first_path):
            out.append((0, first_path, both))
        yield _rows({"path": [paths[i] for i, _, _ in out], "words": [words[i] for i, _, _ in out]} | {
            c: [np.where(np.arange(len(nodes)) < skip, blank, values[nodes]) for _, nodes, skip in out]
            for c, values, blank in [("least", least, _MOST), *[(c, hung[c], 0) for c in _SUMS]]
        })


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield from _merged(batch, whole=False)


def _whole_tree(spines: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_merged(spines.sort_by("path").combine_chunks(), whole=True))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conversations that end on each node. Rows come in order, so only one digest is open at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for new, text in zip(batch["ended_id"].to_pylist(), batch["ended"].to_pylist()):
            if new != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = new, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"id": pa.array([d[0] for d in done], pa.binary()), "ends": pa.array([d[1] for d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"id": pa.array([node], pa.binary()), "ends": pa.array([digest.hexdigest()])})


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, which has the digest and the number of words of every turn in order.

    Turns are ordered by number, null first, and equal numbers by their digests. Null roles and texts are empty. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * TURN)
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    grouped = conversations.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id")
    return grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations that :func:`turn_sequences` gives.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns; ``parent_conv_id`` belongs
    to the beginning one turn shorter. ``n_convs`` counts the conversations, ``n_children`` the next turns and ``n_leaves``
    the longest beginnings in the subtree. ``saved_tokens`` are the words that need not be read again if each beginning
    is read once. ``ends_sha256`` is the digest of the conversations that end here.

    The root has no turns; conversations without turns end there. An empty table has no nodes, not even a root. Repeated
    conversations count each time.
    """
    prepare_workers(sequences)
    schema = ", ".join(f"{c} {kind}" for c, kind in _SHARD.items())
    items = sequences.select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
        F.concat(F.array(F.lit(0).cast("bigint")), "turns.words").alias("words"),
    )
    items = items.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rounds = [cut_lineage(items.mapInArrow(_shards, schema))]
    while True:
        spines = rounds[-1].where("path is not null").select(*_SPINE)
        count = spines.count()
        if count <= SPINES:
            rounds.append(cut_lineage(spines.groupBy().applyInArrow(_whole_tree, schema)))
            break
        ranges = spines.repartitionByRange(math.ceil(count / SPINES), "path").sortWithinPartitions("path")
        rounds.append(cut_lineage(ranges.mapInArrow(_shards, schema)))

    finished = [r.where("depth is not null").select(*_NODE) for r in rounds]
    ended = rounds[0].where("ended_id is not null").select(*_ENDED)
    ended = ended.repartition("ended_id").sortWithinPartitions("ended_id", "first_conv").mapInArrow(_end_digests, "id binary, ends string")
    spine = finished[1]
    for more in finished[2:]:
        spine = spine.unionByName(more)
    spine = cut_lineage(spine.join(ended, "id", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(_EMPTY))).select(*_NODE))

    nodes = finished[0].unionByName(spine)
    above = spine.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("_above"))
    hanging = nodes.where("parent_id is not null").join(above, "parent_id", "left").withColumn("parent_conv_id", F.col("_above"))
    columns = [c for c in _NODE if c not in ("id", "parent_id")]
    return nodes.where("parent_id is null").select(*columns).unionByName(hanging.select(*columns))
