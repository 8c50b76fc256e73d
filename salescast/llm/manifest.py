"""Merkle manifest of a dataset: one digest for all rows, and for each row the witness that ties it to that digest.

Rows are leaves, in the order of their key, of one tree for each group (a language, for example); the roots of the groups
are the leaves of a last tree. A node is the SHA-256 of up to eight nodes below it, written as hexadecimal text.

A tree grows by appending: open subtrees hold the witnesses of their leaves as far as they are known, and every run of
siblings that completes extends them. Tasks do this for aligned blocks of 4,096 nodes; the roots of the blocks are
appended to the next tree in the same way, until one node is left. Nothing larger than a block is ever in one place.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.llm.common import cut_lineage, prepare_workers

#: Nodes that one parent joins.
ARITY = 8
#: Levels of a block. A task sees ARITY ** BLOCK_LEVELS nodes at most.
BLOCK_LEVELS = 4

_HEX = 64
WITNESS = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: every value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that follows from a leaf and its witness; it equals the manifest's root if the row is unchanged."""
    leaf, witness = (F.col(c) if isinstance(c, str) else c for c in (leaf, witness))
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column | str = "witness") -> Column:
    """The digests that a witness holds as one text, from the leaf's level upwards and from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class GrowingTree:
    """An append-only tree. ``runs`` holds, by level, the siblings that wait for others, with the witnesses below them."""

    def __init__(self) -> None:
        self.runs: list[list[tuple[str, list[list[dict]]]]] = [[]]

    def append(self, digest: str, witnesses: list[list[dict]], level: int = 0) -> None:
        """Add a node; ``witnesses`` are those of its leaves, which grow until the tree is closed."""
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        text = "".join(digest for digest, _ in run)
        for i, (_, witnesses) in enumerate(run):
            step = {"before": text[: i * _HEX], "after": text[(i + 1) * _HEX :]}
            for w in witnesses:
                w.append(step)
        self.append(hashlib.sha256(text.encode()).hexdigest(), [w for _, below in run for w in below], level + 1)

    def close(self, levels: int) -> str:
        """Complete the open runs of the first ``levels`` levels and return the node above them."""
        for level in range(levels):
            if self.runs[level]:
                self._complete(level)
        return self.runs[levels][0][0]


def _levels(nodes: int, most: int) -> int:
    """Levels that a block of a tree of so many nodes has: no more than it takes to be left with one node."""
    return next((k for k in range(most) if ARITY**k >= nodes), most)


def _numbered(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Add ``position``, from 0 within each tree, and ``nodes``, the number of its nodes.

    Rows are sorted into ranges that split large trees too; only the counts of each range meet across ranges.
    """
    by = [F.col(c).asc_nulls_first() for c in [*tree, *order]]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    ranged = cut_lineage(ranged).withColumn("_part", F.shiftright("_row", 33))
    counts = ranged.groupBy(*tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*tree)
    counts = counts.select(
        *[F.col(c).alias(f"_{c}") for c in tree], F.col("_part").alias("_of"),
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("nodes"),
    )
    same = F.col("_part") == F.col("_of")
    for c in tree:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranged.join(counts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "nodes")


def _roots(nodes: DataFrame, tree: list[str], levels: int) -> DataFrame:
    """The root of every block, as a node of the next tree."""
    own = nodes.select(*tree, "position", "nodes", "digest", F.expr(f"position div {ARITY**levels}").alias("block"))
    schema = own.select(*tree, "position", "nodes", "digest").schema

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        growing, count = GrowingTree(), block["nodes"][0].as_py()
        for digest in block["digest"].to_pylist():
            growing.append(digest, [])
        row = {c: [block[c][0].as_py()] for c in tree}
        row |= {"position": [block["block"][0].as_py()], "nodes": [-(-count // ARITY**levels)], "digest": [growing.close(_levels(count, levels))]}
        return pa.table(row, schema=pa.schema([block.schema.field(c) for c in [*tree, "position", "nodes", "digest"]]))

    return own.groupBy(*tree, "block").applyInArrow(root, schema)


def _witnessed(nodes: DataFrame, above: DataFrame, tree: list[str], carried: list[str], levels: int) -> DataFrame:
    """Add each node's witness, that within its block followed by that of the block's root, and the root's ``carried``."""
    schema = T.StructType(nodes.schema.fields + [above.schema[c] for c in ["witness", *carried]])
    names = nodes.columns
    own = nodes.withColumn("_block", F.expr(f"position div {ARITY**levels}"))
    above = above.select(*tree, F.col("position").alias("_block"), "witness", *carried)
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def witnesses(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        growing, found = GrowingTree(), [[] for _ in range(block.num_rows)]
        for digest, witness in zip(block["digest"].to_pylist(), found):
            growing.append(digest, [witness])
        growing.close(_levels(block["nodes"][0].as_py(), levels))
        rest = root["witness"][0].as_py()
        out = {c: block[c] for c in names} | {"witness": pa.array([w + rest for w in found], steps)}
        return pa.table(out | {c: pa.repeat(root[c][0], block.num_rows) for c in carried})

    return own.groupBy(*tree, "_block").cogroup(above.groupBy(*tree, "_block")).applyInArrow(witnesses, schema)


def _tower(nodes: DataFrame, tree: list[str], levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of the blocks of those, until each tree has one node left."""
    tower = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        tower.append(cut_lineage(_roots(tower[-1], tree, levels)))
        most = -(-most // ARITY**levels)
    return tower


def manifest(
    docs: DataFrame, key: str = "doc_id", group: str = "lang",
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), keep: tuple[str, ...] = (),
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The Merkle manifest of a table: ``key``, ``leaf``, ``subroot``, ``root`` and ``witness``, and the columns ``keep``.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's group and ``root`` that of the table. ``witness``
    has, for every level from the leaf to the root, the siblings before and after the row's node: :func:`folded` computes
    the root from it. Groups are ordered by their bytes, rows by ``key``, null first. Rows with equal keys are ordered by
    their leaves; repeated rows are leaves of their own. An empty table has no rows and no root. Columns other than
    those named play no part.
    """
    prepare_workers(docs)
    kept = {f"kept_{i}": c for i, c in enumerate(keep)}
    leaves = cut_lineage(docs.select(
        F.col(group).alias("tree"), F.col(key).alias("key"), leaf_digest(*fields).alias("digest"),
        *[F.col(c).alias(name) for name, c in kept.items()],
    ))
    groups = _tower(_numbered(leaves, ["tree"], ["key", "digest"]), ["tree"], block_levels)
    top = _tower(_numbered(groups[-1].drop("position", "nodes"), [], ["tree"]), [], block_levels)

    above = top[-1].withColumns({"witness": F.array().cast(WITNESS), "root": F.col("digest")})
    for nodes in reversed(top[:-1]):
        above = _witnessed(nodes, above, [], ["root"], block_levels)
    above = above.withColumns({"subroot": F.col("digest"), "position": F.lit(0).cast("bigint")})
    for nodes in reversed(groups[:-1]):
        above = _witnessed(nodes, above, ["tree"], ["subroot", "root"], block_levels)
    return above.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "witness",
        *[F.col(name).alias(c) for name, c in kept.items()],
    )
