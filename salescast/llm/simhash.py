"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, taken as 32 segments of two. The number of ones in each segment embeds it in a space where
the Manhattan distance of two points never exceeds the number of differing bits. The axes are dealt into six blocks:
points at distance 3 or less agree exactly in three blocks at least, so each choice of three blocks is a grid whose
cells hold all candidates. Inside a cell the Manhattan distance and then the differing bits are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import cut_lineage, prepare_workers, unused_name, with_python

SHINGLE_WORDS = 3
#: Most differing bits of a link. The number of blocks that must agree follows from it.
MAX_BITS = 3
SEED = 42
#: Fingerprints of a crowded cell that one task compares with as many others.
CHUNK = 4_096

_ODD_BITS = 0x5555555555555555
_EDGE = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text over its word shingles, repeats included; 0 without words."""
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate((len(p) + 1 for p in parts), initial=0))
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(ends[:n], ends[min(words, len(parts)) :])], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 20):
        step = hashes[i : i + (1 << 20)]
        ones += np.unpackbits(step.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, name: str, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of its text in the bigint column ``name``."""
    prepare_workers(docs)

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return with_python(docs, name, of, "bigint", text, "binary")


def counts_code(bits: Column) -> Column:
    """The ones in each two-bit segment, written in unary (0, 1, 11): codes differ in as many bits as the Manhattan distance."""
    shifted, mask = F.shiftrightunsigned(bits, 1), F.lit(_ODD_BITS)
    some = bits.bitwiseOR(shifted).bitwiseAND(mask)
    both = bits.bitwiseAND(shifted).bitwiseAND(mask)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _counts_code(bits: np.ndarray) -> np.ndarray:
    some, both = (bits | bits >> np.uint64(1)), (bits & bits >> np.uint64(1))
    return some & np.uint64(_ODD_BITS) | (both & np.uint64(_ODD_BITS)) << np.uint64(1)


def grid_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bits of the segments in each choice of blocks; ``max_bits`` changes leave at least one choice untouched."""
    blocks = [0] * (max_bits + 3)
    for segment in range(32):
        blocks[segment % len(blocks)] |= 3 << 2 * segment
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def spanning_links(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> list[dict]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would; fewer than there are fingerprints."""
    rest = np.unique(fingerprints).astype(np.int64).view(np.uint64)
    codes, links = _counts_code(rest), []
    while len(rest) > 1:
        first, open_ = rest[0], [(rest[0], codes[0])]
        rest, codes = rest[1:], codes[1:]
        while open_ and len(rest):
            bits, code = open_.pop()
            near = np.flatnonzero(np.bitwise_count(codes ^ code) <= max_bits)
            near = near[np.bitwise_count(rest[near] ^ bits) <= max_bits]
            if len(near):
                links += [{"a": int(first.view(np.int64)), "b": int(x)} for x in rest[near].view(np.int64)]
                open_ += list(zip(rest[near], codes[near]))
                rest, codes = np.delete(rest, near), np.delete(codes, near)
    return links


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of the column ``bits``: following them reaches the same rows as
    following every pair that differs in at most ``max_bits`` bits.

    A crowded cell is split into chunks, and every two chunks meet in one task, so no task holds more than two.
    """
    prepare_workers(fingerprints)
    code = counts_code(F.col("bits"))
    cells = fingerprints.select("bits", F.posexplode(F.array(*[code.bitwiseAND(F.lit(m)) for m in grid_masks(max_bits)])).alias("grid", "cell"))
    shared = cells.groupBy("grid", "cell").count().filter("count > 1")
    parts = F.ceil(F.col("count") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("bits"), parts).cast("int")
    members = (
        cells.join(shared, ["grid", "cell"])
        .withColumn("parts", parts).withColumn("mine", mine)
        .withColumn("meeting", F.explode(F.expr("transform(sequence(0, parts - 1), x -> struct(least(x, mine) as lo, greatest(x, mine) as hi))")))
    )

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for groups in batches:
            yield pa.array([spanning_links(g.values.to_numpy(), max_bits) for g in groups], _EDGE)

    found = F.arrow_udf(join, "array<struct<a:bigint,b:bigint>>").asNondeterministic()
    return (
        members.groupBy("grid", "cell", "meeting").agg(F.collect_list("bits").alias("group"))
        .select(F.explode(found("group")).alias("link")).select("link.a", "link.b").distinct()
    )


def _with_least(edges: DataFrame, key: str, least: DataFrame) -> DataFrame:
    """Edges joined with each key's smallest neighbour, dealt out anew so that Spark can split a crowded key."""
    return edges.join(least.repartition(F.xxhash64(F.col(key), F.lit(1))), key)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), the root being the smallest node that it reaches.

    Two steps alternate until nothing changes: every node hands its larger neighbours to the smallest node it knows,
    then its smaller ones. Edges never become more, and those of each round go to the checkpoint folder.
    """
    now = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m")).select("b", F.least("b", "m").alias("m"))
        now = _with_least(now, "b", least).select("a", F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        paired = _with_least(now, "a", least)
        now = cut_lineage(paired.select("a", F.col("m").alias("b")).union(paired.filter("b != m").select("b", "m")).distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        state = seen


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id): the fingerprint, and the smallest doc_id reachable over links between fingerprints.

    Null, empty and blank texts have fingerprint 0 and link like any other. Equal fingerprints are merged before links
    are searched, so copies cost nothing there. Rows that repeat a doc_id stay; a null doc_id never names a component
    that has another id.
    """
    prints = cut_lineage(with_fingerprint(docs.select("doc_id", "text"), "bits", words=words).select("doc_id", "bits"))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = components(links(distinct, max_bits))
    of_print = distinct.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = of_print.groupBy("root").agg(F.min("first").alias("component_id"))
    named = cut_lineage(_with_least(of_print, "root", least).select("bits", "component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint as 16 hexadecimal digits and component of every document."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose doc_id names their component, with their columns unchanged.

    Rows without a doc_id cannot be told apart and stay.
    """
    name = unused_name(docs, "dropped")
    later = near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(later, docs["doc_id"] == later[name], "left_anti")
