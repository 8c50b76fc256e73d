"""Document fingerprints from improbable byte windows.

Every window of 16 bytes has an entropy. Windows are ranked by how rare their entropy is in the corpus, and those that are
the rarest of their surroundings again and again become features. Features go into a chain of Bloom filters of 2048 bits,
a new one starting when the last is full. Two fingerprints are as alike as their filters overlap beyond what chance would
give. Texts of all lengths are treated alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import prepare_workers, with_python

WINDOW = 16
#: A window is a feature when it is the rarest in at least POPULARITY of the RUN runs of RUN neighbouring windows that hold it.
RUN, POPULARITY = 16, 8
BITS, HASHES, FEATURES = 2048, 5, 160
#: Classes of entropy whose frequencies rank windows.
LEVELS = 256
#: Bytes for which entropies are computed in one step.
STEP_BYTES = 1 << 16
#: Characters of text in one group of neighbouring documents.
GROUP_CHARS = 24_000_000

_PLACES = pa.list_(pa.struct([("group", pa.int32()), ("guest", pa.bool_())]))
_LOGS = np.round(np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1)) * 65536).astype(np.int64)
_FULL = int(_LOGS[WINDOW])


def window_levels(data: bytes) -> np.ndarray:
    """Entropy class, 0 to 255, of every window; none for data shorter than one.

    The sum of c log c over a window's byte counts changes with the byte that leaves and the byte that enters; how often
    these two occur in the window follows from comparing the data with itself at each distance below a window's length.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint8)
    out = np.empty(n, np.uint8)
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, n, STEP_BYTES):
        part = whole[start : start + STEP_BYTES + WINDOW - 1]
        size = len(part)
        after, before = np.ones(size, np.uint8), np.ones(size, np.uint8)
        for d in range(1, WINDOW):
            same = (part[d:] == part[:-d]).view(np.uint8)
            after[: size - d] += same
            before[d:] += same
        steps = np.empty(size - WINDOW + 1, np.int64)
        steps[0] = _LOGS[np.bincount(part[:WINDOW], minlength=256)].sum()
        out_, in_ = after[: size - WINDOW], before[WINDOW:]
        steps[1:] = _LOGS[out_ - 1] - _LOGS[out_] + _LOGS[in_] - _LOGS[in_ - 1]
        total = np.cumsum(steps)
        out[start : start + len(total)] = np.minimum((_FULL - total) * LEVELS // (_FULL + 1), LEVELS - 1)
    return out


def features(data: bytes, ranks: np.ndarray) -> np.ndarray:
    """Starts of the selected windows. Runs reach over the ends of the text, so every text of a window or more has some."""
    levels = window_levels(data)
    n, chosen = len(levels), [np.zeros(0, np.int64)]
    for start in range(0, n, STEP_BYTES):
        stop = min(n, start + STEP_BYTES)
        lo, hi = start - RUN + 1, stop + RUN - 1  # every run that holds a window of this step
        least = np.full(hi - lo, np.iinfo(np.int64).max)
        inside = np.arange(max(0, lo), min(n, hi))
        least[inside - lo] = ranks[levels[inside]].astype(np.int64) << 32 | inside
        d = 1
        while d < RUN:
            least = np.minimum(least[:-d], least[d:])
            d *= 2
        wins = np.bincount((least & 0xFFFFFFFF) - max(0, lo), minlength=stop - max(0, lo))
        best = np.flatnonzero(wins >= POPULARITY) + max(0, lo)
        chosen.append(best[(best >= start) & (best < stop)])
    return np.concatenate(chosen)


def fingerprint(data: bytes, ranks: np.ndarray) -> np.ndarray:
    """Chained Bloom filters, one row of 256 bytes each, of the selected windows; without rows for empty data.

    Data shorter than a window is a single feature.
    """
    starts = features(data, ranks).tolist() if len(data) >= WINDOW else [0] * bool(data)
    hashes = np.array([xxhash.xxh3_64_intdigest(data[s : s + WINDOW]) for s in starts], np.uint64)
    _, first = np.unique(hashes, return_index=True)  # a repeated window is inserted once
    hashes = hashes[np.sort(first)]
    bits = np.zeros((-(-len(hashes) // FEATURES), BITS), np.uint8)
    row = np.arange(len(hashes)) // FEATURES
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k) & np.uint64(BITS - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1)


def overlap(one: np.ndarray, other: np.ndarray) -> float:
    """Mean over the shorter chain of each filter's best overlap, from 0 (as chance has it) to 1; full filters count more.

    The overlap is measured against the smaller filter, so a part of a text is as like it as the text itself.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other) or len(one) == len(other) and one.tobytes() > other.tobytes():
        one, other = other, one
    sizes = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    best, weights = [], np.bitwise_count(one).sum(axis=1, dtype=np.int64)
    for row in one:
        size = int(np.bitwise_count(row).sum())
        shared = np.bitwise_count(other & row).sum(axis=1, dtype=np.int64)
        most, chance = np.minimum(size, sizes), size * sizes / BITS
        # a few shared bits more than expected are still chance
        floor = chance + 3 * np.sqrt(chance) * (1 - chance / most)
        best.append(np.where(shared == most, 1.0, np.clip((shared - floor) / np.maximum(most - floor, 1e-9), 0, 1)).max())
    return float(np.average(best, weights=weights))


def as_text(chain: np.ndarray) -> str:
    """The filters in Base64; empty for an empty text."""
    return base64.b64encode(chain.tobytes()).decode()


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class over all windows of all texts, 0 for the rarest; unseen classes count as rare."""
    prepare_workers(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(window_levels(text.as_py() or b""), minlength=LEVELS)
        yield pa.record_batch({"level": np.arange(LEVELS, dtype=np.int32), "n": total})

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "level int, n bigint").groupBy("level").agg(F.sum("n")).collect()
    seen = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        seen[level] = n
    order = np.lexsort((np.arange(LEVELS), seen))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _group_heads(docs: DataFrame) -> np.ndarray:
    """The largest document id of each group of neighbouring documents, in ascending order.

    Only ids and lengths are read. One id of eight bytes for every GROUP_CHARS characters reaches this process, as with
    Spark's own ranges.
    """
    sizes = docs.select("doc_id", F.length("text").alias("n")).dropna(subset=["doc_id"])
    top, chars = sizes.agg(F.max("doc_id"), F.sum("n")).first()
    if top is None:
        return np.zeros(0, np.int64)
    groups = max(-(-(chars or 0) // GROUP_CHARS), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sizes.approxQuantile("doc_id", [i / groups for i in range(1, groups)], 0.1 / groups) if groups > 1 else []
    return np.unique(np.array([top, *cuts], np.int64))


def _neighbourhoods(docs: DataFrame) -> DataFrame:
    """Documents in descending order of their ids within groups, one group after the other in a partition.

    Each group ends with a copy of the row that follows its last one (``guest``): the head of the next group, and of the
    first group after the last. Rows find their group by their ids alone, so no group has to see another.
    """
    heads = _group_heads(docs)
    shipped, last = docs.sparkSession.sparkContext.broadcast(heads), max(0, len(heads) - 1)

    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The row's group, and for a head also the group before it."""
        heads = shipped.value
        for ids in batches:
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            values = ids.fill_null(0).to_numpy()
            above = np.searchsorted(heads, values)
            group = np.where(known, last - above, last)
            head = known & (heads[np.minimum(above, last)] == values) if len(heads) else known
            yield pa.array([
                [{"group": g, "guest": False}] + [{"group": last if g == 0 else g - 1, "guest": True}] * h
                for g, h in zip(group.tolist(), head.tolist())], _PLACES)

    placed = with_python(docs.select("doc_id", "text"), "place", places, "array<struct<group:int,guest:boolean>>", "doc_id", "bigint")
    return (
        placed.select("doc_id", "text", F.explode("place").alias("place")).select("place.group", "place.guest", "doc_id", "text")
        .repartitionByRange(last + 1, "group").sortWithinPartitions("group", "guest", F.desc("doc_id"), "text")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of its edited text, and how alike they and the next document's are.

    The edited text ends with the start of the next document in descending order of ids; after the last comes the first.
    A null text counts as empty. Empty texts have an empty fingerprint, which equals itself and is unlike all others.
    Rows that share an id follow each other in order of their texts; rows without an id come last.
    """
    ranks = rarity_ranks(docs)
    fields = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])

    def compare(row: tuple, following: tuple) -> tuple:
        (doc_id, text, own), (_, next_text, next_print) = row, following
        edited = edit(text, next_text).encode("utf-8", "replace")
        edited_print = fingerprint(edited, ranks)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), as_text(own), as_text(edited_print),
                overlap(own, edited_print), overlap(own, next_print))

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(fields.names, r)) for r in rows], schema=fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = first = before = None
        for batch in batches:
            done = []
            for at, guest, doc_id, text in zip(*(batch.column(i) for i in range(4))):
                text = text.as_py() or ""
                row = (doc_id.as_py(), text, fingerprint(text.encode("utf-8", "replace"), ranks))
                if at.as_py() != group:
                    done += [compare(before, first)] if before else []
                    group, first, before = at.as_py(), row, None
                if before:
                    done.append(compare(before, row))
                before = None if guest.as_py() else row
                if guest.as_py():
                    first = row
            yield as_batch(done)
        if before:
            yield as_batch([compare(before, first)])

    return _neighbourhoods(docs).mapInArrow(
        read, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
