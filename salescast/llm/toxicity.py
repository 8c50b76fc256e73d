"""Toxicity by the nearest labelled examples.

All terms that mark toxic examples beyond chance are found on a bounded labelled sample and weighted by TF-IDF, with
document frequencies counted over the whole corpus. Terms that toxic and other texts share are left out: in long texts
they outweigh a slur, so that the nearest examples would share the subject and not the tone. The examples lie in an inverted index whose blocks keep each term's largest
weight: a block is opened only while the bound that follows from these weights reaches the neighbours found so far, so
the cosines and the neighbours are exact. Neighbours vote with a weight that falls with their distance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import bucket_of, cut_lineage, prepare_workers, sampled, with_python, words_of

#: Labelled examples of each label that a fit reads.
EXAMPLES = 5_000
#: A term marks toxic text when its share there is this many times its share elsewhere, and when chance
#: would hardly bring as many toxic examples to any of all the terms.
LIFT, BY_CHANCE = 3.0, 0.01
NEIGHBOURS, BLOCK = 15, 64
TOXIC_SCORE = 0.5

_COUNTS = pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int32())]))
_READ = pa.struct([("terms", pa.list_(pa.string())), ("origin", pa.string())])
_SCORED = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])


def terms_of(text: bytes | None) -> list[str]:
    """Words, and their first four and five characters where they are longer: inflected forms share their stem."""
    words = b" ".join(words_of(text)).decode("utf-8", "replace").split(" ") if text else []
    return words + [w[:4] for w in words if len(w) > 4] + [w[:5] for w in words if len(w) > 5]


def _example_terms(text: bytes | None) -> dict:
    """Distinct terms, and the least hash over runs of five words, which copies and near copies mostly share."""
    words = words_of(text)
    runs = (b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {"terms": list(set(terms_of(text))), "origin": min(map(xxhash.xxh3_64_hexdigest, runs))}


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms of (text, toxic) examples that mark toxic ones, most telling first; copies of an example count once."""
    prepare_workers(examples)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_example_terms(t.as_py()) for t in texts], _READ)

    once = cut_lineage(
        with_python(examples, "read", read, "terms array<string>, origin string", "text", "binary")
        .groupBy("toxic", "read.origin").agg(F.min("read.terms").alias("terms"))
    )
    size = {r[0]: r[1] for r in once.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return []
    held = (
        once.select("toxic", F.explode("terms").alias("term")).groupBy("term")
        .agg((F.sum("toxic") / size[1]).alias("toxic"), (F.sum(1 - F.col("toxic")) / size[0]).alias("clean"), F.count("*").alias("n"))
    )
    held = cut_lineage(held)
    usual, own = size[1] / (size[0] + size[1]), F.col("toxic") * size[1] / F.col("n")
    # Chernoff's bound: the logarithm of the chance that this share of a term's examples is toxic, with the sign turned
    apart = F.col("n") * (own * F.log(own / usual) + F.when(own < 1, (1 - own) * F.log((1 - own) / (1 - usual))).otherwise(0.0))
    marked = held.filter((F.col("toxic") > LIFT * F.col("clean")) & (apart > math.log(max(1, held.count()) / BY_CHANCE)))
    return [r.term for r in marked.orderBy(F.desc(apart), "term").select("term").collect()]


def with_term_counts(docs: DataFrame, terms: list[str], name: str, text: str = "text") -> DataFrame:
    """``docs`` with how often its text holds each of the terms, as (term, n) in order of the terms."""
    prepare_workers(docs)
    place = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (Counter(place[w] for w in terms_of(t.as_py()) if w in place) for t in texts)
            yield pa.array([[{"term": t, "n": n} for t, n in sorted(f.items())] for f in found], _COUNTS)

    return with_python(docs, name, count, "array<struct<term:int,n:int>>", text, "binary")


class Postings:
    """Weights by term and place, of which only those above 0 are kept; parts are read as dense arrays."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, size: int):
        keys = terms * size + places
        order = np.argsort(keys)
        self.keys, self.weights, self.size = keys[order], weights[order], size

    def __getitem__(self, part: list[int] | tuple[list[int], slice]) -> np.ndarray:
        """Rows of the given terms, whole or for a range of places."""
        terms, places = part if isinstance(part, tuple) else (part, slice(0, self.size))
        begin = np.asarray(terms, np.int64) * self.size
        first, end = np.searchsorted(self.keys, begin + places.start), np.searchsorted(self.keys, begin + places.stop)
        row = np.repeat(np.arange(len(begin)), end - first)
        at = np.arange(len(row)) + (first - np.cumsum(end - first) + (end - first))[row]
        out = np.zeros((len(begin), places.stop - places.start))
        out[row, self.keys[at] - begin[row] - places.start] = self.weights[at]
        return out


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples.

    ``examples`` holds (id, toxic, weight, counts) rows, the weight saying how many labelled rows an example stands for.
    Examples without any term are no one's neighbours; their labels give the score of texts without a term.
    """

    def __init__(self, examples: list[tuple[int, int, float, list[tuple[int, int]]]], rarity: np.ndarray):
        self.rarity = rarity
        votes = lambda rows: (sum(w for _, y, w, _ in rows if y == 1), sum(w for _, _, w, _ in rows))
        toxic, total = votes([e for e in examples if not e[3]])
        self.without = (toxic + 0.01) / (total + 1)
        toxic, total = votes(examples)
        self.prior = (toxic + 0.01) / (total + 1)
        # similar vectors side by side keep the bounds of blocks tight
        rows = sorted((e for e in examples if e[3]), key=lambda e: (e[3], e[0]))
        self.ids, self.toxic, self.weight = (np.array([e[i] for e in rows]) for i in range(3))
        blocks = -(-len(rows) // BLOCK)
        vectors = [self.vector(row[3]) for row in rows]
        terms = np.array([t for own, _ in vectors for t in own], np.int64)
        places = np.repeat(np.arange(len(rows)), [len(own) for own, _ in vectors])
        weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)])
        self.postings = Postings(terms, places, weights, blocks * BLOCK)
        self.largest = np.zeros((len(rarity), blocks))
        np.maximum.at(self.largest, (terms, places // BLOCK), weights)
        self.score = lru_cache(100_000)(self._score)

    def vector(self, counts) -> tuple[list[int], np.ndarray]:
        """Terms and their weights in a vector of length 1."""
        terms = [t for t, _ in counts]
        weights = (1 + np.log([n for _, n in counts])) * self.rarity[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a term; equal cosines go by place."""
        terms, weights = self.vector(counts)
        bounds = weights @ self.largest[terms]
        places, cosines, least = np.zeros(0, int), np.zeros(0), 1e-9
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - 1e-9:
                break
            own = weights @ self.postings[terms, block * BLOCK : (block + 1) * BLOCK]
            near = np.flatnonzero(own >= least)
            places, cosines = np.append(places, near + block * BLOCK), np.append(cosines, own[near])
            order = np.lexsort((places, -cosines.round(9)))[:most]
            places, cosines = places[order], cosines[order]
            if len(places) == most:
                least = cosines.min()
        return places, cosines

    def _score(self, counts: tuple[tuple[int, int], ...]) -> tuple[float, list[int]]:
        """Probability of toxicity and the ids of the neighbours that speak for it."""
        if not counts:
            return self.without, []
        places, cosines = self.nearest(counts)
        votes = self.weight[places] / (1.05 - cosines) if len(places) else np.zeros(0)
        score = ((votes * self.toxic[places]).sum() + self.prior) / (votes.sum() + 1) if len(places) else self.prior
        return float(min(1, max(0, score))), [int(i) for i in self.ids[places]]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score, prediction and evidence (ids of the nearest examples) for every document.

    Labels of documents in the held-out fifth are not used. Null and empty texts score like other texts without a term.
    Without examples of both labels every score is the share of toxic labels.
    """
    known = labels.filter((bucket_of("doc_id", 5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(cut_lineage(sampled(known, "doc_id", "toxic", EXAMPLES)))  # at most about 2 * EXAMPLES rows
    terms = telling_terms(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))

    counts = cut_lineage(with_term_counts(docs.select("doc_id", "text"), terms, "counts").select("doc_id", "counts"))
    frequency = np.zeros(len(terms))
    for term, n in counts.select(F.explode("counts.term").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    rarity = np.log((counts.count() + 1) / (frequency + 1)) + 1e-3

    rows = counts.join(chosen, "doc_id").select("doc_id", "toxic", "counts").collect()
    taken = Counter(r[1] for r in rows)
    examples = [(r[0], r[1], totals[r[1]] / taken[r[1]], [tuple(c) for c in r[2]]) for r in rows]

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ExampleIndex(examples, rarity)
        for rows in batches:
            found = (index.score(tuple((c["term"], c["n"]) for c in r)) for r in rows.to_pylist())
            yield pa.array([{"score": s, "evidence": e} for s, e in found], _SCORED)

    scored = counts.withColumn("found", F.arrow_udf(score, "score double, evidence array<bigint>").asNondeterministic()(F.col("counts")))
    return scored.select(
        "doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.col("found.evidence").alias("evidence"),
    )
