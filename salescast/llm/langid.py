"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its three letters: the first is rotated twice,
the second once, and all three are multiplied. A text's profile bundles (adds) the vectors of its trigrams, and a
language's prototype bundles the profiles of its labelled texts. A text gets the language whose prototype has the
largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import bucket_of, prepare_workers, sampled, unused_name, with_python

DIMENSIONS = 512
#: Labelled documents of each language that a fit reads.
TRAINING_DOCS = 2_000
UNKNOWN = "und"
#: Characters whose trigrams are counted in one step; bounds a worker's memory.
STEP_CHARS = 2_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    """Code point to itself for letters, to a space for everything else."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[[not chr(c).isalpha() for c in range(0x110000)]] = 32
    return table


@lru_cache(100_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return (np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1).astype(np.int8)


def _trigram_vectors(grams: np.ndarray, alphabet: np.ndarray, dimensions: int) -> np.ndarray:
    base = np.stack([_letter_vector(int(c), dimensions) for c in alphabet])
    n = len(alphabet)
    first, second = np.roll(base, 2, axis=1), np.roll(base, 1, axis=1)
    return (first[grams // (n * n)] * second[grams // n % n] * base[grams % n]).astype(np.float32)


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row per text: the sum of its trigram vectors; zero for a text without letters."""
    out = np.zeros((len(texts), dimensions), np.float32)
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < STEP_CHARS):
            size += len(texts[stop] or "")
            stop += 1
        _add_profiles([f" {t.lower()} " if t else " " for t in texts[start:stop]], out[start:stop], dimensions)
        start = stop
    return out


def _add_profiles(texts: list[str], out: np.ndarray, dimensions: int) -> None:
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    gap = codes == 32
    keep = ~(gap & np.roll(gap, 1) & (owner == np.roll(owner, 1)))
    keep[0] = True
    codes, owner = codes[keep], owner[keep]
    alphabet = np.unique(codes)
    slot = np.searchsorted(alphabet, codes).astype(np.int64)
    n = len(alphabet)
    grams = (slot[:-2] * n + slot[1:-1]) * n + slot[2:]
    same = owner[:-2] == owner[2:]
    grams, owner = grams[same], owner[:-2][same]
    if not len(grams):
        return
    if n**3 <= 1 << 24:
        seen = np.flatnonzero(np.bincount(grams, minlength=n**3))
        place = np.zeros(n**3, np.int32)
        place[seen] = np.arange(len(seen))
        grams = place[grams]
    else:
        seen, grams = np.unique(grams, return_inverse=True)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for lo in range(0, len(seen), 50_000):  # vectors of so many trigrams at a time
        vectors = _trigram_vectors(seen[lo : lo + 50_000], alphabet, dimensions)
        for i in range(len(texts)):
            own = grams[bounds[i] : bounds[i + 1]]
            if len(seen) > 50_000:
                own = own[(own >= lo) & (own < lo + 50_000)] - lo
            if len(own):
                which, count = np.unique(own, return_counts=True)
                out[i] += count.astype(np.float32) @ vectors[which]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes of unit length."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 when negative) of each text; ``und`` and 0 for a text without letters."""
        found = profiles(texts, self.prototypes.shape[1])
        length = np.linalg.norm(found, axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosine = found @ self.prototypes.T / np.maximum(length, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, length)]
        return names, np.where(length > 0, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(float)


def fit(labelled: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Prototypes from rows of (lang, text); rows without either are passed over. Partial sums are added in Spark."""
    prepare_workers(labelled)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, row in zip(batch.column(0).to_pylist(), profiles(batch.column(1).to_pylist(), dimensions)):
                sums[lang] = sums.get(lang, 0) + row.astype(np.float64)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()), "sums": pa.array([list(v) for v in sums.values()], pa.list_(pa.float64()))})

    rows = (
        labelled.select("lang", "text").dropna()
        .mapInArrow(bundle, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos").agg(F.sum("col").alias("value"))
        .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]))
        .orderBy("lang").collect()
    )
    matrix = np.array([r[1] for r in rows], np.float32).reshape(len(rows), dimensions)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return LanguageModel([r[0] for r in rows], matrix / np.maximum(length, 1e-9))


def fit_documents(docs: DataFrame, most: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the documents with a language whose key does not fall into the held-out quarter."""
    known = docs.filter(F.col("lang").isNotNull() & (bucket_of("doc_id", 4) != 2))
    return fit(sampled(known, "doc_id", "lang", most))


def with_language(docs: DataFrame, model: LanguageModel, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of lang and score; ``und`` with score 0 where there is no letter."""
    prepare_workers(docs)

    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = model.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return with_python(docs, name, guess, "lang string, score double", text)


def languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, and whether its key kept it out of learning."""
    model = fit_documents(docs)
    return with_language(docs.select("doc_id", "text"), model, "guess").select(
        "doc_id", (bucket_of("doc_id", 4) == 2).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"),
    )


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the learned languages; texts without letters go."""
    name = unused_name(docs, "guess")
    return with_language(docs, fit_documents(docs), name).filter(F.col(name)["lang"] != UNKNOWN).drop(name)
