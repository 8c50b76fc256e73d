"""Find benchmark questions and answers inside documents.

A document word is hit when it lies in 13 consecutive words of an item (or in a whole item of fewer words). The words of
all items are numbered, and one Aho-Corasick automaton over these numbers holds every seventh run of seven words: any 13
words contain one of them. The automaton reads each normalised document once; where it finds a run, the match is followed
to both sides in the item. Word positions are then mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import prepare_workers, unused_name, with_python, words_of

WINDOW_WORDS = 13
#: Most characters of items. The matcher takes some 30 bytes of memory for each in every Python process.
MOST_CHARS = 20_000_000
#: A document is contaminated when at least one in this many of its words lies in a benchmark window.
CLEAN_SHARE = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))])
FOUND_DDL = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<first:int,last:int,start:int,end:int>>"


#: Letters in which words are numbered: a first one and further ones, so that a match begins where a word does.
_FIRST, _FURTHER, _UNKNOWN = ([chr(c + 64 * i) for c in range(64)] for i in range(3))


def _letters(number: int, width: int) -> str:
    """A word's number in ``width`` letters. Few different letters keep each step of the automaton short."""
    further = [_FURTHER[number >> 6 * i & 63] for i in range(width - 1)]
    return _FIRST[number >> 6 * (width - 1)] + "".join(further)


class Matcher:
    """Finds the words of a text that lie in windows of (item id, text) pairs, and the items that they belong to."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS):
        texts: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            if words := words_of(text):
                texts.setdefault(tuple(words), set()).update([] if item is None else [item])
        distinct = dict.fromkeys(w for words in texts for w in words)
        self.window, self.width = window, next(k for k in range(1, 12) if 64**k >= len(distinct))
        self.letters = {w: _letters(i, self.width) for i, w in enumerate(distinct)}
        #: All items' words one after the other, with a gap between items, and by place the ids and length of an item.
        self.words, self.owners, runs = [""], {}, {}
        for words, ids in texts.items():
            first, size = len(self.words), (window + 1) // 2 if len(words) >= window else len(words)
            self.words += map(self.letters.get, words)
            for i in range(first, len(self.words) - size + 1, size):
                runs.setdefault("".join(self.words[i : i + size]), (size, []))[1].append(i)
                self.owners[i] = (ids, len(words))
            self.words.append("")
        self.automaton = ahocorasick.Automaton()
        for run, places in runs.items():
            self.automaton.add_word(run, places)
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[bytearray, set[str]]:
        """A byte for every word, 1 if it is hit, and the ids of the items whose windows occur."""
        hit, found, followed = bytearray(len(words)), set(), {}
        if not self.owners or not words:
            return hit, found
        known, text = self.words, list(map(self.letters.get, words, repeat(_UNKNOWN[0] * self.width)))
        for end, (size, places) in self.automaton.iter("".join(text)):
            last = end // self.width + 1
            for place in places:
                a, b, away = last - size, last, place - last + size
                if followed.get(away, 0) >= b:
                    continue  # this match was followed from an earlier run
                while a and text[a - 1] == known[a - 1 + away]:
                    a -= 1
                while b < len(text) and text[b] == known[b + away]:
                    b += 1
                followed[away] = b
                ids, length = self.owners[place]
                if b - a >= min(self.window, length):
                    hit[a:b] = b"\x01" * (b - a)
                    found |= ids
        return hit, found

    def scan(self, text: bytes | None) -> dict:
        """Words, hit words, items and spans of one text."""
        words = words_of(text)
        hit, items = self.find(words)
        spans = []
        if any(hit):
            places = [m.span() for m in _WORD.finditer(text.decode("utf-8", "surrogateescape"))]
            runs = [(m.start(), m.end() - 1) for m in re.finditer(b"\x01+", bytes(hit))]
            spans = [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in runs]
        return {"n_words": len(words), "n_hit": sum(hit), "items": sorted(items), "spans": spans}


class Benchmark:
    """Items as they are sent to the tasks. Tasks in the same process share one matcher."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.items, self.window = items, window

    @cached_property
    def matcher(self) -> Matcher:
        return Matcher(self.items, self.window)


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", window: int = WINDOW_WORDS,
                 most_chars: int = MOST_CHARS) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, items (ids as text, sorted) and spans.

    A span gives the first and last hit word and the character range [start, end) in the original text. A null text
    has no words. Items without words never match; the words of items with a null id count as hit, but such items are
    not listed. Repeated items count once. Every task holds all items, so more than ``most_chars`` characters of them are
    refused before any is read; documents are scanned once and nothing is shuffled.
    """
    prepare_workers(docs)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if chars > most_chars:
        raise ValueError(f"the benchmark has {chars} characters, more than the {most_chars} that fit into a task")
    rows = [(r[0], None if r[1] is None else bytes(r[1])) for r in items.distinct().toLocalIterator()]
    shipped = docs.sparkSession.sparkContext.broadcast(Benchmark(rows, window))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = shipped.value.matcher
        for texts in batches:
            yield pa.array([matcher.scan(t.as_py()) for t in texts], FOUND)

    return with_python(docs, name, scan, FOUND_DDL, text, "binary")


def is_contaminated(matches: Column) -> Column:
    """At least one hit word, and at least one in twenty of all words hit."""
    return (matches["n_hit"] > 0) & (matches["n_hit"] * CLEAN_SHARE >= matches["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: counts, digest of the matching item ids, verdict and the matching character ranges."""
    m = F.col("matches")
    return with_matches(docs.select("doc_id", "text"), benchmark, "matches").select(
        "doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        is_contaminated(m).alias("contaminated"), m["spans"].alias("spans"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    name = unused_name(docs, "matches")
    return with_matches(docs, benchmark, name).filter(~is_contaminated(F.col(name))).drop(name)
