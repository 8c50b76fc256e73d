"""SentencePiece encoding and decoding with a byte-pair model, by suffix-array matching.

The words of a batch are laid end to end, each different word once, and all suffixes are sorted by as many characters as
the longest piece has. A binary search then gives, for every piece of the vocabulary, the range of suffixes that begin
with it: all its occurrences. These are the edges of a graph from text position to text position, sorted by where they
end. Relaxing them in this order finds the segmentation. A byte-pair model does not maximise a sum of scores, so an edge
is accepted by another test: the encoding of a text ends with a piece exactly when merging would leave that piece and
the last piece before it as they are. At every position one edge passes.
"""

from __future__ import annotations

import os
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import prepare_workers, with_python

SPACE = "▁"
#: Stands for a NUL character, which separates words here; no text can hold it.
NUL = "\ud800"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters whose suffixes are sorted together, and texts encoded together: the memory of a Python worker grows with both.
INDEX_CHARS = 200_000
GROUP_TEXTS = 1_000
#: Places of the table that remembers which pairs of pieces stay apart.
PAIR_SLOTS = 1 << 22


@dataclass
class Vocabulary:
    """Pieces and scores of a byte-pair model with byte fallback, and the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: dict[str, float]
    byte_ids: np.ndarray
    ids: dict[str, int] = field(init=False)

    def __post_init__(self):
        self.ids = {p: i for i, p in enumerate(self.pieces) if p in self.scores}

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default the one in the folder that TOKENIZER_DIR names."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        pieces = [model.id_to_piece(i) for i in every]
        if any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in every if i not in special):
            raise ValueError("pieces that run on into a next word are not supported")
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError("the model has no byte pieces")
        return cls(pieces, {pieces[i]: model.get_score(i) for i in every if i not in special}, byte_ids)


class Codec:
    """Encodes and decodes batches of texts. Holds a table of fixed size about pairs of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = vocabulary.ids
        self.size = len(vocabulary.pieces)
        self.unknown = self.size  # stands for a character without a piece until its bytes replace it
        self.piece_ids = np.array(list(ids.values()))
        self.lengths = np.ones(self.size + 1, np.int64)
        self.lengths[self.piece_ids] = [len(p) for p in ids]
        self.longest = int(self.lengths.max())
        self.alphabet = np.array(sorted({ord(c) for p in ids for c in p}), np.uint32)
        self.spelled = np.zeros((len(ids), self.longest), np.uint32)
        for row, p in enumerate(ids):
            self.spelled[row, : len(p)] = [ord(c) for c in p]
        self.joins = {a + b for p in ids for a, b in zip(p, p[1:])}
        # text may be cut where no piece goes across: the shorter the words, the more often they repeat
        lone = re.escape("".join(c for c in "\n\t" if not any(c in pair for pair in self.joins)))
        signs, more = set(), set(string.punctuation + "\r")
        while more:  # with a sign go the characters that share a piece with it
            signs |= more
            more = {c for pair in self.joins if (pair[0] in signs) != (pair[1] in signs) and pair[0] != SPACE for c in pair} - signs
        apart, signs = not any(c.isalpha() for c in signs), re.escape("".join(sorted(signs)))
        runs = [f"{SPACE}*[{signs}]+", f"{SPACE}*[^{signs}{SPACE}{lone}]+"] if apart else [f"{SPACE}*[^{SPACE}{lone}]+"]
        self.words = re.compile("|".join([*runs, f"{SPACE}+", *([f"[{lone}]"] if lone else [])]))
        self.pair_keys = np.full(PAIR_SLOTS, -1, np.int64)
        self.pair_apart = np.zeros(PAIR_SLOTS, bool)
        self.raw = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids.tolist()):
            self.raw[i] = bytes([b])

    # pairs of pieces

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best score first and leftmost among equals, leaves the two pieces."""
        if left[-1] + right[0] not in self.joins:
            return True
        scores, parts, border = self.vocabulary.scores, [*left, *right], len(left)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts == [left, right]
            if sum(map(len, parts[:at])) < border < sum(map(len, parts[: at + 2])) and sum(map(len, parts[: at + 1])) == border:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self.size + 1) + right
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & (PAIR_SLOTS - 1)
        result = self.pair_apart[slots]
        missing = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(missing):
            new, where = np.unique(keys[missing], return_inverse=True)
            pieces, n = self.vocabulary.pieces, self.size + 1
            apart = np.array([
                self.unknown in (k // n, k % n) or self._stays_apart(pieces[k // n], pieces[k % n]) for k in new.tolist()
            ], bool)
            result[missing] = apart[where]
            self.pair_keys[slots[missing]], self.pair_apart[slots[missing]] = keys[missing], apart[where]
            stale = self.pair_keys[slots[missing]] != keys[missing]  # two keys for one slot: the last one has it
            if stale.any():
                self.pair_keys[slots[missing][stale]] = -1
        return result

    # suffix array

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece id of every occurrence of every piece in the text ``codes``; 0 separates words."""
        alphabet = np.unique(codes[np.isin(codes, self.alphabet)])
        slot = lambda c: np.where(np.isin(c, alphabet), np.searchsorted(alphabet, c) + 2, (c > 0).astype(np.int64)).astype(np.int64)
        text, bits = slot(codes), int(len(alphabet) + 2).bit_length()
        spelled, size = slot(self.spelled), self.lengths[self.piece_ids]
        usable = ~((spelled == 1).any(axis=1))
        spelled, size, ids = spelled[usable], size[usable], self.piece_ids[usable]

        first = min(self.longest, 62 // bits)  # characters in one number
        padded = np.append(text, np.zeros(2 * self.longest + 2 * first, np.int64))
        key = np.zeros(len(text) + self.longest + first, np.int64)
        for i in range(first):
            key = key << bits | padded[i : i + len(key)]
        # the range [low, high) of numbers that begin with each part of a piece, the parts being `first` characters long
        parts = -(-self.longest // first)
        spelled = np.pad(spelled, ((0, 0), (0, parts * first - spelled.shape[1])))
        low, high = np.zeros((len(ids), parts), np.int64), np.zeros((len(ids), parts), np.int64)
        for p in range(parts):
            for i in range(first):
                low[:, p] = low[:, p] << bits | spelled[:, p * first + i]
            free = np.clip(first - (size - p * first), 0, first) * bits
            high[:, p] = low[:, p] + (np.int64(1) << free)
        covered = first
        while covered < self.longest:  # rank by the first half, then by the pair of ranks
            seen, rank = np.unique(key, return_inverse=True)
            low, high = np.searchsorted(seen, low), np.searchsorted(seen, high)
            key = rank[: len(rank) - covered] << 31 | rank[covered:]
            if low.shape[1] % 2:
                low, high = np.pad(low, ((0, 0), (0, 1))), np.pad(high, ((0, 0), (0, 1)), constant_values=len(seen))
            a, b, c, d = low[:, ::2], high[:, ::2], low[:, 1::2], high[:, 1::2]
            goes_on = size[:, None] > covered * (2 * np.arange(a.shape[1]) + 1)
            low = np.where(goes_on, a << 31 | c, a << 31)
            high = np.where(goes_on, np.where(b > a, a << 31 | d, low), b << 31)
            covered *= 2
        key = key[: len(text)]
        suffixes = np.argsort(key, kind="stable")
        ordered = key[suffixes]
        begin, end = np.searchsorted(ordered, low[:, 0]), np.searchsorted(ordered, high[:, 0])
        count = np.maximum(end - begin, 0)
        offset = np.repeat(begin - np.append(0, np.cumsum(count)[:-1]), count)
        return suffixes[np.arange(count.sum()) + offset], np.repeat(ids, count)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, one word after the other, and how many each word has."""
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(codes == 0)
        begins = np.append(0, ends[:-1] + 1)
        start, piece = self._occurrences(codes)
        strange = np.flatnonzero((codes != 0) & ~np.isin(codes, self.alphabet))
        start, piece = np.append(start, strange), np.append(piece, np.full(len(strange), self.unknown))
        stop = start + self.lengths[piece]

        inside = np.arange(len(codes)) - np.repeat(begins, ends - begins + 1)  # place in the word
        depth = inside[stop - 1]
        order = np.argsort(depth.astype(np.int32), kind="stable")
        start, stop, piece = start[order], stop[order], piece[order]
        steps = np.append(0, np.cumsum(np.bincount(depth)))
        last = np.full(len(codes) + 1, -1, np.int64)  # last piece of the encoding that ends before a position
        for a, b in zip(steps[:-1], steps[1:]):
            before, own = last[start[a:b]], piece[a:b]
            fits = inside[start[a:b]] == 0
            rest = np.flatnonzero(~fits)
            if len(rest):
                fits[rest] = self._apart(before[rest], own[rest])
            fits = np.flatnonzero(fits)
            last[stop[a:b][fits]] = own[fits]
        return self._read_back(codes, begins, ends, last)

    def _read_back(self, codes, begins, ends, last) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.zeros(len(codes) + 1, bool)
        at, until = ends.copy(), begins
        while len(at):
            going = at > until
            at, until = at[going], until[going]
            chosen[at] = True
            at = at - self.lengths[last[at]]
        stops = np.flatnonzero(chosen)
        tokens = last[stops]
        cuts = np.searchsorted(stops, ends, side="right")
        strange = np.flatnonzero(tokens == self.unknown)
        if len(strange):
            chars = [chr(c).replace(NUL, "\0").encode() for c in codes[stops[strange] - 1].tolist()]
            width = np.ones(len(tokens), np.int64)
            width[strange] = [len(c) for c in chars]
            place = np.cumsum(width) - width
            tokens = np.repeat(tokens, width)
            for k in range(4):
                longer = [i for i, c in enumerate(chars) if len(c) > k]
                tokens[place[strange[longer]] + k] = self.vocabulary.byte_ids[[chars[i][k] for i in longer]]
            cuts = np.append(0, np.cumsum(width))[cuts]
        return tokens.astype(np.int32), np.diff(cuts, prepend=0)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a null or empty one."""
        places: dict[str, int] = defaultdict(count().__next__)  # numbers each new word
        number, find = places.__getitem__, self.words.findall
        lines = [
            np.fromiter(map(number, find(SPACE + t.replace("\0", NUL).replace(" ", SPACE))), np.int32) if t else np.zeros(0, np.int32)
            for t in texts
        ]
        words = list(places)
        if not words:
            return [np.zeros(0, np.int32) for _ in texts]
        coded, start, size = [], 0, 0
        for i, w in enumerate(words, 1):
            size += len(w) + 1
            if size >= INDEX_CHARS or i == len(words):
                coded.append(self._segment(words[start:i]))
                start, size = i, 0
        every, length = (np.concatenate(x) for x in zip(*coded))
        begin, out = np.cumsum(length) - length, []
        for line in lines:
            n = length[line]
            out.append(every[np.arange(n.sum()) + np.repeat(begin[line] - (np.cumsum(n) - n), n)])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids, without the space that encoding puts in front."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_CODED = pa.struct([("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32())), ("round_trip", pa.bool_())])


def _coded(codec: Codec, texts: list[str | None]) -> pa.StructArray:
    ids = codec.encode(texts)
    same = [codec.decode(i) == (t or "") for i, t in zip(ids, texts)]
    sizes = np.array([len(i) for i in ids], np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))
    return pa.StructArray.from_arrays([pa.array(sizes), lists, pa.array(same)], fields=list(_CODED))


def coded_batch(codec: Codec, texts: pa.Array) -> pa.Array:
    """n_tokens, tokens and round_trip of every text, worked out for a group of texts at a time."""
    parts = [_coded(codec, texts.slice(start, GROUP_TEXTS).to_pylist()) for start in range(0, len(texts), GROUP_TEXTS)]
    return pa.concat_arrays(parts) if parts else pa.array([], _CODED)


def with_tokens(docs: DataFrame, name: str, vocabulary: Vocabulary | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name``: n_tokens, tokens (piece ids) and round_trip.

    round_trip says whether decoding gives the text back; a text that holds the piece alphabet's own sign for a space
    does not. Null and empty texts have no tokens.
    """
    prepare_workers(docs)
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary or Vocabulary.load())  # as large as the model file

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            yield coded_batch(codec, batch)

    return with_python(docs, name, code, "n_tokens bigint, tokens array<int>, round_trip boolean", text)


def tokenized(docs: DataFrame) -> DataFrame:
    """Piece ids of every document."""
    return with_tokens(docs.select("doc_id", "text"), "coded").select("doc_id", "coded.*")
