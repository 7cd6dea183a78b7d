"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

A task gathers the distinct words of its texts and replays the vocabulary's
merges over all of them at once.  An inverted index leads from each possible
merge to the positions where it applies; merges run in rank order, and each
one looks up new pairs only at the neighbours that it touched.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the published rank files of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""

#: Distinct words whose ids a worker keeps; beyond that it starts anew with the next batch.
KEPT_WORDS = 300_000
#: Bytes of text encoded at a time, so that a worker's memory does not depend on Spark's batches.
PIECE = 8 << 20
#: Bytes from which on a word is merged on its own: the shared replay takes some merges place by place.
LONG_WORD = 4096


def runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + counts[i]]`` for each i of ``index``, one after another."""
    size = counts[index]
    end = np.cumsum(size)
    return values[np.repeat(starts[index] - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists a text's matches of ``pattern``.

    The standard library matches about twice as fast but lacks Unicode
    classes.  It gets them as ranges of code points below U+10000, and texts
    with characters above that go the slower way.  The classes may stand
    inside brackets only.
    """
    ranged = pattern
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        ranged = ranged.replace(name, "".join(f"\\u{ord(r[0]):04x}-\\u{ord(r[-1]):04x}" for r in regex.findall(f"{name}+", low)))
    fast, full = re.compile(ranged).findall, regex.compile(pattern).findall
    high = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: (full if high(text) else fast)(text)


class Vocabulary:
    """Ranks of byte strings, with the merges that they allow."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.base = max(ranks.values()) + 2
        merges = np.array([(ranks[t[:i]] * self.base + ranks[t[i:]], rank) for t, rank in ranks.items()
                           for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 2)
        self.pairs, self.merged = merges[np.argsort(merges[:, 0])].T.copy()
        # Tokens that, once made, allow a merge of lower rank than their own.
        self.reopens = np.zeros(self.base, bool)
        for part in np.divmod(self.pairs, self.base):
            self.reopens[part[part > self.merged]] = True
        self.of_pair: dict[int, int] | None = None  # made for the first long word
        tokens = [b""] * self.base
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1."""
        pair = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and their number by word. No word is empty."""
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))  # position n: no neighbour
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[ends - sizes] = n, n
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            rank = self.rank(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, lo, hi in zip(rank[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                if r not in places:
                    heapq.heappush(queue, r)
                places[r].append(at[lo:hi])

        index(np.arange(n, dtype=np.int32))
        while queue:
            r = heapq.heappop(queue)
            at = np.sort(np.concatenate(places.pop(r)))
            at = at[(np.diff(at, prepend=-1) > 0) & (self.rank(symbol[at], symbol[after[at]]) == r)]
            if not len(at):
                continue
            if self.reopens[r]:  # only each word's first place now: a merge of lower rank may follow there
                first = np.diff(word[at], prepend=-1) > 0
                if not first.all():
                    places[r].append(at[~first])
                    heapq.heappush(queue, r)
                at = at[first]
            else:  # of places that overlap, every other one from the left
                chained = np.append(False, after[at[:-1]] == at[1:])
                head = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - head) % 2 == 0]
            gone = after[at]
            symbol[at], symbol[gone] = r, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            index(np.concatenate([left[left < n], at]))
        kept = symbol[:n] >= 0
        return symbol[:n][kept], np.add.reduceat(kept.astype(np.int64), ends - sizes)


    def replay_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word; the next merge comes from a heap, so time hardly grows faster than the word."""
        if self.of_pair is None:
            self.of_pair = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        ids, n, base, of_pair = self.byte_ids[np.frombuffer(word, np.uint8)], len(word), self.base, self.of_pair
        ranks = self.rank(ids[:-1], ids[1:])
        heap = (ranks[ranks >= 0] * (1 << 32) + np.flatnonzero(ranks >= 0)).tolist()  # by rank, then from the left
        heapq.heapify(heap)
        symbol, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, at = divmod(heapq.heappop(heap), 1 << 32)
            gone = after[at]
            if symbol[at] < 0 or gone == n or of_pair.get(symbol[at] * base + symbol[gone]) != rank:
                continue  # a neighbour has changed since
            symbol[at], symbol[gone] = rank, -1
            after[at] = behind = after[gone]
            if behind < n:
                before[behind] = at
            for left, right in ((before[at], at), (at, behind)):
                if left >= 0 and right < n and (found := of_pair.get(symbol[left] * base + symbol[right])) is not None:
                    heapq.heappush(heap, (found << 32) + left)
        kept = np.array(symbol, np.int32)
        return kept[kept >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and their number by word."""
        short = [w for w in words if len(w) < LONG_WORD]
        ids, counts = self.replay(short) if short else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        if len(short) == len(words):
            return ids, counts
        rest = iter(np.split(ids, np.cumsum(counts)[:-1]) if short else ())
        each = [next(rest) if len(w) < LONG_WORD else self.replay_long(w) for w in words]
        return np.concatenate(each), np.array([len(e) for e in each])


class Encoder:
    """Encodes texts and keeps the ids of the words that it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.split = vocabulary, splitter(pattern)
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        numbered = [np.fromiter(map(number, self.split(t or "")), np.int32) for t in texts]
        if len(self.numbers) > known:
            ids, counts = self.vocabulary.encode_words([w.encode() for w in list(self.numbers)[known:]])
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        starts = np.cumsum(self.counts) - self.counts
        return [runs(self.ids, starts, self.counts, n) for n in numbered]


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(_vocabulary(rank_file), pattern)


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """An array of texts cut into runs of about ``PIECE`` bytes; a longer text is a run of its own or ends one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // PIECE, prepend=-1))
    for lo, hi in zip(cuts, [*cuts[1:], len(texts)]):
        yield texts.slice(lo, hi - lo)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), pa.int32()))


class Tokenizer:
    """Column functions that encode and decode with one rank file.

    The file is read here, on the driver, and broadcast: its size is that of
    a vocabulary, whatever the size of the corpus.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
        with open(rank_path, "rb") as f:
            self._file = spark.sparkContext.broadcast(f.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of the whole text; an empty array for a null or empty text."""
        file, pattern = self._file, self._pattern

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(file.value, pattern)
            for texts in batches:
                for piece in pieces(texts):
                    yield _lists(encoder.encode(piece.to_pylist()))

        encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes (binary) that an array of token ids stands for; no bytes for a null array."""
        file = self._file

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            v = _vocabulary(file.value)
            for lists in batches:
                yield pa.array([runs(v.token_bytes, v.token_starts, v.token_sizes, np.asarray(x.values, np.int64)).tobytes()
                                if x.is_valid else b"" for x in lists], pa.binary())

        decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(decode, "binary")(ids)
