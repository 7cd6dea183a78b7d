"""Near-duplicates by word shingles, found with SetSketch registers and confirmed on the full sets.

A register holds the smallest of a set's hashes, taken as exponentially
distributed values, as a step on an exponential scale.  Registers of parts
merge into those of the whole by their maximum, and two sets agree in a
register about as often as their similarity says.  Bands of registers bring
candidates together; how often two candidates' registers are larger, smaller
or equal tells by likelihood whether they can be similar enough; and the
texts of those that can are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalspark.llm.common import materialize, send_few_texts, with_key_data
from vitalspark.llm.components import connected_components

REGISTERS = 125
#: Registers of a band: at a similarity of 0.85, all 25 bands differ once in two million pairs.
BAND = 5
#: Ratio of neighbouring register values, and the rate of the hashes' distribution.
BASE, RATE = 1.001, 20.0
TOP = (1 << 16) - 1
#: A pair is given up if its registers are e^12.5 times likelier at a lower similarity: five standard deviations.
GIVE_UP = 12.5
#: Sets whose registers one task compares, and shingles of the sets that one task compares in full.
TILE, TILE_SHINGLES = 20_000, 1 << 22
HASHED_AT_ONCE = 1 << 11

_random = np.random.default_rng(0x5E7)
_FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of the words seen so far; forgotten when they become many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def shingles(text: str | None, width: int = 5, known: dict | None = None) -> np.ndarray:
    """Distinct word shingles of a whole text as ascending 64-bit hashes. A-Z count as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    known = _WordHashes() if known is None else known
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    n = len(words) - span + 1
    mixed = np.full(n, span, np.uint64)
    for i in range(span):
        mixed = mixed * _PLACE + hashes[i:i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: a step from 0 (empty set) to 65535 per register."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for lo in range(0, len(hashes), HASHED_AT_ONCE):
        least = np.minimum(least, (hashes[lo:lo + HASHED_AT_ONCE, None] * _FACTORS + _OFFSETS).min(0))
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


_SIMILARITIES = np.linspace(0, 1, 21)


def plausible(n: int, own: np.ndarray, sizes: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets of known ``sizes`` can be as similar as ``similarity`` to a set of ``n``, judged by all their registers."""
    share, most = n / (n + sizes), np.minimum(n, sizes) / np.maximum(n, sizes)
    larger, smaller = (own > others).sum(1), (own < others).sum(1)
    lower, higher = _SIMILARITIES[_SIMILARITIES < similarity], _SIMILARITIES[_SIMILARITIES > similarity]
    tried = np.minimum(np.concatenate([lower, [similarity], higher])[:, None], most)  # sizes bound the similarity
    only_own, only_other = (-np.log1p(-np.maximum(part, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)
                            for part in (share - (1 - share) * tried, 1 - share - share * tried))
    both = np.maximum(1 - only_own - only_other, 1e-9)
    likelihood = larger * np.log(only_own) + smaller * np.log(only_other) + (own.size - larger - smaller) * np.log(both)
    return (most >= similarity) & (likelihood[:len(lower)].max(0) - likelihood[len(lower):].max(0) <= GIVE_UP)


def _spanning(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all items within reach of each other; ``near(i, rest)`` tells which of ``rest`` are near item ``i``.

    What has been reached is compared with the rest only, so a dense group costs little more than its size.
    """
    links, reached, rest = [], [], np.arange(count)
    while len(rest):
        if not reached:
            reached.append(rest[0])
            rest = rest[1:]
            continue
        at = reached.pop()
        hit = near(at, rest)
        links += [(at, other) for other in rest[hit]]
        reached += rest[hit].tolist()
        rest = rest[~hit]
    return links


def _by_tile(columns: list[str], linked: Callable[[dict[str, np.ndarray]], list[tuple[int, int]]]):
    """Apply ``linked`` to each run of rows with equal tile ``columns``, whatever batches they come in."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tile = [], None
        for frame in frames:
            values, keys = {c: frame[c].to_numpy() for c in frame}, frame[columns].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist()
            links = []
            for lo, hi in zip(starts, [*starts[1:], len(frame)]):
                if held and (tile != keys[lo]).any():
                    links += found(held)
                    held = []
                held.append({c: v[lo:hi] for c, v in values.items()})
                tile = keys[lo]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if held:
            yield pd.DataFrame(found(held), columns=["a", "b"], dtype="int64")

    def found(parts: list[dict[str, np.ndarray]]) -> list[tuple[int, int]]:
        rows = parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
        return [(rows["id"][a], rows["id"][b]) for a, b in linked(rows)]

    return compare


def _tiled(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """``rows`` with tile columns ``row, column``: a group of several ``parts`` has a tile for every two of them."""
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    spread = rows.withColumn("parts", parts.cast("int")).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = spread.withColumns({"row": F.least("part", "other"), "column": F.greatest("part", "other")}).drop("parts", "part", "other")
    return tiles.repartition(group, "row", "column").sortWithinPartitions(group, "row", "column")


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``sets (id, n, registers)`` that may be similar enough."""
    hashed = [F.xxhash64(F.lit(i), F.substring("registers", 2 * BAND * i + 1, 2 * BAND)) for i in range(REGISTERS // BAND)]
    postings = sets.select("id", F.explode(F.array(*hashed)).alias("band"))
    shared = postings.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("first"), F.max("id").alias("last"),
                                          F.bit_xor(F.xxhash64("id")).alias("all")).where("size > 1")
    # Similar sets share many bands: of bands with the same members, one is enough.
    once = shared.groupBy("size", "first", "last", "all").agg(F.min("band").alias("band")).select("band", "size")
    members = postings.join(once, "band").join(sets, "id")

    def linked(rows: dict[str, np.ndarray]) -> list[tuple[int, int]]:
        sizes, values = rows["n"], np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(-1, REGISTERS)
        return _spanning(len(sizes), lambda i, rest: plausible(sizes[i], values[i], sizes[rest], values[rest], similarity))

    tiles = _tiled(members, "band", F.ceil(F.col("size") / TILE))
    return tiles.select("band", "row", "column", "id", "n", "registers").mapInPandas(
        _by_tile(["band", "row", "column"], linked), "a long, b long").distinct()


def confirmed_links(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that connect all of ``texts (id, n, text, group)`` of one group whose full shingle sets are similar enough."""
    groups = texts.groupBy("group").agg(F.sum("n").alias("weight"))

    def linked(rows: dict[str, np.ndarray]) -> list[tuple[int, int]]:
        known = _WordHashes()
        sets = [shingles(t, width, known) for t in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.append(0, np.cumsum(sizes))
        present = np.zeros(codes.max() + 1, bool)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            own = codes[starts[i]:starts[i + 1]]
            present[own] = True
            close = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
            both = np.zeros(len(rest), np.int64)
            both[close] = [np.count_nonzero(present[codes[starts[r]:starts[r + 1]]]) for r in rest[close]]
            present[own] = False
            return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

        return _spanning(len(sets), near)

    tiles = _tiled(texts.join(groups, "group"), "group", F.ceil(F.col("weight") / TILE_SHINGLES))
    return tiles.select("group", "row", "column", "id", "text").mapInPandas(
        _by_tile(["group", "row", "column"], linked), "a long, b long").distinct()


def sketched(text: Column, width: int) -> Column:
    """Struct ``n, digest, registers`` of a text's shingle set; ``digest`` is 128 bits that tell sets apart."""

    def of(texts: pd.Series) -> pd.DataFrame:
        known, rows = _WordHashes(), []
        for text in texts:
            hashes = shingles(text, width, known)
            digest = b"".join(xxh64_intdigest(hashes.tobytes(), seed).to_bytes(8) for seed in (1, 2))
            rows.append((len(hashes), digest, registers(hashes).astype("<u2").tobytes()))
        return pd.DataFrame(rows, columns=["n", "digest", "registers"])

    of.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(of, "n long, digest binary, registers binary")(text)


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", percent: int = 85, width: int = 5) -> DataFrame:
    """Per document: ``id, n_shingles, component_id`` (smallest id reachable over links) and ``kept`` (that one is its own).

    Two documents link if their sets of ``width``-word shingles share at
    least ``percent`` in a hundred of their union.  Null, empty and blank texts have no
    shingles and link with nothing.  Repeated rows stay; rows that repeat an
    id count as one document.  A row without an id keeps it null, is not
    kept, and takes the component of documents with an equal set, if any has
    an id.  Other columns are ignored; an empty table gives no rows.
    """
    send_few_texts(docs.sparkSession)
    whole = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialize(whole.select("id", sketched(F.col("text"), width).alias("set")).select("id", "set.*"), "shingle-sets")
    worded = rows.where("n > 0")
    sets = materialize(worded.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"), F.count("*").alias("copies")), "shingle-sets")
    candidates = connected_components(candidate_links(sets.where("id is not null").select("id", "n", "registers"), percent / 100))
    roots = candidates.select(F.col("component").alias("id"), F.col("component").alias("group")).distinct()
    grouped = roots.unionByName(candidates.select(F.col("node").alias("id"), F.col("component").alias("group")))
    wanted = sets.select("id", "n").join(grouped, "id")
    links = confirmed_links(materialize(whole.join(wanted, "id"), "candidates"), percent, width)
    components = connected_components(links).withColumnRenamed("node", "id")
    of_set = materialize(sets.join(components, "id", "left").select(
        "digest", "copies", F.coalesce("component", "id").alias("component_id")), "shingle-sets")
    joined = with_key_data(worded.select("id", "n", "digest"), of_set, "digest", "copies").select("id", "n", "component_id")
    blank = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return joined.unionByName(blank).select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
