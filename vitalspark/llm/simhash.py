"""Near-duplicates by SimHash fingerprints within a small number of bits.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at
least ``8 - max_bits`` of their eight bytes.  An inverted index over byte
positions finds such pairs: each list holds the fingerprints that share the
bytes at a few positions, and the positions are chosen so that any pair with
the guaranteed number of equal bytes meets in at least one list.  Within a
list, equal positional bytes are counted, pairs that reach the guarantee are
kept, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalspark.llm.common import materialize, with_key_data
from vitalspark.llm.components import connected_components

#: Shingles hashed at a time, so that a very long text needs no more memory than this.
HASHED_AT_ONCE = 1 << 16
#: Fingerprints that one task compares with each other; a longer list is cut and its parts compared pair by pair.
TILE = 20_000


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Signed 64-bit fingerprint of a text's word shingles; 0 for a text without words.

    A-Z count as a-z.  Repeated shingles count as often as they occur.  A
    text with fewer words than a shingle is one shingle.  A bit is set if it
    is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, HASHED_AT_ONCE):
        hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
                              for i in range(lo, min(n, lo + HASHED_AT_ONCE))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """Column of ``simhash`` values (long)."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle, seed) for t in texts], dtype="int64")

    hashed.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(hashed, "long")(text)


def covering_positions(matches: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions of which any ``matches`` equal positions contain at least one."""
    open_ = {frozenset(c) for c in combinations(range(8), matches)}
    chosen = []
    while open_:
        best = max(combinations(range(8), width), key=lambda c: sum(o.issuperset(c) for o in open_))
        chosen.append(best)
        open_ = {o for o in open_ if not o.issuperset(best)}
    return chosen


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` of ids that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``bits`` with an ``id`` each.  Two ids are
    connected by links exactly if a chain of pairs within ``max_bits`` bits
    connects them; of a dense group of near copies only a spanning set of
    links is returned, not every pair.
    """
    matches = 8 - max_bits
    if matches < 1:
        raise ValueError("max_bits must be below 8: eight bytes guarantee no match beyond that")
    width = min(3, matches)
    lists = []
    for number, positions in enumerate(covering_positions(matches, width)):
        key = F.lit(number).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("bits", 8 * p).bitwiseAND(F.lit(255)))
        lists.append(key)
    postings = prints.select("id", "bits", F.explode(F.array(*lists)).alias("list"))
    shared = postings.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE).cast("int")
    part = F.pmod(F.xxhash64("bits"), parts).cast("int")
    # Shared lists are many but pack well: Spark would take them for a small table and send them all through the driver.
    tiles = postings.join(shared.hint("merge"), "list").select("*", parts.alias("parts"), part.alias("part")).select(
        "id", "bits", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part").select(
        "id", "bits", "list", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            tile = frame[["list", "row", "column"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]).any(1)))
            rest = frame.iloc[starts[-1]:]  # its tile may go on in the next batch
            yield _links(frame, starts, matches, max_bits)
        if rest is not None:
            yield _links(rest, np.array([0, len(rest)]), matches, max_bits)

    return tiles.repartition("list", "row", "column").sortWithinPartitions("list", "row", "column").mapInPandas(
        compare, "a long, b long").distinct()


def _links(frame: pd.DataFrame, bounds: np.ndarray, matches: int, max_bits: int) -> pd.DataFrame:
    ids, bits = frame["id"].to_numpy(), frame["bits"].to_numpy().astype("<i8")
    found = [np.zeros((0, 2), np.int64)]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        found += _spanning(ids[lo:hi], bits[lo:hi], matches, max_bits)
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _spanning(ids: np.ndarray, bits: np.ndarray, matches: int, max_bits: int) -> list[np.ndarray]:
    """Breadth-first search of one list: what has been reached is compared with the rest only."""
    links, reached = [], []
    while len(ids) + len(reached) > 1 and len(ids):
        if not reached:
            reached.append((ids[0], bits[0]))
            ids, bits = ids[1:], bits[1:]
        at, print_ = reached.pop()
        differing = np.bitwise_xor(bits, print_)
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = equal_bytes >= matches
        near[near] = np.bitwise_count(differing[near].view("<u8")) <= max_bits
        if near.any():
            links.append(np.column_stack([np.full(near.sum(), at), ids[near]]))
            reached += zip(ids[near], bits[near])
            ids, bits = ids[~near], bits[~near]
    return links


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 4, max_bits: int = 4,
                    seed: int = 42) -> DataFrame:
    """Per document: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    Documents link if their fingerprints differ in at most ``max_bits``
    bits.  Null and blank texts have fingerprint zero and link like any
    other.  Repeated rows stay and share their component.  A row without an
    id keeps it null and takes the component of its fingerprint, which is
    null if no document linked to it has an id.  Other columns of ``docs``
    are ignored; an empty table gives no rows.  Ids are longs.
    """
    hashed = materialize(docs.select(F.col(id).cast("long").alias("id"), fingerprint(F.col(text), shingle, seed).alias("bits")),
                         "fingerprints")
    prints = materialize(hashed.groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "fingerprints")
    components = connected_components(near_links(prints.where("id is not null").drop("copies"), max_bits))
    of_print = materialize(prints.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "bits", "copies", F.coalesce("component", "id").alias("component_id")), "fingerprints")
    return with_key_data(hashed, of_print, "bits", "copies").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
