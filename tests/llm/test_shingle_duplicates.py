"""Near-duplicates by shingle sets against a comparison of every pair in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vitalspark.llm import setsketch

SCHEMA = "doc_id long, text string, n int, component_id string, digest string"
BLANK = "[\x20\x09-\x0d]+"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = [w for w in re.split(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets: dict[int, set]) -> dict[int, int]:
    component = {i: i for i in sets}

    def root(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {i: root(i) for i in sets}


def made_up_texts() -> list[str | None]:
    """Made up for the test: chains of copies in which a few more words change each time, and odd texts."""
    rng = random.Random(3)
    texts: list[str | None] = [None, None, "", " \n\t", "one", "ONE", "a b c d", "a b c e", "word " * 4000, "é 日本 x y z é 日本 x y z",
                               "Straße Ñandú a b c", "straße ñandú a b c", "Ångström a b c d"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 30, 90, 400]))]
        for _ in range(8):
            texts += [" ".join(words)] * rng.choice([1, 1, 2])
            for _ in range(max(1, len(words) // rng.choice([40, 80, 120]))):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile, shingles", [(setsketch.TILE, setsketch.TILE_SHINGLES), (3, 500)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile, shingles):
    monkeypatch.setattr(setsketch, "TILE", tile)
    monkeypatch.setattr(setsketch, "TILE_SHINGLES", shingles)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, 7, "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(5)
    sets = {i: shingle_set(t) for i, t in texts.items()}
    expected = smallest_reachable(sets)
    found = {r.doc_id: r for r in setsketch.near_duplicates(docs).collect()}
    assert len({*expected.values()}) < len(texts) - 60
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in texts}


def test_repeated_and_missing_ids(spark):
    text = "this made up text has seven words"
    rows = [(5, text), (5, text), (5, "quite another text of just seven words"), (9, text), (None, text), (None, "no id has this text"), (None, None)]
    found = setsketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(5, 3, 5, True)] * 3 + [(9, 3, 5, False), (None, 3, 5, False), (None, 1, None, False), (None, 0, None, False)], key=str)
    assert setsketch.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_merge_and_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    equal = []
    for _ in range(60):
        common, a, b = (rng.integers(0, 1 << 63, k, dtype=np.uint64) for k in (600, 200, 200))
        one, two = (setsketch.registers(np.concatenate([common, own])) for own in (a, b))
        assert (setsketch.merged(one, two) == setsketch.registers(np.concatenate([common, a, b]))).all()
        equal.append((one == two).mean())
        assert not setsketch.plausible(800, one, np.array([200]), setsketch.registers(a)[None], 0.85)[0]
    assert abs(np.mean(equal) - 0.6) < 0.02
