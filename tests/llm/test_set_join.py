"""The exact set join against all pairs, for made-up texts with many copies, whatever the boundary between small and large sets."""

from __future__ import annotations

import random
import re

import pytest

from certwatch.llm import set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(low: int, high: int, words: int, copies: int, edits: int) -> list[str]:
    """Invented texts and copies of them with some words changed, added or cut off."""
    rng, texts = random.Random(low + high), []
    word = lambda: f"w{rng.randint(0, words)}"
    while len(texts) < 250:
        base = [word() for _ in range(rng.randint(low, high))]
        for _ in range(rng.randint(1, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                change = rng.randrange(3)
                if change == 0:
                    copy[rng.randrange(len(copy))] = word()
                elif change == 1:
                    copy.append(word())
                elif len(copy) > 1:
                    copy.pop(rng.choice([0, -1]))
            texts.append(" ".join(copy))
    return texts


def plain_groups(rows: list[tuple]) -> dict:
    sets = {}
    for k, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("boundary", [None, 20])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, boundary):
    texts = made_texts(1, 35, 3, 12, 2) + made_texts(60, 130, 5000, 60, 5) + [None, "", " \t", "One", "one", "a b", "A B ", "long " * 9000]
    rows = list(enumerate(texts))
    if boundary is not None:
        monkeypatch.setattr(set_join, "small_size", lambda *_: boundary)
    # The extra columns have names that the join uses itself.
    docs = spark.createDataFrame([(k, text, "x", k) for k, text in rows], "doc_id long, text string, key string, id long").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similarity_groups(docs).collect()}
    assert found == plain_groups(rows)


def test_long_lists_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 20)
    monkeypatch.setattr(set_join, "PAIRS", 50)
    rows = list(enumerate(made_texts(100, 110, 5000, 200, 5)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain_groups(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert set_join.similarity_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text, other = " ".join(f"a{k}" for k in range(50)), " ".join(f"b{k}" for k in range(50))
    rows = [(None, text), (1, text), (2, text), (2, other), (3, other), (3, other), (4, "else")]
    found = set_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (2, 1), (3, 1), (3, 1), (4, 4)]


def test_boundary_follows_the_costs():
    import numpy as np

    even, hot = np.full(set_join.CLASSES, 10), np.zeros(set_join.CLASSES, int)
    hot[:3] = 1_000_000
    sizes = {size: 1000 for size in range(1, 33)}
    assert set_join.small_size(sizes, even) < set_join.small_size(sizes, hot) <= set_join.MOST_SMALL
