"""Runs found with suffix trees against a plain search over all periods, on made-up sequences."""

from __future__ import annotations

import random

import numpy as np

from certwatch.llm import periodic_runs


def plain_runs(words: list, least: int = 0) -> list[tuple[int, int, int]]:
    """Start, end and period of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b, period) for (a, b), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_short_sequences():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        assert [tuple(run) for run in periodic_runs.runs_of(np.array(symbols)).tolist()] == plain_runs(symbols)


def test_documents_keep_each_period_once(spark):
    rng = random.Random(2)
    phrase = lambda n, most: [rng.choice(["à", "b", "cc", "d.", "E"][:most]) for _ in range(n)]
    texts = [phrase(rng.randint(1, 9), 5) + phrase(rng.randint(1, 20), 4) * rng.randint(1, 4) + phrase(5, 5) for _ in range(60)]
    texts += [["so"] * 5000, [f"w{k % 700}" for k in range(9000)], ["x"] * 11, ["x"] * 12]
    rows = [(k, " \t" * (k % 3) + "\n ".join(text), "x") for k, text in enumerate(texts)] + [(100, None, "x"), (101, "", "x"), (102, " \n", "x"), (None, "y " * 20, "x"), (3, "once more", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {(r.doc_id, r.n_words): r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words, 12) if len(words) < 5000 else [(0, len(words), 1 if words[0] == "so" else 700)]
        again = {word for start, end, period in runs for word in range(start + period, end)}
        result = found[doc_id, len(words)]
        assert [(r.start, r.start + r.length, r.period) for r in result.runs] == runs
        assert result.collapsed == " ".join(word for k, word in enumerate(words) if k not in again)


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
