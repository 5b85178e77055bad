"""Removed passages where ids repeat, and benchmark items of a few words, on made-up texts."""

from __future__ import annotations

import random

from certwatch.llm import contamination, repeats

rng = random.Random(11)
words = lambda n: " ".join(f"v{rng.randint(0, 9000)}" for _ in range(n))


def removed(spark, rows):
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    return sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans)) for r in found)


def test_equal_rows_of_one_id_do_not_repeat_each_other(spark):
    line, text = words(30), words(30)
    first, other = f"{text}\n{line}", f"{words(20)}\n{line}\n{words(20)}"
    common = len(line) + 1  # with the line feed before it
    assert removed(spark, [(1, first), (1, first), (2, other)]) == [(1, len(first), 0), (1, len(first), 0), (2, len(other), common)]
    # Another version of the document keeps what stands in the same place, and loses what stood further up.
    moved = f"{words(3)} {first}"
    assert removed(spark, [(1, first), (1, moved)]) == [(1, len(first), 0), (1, len(moved), len(first))]


def test_one_line_in_a_third_of_all_documents(spark):
    line, seen, expected = words(30), set(), []
    rows = [(k, f"{words(12)}\n{line}\n{words(12)}" if k % 3 == 0 else words(40)) for k in range(300)]
    for k, text in rows:
        gone = set()
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at : at + 100])
        expected.append((k, len(text), len(gone)))
    assert removed(spark, rows) == expected


def test_short_benchmark_items_are_found_exactly(spark):
    items = [(size, words(size)) for size in range(1, 8)] + [(10, None), (11, " ."), (12, "Twice said"), (13, "twice, said!")]
    docs = [(size, f"{words(9)} {text.upper()}, {words(9)}") for size, text in items[:7]]
    docs += [(20, items[4][1].rsplit(" ", 1)[0]), (21, None), (22, "so twice"), (23, "said twice said"), (24, items[2][1])]
    found = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    expected = [*((size, size) for size in range(1, 8)), (23, 12), (23, 13), (24, 3)]
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == expected
