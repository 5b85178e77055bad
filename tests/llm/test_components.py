"""Groups of linked ids, on made-up graphs."""

from __future__ import annotations

import random

from certwatch.llm import components


def _smallest_reached(links):
    smallest = {end: end for link in links if None not in link for end in link}
    for _ in smallest:
        for a, b in links:
            if a is not None and b is not None:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_every_id_gets_the_smallest_it_reaches(spark):
    pick = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 130)]
    links = chain + [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(200, k) for k in range(190, 200)] + [(None, 3), (300, 300)]
    expected = _smallest_reached([link for link in links if link[0] != link[1]])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected.items())


def test_groups_that_hang_on_their_smallest_id_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "staged", lambda df, purpose, stage=components.staged: written.append(purpose) or stage(df, purpose))
    links = [(k, k % 3) for k in range(3, 40)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(k, k % 3) for k in range(40)]
    assert len(written) == 1
