"""Ordered scans against a brute-force version, on made-up rows with one hot endpoint."""

import random
from datetime import datetime, timedelta, timezone
from hypothesis import strategies as st

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    # One hot endpoint holding most rows across many buckets, a NULL-host endpoint,
    # and small ones; some rows tie on observed_at.
    for host, port, n in [("hot.example", 443, 400), (None, 443, 40), ("a.example", 8443, 25), ("b.example", None, 3)]:
        t = START
        for _ in range(n):
            t += timedelta(seconds=rng.choice([0, 1, 30, 600, 5000]))
            rows.append((host, port, t, rng.random() < 0.4))
    return rows


def _brute(rows):
    out = {}
    by = {}
    for i, (h, p, t, fail) in enumerate(rows):
        by.setdefault((h, p), []).append((t, i, fail))
    for key, items in by.items():
        items.sort()
        succ = 0
        for j, (t, i, fail) in enumerate(items):
            succ += 0 if fail else 1
            prev = items[j - 1][1] if j else None
            nxt = items[j + 1][1] if j + 1 < len(items) else None
            out[i] = (prev, nxt, succ)
    return out


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from certwatch.plans import probe_log

    def snapshot():
        return sorted(map(tuple, probe_log.failure_episodes(spark, sf0001).collect()), key=repr)

    before = snapshot()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


KEYS = [("k.example", 443), (None, 443), ("k.example", None), ("other.example", 8443)]
events = st.lists(
    st.tuples(st.integers(0, len(KEYS) - 1), st.integers(0, 20_000), st.booleans()), min_size=1, max_size=60
)
