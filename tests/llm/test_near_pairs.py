"""Pairs left between groups: none that is similar enough may be lost, whatever set they were measured against."""

from __future__ import annotations

import random

import pyarrow as pa

from certwatch.llm import near_duplicates as near


def test_every_similar_pair_is_taken_up_once():
    pick = random.Random(5)
    base = [f"w{k}" for k in range(160)]
    texts = [" ".join(base)]
    for edits in [1, 2, 3, 4, 5] * 12:  # made-up copies, each edited in places that others may share
        words = list(base)
        for _ in range(edits):
            words[pick.randrange(0, 160, 8)] = f"new{pick.randrange(6)}"
        texts.append(" ".join(words))
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    signatures = [s for part in near._signed([batch]) for s in part.column("signature").to_pylist()]
    sets = [set(s) for part in near._listed([batch]) for s in part.column("shingles").to_pylist()]

    rows = []
    for k, (signature, own) in enumerate(zip(signatures, sets, strict=True)):
        apart = own ^ sets[0]
        for place in range(near.SYMBOLS):
            chunk, left_out = divmod(place, near.CHUNK)
            symbols = [signature[2 * s : 2 * s + 2] for s in range(chunk * near.CHUNK, (chunk + 1) * near.CHUNK) if s % near.CHUNK != left_out]
            key = int.from_bytes(b"".join(symbols), "big") % 2**50 << 7 | place
            rows.append({"block": key, "looks": True, "sought": True, "key": key, "id": k, "component": k, "size": len(own), "own": 0, "signature": signature, "other": 0, "apart": len(apart), "marks": sorted({s % near.MARKS for s in apart})})
    rows.sort(key=lambda row: row["key"])
    schema = pa.schema([("looks", pa.bool_()), ("sought", pa.bool_()), *((name, pa.int64()) for name in ("block", "key", "id", "component", "size", "own")), ("signature", pa.binary()), ("other", pa.int64()), ("apart", pa.int32()), ("marks", pa.list_(pa.int16()))])
    found = [pair for part in near._across([pa.RecordBatch.from_pylist(rows, schema)]) for pair in zip(*(part.column(x).to_pylist() for x in "ab"), strict=True)]

    similar = {(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert 0 < len(similar) < len(sets) * (len(sets) - 1) // 2
    assert similar <= set(found)
    assert len(found) == len(set(found))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Every set outside a bucket's largest group meets every other set of the bucket in one block, and none meets another twice."""
    monkeypatch.setattr(near, "BLOCK", 7)
    groups = {k: 0 if k < 60 else 60 + k % 5 for k in range(90)}
    buckets = spark.createDataFrame([(key, k) for key in (1, 2) for k in groups if key == 1 or k < 60 or k == 77], "key long, id long")
    mixed = near._mixed(buckets, spark.createDataFrame(list(groups.items()), "id long, component long"))
    blocks: dict[int, list] = {}
    for row in near._in_blocks(mixed).collect():
        blocks.setdefault(row.block, []).append(row)
    met = [(a.key, a.id, b.id) for rows in blocks.values() for a in rows if a.looks for b in rows if b.sought]
    assert len(met) == len(set(met))
    assert set(met) == {(1, a, b) for a in range(60, 90) for b in range(90)} | {(2, 77, b) for b in [*range(60), 77]}
    assert max(map(len, blocks.values())) < 40


def test_groups_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    pick = random.Random(6)
    base, texts = [f"w{k}" for k in range(60)], []
    for _ in range(150):  # made-up chains of copies, each a little further from the first text
        words = pick.choice(texts).split() if texts and pick.random() < 0.9 else list(base)
        words[pick.randrange(60)] = f"x{pick.randrange(30)}"
        texts.append(" ".join(words))
    sets = [{tuple(words[k : k + 5]) for k in range(56)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (4, near.BLOCK):
        monkeypatch.setattr(near, "BLOCK", size)
        assert [r.component_id for r in near.near_duplicate_groups(docs).orderBy("doc_id").collect()] == group
