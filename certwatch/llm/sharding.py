"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns several points on a ring of hash values, and a document belongs
to the first point at or after its own hash. A shard holds a fixed number of
documents; those that find it full continue clockwise to the next point whose
shard has room. Shard sizes then differ by at most one row, and a change in
the documents or the number of shards moves few of them.

The ring is cut into arcs, one for each point. Only the number of documents in
each arc is needed to decide how many go where, so the walk around the ring works on
shards x points numbers however many documents there are.

Null ids are hashed as one value, null texts count as empty, repeated rows are
placed one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROW_OVERHEAD = 16
RING = 2**32


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise."""
    at = {}
    for shard in range(shards):
        for k in range(points):
            at.setdefault(int.from_bytes(sha256(f"{shard}/{k}".encode()).digest()[:4]), shard)
    return sorted(at.items())


def fill_shards(owners: list[int], counts: list[int], shards: int) -> list[dict]:
    """How each arc's documents, in ring order, are dealt out.

    Returns runs: documents ``first`` to ``last`` (exclusive) of ``arc`` go to ``shard``
    from position ``slot`` on.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    runs = []

    def place(arc: int, first: int, shard: int, n: int) -> None:
        if n:
            runs.append({"arc": arc, "first": first, "last": first + n, "shard": shard, "slot": filled[shard]})
            filled[shard] += n
            room[shard] -= n

    at_home = [0] * len(counts)
    for arc, (shard, count) in enumerate(zip(owners, counts, strict=True)):
        at_home[arc] = min(count, room[shard])
        place(arc, 0, shard, at_home[arc])
    for arc, count in enumerate(counts):
        done, at = at_home[arc], arc
        while done < count:
            at = (at + 1) % len(owners)
            n = min(count - done, room[owners[at]])
            place(arc, done, owners[at], n)
            done += n
    return runs


def _arc(key: Column, positions: list[int]) -> Column:
    """Index of the first point at or after the key's place on the ring."""
    place = F.pmod(F.xxhash64(key), F.lit(RING))
    # Equal steps over the ring narrow the search to the few points of one step.
    steps = 1 << max(1, len(positions).bit_length() - 2)
    width = RING // steps
    first = [bisect_left(positions, step * width) for step in range(steps + 1)]
    points = F.array(*map(F.lit, positions))
    lows = F.array(*map(F.lit, first))
    step = (place / F.lit(width)).cast("int")
    low = F.get(lows, step)
    near = F.slice(points, low + 1, F.get(lows, step + 1) - low)
    return F.pmod(low + F.size(F.filter(near, lambda p: p < place)), F.lit(len(positions)))


def assign_shards(docs: DataFrame, shards: int = 40, points: int = 64) -> DataFrame:
    """Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot``.

    Slots number the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    ring = ring_points(shards, points)
    arc = _arc(F.col("doc_id"), [position for position, _ in ring])
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), arc.alias("arc"))

    counted = dict(rows.groupBy("arc").count().collect())  # at most shards x points rows
    runs = fill_shards([shard for _, shard in ring], [counted.get(k, 0) for k in range(len(ring))], shards)
    schema = "array<struct<arc:int,first:bigint,last:bigint,shard:int,slot:bigint>>"
    placed = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), schema)))

    order = Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    return ranked.join(F.broadcast(placed), "arc").where("first <= rank AND rank < last").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")
    )
