"""Links between texts whose sets of three-word shingles are at least 90 % alike, found exactly.

Two sets are alike when their intersection is at least 90 % of their union, that is, when they differ in at most a
nineteenth of their joint size. Sets are joined by two ways, as suits their size:

* A *small* set lists its subsets that leave out at most a tenth of it. Sets are alike just when they share a subset that is
  large enough for both. In each subset's group all sets that are linked at all are linked to the smallest.
* A *large* set is looked up in inverted lists. Shingles are ordered from rare to frequent; of sets that are alike, the first
  tenth of each has one in common, so only these are listed. Each entry holds the set's size, the shingle's place and a
  sketch of 256 parities. All three bound from below how much two sets differ. Pairs that pass are judged by sketches of
  8192 parities, which hold for larger sets, and then compared in full.

Small sets are those for which all subsets are cheaper than the expected scans, judged by the sizes and shingle counts of
the corpus. Those near the boundary go both ways. Lists are scanned twice: first each set meets only
the first of its list, which joins most copies; then only sets of different groups meet. Long lists are dealt over several tasks.

Shingles are counted in 2 ** 18 classes, a table of fixed size. Which shingles count as rare decides on speed only.

Documents without words have an empty set and are linked with nothing. A null id is never linked. Rows that repeat an
id are one document, with the links of each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.components import connected_components
from certwatch.llm.near_duplicates import shingle_sets
from certwatch.llm.staging import staged
from certwatch.llm.textbytes import mix, pieces, spread, whole_groups

WORDS = 3
PERCENT = 90
#: Shingles are counted in this many classes, handed on in parts.
CLASSES, PARTS = 1 << 18, 64
SKETCH, WIDE_SKETCH = 256, 8192
#: Bits for the ids of texts that are looked up, and how many one bitmap column value holds.
SLOTS, BITMAP = 1 << 22, 32768
#: The largest set that may list its subsets.
MOST_SMALL = 29
#: What an entry of an inverted list costs, in subsets.
ENTRY_COST = 3
#: Entries of a list that are looked at together, and pairs of them at a time.
BLOCK, PAIRS = 4096, 500_000


def most_apart(sizes: np.ndarray) -> np.ndarray:
    """In how many shingles two sets of these joint sizes may differ."""
    return sizes * (100 - PERCENT) // (100 + PERCENT)


def left_out(size: np.ndarray) -> np.ndarray:
    """How many shingles of a set another may lack."""
    return size * (100 - PERCENT) // 100


def _classes(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - CLASSES.bit_length() + 1)).astype(np.int64)


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digests of each text's set; after the last, the counts of all shingle classes in parts."""
    names = ["doc_id", "n_shingles", "digest", "digest2", "part", "counts"]
    counts, ids = np.zeros(CLASSES, np.int64), None
    for batch in batches:
        ids = batch.column("doc_id").type
        for piece in pieces(batch, "text"):
            shingles, offsets = shingle_sets(piece.column("text"), WORDS)
            counts += np.bincount(_classes(shingles), minlength=CLASSES)
            sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum(shingles, out=sums[0, 1:])
            np.cumsum(mix(shingles), out=sums[1, 1:])
            digests = sums[:, offsets[1:]] - sums[:, offsets[:-1]]
            nothing = [pa.nulls(len(piece), pa.int32()), pa.nulls(len(piece), pa.binary())]
            yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), *nothing], names)
    if ids is not None:
        parts = [part.tobytes() for part in np.split(counts, PARTS)]
        yield pa.record_batch([pa.nulls(PARTS, ids), *(pa.nulls(PARTS, pa.int64()) for _ in range(3)), pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names)


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.record_batch([pa.array(totals, pa.int32()), pa.array([counts.tobytes() for counts in totals.values()], pa.binary())], ["part", "counts"])


def shingle_counts(measured: DataFrame) -> np.ndarray:
    """How many shingles each class has in all texts; two megabytes, whatever the corpus."""
    counts = np.zeros((PARTS, CLASSES // PARTS), np.int64)
    parts = measured.where("part is not null").select("part", "counts").repartition("part")
    for part, values in parts.mapInArrow(_summed, "part int, counts binary").collect():
        counts[part] = np.frombuffer(values, np.int64)
    return counts.ravel()


def small_size(sets: dict[int, int], counts: np.ndarray) -> int:
    """The size up to which sets list subsets, where that and the scans of all larger sets cost least.

    ``sets`` holds the number of sets by size up to a tenth above the largest small one.
    """
    total = max(int(counts.sum()), 1)
    # The chance that two shingles are equal, less that of sharing a class.
    equal = max(float(((counts / total) ** 2).sum()) - 1 / CLASSES, 0)
    costs = []
    for size in range(1, MOST_SMALL + 1):
        near = sum(number for other, number in sets.items() if 100 * min(size, other) >= PERCENT * max(size, other))
        subsets = sum(comb(size, missing) for missing in range(left_out(size) + 1))
        costs.append((sets.get(size, 0) * subsets, sets.get(size, 0) * (left_out(size) + 1) * (ENTRY_COST + size * near * equal)))
    return min(range(MOST_SMALL + 1), key=lambda last: sum(light for light, _ in costs[:last]) + sum(heavy for _, heavy in costs[last:]))


def _subsets(shingles: np.ndarray, offsets: np.ndarray, largest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row, key and size of the subsets of all sets up to ``largest``."""
    sizes = np.diff(offsets)
    for size in range(1, largest + 1):
        rows = np.flatnonzero(sizes == size)
        members = mix(shingles[offsets[rows][:, None] + np.arange(size)])
        total = members.sum(1)
        for missing in range(left_out(size) + 1):
            gone = np.array(list(combinations(range(size), missing)), np.int64).reshape(comb(size, missing), missing)
            keys = mix(total[:, None] - members[:, gone].sum(2) + np.uint64(size - missing))
            yield np.repeat(rows, len(gone)), keys.ravel(), size - missing


def listed_sets(piece: pa.RecordBatch, counts: np.ndarray, small: int) -> pa.RecordBatch:
    """The entries of a batch of texts: ``key``, ``common`` (the subset's size, 0 for a shingle), ``place``, ``id``, ``size`` and ``sketch``."""
    shingles, offsets = shingle_sets(piece.column("text"), WORDS)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(piece)), sizes)
    order = np.lexsort((shingles, counts[_classes(shingles)], owner))
    sketches = sketches_of(shingles, offsets, SKETCH)

    listing = sizes * 100 >= PERCENT * (small + 1)
    lengths = np.where(listing, left_out(sizes) + 1, 0) * (sizes > 0)
    at = spread(offsets[:-1], lengths)
    rows, keys, common = [owner[at]], [mix(shingles[order[at]])], [np.zeros(len(at), np.int32)]
    places = [at - offsets[owner[at]]]
    for row, key, size in _subsets(shingles, offsets, small):
        rows.append(row)
        keys.append(key)
        common.append(np.full(len(row), size, np.int32))
        places.append(sizes[row])
    rows = np.concatenate(rows)
    return pa.record_batch(
        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(common)), pa.array(np.concatenate(places), pa.int32()), piece.column("doc_id").take(pa.array(rows)),
         pa.array(sizes[rows], pa.int32()), _packed(sketches[rows])],
        ["key", "common", "place", "id", "size", "sketch"],
    )


def _packed(sketches: np.ndarray) -> pa.Array:
    width = SKETCH // 8
    return pa.Array.from_buffers(pa.binary(), len(sketches), [None, pa.py_buffer(np.arange(len(sketches) + 1, dtype=np.int32) * width), pa.py_buffer(np.ascontiguousarray(sketches))])


def _unpacked(column: pa.Array) -> np.ndarray:
    width = SKETCH // 8
    return np.frombuffer(column.buffers()[2], np.uint64, len(column) * width // 8, column.offset * width).reshape(len(column), -1)


def may_be_alike(rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether pairs of entries of one list may be alike by what is known without their sets; for subsets, whether they are."""
    sizes, places, common = (rows.column(name).to_numpy().astype(np.int64) for name in ("size", "place", "common"))
    sketches = _unpacked(rows.column("sketch"))
    both = sizes[a] + sizes[b]
    apart = np.maximum(places[a] + places[b], np.bitwise_count(sketches[a] ^ sketches[b]).sum(1, dtype=np.int64))
    apart = np.where(common[a] > 0, both - 2 * common[a], np.maximum(apart, np.abs(sizes[a] - sizes[b])))
    return apart <= most_apart(both)


def _with_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of lists with several sets, each with the ``first`` of its list and whether both may be alike (``near``).

    Entries come ordered by key and place. Only the first of the list at hand is held on to.
    """
    held, passed_on = None, False
    for batch in batches:
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        if not len(rows):
            continue
        keys = rows.column("key").to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1))
        lengths = np.diff(starts, append=len(keys))
        first = np.repeat(starts, lengths)
        several = np.repeat(lengths > 1, lengths)
        # A subset's entries are done with once they have met the first.
        new = several.copy()
        new[0] &= not passed_on
        at = np.flatnonzero(new)
        near = may_be_alike(rows, at, first[at])
        useful = (rows.column("common").to_numpy()[at] == 0) | near & (at != first[at])
        at, near = at[useful], near[useful]
        yield pa.record_batch([*rows.take(pa.array(at)).columns, rows.column("id").take(pa.array(first[at])), pa.array(near)], [*rows.schema.names, "first", "near"])
        passed_on = bool(lengths[-1] > 1) if len(starts) > 1 or not passed_on else True
        held = rows.slice(starts[-1], 1)


def _across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a list's entries in different groups that may be alike; entries come ordered by ``cell``.

    The largest group of a cell looks for nothing: the others find it.
    """
    for rows in whole_groups(batches, "cell"):
        sizes = rows.column("size").to_numpy().astype(np.int64)
        cell = np.unique(rows.column("cell").to_numpy(), return_inverse=True)[1]
        order = np.lexsort((sizes, cell))
        rows, sizes, cell = rows.take(pa.array(order)), sizes[order], cell[order]
        groups, blocks, diagonal = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("component", "block", "diagonal"))
        _, kind, number = np.unique(np.stack([cell, groups]), axis=1, return_inverse=True, return_counts=True)
        kind = kind.ravel()
        largest = np.zeros(cell[-1] + 1, np.int64)
        np.maximum.at(largest, cell, number[kind] * (len(kind) + 1) + kind)
        looking = np.flatnonzero(largest[cell] % (len(kind) + 1) != kind)

        scale = 2 * int(sizes.max()) + 2
        low = np.searchsorted(cell * scale + sizes, cell[looking] * scale + -(-PERCENT * sizes[looking] // 100))
        high = np.searchsorted(cell * scale + sizes, cell[looking] * scale + 100 * sizes[looking] // PERCENT, "right")
        width = high - low
        portion = np.cumsum(width) // PAIRS
        for part in np.split(np.arange(len(looking)), np.flatnonzero(np.diff(portion)) + 1):
            a, b = np.repeat(looking[part], width[part]), spread(low[part], width[part])
            fits = (groups[a] != groups[b]) & (diagonal[a] | (blocks[a] != blocks[b]))
            a, b = a[fits], b[fits]
            fits = may_be_alike(rows, a, b)
            a, b = (rows.column("id").take(pa.array(side[fits])).to_numpy() for side in (a, b))
            pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def sketches_of(shingles: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """For each set, which of ``width`` classes hold an odd number of its shingles, packed into bytes."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = owner * width + (mix(shingles) & np.uint64(width - 1)).astype(np.int64)
    bits = np.bincount(places, minlength=(len(offsets) - 1) * width).astype(np.uint8) & 1
    return np.packbits(bits).reshape(len(offsets) - 1, width // 8)


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            for at in range(0, len(part), 100):
                piece = part.slice(at, 100)
                shingles, offsets = shingle_sets(piece.column("text"), WORDS)
                sketches = sketches_of(shingles, offsets, WIDE_SKETCH).view(np.int64).ravel()
                ends = np.arange(len(piece) + 1, dtype=np.int32) * (WIDE_SKETCH // 64)
                yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(offsets), pa.int32()), pa.ListArray.from_arrays(ends, sketches)], ["id", "size", "sketch"])


def _full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            shingles, offsets = shingle_sets(piece.column("text"), WORDS)
            yield pa.record_batch([piece.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))], ["id", "shingles"])


def _of_pairs(pairs: DataFrame, docs: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """The pairs with what ``run`` makes of both texts, given as ``id`` and ``columns``.

    Texts are picked by a bitmap of hashed ids, which has a fixed size, so that they needn't be shuffled to find the few
    that are in pairs. Those that share a bit by chance drop out in the join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    met = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    bits = np.zeros((SLOTS // BITMAP, BITMAP // 8), np.uint8)
    for part, chosen in met.groupBy(F.floor(slot / BITMAP)).agg(F.bitmap_construct_agg(slot % BITMAP)).collect():
        bits[part] = np.frombuffer(chosen, np.uint8)

    def picked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((bits.ravel()[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)))

    schema = f"id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    made = docs.withColumn("slot", slot).mapInArrow(lambda batches: run(picked(batches)), schema)
    made = staged(made.join(met, F.col("id") == F.col("doc_id"), "left_semi"), "sets")
    for side in "ab":
        pairs = pairs.join(made.select(F.col("id").alias(side), *(F.col(name).alias(f"{name}_{side}") for name in made.columns[1:])), side)
    return pairs


def _alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike."""
    sketched = _of_pairs(staged(pairs, "pairs"), docs, _sketched, "size int, sketch array<long>")
    least_apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    near = sketched.where((100 + PERCENT) * least_apart <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b"))).select("a", "b")
    common, total = F.size(F.array_intersect("shingles_a", "shingles_b")), F.size("shingles_a") + F.size("shingles_b")
    return _of_pairs(staged(near, "near"), docs, _full, "shingles array<long>").where(100 * common >= PERCENT * (total - common)).select("a", "b")


def _cells(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of lists with several groups, dealt into ``cell``s: every two blocks of a long list meet in one."""
    lists = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low <> high")
    dealt = lists.join(mixed.select("key", "blocks"), "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("id", "component", "size", "place", "common", "sketch", "block", (F.col("block") == F.col("other")).alias("own"), F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "blocks")


def similarity_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = staged(docs.mapInArrow(_measured, f"doc_id {id_type}, n_shingles long, digest long, digest2 long, part int, counts binary"), "measured")
    counts = shingle_counts(measured)

    # Equal sets are one; the smallest id stands for them. A table of their own, so that joins are planned by its size
    # and not by that of the counts that lie beside it in ``measured``.
    same = ["n_shingles", "digest", "digest2"]
    sized = measured.where("part is null").select("doc_id", *same)
    first = staged(sized.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "distinct")
    members = sized.join(first, same, "left")
    by_size = first.where(F.col("n_shingles") <= 100 * MOST_SMALL // PERCENT).groupBy("n_shingles").count().collect()
    small = small_size({row[0]: row[1] for row in by_size}, counts)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield listed_sets(piece, counts, small)

    distinct = docs.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    columns = f"key long, common int, place int, id {id_type}, size int, sketch binary"
    lists = distinct.mapInArrow(entries, columns).repartition("key").sortWithinPartitions("key", "place", "id")
    lists = staged(lists.mapInArrow(_with_first, f"{columns}, first {id_type}, near boolean"), "lists")

    met = lists.where("near AND id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"), (F.col("common") > 0).alias("alike"))
    links = _alike(met.where("NOT alike").select("a", "b").distinct(), docs).union(met.where("alike").select("a", "b"))
    links = staged(links, "links")
    cells = _cells(lists.where("common = 0").drop("first", "near"), connected_components(links)).withColumnRenamed("own", "diagonal")
    rest = cells.drop("blocks").repartition("cell").sortWithinPartitions("cell").mapInArrow(_across, f"a {id_type}, b {id_type}").distinct()
    links = links.union(_alike(rest, docs))
    # Equal sets under several ids also hold a group together.
    equal = members.where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(equal)).withColumnRenamed("id", "doc_id")
    return members.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
