"""Groups of near-duplicate documents, by MinHash signatures and a multi-index Hamming join.

A document's set holds the hashes of its runs of five words, A-Z lower-cased; a shorter
text is one run. Two documents are linked when their sets' intersection is at least 75 % of
their union. The steps:

1. Documents with equal sets are one; the smallest id stands for them.
2. A set's signature has 70 symbols, each equal between two sets with a probability of
   their similarity. It is split into 14 chunks of 5. Each chunk is indexed five times, each time
   without one of its symbols, so sets meet if any chunk differs in at most one symbol.
   By the pigeonhole principle that finds every pair whose signatures differ in at most 27 places;
   a pair at 75 % similarity is missed with a probability below one in a million.
3. Sets that meet are compared in full. First each is compared with one other, the smallest id it
   meets; that joins most copies. Those that met sets of another group are compared with the one among
   them that has least of its own. Then only pairs in different groups are left, and of these only
   pairs that may have enough in common by their sizes, signatures, shingles found nowhere else, and
   differences from the set that both were compared with. So a large group of copies never
   becomes all pairs. A pair that meets in several places is taken up at the first.
   A bucket with many sets is dealt out in blocks: its largest group is cut into parts, and the other sets go to each.

Documents without words have an empty set and are linked with nothing. A null id is never
linked. Rows that repeat an id are one document, with the links of each. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.components import links_to_smallest
from certwatch.llm.staging import staged
from certwatch.llm.textbytes import FOLDED_VALUES, Texts, mix, pieces, range_hash, spread, whole_groups, whole_windows, window_hash

WORDS = 5
PERCENT = 75
CHUNKS, CHUNK = 14, 5
SYMBOLS = CHUNKS * CHUNK
#: Sets whose signatures agree in fewer symbols than this are under 75 % similar but for a chance of one in a billion.
LEAST_AGREEMENT = 30
#: A set's differences from another are noted as marks among so many.
MARKS = 512
#: Pairs that a task looks at together.
PAIRS = 100_000
#: Sets of one bucket that are held in memory together, on either side of a comparison.
BLOCK = 50_000

_rng = np.random.Generator(np.random.PCG64(75))
_FLIPS = _rng.integers(1, 2**63, SYMBOLS, dtype=np.uint64)
_FACTORS = _rng.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of runs of ``length`` words of all texts, text by text, and the offsets of each text's."""
    texts = Texts(column)
    starts, ends, offsets = texts.words()
    words = range_hash(texts.running_hash(FOLDED_VALUES), starts, ends)
    first, rows = whole_windows(offsets, length)
    shingles = [window_hash(words, length)[first]]
    rows = [rows]
    counts = np.diff(offsets)
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        shingles.append(mix(window_hash(words, size)[offsets[short]] + np.uint64(size)))
        rows.append(short)
    shingles, rows = np.concatenate(shingles), np.concatenate(rows)
    order = np.sort(np.unique(mix(shingles + rows.astype(np.uint64)), return_index=True)[1])
    order = order[np.argsort(rows[order], kind="stable")]
    return shingles[order], np.searchsorted(rows[order], np.arange(len(texts) + 1))


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            shingles, offsets = shingle_sets(piece.column("text"))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            signatures = np.zeros((len(sizes), SYMBOLS), np.uint16)
            digests = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                at = offsets[full]
                for k in range(SYMBOLS):
                    # The upper bits of a minimum are mostly zero; those from the sixteenth on tell minima apart.
                    signatures[full, k] = (np.minimum.reduceat((shingles ^ _FLIPS[k]) * _FACTORS[k], at) >> np.uint64(16)).astype(np.uint16)
                digests[0, full] = np.add.reduceat(shingles, at)
                digests[1, full] = np.add.reduceat(mix(shingles ^ _FLIPS[0]), at)
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests),
                 pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * SYMBOLS), pa.py_buffer(signatures)])],
                ["doc_id", "n_shingles", "digest", "digest2", "signature"],
            )


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            shingles, offsets = shingle_sets(piece.column("text"))
            yield pa.record_batch([piece.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))], ["id", "shingles"])


def _buckets(signed: DataFrame) -> DataFrame:
    """``id``, ``key`` and ``center`` (the bucket's smallest id) of all buckets with several sets.

    The last seven bits of a key say which chunk and left-out symbol it stands for.
    """
    part = lambda first, count: F.substring("signature", 2 * first + 1, 2 * count)
    keys = [
        F.shiftleft(F.xxhash64(part(chunk * CHUNK, left_out), part(chunk * CHUNK + left_out + 1, CHUNK - left_out - 1)), 7).bitwiseOR(F.lit(chunk * CHUNK + left_out))
        for chunk in range(CHUNKS) for left_out in range(CHUNK)
    ]
    members = signed.select("id", F.explode(F.array(*keys)).alias("key"))
    shared = members.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center <> last")
    return members.join(shared.drop("last"), "key")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with both sets."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    return both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return _compared(pairs, sets).where(100 * common >= PERCENT * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b``, whether they are ``similar``, how many shingles only one of them has (``apart``) and the ``marks`` of these.

    Sets that have less than half in common get no marks.
    """
    total, common = F.size("set_a") + F.size("set_b"), F.size(F.array_intersect("set_a", "set_b"))
    only_one = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    marks = F.array_distinct(F.transform(only_one, lambda shingle: F.pmod(shingle, F.lit(MARKS)).cast("short")))
    return _compared(pairs, sets).select(
        "a", "b", (100 * common >= PERCENT * (total - common)).alias("similar"), (total - 2 * common).alias("apart"), F.when(4 * common >= total, marks).alias("marks")
    )


def _mixed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``component`` of all buckets with sets of several groups.

    With each come its bucket's ``largest`` group, the number of ``members``, and that of the ``others`` outside the largest group.
    """
    members = buckets.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("part"))
    several = parts.groupBy("key").agg(
        F.max_by("component", F.struct("part", "component")).alias("largest"), F.sum("part").alias("members"), (F.sum("part") - F.max("part")).alias("others")
    )
    return members.join(several.where("others > 0"), "key")


def _in_blocks(mixed: DataFrame) -> DataFrame:
    """The sets of mixed buckets, by ``block``: those that are looked up (``sought``) and those that look them up (``looks``).

    Sets outside the largest group look up all of their bucket. Both sides are cut into parts of about ``BLOCK`` sets,
    and each part meets each of the other side in a block of its own; most buckets are one block.
    """
    to_seek, to_find = (F.ceil(F.col(count) / BLOCK) for count in ("others", "members"))
    seeks_in, found_in = F.pmod(F.xxhash64("id", F.lit(1)), to_seek), F.pmod(F.xxhash64("id"), to_find)
    looks = F.col("component") != F.col("largest")
    entry = lambda row, column, looks, sought: F.struct(F.xxhash64("key", row.cast("long"), column.cast("long")).alias("block"), looks.alias("looks"), sought.alias("sought"))
    found = F.transform(F.sequence(F.lit(0).cast("long"), to_seek - 1), lambda row: entry(row, found_in, looks & (row == seeks_in), F.lit(True)))
    others = F.filter(F.sequence(F.lit(0).cast("long"), to_find - 1), lambda column: looks & (column != found_in))
    seeking = F.transform(others, lambda column: entry(seeks_in, column, F.lit(True), F.lit(False)))
    return mixed.select("*", F.inline(F.concat(found, seeking))).drop("largest", "members", "others")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``id``, ``size`` and how many of a set's shingles no other set has (``own``)."""
    own = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    return sets.select("id", F.size("shingles").alias("size")).join(own.groupBy("id").agg(F.count("*").alias("own")), "id", "left").fillna(0, "own")


def _first_met(signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows the first chunk and left-out symbol by which they meet; -1 if they agree in too little."""
    same = (signatures[a] == signatures[b]).reshape(-1, CHUNKS, CHUNK)
    equal = same.sum(2)
    chunk = np.argmax(equal >= CHUNK - 1, axis=1)
    left_out = np.argmin(same[np.arange(len(a)), chunk], axis=1)
    return np.where(equal.sum(1) >= LEAST_AGREEMENT, chunk * CHUNK + left_out, -1)


def _may_be_near(rows: pa.RecordBatch, sizes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of pairs of rows by their differences from a set that both were compared with.

    What only one of two sets has is what differs from the third set in one of them but not in both. Marks in
    common, and those that stand for several shingles, bound from above what differs in both.
    """
    other, apart, marks = rows.column("other").to_numpy(), rows.column("apart").to_numpy().astype(np.int64), rows.column("marks")
    counts = np.diff(marks.offsets.to_numpy())
    values = marks.flatten().to_numpy().astype(np.int64)
    bits = np.zeros(len(rows) * MARKS // 8, np.uint8)
    np.bitwise_or.at(bits, np.repeat(np.arange(len(rows)), counts) * (MARKS // 8) + values // 8, (1 << values % 8).astype(np.uint8))
    bits, hidden = bits.view(np.uint64).reshape(len(rows), -1), apart - counts

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        in_both = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        return (other[a] != other[b]) | (7 * (apart[a] + apart[b] - 2 * in_both) <= sizes[a] + sizes[b])

    return test


def _across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a bucket in different groups that may have enough in common; rows come ordered by block.

    Two sets can share no more than either has besides its own shingles. At 75 % similarity that bounds the
    other's size, so each set looks up a range of sizes. The bucket's largest group looks for nothing: the others find it.
    """
    for rows in whole_groups(batches, "block"):
        blocks, keys, ids, groups, sizes, own = (rows.column(name).to_numpy() for name in ("block", "key", "id", "component", "size", "own"))
        looks, sought = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("looks", "sought"))
        sizes = sizes.astype(np.int64)
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        near = _may_be_near(rows, sizes)
        bucket = np.unique(blocks, return_inverse=True)[1]
        order = np.lexsort((sizes, bucket))
        met_by = keys[order] & 127
        ids, groups, sizes, own, bucket, sought = (values[order] for values in (ids, groups, sizes, own, bucket, sought))
        reach, looking = (4 * sizes - 7 * own) // 3, np.flatnonzero(looks[order])

        scale = 2 * int(sizes.max()) + 2
        place = bucket * scale + sizes
        low = np.searchsorted(place, bucket[looking] * scale + (3 * sizes[looking] + 3) // 4)
        high = np.searchsorted(place, bucket[looking] * scale + np.maximum(reach[looking], 0), "right")
        width = np.maximum(high - low, 0)
        portion = np.cumsum(width) // PAIRS
        for part in np.split(np.arange(len(looking)), np.flatnonzero(np.diff(portion)) + 1):
            a, b = np.repeat(looking[part], width[part]), spread(low[part], width[part])
            fits = sought[b] & (groups[a] != groups[b]) & (sizes[a] <= reach[b])
            a, b = a[fits], b[fits]
            fits = near(order[a], order[b])
            a, b = a[fits], b[fits]
            fits = _first_met(signatures, order[a], order[b]) == met_by[a]
            a, b = ids[a[fits]], ids[b[fits]]
            pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = staged(docs.mapInArrow(_signed, f"doc_id {id_type}, n_shingles long, digest long, digest2 long, signature binary"), "signatures")

    same = ["n_shingles", "digest", "digest2"]
    first = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = staged(signed.join(first, same, "left").select("doc_id", "n_shingles", "id", F.when(F.col("doc_id") == F.col("id"), F.col("signature")).alias("signature")), "members")
    signed = members.where("doc_id = id").select("id", "signature")

    buckets = staged(_buckets(signed), "buckets")
    met = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = staged(docs.join(met, "doc_id", "left_semi").mapInArrow(_listed, f"id {id_type}, shingles array<long>"), "sets")
    nearest = buckets.where("id <> center").groupBy(F.col("id").alias("a")).agg(F.min("center").alias("b"))
    links = links_to_smallest(_links(nearest, sets))

    mixed = staged(_mixed(buckets, links.toDF("id", "component")).select("key", "id"), "mixed")
    sizes = staged(_own_shingles(sets.join(mixed.select("id").distinct(), "id", "left_semi")), "sizes")
    mixed = mixed.join(sizes, "id")
    plainest = mixed.groupBy("key").agg(F.min(F.struct(F.col("own") / F.col("size"), "id")).alias("center"))
    nearest = mixed.join(plainest, "key").where("id <> center.id").groupBy(F.col("id").alias("a")).agg(F.min("center").alias("center"))
    differences = staged(_differences(nearest.select("a", F.col("center.id").alias("b")), sets), "differences")
    links = links_to_smallest(links.union(differences.where("similar").select("a", "b")))

    # A set without marks is its own measure.
    marked = differences.where("marks is not null").select(F.col("a").alias("id"), F.col("b").alias("other"), "apart", "marks")
    traits = sizes.join(signed, "id").join(marked, "id", "left").select(
        "id", "size", "own", "signature", F.coalesce("other", "id").alias("other"), F.coalesce("apart", F.lit(0)).alias("apart"),
        F.coalesce("marks", F.array().cast("array<short>")).alias("marks"),
    )
    mixed = _mixed(mixed, links.toDF("id", "component")).join(traits, "id")
    rest = _in_blocks(mixed).repartition("block").sortWithinPartitions("block").mapInArrow(_across, f"a {id_type}, b {id_type}").distinct()
    links = links.union(_links(rest, sets))
    # Equal sets under several ids also hold a group together.
    equal = members.where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = links_to_smallest(links.union(equal)).toDF("doc_id", "component")
    return members.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate group led by a smaller id."""
    extra = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
