"""Passages that stand earlier in the corpus, found by sorting suffixes only as deep as a passage is long.

A passage is any string of 100 bytes. It repeats if it also starts earlier: in a document with a smaller id, or
further up in the same one. The suffixes are ordered by their most significant digits first, and whatever is alone
in its group drops out before the next digit is looked at:

1. The first digit of a suffix is the 24-byte anchor it holds: the one with the least hash among those within its first
   100 bytes. Equal passages hold equal anchors. Neighbouring suffixes share theirs, so that about 40 of them travel as one run.
2. The second digit is the digest of the whole run. Runs that are equal to an earlier one repeat throughout.
   This settles all but the edges of repeated text. Most copies of a frequent run are settled where they are read, before any shuffle.
3. Runs that share only their anchor are sorted suffix by suffix, eight bytes at a time up to the hundredth. What is
   still together then are exactly the repeated passages.

Null texts count as empty. A null id comes before all others and its text stays whole. Rows that repeat an id are versions
of one document: a passage does not repeat the same place of another version, and each version loses the passages
that start earlier in any of them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from certwatch.llm.staging import staged
from certwatch.llm.textbytes import Texts, mix, pieces, powers, range_hash, spread, whole_groups

PASSAGE = 100
ANCHOR = 24


def anchored_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one anchor: text row, start, number of passages, anchor hash and digest."""
    size = len(texts.data)
    counts = np.maximum(np.diff(texts.offsets) - PASSAGE + 1, 0)
    if not counts.any():
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    running = texts.running_hash()
    grams = (running[ANCHOR:] - running[:-ANCHOR]) * powers(size + 1)[1][: size - ANCHOR + 1]
    # The place in the low bits makes the leftmost of equal anchors the least.
    low = np.uint64((1 << size.bit_length()) - 1)
    least = (grams * np.uint64(0xD6E8FEB86659FD93) & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, PASSAGE - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    places = spread(texts.offsets[:-1], counts)
    anchors = (least[places] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts, lengths = places[first], np.diff(first, append=len(places))
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    return rows, starts, lengths, mix(grams[anchors[first]]), range_hash(running, starts, starts + lengths + PASSAGE - 1)


def _later_copies(documents: pa.Array, starts: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Which runs equal another one of these that is earlier in the corpus."""
    documents = pc.rank(documents, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    order = np.lexsort((starts, documents, digests))
    first = np.flatnonzero(np.diff(digests[order], prepend=~digests[order[:1]]))
    first = np.repeat(order[first], np.diff(first, append=len(order)))
    later = np.zeros(len(order), bool)
    later[order] = (documents[order] != documents[first]) | (starts[order] != starts[first])
    return later


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"))
            rows, starts, lengths, anchors, digests = anchored_runs(texts)
            documents, starts = piece.column("doc_id").take(pa.array(rows)), starts - texts.offsets[rows]
            yield pa.record_batch(
                [documents, piece.column("version").take(pa.array(rows)), pa.array(starts), pa.array(lengths, pa.int32()), pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)),
                 pa.array(_later_copies(documents, starts, digests))],
                ["doc_id", "version", "start", "passages", "anchor", "digest", "settled"],
            )


def _with_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs of each document."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"))
            lists = piece.column("runs")
            runs = lists.flatten()
            rows = np.repeat(np.arange(len(piece)), np.diff(lists.offsets.to_numpy()))
            starts, lengths = (runs.field(k).to_numpy() for k in (0, 1))
            begins = np.minimum(starts + texts.offsets[rows], texts.offsets[rows + 1])
            ends = np.minimum(begins + lengths + PASSAGE - 1, texts.offsets[rows + 1])
            data = texts.data.tobytes()
            yield pa.record_batch(
                [runs.field(2), piece.column("doc_id").take(pa.array(rows)), piece.column("version").take(pa.array(rows)), pa.array(starts), pa.array([data[a:b] for a, b in zip(begins, ends, strict=True)], pa.binary())],
                ["anchor", "doc_id", "version", "start", "bytes"],
            )


def repeated_suffixes(data: np.ndarray, places: np.ndarray, groups: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the passages at ``places`` equal one of their group that is earlier in ``order``, as indexes into ``places``.

    Most significant digit first, eight bytes to a digit; passages that are alone drop out after each.
    """
    left = np.arange(len(places))
    for depth in [*range(0, PASSAGE - 8, 8), PASSAGE - 8]:
        digits = data[(places[left] + depth)[:, None] + np.arange(8)].view(np.uint64).ravel()
        by_digit = np.lexsort((digits, groups))
        left, groups, digits = left[by_digit], groups[by_digit], digits[by_digit]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (groups[1:] != groups[:-1]) | (digits[1:] != digits[:-1])
        groups = np.cumsum(new[:-1])
        together = ~(new[:-1] & new[1:])
        left, groups = left[together], groups[together]
    if not len(left):
        return left
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    least = np.repeat(np.minimum.reduceat(order[left], first), np.diff(first, append=len(left)))
    return np.sort(left[order[left] > least])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages among runs that come ordered by anchor, document and start."""

    def settled(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(rows.column("bytes"))
        counts = np.maximum(np.diff(texts.offsets) - PASSAGE + 1, 0)
        run = np.repeat(np.arange(len(rows)), counts)
        places = spread(texts.offsets[:-1], counts)
        # Places in order of the corpus; the same place of another version of a document is no earlier one.
        document = rows.column("doc_id").dictionary_encode().indices.fill_null(-1).to_numpy()
        start = rows.column("start").to_numpy() - texts.offsets[:-1]
        order = (np.cumsum(np.diff(document, prepend=-2) != 0) << 40)[run] + start[run] + places
        found = repeated_suffixes(texts.data, places, rows.column("anchor").to_numpy()[run], order)
        first = np.flatnonzero((np.diff(places[found], prepend=-2) != 1) | (np.diff(run[found], prepend=-1) != 0))
        lengths, found = np.diff(first, append=len(found)), found[first]
        starts = rows.column("start").to_numpy()[run[found]] + places[found] - texts.offsets[run[found]]
        return pa.record_batch(
            [rows.column("doc_id").take(pa.array(run[found])), rows.column("version").take(pa.array(run[found])), pa.array(starts), pa.array(lengths, pa.int32())],
            ["doc_id", "version", "start", "passages"],
        )

    return map(settled, whole_groups(batches, "anchor"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's removed spans and remaining bytes."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"))
            lists = piece.column("runs")
            rows = np.repeat(np.arange(len(piece)), np.diff(lists.offsets.to_numpy()))
            runs = lists.flatten()
            begins = np.minimum(runs.field(0).to_numpy() + texts.offsets[rows], texts.offsets[rows + 1])
            ends = np.minimum(begins + runs.field(1).to_numpy() + PASSAGE - 1, texts.offsets[rows + 1])
            cover = np.bincount(begins, minlength=len(texts.data) + 1) - np.bincount(ends, minlength=len(texts.data) + 1)
            gone = np.cumsum(cover[:-1]) > 0
            edges = np.zeros(len(gone) + 1, bool)
            edges[1:-1] = gone[1:] != gone[:-1]
            edges[texts.offsets] = True
            edges = np.flatnonzero(edges)
            first = np.flatnonzero(gone[edges[:-1]])
            starts, stops = edges[first], edges[first + 1]
            owner = np.searchsorted(texts.offsets, starts, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - texts.offsets[owner]), pa.array(stops - texts.offsets[owner])], ["start", "end"])
            kept = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
            remaining = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(texts.data[~gone])])
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), spans), remaining.cast(pa.binary())],
                ["doc_id", "n_bytes", "spans", "remaining"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets, end exclusive) and the ``remaining`` bytes.

    Every byte of a repeated passage is removed. Passages are judged on the input, not on what is left of it.
    """
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    id_type, row = docs.schema["doc_id"].dataType.simpleString(), ["doc_id", "version"]

    runs = docs.mapInArrow(_runs, f"doc_id {id_type}, version long, start long, passages int, anchor long, digest long, settled boolean")
    # Settled copies need no other run, so they are dealt out evenly and not by their anchor.
    runs = runs.withColumn("anchor", F.when(F.col("settled"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))).repartition("anchor")
    equal, sharing = Window.partitionBy("anchor", "digest").orderBy("doc_id", "start"), Window.partitionBy("anchor")
    runs = runs.withColumn("repeats", F.col("settled") | (F.rank().over(equal) > 1))
    mixed = F.min("digest").over(sharing) != F.max("digest").over(sharing)
    runs = staged(runs.withColumn("mixed", mixed).where("repeats OR mixed").select(*row, "start", "passages", "anchor", "repeats"), "runs")

    edges = runs.where("NOT repeats").groupBy(*row).agg(F.collect_set(F.struct("start", "passages", "anchor")).alias("runs"))
    edges = docs.join(edges, row).mapInArrow(_with_bytes, f"anchor long, doc_id {id_type}, version long, start long, bytes binary")
    edges = edges.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_compared, f"doc_id {id_type}, version long, start long, passages int")

    repeats = runs.where("repeats").select(*row, "start", "passages").union(edges)
    repeats = repeats.groupBy(*row).agg(F.collect_list(F.struct("start", "passages")).alias("runs"))
    return docs.join(repeats, row, "left").withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<start:bigint,passages:int>>"))).mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, remaining binary"
    )
