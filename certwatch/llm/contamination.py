"""Benchmark items that stand in documents, whole or slightly changed.

A window of words gets a 64-bit SimHash: each word votes on every bit. Items are indexed by windows nearly
as long as they are, at four neighbouring starts near either end; documents are read in windows of the same
lengths at every fourth word, so one of them lines up with an item that stands in the text. Items much longer than
the longest window are indexed all along: a copy with changes at both ends still has windows that are hardly changed.
Fingerprints are split into four blocks of 16 bits. Any two within 11 bits of each other have a block within 2,
and a table for each block lists the items that near, so that all such pairs are found without
comparing each window with each item.

What is found is then compared in full: the item with the same number of words in the document, as bags of five-word
shingles; the weight of a shingle is how often it occurs. A similarity of 0.75 or more is a leak.

Items of fewer than 7 words are too short to be changed and still be told apart, so they are looked for
word by word: the hash of the whole item is compared with every window of its length.

Case (A-Z) and ASCII punctuation are ignored. An item without words matches nothing, null texts count as empty,
repeated rows are judged one by one, and an empty table on either side gives no leaks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.textbytes import FOLDED_VALUES, Texts, pieces, range_hash, spread, window_hash

WORDS = 5
SIMILARITY = 0.75
STEP = 4
#: Window lengths in words; an item uses the longest that leaves three words to spare.
LENGTHS = (4, 8, 12, 16, 24, 36)
RADIUS, BLOCKS, BLOCK_ERRORS = 11, 4, 2
#: Items, or bytes of long ones, of one pass over the documents; more take more passes. The index of a full pass takes about 100 MB in each task.
ITEMS_PER_PASS = 2_000
BYTES_PER_PASS = 800_000

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_NEAR = np.array([0, *(1 << a for a in range(16)), *(1 << a | 1 << b for a in range(16) for b in range(a))], np.uint64)


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without punctuation, and the number of words before each text."""
    texts = Texts(column)
    kept = ~_PUNCTUATION[texts.data]
    before = np.concatenate([[0], np.cumsum(kept)])
    texts.data, texts.offsets = texts.data[kept], before[texts.offsets]
    starts, ends, offsets = texts.words()
    return range_hash(texts.running_hash(FOLDED_VALUES), starts, ends), offsets


def votes(words: np.ndarray) -> np.ndarray:
    """For each bit, how many of the words before each fourth word set it, modulo 256."""
    words = words[: len(words) // STEP * STEP]
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(words) // STEP + 1, 64), np.uint8)
    np.cumsum(bits.reshape(-1, STEP, 64).sum(1, dtype=np.uint8), axis=0, dtype=np.uint8, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of each window of ``length`` words, at every fourth word."""
    steps = length // STEP
    return np.packbits(sums[steps:] - sums[:-steps] > length // 2, axis=1).view(np.uint64).ravel()


@dataclass
class _Length:
    """The item windows of one length, and for each block the windows near every value."""

    items: list[int] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    prints: list[int] = field(default_factory=list)
    near: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def index(self) -> None:
        self.prints = np.array(self.prints, np.uint64)
        for block in range(BLOCKS):
            own = (self.prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)
            values = (own[:, None] ^ _NEAR).ravel().astype(np.int64)
            order = np.argsort(values, kind="stable")
            entries = (order // len(_NEAR)).astype(np.int32)
            self.near.append((np.searchsorted(values[order], np.arange(65537)), entries, self.prints[entries]))

    def matches(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a document window and an item window within the radius."""
        windows, own = [], []
        for block, (offsets, entries, near) in enumerate(self.near):
            value = prints.view(np.uint16).reshape(-1, BLOCKS)[:, block]
            first = offsets[value]
            counts = offsets[value.astype(np.int32) + 1] - first
            places = spread(first, counts)
            close = np.flatnonzero(np.bitwise_count(np.repeat(prints, counts) ^ near[places]) <= RADIUS)
            windows.append(np.searchsorted(np.cumsum(counts), close, "right"))
            own.append(entries[places[close]])
        return np.concatenate(windows), np.concatenate(own)


class Items:
    """Benchmark items ready to be looked for."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.words, self.offsets = plain_words(pa.array(texts, pa.string()))
        self.lengths: dict[int, _Length] = {}
        self.bags: dict[int, Counter] = {}
        short: dict[int, list[tuple[int, int]]] = {}
        for item, (first, last) in enumerate(zip(self.offsets[:-1], self.offsets[1:], strict=True)):
            if last - first < LENGTHS[0] + STEP - 1:
                if last > first:
                    short.setdefault(int(last - first), []).append((int(window_hash(self.words[first:last], last - first)[0]), item))
                continue
            length = max(n for n in LENGTHS if n + STEP - 1 <= last - first)
            spare = last - first - length
            group = self.lengths.setdefault(length, _Length())
            for start in sorted({at + k for at in [*range(0, spare - STEP + 2, length), spare - STEP + 1] for k in range(STEP)}):
                window = self.words[first + start : first + start + length]
                group.items.append(item)
                group.starts.append(start)
                group.prints.append(fingerprints(votes(window), length)[0])
            self.bags[item] = Counter(window_hash(self.words[first:last], WORDS).tolist())
        for group in self.lengths.values():
            group.index()
        #: Hashes of the short items in order, and the items, by number of words.
        self.short = {size: (np.array([h for h, _ in sorted(own)], np.uint64), [item for _, item in sorted(own)]) for size, own in short.items()}

    def _short_leaks(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and item wherever a short item stands."""
        for size, (hashes, items) in self.short.items():
            windows = window_hash(words, size)
            first, last = (np.searchsorted(hashes, windows, side) for side in ("left", "right"))
            found = np.flatnonzero(last > first)
            rows = np.searchsorted(offsets, found, "right") - 1
            inside = found + size <= offsets[rows + 1]
            for row, low, high in {*zip(*(values[inside].tolist() for values in (rows, first[found], last[found])), strict=True)}:
                yield from ((row, item) for item in items[low:high])

    def leaks(self, column: pa.Array) -> dict[tuple[int, int], float]:
        """Similarity of each (text, item) pair that is a leak."""
        words, offsets = plain_words(column)
        sums, found = votes(words), set()
        for length, group in self.lengths.items():
            if len(sums) <= length // STEP:
                continue
            prints = fingerprints(sums, length)
            begin = np.arange(len(prints)) * STEP
            row = np.searchsorted(offsets, begin, "right") - 1
            whole = np.flatnonzero(begin + length <= offsets[row + 1])
            windows, own = group.matches(prints[whole])
            windows = whole[windows]
            found.update(zip(row[windows].tolist(), np.array(group.items)[own].tolist(), (begin[windows] - np.array(group.starts)[own]).tolist(), strict=True))
        leaks: dict[tuple[int, int], float] = dict.fromkeys(self._short_leaks(words, offsets), 1.0)
        for row, item, start in found:
            size = self.offsets[item + 1] - self.offsets[item]
            window = words[max(start, offsets[row]) : min(start + size, offsets[row + 1])]
            bag, own = Counter(window_hash(window, WORDS).tolist()), self.bags[item]
            common = (bag & own).total()
            similarity = common / (bag.total() + own.total() - common)
            if similarity >= SIMILARITY:
                leaks[row, item] = max(similarity, leaks.get((row, item), 0))
        return leaks


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The items in portions of a bounded size, so that a benchmark of any size can be sent to the tasks."""
    benchmark = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    count, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = math.ceil(count / ITEMS_PER_PASS + size / BYTES_PER_PASS)
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        yield Items([row.item_id for row in rows], [row.text for row in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of every benchmark item found in a document."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):

        def run(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    if leaks := sorted(items.leaks(piece.column("text")).items()):
                        rows, own = zip(*(pair for pair, _ in leaks), strict=True)
                        yield pa.record_batch([piece.column("doc_id").take(pa.array(rows)), pa.array([items.ids[k] for k in own]), pa.array([s for _, s in leaks])], ["doc_id", "item_id", "similarity"])

        found = found.union(docs.mapInArrow(run, schema))
    return found


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for items in _passes(benchmark):
        rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))

        def run(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    clean = np.ones(len(piece), bool)
                    clean[[row for row, _ in items.leaks(piece.column("text"))]] = False
                    yield piece.select(["document"]).filter(pa.array(clean))

        docs = rows.mapInArrow(run, rows.drop("text").schema).select("document.*")
    return docs
