"""Stretches of text that repeat with a period, such as a phrase said over and over, and texts with each said once.

A run is a stretch of consecutive words that equals itself moved on by its smallest period, is at least twice as long as
the period and at least 12 words long, and cannot be extended. All runs of a text are found, also those within others:

1. A run repeats every window of six words in it, so only stretches of words in repeated windows can hold one. They are put together, parted by marks that occur once.
2. Suffix trees of this sequence and of its reversal are built symbol by symbol. What two suffixes have in common is the
   depth of their lowest common ancestor: the shallowest node that a tour through the tree passes between both leaves. A table of minima answers that in constant time.
3. Every run holds a Lyndon word as long as its period, under one of both orders of the words. The longest Lyndon word
   at each place ends before the next lesser (or greater) suffix. Each is extended to both sides by two look-ups.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return. A null text
counts as empty and has no runs. Repeated rows are judged alike, row by row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.textbytes import Texts, mix, pieces, range_hash, spread, whole_windows, window_hash

LEAST_WORDS = 12
#: Consecutive words of a run of 12 or more that stand in it again, one period on.
WINDOW = LEAST_WORDS // 2


class SuffixTree:
    """The suffix tree of a sequence of small numbers whose last one occurs once."""

    def __init__(self, text: np.ndarray):
        self.size, self.width = len(text), int(text.max()) + 1
        self._grow(text.tolist())
        self._tour()

    def _grow(self, text: list[int]) -> None:
        """Adds symbol by symbol. Node 0 is the root; ``edges`` leads from a node and a symbol to a node."""
        width, size = self.width, self.size
        edges, begin, end, link = {}, [0], [0], [0]
        node = edge = length = pending = 0
        for place, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = place
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    fork = node
                else:
                    start = begin[child]
                    span = min(end[child], place + 1) - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(begin)
                    begin.append(start)
                    end.append(start + length)
                    link.append(0)
                    begin[child] = start + length
                    edges[key] = fork
                    edges[fork * width + text[start + length]] = child
                    edges[fork * width + symbol] = len(begin)
                begin.append(place)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - pending + 1
        self.edges, self.lengths = edges, np.subtract(end, begin).tolist()

    def _tour(self) -> None:
        """Visits the tree in the symbols' order: the ``rank`` of each suffix, and minima of the nodes' depths passed between leaves."""
        keys, nodes = (np.fromiter(values, np.int64, len(self.edges)) for values in (self.edges.keys(), self.edges.values()))
        order = np.argsort(-keys)
        children = nodes[order].tolist()
        ends = np.searchsorted(-(keys[order] // self.width), -np.arange(len(self.lengths)), "right")
        starts = np.searchsorted(-(keys[order] // self.width), -np.arange(len(self.lengths)), "left").tolist()
        ends, lengths = ends.tolist(), self.lengths
        suffixes, passed, low, at_leaf = [], [], 0, False
        waiting = [(0, 0)]
        while waiting:
            node, depth = waiting.pop()
            if at_leaf:
                low, at_leaf = depth, False
            depth += lengths[node]
            if starts[node] < ends[node]:
                waiting += [(child, depth) for child in children[starts[node] : ends[node]]]
            else:
                suffixes.append(self.size - depth)
                passed.append(low)
                at_leaf = True
        self.rank = np.empty(self.size, np.int64)
        self.rank[suffixes] = np.arange(self.size)
        self.minima = [np.array(passed, np.int32)]
        while (width := 1 << len(self.minima) - 1) * 2 <= self.size:
            self.minima.append(np.minimum(self.minima[-1][:-width], self.minima[-1][width:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b``, which must differ, have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return found


def _next_lesser(values: list[int]) -> np.ndarray:
    """The next place with a lesser value, or -1."""
    found, waiting = [-1] * len(values), []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return np.array(found)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs of at least two periods, in order of start and period."""
    symbols = np.unique(symbols, return_inverse=True)[1]
    size, last = len(symbols), np.array([symbols.max() + 1])
    tree, back = SuffixTree(np.concatenate([symbols, last])), SuffixTree(np.concatenate([symbols[::-1], last]))
    found = []
    for ranks in (tree.rank[:size], -tree.rank[:size]):
        after = _next_lesser(ranks.tolist())
        a = np.flatnonzero(after > 0)
        b = after[a]
        starts, ends = a - back.common(size - a, size - b), b + tree.common(a, b)
        whole = ends - starts >= 2 * (b - a)
        found.append(np.stack([starts, b - a, ends], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start, end and period of the runs of all texts, given the hashes of their words and each text's offset."""
    first, rows = whole_windows(offsets, WINDOW)
    windows = mix(window_hash(words, WINDOW)[first] + rows.astype(np.uint64))
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = first[counts[which] > 1]
    cover = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + WINDOW, minlength=len(words) + 1)
    inside = np.concatenate([[False], np.cumsum(cover[: len(words)]) > 0, [False]])
    edges = inside[1:] != inside[:-1]
    # Stretches of neighbouring texts are not one.
    begins = np.union1d(np.flatnonzero(edges & inside[1:]), offsets[(offsets < len(words)) & inside[1:][np.minimum(offsets, len(words))]])
    stops = np.union1d(np.flatnonzero(edges & inside[:-1]), offsets[inside[:-1][offsets] & (offsets > 0)])
    long = stops - begins >= LEAST_WORDS
    begins, lengths = begins[long], (stops - begins)[long]
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    places = spread(begins, lengths + 1)
    marks = np.cumsum(lengths + 1) - 1
    symbols = np.unique(words[np.minimum(places, len(words) - 1)], return_inverse=True)[1]
    symbols[marks] = symbols.max() + 1 + np.arange(len(marks))
    runs = runs_of(symbols)
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return np.stack([places[runs[:, 0]], places[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)


def _joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The given words of each text, with one space between them."""
    places = spread(starts, ends - starts + 1)
    data = texts.data[np.minimum(places, max(len(texts.data) - 1, 0))]
    after = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    data[after[1:] - 1] = 32
    some = np.flatnonzero(np.diff(offsets))
    kept = np.ones(len(data), bool)
    kept[after[offsets[some + 1]] - 1] = False
    sizes = after[offsets] - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.string())


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = Texts(piece.column("text"))
            starts, ends, offsets = texts.words()
            runs = find_runs(range_hash(texts.running_hash(), starts, ends), offsets)
            again = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(starts) + 1) - np.bincount(runs[:, 1], minlength=len(starts) + 1)
            kept = np.cumsum(again[: len(starts)]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])
            owner = np.searchsorted(offsets, runs[:, 0], "right") - 1
            listed = pa.StructArray.from_arrays([pa.array(runs[:, 0] - offsets[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), listed), _joined(texts, starts[kept], ends[kept], before[offsets])],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` (first word from 0, length, period) and the ``collapsed`` text.

    The collapsed text has the words that no run holds after its first period, joined by one space.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_collapsed, f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
