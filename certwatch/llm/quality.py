"""Quality rules as a ledger of failure bits.

Each text is measured once and every rule judged once. The ledger keeps the
measurements and one bit for each failed rule, so that a policy (the set of rules
that reject) can be changed, compared or taken apart later without reading any text.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as empty: it has no words and
fails ``few_words``. Repeated rows are judged alike, row by row; an empty table
gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from certwatch.llm.textbytes import IS_WORD, Texts, mix, per_group, pieces, range_hash, whole_windows, window_hash

#: Rule names and the condition under which a text fails. A rule's place is its bit; add new ones at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 2 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

REPEAT_WINDOW = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a text."""

    version: str
    rejecting: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(name) for name in self.rejecting)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Flags every entry whose value occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text in an Arrow column of texts."""
    texts = Texts(column)
    starts, ends, word_offsets = texts.words()
    running = texts.running_hash()
    inside = IS_WORD[texts.data]

    first, rows = whole_windows(word_offsets, REPEAT_WINDOW)
    windows = window_hash(range_hash(running, starts, ends), REPEAT_WINDOW)[first]
    repeated = first[_repeats(mix(windows + rows.astype(np.uint64)))]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WINDOW, -1)

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.union1d(texts.offsets[:-1], breaks + 1)
    line_ends = np.append(line_starts[1:], len(texts.data))
    rows = np.searchsorted(texts.offsets, line_starts, "right") - 1
    has_break = np.zeros(len(line_starts), bool)
    some = line_ends > line_starts
    has_break[some] = texts.data[line_ends[some] - 1] == 10
    words_before = np.zeros(len(inside) + 1, np.int64)
    np.cumsum(inside, out=words_before[1:])
    worded = words_before[line_ends] > words_before[line_starts]
    lines = mix(range_hash(running, line_starts, line_ends - has_break) + rows.astype(np.uint64))[worded]
    n_lines = np.bincount(rows[worded], minlength=len(texts))
    distinct = np.bincount(rows[worded][np.unique(lines, return_index=True)[1]], minlength=len(texts))
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": texts.per_text(inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_IS_SYMBOL[texts.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": per_group(np.cumsum(cover[:-1]) > 0, word_offsets),
    }


def _measured(docs: DataFrame, kept: Column) -> DataFrame:
    """Column ``kept`` of each row, its measurements and its failure bits."""
    rows = docs.select(kept.alias("document"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["document"], *(T.StructField(name, T.LongType()) for name in MEASURES)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                values = measure(piece.column("text"))
                yield pa.record_batch([piece.column("document"), *(pa.array(values[m], pa.int64()) for m in MEASURES)], ["document", *MEASURES])

    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return rows.mapInArrow(run, schema).withColumn("failures", failures.cast("long"))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failures`` with a bit for each failed rule."""
    return _measured(docs, F.col("doc_id")).withColumnRenamed("document", "doc_id")


def passes(policy: Policy) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    return _measured(docs, F.struct("*")).where(passes(policy)).select("document.*")


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those it alone rejects.

    The ledger is first counted by its bits, so the rest works on at most 2 ** rules rows.
    """
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit")) for name in policy.rejecting)))
    each = counts.select("failures", "n", rules.alias("r")).select("failures", "n", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(
        total(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(F.col("failures") == F.col("bit")).alias("rejected_by_it_alone"),
    )
