"""Token ids in Parquet files laid out for selective reads.

Each row is a document: its id, its place, its number of tokens and the list of their ids.
Rows stand in ascending order of document id over all files, so that a range of
documents touches few row groups and pages. Ids are dictionary-encoded, which takes 16 bits for a
vocabulary of 50,000 before compression. Parquet's page indexes and statistics come with
Spark's writer, and counts can be read without the ids.

Null texts count as empty and hold the end id alone. A null document id comes first;
rows that repeat an id stand side by side. An empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.llm.textbytes import IS_WORD, Texts, ends_plainly, pieces, range_hash, spread

#: Bytes of a row group and of a page; a page is the least that a selective read decodes.
ROW_GROUP, PAGE = 32 << 20, 256 << 10
#: Distinct words a Python worker remembers before it starts afresh.
REMEMBERED = 3_000_000


class Encoder:
    """Token ids of whole texts; each distinct word is encoded once and remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Byte-level tokens are written with one character for each byte.
        self.lengths = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(self.tokenizer.get_vocab_size())], np.int64)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int64)
        self.offsets = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def together(self, text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of adjoining words, encoded as one text, and their number for each word; None if a token crosses a word's end."""
        ids = np.array(self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)[0].ids, np.int64)
        if len(ids) == 0 or ids.max() >= len(self.lengths):
            return None
        reached, ends = np.cumsum(self.lengths[ids]), np.cumsum(sizes)
        last = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[last] != ends).any():
            return None
        return ids.astype(np.int32), np.diff(last, prepend=-1)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # Words that start with white space and end plainly have the same tokens side by side as alone.
        plain = ~IS_WORD[data[starts]] & ends_plainly(data, ends)
        sizes = (ends - starts)[plain]
        joined = self.together(data[spread(starts[plain], sizes)].tobytes(), sizes) if plain.any() else None
        if joined:
            self.remember(hashes[plain], *joined)
            hashes, starts, ends = hashes[~plain], starts[~plain], ends[~plain]
        if len(hashes):
            words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends, strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            self.remember(hashes, np.fromiter((i for ids in found for i in ids), np.int32, counts.sum()), counts)

    def remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        entries = len(self.offsets) - 1 + np.arange(len(hashes))
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(counts))
        self.ids = np.append(self.ids, ids)
        merged = np.append(self.hashes, hashes)
        order = np.argsort(merged, kind="stable")
        self.hashes, self.entries = merged[order], np.append(self.entries, entries)[order]

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the offsets of each text's ids."""
        starts, ends, units = texts.units()
        hashes, first, inverse = np.unique(range_hash(texts.running_hash(), starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[place] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            self.learn(hashes[new], texts.data, starts[first[new]], ends[first[new]])
            place = np.searchsorted(self.hashes, hashes)
        entries = self.entries[place[inverse]] if len(hashes) else np.zeros(0, np.int64)
        begins = self.offsets[entries]
        sizes = self.offsets[entries + 1] - begins
        before = np.concatenate([[0], np.cumsum(sizes)])[units] + np.arange(len(units))
        ids = np.full(before[-1], end_id, np.int32)
        inside = np.ones(len(ids), bool)
        inside[before[1:] - 1] = False
        ids[inside] = self.ids[spread(begins, sizes)]
        return ids, before


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts with the tokenizer file and store their ids under ``path``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, offsets = encoder(tokenizer).encode(Texts(piece.column("text")), end_id)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield pa.record_batch([piece.column("doc_id"), pa.array(offsets[:-1] + written), pa.array(np.diff(offsets)), lists], ["doc_id", "place", "n_tokens", "ids"])
                written += len(ids)

    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(run, f"doc_id {id_type}, place long, n_tokens long, ids array<int>")
    tokens.select(F.spark_partition_id().alias("part"), "*").write.options(**{
        "compression": "zstd", "parquet.block.size": ROW_GROUP, "parquet.page.size": PAGE,
        "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20,
    }).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    Only the columns that are used are read. The starts take one number from each file.
    """
    tokens = spark.read.parquet(path)
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each file written: a few thousand at most, whatever they hold.
    totals = F.sort_array(F.collect_list(F.struct("part", "tokens")))
    before = parts.agg(totals.alias("t")).select(F.posexplode("t").alias("k", "p"), "t").select(
        F.col("p.part").alias("part"), F.expr("aggregate(slice(t, 1, k), 0L, (sum, x) -> sum + x.tokens)").alias("before")
    )
    return tokens.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    schema = ", ".join(f"{name} {kind}" for name, kind in tokens.dtypes if name != "ids") + ", ids_crc32 long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            kept = [name for name in batch.schema.names if name != "ids"]
            yield pa.record_batch([*(batch.column(name) for name in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    return tokens.mapInArrow(run, schema)
