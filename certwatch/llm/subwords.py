"""Byte-level BPE over a corpus, encoding each distinct word once.

Words (with the white space before them) are shuffled instead of texts:

1. Documents are gathered in blocks. A block lists its distinct words and holds each
   document as positions in that list.
2. The lists are dealt out by word. Whoever receives a word encodes it once and answers every block that has it.
3. Each block is joined with its answers and its documents' ids are put together by position.

Positions, little more than one byte for each word of text, are stored once, bucketed by block, and read where
they are joined; only the lists and answers are shuffled, compressed to a few bytes for each distinct word of a
block. No task holds more than one block and its share of the distinct words.

Decoding joins ids with the table of token bytes, which is as large as the vocabulary and no larger.

Null texts count as empty; null and repeated document ids are kept row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from certwatch.llm.staging import new_folder
from certwatch.llm.textbytes import Texts, pieces, range_hash, spread

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 48_000_000
ROWS = "block string, owner int, codes binary, words binary, sizes binary, doc_ids array<{id}>"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers under 2 ** 32, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class _Block:
    """Distinct words of one block in the order they first appear."""

    def __init__(self):
        self.name, self.size = uuid.uuid4().hex, 0
        self.hashes, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.words: list[bytes] = []

    def codes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the word list of every word, and how many words each text has."""
        starts, ends, units = texts.units()
        hashes, first, inverse = np.unique(range_hash(texts.running_hash(), starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[place] != hashes) if len(self.hashes) else np.arange(len(hashes))
        new = new[np.argsort(first[new])]
        entries = self.entries[place] if len(self.hashes) else np.zeros(len(hashes), np.int64)
        entries[new] = len(self.words) + np.arange(len(new))
        data = texts.data.tobytes()
        self.words += [data[starts[k] : ends[k]] for k in first[new]]
        merged = np.append(self.hashes, hashes[new])
        order = np.argsort(merged, kind="stable")
        self.hashes, self.entries = merged[order], np.append(self.entries, entries[new])[order]
        self.size += len(data)
        return entries[inverse], np.diff(units)

    def lists(self, owners: int) -> Iterator[tuple]:
        """The words for each owner, told by their hash."""
        owner = np.zeros(len(self.words), np.int64)
        owner[self.entries] = (self.hashes % np.uint64(owners)).astype(np.int64)
        for k in range(owners):
            if len(own := np.flatnonzero(owner == k)):
                words = [self.words[i] for i in own]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                yield self.name, k, packed(np.diff(own, prepend=0)), zstandard.compress(b"".join(words), 3), packed(sizes), None


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("block", pa.string()), ("owner", pa.int32()), ("codes", pa.binary()), ("words", pa.binary()), ("sizes", pa.binary()), ("doc_ids", pa.list_(id_type))])


@lru_cache(1)
def _encoding(ranks: str):
    import tiktoken

    with open(ranks, "rb") as file:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


Batches = Iterable[pa.RecordBatch]


def _assemble(documents: pa.Table, answers: pa.Table) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of the documents of one block, from its words' ids."""
    found = [(np.cumsum(unpacked(row["codes"])), unpacked(row["sizes"]), unpacked(row["words"]).astype(np.int32)) for row in answers.to_pylist()]
    # A block of empty texts has no words.
    places, lengths, tokens = (np.concatenate(part) for part in zip((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)), *found, strict=True))
    begins, counts = np.zeros((2, len(places)), np.int64)
    begins[places], counts[places] = np.cumsum(lengths) - lengths, lengths
    id_type = documents.schema.field("doc_ids").type.value_type
    for batch in documents.to_batches(max_chunksize=1):
        row = batch.to_pylist()[0]
        codes = unpacked(row["codes"])
        words = np.concatenate([[0], np.cumsum(unpacked(row["sizes"]))])
        offsets = np.concatenate([[0], np.cumsum(counts[codes])])[words]
        ids = tokens[spread(begins[codes], counts[codes])]
        yield pa.record_batch([pa.array(row["doc_ids"], id_type), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], ["doc_id", "ids"])


def encode_corpus(docs: DataFrame, ranks: str, owners: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, by the ranks in a file that every worker can open under this path.

    ``owners`` is the number of shares of the distinct words; the session's shuffle partitions by default.
    """
    return _answered(docs, ranks, owners).applyInArrow(
        lambda documents, answers: pa.Table.from_batches(_assemble(documents, answers)), f"doc_id {_id_type(docs)}, ids array<int>"
    )


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """The same rows, stored in buckets by block, so that a join by block reads them in place.

    Only tables in the catalog have buckets; the entry is dropped as soon as the plan knows them, the files stay.
    """
    spark, name = blocks.sparkSession, f"blocks_{uuid.uuid4().hex}"
    blocks.write.option("path", new_folder(spark, "blocks")).option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def _answered(docs: DataFrame, ranks: str, owners: int | None) -> PandasCogroupedOps:
    """The documents of each block beside the ids of its words, ready to be put together."""
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ROWS.format(id=_id_type(docs))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, schema = _Block(), None
        for batch in batches:
            schema = _schema(batch.schema.field("doc_id").type)
            for piece in pieces(batch, "text"):
                codes, counts = block.codes(Texts(piece.column("text")))
                yield _rows([(block.name, -1, packed(codes), None, packed(counts), piece.column("doc_id").to_pylist())], schema)
                if block.size > BLOCK_BYTES:
                    yield from (_rows([row], schema) for row in block.lists(owners))
                    block = _Block()
        if block.words:
            yield from (_rows([row], schema) for row in block.lists(owners))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known, ids = _encoding(ranks), {}, []
        for batch in batches:
            for row in range(len(batch)):
                words, sizes = zstandard.decompress(batch.column("words")[row].as_py()), unpacked(batch.column("sizes")[row].as_py())
                ends = np.cumsum(sizes).tolist()
                found = []
                for start, end in zip([0, *ends], ends, strict=False):
                    word = words[start:end]
                    if (place := known.get(word)) is None:
                        place = known[word] = len(ids)
                        ids.append(np.array(encoding.encode_ordinary(word.decode("utf-8", "replace")), np.uint16 if encoding.n_vocab <= 65536 else np.uint32))
                    found.append(ids[place])
                answer = (batch.column("block")[row].as_py(), batch.column("owner")[row].as_py(), batch.column("codes")[row].as_py(), packed(np.concatenate(found)), packed(np.fromiter(map(len, found), np.int64, len(found))), None)
                yield _rows([answer], batch.schema)

    blocks = _bucketed(docs.mapInArrow(gather, rows), owners)
    answers = blocks.where("owner >= 0").repartition(owners, "owner").mapInArrow(encode, rows)
    return blocks.where("owner < 0").groupBy("block").cogroup(answers.groupBy("block"))


def _decode(batches: Batches, ranks: str) -> Iterator[pa.RecordBatch]:
    """Looks up each id in the table of token bytes, as many documents at once as keep the bytes under a few megabytes."""
    data, starts, sizes = _token_table(ranks)
    for batch in batches:
        lists = batch.column("ids")
        at, row = lists.offsets.to_numpy(), 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(at, at[row] + 500_000, "right")) - 1)
            ids = lists.values.slice(at[row], at[stop] - at[row]).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[at[row : stop + 1] - at[row]].astype(np.int64)
            text = data[spread(starts[ids], sizes[ids])]
            decoded = pa.Array.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(ends), pa.py_buffer(text)]).cast(pa.binary())
            part = batch.slice(row, stop - row)
            yield pa.record_batch([*part.columns, decoded], [*part.schema.names, "decoded"])
            row = stop


def decode_corpus(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, by a map-side join with the table of token bytes."""
    return encoded.mapInArrow(lambda batches: _decode(batches, ranks), ", ".join(f"{name} {kind}" for name, kind in encoded.dtypes) + ", decoded binary")


@lru_cache(1)
def _token_table(ranks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    with open(ranks, "rb") as file:
        table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    tokens = [table.get(k, b"") for k in range(max(table) + 1)]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _digest(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        digests = [sha256(ids[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
        texts = [sha256(text.as_buffer()).hexdigest() for text in batch.column("decoded")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at), pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, ranks: str, owners: int | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (little-endian unsigned 32-bit) and of the bytes decoded from them.

    Ids are decoded where they are put together, block by block, so that no text leaves the worker.
    """
    schema = f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _answered(docs, ranks, owners).applyInArrow(lambda documents, answers: pa.Table.from_batches(_digest(_decode(_assemble(documents, answers), ranks))), schema)
