"""Token ids in binary shards with constant-time access by document key.

A shard is two files: ``ids-N.bin``, the raw little-endian ids of its documents
one after another, and ``index-N.bin``, an Arrow file that leads from a key to
its ids. The index is a minimal perfect hash: each key has a slot of its own
among exactly as many slots as keys, and the slot holds a 32-bit fingerprint,
which tells strange keys, and the place of the document. Shards hold ascending,
disjoint key ranges. Folders may be of any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import read_corpus, slices
from demandcast.llm.tokens import encoder, tokenizer_path
from demandcast.session import new_run_folder

END_ID = 2
TEXTS_AT_ONCE = 1024
IDS_AT_ONCE = 4_000_000


def scramble(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


@dataclass
class PerfectHash:
    """Slots 0 to n-1 for n different keys.

    Level by level, keys that hash to a bit of their own take it and the others
    go on to the next level; a key's slot is the number of set bits before its
    own. ``words`` holds the levels' bits, ``before`` the set bits before each
    word, ``edges`` where levels begin.
    """

    words: np.ndarray
    before: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        parts, edges, rest = [], [0], keys
        while len(rest):
            size = 64 * (len(rest) // 48 + 1)
            place = (scramble(rest, len(parts)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            edges.append(edges[-1] + size)
            rest = rest[~alone[place]]
        words = np.concatenate([np.zeros(0, "<u8"), *parts])
        bits = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(bits) - bits, np.array(edges, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; some slot or -1 for a key that wasn't given."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.edges[:-1], self.edges[1:])):
            place = (scramble(keys[open_], level) % np.uint64(stop - start)).astype(np.int64) + start
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[place >> 6] + below)[hit]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (scramble(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class Shard:
    """One shard, opened for reading: ids by key, or all documents in order."""

    def __init__(self, folder: str, number: int):
        store, path = _open(folder)
        self.file = store.open_input_file(f"{path}/ids-{number:06d}.bin")
        with store.open_input_file(f"{path}/index-{number:06d}.bin") as f:
            row = pa.ipc.open_file(f).read_all().to_pylist()[0]
        part = lambda name, kind="<i8": np.frombuffer(row[name], kind)
        self.kind = row["kind"]
        self.keys, self.ends = part("keys"), part("ends")
        self.hash = PerfectHash(part("words", "<u8"), part("before"), part("edges"))
        self.prints, self.first, self.copies = part("prints", "<u4"), part("first"), part("copies")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document number of each key and how many share it; 0 for keys that aren't there."""
        slots = self.hash.slots(keys)
        if not len(self.prints):
            return slots, np.zeros(len(keys), np.int64)
        there = (slots >= 0) & (self.prints[slots] == fingerprints(keys))
        return self.first[slots], np.where(there, self.copies[slots], 0)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents numbered ``first`` to ``last - 1``."""
        width = np.dtype(self.kind).itemsize
        start = int(self.ends[first - 1]) if first else 0
        return np.frombuffer(self.file.read_at(width * (int(self.ends[last - 1]) - start), width * start), self.kind)

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document with this key, usually one."""
        first, copies = self.find(np.array([key], np.int64))
        return [self.read(i, i + 1) for i in range(int(first[0]), int(first[0] + copies[0]))]


def _write_shards(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"
        number = TaskContext.get().partitionId()
        store, path = _open(folder)
        attempt = f"{path}/attempt-{uuid.uuid4().hex}"
        keys, lengths = [], []
        with store.open_output_stream(f"{attempt}-ids") as out:
            for batch in slices(batches, TEXTS_AT_ONCE):
                ids, counts = encode.encode_batch(batch.column("text"))
                out.write(np.insert(ids, np.cumsum(counts), end_id).astype(kind).tobytes())
                keys.append(batch.column("doc_id").cast(pa.int64()))
                lengths.append(counts + 1)
        if not keys:
            store.delete_file(f"{attempt}-ids")
            return
        column = pa.chunked_array(keys)
        nulls = column.null_count  # they come first and can only be read in order
        known = column.drop_null().to_numpy()
        different, first, copies = np.unique(known, return_index=True, return_counts=True)
        table = PerfectHash.of(different)
        order = np.empty(len(different), np.int64)
        order[table.slots(different)] = np.arange(len(different))
        ends = np.cumsum(np.concatenate(lengths))
        index = {
            "kind": kind, "keys": known.astype("<i8").tobytes(), "ends": ends.astype("<i8").tobytes(),
            "words": table.words.tobytes(), "before": table.before.astype("<i8").tobytes(),
            "edges": table.edges.astype("<i8").tobytes(), "prints": fingerprints(different[order]).astype("<u4").tobytes(),
            "first": (first[order] + nulls).astype("<i8").tobytes(), "copies": copies[order].astype("<i8").tobytes(),
        }
        rows = pa.Table.from_pylist([index])
        with store.open_output_stream(f"{attempt}-index") as out, pa.ipc.new_file(out, rows.schema) as writer:
            writer.write_table(rows)
        store.move(f"{attempt}-index", f"{path}/index-{number:06d}.bin")
        store.move(f"{attempt}-ids", f"{path}/ids-{number:06d}.bin")
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([number], pa.int32()), "n_docs": [len(ends)], "n_ids": [int(ends[-1])],
            "first_key": pa.array([known[0] if len(known) else None], pa.int64()),
            "last_key": pa.array([known[-1] if len(known) else None], pa.int64()),
        })

    return run


class TokenStore:
    """A folder of shards and the table that lists them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.shards = spark.read.parquet(f"{folder}/shards")

    @classmethod
    def write(cls, docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> TokenStore:
        """Encode every row of ``docs``, whose ``doc_id`` is an integer, in ascending order of it.

        Each document ends with ``end_id``; a null text has only that. Rows
        with a null doc_id come first. Repeated ids are stored next to each
        other. A task that runs again replaces its shard by an equal one.
        """
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        schema = "shard int, n_docs bigint, n_ids bigint, first_key bigint, last_key bigint"
        ordered.mapInArrow(_write_shards(folder, tokenizer, end_id), schema).write.parquet(f"{folder}/shards")
        return cls(docs.sparkSession, folder)

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of the documents with this key: one index and one payload read."""
        rows = self.shards.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("shard").collect()
        return [ids for row in rows for ids in Shard(self.folder, row.shard).get(key)]

    def documents(self) -> DataFrame:
        """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files.

        ``start`` counts the ids of all documents before it. Every document
        with a key is looked up through its shard's index. The checksum is of
        the ids as little-endian unsigned 32-bit integers.
        """
        folder = self.folder
        before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
        based = self.shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist()):
                    shard = Shard(folder, number)
                    nulls = len(shard.ends) - len(shard.keys)
                    first, copies = shard.find(shard.keys)
                    new = np.concatenate(([True], shard.keys[1:] != shard.keys[:-1])) if len(shard.keys) else first > 0
                    runs = np.flatnonzero(new)
                    nth = np.arange(len(shard.keys)) - np.repeat(runs, np.diff(np.append(runs, len(shard.keys))))
                    if not (copies > nth).all():
                        raise ValueError(f"the index of shard {number} doesn't lead to all of its documents")
                    places = np.concatenate((np.arange(nulls), first + nth))
                    starts = np.concatenate(([0], shard.ends[:-1]))
                    yield from _checksums(shard, places, starts, nulls, base)

        return based.repartition("shard").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _checksums(shard: Shard, places: np.ndarray, starts: np.ndarray, nulls: int, base: int) -> Iterator[pa.RecordBatch]:
    at = 0
    while at < len(places):
        stop = max(at + 1, int(np.searchsorted(shard.ends, starts[at] + IDS_AT_ONCE, "right")))
        own = places[at:stop]
        low = int(own.min())
        ids = shard.read(low, int(own.max()) + 1).astype("<u4")
        begin, end = starts[own] - starts[low], shard.ends[own] - starts[low]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        keys = pa.array([None] * max(0, min(stop, nulls) - at) + shard.keys[max(0, at - nulls):max(0, stop - nulls)].tolist(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(base + starts[own]), pa.array(end - begin), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )
        at = stop


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards and list every document as the files hold it."""
    folder = new_run_folder(spark, "token-files")
    return TokenStore.write(read_corpus(spark, tables_dir), folder, tokenizer_path()).documents()
