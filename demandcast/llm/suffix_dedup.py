"""Strings of many bytes that occur more than once in a corpus, cut out everywhere.

Each string of ``window`` bytes has a key: the least hash of the short strings
in it. Neighbours mostly share their key and stay together as one piece. A piece
whose key occurs once, in one place of the piece, can't repeat; all others go to
the shard of their key, where equal strings meet. A shard that turns out large sorts its suffixes in
files, so that it may be much larger than memory (see ``suffix_sort``): neighbours that share a
whole window are repeats.

Equal pieces count once for each task that finds them, so a text with millions
of copies weighs no more than one per task. Documents travel compressed, some
hundred at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_corpus, slices, written
from demandcast.llm.suffix_sort import BLOCK, SuffixArray, blocks, stored
from demandcast.session import new_run_folder

WINDOW_BYTES = 200
#: Bytes whose hash can be the key of a window around them.
KEY_BYTES = 24
SHARD_BYTES = 4_000_000
WINDOWS_AT_ONCE = 1 << 20
#: Letters of a shard's text: its end, the end of a piece, and the bytes after those. UTF-8 has none above 0xF7.
END, GAP, FIRST_BYTE, LAST_BYTE, LETTERS = 0, 1, 2, 0xF8, 256
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass
class Chunk:
    """Some documents, one text after the other."""

    number: int
    ids: pa.Array
    ends: np.ndarray
    data: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Documents of a task as numbered chunks, the same ones whenever the task runs."""
    number = TaskContext.get().partitionId() << 33
    for batch in slices(batches):
        texts = batch.column("text")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        yield Chunk(number, batch.column("doc_id"), offsets[1:] - offsets[0], data)
        number += 1


def place_bits(window: int) -> int:
    """Bits for a place among the bytes that ``keys_of`` reads at once."""
    return (WINDOWS_AT_ONCE + window).bit_length()


def keys_of(data: np.ndarray, window: int) -> np.ndarray:
    """The key of the window that begins at each byte, and in its last ``place_bits`` where the key first is in the window."""
    size = min(KEY_BYTES, window)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)) if size >= 8 else data.astype(np.uint64)
    parts = [words[at:len(data) - size + 1 + at] for at in (range(0, size - 7, 8) if size >= 8 else range(size))]
    keys = parts[0] * np.uint64(0x9E3779B97F4A7C15)
    for part in parts[1:]:
        keys = (keys ^ keys >> np.uint64(32) ^ part) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(31)
    bits = np.uint64(place_bits(window))
    keys = keys >> bits << bits | np.arange(len(keys), dtype=np.uint64)
    count, width = window - size + 1, 1
    while 2 * width <= count:
        keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
    return np.minimum(keys[:len(keys) - count + width], keys[count - width:])


def pieces_of(chunk: Chunk, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first byte and number of windows of each run of windows with one key, within documents.

    The last array tells whether a run has its key in more than one place, as one that repeats itself does.
    """
    found, bits = [], np.uint64(place_bits(window))
    for at in range(0, max(len(chunk.data) - window + 1, 0), WINDOWS_AT_ONCE):
        placed = keys_of(chunk.data[at:at + WINDOWS_AT_ONCE + window - 1], window)
        keys = placed >> bits
        own = np.concatenate(([0], chunk.ends[(chunk.ends > at) & (chunk.ends < at + len(keys))] - at))
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        new[own] = True
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(keys)))
        parts = -(-sizes // window)  # a text that repeats itself can have one key for long
        first = np.repeat(np.cumsum(parts) - parts, parts)
        more = (np.arange(parts.sum()) - first) * window
        starts, sizes = np.repeat(starts, parts) + more, np.minimum(np.repeat(sizes, parts) - more, window)
        keys, starts = keys[starts], starts + at
        end = chunk.ends[np.searchsorted(chunk.ends, starts, "right")]
        sizes = np.minimum(sizes, end - window + 1 - starts)
        keys, starts, sizes = (a[sizes > 0] for a in (keys, starts, sizes))
        found.append((keys, starts, sizes, placed[starts - at] != placed[starts - at + sizes - 1]))
    if not found:
        return np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(a) for a in zip(*found))


def merged(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes the spans cover."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    return np.cumsum(change[:-1]) > 0


class Shard:
    """Pieces that may share windows, as one text in a file."""

    def __init__(self, window: int):
        self.window, self.digests, self.sizes, self.copies = window, [], [], []
        self.known: dict[bytes, int] = {}
        self.text, self.used = stored(1 << 20, np.uint8), 0

    def add(self, digest: bytes, piece: bytes | None) -> None:
        """Add a piece; one without text is a copy of a piece that comes along elsewhere."""
        at = self.known.setdefault(digest, len(self.known))
        if at == len(self.copies):
            self.copies.append(0)
            self.sizes.append(None)
        self.copies[at] += 1
        if piece is None or self.sizes[at] is not None:
            return
        if self.used + len(piece) + 2 > len(self.text):
            larger = stored(2 * (self.used + len(piece) + 2), np.uint8)
            for a, b in blocks(self.used):
                larger[a:b] = self.text[a:b]
            self.text = larger
        self.sizes[at] = self.used, len(piece)
        self.text[self.used:self.used + len(piece)] = np.minimum(np.frombuffer(piece, np.uint8), LAST_BYTE) + FIRST_BYTE
        self.used += len(piece) + 1
        self.text[self.used - 1] = GAP

    def repeats(self) -> Iterator[tuple[bytes, list[dict]]]:
        """Spans of each piece that windows cover which begin in more than one place."""
        text = self.text[:self.used + 1]
        text[-1] = END
        found = SuffixArray(text, LETTERS, self.window)
        again = stored(len(text), np.bool_)
        for at, stop in blocks(len(text)):
            order = found.order[at:stop + 1]
            same = np.flatnonzero(found.common[at:stop] >= self.window)
            again[order[same]] = True
            again[order[same + 1]] = True
        for (digest, (at, size)), copies in zip(zip(self.known, self.sizes), self.copies):
            windows = size - self.window + 1
            begins = np.arange(windows) if copies > 1 else np.flatnonzero(again[at:at + windows])
            if len(begins):
                first = np.flatnonzero(np.concatenate(([True], np.diff(begins) > self.window)))
                last = np.append(first[1:], len(begins)) - 1
                yield digest, [{"start": a, "stop": b + self.window} for a, b in zip(begins[first].tolist(), begins[last].tolist())]


def repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept`` for every row: the text as UTF-8 without repeated strings.

    A byte goes if a string of ``window`` bytes around it begins anywhere else,
    too, be it in the same document; the first one goes as well. ``spans`` are
    the bytes removed, ``kept`` what is left. A null text is empty, repeated
    rows are repeats of each other, other columns don't matter.
    """
    work = new_run_folder(docs.sparkSession, "suffix-dedup")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            keys, starts, sizes, again = pieces_of(chunk, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (keys.view(np.int64), np.full(len(keys), chunk.number), starts, sizes, again)],
                ["key", "chunk", "start", "size", "again"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.number]), pa.ListArray.from_arrays([0, len(chunk.ids)], chunk.ids),
                 pa.array([chunk.ends.tolist()], pa.list_(pa.int64())), pa.array([zstandard.compress(chunk.data.tobytes(), 3)])],
                ["chunk", "ids", "ends", "packed"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in slices(batches, 1):
            data = zstandard.decompress(batch.column("packed")[0].as_py())
            own = batch.column("pieces").flatten()
            keys, starts, sizes = (own.field(i) for i in range(3))
            texts = [data[a:a + n + window - 1] for a, n in zip(starts.to_pylist(), sizes.to_pylist())]
            digests = [md5(t).digest() for t in texts]
            times = []
            for d in digests:
                seen[d] = seen.get(d, 0) + 1
                times.append(seen[d])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([batch.column("chunk")[0].as_py()] * len(keys), pa.int64()), starts, pa.array(digests, pa.binary()),
                 pa.array([t if n == 1 else None for t, n in zip(texts, times)], pa.binary()), pa.array([n < 3 for n in times])],
                ["key", "chunk", "start", "digest", "piece", "sent"],
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(window)
        for batch in slices(batches, 4096):
            for digest, piece in zip(batch.column("digest").to_pylist(), batch.column("piece").to_pylist()):
                shard.add(digest, piece)
        rows = list(shard.repeats()) if shard.known else []
        for at in range(0, len(rows), BLOCK):
            digests, spans = zip(*rows[at:at + BLOCK])
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(spans, SPANS)], ["digest", "spans"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data = np.frombuffer(zstandard.decompress(batch.column("packed")[0].as_py()), np.uint8)
            ids, ends = batch.column("ids").flatten(), batch.column("ends").flatten().to_numpy()
            hits = batch.column("hits").flatten()
            spans = hits.field(1)
            begin = np.repeat(hits.field(0).to_numpy(), spans.value_lengths().to_numpy()) if len(hits) else np.zeros(0, np.int64)
            spans = spans.flatten()
            gone = merged(*(begin + spans.field(i).to_numpy() for i in (0, 1)), len(data)) if len(hits) else np.zeros(len(data), bool)
            yield cut_out(ids, ends, data, gone)

    anchors = written(docs.mapInArrow(name, "key bigint, chunk bigint, start bigint, size bigint, again boolean"), f"{work}/keys")
    shared = anchors.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("again").alias("again")).where("n > 1 OR again")
    wanted = anchors.join(shared, "key", "left_semi").groupBy("chunk").agg(F.collect_list(F.struct("key", "start", "size")).alias("pieces"))
    packed = docs.mapInArrow(pack, f"chunk bigint, ids array<{id_type}>, ends array<bigint>, packed binary")
    pieces = packed.join(wanted, "chunk").select("chunk", "packed", "pieces").mapInArrow(
        cut, "key bigint, chunk bigint, start bigint, digest binary, piece binary, sent boolean"
    )
    pieces = written(pieces, f"{work}/pieces")
    size = pieces.agg(F.sum(F.octet_length("piece")).alias("n")).first().n or 0
    repeats = pieces.where("sent").select("key", "digest", "piece").repartition(size // SHARD_BYTES + 1, "key").mapInArrow(
        judge, "digest binary, spans array<struct<start: bigint, stop: bigint>>"
    )
    hits = pieces.select("chunk", "start", "digest").join(repeats, "digest").groupBy("chunk").agg(
        F.collect_list(F.struct("start", "spans")).alias("hits")
    )
    return packed.join(hits, "chunk", "left").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    )


def cut_out(ids: pa.Array, ends: np.ndarray, data: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """One row per document, without the bytes that are ``gone``."""
    begins = np.append(0, ends[:-1])
    border = np.zeros(len(data) + 1, bool)
    border[begins] = border[ends] = True
    before = np.concatenate(([False], gone))
    after = np.append(gone, False)
    starts = np.flatnonzero(after & (~before | border))
    stops = np.flatnonzero(before & (~after | border))
    own = np.searchsorted(ends, starts, "right")
    spans = pa.StructArray.from_arrays([pa.array(starts - begins[own]), pa.array(stops - begins[own])], ["start", "stop"])
    edge = lambda counts: pa.array(np.append(0, counts).astype(np.int32))
    removed = np.append(0, np.cumsum(gone))
    kept_ends = ends - removed[ends]
    kept = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(np.append(0, kept_ends).astype(np.int32)), pa.py_buffer(data[~gone].tobytes())]
    )
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(ends - begins), pa.array(removed[ends] - removed[begins]),
         pa.ListArray.from_arrays(edge(np.searchsorted(starts, ends)), spans), kept],
        ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
    )


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that the corpus has more than once, and digest what is left."""
    return repeated_strings(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
