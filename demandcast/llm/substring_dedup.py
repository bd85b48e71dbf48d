"""Repeated passages across a corpus, found by recompression.

Words are named by hashes. A first step names runs of one word, further rounds
name pairs of neighbours; which neighbours pair depends on their names alone,
so equal text gets equal names everywhere but for a margin at its ends. Every
passage of ``window`` words picks the longest name that lies surely inside it.
If no second place in the corpus picks that name, no copy of the passage
exists. What is left, little more than the true repeats, is verified passage
by passage, which also tells which place comes first.

Chunks of documents ask each question once, in packed blocks, of the part of
the corpus table that holds the hash, so frequent text weighs no more than
rare text, and get the answers back by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_corpus

WINDOW_WORDS = 20
ROUNDS = 5
CHUNK_BYTES = 4_000_000
PART_BYTES = 32_000_000
LAST = np.iinfo(np.int64).max
ANSWERS = "part bigint, chunk bigint, answers binary"


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A name for the pair of two names."""
    x = (a ^ a >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(b).astype(np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


@dataclass
class Names:
    """High-level names of a chunk and the range of them that lies surely inside each passage."""

    names: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    sizes: np.ndarray


def recompress(words: np.ndarray, document: np.ndarray, starts: np.ndarray, window: int, rounds: int = ROUNDS) -> Names:
    """Name runs, then pairs in ``rounds`` rounds, and follow the passages that begin at ``starts``.

    Whether the outermost run or an unpaired outermost name continues outside
    of a passage differs from copy to copy, so those are left out.
    """
    joined = np.concatenate(([False], (words[1:] == words[:-1]) & (document[1:] == document[:-1])))
    heads = np.flatnonzero(~joined)
    run = np.cumsum(~joined) - 1
    sizes = np.diff(np.append(heads, len(words)))
    names, document = np.where(sizes > 1, mix(words[heads], sizes), words[heads]), document[heads]
    first, stop = run[starts] + 1, run[starts + window - 1]
    for turn in range(rounds):
        right = (mix(names, turn + 1) & np.uint64(1)).astype(bool)
        padded = np.append(right, False)
        first = first + padded[np.minimum(first, len(names))]
        stop = stop - ~padded[np.maximum(stop - 1, 0)]
        second = np.concatenate(([False], ~right[:-1] & right[1:] & (document[1:] == document[:-1])))
        place = np.append(np.cumsum(~second) - 1, len(names) - second.sum())
        empty = first >= stop
        first, stop = place[np.minimum(first, len(names))], place[np.maximum(stop - 1, 0)] + 1
        stop[empty] = first[empty]
        heads = np.flatnonzero(~second)
        paired = np.append(second, False)[heads + 1]
        follower = np.minimum(heads + 1, len(names) - 1)
        names = np.where(paired, mix(names[heads], names[follower]), names[heads])
        sizes = sizes[heads] + np.where(paired, sizes[follower], 0)
        document = document[heads]
    return Names(names, first, stop, sizes)


def pick_names(found: Names) -> np.ndarray:
    """For each passage the position of its longest sure name, ties by name; -1 if it has none."""
    rank = np.empty(len(found.names), np.int64)
    order = np.lexsort((found.names, found.sizes))
    new = np.concatenate(([True], found.names[order][1:] != found.names[order][:-1]))
    rank[order] = np.cumsum(new)
    best = rank * 2**31 - np.arange(len(rank))  # of equal names the first
    count = found.stop - found.first
    picked = np.full(len(count), -1, np.int64)
    width, levels = 1, best
    while (count >= width).any():
        own = np.flatnonzero((count >= width) & (count < 2 * width))
        top = np.maximum(levels[found.first[own]], levels[found.stop[own] - width])
        picked[own] = -top % 2**31
        levels = np.append(np.maximum(levels[:-width], levels[width:]), levels[len(levels) - width:]) if len(levels) > width else levels
        width *= 2
    return picked


class Chunk:
    """The words of some documents in ascending order, and the passages among them."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        self.docs, self.window = docs, window
        numbers: dict[bytes, int] = {}
        self.texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in docs.column("text").to_pylist()]
        self.counts = np.array([len(t) for t in self.texts], np.int64)
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for t in self.texts for w in t), np.int64, self.counts.sum())
        self.words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[codes]
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        self.starts = np.flatnonzero(np.arange(len(codes)) + window <= ends)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different picked names, in how many places each is, and which one each passage has (-1: none)."""
        found = recompress(self.words, self.document, self.starts, self.window)
        picked = pick_names(found)
        places, own = np.unique(picked[picked >= 0], return_inverse=True)
        names, name, counts = np.unique(found.names[places], return_inverse=True, return_counts=True)
        which = np.full(len(picked), -1, np.int64)
        which[picked >= 0] = name[own]
        return names, counts, which

    def passages(self, starts: np.ndarray) -> np.ndarray:
        """A hash of the ``window`` words from each start on."""
        whole, done, power, size = None, 0, self.words, 1
        while size <= self.window:
            if self.window & size:
                part = power[np.minimum(starts + done, len(power) - 1)]
                whole = part if whole is None else mix(whole, part)
                done += size
            power, size = mix(power, np.roll(power, -size)), 2 * size
        return whole if whole is not None else np.zeros(0, np.uint64)


def parted(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups hashes by the part they belong to, and the groups' edges."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _questions(chunk: int, hashes: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    order, edges = parted(hashes, parts)
    hashes, values = hashes[order].astype("<u8"), values[order].astype("<i8")
    there = np.flatnonzero(np.diff(edges)).tolist()
    cut = lambda data: pa.array([data[edges[p]:edges[p + 1]].tobytes() for p in there], pa.binary())
    return pa.table([pa.array(there, pa.int64()), pa.array([chunk] * len(there), pa.int64()), cut(hashes), cut(values)],
                    ["part", "chunk", "hashes", "values"])


def _answered(answers: pa.Table, first: int, hashes: np.ndarray, parts: int) -> np.ndarray:
    """Yes or no for each of ``hashes``, from the answers of parts ``first`` on."""
    own = sorted((p, a) for p, a in zip(answers.column("part").to_pylist(), answers.column("answers").to_pylist())
                 if first <= p < first + parts)
    found = np.empty(len(hashes), bool)
    found[parted(hashes, parts)[0]] = np.frombuffer(b"".join(a for _, a in own), np.uint8).astype(bool)
    return found


def _reply(judge):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("hashes").to_pylist()
        hashes = np.frombuffer(b"".join(asked), "<u8")
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), "<i8")
        sizes = np.array([len(a) // 8 for a in asked])
        _, place = np.unique(hashes, return_inverse=True)
        yes = judge(place, values, np.repeat(table.column("chunk").to_numpy(), sizes)).astype(np.uint8)
        ends = np.cumsum(sizes)
        data = [yes[e - n:e].tobytes() for e, n in zip(ends, sizes)]
        return pa.table([table.column("part"), table.column("chunk"), pa.array(data, pa.binary())], ["part", "chunk", "answers"])

    return run


def is_shared(place: np.ndarray, counts: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Whether a name is in two or more places of the corpus."""
    return (np.bincount(place, counts) > 1)[place]


def is_later(place: np.ndarray, doc_ids: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Whether another chunk has the passage in an earlier document."""
    order = np.lexsort((chunk, doc_ids, place))
    later = np.concatenate(([False], place[order][1:] == place[order][:-1]))
    found = np.empty(len(place), bool)
    found[order] = later
    return found


def _candidates(own: Chunk, answers: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of passages that may repeat, their different hashes, where in the chunk each is first, and which each start has."""
    names, _, which = own.anchors()
    shared = np.append(_answered(answers, 0, names, parts), True)
    starts = own.starts[shared[which]]
    different, first, place = np.unique(own.passages(starts), return_index=True, return_inverse=True)
    return starts, different, first, place


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: the text without passages that occur earlier.

    A word goes if a passage of ``window`` words around it also begins earlier:
    in a document of smaller doc_id or further up in the same one. Words are
    what ASCII white space divides; ``kept`` joins them by single spaces. The
    doc_id is an integer; rows without one come last, and rows with the same
    one in a fixed order. A null text has no words.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    chunks, parts = size // CHUNK_BYTES + 1, size // PART_BYTES + 1
    row = F.monotonically_increasing_id()
    spread = docs.select(
        F.pmod(F.xxhash64(row), F.lit(chunks)).alias("chunk"), row.alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
    ).repartition("chunk")
    asks = "part bigint, chunk bigint, hashes binary, values binary"

    def ask_names(table: pa.Table) -> pa.Table:
        names, counts, _ = Chunk(table, window).anchors()
        return _questions(table.column("chunk")[0].as_py(), names, counts, parts)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Chunk(table, window)
        starts, different, first, _ = _candidates(own, answers, parts)
        ids = own.docs.column("doc_id").fill_null(LAST).to_numpy()
        asked = _questions(table.column("chunk")[0].as_py(), different, ids[own.document[starts[first]]], parts)
        return asked.set_column(0, "part", pa.array(asked.column("part").to_numpy() + parts))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Chunk(table, window)
        starts, different, first, place = _candidates(own, answers, parts)
        repeats = np.ones(len(starts), bool)
        repeats[first] = _answered(answers, parts, different, parts)
        change = np.zeros(len(own.words) + window + 1, np.int64)
        np.add.at(change, starts[repeats], 1)
        np.add.at(change, starts[repeats] + window, -1)
        gone = np.cumsum(change)[:len(own.words)] > 0
        ends = np.cumsum(own.counts)
        removed = np.bincount(own.document[gone], minlength=len(own.counts)).astype(np.int64)
        kept = []
        for words, end, n in zip(own.texts, ends.tolist(), removed.tolist()):
            if n:
                words = [w for w, g in zip(words, gone[end - len(words):end].tolist()) if not g]
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.table([own.docs.column("doc_id"), pa.array(own.counts), pa.array(removed), pa.array(kept, pa.string())],
                        ["doc_id", "n_words", "n_removed", "kept"])

    grouped = spread.groupBy("chunk")
    names = grouped.applyInArrow(ask_names, asks).groupBy("part").applyInArrow(_reply(is_shared), ANSWERS)
    passages = (
        grouped.cogroup(names.groupBy("chunk")).applyInArrow(ask_passages, asks)
        .groupBy("part").applyInArrow(_reply(is_later), ANSWERS)
    )
    return grouped.cogroup(names.union(passages).groupBy("chunk")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words that an earlier place of the corpus has, and digest what is left."""
    found = repeated_passages(read_corpus(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
