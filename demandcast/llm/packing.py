"""Packing documents into fixed-length training sequences.

Only how many pieces have each length matters for the plan, so it is made from
a table of at most ``capacity`` counts, however large the corpus is. Large
lengths are rounded up within groups of equally many pieces; the best mix of
sequence patterns over these few sizes is a small linear program, solved by
column generation. The real pieces then take the places of their rounded
sizes, and small pieces fill what is left by best fit. The plan names ranges
of pieces of one length, and each task looks its own pieces up in it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.common import read_corpus, slices, with_fields, written
from demandcast.llm.tokens import encoder, tokenizer_path
from demandcast.session import new_run_folder

CAPACITY = 2048
END_ID = 0
SIZE_GROUPS = 64
#: Pieces over such a share of a sequence count as large; the one that gives the fewest sequences is used.
LARGE = (0.25, 0.34, 0.5)
TEXTS_AT_ONCE = 1024


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size should be in a sequence for the highest total worth."""
    value = np.zeros(capacity + 1)
    taken = np.zeros((len(sizes), capacity + 1), np.int64)
    for i, (size, one) in enumerate(zip(sizes, worth)):
        before = value.copy()
        for copies in range(1, capacity // size + 1):
            room = copies * size
            better = before[:capacity + 1 - room] + copies * one
            gain = better > value[room:] + 1e-12
            value[room:][gain] = better[gain]
            taken[i, room:][gain] = copies
    pattern, left = np.zeros(len(sizes), np.int64), capacity
    for i in range(len(sizes) - 1, -1, -1):
        pattern[i] = taken[i, left]
        left -= pattern[i] * sizes[i]
    return pattern


def best_mix(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how many sequences of each cover ``demand`` with the fewest, fractions allowed."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern = best_pattern(sizes, worth, capacity)
        if worth @ pattern <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = pattern
    return basis.astype(np.int64), np.maximum(np.linalg.solve(basis, demand), 0)


class SequencePlan:
    """Runs of sequences that hold pieces of the same lengths, and which pieces they take."""

    def __init__(self, counts: np.ndarray, capacity: int, large: float, groups: int = SIZE_GROUPS):
        self.capacity = capacity
        self.left = counts.astype(np.int64).copy()
        self.next = np.zeros(capacity + 1, np.int64)
        #: By free room: runs as [sequences, [(length, first piece, pieces in each sequence)]].
        self.runs: dict[int, list[tuple[int, list]]] = defaultdict(list)
        self.open = np.zeros(capacity + 1, np.int64)
        self._place_large(large, groups)
        for length in range(capacity, 0, -1):
            self._best_fit(length)
        self.sequences = sum(n for runs in self.runs.values() for n, _ in runs)

    def _put(self, room: int, sequences: int, items: list) -> None:
        if sequences:
            self.runs[room].append((sequences, items))
            self.open[room] += 1

    def _take(self, length: int, pieces: int) -> int:
        first = int(self.next[length])
        self.next[length] += pieces
        self.left[length] -= pieces
        return first

    def _place_large(self, large: float, groups: int) -> None:
        lengths = np.arange(self.capacity - 1, int(self.capacity * large), -1)
        ends = np.cumsum(self.left[lengths])
        if not len(ends) or not ends[-1]:
            return
        edges = np.unique(np.linspace(0, ends[-1], groups + 1).astype(np.int64))
        sizes = lengths[np.searchsorted(ends, edges[:-1], "right")]
        patterns, amounts = best_mix(sizes, np.diff(edges).astype(float), self.capacity)
        at, stop = edges[:-1].copy(), edges[1:]
        for pattern, sequences in zip(patterns.T, np.floor(amounts + 1e-9).astype(np.int64).tolist()):
            slots = [g for g in np.flatnonzero(pattern) for _ in range(pattern[g])]
            for g in set(slots):
                sequences = min(sequences, int(stop[g] - at[g]) // int(pattern[g]))
            slots = slots[:-1]  # the smallest is left to best fit, which also uses what rounding has left free
            if sequences <= 0 or not slots:
                continue
            starts = []
            for g in slots:
                starts.append(int(at[g]))
                at[g] += sequences
            done = 0
            while done < sequences:  # as long as every slot stays within one length
                kinds = [int(np.searchsorted(ends, s + done, "right")) for s in starts]
                same = min(sequences - done, *(int(ends[k]) - s - done for k, s in zip(kinds, starts)))
                own = [int(lengths[k]) for k in kinds]
                self._put(self.capacity - sum(own), same, [(n, self._take(n, same), 1) for n in own])
                done += same

    def _best_fit(self, length: int) -> None:
        while pieces := int(self.left[length]):
            fits = np.flatnonzero(self.open[length:])
            if len(fits):
                room = length + int(fits[0])
                sequences, items = self.runs[room].pop()
                self.open[room] -= 1
            else:
                room, items = self.capacity, []
                sequences = -(-pieces // (room // length))
            each = room // length
            full = min(sequences, pieces // each)
            if full:
                self._put(room - each * length, full, [*items, (length, self._take(length, full * each), each)])
                rest = pieces - full * each
            else:
                rest = pieces
            items = [(n, first + full * k, k) for n, first, k in items]
            if full < sequences and 0 < rest < each:
                self._put(room - rest * length, 1, [*items, (length, self._take(length, rest), rest)])
                items, full = [(n, first + k, k) for n, first, k in items], full + 1
            self._put(room, sequences - full, items)

    def table(self) -> dict[str, np.ndarray]:
        """Ranges of pieces, sorted by length and first piece, with where the first goes."""
        rows, sequence = [], 0
        for sequences, items in (run for runs in self.runs.values() for run in runs):
            offset = 0
            for length, first, each in items:
                rows.append((length, first, each, sequence, offset))
                offset += length * each
            sequence += sequences
        columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return dict(zip(("length", "first", "each", "sequence", "offset"), columns))


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> SequencePlan:
    """The shortest plan for ``counts[n]`` pieces of each length n up to ``capacity``."""
    return min((SequencePlan(counts, capacity, large) for large in LARGE), key=lambda p: p.sequences)


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    first = total % capacity
    return [first] * (first > 0) + [capacity] * (total // capacity)


def _cut(path: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(path).encode_batch, TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in slices(batches, TEXTS_AT_ONCE):
            ids, counts = encode(batch.column("text"))
            rows, at = [], 0
            for row, n in enumerate(counts.tolist()):
                own = ids[at:at + n].tobytes() + end_id.to_bytes(4, "little")
                at, start = at + n, 0
                for piece, length in enumerate(cut_lengths(n + 1, capacity)):
                    data = own[4 * start:4 * (start + length)]
                    rows.append((row, piece, start, length, zlib.crc32(data), part, seen[length], data if with_ids else None))
                    seen[length] += 1
                    start += length
            columns = list(zip(*rows))
            kinds = [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), *map(pa.array, columns[1:7], kinds)]
                + [pa.array(columns[7], pa.binary())] * with_ids,
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids,
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Where each piece of each document goes, in about as few sequences as possible.

    A document is its ids and ``end_id``; a null text has only that. One longer
    than ``capacity`` is cut into full pieces after a shorter first one. Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and with
    ``with_ids`` the ids as little-endian unsigned 32-bit integers. Sequences
    have no gaps. Repeated rows are packed each.
    """
    work = new_run_folder(docs.sparkSession, "packing")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    pieces = written(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(_cut(tokenizer, end_id, capacity, with_ids), fields + ", ids binary" * with_ids),
        f"{work}/pieces",
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(
        pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))),
        f"{work}/parts",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n
    plan = plan_sequences(counts, capacity).table()
    sent = docs.sparkSession.sparkContext.broadcast(plan)
    ranked = pieces.join(parts.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("earlier"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        key = plan["length"] << 48 | plan["first"]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            row = np.searchsorted(key, length << 48 | nth, "right") - 1
            sequence, within = np.divmod(nth - plan["first"][row], plan["each"][row])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(plan["sequence"][row] + sequence),
                 pa.array(plan["offset"][row] + within * length)],
                [*columns, "sequence_id", "offset"],
            )

    schema = with_fields(ranked.select(columns), sequence_id=T.LongType(), offset=T.LongType())
    return ranked.select(*columns, "nth").mapInArrow(place, schema)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into training sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir), tokenizer_path())
