"""Near-duplicate documents by SimHash, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments, each read as a word of the
perfect (23, 12) Golay code. A word's keys are its nearest codeword and, where
that is three bits away, the five codewords at four bits. Two words that
differ in at most two bits always share a key. Fingerprints at most four bits
apart have at least two segments with at most two errors each, so they share a
pair of keys for some pair of segments: grouping by those pairs finds every
link, and comparing the full fingerprints leaves only true ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import free_name, read_corpus, slices, written
from demandcast.llm.components import connected_components
from demandcast.session import new_run_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Runs of equal keys up to this length are compared by shifting whole columns.
SHORT_RUN = 24


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    stops = (ends[shingle - 1:] - 1).tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 8192):
        hashes = [digest(view[a:b], SEED) for a, b in zip(starts[at:at + 8192], stops[at:at + 8192])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the single bits, and for each remainder the error patterns that lead to its keys (-1: none)."""
    single = np.array([_remainder(1 << bit) for bit in range(23)])
    errors = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    errors[0, 0], filled[0] = 0, 1
    for weight in (1, 2, 3, 4):
        for bits in combinations(range(23), weight):
            rest = int(np.bitwise_xor.reduce(single[list(bits)]))
            if weight < 4 or bin(int(errors[rest, 0])).count("1") == 3:
                errors[rest, filled[rest]] = sum(1 << b for b in bits)
                filled[rest] += 1
    return single, errors


class GolayKeys:
    """Key pairs of fingerprints, from two small tables."""

    def __init__(self):
        single, self.errors = golay_tables()
        half = np.arange(4096)
        fold = lambda bits: np.bitwise_xor.reduce([np.where(half >> i & 1, s, 0) for i, s in enumerate(bits)])
        self.low, self.high = fold(single[:12]), fold(single[12:])

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Up to six 12-bit codeword numbers per word; -1 where there are fewer."""
        errors = self.errors[self.low[words & 4095] ^ self.high[words >> 12]]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)

    def __call__(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys, and the fingerprint each belongs to."""
        bits = prints.view(np.uint64)
        parts = [self.segment((bits >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
        keys, owners = [], []
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            x, y = parts[i][:, :, None], parts[j][:, None, :]
            there = (x >= 0) & (y >= 0)
            keys.append((pair << 24 | x << 12 | y)[there])
            owners.append(np.broadcast_to(prints[:, None, None], there.shape)[there])
        return np.concatenate(keys), np.concatenate(owners)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys_of = GolayKeys()
    for batch in slices(batches, 4096):
        keys, prints = keys_of(batch.column(0).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(prints)], ["key", "print"])


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64))


def _spanning_links(prints: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that belong together, at most one for each."""
    found, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _differ(rest, np.full(1, one)) <= most
            if near.any():
                hit = rest[near]
                found.append((np.full(len(hit), one), hit))
                queue.extend(hit)
                rest = rest[~near]
    return found


def links_of_sorted(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """True links among rows with equal keys; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    found = [(prints[:0], prints[:0])]
    for at in np.flatnonzero(sizes > SHORT_RUN):
        found += _spanning_links(prints[starts[at]:starts[at] + sizes[at]], most)
    short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes)
    keys, prints = keys[short], prints[short]
    for shift in range(1, SHORT_RUN):
        same = np.flatnonzero(keys[shift:] == keys[:-shift]) if len(keys) > shift else []
        if not len(same):
            break
        a, b = prints[same], prints[same + shift]
        near = _differ(a, b) <= most
        found.append((a[near], b[near]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _find_links(most: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links():
            a, b = links_of_sorted(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]), most)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            last = held[-1][0][-1] if held else keys[-1]
            if keys[-1] != last and sum(len(x[0]) for x in held) > 200_000:
                cut = int(np.searchsorted(keys, last, "right"))
                held.append((keys[:cut], prints[:cut]))
                yield links()
                held = []
                keys, prints = keys[cut:], prints[cut:]
            if len(keys):
                held.append((keys, prints))
        if held:
            yield links()

    return find


def link_fingerprints(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints of column ``print`` at most ``most`` (up to 4) bits apart."""
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits, not {most}")
    keyed = prints.select("print").mapInArrow(_emit_keys, "key int, print bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_find_links(most), "a bigint, b bigint")


def _fingerprint_batches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            kept = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(prints.view(np.int64))], ["row_id", "doc_id", "print"])

    return run


def group_near_copies(rows: DataFrame, work: str, shingle: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``row_id, doc_id, text``.

    Returns ``row_id, doc_id, print, component_id, keep_row``: the smallest
    doc_id reachable over links (nulls last), and the row that holds it.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    marked = written(
        rows.select("row_id", "doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(_fingerprint_batches(shingle), f"row_id bigint, doc_id {id_type}, print bigint"),
        f"{work}/prints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first")
    distinct = written(marked.groupBy("print").agg(first), f"{work}/distinct")
    roots = connected_components(link_fingerprints(distinct, most), work)
    rooted = written(
        distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first", F.coalesce("root", "print").alias("root")),
        f"{work}/rooted",
    )
    best = written(rooted.groupBy("root").agg(F.min("first").alias("best")), f"{work}/best")
    groups = written(
        rooted.join(best, "root").select(
            "print", F.col("best.doc_id").alias("component_id"), F.col("best.row_id").alias("keep_row")
        ),
        f"{work}/groups",
    )
    return marked.join(groups, "print")


def find_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    A text of fewer words than a shingle is hashed whole; one without words,
    null included, has fingerprint zero and is linked like any other.
    """
    work = new_run_folder(docs.sparkSession, "simhash")
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    return group_near_copies(rows, work, shingle, most).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-copy group, the one of smallest doc_id; columns unchanged."""
    work = new_run_folder(docs.sparkSession, "simhash")
    row = free_name(docs, "row_id")
    staged = written(docs.withColumn(row, F.monotonically_increasing_id()), f"{work}/staged")
    groups = group_near_copies(staged.select(F.col(row).alias("row_id"), "doc_id", "text"), work, shingle, most)
    stays = groups.where("row_id = keep_row").select(F.col("row_id").alias(row))
    return staged.join(stays, row, "left_semi").select(docs.columns)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document of the corpus and name its near-copy group."""
    return find_near_copies(read_corpus(spark, tables_dir))
