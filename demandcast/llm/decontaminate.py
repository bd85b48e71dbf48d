"""Benchmark text inside training documents, found through suffix arrays.

Each task builds suffix arrays over its share of the training text: the word
positions, sorted by the words that follow. Every suffix of the benchmark
items is then looked up by binary search, which gives all places that hold the
same ``window`` words. Chaining neighbouring finds gives the longest verbatim
match and its location. The benchmark is the query set: it goes to the tasks
in blocks of a fixed number of words, however large it is.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.common import free_name, read_corpus, slices, with_fields

WINDOW_WORDS = 10
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 500_000
#: Bytes by what they are in a word: ASCII letters in lower case, digits and all that isn't ASCII; the rest is space.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest_words", T.LongType()),
    T.StructField("longest_start", T.LongType()),
    T.StructField("longest_item", T.StringType()),
    T.StructField("longest_item_start", T.LongType()),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class QuerySet:
    """Word numbers and windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window, self.names = window, []
        self.numbers: dict[bytes, int] = {}
        places: dict[tuple[int, ...], list[int]] = defaultdict(list)
        self.item_of: list[int] = []
        self.start_of: list[int] = []
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if not words:
                continue
            size = min(window, len(words))
            for at in range(len(words) - size + 1):
                places[tuple(words[at:at + size])].append(len(self.item_of))
                self.item_of.append(len(self.names))
                self.start_of.append(at)
            self.item_of.append(-1)  # so that chains end with their item
            self.start_of.append(-1)
            self.names.append(name)
        self.windows = list(places)
        self.places = list(places.values())
        self.shortest = min(map(len, self.windows), default=window)
        self.low, self.high = (
            _keys(np.array([w + (fill,) * (window - len(w)) for w in self.windows], np.int64).reshape(-1, window))
            for fill in (0, 2**32 - 1)
        )


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings of the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def find_windows(words: np.ndarray, tests: QuerySet) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` where a test window occurs, and the window's number.

    ``words`` holds word numbers, 0 for a word that no item has and between
    documents. Suffixes that start with fewer known words than the shortest
    window can't match and are left out of the array.
    """
    unknown = np.append(np.flatnonzero(words == 0), len(words))
    at = np.arange(len(words))
    known = unknown[np.searchsorted(unknown, at)] - at
    live = at[known >= tests.shortest]
    padded = np.concatenate((words, np.zeros(tests.window, words.dtype)))
    ahead = np.arange(tests.window)
    rows = padded[live[:, None] + ahead] * (ahead < known[live][:, None])
    keys = _keys(rows)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = live[order], keys[order]
    first, last = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    counts = last - first
    window = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return suffixes[place], window


def judge_document(starts: np.ndarray, windows: np.ndarray, tests: QuerySet) -> dict:
    """Words hit, items found and the longest verbatim match of one document."""
    hits: set[int] = set()
    items: set[int] = set()
    longest = (0, 0, 0, 0)
    before: dict[int, int] = {}
    last = -2
    order = np.argsort(starts, kind="stable")
    pairs = zip(starts[order].tolist(), windows[order].tolist())
    for start, group in itertools.groupby(pairs, key=lambda x: x[0]):
        now: dict[int, int] = {}
        for _, w in group:
            size = len(tests.windows[w])
            hits.update(range(start, start + size))
            for place in tests.places[w]:
                items.add(tests.item_of[place])
                now[place] = max(size, before.get(place - 1, 0) + 1 if start == last + 1 else 0)
                if now[place] > longest[0]:
                    ahead = now[place] - size
                    longest = (now[place], start - ahead, tests.item_of[place], tests.start_of[place] - ahead)
        before, last = now, start
    return {
        "hits": sorted(hits), "items": sorted(tests.names[i] for i in items), "longest_words": longest[0],
        "longest_start": longest[1], "longest_item": tests.names[longest[2]], "longest_item_start": longest[3],
    }


def query_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> Iterator[QuerySet]:
    """The benchmark in blocks of about ``block_words`` words; at least one, which may be empty."""
    block, words, none = [], 0, True
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append((row[0] if row[0] is not None else "", row[1]))
        words += len(words_of(row[1]))
        if words >= block_words:
            yield QuerySet(block, window)
            block, words, none = [], 0, False
    if block or none:
        yield QuerySet(block, window)


def match_benchmark(docs: DataFrame, tests: QuerySet, column: str = "matches") -> DataFrame:
    """``docs`` with a struct column of what each whole text shares with ``tests``.

    ``hits`` are the positions of words inside an occurring window, ``items``
    the items with one, ``longest_*`` the longest verbatim match. A document
    without a match has empty arrays and 0 words; a null text has no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tests)  # at most BLOCK_WORDS words
    arrow = pa.struct([
        ("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
        ("longest_words", pa.int64()), ("longest_start", pa.int64()), ("longest_item", pa.string()),
        ("longest_item_start", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = sent.value
        number = tests.numbers.get
        held: list[tuple[pa.RecordBatch, list[np.ndarray]]] = []

        def judged():
            texts = [words for _, own in held for words in own]
            ends = np.cumsum([len(t) + 1 for t in texts])
            joined = np.concatenate([np.append(t, 0) for t in texts])
            found, windows = find_windows(joined, tests)
            owner = np.searchsorted(ends, found, "right")
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(texts) + 1))
            results = []
            for i, words in enumerate(texts):
                own = order[cuts[i]:cuts[i + 1]]
                result = {"n_words": len(words), "hits": [], "items": [], "longest_words": 0}
                if len(own):
                    result |= judge_document(found[own] - (ends[i] - len(words) - 1), windows[own], tests)
                results.append(result)
            for batch, own in held:
                part, results = results[:len(own)], results[len(own):]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, arrow)], [*batch.schema.names, column])
            held.clear()

        size = 0
        for batch in slices(batches):
            own = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                own.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
            if own:
                held.append((batch, own))
                size += sum(map(len, own))
            if size > SHARD_WORDS:
                yield from judged()
                size = 0
        if held:
            yield from judged()

    return docs.mapInArrow(run, with_fields(docs, **{column: MATCHES}))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a window of any benchmark item, columns unchanged."""
    column = free_name(docs, "matches")
    kept = docs
    for tests in query_blocks(benchmark, window):
        kept = match_benchmark(kept, tests, column).where(F.size(f"{column}.hits") == 0).select(docs.columns)
    return kept


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated`` and the longest match for every row of ``docs``."""
    found = docs.select("doc_id", "text")
    names = []
    for i, tests in enumerate(query_blocks(benchmark, window)):
        names.append(f"matches_{i}")
        found = match_benchmark(found, tests, names[-1])
    union = lambda field: F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{n}.{field}" for n in names]))))
    longest = F.greatest(*[F.struct(*[f"{n}.{f}" for f in MATCHES.names[3:]]) for n in names]) if names[1:] else F.col(names[0])
    return found.select(
        "doc_id", F.col(f"{names[0]}.n_words"), F.size(union("hits")).cast("bigint").alias("n_hit"),
        union("items").alias("items"), *[longest[f].alias(f) for f in MATCHES.names[3:]],
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items",
        (F.col("n_hit") > 0).alias("contaminated"), *MATCHES.names[3:],
    )


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say for every document which benchmark items it holds, and how much of it they make up."""
    found = find_contamination(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256)).drop("items")
