"""Stupid-backoff language-model scores, counted over the whole corpus.

The n-grams of a chunk of documents are hashed and counted where the text is.
Each chunk sends every n-gram once to the count table's partition for its
hash, which adds the chunks up and answers with corpus counts; the join brings
the answers back to the chunk, where they are summed for each document. The
rows that travel are blocks of compressed numbers, and a frequent n-gram weighs
no more than a rare one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from demandcast.llm.common import read_corpus, written
from demandcast.session import new_run_folder

ORDER = 3
BACKOFF = 0.4
#: N-grams of two words or more that the corpus has less often are backed off from.
LEAST_COUNT = 2
CHUNK_BYTES = 12_000_000
PART_BYTES = 24_000_000


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts in a row, and how many each text has."""
    numbers: dict[str, int] = {}
    codes, counts = [], []
    for text in texts:
        words = (text or "").lower().split()
        codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        counts.append(len(words))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in numbers), np.uint64, len(numbers))
    joined = np.concatenate(codes) if codes else np.zeros(0, np.int64)
    return hashes[joined], np.array(counts, np.int64)


def ngram_hashes(words: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each order the hash of the n-gram that ends at each word; texts begin with empty words."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = [words]
    for n in range(1, order):
        earlier = np.where(place >= n, np.roll(words, n), np.uint64(0))
        mixed = (found[-1] ^ found[-1] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + earlier
        found.append((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB))
    return found


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^48, compressed with bytes of the same place side by side; most counts are small."""
    places = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T
    return len(numbers).to_bytes(4, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :6] = np.frombuffer(pa.decompress(data[4:], 6 * n, "zstd"), np.uint8).reshape(6, n).T
    return whole.view("<u8").ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Steps between the upper 48 bits of ascending hashes; the lower ones have chosen the partition."""
    return _packed(np.diff(hashes >> np.uint64(16), prepend=np.uint64(0)))


def _distinct(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different hashes grouped by partition, their counts, the place of each input among them, and the groups' edges."""
    different, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    part = ((different & np.uint64(0xFFFF)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return different[order], counts[order], back[place], np.searchsorted(part[order], np.arange(parts + 1))


def _ask(order: int, parts: int):
    def run(table: pa.Table) -> pa.Table:
        """One row for each partition that a chunk has n-grams of an order for."""
        words, counts = word_hashes(table.column("text").to_pylist())
        rows = []
        for n, hashes in enumerate(ngram_hashes(words, counts, order)):
            different, own, _, edges = _distinct(hashes, parts)
            for part in np.flatnonzero(np.diff(edges)).tolist():
                a, b = edges[part], edges[part + 1]
                rows.append((part * order + n, table.column("chunk")[0].as_py(), _packed_hashes(different[a:b]), _packed(own[a:b])))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["part", "chunk", "hashes", "counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for one partition of the count table, a row for each asking chunk."""
    asked = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table.column("hashes").to_pylist()]
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, np.concatenate([_unpacked(x) for x in table.column("counts").to_pylist()]))[place]
    found = [_packed(own) for own in np.split(counts, np.cumsum([len(x) for x in asked])[:-1])]
    return pa.table([table.column("part"), table.column("chunk"), pa.array(found, pa.binary())], ["part", "chunk", "totals"])


def backoff_logs(
    totals: list[np.ndarray], counts: np.ndarray, least: int = LEAST_COUNT, backoff: float = BACKOFF
) -> tuple[np.ndarray, np.ndarray]:
    """Log score of each word from the corpus counts of the n-grams that end there.

    Also tells which words came down to their own count; their scores still
    have to be divided by the number of words in the corpus.
    """
    place = np.arange(len(totals[0])) - np.repeat(np.cumsum(counts) - counts, counts)
    scores, single = np.log(totals[0]), np.ones(len(place), bool)
    for n in range(1, len(totals)):
        context = np.maximum(np.roll(totals[n - 1], 1), 1)
        seen = (totals[n] >= least) & (place >= n)
        lower = np.where(place >= n, np.log(backoff), 0) + scores
        scores = np.where(seen, np.log(totals[n] / context), lower)
        single &= ~seen
    return scores, single


def _score(order: int, parts: int, least: int, backoff: float, id_type: pa.DataType):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, counts = word_hashes(docs.column("text").to_pylist())
        found: dict[int, list[tuple[int, bytes]]] = {n: [] for n in range(order)}
        for part, data in zip(answers.column("part").to_pylist(), answers.column("totals").to_pylist()):
            found[part % order].append((part, data))
        totals = []
        for n, hashes in enumerate(ngram_hashes(words, counts, order)):
            own = np.concatenate([np.zeros(0, np.uint64), *[_unpacked(data) for _, data in sorted(found[n])]])
            totals.append(own[_distinct(hashes, parts)[2]].astype(float))
        scores, single = backoff_logs(totals, counts, least, backoff)
        owner = np.repeat(np.arange(len(counts)), counts)
        return pa.table({
            "doc_id": docs.column("doc_id").cast(id_type), "n_words": pa.array(counts),
            "n_single": pa.array(np.bincount(owner[single], minlength=len(counts)).astype(np.int64)),
            "logs": pa.array(np.bincount(owner, scores, minlength=len(counts)).astype(float)),
        })

    return run


def score_documents(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``doc_id, n_words, log_score, perplexity`` of every row of ``docs``.

    A word scores its n-gram's corpus count over the count of the words before
    it. If the n-gram occurs less than ``least_count`` times, it scores
    ``backoff`` times what it does with one word less before it; a single word
    scores its share of the corpus. ``log_score`` is the sum of natural logs.
    Texts without words, null included, have score 0 and no perplexity.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    chunks, parts = size // CHUNK_BYTES + 1, min(size // PART_BYTES + 1, 2**16)
    chunk = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(chunks)).alias("chunk")
    spread = docs.select(chunk, "doc_id", F.col("text").cast("string").alias("text")).repartition("chunk")
    asked = spread.groupBy("chunk").applyInArrow(_ask(order, parts), "part bigint, chunk bigint, hashes binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "part bigint, chunk bigint, totals binary")
    kind = docs.schema["doc_id"].dataType
    scored = written(
        spread.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            _score(order, parts, least_count, backoff, to_arrow_type(kind)),
            f"doc_id {kind.simpleString()}, n_words bigint, n_single bigint, logs double",
        ),
        new_run_folder(docs.sparkSession, "lm-scores"),
    )
    corpus_words = scored.agg(F.sum("n_words").alias("n")).first().n or 1
    log_score = F.col("logs") - F.col("n_single") * math.log(max(corpus_words, 1))
    return scored.select("doc_id", "n_words", log_score.alias("log_score")).withColumn(
        "perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words")))
    )


def lm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a trigram model of the whole corpus."""
    return score_documents(read_corpus(spark, tables_dir))
