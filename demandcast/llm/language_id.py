"""Languages of texts, also of texts that mix several.

A word's letters say which script it is in, and only languages that use the
script are candidates. Each candidate scores the word by its letter groups, as
counted in training texts. The Viterbi path over a text's words, with a
penalty for each change of language, labels its spans; the language with most
letters is the text's.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.common import read_corpus, slices, with_fields

WORD = re.compile(r"[^\W\d_]+")
NO_LANGUAGE = "und"
TEXTS_PER_LANGUAGE = 2000
MOST_GROUPS = 20_000
SWITCH = 6.0
#: Words count up to this many nats for one language over another, so that one odd word doesn't make a span.
MOST_PER_WORD = 4.0
MEMO_WORDS = 300_000
TEXTS_AT_ONCE = 1024
#: For fewer texts than this, a plain loop over their words is faster than arrays.
FEW_TEXTS = 16
#: First and last code point of the scripts told apart; letters elsewhere are of script "other".
SCRIPTS = {
    "latin": (0x41, 0x24F), "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x6FF), "devanagari": (0x900, 0x97F), "thai": (0xE00, 0xE7F), "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7AF),
}


def script_of(word: str) -> str:
    code = ord(word[0])
    return next((name for name, (first, last) in SCRIPTS.items() if first <= code <= last), "other")


def letter_groups(word: str) -> list[str]:
    """Pairs and triples of letters, with the word's edges."""
    edged = f" {word} "
    return [edged[i:i + n] for n in (2, 3) for i in range(len(edged) - n + 1)]


class LanguageModel:
    """Log shares of letter groups by language, and the languages of each script."""

    def __init__(self, counts: dict[str, Counter], scripts: dict[str, set[str]]):
        self.languages = sorted(counts)
        totals = [sum(counts[x].values()) + MOST_GROUPS for x in self.languages]
        self.none = tuple(-math.log(n) for n in totals)
        self.logs = {
            group: tuple(math.log((counts[x][group] + 1) / n) for x, n in zip(self.languages, totals))
            for group in {g for own in counts.values() for g in own}
        }
        self.scripts = {s: [x in own for x in self.languages] for s, own in scripts.items()}
        self.rows: dict[str, int] = {}
        self.costs = np.zeros((1, len(self.languages)), np.float32)

    def word_costs(self, word: str) -> list[float]:
        """For each language how much less likely the word is in it than in the best one."""
        logs, none = self.logs, self.none
        scores = [sum(x) for x in zip(*[logs.get(g, none) for g in letter_groups(word)])]
        candidates = self.scripts.get(script_of(word)) or [True] * len(scores)
        best = max([s for s, c in zip(scores, candidates) if c], default=max(scores))
        return [min(best - s, MOST_PER_WORD) if c else 2 * MOST_PER_WORD for s, c in zip(scores, candidates)]

    def text_costs(self, words: list[str]) -> np.ndarray:
        """``word_costs`` of each word; words seen before are looked up."""
        new = [w for w in set(words) if w not in self.rows]
        if len(self.rows) + len(new) > MEMO_WORDS:
            self.rows, new = {}, list(set(words))
        if new:
            if len(self.rows) + len(new) > len(self.costs):
                self.costs = np.resize(self.costs, (2 * (len(self.rows) + len(new)), len(self.languages)))
            start = len(self.rows)
            self.costs[start:start + len(new)] = [self.word_costs(w) for w in new]
            self.rows.update(zip(new, range(start, start + len(new))))
        return self.costs[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def paths(self, words: list[str], sizes: np.ndarray) -> np.ndarray:
        """The language number of each word on the cheapest path of its text; ``sizes`` has the words of each text.

        Texts advance word by word side by side, but for the few longest ones.
        """
        costs, found = self.text_costs(words).astype(float), np.empty(len(words), np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        alone = np.count_nonzero(sizes > sizes[FEW_TEXTS]) if len(sizes) > FEW_TEXTS else len(sizes)
        for start, size in zip(starts[:alone].tolist(), sizes[:alone].tolist()):
            found[start:start + size] = self._path(costs[start:start + size].tolist())
        sizes, starts = sizes[alone:], starts[alone:]
        total, back = np.zeros((len(sizes), len(self.languages))), []
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes.max(initial=0) + 1))
        for step, n in enumerate(active.tolist()):
            own = total[:n]
            source, jump = own.argmin(axis=1)[:, None], own.min(axis=1)[:, None] + SWITCH
            back.append(np.where(own > jump, source, np.arange(own.shape[1])).astype(np.int16))
            total[:n] = np.minimum(own, jump) + costs[starts[:n] + step]
        now = total.argmin(axis=1)
        for step in reversed(range(len(back))):
            n = len(back[step])
            found[starts[:n] + step] = now[:n]
            now[:n] = back[step][np.arange(n), now[:n]]
        return found

    def path(self, words: list[str]) -> np.ndarray:
        return self.paths(words, np.array([len(words)]))

    def _path(self, costs: list[list[float]]) -> list[int]:
        total, back = [0.0] * len(self.languages), []
        for cost in costs:
            least = min(total)
            jump = least + SWITCH
            source = total.index(least)
            back.append([source if t > jump else i for i, t in enumerate(total)])
            total = [(jump if t > jump else t) + c for t, c in zip(total, cost)]
        now, found = total.index(min(total)), []
        for step in reversed(back):
            found.append(now)
            now = step[now]
        return found[::-1]

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(language, first character, end)`` of each stretch of words in one language."""
        found = list(WORD.finditer(text or ""))
        if not found or not self.languages:
            return []
        path = self.path([m[0].lower() for m in found])
        runs = [list(own) for _, own in groupby(zip(path.tolist(), found), key=lambda x: x[0])]
        return [(self.languages[own[0][0]], own[0][1].start(), own[-1][1].end()) for own in runs]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """For each text the language with most letters, and its share of them."""
        own = [WORD.findall((text or "").lower()) for text in texts]
        if not self.languages or not any(own):
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        sizes, words = np.array([len(w) for w in own]), [w for some in own for w in some]
        place = np.repeat(np.arange(len(texts)), sizes) * len(self.languages) + self.paths(words, sizes)
        letters = np.bincount(place, np.fromiter(map(len, words), float, len(words)), len(texts) * len(self.languages))
        letters = letters.reshape(len(texts), -1)
        found = [self.languages[i] if n else NO_LANGUAGE for i, n in zip(letters.argmax(axis=1).tolist(), sizes.tolist())]
        return found, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], int] = defaultdict(int)
    for batch in slices(batches):
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            for word, n in Counter(WORD.findall((text.as_py() or "").lower())).items():
                counts[lang, "=" + script_of(word)] += n
                for group in letter_groups(word):
                    counts[lang, group] += n
    rows = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
         pa.array(list(counts.values()), pa.int64())], ["lang", "letters", "n"],
    )


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Letter groups of up to ``texts_per_language`` texts of each ``lang``, chosen by a hash of the id.

    Rows without ``lang`` are left out. The most frequent ``MOST_GROUPS``
    groups of a language are kept. A script belongs to the languages that write
    at least a hundredth of their words in it.
    """
    labelled = docs.where("lang IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))]) if sizes else None
    if share is None:
        return LanguageModel({}, {})
    picked = labelled.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = picked.mapInArrow(_count_groups, "lang string, letters string, n bigint")
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for r in counted.groupBy("lang", "letters").agg(F.sum("n").alias("n")).where("n > 1").collect():
        counts[r.lang][r.letters] = r.n
    scripts: dict[str, set[str]] = defaultdict(set)
    for lang, own in counts.items():
        found = {g[1:]: own.pop(g) for g in list(own) if g[0] == "="}
        for script, n in found.items():
            if n >= 0.01 * sum(found.values()):
                scripts[script].add(lang)
        counts[lang] = Counter(dict(own.most_common(MOST_GROUPS)))
    return LanguageModel(counts, scripts)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its share of the letters) for each whole text.

    A text that is null or has no letter gets ``und`` and 0. Columns of these
    names that ``docs`` already has are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MOST_GROUPS for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS_AT_ONCE):
            found, share = sent.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(share)], [*batch.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(run, with_fields(docs, lang_pred=T.StringType(), score=T.DoubleType()))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels weren't used.
    """
    docs = read_corpus(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return label_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
