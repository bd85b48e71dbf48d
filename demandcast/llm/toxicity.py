"""Toxicity scores from a learned lexicon, matched with spelling errors.

Terms come from labelled texts: words, and stems with many endings, that occur
in toxic texts and hardly ever in clean ones. They form a trie. Each text word
runs through the trie and the Levenshtein automata of its terms at once, made
deterministic state by state, so that a misspelled term is found in one pass
over the word's letters. The text around a find tells a quotation from abuse.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.common import free_name, read_corpus, slices, with_fields

WORD = re.compile(r"[\w$@*]+")
MOST_TOXIC, MOST_CLEAN = 3000, 9000
SHORTEST_STEM, LONGEST_STEM = 4, 7
THRESHOLD = 0.7
#: A term must be in so many toxic texts, and only in them, that this is the chance of it for a harmless one.
CHANCE = 1e-4
#: Weight of one find as evidence, by whether it is spelled right, and what is left of it in a quotation.
#: A learned lexicon has its own weight for misspelled finds.
SPELLED, MISSPELLED, QUOTED = 0.95, 0.5, 0.35
CONTEXT_CHARS = 120
OPENING, CLOSING = "“«„‹", "”»“›"
REPORTED = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|the word|the term)\b[^.!?,;\n]*$")
MEMO_WORDS = 200_000
#: Stems that clean texts have too, but hardly ever so many times, and the share of toxic texts among those that do.
REPEATS, REPEATS_PURITY = (2, 3, 4), 0.9


def edits_allowed(term: str) -> int:
    """Spelling errors a term may have."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``words`` and ``stems``; ``clean`` holds words near them that clean texts use.

    ``misspelled`` is the weight of a find with spelling errors. ``repeated``
    has stems that clean texts use too, with the weight of so many uses in one text.
    """

    words: frozenset[str]
    stems: frozenset[str]
    clean: frozenset[str] = frozenset()
    misspelled: float = MISSPELLED
    repeated: dict[str, dict[int, float]] = field(default_factory=dict)


class TermMatcher:
    """The lexicon's trie crossed with Levenshtein automata.

    A misspelled stem counts only in words longer than itself. A state is a set of (trie node, errors so far). States get numbers when
    they first come up, and their steps are remembered.
    """

    def __init__(self, lexicon: Lexicon):
        self.clean, self.misspelled = lexicon.clean, lexicon.misspelled
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stem_ends: dict[int, tuple[int, int]] = {}  # errors allowed, and letters
        self.room: list[int] = [0]
        for term in sorted(lexicon.words):
            self.ends[self._add(term, edits_allowed(term))] = edits_allowed(term)
        for stem in sorted(lexicon.stems):
            self.stem_ends[self._add(stem, edits_allowed(stem))] = edits_allowed(stem), len(stem)
        self.repeated = {self._add(stem, 0): weights for stem, weights in lexicon.repeated.items()}
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        first: dict[int, int] = {}
        self._reach(first, 0, 0)
        self.start = self._number(frozenset(first.items()))
        self.dead = self._number(frozenset())
        self.memo: dict[str, float] = {}
        self.passed_memo: dict[str, tuple[int, ...]] = {}

    def _add(self, term: str, room: int) -> int:
        """Node of ``term``; every node knows the most errors that a term below it allows."""
        node = 0
        for letter in term:
            self.room[node] = max(self.room[node], room)
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.room.append(0)
            node = self.children[node][letter]
        self.room[node] = max(self.room[node], room)
        return node

    def _number(self, found: frozenset) -> int:
        if found not in self.numbers:
            self.numbers[found] = len(self.sets)
            self.sets.append(found)
            self.steps.append({})
        return self.numbers[found]

    def _reach(self, least: dict[int, int], node: int, errors: int) -> None:
        if errors <= self.room[node] and errors < least.get(node, 99):
            least[node] = errors
            for child in self.children[node].values():
                self._reach(least, child, errors + 1)  # a letter of the term is missing

    def _step(self, state: int, letter: str) -> int:
        least: dict[int, int] = {}
        for node, errors in self.sets[state]:
            if errors <= self.stem_ends.get(node, (-1, 0))[0]:
                self._reach(least, node, errors)
            for own, child in self.children[node].items():
                self._reach(least, child, errors + (own != letter))
            self._reach(least, node, errors + 1)
        to = self.steps[state][letter] = self._number(frozenset(least.items()))
        return to

    def errors(self, word: str) -> int | None:
        """The fewest spelling errors that make a term of a lower-case word, None if it is near none."""
        state = self.start
        for letter in word:
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if state == self.dead:
                return None
        found = []
        for node, errors in self.sets[state]:
            allowed, letters = self.stem_ends.get(node, (-1, 0))
            if errors <= self.ends.get(node, -1) or errors <= allowed and (not errors or len(word) > letters):
                found.append(errors)
        return min(found, default=None)

    def _weigh(self, word: str) -> float:
        errors = self.errors(word)
        if errors is None or errors and word in self.clean:
            return 0.0
        return self.misspelled if errors else SPELLED

    def weight(self, word: str) -> float:
        """How strongly a lower-case word speaks for toxicity, by itself."""
        known = self.memo.get(word)
        if known is None:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            known = self.memo[word] = self._weigh(word)
        return known

    def passed(self, word: str) -> tuple[int, ...]:
        """The nodes of repeated stems that ``word`` starts with."""
        known = self.passed_memo.get(word)
        if known is None:
            if len(self.passed_memo) >= MEMO_WORDS:
                self.passed_memo.clear()
            node, found = 0, []
            for letter in word[:LONGEST_STEM]:
                node = self.children[node].get(letter)
                if node is None:
                    break
                if node in self.repeated:
                    found.append(node)
            known = self.passed_memo[word] = tuple(found)
        return known

    def repeats(self, text: str) -> float:
        """The strongest evidence of a stem that comes up several times outside quotations."""
        times: Counter = Counter()
        for found in WORD.finditer(text):
            nodes = self.passed(found[0])
            if nodes and not is_quoted(text, found.start(), found.end()):
                times.update(nodes)
        return max((w for node, n in times.items() for least, w in self.repeated[node].items() if n >= least), default=0.0)

    def score(self, text: str | None) -> float:
        """1 less the chance that every find is harmless."""
        text = (text or "").lower()
        weight = self.weight
        toxic = {w for w in set(WORD.findall(text)) if weight(w)}
        harmless = 1 - self.repeats(text) if self.repeated else 1.0
        if toxic:
            for found in WORD.finditer(text):
                if found[0] in toxic:
                    left = QUOTED if is_quoted(text, found.start(), found.end()) else 1.0
                    harmless *= 1 - weight(found[0]) * left
                    if harmless < 1e-9:
                        break
        return 1 - harmless


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around say that text[start:end] is someone else's."""
    line = text.rfind("\n", 0, start) + 1
    after = text[end:end + CONTEXT_CHARS].partition("\n")[0]
    if '"' in after and text.count('"', line, start) % 2:
        return True
    if any(c in after for c in CLOSING) and max(text.rfind(c, line, start) for c in OPENING) > max(
        text.rfind(c, line, start) for c in CLOSING
    ):
        return True
    before = text[max(line, start - CONTEXT_CHARS):start]
    return bool(REPORTED.search(before))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def out():
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {
                "term": pa.array(keys, pa.string()), "toxic": pa.array([counts[1][k] for k in keys], pa.int64()),
                "clean": pa.array([counts[0][k] for k in keys], pa.int64()),
            }
        )
        counts[0].clear(), counts[1].clear()

    for batch in slices(batches):
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = Counter(WORD.findall((text.as_py() or "").lower()))
            stems: Counter = Counter()
            for word, times in words.items():
                for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                    stems[word[:n] + "*"] += times
            counts[label].update(words.keys() | stems.keys())
            counts[label].update(f"{stem}{least}" for stem, times in stems.items() for least in REPEATS if times >= least)
        if len(counts[0]) + len(counts[1]) > 300_000:
            yield from out()
    yield from out()


def choose_terms(found: dict[str, int]) -> tuple[set[str], set[str]]:
    """Words, and stems whose texts no single word accounts for, from toxic texts per term."""
    words = {t for t in found if not t.endswith("*")}
    stems = {t[:-1]: n for t, n in found.items() if t.endswith("*")}
    open_stems = {
        s: n for s, n in stems.items() if max([found[w] for w in words if w.startswith(s)], default=0) < 0.8 * n
    }
    chosen = set()
    for stem in (s for s in open_stems if s[:-1] not in open_stems):
        while longer := [s for s in open_stems if s[:-1] == stem and open_stems[s] >= 0.95 * open_stems[stem]]:
            stem = longer[0]
        chosen.add(stem)
    return {w for w in words if not any(w.startswith(s) for s in chosen)}, chosen


def misspell(word: str) -> str:
    """``word`` with one letter hidden, left out or doubled; which one depends on the word."""
    kind, at = divmod(zlib.crc32(word.encode("utf-8", "surrogatepass")), len(word))
    return word[:at] + ("*", "", 2 * word[at])[kind % 3] + word[at + 1:]


def weigh_misspelled(planted: list[set[str]], halves: tuple[list[set[str]], list[set[str]]]) -> float:
    """Chance that a text with a misspelled find is toxic.

    ``planted`` has the finds of each toxic text after its terms were
    misspelled, ``halves`` those of clean texts. A half's words count as known
    to be clean in the other half only, as unseen texts have new words too.
    """
    known = [set().union(*half) for half in halves]
    wrong = sum(bool(found - known[1 - i]) for i, half in enumerate(halves) for found in half)
    right = sum(bool(found - known[0] - known[1]) for found in planted)
    return min(SPELLED, (right + 1) / (right + wrong + 2))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_clean: int = MOST_CLEAN,
    share: float = 0.02, purity: float = 0.98,
) -> Lexicon:
    """Terms in at least ``share`` of the toxic texts, of whose texts ``purity`` are toxic.

    Stems that clean texts have as well count from the number of times on that
    is rare among them. A term that such a stem accounts for is left out.
    Learns from at most ``most_toxic`` and ``most_clean`` labelled documents,
    chosen by a hash of their id. The same texts, the toxic ones with planted
    misspellings, tell the weight of a misspelled find. Rows of ``labels`` without id or ``toxic``
    are left out. Without toxic texts the lexicon is empty.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    pick = lambda value, n: labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = pick(1, most_toxic).union(pick(0, most_clean)).distinct()  # so few ids that they can be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counted = (
        texts.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon(frozenset(), frozenset())
    by_chance = math.log(CHANCE) / math.log((toxic + 1) / (toxic + clean + 2))
    least = max(share * toxic, by_chance)
    repeats = F.col("term").rlike(r"\*\d$")
    pure = F.col("toxic") >= F.when(repeats, REPEATS_PURITY).otherwise(purity) * (F.col("toxic") + F.col("clean"))
    singles, repeated, most = {}, {}, Counter()
    for r in counted.where((F.col("toxic") >= least) & pure).select("term", "toxic", "clean", repeats.alias("repeats")).collect():
        if r.repeats:
            stem = r.term[:-2]
            repeated.setdefault(stem, {})[int(r.term[-1])] = min(SPELLED, (r.toxic + 1) / (r.toxic + r.clean + 2))
            most[stem] = max(most[stem], r.toxic)
        else:
            singles[r.term] = r.toxic
    explained = lambda term, n: any(most[term[:size]] >= n for size in range(SHORTEST_STEM, LONGEST_STEM + 1))
    words, stems = choose_terms({t: n for t, n in singles.items() if not explained(t, n)})
    terms = Lexicon(frozenset(words), frozenset(stems))

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in slices(batches):
            groups, near = [], []
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                text = (text.as_py() or "").lower()
                own = set(WORD.findall(text))
                if label:
                    own = {misspell(w) for w in own if matcher.errors(w) == 0}
                groups.append(2 if label else zlib.crc32(text.encode("utf-8", "surrogatepass")) % 2)
                near.append(sorted(w for w in own if matcher.errors(w)))
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int32()), pa.array(near, pa.list_(pa.string()))], ["part", "near"])

    found: tuple[list[set[str]], ...] = ([], [], [])
    if words or stems:
        for r in texts.mapInArrow(near_terms, "part int, near array<string>").where("size(near) > 0").collect():
            found[r.part].append(set(r.near))
    clean = frozenset().union(*found[0], *found[1])
    return Lexicon(terms.words, terms.stems, clean, weigh_misspelled(found[2], found[:2]), repeated)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1. Null and empty texts score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(lexicon)
        for batch in slices(batches):
            scores = [matcher.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    return docs.mapInArrow(run, with_fields(docs, **{column: T.DoubleType()}))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, columns unchanged."""
    score = free_name(docs, "score")
    return score_toxicity(docs, lexicon, score).where(F.col(score) < threshold).select(docs.columns)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a lexicon learned from two thirds of the labelled ones.

    ``held_out`` marks the third that no label was taken from, so that the
    scores can be compared with its labels.
    """
    docs, labels = read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")
    lexicon = learn_lexicon(docs, labels.where(~_is_held_out()))
    return score_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", F.coalesce(_is_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
