import math
import random
from collections import Counter

import pytest

from demandcast.llm import lm_scoring
from demandcast.llm.lm_scoring import score_documents

DOCS = "doc_id bigint, text string, chunk string"


def plain(texts, order, backoff=0.4, least=2):
    split = [(t or "").lower().split() for t in texts]
    counts = [Counter(tuple(w[i - n:i + 1]) for w in split for i in range(n, len(w))) for n in range(order)]
    total = sum(map(len, split))

    def score(words, n):
        if n == 0:
            return counts[0][words[-1:]] / total
        if counts[n][words[-n - 1:]] >= least:
            return counts[n][words[-n - 1:]] / counts[n - 1][words[-n - 1:-1]]
        return backoff * score(words, n - 1)

    return [sum(math.log(score(tuple(w[:i + 1]), min(i, order - 1))) for i in range(len(w))) for w in split]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_matches_counts_by_hand(make, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 300)
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 700)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "B", "é", "dd"]) for _ in range(rng.randint(0, 40))) for _ in range(40)]
    texts += [None, "", "only here", texts[0]]
    found = {r.doc_id: r for r in score_documents(make([(i, t, "") for i, t in enumerate(texts)], DOCS), order).collect()}
    for i, want in enumerate(plain(texts, order)):
        assert found[i].log_score == pytest.approx(want), (i, texts[i])
        assert (found[i].perplexity is None) == (found[i].n_words == 0)


def test_two_words_of_context_by_default(make):
    texts = ["a b c", "a b c", "x b d", "x b d", "x b c"]
    found = {r.doc_id: r.log_score for r in score_documents(make([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain(texts, 3))


def test_empty_table(make):
    assert score_documents(make([], DOCS)).count() == 0
