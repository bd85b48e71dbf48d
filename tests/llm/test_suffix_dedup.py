import random
from collections import Counter

import numpy as np
import pytest

from demandcast.llm import suffix_sort
from demandcast.llm.suffix_dedup import repeated_strings

DOCS = "doc_id bigint, text string, start string, spans string"


def by_hand(rows, window):
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    for r, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if times[t[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans, start = [], None
        for i, g in enumerate([*gone, False]):
            if g and start is None:
                start = i
            elif not g and start is not None:
                spans.append((start, i))
                start = None
        yield r[0], len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("window", [5, 30, 200])
def test_every_repeated_string_goes(make, window):
    rng = random.Random(window)
    letters = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    shared = [letters(window + rng.randrange(40)) for _ in range(6)]
    rows = [(i, letters(rng.randrange(60)).join(rng.sample(shared, rng.randrange(4))) + letters(rng.randrange(3 * window)), "", "")
            for i in range(150)]
    rows += [(900 + i, "copied" * 60, "", "") for i in range(9)] + [(5, None, "", ""), (None, "", "", ""), (6, "x" * 9000, "", "")]
    rows += [(7, "y" * 199, "", ""), (7, "z" * 200, "", ""), (8, letters(20_000), "", ""), (8, shared[0][:window], "", "")]
    key = lambda r: (r[0] is not None, r)
    found = [(r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept))
             for r in repeated_strings(make(rows, DOCS), window).collect()]
    assert sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, r[1:])) == sorted(
        by_hand(rows, window), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("period, length", [(1, 201), (12, 240), (150, 360), (199, 399)])
def test_a_text_that_only_repeats_itself(make, period, length):
    rng = random.Random(period)
    word = "".join(rng.choice("abcdefgh") for _ in range(period))
    rows = [(1, "before " + (word * length)[:length] + " after", "", ""), (2, "another text", "", "")]
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_strings(make(rows, DOCS)).collect()}
    assert found == {i: (removed, kept) for i, _, removed, _, kept in by_hand(rows, 200)}
    assert found[1][0] >= length


def test_empty_tables(make):
    assert repeated_strings(make([], DOCS)).count() == 0
    assert [r.n_removed for r in repeated_strings(make([(1, None, "", "")], DOCS)).collect()] == [0]


@pytest.mark.parametrize("block, in_memory, array_bytes", [(1 << 16, 1 << 22, 1 << 26), (8, 0, 0), (3, 1 << 22, 0)])
def test_suffixes_are_sorted_with_their_common_prefixes(monkeypatch, block, in_memory, array_bytes):
    monkeypatch.setattr(suffix_sort, "BLOCK", block)
    monkeypatch.setattr(suffix_sort, "IN_MEMORY", in_memory)
    monkeypatch.setattr(suffix_sort, "ARRAY_BYTES", array_bytes)
    rng = random.Random(block)
    for _ in range(300):
        letters, limit = rng.choice([1, 2, 3, 5]), rng.choice([3, 5, 100])
        text = [rng.randrange(1, letters + 1) for _ in range(rng.randrange(40))] + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        shared = lambda a, b: next(k for k in range(len(text)) if text[a + k] != text[b + k])
        found = suffix_sort.SuffixArray(np.array(text, np.uint16), letters + 1, limit)
        assert found.order.tolist() == order
        assert found.common.tolist() == [min(shared(a, b), limit) for a, b in zip(order, order[1:])] + [0]
