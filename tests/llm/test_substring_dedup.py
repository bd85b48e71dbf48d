import random

import numpy as np
import pytest

from demandcast.llm import substring_dedup
from demandcast.llm.substring_dedup import repeated_passages, repeated_passages_job

DOCS = "doc_id bigint, text string, chunk string"


def plain(docs, window):
    """What is left of each text, by remembering every passage seen."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        found[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


@pytest.mark.parametrize("window", [20, 7])
def test_matches_brute_force(make, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "PART_BYTES", 9000)
    rng = random.Random(window)
    text = lambda n, k=400: [f"w{int(rng.random() ** 2 * k)}" for _ in range(n)]
    shared = [text(rng.randint(5, 80)) for _ in range(12)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice([lambda: rng.choice(shared), lambda: text(rng.randint(0, 60)), lambda: ["be"] * rng.randint(1, 45)])()
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(200, None), (201, ""), (202, docs[5][1]), (203, docs[5][1]), (204, "é\x85ü " * 60), (None, docs[7][1])]
    found = repeated_passages(make([(*d, "") for d in docs], DOCS), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == plain(docs, window)
    assert len(found) == len(docs)


def test_repeated_rows_keep_one_copy_and_empty_table(make):
    text = " ".join(map(str, range(30)))
    found = repeated_passages(make([(1, text, "")] * 3, DOCS)).collect()
    assert sorted(r.n_removed for r in found) == [0, 30, 30]
    assert repeated_passages(make([], DOCS)).count() == 0


def test_whole_corpus(spark, small_tables):
    import hashlib

    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    want = {k: (n, m, hashlib.sha256(t.encode()).hexdigest()) for k, (n, m, t) in plain(docs, 20).items()}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages_job(spark, small_tables).collect()}
    assert found == want


def test_equal_passages_pick_equal_names():
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 2**60, 20).astype(np.uint64)
    names = set()
    for _ in range(200):
        around = [rng.choice(passage, rng.integers(0, 30)) for _ in range(2)]
        words = np.concatenate((around[0], passage, around[1]))
        found = substring_dedup.recompress(words, np.zeros(len(words), int), np.array([len(around[0])]), 20)
        picked = substring_dedup.pick_names(found)[0]
        names.add(int(found.names[picked]) if picked >= 0 else None)
    assert len(names) == 1
