import random
import re

from demandcast.llm.decontaminate import contamination_job, drop_contaminated, find_contamination, words_of

DOCS, ITEMS = "doc_id bigint, text string, matches string", "item_id bigint, text string"


def plain(text, items, window=10):
    """Words, words hit and items found, by comparing every position with every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_random_texts_match_brute_force(make):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["a", "B", "é1", "c-d", "7"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 14, 40]))) for i in range(2, 9)] + [(1, None), (9, "z")]
    docs = [(i, text(rng.randint(0, 400)), "") for i in range(60)]
    docs += [(100, None, ""), (101, "", ""), (102, "z", ""), (103, items[0][1] + " x", ""), (103, items[0][1] + " x", "")]
    for window in (10, 4):
        found = find_contamination(make(docs, DOCS), make(items, ITEMS), window).collect()
        assert len(found) == len(docs)
        want = {d[0]: plain(d[1], items, window) for d in docs}
        for r in found:
            assert (r.n_words, r.n_hit, r.items) == want[r.doc_id]
            assert r.contaminated == (r.n_hit > 0) and r.n_items == len(r.items)
    left = drop_contaminated(make(docs, DOCS), make(items, ITEMS))
    assert left.columns == ["doc_id", "text", "matches"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(d[0] for d in docs if not plain(d[1], items)[1])


def test_longest_match_and_its_place(make):
    item = " ".join(f"w{i}" for i in range(30))
    doc = "x y " + " ".join(f"W{i}," for i in range(5, 28)) + " z " + " ".join(f"w{i}" for i in range(11))
    [r] = find_contamination(make([(1, doc, "")], DOCS), make([(4, item)], ITEMS)).collect()
    assert (r.longest_words, r.longest_start, r.longest_item, r.longest_item_start) == (23, 2, "4", 5)


def test_blocks_of_items_give_the_same(make, monkeypatch):
    from demandcast.llm import decontaminate

    text = lambda i: " ".join(f"w{j}" for j in range(i, i + 12))
    docs, items = make([(i, text(i) + " q " + text(3 * i), "") for i in range(9)], DOCS), make([(i, text(2 * i)) for i in range(6)], ITEMS)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items", "contaminated", "longest_words"]
    whole = sorted(find_contamination(docs, items).select(columns).collect())
    small = decontaminate.query_blocks
    monkeypatch.setattr(decontaminate, "query_blocks", lambda b, w: small(b, w, 20))
    assert sorted(find_contamination(docs, items).select(columns).collect()) == whole
    assert words_of("A-b") == [b"a", b"b"]


def test_empty_tables(make):
    assert find_contamination(make([], DOCS), make([(1, "a")], ITEMS)).count() == 0
    [r] = find_contamination(make([(1, "a b", "")], DOCS), make([], ITEMS)).collect()
    assert (r.n_words, r.contaminated) == (2, False)


def test_whole_corpus(spark, small_tables):
    items = [tuple(r) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    for r in contamination_job(spark, small_tables).collect()[::5]:
        n, hit, found = plain(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
