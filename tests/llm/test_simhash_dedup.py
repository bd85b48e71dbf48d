import random

import numpy as np
import xxhash

from demandcast.llm.components import connected_components
from demandcast.llm.simhash_dedup import (
    GolayKeys, drop_near_copies, find_near_copies, fingerprint, link_fingerprints, links_of_sorted, near_copies_job,
)
from demandcast.session import new_run_folder

DOCS = "doc_id bigint, text string, print string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints):
    """Smallest index reachable, by brute force over all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (None, "", " \n", "One", "a b c", "a b c d", "A b\tc  d e é   f g", "x " * 9000):
        assert fingerprint(text) == plain_fingerprint(text)


def test_keys_meet_for_every_pair_up_to_four_bits():
    rng, keys = random.Random(5), GolayKeys()
    base = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    flips = np.array([sum(1 << b for b in rng.sample(range(64), 4)) for _ in base], np.uint64)
    for a, b in zip(base, base ^ flips):
        one, two = (set(keys(np.array([x], np.uint64).view(np.int64))[0].tolist()) for x in (a, b))
        assert one & two


def test_large_runs_keep_every_component():
    rng = random.Random(7)
    prints = sorted({sum(1 << b for b in rng.sample(range(63), 3)) for _ in range(300)})
    a, b = links_of_sorted(np.zeros(len(prints), np.int64), np.array(prints, np.int64), 2)
    assert all(bin(int(x) ^ int(y)).count("1") <= 2 for x, y in zip(a, b))
    assert len(a) < len(prints)


def test_links_match_brute_force(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(240):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 6))))
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    found = connected_components(link_fingerprints(table), new_run_folder(spark, "links")).collect()
    root = {r.node: r.root for r in found}
    want = groups_of(prints)
    label = {}
    for p, w in zip(prints, want):
        assert label.setdefault(w, root.get(p, p)) == root.get(p, p)
    assert len(set(label.values())) == len(label)


def test_path_and_self_link(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500)], "a bigint, b bigint")
    found = connected_components(links, new_run_folder(spark, "path")).collect()
    assert len(found) == 201 and len({r.root for r in found}) == 1


def test_corpus_matches_brute_force(spark, small_tables):
    found = sorted(near_copies_job(spark, small_tables).collect())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    ids = sorted(texts)
    prints = [plain_fingerprint(texts[i]) for i in ids]
    want = [(i, f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints, groups_of(prints))]
    assert [tuple(r) for r in found] == want


def test_nulls_repeats_and_empty_table(make):
    rows = [(3, None, ""), (1, "", ""), (5, "a b c d", ""), (5, "a b c d", ""), (None, "A b c  d", "")]
    found = find_near_copies(make(rows, DOCS)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(3, 1), (1, 1), (5, 5), (None, 5)}
    left = drop_near_copies(make(rows, DOCS))
    assert left.columns == ["doc_id", "text", "print"] and sorted(r.doc_id for r in left.collect()) == [1, 5]
    assert find_near_copies(make([], DOCS)).count() == 0
