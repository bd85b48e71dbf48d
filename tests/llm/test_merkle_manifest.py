import hashlib
from collections import defaultdict

from demandcast.llm import merkle_manifest as M

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, found string, tree string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    show = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(map(show, (doc_id, source, lang, n_chars, text)))


def tree(leaves):
    """All levels, from the leaves to the one root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def steps(levels, place):
    for level in levels[:-1]:
        start = place // 16 * 16
        yield level[start:start + 16], place - start
        place //= 16


def by_hand(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5]))
    trees = {s: tree([leaf_of(*r[:5]) for r in sorted(sources[s], key=order)]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    for s in names:
        for i, r in enumerate(sorted(sources[s], key=order)):
            siblings, folded = [], leaf_of(*r[:4], r[5])
            for run, slot in [*steps(trees[s], i), *steps(top, names.index(s))]:
                siblings += run[:slot] + run[slot + 1:]
                folded = digest(run[:slot] + [folded] + run[slot + 1:])
            yield (s, r[0], trees[s][0][i], trees[s][-1][0], top[-1][0], digest(siblings), folded, folded == top[-1][0])


def check(make, rows):
    key = lambda r: tuple((v is not None, v) for v in r)
    found = M.check_documents(make(rows, DOCS), "found")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(rows), key=key)
    return found


def test_sources_of_many_sizes_and_odd_rows(make):
    rows = [(i, f"s{i % 20}", None, i, f"Text {i}", f"Text {i}" if i % 5 else f"text {i}", "x") for i in range(700)]
    rows += [(i, "large", "en", None, "é" * (i % 7), "é" * (i % 7), None) for i in range(5000)]
    rows += [(i, "edge", "en", 1, None, "" if i == 9 else None, None) for i in range(4096)]
    rows += [(1, None, None, None, None, None, None), (None, None, "en", 3, "abc", "abc", ""), (None, "", "en", 3, "a", "b", ""),
             (7, "again", "en", 3, "abc", "abc", ""), (7, "again", "en", 3, "abc", "abc", ""),
             (8, "long", "en", 3, "ab c" * 200_000, "ab c" * 200_000, "")]
    check(make, rows)


def test_one_source_one_document_and_none(make):
    assert check(make, [(3, "s", "en", 1, "a", "a", "")]).first().verified
    check(make, [(i, "s", "en", 1, "a", "b", "") for i in range(17)])
    assert M.check_documents(make([], DOCS)).count() == 0
    assert M.build_manifest(make([], DOCS)).root is None


def test_manifest_names_the_changed_source(make):
    rows = [(i, f"s{i % 3}", "en", 1, f"t{i}", "", "") for i in range(60)]
    before = M.build_manifest(make(rows, DOCS))
    after = M.build_manifest(make([(*r[:4], "new" if r[0] == 4 else r[4], "", "") for r in rows], DOCS))
    assert before.root != after.root
    assert [r.source for r in after.subroots().exceptAll(before.subroots()).collect()] == ["s1"]
