import hashlib
import re

from demandcast.llm.exact_dedup import (
    EXACT_COPIES_SQL, DigestIndex, drop_exact_copies, exact_copies_job, find_exact_copies,
)
from demandcast.session import new_run_folder

DOCS = "doc_id bigint, text string, row_id string"


def test_whole_corpus_matches_sql(spark, small_tables):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_tables}/documents.parquet'")
    want = sorted(con.sql(EXACT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_copies_job(spark, small_tables).collect()) == want


def test_white_space_nulls_ties_and_repeated_rows(make):
    rows = [(1, "a b", "x"), (2, "ab\n\n", "x"), (3, "a\tb ", "x"), (4, None, "x"), (5, "", "x"), (6, " ", "x"),
            (7, "a b", "x"), (8, "q", "x"), (8, "q", "x"), (None, "q", "x"), (9, "é" * 50_000, "x")]
    found = find_exact_copies(make(rows, DOCS)).collect()
    keep = {r.doc_id: r.keep_id for r in found}
    assert keep == {1: 2, 2: 2, 3: 2, 4: 6, 5: 6, 6: 6, 7: 7, 8: 8, None: 8, 9: 9}
    assert sum(r.kept for r in found) == 5
    assert {r.doc_id: r.group_size for r in found}[8] == 3
    digest = {r.doc_id: r.text_sha256 for r in found}
    assert digest[1] == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", "a b").encode()).hexdigest()
    left = drop_exact_copies(make(rows, DOCS))
    assert left.columns == ["doc_id", "text", "row_id"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 6, 7, 8, 9]


def test_later_load_loses_to_the_index(spark, make):
    folder = new_run_folder(spark, "digests")
    first = drop_exact_copies(make([(1, "a", ""), (2, "b", "")], DOCS), DigestIndex(spark, folder))
    assert first.count() == 2
    later = find_exact_copies(make([(3, "a ", ""), (4, "c", ""), (5, "c", "")], DOCS), DigestIndex(spark, folder))
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {3: (1, False), 4: (4, True), 5: (4, False)}


def test_repeated_load_keeps_its_documents(spark, make):
    folders = [f"{new_run_folder(spark, 'digests')}/index" for _ in range(2)]  # the same last part of the name
    for folder in folders:
        drop_exact_copies(make([(1, "a", "")], DOCS), DigestIndex(spark, folder), "monday").count()
        for _ in range(2):  # as if the first try had stopped after it changed the index
            again = drop_exact_copies(make([(2, "a", ""), (3, "b", ""), (4, "b", "")], DOCS), DigestIndex(spark, folder), "tuesday")
            assert [r.doc_id for r in again.collect()] == [3]


def test_empty_table(make):
    assert find_exact_copies(make([], DOCS)).count() == 0
    assert drop_exact_copies(make([], DOCS)).count() == 0
