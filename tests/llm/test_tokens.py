import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demandcast.llm.packing import SequencePlan, cut_lengths, pack_documents, packing_job, plan_sequences
from demandcast.llm.token_files import PerfectHash, TokenStore, token_files_job
from demandcast.llm.tokens import TextEncoder, tokenizer_path
from demandcast.session import new_run_folder

DOCS = "doc_id bigint, text string, start string"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path())


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer(encoder):
    rng = random.Random(2)
    texts = [None, "", " ", "a  b", "a\n\n b", "x\0y z", "<|endoftext|> a", "it's 5.5, ok?\n", "a  b"]
    texts += ["".join(rng.choice(" \n\tab'É1.,\r\x85 ") for _ in range(rng.randint(1, 50))) for _ in range(800)]
    ids, counts = encoder.encode_batch(pa.array(texts, pa.string()))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == whole(encoder, text), text
    assert len(encoder.encode_batch(pa.array([], pa.string()))[0]) == 0


def test_special_tokens_in_a_text_keep_their_ids(encoder):
    plain = Tokenizer.from_file(tokenizer_path())
    texts = ["a b", "one <|endoftext|> two", "<|endoftext|>", "x<|endoftext|>\n\n y<|endoftext|>", "<|endoftext |>", "<|endoftext"]
    ids, counts = encoder.encode_batch(pa.array(texts))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == plain.encode(text, add_special_tokens=False).ids, text
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.tolist()
    assert plain.token_to_id("<|endoftext|>") in ids


def test_plans_place_every_piece_once():
    rng = np.random.default_rng(4)
    for _ in range(60):
        capacity = int(rng.integers(4, 80))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 400)))
        counts = np.bincount(lengths, minlength=capacity + 1)
        room = {}
        plan = plan_sequences(counts, capacity)
        table = plan.table()
        for length in range(1, capacity + 1):
            rows = np.flatnonzero(table["length"] == length)
            stops = [*table["first"][rows[1:]], counts[length]] if len(rows) else []
            for row, stop in zip(rows, stops):
                for nth in range(int(stop - table["first"][row])):
                    sequence, within = divmod(nth, int(table["each"][row]))
                    at = int(table["offset"][row]) + within * length
                    room.setdefault(int(table["sequence"][row]) + sequence, []).append((at, at + length))
        assert sum(map(len, room.values())) == len(lengths) and len(room) == plan.sequences
        for places in room.values():
            places.sort()
            assert places[0][0] == 0 and places[-1][1] <= capacity
            assert all(a[1] == b[0] for a, b in zip(places, places[1:]))


def test_plan_is_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(0).integers(1, 2049, 20_000), minlength=2049)
    bound = -(-int(counts @ np.arange(2049)) // 2048)
    assert plan_sequences(counts).sequences <= 1.01 * bound
    assert SequencePlan(np.zeros(2049, int), 2048, 0.5).sequences == 0


def test_packed_ids_read_back(make, encoder):
    rows = [(i, "word " * (i * 7), "") for i in range(40)] + [(50, None, ""), (50, None, ""), (None, "a", "")]
    placed = pack_documents(make(rows, DOCS), tokenizer_path(), capacity=32, with_ids=True).collect()
    by_doc = {}
    for r in sorted(placed, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert by_doc.pop(50) == [0, 0]
    assert by_doc == {r[0]: whole(encoder, r[1]) + [0] for r in rows if r[0] != 50}
    assert cut_lengths(70, 32) == [6, 32, 32] and cut_lengths(64, 32) == [32, 32]
    assert pack_documents(make([], DOCS), tokenizer_path()).count() == 0


def test_perfect_hash_uses_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).slots(keys[:0])) == 0


def test_token_files_round_trip(spark, make, encoder):
    rows = [(i * 3, f"text {i}\n" * i, "") for i in range(30)] + [(6, "again", ""), (None, "b", ""), (-5, None, "")]
    store = TokenStore.write(make(rows, DOCS), new_run_folder(spark, "ids"), tokenizer_path())
    assert [x.tolist() for x in store.get(9)] == [whole(encoder, "text 3\n" * 3) + [2]]
    assert len(store.get(6)) == 2 and store.get(7) == [] and [x.tolist() for x in store.get(-5)] == [[2]]
    found = sorted(store.documents().collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    assert TokenStore.write(make([], DOCS), new_run_folder(spark, "ids"), tokenizer_path()).documents().count() == 0


def test_whole_corpus(spark, small_tables, encoder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    at = 0
    for r in sorted(token_files_job(spark, small_tables).collect()):
        ids = np.array(whole(encoder, texts[r.doc_id]) + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    placed = packing_job(spark, small_tables).collect()
    assert sum(r.length for r in placed) == at
    assert len({r.sequence_id for r in placed}) <= 1.02 * at / 2048 + 1
