"""Token counts, the token store and packing against the tokenizers library itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hotgrid.llm import packing, token_counts, token_store
from hotgrid.llm.encoding import UnitEncoder, safe_parts, tokenizer_path
from hotgrid.llm.wavelet import WaveletMatrix

LIBRARY = Tokenizer.from_file(tokenizer_path())
TEXTS = [None, "", " ", "a", "two  words\n\nand more", "x" * 5000, "word " * 3000, "<|endoftext|> in text",
         "naïve café 中文 😀", "tail \n", "same", "same"]


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "Bc", " ", "  ", "\n", "\t", "\r\n", "'s", "!", "..", "é", "²", "中", "\x1c",
                                 "\x85", "\xa0", " ", "<|endoftext|>", "9", "|", "😀"]), max_size=14).map("".join))
def test_units_join_to_the_ids_of_the_whole_text(text):
    encoder = test_units_join_to_the_ids_of_the_whole_text.encoder
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids(text)
    parts = list(safe_parts(text, 3))
    assert "".join(parts) == text
    assert [i for p in parts for i in ids(p)] == ids(text)


test_units_join_to_the_ids_of_the_whole_text.encoder = UnitEncoder(tokenizer_path())


def test_words_go_straight_to_the_merges(monkeypatch):
    words = [f"{a}{b}{c}" for a in ("Str", "é", "ñan", "ÿ") for b in ("", "ung", "ǅo") for c in ("able", "ß")]
    encoder = UnitEncoder(tokenizer_path())
    monkeypatch.setattr(encoder.units, "library", None)
    assert np.frombuffer(encoder.encode([" ".join(words)])[0], "<u4").tolist() == ids(" ".join(words))


def test_counts(docs):
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, tokenizer_path()).collect()}
    want = {(i, len((t or "").encode()), len(ids(t)), len(ids(t)) > 512) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    assert got == want


def test_store_reads_back_every_document(spark, docs, scratch):
    token_store.write_token_store(docs, scratch + "/store", tokenizer_path(), shard_tokens=50)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.read_token_store(spark, scratch + "/store").collect()}
    start, want = 0, {}
    for i, t in [(None, "no id"), *enumerate(TEXTS)]:
        found = [*ids(t), 0]
        want[i] = (start, len(found), crc(found))
        start += len(found)
    assert got == want


def test_store_of_an_empty_table(spark, docs, scratch):
    token_store.write_token_store(docs.limit(0), scratch + "/store", tokenizer_path())
    assert token_store.read_token_store(spark, scratch + "/store").count() == 0


def test_wavelet_matrix_answers_lookups():
    values = np.random.default_rng(1).zipf(1.3, 9000) % 1000
    matrix = WaveletMatrix.build(values.astype(np.uint16), 10)
    assert (matrix.decode() == values).all()
    for i in (0, 1, 4095, 4096, 8999):
        assert matrix.access(i) == values[i]
    for token in (1, 2, 999):
        places = np.flatnonzero(values == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 5000) == (places < 5000).sum()
        assert [matrix.find(token, k) for k in range(min(5, len(places)))] == places[:5].tolist()


def test_packing_places_every_piece_once_without_gaps(docs):
    rows = packing.pack_texts(docs, tokenizer_path(), capacity=64).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        bins[r.sequence_id].append((r.offset, r.length))
    for i, t in [*enumerate(TEXTS), (None, "no id")]:
        whole, at = [*ids(t), 2], 0
        for n, (piece, start, length, check) in enumerate(sorted(pieces[i])):
            assert (piece, start, check) == (n, at, crc(whole[at:at + length]))
            assert n == 0 or length == 64
            at += length
        assert at == len(whole)
    for placed in bins.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_texts(docs.limit(0), tokenizer_path()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=5), st.integers(0, 20))
def test_fullest_fill_equals_trying_every_combination(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    used = packing.fullest_fill({k: n for k, n in counts.items() if k <= room}, room)
    assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)
    assert all(n <= counts[k] for k, n in used.items())


def test_plan_needs_few_bins():
    rng = np.random.default_rng(2)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(rng.integers(1, 1025, 20000), return_counts=True))))
    plan = packing.packing_plan(counts, 1024)
    total = sum(k * n for k, n in counts.items())
    assert sum(bins * n * k for bins, pattern in plan for k, n in pattern.items()) == total
    assert sum(bins for bins, _ in plan) <= -(-total // 1024) + 200
