"""The shortest path against the sentencepiece library."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hotgrid.llm.piece_encoding import PieceTransducer, model_path, piece_ids

LIBRARY = SentencePieceProcessor(model_file=model_path())
OWN = PieceTransducer(model_path())


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["the", "th", "er", "ing", "tion", "a", "B", " ", "   ", "\n", "\t", "ß", "é", "中", "😀", "\x00",
                                 "1", "20", ".", "'", "ñ", "Ａ", "schein", "eaux"]), max_size=12).map("".join))
def test_ids_equal_the_library(text):
    found = np.frombuffer(OWN.encode(text), "<u4")
    assert found.tolist() == LIBRARY.encode(text)
    assert OWN.decode(found) == text


def test_texts_of_a_table(spark):
    texts = [None, "", "two  words ", "x" * 3000, "word " * 20_000, "mark ▁ inside"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for r in piece_ids(docs, model_path()).collect():
        want = LIBRARY.encode(texts[r.doc_id] or "")
        assert r.ids == want and r.n_ids == len(want)
        assert r.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        assert r.restored == (r.doc_id != 5)
    assert piece_ids(docs.limit(0), model_path()).count() == 0
