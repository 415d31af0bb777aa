"""Exact duplicates against a plain dictionary."""

import hashlib
from collections import defaultdict

from hotgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def test_every_row_is_decided_as_a_dictionary_would(spark):
    texts = ["hot"] * 40 + [f"t{i % 9}" for i in range(30)] + [None, "", "", "Case", "case", "x" * 100_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for counters in (2, 512):
        got = exact_duplicates(docs, counters=counters).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert len(got) == 5
    assert sorted((r.text_sha256, r.doc_id) for r in got if r.kept and r.doc_id) == [(hashlib.sha256(b"a").hexdigest(), 1)]
    assert sum(r.kept for r in got) == 2
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_dropping_keeps_the_other_columns_whatever_their_names(spark):
    rows = [(1, "a", 5, "x"), (2, "a", 6, "y"), (3, None, 7, "z"), (4, "", 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id int, text_sha256 string")
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [rows[1], rows[3]]
    assert drop_exact_duplicates(docs.limit(0)).collect() == []
