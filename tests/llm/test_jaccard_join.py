"""Near-duplicate components against comparing every pair."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotgrid.llm import jaccard_join


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, grams(t)) for i, t in rows]
    low = {i: i for i, _ in sets}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((top(i), top(j)))
                low[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(words, k=14))
    texts = [None, "", " \n", "One two", "one  TWO", "É a b c d e", "é a b c d e"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 8, 30, 80, 300]))
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append((line + "\n" if rng.random() < 0.4 else "") + " ".join(copy))
    rows = [(3 * i + 1, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert got == brute_force([r[:2] for r in rows])


def test_texts_that_share_a_common_passage_do_not_meet(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join([passage, *(f"w{rng.randrange(10**9)}" for _ in range(60))])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    levels = jaccard_join.shingle_levels(docs, "text")
    assert np.count_nonzero(levels) == 56
    assert jaccard_join.meetings(jaccard_join.shingle_sets(docs, levels, "doc_id", "text")).count() == 0


def test_unlinked_near_copies_are_told_apart_by_their_first_shingles(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):
        copy = list(base)
        for k in rng.sample(range(400), 24):
            copy[k] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = jaccard_join.shingle_sets(docs, jaccard_join.shingle_levels(docs, "text"), "doc_id", "text")
    pairs = jaccard_join._all_partners(jaccard_join.meetings(sets).withColumn("label", F.col("id")), jaccard_join.set_sizes(sets))
    assert pairs.count() < 40 * 39 / 2 / 10
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert got == brute_force(rows)


def test_one_of_equal_sets_is_compared_however_many_tasks_find_it(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(i % 2, 60))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    sets = jaccard_join.shingle_sets(docs, jaccard_join.shingle_levels(docs, "text"), "doc_id", "text").cache()
    copies = jaccard_join.same_sets(sets).cache()
    assert {r.first for r in copies.collect()} == {r.id for r in sets.where("same = id").groupBy("key").agg(F.min("id").alias("id")).collect()}
    assert sets.where("key is not null").count() - copies.count() == 2


def test_sketches_never_part_linked_sets():
    rng = np.random.default_rng(1)
    parted = 0
    for _ in range(400):
        common = rng.integers(0, 2**63, rng.integers(1, 900), dtype=np.uint64)
        a, b = (np.unique(np.append(common, rng.integers(0, 2**63, rng.integers(0, 300), dtype=np.uint64))) for _ in range(2))
        linked = 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        may = jaccard_join.sketches_allow(jaccard_join.sketch(a), len(a), jaccard_join.sketch(b), len(b))
        assert may or not linked
        parted += not may
    assert parted > 100


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (7, text.upper())], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect())
    assert got == [(0, 46, None), (1, 46, 1), (1, 46, 1), (7, 46, 1)]
    assert jaccard_join.similar_texts(docs.limit(0)).count() == 0
