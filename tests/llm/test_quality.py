"""Quality measures and certified cutoffs against plain Python."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotgrid.llm import quality

TEXTS = [None, "", "one", "a b c d", "a a a a a", "x y z q x y z", "Line one\nline\nline one\n\nLine one\n \t\nline",
         "# head $5 <b> & %", "a b c " * 30, " ".join(f"w{i}" for i in range(400)), "nb sp é 😀😀 a b nb sp é",
         "long " * 2000 + "end", "\x0b\x0c\r mixed\x0bspace"]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, words int")


def test_measures_equal_plain_python(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        want = measured(text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept != r.base_failed  # too few labels to certify any other rule
    assert quality.quality_verdicts(docs.limit(0), labels.limit(0)).count() == 0


def test_binomial_tail(spark):
    cases = [(10, 0), (10, 3), (500, 2), (90_000, 800), (90_000, 0)]
    rows = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality.binomial_tail(F.col("n"), F.col("k"), 0.01).alias("p"))
    for r in rows.collect():
        logs = [math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(.01) + (r.n - i) * math.log(.99)
                for i in range(r.k + 1)]
        assert r.p == pytest.approx(math.fsum(map(math.exp, logs)), rel=1e-6, abs=1e-300)


def test_cutoff_spares_good_documents_and_rejects_worse_ones(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "en") for i in range(1500)]
    bad = [(9000 + i, " ".join(f"#w{i}x{j}#" for j in range(60)), "en") for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1500)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, labels).where("kept").collect()}
    assert kept == set(range(1500))


@pytest.mark.parametrize("sizes", [{"de": 450, "fr": 450}, {"en": 900, "fr": 100}])
def test_small_languages_share_their_cutoffs(spark, sizes):
    good = [(f"{lang}{i}", " ".join(f"w{i}x{j}" for j in range(60)), lang) for lang, n in sizes.items() for i in range(n)]
    bad = [(f"bad {lang}{i}", " ".join(f"#w{i}x{j}#" for j in range(60)), lang) for lang in sizes for i in range(5)]
    docs = spark.createDataFrame(good + bad, "doc_id string, text string, lang string")
    labels = spark.createDataFrame([(g[0], 1) for g in good], "doc_id string, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, labels).where("kept").collect()}
    assert kept == {g[0] for g in good}
