"""Source divergence against plain counting."""

import random
import re
from collections import Counter, defaultdict

from hotgrid.llm.source_audit import source_divergence

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs, top):
    """Rows (lang, source, part, item, value, rank) for rows (lang, source, text)."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in LETTERS.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    out = []
    for lang, held in holding.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))

        def far(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_plain_counting(spark):
    r = random.Random(5)
    words = ["the", "The", "œuvre", "Œuvre", "a", "under_score", "twelveletter", "twelvelettersandmore", "x1y", "ßß"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(400):
        text = " ".join(r.choices(words, k=r.randrange(12))) if i % 9 else r.choice([None, "", " \n", "!" * 50])
        rows.append((r.choice(["en", "en", "fr", None, ""]), r.choice(["hot", "hot", "b", None, "é", f"s{i % 5}"]), text))
    rows += [rows[3]] * 5 + [("rare", "one", "few words"), ("rare", "two", None), ("alone", "only", "the " * 100_000)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, source string, text string, term int")
    for min_docs in (10, 1):
        got = source_divergence(docs, min_docs, 3)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == expected(rows, min_docs, 3)


def test_many_sources_meet_in_blocks(spark):
    rows = [("en", f"s{i:03}", f"the {chr(97 + i % 26)}x") for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(rows, 10, 10)


def test_an_empty_table_has_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
