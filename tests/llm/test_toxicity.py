"""The lexicon automaton against edit distances, and held-out accuracy on made-up texts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hotgrid.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.text("abcz", max_size=8), st.lists(st.text("abc", min_size=1, max_size=7), max_size=4, unique=True),
       st.lists(st.text("abc", min_size=2, max_size=3), max_size=2, unique=True))
def test_automaton_accepts_what_edit_distance_does(word, whole, begins):
    found = toxicity.LexiconAutomaton([*whole, *(b + "*" for b in begins)]).match(word)
    if word in whole:
        assert found == word
    elif any(word.startswith(b) and len(word) > len(b) for b in begins):
        assert found.endswith("*") and word.startswith(found[:-1])
    elif near := [t for t in whole if len(t) >= toxicity.FUZZY_LENGTH and distance(word, t) <= 1]:
        assert found == min(near) + "~"
    else:
        assert found is None


def test_learned_scores_separate_abuse_from_plain_and_odd_texts(spark):
    # Invented words: "grumblot" and "snarkel" play the part of insults.
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioustrn", k=rng.randint(3, 9))) for _ in range(500)]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(toxic * (1 + len(words) // 30)):
            words[rng.randrange(len(words))] = rng.choice(["grumblot", "snarkel"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [
        (900, None, None), (901, "", None), (902, "you Grumblott " * 5, None), (903, "word " * 100_000, None),
        (904, " ".join(plain[:30]) + ' he said "grumblot" ' + " ".join(plain[:200]), None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(None, 1), (900, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where(~toxicity.held_out()))
    assert {"grumblot", "snarkel"} <= set(model.matcher.terms)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == y for i, _, y in rows)
    assert got[902] >= 0.5 > max(got[900], got[901], got[903], got[904])
    empty = toxicity.train_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("score >= 0.5").count() == 0
