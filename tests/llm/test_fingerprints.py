"""Fingerprints against a window-by-window version, and likeness of edited texts."""

import math
import random
from collections import Counter

import numpy as np

from hotgrid.llm import fingerprints as fp


def steps(data):
    """Entropy step of every whole window."""
    full = int(round(fp.WINDOW * math.log2(fp.WINDOW) * (1 << 20)))
    out = []
    for i in range(len(data) - fp.WINDOW + 1):
        counts = Counter(data[i:i + fp.WINDOW]).values()
        out.append(fp.STEPS * (full - sum(round(c * math.log2(c) * (1 << 20)) for c in counts)) // full)
    return out


def chosen(data, ranks):
    """Places of a text's features: leftmost least rank among the windows in reach, won often enough."""
    rank = [ranks[s] for s in steps(data)]
    wins = Counter()
    for start in range(1 - fp.REACH, len(rank)):
        near = range(max(0, start), min(len(rank), start + fp.REACH))
        wins[min(near, key=lambda i: (rank[i], i))] += 1
    return sorted(i for i, n in wins.items() if n >= fp.WINS)


def sample(r, n):
    return " ".join("".join(r.choices("aeioubcdfglmnprst", k=r.randrange(1, 11))) for _ in range(n))


def test_features_equal_a_window_by_window_search(monkeypatch):
    monkeypatch.setattr(fp, "PART", 257)  # texts cross many parts
    r = random.Random(2)
    texts = [sample(r, n) for n in (1, 3, 40, 200)] + ["", None, "é" * 60, "=" * 90, "x"]
    ranks = np.random.default_rng(1).permutation(fp.STEPS + 1)
    data, starts, ends = fp._joined(texts)
    found = fp.features(data, fp._whole(starts, ends, len(data)), ranks).tolist()
    want = []
    for text, start in zip(texts, starts.tolist()):
        if text:
            want += [start + i for i in chosen(text.encode().ljust(fp.WINDOW, b"\0"), ranks)]
    assert found == want


def test_likeness_follows_shared_text(spark):
    r = random.Random(4)
    rows = []
    for i in range(120):
        text = sample(r, r.choice([20, 100, 400, 6000]))
        rows.append((i, text, text[:len(text) // 2] + sample(r, len(text) // 12), sample(r, 300)))
    rows += [(200, None, "", "other text here"), (201, "", None, "other text here"), (202, "short", "short", "other")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, edited string, other string, step int")
    ranks = fp.entropy_ranks(docs)
    marks = docs.select("doc_id", *[fp.fingerprint(c, ranks).alias(c) for c in ("text", "edited", "other")]).checkpoint()
    got = marks.select("doc_id", fp.likeness("text", "text").alias("same"), fp.likeness("text", "edited").alias("edited"),
                       fp.likeness("text", "other").alias("other")).collect()
    assert all(row.same == 1 for row in got)
    assert all(row.edited == 1 and row.other == 0 for row in got if row.doc_id >= 200)
    assert all(0.2 < row.edited < 0.8 and row.other < 0.15 for row in got if row.doc_id < 200)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string")
    ranks = fp.entropy_ranks(docs)
    assert docs.select(fp.fingerprint("text", ranks)).collect() == []
    assert fp.digests([None, ""], ranks) == [b"", b""]
