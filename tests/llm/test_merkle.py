"""The hash tree against a plain recursive one built with hashlib."""

import hashlib
import random

from pyspark.sql import functions as F

from hotgrid.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes):
    """The top of a list of digests, and per node its steps as (left siblings, right siblings)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for leaf_steps, node in zip(steps, at):
            group, slot = groups[node // 3], node % 3
            leaf_steps.append((group[:slot], group[slot + 1:]))
        nodes, at = [H(*g) for g in groups], [i // 3 for i in at]
    return nodes[0] if nodes else None, steps


def expected(rows, change):
    """Per row (doc_id, source, lang, n_chars, text): the manifest's columns."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[name] = climbed([leaf(*r) for r in sources[name]])
    root, upper = climbed([trees[name][0] for name in names])
    out = []
    for name, upward in zip(names, upper):
        for row, steps in zip(sources[name], trees[name][1]):
            folded, proof = leaf(*change(row)), ""
            for left, right in steps + upward:
                folded, proof = H(*left, folded, *right), proof + "".join(left + right)
            out.append((row[0], leaf(*row), trees[name][0], root, H(proof), folded, folded == root))
    return out


def check(spark, rows, **options):
    def change(row):
        return row[:4] + (row[4].replace("\n", "") if row[4] else row[4],)

    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs = docs.withColumn("digest", F.lit(1)).withColumn("lines", F.replace("text", F.lit("\n"), F.lit("")))
    got = merkle.dataset_manifest(docs, merkle.leaf_digest(("doc_id", "source", "lang", "n_chars", "lines")), **options).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, change), key=key)


def test_manifest_equals_a_plain_tree(spark):
    r = random.Random(3)
    texts = ["", None, "a\nb", "naïve\n", "plain", "\n" * 5, "x" * 200_000]
    rows = [(i, r.choice([None, "", "hot", "hot", "hot", "é", "z"]), r.choice(["en", None]), r.choice([None, i]), r.choice(texts)) for i in range(400)]
    check(spark, rows + [rows[7]] * 3 + [(None, None, None, None, None), (-5, "one", "en", 1, "a\n")])


def test_sources_larger_than_a_run(spark):
    check(spark, [(i * 7 % 500, "hot" if i % 3 else f"s{i % 60}", "en", i, f"t{i}" + "\n" * (i % 2)) for i in range(500)], height=2)


def test_tiny_tables(spark):
    check(spark, [(1, "a", "en", 3, "one")])
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert merkle.dataset_manifest(docs).collect() == []
