"""Toxicity scores from a learned lexicon matched with tolerance for misspelling.

Training finds words, and word beginnings, that labelled toxic texts use far
more often than others.  They form a trie, which is intersected with a
Levenshtein automaton: a word matches if it is within one edit of a whole-word
term, or continues a term that stands for a word beginning.  A text's matches
are weighted by what training saw of them, and averaged over windows of words,
with quoted matches apart, because a report of an insult isn't one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.batches import map_texts, text_column
from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import read_table, workspace

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile(r"[\"“”„«»]")
# Labelled rows used for training, about: a fixed share is drawn by a hash of the id.
TRAINING_ROWS = 12_000
# Terms kept, and the shortest that a misspelling may match.
TERMS, FUZZY_LENGTH = 400, 5
# How much more often toxic texts must use a term, and the share of them that must.
MIN_RATIO, MIN_TEXTS = 8.0, 0.01
# Words in a context window.
WINDOW = 50
# Distinct words whose match a worker remembers.
KNOWN_WORDS = 500_000


class LexiconAutomaton:
    """A trie of terms intersected with a Levenshtein automaton of one edit.

    A term ending in "*" stands for longer words that begin with it, without
    edits.  States are sets of (trie node, edits) and are made when first met,
    so reading a letter is usually one dictionary lookup.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.begins: dict[int, str] = {}
        self.fuzzy: set[int] = {0}
        for term in sorted(terms):
            node = 0
            path = [0]
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
                path.append(node)
            (self.begins if term.endswith("*") else self.ends)[node] = term
            if not term.endswith("*") and len(term) >= FUZZY_LENGTH:
                self.fuzzy.update(path)
        self.letters = {letter for node in self.children for letter in node}
        self.start = self._close({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _close(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out one letter of a term."""
        skipped = {(c, 1) for node, edits in states if edits == 0 for c in self.children[node].values() if c in self.fuzzy}
        return frozenset(states | skipped)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in states:
            if letter in self.children[node]:
                child = self.children[node][letter]
                if edits == 0 or child in self.fuzzy:
                    out.add((child, edits))
            if edits == 0 and node in self.fuzzy:
                out.add((node, 1))
                out.update((c, 1) for c in self.children[node].values() if c in self.fuzzy)
        return self._close(out)

    def match(self, word: str) -> str | None:
        """The term that a word matches: "term", "term*" for a beginning, "term~" for a misspelling."""
        states, begun = self.start, None
        for at, letter in enumerate(word):
            key = (states, letter if letter in self.letters else "")
            found = self.steps.get(key)
            if found is None:
                found = self.steps[key] = self._step(*key)
            states = found
            if not states:
                break
            if self.begins and at + 1 < len(word):
                begun = next((self.begins[n] for n, edits in states if edits == 0 and n in self.begins), begun)
        exact = next((self.ends[n] for n, edits in states if edits == 0 and n in self.ends), None)
        if exact or begun:
            return exact or begun
        near = sorted(self.ends[n] for n, edits in states if n in self.ends and len(self.ends[n]) >= FUZZY_LENGTH)
        return near[0] + "~" if near else None


@dataclass
class Matcher:
    """Finds the lexicon's terms in texts and summarises them as features."""

    terms: list[str]
    weights: dict[str, float] | None = None
    known: dict[str, str | None] = field(default_factory=dict)

    def __post_init__(self):
        self.automaton = LexiconAutomaton(self.terms)

    def __reduce__(self):
        return Matcher, (self.terms, self.weights)

    def matches(self, text: str | None) -> tuple[list[tuple[int, str]], int]:
        """(word index, matched term) of every match, and the number of words."""
        words = WORD.findall(text.lower()) if text else []
        distinct = set(words)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in distinct.difference(self.known):
            self.known[word] = self.automaton.match(word)
        hits = {w for w in distinct if self.known[w]}
        return [(i, self.known[w]) for i, w in enumerate(words) if w in hits] if hits else [], len(words)

    def features(self, text: str | None) -> list[float]:
        """Weight per word overall, in the strongest window and in quotations, and the total."""
        found, n = self.matches(text)
        found = [(i, self.weights[t]) for i, t in found if self.weights.get(t, 0) > 0]
        if not found:
            return [0.0, 0.0, 0.0, 0.0]
        quoted = self._quoted(text) if QUOTES.search(text) else set()
        windows: Counter = Counter()
        for i, w in found:
            if i not in quoted:
                windows[i // WINDOW] += w
        total = sum(windows.values())
        aside = sum(w for i, w in found if i in quoted)
        return [100 * total / (n + 10), max(windows.values(), default=0.0), 100 * aside / (n + 10), float(np.log1p(total))]

    @staticmethod
    def _quoted(text: str) -> set[int]:
        """Indexes of the words between two quotation marks of one line."""
        inside, at = set(), 0
        for line in text.lower().split("\n"):
            parts = QUOTES.split(line)
            for k, part in enumerate(parts):
                n = len(WORD.findall(part))
                if k % 2 and k < len(parts) - 1:
                    inside.update(range(at, at + n))
                at += n
        return inside


@dataclass
class ToxicityModel:
    """A lexicon matcher and a logistic regression on its features."""

    matcher: Matcher
    centre: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.matcher.features(t) for t in texts]).reshape(-1, 4)
        z = np.column_stack([np.ones(len(x)), (x - self.centre) / self.scale]) @ self.coefficients
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _terms(training: DataFrame) -> list[str]:
    """Words and beginnings that toxic texts use much more often than others, counted by Spark."""
    words = training.select("id", "toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("w"))
    spelled = words.select("id", "toxic", F.explode(F.concat(F.array("w"), F.when(F.length("w") > 4, F.transform(
        F.sequence(F.lit(4), F.least(F.length("w") - 1, F.lit(12))), lambda n: F.concat(F.substring("w", F.lit(1), n), F.lit("*"))))
        .otherwise(F.array().cast("array<string>")))).alias("term"))
    totals = {r.toxic: (r.texts, r.words) for r in words.groupBy("toxic").agg(
        F.count_distinct("id").alias("texts"), F.count("*").alias("words")).collect()}
    if set(totals) != {0, 1}:
        return []
    in_toxic = (spelled.where("toxic = 1").groupBy("term", "id").count().groupBy("term")
                .agg(F.sum("count").alias("toxic_uses"), F.count("*").alias("texts"))
                .where(F.col("texts") >= max(3, MIN_TEXTS * totals[1][0])).orderBy(F.desc("texts"), "term").limit(50_000))
    elsewhere = spelled.where("toxic = 0").join(bounded_broadcast(in_toxic.select("term")), "term", "left_semi").groupBy("term").count()
    ratio = (F.col("toxic_uses") / totals[1][1]) / ((F.coalesce("count", F.lit(0)) + 1) / totals[0][1])
    ranked = (in_toxic.join(elsewhere, "term", "left").where(ratio >= MIN_RATIO)
              .orderBy(F.desc(F.log(ratio) * F.sqrt("texts")), F.col("term").endswith("*"), F.length("term"), "term").limit(10 * TERMS).collect())
    kept: list[str] = []
    for term in (r.term for r in ranked):
        stem = term.rstrip("*")
        if len(kept) < TERMS and not any(stem.startswith(k.rstrip("*")) or k.startswith(stem) for k in kept):
            kept.append(term)
    return kept


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Ridge logistic regression by Newton steps; x has a column of ones."""
    b = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon, the terms' weights and the final regression from labelled texts.

    About ``rows`` labelled rows are used, drawn by a hash of the id.  Rows
    with a null id or label are ignored.  Without both labels, every text gets
    the same score, the share of toxic labels (0 without labels).
    """
    workspace(docs.sparkSession)
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["id"])
    training = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .join(bounded_broadcast(drawn), "id").repartition(F.col("id")).checkpoint())
    terms = _terms(training)
    matcher = Matcher(terms)

    def count_make():
        def found(ids, texts):
            both = [matcher.matches(t) for t in texts]
            return {"id": ids, "n": pa.array([n for _, n in both], pa.int64()),
                    "terms": pa.array([[t for _, t in hits] for hits, _ in both], pa.list_(pa.string()))}
        return found

    hits = map_texts(training, "id", "text", "n long, terms array<string>", count_make).join(training.select("id", "toxic"), "id")
    words = {r.toxic: r.n for r in hits.groupBy("toxic").agg(F.sum("n").alias("n")).collect()}
    uses = {(r.term, r.toxic): r["count"] for r in hits.select("toxic", F.explode("terms").alias("term")).groupBy("term", "toxic").count().collect()}
    matcher.weights = {term: float(np.log((uses.get((term, 1), 0) + 0.1) / (words.get(1) or 1) / ((uses.get((term, 0), 0) + 1) / (words.get(0) or 1))))
                       for term, _ in uses}
    for term in terms:  # misspellings that training never met count half as much as the term
        if len(term) >= FUZZY_LENGTH and not term.endswith("*"):
            matcher.weights.setdefault(term + "~", matcher.weights.get(term, 0.0) / 2)

    def feature_make():
        return lambda ids, texts: {"id": ids, "x": pa.array([matcher.features(t) for t in texts], pa.list_(pa.float64()))}

    rows = map_texts(training, "id", "text", "x array<double>", feature_make).join(training.select("id", "toxic"), "id").select("x", "toxic").collect()
    x, y = np.array([r.x for r in rows]).reshape(-1, 4), np.array([r.toxic for r in rows], float)
    if not 0 < y.sum() < len(y):
        constant = np.clip(y.mean() if len(y) else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(matcher, np.zeros(4), np.ones(4), np.array([np.log(constant / (1 - constant)), 0, 0, 0, 0]))
    centre, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    return ToxicityModel(matcher, centre, scale, _logistic(np.column_stack([np.ones(len(x)), (x - centre) / scale]), y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts from 0 to 1; null and empty texts are scored as texts without matches."""
    def make():
        return lambda ids, texts: {"id": ids, "score": pa.array(model.scores(texts), pa.float64())}

    return map_texts(docs, id_col, text_col, "score double", make)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Drop the rows whose text scores ``threshold`` or more; all columns stay.

    Null and empty texts are scored as texts without matches, and each repeated
    row is scored like the others.
    """
    return docs.where(text_column(text_col, "double", lambda: model.scores) < threshold)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in five, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = train_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
