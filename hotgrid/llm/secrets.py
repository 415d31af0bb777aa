"""Secrets in texts: known forms, and random strings that tokenize badly."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.batches import map_texts, text_slices
from hotgrid.session import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Every match of ASSIGN begins with one of these words.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
# Maximal runs, so a minimum length here drops what a later length test would.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Strings that may be random: one unbroken run of a key alphabet.
LEAST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
# Random-looking but public: digests (MD5, SHA-1, SHA-2), UUIDs and plain numbers.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=+/-]+)")
# The parts of such a run between its separators; a UUID is one part.
PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")
# The split pattern of the vocabulary.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters per token below which a string counts as random.
MAX_RATIO = 2.0


def ranks_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a tiktoken rank file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The worker's encoding for a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


def looks_random(text: str, encoding: tiktoken.Encoding, max_ratio: float = MAX_RATIO) -> bool:
    """Whether a string has few characters per token and isn't a known digest or identifier.

    Keys mix letters and digits; requiring both leaves long words of any language alone.
    """
    if KNOWN.fullmatch(text) or text.isalpha() or not any(map(str.isdigit, text)):
        return False
    return len(text) < max_ratio * len(encoding.encode_ordinary(text))


def random_parts(run: str, encoding: tiktoken.Encoding, max_ratio: float = MAX_RATIO) -> list[tuple[int, int]]:
    """Spans of a run that look random by themselves, such as a key behind a name or a path.

    Keys may contain separators, so neighbouring parts with few characters per
    token are taken as one.  Words, numbers, digests and UUIDs end such a span.
    """
    if KNOWN.fullmatch(run) or not any(map(str.isdigit, run)):
        return []
    spans, joined = [], False
    for m in PART.finditer(run):
        odd = not KNOWN.fullmatch(m[0]) and len(m[0]) <= max_ratio * len(encoding.encode_ordinary(m[0]))
        if odd:
            spans.append((spans.pop()[0] if joined else m.start(), m.end()))
        joined = odd
    return [(a, b) for a, b in spans if b - a >= LEAST and looks_random(run[a:b], encoding, max_ratio)]


def find_secrets(text: str | None, encoding: tiktoken.Encoding, max_ratio: float = MAX_RATIO) -> list[tuple[int, int, int]]:
    """Spans (start, kind as an index of KINDS, end) in code points, by start and then kind."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Known spans by start, each with the furthest end up to it.
    known = sorted((a, b) for a, _, b in spans)
    starts, furthest = [a for a, _ in known], list(accumulate((b for _, b in known), max))

    def free(start, end):
        before = bisect_left(starts, end)
        return not before or furthest[before - 1] <= start

    for m in CANDIDATE.finditer(text):
        if free(*m.span()) and looks_random(m[0], encoding, max_ratio):
            spans.append((m.start(), 3, m.end()))
        else:
            parts = [(m.start() + a, m.start() + b) for a, b in random_parts(m[0], encoding, max_ratio)]
            spans += [(a, 3, b) for a, b in parts if free(a, b)]
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame, ranks: str, max_ratio: float = MAX_RATIO, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Find secrets in whole texts.

    Three kinds have a known form: values assigned to a password-like name,
    access keys, and long hexadecimal runs.  Beside them, a run of key
    characters is "random" when it has fewer than ``max_ratio`` characters per
    token of the vocabulary ``ranks``, unless it is a digest, UUID or number.
    Where a whole run isn't random, its parts between separators are tested.

    Returns one row per input row: the id, ``n_assign``, ``n_access``,
    ``n_hex``, ``n_random``, ``base_sha256`` (over the spans of known form) and
    ``spans`` (all), written as kind:start:end in code points.  Null and empty
    texts have no spans; other columns are ignored.
    """
    def make():
        encoding = rank_encoding(ranks)

        def scan(ids, texts):
            found = [find_secrets(t, encoding, max_ratio) for t in texts]
            base = [_written([s for s in spans if s[1] < 3]) for spans in found]
            counts = {f"n_{name}": pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64())
                      for k, name in enumerate(KINDS)}
            return {"id": ids, "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                    "spans": [_written(spans) for spans in found]} | counts

        return scan

    columns = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    return map_texts(docs, id_col, text_col, columns, make)


def redact_secrets(docs: DataFrame, ranks: str, mask: str = "[secret]", max_ratio: float = MAX_RATIO,
                   text_col: str = "text") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mask``; rows and other columns stay as they are.

    Null texts stay null, and repeated rows are masked alike.  Masked texts leave
    the worker a few megabytes at a time.
    """
    def run(batches):
        encoding = rank_encoding(ranks)
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            masked = pa.array([_masked(t, find_secrets(t, encoding, max_ratio), mask) for t in texts], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, masked)

    return docs.mapInArrow(run, docs.schema)


def _masked(text: str | None, spans: list[tuple[int, int, int]], mask: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_spans(read_table(spark, tables, "documents"), ranks_path())
