"""SentencePiece BPE encoding and decoding as a shortest path.

The vocabulary is a weighted transducer from characters to pieces: one arc per
piece, byte arcs for characters that no piece has, and a weight on every pair
of neighbouring pieces, 0 if merging their joined text by score gives back the
two pieces, infinite otherwise.  Composed with a text, it has exactly one path
of finite weight (in the tropical semiring, where paths add and choices take
the minimum), and that path is the text's BPE encoding.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from hotgrid.llm.batches import map_texts
from hotgrid.session import read_table

# Pieces have the space mark only at their beginning, so a text can be cut before a mark.
UNIT = re.compile("▁+[^▁]*|[^▁]+")
# Memory for the units that a worker remembers, what one costs beside its characters, and remembered piece pairs.
KEPT_BYTES, UNIT_COST, KEPT_PAIRS = 128 << 20, 200, 1_000_000


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a SentencePiece model; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTransducer:
    """Encodes and decodes with the pieces, scores and normaliser of one BPE model."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(len(self.model))
        self.text = [self.model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][3:5], 16): i for i in ids if self.model.is_byte(i)}
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.pieces = {self.text[i]: i for i in plain}
        self.scores = {self.text[i]: self.model.get_score(i) for i in plain}
        # What pieces begin with: no piece goes on where a text leaves these.
        self.beginnings = {piece[:i] for piece in self.pieces for i in range(1, len(piece) + 1)}
        self.output = [self.text[i].replace("▁", " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, bytes] = {}
        self.kept = 0

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: neighbours are joined while possible, the best score and then the left first."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _stable(self, a: str, b: str) -> bool:
        """Whether the pair has weight 0."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            found = self.pairs[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return found

    def shortest_path(self, text: str) -> list[str]:
        """The pieces, or single unknown characters, on the only path of finite weight."""
        if text in self.scores and self._stable("", text):
            return [text]
        last, known = [""] + [None] * len(text), self.pairs.get
        for start in range(len(text)):
            before = last[start]
            if before is None:
                continue
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if last[end] is None and (piece in self.scores or end == start + 1):
                    stable = known((before, piece))
                    if self._stable(before, piece) if stable is None else stable:
                        last[end] = piece
                if piece not in self.beginnings:
                    break
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _unit(self, unit: str) -> bytes:
        ids = []
        for piece in self.shortest_path(unit):
            ids += [self.pieces[piece]] if piece in self.pieces else [self.bytes.get(b, self.model.unk_id()) for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text; a null text has none."""
        units = UNIT.findall(self.model.normalize(text)) if text else []
        if self.kept > KEPT_BYTES:
            self.units.clear()
            self.kept = 0
        for unit in set(units).difference(self.units):
            self.units[unit] = self._unit(unit)
            self.kept += UNIT_COST + len(unit) + len(self.units[unit])
        return b"".join(map(self.units.__getitem__, units))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces and bytes joined, without the space that encoding puts first."""
        data = b"".join(map(self.output.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_transducer(path: str) -> PieceTransducer:
    """The worker's transducer for a model file."""
    return PieceTransducer(path)


def piece_ids(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece BPE model and decode them again.

    Returns one row per input row: the id, ``ids`` (as the library gives them),
    ``n_ids``, ``ids_crc32`` (of little-endian 32-bit ids) and ``restored``,
    whether decoding gives back the text.  A text that has the space mark
    U+2581 itself, or that the model's normaliser changes, isn't restored.
    Null and empty texts have no ids and count as restored.
    """
    def make():
        transducer = piece_transducer(model)

        def encode(ids, texts):
            found = [transducer.encode(t) for t in texts]
            arrays = [np.frombuffer(b, "<u4") for b in found]
            ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
            return {"id": ids, "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32))),
                    "n_ids": pa.array([len(a) for a in arrays], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(b) for b in found], pa.int64()),
                    "restored": [transducer.decode(a) == (t or "") for a, t in zip(arrays, texts)]}

        return encode

    return map_texts(docs, id_col, text_col, "ids array<int>, n_ids long, ids_crc32 long, restored boolean", make)


def document_piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents with the 32k BPE model."""
    return piece_ids(read_table(spark, tables, "documents"), model_path()).drop("ids")
