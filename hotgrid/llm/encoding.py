"""Byte-level BPE ids of whole texts, encoding every distinct unit once.

A byte-level BPE first splits a text at its pre-token pattern.  The units cut
here (a visible run with the single space or line feed before it, or a run of
white space) always begin and end where a pre-token does, so cutting there
never changes the ids.  Natural text repeats its words: a worker encodes each
distinct unit once with the tokenizers library and joins the stored ids, which
gives the library's own result for a fraction of the work.  Long texts need no
special case, because no call to the library sees more than one unit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as the pre-token pattern sees it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(rf"[ \n]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# A unit's separator, its word, and closing marks, which are a pre-token of their own.
PARTS = re.compile(r"(\n?)( ?[^\W_]*)([.,;:!?%&$#*|)]*)")
# Memory for units kept by a worker between batches, and what one costs beside its
# characters; later units last for one batch only.
KEPT_BYTES, UNIT_COST = 64 << 20, 200
# A word of Latin letters is one pre-token, so the vocabulary's merges apply to it directly.
LETTERS = re.compile(r" ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+")
# A separator that always starts a pre-token: long texts are cut before one.
SAFE_BREAK = re.compile(rf"(?<=[^{_SPACE}])[ \n](?=[^{_SPACE}])")
# Characters of a long text cut into units at a time.
LONG_TEXT = 1 << 20


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class Units(dict):
    """Ids of units as little-endian 32-bit integers; a unit is encoded when it is first asked for."""

    def __init__(self, library: Tokenizer, special: set[str]):
        super().__init__({"": b""})
        self.library, self.model = library, library.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(1 + max(library.get_vocab().values(), default=0))]
        # A special string is one id, so no word may be taken apart from it.
        self.direct = not any(map(LETTERS.fullmatch, special))
        self.added: list[str] = []

    def __missing__(self, unit: str) -> bytes:
        if self.direct and LETTERS.fullmatch(unit):
            word = unit.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(word)])
        elif not unit.isspace() and (m := PARTS.fullmatch(unit)) and (m[1] or m[3]) and m[2] != " " and m[3] != unit:
            found = (self["\n"] if m[1] else b"") + self[m[2]] + self[m[3]]
        elif unit[0] == "\n" and len(unit) > 1 and not unit.isspace():
            found = self["\n"] + self[unit[1:]]
        else:
            ids = self.library.encode_batch_fast([unit], add_special_tokens=False)[0].ids
            found = b"".join([self.id_bytes[i] for i in ids])
        self[unit] = found
        self.added.append(unit)
        return found


class UnitEncoder:
    """Encodes texts with one byte-level BPE file into little-endian 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        self.units = Units(self.library, special)
        self.kept = 0
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _cut(self, text: str) -> list[str]:
        """Units of a text; special strings inside it end the text before them."""
        if self.special is None or not self.special.search(text):
            return UNIT.findall(text)
        units = []
        for i, part in enumerate(self.special.split(text)):
            units += [part] if i % 2 else UNIT.findall(part)
        return units

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null and empty texts have none."""
        if any(text and len(text) > LONG_TEXT for text in texts):
            return [b"".join(b for part in safe_parts(text or "") for b in self._encode([part])) for text in texts]
        return self._encode(texts)

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        units = self.units
        full = self.kept > KEPT_BYTES
        out = [b"".join(map(units.__getitem__, self._cut(text))) if text else b"" for text in texts]
        if full:
            for unit in units.added:
                units.pop(unit, None)
        else:
            self.kept += sum(UNIT_COST + len(unit) + len(units[unit]) for unit in units.added)
        units.added.clear()
        return out


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters whose ids join to those of the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BREAK.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    """The worker's encoder for a vocabulary file."""
    return UnitEncoder(path)
