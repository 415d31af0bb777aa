"""Count the terms of many texts by sorting pointers to where they start.

A term is a run of letters: A-Z and a-z, which count as equal, and every
character beyond ASCII.  Pointers into the texts' own bytes are sorted by a
multikey quicksort, so no term is copied until its run of equal ones has been
counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Bytes that the sort compares at a time, and the mask of those that a term still has.
STEP = 8
_OWN = np.array([(1 << 64) - (1 << 8 * (STEP - k)) for k in range(STEP + 1)], np.uint64)


def _sorted_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of terms: their order, and whether each begins a run of equal terms.

    All slices of terms that agree so far are sorted by their next eight bytes;
    where terms agree again and go on, a slice is sorted further.  Equal terms
    keep the order of their pointers.  ``data`` has eight spare bytes at its end.
    """
    eight = np.ndarray(len(data) - STEP + 1, ">u8", data, strides=(1,))

    def characters(terms, depth):
        left = np.clip(sizes[terms] - depth, 0, STEP)
        return eight[np.where(left > 0, starts[terms] + depth, 0)].astype(np.uint64) & _OWN[left]

    order, begins, depth = np.arange(len(starts)), np.zeros(len(starts), bool), 0
    begins[:1] = True
    while len(order):
        heads = np.flatnonzero(begins)
        lengths = np.diff(heads, append=len(order))
        undecided = (lengths > 1) & (np.maximum.reduceat(sizes[order], heads) > depth)
        place = np.flatnonzero(np.repeat(undecided, lengths))
        if not len(place):
            break
        terms, slices = order[place], np.repeat(np.arange(len(heads)), lengths)[place]
        found = characters(terms, depth)
        inner = np.lexsort((found, slices)) if depth else np.argsort(found, kind="stable")
        order[place] = terms[inner]
        begins[place] |= np.diff(found[inner], prepend=np.uint64(0)) != 0
        depth += STEP
    return order, begins


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Count every term per group of texts; ``groups`` numbers the group of each text.

    Returns for each group and term that occurs: the group, the term, its
    occurrences and the texts that hold it.
    """
    by_group = np.argsort(groups, kind="stable")
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").take(pa.array(by_group)).cast(pa.large_string()),
                                        *pa.array(["", "\n"], pa.large_string()))
    _, offsets, buffer = ended.buffers()
    ends = np.frombuffer(offsets, np.int64)[1:len(ended) + 1]
    data = np.concatenate([_LOWER[np.frombuffer(buffer, np.uint8)[:ends[-1] if len(ends) else 0]], np.zeros(STEP, np.uint8)])
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False))
    starts, sizes = edges[0::2], edges[1::2] - edges[0::2]

    order, begins = _sorted_pointers(data, starts, sizes)
    text = np.searchsorted(ends, starts, side="right")[order]
    group = groups[by_group][text] if len(text) else text
    runs = np.flatnonzero(begins | (np.diff(group, prepend=-1) != 0))
    new_text = begins | (np.diff(text, prepend=-1) != 0)
    counts = np.diff(runs, append=len(order))
    holding = np.add.reduceat(new_text.astype(np.int64), runs) if len(runs) else counts

    terms = order[runs]
    bounds = np.concatenate([[0], np.cumsum(sizes[terms])])
    letters = data[np.repeat(starts[terms] - bounds[:-1], sizes[terms]) + np.arange(bounds[-1])]
    words = pa.LargeStringArray.from_buffers(len(terms), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    return group[runs], words.cast(pa.string()), counts, holding
