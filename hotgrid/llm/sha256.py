"""SHA-256 over 64-byte blocks of many messages at once, with states that can be kept.

A digest written as hexadecimal text fills exactly one block.  A hash over
several digests can therefore be stopped before any of them, stored as eight
32-bit words, and resumed later in another process.
"""

from __future__ import annotations

from functools import reduce
from operator import xor

import numpy as np


def _root_words(power: int, count: int) -> np.ndarray:
    """The first 32 bits of the fractional parts of the primes' square (2) or cube (3) roots."""
    primes = [n for n in range(2, 400) if all(n % d for d in range(2, int(n ** 0.5) + 1))][:count]
    words = []
    for prime in primes:
        target, low, high = prime << (32 * power), 0, 1 << 40
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if middle ** power <= target else (low, middle)
        words.append(low & 0xFFFFFFFF)
    return np.array(words, np.uint32)


START = _root_words(2, 8)
_ROUND = _root_words(3, 64)
# Messages hashed together, so that all working arrays stay in the processor's cache.
_SLICE = 8192
# Four hexadecimal characters of every 16-bit number, as one big-endian word.
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8).astype(np.uint32)
_number = np.arange(1 << 16)
_HEX = reduce(np.bitwise_or, [_DIGITS[(_number >> (4 * k)) & 15] << np.uint32(8 * k) for k in range(4)])


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def hex_block(words: np.ndarray) -> np.ndarray:
    """The block (n, 16) that holds each digest (n, 8) as lower-case hexadecimal text."""
    out = np.empty((len(words), 16), np.uint32)
    out[:, 0::2] = _HEX[words >> np.uint32(16)]
    out[:, 1::2] = _HEX[words & np.uint32(0xFFFF)]
    return out


def end_block(blocks: np.ndarray) -> np.ndarray:
    """The closing block (n, 16) of messages that are ``blocks`` whole blocks long."""
    out = np.zeros((len(blocks), 16), np.uint32)
    bits = np.asarray(blocks, np.uint64) * np.uint64(512)
    out[:, 0] = 1 << 31
    out[:, 14], out[:, 15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return out


def resume(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block (n, 16) of each message."""
    out = np.empty_like(states)
    for start in range(0, len(states), _SLICE):
        part = slice(start, start + _SLICE)
        out[part] = _resume(states[part].T.copy(), blocks[part].T.copy()).T
    return out


def _resume(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    words = list(block)
    for i in range(16, 64):
        early, late = words[i - 15], words[i - 2]
        words.append(words[i - 16] + words[i - 7]
                     + reduce(xor, (_turn(early, 7), _turn(early, 18), early >> np.uint32(3)))
                     + reduce(xor, (_turn(late, 17), _turn(late, 19), late >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state
    for word, constant in zip(words, _ROUND):
        first = h + reduce(xor, (_turn(e, 6), _turn(e, 11), _turn(e, 25))) + (g ^ (e & (f ^ g))) + constant + word
        second = reduce(xor, (_turn(a, 2), _turn(a, 13), _turn(a, 22))) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def to_words(digests: list[bytes]) -> np.ndarray:
    """Digests of 32 bytes as words (n, 8)."""
    return np.frombuffer(b"".join(digests), ">u4").astype(np.uint32).reshape(-1, 8)


def to_bytes(words: np.ndarray) -> list[bytes]:
    """Words (n, 8) as digests of 32 bytes."""
    data = words.astype(">u4").tobytes()
    return [data[i:i + 32] for i in range(0, len(data), 32)]
