"""Words of whole texts as 64-bit hashes, in NumPy.

Arrow hands a task its texts as one byte buffer. Words are cut and hashed on
that buffer, so no Python object is made per word. Memory stays at eight bytes
a word plus a fixed work area, however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: the bytes that end a word in ``SPACED``.
WHITE_SPACE = b" \t\n\v\f\r"

#: Bytes hashed at once.
WORK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (a fixed bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed 64-bit numbers that look random."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def _byte_values(separators: bytes) -> np.ndarray:
    """A number per byte: A-Z count as a-z, separators as zero."""
    values = numbers(256, 11)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words between white space, with A-Z lower-cased.
SPACED = _byte_values(WHITE_SPACE)
#: Words of letters and digits: all other ASCII separates, so "idiot," is "idiot".
PLAIN = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each."""
    if len(_POWERS[0]) < length:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(length, WORK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def word_hashes(texts: pa.Array, values: np.ndarray = SPACED, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``texts`` and where each text's words begin.

    With ``stem``, only so many leading characters of each word count.

    Words of text ``i`` are ``hashes[begin[i]:begin[i + 1]]``. A null text has
    no words. Equal words have equal hashes in every task and run.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    count = len(texts)
    if count == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint64), np.zeros(count + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + count + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = (values != 0)[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = inside[edges]  # a word ends with its text
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + WORK_BYTES)))
        high = starts[to] if to < len(starts) else len(raw)
        up, down = _powers(high - low)
        inner = starts[at:to] - low
        terms = values[raw[low:high]] * up[: high - low]
        if stem:
            nth = np.cumsum((raw[low:high] & 0xC0) != 0x80)  # characters begun so far
            terms[nth - np.repeat(nth[inner], np.diff(np.append(inner, high - low))) >= stem] = 0
        sums = np.add.reduceat(terms, inner)
        hashes[at:to] = mix(sums * down[inner])
        at = to
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, begin: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``width`` words, and where each text's runs begin.

    A text with fewer words has one run, its whole sequence; one without words
    has none.
    """
    words = np.diff(begin)
    runs = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], runs)
    end = np.repeat(begin[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(numbers(width, 23) | np.uint64(1)):
        here = at + k
        within = here < end
        total[within] += hashes[here[within]] * factor
    return mix(total), first
