"""Word and shingle hashes of many texts at once, as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space ends a word; A to Z count as a to z.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish modulo 2**64
SHINGLE = 5


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64."""
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that nearby inputs spread over all values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(column: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``size`` bytes, with the index of the first; a longer text stands alone.

    Only one run at a time leaves the Arrow column.  Null texts become empty.
    """

    def texts(a: int, b: int) -> list[str]:
        return [t or "" for t in column.slice(a, b - a).to_pylist()]

    start, total = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if total and total + n > size:
            yield start, texts(start, i)
            start, total = i, 0
        total += n + 1
    if start < len(column):
        yield start, texts(start, len(column))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and where each text's words begin and end in it."""
    data = [t.encode() for t in texts]
    flat = np.frombuffer(b"\n".join([b"", *data, b""]), dtype=np.uint8)
    solid = ~_SPACE[flat]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(d) + 1 for d in data])
    bounds = np.concatenate(([0], np.searchsorted(begin, ends, side="right")))
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), bounds
    sizes = end - begin
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    within = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    codes = _LOWER[flat[solid]] * powers(int(sizes.max()))[within]
    return mixed(np.add.reduceat(codes, first) + sizes.astype(np.uint64)), bounds


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of five words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    weights = powers(SHINGLE + 1)[1:]
    rolled = np.zeros(max(len(words) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        rolled += words[k : k + len(rolled)] * weights[k]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a : b - SHINGLE + 1]))
        elif b > a:
            out.append(mixed(np.array([(words[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
