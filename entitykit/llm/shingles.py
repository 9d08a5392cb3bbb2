"""Word shingles of a text as 64-bit hashes, and their min-max signatures (numpy, a batch of texts at a time)."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
PERMUTATIONS = 100
SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_SPACES = b"\t\n\x0b\x0c\r "
_KEEP = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


# powers of the base and of its inverse modulo 2**64, for hashing all words of a slice at once
_UP = _powers(_BASE, SLICE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)
_rng = np.random.default_rng(20240501)
_XOR = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_MUL = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)`` of the words of ``data``, in order.

    A-Z count as a-z, and words end at ASCII white space.  The bytes are hashed in slices
    that end at white space; a word longer than a slice is hashed from the hashes of its parts.
    """
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and data[end] not in _SPACES:
                    end += 1
        if end - at > SLICE_BYTES:
            parts = [_slice_hashes(data[i : min(i + SLICE_BYTES, end)])[0] for i in range(at, end, SLICE_BYTES)]
            whole = np.array([len(parts)], dtype=np.uint64)
            for part in parts:
                whole = mix(whole ^ part)
            hashes.append(whole)
            starts.append(np.array([at]))
        else:
            found, where = _slice_hashes(data[at:end])
            hashes.append(found)
            starts.append(where + at)
        at = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def _slice_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[raw] * _UP[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN[starts]), starts


def batches(texts: list[bytes | None]):
    """Slices of ``texts`` of about ``BATCH_BYTES`` each; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= BATCH_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[bytes | None], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: ``values[bounds[i]:bounds[i + 1]]``, sorted.

    A shingle is the hash of a run of ``words`` words.  A text with fewer words gives its
    whole sequence as one shingle; a null text or one without words gives none.
    """
    lengths = np.array([len(t or b"") + 1 for t in texts], dtype=np.int64)
    hashes, starts = word_hashes(b"\n".join(t or b"" for t in texts))
    ends = np.searchsorted(starts, np.cumsum(lengths))
    counts = np.diff(ends, prepend=0)
    width = np.minimum(counts, words)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        runs[: len(hashes) - k] = runs[: len(hashes) - k] * _STEP + hashes[k:]
    runs = mix(runs)
    keep = np.maximum(counts - words + 1, np.minimum(counts, 1))
    first = ends - counts
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        whole = np.array([width[i]], dtype=np.uint64)
        for h in hashes[first[i] : ends[i]]:
            whole = mix(whole * _STEP + h)
        runs[first[i]] = whole[0]
    bounds = np.concatenate([[0], np.cumsum(keep)])
    values = runs[np.repeat(first - bounds[:-1], keep) + np.arange(bounds[-1])]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][keep > 0]] = True
    seen = np.concatenate([[0], np.cumsum(new)])
    return values[new], seen[bounds]


def min_max_signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set and permutation, 16 bits of the smallest and of the largest hashed shingle.

    Both ends of one evaluation are samples of the set, so half as many evaluations give
    as many signature values as plain min-hashing.  Empty sets get zeros.
    """
    out = np.zeros((len(bounds) - 1, PERMUTATIONS, 2), dtype=np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        starts = bounds[full]
        for j in range(PERMUTATIONS):
            hashed = (values ^ _XOR[j]) * _MUL[j]
            out[full, j, 0] = np.minimum.reduceat(hashed, starts) >> _KEEP
            out[full, j, 1] = np.maximum.reduceat(hashed, starts) >> _KEEP
    return out.reshape(len(out), -1)
