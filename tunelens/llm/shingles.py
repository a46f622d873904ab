"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from tunelens.llm.common import BLANKS

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS.encode())] = True
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and how many belong to each text."""
    coded = [t.encode().translate(_LOWER) for t in texts]
    data = np.frombuffer(b" ".join(coded) + b" ", np.uint8)
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(np.append(True, blank)))
    starts, ends = edge[::2], edge[1::2]
    sizes = ends - starts
    ends_of_texts = np.cumsum(np.fromiter((len(c) + 1 for c in coded), np.int64, len(coded)))
    upto = np.searchsorted(starts, ends_of_texts)
    if not len(starts):
        return np.zeros(0, np.uint64), upto
    letters = _BYTE[data[~blank]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    power = np.cumprod(np.full(int(sizes.max()), _STEP))
    return mix(np.add.reduceat(letters * power[place], first) + sizes.astype(np.uint64)), np.diff(upto, prepend=0)


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """The set of ``width``-word shingles of each text; fewer words make one shingle, none an empty set."""
    words, counts = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs = mix(runs * _STEP + words[i:i + len(runs)])
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(runs[at:at + n - width + 1]))
        else:
            short = np.zeros(min(n, 1), np.uint64)
            for w in words[at:at + n]:
                short = mix(short * _STEP + w + np.uint64(n))
            sets.append(short)
        at += n
    return sets
