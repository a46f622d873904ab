"""Encode many texts with a tokenizers-library tokenizer, each distinct stretch of text once."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Stretches of text whose ids a worker remembers.
REMEMBERED = 600_000


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up; ``new`` lists those since it was last emptied."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class UnitEncoder:
    """Ids of texts that fall apart into units which the tokenizer encodes independently.

    ``units`` must only cut where the tokenizer itself always cuts.  Texts that
    hold one of ``whole`` (strings the tokenizer looks for before it cuts) are
    encoded in one piece.  ``expected`` may give the ids that units should have:
    ``encode`` tells in which texts the tokenizer gave others.
    ``quick`` may give the ids of a unit in a cheaper way, or None where it has none.
    """

    def __init__(self, tokenizer: Tokenizer, units: re.Pattern[str], whole: list[str] | None = None,
                 expected: Callable[[list[str]], list[list[int]]] | None = None,
                 quick: Callable[[str], list[int] | None] | None = None) -> None:
        self.tokenizer, self.units, self.expected, self.quick = tokenizer, units, expected, quick
        self.whole = re.compile("|".join(map(re.escape, whole))) if whole else None
        self._forget()

    def _forget(self) -> None:
        self.index = Numbering()
        self.ids, self.sizes, self.right = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, bool)

    def _ids_of(self, units: list[str]) -> list[list[int]]:
        found = [self.quick(u) if self.quick and not (self.whole and self.whole.search(u)) else None for u in units]
        rest = [u for u, ids in zip(units, found, strict=True) if ids is None]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    def _learn(self, new: list[str]) -> None:
        found = self._ids_of(new)
        wanted = self.expected(new) if self.expected else found
        right = [a == b for a, b in zip(found, wanted, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.right = np.concatenate([self.right, np.array(right, bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids one after the other, how many belong to each text, and whether the tokenizer was right on it."""
        if len(self.index) > REMEMBERED:
            self._forget()
        cut = [[t] if self.whole and self.whole.search(t) else self.units.findall(t) for t in texts]
        n_units = np.fromiter(map(len, cut), np.int64, len(cut))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, int(n_units.sum()))
        if self.index.new:
            self._learn(self.index.new)
            self.index.new = []
        sizes, starts = self.sizes[at], (np.cumsum(self.sizes) - self.sizes)[at]
        ids = self.ids[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]
        ends = np.cumsum(n_units)
        upto, wrong = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(~self.right[at]))
        return ids, upto[ends] - upto[ends - n_units], wrong[ends] == wrong[ends - n_units]
