"""Count the tokens of texts under a SentencePiece BPE model without encoding them.

Texts fall apart into pre-tokens that no merge crosses.  New pre-tokens of a
batch are held as one ragged numpy array of symbols; in each pass every sequence
applies its lowest-rank pair, all sequences at once, until none has a pair left.
The count is the number of surviving symbols.  Counts of pre-tokens are kept, so
that frequent ones are merged once for each worker process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import read_columns, tokenizer_file
from tunelens.llm.piece_model import NORMAL, SPACE, UNUSED, USER_DEFINED, read_piece_model

#: Pre-tokens remembered by a worker, and characters of text handled at once.
REMEMBERED, AT_ONCE = 500_000, 2_000_000
NO_RANK = np.iinfo(np.int64).max


class MergeCounter:
    """Counts the symbols that are left of a text once all merges are applied."""

    def __init__(self, path: str) -> None:
        model = read_piece_model(path)
        if model.unigram or not model.byte_fallback or model.remove_extra_blanks or model.charsmap or {USER_DEFINED, UNUSED} & {*model.kinds}:
            raise ValueError("token counts need a BPE model with byte fallback, plain normalisation and no special piece kinds")
        known = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds, strict=True) if k == NORMAL}
        names = [*known, *sorted({c for p in known for c in p} - {*known})]
        ids = {p: i for i, p in enumerate(names)}
        self.tokens = np.array([1 if p in known else len(p.encode()) for p in names] + [1, 2, 3, 4])
        points = np.arange(0x110000)  # characters in no piece become as many byte tokens as they have bytes
        self.symbol = len(names) + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.symbol[ord(" ")] = ids.get(SPACE, self.symbol[ord(SPACE)])
        order = {s: r for r, s in enumerate(sorted({*known.values()}, reverse=True))}
        rank = np.array([order[known[p]] if p in known and len(p) > 1 else -1 for p in names])
        splits = [(ids[p[:i]], ids[p[i:]], ids[p]) for p in known for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
        left, right, self.merged = np.array(sorted(splits), dtype=np.int64).reshape(-1, 3).T
        self.pairs, self.rank = left << 32 | right, rank[self.merged]
        # a symbol that can go on into an earlier merge must not be made at several places at once
        self.alone = np.zeros(len(self.tokens), dtype=bool)
        for part in (left, right):
            self.alone[part[self.rank < rank[part]]] = True
        long = "".join(p for p in known if len(p) > 1)
        self.pretoken = re.compile(" *[^ ]+| +" if "\n" in long else "\n| *[^ \n]+| +")
        if any(SPACE in p.lstrip(SPACE) for p in known):
            raise ValueError("a piece of this model spans a word boundary")
        self.prefix = " " if model.dummy_prefix else ""
        self.counts: dict[str, int] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions in the pair table, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each of the (non-empty) pre-tokens."""
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        out, who = np.zeros(len(words), dtype=np.int64), np.arange(len(words))
        owner = np.repeat(who, sizes)
        pair = np.append(self._look_up(symbols[:-1], symbols[1:]), -1)
        while len(who):
            starts = np.cumsum(sizes) - sizes
            pair[starts + sizes - 1] = -1
            rank = np.where(pair >= 0, self.rank[pair], NO_RANK)
            lowest = np.minimum.reduceat(rank, starts)
            if (over := lowest == NO_RANK).any():
                out[who[over]] = np.add.reduceat(self.tokens[symbols], starts)[over]
                keep = np.repeat(~over, sizes)
                symbols, pair, rank, owner = symbols[keep], pair[keep], rank[keep], owner[keep]
                who, sizes, lowest = who[~over], sizes[~over], lowest[~over]
                if not len(who):
                    break
                starts = np.cumsum(sizes) - sizes
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            new_run = np.append(True, np.diff(at) > 1)
            run_start = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            first = np.append(True, owner[at[1:]] != owner[at[:-1]])
            at = at[((np.arange(len(at)) - run_start) % 2 == 0) & (first | ~self.alone[self.merged[pair[at]]])]
            symbols[at] = self.merged[pair[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            sizes = sizes - np.add.reduceat(~keep, starts)
            at = (np.cumsum(keep) - 1)[at]
            symbols, pair, owner = symbols[keep], pair[keep], owner[keep]
            for i in (at[at + 1 < len(symbols)], at[at > 0] - 1):
                same = owner[i] == owner[i + 1]
                pair[i] = np.where(same, self._look_up(symbols[i], symbols[i + 1]), -1)
        return out

    def count(self, texts: list[str]) -> list[int]:
        words = [self.pretoken.findall(self.prefix + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        if new := list({w for own in words for w in own if w not in self.counts}):
            self.counts.update(zip(new, self.merge(new).tolist(), strict=True))
        return [sum(map(self.counts.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def counter_for(path: str) -> MergeCounter:
    return MergeCounter(path)


def portions(texts: list[str], characters: int = AT_ONCE) -> Iterator[list[str]]:
    """``texts`` in runs of about so many characters."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each text under the model, as its library counts them; a null text has none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(model_path)
        for batch in batches:
            yield pd.Series([n for run in portions(batch.tolist()) for n in counter.count(run)], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to rows with a ``text``.

    Null and empty texts have no bytes and no tokens.  Rows are counted one by
    one, so repeats and ties need no rule; columns named like an added one are replaced.
    """
    counted = docs.withColumn("n_tokens", token_count(docs["text"], model_path))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all stored documents: doc_id, n_bytes, n_tokens, over_limit."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizers)).select("doc_id", "n_bytes", "n_tokens", "over_limit")
