"""Align the tokens of two tokenizers, and count which tokens stand for each other.

Both tokenizers cut the same bytes.  A pair of pointers walks over the tokens of both: it links the two
tokens it stands on, and whichever ends first moves on; where both end, the text is cut into groups.  One state vector
holds the pointers of all documents of a batch, so each step is a few array operations.  Long
documents enter as several stretches, so that no document keeps the rest waiting.

How many documents link a pair of tokens is known only after all have been read.  Each batch therefore keeps its links, packed, and
a table of its distinct pairs.  Only those tables are counted and joined, so far fewer rows than links are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunelens.llm.common import read_columns, tokenizer_file
from tunelens.llm.piece_codec import units_of
from tunelens.llm.piece_model import BYTE, SPACE, read_piece_model
from tunelens.llm.token_counts import portions
from tunelens.llm.token_files import BYTE_LETTERS, encoder_for
from tunelens.llm.unit_encoder import UnitEncoder
from tunelens.session import freeze

#: Tokens in a stretch of a long document, and how far behind its end a common token end is looked for.
STRETCH, LOOK_AHEAD = 256, 32
#: Bits of a token id in the number of a pair, and links kept in one row.
ID_BITS, LINKS_TOGETHER = 20, 1_000_000
#: Characters handled at once.
AT_ONCE = 1_000_000
#: What a batch keeps of each document.
NUMBERS = dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64()) | {"groups_sha256": pa.string()}


class LibraryPieces(UnitEncoder):
    """Ids of texts as the SentencePiece library gives them; a text must start with the space that the library adds."""

    def __init__(self, path: str) -> None:
        units = units_of(read_piece_model(path))
        self.own, self.by_word = sentencepiece.SentencePieceProcessor(model_file=path), units is not None
        # pieces end at a line feed, so what follows it is encoded as it is
        self.lead = len(self.own.encode("\n")) if self.by_word else 0
        super().__init__(None, units or re.compile("(?s).+"))

    def _ids_of(self, units: list[str]) -> list[list[int]]:
        texts = [f"\n{u}" for u in units] if self.by_word else [u.removeprefix(" ") for u in units]
        return [ids[self.lead:] for ids in self.own.encode(texts, num_threads=1)]


class TokenPair:
    """Two tokenizers and the bytes of their tokens: a byte-level one (A) and a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.encoders = encoder_for(path_a, special=False), LibraryPieces(path_b)
        letters = {chr(c): b for b, c in BYTE_LETTERS.items()}
        names = sorted(Tokenizer.from_file(path_a).get_vocab().items(), key=lambda x: x[1])
        model = read_piece_model(path_b)
        self.tokens = ([bytes(letters.get(c, ord(c) & 255) for c in name) for name, _ in names],
                       [bytes([int(p[1:-1], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() for p, kind in zip(model.pieces, model.kinds, strict=True)])
        self.sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in self.tokens]
        # how an id is written inside a group and at the end of its side, A first
        self.written = [w for t, end in zip(self.tokens, "|;", strict=True) for i in range(len(t)) for w in (b"%d," % i, b"%d%s" % (i, end.encode()))]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and numbers of tokens of each text under A and B; none where the tokens do not give the text back."""
        spaced = [f" {t}" if t else "" for t in texts]
        ids, counts = zip(*((ids, sizes) for ids, sizes, _ in (e.encode(spaced) for e in self.encoders)), strict=True)
        right = np.array([bool(t) for t in texts])
        wanted = [t.encode() for t in spaced]
        for own, sizes, tokens in zip(ids, counts, self.tokens, strict=True):
            ends = np.cumsum(sizes).tolist()
            right &= [b"".join(map(tokens.__getitem__, own[a:b].tolist())) == t for a, b, t in zip([0, *ends[:-1]], ends, wanted, strict=True)]
        return [own[np.repeat(right, sizes)] for own, sizes in zip(ids, counts, strict=True)], [sizes * right for sizes in counts]


@lru_cache(maxsize=1)
def pair_for(path_a: str, path_b: str) -> TokenPair:
    return TokenPair(path_a, path_b)


def walk_together(ends_a: np.ndarray, ends_b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of two token sequences over the same bytes, and where both end a token.

    ``ends_*`` are the byte offsets at which tokens end, all texts one after the other, and ``counts_*`` the tokens of
    each text.  Returns the positions of linked tokens in A and in B, and of the last tokens of each group in A and in B.
    """
    bounds_a, bounds_b = np.cumsum(counts_a), np.cumsum(counts_b)
    ahead = np.arange(STRETCH - 1, len(ends_a) - LOOK_AHEAD, STRETCH)[:, None] + np.arange(LOOK_AHEAD)
    there = np.minimum(np.searchsorted(ends_b, ends_a[ahead]), len(ends_b) - 1)
    common = ends_b[there] == ends_a[ahead]
    rows, first = common.any(axis=1), common.argmax(axis=1)
    more = np.arange(len(ahead))[rows], first[rows]
    starts_a = np.unique(np.concatenate([[0], bounds_a, ahead[more] + 1]))
    starts_b = np.unique(np.concatenate([[0], bounds_b, there[more] + 1]))
    a, stop, b = starts_a[:-1], starts_a[1:], starts_b[:-1]
    none = np.zeros(0, np.int64)
    links, cuts = [(none, none)], [(none, none)]
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in (*zip(*links, strict=True), *zip(*cuts, strict=True)))


def align(pair: TokenPair, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
    """Numbers and written groups of each text, and its distinct linked pairs: text, number of the pair, and how many links it has."""
    (ids_a, ids_b), (counts_a, counts_b) = pair.encode(texts)
    ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
    a, b, last_a, last_b = walk_together(np.cumsum(pair.sizes[0][ids_a]), np.cumsum(pair.sizes[1][ids_b]), counts_a, counts_b)
    owner = np.repeat(np.arange(len(texts)), counts_a)
    numbers = {"n_a": counts_a, "n_b": counts_b, "n_groups": np.bincount(owner[last_a], minlength=len(texts)), "n_links": np.bincount(owner[a], minlength=len(texts))}
    # a token's place among all, when each group is written with its A tokens first
    last_a, last_b = np.sort(last_a), np.sort(last_b)
    ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ends_a[last_a] = ends_b[last_b] = 1
    written = np.zeros(len(ids_a) + len(ids_b), np.int64)
    written[np.arange(len(ids_a)) + np.append(0, last_b + 1)[np.cumsum(ends_a) - ends_a]] = 2 * ids_a + ends_a
    written[np.arange(len(ids_b)) + np.append(last_a + 1, 0)[np.cumsum(ends_b) - ends_b]] = 2 * (len(pair.tokens[0]) + ids_b) + ends_b
    bounds = np.append(0, np.cumsum(counts_a + counts_b)).tolist()
    numbers["groups"] = [b"".join(map(pair.written.__getitem__, written[x:y].tolist()))[:-1] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    found, times = np.unique(owner[a] << 2 * ID_BITS | ids_a[a] << ID_BITS | ids_b[b], return_counts=True)
    return numbers, found >> 2 * ID_BITS, found & ((1 << 2 * ID_BITS) - 1), times


def token_groups(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id") -> DataFrame:
    """(key, groups) for each row with a ``text``: its tokens in groups that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column(1).to_pylist(), AT_ONCE):
                groups = align(pair_for(path_a, path_b), texts)[0]["groups"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array([g.decode() for g in groups], pa.string())], names=["key", "groups"])
                at += len(texts)

    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(write, f"key {rows.schema['key'].dataType.simpleString()}, groups string").withColumnRenamed("key", key)


def linked_batches(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row for each batch of documents (key, text).

    ``keys`` and the columns of ``NUMBERS`` describe the documents, ``pairs`` and ``n_docs`` the distinct pairs of linked
    tokens and how many of the documents hold each.  The packed columns say which pairs each document holds: how
    many (``held``), which ones (``at``) and how often each (``times``).
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number, parts, size = pair_for(path_a, path_b), TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            keys, numbers, held, found, times = zip(*parts, strict=True)
            pairs, at, n_docs = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            row = {"batch": pa.array([number]), "keys": pa.ListArray.from_arrays([0, sum(map(len, keys))], pa.concat_arrays(keys))}
            row |= {c: pa.array([[x for n in numbers for x in n[c]]], pa.list_(t)) for c, t in NUMBERS.items()}
            row |= {"pairs": pa.array([pairs], pa.list_(pa.int64())), "n_docs": pa.array([n_docs], pa.list_(pa.int64()))}
            row |= {c: pa.array([x.astype(np.uint32).tobytes()], pa.binary()) for c, x in (("held", np.concatenate(held)), ("at", at), ("times", np.concatenate(times)))}
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            at = 0
            for texts in portions(batch.column(1).to_pylist(), AT_ONCE):
                numbers, owner, found, times = align(pair, texts)
                numbers["groups_sha256"] = [hashlib.sha256(g).hexdigest() if g else "" for g in numbers.pop("groups")]
                parts.append((batch.column(0).slice(at, len(texts)), numbers, np.bincount(owner, minlength=len(texts)), found, times))
                at, size = at + len(texts), size + len(found)
                if size >= LINKS_TOGETHER:
                    yield packed()
                    number, parts, size = number + 1, [], 0
        if parts:
            yield packed()

    columns = ["batch long", f"keys array<{docs.schema['key'].dataType.simpleString()}>", *(f"{c} array<{t}>" for c, t in zip(NUMBERS, ["long"] * 4 + ["string"], strict=True))]
    return docs.mapInArrow(link, ", ".join([*columns, "pairs array<long>", "n_docs array<long>", "held binary", "at binary", "times binary"]))


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, token_a, token_b, n_docs, best) over all batches: in how many documents two tokens are linked, and whether no
    other token of B is linked with that of A in more."""
    pairs = linked.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n_docs"))
    pairs = pairs.select("pair", F.shiftright("pair", ID_BITS).alias("token_a"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("token_b"), "n_docs")
    most = pairs.groupBy("token_a").agg(F.max("n_docs").alias("most"))
    return pairs.join(most, "token_a").select("pair", "token_a", "token_b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row with a ``text``.

    A is a byte-level tokenizer file and B a SentencePiece model.  Two tokens are linked if they share a byte, and a group ends
    where tokens of both end.  The count of a pair of tokens is the number of rows in which it is linked: ``count_sum`` adds it
    up over the links of a row, and ``n_best`` counts links whose pair is the most frequent of its A token, ties included.
    ``groups_sha256`` is the digest of what ``token_groups`` writes.

    Both tokenizers see the text after a space, and strings of special tokens as plain text.  Null and empty texts, and those
    that the tokens do not give back byte for byte, have no tokens: zeros and an empty digest.  Rows that repeat a key or a
    text are rows of their own.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    linked = freeze(linked_batches(rows, path_a, path_b), "token-links")
    scores = pair_counts(linked).select("pair", (2 * F.col("n_docs") + F.col("best").cast("long")).alias("score"))
    scores = (linked.select("batch", F.posexplode("pairs").alias("place", "pair")).join(scores, "pair")
              .groupBy(F.col("batch").alias("scored")).agg(F.collect_list("place").alias("places"), F.collect_list("score").alias("scores")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            held, at, times = (np.frombuffer(row[c][0].as_buffer(), np.uint32).astype(np.int64) for c in ("held", "at", "times"))
            score = np.zeros(len(row["places"].flatten()), np.int64)
            score[row["places"].flatten().to_numpy()] = row["scores"].flatten().to_numpy()
            ends = np.cumsum(held)
            sums = [np.append(0, np.cumsum(times * x)) for x in (score[at] & 1, score[at] >> 1)]
            best, total = (pa.array(x[ends] - x[ends - held]) for x in sums)
            *numbers, digests = (row[c].flatten() for c in NUMBERS)
            yield pa.RecordBatch.from_arrays([row["keys"].flatten(), *numbers, best, total, digests], names=["key", *list(NUMBERS)[:4], "n_best", "count_sum", "groups_sha256"])

    key_type = rows.schema["key"].dataType.simpleString()
    packed = linked.join(scores, linked["batch"] == scores["scored"], "left").select("keys", *NUMBERS, "held", "at", "times", "places", "scores")
    return packed.mapInArrow(add_up, f"key {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer on every stored document."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers))
